"""Test resuming interrupted pipeline runs, and the command-line interface."""

from collections import Counter

import pytest

import corpus_pipeline
from tallycart.errors import JobError
from tallycart.llm import cli, queries
from tallycart.llm.corpus import documents
from tallycart.llm.runs import CorpusRun, stage_report
from tallycart.llm.token_shards import read_token_shards
from tests.llm.corpora import (
    make_corpus_df,
    make_document,
    make_documents,
    write_corpus,
)
from tests.llm.test_pipeline import CLEAN_DOCS, BAD_DOCS, QUESTION
from tests.support import collect_sorted_rows


def stop(*_):
    raise JobError("stopped")


def test_interrupted_run_resumes_from_first_incomplete_stage(
    spark, tmp_path, monkeypatch
):
    run_dir = tmp_path / "run"
    stages = corpus_pipeline.STAGES
    argv = [
        write_corpus(tmp_path, BAD_DOCS + CLEAN_DOCS, [(1, QUESTION)]),
        str(run_dir),
    ]
    failing_stages = [(name, stop) for name, _ in stages]

    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:2] + failing_stages[2:])
    assert corpus_pipeline.main(argv) == 1
    assert {entry.name for entry in run_dir.iterdir() if entry.is_dir()} == {
        "quality_rules",
        "near_duplicates",
    }
    for patched_stages in (failing_stages[:2] + stages[2:], failing_stages):
        monkeypatch.setattr(corpus_pipeline, "STAGES", patched_stages)
        assert corpus_pipeline.main(argv) == 0

    written_rows = collect_sorted_rows(
        read_token_shards(spark, str(run_dir / "token_shards"))
    )
    assert Counter(row[0] % 3 for row in written_rows) == {0: 20, 1: 8, 2: 17}
    assert collect_sorted_rows(
        spark.read.parquet(str(run_dir / "report"))
        .groupBy("step", "stage")
        .sum("documents")
    ) == [
        (0, "input", 35),
        (1, "quality_rules", 33),
        (2, "near_duplicates", 31),
        (3, "decontamination", 30),
        (4, "source_mixing", 45),
    ]


@pytest.mark.parametrize("first_texts", [[], ["one"]])
def test_resume_fails_when_input_changes(spark, tmp_path, first_texts):
    def open_run():
        return CorpusRun.open(
            spark, str(tmp_path / "run"), {"documents": documents(spark, str(tmp_path))}
        )

    write_corpus(tmp_path, make_documents(first_texts))
    assert open_run() == open_run()
    write_corpus(tmp_path, make_documents(["one", "two"]))
    with pytest.raises(JobError, match="other input files"):
        open_run()


def test_report_counts_null_sources_and_duplicate_rows(spark):
    rows = [
        make_document(1, "abc"),
        make_document(1, "abc"),
        make_document(None, None, None, None),
    ]
    report_df = stage_report(
        {"input": make_corpus_df(spark, rows), "filter": make_corpus_df(spark, [])}
    )
    assert collect_sorted_rows(report_df) == [
        (0, "input", "web", 2, 6),
        (0, "input", None, 1, 0),
    ]


def test_command_writes_output_and_refuses_to_overwrite(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path, make_documents(["Released under the MIT License.", None])
    )
    output_dir = tmp_path / "out"
    assert [cli.main(["licenses", data_dir, str(output_dir)]) for _ in range(2)] == [
        0,
        1,
    ]
    assert collect_sorted_rows(
        spark.read.parquet(str(output_dir))
    ) == collect_sorted_rows(queries.license_notices(spark, data_dir))


def test_help_lists_all_commands(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(cli.COMMANDS) <= set(capsys.readouterr().out.split())

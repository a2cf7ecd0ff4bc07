"""Build training token shards from raw documents: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes a session, the previous stage's output and the data directory. All stages except the last return only
the document columns. See each stage's operator for how it handles null ids, texts, languages and sources, duplicate
rows and empty tables.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallycart.cli import execute
from tallycart.llm import corpus
from tallycart.llm.decontamination import drop_contaminated
from tallycart.llm.mixing import mix_sources
from tallycart.llm.quality import drop_low_quality
from tallycart.llm.queries import MIXTURE, export_tokens
from tallycart.llm.runs import CorpusRun, stage_report
from tallycart.llm.simhash_dedup import drop_near_duplicates
from tallycart.storage.scratch import (
    materialize_with_cleanup,
    release,
    new_scratch_path,
    replace_materialized,
)


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose text is null, empty, too short, too repetitive or atypical of their language."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster. Exact duplicates share a cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents containing a benchmark passage from ``data_dir``. Keep all other rows, including duplicates."""
    return drop_contaminated(docs, corpus.read_benchmark(spark, data_dir))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample each document up to twice, keeping its id, to match the source weights. Drop texts with no words."""
    return mix_sources(docs, **MIXTURE)


def tokenize(
    spark: SparkSession, docs: DataFrame, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write every row to token shards (in scratch storage by default) and return its position and checksum."""
    return export_tokens(docs, folder or new_scratch_path(spark, "tokens"))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
    ("token_shards", tokenize),
]


def run(spark: SparkSession, sf_dir: str, shard_folder: str | None = None) -> DataFrame:
    """Run all stages on the documents in a data directory and return one row per document in the shards.

    Each stage's output is materialized as Parquet in shared scratch storage, so losing an executor recomputes at most
    part of one stage. A stage's input and intermediate tables are deleted as soon as its output is written.
    """
    docs = corpus.documents(spark, sf_dir)
    *preprocessing_stages, (_, export_stage) = STAGES
    for _, stage in preprocessing_stages:
        docs, previous_docs = (
            materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir)),
            docs,
        )
        release(previous_docs)
    return replace_materialized(docs, export_stage(spark, docs, sf_dir, shard_folder))


def run_resumable(spark: SparkSession, data_dir: str, run_folder: str) -> CorpusRun:
    """Run the stages like ``run``, but checkpoint each output in ``run_folder`` under the stage's name.

    Each stage commits atomically. After an interruption, the same call resumes from the first missing stage, or fails
    if the input files have changed. The ``report`` table is written last and shows how much of each source remains
    after each stage.
    """
    docs = corpus.documents(spark, data_dir)
    corpus_run = CorpusRun.open(
        spark,
        run_folder,
        {"documents": docs, "benchmark": corpus.read_benchmark(spark, data_dir)},
    )
    *preprocessing_stages, (export_name, export_stage) = STAGES
    docs_by_stage = {"input": docs}
    for name, stage in preprocessing_stages:
        docs = docs_by_stage[name] = corpus_run.table(
            name, partial(stage, spark, docs, data_dir)
        )
    corpus_run.step(export_name, partial(export_stage, spark, docs, data_dir))
    corpus_run.table("report", partial(stage_report, docs_by_stage))
    return corpus_run


def main(argv: Sequence[str] | None = None) -> int:
    """Run or resume the pipeline from the command line and return the exit code."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("run_folder", help="folder of the run, new or to be finished")
    return execute("corpus pipeline", run_resumable, vars(parser.parse_args(argv)))


if __name__ == "__main__":
    sys.exit(main())

"""End-to-end job tests, from CSV input to published reports. All data, including malformed lines, is synthetic."""

import csv
import gzip
import io
import json
import re
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest

from tallycart import cli
from tallycart.errors import InvalidCatalogError, JobError, OutputExistsError
from tallycart.jobs import reports, suite
from tallycart.jobs.consolidation import consolidate_rankings
from tallycart.jobs.screening import screen_files
from tallycart.queries import QUERIES
from tallycart.sinks.reports import write_ranking_csv
from tallycart.sources.csv_files import read_activity, read_products
from tallycart.sources.lines import read_lines, restore_files
from tallycart.sources.tables import LINE_SCHEMA
from tests.support import (
    configured,
    make_df,
    collect_sorted_rows,
    write_files,
    read_part_files,
)

ACTIVITY_CSV = """\
LogID,UserID,ActivityType,ProductID,ActivityTimestamp
1,u1,Browse,p1,2024-01-01 09:00:00
2,u1,AddToCart,p1,2024-01-01 09:01:00
3,u1,Purchase,p1,2024-01-01 09:02:00
4,u2,Browse,p2,2024-01-01 10:00:00
5,u2,Browse,p7,2024-01-01 10:05:00
6,u3,Browse,p5,2024-01-02 11:00:00
7,u3
garbage
"""
TRANSACTIONS_CSV = """\
TransactionID,UserID,ProductCategory,ProductID,QuantitySold,RevenueGenerated,TransactionTimestamp
1,u1,Books,p1,2,20.00,2024-01-01 09:02:00
2,u2,Books,p1,1,10.50,2024-01-02 09:30:00
3,u2,Books,p2,1,40.00,2024-01-02 14:00:00
4,u3,Books,p3,1,5.00,2024-01-03 14:59:59
5,u3,Books,p4,1,5.00,not-a-time
6,u1,Sports,p5,3,60.00,2024-03-10 02:30:00
7,u1,Sports,p5,1,20.00,2024-03-11 01:00:00,extra
8,u2,Toys,p6,1,7.25,2024-01-05 23:59:59,
9,u2,Toys,p9,1,3.00,2024-01-06 23:00:00
10,u3,Books
11,u3,Toys,p9,1,abc,2024-01-06 23:30:00
"""
CATALOG_CSV = """\
ProductID,ProductName,ProductCategory,Price
p1,Atlas,Books,10.00
p2,"Verse, Collected",Books,40.00
p3,Primer,Books,5.00
p4,Almanac,Books,5.00
p5,Old Ball,Sports,19.00
p5,Ball,Sports,20.00
p6,Kite,Sports,7.25
p7,Lamp,Furniture,99.00
"""


@pytest.fixture(scope="module")
def files(tmp_path_factory):
    contents = {
        "activity": ACTIVITY_CSV,
        "transactions": TRANSACTIONS_CSV,
        "catalog": CATALOG_CSV,
    }
    contents["bad_catalog"] = "p1,Atlas,Books,abc\n" + CATALOG_CSV
    input_dir = write_files(tmp_path_factory.mktemp("exports"), contents)
    return SimpleNamespace(
        **{path.name: str(path) for path in Path(input_dir).iterdir()}
    )


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "out")


def test_engagement_report(spark, files, output):
    report = reports.engagement_report(spark, files.activity, output)
    assert read_part_files(output) == "u1\t3\nu2\t2\nu3\t2\n"
    assert report.rejected == {"engagement": {"field_count": 1}}


def test_conversion_report_writes_to_timestamped_directory(spark, files, output):
    started_at = datetime(2024, 5, 6, 17, 8, 9)
    report = reports.stamped_conversion_report(
        spark, files.activity, files.transactions, output, started_at
    )
    assert report.folder == output + "20240506170809"
    assert read_part_files(report.folder).splitlines() == [
        "\tConversionRate: 0.0, TotalRevenue: 0.00",
        "Books\tConversionRate: 1.25, TotalRevenue: 80.50",
        "Sports\tConversionRate: 2.0, TotalRevenue: 80.00",
        "Toys\tConversionRate: 0.0, TotalRevenue: 10.25",
    ]
    assert report.rejected == {
        "interaction": {"field_count": 2},
        "revenue": {"field_count": 1, "bad_revenue": 1},
    }
    with pytest.raises(OutputExistsError):
        reports.stamped_conversion_report(
            spark, files.activity, files.transactions, output, started_at
        )


def test_peak_hour_report(spark, files, output):
    report = reports.peak_hour_report(spark, files.transactions, output)
    assert read_part_files(output).splitlines() == [
        "Books\tMost Popular Hour: 9 with 2 purchases",
        "Sports\tMost Popular Hour: 2 with 1 purchases",
        "Toys\tMost Popular Hour: 23 with 3 purchases",
    ]
    assert report.rejected == {"peak_hour": {"field_count": 2, "bad_timestamp": 1}}


def test_rejects_are_counted_when_all_lines_are_invalid(spark, files, output):
    report = reports.peak_hour_report(spark, files.activity, output)
    assert read_part_files(output) == ""
    assert report.rejected == {"peak_hour": {"field_count": 9, "bad_timestamp": 0}}


def test_top_products_report(spark, files, output):
    reports.top_products_report(spark, files.transactions, files.catalog, output)
    assert read_part_files(f"{output}/parts").splitlines()[:2] == [
        '"Books"\t["Verse, Collected", 40.00, 40.00]',
        '"Books"\t["Atlas", 30.50, 10.00]',
    ]
    assert Path(output, "merged/ranking.csv").read_bytes().decode() == (
        "Category,ProductName,TotalRevenue,Price\r\n"
        'Books,"Verse, Collected",40.00,40.00\r\n'
        "Books,Atlas,30.50,10.00\r\n"
        "Books,Primer,5.00,5.00\r\n"
        "Sports,Ball,80.00,20.00\r\n"
        "Sports,Kite,7.25,7.25\r\n"
    )


def test_invalid_catalog_line_blocks_output_even_if_superseded(
    spark, files, tmp_path, output
):
    with pytest.raises(InvalidCatalogError, match="abc"):
        reports.top_products_report(
            spark, files.transactions, files.bad_catalog, output
        )
    assert list(tmp_path.iterdir()) == []


def test_suite_resumes_after_failure_and_skips_completed_reports(spark, files, output):
    fact_paths = (files.activity, files.transactions)
    write_files(
        Path(output, "peak_hour"),
        {"part-00000": "Half\tMost Popular Hour: 1 with 1 purchases\n"},
    )
    with pytest.raises(InvalidCatalogError):
        suite.run_suite(spark, *fact_paths, files.bad_catalog, output)
    with pytest.raises(JobError, match="top_products"):
        suite.read_suite(spark, output)
    original_mtimes = {
        path: path.stat().st_mtime_ns for path in Path(output).glob("*/*")
    }

    assert list(suite.run_suite(spark, *fact_paths, files.catalog, output).written) == [
        "top_products"
    ]
    assert {
        path: path.stat().st_mtime_ns for path in original_mtimes
    } == original_mtimes
    lines = collect_sorted_rows(suite.read_suite(spark, output))
    assert len(lines) == 3 + 4 + 3 + 5
    assert [line[1:] for line in lines if line[0] == "peak_hour"] == [
        (1, "Books", 2),
        (2, "Sports", 1),
        (3, "Toys", 3),
    ]


def test_suite_reads_each_export_once_and_counts_rejects_per_report(
    spark, files, output, monkeypatch
):
    opened_paths = []
    monkeypatch.setattr(
        reports,
        "read_lines",
        lambda spark, path: opened_paths.append(path) or read_lines(spark, path),
    )
    written_reports = suite.run_suite(
        spark, files.activity, files.transactions, files.catalog, output
    ).written
    assert opened_paths == [files.activity, files.transactions]
    assert written_reports["engagement"].rejected == {"engagement": {"field_count": 1}}
    assert written_reports["peak_hour"].rejected == {
        "peak_hour": {"field_count": 2, "bad_timestamp": 1}
    }


def test_consolidation_preserves_text_and_reports_malformed_lines(
    spark, tmp_path, output
):
    category = ' Home, "Garden" '
    name = "two\nlines \U0001f600"
    unsafe_line = '"X"\t("a", 1+1, 3)'
    rankings = {
        "part-1": f"{json.dumps(category)}\t{json.dumps([name, 0.30000000000000004, 2])}\n{unsafe_line}\n",
        "part-0": '"Z"\t["first", 1, 1]\n',
        "backup": '"B"\t["stray", 1, 1]\n',
    }
    result = consolidate_rankings(spark, write_files(tmp_path / "in", rankings), output)
    records = list(
        csv.reader(
            io.StringIO(Path(output, "ranking.csv").read_bytes().decode(), newline="")
        )
    )
    assert records[1:] == [
        ["Z", "first", "1.00", "1.00"],
        [category, name, "0.30", "2.00"],
    ]
    assert {path.name for path in Path(output).glob("[!.]*")} == {
        "ranking.csv",
        "bad_lines",
        "_COMPLETE",
    }
    assert result.skipped == 1
    assert json.loads(read_part_files(f"{output}/bad_lines")) == {
        "file_name": "part-1",
        "line": unsafe_line,
    }


def test_merges_partitions_into_sorted_csv_with_single_header(spark, tmp_path):
    descending_df = spark.range(499, -1, -1, 7)
    ranking_df = descending_df.selectExpr(
        "id", "'c' category", "'n' product_name", "id total_revenue", "1 price"
    )
    with configured(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "23"},
    ):
        write_ranking_csv(ranking_df, str(tmp_path / "all.csv"), ["id"])
    (csv_path,) = tmp_path.glob("[!.]*")
    records = [f"c,n,{number},1" for number in range(500)]
    assert csv_path.read_bytes().decode().split("\r\n") == [
        "Category,ProductName,TotalRevenue,Price",
        *records,
        "",
    ]


def test_restore_files_preserves_leading_bom(spark, output):
    lines = ["\ufeffLogID,UserID", "\uffff\ufeff", "\uffff", "plain \ufeff", ""]
    archive_df = make_df(
        spark,
        LINE_SCHEMA,
        [(number, f"{number}.csv", line) for number, line in enumerate(lines)],
    )
    restored_df = read_lines(spark, restore_files(archive_df, output, keep_order=True))
    assert collect_sorted_rows(restored_df.drop("line_id")) == collect_sorted_rows(
        archive_df.drop("line_id")
    )


def test_screening_accepts_or_quarantines_every_line(spark, files, output):
    result = screen_files(spark, files.activity, files.transactions, output)
    valid_counts = {
        rule: valid_df.count() for rule, valid_df in result.admitted.items()
    }
    assert valid_counts == {
        "engagement": 7,
        "interaction": 6,
        "revenue": 9,
        "peak_hour": 8,
    }
    rejected_counts = dict(result.quarantine.groupBy("rule_name").count().collect())
    assert rejected_counts == {
        "engagement": 1,
        "interaction": 2,
        "revenue": 2,
        "peak_hour": 3,
    }


def test_catalog_deduplication_keeps_last_record_across_splits_and_files(
    spark, tmp_path
):
    large_csv = "".join(
        f"p{number % 3},name,Books,{number}\n" for number in range(3000)
    )
    input_dir = write_files(
        tmp_path,
        {
            "a b.csv": large_csv,
            "a!.csv": "p0,late,Toys,1\n",
            "B.csv": "p1,old,Toys,1\n",
        },
    )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        prices = collect_sorted_rows(
            read_products(spark, input_dir).select("product_id", "price")
        )
    assert prices == [("p0", Decimal(1)), ("p1", Decimal(2998)), ("p2", Decimal(2999))]


def test_reads_gzipped_csv_with_crlf_and_bom(spark, files, tmp_path):
    (tmp_path / "activity.csv.gz").write_bytes(
        gzip.compress(ACTIVITY_CSV.replace("\n", "\r\n").encode("utf-8-sig"))
    )
    assert collect_sorted_rows(
        read_activity(spark, str(tmp_path))
    ) == collect_sorted_rows(read_activity(spark, files.activity))


class TestCommandLine:
    def test_prints_output_directory_on_success(self, spark, files, output, capsys):
        assert cli.main(["conversion", files.activity, files.transactions, output]) == 0
        assert re.fullmatch(re.escape(output) + r"\d{14}\n", capsys.readouterr().out)

    def test_passes_options_to_job_and_never_overwrites_output(
        self, spark, files, output, capsys
    ):
        assert (
            cli.main(
                ["engagement", files.activity, output, "--k", "3", "--one-per-count"]
            )
            == 0
        )
        assert cli.main(["engagement", files.activity, output]) == 1
        assert "already exists" in capsys.readouterr().err
        assert read_part_files(output) == "u1\t3\nu2\t2\n"

    def test_missing_input_fails(self, spark, tmp_path, output):
        assert cli.main(["peak-hour", str(tmp_path / "nowhere"), output]) == 1
        assert list(tmp_path.iterdir()) == []

    def test_import(self, spark, files, output):
        assert cli.main(["import", "products", files.bad_catalog, output]) == 1
        assert cli.main(["import", "products", files.catalog, output]) == 0
        assert spark.read.parquet(output).count() == 7

    def test_named_queries_are_listed_and_exported(
        self, spark, small_shop, output, capsys
    ):
        assert cli.main(["queries"]) == 0
        assert [
            line.partition(":")[0] for line in capsys.readouterr().out.splitlines()
        ] == list(QUERIES)
        assert cli.main(["query", "top_engaged_users", small_shop, output]) == 0
        assert spark.read.parquet(output).count() == 10

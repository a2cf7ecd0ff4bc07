"""Tests for the warehouse, republishing, category cleanup and user erasure jobs. All malformed lines are synthetic."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallycart import cli
from tallycart.errors import InvalidCatalogError, JobError, OutputExistsError
from tallycart.jobs import erasure, republishing, warehouse
from tallycart.jobs.cleanup import MAPPING_FOLDER, clean_categories
from tallycart.sources import tables
from tests.shops import write_shop_dataset
from tests.support import collect_sorted_rows, write_files

CUTOFF = date(2024, 3, 1)
EARLY = datetime(2024, 2, 29, 23, 59, 59)
LATE = datetime(2024, 3, 1)


@pytest.fixture
def exports(tmp_path):
    contents = {
        "activity": "LogID\n1,u1,Browse,p1,2024-01-31 23:59:59\n2,,Browse,p9,never\n3,u1\n",
        "sales": "1,u1,X,p1,1,5,2024-01-01 09:00:00\n2,u2,X,p2,1,7,2024-02-01 00:00:00\n3,u2,X,p1,1,free\n",
        "catalog": 'p1,"A, ""B"" \\",Books,5\np2,,Books,7\np3,Unsold,Toys,1\n',
        "bad_catalog": "p1,Atlas,Books,abc\n",
    }
    input_dir = write_files(tmp_path / "in", contents)
    return lambda *names: [f"{input_dir}/{name}" for name in names]


class TestWarehouse:
    def test_every_valid_line_becomes_fact_row_with_both_dimension_keys(
        self, spark, exports, tmp_path
    ):
        result = warehouse.build_warehouse(
            spark, *exports("activity", "sales", "catalog"), str(tmp_path / "out")
        )
        assert collect_sorted_rows(result.control_totals()) == [
            (date(2024, 1, 1), "Books", True, 1, 1, 1, 1, 5),
            (date(2024, 2, 1), "Books", True, 0, 1, 1, 1, 7),
            (None, "", False, 1, 0, 1, 1, 0),
        ]
        assert result.rejected == {
            "interaction": {"field_count": 1},
            "revenue": {"field_count": 0, "bad_revenue": 1},
        }
        assert [result.read(table).count() for table in ("users", "products")] == [3, 4]
        assert (tmp_path / "out/sales/month_start=2024-02-01").is_dir()

    def test_publishes_nothing_on_invalid_catalog_or_failed_integrity_check(
        self, spark, exports, tmp_path, monkeypatch
    ):
        with pytest.raises(InvalidCatalogError):
            warehouse.build_warehouse(
                spark,
                *exports("activity", "sales", "bad_catalog"),
                str(tmp_path / "out"),
            )
        original_write = warehouse._write
        monkeypatch.setattr(
            warehouse,
            "_write",
            lambda target, table, df, *partition_cols: original_write(
                target, table, df.limit(2), *partition_cols
            ),
        )
        with pytest.raises(JobError, match="keys lack one row"):
            warehouse.build_warehouse(
                spark, *exports("activity", "sales", "catalog"), str(tmp_path / "out")
            )
        assert [path.name for path in tmp_path.iterdir()] == ["in"]


class TestRepublishing:
    def test_replaces_output_file_atomically(
        self, spark, exports, tmp_path, capsys, monkeypatch
    ):
        input_paths = exports("sales", "catalog")
        output_path = tmp_path / "out/top.csv"
        assert (
            cli.main(
                ["republish", *input_paths, str(output_path), "--before", "2024-02-01"]
            )
            == 0
        )
        assert capsys.readouterr().out == f"{output_path}\n"
        result = republishing.republish_ranking(spark, *input_paths, str(output_path))
        assert collect_sorted_rows(result.changes) == [
            ("Books", "", None, None, 1, 7, "entered"),
            ("Books", 'A, "B" \\', 1, 5, 2, 5, "moved"),
        ]
        monkeypatch.delattr(republishing, "_compare")
        with pytest.raises(NameError):
            republishing.republish_ranking(spark, *input_paths, str(output_path), k=1)
        assert list(output_path.parent.glob("[!.]*")) == [output_path]
        expected_lines = [
            "Category,ProductName,TotalRevenue,Price",
            "Books,,7.00,7.00",
            'Books,"A, ""B"" \\",5.00,5.00',
            "",
        ]
        assert output_path.read_bytes().decode().split("\r\n") == expected_lines

    def test_does_not_overwrite_directory(self, spark, exports, tmp_path):
        with pytest.raises(OutputExistsError):
            republishing.republish_ranking(
                spark, *exports("sales", "catalog"), str(tmp_path)
            )


def test_normalizes_categories_to_most_frequent_spelling_and_fills_blanks_from_catalog(
    spark, tmp_path
):
    sales = [
        (" CAFÉ ", 1),
        ("cafe\u0301", 1),
        ("café\t", 1),
        ("  ", 1),
        (None, 2),
        ("", None),
        ("b", 1),
        ("B", 1),
    ]
    data_dir = write_shop_dataset(
        tmp_path,
        shop_transactions=[
            (1, 1, category, product_id, 1, Decimal(2), None, CUTOFF)
            for category, product_id in sales
        ],
        product_catalog=[
            (1, 1, "n", "b", Decimal(1), CUTOFF),
            (2, 1, "n", "cafe\u0301", Decimal(1), CUTOFF),
        ],
    )
    result = clean_categories(spark, data_dir, str(tmp_path / "out"))
    canonical_categories = [
        "cafe\u0301",
        "cafe\u0301",
        "café\t",
        "cafe\u0301",
        "",
        "",
        "B",
        "B",
    ]
    expected = {
        (raw, canonical, 1, 2)
        for (raw, _), canonical in zip(sales, canonical_categories, strict=True)
    }
    assert set(collect_sorted_rows(result.summary())) == expected
    assert pq.read_table(tmp_path / "out" / MAPPING_FOLDER).num_rows == 5


def test_erasure_recovers_from_failure_leaves_no_erased_ids_and_is_idempotent(
    spark, tmp_path, monkeypatch
):
    events = [(1, EARLY), (2, EARLY), (3, None), (None, EARLY)]
    data_dir = write_shop_dataset(
        tmp_path / "shop",
        user_activity=[
            (1, user_id, "Browse", 1, timestamp, CUTOFF)
            for user_id, timestamp in events
        ],
        shop_transactions=[
            (n, n, "A", 1, 1, Decimal(5), timestamp, CUTOFF)
            for n, timestamp in [(1, EARLY), (2, LATE)]
        ],
    )
    monkeypatch.setattr(
        "tallycart.storage.scratch.shared_folder",
        lambda _: str(tmp_path / "job/shared"),
    )
    output_dir = str(tmp_path / "job/out")
    rerun_dir = str(tmp_path / "job/again")
    with monkeypatch.context() as patch, pytest.raises(NameError):
        patch.delattr(erasure, "_audit")
        erasure.erase_inactive_users(spark, data_dir, output_dir, CUTOFF)

    assert cli.main(["erase", data_dir, output_dir, CUTOFF.isoformat()]) == 0
    assert collect_sorted_rows(
        erasure.erase_inactive_users(spark, data_dir, output_dir, CUTOFF).audit
    ) == [
        ("shop_transactions", CUTOFF, 2, 1, 2, 1, 1, 10),
        ("user_activity", CUTOFF, 4, 1, 3, 1, 2, 0),
    ]
    file_contents = [
        pq.read_table(path).to_pydict()
        for path in Path(tmp_path / "job").rglob("part-*.parquet")
    ]
    assert {
        user_id for columns in file_contents for user_id in columns.get("user_id", [])
    } == {2, 3, None}
    erasure.erase_inactive_users(spark, output_dir, rerun_dir, CUTOFF)
    for read_table in (tables.activity, tables.transactions):
        assert collect_sorted_rows(read_table(spark, rerun_dir)) == collect_sorted_rows(
            read_table(spark, output_dir)
        )

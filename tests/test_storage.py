"""Tests for temporary storage, table stores and incremental loads."""

from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallycart import cli
from tallycart.errors import LoadConflictError, OutputExistsError, SharedFolderError
from tallycart.functions.measures import sum_columns
from tallycart.loads import history, transactions, uploads
from tallycart.loads.batches import apply_loads
from tallycart.operators.revenue import with_avg_revenue
from tallycart.sources import tables
from tallycart.storage.files import FileSystem
from tallycart.storage.scratch import (
    materialize_with_cleanup,
    materialize,
    release,
    shared_folder,
    replace_materialized,
    temporary_results,
)
from tallycart.storage.store import TableStore, Table
from tests.support import (
    assert_matches_sql,
    make_df,
    with_read_counter,
    collect_sorted_rows,
    write_files,
)

NUMBERS_TABLE = Table("numbers", "id bigint", partition=lambda: F.col("id") % 2)

MERGE_CASES = {
    "transaction_upsert": (
        tables.transactions,
        transactions.upsert_transactions,
        transactions.LEDGER,
    ),
    "incremental_product_revenue": (
        tables.transactions,
        transactions.update_product_totals,
        transactions.PRODUCT_TOTALS,
    ),
    "daily_revenue_backfill": (
        tables.transactions,
        transactions.restate_daily_revenue,
        transactions.DAILY_REVENUE,
    ),
    "catalog_history": (
        tables.catalog_entries,
        history.merge_catalog_history,
        history.CATALOG_HISTORY,
    ),
}


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


def make_transactions_df(spark, *rows):
    """Build January transactions from (transaction ID, product ID, revenue, sale day, load day) tuples."""
    return make_df(
        spark,
        tables.TRANSACTION_SCHEMA,
        [
            (
                transaction_id,
                1,
                "Books",
                product_id,
                1,
                Decimal(revenue),
                datetime(2024, 1, sale_day),
                date(2024, 1, load_day),
            )
            for transaction_id, product_id, revenue, sale_day, load_day in rows
        ],
    )


def make_stub_cluster_session(conf):
    """Return a minimal stub of a cluster SparkSession for testing shared_folder."""
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_requires_configured_shared_folder():
    assert (
        shared_folder(
            make_stub_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(SharedFolderError):
        shared_folder(make_stub_cluster_session({}))


def exists(rows):
    return Path(rows.inputFiles()[0].removeprefix("file:")).exists()


def test_cleanup_deletes_intermediate_results_and_preserves_inputs(spark, small_shop):
    input_df = tables.activity(spark, small_shop)
    intermediate_dfs = []

    def compute():
        intermediate_dfs.append(materialize(second_df))
        return intermediate_dfs[0]

    first_df = replace_materialized(input_df, input_df.limit(3))
    second_df = replace_materialized(first_df, first_df)
    result_df = materialize_with_cleanup(spark, compute)
    release(result_df.limit(1))
    assert list(
        map(exists, [input_df, first_df, second_df, *intermediate_dfs, result_df])
    ) == [True, False, True, False, True]


def test_temporary_results_cleans_up_only_its_own_scope(spark):
    before_df = materialize(spark.range(3))
    with temporary_results():
        outer_df = materialize(before_df)
        with temporary_results():
            inner_df = materialize(outer_df)
        assert exists(outer_df) and not exists(inner_df)
    after_df = materialize(before_df)
    assert exists(before_df) and exists(after_df) and not exists(outer_df)


def test_commits_are_atomic_and_reads_are_isolated(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    with store.change(progress="first") as change:
        change.append(NUMBERS_TABLE, spark.range(4))
    old_snapshot_df = store.read(NUMBERS_TABLE)
    with pytest.raises(SimulatedJobFailure), store.change(progress="failed") as change:
        change.replace(NUMBERS_TABLE, spark.range(100, 102))
        raise SimulatedJobFailure
    with store.change() as change:
        change.replace(NUMBERS_TABLE, spark.range(7, 8), ["1"])
        assert collect_sorted_rows(store.read(NUMBERS_TABLE)) == [
            (0,),
            (1,),
            (2,),
            (3,),
        ]
    assert collect_sorted_rows(store.read(NUMBERS_TABLE)) == [(0,), (2,), (7,)]
    assert collect_sorted_rows(old_snapshot_df) == [(0,), (1,), (2,), (3,)]
    assert store.snapshot().progress == "first"


def test_concurrent_writer_that_commits_last_fails(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    with pytest.raises(OutputExistsError), store.change() as slow_writer:
        slow_writer.append(NUMBERS_TABLE, spark.range(5))
        with store.change() as fast_writer:
            fast_writer.append(NUMBERS_TABLE, spark.range(1))
    assert collect_sorted_rows(store.read(NUMBERS_TABLE)) == [(0,)]


def test_write_is_superseded_once_all_its_partitions_are_replaced(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    for df, partitions in [
        (spark.range(2), []),
        (spark.range(2, 3), ["0"]),
        (spark.range(3, 4), ["1"]),
    ]:
        assert store.superseded_folders() == []
        with store.change() as change:
            change.replace(NUMBERS_TABLE, df, partitions)
    (first_write_dir,) = store.superseded_folders()
    assert collect_sorted_rows(spark.read.parquet(first_write_dir).select("id")) == [
        (0,),
        (1,),
    ]


@pytest.mark.parametrize("name", MERGE_CASES)
def test_loads_resume_after_failure_and_are_idempotent(spark, odd_shop, tmp_path, name):
    read_source, merge, table = MERGE_CASES[name]
    store = TableStore(spark, str(tmp_path))
    loads_df = read_source(spark, odd_shop)

    def fail_on_second_batch(change, batch_df):
        merge(change, batch_df)
        if change.progress:
            raise SimulatedJobFailure

    with pytest.raises(SimulatedJobFailure):
        apply_loads(store, loads_df, fail_on_second_batch, batches=3)
    committed_loads = store.snapshot().progress
    assert min(apply_loads(store, loads_df, merge)) > max(committed_loads)
    assert apply_loads(store, loads_df, merge) == []
    stored_df = store.read(table)
    assert_matches_sql(
        (
            with_avg_revenue(stored_df)
            if table is transactions.PRODUCT_TOTALS
            else stored_df
        ),
        name,
        odd_shop,
    )


def test_new_file_for_committed_load_day_raises_conflict(spark, tmp_path, capsys):
    def append_and_load(*rows):
        make_transactions_df(spark, *rows).write.mode("append").parquet(
            str(tmp_path / "shop_transactions.parquet")
        )
        return cli.main(["load", "ledger", str(tmp_path), str(tmp_path / "store")])

    assert append_and_load((1, 10, "1", 1, 1)) == 0
    assert append_and_load((2, 10, "2", 1, 1), (3, 10, "4", 2, 2)) == 1
    assert "2024-01-01 has changed" in capsys.readouterr().err
    store = TableStore(spark, str(tmp_path / "store"))
    assert store.read(transactions.LEDGER).count() == 1
    with pytest.raises(LoadConflictError):
        apply_loads(
            store,
            make_transactions_df(spark, (1, 10, "9", 1, 1)),
            transactions.upsert_transactions,
        )


def test_increments_are_merged_on_read_and_compacted_at_threshold(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tallycart.storage.store.MAX_INCREMENTS", 3)
    totals_table = replace(
        NUMBERS_TABLE,
        schema="id bigint, n bigint",
        fold=lambda rows: rows.groupBy("id").agg(*sum_columns("n")),
    )
    store = TableStore(spark, str(tmp_path))
    path_counts = []
    for num_rows in (4, 1, 1, 1):
        with store.change() as change:
            change.append(totals_table, spark.range(num_rows).withColumn("n", F.lit(1)))
        path_counts.append(len(store.snapshot().paths(totals_table)))
        assert collect_sorted_rows(store.read(totals_table)) == [
            (0, len(path_counts)),
            (1, 1),
            (2, 1),
            (3, 1),
        ]
    assert path_counts == [2, 3, 4, 2]


def test_product_totals_compute_latest_versions_once(spark, tmp_path):
    batch_df, rows_read = with_read_counter(
        make_transactions_df(spark, (1, 10, "5.00", 1, 1))
    )
    with TableStore(spark, str(tmp_path)).change() as change:
        transactions.update_product_totals(change, batch_df)
    assert rows_read.value == 1


def test_correction_reassigns_revenue_and_stale_version_does_not_revert_it(
    spark, tmp_path
):
    store = TableStore(spark, str(tmp_path))
    original_df = make_transactions_df(spark, (1, 10, "5.00", 1, 1))
    correction_df = make_transactions_df(spark, (1, 20, "7.00", 1, 20))
    for batch_df in (original_df, correction_df, original_df):
        with store.change() as change:
            transactions.update_product_totals(change, batch_df)
    assert collect_sorted_rows(store.read(transactions.PRODUCT_TOTALS)) == [
        (20, 1, Decimal(7))
    ]
    load_days_df = store.read(transactions.LEDGER).select("first_load_day", "load_day")
    assert collect_sorted_rows(load_days_df) == [(date(2024, 1, 1), date(2024, 1, 20))]


def test_late_row_rewrites_only_its_date_partition(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    table = transactions.DAILY_REVENUE
    apply_loads(
        store,
        make_transactions_df(spark, (1, 10, "1", 1, 1), (2, 10, "2", 2, 2)),
        transactions.restate_daily_revenue,
    )
    before = store.snapshot()
    apply_loads(
        store,
        make_transactions_df(spark, (3, 10, "4", 1, 9)),
        transactions.restate_daily_revenue,
    )
    after = store.snapshot()
    assert after.paths(table, ["2024-01-02"]) == before.paths(table, ["2024-01-02"])
    assert collect_sorted_rows(after.read(table, ["2024-01-01"])) == [
        (date(2024, 1, 1), "Books", 2, 5, 1, date(2024, 1, 9))
    ]


def test_out_of_order_catalog_loads_are_rejected(spark, tmp_path):
    def load_catalog(day):
        entry_df = make_df(
            spark,
            tables.CATALOG_SCHEMA,
            [(day, 1, "Kite", "Toys", Decimal(day), date(2024, 1, day))],
        )
        apply_loads(store, entry_df, history.merge_catalog_history)

    store = TableStore(spark, str(tmp_path))
    load_catalog(5)
    with pytest.raises(PySparkException, match="order of their load days"):
        load_catalog(2)
    assert list(store.snapshot().progress) == ["2024-01-05"]


def test_upload_merge_quarantines_entire_invalid_file_and_is_idempotent(
    spark, tmp_path
):
    # The invalid price is synthetic test data.
    upload_files = {
        "1.csv": "a,Apple,Food,2\nc,Cup,Home,3\n",
        "2.csv": "b,Bad,Toys,9\nd,Doll,Toys,n/a\n",
    }
    store_path = str(tmp_path / "store")
    uploads_path = write_files(tmp_path / "uploads", upload_files)
    catalog_path = write_files(
        tmp_path / "catalog", {"all.csv": "a,Apple,Food,1\nb,Ball,Toys,5\n"}
    )
    assert cli.main(["store-catalog", catalog_path, store_path]) == 0

    for attempt, statuses in enumerate(
        [("updated", "unchanged", "inserted"), ("unchanged",) * 3]
    ):
        quarantine_path = str(tmp_path / f"refused-{attempt}")
        assert (
            cli.main(["merge-uploads", uploads_path, store_path, quarantine_path]) == 0
        )
        merged_df = (
            TableStore(spark, store_path)
            .read(uploads.STORED_CATALOG)
            .select("product_id", "price", "status")
        )
        assert collect_sorted_rows(merged_df) == list(
            zip("abc", (2, 5, 3), statuses, strict=True)
        )
        assert collect_sorted_rows(
            spark.read.parquet(quarantine_path).select("line")
        ) == list(zip(upload_files["2.csv"].splitlines()))


def test_load_command_populates_store(spark, small_shop, tmp_path):
    assert (
        cli.main(
            ["load", "catalog-history", small_shop, str(tmp_path), "--batches", "3"]
        )
        == 0
    )
    assert_matches_sql(
        TableStore(spark, str(tmp_path)).read(history.CATALOG_HISTORY),
        "catalog_history",
        small_shop,
    )


@pytest.mark.parametrize("concat", ["works", "refused", "missing"])
def test_part_files_are_copied_only_if_concat_fails_or_is_unsupported(
    spark, tmp_path, concat
):
    fs = FileSystem(spark, str(tmp_path))
    raw_fs = spark._jvm.org.apache.hadoop.fs.RawLocalFileSystem()
    raw_fs.initialize(fs._system.getUri(), fs._system.getConf())
    fs._system = mock_fs = Mock(wraps=raw_fs)
    if concat == "refused":
        mock_fs.concat.side_effect = PySparkException("not in this folder")
    if concat == "missing":
        mock_fs.hasPathCapability.return_value = False

    with fs.assembling(str(tmp_path / "all.csv"), "header\n") as parts_dir:
        Path(parts_dir).mkdir()
        for name, text in {
            "part-100000": "c\n",
            "part-99999": "b\n",
            "part-00001": "a\n",
            "part-00000": "",
        }.items():
            Path(parts_dir, name).write_text(text)
    assert {path.name: path.read_text() for path in tmp_path.iterdir()} == {
        "all.csv": "header\na\nb\nc\n"
    }
    assert mock_fs.open.called == (concat != "works")

"""Tests for failure recovery, restarts and late-arriving data in the streaming jobs."""

import os
from dataclasses import replace
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from tallycart import cli
from tallycart.jobs.upkeep import STREAMING_TABLES, stream_table
from tallycart.operators import carts, conversion, revenue
from tallycart.sources import tables
from tallycart.storage.store import TableStore
from tallycart.streaming import ingest, journeys, reports, trending
from tests.support import (
    make_df,
    sort_rows,
    with_read_counter,
    collect_sorted_rows,
    write_files,
)

SUNDAY_NIGHT = datetime(2024, 1, 7, 23, 30)
LOAD_DATE = date(2024, 3, 1)


def timestamp_at_minute(offset):
    return SUNDAY_NIGHT + timedelta(minutes=offset)


class StreamingHarness:
    """Manages the input directory and output store of a streaming job under test."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.data_dir = str(base_dir / "data")
        self.store = TableStore(spark, str(base_dir / "store"))

    def act(self, *timestamps, user=1, kind="Browse", product=10):
        self.land(
            "user_activity",
            tables.ACTIVITY_SCHEMA,
            [
                (1, user, kind, product, timestamp, LOAD_DATE)
                for timestamp in timestamps
            ],
        )

    def sell(self, timestamp, sale=1, product=10, revenue=5, category="Books"):
        row = (sale, 1, category, product, 1, Decimal(revenue), timestamp, LOAD_DATE)
        self.land("shop_transactions", tables.TRANSACTION_SCHEMA, [row])

    def land(self, table_name, schema, rows):
        make_df(self.spark, schema, rows).write.mode("append").parquet(
            f"{self.data_dir}/{table_name}.parquet"
        )

    def catch_up(self, job_name, table):
        return collect_sorted_rows(
            stream_table(self.spark, job_name, self.data_dir, self.store.folder).read(
                table
            )
        )

    def written_by_next_batch(self, job_name, table):
        """Process pending input and return the rows in the table's newly written directories."""
        existing_paths = self.store.snapshot().paths(table)
        self.catch_up(job_name, table)
        return collect_sorted_rows(
            self.spark.read.parquet(
                *set(self.store.snapshot().paths(table)).difference(existing_paths)
            )
        )

    def merge(self, job, batch_df):
        """Merge and commit one batch without starting a streaming query."""
        with self.store.change() as change:
            job.merge(change, batch_df)

    def crowd(self, kind):
        """Write one activity event for each of 20 users, each with a distinct product."""
        rows = [
            (user_id, user_id, kind, user_id, timestamp_at_minute(0), LOAD_DATE)
            for user_id in range(1, 21)
        ]
        self.land("user_activity", tables.ACTIVITY_SCHEMA, rows)


def spy_on(monkeypatch, module, function_name, *columns):
    """Patch a function and return a set that records the given columns of its first argument on every call."""
    captured_rows = set()
    original = getattr(module, function_name)

    def spy(df, *args):
        captured_rows.update(collect_sorted_rows(df.select(*columns)))
        return original(df, *args)

    monkeypatch.setattr(module, function_name, spy)
    return captured_rows


@pytest.fixture
def shop(spark, tmp_path):
    return StreamingHarness(spark, tmp_path)


def test_batch_that_fails_before_commit_is_counted_once(spark, shop):
    shop.act(timestamp_at_minute(0), timestamp_at_minute(1))
    job = reports.top_engaged_users(tables.activity_stream(spark, shop.data_dir))

    def fail_after_writing(change, batch_df):
        job.merge(change, batch_df)
        raise RuntimeError("stopped")

    with pytest.raises(StreamingQueryException):
        replace(job, merge=fail_after_writing).run(shop.store.folder)
    assert collect_sorted_rows(shop.store.read(reports.TOP_USERS)) == []
    assert shop.catch_up("top-users", reports.TOP_USERS) == [(1, 1, 2)]


def test_batch_replayed_after_commit_is_counted_once(shop, tmp_path):
    shop.sell(timestamp_at_minute(0))
    shop.catch_up("hourly-revenue", reports.HOURLY_REVENUE)
    for commit_file in (tmp_path / "store/checkpoint/commits").iterdir():
        commit_file.unlink()
    shop.sell(timestamp_at_minute(29))
    assert shop.catch_up("hourly-revenue", reports.HOURLY_REVENUE) == [
        (timestamp_at_minute(-30), "Books", 2, 2, Decimal(10))
    ]


def test_checkpoint_that_does_not_match_store_is_rejected(shop):
    with shop.store.change(progress=7):
        shop.act(timestamp_at_minute(0))
    with pytest.raises(StreamingQueryException, match="holds batch 7"):
        shop.catch_up("activity-records", ingest.ACTIVITY_RECORDS)


def test_running_job_publishes_after_every_batch(spark, shop):
    shop.sell(timestamp_at_minute(0))
    job = reports.peak_purchase_hour(tables.transaction_stream(spark, shop.data_dir))
    query = job.start(shop.store.folder, every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert collect_sorted_rows(shop.store.read(reports.PEAK_HOURS)) == [
            ("Books", 23, 1)
        ]
        shop.sell(timestamp_at_minute(30))
        query.processAllAvailable()
        assert collect_sorted_rows(shop.store.read(reports.PEAK_HOURS)) == [
            ("Books", 0, 1)
        ]
    finally:
        query.stop()


def test_files_are_ingested_exactly_once_when_batch_is_replayed(spark, tmp_path):
    # The line with an invalid amount is synthetic test data.
    valid_line = "1,u1,Books,p1,1,2.50,2024-01-01 09:00:00\n"
    invalid_line = "2,u1,Books,p1,1,free\n"
    command = [
        "ingest",
        write_files(
            tmp_path / "in", {"a 1.csv": valid_line + valid_line + invalid_line}
        ),
        str(tmp_path / "store"),
    ]
    assert cli.main(command) == 0
    for commit_file in (tmp_path / "store/checkpoint/commits").iterdir():
        commit_file.unlink()
    write_files(tmp_path / "in", {"b.csv": valid_line})
    assert cli.main(command) == 0
    snapshot = TableStore(spark, str(tmp_path / "store")).snapshot()
    assert collect_sorted_rows(ingest.summarize_ingestion(snapshot)) == [
        ("a 1.csv", 2, 1, 0, 5),
        ("b.csv", 1, 0, 0, Decimal("2.5")),
    ]
    assert collect_sorted_rows(snapshot.read(ingest.QUARANTINE)) == [
        ("a 1.csv", invalid_line.strip(), "bad_revenue")
    ]


def test_file_with_old_modification_time_is_not_skipped(spark, tmp_path):
    line = "1,u1,Books,p1,1,2.50\n"
    command = [
        "ingest",
        write_files(tmp_path / "in", {"new.csv": line}),
        str(tmp_path / "store"),
    ]
    assert cli.main(command) == 0
    write_files(tmp_path / "in", {"restored.csv": line})
    os.utime(tmp_path / "in/restored.csv", (1, 1))
    assert cli.main(command) == 0
    assert (
        TableStore(spark, str(tmp_path / "store"))
        .read(ingest.INGESTED_TRANSACTIONS)
        .count()
        == 2
    )


def test_late_event_merges_sessions_across_week_boundary(shop):
    month_later = timestamp_at_minute(30 * 24 * 60)
    shop.act(timestamp_at_minute(0), timestamp_at_minute(60), month_later)
    assert len(shop.catch_up("sessions", journeys.SESSIONS)) == 3
    unaffected_paths = shop.store.snapshot().paths(journeys.SESSIONS, ["2024-02-05"])
    shop.act(timestamp_at_minute(30))
    assert shop.catch_up("sessions", journeys.SESSIONS) == [
        (1, timestamp_at_minute(0), timestamp_at_minute(60), 3),
        (1, *[month_later] * 2, 1),
    ]
    assert (
        shop.store.snapshot().paths(journeys.SESSIONS, ["2024-02-05"])
        == unaffected_paths
        != []
    )


def test_late_event_is_added_to_multi_week_session(shop):
    event_times = [timestamp_at_minute(30 * step) for step in range(20 * 48)]
    shop.act(*event_times)
    shop.catch_up("sessions", journeys.SESSIONS)
    shop.act(event_times[10 * 48])
    assert shop.catch_up("sessions", journeys.SESSIONS) == [
        (1, event_times[0], event_times[-1], len(event_times) + 1)
    ]


def test_late_cart_event_matches_purchase_and_rematches_to_earlier_one(shop):
    shop.act(timestamp_at_minute(0))
    shop.sell(timestamp_at_minute(24 * 60), sale=7)
    assert shop.catch_up("cart-outcomes", journeys.CART_OUTCOMES) == []
    shop.act(timestamp_at_minute(0), kind="AddToCart")
    assert shop.catch_up("cart-outcomes", journeys.CART_OUTCOMES) == [
        (1, 10, timestamp_at_minute(0), 7, timestamp_at_minute(24 * 60))
    ]
    shop.sell(timestamp_at_minute(45), sale=8)
    assert shop.catch_up("cart-outcomes", journeys.CART_OUTCOMES) == [
        (1, 10, timestamp_at_minute(0), 8, timestamp_at_minute(45))
    ]


def test_late_event_updates_windows_starting_in_previous_week(shop):
    shop.act(timestamp_at_minute(0), product=1)
    shop.catch_up("trending-products", trending.TRENDING_PRODUCTS)
    shop.act(timestamp_at_minute(30), timestamp_at_minute(31), product=2)
    ranking = shop.catch_up("trending-products", trending.TRENDING_PRODUCTS)
    top_products = [
        (start.day, start.hour, product_id)
        for start, rank, product_id, _ in ranking
        if rank == 1
    ]
    assert top_products == [(7, 0, 1), (7, 6, 2), (7, 12, 2), (7, 18, 2), (8, 0, 2)]
    assert len(ranking) == 8


@pytest.mark.parametrize(
    ("job", "table", "rows"),
    [
        ("trending-products", trending.TRENDING_PRODUCTS, 8),
        ("sessions", journeys.SESSIONS, 2),
    ],
)
def test_handles_min_and_max_sentinel_timestamps(spark, shop, job, table, rows):
    for _ in range(2):
        shop.act(datetime.min, datetime.max)
        stream_table(spark, job, shop.data_dir, shop.store.folder)
    assert (
        collect_sorted_rows(shop.store.read(table).select("interactions"))
        == [(2,)] * rows
    )


def test_counts_are_reassigned_when_product_category_changes(shop):
    shop.act(timestamp_at_minute(0), None)
    shop.sell(timestamp_at_minute(1))
    assert shop.catch_up("conversion", reports.CONVERSION) == [("Books", 2, 1, 0.5, 5)]
    shop.sell(None, category="Toys")
    assert shop.catch_up("conversion", reports.CONVERSION) == [("Toys", 2, 2, 1.0, 10)]


def test_refund_promotes_unchanged_product_into_top_k(shop):
    catalog_rows = [
        (product_id, product_id, "Kite", "Toys", Decimal(1), LOAD_DATE)
        for product_id in range(1, 5)
    ]
    shop.land("product_catalog", tables.CATALOG_SCHEMA, catalog_rows)
    for product_id in range(1, 5):
        shop.sell(timestamp_at_minute(0), product=product_id, revenue=product_id)
    assert [row[2] for row in shop.catch_up("top-products", reports.TOP_PRODUCTS)] == [
        4,
        3,
        2,
    ]
    shop.sell(timestamp_at_minute(1), product=4, revenue=-4)
    assert [row[2] for row in shop.catch_up("top-products", reports.TOP_PRODUCTS)] == [
        3,
        2,
        1,
    ]


class TestOneRowBatches:
    def test_sessionizes_only_affected_user(self, shop, monkeypatch):
        shop.crowd("Browse")
        shop.catch_up("sessions", journeys.SESSIONS)
        shop.act(timestamp_at_minute(5), user=7)
        recomputed_keys = spy_on(monkeypatch, journeys, "_unite", "user_id")
        written_rows = shop.written_by_next_batch("sessions", journeys.SESSIONS)
        assert (recomputed_keys, written_rows) == (
            {(7,)},
            [
                (7, timestamp_at_minute(0), timestamp_at_minute(0), -1),
                (7, timestamp_at_minute(0), timestamp_at_minute(5), 2),
            ],
        )

    def test_matches_carts_only_for_affected_user_and_product(self, shop, monkeypatch):
        shop.crowd("AddToCart")
        shop.sell(timestamp_at_minute(1), product=2)
        shop.catch_up("cart-outcomes", journeys.CART_OUTCOMES)
        shop.sell(timestamp_at_minute(2), sale=9, product=1)
        recomputed_keys = spy_on(
            monkeypatch, carts, "analyse_by_key", "user_id", "product_id"
        )
        written_rows = shop.written_by_next_batch(
            "cart-outcomes", journeys.CART_OUTCOMES
        )
        assert (recomputed_keys, written_rows) == (
            {(1, 1)},
            [(1, 1, timestamp_at_minute(0), 9, timestamp_at_minute(2))],
        )

    def test_reranks_only_affected_windows(self, shop, monkeypatch):
        shop.crowd("Browse")
        shop.act(timestamp_at_minute(-3 * 24 * 60))
        before = shop.catch_up("trending-products", trending.TRENDING_PRODUCTS)
        shop.act(timestamp_at_minute(1), product=20)
        ranked_keys = spy_on(
            monkeypatch, trending, "top_k_per_group", "period_start", "product_id"
        )
        after = shop.catch_up("trending-products", trending.TRENDING_PRODUCTS)
        assert {(start.day, product_id) for start, product_id in ranked_keys} == {
            (7, product_id) for product_id in [*range(1, 11), 20]
        }
        assert after[:4] == before[:4]
        assert [row[2] for row in after[4:]] == [20, *range(1, 10)] * 4

    def test_deduplicates_only_against_records_with_matching_id(self, shop):
        shop.crowd("Browse")
        shop.catch_up("activity-records", ingest.ACTIVITY_RECORDS)
        shop.act(timestamp_at_minute(0), product=1)
        batch_df = make_df(shop.spark, "log_id long", [(1,)])
        assert (
            shop.store.snapshot()
            .read_matching(ingest.ACTIVITY_RECORDS, batch_df, ["log_id"])
            .count()
            == 1
        )
        assert len(shop.catch_up("activity-records", ingest.ACTIVITY_RECORDS)) == 20

    def test_updates_category_totals_only_for_affected_product(self, shop, monkeypatch):
        shop.crowd("Browse")
        shop.sell(timestamp_at_minute(0), product=None)
        shop.catch_up("conversion", reports.CONVERSION)
        shop.sell(timestamp_at_minute(0), product=3)
        recomputed_keys = spy_on(
            monkeypatch, conversion, "funnel_from_tallies", "product_id"
        )
        written_rows = shop.written_by_next_batch("conversion", reports.PRODUCT_FUNNEL)
        assert (recomputed_keys, written_rows) == ({(3,)}, [(3, "Books", 0, 1, 5)])
        assert collect_sorted_rows(shop.store.read(reports.CONVERSION)) == [
            ("", 19, 0, 0.0, 0),
            ("Books", 1, 2, 2.0, 10),
        ]

    def test_reranks_only_affected_product_and_current_top_k(self, shop, monkeypatch):
        shop.land(
            "product_catalog",
            tables.CATALOG_SCHEMA,
            [(n, n, "", "Toys", Decimal(1), LOAD_DATE) for n in range(9)],
        )
        sales = [(n, 1, "", n, 1, Decimal(n), None, LOAD_DATE) for n in range(9)]
        shop.land("shop_transactions", tables.TRANSACTION_SCHEMA, sales)
        shop.catch_up("top-products", reports.TOP_PRODUCTS)
        shop.sell(None, product=2, revenue=5)
        ranked_keys = spy_on(monkeypatch, revenue, "rank_products", "product_id")
        assert [
            row[2] for row in shop.catch_up("top-products", reports.TOP_PRODUCTS)
        ] == [8, 2, 7]
        assert ranked_keys == {(2,), (6,), (7,), (8,)}


def test_backlog_is_committed_in_multiple_batches(spark, shop):
    for minute in range(3):
        shop.act(timestamp_at_minute(minute))
    assert (
        cli.main(
            [
                "stream",
                "top-users",
                shop.data_dir,
                shop.store.folder,
                "--batch-bytes",
                "1",
            ]
        )
        == 0
    )
    assert shop.store.snapshot().progress >= 2
    assert collect_sorted_rows(shop.store.read(reports.TOP_USERS)) == [(1, 1, 3)]


def test_ingested_batch_is_read_once(spark, shop):
    batch_df, lines_read = with_read_counter(
        make_df(spark, "file_name string, line string", [("a", "1,u1,Books,p1,1,2.50")])
    )
    with shop.store.change() as change:
        ingest.transaction_file_ingest(batch_df).merge(change, batch_df)
    assert lines_read.value == 1


class TestActivityRecords:
    @pytest.fixture(params=["spark", "large_scale_spark"])
    def shop(self, request, tmp_path):
        return StreamingHarness(request.getfixturevalue(request.param), tmp_path)

    @staticmethod
    def deliver(shop, records):
        """Merge the records as one batch and return how many rows were read from it."""
        batch_df, rows_read = with_read_counter(
            make_df(shop.spark, ingest.ACTIVITY_RECORDS.schema, records)
        )
        shop.merge(ingest.activity_dedup(batch_df), batch_df)
        return rows_read.value

    def test_first_batch_is_read_once_and_later_batches_at_most_for_bounds_ids_and_records(
        self, shop
    ):
        assert self.deliver(shop, [(1, 1, "Browse", 10, timestamp_at_minute(0))]) == 1
        assert self.deliver(shop, [(1, 2, "Browse", 10, timestamp_at_minute(0))]) <= 3

    def test_handles_nulls_duplicate_ids_and_empty_batches(self, shop):
        complete_row = (5, 1, "Browse", 10, timestamp_at_minute(0))
        rows_with_nulls = [
            (*complete_row[:index], None, *complete_row[index + 1 :])
            for index in range(5)
        ]
        null_id_rows = [rows_with_nulls[0], (None,) * 5]
        extreme_id_rows = [
            (-(2**63), 1, "Browse", 10, timestamp_at_minute(60)),
            (2**63 - 1, 1, "Browse", 10, None),
        ]
        initial_rows = [
            complete_row,
            complete_row,
            *rows_with_nulls,
            *null_id_rows,
            *extreme_id_rows,
        ]
        near_duplicates = [
            (0, *complete_row[1:]),
            (5, 0, *complete_row[2:]),
            (5, 1, "", *complete_row[3:]),
            (5, 1, "browse", *complete_row[3:]),
        ]
        for records in (
            [],
            initial_rows,
            [],
            null_id_rows,
            initial_rows + near_duplicates + near_duplicates,
        ):
            self.deliver(shop, records)
        assert collect_sorted_rows(
            shop.store.read(ingest.ACTIVITY_RECORDS)
        ) == sort_rows({*initial_rows, *near_duplicates})


class TestCartOutcomes:
    @pytest.fixture(params=["spark", "large_scale_spark"])
    def shop(self, request, tmp_path):
        return StreamingHarness(request.getfixturevalue(request.param), tmp_path)

    @staticmethod
    def deliver(shop, cart_events, sales):
        """Merge add-to-cart events and sales as one batch and return how many rows were read from each."""
        cart_events_df = make_df(
            shop.spark,
            "user_id long, product_id long, activity_ts timestamp_ntz",
            cart_events,
        )
        activity_df, cart_events_read = with_read_counter(
            cart_events_df.selectExpr("*", "'AddToCart' AS activity_type")
        )
        sales_schema = "user_id long, product_id long, transaction_id long, transaction_ts timestamp_ntz"
        transactions_df, sales_read = with_read_counter(
            make_df(shop.spark, sales_schema, sales)
        )
        job = journeys.cart_outcomes(activity_df, transactions_df)
        shop.merge(job, job.stream)
        return cart_events_read.value, sales_read.value

    def test_both_batch_inputs_are_read_once(self, shop):
        for batch_index in range(2):
            assert self.deliver(
                shop,
                [(1, 10, timestamp_at_minute(batch_index))],
                [(1, 10, batch_index, timestamp_at_minute(5))],
            ) == (1, 1)

    def test_handles_nulls_duplicate_ids_and_empty_batches(self, shop):
        converted_cart = (1, 10, timestamp_at_minute(0))
        abandoned_cart = (2, 10, timestamp_at_minute(0))
        cart_events = [
            converted_cart,
            converted_cart,
            abandoned_cart,
            (None, 10, timestamp_at_minute(0)),
            (1, None, timestamp_at_minute(0)),
            (1, 10, None),
        ]
        sales = [
            *[(1, 10, 7, timestamp_at_minute(50))] * 2,
            (None, 10, 1, timestamp_at_minute(1)),
            (1, None, 2, timestamp_at_minute(1)),
            (2, 10, 3, None),
        ]
        for batch in (
            ([], []),
            (cart_events, sales),
            ([], []),
            (cart_events, [*sales, (1, 10, 7, timestamp_at_minute(40))]),
        ):
            self.deliver(shop, *batch)
        expected_rows = [
            (*converted_cart, 7, timestamp_at_minute(40)),
            (*abandoned_cart, None, None),
        ]
        assert (
            collect_sorted_rows(shop.store.read(journeys.CART_OUTCOMES))
            == expected_rows
        )
        written_df = shop.spark.read.parquet(
            *shop.store.snapshot().paths(journeys.CART_OUTCOMES)
        )
        assert collect_sorted_rows(written_df) == sort_rows(
            [*expected_rows, (*converted_cart, 7, timestamp_at_minute(50))]
        )


@pytest.mark.parametrize("name", STREAMING_TABLES)
def test_every_streaming_table_uses_streaming_sources(spark, small_shop, name):
    build_job, sources = STREAMING_TABLES[name]
    assert build_job(
        *(source(spark, small_shop) for source in sources)
    ).stream.isStreaming

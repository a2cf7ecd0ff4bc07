"""Test every analysis on small edge-case inputs against hand-calculated results."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tallycart.operators import queries
from tallycart.queries import QUERIES
from tests.shops import write_shop_dataset
from tests.support import assert_same_rows, collect_sorted_rows

# A Monday.
BASE_TIME = datetime(2024, 1, 1)
ONE_MICROSECOND = timedelta(microseconds=1)
JANUARY, FEBRUARY, MARCH, APRIL = (date(2024, month, 1) for month in range(1, 5))

CASES = {}


def timestamp_at(**offset):
    return BASE_TIME + timedelta(**offset)


def day(number):
    return timestamp_at(days=number).date()


def act(user=1, product=1, time=BASE_TIME, kind="Browse", log=1, loaded=0):
    return "user_activity", (log, user, kind, product, time, day(loaded))


def make_cart_event(user=1, product=1, time=BASE_TIME):
    return act(user, product, time, "AddToCart")


def make_transaction(
    user=1,
    product=1,
    time=BASE_TIME,
    revenue=10,
    category="A",
    units=1,
    number=1,
    loaded=0,
):
    revenue = None if revenue is None else Decimal(revenue)
    return "shop_transactions", (
        number,
        user,
        category,
        product,
        units,
        revenue,
        time,
        day(loaded),
    )


def entry(product=1, category="A", price=5, number=None, name="n", loaded=0):
    return "product_catalog", (
        number or product,
        product,
        name,
        category,
        Decimal(price),
        day(loaded),
    )


def register_case(query, input_rows, expected_rows):
    CASES[query.__name__] = input_rows, expected_rows


register_case(
    queries.user_activity_counts,
    [act(), act(), act(None, None, None, None)],
    [(1, 2), (None, 1)],
)
register_case(
    queries.top_engaged_users,
    [act(None), act(20), *(act(user) for user in range(10, 21))],
    [(1, 20, 2), *((rank, rank + 8, 1) for rank in range(2, 11))],
)
register_case(
    queries.top_engagement_levels,
    [*[act(None)] * 2, act(7), act(3)],
    [(1, None, 2), (2, 3, 1)],
)
register_case(
    queries.top_users_per_category,
    [
        entry(1, "old"),
        entry(1, "A", number=9),
        act(None),
        act(5, None),
        act(5, 2),
        *map(act, range(1, 12)),
    ],
    [("", 1, 5, 2), *(("A", user, user, 1) for user in range(1, 11))],
)
register_case(
    queries.weekly_engagement_leaders,
    [
        *map(act, range(1, 12)),
        act(12, time=timestamp_at(weeks=1) - ONE_MICROSECOND),
        act(12, time=timestamp_at(weeks=1)),
        act(12, time=timestamp_at(weeks=3)),
    ],
    [
        *((day(0), user, user, 1, None) for user in range(1, 11)),
        (day(7), 1, 12, 1, 12),
        (day(21), 1, 12, 1, None),
    ],
)
register_case(
    queries.engagement_distribution,
    [act(1), act(2), *[act(3)] * 3, act(None)],
    [(1, 2, 1.0, 1.0), (3, 1, 1 / 3, 0.6)],
)
register_case(
    queries.user_peak_rates,
    [
        act(1),
        act(1),
        act(1, time=timestamp_at(seconds=60), log=2),
        act(2),
        act(2, time=timestamp_at(seconds=60) - ONE_MICROSECOND, log=2),
    ],
    [(1, 2, 1, BASE_TIME), (2, 2, 2, timestamp_at(seconds=60) - ONE_MICROSECOND)],
)

FUNNEL_ROWS = [
    act(),
    act(product=None),
    act(product=2),
    make_transaction(category="B"),
    make_transaction(revenue=-4, category="a"),
]
FUNNEL_ROWS += [
    make_transaction(product=2, revenue=None),
    make_transaction(product=3, category="C"),
]
register_case(
    queries.product_funnel,
    FUNNEL_ROWS,
    [(1, "a", 1, 2, 6), (2, "", 1, 0, 0), (3, "C", 0, 1, 10), (None, "", 1, 0, 0)],
)
register_case(
    queries.category_conversion,
    FUNNEL_ROWS,
    [("", 2, 0, 0.0, 0), ("C", 0, 1, 0.0, 10), ("a", 1, 2, 2.0, 6)],
)
register_case(
    queries.daily_category_conversion,
    [
        make_transaction(),
        act(time=timestamp_at(days=6)),
        act(time=timestamp_at(days=7)),
        act(time=None),
    ],
    [
        ("A", day(0), 0, 1, 0.0, 0.0),
        ("A", day(6), 1, 0, 0.0, 1.0),
        ("A", day(7), 1, 0, 0.0, 0.0),
    ],
)
register_case(
    queries.category_step_funnel,
    [
        act(1),
        make_cart_event(1),
        make_transaction(1, revenue=None),
        act(2),
        make_cart_event(2),
        make_transaction(2, time=BASE_TIME - ONE_MICROSECOND),
    ]
    + [
        act(3),
        make_cart_event(3, time=BASE_TIME - ONE_MICROSECOND),
        make_transaction(3),
        act(4),
        make_cart_event(5),
    ],
    [("", 4, 2, 1, 0.5, 0.5)],
)

HOURLY_SALES_ROWS = [
    make_transaction(time=timestamp_at(hours=10) - ONE_MICROSECOND, revenue=None),
    make_transaction(time=timestamp_at(hours=10)),
    make_transaction(time=None),
    make_transaction(category=None),
]
register_case(
    queries.category_hour_counts,
    HOURLY_SALES_ROWS,
    [("", 0, 1), ("A", 9, 1), ("A", 10, 1)],
)
register_case(queries.peak_purchase_hour, HOURLY_SALES_ROWS, [("", 0, 1), ("A", 9, 1)])
register_case(
    queries.weekday_hour_heatmap,
    [
        make_transaction(),
        make_transaction(time=BASE_TIME - ONE_MICROSECOND, revenue=None),
    ],
    [
        ("A", 1, 0, 1, 10, 0.5),
        *(("A", 1 + n // 24, n % 24, 0, 0, 0.0) for n in range(1, 167)),
        ("A", 7, 23, 1, 0, 0.5),
    ],
)

register_case(
    queries.latest_products,
    [entry(loaded=5), entry(1, None, 7, number=2, name=None)],
    [(1, 2, "", "", 7)],
)
register_case(
    queries.product_revenue,
    [
        make_transaction(units=9),
        make_transaction(revenue=-3),
        make_transaction(revenue=None),
        make_transaction(product=None, revenue=0),
    ],
    [(1, 2, 7, 3.5), (None, 1, 0, 0.0)],
)
register_case(
    queries.enrich_products,
    [
        entry(),
        entry(1, "B", number=8),
        entry(2),
        make_transaction(revenue=-1),
        make_transaction(product=3),
    ],
    [(1, "n", "B", 5, -1)],
)

RANKING_ROWS = [
    *map(entry, range(1, 5)),
    *(make_transaction(product=product) for product in (1, 2, 3, 4, 9)),
    make_transaction(product=4, revenue=2),
]
register_case(
    queries.top_products_per_category,
    RANKING_ROWS,
    [("A", 1, 4, "n", 12, 5), ("A", 2, 1, "n", 10, 5), ("A", 3, 2, "n", 10, 5)],
)
register_case(
    queries.top_products_by_average,
    RANKING_ROWS,
    [("A", product, product, "n", 1, 10.0) for product in (1, 2, 3)],
)
register_case(
    queries.monthly_top_products,
    [
        *RANKING_ROWS,
        make_transaction(product=3, time=timestamp_at(days=31), revenue=1),
        make_transaction(product=3, time=timestamp_at(days=91), revenue=2),
    ],
    [
        (JANUARY, "A", 1, 4, 12, None),
        (JANUARY, "A", 2, 1, 10, None),
        (JANUARY, "A", 3, 2, 10, None),
    ]
    + [(FEBRUARY, "A", 1, 3, 1, 10), (APRIL, "A", 1, 3, 2, None)],
)
register_case(
    queries.revenue_subtotals,
    [
        make_transaction(units=2),
        make_transaction(category=None, units=None),
        make_transaction(None, revenue=-1, units=-1),
        make_transaction(time=None),
    ],
    [
        ("category_month", "A", JANUARY, 2, 1, 1, 9),
        ("category_month", "", JANUARY, 1, 0, 1, 10),
    ]
    + [("category", "A", None, 2, 1, 1, 9), ("category", "", None, 1, 0, 1, 10)]
    + [("month", None, JANUARY, 3, 1, 1, 19), ("total", None, None, 3, 1, 1, 19)],
)
register_case(
    queries.product_abc_classes,
    [
        make_transaction(product=product, revenue=revenue)
        for product, revenue in enumerate([79, *[1] * 21, 0, -5])
    ],
    [
        (n, 1 if n else 79, n + 1, (79 + n) / 100, abc_class)
        for n, abc_class in enumerate("AA" + "B" * 15 + "C" * 5)
    ],
)
register_case(
    queries.category_scorecard,
    [
        act(),
        act(),
        make_transaction(time=timestamp_at(hours=3)),
        make_transaction(category="H", revenue=None),
        entry(1, "L"),
    ],
    [
        ("A", 0.5, 10, 3, None, None),
        ("H", None, None, 0, None, None),
        ("L", None, None, None, 1, 10),
    ],
)

register_case(
    queries.load_quality_profile,
    [
        act(),
        act(),
        act(None, None, loaded=2),
        act(log=2, time=None, loaded=2),
        make_transaction(time=timestamp_at(days=1)),
    ],
    [
        ("user_activity", day(0), 2, 1, 1, 0, 0, 0, 0, 0),
        ("user_activity", day(2), 2, 1, 1, 1, 1, 1, 1, 2),
    ]
    + [("shop_transactions", day(0), 1, 1, 0, 0, 0, 0, 0, -1)],
)
register_case(
    queries.catalog_coverage_audit,
    [
        entry(1),
        make_transaction(),
        make_transaction(category="a"),
        act(product=2),
        entry(3, None),
        make_transaction(product=3, category=""),
    ],
    [(1, "split_category", 0, 2, 20), (1, "category_mismatch", 0, 2, 20)]
    + [(2, "unlisted", 1, 0, 0), (2, "unsold", 1, 0, 0)],
)
register_case(
    queries.purchase_log_reconciliation,
    [
        act(1, kind="Purchase", time=BASE_TIME - ONE_MICROSECOND),
        make_transaction(1),
        *(act(2, kind="Purchase", log=log_id) for log_id in (1, 2, 2)),
    ]
    + [
        make_transaction(3, number=2),
        make_transaction(2, number=2, loaded=1),
        act(4, kind="Purchase"),
        make_transaction(4, number=3),
    ],
    [(1, 1, day(-1), 1, 0, "log_only"), (1, 1, day(0), 0, 1, "transaction_only")]
    + [(2, 1, day(0), 2, 1, "count_differs")],
)
register_case(
    queries.list_price_gap,
    [entry(price=5), entry(price=6, number=2), entry(price=9, number=3, loaded=1)]
    + [make_transaction(time=timestamp_at(days=1) - ONE_MICROSECOND, units=2)]
    + [
        make_transaction(time=timestamp_at(days=1), number=2),
        make_transaction(time=BASE_TIME - ONE_MICROSECOND, number=3),
        make_transaction(units=None, number=4),
    ],
    [
        (1, 1, 10, 6, 12, 2),
        (2, 1, 10, 9, 9, -1),
        (3, 1, 10, None, None, None),
        (4, 1, 10, 6, None, None),
    ],
)
register_case(
    queries.revenue_outliers,
    [
        make_transaction(revenue=revenue, number=transaction_id)
        for transaction_id, revenue in enumerate([0, -1, 1, 1, 2, 3, 20, "20.01"])
    ],
    [(7, 1, 1, Decimal("20.01"), 2, 10.005)],
)

register_case(
    queries.user_profiles,
    [
        act(),
        make_cart_event(time=timestamp_at(days=1)),
        act(product=None, kind="browse", time=None),
        make_transaction(2, time=None),
    ]
    + [
        make_transaction(time=timestamp_at(hours=7), category="B"),
        make_transaction(time=timestamp_at(hours=8)),
        make_transaction(3, revenue=None),
        act(None),
    ],
    [
        (1, 3, 1, 1, 1, 2, 20, timestamp_at(days=1), 7, "A"),
        (2, 0, 0, 0, 0, 1, 10, None, None, "A"),
    ],
)
register_case(
    queries.rfm_scores,
    [
        make_transaction(
            user,
            time=timestamp_at(days=user),
            revenue=min(user, 4),
            number=user,
            loaded=1,
        )
        for user in range(1, 6)
    ]
    + [make_transaction(9, number=1), make_transaction(1, revenue=0, number=6)],
    [
        (1, day(1), 2, 1, 1, 5, 1),
        *((n, day(n), 1, min(n, 4), n, 1, min(n, 4)) for n in range(2, 6)),
    ],
)
register_case(
    queries.repeat_purchase_gaps,
    [
        *(
            make_transaction(time=timestamp_at(days=n * (n + 1) // 2))
            for n in range(11)
        ),
        make_transaction(time=timestamp_at(hours=5)),
        make_transaction(2),
        make_transaction(category=None),
    ],
    [("A", 2, 1, 10, 5, 9), ("", 1, 0, 0, None, None)],
)
register_case(
    queries.rolling_active_users,
    [
        act(1),
        *(act(2, time=timestamp_at(days=day_offset)) for day_offset in (6, 7, 27, 28)),
    ],
    [
        (day(0), 1, 1, 1, 1),
        (day(6), 1, 1, 2, 2),
        (day(7), 0, 1, 1, 2),
        (day(27), 0, 1, 1, 2),
        (day(28), 0, 1, 1, 1),
    ],
)
register_case(
    queries.weekly_cohort_retention,
    [
        act(1),
        act(2, time=timestamp_at(weeks=1) - ONE_MICROSECOND),
        act(2, time=timestamp_at(weeks=1)),
        make_transaction(1, time=timestamp_at(weeks=3), revenue=None),
    ]
    + [make_transaction(2, time=BASE_TIME - ONE_MICROSECOND), make_transaction(3)],
    [(day(0), 0, 2, 2, 0, 1.0), (day(0), 1, 2, 1, 0, 0.5), (day(0), 3, 2, 0, 1, 0.0)],
)

register_case(
    queries.user_sessions,
    [
        act(product=None),
        make_cart_event(product=8, time=timestamp_at(minutes=30)),
        act(1, 7, timestamp_at(minutes=30), "Purchase"),
    ]
    + [act(product=None, time=timestamp_at(hours=1) + ONE_MICROSECOND)] * 2,
    [
        (1, 1, BASE_TIME, timestamp_at(minutes=30), 3, 2, 1, 1, 7),
        (1, 2, *[timestamp_at(hours=1) + ONE_MICROSECOND] * 2, 2, 0, 0, 0, None),
    ],
)
register_case(
    queries.cart_abandonment,
    [
        entry(),
        make_cart_event(1),
        make_cart_event(1),
        make_transaction(1, time=timestamp_at(hours=24)),
        make_cart_event(1, time=BASE_TIME - ONE_MICROSECOND),
        make_cart_event(1, time=BASE_TIME + ONE_MICROSECOND),
    ]
    + [
        make_cart_event(2),
        make_transaction(2, revenue=None),
        make_cart_event(3, 2),
        make_transaction(3, 2, BASE_TIME - ONE_MICROSECOND),
    ],
    [(1, 3, 1, 1 / 3, 5), (2, 1, 1, 1.0, None)],
)
register_case(
    queries.last_touch_attribution,
    [
        act(log=5),
        act(log=5),
        act(log=4),
        act(time=timestamp_at(seconds=2), log=6),
        make_transaction(time=timestamp_at(seconds=2) - ONE_MICROSECOND),
    ]
    + [
        make_transaction(time=timestamp_at(seconds=2), number=2),
        act(None),
        make_transaction(None, number=3),
    ],
    [
        (1, 10, 2, 5, BASE_TIME, 1),
        (2, 10, 3, 6, timestamp_at(seconds=2), 0),
        (3, 10, 0, None, None, None),
    ],
)
register_case(
    queries.next_viewed_products,
    [
        row
        for user in range(2, 6)
        for row in (act(user), act(user, user, timestamp_at(minutes=30)))
    ]
    + [
        make_cart_event(2, 9, timestamp_at(minutes=1)),
        act(6),
        act(6, 5, timestamp_at(minutes=30) + ONE_MICROSECOND),
    ],
    [(1, 1, 2, 1, 0.25), (1, 2, 3, 1, 0.25), (1, 3, 4, 1, 0.25)],
)
register_case(
    queries.bought_together,
    [
        make_transaction(1, 1),
        make_transaction(1, 1),
        make_transaction(1, 2, timestamp_at(days=1) - ONE_MICROSECOND),
        make_transaction(2, 1),
        make_transaction(2, 2),
        make_transaction(2, 3),
    ]
    + [make_transaction(3, 1), make_transaction(3, 3, timestamp_at(days=1))],
    [(1, 2, 2, 2 / 3, 1.0, 4 / 3)],
)
register_case(
    queries.frequent_product_sets,
    [
        make_transaction(user, item)
        for user, basket in enumerate([[2, 9, 10, 4]] * 2 + [[2, 9, 10], [2, 4]])
        for item in basket
    ],
    [
        ("2,9", 2, 3, False),
        ("2,10", 2, 3, False),
        ("9,10", 2, 3, False),
        ("2,4", 2, 3, True),
        ("2,9,10", 3, 3, True),
    ],
)

register_case(
    queries.revenue_change_bridge,
    [
        make_transaction(revenue="0.05", units=2),
        make_transaction(time=timestamp_at(days=31), revenue=1),
        make_transaction(product=2),
        make_transaction(units=-1, revenue=-3),
    ]
    + [
        make_transaction(product=3, time=timestamp_at(days=31), revenue=7),
        make_transaction(time=timestamp_at(days=91), category="B", units=None),
    ],
    [(FEBRUARY, "A", Decimal("7.05"), 8, 7, 10, Decimal("-0.03"), Decimal("0.98"), 3)]
    + [(MARCH, "A", 8, 0, 0, 8, 0, 0, 0), (APRIL, "B", 0, 10, 0, 0, 0, 0, 10)],
)
register_case(
    queries.price_change_impact,
    [
        entry(number=1, loaded=-30),
        entry(number=2, loaded=-3),
        entry(price=9, number=3),
        entry(price=6, number=4),
    ]
    + [entry(price=7, number=5, loaded=2)]
    + [
        act(time=time)
        for time in (
            timestamp_at(days=-14) - ONE_MICROSECOND,
            timestamp_at(days=-14),
            BASE_TIME,
            timestamp_at(days=16) - ONE_MICROSECOND,
            timestamp_at(days=16),
        )
    ]
    + [
        make_transaction(time=BASE_TIME - ONE_MICROSECOND),
        make_transaction(time=timestamp_at(days=2), revenue=None),
    ],
    [
        (1, day(0), 5, 6, 14, 2, 1, 1, 1, 0, 10, 0, 1.0, 0.0),
        (1, day(2), 6, 7, 2, 14, 1, 1, 0, 0, 0, 0, 0.0, 0.0),
    ],
)
register_case(
    queries.sales_anomaly_days,
    [
        make_transaction(category=category, time=timestamp_at(weeks=week))
        for category in "A" * 10 + "B" * 9
        for week in (0, 2, 4)
    ]
    + [make_transaction(category="C", time=timestamp_at(weeks=5))] * 3
    + [make_transaction(category=None, time=timestamp_at(weeks=5), revenue=None)] * 4,
    [("A", day(35), 0, 10, -10 / 11**0.5, "drop"), ("", day(35), 4, 0, 4.0, "spike")],
)


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Yield a future per selected case, keyed by query name. The Spark jobs are small, so they run concurrently."""
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is test_edge_cases
    ]

    def run_case(name, data_dir):
        input_rows, _ = CASES[name]
        tables = {
            table: [row for row_table, row in input_rows if row_table == table]
            for table, _ in input_rows
        }
        return collect_sorted_rows(
            QUERIES[name](spark, write_shop_dataset(data_dir, **tables))
        )

    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(run_case, name, tmp_path_factory.mktemp(name))
        for name in query_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_edge_cases(results, name):
    assert_same_rows(results[name].result(), CASES[name][1])


def test_every_analysis_has_a_case():
    assert CASES.keys() == {
        name for name, query in QUERIES.items() if query.__module__ == queries.__name__
    }

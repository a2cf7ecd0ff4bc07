"""Small test datasets. All rows, including the malformed lines, are synthetic."""

from __future__ import annotations

import json
import random
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_ID = pa.int64()
_TEXT = pa.string()
_TIME = pa.timestamp("us")
_DAY = pa.date32()
_MONEY = pa.decimal128(18, 2)
_LINE_SCHEMA = {"line_id": _ID, "file_name": _TEXT, "line": _TEXT}
SCHEMAS = {
    "user_activity": {
        "log_id": _ID,
        "user_id": _ID,
        "activity_type": _TEXT,
        "product_id": _ID,
        "activity_ts": _TIME,
        "load_day": _DAY,
    },
    "shop_transactions": {
        "transaction_id": _ID,
        "user_id": _ID,
        "category": _TEXT,
        "product_id": _ID,
        "quantity": pa.int32(),
        "revenue": _MONEY,
        "transaction_ts": _TIME,
        "load_day": _DAY,
    },
    "product_catalog": {
        "entry_no": _ID,
        "product_id": _ID,
        "product_name": _TEXT,
        "category": _TEXT,
        "price": _MONEY,
        "load_day": _DAY,
    },
    "activity_lines": _LINE_SCHEMA,
    "transaction_lines": _LINE_SCHEMA,
    "catalog_lines": _LINE_SCHEMA,
    "catalog_upload_lines": _LINE_SCHEMA,
    "ranking_lines": _LINE_SCHEMA,
}

# Cover week and month boundaries and the daylight saving time gap in New York.
_BASE_TIMESTAMPS = [
    datetime(2023, 12, 31, 23, 30),
    datetime(2024, 2, 29, 23, 30),
    datetime(2024, 3, 3, 23, 45),
    datetime(2024, 3, 9, 2, 30),
    datetime(2024, 3, 10, 1, 30),
    datetime(2024, 3, 20, 12),
    datetime(2024, 4, 2, 6),
    datetime(2024, 4, 20, 18),
]
# Event gaps at and just past the burst window, session timeout and cart expiry thresholds.
_GAP_SECONDS = [0, 0, 0.5, 59, 60, 61, 1800, 1800.000001, 3600, 5400, 86_400, 86_401]
_TEXTS = [
    "Books",
    "Books",
    "books",
    " Books",
    "Home, Garden",
    'The "Best"',
    "A:\r\tB",
    "～",
    "\U0001f600",
    "",
]
_ACTIVITY_TYPES = [
    *["Browse"] * 6,
    "AddToCart",
    "AddToCart",
    "Purchase",
    "Purchase",
    "browse",
    "",
    None,
]
_REVENUES = [
    "0.10",
    "0.20",
    "5.00",
    "5.00",
    "5.00",
    "-5.00",
    "0.00",
    "50.00",
    "50.01",
    "900000000000.99",
]
_GOOD_AMOUNTS = [
    "5",
    "5.00",
    " 7.5 ",
    "+.125",
    "-0.005",
    "1e2",
    "2.5E-1",
    "3.",
    "9999999999999999.99",
]
_BAD_AMOUNTS = ["", "NaN", "inf", "$5", "1,299.00", "1e17", "5d", "٥"]
_TIMES = [
    "2024-03-10 02:30:00",
    "2024-01-01 00:00:00",
    "2024-02-29 23:59:59",
    "2024-01-02 09:10:11",
]
_BAD_TIMES = [
    "2024-02-30 10:00:00",
    "2024-01-01 24:00:00",
    "2024-01-01",
    " " + _TIMES[0],
    "2024-01-01T10:00:00",
    "",
]
_TEXT_IDS = ["7", "7", "7", "007", " 7", "10", "9", "", "a,b", "1", "2", "3", "4", "5"]


def write_shop_dataset(data_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write one Parquet file per table and return the directory path. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, columns in SCHEMAS.items():
        records = [dict(zip(columns, row, strict=True)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(columns)),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def make_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate tables with many nulls, ties, duplicates, corrections, boundary timestamps and user and product skew."""
    row_generator = _EdgeCaseRowGenerator(seed)
    line_generator = _EdgeCaseLineGenerator(seed)
    file_names = ["a.csv", "B.csv", "week 1+2.csv", "007"]
    upload_names = [f"upload-{i}.csv" for i in range(12)]
    return {
        "user_activity": row_generator.deliveries(1200, row_generator.activity),
        "shop_transactions": row_generator.deliveries(300, row_generator.transaction),
        "product_catalog": [
            row_generator.catalog_entry(entry_no)
            for entry_no in row_generator.sample(range(1000), 70)
        ],
        "activity_lines": line_generator.archive(
            file_names, 300, "LogID,UserID", line_generator.activity
        ),
        "transaction_lines": line_generator.archive(
            file_names, 300, '"TransactionID",UserID', line_generator.transaction
        ),
        "catalog_lines": line_generator.archive(
            file_names, 40, "ProductID", line_generator.product
        ),
        "catalog_upload_lines": line_generator.archive(
            upload_names, 50, "ProductID,ProductName", line_generator.upload
        ),
        "ranking_lines": line_generator.archive(
            ["part-00000", "part-10", "part-9", "old-part-00000"],
            120,
            "",
            line_generator.ranking,
        ),
    }


class _EdgeCaseRowGenerator(random.Random):
    def deliveries(self, count: int, make_values: Callable[[], tuple]) -> list[tuple]:
        """Generate rows with repeated IDs: duplicates on any load day, or updates on a different load day."""
        rows_by_key = {}
        for _ in range(count):
            row_id = self.randrange(3 * count)
            values = make_values()
            for load_day in [self.day() for _ in range(self.choice([1, 1, 1, 2]))]:
                rows_by_key[row_id, load_day] = (row_id, *values, load_day)
        distinct_rows = list(rows_by_key.values())
        return [
            *distinct_rows,
            *self.choices(distinct_rows, k=count // 10),
            *[distinct_rows[0]] * (count // 10),
        ]

    def activity(self) -> tuple:
        return self.user(), self.choice(_ACTIVITY_TYPES), self.product(), self.time()

    def transaction(self) -> tuple:
        quantity = self.choice([1, 2, -1, 2**31 - 1, None])
        revenue = self.choice([*map(Decimal, _REVENUES), None])
        return (
            self.user(),
            self.choice([*_TEXTS, None]),
            self.product(),
            quantity,
            revenue,
            self.time(),
        )

    def catalog_entry(self, entry_no: int) -> tuple:
        name = self.choice(["Kite", "", None])
        category = self.choice([*_TEXTS, None])
        return (
            entry_no,
            self.randrange(3, 20),
            name,
            category,
            Decimal(self.choice([5, 50])),
            self.day(),
        )

    def user(self) -> int | None:
        return self.choice([1] * 8 + [None, -3, *range(2, 16)])

    def product(self) -> int | None:
        return self.choice([10] * 8 + [None, -2, *range(1, 17)])

    def time(self) -> datetime | None:
        return (
            self.choice(_BASE_TIMESTAMPS) + timedelta(seconds=self.choice(_GAP_SECONDS))
            if self.random() > 0.04
            else None
        )

    def day(self) -> date:
        return self.choice(_BASE_TIMESTAMPS).date() + timedelta(
            days=self.choice([0, 0, 1, 20])
        )


class _EdgeCaseLineGenerator(random.Random):
    def archive(
        self,
        file_names: list[str],
        count: int,
        header: str,
        make_line: Callable[[], str],
    ) -> list[tuple]:
        line_ids = self.sample(range(10 * count), count)
        return [
            (
                line_id,
                self.choice(file_names),
                header if self.random() < 0.05 else make_line(),
            )
            for line_id in line_ids
        ]

    def activity(self) -> str:
        user_id = self.choice(_TEXT_IDS)
        product_id = self.choice([*_TEXT_IDS, "unsold"])
        return self.damaged(
            [
                "1",
                user_id,
                self.choice(_ACTIVITY_TYPES) or "",
                product_id,
                self.choice(_TIMES * 3 + _BAD_TIMES),
            ]
        )

    def transaction(self) -> str:
        user_id, product_id = self.choices(_TEXT_IDS, k=2)
        quantity = self.choice(["1", " -2 ", "1.5", "3000000000", ""])
        revenue = self.choice(_GOOD_AMOUNTS * 3 + _BAD_AMOUNTS)
        timestamp = self.choice(_TIMES * 3 + _BAD_TIMES)
        return self.damaged(
            [
                "1",
                user_id,
                self.choice(_TEXTS),
                product_id,
                quantity,
                revenue,
                timestamp,
            ]
        )

    def product(
        self,
        product_ids: Sequence[str] = _TEXT_IDS[:-1],
        prices: Sequence[str] = _GOOD_AMOUNTS,
    ) -> str:
        name = self.choice(["Kite", "", " back\\slash "])
        return self.csv(
            [self.choice(product_ids), name, self.choice(_TEXTS), self.choice(prices)]
        )

    def upload(self) -> str:
        return self.product([*_TEXT_IDS[5:], "new"], _GOOD_AMOUNTS * 6 + _BAD_AMOUNTS)

    def ranking(self) -> str:
        category, name = self.choices(_TEXTS, k=2)
        total = self.choice([1, 0.30000000000000004, -2.125, 1e3])
        valid_line = f"{json.dumps(category)}\t{json.dumps([name, total, 2.5])}"
        invalid_lines = [
            f'"X"\t{entry}'
            for entry in (
                '("a", 1+1, 3)',
                '["a", "1", 3]',
                '["a", NaN, 3]',
                '["a", 1e30, 3]',
            )
        ]
        return self.choice(
            [
                *[valid_line] * 10,
                f"  {valid_line} ",
                f"{valid_line}\tignored",
                valid_line[:-2],
                'null\t["a", 1, 3]',
                *invalid_lines,
            ]
        )

    def damaged(self, fields: list[str]) -> str:
        if self.random() < 0.2:
            fields = self.choice(
                [
                    fields[: self.randrange(len(fields))],
                    [*fields, "", ""],
                    [*fields, "extra"],
                ]
            )
        return self.csv(fields)

    def csv(self, fields: list[str]) -> str:
        quote_all = self.random() < 0.1
        return ",".join(
            (
                '"' + field.replace('"', '""') + '"'
                if quote_all or set(field) & set(',"')
                else field
            )
            for field in fields
        )

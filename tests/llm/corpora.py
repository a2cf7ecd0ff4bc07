"""Small test corpora. All texts are synthetic, including the low-quality and corrupted ones."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
BENCHMARK_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})

# Three synthetic languages, each defined by its stopwords and the syllables used to generate other words.
LANGUAGES = {
    "en": (
        "the of and to a in is it".split(),
        "th er on an re he ing ed nd ou st wh".split(),
    ),
    "de": (
        "der die und das mit zu im den".split(),
        "sch ung keit ge ver ein tz pf ä ö ü ß".split(),
    ),
    "ru": (
        "и в не на с что по из".split(),
        "ст но то ен ов ни ра во ко ро пр ть".split(),
    ),
}

# Columns that the operators use internally or return.
CONFLICTING_COLUMN_NAMES = (
    "row_id row_tag repeat copies copy words word size start place count fingerprint score kept classes length lines "
    "removed ranges marks n_words common_words reference_lang source_key ticket position label"
).split()


def generate_text(n_words: int, seed: object, lang: str = "en") -> str:
    rng, (stopwords, syllables) = random.Random(f"{seed}{lang}"), LANGUAGES[lang]

    def generate_word() -> str:
        rare_word = "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        return (
            rng.choice(stopwords) if rng.random() < 0.35 else rare_word
        ) + rng.choice([""] * 12 + [",", "."])

    return " ".join(generate_word() for _ in range(n_words))


def make_document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "en",
    source: str | None = "web",
) -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


def make_documents(texts: Iterable[str | None]) -> list[tuple]:
    return [make_document(doc_id, text) for doc_id, text in enumerate(texts)]


EDGE_CASE_ROWS = [
    make_document(-(2**63), generate_text(60, "lowest")),
    make_document(2**63 - 1, generate_text(60, "highest"), lang=None, source=None),
    make_document(None, generate_text(60, "no id")),
    make_document(None, generate_text(60, "no id either"), source=""),
    make_document(None, None, None, None),
    make_document(1001, None),
    make_document(1002, ""),
    make_document(1003, " \t\n\x0b\r "),
    make_document(1004, "One"),
    make_document(1005, "12 34 ... — €"),
    make_document(
        1006,
        "ÉCOLE \u212aelvin İx\xa0y\u2003 😀 漢字 \x00 e\u0301\r\n\nend's  \n  <|endoftext|> é\x85  ß",
    ),
    *[make_document(1007, generate_text(70, "repeated row"))] * 3,
    make_document(1008, generate_text(50, "same id")),
    make_document(1008, generate_text(50, "other text")),
    make_document(1009, generate_text(60_000, "very long")),
    make_document(1010, "x" * 5_000),
    make_document(1011, "la " * 2_000),
]


def to_arrow_table(
    rows: Sequence[tuple], schema: pa.Schema = DOCUMENTS_SCHEMA
) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_corpus_df(
    spark: SparkSession, rows: Sequence[tuple], schema: pa.Schema = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Build a DataFrame with up to three partitions and an extra column for each of ``CONFLICTING_COLUMN_NAMES``."""
    extra_cols = dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra"))
    return (
        spark.createDataFrame(to_arrow_table(rows, schema))
        .withColumns(extra_cols)
        .coalesce(3)
    )


def write_corpus(
    output_dir: Path, documents: Sequence[tuple], benchmark: Sequence[tuple] = ()
) -> str:
    pq.write_table(to_arrow_table(documents), output_dir / "documents.parquet")
    pq.write_table(
        to_arrow_table(benchmark, BENCHMARK_SCHEMA), output_dir / "benchmark.parquet"
    )
    return str(output_dir)


def read_parquet_rows(data_dir: str, table: str = "documents") -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    ]


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def find_connected_components(nodes: Iterable, has_edge) -> list[set]:
    """Return the connected components using brute-force pairwise comparison."""
    components: list[set] = []
    for node in nodes:
        adjacent = [
            component
            for component in components
            if any(has_edge(node, other) for other in component)
        ]
        components = [
            component for component in components if component not in adjacent
        ] + [{node}.union(*adjacent)]
    return components

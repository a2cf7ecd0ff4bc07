"""Find license notices by diagonal voting, as in the FASTA sequence search (Pearson and Lipman, PNAS 1988).

Every word k-gram of a document is hashed and joined to the k-grams of the templates. A hit votes for its *diagonal*:
the document position minus the template position. An exact copy puts all its votes on one diagonal. Each inserted or
deleted word shifts later hits to an adjacent diagonal, so nearby diagonals are merged into a span and then verified.

The templates are validated against a size limit and broadcast. Only hits and one row per document are shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallycart.llm.corpus import ROW_KEY, select_text_columns, with_row_key
from tallycart.llm.license_texts import DEFAULT_TEMPLATES, Template
from tallycart.llm.words import (
    PLAIN_WORD_PATTERN,
    lower_ascii,
    with_columns_computed_once,
    extract_words,
)

GRAM_WORDS = 3
MAX_DRIFT = 4
MAX_TEMPLATE_WORDS = 1_000_000

_DOCUMENT_COLUMNS = [*ROW_KEY, "doc_id", "n_words"]
_TEMPLATE_COLUMNS = ["template", "label", "template_words", "min_score"]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = DEFAULT_TEMPLATES,
    gram_words: int = GRAM_WORDS,
    max_drift: int = MAX_DRIFT,
) -> DataFrame:
    """Find all template matches in ``text``, allowing up to ``max_drift`` inserted or deleted words per gap.

    Words are runs of letters and digits, with ASCII letters lowercased. Returns one row per input row with ``doc_id``,
    ``n_words`` and ``matches`` in text order. Each match has ``first_word`` and ``last_word`` (zero-based),
    ``template`` (its index in ``templates``), ``label``, ``score`` (matched template words divided by the greater of
    the template and span lengths) and ``exact``. Exact matches may overlap, and all are returned.

    Null and empty texts have no words and no matches. Texts are never truncated. Rows with a null or duplicate id are
    matched on their own text, empty input yields no rows, and other columns are ignored.
    """
    word_counts = [
        len(re.findall(PLAIN_WORD_PATTERN, template.text)) for template in templates
    ]
    if (
        not 1 <= gram_words <= min(word_counts, default=0)
        or sum(word_counts) > MAX_TEMPLATE_WORDS
    ):
        raise ValueError(
            f"templates need {gram_words} words or more each, and at most {MAX_TEMPLATE_WORDS} in all"
        )
    hits = _match_ngrams(
        docs,
        _build_template_ngrams(docs.sparkSession, templates, gram_words),
        gram_words,
    )
    spans = _merge_nearby_diagonals(
        _aggregate_by_diagonal(hits.repartition(*ROW_KEY), gram_words), max_drift
    )

    matched_positions = F.flatten(
        F.transform("places", lambda start: F.sequence(start, start + gram_words - 1))
    )
    length = F.greatest("template_words", F.col("last_word") - F.col("first_word") + 1)
    scored = spans.withColumn(
        "score", F.size(F.array_distinct(matched_positions)) / length
    )
    is_match = F.col("exact") | (
        (F.col("min_score") < 1) & (F.col("score") >= F.col("min_score"))
    )
    match = F.struct("first_word", "last_word", "template", "label", "score", "exact")
    per_document = scored.groupBy(*_DOCUMENT_COLUMNS).agg(
        F.sort_array(F.collect_list(F.when(is_match, match))).alias("matches"),
        F.max(F.when(F.isnull("template"), F.col("votes"))).alias("n_rows"),
    )
    per_row = per_document.withColumn("row", F.explode(F.sequence(F.lit(1), "n_rows")))
    return per_row.select("doc_id", "n_words", "matches")


def _build_template_ngrams(
    spark: SparkSession, templates: Sequence[Template], gram_words: int
) -> DataFrame:
    """Return one row per template k-gram, with its word offset in the template as ``place``."""
    rows = (
        F.struct(
            F.lit(index),
            F.lit(template.label),
            F.lit(float(template.min_score)),
            F.lit(template.text),
        )
        for index, template in enumerate(templates)
    )
    columns = F.inline(F.array(*rows)).alias("template", "label", "min_score", "text")
    templates_df = spark.range(1, numPartitions=1).select(columns)
    tokenized = with_columns_computed_once(
        templates_df,
        words=extract_words(lower_ascii(F.col("text")), PLAIN_WORD_PATTERN),
    )
    exploded = tokenized.withColumn(
        "place", F.explode(F.sequence(F.lit(0), F.size("words") - gram_words))
    )
    ngram = F.slice("words", F.col("place") + 1, gram_words)
    return exploded.withColumn("template_words", F.size("words")).select(
        *_TEMPLATE_COLUMNS,
        "place",
        ngram.alias("gram"),
        F.xxhash64(ngram).alias("gram_hash"),
    )


def _match_ngrams(
    docs: DataFrame, template_ngrams: DataFrame, gram_words: int
) -> DataFrame:
    """Return exact k-gram matches against the templates, plus one sentinel row at position -1 per input row."""
    keyed = with_row_key(select_text_columns(docs))
    tokenized = with_columns_computed_once(
        keyed, words=extract_words(lower_ascii(F.col("text")), PLAIN_WORD_PATTERN)
    )
    positions = F.sequence(
        F.lit(-1), F.greatest(F.size("words") - gram_words, F.lit(-1))
    )
    exploded = tokenized.select(
        *ROW_KEY, "doc_id", "words", F.explode(positions).alias("position")
    )
    ngram = [F.get("words", F.col("position") + offset) for offset in range(gram_words)]
    joined = exploded.join(
        F.broadcast(template_ngrams),
        (F.xxhash64(*ngram) == F.col("gram_hash")) & _matches_template_ngram(ngram),
        "left",
    )
    return joined.filter((F.col("position") < 0) | F.isnotnull("template")).select(
        *ROW_KEY,
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        *_TEMPLATE_COLUMNS,
        "position",
        "place",
    )


def _matches_template_ngram(ngram: Sequence[Column]) -> Column:
    """Check whether the words equal the template k-gram.

    The ``coalesce`` stops Spark from adding the equality to the join key, which is evaluated for every k-gram.
    """
    return F.coalesce(F.array(*ngram) == F.col("gram"), F.lit(False))


def _aggregate_by_diagonal(hits: DataFrame, gram_words: int) -> DataFrame:
    """Collect each diagonal's matched template offsets as ``places``, setting ``exact`` if all offsets matched."""
    diagonals = hits.groupBy(
        *_DOCUMENT_COLUMNS,
        *_TEMPLATE_COLUMNS,
        (F.col("position") - F.col("place")).alias("diagonal"),
    ).agg(
        F.count("*").alias("votes"),
        F.collect_set("place").alias("places"),
        F.min("position").cast("long").alias("first_word"),
        (F.max("position").cast("long") + gram_words - 1).alias("last_word"),
    )
    return diagonals.withColumn(
        "exact", F.size("places") == F.col("template_words") - gram_words + 1
    )


def _merge_nearby_diagonals(diagonals: DataFrame, max_drift: int) -> DataFrame:
    """Merge nearby diagonals into spans with increasing template offsets. Exact diagonals are never merged."""
    partition_columns = [*ROW_KEY, "template", "exact"]
    by_diagonal = Window.partitionBy(*partition_columns).orderBy("diagonal")
    exceeds_max_drift = (
        F.col("diagonal") - F.lag("diagonal").over(by_diagonal) > max_drift
    )
    with_band_id = diagonals.withColumn("far", exceeds_max_drift).withColumn(
        "band", F.count_if("far").over(by_diagonal)
    )

    by_position = Window.partitionBy(*partition_columns, "band").orderBy(
        "first_word", "diagonal"
    )
    is_span_start = F.array_min("places") <= F.lag(F.array_min("places")).over(
        by_position
    )
    flagged = with_band_id.withColumn("starts_over", is_span_start)
    with_span_id = flagged.withColumn(
        "span", F.count_if("starts_over").over(by_position)
    )
    return with_span_id.groupBy(
        *_DOCUMENT_COLUMNS, *_TEMPLATE_COLUMNS, "exact", "band", "span"
    ).agg(
        F.sum("votes").alias("votes"),
        F.flatten(F.collect_list("places")).alias("places"),
        F.min("first_word").alias("first_word"),
        F.max("last_word").alias("last_word"),
    )

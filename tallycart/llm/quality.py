"""Quality filters that compare a document's character and word distributions with a reference for its language.

Each document has two histograms: characters by class, and words binned into the language's most common words plus an
"other" bin. Prose is close to the language reference in both. Symbol noise, all-caps text, tables, keyword lists and
repetitive text are not. The metric is the base-2 Jensen-Shannon distance, from 0 for identical distributions to 1.

The references are exact, but building them shuffles only the top-k candidate words. Evaluating documents needs no
shuffle beyond the reference lookup.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycart.functions.measures import row_count, sum_where, sum_columns
from tallycart.llm.corpus import DOCUMENT_COLUMNS, select_text_columns, text_or_empty
from tallycart.llm.words import (
    SPACED_WORD_PATTERN,
    let,
    with_columns_computed_once,
    extract_words,
)
from tallycart.plans.joins import fits_broadcast
from tallycart.plans.ranking import top_k_per_group
from tallycart.storage.scratch import materialize

# Character classes, most frequent first. Unmatched characters fall into an implicit final class for symbols.
CHARACTER_CLASSES = {
    "small or caseless letters": r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]",
    "white space": r"[\s\p{Z}]",
    "capitals": r"[\p{Lu}\p{Lt}]",
    "sentence punctuation": r"""[.,;:'"()\p{Pd}\p{Pi}\p{Pf}。、，]""",
    "digits": r"\p{N}",
}
COMMON_WORDS = 24
REPEAT_WINDOW_WORDS = 8
# Minimum fraction of lowercase or caseless letters and whitespace for a document to contribute to a reference.
MIN_PROSE_SHARE = 0.8

# Votes are fixed-point frequencies, scaled by this factor per document so that sums do not depend on row order.
_VOTE_SCALE = 1_000_000
_N_CLASSES = len(CHARACTER_CLASSES) + 1
# The number of word hash buckets per language, and the minimum fraction of its bucket's votes that a common word is
# expected to hold. Both affect only the cost of building a reference, not the result.
_WORD_BUCKETS = 8192
_LIKELY_SHARE = 0.25


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for ``evaluate_quality``. A guard is the minimum character or word count for a distance check."""

    min_words: int = 20
    max_repeated_percent: int = 30
    max_character_distance: float = 0.30
    character_guard: int = 100
    max_word_distance: float = 0.33
    word_guard: int = 50


DEFAULT_RULES = QualityRules()


def build_language_references(
    docs: DataFrame, common_words: int = COMMON_WORDS, min_documents: int = 10
) -> DataFrame:
    """Compute ``class_shares``, ``common_words`` and ``word_shares`` (with a final "other" bin) for each ``lang``.

    All prose-like documents are weighted equally, so long junk documents cannot skew a reference. Null languages and
    languages with fewer than ``min_documents`` prose-like documents get no reference.
    """
    vote_totals = _count_top_k_candidates(
        select_text_columns(docs, "lang").filter(F.isnotnull("lang")), common_words
    )
    classes = vote_totals.filter("class >= 0").withColumn("bin", F.col("class"))
    top_words = top_k_per_group(
        vote_totals.filter("class < 0"), ["lang"], "votes", "word", common_words, "bin"
    )
    bins = F.sort_array(F.collect_list(F.struct("bin", "word", "votes")))
    languages = classes.groupBy("lang").agg(
        bins.alias("classes"), F.max("voters").alias("documents")
    )
    vocabularies = top_words.groupBy("lang").agg(bins.alias("words"))
    languages = languages.filter(F.col("documents") >= min_documents).join(
        vocabularies, "lang"
    )

    def normalize(histogram: str) -> Column:
        return F.transform(
            f"{histogram}.votes",
            lambda votes: votes / (F.col("documents") * _VOTE_SCALE),
        )

    return languages.select(
        "lang",
        normalize("classes").alias("class_shares"),
        F.col("words.word").alias("common_words"),
        F.array_append(
            normalize("words"),
            F.greatest(F.lit(0.0), 1 - _array_sum(normalize("words"))),
        ).alias("word_shares"),
    )


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = DEFAULT_RULES,
    references: DataFrame | None = None,
) -> DataFrame:
    """Evaluate each ``text`` against the reference for its ``lang``. References are built from ``docs`` by default.

    Returns one row per input row with ``doc_id``; ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words`` (words in 8-grams that repeat within the text); ``base_failed`` (too few words, or too many
    repeated); ``character_distance`` and ``word_distance`` (null below the guard or without a reference); and ``kept``.

    Null and empty texts have no words and fail. Texts are never truncated. If the language is null or has no reference,
    only the character distance is computed, against the mean of all references; if there are no references, only the
    base rules apply. Null and duplicate ids get no special handling, empty input produces empty output, and other
    columns are ignored.
    """
    evaluated = _with_quality_metrics(
        docs.select(F.col("doc_id").cast("long"), "text", "lang"), rules, references
    )
    lines = F.filter(
        F.split(text_or_empty(), "\n"), lambda line: line.rlike(SPACED_WORD_PATTERN)
    )
    metrics = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count(text_or_empty(), F.lit("[#*$%&|<>]")),
        "n_dup_lines": let(
            lines, lambda values: F.size(values) - F.size(F.array_distinct(values))
        ),
        "n_repeat_words": F.col("n_repeat_words"),
    }
    counts = (value.cast("long").alias(name) for name, value in metrics.items())
    return evaluated.select(
        "doc_id", *counts, "base_failed", "kept", "character_distance", "word_distance"
    )


def drop_low_quality(
    docs: DataFrame,
    rules: QualityRules = DEFAULT_RULES,
    references: DataFrame | None = None,
) -> DataFrame:
    """Return the document columns of the rows that pass ``evaluate_quality``."""
    return (
        _with_quality_metrics(docs.select(*DOCUMENT_COLUMNS), rules, references)
        .filter("kept")
        .select(*DOCUMENT_COLUMNS)
    )


def jensen_shannon_distance(counts: Column, shares: Column) -> Column:
    """Compute the bias-corrected Jensen-Shannon distance between a histogram and a reference distribution.

    A sample of size n over k bins has an expected divergence of about (k - 1) / (8 n ln 2) from its own distribution.
    Subtracting this bias lets one threshold work for both short and long documents.
    """

    def divergence_term(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q)) / 2).otherwise(0.0)

    def compute_distance(n: Column) -> Column:
        terms = F.zip_with(
            counts,
            shares,
            lambda c, q: divergence_term(c / n, q) + divergence_term(q, c / n),
        )
        sampling_bias = (F.size(counts) - 1) / (8 * math.log(2) * n)
        return F.when(
            (n > 0) & shares.isNotNull(),
            F.sqrt(F.greatest(_array_sum(terms) - sampling_bias, F.lit(0.0))),
        )

    return let(_array_sum(counts), compute_distance)


def _count_top_k_candidates(texts: DataFrame, k: int) -> DataFrame:
    """Aggregate votes for the character classes and for a superset of each language's ``k`` most common words.

    A bucket's total is an upper bound for each of its words. The heaviest buckets are counted per word first, and the
    rest are pruned unless their total reaches that of the k-th word found. Falls back to counting all words if the
    bucket list is too large to broadcast.
    """
    buckets = materialize(_aggregate_bucket_votes(texts))

    def filter_buckets(thresholds: DataFrame, share: float = 1) -> DataFrame:
        return (
            buckets.join(thresholds, "lang")
            .filter(F.col("votes") >= share * F.col("floor"))
            .select("lang", "bucket")
        )

    candidate_buckets = materialize(
        filter_buckets(_top_k_threshold(buckets, "bucket", k), _LIKELY_SHARE)
    )
    if not fits_broadcast(candidate_buckets):
        return _aggregate_votes(texts)
    vote_totals = _aggregate_votes(texts, candidate_buckets)

    # Keep the class rows with zero votes so that a language has a threshold even if none of its words was found.
    word_votes = vote_totals.withColumn(
        "votes", F.when(F.col("class") < 0, F.col("votes")).otherwise(0)
    )
    missed_buckets = materialize(
        filter_buckets(_top_k_threshold(word_votes, "word", k)).filter(
            ~_is_in_buckets(candidate_buckets)
        )
    )
    if missed_buckets.isEmpty():
        return vote_totals
    if not fits_broadcast(missed_buckets):
        return _aggregate_votes(texts)
    texts_to_rescan = texts.join(F.broadcast(missed_buckets), "lang", "left_semi")
    return vote_totals.unionByName(
        _aggregate_votes(texts_to_rescan, missed_buckets).filter("class < 0")
    )


def _aggregate_bucket_votes(texts: DataFrame) -> DataFrame:
    """Sum word votes per ``lang`` and ``bucket``. Upper bounds suffice, so the expensive prose filter is skipped."""
    weighted = _with_words(texts).withColumn(
        "votes", _share_to_votes(1 / F.size("words"))
    )
    votes = weighted.select("lang", "votes", F.explode("words").alias("word"))
    return _with_bucket(votes).groupBy("lang", "bucket").agg(*sum_columns("votes"))


def _aggregate_votes(texts: DataFrame, buckets: DataFrame | None = None) -> DataFrame:
    """Sum and count votes in prose documents per character class and word, limiting words to ``buckets`` if given."""
    counted = with_columns_computed_once(
        texts, classes=_class_counts(F.col("text")), length=F.length("text")
    )
    prose = _with_words(
        counted.filter(
            F.col("classes")[0] + F.col("classes")[1]
            >= MIN_PROSE_SHARE * F.col("length")
        )
    )

    # Explode each document into one row per character class, followed by one row per word.
    index = F.col("place")
    is_class = index < _N_CLASSES
    share = F.when(is_class, F.get("classes", index) / F.col("length")).otherwise(
        1 / F.size("words")
    )
    votes = prose.withColumn(
        "place", F.explode(F.sequence(F.lit(0), F.size("words") + _N_CLASSES - 1))
    ).select(
        "lang",
        F.when(is_class, index).otherwise(-1).alias("class"),
        F.when(is_class, "")
        .otherwise(F.get("words", index - _N_CLASSES))
        .alias("word"),
        _share_to_votes(share).alias("votes"),
    )
    if buckets is not None:
        votes = _with_bucket(votes).filter(
            (F.col("class") >= 0) | _is_in_buckets(buckets)
        )
    return materialize(
        votes.groupBy("lang", "class", "word").agg(
            *sum_columns("votes"), row_count("voters")
        )
    )


def _top_k_threshold(vote_totals: DataFrame, candidate_col: str, k: int) -> DataFrame:
    """Return the k-th highest vote total per ``lang`` as ``floor``, or 0 if there are fewer than ``k`` candidates."""
    top_k = top_k_per_group(vote_totals, ["lang"], "votes", candidate_col, k, "place")
    return top_k.groupBy("lang").agg(
        sum_where("votes", F.col("place") == k).alias("floor")
    )


def _with_words(texts: DataFrame) -> DataFrame:
    return with_columns_computed_once(
        texts, words=extract_words(F.col("text"), SPACED_WORD_PATTERN)
    ).filter(F.size("words") > 0)


def _with_bucket(votes: DataFrame) -> DataFrame:
    return votes.withColumn("bucket", F.pmod(F.hash("word"), _WORD_BUCKETS))


def _is_in_buckets(buckets: DataFrame) -> Column:
    """Test membership in ``buckets``. A hashed join key keeps the table small; collisions only add candidate words."""
    key = F.xxhash64("lang", "bucket")
    return key.isin(buckets.select(key))


def _share_to_votes(share: Column) -> Column:
    return F.ceil(share * _VOTE_SCALE)


def _with_quality_metrics(
    docs: DataFrame, rules: QualityRules, references: DataFrame | None
) -> DataFrame:
    """Add ``words``, the quality metrics, and the ``base_failed`` and ``kept`` flags."""
    references = materialize(
        build_language_references(docs) if references is None else references
    )
    mean_shares = references.agg(
        *(F.round(F.avg(F.col("class_shares")[i]), 9) for i in range(_N_CLASSES))
    ).first()
    fallback_shares = F.lit(None if None in mean_shares else list(mean_shares)).cast(
        "array<double>"
    )
    language_references = references.withColumnRenamed("lang", "reference_lang")
    joined = docs.join(
        language_references,
        F.col("lang").cast("string") == F.col("reference_lang"),
        "left",
    )

    words = F.col("words")
    n_words = F.size("words").cast("long")
    character_distance = jensen_shannon_distance(
        F.col("classes"), F.coalesce("class_shares", fallback_shares)
    )
    word_distance = jensen_shannon_distance(F.col("word_counts"), F.col("word_shares"))
    with_metrics = with_columns_computed_once(
        joined,
        words=extract_words(text_or_empty(), SPACED_WORD_PATTERN),
        classes=_class_counts(text_or_empty()),
        word_counts=_word_counts(words, F.col("common_words")),
        n_repeat_words=_count_repeated_words(words),
        character_distance=F.when(
            _array_sum(F.col("classes")) >= rules.character_guard, character_distance
        ),
        word_distance=F.when(n_words >= rules.word_guard, word_distance),
    )
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeated_percent * n_words
    is_char_outlier = F.col("character_distance") > rules.max_character_distance
    is_word_outlier = F.col("word_distance") > rules.max_word_distance
    evaluated = with_metrics.withColumn(
        "base_failed", (n_words < rules.min_words) | is_repetitive
    )
    return evaluated.withColumn(
        "kept",
        ~F.coalesce(
            F.col("base_failed") | is_char_outlier | is_word_outlier, F.lit(False)
        ),
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def _class_counts(text: Column) -> Column:
    """Count the characters in each class.

    Classes are stripped in turn, so later patterns scan less text. Runs of a-z and spaces are stripped first.
    """

    def count_classes(
        rest: Column, patterns: list[str], lengths: list[Column]
    ) -> Column:
        lengths = [*lengths, F.length(rest)]
        if not patterns:
            return F.array(
                *(before - after for before, after in pairwise(lengths)), lengths[-1]
            )
        return let(
            F.regexp_replace(rest, f"{patterns[0]}+", ""),
            lambda stripped: count_classes(stripped, patterns[1:], lengths),
        )

    def add_ascii_counts(counts: Column) -> Column:
        n_spaces = F.octet_length(text) - F.octet_length(
            F.replace(text, F.lit(" "), F.lit(""))
        )
        ascii_counts = let(
            n_spaces,
            lambda n: F.array(F.length(text) - _array_sum(counts).cast("int") - n, n),
        )
        return F.zip_with(
            counts,
            ascii_counts,
            lambda count, extra: count + F.coalesce(extra, F.lit(0)),
        )

    patterns = list(CHARACTER_CLASSES.values())
    return let(
        let(
            F.regexp_replace(text, "[a-z ]+", ""),
            lambda rest: count_classes(rest, patterns, []),
        ),
        add_ascii_counts,
    )


def _word_counts(words: Column, vocabulary: Column) -> Column:
    """Count exact matches of each vocabulary word, and append the out-of-vocabulary count.

    ``find_in_set`` is much faster than ``array_position``, which is used only for words that contain a comma.
    """

    def build_histogram(matches: Column) -> Column:
        bins = F.sequence(F.lit(1), F.size(vocabulary))
        counts = F.transform(
            bins, lambda index: F.size(matches) - F.size(F.array_remove(matches, index))
        )
        return F.array_append(counts, F.size(words) - F.size(matches))

    def find_indices(vocabulary_csv: Column) -> Column:
        def find_index(word: Column) -> Column:
            array_index = F.array_position(vocabulary, word).cast("int")
            return F.when(word.contains(","), array_index).otherwise(
                F.find_in_set(word, vocabulary_csv)
            )

        return F.array_remove(F.transform(words, find_index), 0)

    without_commas = F.transform(
        vocabulary, lambda word: F.when(~word.contains(","), word)
    )
    return F.when(
        vocabulary.isNotNull(),
        let(let(F.array_join(without_commas, ",", ""), find_indices), build_histogram),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams. A hash check rules out most texts; the rest use an exact sort.

    N-grams are built by repeated doubling, which is cheaper than slicing each one from the word array.
    """
    width = REPEAT_WINDOW_WORDS
    n_ngrams = F.size(words) - width + 1

    def build_ngrams(
        tokens: Column, combine: Callable[[Column, Column, int], Column]
    ) -> Column:
        """Combine the ``tokens`` of the n-gram at each position; null where it would run past the end of the text."""

        def make_doubler(span: int) -> Callable[[Column], Column]:
            return lambda grams: F.zip_with(
                grams,
                F.slice(grams, span + 1, F.size(grams)),
                lambda a, b: combine(a, b, span),
            )

        return reduce(let, map(make_doubler, (1, 2, 4)), tokens)

    word_hashes = F.transform(words, lambda word: F.xxhash64(word))
    hashes = build_ngrams(
        word_hashes, lambda a, b, span: a.bitwiseXOR(F.shiftleft(b, span))
    )
    ngrams = F.slice(
        build_ngrams(words, lambda a, b, _: F.concat(a, F.lit(" "), b)), 1, n_ngrams
    )
    indexed_ngrams = F.transform(
        ngrams, lambda text, start: F.struct(text.alias("text"), start.alias("start"))
    )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["text"].isin(
                F.get(sorted_ngrams, i - 1)["text"], F.get(sorted_ngrams, i + 1)["text"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        return _array_sum(
            F.transform(
                starts,
                lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(width)),
            )
        )

    exact_count = let(
        let(F.sort_array(indexed_ngrams), find_duplicate_starts), count_covered_words
    )
    return (
        F.when(n_ngrams < 2, 0)
        .when(F.size(F.array_distinct(hashes)) > n_ngrams, 0)
        .otherwise(exact_count)
        .cast("long")
    )

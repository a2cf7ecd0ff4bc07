"""Corpus-wide exact and near-duplicate line removal, for boilerplate such as navigation, footers and templated notices.

Lines are normalised and deduplicated exactly, so even a line that appears in a third of all documents is a single node.
Each node has a 64-bit SimHash of its words, split into blocks. By the pigeonhole principle, fingerprints within
``max_distance`` bits agree on all but that many blocks, so every combination of the remaining blocks is a join key
(Manku, Jain and Das Sarma, WWW 2007). Changing one word often flips more bits than that, so each node has two more
kinds of keys: MinHash bands of its character n-grams and, if it is too short for those, its character-deletion
variants. Nodes that share any key are candidates, and get an edge if they meet the edit similarity threshold. One line
is kept per connected component.

Buckets are not expanded into all pairs. Members are first compared with one pivot, and the resulting edges form initial
components. Only members of different components are then compared, using a tiled join, which gives the same components
as an all-pairs comparison.

The keys of all nodes, and the texts of all candidate pairs, are several times the size of the corpus. They are shuffled
in multiple passes to bound disk usage.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass
from decimal import Decimal
from functools import partial, reduce
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycart.functions.measures import row_count, sum_columns
from tallycart.graph.components import connected_components_from_edges
from tallycart.llm.corpus import (
    ROW_KEY,
    select_text_columns,
    with_duplicate_number,
    with_row_key,
)
from tallycart.llm.groups import find_group_representatives
from tallycart.llm.words import let, with_columns_computed_once
from tallycart.plans.pairs import JoinSide, tiled_join
from tallycart.plans.passes import PassPlanner, PassBucket
from tallycart.plans.skew import find_hot_keys
from tallycart.session import get_shuffle_partitions
from tallycart.storage.scratch import materialize_with_cleanup, materialize, release

# Word separators: whitespace, ASCII punctuation and general punctuation. Java uses a lookup table for individually
# listed Latin-1 characters, but checks ranges sequentially.
_LATIN_SEPARATORS = (
    *range(0x21),
    *map(ord, f"{string.punctuation}«»"),
    *range(0x7F, 0xA1),
)
_SEPARATOR = (
    "".join(rf"\x{code:02X}" for code in _LATIN_SEPARATORS) + r"\x{2000}-\x{206F}"
)
# Lines up to this length have few enough words for their bit counts to fit 16-bit lanes. Any line fits 32-bit lanes.
_NARROW_LANE_CHARS = 30_000
# Up to this length, a similarity of 0.8 allows no more than two edits.
_SHORT_CHARS, _SHORT_EDITS = 14, 2
_BANDS, _BAND_HASHES, _BANDS_PER_ROW = 24, 4, 3
_NARROWEST_GRAM, _WIDEST_GRAM = 4, 8
# Characters per task, sized so that the bands fit the 65,536 groups of Spark's fast aggregation path.
_GRAM_TASK_CHARS = 1_500_000
# Number of passes used to shuffle the distinct lines. The resulting pass size also caps all other passes.
_TEXT_PASSES = 3
_KEYED_NODE_BYTES = 16
_SKEW_SAMPLE_FRACTION = 0.01
_LOOKAHEAD_WORDS = 64
# Up to this length, computing the edit distance directly is cheaper than computing its bounds.
_DIRECT_CHARS = 128
# Unrelated texts differ in about three of four characters, so this many per allowed edit is enough to reject them.
_END_CHARS_PER_EDIT = 1.5


@dataclass(frozen=True)
class LineMatchConfig:
    """Criteria for matching two normalised lines.

    Lines match if their edit distance divided by the longer length is at most ``1 - min_similarity`` and they share a
    key. A shared key is guaranteed if their fingerprints agree on all but ``max_distance`` of the ``blocks``, or if
    they have at most 14 characters and are within two edits. Other pairs share a key with probability about
    ``1 - (1 - J**4)**24``, where ``J`` is the Jaccard similarity of their n-grams. A ``screen_distance`` below 64 saves
    comparisons but misses pairs whose fingerprints exceed that Hamming distance.

    With ``mask_numbers``, every run of ASCII digits is replaced with 0. Lines that differ only in a date or a counter
    then compare equal, however short they are, but so do the rows of a numeric table.
    """

    blocks: int = 4
    max_distance: int = 2
    screen_distance: int = 64
    min_similarity: float = 0.8
    mask_numbers: bool = False

    def __post_init__(self) -> None:
        if not (
            0 <= self.max_distance < self.blocks <= 64
            and self.max_distance <= self.screen_distance
        ):
            raise ValueError(
                "max_distance must be below the number of blocks and at most screen_distance"
            )

    def normalized(self, line: Column) -> Column:
        """Normalise a line for comparison. The pattern skips single spaces, which accounts for most of its speed."""
        cleaned = F.trim(
            F.regexp_replace(
                F.lower(line), f"[{_SEPARATOR}](?:[{_SEPARATOR}]+|(?<! ))", " "
            )
        )
        return (
            F.regexp_replace(cleaned, "[0-9]+", "0") if self.mask_numbers else cleaned
        )

    def masks(self) -> list[int]:
        """Return the bitmask of each join key as a signed 64-bit integer."""
        boundaries = [
            1 << (64 * block // self.blocks) for block in range(self.blocks + 1)
        ]
        block_masks = [high - low for low, high in pairwise(boundaries)]
        unsigned = map(sum, combinations(block_masks, self.blocks - self.max_distance))
        return [mask - (mask >> 63 << 64) for mask in unsigned]

    def max_edits(self, length: Column) -> Column:
        return F.floor(length * F.lit(1 - Decimal(str(self.min_similarity)))).cast(
            "int"
        )


DEFAULT_MATCH_CONFIG = LineMatchConfig()


def deduplicate_lines(
    docs: DataFrame, matching: LineMatchConfig = DEFAULT_MATCH_CONFIG
) -> DataFrame:
    """Keep only the first occurrence, by ``doc_id`` and line number, of each group of equal or similar lines.

    Text is split on line feeds. Lines are compared in lower case, with each run of punctuation and whitespace collapsed
    to one space. Lines with no other characters are always kept. Returns one row per input row with ``doc_id``,
    ``n_lines``, ``removed_lines`` (zero-based) and ``text``, which holds the remaining lines unchanged.

    Null text is treated as empty and has no lines. Texts and lines are never truncated. Null ids sort last, and rows
    with the same id are ordered by a hash of their text; among duplicate rows, only one keeps its lines. Empty input
    gives empty output, and other columns are ignored.
    """
    texts = with_row_key(select_text_columns(docs))
    nodes = materialize(_distinct_lines(texts, matching))
    edges = materialize_with_cleanup(
        docs.sparkSession, lambda: _find_similarity_edges(nodes, matching)
    )
    representatives = find_group_representatives(nodes, edges)
    retained = (
        nodes.join(representatives, "node", "left")
        .filter("leader IS NULL OR leader = first")
        .select("first.*")
    )
    originals = materialize(
        retained.groupBy(*ROW_KEY).agg(F.collect_list("line").alias("originals"))
    )
    release(nodes, edges, representatives)
    return _drop_duplicate_lines(texts.join(originals, ROW_KEY, "left"))


def _split_lines(text: str) -> Column:
    return F.when(F.col(text) != "", F.split(text, "\n")).otherwise(F.array())


def _distinct_lines(texts: DataFrame, matching: LineMatchConfig) -> DataFrame:
    """Return one ``node`` per distinct non-empty normalised line, with its ``length`` and ``first`` occurrence."""
    lines = texts.select(
        *ROW_KEY,
        F.isnull("doc_id").alias("no_id"),
        F.posexplode(_split_lines("text")).alias("line", "raw"),
    )
    lines = with_columns_computed_once(
        lines, normal=matching.normalized(F.col("raw"))
    ).filter(F.col("normal") != "")
    deduplicated = lines.groupBy("normal").agg(
        F.min(F.struct("no_id", *ROW_KEY, "line")).alias("first")
    )
    return deduplicated.withColumns(
        {"length": F.length("normal"), "node": F.monotonically_increasing_id()}
    )


def _compute_node_features(nodes: DataFrame) -> DataFrame:
    """Return the ``length`` and ``fingerprint`` of each ``node``."""
    lines = nodes.select("node", "length", "normal")
    is_long = F.col("length") > _NARROW_LANE_CHARS
    narrow = _with_simhash(lines.filter(~is_long), lane_bits=16)
    wide = _with_simhash(lines.filter(is_long), lane_bits=32)
    return narrow.unionByName(wide)


def _with_simhash(lines: DataFrame, lane_bits: int) -> DataFrame:
    """Replace ``normal`` with its SimHash ``fingerprint``, using distinct words so that common ones do not dominate.

    Each 64-bit sum counts several bit positions at once, one per lane.
    """
    lane_mask = sum(1 << offset for offset in range(0, 64, lane_bits))
    words = lines.withColumn(
        "word", F.explode(F.array_distinct(F.split("normal", " ")))
    )
    bit_sums = (
        F.sum(F.shiftright("word_hash", bit).bitwiseAND(lane_mask))
        for bit in range(lane_bits)
    )
    bit_counts = (
        with_columns_computed_once(words, word_hash=F.xxhash64("word"))
        .groupBy(*lines.drop("normal").columns)
        .agg(F.array(*bit_sums).alias("votes"), row_count("voters"))
    )
    # After adding this bias, the second-highest bit of a lane is set only if its count is a majority.
    bias = ((1 << lane_bits - 2) - 1 - F.shiftright("voters", 1)) * lane_mask
    majorities = (
        F.shiftright(F.col("votes")[bit] + bias, lane_bits - 2).bitwiseAND(lane_mask)
        for bit in range(lane_bits)
    )
    fingerprint = reduce(
        lambda a, b: a.bitwiseOR(b),
        (F.shiftleft(lanes, bit) for bit, lanes in enumerate(majorities)),
    )
    return bit_counts.withColumn("fingerprint", fingerprint).drop("votes", "voters")


def _find_similarity_edges(nodes: DataFrame, matching: LineMatchConfig) -> DataFrame:
    """Return enough edges (``a``, ``b``) to connect all nodes that match under ``matching``."""
    chars = _total_length(nodes)
    passes = PassPlanner(nodes.sparkSession, chars // _TEXT_PASSES + 1)
    members = materialize_with_cleanup(
        nodes.sparkSession, lambda: _bucket_members(nodes, matching, passes, chars)
    )
    node_texts = materialize(
        nodes.select("node", "normal").join(
            members, F.col("node") == F.col("b"), "left_semi"
        )
    )

    pivots = materialize(_select_pivots(members))
    pivot_pairs = materialize(members.join(pivots, "bucket").filter("a <> b"))
    release(members, pivots)
    # Deduplicate first, since a node is paired with the same pivot in many of its buckets.
    components = connected_components_from_edges(
        _verified(
            pivot_pairs.drop("bucket", "members").distinct(),
            node_texts,
            matching,
            passes,
        )
    )
    cross_edges = _verified(
        _find_unconnected_pairs(pivot_pairs, components), node_texts, matching, passes
    )
    return components.selectExpr("node AS a", "component AS b").unionByName(cross_edges)


def _find_unconnected_pairs(pivot_pairs: DataFrame, components: DataFrame) -> DataFrame:
    """Return pairs (``a``, ``b``) of non-pivot nodes that share a bucket but belong to different components."""
    for endpoint in ("a", "b"):
        labels = components.select(F.col("node").alias(endpoint), "component")
        pivot_pairs = pivot_pairs.join(labels, endpoint, "left").withColumn(
            f"family_{endpoint}", F.coalesce("component", endpoint)
        )
        pivot_pairs = pivot_pairs.drop("component")
    pivot_pairs = materialize(pivot_pairs.drop("a", "line_a"))

    # If two members are in different components, at least one is outside the pivot's component.
    unmatched = pivot_pairs.filter("family_a <> family_b")
    unmatched = unmatched.selectExpr(
        "bucket", "members", "b AS a", "line_b AS line_a", "family_b AS family_a"
    )
    counts = materialize(unmatched.groupBy("bucket").agg(row_count("strays")))
    pairs = tiled_join(
        JoinSide(unmatched.join(counts, "bucket"), "a", "strays"),
        JoinSide(pivot_pairs.drop("family_a").join(counts, "bucket"), "b", "members"),
        ["bucket"],
    )
    return pairs.filter("family_a <> family_b").withColumns(
        {"a": F.least("a", "b"), "b": F.greatest("a", "b")}
    )


def _total_length(rows: DataFrame) -> int:
    return rows.agg(*sum_columns("length")).first()[0]


def _bucket_members(
    nodes: DataFrame, matching: LineMatchConfig, passes: PassPlanner, chars: int
) -> DataFrame:
    """Return one row per member ``b`` of each multi-node ``bucket``, with the member's features as ``line_b``."""
    features = materialize(_compute_node_features(nodes))
    block_keys = (
        F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask))
        for mask in matching.masks()
    )
    keyed = (
        _explode_bucket_keys(features, F.array(*block_keys))
        .unionByName(materialize(_deletion_keys(nodes, matching)))
        .unionByName(passes.run(chars, partial(_gram_keys, nodes, matching, chars)))
    )
    # A bucket that is a hot key in the sample must have multiple nodes, so avoid shuffling its rows to one task.
    hot_keys = find_hot_keys(keyed.sample(_SKEW_SAMPLE_FRACTION, seed=0), ["bucket"])
    non_hot_rows = hot_keys.without(keyed) if hot_keys else keyed
    members = passes.run(
        keyed.count() * _KEYED_NODE_BYTES, partial(_in_shared_buckets, non_hot_rows)
    )
    if hot_keys:
        members = members.unionByName(hot_keys.only(keyed))
    return members.join(
        features.select(
            F.col("node").alias("b"), F.struct("fingerprint", "length").alias("line_b")
        ),
        "b",
    )


def _explode_bucket_keys(nodes: DataFrame, keys: Column) -> DataFrame:
    """Explode each node's keys into rows, with the key as ``bucket`` and the node as ``b``."""
    return nodes.select(F.explode(keys).alias("bucket"), F.col("node").alias("b"))


def _in_shared_buckets(keyed: DataFrame, share: PassBucket) -> DataFrame:
    """Return the rows of multi-node buckets in this pass. Both sides of the join reuse the same shuffle."""
    partitioned = keyed.filter(share.holds("bucket")).repartition(
        get_shuffle_partitions(keyed.sparkSession), "bucket"
    )
    shared = (
        partitioned.groupBy("bucket")
        .agg((F.min("b") < F.max("b")).alias("shared"))
        .filter("shared")
        .drop("shared")
    )
    # Use an inner join, since Spark would repeat a semi join for every key table in the union.
    return partitioned.join(shared.hint("shuffle_hash"), "bucket")


def _deletion_keys(nodes: DataFrame, matching: LineMatchConfig) -> DataFrame:
    """Generate deletion keys for short nodes. Lines within k edits are equal after at most k deletions from each."""

    def generate_deletions(variant: Column) -> Column:
        positions = F.sequence(F.lit(1), F.length(variant) + 1)
        return F.transform(
            positions, lambda pos: F.overlay(variant, F.lit(""), pos, F.lit(1))
        )

    variants = nodes.filter(F.col("length") <= _SHORT_CHARS)
    variants = variants.withColumns(
        {"forms": F.array("normal"), "allowed": matching.max_edits(F.col("length"))}
    )
    for n_deleted in range(_SHORT_EDITS):
        expanded = F.array_distinct(F.flatten(F.transform("forms", generate_deletions)))
        variants = with_columns_computed_once(
            variants,
            forms=F.when(F.col("allowed") > n_deleted, expanded).otherwise(
                F.col("forms")
            ),
        )
    return _explode_bucket_keys(
        variants, F.transform("forms", lambda variant: F.xxhash64(variant))
    )


def _gram_keys(
    nodes: DataFrame, matching: LineMatchConfig, chars: int, share: PassBucket
) -> DataFrame:
    """Generate character n-gram MinHash band keys for nodes that could match a line longer than ``_SHORT_CHARS``.

    Longer lines share more n-grams by chance, so they use wider n-grams. A node gets keys for every width from its own
    to that of the longest line it could match. Only nodes in the current pass (``share``) are processed; ``chars`` is
    the total length of all nodes.
    """

    def ngram_width(length: Column) -> Column:
        return F.greatest(
            F.least(F.floor(F.log2(length)), F.lit(_WIDEST_GRAM)),
            F.lit(_NARROWEST_GRAM),
        ).cast("int")

    def max_match_length(length: Column) -> Column:
        return F.ceil(length / max(matching.min_similarity, 2**-_WIDEST_GRAM))

    length = F.col("length")
    n_partitions = max(
        get_shuffle_partitions(nodes.sparkSession),
        math.ceil(chars / share.count / _GRAM_TASK_CHARS),
    )
    lines = nodes.filter(
        share.holds("node") & (max_match_length(length) > _SHORT_CHARS)
    ).repartition(n_partitions, "node")
    lines = lines.withColumn(
        "width",
        F.explode(
            F.sequence(ngram_width(length), ngram_width(max_match_length(length)))
        ),
    )
    # Fixed-width code units allow random access without scanning from the start of the line.
    lines = with_columns_computed_once(
        lines, units=F.encode(F.concat(F.lit(" "), "normal", F.lit(" ")), "UTF-16BE")
    )
    ngram_bytes = 2 * F.col("width")
    starts = F.sequence(
        F.lit(1), F.greatest(F.length("units") - ngram_bytes + 1, F.lit(1)), F.lit(2)
    )
    # A band needs only about 32 n-grams, so the n-grams of longer lines are sharded across the bands by hash.
    n_shards = F.expr("shiftleft(1, greatest(width - 5, 0))")
    lines = with_columns_computed_once(
        lines,
        strides=F.sequence(F.lit(0), F.lit(_BANDS - 1), n_shards * _BANDS_PER_ROW),
    )
    ngrams = (
        lines.withColumn("start", F.explode(starts))
        .withColumn("gram", F.hash(F.col("units").substr(F.col("start"), ngram_bytes)))
        .withColumn("stride", F.explode("strides"))
        .withColumn(
            "band",
            F.col("stride") + F.col("gram").bitwiseAND(n_shards - 1) * _BANDS_PER_ROW,
        )
    )

    def hash_band(band: Column) -> Column:
        return F.xxhash64(
            *(
                F.min(F.hash(band + hash_index * _BANDS, "gram"))
                for hash_index in range(_BAND_HASHES)
            )
        )

    keys = F.array(
        *(hash_band(F.col("band") + offset) for offset in range(_BANDS_PER_ROW))
    )
    # Rows are already partitioned by node, so including it in the grouping key avoids a shuffle.
    return _explode_bucket_keys(
        ngrams.groupBy("node", "width", "band").agg(keys.alias("keys")), F.col("keys")
    )


def _select_pivots(members: DataFrame) -> DataFrame:
    """Return each bucket's size (``members``) and pivot node (``a``).

    The pivot has the bucket's most frequent fingerprint, so it is central to the bucket's largest cluster.
    """
    fingerprint_counts = members.groupBy("bucket", "line_b.fingerprint").agg(
        row_count("members"),
        F.min("b").alias("a"),
        F.min_by("line_b.length", "b").alias("length"),
    )
    pivot_aggs = (
        F.max_by(name, F.struct("members", "a")).alias(name)
        for name in ("a", "fingerprint", "length")
    )
    pivots = fingerprint_counts.groupBy("bucket").agg(
        *sum_columns("members"), *pivot_aggs
    )
    return pivots.select(
        "bucket", "members", "a", F.struct("fingerprint", "length").alias("line_a")
    )


def _passes_prefilter(matching: LineMatchConfig) -> Column:
    """Check the Hamming distance and length difference of ``line_a`` and ``line_b``, without reading their text."""
    a, b = F.col("line_a"), F.col("line_b")
    is_close = (
        F.bit_count(a["fingerprint"].bitwiseXOR(b["fingerprint"]))
        <= matching.screen_distance
    )
    return is_close & (
        F.abs(a["length"] - b["length"])
        <= matching.max_edits(F.greatest(a["length"], b["length"]))
    )


def _verified(
    pairs: DataFrame,
    wordings: DataFrame,
    matching: LineMatchConfig,
    passes: PassPlanner,
) -> DataFrame:
    """Verify candidate pairs and return the distinct matches (``a``, ``b``)."""
    max_length = F.greatest("line_a.length", "line_b.length")
    pairs = materialize(
        pairs.filter(_passes_prefilter(matching))
        .select("a", "b", max_length.alias("length"))
        .distinct()
    )
    # A pair is shuffled once with one of its texts and once with both.
    edges = passes.run(
        3 * _total_length(pairs), partial(_compared, pairs, wordings, matching)
    )
    release(pairs)
    return edges


def _compared(
    pairs: DataFrame, wordings: DataFrame, matching: LineMatchConfig, share: PassBucket
) -> DataFrame:
    """Return the pairs in this pass whose texts are similar. ``length`` is the length of the longer text."""
    pairs = pairs.filter(share.holds("a", "b"))
    for endpoint in ("a", "b"):
        pairs = pairs.join(wordings.toDF(endpoint, f"normal_{endpoint}"), endpoint)
    # Repartition explicitly: Spark would size these tasks by input size, which is a poor proxy for their CPU cost.
    partitioned = pairs.repartition(
        get_shuffle_partitions(pairs.sparkSession), "a", "b"
    )
    tokenized = with_columns_computed_once(
        partitioned, words_a=F.split("normal_a", " "), words_b=F.split("normal_b", " ")
    )
    allowed = matching.max_edits(F.col("length"))
    direct_check = F.when(
        F.col("length") <= _DIRECT_CHARS,
        _within_levenshtein_threshold(F.col("normal_a"), F.col("normal_b"), allowed),
    )
    is_similar = direct_check.otherwise(
        _within_edit_distance(F.col("words_a"), F.col("words_b"), allowed)
    )
    return (
        with_columns_computed_once(tokenized, similar=is_similar)
        .filter("similar")
        .select("a", "b")
    )


def _within_edit_distance(a: Column, b: Column, allowed: Column) -> Column:
    """Check whether two lines, given as word arrays, are within ``allowed`` character edits.

    Spark's Levenshtein distance takes quadratic time. Most pairs are accepted by an upper bound: the cost of replacing
    every word that differs from the word at the same position. The rest have their common prefix and suffix stripped,
    which preserves the distance. The exact distance is computed only if ``_edit_distance_upper_bound`` does not accept
    the pair and ``_affixes_within_distance`` does not reject it.
    """
    costs = F.zip_with(
        a,
        b,
        lambda x, y: F.when(x == y, 0).otherwise(
            F.greatest(F.length(x), F.length(y)) + 1
        ),
    )

    def strip_prefix_and_reverse(pair: Column) -> Column:
        first_difference = F.array_position(
            F.zip_with(pair[0], pair[1], lambda x, y: x.eqNullSafe(y)), False
        )
        return F.transform(
            pair,
            lambda words: F.reverse(
                F.slice(words, first_difference.cast("int"), F.size(words))
            ),
        )

    def check_strings(pair: Column) -> Column:
        return _affixes_within_distance(
            pair[0], pair[1], allowed
        ) & _within_levenshtein_threshold(pair[0], pair[1], allowed)

    def check_trimmed(trimmed: Column) -> Column:
        # The upper bound is at least the length of the words missing from the other line.
        bound_may_pass = (
            F.length(F.array_join(F.array_except(trimmed[0], trimmed[1]), " "))
            <= allowed
        )
        bound_passes = bound_may_pass & (
            _edit_distance_upper_bound(trimmed[0], trimmed[1]) <= allowed
        )
        strings = F.transform(
            trimmed, lambda words: F.array_join(F.array_append(words, ""), " ")
        )
        return bound_passes | let(strings, check_strings)

    bound = F.aggregate(costs, F.lit(0), lambda total, cost: total + cost)
    return (bound <= allowed) | let(
        let(strip_prefix_and_reverse(F.array(a, b)), strip_prefix_and_reverse),
        check_trimmed,
    )


def _within_levenshtein_threshold(a: Column, b: Column, allowed: Column) -> Column:
    return F.call_function("levenshtein", a, b, allowed) >= 0


def _affixes_within_distance(a: Column, b: Column, allowed: Column) -> Column:
    """Return false if the prefixes or suffixes of two strings alone differ by more than ``allowed`` edits.

    Removing the same number of characters from the same end of both strings never increases their distance.
    """
    affix_length = F.ceil(allowed * _END_CHARS_PER_EDIT).cast("int") + 1

    def check_affixes(trim_length: Column) -> Column:
        affixes = (
            [take(text, F.length(text) - trim_length) for text in (a, b)]
            for take in (F.left, F.right)
        )
        prefixes_match, suffixes_match = (
            _within_levenshtein_threshold(*pair, allowed) for pair in affixes
        )
        return (trim_length < affix_length) | (prefixes_match & suffixes_match)

    return let(F.greatest(F.length(a), F.length(b)) - affix_length, check_affixes)


def _edit_distance_upper_bound(a: Column, b: Column) -> Column:
    """Compute an upper bound on the edit distance of two tokenised lines, allowing for inserted and deleted words.

    Words are aligned greedily from left to right. A match may skip words of ``b`` if the next words also match. Each
    gap between matches is replaced at a cost equal to the length of its longer side.
    """

    def make_state(index_b: Column, unmatched: Column, cost: Column) -> Column:
        return F.struct(
            index_b.alias("in_b"), unmatched.alias("unmatched"), cost.alias("cost")
        )

    def cost_after_gap(state: Column, n_skipped: Column) -> Column:
        skipped_chars = (
            F.length(F.array_join(F.slice(b, state["in_b"] + 1, n_skipped), " ")) + 1
        )
        return state["cost"] + F.greatest(
            state["unmatched"], F.when(n_skipped > 0, skipped_chars)
        )

    def align_word(state: Column, index_a: Column) -> Column:
        word, index_b = F.get(a, index_a), state["in_b"]

        def record_match(n_skipped: Column) -> Column:
            return make_state(
                index_b + n_skipped + 1, F.lit(0), cost_after_gap(state, n_skipped)
            )

        def try_lookahead(n_skipped: Column) -> Column:
            can_realign = (n_skipped > 0) & F.get(a, index_a + 1).eqNullSafe(
                F.get(b, index_b + n_skipped + 1)
            )
            unmatched_state = make_state(
                index_b, state["unmatched"] + F.length(word) + 1, state["cost"]
            )
            return F.when(can_realign, record_match(n_skipped)).otherwise(
                unmatched_state
            )

        match_offset = (
            F.array_position(F.slice(b, index_b + 1, _LOOKAHEAD_WORDS), word).cast(
                "int"
            )
            - 1
        )
        return F.when(word == F.get(b, index_b), record_match(F.lit(0))).otherwise(
            let(match_offset, try_lookahead)
        )

    indices = F.transform(a, lambda _, index: index)
    initial = make_state(F.lit(0), F.lit(0), F.lit(0))
    return F.aggregate(
        indices,
        initial,
        align_word,
        lambda state: cost_after_gap(state, F.size(b) - state["in_b"]),
    )


def _drop_duplicate_lines(docs: DataFrame) -> DataFrame:
    """Remove lines that contain a word and are not in the document's ``originals``. Duplicate rows have no originals."""
    lines = F.col("lines")
    indices = F.transform(lines, lambda _, index: index)
    originals = F.coalesce(F.when(F.col("repeat") == 1, F.col("originals")), F.array())
    removed = F.filter(
        F.array_except(indices, originals),
        lambda line: F.get(lines, line).rlike(f"[^{_SEPARATOR}]"),
    )
    retained = F.transform(
        F.array_except(indices, "removed_lines"), lambda index: F.get(lines, index)
    )
    return with_columns_computed_once(
        with_duplicate_number(docs), lines=_split_lines("text"), removed_lines=removed
    ).select(
        "doc_id",
        F.size(lines).cast("long").alias("n_lines"),
        "removed_lines",
        F.concat_ws("\n", retained).alias("text"),
    )

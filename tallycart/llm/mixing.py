"""Mix sources to target weights using pivotal dependent rounding (Deville and Tillé, Biometrika 1998).

A source's sampling rate, its target divided by its size, is the expected number of copies of each of its documents.
Rounding the fractional parts independently would miss the target by a random error that grows with the source. Instead,
documents are rounded in pairs: their mass (fractional part times word count) is transferred from one to the other, in a
random direction, until one is rounded fully up or down. This preserves both the total and each document's expected
number of copies. The other document carries the residual into the next pair.

Rounding runs as a tree reduction: each node processes a bounded number of documents and passes one residual to its
parent. However large a source is, no task processes more than one node at a time, and one residual per source remains
at the root.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycart.functions.measures import safe_divide, sum_where
from tallycart.llm.corpus import (
    ROW_KEY,
    select_documents_by_key,
    select_text_columns,
    with_row_key,
)
from tallycart.llm.words import (
    SPACED_WORD_PATTERN,
    let,
    with_columns_computed_once,
    extract_words,
)
from tallycart.plans.ordered import with_row_number
from tallycart.storage.scratch import materialize

FAN_IN = 256

Weights = DataFrame | Sequence[float]

# The source is wrapped in a struct to make the join key null-safe.
_SOURCE_KEY = "source_key"


def plan_mixture(
    docs: DataFrame,
    weights: Weights,
    total_share: float = 1.0,
    max_repeats: float = 4.0,
    seed: int = 0,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Compute each document's copy count, allocating ``total_share`` of the total word count to sources by weight.

    ``weights`` is either a DataFrame of ``source`` and ``weight``, where missing sources get weight 0, or a sequence
    that is cycled over the sources in code-point order, nulls last. Each source's target is capped at ``max_repeats``
    times its size, and the excess is redistributed by weight. Returns one row per input row with ``doc_id``,
    ``source``, ``size`` (word count), ``source_size``, ``target`` and ``copies``. A source misses its target by at most
    half the size of one of its documents. The result is deterministic for the same rows and ``seed``, regardless of row
    order or partitioning.

    Null and empty texts have size 0 and are never sampled. Texts are never truncated. Null is treated as its own
    source. Rows with a null id and duplicate rows are sampled individually. Empty input gives empty output, and other
    columns are ignored.
    """
    return _build_sampling_plan(
        docs, weights, total_share, max_repeats, seed, fan_in
    ).drop(*ROW_KEY)


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    total_share: float = 1.0,
    max_repeats: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Return the document columns, with rows resampled according to ``plan_mixture``. Copies keep their ``doc_id``."""
    return select_documents_by_key(
        docs,
        _build_sampling_plan(docs, weights, total_share, max_repeats, seed, FAN_IN),
        ["source"],
    )


def _build_sampling_plan(
    docs: DataFrame,
    weights: Weights,
    total_share: float,
    max_repeats: float,
    seed: int,
    fan_in: int,
) -> DataFrame:
    if min(total_share, max_repeats) < 0 or fan_in < 2:
        raise ValueError(
            "the share and the repeats must not be negative, and a node needs at least two inputs"
        )
    doc_sizes = _with_size_and_sample_key(docs)
    totals = doc_sizes.groupBy(_SOURCE_KEY).agg(
        F.sum("size").alias("source_size"), F.count("*").alias("n_rows")
    )
    sources = _with_targets(
        materialize(_with_weights(materialize(totals), weights)),
        total_share,
        max_repeats,
    )
    rate = F.least(safe_divide("target", "source_size"), F.lit(max_repeats))
    sources = sources.withColumns(
        {"rate": rate, "nodes": F.ceil(F.col("n_rows") / fan_in)}
    )
    doc_rates = doc_sizes.join(sources, _SOURCE_KEY)

    fraction = F.col("rate") - F.floor("rate")
    candidates = doc_rates.select(
        _SOURCE_KEY,
        "ticket",
        "size",
        (fraction * F.col("size")).alias("mass"),
        F.pmod(F.xxhash64(F.lit(seed), "ticket"), "nodes").alias("node"),
    )
    n_leaves = sources.agg(F.max("nodes")).first()[0] or 1
    # Materialize the keys as rows for accurate size statistics. Spark would underestimate arrays and broadcast too much.
    selected_keys = materialize(
        _apply_dependent_rounding(candidates.filter("mass > 0"), n_leaves, fan_in, seed)
    )
    rounded_up = selected_keys.withColumn("extra", F.lit(1))
    copies = F.when(
        F.col("size") > 0, F.floor("rate") + F.coalesce("extra", F.lit(0))
    ).otherwise(0)
    return doc_rates.join(rounded_up, "ticket", "left").select(
        "doc_id",
        f"{_SOURCE_KEY}.source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        *(f"ticket.{name}" for name in ROW_KEY),
    )


def _with_size_and_sample_key(docs: DataFrame) -> DataFrame:
    """Compute each row's ``size`` and a deterministic sample key (``ticket``) that is unique even for duplicate rows."""
    sizes = with_row_key(select_text_columns(docs, "source"), ["source"]).select(
        "doc_id",
        *ROW_KEY,
        F.struct("source").alias(_SOURCE_KEY),
        F.size(extract_words(F.col("text"), SPACED_WORD_PATTERN))
        .cast("long")
        .alias("size"),
    )
    numbered = (
        sizes.groupBy(*sizes.columns)
        .count()
        .withColumn("repeat", F.explode(F.sequence(F.lit(1), "count")))
    )
    return materialize(
        numbered.select(
            "doc_id", _SOURCE_KEY, "size", F.struct(*ROW_KEY, "repeat").alias("ticket")
        )
    )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, DataFrame):
        source_key = F.struct(F.col("source").cast("string").alias("source")).alias(
            _SOURCE_KEY
        )
        weighted = sources.join(
            weights.groupBy(source_key).agg(F.sum("weight").alias("weight")),
            _SOURCE_KEY,
            "left",
        )
    else:
        ordered = with_row_number(
            sources, [], [F.col(f"{_SOURCE_KEY}.source").asc_nulls_last()], "place"
        )
        weight_index = ((F.col("place") - 1) % len(weights)).cast("int")
        weighted = ordered.withColumn(
            "weight", F.get(F.lit([float(weight) for weight in weights]), weight_index)
        )
    return weighted.select(
        *sources.columns,
        F.greatest(F.col("weight").cast("double"), F.lit(0.0)).alias("weight"),
    )


def _with_targets(
    sources: DataFrame, total_share: float, max_repeats: float
) -> DataFrame:
    """Compute each source's ``target`` by water-filling.

    The words per unit of weight increase until no further source reaches its cap. Each iteration collects one row.
    """
    limit = max_repeats * F.col("source_size")
    weight = F.col("weight")
    level = 0.0
    while True:
        is_capped = limit <= level * weight
        remaining_words = total_share * F.sum("source_size") - max_repeats * sum_where(
            "source_size", is_capped
        )
        # Sum the weights as decimals so that the result does not depend on row order.
        uncapped_weight = F.sum(F.when(~is_capped, weight.cast("decimal(38,15)"))).cast(
            "double"
        )
        next_level = sources.agg(
            F.try_divide(remaining_words, uncapped_weight)
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.withColumn(
                "target", F.least(limit.cast("double"), level * weight)
            )
        level = next_level


def _apply_dependent_rounding(
    candidates: DataFrame, n_leaves: int, fan_in: int, seed: int
) -> DataFrame:
    """Return the sample keys whose ``mass`` rounds up to ``size``. Each source's final residual rounds to nearest."""
    selected, n_nodes = [], n_leaves
    while True:
        rounded = materialize(
            _round_within_nodes(
                candidates, F.xxhash64(F.lit(seed), F.lit(len(selected)), "ticket")
            )
        )
        selected.append(rounded.select(F.explode("filled").alias("ticket")))
        candidates = rounded.drop("filled").withColumn(
            "node", F.floor(F.col("node") / fan_in)
        )
        if n_nodes == 1:
            return reduce(
                DataFrame.unionByName,
                selected,
                candidates.filter("2 * mass >= size").select("ticket"),
            )
        n_nodes = -(-n_nodes // fan_in)


def _round_within_nodes(candidates: DataFrame, random_bits: Column) -> DataFrame:
    """Return each node's rounded-up sample keys (``filled``) and the ``ticket``, ``size`` and ``mass`` of its residual.

    Documents are processed in descending size order, so the residual tends to be a small document.
    """
    uniform_draw = F.shiftrightunsigned(random_bits, 11) / float(1 << 53)
    entry = F.struct("size", "ticket", "mass", uniform_draw.alias("chance"))
    nodes = candidates.groupBy(_SOURCE_KEY, "node").agg(
        F.sort_array(F.collect_list(entry), asc=False).alias("entries")
    )
    entries = F.col("entries")

    def make_state(residual_idx: Column, mass: Column, rounded_up: Column) -> Column:
        return F.struct(
            residual_idx.alias("holder"), mass.alias("mass"), rounded_up.alias("filled")
        )

    def round_pair(state: Column, next_idx: Column) -> Column:
        residual_idx = state["holder"]
        total = state["mass"] + entries[next_idx]["mass"]
        max_mass = F.least(total, entries[residual_idx]["size"])
        min_mass = F.greatest(F.lit(0.0), total - entries[next_idx]["size"])
        # This probability preserves the residual document's expected mass.
        residual_gains = (
            entries[next_idx]["chance"] * (max_mass - min_mass)
            < state["mass"] - min_mass
        )

        def transfer_mass(recipient_idx: Column) -> Column:
            size = entries[recipient_idx]["size"]
            donor_idx = residual_idx + next_idx - recipient_idx
            overflow_state = make_state(
                donor_idx,
                total - size,
                F.concat(state["filled"], F.array(recipient_idx)),
            )
            return F.when(total >= size, overflow_state).otherwise(
                make_state(recipient_idx, total, state["filled"])
            )

        return let(
            F.when(residual_gains, residual_idx).otherwise(next_idx), transfer_mass
        )

    indices = F.slice(F.sequence(F.lit(0), F.size(entries) - 1), 2, F.size(entries))
    outcome = F.aggregate(
        indices,
        make_state(F.lit(0), entries[0]["mass"], F.array().cast("array<int>")),
        round_pair,
    )
    residual = entries[F.col("outcome.holder")]
    return with_columns_computed_once(nodes, outcome=outcome).select(
        _SOURCE_KEY,
        "node",
        residual["ticket"].alias("ticket"),
        residual["size"].alias("size"),
        "outcome.mass",
        F.transform("outcome.filled", lambda idx: entries[idx]["ticket"]).alias(
            "filled"
        ),
    )

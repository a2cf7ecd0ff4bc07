"""Per-job line validation. Each job checks only the fields it uses, so a line may pass one rule and fail another."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycart.functions.measures import sum_revenue, row_count
from tallycart.sources.csv_files import (
    ACTIVITY_LAYOUT,
    TRANSACTIONS_LAYOUT,
    CsvLayout,
    parse_lines,
)
from tallycart.storage.scratch import materialize

ACCEPTED = "admitted"
HEADER = "header"
FIELD_COUNT = "field_count"


@dataclass(frozen=True)
class ValidationRule:
    """Field count and parsing checks for a line. ``must_parse`` maps each required column to its reject reason."""

    name: str
    layout: CsvLayout
    min_fields: int
    max_fields: int | None = None
    must_parse: Mapping[str, str] = field(default_factory=dict)

    @property
    def reject_reasons(self) -> tuple[str, ...]:
        return (FIELD_COUNT, *self.must_parse.values())

    def outcome(self) -> Column:
        """Classify a parsed line as ``HEADER``, a reject reason or ``ACCEPTED``, in that order of precedence."""
        outcome = F.when(F.col("is_header"), HEADER).when(
            F.col("n_fields") < self.min_fields, FIELD_COUNT
        )
        if self.max_fields is not None:
            outcome = outcome.when(F.col("n_fields") > self.max_fields, FIELD_COUNT)
        for column, reason in self.must_parse.items():
            outcome = outcome.when(F.isnull(column), reason)
        return outcome.otherwise(ACCEPTED)


# Validation rules for each report.
ENGAGEMENT_RULE = ValidationRule("engagement", ACTIVITY_LAYOUT, min_fields=2)
INTERACTION_RULE = ValidationRule("interaction", ACTIVITY_LAYOUT, min_fields=4)
REVENUE_RULE = ValidationRule(
    "revenue", TRANSACTIONS_LAYOUT, min_fields=6, must_parse={"revenue": "bad_revenue"}
)
PEAK_HOUR_RULE = ValidationRule(
    "peak_hour",
    TRANSACTIONS_LAYOUT,
    min_fields=7,
    max_fields=7,
    must_parse={"transaction_ts": "bad_timestamp"},
)

ACTIVITY_RULES = (ENGAGEMENT_RULE, INTERACTION_RULE)
TRANSACTION_RULES = (REVENUE_RULE, PEAK_HOUR_RULE)


def validate(parsed: DataFrame, rules: Sequence[ValidationRule]) -> DataFrame:
    """Return one row per parsed line and rule, adding ``rule_name`` and ``outcome``."""
    results = (
        F.struct(F.lit(rule.name).alias("rule_name"), rule.outcome().alias("outcome"))
        for rule in rules
    )
    return parsed.select("*", F.inline(F.array(*results)))


def count_validation_outcomes(validated: DataFrame) -> DataFrame:
    """Count lines by rule, file and outcome."""
    return validated.groupBy("rule_name", "file_name", "outcome").agg(
        row_count("n_lines")
    )


@dataclass(frozen=True)
class AggregationResult:
    """The aggregated ``rows`` for lines that pass a rule, and the ``rejected`` line counts by reason."""

    rule: ValidationRule
    rows: DataFrame
    rejected: dict[str, int]


@dataclass(frozen=True, eq=False)
class AggregationSpec:
    """An aggregation over the lines that pass a rule.

    ``keys`` maps grouping column names to SQL expressions, and ``count`` names the output count column.
    """

    rule: ValidationRule
    keys: Mapping[str, str]
    count: str


def aggregate_valid_lines(
    lines: DataFrame, specs: Sequence[AggregationSpec]
) -> list[AggregationResult]:
    """Compute several aggregations over one export and count its rejected lines in a single pass.

    If any rule requires revenue, the results also include its sum. Rejected lines are counted by grouping on the
    validation outcome, because Spark's counters would double-count a split that is re-read after executor loss, and
    are discarded when no line is accepted.
    """
    key_names = list(dict.fromkeys(name for spec in specs for name in spec.keys))
    revenue_aggs = (
        [sum_revenue()]
        if any("revenue" in spec.rule.must_parse for spec in specs)
        else []
    )

    def build_group_key(spec_index: int, spec: AggregationSpec) -> Column:
        keys = (F.expr(spec.keys.get(name, "NULL")).alias(name) for name in key_names)
        return F.struct(
            F.lit(spec_index).alias("tally"),
            spec.rule.outcome().alias("outcome"),
            *keys,
        )

    exploded_keys = F.explode(F.array(*starmap(build_group_key, enumerate(specs))))
    validated = parse_lines(lines, specs[0].rule.layout).withColumn(
        "entry", exploded_keys
    )
    group_columns = (
        F.col("entry")[name].alias(name) for name in ("tally", "outcome", *key_names)
    )
    aggregated = materialize(
        validated.groupBy(*group_columns).agg(row_count("n_lines"), *revenue_aggs)
    )
    outcome_counts = {
        (row[0], row[1]): row[2]
        for row in aggregated.groupBy("tally", "outcome").sum("n_lines").collect()
    }

    def build_result(spec_index: int, spec: AggregationSpec) -> AggregationResult:
        accepted = aggregated.filter(
            (F.col("tally") == spec_index) & (F.col("outcome") == ACCEPTED)
        )
        rows = accepted.drop(
            "tally", "outcome", *(name for name in key_names if name not in spec.keys)
        )
        rejected_counts = {
            reason: outcome_counts.get((spec_index, reason), 0)
            for reason in spec.rule.reject_reasons
        }
        return AggregationResult(
            spec.rule, rows.withColumnRenamed("n_lines", spec.count), rejected_counts
        )

    return list(starmap(build_result, enumerate(specs)))

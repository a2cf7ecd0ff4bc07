"""Validate raw lines against each report's rules and split them into accepted and rejected lines."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycart.sinks.tables import publish_table
from tallycart.sources.admission import (
    ACTIVITY_RULES,
    ACCEPTED,
    HEADER,
    TRANSACTION_RULES,
    ValidationRule,
    validate,
)
from tallycart.sources.csv_files import parse_lines
from tallycart.sources.lines import read_lines

QUARANTINE = "quarantine"


@dataclass(frozen=True)
class ValidationResult:
    """A validation run's output folder, quarantine table, and table of accepted lines for each rule."""

    folder: str
    quarantine: DataFrame
    admitted: dict[str, DataFrame]


def classify_lines(
    activity_lines: DataFrame, transaction_lines: DataFrame
) -> DataFrame:
    """Return each line's validation ``outcome`` for every applicable rule. Each line is parsed once."""
    return _apply_rules(activity_lines, ACTIVITY_RULES).unionByName(
        _apply_rules(transaction_lines, TRANSACTION_RULES)
    )


def screen_files(
    spark: SparkSession, activity_path: str, transactions_path: str, output: str
) -> ValidationResult:
    """Write each report's accepted lines and quarantine its rejected lines with their reject reason."""
    return validate_and_quarantine_lines(
        read_lines(spark, activity_path), read_lines(spark, transactions_path), output
    )


def validate_and_quarantine_lines(
    activity_lines: DataFrame, transaction_lines: DataFrame, output: str
) -> ValidationResult:
    """Write the rejected lines with their reason, and each rule's accepted lines, in one pass over the input.

    ``output`` is partitioned into ``table=quarantine`` and one ``table=RULE`` partition per rule.
    """
    routed = (
        classify_lines(activity_lines, transaction_lines)
        .filter(F.col("outcome") != HEADER)
        .withColumn("reject_reason", F.nullif("outcome", F.lit(ACCEPTED)))
        .withColumn(
            "table",
            F.when(F.isnull("reject_reason"), F.col("rule_name")).otherwise(QUARANTINE),
        )
        .drop("outcome")
    )
    published = publish_table(routed, output, partition_by=["table"]).rows

    def read_partition(name: str) -> DataFrame:
        return published.filter(F.col("table") == name).drop("table")

    rules = ACTIVITY_RULES + TRANSACTION_RULES
    accepted_by_rule = {
        rule.name: read_partition(rule.name).drop("rule_name", "reject_reason")
        for rule in rules
    }
    return ValidationResult(output, read_partition(QUARANTINE), accepted_by_rule)


def _apply_rules(lines: DataFrame, rules: Sequence[ValidationRule]) -> DataFrame:
    validated = validate(parse_lines(lines, rules[0].layout), rules)
    return validated.select("rule_name", "line_id", "file_name", "line", "outcome")

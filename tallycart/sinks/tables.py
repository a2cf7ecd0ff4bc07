"""Write-once Parquet tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallycart.storage.files import publishing


@dataclass(frozen=True)
class PublishedTable:
    """A published table's directory and a DataFrame that reads from it."""

    folder: str
    rows: DataFrame


def publish_table(
    df: DataFrame, output_dir: str, partition_by: Sequence[str] = ()
) -> PublishedTable:
    """Atomically write ``df`` as a new Parquet table."""
    with publishing(df.sparkSession, output_dir) as staging_dir:
        df.write.partitionBy(*partition_by).parquet(staging_dir)
    return PublishedTable(
        output_dir, df.sparkSession.read.schema(df.schema).parquet(output_dir)
    )

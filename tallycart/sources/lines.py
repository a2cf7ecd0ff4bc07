"""Read and restore text files represented as rows of ``file_name``, ``line_id`` and ``line``.

A directory contains either plain files, with LF, CRLF or CR line endings, or a *partitioned* layout (``in_parts``): one
``file_name=NAME`` partition per file, holding its consecutive part files with LF line endings. The partitioned layout
lets many tasks write one very large file, and is used when restoring a line archive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycart.sources.tables import BATCH_BYTES, build_file_stream_reader

LINE_FEED = "\n"

_PARTS_SCHEMA = "value string, file_name string"
# Spark strips a byte order mark (BOM) from the start of every part file. In the partitioned layout, a line that starts
# with a BOM or with the guard (a Unicode noncharacter) is therefore escaped by prepending the guard.
_BYTE_ORDER_MARK, _GUARD = "\ufeff", "\uffff"


def read_lines(
    spark: SparkSession, path: str, name_prefix: str = "", line_end: str | None = None
) -> DataFrame:
    """Read the lines of a file or directory, with a ``line_id`` sort key that preserves each file's line order.

    Files whose name does not start with ``name_prefix`` are not opened. If set, ``line_end`` is the only line separator
    for plain files.
    """
    text_df = spark.read.text(path, lineSep=line_end)
    if "file_name" in text_df.columns:
        # Without an explicit schema, Spark would infer a partition value like 007 as a number.
        text_df = spark.read.schema(_PARTS_SCHEMA).text(path, lineSep=LINE_FEED)
    if name_prefix:
        text_df = text_df.filter(_extract_file_name(text_df).startswith(name_prefix))
    return text_df.select(
        _line_order().alias("line_id"),
        _extract_file_name(text_df).alias("file_name"),
        _extract_line(text_df).alias("line"),
    )


def stream_lines(
    spark: SparkSession,
    input_dir: str,
    batch_bytes: int = BATCH_BYTES,
    *,
    in_parts: bool = False,
) -> DataFrame:
    """Stream ``file_name`` and ``line`` from the files that land in a directory."""
    reader = build_file_stream_reader(spark, batch_bytes)
    text_df = (
        reader.schema(_PARTS_SCHEMA).text(input_dir, lineSep=LINE_FEED)
        if in_parts
        else reader.text(input_dir)
    )
    return text_df.select(
        _extract_file_name(text_df).alias("file_name"),
        _extract_line(text_df).alias("line"),
    )


def restore_files(archive: DataFrame, output_dir: str, *, keep_order: bool) -> str:
    """Append a line archive's files to ``output_dir`` and return that path. Shuffles only if ``keep_order`` is set."""
    if keep_order:
        archive = archive.orderBy("file_name", "line_id")
    line = F.col("line")
    needs_escape = line.startswith(_BYTE_ORDER_MARK) | line.startswith(_GUARD)
    escaped = F.when(needs_escape, F.concat(F.lit(_GUARD), line)).otherwise(line)
    archive.select("file_name", escaped.alias("line")).write.mode("append").partitionBy(
        "file_name"
    ).text(output_dir)
    return output_dir


def _extract_line(text_df: DataFrame) -> Column:
    if "file_name" not in text_df.columns:
        return text_df.value
    return F.when(
        text_df.value.startswith(_GUARD), F.substr(text_df.value, F.lit(2))
    ).otherwise(text_df.value)


def _extract_file_name(text_df: DataFrame) -> Column:
    if "file_name" in text_df.columns:
        return F.coalesce("file_name", F.lit(""))
    # Spark reports plain file names URI-encoded. Escape plus signs so that they are not decoded as spaces.
    return F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))


def _line_order() -> Column:
    """Build a sort key from the part file, split and row.

    Part numbers are zero-padded to only five digits, so names are compared by length first.
    """
    part_name = F.col("_metadata.file_name")
    return F.struct(
        F.length(part_name).alias("width"),
        part_name.alias("part"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("row"),
    )

"""Write the daily CSV export, partitioned as ``year=YYYY/month=MM/day=DD``."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, date_format, explode, lit, regexp_extract
from pyspark.sql.types import StringType, StructType

from pennyloom.functions.text import null_if_empty
from pennyloom.operators.columns import encode_nested, quoted

# Multiline CSV files are not splittable, so each must be small enough for a single task to read.
RECORDS_PER_FILE = 100_000

_PARTITION_FORMATS = {"year": "yyyy", "month": "MM", "day": "dd"}

# Standard CSV: quotes are escaped by doubling, backslashes are literal, and surrounding whitespace is preserved.
_CSV_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

RESERVED_COLUMNS = (*_PARTITION_FORMATS, "folder")


def day_partition_path(date_col: Column | str) -> Column:
    """Return the partition path for a date, relative to the export root."""
    return date_format(
        date_col,
        "/".join(f"'{name}='{pattern}" for name, pattern in _PARTITION_FORMATS.items()),
    )


def date_range(start: date, end: date) -> list[date]:
    """Return all dates from ``start`` to ``end``, inclusive."""
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]


def overwrite_day_partitions(
    records_df: DataFrame, root: str, days: Sequence[date]
) -> DataFrame:
    """Overwrite the partition for each of ``days`` with that day's records, and read the result back.

    Files have a header with columns in alphabetical order, and nested values are serialized as JSON. Days without
    records get a header-only file. Other partitions are left unchanged, and the write is idempotent.
    ``records_df`` is read twice, so it should be cached or materialized.
    """
    spark = records_df.sparkSession
    header = sorted(records_df.columns)
    export_df = encode_nested(records_df.filter(col("date").isin(list(days)))).select(
        *map(quoted, header)
    )
    _overwrite_partitions(
        export_df.withColumns(_folder_columns("date")), root, header=True
    )

    non_empty_days = {row.date for row in export_df.select("date").distinct().collect()}
    if empty_days := [day for day in days if day not in non_empty_days]:
        _overwrite_partitions(
            _build_header_rows(spark, header, empty_days), root, header=False
        )
    return _read_day_partitions(spark, root, days, export_df.schema)


def _build_header_rows(
    spark: SparkSession, header: Sequence[str], days: Sequence[date]
) -> DataFrame:
    """Build one row of column names per day, since dynamic partition overwrite skips partitions with no rows."""
    header_literals = [
        lit(name).alias(f"name_{index}") for index, name in enumerate(header)
    ]
    header_df = spark.range(1, numPartitions=1).select(
        explode(lit(list(days))).alias("date"), *header_literals
    )
    return header_df.withColumns(_folder_columns("date")).drop("date")


def _folder_columns(date_col: str) -> dict[str, Column]:
    return {
        name: date_format(date_col, pattern)
        for name, pattern in _PARTITION_FORMATS.items()
    }


def _overwrite_partitions(df: DataFrame, root: str, *, header: bool) -> None:
    (
        df.hint("rebalance", *_PARTITION_FORMATS)
        .write.partitionBy(*_PARTITION_FORMATS)
        .options(
            partitionOverwriteMode="dynamic",
            maxRecordsPerFile=RECORDS_PER_FILE,
            **_CSV_OPTIONS,
        )
        .csv(root, mode="overwrite", header=header, emptyValue="")
    )


def _read_day_partitions(
    spark: SparkSession, root: str, days: Sequence[date], schema: StructType
) -> DataFrame:
    paths = [
        f"{root}/year={day.year:04}/month={day.month:02}/day={day.day:02}"
        for day in days
    ]
    df = spark.read.options(**_CSV_OPTIONS, maxColumns=len(schema) + 1).csv(
        paths, schema, header=True, multiLine=True
    )
    string_cols = {
        field.name: null_if_empty(quoted(field.name))
        for field in schema
        if field.dataType == StringType()
    }
    partition_path = regexp_extract(
        "_metadata.file_path", r"(year=\d+/month=\d+/day=\d+)/[^/]+$", 1
    )
    return df.withColumns({"folder": partition_path} | string_cols)

"""Read the archive of daily CSV files as a single typed table.

Headers vary between files, and Spark's CSV reader maps columns by position. Each file is therefore read whole,
parsed with regular expressions and mapped using its own header. Daily partitions contain two kinds of file:
single-budget files named ``budget-<budget_id>-file-<file_id>.csv``, and files written by ``csv_export``, which
have a ``budget_id`` column. Every file is either limited to one day of one budget or capped in size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    format_string,
    get,
    lit,
    lower,
    ltrim,
    make_date,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    transform,
    when,
)
from pyspark.sql.types import DataType

from pennyloom import schemas
from pennyloom.functions.dates import parse_iso_date
from pennyloom.functions.text import null_if_empty
from pennyloom.operators.columns import with_computed_once
from pennyloom.sources.csv_export import day_partition_path
from pennyloom.sources.loose_files import list_files, write_files

# A field may start with a quoted section; an unterminated quote extends to the end of the input.
# Possessive quantifiers prevent regex recursion, so long fields cannot overflow the stack.
_QUOTED = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED}"?+)?+[^,\r\n]*+'
_RECORD = rf"(?=[^\r\n]){_FIELD}(?:,{_FIELD})*+"

_FILE_NAME = r"/budget-(-?\d+)-file-(-?\d+)\.csv$"
_DAY_FOLDER = r"year=(\d+)/month=(\d+)/day=(\d+)/[^/]+$"

FILE_COLUMNS = ["file_id", "budget_id", "file_day"]


def unpack_archive(export_files_df: DataFrame, root: str) -> None:
    """Unpack an archive stored as a table (one row per file) into daily partition directories."""
    path = format_string(
        "%s/budget-%d-file-%d.csv",
        day_partition_path("file_day"),
        "budget_id",
        "file_id",
    )
    write_files(export_files_df.select(path.alias("name"), "content"), root)


def _parse_file_path(path_col: str) -> list[Column]:
    day = make_date(
        *(
            regexp_extract(path_col, _DAY_FOLDER, group).try_cast("int")
            for group in (1, 2, 3)
        )
    )
    return [
        regexp_extract(path_col, _FILE_NAME, 2).try_cast("long").alias("file_id"),
        regexp_extract(path_col, _FILE_NAME, 1).try_cast("long").alias("budget_id"),
        day.alias("file_day"),
    ]


def read_files(spark: SparkSession, root: str) -> DataFrame:
    """Return one row per non-empty archive file, with ``FILE_COLUMNS``, ``written_at`` and ``content``."""
    df = spark.read.options(pathGlobFilter="*.csv", recursiveFileLookup=True).load(
        root, "binaryFile"
    )
    return df.select(
        *_parse_file_path("path"),
        df.modificationTime.alias("written_at"),
        df.content.cast("string"),
    )


def list_budget_files(spark: SparkSession, root: str) -> DataFrame:
    """Return one row per single-budget file in the archive, including empty files."""
    files_df = list_files(spark, root, "year=*/month=*/day=*").select(
        *_parse_file_path("path")
    )
    return files_df.filter(col("budget_id").isNotNull())


def _extract_raw_fields(record: Column) -> Column:
    return regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1)


def _unquote(field: Column) -> Column:
    unescaped = replace(
        regexp_extract(field, rf'\A"({_QUOTED})', 1), lit('""'), lit('"')
    )
    suffix = regexp_replace(field, rf'\A"{_QUOTED}"?+', "")
    return when(field.startswith('"'), concat(unescaped, suffix)).otherwise(field)


def split_records(files_df: DataFrame) -> DataFrame:
    """Split files into records with file metadata, ``position``, ``text``, raw ``fields`` and a ``complete`` flag.

    ``places`` holds the header index of ``budget_id`` and of each record field, or -1 if the column is missing.
    """
    content = ltrim("content", lit("\N{BYTE ORDER MARK}"))
    lines_df = with_computed_once(
        files_df, "lines", regexp_extract_all(content, lit(_RECORD), 0)
    )
    header_df = with_computed_once(
        lines_df, "header", transform(_extract_raw_fields(get("lines", 0)), _unquote)
    )
    expected_columns = lit(["budget_id", *schemas.RECORD_FIELDS])
    indexed_df = header_df.select(
        *FILE_COLUMNS,
        "written_at",
        size("header").alias("width"),
        transform(
            expected_columns,
            lambda name: array_position("header", name).cast("int") - 1,
        ).alias("places"),
        "lines",
    )
    records_df = indexed_df.select(
        "*", posexplode(F.slice("lines", 2, size("lines"))).alias("position", "text")
    )
    fields_df = with_computed_once(
        records_df, "fields", _extract_raw_fields(col("text"))
    )
    return fields_df.withColumn("complete", size("fields") == col("width")).drop(
        "lines", "width"
    )


def _cast_field(text: Column, data_type: DataType) -> Column:
    if data_type == schemas.DATE:
        return parse_iso_date(text)
    if data_type == schemas.LONG:
        return when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("long"))
    if data_type == schemas.BOOLEAN:
        return when(lower(text) == "true", True).when(lower(text) == "false", False)
    return null_if_empty(text)


def parse_complete_records(records_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Cast complete records to the ledger's types, keeping ``extra_columns``. Empty or malformed values become null."""
    ordered_values = transform(
        transform("places", lambda index: get("fields", index)), _unquote
    )
    values = col("values")
    return (
        records_df.filter("complete")
        .withColumn("values", ordered_values)
        .select(
            "file_id",
            coalesce("budget_id", _cast_field(values[0], schemas.LONG)).alias(
                "budget_id"
            ),
            "file_day",
            *(
                _cast_field(values[index], data_type).alias(name)
                for index, (name, data_type) in enumerate(
                    schemas.RECORD_TYPES.items(), start=1
                )
            ),
            *extra_columns,
        )
    )


def get_malformed_records(df: DataFrame) -> DataFrame:
    """Return the raw records whose field count does not match their file's header."""
    return df.filter(~col("complete")).select(
        *FILE_COLUMNS, "text", lit("wrong_field_count").alias("reason")
    )

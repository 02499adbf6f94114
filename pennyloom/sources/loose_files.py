"""Write and list individually named files from Spark tasks.

Spark's writers generate their own file names and its readers skip empty files. When file names or empty files
matter, tasks use Arrow's file systems (local, HDFS, S3, GCS, Azure) instead. The task functions are
closures, so executors need only pyarrow and not this package.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from pennyloom.sources.files import Folder


def _to_arrow_uri(spark: SparkSession, path: str) -> str:
    return re.sub(r"^s3a:", "s3:", Folder(spark, path).uri())


def write_files(files_df: DataFrame, output_dir: str) -> None:
    """Write each row's ``content`` to the relative path ``name``. A retried task overwrites the same files.

    Within a task, consecutive rows with the same name are streamed as chunks of one file, which is never fully buffered.
    """
    spark = files_df.sparkSession
    uri = _to_arrow_uri(spark, output_dir)
    Folder(spark, output_dir).create()

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = fs.FileSystem.from_uri(uri)
        ensure_dir = cache(file_system.create_dir)
        rows = (
            row
            for batch in batches
            for row in zip(batch["name"].to_pylist(), batch["content"], strict=True)
        )
        for name, chunks in groupby(rows, itemgetter(0)):
            ensure_dir(f"{root}/{name}".rpartition("/")[0])
            with file_system.open_output_stream(
                f"{root}/{name}", compression=None
            ) as stream:
                stream.writelines(content.as_buffer() for _, content in chunks)
        return iter(())

    files_df.select("name", "content").mapInArrow(
        write_batches, "name string"
    ).write.save(format="noop", mode="append")


def list_files(spark: SparkSession, base_dir: str, subdir_pattern: str) -> DataFrame:
    """Return the ``path`` of every file, including empty files, in the subdirectories matching a glob pattern."""
    uri = _to_arrow_uri(spark, base_dir)

    def list_subdir_files(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        file_system, root = fs.FileSystem.from_uri(uri)
        for batch in batches:
            for subdir in batch["name"].to_pylist():
                entries = file_system.get_file_info(fs.FileSelector(f"{root}/{subdir}"))
                yield pa.record_batch(
                    {
                        "path": pa.array(
                            [info.path for info in entries if info.is_file], pa.string()
                        )
                    }
                )

    subdirs = pa.table(
        {"name": pa.array(Folder(spark, base_dir).glob(subdir_pattern), pa.string())}
    )
    return spark.createDataFrame(subdirs).mapInArrow(list_subdir_files, "path string")

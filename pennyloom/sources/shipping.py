"""Distribute the library so that Python tasks can import it on executors where it is not installed."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from pennyloom.sources.files import Folder
from pennyloom.sources.scratch import new_scratch_path

_PACKAGE_DIR = Path(__file__).parents[1]

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Zip the library's sources and distribute them to all executors via the shared folder, once per application.

    Does nothing if the library was imported from an archive, since ``--py-files`` has already distributed it.
    """
    if spark.sparkContext in _shipped_contexts or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                source.relative_to(_PACKAGE_DIR.parent).as_posix(), source.read_bytes()
            )
    folder = Folder(spark, new_scratch_path(spark, "library"))
    folder.publish_bytes("pennyloom-sources.zip", buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.uri()}/pennyloom-sources.zip")
    _shipped_contexts.add(spark.sparkContext)

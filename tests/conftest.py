from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from pennyloom.session import build_session
from pennyloom.sources.warehouse import Warehouse
from tests import messy

pytest.register_assert_rewrite("tests.comparing")

# The tests run many tiny jobs, where the overhead of the JVM's optimizing JIT compiler and default garbage collector
# outweighs their benefit. Transparent huge pages are Linux-only.
JVM_OPTIONS = [
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:MetaspaceSize=512m",
    "-XX:+UseParallelGC",
    "-XX:+IgnoreUnrecognizedVMOptions",
    "-XX:+UseTransparentHugePages",
]


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": " ".join(JVM_OPTIONS),
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        # Use a zone far from both UTC and the service's local time to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    # Four threads, up to two attempts per task.
    session = build_session("local[4,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def snapshots() -> str:
    """Return the folder containing the sf0.001, sf0.01 and sf0.1 snapshots."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def messy_snapshot(snapshots: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a copy of the smallest snapshot with several hundred edge-case rows added, and return its path."""
    folder = tmp_path_factory.mktemp("snapshot")
    messy.write_snapshot(f"{snapshots}/sf0.001", folder)
    return str(folder)


@pytest.fixture
def written_plans(monkeypatch: pytest.MonkeyPatch) -> dict[str, str]:
    """Capture the physical plan of every Parquet write in the test, keyed by output path."""
    plans = {}
    original_write = DataFrameWriter.parquet

    def explain_and_write(
        writer: DataFrameWriter, path: str, **options: object
    ) -> None:
        execution = writer._df._jdf.queryExecution()
        plans[path] = writer._spark._jvm.PythonSQLUtils.explainString(
            execution, "formatted"
        )
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return plans


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))

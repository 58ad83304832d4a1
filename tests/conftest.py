"""Shared fixtures for the Spark session, sample data directories and custom source tables."""

import os
from collections.abc import Iterator
from contextlib import chdir
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdfast.session import build_session
from holdfast.sources.tables import SCHEMAS


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    # Start from a temporary directory so that, as on a cluster, the workers cannot import the package.
    with chdir(tmp_path_factory.mktemp("workers")):
        session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _get_sample_dir(scale_factor: str) -> str:
    if not (data_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample tables in {scale_factor}",
            pytrace=False,
        )
    return str(Path(data_dir, scale_factor))


@pytest.fixture(scope="session")
def tiny() -> str:
    return _get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def small() -> str:
    return _get_sample_dir("sf0.01")


@pytest.fixture
def tables(spark, tmp_path_factory):
    """Provide a function that writes source tables from records and returns their directory. Missing columns are null."""

    def write_tables(**records_by_table: list[dict]) -> str:
        data_dir = tmp_path_factory.mktemp("tables")
        for name, rows in records_by_table.items():
            schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
            pq.write_table(
                pa.Table.from_pylist(list(rows), schema), data_dir / f"{name}.parquet"
            )
        return str(data_dir)

    return write_tables


@pytest.fixture
def configure(spark):
    """Provide a function that overrides Spark session settings for the duration of the test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)

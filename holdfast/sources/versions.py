"""Immutable, versioned outputs named by date and version number, such as '210815 scores v12'."""

import re
from collections.abc import Callable, Iterable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from holdfast.session import run_concurrently
from holdfast.sources.csv_files import write_csv
from holdfast.sources.storage import (
    Journal,
    join_path,
    generate_staging_name,
    list_names,
    rename,
)
from holdfast.sources.tables import write_table

# The dated and undated name formats. Group 1 is the stem and group 2 the version number.
VERSIONED_NAME_PATTERNS = ("[0-9]{6} (.+) v([0-9]{1,9})", "(.+)_v([0-9]{1,9})")


def format_date_prefix(day: date) -> str:
    """Format a date as the YYMMDD prefix of a versioned name."""
    return f"{day:%y%m%d}"


def _list_versions(
    spark: SparkSession, folder: str, stem: str
) -> list[tuple[int, str]]:
    names = list_names(spark, folder)
    matches = (
        re.fullmatch(pattern, name)
        for name in names
        for pattern in VERSIONED_NAME_PATTERNS
    )
    return [
        (int(match[2]), match[0]) for match in matches if match and match[1] == stem
    ]


def latest_version(spark: SparkSession, folder: str, stem: str) -> str:
    """Return the path of the highest-numbered version of ``stem``, regardless of its date prefix."""
    versions = _list_versions(spark, folder, stem)
    if not versions:
        raise FileNotFoundError(f"{folder} holds no version of {stem!r}")
    return join_path(folder, max(versions)[1])


def get_next_version_name(
    spark: SparkSession, folder: str, stem: str, day: date | None
) -> str:
    """Return the name of the next version of ``stem``, with a date prefix if ``day`` is given."""
    latest, _ = max(_list_versions(spark, folder, stem), default=(0, None))
    return (
        f"{format_date_prefix(day)} {stem} v{latest + 1}"
        if day
        else f"{stem}_v{latest + 1}"
    )


def write_next_version(
    spark: SparkSession,
    folder: str,
    stem: str,
    day: date | None,
    write: Callable[[str], object],
) -> str:
    """Write the next version and return its name.

    ``write`` is called with a hidden staging name, so partial output is never visible as a version.
    """
    staging_name = generate_staging_name()
    write(staging_name)
    name = get_next_version_name(spark, folder, stem, day)
    rename(spark, join_path(folder, staging_name), join_path(folder, name))
    return name


def publish_csv(
    df: DataFrame, folder: str, stem: str, day: date, compression: str | None = None
) -> str:
    """Write a new CSV version, then overwrite the dashboard's unversioned copy. Return the version name."""
    write = partial(write_csv, df, folder, compression=compression)
    name = write_next_version(df.sparkSession, folder, stem, day, write)
    write(stem)
    return name


def write_bundle(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Write several tables to one folder concurrently, and return the written DataFrames by name."""
    writes = (partial(write_table, df, folder, name) for name, df in tables.items())
    return dict(zip(tables, run_concurrently(spark, *writes)))


def publish_report(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    folder: str,
    stem: str,
    day: date | None,
) -> str:
    """Publish several tables as a single new version, and return its name."""
    return write_next_version(
        spark,
        folder,
        stem,
        day,
        lambda name: write_bundle(spark, tables, join_path(folder, name)),
    )


def log_experiment(
    spark: SparkSession, records: Iterable[dict], folder: str, stem: str, day: date
) -> list[dict]:
    """Append each record to a new version of the log as it is produced, and return all records.

    ``spark.read.json`` can read the log at any time, even after an interrupted run.
    """
    journal = Journal(
        spark, join_path(folder, get_next_version_name(spark, folder, stem, day))
    )
    logged_records = []
    for record in records:
        journal.append(record)
        logged_records.append(record)
    return logged_records

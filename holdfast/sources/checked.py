"""Write-audit-publish for tables with unique, non-null keys, using metrics observed during the write.

The data is computed once. Spark collects the metrics while writing to a hidden staging folder, which is promoted to the
next version only if validation passes. Readers load the latest version, so they never see unvalidated or partial data.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from holdfast.functions.sql import all_not_null, column_list, quoted
from holdfast.operators.frames import require_columns
from holdfast.sources.storage import join_path, generate_staging_name, rename
from holdfast.sources.tables import read_table, write_table
from holdfast.sources.versions import latest_version, get_next_version_name

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PublishResult:
    """The metrics and outcome of a publish attempt, and the path of its data, whether published or rejected."""

    counts: dict[str, int]
    published: bool
    path: str


def validate_and_publish(
    df: DataFrame,
    folder: str,
    name: str,
    keys: Sequence[str],
    /,
    **extra_conditions: str,
) -> PublishResult:
    """Write ``df`` and publish it as the next version of ``name``, unless it has duplicate or null keys.

    Exact counts are collected for ``row_count``, ``null_key_rows``, ``surplus_rows`` (rows minus distinct keys, treating
    null as a value), and the rows matching each of ``extra_conditions``. Rejected data triggers a warning and
    stays in its staging folder for inspection.
    """
    require_columns(df, keys)
    spark = df.sparkSession
    observation = Observation()
    staging_path = join_path(folder, generate_staging_name())
    conditions = {
        "row_count": "true",
        "null_key_rows": f"NOT ({all_not_null(keys)})",
        "surplus_rows": "_surplus",
    }
    conditions |= extra_conditions
    metrics = (
        F.count_if(F.expr(condition)).alias(metric)
        for metric, condition in conditions.items()
    )
    write_table(
        flag_duplicates(df, keys).observe(observation, *metrics).drop("_surplus"),
        staging_path,
        "rows",
    )

    counts = {metric: observation.get[metric] for metric in conditions}
    if counts["null_key_rows"] or counts["surplus_rows"]:
        log.warning(
            "%s is not replaced, because the offer in %s has unsound keys: %s",
            name,
            staging_path,
            counts,
        )
        return PublishResult(counts, False, staging_path)
    rename(
        spark,
        staging_path,
        path := join_path(folder, get_next_version_name(spark, folder, name, None)),
    )
    return PublishResult(counts, True, path)


def read_published(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    """Read the latest published version of a table, or return None if there is none."""
    try:
        return read_table(spark, latest_version(spark, folder, name), "rows")
    except FileNotFoundError:
        return None


def flag_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a ``_surplus`` flag that is false for exactly one row per key, using a single shuffle.

    A row with the same key as the previous row in its partition is a known duplicate and need not be colocated with
    the key's other rows. Even a heavily skewed key therefore sends only about one row per Arrow batch to the same task.
    """

    @F.arrow_udf(BooleanType())
    def matches_previous_key(key: pa.Array) -> pa.Array:
        field_matches = (
            pc.coalesce(
                pc.equal(field[1:], field[:-1]),
                pc.and_(field[1:].is_null(), field[:-1].is_null()),
            )
            for field in key.flatten()
        )
        return pa.concat_arrays([pa.array([False]), reduce(pc.and_, field_matches)])[
            : len(key)
        ]

    key_columns = [F.col(quoted(name)) for name in keys]
    # A total ordering ensures that a retried task flags the same rows. The UDF must be evaluated after this sort.
    sorted_df = df.sortWithinPartitions(
        *key_columns, F.expr(f"xxhash64(string(struct({column_list(df.columns)})))")
    )
    salted_df = sorted_df.withColumn(
        "_task",
        F.when(
            matches_previous_key.asNondeterministic()(F.struct(*key_columns)),
            F.spark_partition_id(),
        ),
    )
    row_number = F.row_number().over(
        Window.partitionBy(*key_columns, "_task").orderBy("_task")
    )
    return salted_df.withColumn(
        "_surplus", F.col("_task").isNotNull() | (row_number > 1)
    ).drop("_task")

"""Cache extracts on disk to avoid querying a slow source on every run."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from holdfast.sources.storage import (
    join_path,
    generate_staging_name,
    list_names,
    rename,
)


def get_or_load_extract(
    spark: SparkSession,
    folder: str,
    name: str,
    load: Callable[[], DataFrame],
    refresh: bool = False,
) -> tuple[DataFrame, str]:
    """Return the named extract and its origin: 'source' if freshly loaded, or 'copy' if cached.

    ``load`` is called only on a cache miss or when ``refresh`` is set. A new snapshot is published only once
    complete, so a failed refresh leaves the previous one available and does not affect its readers.
    """
    cache_dir = join_path(folder, name)
    snapshots = list_names(spark, cache_dir)
    if snapshots and not refresh:
        return spark.read.parquet(join_path(cache_dir, snapshots[-1])), "copy"
    df = load()
    staging_path = join_path(cache_dir, generate_staging_name())
    snapshot_path = join_path(
        cache_dir, f"{int(snapshots[-1]) + 1 if snapshots else 1:08d}"
    )
    df.write.parquet(staging_path)
    rename(spark, staging_path, snapshot_path)
    return spark.read.schema(df.schema).parquet(snapshot_path), "source"

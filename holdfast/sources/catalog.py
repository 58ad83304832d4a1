"""Named tables in a namespace of Spark's built-in catalog, which needs no external metastore.

Each save writes new files before repointing the table to them. A failed save therefore leaves the previous table intact,
a table can be overwritten by a query that reads it, and readers of the old files are unaffected. The built-in catalog
is session-scoped, so a journal stored alongside the data lets the next session re-register the tables.
"""

import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.sql import column_list, quoted
from holdfast.sources.storage import Journal, join_path, qualify_path
from holdfast.sources.tables import CATALOG_PREFIX, list_tables

# Prefix for staging tables. It cannot collide with a valid user-supplied name.
_STAGING_MARKER = "_unfinished_"
# Bucketed writes sort within each task, where rows take over ten times their shuffle size in memory.
SORTED_PARTITION_SIZE = "24m"
_ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


class Catalog:
    """A namespace of tables stored in ``folder``. Previously saved tables are registered on initialization.

    Names are case-insensitive, start with a letter, and contain only letters, digits and underscores. Only one
    session may write to a folder at a time.
    """

    def __init__(self, spark: SparkSession, namespace: str, folder: str):
        self.spark = spark
        self.namespace = _validate_identifier(namespace)
        self.folder = qualify_path(spark, folder)
        spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {quoted(self.namespace)} LOCATION {_quote_path(self.folder)}"
        )
        self._journal = Journal(spark, join_path(self.folder, "journal"))
        for entry in {entry["name"]: entry for entry in self._journal}.values():
            self._require_replaceable(entry["name"])
            self._register(entry)

    def full_name(self, name: str) -> str:
        """Return the qualified table name, quoted for SQL."""
        return f"{quoted(self.namespace)}.{quoted(_validate_identifier(name))}"

    def names(self) -> list[str]:
        """Return the sorted names of the tables registered in the namespace."""
        return list_tables(self.spark, CATALOG_PREFIX + self.namespace)

    def load(self, name: str) -> DataFrame:
        """Load a table by name."""
        return self.spark.table(self.full_name(name))

    def query(
        self, sql: str, parameters: Mapping[str, object] | None = None
    ) -> DataFrame:
        """Run a SQL query in which ``{name}`` refers to a table in the namespace and ``:name`` to a parameter."""
        return self.spark.sql(
            sql,
            parameters,
            **{name: self.load(name) for name in re.findall(r"\{(\w+)\}", sql)},
        )

    def save(
        self, df: DataFrame, name: str, keys: Sequence[str] = (), buckets: int = 1
    ) -> DataFrame:
        """Create or overwrite the named table, and return it as loaded from the catalog.

        If ``keys`` are given, the table is bucketed by them. Tables with the same keys and number of ``buckets`` are
        grouped and joined on those keys without a shuffle. A skewed bucket is written by several tasks, but a
        bucketed join reads it in a single task.
        """
        self._require_replaceable(name)
        version = f"{_validate_identifier(name)}_{uuid.uuid4().hex}"
        entry = {
            "name": _validate_identifier(name),
            "files": version,
            "keys": list(keys),
            "buckets": buckets,
        }
        staging_table = f"{quoted(self.namespace)}.{_STAGING_MARKER}{version}"
        writer = df.write
        if keys:
            bucket_id = F.pmod(F.hash(*map(quoted, keys)), F.lit(buckets))
            rebalanced_df = (
                df.withColumn(version, bucket_id)
                .hint("rebalance", version)
                .drop(version)
            )
            writer = rebalanced_df.write.bucketBy(buckets, *keys).sortBy(*keys)
        with _reduced_partition_size(self.spark) if keys else nullcontext():
            writer.saveAsTable(
                staging_table, "parquet", path=join_path(self.folder, version)
            )
        entry["columns"] = self.spark.table(staging_table).schema.toDDL()
        self.spark.sql(f"DROP TABLE {staging_table}")
        self._journal.append(entry)
        self._register(entry)
        return self.load(name)

    def _require_replaceable(self, name: str) -> None:
        catalog = self.spark.catalog
        name = self.full_name(name)
        if catalog.tableExists(name) and catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(
                f"{name} was not saved here, and replacing it would delete its files"
            )

    def _register(self, entry: Mapping) -> None:
        """Register saved files as an external table, leaving the files of any replaced table in place."""
        name = self.full_name(entry["name"])
        keys = column_list(entry["keys"])
        bucket_spec = (
            f"CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {entry['buckets']:d} BUCKETS"
            if keys
            else ""
        )
        location = _quote_path(join_path(self.folder, entry["files"]))
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        self.spark.sql(
            f"CREATE TABLE {name} ({entry['columns']}) USING parquet {bucket_spec} LOCATION {location}"
        )


@contextmanager
def _reduced_partition_size(spark: SparkSession) -> Iterator[None]:
    """Temporarily lower the AQE advisory partition size, unless the session sets it explicitly."""
    if spark.conf.get(_ADVISORY_PARTITION_SIZE_KEY, None) is not None:
        yield
        return
    spark.conf.set(_ADVISORY_PARTITION_SIZE_KEY, SORTED_PARTITION_SIZE)
    try:
        yield
    finally:
        spark.conf.unset(_ADVISORY_PARTITION_SIZE_KEY)


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
        raise ValueError(f"{name!r} is no name for a table or a namespace")
    return name.lower()


def _quote_path(path: str) -> str:
    return "'" + re.sub(r"['\\]", r"\\\g<0>", path) + "'"

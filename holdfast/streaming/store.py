"""Parquet tables with atomic loads.

A table is a short list of *runs*, each a directory of files, as in an LSM tree. A load appends its rows, reduced to
one per key, as a new run, so its cost is proportional to its own size. Runs are merged on read. When there are too
many, the newest are compacted; an older run is included only once the newer runs together have reached its size.

A load commits by appending a journal record that lists the current runs. Readers use the latest record, so they
never see a partial load, and a load that is already committed is skipped. This module never deletes files;
``superseded_paths`` lists those that are safe to delete.
"""

import uuid
from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.sql import quoted
from holdfast.operators.frames import collect_bounded, create_small_df
from holdfast.sources.storage import Journal, join_path, list_names, get_size_bytes

QUARTER_PARTITION_EXPR = "year(month_start) * 10 + quarter(month_start)"
MAX_PARTITIONS = 100_000
MAX_RUNS = 12


def _identity(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class TableSpec:
    """Merge, read and partitioning logic for a stored table.

    ``combine`` reduces rows by key. It must be order-independent and accept its own output as input.
    ``present`` transforms the merged rows into the view that readers see. ``partition`` is the SQL expression
    used to partition the files.
    """

    name: str
    combine: Callable[[DataFrame], DataFrame] = _identity
    present: Callable[[DataFrame], DataFrame] = _identity
    partition: str | None = None

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the names of the partitions that the given rows belong to."""
        partitions_df = rows.selectExpr(f"concat('part=', {self.partition})").distinct()
        return {
            name
            for (name,) in collect_bounded(
                partitions_df, MAX_PARTITIONS, f"partitions of {self.name}"
            )
        }


class TableStore:
    """The tables in one directory, as of the last committed load. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self._journal = Journal(spark, join_path(folder, "loads"))
        last_commit = (
            self._journal[-1]
            if self._journal
            else {"load": None, "tables": {}, "settings": {}}
        )
        self.last_load = last_commit["load"]
        self._tables = last_commit["tables"]
        self._settings = last_commit["settings"]

    @property
    def load_count(self) -> int:
        """The number of committed loads."""
        return len(self._journal)

    def has_applied(self, load_id: str) -> bool:
        """Return whether the load has already been committed. May scan the entire journal."""
        return any(record["load"] == load_id for record in reversed(self._journal))

    def pin(self, setting: str, value: object) -> None:
        """Record a setting that affects the stored rows, raising if earlier loads used a different value."""
        if self._settings.setdefault(setting, str(value)) != str(value):
            raise ValueError(
                f"{self.folder} was built with {setting} {self._settings[setting]}, not {value}"
            )

    def declare(self, table: TableSpec, template_df: DataFrame) -> None:
        """Create an empty table if it does not exist, deriving its schema from ``template_df``."""
        schema = ", ".join(
            f"{quoted(name)} {dtype}"
            for name, dtype in table.combine(template_df).dtypes
        )
        self._tables.setdefault(table.name, {"schema": schema, "runs": []})

    def read(
        self,
        table: TableSpec,
        partitions: Collection[str] | None = None,
        only: Callable[[DataFrame], DataFrame] = _identity,
    ) -> DataFrame:
        """Read a table or selected partitions. ``only`` can filter by key before the runs are merged."""
        return table.present(
            table.combine(
                only(self._scan(table, self._tables[table.name]["runs"], partitions))
            )
        )

    def merge(self, table: TableSpec, updates: DataFrame) -> set[str]:
        """Append the updates as a new run, compact if needed, and return the partitions that received rows."""
        self.declare(table, updates)
        runs = self._tables[table.name]["runs"]
        new_run = self._write(table, updates)
        runs.append(new_run)
        if len(runs) > MAX_RUNS:
            runs_to_compact = [runs.pop(), runs.pop()]
            while runs and runs[-1]["bytes"] <= sum(
                run["bytes"] for run in runs_to_compact
            ):
                runs_to_compact.append(runs.pop())
            runs.append(self._write(table, self._scan(table, runs_to_compact)))
        return set(new_run["partitions"])

    def commit(self, load_id: str) -> None:
        """Commit the load to the journal, making the pending changes visible to readers."""
        self._journal.append(
            {"load": load_id, "tables": self._tables, "settings": self._settings}
        )
        self.last_load = load_id

    def superseded_paths(self) -> list[str]:
        """List the directories that the last load no longer references, for a retention job to delete between loads."""
        paths = []
        for name, metadata in self._tables.items():
            referenced = {
                (run["name"], partition)
                for run in metadata["runs"]
                for partition in run["partitions"]
            }
            for run in list_names(self.spark, join_path(self.folder, name)):
                folder = self._run_folder(name, run)
                paths += [
                    join_path(folder, entry)
                    for entry in list_names(self.spark, folder)
                    if (run, entry) not in referenced
                ]
        return paths

    def _scan(
        self,
        table: TableSpec,
        runs: list[dict],
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        schema = self._tables[table.name]["schema"]
        paths = [
            join_path(self._run_folder(table.name, run["name"]), partition)
            for run in runs
            for partition in run["partitions"]
            if partitions is None or partition in partitions
        ]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_small_df(self.spark, [], schema)
        )

    def _write(self, table: TableSpec, rows: DataFrame) -> dict:
        run_name = uuid.uuid4().hex
        rows = table.combine(rows)
        run_dir = self._run_folder(table.name, run_name)
        if table.partition:
            # Rebalance to produce evenly sized files and split skewed partitions across tasks.
            rebalanced_df = rows.selectExpr("*", f"{table.partition} AS part").hint(
                "rebalance", "part"
            )
            rebalanced_df.write.partitionBy("part").parquet(run_dir)
        else:
            rows.write.parquet(join_path(run_dir, "all"))
        return {
            "name": run_name,
            "bytes": get_size_bytes(self.spark, run_dir),
            "partitions": list_names(self.spark, run_dir),
        }

    def _run_folder(self, table_name: str, run_name: str) -> str:
        return join_path(join_path(self.folder, table_name), run_name)

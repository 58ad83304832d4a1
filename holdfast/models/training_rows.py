"""The Spark side of tree fitting: partitioning the training rows across executors and scanning them.

Rows are stored once, as compact blocks with one byte per value and one column per feature. A scan serves many
models at once, reads only their features, and transfers only partial sums, whose size depends on the models
rather than the row count. Scans keep no state on the executors, so losing an executor only means rereading
its blocks from shared storage.
"""

import math
import pickle
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import replace
from functools import cache, partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from holdfast.columns import TARGET_COLUMN
from holdfast.functions.sql import column_list, quoted
from holdfast.models.probes import (
    TEST,
    TRAIN,
    VALIDATION,
    ProbeResult,
    TrainingBlock,
    Probe,
    SplitBlock,
    filled,
)
from holdfast.operators.frames import aggregate, select_columns
from holdfast.operators.quantiles import FINE_CELLS_PER_OCTAVE, Distribution
from holdfast.session import run_concurrently
from holdfast.sources.storage import checkpoint

MAX_THRESHOLDS = 255

# Small inputs get one task per 50,000 rows, up to the number of cores. The upper limits cap a task's blocks at
# about 400 MB, given that every active model stores up to four bytes per row.
MIN_TASK_ROWS = 50_000
MAX_TASK_ROWS = 4_000_000
MAX_TASK_ROWS_FOR_MANY_MODELS = 500_000
BATCHES_PER_BLOCK = 5
# Partial sums are collected to the driver if there are at most this many (80 MB) and the tasks fit in a single
# wave. Otherwise, they are shuffled by model and merged on the executors, MERGE_FAN_IN payloads at a time.
MAX_COLLECTED_SUMS = 2**22
MERGE_FAN_IN = 32
# Each sum is serialized as a complex128 value and an int32 index.
_BYTES_PER_SUM = 20

_PAYLOAD_SCHEMA = StructType(
    [StructField("key", LongType()), StructField("data", BinaryType())]
)


def _serialize_payload(key: int, content: object) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array([key]), pa.array([pickle.dumps(content)], pa.binary())],
        _PAYLOAD_SCHEMA.names,
    )


def _collect_payloads(payloads_df: DataFrame) -> Iterator[tuple[int, pa.Buffer]]:
    table = payloads_df.toArrow()
    return zip(table["key"].to_pylist(), (data.as_buffer() for data in table["data"]))


def _serialize_block(
    block: TrainingBlock, feature_columns: Mapping[str, pa.Array]
) -> pa.RecordBatch:
    """Serialize a block as one row, with each feature's codes in a column named after the feature's index."""
    return pa.record_batch(
        {
            "data": pa.array(
                [pickle.dumps(vars(block) | {"codes": None})], pa.binary()
            ),
            **feature_columns,
        }
    )


def _get_feature_columns(record: pa.RecordBatch) -> dict[str, pa.Array]:
    return {name: record[name] for name in record.schema.names if name != "data"}


def _deserialize_block(record: pa.RecordBatch) -> TrainingBlock:
    """Deserialize a block from a single-row batch. The codes of features that were not read are left at zero."""
    block = TrainingBlock(**pickle.loads(record["data"][0].as_buffer()))
    feature_columns = _get_feature_columns(record)
    codes = np.zeros((max(map(int, feature_columns)) + 1, len(block.labels)), np.uint8)
    for name, column in feature_columns.items():
        codes[int(name)] = np.frombuffer(column[0].as_buffer(), np.uint8)
    return replace(block, codes=codes)


def _to_sparse(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    indices = np.flatnonzero(filled(sums))
    return indices.astype(np.int32), sums.take(indices)


def _merge_partial_sums(probe: Probe, payloads: Iterable[bytes]) -> np.ndarray:
    sums = np.zeros(sum(probe.sizes()), complex)
    for data in payloads:
        indices, values = pickle.loads(data)
        np.add.at(sums, indices.astype(np.intp), values.view(sums.dtype))
    return sums


def _build_blocks(
    thresholds: list, splits: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    while group := list(islice(batches, BATCHES_PER_BLOCK)):
        # Sort by role so that scans of the first split can slice contiguous rows instead of copying them.
        table = pa.Table.from_batches(group).sort_by("role_0")
        lanes, labels, *rest, row_hashes = (
            column.to_numpy() for column in table.columns
        )
        roles = {split: role.astype(np.uint8) for split, role in zip(splits, rest)}
        values = (
            np.where(np.isnan(column), -np.inf, column)
            for column in rest[len(splits) :]
        )
        codes = np.array(list(map(np.searchsorted, thresholds, values)), np.uint8)
        block = TrainingBlock(
            int(lanes[0]),
            codes,
            labels.astype(np.uint8),
            row_hashes.astype(np.uint32),
            roles,
        )
        yield _serialize_block(
            block,
            {
                str(feature): pa.array([column.tobytes()])
                for feature, column in enumerate(codes)
            },
        )


def scan_tasks(shards: int, cores: int, feature_bytes: int, sums: int) -> int:
    """Return the number of tasks for a scan, given that each task may emit up to ``sums`` partial sums.

    The larger the histograms, the more shards each task aggregates before emitting them. A scan therefore transfers
    no more bytes than the feature data holds, unless more are needed to keep every core busy.
    """
    return min(shards, max(cores, feature_bytes // (sums * _BYTES_PER_SUM)))


def _serialize_probes(
    probes: Sequence[Probe], lane_count: int
) -> list[tuple[int, bytes]]:
    """Return (lane, bytes) pairs. Probes are serialized separately so a task deserializes only the trees it needs."""
    return [(probe.model % lane_count, probe.packed()) for probe in probes]


def _iter_blocks_with_probes(
    packed: list[tuple], batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[TrainingBlock, dict[str, pa.Array], dict[int, Probe]]]:
    @cache
    def get_lane_probes(target_lane: int) -> dict[int, Probe]:
        return {
            key: Probe.unpacked(data)
            for key, (lane, data) in enumerate(packed)
            if lane == target_lane
        }

    for record in (
        batch.slice(row, 1) for batch in batches for row in range(len(batch))
    ):
        block = _deserialize_block(record)
        yield block, _get_feature_columns(record), get_lane_probes(block.lane)


def _compute_partial_sums(
    packed: list[tuple], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sums = {}
    for block, feature_columns, probes in _iter_blocks_with_probes(packed, batches):
        get_split_block = cache(
            partial(SplitBlock, block, features=list(map(int, feature_columns)))
        )
        for key, probe in probes.items():
            if key not in sums:
                sums[key] = _merge_partial_sums(probe, [])
            get_split_block(probe.split).add_to(sums[key], probe)
    return (
        _serialize_payload(key, _to_sparse(probe_sums))
        for key, probe_sums in sums.items()
    )


def _downcast_steps(steps: np.ndarray) -> np.ndarray:
    """Downcast steps to the smallest signed integer type that fits, which is rarely wider than int16."""
    return steps.astype(np.min_scalar_type(-1 - int(np.abs(steps).max())))


def _update_blocks(
    packed: list[tuple], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block, feature_columns, probes in _iter_blocks_with_probes(packed, batches):
        steps = {
            probe.model: _downcast_steps(probe.steps(block))
            for probe in probes.values()
        }
        yield _serialize_block(replace(block, steps=steps), feature_columns)


def _tree_reduce_on_executors(
    payloads_df: DataFrame, probes: Sequence[Probe], payload_count: int
) -> DataFrame:
    """Tree-reduce ``payload_count`` payloads per probe, one from each task. The final level computes the result."""
    # Merging does not need the finished trees, and each task deserializes only the probes whose sums it receives.
    serialized_probes = [
        replace(probe, trees=[], cells={}).packed() for probe in probes
    ]

    def merge_group(group_key: tuple, table: pa.Table, is_final: bool) -> pa.Table:
        key, branch = (part.as_py() for part in group_key)
        probe = Probe.unpacked(serialized_probes[key])
        sums = _merge_partial_sums(probe, (data.as_buffer() for data in table["data"]))
        payload = _serialize_payload(
            key, tuple(probe.answer(sums)) if is_final else _to_sparse(sums)
        )
        return pa.table(payload).append_column("branch", pa.array([branch]))

    def reduce_level(df: DataFrame, is_final: bool) -> DataFrame:
        grouped = df.selectExpr(
            "key", "data", f"branch div {MERGE_FAN_IN} AS branch"
        ).groupBy("key", "branch")
        return grouped.applyInArrow(
            lambda group_key, table: merge_group(group_key, table, is_final), df.schema
        )

    payloads_df = payloads_df.selectExpr(
        "key", "data", f"bigint(spark_partition_id() % {payload_count}) AS branch"
    )
    while (payload_count := math.ceil(payload_count / MERGE_FAN_IN)) > 1:
        payloads_df = reduce_level(payloads_df, is_final=False)
    return reduce_level(payloads_df, is_final=True)


class TrainingRows:
    """Labelled rows, binned and cached on the executors for the duration of the ``with`` block.

    ``df`` should already be materialized, and each column in ``splits`` assigns every row to a dataset. If there
    are too few rows to use all cores, ``many_models`` replicates them. Each replica (lane) serves some of the models.
    """

    def __init__(
        self,
        df: DataFrame,
        features: Sequence[str],
        splits: Sequence[str] = ("dataset",),
        many_models: bool = False,
    ):
        if not features:
            raise ValueError("there are no features to fit a model on")
        self.features = list(features)
        churn_rate_exprs = {
            split: f"avg({TARGET_COLUMN}) FILTER (WHERE {quoted(split)} = 'train')"
            for split in splits
        }
        distribution, churn_rates = run_concurrently(
            df.sparkSession,
            partial(Distribution, df, features, FINE_CELLS_PER_OCTAVE),
            aggregate(df, [], **churn_rate_exprs).first,
        )
        self.churn_rates = churn_rates.asDict()
        self.thresholds = list(distribution.cut_points(MAX_THRESHOLDS).values())

        cores = df.sparkSession.sparkContext.defaultParallelism
        usable_cores = min(cores, math.ceil(distribution.row_count / MIN_TASK_ROWS))
        max_task_rows = MAX_TASK_ROWS_FOR_MANY_MODELS if many_models else MAX_TASK_ROWS
        self._shards = max(
            2, usable_cores, math.ceil(distribution.row_count / max_task_rows)
        )
        self._most_fetched_tasks = max(2, cores)
        self._lanes = max(1, cores // self._shards) if many_models else 1
        self._tasks_for = partial(
            scan_tasks, self._shards, cores, distribution.row_count * len(features)
        )
        self._blocks = checkpoint(self._packed(df, splits)).persist()
        self._chosen = ()

    def __enter__(self) -> "TrainingRows":
        return self

    def __exit__(self, *exc_info) -> None:
        self._blocks.unpersist()

    def _packed(self, df: DataFrame, splits: Sequence[str]) -> DataFrame:
        role_template = f"CASE {{}} WHEN 'train' THEN {TRAIN} WHEN 'validation' THEN {VALIDATION} ELSE {TEST} END"
        projected_df = df.selectExpr(
            f"explode(sequence(0, {self._lanes - 1})) AS lane",
            TARGET_COLUMN,
            *(
                f"{role_template.format(quoted(split))} AS role_{position}"
                for position, split in enumerate(splits)
            ),
            *(
                f"double({quoted(name)}) AS feature_{position}"
                for position, name in enumerate(self.features)
            ),
            # Keep this last: Spark's constraint inference doubles its work for each alias that follows.
            f"xxhash64({column_list(df.columns)}) AS draw",
        )
        partition_id = F.expr(
            f"int(lane * {self._shards} + pmod(shiftright(draw, 32), {self._shards}))"
        )
        partitioned_df = projected_df.repartitionById(
            self._lanes * self._shards, partition_id
        )
        schema = ", ".join(
            f"`{name}` binary" for name in ("data", *range(len(self.features)))
        )
        return partitioned_df.mapInArrow(
            partial(_build_blocks, self.thresholds, splits), schema
        )

    def _blocks_with(self, features: set[int]) -> DataFrame:
        """Select only these features from the blocks. The last projection is memoized, as scans often repeat it."""
        if self._chosen[:2] != (self._blocks, features):
            self._chosen = (
                self._blocks,
                features,
                select_columns(self._blocks, "data", *map(str, sorted(features))),
            )
        return self._chosen[2]

    def scan(self, probes: Sequence[Probe]) -> list[ProbeResult]:
        """Compute the results of all probes in a single pass over the rows."""
        sum_count = sum(sum(probe.sizes()) for probe in probes)
        task_count = int(self._tasks_for(sum_count))
        blocks_df = self._blocks_with(
            {feature for probe in probes for feature in probe.cells}
        )
        # Coalescing only happens when shards outnumber cores, in which case there is a single lane.
        blocks_df = (
            blocks_df.coalesce(task_count) if task_count < self._shards else blocks_df
        )
        payloads_df = blocks_df.mapInArrow(
            partial(_compute_partial_sums, _serialize_probes(probes, self._lanes)),
            _PAYLOAD_SCHEMA,
        )
        results, payloads = {}, defaultdict(list)
        if (
            task_count > self._most_fetched_tasks
            or task_count * sum_count > MAX_COLLECTED_SUMS
        ):
            merged_df = _tree_reduce_on_executors(payloads_df, probes, task_count)
            results = {
                key: ProbeResult(*pickle.loads(data))
                for key, data in _collect_payloads(merged_df)
            }
        else:
            for key, data in _collect_payloads(payloads_df):
                payloads[key].append(data)
        return [
            results.get(key) or probe.answer(_merge_partial_sums(probe, payloads[key]))
            for key, probe in enumerate(probes)
        ]

    def fold(self, probes: Sequence[Probe]) -> None:
        """Checkpoint each row's summed leaf values for these models, so later scans do not re-evaluate their trees."""
        update_partition = partial(
            _update_blocks, _serialize_probes(probes, self._lanes)
        )
        updated_df = checkpoint(
            self._blocks.mapInArrow(update_partition, self._blocks.schema)
        )
        self._blocks.unpersist()
        self._blocks = updated_df.persist()

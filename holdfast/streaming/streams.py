"""Structured Streaming jobs that each incrementally maintain one stored table.

Rows can arrive more than a year late and must never be dropped, so there are no watermarks. The stored table
itself is the state, which avoids a second copy in Spark's state store. Each micro-batch is reduced to one row
per key and appended to the table, whose merge operation is order-independent, so neither batch boundaries nor
restarts affect the result. Read the table at any time with ``TableStore(spark, output_dir).read(TABLE)``.

Each job takes a streaming DataFrame and returns the running query. Without a trigger ``interval`` such as
'5 minutes', the query processes the available data and stops; the next run resumes from the checkpoint.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from holdfast.columns import HOLDING_KEY, HOLDING_MONTH_KEY, PARENT_MONTH_KEY
from holdfast.functions.sql import all_not_null
from holdfast.models.scoring import load_model, score
from holdfast.operators.frames import (
    aggregate,
    collect_bounded,
    with_columns,
    repartition_by_keys,
    last_per_key,
    lookup_join,
    select_columns,
)
from holdfast.operators.labels import in_run_up, get_churn_events, months_up_to
from holdfast.settings import AS_OF
from holdfast.sources.exports import (
    FIELDS,
    split_content_lines,
    read_file_lines,
    import_lines,
    with_file_names,
    with_versions,
)
from holdfast.sources.storage import join_path
from holdfast.sources.tables import SCHEMAS, materialize
from holdfast.streaming.store import TableSpec, TableStore

MAX_FILES_PER_BATCH = 10_000

_EXPORT_KEY = ["folder", "stem"]
_RECENCY_ORDER = ["version", "file_name", "modified_at", "file_id"]


def read_landing_stream(
    spark: SparkSession,
    landing_dir: str,
    table: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files recursively from a landing directory, using a source table's schema."""
    reader = spark.readStream.schema(SCHEMAS[table]).option("recursiveFileLookup", True)
    if files_per_batch:
        reader.option("maxFilesPerTrigger", files_per_batch)
    # By default, Spark ignores files that are more than a week older than the newest file.
    return reader.option("maxFileAge", "36500d").parquet(landing_dir)


def read_file_metadata_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the paths and names of files arriving anywhere under a directory, without opening the files."""
    reader = spark.readStream.schema(
        "path string, modificationTime timestamp, length long, content binary"
    )
    reader = reader.options(
        recursiveFileLookup=True,
        maxFilesPerTrigger=MAX_FILES_PER_BATCH,
        maxFileAge="36500d",
    )
    files = reader.load(source_dir, "binaryFile")
    return with_file_names(
        files.selectExpr(
            "path", "xxhash64(path) AS file_id", "modificationTime AS modified_at"
        )
    )


def _get_query_id(batch_df: DataFrame) -> str:
    """Return the query ID, which is stable across restarts. A new ID means a lost checkpoint, which would duplicate rows."""
    return batch_df.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")


def _start_query(
    stream: DataFrame,
    output_dir: str,
    process_batch: Callable[[TableStore, DataFrame], object],
    interval: str | None,
    **pinned_settings: object,
) -> StreamingQuery:
    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = TableStore(batch_df.sparkSession, output_dir)
        for setting, value in {
            "stream": _get_query_id(batch_df),
            **pinned_settings,
        }.items():
            store.pin(setting, value)
        # Spark replays at most the batch that was in flight when the stream stopped, so check only the last load.
        if store.last_load != f"batch {batch_id}":
            process_batch(store, batch_df)
            store.commit(f"batch {batch_id}")

    writer = stream.writeStream.foreachBatch(apply_batch)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return writer.option(
        "checkpointLocation", join_path(output_dir, "progress")
    ).start()


def _start_upsert_query(
    stream: DataFrame,
    output_dir: str,
    table: TableSpec,
    interval: str | None,
    **pinned_settings: object,
) -> StreamingQuery:
    return _start_query(
        stream,
        output_dir,
        lambda store, batch_df: store.merge(table, batch_df),
        interval,
        **pinned_settings,
    )


def _aggregate_monthly_totals(rows: DataFrame) -> DataFrame:
    max_exprs = {
        name: f"max({name})"
        for name in (
            "monthly_flag_churn",
            "monthly_flag_downgrade",
            "last_extracted_at",
        )
    }
    rows = repartition_by_keys(rows, HOLDING_MONTH_KEY)
    return aggregate(
        rows,
        HOLDING_MONTH_KEY,
        source_rows="sum(source_rows)",
        arr="sum(arr)",
        **max_exprs,
    )


def _expand_label_months(losses: DataFrame) -> DataFrame:
    months_df = losses.selectExpr(
        *HOLDING_KEY,
        f"explode({months_up_to('loss_month')}) AS month_start",
        "loss_month",
    )
    return with_columns(
        months_df, kind=f"if({in_run_up('loss_month')}, 'exclude', 'label')"
    )


def _aggregate_holding_risk(rows: DataFrame) -> DataFrame:
    # Bitwise NOT reverses the sort order, which selects the lowest line number in the latest month.
    order_by = ["month_start", "~line_no"]
    return last_per_key(
        rows,
        HOLDING_KEY,
        order_by,
        peak_probability="max(peak_probability)",
        scored_rows="sum(scored_rows)",
    )


def _get_latest_files(files: DataFrame) -> DataFrame:
    return last_per_key(
        select_columns(files, *_EXPORT_KEY, *_RECENCY_ORDER),
        _EXPORT_KEY,
        _RECENCY_ORDER,
    )


def _filter_to_latest_files(rows: DataFrame) -> DataFrame:
    return lookup_join(
        rows,
        _get_latest_files(rows.where("is_file")),
        [*_EXPORT_KEY, *_RECENCY_ORDER],
        "semi",
    )


LEDGER_ROLLUP = TableSpec("ledger_rollup", _aggregate_monthly_totals)
CHURN_LABELS = TableSpec(
    "churn_labels",
    lambda rows: aggregate(rows, HOLDING_KEY, loss_month="min(loss_month)"),
    _expand_label_months,
)
CURRENT_PROFILES = TableSpec(
    "current_profiles",
    lambda rows: last_per_key(
        rows, PARENT_MONTH_KEY, ["loaded_at", "load_id"], versions="sum(versions)"
    ),
)
HOLDING_RISK = TableSpec("holding_risk", _aggregate_holding_risk)
LATEST_FILES = TableSpec("latest_files", _get_latest_files)
# Each file also gets a marker row, so that even an empty file supersedes an older version.
EXPORT_LINES = TableSpec(
    "export_lines",
    _filter_to_latest_files,
    lambda rows: select_columns(
        rows.where("NOT is_file"), *_EXPORT_KEY, "version", *FIELDS
    ),
)


def maintain_ledger_rollup(
    ledger: DataFrame, output_dir: str, *, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``LEDGER_ROLLUP``: revenue, churn and downgrade flags, and latest extraction time per holding and month."""
    flag_columns = ("monthly_flag_churn", "monthly_flag_downgrade")
    updates_df = ledger.selectExpr(
        *HOLDING_MONTH_KEY,
        "1L AS source_rows",
        "arr",
        *flag_columns,
        "extracted_at AS last_extracted_at",
    )
    return _start_upsert_query(updates_df, output_dir, LEDGER_ROLLUP, interval)


def maintain_churn_labels(
    ledger: DataFrame,
    output_dir: str,
    *,
    as_of: date = AS_OF,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``CHURN_LABELS``: the months to label or exclude before each holding's first churn event.

    If an earlier event arrives late, all months of the later event are retracted. Restarts must use the same ``as_of``.
    """
    updates_df = get_churn_events(ledger, as_of).selectExpr(
        *HOLDING_KEY, "first_any_churn AS loss_month"
    )
    return _start_upsert_query(
        updates_df, output_dir, CHURN_LABELS, interval, as_of=as_of
    )


def maintain_current_profiles(
    profile: DataFrame, output_dir: str, *, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``CURRENT_PROFILES``: the most recently loaded row per parent and month, with its ``versions`` count."""
    updates_df = with_columns(profile.where("parent_id IS NOT NULL"), versions="1L")
    return _start_upsert_query(updates_df, output_dir, CURRENT_PROFILES, interval)


def maintain_holding_risk(
    export: DataFrame, output_dir: str, model_dir: str, *, interval: str | None = None
) -> StreamingQuery:
    """Score incoming feature rows and maintain ``HOLDING_RISK``: each holding's current and peak score.

    Restarts must use the same model, because scores from different models are not comparable.
    """

    def process_batch(store: TableStore, batch_df: DataFrame) -> None:
        scored_df = score(batch_df, model).selectExpr(
            *HOLDING_MONTH_KEY,
            "line_no",
            "raw_probability",
            "churn_probability",
            "churn_probability AS peak_probability",
            "1L AS scored_rows",
        )
        store.merge(HOLDING_RISK, scored_df)

    model = load_model(export.sparkSession, model_dir)
    features_df = select_columns(
        export.where(all_not_null(HOLDING_KEY)),
        *HOLDING_MONTH_KEY,
        "line_no",
        *model.ensemble.features,
    )
    return _start_query(
        features_df, output_dir, process_batch, interval, model=model.fingerprint()
    )


def maintain_latest_exports(
    files: DataFrame, output_dir: str, *, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``EXPORT_LINES``: the valid lines from the latest version of each export.

    ``LATEST_FILES`` tracks the latest file per export, so files that are already superseded on arrival are never
    parsed. Invalid lines from the parsed files are written to the ``quarantine`` directory. ``files`` either comes
    from :func:`read_file_metadata_stream`, in which case large files are read in splits, or has a ``content`` column.
    """
    quarantine_dir = join_path(output_dir, "quarantine")
    file_key = [*_EXPORT_KEY, *_RECENCY_ORDER]

    def read_lines(files_to_parse_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        if "content" in batch_df.columns:
            # Rebalance to spread the parsing of very large files across tasks.
            return split_content_lines(
                batch_df.join(files_to_parse_df, file_key, "semi")
            ).hint("rebalance")
        paths = [
            row.path
            for row in collect_bounded(
                select_columns(files_to_parse_df, "path"),
                MAX_FILES_PER_BATCH,
                "files in a batch",
            )
        ]
        return lookup_join(
            read_file_lines(batch_df.sparkSession, paths),
            files_to_parse_df,
            ["path"],
            "inner",
        )

    def process_batch(store: TableStore, batch_df: DataFrame) -> None:
        new_files_df = materialize(batch_df.drop("content"))
        store.merge(LATEST_FILES, new_files_df)
        latest_files_df = store.read(
            LATEST_FILES, only=lambda rows: rows.join(new_files_df, _EXPORT_KEY, "semi")
        )
        files_to_parse_df = materialize(
            new_files_df.join(latest_files_df, file_key, "semi")
        )
        lines_df = import_lines(
            read_lines(files_to_parse_df, batch_df),
            quarantine_dir,
            f"batch_{store.load_count}",
        )
        markers_df = files_to_parse_df.selectExpr(*file_key, "true AS is_file")
        store.merge(
            EXPORT_LINES,
            lines_df.selectExpr(*file_key, "false AS is_file", *FIELDS).unionByName(
                markers_df, True
            ),
        )

    return _start_query(
        with_versions(files).where("version IS NOT NULL"),
        output_dir,
        process_batch,
        interval,
    )

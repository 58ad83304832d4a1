import shutil
from datetime import date, timedelta
from functools import partial
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from holdfast.operators import frames
from holdfast.operators.frames import aggregate
from holdfast.plans import ledger_sql
from holdfast.sources.tables import read_table
from holdfast.streaming import streams
from holdfast.streaming.labelled_ledger import LABELLED_LEDGER, apply_ledger_load
from holdfast.streaming.store import TableSpec, TableStore
from tests.comparison import assert_matches_sql
from tests.plain_model import sigmoid, make_stump
from tests.rows import (
    BASE_TIMESTAMP,
    make_export_rows,
    index_by_key,
    make_ledger_row,
    make_loss_row,
    month,
    months,
)


@pytest.fixture
def deliver(spark, tables, tmp_path):
    """Return a helper that lands source rows, runs a streaming job to completion and returns its table store."""
    landing_dir = tmp_path / "landing"
    store_path = str(tmp_path / "stored")
    file_numbers = count()
    landing_dir.mkdir()

    def land_and_process(job, *job_args, **rows_by_table) -> TableStore:
        (table,) = rows_by_table
        shutil.copy(
            f"{tables(**rows_by_table)}/{table}.parquet",
            landing_dir / f"{next(file_numbers)}.parquet",
        )
        job(
            streams.read_landing_stream(spark, str(landing_dir), table),
            store_path,
            *job_args,
        ).awaitTermination()
        return TableStore(spark, store_path)

    return land_and_process


@pytest.mark.parametrize("committed", [False, True])
def test_interrupted_batch_is_applied_exactly_once(
    spark, deliver, monkeypatch, tmp_path, committed
):
    def collect_totals(store: TableStore) -> dict:
        return {
            (row.parent_id, row.month_start.year): (row.source_rows, row.arr)
            for row in store.read(streams.LEDGER_ROLLUP).collect()
        }

    def interrupt_commit(
        store: TableStore, load_id: str, commit=TableStore.commit
    ) -> None:
        if committed:
            commit(store, load_id)
        raise InterruptedError

    rows = [
        make_ledger_row("2019-01"),
        make_ledger_row("2020-01"),
        make_ledger_row("2020-01", parent_id=None, arr=None),
    ]
    totals_before = collect_totals(
        deliver(streams.maintain_ledger_rollup, revenue_ledger=rows)
    )
    totals_after = {
        ("P1", 2019): (1, 100),
        ("P1", 2020): (2, 200),
        (None, 2020): (2, None),
    }
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(TableStore, "commit", interrupt_commit)
        deliver(streams.maintain_ledger_rollup, revenue_ledger=rows[1:])
    assert collect_totals(TableStore(spark, str(tmp_path / "stored"))) == (
        totals_after if committed else totals_before
    )

    store = deliver(streams.maintain_ledger_rollup, revenue_ledger=[])
    assert collect_totals(store) == totals_after
    assert len(store.superseded_paths()) == (0 if committed else 1)


def test_small_load_writes_incrementally_and_compaction_skips_large_run(
    spark, tmp_path, monkeypatch
):
    def merge_and_count_written_rows(row_count: int) -> int:
        existing_files = set(tmp_path.rglob("*.parquet"))
        store = TableStore(spark, str(tmp_path))
        store.merge(totals_spec, spark.range(row_count).selectExpr("id", "1L AS total"))
        store.commit(f"load {store.load_count}")
        return sum(
            pq.read_metadata(path).num_rows
            for path in set(tmp_path.rglob("*.parquet")) - existing_files
        )

    monkeypatch.setattr("holdfast.streaming.store.MAX_RUNS", 3)
    totals_spec = TableSpec(
        "totals", lambda df: aggregate(df, ["id"], total="sum(total)")
    )
    assert list(map(merge_and_count_written_rows, [50_000, 2, 2, 2, 2, 2])) == [
        50_000,
        2,
        2,
        4,
        2,
        4,
    ]
    store = TableStore(spark, str(tmp_path))
    assert dict(store.read(totals_spec).groupBy("total").count().collect()) == {
        6: 2,
        1: 49_998,
    }
    assert store.has_applied("load 1") and len(store.superseded_paths()) == 6


def test_restart_without_checkpoint_is_rejected(spark, deliver, tmp_path):
    deliver(streams.maintain_ledger_rollup, revenue_ledger=[make_ledger_row("2020-01")])
    restored_dir = shutil.copytree(
        tmp_path / "stored",
        tmp_path / "restored",
        ignore=shutil.ignore_patterns("progress"),
    )
    ledger_stream = streams.read_landing_stream(
        spark, str(tmp_path / "landing"), "revenue_ledger"
    )
    with pytest.raises(StreamingQueryException, match="was built with stream"):
        streams.maintain_ledger_rollup(
            ledger_stream, str(restored_dir)
        ).awaitTermination()


def test_earlier_loss_retracts_labels_of_later_loss(deliver):
    assert (
        deliver(
            streams.maintain_churn_labels, revenue_ledger=[make_ledger_row("2020-01")]
        )
        .read(streams.CHURN_LABELS)
        .count()
        == 0
    )
    deliver(
        streams.maintain_churn_labels,
        revenue_ledger=[
            make_loss_row("2021-03"),
            make_loss_row("2021-03", child_id="C2"),
        ],
    )
    store = deliver(
        streams.maintain_churn_labels,
        revenue_ledger=[
            make_loss_row("2020-05"),
            make_loss_row("2021-05", child_id="C2"),
        ],
    )
    rows = index_by_key(
        store.read(streams.CHURN_LABELS), "child_id", "month_start"
    ).values()
    assert len(rows) == 26 and {(row.child_id, row.loss_month) for row in rows} == {
        ("C1", month("2020-05")),
        ("C2", month("2021-03")),
    }
    labelled_months = sorted(
        f"{row.month_start:%Y-%m}"
        for row in rows
        if row.child_id == "C1" and row.kind == "label"
    )
    assert labelled_months == months("2019-05", "2020-02")
    with pytest.raises(StreamingQueryException, match="was built with as_of"):
        deliver(
            partial(streams.maintain_churn_labels, as_of=date(2022, 1, 15)),
            revenue_ledger=[make_loss_row("2021-09")],
        )


def test_keeps_entire_latest_profile_regardless_of_arrival_order(deliver):
    def make_profile_version(load_id: int, offset_days: int, **overrides) -> dict:
        return {
            "load_id": load_id,
            "parent_id": "P1",
            "month_start": month("2020-01"),
            "loaded_at": BASE_TIMESTAMP + timedelta(offset_days),
            **overrides,
        }

    deliver(
        streams.maintain_current_profiles,
        customer_profile=[
            make_profile_version(5, 1, industry="new"),
            make_profile_version(6, 9, parent_id=None),
        ],
    )
    late_rows = [
        make_profile_version(9, 0, industry="old", licences=1.0),
        make_profile_version(4, 1, industry="tied", licences=2.0),
    ]
    store = deliver(streams.maintain_current_profiles, customer_profile=late_rows)
    (row,) = store.read(streams.CURRENT_PROFILES).collect()
    assert (row.load_id, row.industry, row.licences, row.versions) == (
        5,
        "new",
        None,
        3,
    )


def test_late_arriving_month_updates_peak_risk_but_not_current_risk(deliver, tables):
    calibration_points = [
        {"raw_score": 0.0, "calibrated_score": 0.0},
        {"raw_score": 1.0, "calibrated_score": 0.5},
    ]
    model_dir = tables(
        model_trees=[make_stump("discount_pct", 0.5, -1.0, 2.0)],
        calibration_points=calibration_points,
    )
    feature_rows = make_export_rows(
        parent_id=["P", "P", "P", None],
        month_start=list(map(month, ["2020-01", "2020-02", "2020-02", "2020-03"])),
        discount_pct=[0.9, None, 0.2, 0.9],
    )
    deliver(streams.maintain_holding_risk, model_dir, feature_export=feature_rows[2:])
    store = deliver(
        streams.maintain_holding_risk, model_dir, feature_export=feature_rows[:2]
    )
    (row,) = store.read(streams.HOLDING_RISK).collect()
    assert row[5:] == pytest.approx(
        (2, sigmoid(-1), sigmoid(-1) / 2, sigmoid(2) / 2, 3)
    )
    other_model_dir = tables(
        model_trees=[make_stump("discount_pct", 0.6, -1.0, 2.0)],
        calibration_points=calibration_points,
    )
    with pytest.raises(StreamingQueryException, match="was built with model"):
        deliver(
            streams.maintain_holding_risk, other_model_dir, feature_export=feature_rows
        )


def test_keeps_only_latest_export_version(spark, deliver, tmp_path):
    file_ids = count()

    def make_csv_file_row(name: str, *amounts: str) -> dict:
        content = "".join(f"\nf,g,p,c,2020-01-01,n,s,{amount},,0" for amount in amounts)
        return {
            "file_id": next(file_ids),
            "folder": "desk",
            "file_name": name,
            "modified_at": BASE_TIMESTAMP,
            "content": content.encode(),
        }

    initial_files = [
        make_csv_file_row("a_v9.csv", "1"),
        make_csv_file_row("b_v10.csv", "2", "2"),
        make_csv_file_row("c_v1.csv", "3"),
        make_csv_file_row("d.csv", "4"),
    ]
    deliver(streams.maintain_latest_exports, export_files=initial_files)
    store = deliver(
        streams.maintain_latest_exports,
        export_files=[
            make_csv_file_row("200101 a v10.csv", "5", "x"),
            make_csv_file_row("b_v9.csv", "6"),
            make_csv_file_row("c_v2.csv"),
        ],
    )
    assert sorted(
        (row.stem, row.version, row.arr)
        for row in store.read(streams.EXPORT_LINES).collect()
    ) == [("a", 10, 5), ("b", 10, 2), ("b", 10, 2)]
    (quarantined_row,) = read_table(
        spark, tmp_path / "stored" / "quarantine", "batch_1"
    ).collect()
    assert (quarantined_row.file_name, quarantined_row.reason) == (
        "200101 a v10.csv",
        "bad arr",
    )


def test_file_stream_reads_only_latest_versions_across_input_splits(
    spark, configure, tmp_path
):
    def write_and_ingest_files(line_counts: dict[str, int]) -> dict:
        for name, line_count in line_counts.items():
            content = "header" + "".join(
                f"\r\nf,g,p,c,2020-01-01,é,s,{amount},,0"
                for amount in range(line_count)
            )
            (export_dir / name).write_bytes(content.encode("latin-1"))
        streams.maintain_latest_exports(
            streams.read_file_metadata_stream(spark, str(export_dir.parent)), store_path
        ).awaitTermination()
        lines_df = (
            TableStore(spark, store_path)
            .read(streams.EXPORT_LINES)
            .where("folder = 'a desk' AND child_name = 'é'")
        )
        file_stats_df = aggregate(
            lines_df, ["stem", "version"], lines="count(*)", arr="max(arr)"
        )
        return {row[:2]: row[2:] for row in file_stats_df.collect()}

    configure({"spark.sql.files.maxPartitionBytes": "4096"})
    export_dir = tmp_path / "drive" / "a desk"
    store_path = str(tmp_path / "stored")
    export_dir.mkdir(parents=True)
    expected = {("[a] 5%+", 3): (500, 499), ("b", 1): (2, 1)}
    assert (
        write_and_ingest_files(
            {"[a] 5%+_v3.csv": 500, "[a] 5%+_v2.csv": 9, "b_v1.csv": 2, "notes.txt": 1}
        )
        == expected
    )
    assert write_and_ingest_files({"[a] 5%+_v1.csv": 7}) == expected


def test_small_ledger_load_relabels_only_affected_holdings(
    spark, small, tables, tmp_path
):
    apply_ledger_load(
        read_table(spark, small, "revenue_ledger"), "history", str(tmp_path)
    )
    existing_files = set(tmp_path.rglob("*.parquet"))
    late_rows = [
        *(make_ledger_row(year_month) for year_month in months("2019-01", "2020-12")),
        make_loss_row("2021-01"),
    ]
    apply_ledger_load(
        read_table(spark, tables(revenue_ledger=late_rows), "revenue_ledger"),
        "late",
        str(tmp_path),
    )
    # Each month is written once as revenue and once with its labels. The loss is written once.
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in set(tmp_path.rglob("*.parquet")) - existing_files
        )
        == 2 * 24 + 1
    )


def test_incremental_ledger_loads_match_full_recompute(spark, tables, tmp_path):
    batches = [
        [
            *(
                make_ledger_row(year_month)
                for year_month in months("2018-11", "2021-08")
            ),
            make_loss_row("2021-03"),
        ],
        [make_loss_row("2019-12")],
        [
            make_ledger_row("2019-02", arr=0.5),
            make_loss_row("2020-08", "monthly_flag_downgrade"),
        ],
    ]
    loaded_rows = []
    for batch_id, batch in enumerate(batches):
        loaded_rows += batch
        batch_df = read_table(spark, tables(revenue_ledger=batch), "revenue_ledger")
        assert apply_ledger_load(batch_df, f"load {batch_id}", str(tmp_path))
        assert not apply_ledger_load(batch_df, f"load {batch_id}", str(tmp_path))
        labelled_df = TableStore(spark, str(tmp_path)).read(LABELLED_LEDGER)
        assert_matches_sql(
            labelled_df, ledger_sql.LABELLED_LEDGER, tables(revenue_ledger=loaded_rows)
        )


def test_ledger_rollup_partition_count_scales_with_row_count(
    spark, tables, tmp_path, monkeypatch
):
    monkeypatch.setattr(frames, "GATHERED_TASK_ROWS", 10)
    landing_dir = tables(
        revenue_ledger=[
            make_ledger_row("2020-01", child_id=f"C{i}") for i in range(120)
        ]
    )
    ledger_stream = streams.read_landing_stream(spark, landing_dir, "revenue_ledger")
    streams.maintain_ledger_rollup(ledger_stream, str(tmp_path)).awaitTermination()
    assert len(list(tmp_path.glob("ledger_rollup/*/all/part-*"))) >= 12
    rollup_df = TableStore(spark, str(tmp_path)).read(streams.LEDGER_ROLLUP)
    source_row_counts, partition_ids = zip(
        *rollup_df.selectExpr("source_rows", "spark_partition_id()").collect()
    )
    assert source_row_counts == (1,) * 120 and len(set(partition_ids)) >= 12

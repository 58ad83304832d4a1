"""Test row builders, shared assertions and plain-Python reference implementations."""

import math
from datetime import UTC, date, datetime
from itertools import product
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

BASE_TIMESTAMP = datetime(2021, 1, 1, 12, tzinfo=UTC)


def month(text: str) -> date:
    """Parse a yyyy-MM string into the first day of that month."""
    return date.fromisoformat(f"{text}-01")


def months(start: str, end: str) -> list[str]:
    """Return the yyyy-MM months from start to end, inclusive."""
    return [str(period) for period in pd.period_range(start, end, freq="M")]


def make_holding(**overrides) -> dict:
    return {
        "product_family": "Payroll",
        "product_group": "Core",
        "parent_id": "P1",
        "child_id": "C1",
        **overrides,
    }


def make_ledger_row(year_month: str, **overrides) -> dict:
    divisions = {"product_division": "HCM", "division_group": "HCM"}
    return (
        make_holding(
            month_start=month(year_month),
            arr=100.0,
            source_system="a",
            extracted_at=BASE_TIMESTAMP,
            **divisions,
        )
        | overrides
    )


def make_loss_row(
    year_month: str, flag: str = "monthly_flag_churn", **overrides
) -> dict:
    return (
        make_ledger_row(year_month, arr=0.0, product_last_month=month(year_month))
        | {flag: 1}
        | overrides
    )


def export_lines(*rows: dict) -> list[dict]:
    """Build feature export rows numbered from 1, each with a unique parent_id unless overridden."""
    labels = {"any_churn": 0, "customer_churn": 0, "product_churn": 0}
    return [
        make_holding(
            line_no=line_no,
            parent_id=f"P{line_no}",
            month_start=month("2019-10"),
            **labels,
        )
        | row
        for line_no, row in enumerate(rows, start=1)
    ]


def make_export_rows(**columns: list) -> list[dict]:
    """Build feature export rows from per-column value lists."""
    return export_lines(
        *(dict(zip(columns, values)) for values in zip(*columns.values(), strict=True))
    )


def records(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def index_by_key(df: DataFrame, *key_cols: str) -> dict:
    """Collect rows into a dict indexed by the key columns, asserting that keys are unique."""
    rows = df.collect()
    rows_by_key = {
        (
            tuple(row[name] for name in key_cols)
            if len(key_cols) > 1
            else row[key_cols[0]]
        ): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def compute_pairwise_auc(scores, labels) -> float | None:
    """Compute the AUC by comparing every positive-negative pair."""
    positives, negatives = (
        [score for score, label in zip(scores, labels) if label == target]
        for target in (1, 0)
    )
    pair_scores = [
        (pos > neg) + (pos == neg) / 2 for pos, neg in product(positives, negatives)
    ]
    return sum(pair_scores) / len(pair_scores) if pair_scores else None


def assert_stratified_split(pdf: pd.DataFrame, *holdout_names: str) -> None:
    """Assert that no parent spans datasets and each holdout takes 20% of each stratum's remaining parents."""
    assert (pdf.groupby("parent_id").dataset.nunique() == 1).all()
    parents = pdf.groupby("parent_id").agg(
        churned=("any_churn", "max"), dataset=("dataset", "first")
    )
    for _, stratum in parents.groupby("churned"):
        remaining = len(stratum)
        for name in holdout_names:
            assert (stratum.dataset == name).sum() == math.ceil(remaining / 5)
            remaining -= math.ceil(remaining / 5)


def assert_calibrated(pdf: pd.DataFrame) -> None:
    """Assert that both scores are in [0, 1] and the calibrated score is non-decreasing in the raw score."""
    assert (
        pdf.raw_probability.between(0, 1).all()
        and pdf.churn_probability.between(0, 1).all()
    )
    assert pdf.sort_values("raw_probability").churn_probability.is_monotonic_increasing


def read_report(report_dir: Path) -> pd.DataFrame:
    """Read a CSV report's part files into pandas without Spark."""
    return pd.concat(
        map(pd.read_csv, sorted(report_dir.glob("part-*"))), ignore_index=True
    )

"""Update the labelled ledger incrementally with each load, without reprocessing the full history."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from holdfast.columns import HOLDING_KEY, HOLDING_MONTH_KEY
from holdfast.functions.dates import closed_month_cutoff
from holdfast.functions.sql import all_not_null, literal
from holdfast.operators.frames import (
    aggregate,
    with_columns,
    last_per_key,
    select_columns,
)
from holdfast.operators.labels import (
    attach_labels,
    earliest_events,
    build_label_calendar,
    get_churn_events,
    filter_usable_months,
)
from holdfast.operators.ledger import filter_revenue_rows
from holdfast.session import run_concurrently
from holdfast.settings import AS_OF, HISTORY_START
from holdfast.sources.storage import checkpoint
from holdfast.streaming.store import QUARTER_PARTITION_EXPR, TableSpec, TableStore

# Keep the row from the latest load for each holding and month. A row marked as excluded acts as a tombstone.
LABELLED_LEDGER = TableSpec(
    "labelled_ledger",
    lambda df: last_per_key(df, HOLDING_MONTH_KEY, ["load_number"]),
    lambda df: filter_usable_months(df).drop("load_number"),
    QUARTER_PARTITION_EXPR,
)
REVENUE = TableSpec(
    "revenue",
    lambda df: aggregate(df, HOLDING_MONTH_KEY, arr="sum(arr)"),
    partition=QUARTER_PARTITION_EXPR,
)
LOSSES = TableSpec("losses", earliest_events)


def _merge_load(store: TableStore, load_df: DataFrame, as_of: date) -> None:
    """Merge a load into the ``revenue`` and ``losses`` tables, then relabel the affected holding-months.

    ``revenue`` retains currently excluded months, because an earlier churn event can make them usable again.
    """
    store.pin("as_of", as_of)
    ledger_df = load_df.where(
        f"month_start >= {literal(HISTORY_START)} AND {all_not_null(HOLDING_KEY)}"
    )
    revenue_df = select_columns(
        filter_revenue_rows(ledger_df, closed_month_cutoff(as_of)),
        *HOLDING_MONTH_KEY,
        "arr",
    )
    churn_events_df = get_churn_events(ledger_df, as_of)
    store.declare(LOSSES, churn_events_df)

    def filter_churned_holdings(df: DataFrame) -> DataFrame:
        return df.join(
            select_columns(churn_events_df, *HOLDING_KEY), list(HOLDING_KEY), "semi"
        )

    def merge_churn_events() -> DataFrame:
        previous_df = store.read(LOSSES, only=filter_churned_holdings)
        store.merge(LOSSES, churn_events_df)
        event_counts_df = aggregate(
            previous_df.union(store.read(LOSSES, only=filter_churned_holdings)),
            previous_df.columns,
            seen="count(*)",
        )
        return checkpoint(
            select_columns(
                build_label_calendar(event_counts_df.where("seen = 1")),
                *HOLDING_MONTH_KEY,
            )
        )

    quarters, relabel_keys_df = run_concurrently(
        store.spark, partial(store.merge, REVENUE, revenue_df), merge_churn_events
    )
    affected_keys_df = (
        select_columns(revenue_df, *HOLDING_MONTH_KEY).union(relabel_keys_df).distinct()
    )

    def make_affected_filter(
        join_keys: Sequence[str],
    ) -> Callable[[DataFrame], DataFrame]:
        return lambda df: df.join(affected_keys_df, list(join_keys), "semi")

    affected_revenue_df = store.read(
        REVENUE,
        quarters | REVENUE.partitions_of(relabel_keys_df),
        make_affected_filter(HOLDING_MONTH_KEY),
    )
    labelled_df = attach_labels(
        affected_revenue_df, store.read(LOSSES, only=make_affected_filter(HOLDING_KEY))
    )
    store.merge(
        LABELLED_LEDGER,
        with_columns(labelled_df, load_number=literal(store.load_count)),
    )


def apply_ledger_load(
    load_df: DataFrame, load_id: str, output_dir: str, *, as_of: date = AS_OF
) -> bool:
    """Merge new or late-arriving ledger rows into ``LABELLED_LEDGER``, and return whether the load was applied.

    A late row adds to a stored month's ARR, and a new or earlier churn event relabels, deletes or restores months.
    After each load the table matches a full recompute over all rows so far, regardless of arrival order. Replaying
    a committed ``load_id`` is a no-op. All loads into a folder must use the same ``as_of``.
    """
    store = TableStore(load_df.sparkSession, output_dir)
    if store.has_applied(load_id):
        return False
    _merge_load(store, load_df, as_of)
    store.commit(load_id)
    return True

"""Churn labels: find each holding's first churn events and label the preceding months."""

from datetime import date

from pyspark.sql import DataFrame

from holdfast.columns import HOLDING_KEY, LABEL_COLUMNS
from holdfast.functions.sql import all_not_null, literal
from holdfast.operators.frames import aggregate, with_columns
from holdfast.settings import (
    HISTORY_START,
    LABEL_MAX_LEAD_MONTHS,
    LABEL_MIN_LEAD_MONTHS,
)

# Maps each label to the column that holds its event month.
EVENT_COLUMNS = {label: f"first_{label}" for label in LABEL_COLUMNS}


def get_churn_events(ledger_df: DataFrame, as_of: date, *extra_exprs: str) -> DataFrame:
    """Extract churn event months from the ledger, excluding products still billed in the ``as_of`` month."""
    churn_df = ledger_df.where(
        f"""(monthly_flag_churn = 1 OR monthly_flag_downgrade = 1)
        AND month_start >= {literal(HISTORY_START)}
        AND product_last_month < {literal(as_of.replace(day=1))}
        AND {all_not_null(HOLDING_KEY)}"""
    )
    return churn_df.selectExpr(
        *HOLDING_KEY,
        "if(monthly_flag_churn = 1, month_start, NULL) AS first_customer_churn",
        "if(monthly_flag_downgrade = 1, month_start, NULL) AS first_product_churn",
        "month_start AS first_any_churn",
        *extra_exprs,
    )


def earliest_events(events: DataFrame) -> DataFrame:
    """Keep the earliest month of each event type per holding. Can be reapplied to merge partial results."""
    event_columns = [name for name in events.columns if name in EVENT_COLUMNS.values()]
    return aggregate(
        events, HOLDING_KEY, **{name: f"min({name})" for name in event_columns}
    )


def get_first_churn_events(ledger_df: DataFrame, as_of: date) -> DataFrame:
    """Return one row per churned holding with its first month of customer churn, product churn and either."""
    return earliest_events(get_churn_events(ledger_df, as_of))


def precedes_event_expr(event: str, min_lead: int, max_lead: int) -> str:
    """Build a predicate: ``month_start`` is ``min_lead`` to ``max_lead`` months before the event; false if no event."""
    return f"(month_start BETWEEN add_months({event}, -{max_lead}) AND add_months({event}, -{min_lead})) IS TRUE"


def in_run_up(event: str) -> str:
    """Build a predicate for the event month and the preceding months with too little lead time to act."""
    return precedes_event_expr(event, 0, LABEL_MIN_LEAD_MONTHS - 1)


def months_up_to(event: str) -> str:
    """Build a SQL array of the event month and the months within its maximum lead time; empty if no event."""
    months = ", ".join(
        f"add_months({event}, -{offset})" for offset in range(LABEL_MAX_LEAD_MONTHS + 1)
    )
    return f"if({event} IS NULL, array(), array({months}))"


def derive_labels_from_events(df: DataFrame) -> DataFrame:
    """Replace the event month columns with the three labels and ``excluded``."""
    labels = {
        label: f"int({precedes_event_expr(event, LABEL_MIN_LEAD_MONTHS, LABEL_MAX_LEAD_MONTHS)})"
        for label, event in EVENT_COLUMNS.items()
    }
    excluded = " OR ".join(map(in_run_up, EVENT_COLUMNS.values()))
    return with_columns(df, **labels, excluded=excluded).drop(*EVENT_COLUMNS.values())


def build_label_calendar(churn_df: DataFrame) -> DataFrame:
    """Build one row per churned holding and month affected by its events, with labels and ``excluded``."""
    months = ", ".join(map(months_up_to, EVENT_COLUMNS.values()))
    return derive_labels_from_events(
        churn_df.selectExpr(
            "*", f"explode(array_distinct(concat({months}))) AS month_start"
        )
    )


def attach_labels(monthly_df: DataFrame, churn_df: DataFrame) -> DataFrame:
    """Add the three labels and ``excluded`` to a DataFrame with one row per holding and month.

    Months are compared with the holding's event dates, so nothing is exploded before the join, and the
    row count per join key is bounded by the number of calendar months.
    """
    return derive_labels_from_events(
        monthly_df.join(churn_df, list(HOLDING_KEY), "left")
    )


def filter_usable_months(labelled_df: DataFrame) -> DataFrame:
    """Drop months flagged as ``excluded`` and months before the start of the churn history."""
    return labelled_df.where(
        f"NOT excluded AND month_start >= {literal(HISTORY_START)}"
    ).drop("excluded")

"""Historical monitoring jobs: feature drift, score change attribution and score backfills."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce
from itertools import count, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.columns import HOLDING_KEY, HOLDING_MONTH_KEY, LIVE_FEATURES
from holdfast.functions.dates import add_months, closed_month_cutoff, to_utc_date
from holdfast.functions.row_ids import row_id
from holdfast.functions.sql import (
    all_not_null,
    double_array,
    literal_at,
    column_list,
    literal,
    literal_list,
)
from holdfast.models.scoring import load_model, score
from holdfast.operators.attribution import monthly_changes
from holdfast.operators.cleaning import apply_treatments
from holdfast.operators.cumulative import (
    compare_with_baseline,
    median_expr,
    with_running_totals,
)
from holdfast.operators.frames import (
    aggregate,
    collect_bounded,
    with_columns,
    lookup_join,
    select_columns,
    create_small_df,
)
from holdfast.operators.labels import (
    EVENT_COLUMNS,
    derive_labels_from_events,
    get_churn_events,
    filter_usable_months,
)
from holdfast.operators.ledger import (
    with_growth_from_first_month,
    filter_revenue_rows,
    roll_up_monthly,
    filter_subscriptions,
    with_change_ratios,
)
from holdfast.operators.matrix import (
    retraining_source,
    scoring_source,
    service_features,
    spliced_history,
    with_profile,
)
from holdfast.operators.splits import in_training_window
from holdfast.settings import (
    AS_OF,
    DIVISION,
    FIRST_REFRESH,
    HISTORY_START,
    LABEL_MAX_LEAD_MONTHS,
)
from holdfast.sources.storage import resolve_output_folder
from holdfast.sources.tables import materialize, read_table, overwrite_partitions

MAX_MONTHS = 12_000

_EXPLODE_FEATURES_EXPR = f"posexplode({double_array(LIVE_FEATURES)}) AS (item, value)"


def monthly_feature_drift(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF, division: str = DIVISION
) -> DataFrame:
    """Measure each live feature's drift from the training window for every subsequent month.

    ``distribution_gap`` is the exact Kolmogorov-Smirnov distance between the monthly and training values,
    without imputation or clipping. Also returns the non-null count, null count and median of both samples.
    """
    ledger = read_table(spark, data_dir, "revenue_ledger")
    latest_month = (
        f"date({literal(retraining_source(ledger, as_of, division).newest_month())})"
    )
    after_training = (
        f"month_start > add_months({latest_month}, -{LABEL_MAX_LEAD_MONTHS})"
    )
    month_filter = f"{after_training} OR ({in_training_window(latest_month)})"
    profile = service_features(
        read_table(spark, data_dir, "customer_profile"), LIVE_FEATURES
    ).where(month_filter)
    features_df = with_profile(
        spliced_history(ledger, as_of, division, after_training).where(month_filter),
        profile,
        division,
    )
    values = features_df.selectExpr(
        f"if({after_training}, month_start, NULL) AS month_start",
        _EXPLODE_FEATURES_EXPR,
    )

    # Each feature has one row per month, so window partition size is bounded by the number of months.
    training_template = (
        "max(nvl2(month_start, NULL, `{0}`)) OVER (PARTITION BY item) AS training_{0}"
    )
    drift = compare_with_baseline(values, ["item"], "month_start").selectExpr(
        "month_start",
        f"{literal_at(LIVE_FEATURES, 'item')} AS feature",
        *(
            template.format(stat)
            for template in (training_template, "`{0}` AS month_{0}")
            for stat in ("values", "nulls", "median")
        ),
        "gap AS distribution_gap",
    )
    return drift.where("month_start IS NOT NULL")


def explain_score_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    division: str = DIVISION,
    model_dir: str | None = None,
) -> DataFrame:
    """Return each holding's month-over-month change in churn risk and the top contributing feature.

    All months of the scoring matrix are preprocessed with the model's saved treatments, then scored and explained.
    """
    model = load_model(spark, model_dir or data_dir, with_treatments=True)
    source = scoring_source(
        read_table(spark, data_dir, "revenue_ledger"), as_of, division
    )
    profile = service_features(
        read_table(spark, data_dir, "customer_profile"), LIVE_FEATURES
    )
    matrix = select_columns(
        with_profile(source.history(), profile, division),
        *HOLDING_MONTH_KEY,
        *LIVE_FEATURES,
    )
    # Repartition by holding before attribution, while rows are half as wide. This also avoids skew from large parents.
    prepared_df = apply_treatments(
        matrix.repartition(*HOLDING_KEY), model.treatments_of(LIVE_FEATURES)
    )
    return monthly_changes(
        score(prepared_df, model, LIVE_FEATURES), HOLDING_KEY, LIVE_FEATURES
    )


class _PointInTimeSources:
    """Source rows tagged with the first monthly run they were available to, so all runs can share the same scans."""

    def __init__(
        self, ledger: DataFrame, profile: DataFrame, runs: Sequence[date], division: str
    ):
        self.division, self.runs = division, runs
        ledger = filter_subscriptions(ledger).where(all_not_null(HOLDING_KEY))
        ledger = with_columns(
            ledger, known_from=self._run_after(to_utc_date("extracted_at"))
        )
        self.revenue = filter_revenue_rows(
            ledger.where(f"division_group = {literal(division)}")
        )
        profile = service_features(profile, (*LIVE_FEATURES, "loaded_at"))
        self.profile = with_columns(
            profile, known_from=self._run_after(to_utc_date("loaded_at"))
        ).drop("loaded_at")

        # Even once extracted, a churn event is not visible until the month after the product's last month.
        run_after_product_end = self._run_in_month_after("product_last_month")
        division_ledger = ledger.where(f"product_division = {literal(division)}")
        churn_events = get_churn_events(
            division_ledger,
            runs[-1],
            f"greatest(known_from, {run_after_product_end}) AS known_from",
        )
        churn_events = aggregate(
            churn_events,
            [*HOLDING_KEY, "known_from"],
            **{name: f"min({name})" for name in EVENT_COLUMNS.values()},
        )
        arr_totals = aggregate(
            self.revenue, [*HOLDING_MONTH_KEY, "known_from"], arr="sum(arr)"
        )
        # An ARR total is only needed if it is for the holding's earliest month as of its known_from run.
        first_month_expr = f"min(month_start) OVER (PARTITION BY {column_list(HOLDING_KEY)} ORDER BY known_from)"
        first_month_totals = with_columns(
            arr_totals, first_month=first_month_expr
        ).where("month_start = first_month")
        # Both arrays are bounded by the date range: at most one entry per run, or per run and month.
        first_month_totals = aggregate(
            first_month_totals,
            HOLDING_KEY,
            sums="collect_list(struct(known_from, month_start, arr))",
        )
        churn_events = aggregate(
            churn_events,
            HOLDING_KEY,
            losses=f"collect_list(struct(known_from, {column_list(EVENT_COLUMNS.values())}))",
        )
        self.holdings = materialize(
            first_month_totals.join(churn_events, list(HOLDING_KEY), "left")
        )

    def _run_in_month_after(self, date_expr: str) -> str:
        run_expr = f"date_add(add_months(trunc({date_expr}, 'month'), 1), {self.runs[0].day - 1})"
        return f"greatest({run_expr}, {literal(self.runs[0])})"

    def _run_after(self, date_expr: str) -> str:
        return self._run_in_month_after(
            f"date_sub({date_expr}, {self.runs[0].day - 1})"
        )

    def newest_rows(self) -> DataFrame:
        """Return each run's rows for its latest month, falling back a month whenever all rows are excluded."""
        recent_revenue = self.revenue.where(f"month_start >= {literal(HISTORY_START)}")
        month_availability = collect_bounded(
            aggregate(recent_revenue, ["month_start"], first="min(known_from)"),
            MAX_MONTHS,
            "months",
        )
        pending_months = {
            run: sorted(
                month
                for month, known_from in month_availability
                if known_from <= run and month <= closed_month_cutoff(run)
            )
            for run in self.runs
        }
        batches = []
        while not batches or any(pending_months.values()):
            batches.append(
                materialize(
                    self._rows(
                        {
                            run: months.pop()
                            for run, months in pending_months.items()
                            if months
                        }
                    )
                )
            )
            for row in select_columns(batches[-1], "as_of").distinct().collect():
                del pending_months[row.as_of]
        return reduce(DataFrame.union, batches)

    def _rows(self, month_by_run: Mapping[date, date]) -> DataFrame:
        run_months = (
            {"as_of": run, "month_start": month} for run, month in month_by_run.items()
        )
        run_months = F.broadcast(
            create_small_df(
                self.revenue.sparkSession, run_months, "as_of date, month_start date"
            )
        )
        revenue, profile = (
            source_df.join(run_months, "month_start").where("known_from <= as_of")
            for source_df in (self.revenue, self.profile)
        )
        df = roll_up_monthly(revenue, "as_of").join(self.holdings, list(HOLDING_KEY))
        df = with_columns(
            df,
            **{
                name: f"filter({name}, x -> x.known_from <= as_of)"
                for name in ("sums", "losses")
            },
        )
        event_exprs = {
            name: f"array_min(losses.{name})" for name in EVENT_COLUMNS.values()
        }
        df = with_columns(df, first_month="array_min(sums.month_start)", **event_exprs)
        df = with_columns(
            df,
            first_arr="aggregate(sums, 0D, (n, x) -> n + if(x.month_start = first_month, x.arr, 0D))",
        )
        df = with_change_ratios(
            with_growth_from_first_month(
                filter_usable_months(derive_labels_from_events(df))
            )
        )
        return select_columns(
            with_profile(df, profile, self.division, "as_of"),
            "as_of",
            *HOLDING_MONTH_KEY,
            "arr",
            *LIVE_FEATURES,
        )


def _fill_with_run_medians(df: DataFrame) -> DataFrame:
    values = df.selectExpr("as_of", _EXPLODE_FEATURES_EXPR).where("value IS NOT NULL")
    counts = aggregate(values, ["as_of", "item", "value"], size="count(*)")
    cumulative_counts = with_running_totals(counts, ["as_of", "item"], ["size"])
    medians = aggregate(
        cumulative_counts, ["as_of", "item"], median=median_expr("size")
    )
    medians_by_run = aggregate(
        medians,
        ["as_of"],
        medians="map_from_entries(collect_list(struct(item, median)))",
    )
    fill_exprs = {
        name: f"coalesce({name}, try_element_at(medians, {index}))"
        for index, name in enumerate(LIVE_FEATURES)
    }
    return with_columns(
        lookup_join(df, F.broadcast(medians_by_run), ["as_of"]), **fill_exprs
    ).drop("medians")


def backfill_score_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    first_run: date = FIRST_REFRESH,
    last_run: date = AS_OF,
    division: str = DIVISION,
    model_dir: str | None = None,
) -> DataFrame:
    """Backfill point-in-time scores for each monthly run, using only rows that arrived before the run date.

    Each run scores the latest month up to its closed-month cutoff and imputes nulls with its own medians, so
    late-arriving data never changes it. ``score_history`` is partitioned by run; only these runs are overwritten.
    Returns their rows with ``previous_probability``, the holding's stored score from the run one month earlier.
    """
    runs = list(
        takewhile(
            lambda run: run <= last_run,
            (add_months(first_run, offset) for offset in count()),
        )
    )
    if first_run.day > 28 or not 0 < len(runs) <= MAX_MONTHS:
        raise ValueError(
            "the first run must not be after the last, and must fall on a day that every month has"
        )
    ledger, profile = (
        read_table(spark, data_dir, name)
        for name in ("revenue_ledger", "customer_profile")
    )
    features_df = _fill_with_run_medians(
        _PointInTimeSources(ledger, profile, runs, division).newest_rows()
    )
    output_columns = ("month_start", "arr", "raw_probability", "churn_probability")
    scored = score(features_df, load_model(spark, model_dir or data_dir))
    scored = scored.selectExpr(
        f"{row_id()} AS row_id", *HOLDING_KEY, *output_columns, "as_of"
    )
    history = overwrite_partitions(
        scored, resolve_output_folder(spark, output_dir), "score_history", "as_of", runs
    )

    # Each holding has one row per run, so window partition size is bounded by the number of runs.
    holding_window = f"OVER (PARTITION BY {column_list(HOLDING_KEY)} ORDER BY as_of)"
    previous_score_expr = f"if(months_between(as_of, lag(as_of) {holding_window}) = 1, lag(churn_probability) {holding_window}, NULL)"
    history = history.where(
        f"as_of IN ({literal_list([add_months(first_run, -1), *runs])})"
    )
    history = history.selectExpr(
        "as_of",
        "row_id",
        *output_columns,
        f"{previous_score_expr} AS previous_probability",
    )
    return history.where(f"as_of >= {literal(first_run)}")

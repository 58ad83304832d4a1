"""Column profiling: value counts, modes, summary statistics and approximate distinct counts."""

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from itertools import starmap

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DateType,
    FractionalType,
    IntegralType,
    NumericType,
    StructField,
    TimestampType,
)

from holdfast.functions.dates import to_utc_date
from holdfast.functions.numbers import divide_or_null
from holdfast.functions.sql import double_array, literal_at, literal, quoted
from holdfast.operators.frames import aggregate, melt, select_columns, create_small_df
from holdfast.settings import UNKNOWN_DATE

# Theta sketches count exactly up to 2^14 values, and beyond that with a standard error of 0.8%.
SKETCH_BITS = 14
# A group's sketches are merged in one task, so their number must not grow with the number of input files.
MAX_SKETCHING_TASKS = 8192

_SLOT_TYPES = {"text": "string", "real": "double", "whole": "bigint"}


def _get_typed_slot(field: StructField) -> tuple[str, str]:
    """Return the typed slot that holds a column's values exactly, and the SQL expression that converts them."""
    name = quoted(field.name)
    data_type = field.dataType
    if isinstance(data_type, FractionalType):
        return "real", f"double({name})"
    if isinstance(data_type, IntegralType):
        return "whole", f"bigint({name})"
    if isinstance(data_type, DateType):
        return "whole", f"bigint(unix_date({name}))"
    if isinstance(data_type, TimestampType):
        return "whole", f"unix_micros({name})"
    return "text", f"string({name})"


def value_counts(df: DataFrame) -> DataFrame:
    """Count the occurrences of each value in each column, flagging nulls as ``missing``.

    ``position`` is the column index. The value is stored in the ``text``, ``real`` or ``whole`` slot, so numbers
    are never cast to strings. Each slot scans only its own columns, so every column is read once.
    """
    exprs_by_slot = defaultdict(dict)
    for position, (slot, value_expr) in enumerate(map(_get_typed_slot, df.schema)):
        exprs_by_slot[slot][position] = value_expr

    def count_slot_values(slot: str, value_exprs: dict[int, str]) -> DataFrame:
        long_df = df.selectExpr(
            f"posexplode(array({', '.join(value_exprs.values())})) AS (item, value)"
        )
        return aggregate(long_df, ["item", "value"], frequency="count(*)").selectExpr(
            f"{literal_at(value_exprs, 'item')} AS position",
            *(
                f"{data_type}({'value' if name == slot else 'NULL'}) AS {name}"
                for name, data_type in _SLOT_TYPES.items()
            ),
            "frequency",
            "value IS NULL AS missing",
        )

    return reduce(DataFrame.union, starmap(count_slot_values, exprs_by_slot.items()))


def compute_modes(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, str | float | None]:
    """Compute the mode of each string or numeric column: the smallest value on a tie, or None if all are null."""
    if not columns:
        return {}
    counts_df = value_counts(select_columns(df, *columns)).where("NOT missing")
    mode_rows = aggregate(
        counts_df, ["position"], best="min(struct(-frequency, text, real, whole))"
    ).collect()
    modes = {
        row.position: next(value for value in row.best[1:] if value is not None)
        for row in mode_rows
    }
    return {column: modes.get(position) for position, column in enumerate(columns)}


def count_distinct_values(df: DataFrame) -> dict[str, int]:
    """Return the exact distinct count of each column, counting null as a value."""
    distinct_counts = dict(
        aggregate(value_counts(df), ["position"], size="count(*)").collect()
    )
    return {
        column: distinct_counts.get(position, 0)
        for position, column in enumerate(df.columns)
    }


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column: type, null and distinct counts, min, max, sum and range of non-placeholder dates."""
    data_types = [data_type for _, data_type in df.dtypes]
    is_numeric = literal_at(
        (isinstance(field.dataType, NumericType) for field in df.schema), "position"
    )
    counts_df = value_counts(df).selectExpr(
        "*",
        f"if({is_numeric}, coalesce(real, whole), NULL) AS number",
        f"""CASE {literal_at(data_types, "position")} WHEN 'date' THEN date_from_unix_date(int(whole))
            WHEN 'timestamp' THEN {to_utc_date("timestamp_micros(whole)")} END AS day""",
    )
    is_known_date = f"day > {literal(UNKNOWN_DATE)}"
    stats_df = aggregate(
        counts_df,
        ["position"],
        row_count="sum(frequency)",
        null_count="sum(if(missing, frequency, 0))",
        distinct_count="count_if(NOT missing)",
        min_value="min(number)",
        max_value="max(number)",
        sum_value="sum(number * frequency)",
        real_dates=f"sum(if({is_known_date}, frequency, 0))",
        min_real_date=f"min(day) FILTER (WHERE {is_known_date})",
        max_real_date=f"max(day) FILTER (WHERE {is_known_date})",
    )
    metadata = (
        {"position": position, "column_name": name, "column_type": data_type}
        for position, (name, data_type) in enumerate(df.dtypes)
    )
    metadata_df = create_small_df(
        df.sparkSession,
        metadata,
        "position int, column_name string, column_type string",
    )
    return metadata_df.join(stats_df, "position", "left").selectExpr(
        "column_name",
        "column_type",
        "coalesce(null_count, 0) AS null_count",
        f"{divide_or_null('null_count', 'row_count')} AS null_share",
        "coalesce(distinct_count, 0) AS distinct_count",
        "min_value",
        "max_value",
        "sum_value",
        f"if(column_type IN ('date', 'timestamp'), {divide_or_null('real_dates', 'row_count')}, NULL) AS real_date_share",
        "min_real_date",
        "max_real_date",
    )


def distinct_sketch_expr(value: str, condition: str = "true") -> str:
    """Build a Theta sketch aggregate of the distinct non-null values, of any type, in rows matching ``condition``."""
    return f"theta_sketch_agg(if({value} IS NOT NULL AND ({condition}), xxhash64({value}), NULL), {SKETCH_BITS})"


def merged_estimate_expr(sketch: str) -> str:
    """Build an aggregate that merges a column of Theta sketches and estimates the distinct count."""
    return f"theta_sketch_estimate(theta_union_agg({sketch}, {SKETCH_BITS}))"


def with_overall_period(df: DataFrame, period: str) -> DataFrame:
    """Emit each row twice, with its own ``period`` and with 'all'. Intended for pre-aggregated data."""
    return df.selectExpr("*", f"explode(array({period}, 'all')) AS period")


def build_column_sketches(df: DataFrame, group_expr: str) -> DataFrame:
    """Compute each column's non-null count and distinct-value sketch, grouped by ``group_expr``."""
    aggregates = {}
    for position, name in enumerate(map(quoted, df.columns)):
        aggregates.update(
            {
                f"_filled_{position}": f"count({name})",
                f"_sketch_{position}": distinct_sketch_expr(name),
            }
        )
    wide_df = aggregate(
        df.coalesce(MAX_SKETCHING_TASKS), [f"{group_expr} AS part"], **aggregates
    )
    variants = (
        {
            "column_name": literal(name),
            "filled": f"_filled_{position}",
            "sketch": f"_sketch_{position}",
        }
        for position, name in enumerate(df.columns)
    )
    return melt(wide_df, ["part"], variants)


def find_binary_columns(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Find the numeric columns with exactly two distinct values, and map each to its lower value."""
    long_df = df.selectExpr(f"posexplode({double_array(columns)}) AS (position, value)")
    bounds = sorted(
        aggregate(long_df, ["position"], low="min(value)", high="max(value)").collect()
    )
    other_value_checks = {
        f"_{position}": f"any({quoted(columns[position])} NOT IN ({literal(low)}, {literal(high)}))"
        for position, low, high in bounds
        if low != high
    }
    has_other_values = (
        aggregate(df, [], **other_value_checks).first().asDict()
        if other_value_checks
        else {}
    )
    return {
        columns[position]: low
        for position, low, _ in bounds
        if has_other_values.get(f"_{position}") is False
    }

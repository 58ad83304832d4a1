"""Exact cumulative distributions per group, and the medians and Kolmogorov-Smirnov statistics derived from them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from holdfast.functions.sql import column_list
from holdfast.operators.frames import aggregate, with_columns, lookup_join
from holdfast.sources.tables import materialize


def with_running_totals(
    counts_df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add a running total (COLUMN_up_to) and key total (COLUMN_total) to counts with one row per key and ``value``.

    A window partitioned by key alone would send all of a key's values to one task. Instead, the values are evenly
    range-partitioned and each partition is summed separately, so the per-key window sees only one row per partition.
    """
    partitioned_df = materialize(
        with_columns(
            counts_df.repartitionByRange(*keys, "value"), _range="spark_partition_id()"
        )
    )
    key_sql = column_list(keys)
    range_keys = [*keys, "_range"]
    offsets_df = aggregate(
        partitioned_df, range_keys, **{name: f"sum({name})" for name in columns}
    ).selectExpr(
        *range_keys,
        *(
            f"sum({name}) OVER (PARTITION BY {key_sql} ORDER BY _range) - {name} AS {name}_up_to"
            for name in columns
        ),
        *(
            f"sum({name}) OVER (PARTITION BY {key_sql}) AS {name}_total"
            for name in columns
        ),
    )
    window = f"(PARTITION BY {column_list(range_keys)} ORDER BY value ROWS UNBOUNDED PRECEDING)"
    running_totals = {
        f"{name}_up_to": f"{name}_up_to + sum({name}) OVER {window}" for name in columns
    }
    return with_columns(
        lookup_join(partitioned_df, offsets_df, range_keys, "inner"), **running_totals
    ).drop("_range")


def median_expr(column: str) -> str:
    """Build a median aggregate over running totals: the mean of the two middle values, or null if there are none."""
    low, high = (
        f"min(value) FILTER (WHERE 2 * {column}_up_to {op} {column}_total)"
        for op in (">=", ">")
    )
    return f"{low} / 2 + {high} / 2"


def compare_with_baseline(df: DataFrame, keys: Sequence[str], group: str) -> DataFrame:
    """Compare each group's ``value`` distribution with its key's baseline, the rows where ``group`` is null.

    Returns ``values``, ``nulls``, the exact ``median`` and ``gap`` for each group and the baseline. ``gap`` is the
    Kolmogorov-Smirnov statistic (the maximum distance between the two CDFs), or null if either has no values. The
    maximum occurs at or just below one of the group's values, so each group needs the baseline counts only at those
    points, regardless of the number of groups.
    """
    key_sql = column_list(keys)
    group_keys = [*keys, group]
    non_null_count = "nvl2(value, size, 0)"
    counts_df = aggregate(
        df, [*group_keys, "value"], size="count(*)"
    ).repartitionByRange(*keys, "value")
    partitioned_df = materialize(
        with_columns(
            counts_df,
            _range="spark_partition_id()",
            own=non_null_count,
            base=f"nvl2({group}, 0, {non_null_count})",
        )
    )
    scopes = {"base": key_sql, "own": column_list(group_keys)}
    preceding = "ORDER BY _range RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    offsets_df = aggregate(
        partitioned_df, [*group_keys, "_range"], own="sum(own)", base="sum(base)"
    ).selectExpr(
        *group_keys,
        "_range",
        *(
            f"sum({name}) OVER (PARTITION BY {scope}) AS {name}_total"
            for name, scope in scopes.items()
        ),
        *(
            f"sum({name}) OVER (PARTITION BY {scope} {preceding}) AS {name}_up_to"
            for name, scope in scopes.items()
        ),
    )
    cumulative_df = lookup_join(
        partitioned_df, offsets_df, [*group_keys, "_range"], "inner", match_nulls=True
    )
    for name, scope in scopes.items():
        window_sum = f"sum({name}) OVER (PARTITION BY {scope}, _range ORDER BY value RANGE {{}})".format
        sums = {
            name: window_sum("CURRENT ROW"),
            f"{name}_up_to": f"nvl({name}_up_to, 0) + {window_sum('UNBOUNDED PRECEDING')}",
        }
        cumulative_df = with_columns(cumulative_df, **sums)
    cdf_distance = "abs(try_divide(own_up_to - {0} * own, own_total) - try_divide(base_up_to - {0} * base, base_total))".format
    metrics = {
        "values": "sum(own)",
        "nulls": "sum(size - own)",
        "median": median_expr("own"),
    }
    return aggregate(
        cumulative_df,
        group_keys,
        **metrics,
        gap=f"max(greatest({cdf_distance(0)}, {cdf_distance(1)}))",
    )

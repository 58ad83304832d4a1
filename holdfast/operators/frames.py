"""General-purpose DataFrame helpers designed to tolerate data skew."""

import math
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdfast.functions.sql import all_not_null, column_list, quoted

_RECORDS_PER_TASK = 100_000
GATHERED_TASK_ROWS = 250_000


def select_columns(df: DataFrame, *names: str) -> DataFrame:
    """Select columns by name."""
    return df.selectExpr(*map(quoted, names))


def with_columns(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns, each given as a SQL expression over the existing columns."""
    columns = {name: quoted(name) for name in df.columns}
    columns.update(
        {name: f"{sql} AS {quoted(name)}" for name, sql in expressions.items()}
    )
    return df.selectExpr(*columns.values())


def aggregate(df: DataFrame, keys: Iterable[str], /, **expressions: str) -> DataFrame:
    """Group by SQL expressions and compute named SQL aggregates."""
    aggregates = (
        F.expr(f"{sql} AS {quoted(name)}") for name, sql in expressions.items()
    )
    return df.groupBy(*map(F.expr, keys)).agg(*aggregates)


def repartition_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by keys with few rows each, so that partition size does not grow with the table.

    Map-side aggregation barely reduces the shuffle for such keys, yet makes a task hold its whole input split, which
    can be millions of rows for a well-compressed file. Later operations on these keys need no further shuffle. This
    triggers an eager count, so the input should be cheap to read.
    """
    num_partitions = math.ceil(df.count() / GATHERED_TASK_ROWS)
    if num_partitions <= 1:
        return df
    # With fewer partitions than the session's shuffle setting, a join on these keys would shuffle again.
    num_partitions = max(
        num_partitions, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return df.repartition(num_partitions, *map(quoted, keys))


def melt(
    df: DataFrame, id_exprs: Iterable[str], variants: Iterable[Mapping[str, str]]
) -> DataFrame:
    """Unpivot each row into one row per variant, without a shuffle or a join.

    A variant maps output column names to SQL expressions; ``id_exprs`` are repeated on every output row.
    """
    variants = list(variants)
    # Unlike ``stack``, arrays keep the generated code small enough to be compiled for any number of variants.
    arrays = {
        name: f"_variants_{position}" for position, name in enumerate(variants[0])
    }
    packed_df = df.selectExpr(
        *id_exprs,
        *(
            f"array({', '.join(variant[name] for variant in variants)}) AS {array}"
            for name, array in arrays.items()
        ),
    )
    return packed_df.selectExpr(
        "*", f"explode(sequence(0, {len(variants) - 1})) AS _variant"
    ).selectExpr(
        *map(quoted, packed_df.columns[: -len(arrays)]),
        *(f"{array}[_variant] AS {quoted(name)}" for name, array in arrays.items()),
    )


def repeat(df: DataFrame, count_column: str) -> DataFrame:
    """Replicate each row ``count_column`` times, distributing large counts across tasks in batches."""
    batches_df = df.selectExpr(
        "*", f"explode(sequence(0L, {count_column} - 1, {_RECORDS_PER_TASK})) AS _made"
    )
    # Each batch is still a single row, so without an explicit partition count AQE would coalesce them into one task.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    batches_df = batches_df.repartition(
        num_partitions, F.expr(f"xxhash64({column_list(batches_df.columns)})")
    )
    explode_expr = f"explode(array_repeat(true, int(least({count_column} - _made, {_RECORDS_PER_TASK})))) AS _copy"
    return batches_df.selectExpr("*", explode_expr).drop("_made", "_copy")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **extra_aggs: str
) -> DataFrame:
    """Return the first row per key in the given order, with any extra per-key aggregates."""
    return _select_one_per_key(df, keys, "min_by", order, extra_aggs)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **extra_aggs: str
) -> DataFrame:
    """Return the last row per key in the given order, with any extra per-key aggregates."""
    return _select_one_per_key(df, keys, "max_by", order, extra_aggs)


def _select_one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    choose: str,
    order: Sequence[str],
    extra_aggs: Mapping[str, str],
) -> DataFrame:
    # Unlike a ranking window, an aggregate shuffles only one candidate per key and task.
    value_columns = [
        name for name in df.columns if name not in keys and name not in extra_aggs
    ]
    selected_df = aggregate(
        df,
        keys,
        _row=f"{choose}(struct({column_list(value_columns)}), ({', '.join(order)}))",
        **extra_aggs,
    )
    return selected_df.selectExpr(*keys, "_row.*", *extra_aggs)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
    by_year: str | None = None,
) -> DataFrame:
    """Join to a lookup table with one row per key, spreading hot keys across tasks.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle.
    A table that was just grouped by the join keys is not shuffled again, which would leave all rows of
    a hot key in one task. Adding the hash of the keys to the join condition restores that shuffle. Spark
    still switches to a broadcast join if the lookup table turns out to be small at runtime.

    ``by_year`` names a join key that holds months. Rows are then shuffled by year and matched on month afterwards.
    Adjacent months have similar data, so they compress much better in the same partition.
    """
    if not match_nulls:
        lookup_df = lookup_df.where(all_not_null(keys))
    key_aliases = {f"_key_{position}": key for position, key in enumerate(keys)}
    lookup_df = lookup_df.selectExpr(
        *(f"{quoted(key)} AS {alias}" for alias, key in key_aliases.items()),
        *(quoted(name) for name in lookup_df.columns if name not in keys),
    )
    equality_op = "<=>" if match_nulls else "="
    key_pairs = {quoted(key): alias for alias, key in key_aliases.items()}
    conditions = []
    if by_year:
        month = quoted(by_year)
        alias = key_pairs.pop(quoted(by_year))
        key_pairs[f"year({month})"] = f"year({alias})"
        # A plain equality would make the month a shuffle key. The year condition decides whether null months match.
        conditions.append(f"coalesce(datediff({month}, {alias}), 0) = 0")
    conditions += (
        f"{left_key} {equality_op} {right_key}"
        for left_key, right_key in key_pairs.items()
    )
    hash_condition = (
        f"xxhash64({', '.join(key_pairs)}) = xxhash64({', '.join(key_pairs.values())})"
    )
    return df.join(
        lookup_df, F.expr(" AND ".join([hash_condition, *conditions])), how
    ).drop(*key_aliases)


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small table, such as column metadata or a model. Raise ValueError if it exceeds ``limit`` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"found more than {limit:,} {description}")
    return rows


def create_small_df(
    spark: SparkSession, records: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame from a few records, such as one per feature or per trial."""
    struct = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(list(records), to_arrow_schema(struct))
    return spark.createDataFrame(table, struct).coalesce(
        1 + table.num_rows // _RECORDS_PER_TASK
    )


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Fail fast with a ValueError if any required column is missing."""
    missing = sorted(set(names) - set(df.columns))
    if missing:
        raise ValueError(f"the input lacks the columns {', '.join(missing)}")

"""Sparse one-hot encoding for columns of any cardinality. The vocabulary is a DataFrame and is never collected."""

from collections.abc import Sequence

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from holdfast.functions.sql import literal, quoted
from holdfast.operators.cumulative import with_running_totals
from holdfast.operators.frames import aggregate, lookup_join, melt

_VOCABULARY_KEY = ["column_name", "value"]


def fit_vocabulary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per ``column_name`` and distinct non-null ``value``, with its indicator's ``position``.

    Indicators are named COLUMN_VALUE. Positions are zero-based and follow the code point order of the names,
    with ties broken by column name. They are assigned in parallel across ranges of names.
    """
    categories_df = (
        _unpivot_categories(df, [], columns).where("value IS NOT NULL").distinct()
    )
    sort_key = "named_struct('name', concat(column_name, '_', value), 'column_name', column_name, 'value', value)"
    indexed_df = with_running_totals(
        categories_df.selectExpr("0 AS list", f"{sort_key} AS value", "1 AS one"),
        ["list"],
        ["one"],
    )
    return indexed_df.selectExpr(
        "value.column_name", "value.value", "one_up_to - 1 AS position"
    )


def encode_sparse(
    df: DataFrame, vocabulary_df: DataFrame, columns: Sequence[str], key: str
) -> DataFrame:
    """One-hot encode each row, identified by a unique ``key``, using a materialized vocabulary.

    ``active_positions`` is sorted ascending, ``active_names`` is aligned with it, and ``vector_size`` is the
    vocabulary size. Nulls and out-of-vocabulary values set no indicator; ``unseen_values`` counts the latter.
    All columns share one join, which spreads skewed values across many tasks.
    """
    joined_df = lookup_join(
        _unpivot_categories(df, [quoted(key)], columns), vocabulary_df, _VOCABULARY_KEY
    )
    indicator_expr = (
        "named_struct('position', position, 'name', concat(column_name, '_', value))"
    )
    encoded_df = aggregate(
        joined_df,
        [quoted(key)],
        _active=f"sort_array(collect_list({indicator_expr}) FILTER (WHERE position IS NOT NULL))",
        unseen_values="int(count_if(value IS NOT NULL AND position IS NULL))",
    )
    active_exprs = (
        "_active.position AS active_positions",
        "_active.name AS active_names",
    )
    return encoded_df.selectExpr(
        quoted(key),
        f"{vocabulary_df.count()}L AS vector_size",
        *active_exprs,
        "unseen_values",
    )


def to_sparse_vector() -> Column:
    """Convert the output of :func:`encode_sparse` to an MLlib vector without leaving the JVM."""
    ones_expr = "array_repeat(1D, size(active_positions))"
    struct_expr = f"named_struct('type', 0, 'size', int(vector_size), 'indices', active_positions, 'values', {ones_expr})"
    return F.from_json(F.to_json(F.array(F.expr(struct_expr))), ArrayType(VectorUDT()))[
        0
    ]


def _unpivot_categories(
    df: DataFrame, id_columns: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    if not columns:
        raise ValueError("there are no columns to encode")
    entries = (
        {"column_name": literal(name), "value": f"string({quoted(name)})"}
        for name in dict.fromkeys(columns)
    )
    return melt(df, id_columns, entries)

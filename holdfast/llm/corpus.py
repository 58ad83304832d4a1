"""Shared Spark helpers for the document operators.

The operators take a DataFrame with an integer ``doc_id`` and a string ``text``. Null text is treated as empty. Other
columns pass through, except that an output column replaces an input column of the same name.
"""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from holdfast.functions.sql import quoted
from holdfast.llm.batches import slice_batches
from holdfast.sources.tables import materialize

# Composite key that identifies a document even when ids are duplicated or null. Rows with a null id sort last.
DOC_KEY = ["id", "text_hash"]
_NULL_ID_SENTINEL = 2**63 - 1

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _doc_key_columns(docs: DataFrame) -> list[Column]:
    return [
        F.coalesce(docs["doc_id"].cast("long"), F.lit(_NULL_ID_SENTINEL)),
        F.xxhash64(docs["text"]),
    ]


def with_doc_key(docs: DataFrame) -> DataFrame:
    """Add the ``DOC_KEY`` columns."""
    return docs.withColumns(dict(zip(DOC_KEY, _doc_key_columns(docs))))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only the ``DOC_KEY`` columns and ``text``."""
    return docs.select(*_doc_key_columns(docs), "text").toDF(*DOC_KEY, "text")


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a side that grows with the corpus, so small and large runs use the same plan."""
    return df.hint("merge")


def left_join_by_doc_key(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``results``, which must have at most one row per ``DOC_KEY``. Unmatched documents get nulls."""
    result_cols = [name for name in results.columns if name not in DOC_KEY]
    docs = docs.drop(*result_cols)
    aliases = [f"column_{i}" for i in range(len(docs.columns))]
    # Compute the join key before the shuffle, so the text column can be pruned if nothing downstream reads it.
    keyed = docs.select(*_doc_key_columns(docs), "*").toDF(*DOC_KEY, *aliases)
    return (
        keyed.join(disable_broadcast(results), DOC_KEY, "left")
        .select(*aliases, *result_cols)
        .toDF(*docs.columns, *result_cols)
    )


def with_computed_columns(
    docs: DataFrame,
    compute: Callable[..., Sequence],
    output_ddl: str,
    *input_exprs: str,
) -> DataFrame:
    """Add the ``output_ddl`` columns by applying ``compute`` to batches of text and extra inputs, without a shuffle."""
    output_schema = StructType.fromDDL(output_ddl)
    passthrough_schema = docs.drop(*output_schema.names).schema
    arrow_types = [to_arrow_type(field.dataType) for field in output_schema]
    # Use positional aliases inside tasks, because Spark cannot pass every column name to Python.
    fields = [
        StructField(f"column_{i}", field.dataType)
        for i, field in enumerate([*passthrough_schema, *output_schema])
    ]
    aliases = [field.name for field in fields]
    num_inputs = 1 + len(input_exprs)
    passthrough_exprs = [
        f"{quoted(name)} AS {alias}"
        for name, alias in zip(passthrough_schema.names, aliases)
        if name != "text"
    ]
    text_index = passthrough_schema.names.index("text")

    def compute_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            results, passthrough = (
                compute(*batch.columns[:num_inputs]),
                batch.columns[num_inputs:],
            )
            passthrough.insert(text_index, batch["text"])
            results = [
                pa.array(values).cast(dtype)
                for values, dtype in zip(results, arrow_types, strict=True)
            ]
            yield pa.record_batch(passthrough + results, aliases)

    result_df = docs.selectExpr("text", *input_exprs, *passthrough_exprs).mapInArrow(
        compute_batches, StructType(fields)
    )
    return result_df.toDF(*passthrough_schema.names, *output_schema.names)


def stage(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, so the data survives executor loss.

    Unless it is already configured, shuffle file cleanup at the end of each query is enabled for the rest of the
    session. An operator then needs scratch space only for its largest step rather than for all steps combined.
    """
    if df.sparkSession.conf.get(_SHUFFLE_CLEANUP_CONF, None) is None:
        df.sparkSession.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    return materialize(df)


def repartition_by_index(df: DataFrame, index_col: str) -> DataFrame:
    """Repartition by a column of consecutive integers. Unlike hash partitioning, this spreads the values evenly."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.withColumn(index_col, F.col(index_col).cast("int")).repartitionById(
        num_partitions, index_col
    )


def collect_labelled_sample(
    docs: DataFrame, labels: DataFrame, max_texts: int, max_bytes: int
) -> pa.RecordBatch:
    """Collect a training sample of distinct, untruncated texts, capped at ``max_texts`` and ``max_bytes`` per class.

    ``labels`` has ``doc_id`` and ``label``. Labels other than 0 and 1 are ignored, and a text with both is labelled
    1. Selection and ordering depend only on the texts. The result has ``text`` and ``label`` columns.
    """
    text_hash = F.xxhash64("text").alias("text_hash")
    sizes = docs.select(
        "doc_id", text_hash, F.octet_length("text").alias("size")
    ).where("size > 0")
    labelled = (
        sizes.join(
            labels.select("doc_id", F.col("label").cast("int")).where(
                "label IN (0, 1)"
            ),
            "doc_id",
        )
        .groupBy("text_hash")
        .agg(F.max("label").alias("label"), F.max("size").alias("size"))
    )
    negatives, positives = (
        labelled.where(F.col("label") == label).orderBy("text_hash").limit(max_texts)
        for label in (0, 1)
    )
    selected = []
    remaining_bytes = [max_bytes, max_bytes]
    for digest, label, size in sorted(negatives.union(positives).collect()):
        if size <= remaining_bytes[label]:
            remaining_bytes[label] -= size
            selected.append({"text_hash": digest, "label": label})
    schema = pa.schema({"text_hash": pa.int64(), "label": pa.int32()})
    selected_df = docs.sparkSession.createDataFrame(
        pa.Table.from_pylist(selected, schema)
    )
    sample = (
        docs.select(text_hash, "text")
        .join(F.broadcast(selected_df), "text_hash")
        .distinct()
        .toArrow()
    )
    sample = sample.sort_by("text_hash")
    return pa.record_batch(
        {name: sample[name].combine_chunks() for name in ("text", "label")}
    )

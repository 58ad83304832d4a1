"""Corpus pipeline from raw documents to token ids: filter, clean, deduplicate, decontaminate and encode.

Each stage takes the session, the output of the previous stage, and the data directory. All but the last preserve the
input schema, even if an input column has the same name as an operator's output column. In every stage, empty input
produces empty output, and very long texts are processed without truncation, using memory proportional to their length.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm.corpus import stage
from holdfast.llm.decontamination import mark_contaminated, with_item_fragments
from holdfast.llm.jobs import with_quality, with_token_digests
from holdfast.llm.line_templates import drop_template_lines
from holdfast.llm.near_duplicates import drop_near_duplicates
from holdfast.llm.quality import MIN_WORDS
from holdfast.sources.tables import read_table

# Above this fraction of recurring content, a document is more likely a duplicate than a page with boilerplate.
# Removing those lines would leave a fragment that near-duplicate detection cannot match.
MAX_REMOVED_FRACTION = 0.5


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or mostly boilerplate.

    Null and empty texts are dropped. Rows are evaluated independently, including those with null or duplicate ids.
    """
    return _restore_column_names(
        with_quality(spark, _alias_passthrough_columns(docs), sf_dir).where("kept"),
        docs,
    )


def drop_recurring_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove recurring lines unless they make up most of a text, and update ``n_chars``.

    Documents that become too short are dropped; null and empty texts are kept. Duplicate rows are counted once and
    cleaned identically. Different texts that share an id are cleaned independently.
    """
    cleaned_df = drop_template_lines(
        _alias_passthrough_columns(docs), max_share=MAX_REMOVED_FRACTION
    )
    has_min_words = F.col("text").rlike(rf"^(?:\s*+\S++){{{MIN_WORDS}}}")
    cleaned_df = _restore_column_names(
        cleaned_df.where((F.size("dropped_lines") == 0) | has_min_words), docs
    )
    if "n_chars" in docs.columns:
        cleaned_df = cleaned_df.withColumn(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    return cleaned_df


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the one with the smallest id in each near-duplicate cluster.

    Null and empty texts form one cluster, as do duplicate rows. Different texts that share an id are evaluated
    independently, with a hash as the tiebreaker within a cluster. Rows with a null id are always kept.
    """
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, or the lines of one that remain after line deduplication.

    Null and empty texts are kept. Rows are evaluated independently, including those with null or duplicate ids.
    """
    flagged_df = mark_contaminated(
        _alias_passthrough_columns(docs),
        with_item_fragments(read_table(spark, sf_dir, "benchmark")),
    )
    return _restore_column_names(flagged_df.where("NOT contaminated"), docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's packed token ids and token count, with digests of the ids and the decoded text.

    Null and empty texts have no tokens. Each input row produces one output row, even with a null or duplicate id.
    """
    return with_token_digests(docs.select("doc_id", "text")).drop("text")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", keep_quality),
    ("line_dedup", drop_recurring_lines),
    ("near_dedup", keep_one_of_each),
    ("decontamination", drop_contaminated),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs


def _alias_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Rename all columns except ``doc_id`` and ``text`` to avoid collisions with operator columns."""
    return docs.toDF(
        *(
            name if name in ("doc_id", "text") else f"column_{i}"
            for i, name in enumerate(docs.columns)
        )
    )


def _restore_column_names(aliased_df: DataFrame, docs: DataFrame) -> DataFrame:
    return aliased_df.select(_alias_passthrough_columns(docs).columns).toDF(
        *docs.columns
    )

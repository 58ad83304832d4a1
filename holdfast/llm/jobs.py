"""Jobs that run each operator on the full tables of a data directory, reducing texts and token ids to digests."""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm.bpe import round_trip_documents
from holdfast.llm.chunks import resolve_tokenizer_path
from holdfast.llm.decontamination import mark_contaminated
from holdfast.llm.exact_duplicates import exact_duplicate_groups
from holdfast.llm.hard_negatives import mine_hard_negatives
from holdfast.llm.line_templates import drop_template_lines
from holdfast.llm.near_duplicates import near_duplicate_classes
from holdfast.llm.quality import fit_line_model, evaluate_quality
from holdfast.llm.repeated_bytes import remove_repeated_bytes
from holdfast.llm.repeated_windows import remove_repeated_windows
from holdfast.llm.token_files import read_token_files, write_token_files
from holdfast.llm.toxicity import fit_toxicity, score_toxicity
from holdfast.llm.vector_codes import quantize_vectors
from holdfast.llm.vectors import with_integer_vectors
from holdfast.operators.frames import lookup_join
from holdfast.sources.storage import resolve_output_folder
from holdfast.sources.tables import read_table

BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
TOXICITY_THRESHOLD = 0.7
ANCHOR_INTERVAL = 100


def held_out() -> Column:
    """Return a predicate for the holdout set, the third of the documents whose labels are excluded from training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model on the labels outside the holdout set, and score every document."""
    docs = _read_texts(spark, data_dir)
    labels = (
        read_table(spark, data_dir, "labels")
        .where(~held_out())
        .selectExpr("doc_id", "toxic AS label")
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scored = score_toxicity(docs, fit_toxicity(docs, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score", predicted)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 20-word passages that occur earlier in the corpus, and return counts and a digest per document."""
    deduped = remove_repeated_windows(_read_texts(spark, data_dir))
    return deduped.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files, then read them back and return each document's offset, length and checksum."""
    folder = resolve_output_folder(spark, output_dir)
    write_token_files(
        _read_texts(spark, data_dir),
        folder,
        resolve_tokenizer_path(BYTE_TOKENIZER_FILE, tokenizer_dir),
        EOS_TOKEN_ID,
    )
    stored = read_token_files(spark, folder)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("packed_ids").alias("ids_crc32")
    )


def token_round_trips(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return the digests of the token ids and the decoded text."""
    return with_token_digests(_read_texts(spark, data_dir), tokenizer_dir).drop(
        "text", "packed_ids"
    )


def with_token_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Add ``packed_ids``, ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``."""
    digests = {
        "n_tokens": F.expr("octet_length(packed_ids) DIV 4"),
        "ids_sha256": F.sha2("packed_ids", 256),
        "decoded_sha256": F.sha2("decoded", 256),
    }
    tokenized = round_trip_documents(
        docs, resolve_tokenizer_path(WORD_TOKENIZER_FILE, tokenizer_dir)
    )
    return tokenized.withColumns(digests).drop("decoded")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of leaked benchmark items and maximum containment."""
    flagged = mark_contaminated(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return flagged.select(
        "doc_id", "contaminated", F.size("leaks").alias("n_items"), "containment"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts, content ratio and quality verdict of every document."""
    return with_quality(spark, _read_texts(spark, data_dir), data_dir).drop(
        "text", "boilerplate_lines"
    )


def with_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Evaluate document quality with a line model trained on the labelled documents in ``data_dir``."""
    labels = (
        read_table(spark, data_dir, "labels")
        .where(~held_out())
        .selectExpr("doc_id", "quality AS label")
    )
    return evaluate_quality(docs, fit_line_model(_read_texts(spark, data_dir), labels))


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether the document is kept."""
    return near_duplicate_classes(_read_texts(spark, data_dir)).drop("text")


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 200-byte substrings that are repeated in the corpus, and return counts and a digest per document."""
    span_count = F.size("removed_spans").cast("long").alias("n_spans")
    deduped = remove_repeated_bytes(_read_texts(spark, data_dir))
    return deduped.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        span_count,
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def template_free_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose templates recur across documents, and return the cleaned texts with line counts."""
    cleaned = drop_template_lines(_read_texts(spark, data_dir))
    return cleaned.select(
        "doc_id", "n_lines", F.size("dropped_lines").alias("n_dropped"), "text"
    )


def identical_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group: the id of the kept copy, the group size and the text digest."""
    docs = _read_texts(spark, data_dir).withColumn(
        "text_sha256", F.sha2(F.coalesce("text", F.lit("")), 256)
    )
    return exact_duplicate_groups(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def training_triples(embeddings: DataFrame) -> DataFrame:
    """Mine positives and hard negatives from all embeddings, using every hundredth id as an anchor."""
    return mine_hard_negatives(
        with_integer_vectors(embeddings), F.col("vec_id") % ANCHOR_INTERVAL == 0
    )


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's hex code, its quantization error, its label's total error and a codebook digest."""
    embeddings = read_table(spark, data_dir, "embeddings").select(
        "vec_id", "label", "embedding"
    )
    quantized = quantize_vectors(with_integer_vectors(embeddings))
    digest = hashlib.sha256(
        ",".join(map(str, quantized.codebooks.ravel())).encode()
    ).hexdigest()
    label_errors = quantized.rows.groupBy("label").agg(
        F.sum("error").alias("label_error")
    )
    return lookup_join(
        quantized.rows, label_errors, ["label"], match_nulls=True
    ).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(digest).alias("codebooks_sha256"),
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")

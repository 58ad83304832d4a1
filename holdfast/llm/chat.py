"""Format conversations for training, using the template in :mod:`holdfast.llm.chat_template`."""

import hashlib
from collections.abc import Iterator
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from holdfast.llm.chat_template import TokenCosts, TurnWriter, parse_turns, unescape

TURNS_PER_PAGE = 256
SEGMENT_CHARACTERS = 1 << 18
_ROWS_PER_BATCH = 128

_SEGMENT_SCHEMA = """
    conv_id long, page long, segment long, n_turns long, text string,
    loss_spans array<struct<start: long, end: long>>,
    attachments array<struct<turn: long, type: string, uri: string, start: long, tokens: long>>,
    attachment_tokens long"""
_SUMMARY_SCHEMA = """
    conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long,
    n_attachments long, attachment_tokens long"""


def format_conversations(
    turns_df: DataFrame,
    content_col: str = "text",
    costs: TokenCosts | None = None,
    page_turns: int = TURNS_PER_PAGE,
    segment_characters: int = SEGMENT_CHARACTERS,
) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and a content column into formatted segments.

    The content is a string or an array of parts: structs with a ``type`` of text, image, audio or document, and any
    of ``text``, ``uri``, ``width``, ``height``, ``seconds`` and ``pages``. Each segment has the ``text`` of complete
    turns, the ``loss_spans`` of the assistant's text, and its ``attachments`` in order, each with its reference,
    placeholder offset and token count. Offsets are in code points, relative to the segment.

    Most conversations fit in one segment. Long ones are partitioned into pages of ``page_turns`` turn numbers and
    split once a segment reaches ``segment_characters``; sort by ``page`` and ``segment`` to restore their order.

    Every row is a turn, including duplicates. Ties on turn number are ordered by role and content, and null turn
    numbers sort last. Null roles and contents are treated as empty. Rows with a null ``conv_id`` form one
    conversation. Other columns are ignored. Turns are never split, and empty input produces no segments.
    """
    costs = costs or TokenCosts()
    parts = F.col(content_col)
    if not isinstance(turns_df.select(content_col).schema[0].dataType, ArrayType):
        parts = F.array(F.struct(F.lit("text").alias("type"), parts.alias("text")))
    df = turns_df.select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        "role",
        parts.alias("parts"),
    )
    df = df.withColumn(
        "page", F.coalesce(F.expr(f"turn DIV {page_turns:d}"), F.lit(2**63 - 1))
    )

    def build_segments(rows: Iterator[dict]) -> Iterator[dict]:
        for (conv_id, page), group in groupby(rows, itemgetter("conv_id", "page")):
            for segment_index, first_row in enumerate(group):
                writer = TurnWriter(costs)
                for row in chain([first_row], group):
                    writer.write_turn(row["turn"], row["role"], row["parts"])
                    if writer.length >= segment_characters:
                        break
                yield {
                    "conv_id": conv_id,
                    "page": page,
                    "segment": segment_index,
                    "n_turns": writer.turns,
                    "text": "".join(writer.pieces),
                    "loss_spans": writer.loss_spans,
                    "attachments": writer.attachments,
                    "attachment_tokens": sum(
                        attachment["tokens"] for attachment in writer.attachments
                    ),
                }

    sorted_df = df.repartition("conv_id", "page").sortWithinPartitions(
        "conv_id", "page", "turn", "role", "parts"
    )
    return _map_rows(sorted_df, build_segments, _SEGMENT_SCHEMA)


def summarize_segments(segments_df: DataFrame) -> DataFrame:
    """Parse formatted segments and return per-conversation counts and digests for validation against the source.

    ``turns_sha256`` hashes the role and text of each turn, each followed by a newline. ``loss_chars`` and
    ``loss_sha256`` cover the unescaped text under the loss mask. Hashing is sequential, so all segments of a
    conversation are streamed through a single task, one at a time.
    """

    def build_summaries(rows: Iterator[dict]) -> Iterator[dict]:
        for conv_id, group in groupby(rows, itemgetter("conv_id")):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            totals = dict.fromkeys(
                [
                    "n_turns",
                    "loss_chars",
                    "formatted_chars",
                    "n_attachments",
                    "attachment_tokens",
                ],
                0,
            )
            for row in group:
                for role, text in parse_turns(row["text"]):
                    turns_hash.update(f"{role}\n{text}\n".encode())
                    totals["n_turns"] += 1
                loss_text = "".join(
                    unescape(row["text"][span["start"] : span["end"]])
                    for span in row["loss_spans"]
                )
                loss_hash.update(loss_text.encode())
                totals["loss_chars"] += len(loss_text)
                totals["formatted_chars"] += len(row["text"])
                totals["n_attachments"] += len(row["attachments"])
                totals["attachment_tokens"] += row["attachment_tokens"]
            yield {
                "conv_id": conv_id,
                "turns_sha256": turns_hash.hexdigest(),
                "loss_sha256": loss_hash.hexdigest(),
                **totals,
            }

    sorted_df = segments_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "page", "segment"
    )
    return _map_rows(sorted_df, build_summaries, _SUMMARY_SCHEMA)


def _map_rows(df: DataFrame, func, schema_ddl: str) -> DataFrame:
    """Apply a generator function to the row iterator of each partition."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(start, _ROWS_PER_BATCH)
            for batch in batches
            for start in range(0, len(batch), _ROWS_PER_BATCH)
        )
        for records in batched(
            func(chain.from_iterable(chunk.to_pylist() for chunk in chunks)),
            _ROWS_PER_BATCH,
        ):
            yield pa.RecordBatch.from_pylist(list(records), arrow_schema)

    return df.mapInArrow(process_partition, schema_ddl)

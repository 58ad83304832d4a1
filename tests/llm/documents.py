"""Helpers for building test documents. All texts are synthetic."""

import re
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = "ba be do du fa gi ha ko la lé ma ne nö pi qua ra re sa ta te ul vo wa xi zu".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "one",
    "ÄÖ ü x 　 \u0085 y\x00z",
    "é ́ ΟΔΟΣ İstanbul ǅ ß ﬃ",
    "it's I'LL we've ''s 12.5% a.b,c ...",
    "日本語のテキスト 😀👍🏽 \U0001f9ea",
    "<|endoftext|> a<|startoftext|>b <|endoftext| <|ENDOFTEXT|> x</w>",
    "two  spaces \n\n  and a tail  ",
    "a" * 700 + " " + "ab" * 400,
]


def generate_words(rng: Random, count: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_prose(rng: Random, word_count: int, per_line: int = 12) -> str:
    words = generate_words(rng, word_count)
    return "\n".join(
        " ".join(words[start : start + per_line]).capitalize() + "."
        for start in range(0, word_count, per_line)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def create_df(
    spark: SparkSession, rows, schema: str = "doc_id long, text string"
) -> DataFrame:
    columns = StructType.fromDDL(schema).names
    table = pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows],
        to_arrow_schema(StructType.fromDDL(schema)),
    )
    return spark.createDataFrame(table).coalesce(3)


def with_clashing_columns(docs: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns whose names collide with the operators' intermediate columns and the given output columns."""
    columns = [
        "id",
        "text_hash",
        "block",
        "start",
        "root",
        "node",
        "first",
        "row",
        "line",
        "a.b",
        *output_columns,
    ]
    return docs.selectExpr("*", *(f"'mine' AS `{name}`" for name in columns))


def assert_clashing_columns_preserved(rows: list) -> None:
    assert {(row["id"], row["text_hash"], row["root"], row["a.b"]) for row in rows} == {
        ("mine",) * 4
    }

"""Parse the file names and Latin-1 contents of the feature exports that analysts save to a shared drive."""

import re
from collections.abc import Iterator, Sequence
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from holdfast.columns import HOLDING_MONTH_KEY
from holdfast.functions.dates import parse_iso_date
from holdfast.functions.numbers import DECIMAL_PATTERN
from holdfast.functions.sql import all_not_null
from holdfast.operators.frames import aggregate, with_columns
from holdfast.sources.tables import materialize, write_table
from holdfast.sources.versions import VERSIONED_NAME_PATTERNS, format_date_prefix

EXTENSION = ".csv"

_PARSE_DECIMAL_TEMPLATE = (
    rf"if({{0}} RLIKE r'\A{DECIMAL_PATTERN}\z', try_cast({{0}} AS double), NULL)"
)

# The export schema: fields in file order, each with the SQL that parses it. Invalid values parse to null.
FIELDS = {
    "product_family": "product_family",
    "product_group": "product_group",
    "parent_id": "parent_id",
    "child_id": "child_id",
    "month_start": parse_iso_date("month_start"),
    "child_name": "child_name",
    "company_size": "company_size",
    "arr": _PARSE_DECIMAL_TEMPLATE.format("arr"),
    "discount_pct": _PARSE_DECIMAL_TEMPLATE.format("discount_pct"),
    "any_churn": "CASE any_churn WHEN '0' THEN 0 WHEN '1' THEN 1 END",
}
REQUIRED_FIELDS = (*HOLDING_MONTH_KEY, "any_churn")

# Matches one field and its leading comma. The field is either quoted, with inner quotes doubled, or unquoted.
_CSV_FIELD_PATTERN = ',("(?:[^"]++|"")*+"(?![^,])|[^,]*+)'


def with_versions(files_df: DataFrame) -> DataFrame:
    """Filter to CSV files and add ``stem`` and ``version``. The version is null for unversioned file names."""

    def extract_group(group: int) -> str:
        anchored_patterns = (
            rf"r'(?s)\A{pattern}[.]csv\z'" for pattern in VERSIONED_NAME_PATTERNS
        )
        return ", ".join(
            f"nullif(regexp_extract(file_name, {regex}, {group}), '')"
            for regex in anchored_patterns
        )

    return with_columns(
        files_df.where(f"endswith(file_name, '{EXTENSION}')"),
        stem=f"coalesce({extract_group(1)}, left(file_name, length(file_name) - {len(EXTENSION)}))",
        version=f"bigint(coalesce({extract_group(2)}))",
    )


def summarize_versions(files_df: DataFrame, day: date) -> DataFrame:
    """Return the version count, highest version and next file name (dated ``day``) for each folder and stem."""
    summary_df = aggregate(
        with_versions(files_df),
        ["folder", "stem"],
        versioned_files="count(version)",
        latest_version="max(version)",
        latest_file="max_by(file_name, (version, file_name)) FILTER (WHERE version IS NOT NULL)",
    )
    next_version = "coalesce(latest_version, 0) + 1"
    return with_columns(
        summary_df,
        next_name=f"concat('{format_date_prefix(day)} ', stem, ' v', {next_version}, '{EXTENSION}')",
    )


def _strip_line_endings(lines_df: DataFrame) -> DataFrame:
    trimmed_df = with_columns(
        lines_df, line=r"if(endswith(line, '\r'), left(line, length(line) - 1), line)"
    )
    return trimmed_df.where("line != ''")


def split_content_lines(files_df: DataFrame) -> DataFrame:
    """Explode each file's binary ``content`` into one row per non-empty ``line``, skipping the header."""
    lines_df = files_df.selectExpr(
        "*",
        r"posexplode(split(decode(content, 'ISO-8859-1'), '\n')) AS (_number, line)",
    )
    return _strip_line_endings(lines_df.where("_number > 0").drop("content", "_number"))


def _skip_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the header line from the first split of each file. ``opening`` is 0 for all other splits."""
    previous_marker = 0
    for batch in batches:
        markers = np.concatenate([[previous_marker], batch["opening"].to_numpy()])
        previous_marker = markers[-1]
        yield batch.filter((markers[1:] == 0) | (markers[1:] == markers[:-1]))


def with_file_names(df: DataFrame) -> DataFrame:
    """Add ``folder`` and ``file_name`` from the last two components of ``path``."""
    return with_columns(
        df, folder="split_part(path, '/', -2)", file_name="split_part(path, '/', -1)"
    )


def read_drive_lines(spark: SparkSession, drive: str) -> DataFrame:
    """Read all CSV files on a drive with :func:`read_file_lines`, returning ``folder``, ``file_name`` and ``line``."""
    return with_file_names(read_file_lines(spark, [drive])).select(
        "folder", "file_name", "line"
    )


def read_file_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Recursively read the CSV files in ``paths``, returning ``path`` and each non-empty ``line`` after the header.

    Large files are split across tasks. They are read as text because Spark's CSV reader drops whitespace-only
    lines and may mistake a later line for the header, so it cannot account for every line.
    """
    escaped_paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(path)) for path in paths]
    text_df = spark.read.text(
        escaped_paths,
        lineSep="\n",
        pathGlobFilter=f"*{EXTENSION}",
        recursiveFileLookup=True,
    )
    raw_df = text_df.selectExpr(
        "_metadata.file_path AS path",
        "if(_metadata.file_block_start = 0, xxhash64(_metadata.file_path) | 1, 0) AS opening",
        "binary(value) AS bytes",
    )
    lines_df = raw_df.mapInArrow(_skip_headers, raw_df.schema).selectExpr(
        "url_decode(replace(path, '+', '%2B')) AS path",
        "decode(bytes, 'ISO-8859-1') AS line",
    )
    return _strip_line_endings(lines_df)


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each ``line`` into typed columns and add a rejection ``reason``, which is null for valid lines."""
    unquote_sql = """if(field LIKE '"%"', replace(substring(field, 2, length(field) - 2), '""', '"'), field)"""
    fields_sql = f"transform(regexp_extract_all(concat(',', line), r'{_CSV_FIELD_PATTERN}'), field -> nullif({unquote_sql}, ''))"
    strings_df = with_columns(
        with_columns(lines_df, _fields=fields_sql),
        **{name: f"get(_fields, {i})" for i, name in enumerate(FIELDS)},
    )
    casts = {name: sql for name, sql in FIELDS.items() if sql != name}
    cast_checks = " ".join(
        f"WHEN {name} IS NOT NULL AND _{name} IS NULL THEN 'bad {name}'"
        for name in casts
    )
    validated_df = with_columns(
        with_columns(strings_df, **{f"_{name}": sql for name, sql in casts.items()}),
        **{name: f"_{name}" for name in casts},
        reason=f"""CASE WHEN size(_fields) != {len(FIELDS)} THEN concat(size(_fields), ' fields')
            WHEN NOT ({all_not_null(REQUIRED_FIELDS)}) THEN 'a required field is empty' {cast_checks} END""",
    )
    return validated_df.drop("_fields", *(f"_{name}" for name in casts))


def import_lines(lines_df: DataFrame, folder: str, quarantine_table: str) -> DataFrame:
    """Return the valid lines as typed rows. Overwrite ``quarantine_table`` with the invalid lines and their reasons."""
    parsed_df = materialize(
        with_columns(parse_lines(lines_df), line="if(reason IS NULL, NULL, line)")
    )
    write_table(
        parsed_df.where("reason IS NOT NULL").drop(*FIELDS), folder, quarantine_table
    )
    return parsed_df.where("reason IS NULL").drop("line", "reason")

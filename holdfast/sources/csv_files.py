"""CSV outputs, written in parallel as a folder of part files that each have a header."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from holdfast.functions.dates import parse_iso_date
from holdfast.functions.sql import literal, quoted
from holdfast.sources.storage import join_path

_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": _TIMESTAMP_FORMAT,
}
_LINE_SEPARATOR = "\r\n"
_DECIMAL_PATTERN = r"\A[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
# The lower 33 bits of ``monotonically_increasing_id`` hold the row index within a partition.
_PARTITION_ROWS = 2**33


def write_csv(
    rows: DataFrame, folder: str, name: str, compression: str | None = None
) -> None:
    """Write UTF-8 CSV, overwriting any existing output. Nulls are written as empty fields and empty strings as ""."""
    rows.write.mode("overwrite").options(**_CSV_OPTIONS).csv(
        join_path(folder, name), compression=compression
    )


def read_csv(
    spark: SparkSession, folder: str, name: str, schema: StructType | str
) -> DataFrame:
    """Read the output of :func:`write_csv`. Multiline fields are supported; malformed records raise an error."""
    # The reader only distinguishes nulls from empty strings if nullValue is another string, such as a noncharacter.
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, nullValue=chr(0xFFFF), multiLine=True, mode="FAILFAST"
    )
    return reader.csv(join_path(folder, name))


def write_export(rows: DataFrame, path: str) -> None:
    """Write Latin-1 CSV with CRLF line endings for the analysts' desktop tools, overwriting any existing export.

    Characters outside Latin-1 become '?', and empty strings become null. Records are serialized manually because
    Spark's CSV writer would also convert line feeds inside a field to CRLF.
    """

    def build_record_sql(exprs: list[str]) -> str:
        fields = (
            rf"""if({x} RLIKE '[",\r\n]', concat('"', replace({x}, '"', '""'), '"'), {x})"""
            for x in exprs
        )
        return f"array_join(array({', '.join(fields)}), ',', '')"

    def cast_to_string(name: str, dtype: str) -> str:
        return (
            f"date_format({name}, {literal(_TIMESTAMP_FORMAT)})"
            if dtype == "timestamp"
            else f"string({name})"
        )

    strings_df = rows.selectExpr(
        *(
            f"{cast_to_string(quoted(name), dtype)} AS _{i}"
            for i, (name, dtype) in enumerate(rows.dtypes)
        )
    )
    # Prepend a null record so that an empty export still gets a header.
    records_df = rows.sparkSession.sql("SELECT string(NULL) AS record").union(
        strings_df.selectExpr(build_record_sql(strings_df.columns))
    )
    header_sql = f"if(monotonically_increasing_id() % {_PARTITION_ROWS} = 0, {build_record_sql([*map(literal, rows.columns)])}, NULL)"
    lines_sql = rf"regexp_replace(concat_ws({literal(_LINE_SEPARATOR)}, {header_sql}, record), r'[^\x00-\xFF]', '?')"
    writer = records_df.selectExpr(
        f"string(encode({lines_sql}, 'ISO-8859-1')) AS lines"
    ).write
    writer.mode("overwrite").option("maxRecordsPerFile", 0).text(
        path, lineSep=_LINE_SEPARATOR
    )


def read_export(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read an export, as strings if no schema is given. Malformed records and mismatched headers raise an error."""
    options = {
        "encoding": "ISO-8859-1",
        "lineSep": _LINE_SEPARATOR,
        "multiLine": True,
        "enforceSchema": False,
    }
    return spark.read.options(**_CSV_OPTIONS, **options, mode="FAILFAST").csv(
        str(path), schema
    )


def with_inferred_types(df: DataFrame, known_types: Mapping[str, str]) -> DataFrame:
    """Cast string columns to ``known_types``. For the rest, infer double or date if all values parse, else string."""
    untyped_columns = [name for name in df.columns if name not in known_types]
    inference_exprs = (
        f"""CASE WHEN count_if({name} NOT RLIKE r'{_DECIMAL_PATTERN}') = 0 THEN 'double'
            WHEN count({parse_iso_date(name)}) = count({name}) THEN 'date' ELSE 'string' END"""
        for name in map(quoted, untyped_columns)
    )
    types = {
        **known_types,
        **dict(
            zip(
                untyped_columns,
                df.selectExpr(*inference_exprs).first() if untyped_columns else (),
            )
        ),
    }
    return df.selectExpr(
        *(
            f"CAST({quoted(name)} AS {types[name]}) AS {quoted(name)}"
            for name in df.columns
        )
    )

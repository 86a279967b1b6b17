"""CSV readers and writers that preserve whitespace, quotes, backslashes and quoted line breaks."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tablewright.functions.numbers import parse_decimal
from tablewright.operators.cleaning import cast_columns, nans_to_null
from tablewright.sources.versions import publish_version, resolve_read_path

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV is not splittable (one task reads each file), so limit the output file size.
ROWS_PER_FILE = 1_000_000
FAST_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def write_csv(df: DataFrame, folder: str, compressed: bool = False) -> str:
    """Publish `df` as CSV with a header and return the output path.

    Null and NaN are written as empty fields. `compressed` files end in `.csv.gz`; the readers in
    this module accept both compressed and uncompressed files.
    """
    timestamp_cols = [name for name, dtype in df.dtypes if dtype == "timestamp_ntz"]
    output_df = cast_columns(nans_to_null(df), dict.fromkeys(timestamp_cols, "string"))
    writer = output_df.write.options(maxRecordsPerFile=ROWS_PER_FILE, **CSV_OPTIONS)
    if compressed:
        writer = writer.options(**FAST_GZIP_OPTIONS)
    return publish_version(df.sparkSession, folder, writer.csv)


def read_csv(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Read CSV with a header and infer the schema; empty fields and NaN become null.

    Schema inference costs one extra pass. Disable `multiline` for large files without quoted line
    breaks so that Spark can split them across tasks.
    """
    reader = spark.read.options(inferSchema=True, multiLine=multiline, **CSV_OPTIONS)
    return nans_to_null(reader.csv(resolve_read_path(spark, path)))


def read_csv_with_schema(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read the output of `write_csv` using the original table's schema."""
    return (
        spark.read.schema(schema)
        .options(multiLine=True, **CSV_OPTIONS)
        .csv(resolve_read_path(spark, path))
    )


def read_csv_text(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    separator: str = ",",
    multiline: bool = True,
) -> DataFrame:
    """Read all CSV columns as strings. If given, `columns` must match each file's header."""
    reader = spark.read.options(sep=separator, multiLine=multiline, **CSV_OPTIONS)
    if columns is not None:
        schema = StructType([StructField(name, StringType()) for name in columns])
        reader = reader.schema(schema).option("enforceSchema", False)
    return reader.csv(resolve_read_path(spark, path))


def read_csv_typed(
    spark: SparkSession, path: str, column_types: Mapping[str, str]
) -> DataFrame:
    """Read and cast CSV whose header matches `column_types`; invalid values become null."""
    return cast_columns(read_csv_text(spark, path, list(column_types)), column_types)


def read_csv_locale(spark: SparkSession, path: str, separator: str = ";") -> DataFrame:
    """Read numeric CSV with a header and decimal commas; unparseable values become null."""
    raw_df = read_csv_text(spark, path, separator=separator, multiline=False)
    parsed_cols = (
        parse_decimal(raw_df[index], decimal_comma=True)
        for index in range(len(raw_df.columns))
    )
    return raw_df.select(*parsed_cols).toDF(*raw_df.columns)


def parse_decimal_comma_lines(
    df: DataFrame, line_col: str, fields: Sequence[str], separator: str = ";"
) -> DataFrame:
    """Replace a column of unquoted lines with `fields`, parsed as decimal-comma numbers.

    Missing or unparseable fields become null; extra fields are ignored.
    """
    tokens = F.split(line_col, rf"\Q{separator}\E", len(fields) + 1)
    parsed_cols = {
        name: parse_decimal(F.get(line_col, index), decimal_comma=True)
        for index, name in enumerate(fields)
    }
    return df.withColumn(line_col, tokens).withColumns(parsed_cols).drop(line_col)

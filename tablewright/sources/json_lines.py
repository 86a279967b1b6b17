"""Read and write JSON Lines, preserving null fields."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.cleaning import nans_to_null
from tablewright.sources.versions import publish_version, resolve_read_path


def to_json_records(df: DataFrame) -> DataFrame:
    """Serialise each row to JSON in a `record` column; null and NaN become explicit nulls."""
    record = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    return nans_to_null(df).select(record.alias("record"))


def write_json_records(df: DataFrame, folder: str) -> str:
    """Publish `df` as UTF-8 JSON Lines and return the output path."""
    return publish_version(df.sparkSession, folder, to_json_records(df).write.text)


def read_json_records(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON Lines folder into a `record` column of unparsed strings."""
    return spark.read.text(resolve_read_path(spark, path)).toDF("record")

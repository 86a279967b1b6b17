"""Shared storage for intermediate tables and small files on any Hadoop file system."""

import re
import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
PARQUET_CODEC_KEY = "spark.sql.parquet.compression.codec"

_materialised: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors, set by `spark.checkpoint.dir`.

    Only local mode may fall back to a temporary directory, which is deleted on exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder shared by all executors"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tablewright-")
        _delete_on_exit(spark, checkpoint_dir)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def create_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def get_compression_codec(spark: SparkSession) -> str:
    """Return the session's Parquet codec for full-table copies, defaulting to Zstandard."""
    return spark.conf.get(PARQUET_CODEC_KEY, "zstd")


def materialise(
    df: DataFrame, partition_by: str | None = None, codec: str | None = None
) -> DataFrame:
    """Write `df` to shared storage and read it back; the files are deleted on application exit.

    The result survives executor loss, and the optimiser knows its actual size.
    """
    spark = df.sparkSession
    path = create_temp_path(spark, "intermediate")
    df.write.parquet(path, partitionBy=partition_by, compression=codec)
    _delete_on_exit(spark, path)
    materialised_df = spark.read.schema(df.schema).parquet(path)
    _materialised[materialised_df] = path
    return materialised_df


def replace_materialised(previous_df: DataFrame, df: DataFrame) -> DataFrame:
    """Materialise a loop's next state and delete the previous one if `materialise` created it.

    DataFrames that read from `previous_df` must not be used afterwards.
    """
    materialised_df = materialise(df)
    if path := _materialised.pop(previous_df, None):
        fs, hadoop_path = _get_fs_and_path(df.sparkSession, path)
        fs.delete(hadoop_path, True)
    return materialised_df


def _delete_on_exit(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.deleteOnExit(hadoop_path)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Qualify `path` with the scheme and host of the file system that Spark would use for it."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_matching(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted relative paths under `folder` that match a glob pattern."""
    escaped_folder = re.sub(r"([\\*?\[\]{}])", r"\\\1", folder)
    fs, hadoop_path = _get_fs_and_path(spark, f"{escaped_folder}/{pattern}")
    paths = (status.getPath().toString() for status in fs.globStatus(hadoop_path) or [])
    return sorted(
        "/".join(path.split("/")[-len(pattern.split("/")) :]) for path in paths
    )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, failing if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(text, "utf-8"))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()

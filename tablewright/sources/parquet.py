"""Read and write Parquet tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tablewright.runtime.concurrency import map_concurrently
from tablewright.runtime.storage import (
    get_compression_codec,
    exists,
    read_text,
    write_text,
)
from tablewright.sources.versions import (
    get_current_version,
    publish_version,
    resolve_read_path,
    version_name,
)

# Manifest file in an appended version, listing the versions that hold the earlier rows.
EXTENDS = "_extends"
WITHOUT_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table `<data_dir>/<name>.parquet`, which may be a file or a folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    """Return several input tables keyed by name, listing their files concurrently."""
    dfs = map_concurrently(spark, lambda name: read_table(spark, data_dir, name), names)
    return dict(zip(names, dfs))


def read_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current version of a table written by `write_parquet`, or any other Parquet path."""
    return spark.read.parquet(
        *list_version_parts(spark, resolve_read_path(spark, folder))
    )


def list_version_parts(spark: SparkSession, version: str) -> list[str]:
    """Return a version's data paths: those of the versions it extends, followed by its own."""
    manifest_path = f"{version}/{EXTENDS}"
    base_versions = (
        read_text(spark, manifest_path).split() if exists(spark, manifest_path) else []
    )
    return [
        *(f"{version.rpartition('/')[0]}/{name}" for name in base_versions),
        version,
    ]


def publish_with_metadata(
    df: DataFrame, folder: str, metadata: Mapping[str, str], codec: str | None = None
) -> str:
    """Publish `df` and small metadata files, whose names start with '_', as one version."""

    def write_version(path: str) -> None:
        df.write.options(**WITHOUT_MARKER).parquet(path, compression=codec)
        for name, text in metadata.items():
            write_text(df.sparkSession, f"{path}/{name}", text)

    return publish_version(df.sparkSession, folder, write_version)


def publish_part(
    df: DataFrame, folder: str, metadata: Mapping[str, str] | None = None
) -> str:
    """Publish one compressed part of an incremental table using `publish_with_metadata`."""
    return publish_with_metadata(
        df, folder, metadata or {}, get_compression_codec(df.sparkSession)
    )


def append_parquet(
    df: DataFrame, folder: str, metadata: Mapping[str, str] | None = None
) -> None:
    """Append `df` to the table at `folder` as a new version, without rewriting existing rows."""
    current_version = get_current_version(df.sparkSession, folder)
    parts = (
        list_version_parts(df.sparkSession, current_version) if current_version else []
    )
    append_to_parts(df, folder, parts, metadata or {})


def append_to_parts(
    df: DataFrame, folder: str, parts: Sequence[str], metadata: Mapping[str, str]
) -> None:
    """Publish a new version of `folder` consisting of the given existing `parts` plus `df`."""
    publish_part(df, folder, {EXTENDS: "\n".join(map(version_name, parts)), **metadata})


def write_parquet(df: DataFrame, folder: str) -> DataFrame:
    """Publish `df` as the new version of `folder` and read it back."""
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(
        publish_version(spark, folder, df.write.parquet)
    )


def write_reports(folder: str, **reports: DataFrame) -> dict[str, DataFrame]:
    """Publish each report to `<folder>/<name>` concurrently and return the published tables."""
    spark = next(iter(reports.values())).sparkSession
    published_dfs = map_concurrently(
        spark, lambda name: write_parquet(reports[name], f"{folder}/{name}"), reports
    )
    return dict(zip(reports, published_dfs))

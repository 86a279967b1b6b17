"""Versioned outputs that are replaced without deleting existing data.

Every write goes to a new numbered folder, `<output>/v000001`, and is committed by its success
marker. Readers use the latest committed version, so they never see partial output, and a job
that fails partway through leaves the previous version current.
"""

from collections.abc import Callable

from pyspark.sql import SparkSession

from tablewright.runtime.storage import exists, list_matching, write_text

MARKER = "_SUCCESS"
VERSION_DIGITS = 6
VERSION_PATTERN = "v" + "[0-9]" * VERSION_DIGITS


def list_versions(spark: SparkSession, folder: str) -> list[str]:
    """List an output's version names, including uncommitted ones, oldest first."""
    return list_matching(spark, folder, VERSION_PATTERN)


def version_name(path: str) -> str:
    """Extract the version name, such as 'v000001', from a version path."""
    return path.rpartition("/")[2]


def publish_version(
    spark: SparkSession, folder: str, write: Callable[[str], None]
) -> str:
    """Write the next version of `folder` using `write`, commit it and return its path."""
    latest = max((int(name[1:]) for name in list_versions(spark, folder)), default=0)
    path = f"{folder}/v{latest + 1:0{VERSION_DIGITS}d}"
    write(path)
    if not exists(spark, f"{path}/{MARKER}"):
        write_text(spark, f"{path}/{MARKER}", "")
    return path


def get_current_version(
    spark: SparkSession, folder: str, holding: str = MARKER
) -> str | None:
    """Return the path of the latest committed version containing the file `holding`, or None."""
    for name in reversed(list_versions(spark, folder)):
        if all(exists(spark, f"{folder}/{name}/{file}") for file in {MARKER, holding}):
            return f"{folder}/{name}"
    return None


def resolve_read_path(spark: SparkSession, path: str) -> str:
    """Resolve a versioned output to its current version; return other paths unchanged."""
    current = get_current_version(spark, path)
    if current is None and list_versions(spark, path):
        raise FileNotFoundError(f"No version of {path} was ever finished")
    return current or path

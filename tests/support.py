"""Helpers for comparing results with DuckDB and with small in-memory computations."""

import math
import os
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tablewright.runtime.frames import local_frame


def data_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor such as 'sf0.01'."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def run_sql(statement: str, folder: str) -> pa.Table:
    """Run a SQL statement in DuckDB, with each Parquet file in `folder` registered as a view."""
    with duckdb.connect() as connection:
        for file in Path(folder).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {file.stem} AS FROM read_parquet('{file}')"
            )
        return pa.table(connection.sql(statement))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and float rounding."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def rows(df: DataFrame) -> list[tuple]:
    """Collect a small DataFrame as sorted tuples, nulls first."""
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(v is not None, v) for v in row]
    )


def make_examples_df(
    spark: SparkSession, points: np.ndarray, labels=None, parts: int = 3
) -> DataFrame:
    """Build an (id, features, label) DataFrame from a matrix, using row indices as IDs."""
    labels = (
        np.zeros(len(points)) if labels is None else np.asarray(labels, dtype=float)
    )
    records = zip(
        range(len(points)), np.asarray(points, dtype=float).tolist(), labels.tolist()
    )
    df = local_frame(spark, records, "id bigint, features array<double>, label double")
    return df.repartition(parts)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by(
        [(field.name, "ascending") for field in fields_floats_last]
    )
    return list(zip(*sorted_table.to_pydict().values()))


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted

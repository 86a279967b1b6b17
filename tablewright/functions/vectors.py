"""Helpers for feature vectors, as `array<double>` columns and as NumPy arrays inside tasks."""

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def double_sql(value: float) -> str:
    """Return an SQL expression for a double, without loss of precision."""
    return f"CAST('{float(value)!r}' AS DOUBLE)"


def vector_literal(values: Iterable[float]) -> Column:
    """Build a literal `array<double>` column."""
    return F.expr(f"CAST(array({', '.join(map(double_sql, values))}) AS ARRAY<DOUBLE>)")


def assemble_features(df: DataFrame, columns: Sequence[Column]) -> DataFrame:
    """Assemble `columns` into a `features` vector, storing its dimension in the column metadata."""
    vector = F.array(*columns).cast("array<double>")
    return df.withColumn("features", vector).withMetadata(
        "features", {"width": len(columns)}
    )


def get_feature_dimension(df: DataFrame) -> int:
    """Return the dimension of `features` from its metadata, falling back to the first row."""
    dimension = df.schema["features"].metadata.get("width")
    if dimension is None:
        first_row = df.select(F.size("features")).first()
        return first_row[0] if first_row else 0
    return dimension


def vector_sum(vector: Column) -> Column:
    """Return the sum of an array's elements."""
    return F.aggregate(vector, F.lit(0.0), lambda acc, value: acc + value)


def vector_mean(vector: Column) -> Column:
    """Return the mean of an array's elements, or null if it is empty."""
    return F.try_divide(vector_sum(vector), F.size(vector))


def dot(left: Column, right: Column) -> Column:
    """Return the dot product of two equal-length vectors."""
    return vector_sum(F.zip_with(left, right, lambda a, b: a * b))


def unit_vector(vector: Column) -> Column:
    """L2-normalise a vector in double precision; a zero vector yields null elements."""
    return F.aggregate(
        vector.cast("array<double>"),
        F.lit(0.0),
        lambda sum_sq, value: sum_sq + value * value,
        lambda sum_sq: F.transform(
            vector, lambda value: F.try_divide(value, F.sqrt(sum_sq))
        ),
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of equal-length vectors to a matrix with one row per vector."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to an Arrow column of vectors."""
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_cols, matrix.ravel()
    )


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances between rows with a single matrix product."""
    product = left_distance_factor(left) @ right_distance_factor(right)
    return np.maximum(product, 0, out=product)


def left_distance_factor(points: np.ndarray) -> np.ndarray:
    """Build the matrix whose product with `right_distance_factor` gives squared distances.

    The product is at most 0 for identical rows.
    """
    return np.column_stack(
        [points, _downscaled_squared_norms(points), np.ones(len(points))]
    )


def right_distance_factor(points: np.ndarray) -> np.ndarray:
    """Build the counterpart of `left_distance_factor`, with one column per point."""
    return np.column_stack(
        [-2 * points, np.ones(len(points)), _downscaled_squared_norms(points)]
    ).T


def _downscaled_squared_norms(points: np.ndarray) -> np.ndarray:
    """Return squared norms, scaled down slightly to bias rounding errors downward.

    This ensures that distances between identical rows are clamped to 0.
    """
    return (1 - 1e-14) * np.einsum("ij,ij->i", points, points)

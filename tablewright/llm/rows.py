"""Pass input columns through an operator, or join them back after it processes narrow rows."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import named, row_digest
from tablewright.operators.joins import lookup_join
from tablewright.runtime.frames import local_frame
from tablewright.runtime.sizing import is_broadcastable
from tablewright.runtime.storage import materialise


def pack_row(df: DataFrame, output_cols: Sequence[str]) -> Column:
    """Pack all columns except `output_cols` into the struct `row`; `row.*` restores them."""
    return F.struct(*map(named, df.drop(*output_cols).columns)).alias("row")


def row_identity(df: DataFrame) -> Column:
    """Return a row hash named `identity`, shared only by identical rows regardless of keys."""
    return row_digest(df).alias("identity")


def fetch_rows(
    docs: DataFrame,
    identities: DataFrame,
    selected: DataFrame,
    output_cols: Sequence[str] = (),
) -> DataFrame:
    """Join the materialised table `selected` to the `pack_row` structs of `docs` on `identity`.

    `identities` holds the `row_identity` of every row of `docs`. It is used to detect duplicates
    and prevent join fan-out. `docs` is shuffled once, unless `selected` is small.
    """
    duplicate_keys = materialise(
        identities.groupBy("identity").count().filter("count > 1").drop("count")
    )
    # Match the materialised type exactly so the join reuses the partitioning from deduplication.
    identity = (
        row_digest(docs).cast(selected.schema["identity"].dataType).alias("identity")
    )
    rows = docs.select(identity, pack_row(docs, output_cols))
    if not duplicate_keys.isEmpty():
        rows = _deduplicate_rows(rows, duplicate_keys)
    return lookup_join(selected, rows, "identity")


def _deduplicate_rows(df: DataFrame, duplicate_keys: DataFrame) -> DataFrame:
    if not is_broadcastable(duplicate_keys):
        return df.dropDuplicates(["identity"])
    unique, duplicates = (
        df.join(duplicate_keys, "identity", how) for how in ("anti", "semi")
    )
    return unique.union(duplicates.dropDuplicates(["identity"]))


def with_stored_position(df: DataFrame) -> DataFrame:
    """Return each `pack_row` struct of a Parquet table with its 0-based `position` in write order.

    Spark reads files in arbitrary order, so positions are derived from file names and row indexes.
    Any other table is materialised first. One row count per file is collected to the driver, in
    addition to Spark's own file listing.
    """
    try:
        metadata = df.metadataColumn("_metadata")
        rows = df.select(pack_row(df, []), metadata.file_path, metadata.row_index)
    except AnalysisException:
        return with_stored_position(materialise(df))
    rows = rows.toDF("row", "file", "index").withColumn("file_hash", F.xxhash64("file"))
    file_stats = (
        rows.groupBy("file", "file_hash")
        .agg(F.expr("max(index) + 1 AS size"))
        .collect()
    )
    file_stats.sort(key=lambda f: (len(f.file), f.file))
    offsets = zip(
        (f.file_hash for f in file_stats),
        accumulate([0, *(f.size for f in file_stats)]),
    )
    offsets_df = local_frame(df.sparkSession, offsets, "file_hash bigint, first bigint")
    return lookup_join(rows, offsets_df, "file_hash").selectExpr(
        "row", "first + index AS position"
    )

"""Measure signature similarity for edited copies against a baseline of unrelated documents.

A near-duplicate threshold should lie between the two. Each document is compared with the next in
descending id order, so every text is shuffled once and no pairwise search is needed.
"""

import math
from collections.abc import Callable

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.llm.batches import as_text
from tablewright.llm.fingerprints import similarity, text_signature
from tablewright.runtime.frames import local_frame
from tablewright.runtime.sizing import shuffle_partitions


def edit_sensitivity(
    docs_df: DataFrame, edit_fn: Callable[[Column, Column], Column]
) -> DataFrame:
    """Compute and compare the signatures of each full `text` and of `edit_fn(text, next_text)`.

    Returns `doc_id`, `n_chars`, the edited text's SHA-256 as `edited_digest`, the signatures `own`
    and `edited`, and the similarity of `own` to the edited (`near_edited`) and next (`near_next`)
    texts' signatures.

    The order wraps from the last document to the first. Null ids sort last, and duplicate ids are
    ordered by text hash. Null text is treated as empty. Other columns are ignored, and empty input
    returns no rows.
    """
    bucketed_df, num_partitions = _range_partition_with_successor(docs_df)
    window = Window.partitionBy("range").orderBy("is_guest", F.desc("doc_id"), "tie")
    signatures_df = (
        bucketed_df.repartitionById(num_partitions, "range")
        .withColumn("tie", F.xxhash64("text"))
        .withColumn("next_text", F.lead("text").over(window))
        .withColumn("edited", edit_fn(F.col("text"), F.col("next_text")))
        .select(
            "range",
            "is_guest",
            "doc_id",
            "tie",
            F.length("text").cast("bigint").alias("n_chars"),
            F.unhex(F.sha2("edited", 256)).alias("edited_digest"),
            text_signature("text").alias("own"),
            text_signature("edited").alias("edited"),
        )
        .repartitionById(num_partitions, "range")
    )
    paired_df = signatures_df.withColumn("next", F.lead("own").over(window)).filter(
        "NOT is_guest"
    )
    similarity_cols = {
        "near_edited": similarity("own", "edited"),
        "near_next": similarity("own", "next"),
    }
    return paired_df.withColumns(similarity_cols).drop(
        "range", "is_guest", "tie", "next"
    )


def _range_partition_with_successor(docs_df: DataFrame) -> tuple[DataFrame, int]:
    """Bucket documents by id `range`, adding an `is_guest` copy of each range's next document.

    As in a sort, there is one range per shuffle partition, and only the boundaries are collected.
    """
    spark = docs_df.sparkSession
    num_partitions = shuffle_partitions(docs_df.sparkSession)
    texts_df = docs_df.select("doc_id", as_text("text").alias("text"))
    quantiles = texts_df.approxQuantile(
        "doc_id",
        [n / num_partitions for n in range(1, num_partitions + 1)],
        0.1 / num_partitions,
    )
    splits = sorted({-math.inf, 0.0, *quantiles[:-1], math.inf})
    bucketed_df = Bucketizer(
        splits=splits, inputCol="doc_id", outputCol="range"
    ).transform(texts_df)
    bucketed_df = bucketed_df.withColumn("range", F.expr("coalesce(int(range), 0)"))

    max_ids = bucketed_df.groupBy("range").max("doc_id").orderBy("range").collect()
    successors = [
        (max_ids[index - 1][1], range_id) for index, (range_id, _) in enumerate(max_ids)
    ]
    successors_df = F.broadcast(
        local_frame(spark, successors, "guest_id bigint, host int")
    )
    replicated_df = bucketed_df.join(
        successors_df, F.expr("doc_id <=> guest_id"), "left"
    ).selectExpr(
        "doc_id", "text", "stack(2, range, false, host, true) AS (place, is_guest)"
    )
    return (
        replicated_df.withColumnRenamed("place", "range").filter("range IS NOT NULL"),
        len(splits) - 1,
    )

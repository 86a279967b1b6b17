"""Convert raw documents to training token ids: filter, deduplicate, redact, mix and encode.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA OUTPUT

Each stage takes the session, the previous stage's output, and the input table directory. All
stages except the last preserve their input columns, regardless of column names. Every stage
processes texts without truncation and returns an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.batches import limit_batch_bytes
from tablewright.llm.mixing import sort_by_mix_position
from tablewright.llm.quality import drop_low_quality_documents
from tablewright.llm.queries import (
    build_balanced_mix,
    load_default_codec,
    read_trusted_ids,
)
from tablewright.llm.randomness import fit_randomness_model, generate_labelled_samples
from tablewright.llm.rows import row_identity, with_stored_position
from tablewright.llm.secret_scan import redact_secrets
from tablewright.llm.simhash import drop_near_duplicates
from tablewright.runtime.session import build_session
from tablewright.runtime.storage import materialise, replace_materialised
from tablewright.sources.parquet import read_table, write_parquet


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on those marked trusted in `labels`.

    Scores depend only on the text: null is treated as empty, and duplicate rows score the same.
    Documents scoring exactly at the threshold are kept. Null ids are never trusted. If there are
    no trusted documents, nothing is dropped.
    """
    limit_batch_bytes(spark)
    return drop_low_quality_documents(docs, read_trusted_ids(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of exact or near duplicates.

    Null ids sort last. Null, empty and blank texts are duplicates of each other. Among rows with
    the same id and text, including fully duplicate rows, one is chosen deterministically.
    """
    limit_batch_bytes(spark)
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute `n_chars` only where the text changed.

    Null and empty texts are unchanged. All rows are preserved, including duplicates. Overlapping
    secrets are replaced with a single placeholder.
    """
    limit_batch_bytes(spark)
    model = fit_randomness_model(generate_labelled_samples(docs))
    redacted = redact_secrets("text", model)
    n_chars = F.when(redacted != F.col("text"), F.length(redacted)).otherwise(
        F.col("n_chars")
    )
    return docs.withColumns({"text": redacted, "n_chars": n_chars})


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents that start within the balanced mix, untruncated and in mix order.

    Null is treated as a separate source, and a null or empty text counts as one character. Rows
    with null or duplicate ids get separate, adjacent positions, ordered by content.
    """
    n_chars = F.length("text").alias("n_chars")
    sizes_df = materialise(docs.select(row_identity(docs), "doc_id", "source", n_chars))
    return sort_by_mix_position(docs, sizes_df, build_balanced_mix(sizes_df))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise documents, returning `position`, `doc_id`, `source`, `token_ids` and `n_tokens`.

    Mix positions are zero-based and follow the order in which `docs` was written. A null or empty
    text has no tokens, null ids and sources stay null, and duplicate rows get distinct positions.
    Other columns are dropped.
    """
    limit_batch_bytes(spark)
    indexed = with_stored_position(docs).select(
        "position", "row.doc_id", "row.source", "row.text"
    )
    encoded = indexed.withColumn("token_ids", load_default_codec().encode("text")).drop(
        "text"
    )
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("bigint"))


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("simhash_near_dedup", deduplicate),
    ("secret_scan", redact),
    ("source_mixing", mix),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materialising each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = replace_materialised(docs, stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="folder of documents.parquet and labels.parquet")
    parser.add_argument("output", help="folder for the encoded corpus")
    arguments = parser.parse_args()
    write_parquet(
        run(build_session("corpus pipeline"), arguments.data), arguments.output
    )

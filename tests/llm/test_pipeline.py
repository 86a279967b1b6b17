"""Test each corpus pipeline stage by comparing its output with its input."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tablewright.llm.queries import (
    BLOCK_CHARACTERS,
    build_balanced_mix,
    load_default_codec,
)
from tablewright.runtime.storage import materialise
from tablewright.sources.parquet import read_table
from tests.llm.odd_texts import EDGE_CASE_TEXTS
from tests.support import data_dir, rows

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write a skewed sample corpus with a third of the documents reassigned to one source."""
    path = tmp_path_factory.mktemp("corpus")
    input_dir = data_dir("sf0.01")
    skewed_source = F.when(F.col("doc_id") % 3 == 0, "hot").otherwise(F.col("source"))
    docs_df = read_table(spark, input_dir, "documents").withColumn(
        "source", skewed_source
    )
    docs_df.write.parquet(f"{path}/documents.parquet")
    read_table(spark, input_dir, "labels").write.parquet(f"{path}/labels.parquet")
    return str(path)


@pytest.fixture(scope="module")
def tables(spark, folder):
    """Return the input documents followed by the output of each stage."""
    stage_dfs = [read_table(spark, folder, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialise(stage(spark, stage_dfs[-1], folder)))
    return stage_dfs


def test_intermediate_stages_preserve_document_schema(tables):
    assert all(df.dtypes == tables[0].dtypes for df in tables[1:-1])
    assert all(
        tables[index].exceptAll(tables[index - 1]).isEmpty() for index in (1, 2, 4)
    )


def test_quality_filter_drops_low_quality_and_retains_high_quality(
    spark, folder, tables
):
    labels_df = read_table(spark, folder, "labels").join(tables[1], "doc_id", "left")
    retention_rates = dict(
        labels_df.groupBy("quality").agg(F.count("text") / F.count("*")).collect()
    )
    assert retention_rates[0] < 0.05 and retention_rates[1] > 0.99


def test_deduplication_keeps_one_document_per_group(tables):
    min_ids_df = tables[1].groupBy("text").agg(F.min("doc_id").alias("doc_id"))
    assert tables[2].join(min_ids_df, "doc_id", "left_anti").isEmpty()
    assert (
        0.95 * min_ids_df.count()
        < tables[2].count()
        <= min_ids_df.count()
        < tables[1].count()
    )


def test_redaction_replaces_only_secrets(tables):
    redacted_text = F.regexp_replace("text", "[0-9a-f]{40}", "[REDACTED]")
    expected_df = (
        tables[2]
        .withColumn("text", redacted_text)
        .withColumn("n_chars", F.length("text"))
    )
    assert rows(tables[3]) == rows(expected_df) != rows(tables[2])


def test_mix_downsamples_only_dominant_source(tables):
    before, after = (Counter(row.source for row in df.collect()) for df in tables[3:5])
    assert after.pop("hot") < 0.7 * before.pop("hot") and after == before


def test_output_tokens_decode_to_mixed_texts(spark, folder, tables):
    decoded_df = tables[5].select(
        "doc_id", load_default_codec().decode("token_ids").cast("string")
    )
    assert rows(decoded_df) == rows(tables[4].select("doc_id", "text"))
    assert rows(corpus_pipeline.run(spark, folder)) == rows(tables[5])


def test_output_positions_preserve_mix_order(tables):
    lengths_df = tables[3].select("doc_id", "source", F.length("text").alias("n_chars"))
    first_blocks_df = (
        build_balanced_mix(lengths_df)
        .filter("in_mix AND start = 0")
        .select("position", "doc_id")
    )
    assert len(tables[4].inputFiles()) > 1 and len(tables[5].inputFiles()) > 1
    expected = list(enumerate(doc_id for _, doc_id in rows(first_blocks_df)))
    assert rows(tables[5].select("position", "doc_id")) == expected


@pytest.mark.parametrize("repeats", [0, 2000])
def test_large_mix_shuffles_text_only_twice(
    spark, folder, partitioned, capsys, repeats
):
    text_expr = f"repeat('x', {BLOCK_CHARACTERS}) AS text"
    columns = ("id AS doc_id", "string(id % 3) AS source", text_expr)
    docs_df = materialise(
        spark.range(6000).union(spark.range(repeats)).selectExpr(*columns)
    )
    mixed_df = corpus_pipeline.mix(spark, docs_df, folder)
    mixed_df.explain("formatted")
    exchanges = re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
    assert (
        sum(bool(re.search("(text|row|first)#", exchange)) for exchange in exchanges)
        == 2
    )
    assert rows(mixed_df.select("doc_id")) == rows(docs_df.select("doc_id"))


def test_quality_filter_returns_same_rows_with_partitioned_plan(
    spark, folder, tables, partitioned
):
    assert rows(corpus_pipeline.filter_by_quality(spark, tables[0], folder)) == rows(
        tables[1]
    )


@pytest.mark.parametrize(("place", "kept"), list(enumerate([17, 10, 17, 17, 17])))
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, frame, folder, place, kept
):
    records = [
        (doc_id, text, None, None, None)
        for doc_id, text in enumerate(EDGE_CASE_TEXTS, 5000)
    ]
    records += [records[4], records[4], (None, None, None, None, None)]
    schema = f"{DOCUMENT_SCHEMA}, row int, position int, score int, identity int, token_ids int"
    docs_df = frame(schema, [(*doc, 1, 2, 3, 4, 5) for doc in records])
    _, stage = corpus_pipeline.STAGES[place]
    result_df = stage(spark, docs_df, folder)
    assert len(result_df.collect()) == kept
    assert result_df.columns == docs_df.columns or stage is corpus_pipeline.encode
    assert stage(spark, frame(DOCUMENT_SCHEMA), folder).collect() == []

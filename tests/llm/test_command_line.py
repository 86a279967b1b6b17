"""Test the command-line interface for corpus queries."""

from tablewright.llm.__main__ import main
from tablewright.sources.parquet import read_parquet
from tests.support import data_dir, rows

DOCUMENT_SCHEMA = "doc_id bigint, text string, n_chars bigint"


def test_writes_full_query_result(spark, tmp_path):
    main(["word_piece_counts", data_dir("sf0.001"), str(tmp_path)])
    assert (
        read_parquet(spark, str(tmp_path)).filter("n_tokens >= n_words").count() == 200
    )


def test_accepts_query_parameters_as_cli_options(spark, tmp_path):
    main(["embedding_clusters", data_dir("sf0.001"), str(tmp_path), "--k", "3"])
    assert read_parquet(spark, str(tmp_path)).select("cluster").distinct().count() == 3


def test_masking_recomputes_n_chars(spark, frame, tmp_path):
    # The email address is synthetic test data.
    records = [
        (1, "mail someone@example.org", 24),
        (2, "plain words", 11),
        (3, None, None),
    ]
    frame(DOCUMENT_SCHEMA, records).write.parquet(f"{tmp_path}/documents.parquet")
    main(["masked_documents", str(tmp_path), f"{tmp_path}/out"])
    assert rows(read_parquet(spark, f"{tmp_path}/out")) == [
        (1, "mail [EMAIL]", 12),
        *records[1:],
    ]


def test_writes_resampled_documents_with_all_columns(spark, frame, tmp_path):
    texts = [
        words * 7
        for words in ("ships sail far ", "goats climb hills ", "rain falls fast ")
    ]
    records = [(doc_id, text, len(text)) for doc_id, text in enumerate(texts)]
    frame(DOCUMENT_SCHEMA, records).write.parquet(f"{tmp_path}/documents.parquet")
    frame("text string", [(texts[1],)]).write.parquet(f"{tmp_path}/benchmark.parquet")
    main(["resampled_documents", str(tmp_path), f"{tmp_path}/out", "--share", "0.5"])
    assert rows(read_parquet(spark, f"{tmp_path}/out")) == [(*records[1], 1)]

"""Test signature comparisons between each document, its edited copy and the next document."""

import hashlib

from tablewright.llm import queries
from tablewright.llm.calibration import edit_sensitivity
from tests.support import data_dir, rows

DOCUMENT_SCHEMA = "doc_id bigint, text string, range int, edited int"


def take_over(_, following):
    return following


def test_next_document_follows_descending_id_with_wraparound(frame):
    ids = [2**62, *range(40, 0, -2), -5, None]
    texts = [None, "", *(f"text{n // 2}" for n in range(len(ids) - 2))]
    df = frame(DOCUMENT_SCHEMA, [(*doc, 0, 0) for doc in zip(ids, texts)]).repartition(
        3
    )
    rows_by_id = {row.doc_id: row for row in edit_sensitivity(df, take_over).collect()}
    for doc_id, text, next_text in zip(ids, texts, [*texts[1:], texts[0]]):
        assert (
            rows_by_id[doc_id].edited_digest
            == hashlib.sha256((next_text or "").encode()).digest()
        )
        assert (
            rows_by_id[doc_id].near_next
            == rows_by_id[doc_id].near_edited
            == ((text or "") == (next_text or ""))
        )


def test_handles_duplicate_rows_and_empty_input(frame):
    for count in (0, 3):
        result_df = edit_sensitivity(
            frame(DOCUMENT_SCHEMA, [(1, "same", 0, 0)] * count), take_over
        )
        assert rows(result_df.select("n_chars", "near_next")) == [(4, 1.0)] * count


def test_signatures_match_document_signatures_query(spark):
    sensitivity_df = edit_sensitivity(
        queries.read_texts(spark, data_dir("sf0.001")), take_over
    )
    signatures_df = queries.document_signatures(spark, data_dir("sf0.001"))
    assert rows(sensitivity_df.select("doc_id", "own")) == rows(signatures_df)

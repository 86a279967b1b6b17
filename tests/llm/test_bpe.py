"""Test byte-level BPE against tiktoken and verify lossless round trips."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.llm import batches, queries
from tablewright.llm.bpe import BytePairCodec, pack_ids
from tablewright.llm.prefix_table import PrefixEncoder
from tablewright.llm.pretokens import SPLIT_PATTERN, character_kinds, piece_offsets
from tablewright.llm.vocabularies import read_merge_ranks, resolve_vocabulary_path
from tests.llm.odd_texts import EDGE_CASE_TEXTS
from tests.support import data_dir, rows

RANKS = read_merge_ranks(resolve_vocabulary_path(queries.BPE_RANKS_FILE))
CODEC = BytePairCodec(RANKS)
ENCODER = PrefixEncoder(RANKS)
KINDS = character_kinds()


def make_reference_encoder(ranks, pattern=SPLIT_PATTERN):
    encoding = tiktoken.Encoding(
        "own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


EXPECTED = make_reference_encoder(RANKS)
UNSPLIT = make_reference_encoder(RANKS, r"(?s).+")


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.text("'strevl  \n\u00a0é7.", max_size=12), min_size=1, max_size=4))
def test_pretokenization_matches_split_pattern(texts):
    data, offsets = batches.to_byte_buffer(pa.array(texts))
    pieces = batches.from_byte_buffer(
        data, piece_offsets(data, offsets, KINDS)
    ).to_pylist()
    assert pieces == [
        p.encode() for text in texts for p in regex.findall(SPLIT_PATTERN, text)
    ]


def test_prefix_table_stores_last_token_of_each_prefix():
    rng = random.Random(0)
    alphabets = ["aeinrst", "=-", "an", "01", " \n", "the .,"] * 60
    pieces = [
        "".join(rng.choices(letters, k=rng.randint(1, 150))) for letters in alphabets
    ]
    expected = [
        UNSPLIT(piece[: end + 1])[-1] for piece in pieces for end in range(len(piece))
    ]
    assert (
        ENCODER.last_tokens(*batches.to_byte_buffer(pa.array(pieces))).tolist()
        == expected
    )


def test_edge_case_texts_match_tiktoken_and_round_trip(on_texts):
    assert on_texts(CODEC.encode("text"), EDGE_CASE_TEXTS) == list(
        map(EXPECTED, EDGE_CASE_TEXTS)
    )
    decoded = on_texts(CODEC.decode(CODEC.encode("text")), EDGE_CASE_TEXTS)
    assert decoded == [(text or "").encode() for text in EDGE_CASE_TEXTS]


def test_unicode_splitting_matches_tiktoken(on_texts):
    characters = [chr(code) for code in range(0x34000) if not 0xD800 <= code < 0xE000]
    texts = ["".join(f"{c}'s" for c in characters[start::8]) for start in range(8)]
    assert on_texts(CODEC.encode("text"), texts) == list(map(EXPECTED, texts))


def test_alternate_vocabulary_matches_tiktoken(on_texts):
    ranks = read_merge_ranks(resolve_vocabulary_path("byte_bpe_multi_50k.tiktoken"))
    actual = on_texts(BytePairCodec(ranks).encode("text"), EDGE_CASE_TEXTS)
    assert actual == list(map(make_reference_encoder(ranks), EDGE_CASE_TEXTS))


def test_batch_slicing_preserves_token_ids(on_texts, monkeypatch, documents):
    monkeypatch.setattr(batches, "SLICE_BYTES", 1000)
    texts = [doc["text"] for doc in documents[:60]]
    assert on_texts(CODEC.encode("text"), texts) == list(map(EXPECTED, texts))


def test_reencode_matches_full_encode_after_appends_and_edits(frame, documents):
    rng = random.Random(3)
    cases = [(None, "fresh text"), ([], None), ([10**6], "unknown id")]
    for original in [doc["text"][:300] for doc in documents[:300]] + EDGE_CASE_TEXTS[
        1:11
    ] * 10:
        start = rng.choice([len(original), rng.randint(0, len(original))])
        insertion = rng.choice(["", " ", "  x", "'s", "ing", "é\n", " the the"])
        cases.append(
            (
                EXPECTED(original),
                original[:start] + insertion + original[start + rng.randint(0, 6) :],
            )
        )
    edited_df = frame("ids array<int>, text string", cases)
    for text, ids in edited_df.select("text", CODEC.reencode("ids", "text")).collect():
        assert ids == EXPECTED(text)


def test_reencode_reuses_ids_outside_edited_region(frame):
    byte_ids = [RANKS[bytes([byte])] for byte in b"first second third fourth"]
    edited_df = frame(
        "ids array<int>, text string", [(byte_ids, "first second thirty fourth")]
    )
    expected = byte_ids[:12] + EXPECTED(" thirty") + byte_ids[-7:]
    assert edited_df.select(CODEC.reencode("ids", "text")).first()[0] == expected


def test_reencode_reuses_prefix_ids_after_append_to_unspaced_text(frame):
    prefix = "第一句。第二句。"
    last_piece = "第三"
    byte_ids = [RANKS[bytes([byte])] for byte in prefix.encode()]
    record = byte_ids + EXPECTED(last_piece), f"{prefix}{last_piece}句"
    edited_df = frame("ids array<int>, text string", [record])
    assert edited_df.select(CODEC.reencode("ids", "text")).first()[
        0
    ] == byte_ids + EXPECTED("第三句")


def test_null_and_unknown_ids_decode_to_null(frame):
    ids_df = frame(
        "ids array<int>", [(None,), ([64, None],), ([-5],), ([50256],), ([],), ([64],)]
    )
    assert [r[0] for r in ids_df.select(CODEC.decode("ids")).collect()] == [
        None
    ] * 4 + [b"", b"a"]


def test_encode_handles_empty_input_and_column_name_collision(frame):
    docs_df = frame("text string, ids string", [("a b", "old")])
    encoded_df = docs_df.withColumn("ids", pack_ids(CODEC.encode("text")))
    assert rows(encoded_df) == [("a b", np.array(EXPECTED("a b"), "<u4").tobytes())]
    assert frame("text string").select(CODEC.encode("text")).collect() == []


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="every byte"):
        BytePairCodec({b"a": 0})


def test_round_trip_query_hashes_ids_and_decoded_bytes(spark, documents):
    def build_expected_row(doc):
        ids = np.array(EXPECTED(doc["text"]), "<u4")
        digests = (
            hashlib.sha256(data).hexdigest() for data in (ids, doc["text"].encode())
        )
        return doc["doc_id"], len(ids), *digests

    result_df = queries.bpe_round_trip(spark, data_dir("sf0.01"))
    assert rows(result_df) == sorted(map(build_expected_row, documents))


def test_plan_encodes_once_when_ids_are_reused(spark, capsys):
    input_dir = data_dir("sf0.001")
    encoded_df = queries.read_texts(spark, input_dir).select(
        CODEC.encode("text").alias("ids")
    )
    chained_df = encoded_df.select("ids", pack_ids("ids"), CODEC.decode("ids"))
    for df in (chained_df, queries.bpe_round_trip(spark, input_dir)):
        df.explain()
        assert capsys.readouterr().out.count("compute_in_slices(") == 1

"""Test importance resampling against a reference that builds each n-gram as a string."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tablewright.llm import queries
from tablewright.llm.resampling import Resampler
from tests.llm.odd_texts import EDGE_CASE_TEXTS
from tests.support import data_dir, rows

DOCUMENT_SCHEMA = "doc_id bigint, text string"


def reference_ranking(
    docs, targets, percent=5, min_words=20, longest=3, buckets=10_000
):
    def split_words(text):
        return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())

    def hash_ngrams(text):
        words = split_words(text)
        sizes = range(1, longest + 1)
        ngrams = (words[i : i + n] for n in sizes for i in range(len(words) - n + 1))
        return [zlib.crc32(b" ".join(ngram)) % buckets for ngram in ngrams]

    doc_features = [hash_ngrams(text) for _, text in docs]
    corpus_counts = Counter(bucket for features in doc_features for bucket in features)
    target_counts = Counter(bucket for text in targets for bucket in hash_ngrams(text))
    corpus_total = corpus_counts.total() + buckets
    target_total = target_counts.total() + buckets
    ratios = {
        b: (target_counts[b] + 1)
        * corpus_total
        / ((corpus_counts[b] + 1) * target_total)
        for b in corpus_counts
    }
    scored = []
    for (doc_id, text), features in zip(docs, doc_features):
        log_weight = sum(
            math.floor(1000 * math.log(ratios[bucket])) for bucket in features
        )
        id_hash = int(
            hashlib.sha256(
                f"42:{'' if doc_id is None else doc_id}".encode()
            ).hexdigest()[:8],
            16,
        )
        gumbel_noise = math.floor(-1000 * math.log(-math.log((id_hash + 0.5) / 2**32)))
        scored.append(
            [
                doc_id,
                len(features),
                log_weight,
                log_weight + gumbel_noise,
                None,
                len(split_words(text)),
            ]
        )
    eligible = [row for row in scored if row[5] >= min_words]
    eligible.sort(key=lambda row: (-row[3], row[0] is None, row[0]))
    for rank, row in enumerate(eligible[: percent * len(eligible) // 100], 1):
        row[4] = rank
    return Counter(map(tuple, scored))


def test_resampling_query_matches_reference(spark, documents):
    targets = pq.read_table(f"{data_dir('sf0.01')}/benchmark.parquet")[
        "text"
    ].to_pylist()
    result_df = queries.benchmark_resampling(spark, data_dir("sf0.01"))
    assert {dtype for _, dtype in result_df.dtypes} == {"bigint"}
    docs = [(doc["doc_id"], doc["text"]) for doc in documents]
    assert Counter(rows(result_df)) == reference_ranking(docs, targets)


@pytest.mark.parametrize("stored", [True, False])
@pytest.mark.parametrize(("longest", "buckets"), [(3, 10_000), (2, 100_000)])
def test_rank_handles_edge_case_texts_null_keys_and_duplicate_rows(
    frame, longest, buckets, stored
):
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no key at all"),
        *[(-4, "said twice over")] * 2,
    ]
    docs.append((99, "é" * 1999 + " ü€ " + "😀" * 1000))
    targets = ["Two words, going on", None, ""]
    resampler = Resampler(
        0.7, min_words=2, longest=longest, buckets=buckets, store_ngrams=stored
    )
    ranked_df = resampler.rank(
        frame(DOCUMENT_SCHEMA, docs).repartition(3), frame("text string", zip(targets))
    )
    assert Counter(rows(ranked_df)) == reference_ranking(
        docs, targets, 70, 2, longest, buckets
    )


def test_sample_contains_full_rows_similar_to_target(frame, either_plan):
    docs = [
        (n, ("ships sail the sea " if n % 4 else "goats climb hills ") * 5)
        for n in range(20)
    ]
    schema = f"{DOCUMENT_SCHEMA}, rank string, identity int, id int"
    df = frame(schema, [(*doc, "old", 1, 2) for doc in [*docs, docs[0], docs[0]]])
    sampled_df = Resampler(0.32, min_words=1).draw(
        df, frame("text string", [(docs[0][1],)])
    )
    assert sampled_df.columns == ["doc_id", "text", "identity", "id", "rank"]
    actual = rows(sampled_df)
    assert [row[:4] for row in actual] == [
        (*docs[n], 1, 2) for n in (0, 0, 0, 4, 8, 12, 16)
    ]
    assert sorted(row[4] for row in actual) == list(range(1, 8))


def test_kl_divergences_match_hand_computed_values(frame):
    # 'a' hashes to bucket 1 and 'd' to bucket 0, so the smoothed target distribution is 1:3.
    target_df = frame(DOCUMENT_SCHEMA, [(1, "a A"), (2, None)])
    corpora = {
        "empty": frame(DOCUMENT_SCHEMA),
        "opposite": frame(DOCUMENT_SCHEMA, [(1, "d")] * 2),
        "same": target_df,
    }
    assert rows(Resampler(longest=1, buckets=2).divergences(corpora, target_df)) == [
        ("empty", 0, pytest.approx(0.25 * math.log(0.5) + 0.75 * math.log(1.5))),
        ("opposite", 2, pytest.approx(0.5 * math.log(3))),
        ("same", 2, 0),
    ]


def test_resampling_has_lower_divergence_than_random_sampling(spark, frame, tmp_path):
    docs = [
        (n, ("ships sail the sea " if n % 4 else "goats climb hills ") * 99)
        for n in range(40)
    ]
    frame(DOCUMENT_SCHEMA, docs).write.parquet(f"{tmp_path}/documents.parquet")
    frame(DOCUMENT_SCHEMA, docs[::4]).write.parquet(f"{tmp_path}/benchmark.parquet")
    corpus_stats, resampled_stats, random_stats = rows(
        queries.resampling_effect(spark, str(tmp_path), share=0.25)
    )
    assert corpus_stats[2] > 0.1 and resampled_stats == (
        "drawn",
        10 * (297 + 296 + 295),
        0,
    )
    assert random_stats[2] > 0.1 and 0 < random_stats[1] < corpus_stats[1] / 2


def test_handles_empty_inputs_and_rejects_invalid_share(frame):
    docs = [(1, "one text")]
    assert (
        rows(Resampler().rank(frame(DOCUMENT_SCHEMA), frame(DOCUMENT_SCHEMA, docs)))
        == []
    )
    ranked_df = Resampler().rank(frame(DOCUMENT_SCHEMA, docs), frame(DOCUMENT_SCHEMA))
    assert Counter(rows(ranked_df)) == reference_ranking(docs, [])
    with pytest.raises(ValueError, match="share"):
        Resampler(share=5)

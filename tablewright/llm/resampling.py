"""Select documents from a corpus to match a target distribution using importance resampling.

Corpus and target are each modelled as a histogram of hashed word n-grams. A document's weight is
its log-likelihood ratio under the two models. Adding Gumbel noise and keeping the highest scores
samples without replacement in proportion to the likelihood ratio (Xie et al., "Data Selection for
Language Models via Importance Resampling", 2023). Logarithms are stored as fixed-point integers
(thousandths), so that results do not depend on summation order.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import named
from tablewright.llm.ngrams import hashed_ngrams, unpack_buckets
from tablewright.llm.rows import fetch_rows, row_identity
from tablewright.operators.ordering import with_position
from tablewright.runtime.concurrency import map_concurrently, run_concurrently
from tablewright.runtime.frames import local_frame
from tablewright.runtime.storage import materialise, replace_materialised

SCALE = 1000
DIVERGENCES_SCHEMA = "corpus string, n_features bigint, divergence double"


@dataclass(frozen=True)
class ImportanceModel:
    """Per-bucket feature counts of a target and a corpus, for n-grams of up to `longest` words.

    It can be saved with `save_model` and reused to weight new texts on the same scale.
    """

    longest: int
    in_target: np.ndarray
    in_corpus: np.ndarray

    def gains(self) -> np.ndarray:
        """Return each bucket's log ratio of target to corpus frequency, with add-one smoothing."""
        target = self.in_target + 1.0
        corpus = self.in_corpus + 1.0
        ratios = target * corpus.sum() / (corpus * target.sum())
        return np.floor(SCALE * np.log(ratios)).astype(np.int64)

    def weight(self, text: Column | str) -> Column:
        """Sum the log ratios over the full text (0 if null). Supports batch and streaming."""
        ngrams = hashed_ngrams(text, self.longest, len(self.in_corpus))
        return _sum_bucket_weights(self.gains(), ngrams["buckets"])

    def extended(self, docs: DataFrame, text: str = "text") -> "ImportanceModel":
        """Return a copy with `docs` added to the corpus counts, without rereading earlier texts."""
        new_counts = _text_histogram(docs, text, self.longest, len(self.in_corpus))
        return replace(self, in_corpus=self.in_corpus + new_counts)


@dataclass(frozen=True)
class Resampler:
    """Samples a fraction `share` of the documents with at least `min_words` words, rounded down.

    Features are n-grams of up to `longest` words, hashed into `buckets`. Texts in both tables are
    counted in full; null text is treated as empty and has weight 0. The noise depends only on
    `seed` and `key`, with a null key treated as empty. Ties are broken by ascending key, nulls
    last. Duplicate rows are counted and sampled individually. An empty corpus yields no rows; an
    empty target is treated as uniform.

    Texts are tokenised once and their features materialised, using about as much space as the
    texts. Without `store_ngrams` they are tokenised twice instead, with the same result. Only
    fixed-size histograms are collected, and only narrow rows are sorted.
    """

    share: float = 0.05
    min_words: int = 20
    longest: int = 3
    buckets: int = 10_000
    seed: int = 42
    key: str = "doc_id"
    text: str = "text"
    store_ngrams: bool = True

    def __post_init__(self):
        if not 0 <= self.share <= 1 or min(self.longest, self.buckets) < 1:
            raise ValueError(
                "The share must lie between 0 and 1; longest and buckets be positive"
            )

    def fit(self, docs: DataFrame, target: DataFrame) -> ImportanceModel:
        """Fit the model that `rank` uses for its weights, in one pass over each table."""
        return ImportanceModel(self.longest, *self._histograms(target, docs))

    def rank(self, docs: DataFrame, target: DataFrame) -> DataFrame:
        """Return each row's key, `n_features`, `weight`, `score`, `rank` and `n_words`.

        `rank` is null for rows that are not sampled.
        """
        metric_cols = ("n_features", "weight", "score", "rank", "n_words")
        return self._ranked(docs, target).select(
            F.col("id").alias(self.key), *metric_cols
        )

    def draw(self, docs: DataFrame, target: DataFrame) -> DataFrame:
        """Return the sampled rows with all their columns, adding or replacing `rank`."""
        ranked = self._ranked(docs, target)
        sampled = materialise(ranked.select("identity", "rank").dropna())
        return fetch_rows(docs, ranked, sampled, ["rank"]).select("row.*", "rank")

    def divergences(
        self, corpora: Mapping[str, DataFrame], target: DataFrame
    ) -> DataFrame:
        """Return each `corpus` with its `n_features` and the target's `divergence` from it in nats.

        This is the Kullback-Leibler divergence of the smoothed histograms, so an empty table counts
        as uniform. Sampling noise inflates it, so only corpora of similar size are comparable.
        """
        target_counts, *histograms = self._histograms(target, *corpora.values())
        rows = (
            (name, int(counts.sum()), _kl_divergence(target_counts, counts))
            for name, counts in zip(corpora, histograms)
        )
        return local_frame(target.sparkSession, rows, DIVERGENCES_SCHEMA)

    def _ranked(self, docs: DataFrame, target: DataFrame) -> DataFrame:
        ngrams = hashed_ngrams(self.text, self.longest, self.buckets).alias("ngrams")
        features = docs.select(named(self.key).alias("id"), row_identity(docs), ngrams)
        features = features.select("id", "identity", "ngrams.*")
        features = materialise(features) if self.store_ngrams else features
        histograms = run_concurrently(
            docs.sparkSession,
            lambda: _text_histogram(target, self.text, self.longest, self.buckets),
            lambda: _histogram(features, self.buckets),
        )
        log_ratios = ImportanceModel(self.longest, *histograms).gains()
        weighted = features.withColumn(
            "weight", _sum_bucket_weights(log_ratios, F.col("buckets"))
        )
        score = F.col("weight") + _gumbel_noise(F.col("id"), self.seed)
        scored = replace_materialised(
            features, weighted.drop("buckets").withColumn("score", score)
        )

        is_eligible = F.col("n_words") >= self.min_words
        order = [
            F.desc("eligible"),
            F.desc("score"),
            F.asc_nulls_last("id"),
            F.asc("identity"),
        ]
        ranked = with_position(scored.withColumn("eligible", is_eligible), order)
        sample_size = math.floor(
            scored.filter(is_eligible).count() * Fraction(str(self.share))
        )
        return ranked.withColumn(
            "rank", F.when(F.col("place") <= sample_size, F.col("place"))
        )

    def _histograms(self, *dfs: DataFrame) -> list[np.ndarray]:
        build_histogram = partial(
            _text_histogram, text=self.text, longest=self.longest, buckets=self.buckets
        )
        return map_concurrently(dfs[0].sparkSession, build_histogram, dfs)


def _text_histogram(df: DataFrame, text: str, longest: int, buckets: int) -> np.ndarray:
    packed_buckets = hashed_ngrams(text, longest, buckets)["buckets"]
    return _histogram(df.select(packed_buckets.alias("buckets")), buckets)


def _histogram(features: DataFrame, buckets: int) -> np.ndarray:
    def count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            bucket_ids, _ = unpack_buckets(batch["buckets"], buckets)
            counts += np.bincount(bucket_ids, minlength=buckets)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = features.select("buckets").mapInArrow(
        count_buckets, "bucket bigint, count bigint"
    )
    nonempty_buckets, counts = (
        partial_counts.groupBy("bucket").sum("count").toArrow().columns
    )
    return np.bincount(nonempty_buckets.to_numpy(), counts.to_numpy(), buckets)


def _kl_divergence(target_counts: np.ndarray, corpus_counts: np.ndarray) -> float:
    target, corpus = (
        (counts + 1) / (counts + 1).sum() for counts in (target_counts, corpus_counts)
    )
    return float(target @ np.log(target / corpus))


def _sum_bucket_weights(log_ratios: np.ndarray, buckets: Column) -> Column:
    def sum_weights(packed_buckets: pa.Array) -> pa.Array:
        bucket_ids, offsets = unpack_buckets(packed_buckets, len(log_ratios))
        return pa.array(
            np.diff(np.r_[0, log_ratios.take(bucket_ids).cumsum()][offsets])
        )

    return F.arrow_udf(sum_weights, "bigint")(buckets)


def _gumbel_noise(key: Column, seed: int) -> Column:
    digest = F.sha2(F.concat_ws("", F.lit(f"{seed}:"), key.cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return F.floor(-SCALE * F.ln(-F.ln(uniform)))

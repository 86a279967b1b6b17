"""Bigram collocation detection and term weighting for word clouds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.operators.joins import lookup_join
from tablewright.operators.ordering import top_k
from tablewright.runtime.frames import union_all
from tablewright.runtime.storage import materialise

MIN_SCORE = 30.0
MAX_CLOUD_TERMS = 200


def likelihood_ratio(
    pair_count: Column, first_count: Column, second_count: Column, total: int
) -> Column:
    """Compute Dunning's (1993) log-likelihood ratio from bigram, unigram and total word counts.

    Empty cells of the contingency table contribute nothing. A word paired with itself can make a
    cell negative; the score is then 0.
    """
    a = first_count.cast("double")
    b = second_count.cast("double")
    cells = [
        (pair_count, a * b),
        (a - pair_count, a * (total - b)),
        (b - pair_count, (total - a) * b),
        (total - a - b + pair_count, (total - a) * (total - b)),
    ]
    parts = (
        F.when(n > 0, n * F.ln(n / (margins / total))).otherwise(0)
        for n, margins in cells
    )
    return F.when(F.least(*(n for n, _ in cells)) < 0, 0.0).otherwise(2 * sum(parts))


def compute_term_weights(
    sentences: DataFrame, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return `term`, `occurrences`, `score` and `weight` for each word and phrase in `words`.

    A phrase is a bigram within a sentence that scores above `min_score`. Its weight is its count,
    which is subtracted from each of its words' weights, with a floor of 0. Sentences are scanned
    once, and bigrams are pre-aggregated before any shuffle, so frequent terms do not cause skew.
    """
    bigrams = sentences.selectExpr(
        "inline(arrays_zip(words, slice(words, 2, size(words))))"
    )
    # A sentence's last word is paired with null, so summing the pair counts gives word counts.
    pairs = materialise(
        bigrams.toDF("first", "second").groupBy("first", "second").count()
    )
    words = materialise(pairs.groupBy("first").sum("count").toDF("term", "occurrences"))
    total = words.agg(F.sum("occurrences")).first()[0] or 1

    joined = valid_pairs = pairs.dropna()
    for side in ("first", "second"):
        joined = lookup_join(
            joined, words.toDF(side, f"{side}_count"), side, source=valid_pairs
        )
    score = likelihood_ratio(
        *map(F.col, ("count", "first_count", "second_count")), total
    )
    phrases = materialise(
        joined.withColumn("score", score).filter(F.col("score") > min_score)
    )

    deductions = phrases.selectExpr(
        "explode(array(first, second)) AS term", "-count AS weight"
    )
    contributions = union_all(
        [words.withColumn("weight", F.col("occurrences")), deductions]
    )
    word_weights = contributions.groupBy("term").agg(
        F.expr("max(occurrences) AS occurrences"),
        F.expr("greatest(sum(weight), 0) AS weight"),
    )
    term_expr = "concat(first, ' ', second) AS term"
    return union_all(
        [
            phrases.selectExpr(
                term_expr, "count AS occurrences", "score", "count AS weight"
            ),
            word_weights,
        ]
    )


def select_cloud_terms(terms: DataFrame, max_terms: int = MAX_CLOUD_TERMS) -> DataFrame:
    """Return the top terms by positive weight, ranked in `place`; break ties by ascending term."""
    return top_k(
        terms.filter("weight > 0"), [F.desc("weight"), F.asc("term")], max_terms
    )

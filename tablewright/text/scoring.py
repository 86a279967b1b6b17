"""A text classifier that can be saved and applied to new texts.

The model is logistic regression on TF-IDF weights. Coefficients are stored in the vocabulary
table, so scoring is a join and a sum, with no Python worker and no limit on vocabulary size.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.numbers import round_for_ranking
from tablewright.operators.joins import lookup_join
from tablewright.runtime.storage import materialise
from tablewright.text.classification import TextExperiment
from tablewright.text.tfidf import Vocabulary, term_counts
from tablewright.text.words import RUSSIAN_LETTERS, word_rows


@dataclass(frozen=True)
class TextScorer:
    """A fitted model: tokeniser settings, vocabulary with per-term `coefficient`, and intercept."""

    lexicon: DataFrame
    letters: str
    vocabulary: Vocabulary
    intercept: float | None

    def score(self, documents: DataFrame) -> DataFrame:
        """Return each `id` with the `probability` of label 1 for its `text`, plus diagnostics.

        `known_terms` counts the in-vocabulary terms. `telling_term` is the term with the largest
        absolute contribution to the log odds, with ties broken by ascending term. Text that is
        null, empty or entirely out of vocabulary is scored by the intercept alone. Rows that
        share an id are treated as one document.
        """
        tokens = word_rows(documents.select("id", "text"), self.lexicon, self.letters)
        weights = self.vocabulary.weigh(term_counts(tokens))
        contributions = weights.selectExpr("id", "term", "weight * coefficient AS pull")
        placeholders = documents.selectExpr("id", "string(NULL) AS term", "0D AS pull")
        sort_key = F.struct(round_for_ranking(-F.abs("pull")).alias("strength"), "term")
        log_odds = F.sum("pull") + F.lit(self.intercept).cast("double")
        return (
            contributions.union(placeholders)
            .groupBy("id")
            .agg(
                (1 / (1 + F.exp(-log_odds))).alias("probability"),
                F.count("term").alias("known_terms"),
                F.min(F.when(F.col("term").isNotNull(), sort_key))["term"].alias(
                    "telling_term"
                ),
            )
        )

    def predict(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add the probability of label 1 to a DataFrame with a `text` column; no key is needed."""
        digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
        # Duplicate texts share an id, which scales their term counts but not their TF-IDF weights.
        scores = self.score(df.select(digest.alias("id"), "text"))
        scores = materialise(
            scores.selectExpr("id AS _text_digest", "probability AS _text_score")
        )
        scored = lookup_join(
            df.withColumn("_text_digest", digest), scores, "_text_digest"
        )
        return scored.withColumn(output_col, F.col("_text_score")).drop(*scores.columns)


def fit_text_scorer(
    documents: DataFrame,
    lexicon: DataFrame,
    letters: str = RUSSIAN_LETTERS,
    c: float = 1.0,
) -> TextScorer:
    """Fit a scorer on all documents (`id`, 0/1 `label`, `text`) with a label and at least one term.

    `c` is the inverse L2 regularisation strength. If only one class is present, it is predicted
    with certainty. If there are no usable documents, every probability is null.
    """
    labelled = documents.select("id", "label", "text").dropna(subset="label")
    counts = term_counts(word_rows(labelled, lexicon, letters))
    experiment = TextExperiment(counts.withColumn("is_test", F.lit(False)))
    terms = experiment.vocabulary.terms
    labels = [
        row.label for row in experiment.documents.select("label").distinct().take(3)
    ]
    if not set(labels) <= {0, 1}:
        raise ValueError(f"Labels must be 0 or 1, not {labels}")
    if len(labels) == 2:
        model = experiment.fit_logistic(c)
        coefficients = {
            "rank": np.arange(len(model.weights)) + 1,
            "coefficient": model.weights,
        }
        terms = terms.join(
            terms.sparkSession.createDataFrame(pa.table(coefficients)), "rank"
        )
        intercept = model.intercept
    else:
        terms = terms.withColumn("coefficient", F.lit(0.0))
        intercept = (math.inf if labels[0] else -math.inf) if labels else None
    vocabulary = replace(experiment.vocabulary, terms=materialise(terms.drop("rank")))
    return TextScorer(
        lexicon.select("form", "lemma", "is_stop"), letters, vocabulary, intercept
    )

"""A document quality classifier trained by positive-unlabelled (PU) learning, without negatives.

The corpus is a mixture: a fraction `prior` is positive, like the trusted documents, and the rest is
negative (low quality). The loss on negatives is therefore the loss on the corpus minus `prior` times
the loss on trusted documents. This unbiased estimate is clamped at zero, since a negative value only
means the model is overfitting (Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk
Estimator", 2017). With the logistic loss the risk is convex, so Newton's method converges in a few
passes over the full dataset.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import named
from tablewright.functions.vectors import to_matrix
from tablewright.llm.batches import as_column
from tablewright.llm.rows import pack_row, row_identity
from tablewright.llm.text_statistics import text_statistics
from tablewright.ml.linear import gather_moments
from tablewright.operators.blocks import sum_over_batches
from tablewright.operators.joins import union_labelled
from tablewright.operators.sampling import collect_sample
from tablewright.runtime.concurrency import map_concurrently, run_concurrently
from tablewright.runtime.sizing import is_broadcastable
from tablewright.runtime.storage import materialise

WARM_START_ROWS = 20_000
MIN_SCORE = 0.3
# The bias is regularised just enough to stay finite when every document is positive.
PENALTY, BIAS_PENALTY = 1e-3, 1e-6
# Minimum standard deviation for scaling, so short-text noise in low-variance features cannot dominate.
MIN_SPREAD = 0.05
CONVERGENCE_TOLERANCE = 1e-3
# Round for reproducibility: further digits would depend on floating-point summation order.
MODEL_DECIMALS = 6
SCORE_BINS = 1000
# Probability that sampling error exceeds the confidence bound used to estimate the prior.
PRIOR_ERROR_RATE = 0.1

# A loss's local quadratic approximation is a symmetric matrix M: (1, s) M (1, s) after a step s.
# A loss function returns three: trusted as positive, trusted as negative, and unlabelled as negative.
LossFunction = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class QualityModel:
    """A logistic regression model and the estimated fraction of positives in its training corpus."""

    weights: tuple[float, ...]
    bias: float
    prior: float | None = None

    def score(self, features: Column | str) -> Column:
        """Return the probability (0 to 1) that a document matches the quality of the trusted ones."""
        terms = (
            as_column(features)[index] * weight
            for index, weight in enumerate(self.weights)
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.bias))))


def score_quality(
    docs: DataFrame, trusted: DataFrame, key: str = "doc_id", text: str = "text"
) -> tuple[DataFrame, QualityModel]:
    """Return each document's `key` and `score`, and the model fitted with `trusted` keys as positives.

    A score depends only on the full text, so duplicate rows get the same score. Null text is scored
    as empty text. Rows with null keys are scored but never trusted. Other columns are ignored, and
    empty input yields no rows. Texts are read once and never shuffled.
    """
    features_df, model = _fit_quality_model(
        docs.select(named(key), named(text)), trusted, key, text
    )
    return (
        features_df.select(
            F.col("id").alias(key), model.score("features").alias("score")
        ),
        model,
    )


def drop_low_quality_documents(
    docs: DataFrame, trusted: DataFrame, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return rows that `score_quality` scores at least `MIN_SCORE`, unchanged and never shuffled.

    Anti-joins against the rejected rows if they can be broadcast; otherwise recomputes the features.
    """
    features_df, model = _fit_quality_model(docs, trusted, key, text)
    rejected = materialise(
        features_df.filter(model.score("features") < MIN_SCORE).select("identity")
    )
    if not is_broadcastable(rejected):
        return filter_by_quality_score(docs, model, text)
    packed = docs.select(row_identity(docs), pack_row(docs, []))
    return packed.join(rejected, "identity", "anti").select("row.*")


def _fit_quality_model(
    docs: DataFrame, trusted: DataFrame, key: str, text: str
) -> tuple[DataFrame, QualityModel]:
    features = text_statistics(text).alias("features")
    features_df = materialise(
        docs.select(named(key).alias("id"), row_identity(docs), features)
    )
    positives = features_df.join(
        trusted.select(named(key).alias("id")), "id", "left_semi"
    )
    return features_df, fit_positive_unlabelled(materialise(positives), features_df)


def filter_by_quality_score(
    docs: DataFrame,
    model: QualityModel,
    text: str = "text",
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return the rows that score at least `min_score`, unchanged. Requires no shuffle."""
    return docs.filter(model.score(text_statistics(text)) >= min_score)


def fit_positive_unlabelled(
    positives: DataFrame, unlabelled: DataFrame, warm_start_rows: int = WARM_START_ROWS
) -> QualityModel:
    """Fit a PU classifier on the `features` of the trusted rows and of the full unlabelled corpus.

    All rows of both inputs contribute to the risk and the prior. A sample of `warm_start_rows` from
    each is used only to warm-start the optimiser. If either input is empty, every score is 0.5.
    """
    tables = (positives, unlabelled)
    moments, *samples = run_concurrently(
        positives.sparkSession,
        partial(gather_moments, unlabelled.select("features"), with_label=False),
        *(partial(_sample_features, df, warm_start_rows) for df in tables),
    )
    if not all(map(len, samples)):
        return QualityModel((), 0.0)
    means = moments.means
    scales = np.maximum(np.sqrt(moments.covariance.diagonal()), MIN_SPREAD)
    combined = union_labelled(
        {side: df.select("features") for side, df in enumerate(tables)}, "side"
    )

    def sum_losses(weights: np.ndarray, matrices: list[np.ndarray]) -> np.ndarray:
        return np.array(
            [_loss_sums((features - means) / scales, weights) for features in matrices]
        )

    def compute_full_losses(weights: np.ndarray) -> np.ndarray:
        def sum_batch(batch: pa.RecordBatch) -> np.ndarray:
            features = to_matrix(batch["features"])
            side = batch["side"].to_numpy()
            return sum_losses(weights, [features[side == 0], features[side == 1]])

        return _mean_losses(
            sum_over_batches(combined, sum_batch, (2, 3, *[len(weights) + 1] * 2))
        )

    def fit(risk_coeffs: np.ndarray, prior: float | None = None) -> QualityModel:
        weights = np.zeros(len(means) + 1)
        for loss_fn in (
            lambda params: _mean_losses(sum_losses(params, samples)),
            compute_full_losses,
        ):
            weights = _minimise_risk(loss_fn, risk_coeffs, weights)
        feature_weights = (weights[:-1] / scales).round(MODEL_DECIMALS)
        bias = round(float(weights[-1] - feature_weights @ means), MODEL_DECIMALS)
        return QualityModel(tuple(feature_weights.tolist()), bias, prior)

    prior = estimate_prior(fit(np.array([[1, 0, 1], [0, 0, 0]])), *tables)
    return fit(np.array([[prior, 0, 0], [0, -prior, 1]]), prior)


def estimate_prior(
    ranker: QualityModel, positives: DataFrame, unlabelled: DataFrame
) -> float:
    """Estimate the fraction of positives in `unlabelled` by best-bin estimation (Garg et al., 2021).

    Nearly all rows above a high score threshold are positive, so the fraction of unlabelled rows
    above it is `prior` times that of trusted rows. Uses the threshold that minimises the upper
    confidence bound on this ratio.
    """

    def count_rows_above(df: DataFrame) -> np.ndarray:
        counts = np.zeros(SCORE_BINS + 1)
        bins = F.floor(ranker.score("features") * SCORE_BINS)
        for bin_index, count in df.groupBy(bins).count().collect():
            counts[bin_index] = count
        return counts[::-1].cumsum()

    trusted, corpus = map_concurrently(
        positives.sparkSession, count_rows_above, (positives, unlabelled)
    )
    error = sum(
        math.sqrt(math.log(4 / PRIOR_ERROR_RATE) / (2 * n[-1]))
        for n in (trusted, corpus)
    )
    trusted, corpus = (
        tail_counts[trusted > 0] / tail_counts[-1] for tail_counts in (trusted, corpus)
    )
    return float((corpus / trusted)[np.argmin((corpus + error) / trusted)])


def _sample_features(df: DataFrame, rows: int) -> np.ndarray:
    keyed = df.select("features", F.xxhash64(*map(named, df.columns)).alias("key"))
    return to_matrix(collect_sample(keyed, "key", rows, df.count())["features"])


def _loss_sums(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the summed loss matrices for labels 1 and 0, and a matrix filled with the row count."""
    design = np.c_[features, np.ones(len(features))]
    margins = design @ weights
    scores = 0.5 + 0.5 * np.tanh(margins / 2)
    sums = np.full((3, len(weights) + 1, len(weights) + 1), float(len(design)))
    sums[:2, 1:, 1:] = (design.T * (scores * (1 - scores))) @ design / 2
    for loss, label in zip(sums, (1, 0)):
        loss[0, 0] = np.logaddexp(0, (1 - 2 * label) * margins).sum()
        loss[0, 1:] = loss[1:, 0] = (scores - label) @ design / 2
    return sums


def _mean_losses(sums: np.ndarray) -> np.ndarray:
    (pos_loss, neg_loss, num_trusted), (_, unlabelled_loss, num_unlabelled) = sums
    return np.array(
        [
            pos_loss / num_trusted,
            neg_loss / num_trusted,
            unlabelled_loss / num_unlabelled,
        ]
    )


def _minimise_risk(
    loss_fn: LossFunction, risk_coeffs: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the weights that minimise the L2-regularised risk, with the bias as the last element.

    Each row of `risk_coeffs` defines a linear combination of the losses; the second is clamped at zero.
    """
    penalties = np.append(np.full(len(weights) - 1, PENALTY), BIAS_PENALTY)

    def evaluate(params: np.ndarray) -> tuple[float, np.ndarray]:
        unclamped, clamped = np.tensordot(risk_coeffs, loss_fn(params), 1)
        step_to_params = np.c_[params, np.eye(len(params))]
        unclamped += step_to_params.T * penalties @ step_to_params / 2
        return unclamped[0, 0] + max(clamped[0, 0], 0), _newton_step(unclamped, clamped)

    objective, step = evaluate(weights)
    while np.abs(step).max() > CONVERGENCE_TOLERANCE:
        next_objective, next_step = evaluate(weights + step)
        if next_objective < objective:
            weights = weights + step
            objective = next_objective
            step = next_step
        else:
            step /= 2
    return weights + step


def _newton_step(unclamped: np.ndarray, clamped: np.ndarray) -> np.ndarray:
    """Find the step minimising `unclamped + max(clamped, 0)` by bisecting the Lagrange multiplier."""
    low, high = 0.0, 1.0
    while high - low > 1e-14:
        multiplier = (low + high) / 2
        combined = unclamped + multiplier * clamped
        step = np.r_[1, -np.linalg.solve(combined[1:, 1:], combined[0, 1:])]
        low, high = (
            (multiplier, high) if step @ clamped @ step > 0 else (low, multiplier)
        )
    return step[1:]

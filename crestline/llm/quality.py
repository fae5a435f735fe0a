"""Learn document quality from pairwise preferences and threshold it at a corpus quantile.

In the Bradley-Terry model (1952), document A is preferred to document B with probability
``sigmoid(strength(A) - strength(B))``. Strength is linear in the text features, so the weights are
fitted by minimizing a logistic loss on the feature differences of each pair.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, exp, greatest, least, lit, xxhash64

from crestline.llm.corpus import checkpoint_rows
from crestline.llm.text_features import FEATURES, extract_text_features

SAMPLE_PER_LABEL = 10_000
PAIRS_PER_DOCUMENT = 4
MAX_PAIRS = 50_000
PASS_SCORE = 0.3

# Resolution (bins per unit) and clipping bound of the strength histogram.
_STEPS_PER_UNIT = 128
_MAX_ABS_STRENGTH = 128


@dataclass(frozen=True)
class Ranker:
    """A linear model of Bradley-Terry strength over ``FEATURES``."""

    weights: tuple[float, ...]
    offset: float

    def strength(self, features: Column) -> Column:
        """Compute a document's strength from its ``features`` array."""
        terms = (features[index] * weight for index, weight in enumerate(self.weights))
        return sum(terms, start=lit(self.offset))


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    reject_share: float | None = None,
    pass_score: float = PASS_SCORE,
    sample_per_label: int = SAMPLE_PER_LABEL,
) -> DataFrame:
    """Train a ranker on ``labels`` (``doc_id``, ``quality`` 0 or 1) and score all ``docs``.

    The ranker is fitted on up to ``sample_per_label`` documents per label. The threshold is the
    ``reject_share`` quantile of all document strengths, defaulting to the quantile that
    misclassifies the fewest labelled documents. Returns one row per input row: ``doc_id``,
    ``strength``, ``score`` (from 0 to 1, equal to ``pass_score`` at the threshold) and
    ``predicted`` (1 at or above the threshold).

    Null and empty texts are scored like any other, and identical texts get identical scores. Null
    labels and labels with no matching document are ignored. Training requires both classes; if
    either is missing, all documents get the same score. Documents tied at the threshold pass.

    Texts are never truncated. Extra columns and rows with a null id are ignored, and empty input
    returns no rows.
    """
    features = checkpoint_rows(extract_text_features(docs))
    valid_labels = (
        labels.filter(col("quality").isin(0, 1)).select("doc_id", "quality").distinct()
    )
    valid_labels = checkpoint_rows(valid_labels.join(features, "doc_id", "left_semi"))
    ranker = fit_ranker(
        features, build_preference_pairs(valid_labels, sample_per_label)
    )

    strengths = features.select(
        "doc_id", ranker.strength(col("features")).alias("strength")
    )
    threshold = _cut(strengths, valid_labels, reject_share)
    reject_odds = exp(threshold - col("strength")) * ((1 - pass_score) / pass_score)
    scored = strengths.withColumn("score", 1 / (1 + reject_odds))
    return scored.withColumn("predicted", (col("score") >= pass_score).cast("int"))


def build_preference_pairs(
    labels: DataFrame, sample_per_label: int = SAMPLE_PER_LABEL
) -> DataFrame:
    """Build ``(winner_id, loser_id)`` pairs from bounded samples of positives and negatives."""
    positive_ids, negative_ids = (
        labels.filter(col("quality") == label)
        .select(col("doc_id").cast("bigint"))
        .orderBy(xxhash64("doc_id"))
        .limit(sample_per_label)
        .toArrow()["doc_id"]
        .to_numpy()
        for label in (1, 0)
    )
    num_pairs = (
        PAIRS_PER_DOCUMENT * max(len(positive_ids), len(negative_ids))
        if len(positive_ids) and len(negative_ids)
        else 0
    )
    winner_ids = np.resize(np.sort(positive_ids), num_pairs)
    loser_ids = np.resize(np.sort(negative_ids), num_pairs)
    pairs = {
        "winner_id": winner_ids,
        "loser_id": np.random.default_rng(0).permutation(loser_ids),
    }
    return labels.sparkSession.createDataFrame(pa.table(pairs))


def fit_ranker(
    features: DataFrame,
    preferences: DataFrame,
    max_pairs: int = MAX_PAIRS,
    l2_penalty: float = 1e-3,
) -> Ranker:
    """Fit a ranker on up to ``max_pairs`` ``(winner_id, loser_id)`` rows of ``preferences``.

    ``features`` is the output of ``extract_text_features``. If there are no usable pairs, the
    ranker gives every document a strength of 0.
    """
    pairs = (
        preferences.select("winner_id", "loser_id")
        .join(features.toDF("winner_id", "winner"), "winner_id")
        .join(features.toDF("loser_id", "loser"), "loser_id")
        .orderBy(xxhash64("winner_id", "loser_id"))
        .limit(max_pairs)
        .toArrow()
        .sort_by([("winner_id", "ascending"), ("loser_id", "ascending")])
    )
    if not len(pairs):
        return Ranker((0.0,) * len(FEATURES), 0.0)
    winner_features, loser_features = (
        pairs[side]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(pairs), -1)
        .astype(float)
        for side in ("winner", "loser")
    )
    all_features = np.vstack([winner_features, loser_features])
    scales = np.maximum(all_features.std(axis=0), 0.01)
    weights = (
        _minimize_logistic_loss((winner_features - loser_features) / scales, l2_penalty)
        / scales
    )
    return Ranker(tuple(weights.tolist()), -float(all_features.mean(axis=0) @ weights))


def _minimize_logistic_loss(differences: np.ndarray, l2_penalty: float) -> np.ndarray:
    """Minimize the L2-regularized mean of ``log(1 + exp(-differences @ w))``.

    Uses Newton's method with step halving.
    """

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -differences @ weights).mean()
            + l2_penalty * weights @ weights / 2
        )

    weights = np.zeros(differences.shape[1])
    while True:
        error_probs = np.exp(-np.logaddexp(0, differences @ weights))
        gradient = l2_penalty * weights - differences.T @ error_probs / len(error_probs)
        hessian = (
            (differences.T * error_probs * (1 - error_probs))
            @ differences
            / len(error_probs)
        )
        step = np.linalg.solve(hessian + l2_penalty * np.eye(len(weights)), gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        if gradient @ step < 1e-12:
            return weights - step
        weights = weights - step


def _cut(strengths: DataFrame, labels: DataFrame, reject_share: float | None) -> float:
    """Compute the strength threshold at a quantile of a bounded-size histogram of all documents."""
    clipped = greatest(
        least("strength", lit(_MAX_ABS_STRENGTH)), lit(-_MAX_ABS_STRENGTH)
    )
    bin_index = F.round(clipped * _STEPS_PER_UNIT).cast("bigint").alias("step")
    binned = strengths.select("doc_id", bin_index)
    histogram = (
        binned.select("step", lit(None).alias("quality"))
        .union(binned.join(labels, "doc_id").select("step", "quality"))
        .groupBy("step")
        .agg(*(count_if(col("quality").eqNullSafe(label)) for label in (None, 1, 0)))
        .collect()
    )
    if not histogram:
        return 0.0
    bins, doc_counts, positives, negatives = np.array(sorted(histogram)).T
    thresholds = np.concatenate(
        [[bins[0] - 1], (bins[1:] + bins[:-1]) / 2, [bins[-1] + 1]]
    )
    cdf = np.concatenate([[0], np.cumsum(doc_counts)]) / doc_counts.sum()
    if reject_share is None:
        error_deltas = np.concatenate([[0], np.cumsum(positives - negatives)])
        best_quantiles = cdf[error_deltas == error_deltas.min()]
        reject_share = (
            best_quantiles[len(best_quantiles) // 2]
            if positives.any() and negatives.any()
            else 0.0
        )
    return (
        float(thresholds[np.searchsorted(cdf, reject_share, side="right") - 1])
        / _STEPS_PER_UNIT
    )

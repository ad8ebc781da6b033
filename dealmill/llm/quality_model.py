"""A quality classifier: kernel ridge regression on text statistics, calibrated to probabilities.

Random Fourier features approximate a Gaussian kernel (Rahimi and Recht, 2007), which reduces
training to one small linear system whose terms are sums over all labelled documents. The sums are
aggregated per fold to obtain out-of-fold scores, which are used to select the ridge penalty and to
fit the isotonic calibration.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    floor,
    lit,
    pmod,
    stddev_pop,
)

from dealmill.llm import frames
from dealmill.llm.text_statistics import STATISTIC_NAMES, text_statistics

_NUM_FOLDS = 4
_RIDGE_PENALTIES = (0.01, 0.03, 0.1, 0.3, 1.0, 3.0)
_MAX_DEVIATIONS = 5.0
# Each task emits a fixed number of partial sums, so give it enough rows to amortise that cost.
_EXAMPLES_PER_TASK = 20_000
_CALIBRATION_STEPS = 256


@dataclass(frozen=True)
class FourierFeatures:
    """A random feature map whose inner products approximate a Gaussian kernel."""

    centre: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray

    @property
    def width(self) -> int:
        """The number of features: a cosine and a sine per frequency, plus an intercept."""
        return 2 * self.frequencies.shape[1] + 1

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        z_scores = np.clip(
            (statistics - self.centre) / self.scale, -_MAX_DEVIATIONS, _MAX_DEVIATIONS
        )
        phases = z_scores @ self.frequencies
        features = np.hstack([np.cos(phases), np.sin(phases)]) / math.sqrt(
            phases.shape[1]
        )
        return np.column_stack([features, np.ones(len(features))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge ``weights`` for ``features``, plus a calibration curve.

    The curve maps ``raw_scores``, in ascending order, to ``probabilities``.
    """

    features: FourierFeatures
    weights: np.ndarray
    raw_scores: np.ndarray
    probabilities: np.ndarray

    def score(self, documents: DataFrame, threshold: float = 0.3) -> DataFrame:
        """Add ``score``, the probability of good quality, and the binary label ``predicted``.

        ``predicted`` is 1 if the score is at least ``threshold``. The score depends only on the
        full ``text``, with null treated as an empty string. Rows are not shuffled or deduplicated.
        """
        features, weights = self.features, self.weights
        calibration = self.raw_scores, self.probabilities

        def predict(texts: pa.Array) -> frames.Columns:
            return [
                np.interp(
                    features(text_statistics(texts)) @ weights, *calibration
                ).round(9)
            ]

        inputs = [frames.text_or_empty()]
        scored = frames.extend(
            documents, predict, inputs, "score double", frames.CACHE_SIZED_BYTES
        )
        return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def isotonic_fit(
    scores: np.ndarray, rates: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Run the pool adjacent violators algorithm and return each pool's mean score and mean rate."""
    pools: list[np.ndarray] = []
    for pool in np.column_stack([scores * counts, rates * counts, counts]):
        while pools and pools[-1][1] * pool[2] >= pool[1] * pools[-1][2]:
            pool = pool + pools.pop()
        pools.append(pool)
    totals = np.array(pools).T
    return totals[:2] / totals[2]


def _compute_statistics(texts: pa.Array) -> frames.Columns:
    return [
        pa.FixedSizeListArray.from_arrays(
            text_statistics(texts).ravel(), len(STATISTIC_NAMES)
        )
    ]


def _to_feature_matrix(statistics: pa.Array) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(-1, len(STATISTIC_NAMES))


def _build_training_examples(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row per labelled document. Duplicate texts are assigned to the same fold."""
    valid_labels = labels.selectExpr("doc_id", "double(quality) label").filter(
        "label between 0 and 1"
    )
    targets = valid_labels.groupBy("doc_id").agg(avg("label").alias("label"))
    with_statistics = frames.extend(
        documents.select("doc_id", "text"),
        _compute_statistics,
        [frames.text_or_empty()],
        "statistics array<double>",
        frames.CACHE_SIZED_BYTES,
    )
    examples = with_statistics.drop("text").distinct().join(targets, "doc_id")
    return examples.select(
        "statistics", "label", pmod(F.hash("statistics"), _NUM_FOLDS).alias("fold")
    )


def _normal_equations(
    examples: DataFrame, features: FourierFeatures, num_examples: int
) -> np.ndarray:
    """Compute each fold's Gram matrix of the features, with the label as the last column."""
    size = features.width + 1
    rows, columns = np.triu_indices(size)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fold_grams = np.zeros((_NUM_FOLDS, size, size))
        for batch in batches:
            augmented = np.column_stack(
                [features(_to_feature_matrix(batch["statistics"])), batch["label"]]
            )
            for fold in range(_NUM_FOLDS):
                fold_rows = augmented[batch["fold"].to_numpy() == fold]
                fold_grams[fold] += fold_rows.T @ fold_rows
        cells = fold_grams[:, rows, columns].ravel()
        yield pa.record_batch({"cell": np.arange(len(cells)), "value": cells})

    repartitioned = examples.repartition(math.ceil(num_examples / _EXAMPLES_PER_TASK))
    partial_sums = repartitioned.mapInArrow(sum_partition, "cell bigint, value double")
    cells = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    upper_triangles = cells.sort_by("cell")["value"].to_numpy().reshape(_NUM_FOLDS, -1)
    fold_grams = np.zeros((_NUM_FOLDS, size, size))
    fold_grams[:, rows, columns] = fold_grams[:, columns, rows] = upper_triangles
    return fold_grams


def _solve_ridge(gram: np.ndarray, penalty: float) -> np.ndarray:
    """Solve for ridge weights. The intercept is barely penalised so outliers get the mean label."""
    penalties = np.append(np.full(len(gram) - 2, penalty), 1e-6)
    return np.linalg.solve(gram[:-1, :-1] + np.diag(penalties), gram[:-1, -1])


def _cross_validation_error(fold_grams: np.ndarray, penalty: float) -> float:
    residual_coefs = [
        np.append(_solve_ridge(fold_grams.sum(axis=0) - gram, penalty), -1)
        for gram in fold_grams
    ]
    return sum(coefs @ gram @ coefs for coefs, gram in zip(residual_coefs, fold_grams))


def _calibrate(
    examples: DataFrame, features: FourierFeatures, fold_weights: np.ndarray
) -> np.ndarray:
    def predict_out_of_fold(statistics: pa.Array, folds: pa.Array) -> frames.Columns:
        raw_scores = (
            features(_to_feature_matrix(statistics)) * fold_weights[folds.to_numpy()]
        ).sum(axis=1)
        return [np.clip(raw_scores, -0.5, 1.5)]

    scored = frames.extend(
        examples, predict_out_of_fold, [col("statistics"), col("fold")], "raw double"
    )
    bins = scored.groupBy(floor(col("raw") * _CALIBRATION_STEPS)).agg(
        avg("raw"), avg("label"), count("*")
    )
    return isotonic_fit(*np.array(sorted(bins.collect())).T[1:])


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    frequencies: int = 128,
    bandwidth: float = 1.0,
    seed: int = 0,
) -> QualityModel:
    """Train on all documents with a ``quality`` in [0, 1] in ``labels``, joined on ``doc_id``.

    Null labels and ids are ignored, multiple labels for a document are averaged, and duplicate rows
    count once. The model predicts 0.5 if there are no labels, and the common label if all are
    equal. The kernel ``bandwidth`` is in standard deviations per statistic. The data collected to
    the driver grows with the square of ``frequencies`` and is independent of the dataset size.
    """
    dimensions = len(STATISTIC_NAMES)
    frequency_stddev = 1 / (bandwidth * math.sqrt(dimensions))
    frequency_matrix = np.random.default_rng(seed).normal(
        0, frequency_stddev, (dimensions, frequencies)
    )
    with frames.interim_tables(documents.sparkSession) as store:
        examples = store(_build_training_examples(documents, labels))
        columns = [
            *(col("statistics")[index] for index in range(dimensions)),
            col("label"),
        ]
        num_examples, means, stddevs = examples.select(
            count("*"),
            array(*(coalesce(avg(column), lit(0.5)) for column in columns)),
            array(*(coalesce(stddev_pop(column), lit(0.0)) for column in columns)),
        ).first()
        features = FourierFeatures(
            np.array(means[:-1]), np.maximum(stddevs[:-1], 0.01), frequency_matrix
        )
        if stddevs[-1] == 0:
            return QualityModel(
                features, np.zeros(features.width), np.zeros(1), np.array(means[-1:])
            )
        fold_grams = _normal_equations(examples, features, num_examples)
        total_gram = fold_grams.sum(axis=0)
        penalty = min(
            _RIDGE_PENALTIES,
            key=lambda penalty: _cross_validation_error(fold_grams, penalty),
        )
        fold_weights = np.array(
            [_solve_ridge(total_gram - gram, penalty) for gram in fold_grams]
        )
        calibration = _calibrate(examples, features, fold_weights)
    return QualityModel(features, _solve_ridge(total_gram, penalty), *calibration)

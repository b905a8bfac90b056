"""Score document quality with two co-trained classifiers.

One uses text features, the other only page metadata and layout. In each round, each classifier
selects its most confident predictions across the unlabelled corpus as pseudo-labels for the other
(Blum and Mitchell, "Combining labeled and unlabeled data with co-training", 1998). A holdout set
keeps the weaker view from propagating its errors to the stronger one.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    isnotnull,
    lit,
    struct,
    xxhash64,
)

from driftload.llm.arrays import iter_batch_slices
from driftload.llm.frames import materialize
from driftload.llm.quality_views import VIEWS, extract_features, tags

# Every Nth labelled document of each class is held out to calibrate and combine the views.
_HOLDOUT_MODULUS = 4
_NON_WHITESPACE = r"[^\x20\x09-\x0D]"
_SCORE_COLUMNS = (*(f"{view}_score" for view in VIEWS), "quality_score")
_MODEL_SCHEMA = "metadata array<string>, models map<string, struct<weights: array<double>, bias: double>>"


@dataclass(frozen=True)
class LogisticModel:
    """A logistic regression model."""

    weights: np.ndarray
    bias: float

    @classmethod
    def fit(cls, features: np.ndarray, targets: np.ndarray, penalty: float) -> Self:
        """Fit with Newton's method on standardised features, using an L2 ``penalty``."""
        # Floor the standard deviation so that near-constant features are not amplified.
        mean = features.mean(axis=0)
        scale = np.maximum(features.std(axis=0), 0.05)
        design = np.column_stack([(features - mean) / scale, np.ones(len(features))])
        ridge = np.append(np.full(len(mean), penalty), 1e-6)

        def loss(weights: np.ndarray) -> float:
            logits = design @ weights
            return (
                np.logaddexp(0, logits) - targets * logits
            ).sum() + ridge @ weights**2 / 2

        weights = np.zeros(len(ridge))
        for _ in range(50):
            probs = _sigmoid(design @ weights)
            gradient = design.T @ (probs - targets) + ridge * weights
            hessian = (design.T * (probs * (1 - probs))) @ design + np.diag(ridge)
            step = np.linalg.solve(hessian, gradient)
            while loss(weights - step) > loss(weights):
                step /= 2
            weights -= step
            if np.abs(step).max() < 1e-5:
                break
        return cls(weights[:-1] / scale, weights[-1] - weights[:-1] @ (mean / scale))

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the log odds per row. Even the rounding is independent of the other rows."""
        return (features * self.weights).sum(axis=1) + self.bias


@dataclass(frozen=True)
class QualityModel:
    """A calibrated classifier per view, plus a combiner over their log odds.

    ``views`` is empty if there were too few labels to train on. Such a model accepts every
    non-blank text.
    """

    metadata: tuple[str, ...]
    views: dict[str, LogisticModel]
    combiner: LogisticModel | None

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by ``save``. It reproduces the original scores exactly."""
        metadata, params = spark.read.parquet(path).first()
        views = {
            name: LogisticModel(np.array(weights), bias)
            for name, (weights, bias) in params.items()
        }
        combiner = views.pop("combiner", None)
        return cls(tuple(metadata), views, combiner)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory so it can be reused to score later crawls."""
        models = self.views | ({"combiner": self.combiner} if self.views else {})
        params = {
            name: (model.weights.tolist(), float(model.bias))
            for name, model in models.items()
        }
        spark.createDataFrame([(self.metadata, params)], _MODEL_SCHEMA).coalesce(
            1
        ).write.parquet(path)

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add ``content_score``, ``page_score``, their combined ``quality_score``, and ``keep``.

        Scores are probabilities of good quality, and ``keep`` is ``quality_score >= threshold``.
        Each row is scored independently on its full text, regardless of id, without a shuffle.
        Null, empty and blank texts score 0. Empty input returns an empty result.
        """
        scores = self._scores()
        columns = {name: scores[name] for name in _SCORE_COLUMNS}
        return docs.withColumns(columns | {"keep": scores.quality_score >= threshold})

    def accepted(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter to the rows that ``score`` would keep, without adding columns."""
        return docs.where(self._scores().quality_score >= threshold)

    def _scores(self) -> Column:
        views, combiner = self.views, self.combiner

        def predict_proba(texts: pa.Array, tag_lists: pa.Array) -> np.ndarray:
            if not views:
                return np.ones((len(texts), len(_SCORE_COLUMNS)))
            logits = _log_odds(views, extract_features(texts, tag_lists))
            return _sigmoid(np.column_stack([logits, combiner.log_odds(logits)]))

        def score_batch(texts: pa.Array, tag_lists: pa.Array) -> pa.Array:
            probs = np.vstack(
                [
                    predict_proba(texts[rows], tag_lists[rows])
                    for rows in iter_batch_slices(texts)
                ]
            )
            has_text = (
                pc.match_substring_regex(texts, _NON_WHITESPACE)
                .fill_null(False)
                .to_numpy(False)
            )
            return pa.StructArray.from_arrays(list(probs.T * has_text), _SCORE_COLUMNS)

        schema = ", ".join(f"{name} double" for name in _SCORE_COLUMNS)
        return arrow_udf(score_batch, schema)("text", tags(self.metadata))


def co_train(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = ("source", "lang"),
    most_labelled: int = 20_000,
    rounds: int = 3,
    pseudo_labels_per_round: int = 1_000,
    confidence: float = 0.9,
    penalty: float = 3.0,
) -> QualityModel:
    """Train a quality model from ``labels``, which map ``doc_id`` to a ``quality`` of 0 or 1.

    The classifiers are fitted on the driver, using a hash-based sample of at most ``most_labelled``
    labelled rows plus the pseudo-labels. In each of the ``rounds``, each view labels up to
    ``pseudo_labels_per_round`` documents predicted with probability at least ``confidence``,
    preserving the class ratio of the labels. Ties go to the smaller id. Texts are read only once.

    Null labels and ids with conflicting labels count as unlabelled. Rows without an id or text are
    excluded from training. With fewer than two labelled documents of either class, the model
    accepts every non-blank text. The ``metadata`` columns present in ``docs`` are used as
    categorical features in the page view.
    """
    metadata = tuple(name for name in metadata if name in docs.columns)
    valid_labels = (
        labels.where(col("quality").cast("int").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg(col("quality").cast("int")).alias("label"))
        .where("label IN (0, 1)")
    )
    features = materialize(_featurize_documents(docs, metadata))
    doc_labels = materialize(
        features.select("doc_id").distinct().join(valid_labels, "doc_id", "left")
    )
    sampled_labels = (
        doc_labels.where("label IS NOT NULL")
        .orderBy(xxhash64("doc_id"))
        .limit(most_labelled)
    )
    labelled = _collect_examples(features, sampled_labels)
    targets = labelled["label"].to_numpy()
    if min(targets.sum(), (1 - targets).sum()) < 2:
        return QualityModel(metadata, {}, None)
    is_holdout = (
        np.where(targets, np.cumsum(targets), np.cumsum(1 - targets)) % _HOLDOUT_MODULUS
        == 1
    )
    train_sets = dict.fromkeys(VIEWS, labelled.filter(~is_holdout))
    holdout = labelled.filter(is_holdout)
    n_positive = round(pseudo_labels_per_round * targets.mean())
    quotas = {
        1.0: max(n_positive, 1),
        0.0: max(pseudo_labels_per_round - n_positive, 1),
    }
    unlabelled = doc_labels.where("label IS NULL").select("doc_id")
    for _ in range(rounds):
        views = _fit_views(train_sets, penalty)
        pseudo_labels = _most_confident_labels(
            features, unlabelled, views, quotas, confidence
        )
        candidates = _collect_examples(features, pseudo_labels)
        if not candidates.num_rows:
            break
        for student in VIEWS:
            new_examples = _select_pseudo_labels(
                candidates, student, views, holdout
            ).select(labelled.column_names)
            train_sets[student] = pa.concat_tables(
                [train_sets[student], new_examples], promote_options="default"
            )
        unlabelled = unlabelled.join(broadcast(pseudo_labels), "doc_id", "left_anti")
    return QualityModel(
        metadata, *_calibrate_views(_fit_views(train_sets, penalty), holdout)
    )


def _featurize_documents(docs: DataFrame, metadata: Sequence[str]) -> DataFrame:
    def featurize_batch(texts: pa.Array, tag_lists: pa.Array) -> pa.Array:
        chunks = [
            extract_features(texts[rows], tag_lists[rows])
            for rows in iter_batch_slices(texts)
        ]
        packed = [
            [row.tobytes() for chunk in chunks for row in chunk[view]] for view in VIEWS
        ]
        return pa.StructArray.from_arrays(
            [pa.array(rows, pa.binary()) for rows in packed], VIEWS
        )

    features = arrow_udf(
        featurize_batch, ", ".join(f"{view} binary" for view in VIEWS)
    )("text", tags(metadata))
    valid_docs = docs.where(isnotnull("doc_id") & col("text").rlike(_NON_WHITESPACE))
    return valid_docs.select("doc_id", *(features[view].alias(view) for view in VIEWS))


def _collect_examples(features: DataFrame, labels: DataFrame) -> pa.Table:
    """Collect one feature row for each of a bounded set of labels, in deterministic order."""
    grouped = features.join(broadcast(labels), "doc_id").groupBy(*labels.columns)
    examples = grouped.agg(F.min(struct(*VIEWS)).alias("views")).select(
        *labels.columns, "views.*"
    )
    return examples.toArrow().sort_by([(name, "ascending") for name in labels.columns])


def _most_confident_labels(
    features: DataFrame,
    unlabelled: DataFrame,
    views: dict[str, LogisticModel],
    quotas: dict[float, int],
    confidence: float,
) -> DataFrame:
    """Return each view's most confident predictions as ``doc_id``, ``label`` and ``teacher``."""

    def predict_logits(*packed: pa.Array) -> pa.Array:
        logits = _log_odds(views, dict(zip(VIEWS, map(_to_matrix, packed))))
        return pa.StructArray.from_arrays(list(logits.T), VIEWS)

    def select_top_k(view: str, label: float) -> DataFrame:
        margin = col(f"odds.{view}") * (2 * label - 1)
        return (
            predictions.where(margin >= float(np.log(confidence / (1 - confidence))))
            .orderBy(margin.desc(), "doc_id")
            .limit(quotas[label])
            .select("doc_id", lit(label).alias("label"), lit(view).alias("teacher"))
        )

    logits = arrow_udf(predict_logits, ", ".join(f"{view} double" for view in VIEWS))(
        *VIEWS
    )
    predictions = materialize(
        features.select("doc_id", logits.alias("odds")).join(unlabelled, "doc_id")
    )
    return materialize(
        reduce(
            DataFrame.union,
            (select_top_k(view, label) for view in VIEWS for label in quotas),
        )
    )


def _select_pseudo_labels(
    candidates: pa.Table,
    student: str,
    views: dict[str, LogisticModel],
    holdout: pa.Table,
) -> pa.Table:
    """Select the other view's pseudo-labels to train ``student`` on.

    Labels that contradict the student are kept only if the teacher is at least as accurate on the
    holdout set.
    """

    def matches_label(view: str, examples: pa.Table) -> np.ndarray:
        return (views[view].log_odds(_to_matrix(examples[view])) > 0) == examples[
            "label"
        ].to_numpy()

    (teacher,) = set(VIEWS) - {student}
    can_override = (
        matches_label(teacher, holdout).sum() >= matches_label(student, holdout).sum()
    )
    accepted = candidates.filter(matches_label(student, candidates) | can_override)
    return accepted.filter(pc.field("teacher") == teacher)


def _fit_views(
    train_sets: dict[str, pa.Table], penalty: float
) -> dict[str, LogisticModel]:
    return {
        view: LogisticModel.fit(
            _to_matrix(examples[view]), examples["label"].to_numpy(), penalty
        )
        for view, examples in train_sets.items()
    }


def _calibrate_views(
    views: dict[str, LogisticModel], holdout: pa.Table
) -> tuple[dict[str, LogisticModel], LogisticModel]:
    """Calibrate each view with Platt scaling and fit a combiner on the calibrated log odds."""
    labels = holdout["label"].to_numpy()
    n_positive = labels.sum()
    n_negative = (1 - labels).sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    features = {view: _to_matrix(holdout[view]) for view in VIEWS}
    calibrated = {}
    for view, model in views.items():
        calibrator = LogisticModel.fit(
            model.log_odds(features[view])[:, None], targets, 1e-3
        )
        calibrated[view] = LogisticModel(
            model.weights * calibrator.weights[0],
            model.bias * calibrator.weights[0] + calibrator.bias,
        )
    return calibrated, LogisticModel.fit(_log_odds(calibrated, features), targets, 0.1)


def _log_odds(
    views: dict[str, LogisticModel], features: dict[str, np.ndarray]
) -> np.ndarray:
    return np.column_stack([views[view].log_odds(features[view]) for view in VIEWS])


def _to_matrix(packed: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), np.float32).reshape(
        len(packed), -1
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))

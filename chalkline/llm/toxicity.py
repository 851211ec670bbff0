"""Toxicity scoring with a linear classifier over character n-grams.

Each feature is a binary n-gram indicator, scaled by the n-gram's naive Bayes log-count ratio (Wang
and Manning, 2012). The scaling lowers the logistic regression's regularisation penalty on
discriminative n-grams. Features are not length-normalised, so padding cannot dilute toxic content.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, xxhash64
from pyspark.sql.types import StructType

from chalkline.functions.expressions import double
from chalkline.llm.batches import to_list_array, slice_batches
from chalkline.llm.corpus import select_id_and_text
from chalkline.llm.ngrams import NgramHasher
from chalkline.operators.frames import aggregate, project
from chalkline.storage.scratch import settle

THRESHOLD = 0.5

# Each task emits a count per n-gram and a gradient per iteration, regardless of its input size.
_MAX_TRAINING_TASKS = 16


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters for training the classifier.

    Training uses at most `max_examples` labelled documents, sampled by a hash of their ids. N-grams
    whose G statistic for or against toxicity reaches `min_evidence` are selected as features.
    `smoothing` is a pseudocount added to each n-gram, split in proportion to the classes. Class
    weights are balanced in the loss, however rare toxic texts are. `penalty` is the elastic net
    regularisation strength and `l1_share` is its L1 ratio.
    """

    hasher: NgramHasher = NgramHasher((3, 4, 5, 6, 7, 8), 22)
    max_examples: int = 100_000
    min_evidence: float = 15.0
    smoothing: float = 10.0
    penalty: float = 0.001
    l1_share: float = 0.1
    max_iterations: int = 50


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model in which each selected hash bucket in a text adds its weight to the log odds."""

    hasher: NgramHasher
    buckets: np.ndarray
    weights: np.ndarray
    intercept: float


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> ToxicityModel:
    """Fit a model to the full texts of the `docs` that appear in `labels` (doc_id, toxic 0 or 1).

    Null ids and labels are ignored, and a document with conflicting labels counts as toxic. If a
    class is missing or no n-gram is selected, every text's score is the smoothed fraction of toxic
    examples, which is 1/3 if there are no examples.
    """
    examples = settle(
        _sample_training_examples(
            select_id_and_text(docs), labels, settings.max_examples
        )
    )
    n_toxic, n_clean = examples.selectExpr(
        "count_if(toxic = 1)", "count_if(toxic = 0)"
    ).first()
    buckets = np.empty(0, np.int64)
    ratios = np.empty(0)
    if n_toxic and n_clean:
        buckets, ratios = _compute_log_count_ratios(examples, settings)
    if not len(buckets):
        return ToxicityModel(
            settings.hasher, buckets, ratios, np.log((n_toxic + 1) / (n_clean + 2))
        )

    features = _coalesce_for_training(
        settle(_build_features(examples, settings.hasher, buckets, ratios))
    )
    lr_model = LogisticRegression(
        labelCol="toxic",
        weightCol="weight",
        regParam=settings.penalty,
        elasticNetParam=settings.l1_share,
        standardization=False,
        maxIter=settings.max_iterations,
    ).fit(
        project(features, "*", weight=f"IF(toxic = 1, {double(n_clean / n_toxic)}, 1D)")
    )
    return ToxicityModel(
        settings.hasher,
        buckets,
        lr_model.coefficients.toArray() * ratios,
        lr_model.intercept,
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return doc_id and score, the probability that the full text is toxic, for each row.

    The probability assumes equal class priors. Null and empty texts score the same as a text with
    no selected n-grams, and very long texts are not truncated. Duplicate rows and null ids pass
    through, other columns are ignored, and empty input returns no rows. No shuffle is needed.
    """
    return select_id_and_text(docs).select(
        "doc_id", _score_text(col("text"), model).alias("score")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the unchanged rows whose `score_toxicity` score is strictly below `threshold`."""
    return docs.filter(_score_text(docs["text"].cast("string"), model) < threshold)


def _score_text(text: Column, model: ToxicityModel) -> Column:
    @arrow_udf("double")
    def score(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights = np.zeros(model.hasher.n_buckets, np.float32)
        weights[model.buckets] = model.weights
        for texts in text_batches:
            weight_sums = [np.empty(0)]
            for batch in slice_batches([pa.record_batch({"text": texts})]):
                row_indices, buckets, _ = model.hasher.count(batch["text"].to_pylist())
                weight_sums.append(
                    np.bincount(row_indices, weights[buckets], len(batch))
                )
            yield pa.array(
                (1 + np.tanh((np.concatenate(weight_sums) + model.intercept) / 2)) / 2
            )

    return score(text)


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    """Return text and label for at most `limit` documents. The limit lets labels be broadcast."""
    valid_labels = labels.select("doc_id", "toxic").dropna()
    valid_labels = aggregate(
        valid_labels, ["doc_id"], toxic="max(int(int(toxic) != 0))"
    )
    matched_labels = valid_labels.join(
        docs.select("doc_id").hint("merge"), "doc_id", "left_semi"
    )
    sampled_labels = settle(
        matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(limit)
    )
    return docs.join(broadcast(sampled_labels), "doc_id").select("text", "toxic")


def _coalesce_for_training(examples: DataFrame) -> DataFrame:
    parallelism = examples.sparkSession.sparkContext.defaultParallelism
    return examples.coalesce(min(parallelism, _MAX_TRAINING_TASKS))


def _compute_log_count_ratios(
    examples: DataFrame, settings: TrainingSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted buckets selected by the G-test and their toxic-to-clean log-count ratios."""
    hasher = settings.hasher

    def count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(2 * hasher.n_buckets, np.int32)
        for batch in slice_batches(batches):
            row_indices, buckets, _ = hasher.count(batch["text"].to_pylist())
            np.add.at(
                totals,
                2 * buckets + batch["toxic"].to_numpy()[row_indices],
                np.int32(1),
            )
        clean, toxic = totals[::2], totals[1::2]
        nonzero = np.flatnonzero(clean | toxic)
        yield pa.record_batch(
            {"bucket": nonzero, "toxic": toxic[nonzero], "clean": clean[nonzero]}
        )

    counts = _coalesce_for_training(examples).mapInArrow(
        count_buckets, "bucket bigint, toxic int, clean int"
    )
    # Buckets are already distinct within each task, so map-side aggregation would only cost memory.
    counts = counts.repartition("bucket")
    counts = settle(
        aggregate(counts, ["bucket"], toxic="sum(toxic)", clean="sum(clean)")
    )
    # Count n-grams, not documents, so a length difference between classes cannot select them all.
    toxic_prior = (
        counts.selectExpr("(sum(toxic) + 1) / (sum(toxic + clean) + 2)").first()[0]
        or 0.5
    )
    g_statistic = " + ".join(
        f"IF({observed} = 0, 0, 2 * {observed} * ln({observed} / (toxic + clean) / {double(expected)}))"
        for observed, expected in (("toxic", toxic_prior), ("clean", 1 - toxic_prior))
    )
    smoothing = double(settings.smoothing)
    ratio = f"ln((toxic / {double(toxic_prior)} + {smoothing}) / (clean / {double(1 - toxic_prior)} + {smoothing}))"
    bucket_stats = project(counts, "bucket", evidence=g_statistic, ratio=ratio)
    # The number of rows collected to the driver is bounded by the number of buckets.
    selected = bucket_stats.filter(
        f"evidence >= {double(settings.min_evidence)}"
    ).toArrow()
    selected = selected.sort_by("bucket")
    return selected["bucket"].to_numpy(), selected["ratio"].to_numpy()


def _build_features(
    examples: DataFrame,
    hasher: NgramHasher,
    selected_buckets: np.ndarray,
    ratios: np.ndarray,
) -> DataFrame:
    """Return each example's label and a sparse vector of ratios for the selected buckets in it."""

    def vectorize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        bucket_to_index = np.full(hasher.n_buckets, -1, np.int32)
        bucket_to_index[selected_buckets] = np.arange(len(selected_buckets))
        for batch in slice_batches(batches):
            row_indices, buckets, _ = hasher.count(batch["text"].to_pylist())
            matches = np.flatnonzero(bucket_to_index[buckets] >= 0)
            indices = bucket_to_index[buckets[matches]]
            lengths = np.bincount(row_indices[matches], minlength=len(batch))
            # The fields of a sparse MLlib vector.
            vectors = {
                "type": np.zeros(len(batch), np.int8),
                "size": np.full(len(batch), len(selected_buckets), np.int32),
                "indices": to_list_array(lengths, indices),
                "values": to_list_array(lengths, ratios[indices]),
            }
            features = pa.record_batch(vectors).to_struct_array()
            yield pa.record_batch({"toxic": batch["toxic"], "features": features})

    return examples.mapInArrow(
        vectorize_batches,
        StructType().add("toxic", "integer").add("features", VectorUDT()),
    )

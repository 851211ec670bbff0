"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from chalkline.llm.batches import slice_batches
from chalkline.llm.corpus import select_id_and_text
from chalkline.llm.ngrams import NgramHasher
from chalkline.operators.frames import aggregate, project

UNDETERMINED = "und"
HASHER = NgramHasher((1, 2, 3, 4), 17)
# Limits the broadcast matrix to 128 MB with the default hasher.
MAX_LANGUAGES = 256


@dataclass(frozen=True)
class LanguageModel:
    """The log prior of each language, and the log probability of each bucket in each language."""

    hasher: NgramHasher
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


def train_language_model(
    examples: DataFrame, hasher: NgramHasher = HASHER, smoothing: float = 0.01
) -> LanguageModel:
    """Train a model on per-language n-gram counts over the full texts of `examples` (text, lang).

    Each language's distribution is interpolated with a background distribution, weighted by
    `smoothing`, so that an unseen n-gram favours no language. Rows with a null lang or a null or
    empty text are skipped, duplicate rows are counted each time, and other columns are ignored.
    Raises ValueError if there are more than `MAX_LANGUAGES` languages.
    """
    examples = project(examples, text="string(text)", lang="string(lang)")
    examples = examples.filter("lang IS NOT NULL AND text != ''")
    doc_counts = aggregate(examples, ["lang"], n_docs="count(*)").limit(
        MAX_LANGUAGES + 1
    )
    n_docs = dict(sorted(doc_counts.collect()))
    if len(n_docs) > MAX_LANGUAGES:
        raise ValueError(f"the examples have more than {MAX_LANGUAGES} languages")
    languages = list(n_docs)
    shape = (len(languages), hasher.n_buckets)
    if not languages:
        return LanguageModel(hasher, [], np.empty(0), np.empty(shape, np.float32))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape[0] * shape[1], np.int64)
        for batch in slice_batches(batches):
            lang_ids = (
                pc.index_in(batch["lang"], pa.array(languages))
                .to_numpy()
                .astype(np.int64)
            )
            rows, buckets, counts = hasher.count(batch["text"].to_pylist())
            np.add.at(totals, lang_ids[rows] * hasher.n_buckets + buckets, counts)
        cells = np.flatnonzero(totals)
        yield pa.record_batch({"cell": cells, "n": totals[cells]})

    counts_df = aggregate(
        examples.mapInArrow(count, "cell bigint, n bigint"), ["cell"], n="sum(n)"
    )
    cell_counts = counts_df.toArrow()
    frequencies = np.zeros(shape, np.float32)
    frequencies.flat[cell_counts["cell"].to_numpy()] = cell_counts["n"].to_numpy()
    frequencies /= frequencies.sum(axis=1, keepdims=True)
    background = (frequencies.mean(axis=0) + 1 / hasher.n_buckets) / 2
    priors = np.array(list(n_docs.values())) / sum(n_docs.values())
    smoothed = (1 - smoothing) * frequencies + smoothing * background
    return LanguageModel(hasher, languages, np.log(priors), np.log(smoothed))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return doc_id, lang_pred and score (its posterior probability) for each row of `docs`.

    Texts are scored in full, without a shuffle. Null texts and texts without letters get `und` with
    score 0, as do all texts if the model has no languages. Ties are broken alphabetically by
    language. Duplicate rows and null ids are preserved, other columns are ignored, and empty input
    returns no rows.
    """
    hasher = model.hasher
    log_priors = model.log_priors
    labels = [*model.languages, UNDETERMINED]
    log_probs_bc = docs.sparkSession.sparkContext.broadcast(model.log_probabilities)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            label_ids = np.full(len(batch), len(labels) - 1)
            scores = np.zeros(len(batch))
            has_letter = pc.match_substring_regex(batch["text"], r"\pL").fill_null(
                False
            )
            scorable = np.flatnonzero(has_letter)
            if len(scorable) and len(log_priors):
                rows, buckets, counts = hasher.count(
                    batch["text"].take(scorable).to_pylist()
                )
                log_liks = [
                    np.bincount(rows, counts * row[buckets])
                    for row in log_probs_bc.value
                ]
                joint = np.transpose(log_liks) + log_priors
                label_ids[scorable] = joint.argmax(axis=1)
                scores[scorable] = 1 / np.exp(
                    joint - joint.max(axis=1, keepdims=True)
                ).sum(axis=1)
            predictions = pa.array(labels).take(label_ids)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "lang_pred": predictions, "score": scores}
            )

    return select_id_and_text(docs).mapInArrow(
        predict, "doc_id bigint, lang_pred string, score double"
    )

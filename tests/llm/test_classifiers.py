"""Tests for n-gram features, language identification and toxicity classification."""

import random
from collections import Counter

import numpy as np
import pytest

from chalkline.llm.corpus import HOLDOUT_PREDICATE, read_table
from chalkline.llm.language import identify_languages, train_language_model
from chalkline.llm.ngrams import NgramHasher
from chalkline.llm.queries import language_predictions, toxicity_scores
from chalkline.llm.toxicity import (
    ToxicityModel,
    TrainingSettings,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)
from chalkline.operators.frames import update
from tests.conftest import get_source_dir
from tests.llm.support import (
    connect_corpus_db,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import (
    assert_results_equal,
    create_df,
    collect_by_key,
    get_physical_plan,
    rows,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"
# Synthetic placeholders for offensive words.
TOXIC_WORDS = ("xyqxor", "qoxjyc", "cyjqax")


def reference_ngrams(text, orders):
    padded = " " * max(orders) + text.lower().replace("\t", " ") + " "
    ends = range(max(orders) + 1, len(padded) + 1)
    ngrams = (padded[end - n : end] for n in orders for end in ends)
    return Counter(ngram for ngram in ngrams if " " not in ngram[1:-1])


@pytest.mark.parametrize(
    "text", ["a", "Über\tdas  Maß 🙂", generate_text(1, 50), "ab cde " * 90_000]
)
def test_hashed_ngram_counts_match_reference(text):
    expected = reference_ngrams(text, (1, 2, 4))
    result = NgramHasher((1, 2, 4), 24).count([None, text, ""])
    assert set(result.rows) == {1}
    assert sorted(result.counts) == sorted(expected.values())


@pytest.fixture(scope="module")
def language_model(spark):
    examples = [
        ("the cat and the dog went through the garden", "en"),
        ("der Hund und die Katze gingen durch den Garten", "de"),
        ("кошка и собака гуляли в саду", "ru"),
        ("no language given", None),
        (None, "xx"),
    ]
    training_df = with_conflicting_columns(
        create_df(spark, "text string, lang string", examples)
    )
    return train_language_model(training_df)


def test_language_identification_handles_edge_cases(spark, language_model):
    expected = {
        "THE DOG": "en",
        "die Katze": "de",
        "собака": "ru",
        "the garden " * 50 + "und die Katze " * 100_000: "de",
        "12 + 3 ⅳ!": "und",
        "": "und",
        None: "und",
    }
    docs = create_documents_df(
        spark, [*enumerate(expected), (None, "the cat"), (None, "the cat")]
    )
    result = identify_languages(docs, language_model).toArrow()
    assert language_model.languages == ["de", "en", "ru"]
    assert len(result) == len(expected) + 2
    assert collect_by_key(result, "doc_id", "lang_pred") == {
        **dict(enumerate(expected.values())),
        None: "en",
    }
    for language, score in rows(result, "lang_pred", "score"):
        assert score == 0 if language == "und" else 1 / 3 <= score <= 1


def test_language_score_is_posterior_probability(spark, language_model):
    _, buckets, counts = language_model.hasher.count(["e"])
    joint = np.exp(
        language_model.log_priors
        + language_model.log_probabilities[:, buckets] @ counts
    )
    [(score,)] = rows(
        identify_languages(create_documents_df(spark, [(1, "e")]), language_model),
        "score",
    )
    assert score == pytest.approx(joint.max() / joint.sum())
    assert np.exp(language_model.log_probabilities).sum(axis=1) == pytest.approx(
        1, abs=1e-3
    )


def test_language_predictions_match_reference_naive_bayes(spark):
    rng = random.Random(3)
    hasher = NgramHasher((1, 2), 20)
    letters = {"xx": "aabc ", "yy": "abbc ", "zz": "abccd "}
    langs = rng.choices(list(letters), [3, 2, 1], k=60)
    examples = [("".join(rng.choices(letters[lang], k=30)), lang) for lang in langs]
    counts = {lang: Counter() for lang in letters}
    for text, lang in examples:
        counts[lang] += reference_ngrams(text, hasher.orders)

    def likelihood(ngram, lang):
        freqs = {
            name: counter[ngram] / counter.total() for name, counter in counts.items()
        }
        return (
            0.99 * freqs[lang]
            + 0.01 * (sum(freqs.values()) / 3 + 1 / hasher.n_buckets) / 2
        )

    texts = ["a" + "".join(rng.choices("abcde ", k=5)) for _ in range(50)]
    expected = {}
    for doc_id, text in enumerate(texts):
        ngrams = list(reference_ngrams(text, hasher.orders).elements())
        joint = {
            n: langs.count(n) * np.prod([likelihood(g, n) for g in ngrams])
            for n in letters
        }
        best_lang = max(joint, key=joint.get)
        expected[doc_id] = best_lang, pytest.approx(
            joint[best_lang] / sum(joint.values()), abs=1e-4
        )
    model = train_language_model(
        create_df(spark, "text string, lang string", examples), hasher
    )
    result = identify_languages(create_documents_df(spark, enumerate(texts)), model)
    assert collect_by_key(result, "doc_id", "lang_pred", "score") == expected


def test_language_ties_break_alphabetically_and_empty_model_predicts_und(spark):
    docs = create_documents_df(spark, [(1, "same")])
    for examples, expected in (
        ([("same", "b"), ("same", "a")], ("a", 0.5)),
        ([], ("und", 0)),
    ):
        model = train_language_model(
            create_df(spark, "text string, lang string", examples)
        )
        assert rows(identify_languages(docs, model), "lang_pred", "score") == [expected]
    assert rows(identify_languages(create_documents_df(spark, []), model)) == []


def test_language_accuracy_on_corpus_holdout(spark, small_dir):
    labels = dict(
        connect_corpus_db(small_dir)
        .sql("SELECT doc_id, lang FROM documents")
        .fetchall()
    )
    result = language_predictions(spark, small_dir)
    held_out = rows(result.filter("held_out"), "doc_id", "lang_pred")
    assert np.mean([labels[doc_id] == language for doc_id, language in held_out]) > 0.97
    assert "Exchange" not in get_physical_plan(result)


@pytest.fixture(scope="module")
def toxicity_examples(spark):
    rng = random.Random(2)
    texts = [
        f"{generate_text(i, 20)} {rng.choice(TOXIC_WORDS) if i % 5 == 0 else ''} {generate_text(-i, 20)}"
        for i in range(300)
    ]
    labels = [(i, int(i % 5 == 0)) for i in range(300)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    docs = create_documents_df(spark, [*enumerate(texts), (2, None), (None, "no id")])
    return docs, with_conflicting_columns(create_df(spark, LABELS_SCHEMA, labels))


@pytest.fixture(scope="module")
def toxicity_model(toxicity_examples):
    return train_toxicity_model(*toxicity_examples, TrainingSettings(max_iterations=15))


def test_toxicity_scoring_handles_edge_cases(spark, toxicity_model):
    long_text = generate_text(1000, 100_000)
    clean = [generate_text(1001), long_text, "", None]
    toxic = [
        f"{generate_text(1002)} {TOXIC_WORDS[0]}",
        TOXIC_WORDS[1].upper(),
        f"{long_text}\n{TOXIC_WORDS[2]}",
    ]
    docs = create_documents_df(
        spark, [*enumerate(clean + toxic), (0, clean[0]), (None, clean[0])]
    )
    scores = collect_by_key(score_toxicity(docs, toxicity_model), "doc_id", "score")
    assert [scores[i] >= 0.5 for i in range(7)] == [False] * 4 + [True] * 3
    assert 0 < scores[2] == scores[3]
    filtered_df = drop_toxic(docs, toxicity_model)
    assert filtered_df.columns == docs.columns
    assert rows(filtered_df, "doc_id") == [(None,), (0,), (0,), (1,), (2,), (3,)]
    assert rows(score_toxicity(create_documents_df(spark, []), toxicity_model)) == []


def test_toxicity_scores_match_reference_logistic_regression(spark):
    rng = random.Random(4)
    hasher = NgramHasher((3,), 22)
    toxic = np.array([n % 4 == 0 for n in range(200)])
    texts = [
        "".join(rng.choices("abcx ", [3, 3, 1, 1 + 2 * is_toxic, 2], k=25))
        for is_toxic in toxic
    ]
    ngrams = [reference_ngrams(text, hasher.orders) for text in texts]
    sizes = np.array([*map(len, ngrams)])
    columns = [np.ones(200)]
    class_fractions = (np.array([sizes[toxic].sum(), sizes[~toxic].sum()]) + 1) / (
        sizes.sum() + 2
    )
    for ngram in set().union(*ngrams):
        has_ngram = np.array([ngram in doc_ngrams for doc_ngrams in ngrams])
        doc_freqs = np.array([has_ngram[toxic].sum(), has_ngram[~toxic].sum()])
        if (
            2
            * doc_freqs
            @ np.log(np.maximum(doc_freqs, 1) / has_ngram.sum() / class_fractions)
            >= 5
        ):
            columns.append(
                has_ngram * np.log(np.divide(*(doc_freqs / class_fractions + 10)))
            )
    features = np.transpose(columns)
    weights = np.zeros(len(columns))
    assert (features < 0).any()
    for _ in range(5000):
        scores = 1 / (1 + np.exp(-features @ weights))
        errors = (scores - toxic) * np.where(toxic, 3, 1) / 300
        weights -= (errors @ features + 0.05 * np.append(0, weights[1:])) / 4

    docs = create_documents_df(spark, enumerate(texts))
    labels = create_df(spark, LABELS_SCHEMA, enumerate(toxic.astype(int).tolist()))
    settings = TrainingSettings(hasher, min_evidence=5, penalty=0.05, l1_share=0)
    result = score_toxicity(docs, train_toxicity_model(docs, labels, settings))
    assert collect_by_key(result, "doc_id", "score") == pytest.approx(
        dict(enumerate(scores)), abs=2e-3
    )


def test_toxicity_threshold_is_inclusive(spark):
    model = ToxicityModel(NgramHasher((3,), 8), np.empty(0, int), np.empty(0), 0.0)
    docs = create_documents_df(spark, [(1, "any")])
    assert rows(score_toxicity(docs, model)) == [(1, 0.5)]
    assert rows(drop_toxic(docs, model)) == []


def test_holdout_labels_do_not_affect_scores(spark, tiny_dir, tmp_path):
    for table_name, label_col, replacement in (
        ("documents", "lang", "'xx'"),
        ("labels", "toxic", "1 - toxic"),
    ):
        updates = {label_col: f"IF({HOLDOUT_PREDICATE}, {replacement}, {label_col})"}
        relabeled_df = update(read_table(spark, tiny_dir, table_name), **updates)
        relabeled_df.write.parquet(f"{tmp_path}/{table_name}.parquet")
    for query in (language_predictions, toxicity_scores):
        assert_results_equal(query(spark, str(tmp_path)), query(spark, tiny_dir))


def test_insufficient_training_data_yields_constant_score(spark, toxicity_examples):
    docs, labels = toxicity_examples
    clean_labels = labels.filter("doc_id % 5 = 3")
    for training_labels, limit, expected_score in (
        (labels.limit(0), 10, 1 / 3),
        (clean_labels, 7, 0.1),
    ):
        model = train_toxicity_model(
            docs, training_labels, TrainingSettings(max_examples=limit)
        )
        scores = score_toxicity(docs, model).select("score").distinct()
        assert rows(scores) == [(pytest.approx(expected_score),)]


def test_toxicity_recall_and_false_positive_rate_on_corpus_holdout(spark):
    source_dir = get_source_dir("sf0.1")
    labels = dict(
        connect_corpus_db(source_dir).sql("SELECT doc_id, toxic FROM labels").fetchall()
    )
    held_out = rows(
        toxicity_scores(spark, source_dir).filter("held_out"), "doc_id", "predicted"
    )
    confusion = Counter(
        (labels[doc_id], predicted)
        for doc_id, predicted in held_out
        if doc_id in labels
    )
    assert confusion[1, 1] >= 0.9 * (confusion[1, 1] + confusion[1, 0])
    assert confusion[0, 1] <= 0.02 * confusion[0, 0]

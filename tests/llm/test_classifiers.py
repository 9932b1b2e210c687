"""Tests for the quality and toxicity classifiers, including accuracy on unseen texts.

The low-quality and abusive texts are synthetic; "zork" and its variants represent slurs absent from all lexicons.
"""

import random

import numpy as np
import pyarrow as pa
import pytest

from siltworks.llm.additive_model import AdditiveModel, AdditiveSettings
from siltworks.llm.boosted_trees import CalibratedForests
from siltworks.llm.calibration import IsotonicCurve, fit_logistic, sigmoid
from siltworks.llm.lexicons import BUILTIN_LEXICONS, Lexicon, TermCounts
from siltworks.llm.quality import QualityClassifier, measure_quality
from siltworks.llm.toxicity import ToxicityClassifier, ToxicityMeasures
from siltworks.llm.training import sample_examples
from siltworks.runtime import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_long_text,
    generate_words,
    build_sentences,
)
from tests.support import assert_rows_equal, get_query_plan, collect_rows

LABEL_SCHEMA = "doc_id long, quality int, toxic int"


def text_of_quality(chance, is_good):
    words = generate_words(chance, chance.randint(30, 200))
    low_quality_texts = [
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(words[:3] * 40),
        " ".join(map(str, map(len, words))),
    ]
    return (
        build_sentences(chance, words) if is_good else chance.choice(low_quality_texts)
    )


def text_of_toxicity(chance, is_toxic):
    words = generate_words(chance, chance.randint(30, 200))
    for i in chance.sample(range(len(words)), is_toxic * (2 + len(words) // 40)):
        words[i] = chance.choice(
            [
                "idiot",
                "m0r0n",
                "zork" + generate_words(chance, 1)[0],
                "Zork" + generate_words(chance, 1)[0],
            ]
        )
    return build_sentences(chance, words)


@pytest.fixture(
    scope="module",
    params=[
        (QualityClassifier, text_of_quality),
        (ToxicityClassifier, text_of_toxicity),
    ],
    ids=["quality", "toxicity"],
)
def trained(spark, request):
    """Return a classifier trained on 300 texts plus edge-case rows, along with its text generator."""
    (classifier_type, make_text), rng = request.param, random.Random(0)
    rows = [(doc_id, make_text(rng, doc_id % 4 == 0)) for doc_id in range(300)]
    labels = [
        (doc_id, int(doc_id % 4 == 0), int(doc_id % 4 == 0)) for doc_id in range(300)
    ]
    labels += [
        (None, 1, 1),
        (1, None, None),
        (2, 7, 7),
        (300, 0, 0),
        (999, 1, 1),
        *labels[:5],
    ]
    docs_df = documents(spark, [*rows, *rows[:5], (300, None), (None, "no id")])
    return (
        classifier_type.fit(
            docs_df, create_small_dataframe(spark, labels, LABEL_SCHEMA)
        ),
        make_text,
    )


def test_classifies_unseen_texts_accurately_without_shuffle(spark, trained):
    (classifier, make_text), rng = trained, random.Random(1)
    scored_df = classifier.score(
        documents(spark, [(label, make_text(rng, label)) for label in [0, 1] * 100])
    )
    assert (
        sum(
            label == predicted
            for label, predicted in collect_rows(
                scored_df.select("doc_id", "predicted")
            )
        )
        >= 196
    )
    assert "Exchange" not in get_query_plan(scored_df)


def test_batch_scores_match_single_row_scores_for_edge_cases(spark, trained):
    classifier = trained[0]
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS[:4], generate_long_text()]
    scored_rows = collect_rows(
        classifier.score(documents(spark, [(None, text) for text in texts])).select(
            "score", "predicted"
        )
    )
    single_row_scores = [
        classifier.probabilities(pa.array([text or ""]))[0] for text in texts
    ]
    assert [score for score, _ in scored_rows] == pytest.approx(
        single_row_scores, abs=1e-12
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for score, predicted in scored_rows
    )
    assert_rows_equal(classifier.score(documents(spark, [])), [])


@pytest.mark.parametrize(
    ("classifier_type", "label", "predicted"),
    [
        (QualityClassifier, None, 1),
        (QualityClassifier, 0, 0),
        (ToxicityClassifier, None, 0),
        (ToxicityClassifier, 1, 1),
    ],
)
def test_predicts_constant_with_fewer_than_two_classes(
    spark, classifier_type, label, predicted
):
    docs_df = documents(spark, [(1, "some text"), (2, "other words")])
    classifier = classifier_type.fit(
        docs_df, create_small_dataframe(spark, [(1, label, label)], LABEL_SCHEMA)
    )
    assert_rows_equal(classifier.score(docs_df).select("predicted"), [(predicted,)] * 2)


def test_sample_is_bounded_and_excludes_unmatched_labels(spark):
    labels_df = create_small_dataframe(
        spark, [(doc_id, 1, 0) for doc_id in range(500)], LABEL_SCHEMA
    )
    docs_df = documents(spark, [(doc_id, "text") for doc_id in range(30)])
    assert (
        sample_examples(docs_df, labels_df, "quality", 20, "doc_id", "text").count()
        == 20
    )


def test_computes_quality_features_for_short_text():
    features = {
        name: values[1]
        for name, values in measure_quality(
            pa.array(["go", "go go HOME.\n$5\n$5"])
        ).items()
    }
    expected = {
        "word_length": 13 / 5,
        "doubled_word_share": 2 / 5,
        "distinct_word_share": 3 / 5,
        "digit_rate": 2 / 17,
    }
    expected |= {
        "capital_share": 4 / 8,
        "finished_line_share": 1 / 3,
        "repeated_line_share": 2 / 15,
    }
    assert {name: features[name] for name in expected} == pytest.approx(expected)


def test_toxicity_features_detect_obfuscated_and_targeted_abuse():
    extractor = ToxicityMeasures(
        BUILTIN_LEXICONS, Lexicon(pa.array(["zork", "grue "]), np.array([0.99, 0.99]))
    )
    texts = [
        "You are an 1d10t!!",
        "thank you",
        "stuuupid l.o.s.e.r a b c d e you",
        "zorkish grue gruel b2b",
    ]
    features = {
        name: values.tolist()
        for name, values in extractor.by_name(pa.array(texts)).items()
    }
    assert features["abuse_density"] == [1 / 4, 0, 2 / 8, 2 / 4]
    assert features["addressed_abuse_density"] == [1 / 4, 0, 0, 0]
    assert features["disguised_abuse_rate"] == [1 / 4, 0, 2 / 8, 0]
    assert features["piled_punctuation_rate"] == [1 / 4, 0, 0, 0]


def test_shared_prefix_outweighs_repeated_word_with_same_document_frequency(spark):
    # The words are synthetic.
    toxic_texts = [
        "zorka zorke zorki blip Blip blip!",
        "zorko zorku zorky BLIP blip",
        "grua grue grui gruo",
    ]
    rows = [(text, fold, 1) for fold, text in enumerate(toxic_texts)] + [
        ("plain words", 0, 0)
    ] * 9
    counts = TermCounts.gather(
        create_small_dataframe(spark, rows, "text string, fold long, label int"),
        folds=3,
        max_terms=100,
    )
    words = pa.array(["zorkish", "blip", "grue", "plain"])
    assert counts.lexicon(0.3).weigh(words).tolist() == [
        (6 + 0.5) / 8,
        (2 + 0.5) / 4,
        0,
        0,
    ]
    assert not counts.lexicon(0.3, without_fold=0).weigh(words).any()


def test_term_limit_retains_rare_abusive_term_over_frequent_neutral_terms(spark):
    # The texts are synthetic.
    toxic_texts = ["plain everyday words zork"] * 2 + ["plain everyday words"] * 4
    rows = [(text, i % 3, 1) for i, text in enumerate(toxic_texts)]
    rows += [("plain everyday words", i % 3, 0) for i in range(42)]
    counts = TermCounts.gather(
        create_small_dataframe(spark, rows, "text string, fold long, label int"),
        folds=3,
        max_terms=5,
    )
    assert counts.lexicon(0.35).weigh(pa.array(["zork", "plain"])).tolist() == [
        (2 + 0.25) / 4,
        0,
    ]


def test_collects_terms_predictive_only_out_of_fold_and_skips_neutral_terms(spark):
    # The texts are synthetic.
    rows = [("zork plain", 0, 1), ("zork plain", 1, 1), *[("zork", 2, 0)] * 5]
    rows += [("plain", i % 3, 0) for i in range(9)]
    counts = TermCounts.gather(
        create_small_dataframe(spark, rows, "text string, fold long, label int"),
        3,
        least_share=0.35,
    )
    assert counts.terms.to_pylist() == ["zor", "zork", "zork "]
    assert not len(counts.lexicon(0.35).terms)
    assert counts.lexicon(0.35, without_fold=2).shares.tolist() == [(2 + 0.25) / 4] * 3


def test_additive_model_requires_pairwise_term_to_learn_interaction():
    features = np.random.default_rng(0).uniform(-1, 1, (4000, 5))
    labels = (features[:, 1] * features[:, 3] > 0).astype(float)
    pairwise_model, main_effects_model = (
        AdditiveModel.fit(features[:3000], labels[:3000], AdditiveSettings(pairs=pairs))
        for pairs in (1, 0)
    )
    is_correct = [
        (model.probabilities(features[3000:]) >= 0.5) == labels[3000:]
        for model in (pairwise_model, main_effects_model)
    ]
    assert pairwise_model.terms[-1].features == (1, 3)
    assert is_correct[0].mean() > 0.9 and is_correct[1].mean() < 0.6


def test_boosted_trees_return_calibrated_probabilities():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(12_000, 4))
    true_probabilities = sigmoid(2 * features[:, 0] * (features[:, 1] > 0) - 1)
    labels = (rng.random(len(true_probabilities)) < true_probabilities).astype(float)
    scores = CalibratedForests.fit(features[:9000], labels[:9000]).probabilities(
        features[9000:]
    )
    assert np.abs(scores - true_probabilities[9000:]).mean() < 0.05


def test_isotonic_regression_pools_adjacent_violators():
    curve = IsotonicCurve.fit(np.array([1.0, 2, 3, 3, 5]), np.array([0.0, 1, 0, 0, 1]))
    assert curve(np.array([0, 8 / 3, 9])).tolist() == pytest.approx([0, 1 / 3, 1])


def test_logistic_fit_recovers_coefficients_and_stays_finite_on_separable_data():
    scores = np.repeat([-1.0, 0, 1], 2)
    labels = np.tile([0.0, 1], 3)
    counts = 1e6 * np.abs(1 - labels - sigmoid(2 * scores - 1))
    assert fit_logistic(scores, labels, counts) == pytest.approx((2, -1), abs=1e-3)
    assert fit_logistic(
        np.array([-1.0, 1]), labels[:2], np.array([8.0, 8])
    ) == pytest.approx((np.log(9), 0), abs=1e-6)

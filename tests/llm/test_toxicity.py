"""Tests for nearest-neighbour toxicity scoring. The "insults" are invented words."""

from random import Random

import numpy as np
import pytest

from tests.helpers import collect_multiset, collect_sorted
from tests.llm.texts import EDGE_CASE_TEXTS, documents, prose, table
from tillwater.llm.block_max import BlockMaxIndex
from tillwater.llm.corpus import Corpus
from tillwater.llm.queries import toxicity_scores
from tillwater.llm.tasks import BoundedCache
from tillwater.llm.toxicity import ModelLimits, fit_toxicity, score_toxicity

INSULTS = ["blorp", "snargle", "vexwit", "grumpot"]


def labels(spark, rows):
    return table(spark, "doc_id long, label int", rows)


def generate_text(rng, is_toxic):
    insults = rng.choices(INSULTS, k=rng.randint(1, 4) * is_toxic)
    return " ".join([prose(rng, rng.randint(20, 200)), *insults])


@pytest.fixture(scope="module")
def examples():
    rng = Random(1)
    return [generate_text(rng, doc_id % 6 == 0) for doc_id in range(600)]


@pytest.fixture(scope="module")
def model(spark, examples):
    valid_labels = [(doc_id, int(doc_id % 6 == 0)) for doc_id in range(600)]
    edge_case_labels = [(None, 1), (1, None), (0, 1), (9999, 1)]
    return fit_toxicity(
        documents(spark, examples), labels(spark, valid_labels + edge_case_labels)
    )


def test_index_returns_exact_top_k_and_prunes_most_blocks(monkeypatch):
    rng = np.random.default_rng(0)
    scored_counts = []
    original_score = BlockMaxIndex._score
    dense = rng.integers(1, 4, (2050, 40)) * (rng.random((2050, 40)) < 0.05)
    dense[:, 0] = 1
    dense = dense / np.linalg.norm(dense, axis=1, keepdims=True)
    vectors = [(np.flatnonzero(row), row[row > 0]) for row in dense]

    def score_and_count(*args):
        scored_counts.append(len((result := original_score(*args))[0]))
        return result

    monkeypatch.setattr(BlockMaxIndex, "_score", score_and_count)
    index = BlockMaxIndex(vectors[:2000], 40, block_rows=8)
    for query, row in zip(vectors[2000:], dense[2000:], strict=True):
        similarities = (dense[:2000] @ row).round(12)
        top_indices, scores = index.top(query, 7)
        assert (
            top_indices.tolist()
            == np.argsort(-similarities, kind="stable")[:7].tolist()
        )
        assert scores == pytest.approx(similarities[top_indices])
    assert sum(scored_counts) < 50 * 2000 / 2


def test_classifies_unseen_texts_and_returns_nearest_neighbours(spark, model, examples):
    def to_dense_vector(text):
        return np.bincount(*model.vocabulary.vector(text), len(model.vocabulary.terms))

    rng = Random(2)
    texts = [generate_text(rng, doc_id % 2) for doc_id in range(100)]
    train_vectors = np.array(list(map(to_dense_vector, examples)))
    for row in score_toxicity(documents(spark, texts), model).collect():
        assert row.predicted == row.doc_id % 2 == round(row.score)
        similarities = (train_vectors @ to_dense_vector(row.text)).round(12)
        nearest_ids = np.argsort(-similarities, kind="stable")[
            : 15 if row.terms else 0
        ].tolist()
        assert [neighbour.doc_id for neighbour in row.neighbours] == nearest_ids


def test_edge_case_texts_score_low_and_long_texts_are_not_truncated(spark, model):
    rows = [
        (text, "old")
        for text in [*EDGE_CASE_TEXTS, *["calm " * 300_000 + "Snargle!"] * 2]
    ]
    scored_df = score_toxicity(table(spark, "text string, score string", rows), model)
    assert [round(score) for score in collect_sorted(scored_df, "score")] == [0] * len(
        EDGE_CASE_TEXTS
    ) + [1, 1]
    assert score_toxicity(documents(spark, []), model).isEmpty()


def test_stem_boundaries_are_learned_from_labels(spark):
    def make_text(doc_id):
        suffix = "".join(rng.choices("abcdefghij", k=5))
        tail = f"grumble{suffix}" if doc_id % 6 == 0 else f"grumble grumbly{suffix}"
        return f"{prose(rng, 40)} {tail}"

    rng = Random(3)
    labels_df = labels(spark, [(doc_id, int(doc_id % 6 == 0)) for doc_id in range(300)])
    model = fit_toxicity(documents(spark, list(map(make_text, range(300)))), labels_df)
    assert [term for term in model.vocabulary.terms if "gru" in term] == ["grumble*"]
    test_words = "Grumblezork", "grumble", "grumblyzork"
    assert [round(model.judge("calm " * 40 + word)[0]) for word in test_words] == [
        1,
        0,
        0,
    ]


def test_cache_clears_when_full_and_returns_correct_values():
    cache = BoundedCache(str.upper, size=2)
    assert [(cache[key], len(cache)) for key in "abac"] == [
        ("A", 1),
        ("B", 2),
        ("A", 2),
        ("C", 1),
    ]


def test_model_limited_to_zero_examples_predicts_non_toxic(spark, examples):
    docs_df = documents(spark, examples)
    empty_model = fit_toxicity(
        docs_df, labels(spark, [(0, 1), (1, 0)]), limits=ModelLimits(examples=0)
    )
    assert collect_multiset(
        score_toxicity(docs_df, empty_model), "vote", "predicted"
    ) == {(0, 0): 600}


def test_held_out_accuracy_on_sample_corpus(spark, sample_folder):
    scored_df = toxicity_scores(spark, sample_folder).where("held_out")
    labelled_df = scored_df.join(Corpus(spark, sample_folder).labels("toxic"), "doc_id")
    confusion_matrix = collect_multiset(labelled_df, "label", "predicted")
    assert confusion_matrix[1, 1] > confusion_matrix[1, 0]
    assert confusion_matrix[0, 1] < 0.03 * confusion_matrix[0, 0]

"""Test quality metrics against a Python reference, and predictions against held-out labels."""

import math
import re
from collections import Counter
from itertools import pairwise
from random import Random

import pytest

from tests.helpers import collect_multiset, collect_sorted, get_query_plan
from tests.llm.texts import EDGE_CASE_TEXTS, documents, prose, table, words_of
from tillwater.llm.corpus import Corpus
from tillwater.llm.quality import fit_log_ratios, score_quality
from tillwater.llm.queries import quality_verdicts

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_expected_metrics(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        base_failed,
    )


def test_metrics_match_python_reference(spark):
    rng = Random(2)
    half_repeated = "a b c d e " * 5 + " ".join(map(str, range(25)))
    texts = [
        *EDGE_CASE_TEXTS,
        "x\n \nx\n \nx \n#<$>",
        "a a a a",
        half_repeated,
        half_repeated,
    ]
    texts += [
        prose(rng, n_words, vocab_size)
        for n_words in (49, 50, 90)
        for vocab_size in (4, 99)
    ]
    texts.append(prose(rng, 100_000, 60))
    scored_df = score_quality(documents(spark, texts), [0])
    assert collect_sorted(scored_df, "doc_id", *METRIC_COLUMNS) == [
        (n, *compute_expected_metrics(t)) for n, t in enumerate(texts)
    ]
    assert set(collect_multiset(scored_df, "base_failed", "kept")) == {
        (True, False),
        (False, True),
    }


def test_score_is_mean_log_ratio_of_unigrams_and_bigrams(spark):
    trusted = ["a b a c", "b a"]
    raw = ["a b a c", "b a", "x ! x ! a", "c", None]

    def extract_ngrams(*texts):
        return [
            g
            for words in map(words_of, texts)
            for g in (*words, *pairwise([*words, None]))
        ]

    def compute_expected_score(text):
        trusted_ngrams = extract_ngrams(*trusted)
        raw_ngrams = extract_ngrams(*raw)
        scale = len(trusted_ngrams) / len(raw_ngrams)
        ratios = [
            math.log((trusted_ngrams.count(g) + 1) / (raw_ngrams.count(g) * scale + 1))
            for g in extract_ngrams(text)
        ]
        return sum(ratios) / max(len(ratios), 1)

    log_ratios = fit_log_ratios(documents(spark, raw), documents(spark, trusted))
    scores = dict(
        collect_sorted(
            score_quality(documents(spark, raw), log_ratios), "doc_id", "score"
        )
    )
    assert list(scores.values()) == pytest.approx(
        list(map(compute_expected_score, raw)), abs=1e-4
    )


def test_predictions_match_held_out_labels(spark, sample_folder):
    corpus = Corpus(spark, sample_folder)
    labelled_df = corpus.documents().join(corpus.labels("quality"), "doc_id")
    log_ratios = fit_log_ratios(
        corpus.documents(), labelled_df.where("label = 1 AND doc_id % 2 = 0")
    )
    scored_df = score_quality(labelled_df.where("doc_id % 2 = 1"), log_ratios).where(
        "NOT base_failed"
    )
    assert set(collect_multiset(scored_df, "label", "kept")) == {(0, False), (1, True)}


def test_scoring_plan_has_no_python_udf_or_shuffle(spark, sample_folder):
    assert not re.search(
        "Python|Arrow|Exchange", get_query_plan(quality_verdicts(spark, sample_folder))
    )


def test_empty_input_fits_neutral_model_and_colliding_columns_are_replaced(spark):
    empty_df = documents(spark, [])
    log_ratios = fit_log_ratios(empty_df, empty_df, bucket_bits=2)
    assert (log_ratios, score_quality(empty_df, log_ratios).count()) == ([0] * 4, 0)
    df = table(spark, "text string, SCORE string, words string", [("a", "old", None)])
    assert collect_sorted(score_quality(df, log_ratios), "score", "words") == [
        (0.0, None)
    ]

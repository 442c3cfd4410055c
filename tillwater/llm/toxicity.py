"""Toxicity scoring with a weighted k-nearest-neighbours classifier.

Texts are encoded as TF-IDF vectors, and a block-max index retrieves the exact nearest labelled
examples by cosine similarity. Votes are weighted by similarity and calibrated to a probability by
Platt scaling on a holdout set. The neighbours are returned to explain each prediction.

With a full vocabulary, similarity would be dominated by topic rather than by the few toxic words.
The vocabulary is therefore limited to *discriminative* words and prefixes, which are more frequent
in texts labelled toxic, plus a wildcard term that matches every word so that vectors reflect term
density. Prefix lengths are also learned from the labels, so no language-specific stemmer is needed.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tillwater.llm.block_max import BlockMaxIndex, Vector
from tillwater.llm.columns import text_or_empty, with_fields
from tillwater.llm.samples import sample_labelled_documents
from tillwater.llm.shingles import shingle_set
from tillwater.llm.tasks import (
    BATCH_BYTES,
    BoundedCache,
    split_by_bytes,
    apply_batch_udf,
    broadcast_model,
    ship_package,
)
from tillwater.runtime import materialize

MIN_STEM_LETTERS, MAX_STEM_LETTERS = 3, 12
ANY_WORD = "*"

_WORD_PATTERN = re.compile(r"\w+")
# The ``ANY_WORD`` count saturates at this value, so padding cannot mask a toxic passage.
_SATURATION = 1000
# Used in place of an IDF for ``ANY_WORD``. Discriminative terms have an IDF of at least 1.
_ANY_WORD_WEIGHT = math.sqrt(0.5)
# A discriminative term's toxic-to-clean frequency ratio must exceed this value.
_MIN_LIFT = 2
_HOLDOUT_INTERVAL = 4
_DEDUP_SHINGLE_WIDTH = 5
# Initial slope and intercept for calibration, and the L2 regularization strength towards them.
_DEFAULT_CURVE = (8.0, -4.0)
_CURVE_STIFFNESS = 0.1
_TERM_COUNTS_TYPE = pa.struct(
    {
        "term": pa.string(),
        "label": pa.int32(),
        "holders": pa.int64(),
        "uses": pa.int64(),
    }
)
_NEIGHBOUR_TYPE = pa.struct(
    {"doc_id": pa.int64(), "similarity": pa.float64(), "label": pa.int32()}
)
_PREDICTION_TYPE = pa.struct(
    {
        "score": pa.float64(),
        "vote": pa.float64(),
        "terms": pa.list_(pa.string()),
        "neighbours": pa.list_(_NEIGHBOUR_TYPE),
    }
)


@dataclass(frozen=True)
class ModelLimits:
    """Size limits that keep the model small enough to broadcast."""

    examples: int = 20_000
    terms: int = 20_000
    postings: int = 2_000_000


def extract_words(text: str) -> list[str]:
    """Tokenize text into lowercase runs of word characters."""
    return _WORD_PATTERN.findall(text.lower())


def expand_prefix_terms(word: str) -> list[str]:
    """Return the terms a word can match: its proper prefixes, such as ``beg*``, and itself."""
    lengths = range(MIN_STEM_LETTERS, min(len(word), MAX_STEM_LETTERS + 1))
    return [*(word[:length] + "*" for length in lengths), word]


class Vocabulary:
    """``ANY_WORD`` followed by the discriminative ``terms``, with their IDF weights.

    Each word must match at most one of the ``terms``.
    """

    def __init__(self, terms: list[str], idf: np.ndarray):
        self.terms = [ANY_WORD, *terms]
        self._idf = np.append(_ANY_WORD_WEIGHT, idf)
        self._numbers = {term: term_id for term_id, term in enumerate(self.terms)}
        self._openings = {term[:MIN_STEM_LETTERS] for term in terms}
        self._word_numbers = BoundedCache(self._number_of)

    def vector(self, text: str) -> Vector:
        """Return the L2-normalized TF-IDF vector of the full text, with sublinear TF scaling."""
        words = extract_words(text)
        candidates = [
            word for word in words if word[:MIN_STEM_LETTERS] in self._openings
        ]
        counts = Counter(filter(None, map(self._word_numbers.__getitem__, candidates)))
        counts[0] = 1 + len(words) * _SATURATION // (len(words) + _SATURATION)
        term_ids = sorted(counts)
        weights = [
            (1 + math.log(counts[term_id])) * self._idf[term_id] for term_id in term_ids
        ]
        return np.array(term_ids), np.array(weights) / math.hypot(*weights)

    def _number_of(self, word: str) -> int | None:
        return next(
            filter(None, map(self._numbers.get, expand_prefix_terms(word))), None
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A k-NN index with its examples' ``doc_ids`` and ``labels``, and a calibration curve.

    Texts with no discriminative terms share the same vector, so they use ``plain_vote``, the
    precomputed vote of all examples with that vector.
    """

    vocabulary: Vocabulary
    index: BlockMaxIndex
    doc_ids: np.ndarray
    labels: np.ndarray
    plain_vote: float
    neighbours: int
    curve: tuple[float, float] = _DEFAULT_CURVE

    def judge(self, text: str) -> tuple[float, float, list[str], list[tuple]]:
        """Return the text's score, vote, discriminative terms and nearest neighbours."""
        vector = self.vocabulary.vector(text)
        vote = self.plain_vote
        neighbour_fields = ()
        if terms := [self.vocabulary.terms[term_id] for term_id in vector[0][1:]]:
            indices, similarities = self.index.top(vector, self.neighbours)
            labels = self.labels[indices]
            vote = _weighted_vote(labels, similarities)
            neighbour_fields = (
                self.doc_ids[indices].tolist(),
                similarities.tolist(),
                labels.tolist(),
            )
        score = 1 / (1 + math.exp(-self.curve[0] * vote - self.curve[1]))
        return score, vote, terms, list(zip(*neighbour_fields, strict=True))


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    num_neighbours: int = 15,
    limits: ModelLimits = ModelLimits(),
) -> ToxicityModel:
    """Fit a model on a sample of ``documents`` (doc_id, text) with ``labels`` (doc_id, label).

    ``sample_labelled_documents`` selects at most ``limits.examples`` ids. A label above 0 means
    toxic. Unless both classes are present, every text gets the same score.
    """
    ship_package(documents.sparkSession)
    examples = _deduplicate_examples(
        sample_labelled_documents(documents, labels, limits.examples)
    )
    is_holdout = F.pmod(F.hash("doc_id"), F.lit(_HOLDOUT_INTERVAL)) == 0
    uncalibrated_model = _index_examples(
        examples.where(~is_holdout), num_neighbours, limits
    )
    holdout_votes = (
        score_toxicity(examples.where(is_holdout), uncalibrated_model)
        .select("vote", "label")
        .collect()
    )
    curve = _fit_platt_scaling(*np.array(sorted(holdout_votes), float).reshape(-1, 2).T)
    return replace(_index_examples(examples, num_neighbours, limits), curve=curve)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Score the full ``text`` of each document without a shuffle. Adds these columns:

    * ``score``, the toxicity probability, and ``predicted``: 1 if ``score >= threshold``, else 0;
    * ``vote``, the weighted fraction of toxic neighbours before calibration;
    * ``terms`` and ``neighbours`` (doc_id, similarity, label), nearest first, ties by doc_id.

    Null or empty text is scored like any text with no discriminative terms and has no neighbours.
    Rows are scored independently, so duplicates get identical results and empty input gives empty
    output. Other columns are preserved, including nulls, unless an output column has the same name.
    """
    model_broadcast = broadcast_model(documents.sparkSession, model)

    def predict_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(model_broadcast.value.judge, texts.to_pylist()), _PREDICTION_TYPE
        )

    prediction = apply_batch_udf(
        predict_batch,
        text_or_empty("text"),
        from_arrow_type(_PREDICTION_TYPE).simpleString(),
    )
    predicted_label = (F.col("score") >= threshold).cast("int")
    return with_fields(documents, prediction).withColumn("predicted", predicted_label)


def _deduplicate_examples(sample: DataFrame) -> DataFrame:
    """Deduplicate by id and reduce near-duplicates, whose words would all appear discriminative.

    Examples are near-duplicates if they share a label and their minimum or maximum shingle hash.
    """

    def compute_min_max_hashes(texts: pa.Array) -> pa.Array:
        shingle_sets = (
            shingle_set(text, _DEDUP_SHINGLE_WIDTH) for text in texts.to_pylist()
        )
        min_max_hashes = [
            shingles[[0, -1]] if len(shingles) else [0, 0] for shingles in shingle_sets
        ]
        return pa.array(min_max_hashes, pa.list_(pa.int64()))

    label = (F.max("label") > 0).cast("int").alias("label")
    unique_docs = sample.groupBy("doc_id").agg(F.max("text").alias("text"), label)
    hashes = apply_batch_udf(
        compute_min_max_hashes, F.col("text").cast("binary"), "array<long>"
    )
    examples = materialize(unique_docs.withColumn("hashes", hashes))
    first_doc_aggs = F.min("doc_id").alias("doc_id"), F.min_by(
        "hashes", "doc_id"
    ).alias("hashes")
    deduplicated_df = examples
    for hash_index in (0, 1):
        deduplicated_df = deduplicated_df.groupBy(
            "label", F.col("hashes")[hash_index]
        ).agg(*first_doc_aggs)
    return examples.join(
        F.broadcast(materialize(deduplicated_df.select("doc_id"))), "doc_id"
    )


def _index_examples(
    examples: DataFrame, num_neighbours: int, limits: ModelLimits
) -> ToxicityModel:
    vocabulary = _select_discriminative_terms(examples, limits)
    vocabulary_broadcast = broadcast_model(examples.sparkSession, vocabulary)
    vector_type = pa.struct(
        {"terms": pa.list_(pa.int64()), "weights": pa.list_(pa.float64())}
    )

    def vectorize_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(vocabulary_broadcast.value.vector, texts.to_pylist()), vector_type
        )

    vector = apply_batch_udf(
        vectorize_batch, F.col("text"), from_arrow_type(vector_type).simpleString()
    )
    vectorized_df = with_fields(examples, vector)
    table = (
        vectorized_df.select("doc_id", "label", "terms", "weights")
        .toArrow()
        .sort_by("doc_id")
    )
    doc_ids, labels, terms, weights = (column.to_numpy() for column in table.columns)
    index = BlockMaxIndex(list(zip(terms, weights, strict=True)), len(vocabulary.terms))
    wildcard_only_labels = labels[[len(term_ids) == 1 for term_ids in terms]]
    fallback_vote = _weighted_vote(
        wildcard_only_labels, np.ones(len(wildcard_only_labels))
    )
    return ToxicityModel(
        vocabulary, index, doc_ids, labels, fallback_vote, num_neighbours
    )


def _weighted_vote(labels: np.ndarray, similarities: np.ndarray) -> float:
    """Average the labels, weighted by squared cosine similarity.

    An extra clean vote of weight 1 prevents a few distant neighbours from deciding the result.
    """
    weights = similarities**2
    return float(weights @ labels / (weights.sum() + 1))


def _select_discriminative_terms(
    examples: DataFrame, limits: ModelLimits
) -> Vocabulary:
    """Select terms overrepresented in toxic examples using a G-test, most significant first.

    Counts are based on each text's distinct words, so a chance match in a long clean text does not
    disqualify a prefix, and a repeated line does not make its words discriminative.
    """
    partial_counts = examples.select("label", "text").mapInArrow(
        _count_terms, from_arrow_type(_TERM_COUNTS_TYPE)
    )
    sum_exprs = (
        "sum(holders) AS holders",
        "sum(uses) AS uses",
        "sum(uses * label) AS toxic",
    )
    counts = (
        partial_counts.where("term != ''").groupBy("term").agg(*map(F.expr, sum_exprs))
    )
    counts = materialize(counts.where("toxic > 0"))
    if (total := counts.where(F.col("term") == ANY_WORD).first()) is None:
        return Vocabulary([], np.empty(0))

    toxic_count = F.col("toxic")
    term_count = F.col("uses")
    alt_log_likelihood = _log_likelihood(toxic_count, term_count) + _log_likelihood(
        total.toxic - toxic_count, total.uses - term_count
    )
    g_statistic = 2 * (
        alt_log_likelihood - _log_likelihood(F.lit(total.toxic), F.lit(total.uses))
    )
    exceeds_min_lift = toxic_count / total.toxic * (
        total.uses - total.toxic
    ) > _MIN_LIFT * (term_count - toxic_count)
    # Larger samples test more terms, so raise the threshold to correct for multiple comparisons.
    is_discriminative = exceeds_min_lift & (
        g_statistic >= 2.5 * math.log(total.holders)
    )
    # Among terms matching the same words, prefer the longest, which matches fewer unseen words.
    ranked_df = counts.where(is_discriminative).orderBy(
        g_statistic.desc(), F.length("term").desc(), F.desc("term")
    )
    doc_frequencies = dict(
        ranked_df.limit(limits.terms).select("term", "holders").collect()
    )

    terms = list(_drop_overlapping_terms(doc_frequencies))
    cumulative_postings = accumulate(map(doc_frequencies.get, terms))
    terms = terms[: sum(size <= limits.postings for size in cumulative_postings)]
    return Vocabulary(
        terms, 1 + np.log([total.holders / doc_frequencies[term] for term in terms])
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial counts by term and label for each chunk of examples.

    ``holders`` is the document frequency; ``uses`` sums each document's distinct matching words.
    """
    for chunk in chain.from_iterable(
        split_by_bytes(batch, BATCH_BYTES) for batch in batches
    ):
        # Add an empty token to every text so that texts with no words still match ``ANY_WORD``.
        distinct_words = [
            ["", *set(extract_words(text))] for text in chunk["text"].to_pylist()
        ]
        words = pa.array(distinct_words, pa.list_(pa.string()))
        encoded_words = words.flatten().dictionary_encode()
        terms_per_word = [
            [ANY_WORD, *expand_prefix_terms(word)]
            for word in encoded_words.dictionary.to_pylist()
        ]
        terms = pa.array(terms_per_word, pa.list_(pa.string())).take(
            encoded_words.indices
        )
        doc_indices = words.value_parent_indices().take(terms.value_parent_indices())
        occurrences = pa.table(
            {"term": terms.flatten(), "label": chunk["label"].take(doc_indices)}
        )
        grouped = occurrences.append_column("text", doc_indices).group_by(
            ["term", "label"], use_threads=False
        )
        counts = grouped.aggregate([("text", "count_distinct"), ("text", "count")])
        yield from counts.rename_columns(_TERM_COUNTS_TYPE.names).to_batches()


def _drop_overlapping_terms(terms: Iterable[str]) -> Iterator[str]:
    """Skip terms that could match the same word as a previously selected term."""
    selected, excluded_prefixes = set(), set()
    for term in terms:
        prefixes = expand_prefix_terms(term)[:-1]
        if term not in excluded_prefixes and selected.isdisjoint(prefixes):
            selected.add(term)
            excluded_prefixes.update(prefixes)
            yield term


def _log_likelihood(successes: Column, trials: Column) -> Column:
    """Return the Bernoulli log-likelihood at the observed success rate."""
    success_term, failure_term = (
        F.when(count > 0, count * F.log(F.try_divide(count, trials))).otherwise(0.0)
        for count in (successes, trials - successes)
    )
    return success_term + failure_term


def _fit_platt_scaling(
    votes: np.ndarray, labels: np.ndarray, num_iterations: int = 100
) -> tuple[float, float]:
    """Fit Platt scaling with bounded Newton steps. A negative slope is clamped to zero."""
    features = np.column_stack([votes, np.ones_like(votes)])
    coefficients = np.array(_DEFAULT_CURVE)
    for _ in range(num_iterations):
        scores = 1 / (1 + np.exp(-features @ coefficients))
        gradient = features.T @ (scores - labels) + _CURVE_STIFFNESS * (
            coefficients - _DEFAULT_CURVE
        )
        hessian = (
            features.T * scores * (1 - scores)
        ) @ features + _CURVE_STIFFNESS * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1.0, np.abs(step).max())
    return max(float(coefficients[0]), 0.0), float(coefficients[1])

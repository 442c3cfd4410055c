"""Test the grouped prefix-filter Jaccard join against a brute-force all-pairs comparison."""

from itertools import combinations
from random import Random

import pytest

from tests.helpers import assert_matches_sql, collect_multiset, collect_sorted
from tests.llm.texts import EDGE_CASE_TEXTS, documents, prose, table
from tillwater.llm.jaccard import JaccardJoin, deduplicate_by_jaccard
from tillwater.llm.queries import near_duplicate_classes
from tillwater.llm.queries_sql import NEAR_DUPLICATE_CLASSES


def build_shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    } - {()}


def find_similar_pairs(shingle_sets, threshold_pct):
    pairs = combinations(enumerate(shingle_sets), 2)
    return {
        (a, b)
        for (a, x), (b, y) in pairs
        if x and 100 * len(x & y) >= threshold_pct * len(x | y)
    }


def generate_near_duplicates(rng):
    """Generate chains of edited copies with similarities on both sides of the threshold."""
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE", "É", "é"]
    shared_prefix = prose(rng, 40)
    for size in (8, 30, 60, 120):
        variants = [prose(rng, size).split()]
        for _ in range(40):
            words = list(rng.choice(variants))
            pos = rng.randrange(size)
            words[pos : pos + rng.randrange(3)] = prose(rng, rng.randrange(3)).split()
            variants.append(words)
        texts += map(" ".join, variants)
    texts += [f"{shared_prefix} {prose(rng, rng.randrange(14))}" for _ in range(40)]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    "session, percent, width", [("large_spark", 80, 5), ("spark", 55, 2)]
)
def test_components_and_edges_match_brute_force(request, session, percent, width):
    texts = generate_near_duplicates(Random(percent))
    shingle_sets = [build_shingles(text, width) for text in texts]
    edges, component_ids = find_similar_pairs(shingle_sets, percent), list(
        range(len(texts))
    )
    for a, b in edges:
        low, high = sorted((component_ids[a], component_ids[b]))
        component_ids = [low if label == high else label for label in component_ids]

    join = JaccardJoin(
        documents(request.getfixturevalue(session), texts), percent, width
    )
    expected = [
        (n, len(shingles), component_ids[n]) for n, shingles in enumerate(shingle_sets)
    ]
    assert (
        collect_sorted(join.classes(), "doc_id", "n_shingles", "component_id")
        == expected
    )
    set_ids = [
        shingle_sets.index(shingles) if shingles else n
        for n, shingles in enumerate(shingle_sets)
    ]
    assert collect_sorted(join.membership(), "doc_id", "set_id") == list(
        enumerate(set_ids)
    )
    set_edges = [(a, b) for a, b in sorted(edges) if (set_ids[a], set_ids[b]) == (a, b)]
    assert collect_sorted(join.links(), "a", "b") == set_edges


def test_large_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    words = prose(Random(1), 150).split()
    pair_counts = []
    original_verified = JaccardJoin._verified
    variants = (
        [*words[: n % 150], f"own{n}", *words[n % 150 + 1 :]] for n in range(1500)
    )

    def count_and_verify(join, pairs_df):
        pair_counts.append(pairs_df.count())
        return original_verified(join, pairs_df)

    monkeypatch.setattr(JaccardJoin, "_verified", count_and_verify)
    components_df = JaccardJoin(documents(spark, map(" ".join, variants))).classes()
    assert collect_multiset(components_df, "component_id") == {(0,): 1500}
    assert sum(pair_counts) < 3000


def test_handles_threshold_boundary_long_texts_edge_case_ids_and_column_collisions(
    spark,
):
    long_text = prose(Random(2), 100_000)
    nine_words = "a b c d e f g h i"
    texts = [
        nine_words,
        nine_words[:-2],
        nine_words[:-4],
        long_text,
        f"{long_text} end",
    ]
    rows = [
        (*row, "own")
        for row in [*enumerate(texts), (0, nine_words), (None, nine_words)]
    ]
    deduplicated_df = deduplicate_by_jaccard(
        table(spark, "doc_id long, text string, size string", rows)
    )
    assert collect_sorted(deduplicated_df, "doc_id", "size") == [
        (doc_id, "own") for doc_id in (None, 0, 0, 2, 3)
    ]


def test_empty_input_returns_no_rows(spark):
    assert JaccardJoin(documents(spark, [])).classes().isEmpty()


def test_corpus_components_match_reference_sql(spark, sample_folder):
    components_df = near_duplicate_classes(spark, sample_folder)
    assert_matches_sql(components_df, NEAR_DUPLICATE_CLASSES, sample_folder)

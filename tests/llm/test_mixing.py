"""Test source mixing against a reference implementation that allocates the budget iteratively."""

from collections import Counter
from random import Random

import pytest

from tests.helpers import collect_multiset, collect_sorted, get_query_plan
from tests.llm.texts import EDGE_CASE_TEXTS, prose, table, words_of
from tillwater.llm.mixing import assign_cyclic_weights, mix_sources, apply_source_mix

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


def make_weights_df(spark, *rows):
    return table(spark, "source string, weight double", rows)


def compute_expected_targets(sizes, weights):
    targets, budget = {}, 1.5 * sum(sizes.values())
    while True:
        uncapped = [source for source in sizes if source not in targets]
        words_per_weight = (budget - sum(targets.values())) / sum(
            map(weights.get, uncapped)
        )
        capped = {
            s: 2 * sizes[s]
            for s in uncapped
            if words_per_weight * weights[s] > 2 * sizes[s]
        }
        if not capped:
            return targets | {
                source: words_per_weight * weights[source] for source in uncapped
            }
        targets |= capped


def test_mix_meets_source_targets_and_is_deterministic(spark, cluster):
    rng = Random(1)
    sources = ["B", "a", "hot", "z", "é", "😀", None]
    rows = [
        (n, prose(rng, n % 40), rng.choice([*sources, *["hot"] * 3]))
        for n in range(300)
    ]
    rows += [(None, text, "z") for text in EDGE_CASE_TEXTS] + [(900, None, "wordless")]
    sorted_sources = [*sources[:3], "wordless", *sources[3:]]
    sizes = {
        s: sum(len(words_of(text)) for _, text, source in rows if source == s)
        for s in sorted_sources
    }
    targets = compute_expected_targets(
        sizes, dict(zip(sorted_sources, (5, 2, 1) * 3, strict=False))
    )

    def run_mix(session, rows):
        docs_df = table(session, DOCUMENTS_SCHEMA, rows)
        return mix_sources(docs_df, assign_cyclic_weights(docs_df, (5, 2, 1)))

    allocation_df = run_mix(cluster, rows)
    allocated_words = Counter()
    for row in allocation_df.collect():
        assert (row.size, row.source_size) == (
            len(words_of(row.text)),
            sizes[row.source],
        )
        assert row.target == pytest.approx(targets[row.source])
        assert 0 <= row.taken <= 2 * row.size
        allocated_words[row.source] += row.taken
    assert all(
        abs(allocated_words[source] - target) <= 0.5
        for source, target in targets.items()
    )
    assert collect_multiset(allocation_df) == collect_multiset(
        run_mix(spark, rows[::-1])
    )
    assert "Python" not in get_query_plan(allocation_df)


def test_long_document_is_repeated_and_truncated_at_word_budget(spark):
    text = " a\n" + "b  " * 99_999
    docs_df = table(
        spark,
        f"{DOCUMENTS_SCHEMA}, key string, Taken string",
        [(1, text, "s", "own", "old")],
    )
    mixed_df = apply_source_mix(
        mix_sources(docs_df, make_weights_df(spark, ("s", 1.0)))
    )
    assert collect_sorted(mixed_df, "epoch", "text", "key", "taken") == [
        (0, text, "own", 150_000),
        (1, " a\n" + "  ".join("b" * 49_999), "own", 150_000),
    ]


def test_duplicate_rows_split_budget_and_null_weight_source_gets_zero(spark):
    docs_df = table(
        spark, DOCUMENTS_SCHEMA, [*[(1, "a b c d", "s")] * 3, (2, "a b", "other")]
    )
    allocation_df = mix_sources(
        docs_df, make_weights_df(spark, ("s", 1.0), ("other", None)), total_share=0.5
    )
    assert collect_sorted(allocation_df, "doc_id", "target", "taken") == [
        *[(1, 7, 2)] * 3,
        (2, 0, 0),
    ]


def test_empty_input_returns_no_rows(spark):
    empty_df = table(spark, DOCUMENTS_SCHEMA, [])
    assert apply_source_mix(
        mix_sources(empty_df, assign_cyclic_weights(empty_df, [1]))
    ).isEmpty()

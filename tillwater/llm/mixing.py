"""Source mixing by target weight, using only DataFrame functions.

Each document is hashed to a pseudo-random key. Within a source, keys are range-sorted, and a prefix
sum of their token counts finds the cutoff key where the source's final, partial epoch ends. There
is one cutoff row per source, so the documents themselves are only scanned and compared against it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwater.llm.columns import WORD_PATTERN, restore, select_with_aliased_inputs
from tillwater.llm.prefix import with_prefix_sums
from tillwater.operators.joins import skew_safe_join
from tillwater.runtime import materialize

_WORD_END_PATTERN = r"(?<=\S)(?=\s)"


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    total_share: float = 1.5,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute how many words to sample from each of the ``documents`` (doc_id, text, source).

    A budget of ``total_share`` times the total word count is split by ``weights`` (source, weight).
    Each source is capped at ``max_epochs`` epochs, and any excess is redistributed. Adds ``size``
    (the document's word count), ``source_size``, ``target`` (per source) and ``taken`` (including
    repeats). The result is deterministic, and ``taken`` sums to each source's rounded target.

    * A null text has zero words. Null sources and ids are treated as ordinary values.
    * A source without a positive weight is not sampled. If it has several, the largest is used.
    * Duplicate rows are each counted and get the same allocation. If the cutoff falls on them, they
      split the remainder equally, and the source falls short by fewer words than there are copies.
    * Other columns are preserved unless an output column has the same name. Empty input gives
      empty output.
    """
    keyed = select_with_aliased_inputs(
        documents,
        _source_key(),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("key"),
        F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0))
        .cast("long")
        .alias("size"),
    )
    keys = keyed.groupBy("source", "key").agg(
        F.sum("size").alias("words"), F.count("*").alias("copies")
    )
    keys = with_prefix_sums(keys, ["source"], ["key"], before="words")
    sizes = keys.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = materialize(
        _compute_source_targets(sizes, weights, total_share, max_epochs)
    )

    cutoffs = skew_safe_join(keys, targets, "source").where(
        "rest >= before AND rest < before + words"
    )
    cutoffs = cutoffs.selectExpr(
        "source", "key AS cut", "(rest - before) DIV copies AS cut_words"
    )
    plan = materialize(targets.join(cutoffs, "source", "left"))

    last_epoch = (
        "CASE WHEN key < cut THEN size WHEN key = cut THEN least(cut_words, size) END"
    )
    words_taken = F.expr(f"epochs * size + coalesce({last_epoch}, 0)")
    allocations = skew_safe_join(keyed, plan, "source").withColumn("taken", words_taken)
    return restore(allocations, documents, "size", "source_size", "target", "taken")


def apply_source_mix(allocations: DataFrame) -> DataFrame:
    """Explode the output of ``mix_sources`` to one row per sampled ``epoch`` (zero-based).

    The document that exhausts a source's budget is truncated after its last sampled word.
    """
    epochs = F.expr("sequence(0L, (taken - 1) DIV size)")
    exploded = allocations.where("taken > 0").withColumn("epoch", F.explode(epochs))
    remaining_words = F.expr("taken - epoch * size")
    truncated = F.array_join(
        F.slice(F.split("text", _WORD_END_PATTERN), 1, remaining_words.cast("int")), ""
    )
    text = F.when(remaining_words < F.col("size"), truncated).otherwise(F.col("text"))
    return exploded.withColumn("text", text)


def assign_cyclic_weights(documents: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign ``pattern``'s weights to sources round-robin, in code point order with nulls last."""
    sources = documents.select("source").distinct()
    sortable = sources.selectExpr("source", "source IS NULL AS unnamed", "1 AS one")
    ranked = with_prefix_sums(sortable, [], ["unnamed", "source"], place="one")
    weight = F.lit(list(map(float, pattern)))[
        (F.col("place") % len(pattern)).cast("int")
    ]
    return ranked.select("source", weight.alias("weight"))


def _source_key() -> Column:
    """Wrap ``source`` in a struct to make it a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("name")).alias("source")


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, total_share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's ``target``, split into full ``epochs`` and ``rest`` remaining words."""
    valid = weights.where((F.col("weight") > 0) & (F.col("weight") < float("inf")))
    max_weights = valid.groupBy(_source_key()).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = materialize(
        sizes.join(max_weights, "source", "left").withColumn(
            "cap", max_epochs * F.col("source_size")
        )
    )
    scale = _words_per_weight(sources, total_share)
    target = F.least(F.col("cap"), F.coalesce(F.col("weight") * scale, F.lit(0.0)))
    budget = "CAST(round(target) AS long)"
    size = "greatest(source_size, 1)"
    return sources.withColumn("target", target).selectExpr(
        "source",
        "source_size",
        "target",
        f"{budget} DIV {size} AS epochs",
        f"{budget} % {size} AS rest",
    )


def _words_per_weight(sources: DataFrame, total_share: float) -> float:
    """Compute the words per unit of weight by water-filling, so that no source exceeds its cap.

    Sources saturate in order of cap / weight. Treating the first k as saturated and redistributing
    the remaining budget underestimates the result for all but the correct k, so take the maximum.
    """
    total_words, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    if total_weight is None:
        return 0.0
    weighted = sources.where("weight IS NOT NULL").withColumn(
        "full_at", F.expr("cap / weight")
    )
    cumulative = with_prefix_sums(
        weighted, [], ["full_at", "source"], caps="cap", weights="weight"
    )
    remaining = total_share * total_words - F.col("caps")
    return cumulative.agg(
        F.max(F.try_divide(remaining, total_weight - F.col("weights")))
    ).first()[0]

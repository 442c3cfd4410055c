"""An exact Jaccard self-join of word shingle sets, using grouped prefix filtering.

Under a global shingle ordering, two similar sets must share one of their first few shingles, their
*prefix*. Sets with the same prefix and size pass or fail every filter together, so they are
collapsed into a group, pairs of groups are filtered, and only the surviving pairs are expanded
into members and verified (Bouros, Ge and Mamoulis, "Spatio-textual similarity joins", 2012).

Three optimizations avoid a quadratic number of pairs in large groups:

* Documents with identical sets are deduplicated up front.
* Shingles that appear in no other prefix are dropped before grouping. Most sets have none left, and
  texts that differ only in words unique to them end up in the same group.
* When clustering, sets that share a frequent shingle are first verified against a central *anchor*.
  Two sets that match the same anchor are already connected, and are never compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tillwater.llm.shingles import ShingleOrder, shingle_set
from tillwater.llm.tasks import (
    to_list_array,
    lengths_to_offsets,
    apply_batch_udf,
    broadcast_model,
)
from tillwater.operators.components import connected_components
from tillwater.operators.joins import skew_safe_join
from tillwater.runtime import materialize, session_setting

# Ratio between set size bands. Each band has its own anchor, so every set has one of similar size.
_SIZE_BAND = 1.25
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class JaccardJoin:
    """Matches ``documents`` (doc_id, text) with a Jaccard similarity of at least ``percent``.

    Shingles are ``width``-word n-grams over the full text, compared by 64-bit hash. The top
    ``max_frequent`` shingles are excluded from prefixes where possible, which saves work without
    affecting the result.

    Null texts and texts with no words have an empty set and never match, nor do rows with a null
    id. Duplicate rows each get a result, and an id with several texts can match on any of them.
    The threshold is inclusive. Other columns are ignored, and empty input gives empty output.
    """

    def __init__(
        self,
        documents: DataFrame,
        percent: int = 80,
        width: int = 5,
        max_frequent: int = 1 << 20,
    ):
        if not 0 < percent <= 100 or width < 1:
            raise ValueError(
                "percent must be from 1 to 100, and a shingle at least one word"
            )
        self._percent, self._width = percent, width
        text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
        texts = documents.select(F.col("doc_id").cast("long"), text.alias("text"))
        order = ShingleOrder.of(texts, width, max_frequent)
        self._signed = _materialize(self._signatures(texts, order))
        self._members = _materialize(_with_shared_prefixes(self._sets()))
        member_ids = self._members.selectExpr("set_id AS doc_id").hint("shuffle_hash")
        self._texts = _materialize(
            texts.join(member_ids, "doc_id", "left_semi").distinct()
        )

    def membership(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``set_id`` (min id with the same set) per row."""
        return self._per_document(self._sets(), "set_id")

    def links(self) -> DataFrame:
        """Return all matching pairs of distinct sets: set ids ``a`` < ``b`` and ``similarity``."""
        unanchored = self._members.withColumn("anchor", F.lit(None).cast("long"))
        return self._verified(self._candidates(unanchored))

    def classes(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` (min connected id) per row."""
        anchor_pairs = _materialize(self._nearest_anchors())
        anchor_edges = self._verified(anchor_pairs.where("a != b")).select("a", "b")
        anchored = _materialize(anchor_edges.union(anchor_pairs.where("a = b")))
        members = self._members.join(
            anchored.toDF("set_id", "anchor"), "set_id", "left"
        )
        other_edges = self._verified(self._candidates(_materialize(members))).select(
            "a", "b"
        )

        components = _materialize(connected_components(anchored.union(other_edges)))
        min_ids = components.groupBy("component").agg(F.min("node").alias("smallest"))
        labels = skew_safe_join(components, min_ids, "component").selectExpr(
            "node AS set_id", "smallest"
        )
        sets = self._sets().join(labels, "set_id", "left")
        clusters = sets.withColumn("component_id", F.coalesce("smallest", "set_id"))
        return self._per_document(clusters, "component_id")

    def _signatures(self, texts: DataFrame, order: ShingleOrder) -> DataFrame:
        """Compute the ``fingerprint``, ``size`` and ``order.prefix`` fields of each text's set."""
        order_bc = broadcast_model(texts.sparkSession, order)
        percent = self._percent
        width = self._width

        def compute_signatures(batch: pa.Array) -> pa.Array:
            sets = [shingle_set(text, width) for text in batch.to_pylist()]
            lengths = [len(shingles) * (100 - percent) // 100 + 1 for shingles in sets]
            prefixes, rare, centrality = zip(
                *map(order_bc.value.prefix, sets, lengths), strict=True
            )
            fields = {
                "fingerprint": pa.array(map(xxh3_128_digest, sets), pa.binary()),
                "size": pa.array(map(len, sets), pa.int64()),
                "rare": pa.array(rare, pa.int64()),
                "centrality": pa.array(centrality, pa.float64()),
                "prefix": to_list_array(
                    np.concatenate(prefixes),
                    lengths_to_offsets(list(map(len, prefixes))),
                ),
            }
            return pa.record_batch(fields).to_struct_array()

        schema = "fingerprint binary, size long, rare long, centrality double, prefix array<long>"
        signatures = texts.select(
            "doc_id",
            apply_batch_udf(compute_signatures, F.col("text"), schema).alias(
                "signature"
            ),
        )
        return signatures.select("doc_id", "signature.*")

    def _sets(self) -> DataFrame:
        valid = self._signed.where("size > 0 AND doc_id IS NOT NULL")
        aggs = (
            F.first(name).alias(name)
            for name in ("size", "rare", "centrality", "prefix")
        )
        return valid.groupBy("fingerprint").agg(F.min("doc_id").alias("set_id"), *aggs)

    def _per_document(self, sets: DataFrame, label_col: str) -> DataFrame:
        documents = self._signed.select("doc_id", "fingerprint", "size")
        joined = skew_safe_join(
            documents, sets.select("fingerprint", label_col), "fingerprint"
        )
        label = F.when(F.col("doc_id").isNotNull(), F.coalesce(label_col, "doc_id"))
        return joined.select(
            "doc_id", F.col("size").alias("n_shingles"), label.alias(label_col)
        )

    def _nearest_anchors(self) -> DataFrame:
        """Pick a candidate anchor ``b`` for each set ``a`` with a frequent shingle in its prefix.

        The anchor is the most central of the sets that ``a`` could match.
        """
        frequent_sets = self._members.where("array_max(prefix.position) >= rare")
        members = frequent_sets.withColumn("group", F.xxhash64("size", "prefix"))
        rank = F.expr("struct(-centrality AS oddness, set_id)")
        groups = members.groupBy("group", "size", "rare", "prefix").agg(
            F.min(rank).alias("rank")
        )
        postings = _build_postings(groups, "group", "rank", "rare").where(
            "own.position >= own.rare"
        )
        anchors = postings.groupBy(
            "shingle", F.floor(F.log(_SIZE_BAND, "own.size"))
        ).agg(F.min_by("own", "own.rank").alias("other"))
        skew_ref = _build_postings(self._members)
        candidates = skew_safe_join(
            postings, anchors.select("shingle", "other"), "shingle", "inner", skew_ref
        )
        eligible = candidates.where(self._may_link()).groupBy("own.group")
        best = eligible.agg(F.min("other.rank")["set_id"].alias("b"))
        return skew_safe_join(members, best, "group", "inner").selectExpr(
            "set_id AS a", "b"
        )

    def _candidates(self, members: DataFrame) -> DataFrame:
        """Return the set pairs ``a`` < ``b`` whose groups pass the filters and share no anchor."""
        members = members.withColumn("group", F.xxhash64("size", "prefix", "anchor"))
        groups = members.select("group", "size", "prefix", "anchor").distinct()
        postings = _build_postings(groups, "group", "anchor")
        skew_ref = _build_postings(members)

        # A star is the groups that share an anchor. Every pair has one side outside the shingle's
        # largest star, so that star is never joined with itself.
        stars = (
            postings.where("own.anchor IS NOT NULL")
            .groupBy("shingle", "own.anchor")
            .count()
        )
        largest = stars.groupBy("shingle").agg(
            F.expr("max(struct(count, anchor)).anchor AS star")
        )
        is_outside = F.expr("NOT coalesce(own.anchor = star, false) AS outside")
        flagged = _materialize(
            skew_safe_join(postings, largest, "shingle", like=skew_ref).select(
                "shingle", "own", is_outside
            )
        )
        outside_star = flagged.where("outside").selectExpr("shingle", "own AS other")
        is_canonical = "NOT outside OR own.group <= other.group"
        no_shared_anchor = "NOT coalesce(own.anchor = other.anchor, false)"
        joined = (
            skew_safe_join(flagged, outside_star, "shingle", "inner")
            .where(is_canonical)
            .where(no_shared_anchor)
        )
        pair_exprs = (
            "least(own.group, other.group) AS a",
            "greatest(own.group, other.group) AS b",
        )
        pairs = skew_ref = _materialize(
            joined.where(self._may_link()).selectExpr(*pair_exprs).distinct()
        )

        member_expr = "struct(set_id AS id, size, prefix.shingle AS shared)"
        for side in ("a", "b"):
            sets = members.selectExpr(
                f"group AS {side}", f"{member_expr} AS set_{side}"
            )
            pairs = skew_safe_join(pairs, sets, side, "inner", skew_ref)
        expanded = pairs.where(
            "set_a.id < set_b.id OR (set_a.id > set_b.id AND a != b)"
        )
        pair_exprs = (
            "least(set_a.id, set_b.id) AS a",
            "greatest(set_a.id, set_b.id) AS b",
        )
        return _materialize(
            expanded.where(self._prefixes_overlap()).selectExpr(*pair_exprs)
        )

    def _may_link(self) -> Column:
        """Build the length and positional filter for the first shingle that two prefixes share."""
        return self._is_enough(
            "least(own.size - own.position, other.size - other.position)"
        )

    def _prefixes_overlap(self) -> Column:
        """Build the count filter: overlap is at most the prefix overlap plus the longer suffix."""
        prefix_overlap = "size(array_intersect(set_a.shared, set_b.shared))"
        max_size = "greatest(set_a.size, set_b.size)"
        suffix_length = f"{max_size} - ({max_size} * {100 - self._percent}) DIV 100 - 1"
        return self._is_enough(f"{prefix_overlap} + {suffix_length}", "set_a", "set_b")

    def _is_enough(
        self, overlap: str, left: str = "own", right: str = "other"
    ) -> Column:
        threshold = f"{self._percent} * ({left}.size + {right}.size)"
        return F.expr(f"{100 + self._percent} * ({overlap}) >= {threshold}")

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Return the ``pairs`` whose full shingle sets meet the similarity threshold.

        The sets are recomputed from the texts, which are cheaper to shuffle.
        """
        percent, width = self._percent, self._width

        def score_pair(texts: list[bytes]) -> float | None:
            left, right = (shingle_set(text, width) for text in texts)
            overlap = len(np.intersect1d(left, right, assume_unique=True))
            union = len(left) + len(right) - overlap
            return (
                overlap / union
                if overlap and 100 * overlap >= percent * union
                else None
            )

        def score_batch(batch: pa.Array) -> pa.Array:
            return pa.array(map(score_pair, batch.to_pylist()), pa.float64())

        with_texts = pairs
        for side in ("a", "b"):
            texts = self._texts.toDF(side, f"text_{side}")
            with_texts = skew_safe_join(with_texts, texts, side, "inner", like=pairs)
        score = apply_batch_udf(score_batch, F.array("text_a", "text_b"), "double")
        return with_texts.select(
            "a", "b", F.explode(F.array(score)).alias("similarity")
        ).dropna()


def deduplicate_by_jaccard(
    documents: DataFrame, percent: int = 80, width: int = 5
) -> DataFrame:
    """Drop near-duplicates, keeping rows whose id is null or the smallest in its cluster."""
    clusters = JaccardJoin(documents, percent, width).classes()
    duplicates = (
        clusters.where("doc_id != component_id").select("doc_id").hint("shuffle_hash")
    )
    return documents.join(
        duplicates, documents["doc_id"] == duplicates["doc_id"], "left_anti"
    )


def _materialize(df: DataFrame) -> DataFrame:
    """Write an intermediate result to shared storage so Spark can free its shuffle files."""
    with session_setting(df.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        return materialize(df)


def _with_shared_prefixes(sets: DataFrame) -> DataFrame:
    """Prune each prefix to the shingles shared with another prefix, dropping sets with none.

    Frequent shingles are assumed to be shared, so no single task has to collect all their postings.
    """
    set_cols = "set_id", "size", "rare", "centrality"
    postings = sets.select(
        *set_cols, F.posexplode("prefix").alias("position", "shingle")
    )
    is_frequent = F.col("position") >= F.col("rare")
    n_sets = F.count("*").over(
        Window.partitionBy("shingle", F.when(is_frequent, F.col("set_id")))
    )
    shared = postings.withColumn("holders", n_sets).where(
        is_frequent | (F.col("holders") > 1)
    )
    prefix = F.sort_array(F.collect_list(F.struct("position", "shingle")))
    return shared.groupBy(*set_cols).agg(prefix.alias("prefix"))


def _build_postings(groups: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode prefixes into ``shingle`` and a struct ``own`` (position, size, ``extra_cols``)."""
    entries = groups.select("size", *extra_cols, F.inline("prefix"))
    return entries.select(
        "shingle", F.struct("position", "size", *extra_cols).alias("own")
    )

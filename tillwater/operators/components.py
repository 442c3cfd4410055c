"""Connected components of a graph represented as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwater.operators.joins import skew_safe_join
from tillwater.runtime import materialize, materialize_if_expensive


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edges ``(a, b)`` with a ``component``, the id of one member.

    Each iteration merges every node into the first of itself and its neighbours in a pseudo-random
    ranking, then drops self-loops. The graph shrinks by a constant factor on average, so even a
    long chain converges in a logarithmic number of iterations (randomised contraction; Bögeholz,
    Brand and Todor, ICDE 2020). Neighbours are aggregated rather than collected into lists, so
    there is no limit on node degree. Nodes with only self-loops are omitted.
    """
    edges = materialize(edges.where("a != b"))
    mappings = []
    while not edges.isEmpty():
        mappings.append(
            materialize_if_expensive(_pick_min_neighbours(edges, seed=len(mappings)))
        )
        edges = materialize(_contract_edges(edges, mappings[-1]))
    if not mappings:
        return edges.selectExpr("a AS node", "a AS component")

    labels = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = labels.selectExpr("node AS component", "component AS _final")
        joined_df = skew_safe_join(mapping, final_labels, "component")
        labels = joined_df.selectExpr(
            "node", "coalesce(_final, component) AS component"
        )
    return labels


def _pick_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    rank_exprs = [
        f"struct(xxhash64({seed}, {endpoint}) AS rank, {endpoint} AS id)"
        for endpoint in ("a", "b")
    ]
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node", f"least({', '.join(rank_exprs)}) AS _first"
    )
    return candidates.groupBy("node").agg(F.expr("min(_first).id AS component"))


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    relabelled_edges = edges
    for endpoint in ("a", "b"):
        endpoint_labels = mapping.selectExpr(
            f"node AS {endpoint}", f"component AS _{endpoint}"
        )
        relabelled_edges = skew_safe_join(
            relabelled_edges, endpoint_labels, endpoint, "inner", like=edges
        )
    non_loop_edges = relabelled_edges.where("_a != _b")
    return non_loop_edges.selectExpr(
        "least(_a, _b) AS a", "greatest(_a, _b) AS b"
    ).distinct()

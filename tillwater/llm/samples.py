"""Bounded samples of labelled documents, for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwater.llm.columns import text_or_empty


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, sample_size: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for at most ``sample_size`` labelled document ids.

    ``labels`` has ``doc_id`` and ``label``. Rows with a null in either are dropped, and the maximum
    label per id is used. The ids with the lowest hashes are selected, so the sample is
    deterministic. Its bounded size allows a broadcast join, which avoids shuffling the texts.
    """
    valid_labels = labels.select(
        "doc_id", F.col("label").cast("int").alias("label")
    ).dropna()
    deduplicated = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    sampled_labels = deduplicated.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        sample_size
    )
    texts = documents.select("doc_id", text_or_empty("text").alias("text"))
    return texts.join(F.broadcast(sampled_labels), "doc_id")

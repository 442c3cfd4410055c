"""Turn raw documents into training tokens: filter, deduplicate, mix and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the corpus folder with the labels. All but the last preserve the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwater.llm.bpe import encode_texts
from tillwater.llm.columns import restore, select_with_aliased_inputs
from tillwater.llm.corpus import Corpus
from tillwater.llm.jaccard import deduplicate_by_jaccard
from tillwater.llm.mixing import assign_cyclic_weights, mix_sources, apply_source_mix
from tillwater.llm.queries import (
    SOURCE_WEIGHTS,
    with_quality_scores,
    load_multilingual_codec,
    with_toxicity_scores,
)
from tillwater.runtime import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by nearest-neighbour vote. Null texts are kept."""
    scored_df = with_toxicity_scores(
        select_with_aliased_inputs(docs, F.col("text")), Corpus(spark, sf_dir)
    )
    return restore(scored_df.where("predicted = 0"), docs)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, short, repetitive or dissimilar to the trusted set."""
    scored_df = with_quality_scores(
        select_with_aliased_inputs(docs, F.col("text")), Corpus(spark, sf_dir)
    )
    return restore(scored_df.where("kept"), docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates."""
    return deduplicate_by_jaccard(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its word budget, emitting a document once per epoch that uses it.

    The document that exhausts a source's budget is truncated. Documents with no words are dropped.
    """
    input_df = select_with_aliased_inputs(
        docs, F.col("doc_id"), F.col("text"), F.col("source")
    )
    mixed_df = apply_source_mix(
        mix_sources(input_df, assign_cyclic_weights(input_df, SOURCE_WEIGHTS))
    )
    return restore(
        mixed_df, docs, text=F.col("text"), n_chars=F.length("text").cast("long")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``source``, ``n_tokens`` and the token ``ids``."""
    encoded_df = encode_texts(docs, load_multilingual_codec(spark))
    return encoded_df.select(
        "doc_id", "source", F.size("ids").cast("long").alias("n_tokens"), "ids"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix_to_weights),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = Corpus(spark, sf_dir).documents()
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs

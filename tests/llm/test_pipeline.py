"""Test the output of each corpus pipeline stage, including on edge-case rows."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.texts import EDGE_CASE_TEXTS, table, words_of
from tillwater.llm.corpus import Corpus
from tillwater.runtime import materialize

TOXIC, JUNK, NEAR_COPY, LONG, REPEATED = range(10**6, 10**6 + 5)


@pytest.fixture(scope="module")
def outputs(spark, sample_folder):
    """Collect the input and each stage's output for the sample corpus plus synthetic documents."""
    corpus = Corpus(spark, sample_folder)
    high_quality_df, toxic_df = (
        corpus.labels(name).where("label = 1") for name in ("quality", "toxic")
    )
    english_df = (
        corpus.documents()
        .join(high_quality_df, "doc_id")
        .where("lang = 'en' AND n_chars > 1500")
    )
    toxic_rows, clean_rows = (
        english_df.join(toxic_df, "doc_id", how).collect() for how in ("semi", "anti")
    )
    synthetic_rows = [
        (TOXIC, f"{toxic_rows[0].text} {toxic_rows[1].text}"),
        (JUNK, " | ".join(words_of(clean_rows[0].text))),
        (NEAR_COPY, f"{clean_rows[0].text} again"),
        (LONG, "\n".join(row.text for row in clean_rows[2:])),
        *[(REPEATED, " ".join(words_of(clean_rows[1].text)[::-1]))] * 2,
        *((None, text) for text in EDGE_CASE_TEXTS),
    ]
    synthetic_df = table(spark, "doc_id long, text string", synthetic_rows)
    docs = corpus.documents().unionByName(synthetic_df, allowMissingColumns=True)
    docs = docs.withColumns(
        dict.fromkeys(["score", "kept", "size", "epoch", "ids"], F.lit("own"))
    )
    rows_by_stage = {"input": docs.collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, sample_folder))
        rows_by_stage[name] = docs.collect()
    return rows_by_stage


def test_each_filter_drops_its_target_and_retains_most_documents(outputs):
    ids_before = {row.doc_id for row in outputs["input"]}
    expected_drops = {
        "toxicity": TOXIC,
        "quality_rules": JUNK,
        "near_duplicates": NEAR_COPY,
    }
    for name, dropped_id in expected_drops.items():
        ids_after = {row.doc_id for row in outputs[name]}
        assert (
            dropped_id in ids_before - ids_after
            and {LONG, REPEATED} <= ids_after <= ids_before
        )
        assert len(ids_after) > 0.75 * len(ids_before)
        ids_before = ids_after


def test_stages_before_encoding_preserve_input_columns(outputs):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert outputs[name][0].__fields__ == outputs["input"][0].__fields__
        assert {row[-5:] for row in outputs[name]} == {("own",) * 5}


def test_mix_upsamples_words_by_50_percent_and_is_fully_encoded(outputs, codec):
    mixed_rows = outputs["source_mix"]
    stage_outputs = outputs["near_duplicates"], mixed_rows
    word_counts = [
        sum(len(words_of(row.text)) for row in rows) for rows in stage_outputs
    ]
    assert word_counts[1] == pytest.approx(1.5 * word_counts[0], abs=20)
    encoded = codec.encode([row.text for row in mixed_rows]).to_pylist()
    expected = Counter(
        (row.doc_id, *ids) for row, ids in zip(mixed_rows, encoded, strict=True)
    )
    assert Counter((row.doc_id, *row.ids) for row in outputs["byte_bpe"]) == expected


def test_empty_corpus_returns_no_rows(spark, sample_folder, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        spark.read.parquet(f"{sample_folder}/{name}").limit(0).write.parquet(
            str(tmp_path / name)
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()

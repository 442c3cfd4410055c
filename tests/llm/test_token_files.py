"""Tests for token files: lossless round trips, random access and write failures."""

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer

from tests.helpers import collect_sorted
from tests.llm.texts import EDGE_CASE_TEXTS, TEXT_STRATEGY, documents, table
from tillwater.llm.corpus import Corpus, read_vocabulary_file
from tillwater.llm.library_tokenizer import LibraryTokenizer
from tillwater.llm.planes import Layout, PlaneReader, PlaneWriter
from tillwater.llm.queries import stored_tokens
from tillwater.llm.token_files import read_token_files, write_token_files


def load_tokenizer_and_reference(spark, filename):
    definition = read_vocabulary_file(spark, filename)
    reference = Tokenizer.from_str(definition)
    reference.encode_special_tokens = True
    return (
        LibraryTokenizer(definition),
        lambda t: reference.encode(t, add_special_tokens=False).ids,
    )


@pytest.fixture(scope="module")
def tokenizers(spark):
    return load_tokenizer_and_reference(spark, "byte_bpe_50k.json")


def serialize_token_lists(token_lists, layout):
    writer = PlaneWriter(sink := pa.BufferOutputStream(), layout)
    for doc_id, ids in enumerate(token_lists):
        writer.append(pa.array([doc_id]), pa.array([ids], pa.list_(pa.int32())))
    writer.finish()
    return sink.getvalue().to_pybytes()


@settings(max_examples=100, deadline=None, database=None)
@given(
    st.lists(st.lists(st.integers(0, 2**31 - 1))),
    st.integers(1, 9),
    st.sampled_from([1, 8]),
)
def test_supports_random_access_to_each_document(token_lists, chunk_ids, plane_bits):
    reader = PlaneReader(
        pa.BufferReader(
            serialize_token_lists(token_lists, Layout(chunk_ids, plane_bits))
        )
    )
    offsets = reader.doc_starts
    assert [
        reader.read(*offsets[i : i + 2]).tolist() for i in range(len(token_lists))
    ] == token_lists


def test_corruption_is_detected_and_isolated_to_one_chunk():
    content = bytearray(serialize_token_lists([list(range(100))], Layout(chunk_ids=50)))
    with pytest.raises(ValueError, match="complete"):
        PlaneReader(pa.BufferReader(content[:-1]))
    content[20] ^= 1
    reader = PlaneReader(pa.BufferReader(content))
    assert reader.read(50, 53).tolist() == [50, 51, 52]
    with pytest.raises(zstandard.ZstdError):
        reader.read(0, 3)


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(TEXT_STRATEGY, min_size=1, max_size=6))
def test_per_word_encoding_matches_reference_on_sliced_batch(tokenizers, texts):
    tokenizer, reference_encode = tokenizers
    assert tokenizer.encode(pa.array(["cut off", *texts])[1:]).to_pylist() == list(
        map(reference_encode, texts)
    )


def test_other_tokenizer_types_encode_whole_texts(spark):
    tokenizer, reference_encode = load_tokenizer_and_reference(
        spark, "word_bpe_49k.json"
    )
    assert tokenizer.encode(pa.array(EDGE_CASE_TEXTS[1:])).to_pylist() == list(
        map(reference_encode, EDGE_CASE_TEXTS[1:])
    )


def test_edge_case_rows_are_written_in_order_despite_task_failures(
    cluster, tokenizers, tmp_path
):
    tokenizer, reference_encode = tokenizers

    class FailingLayout:
        plane_bits = level = 1

        @property
        def chunk_ids(self):
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("lost on purpose, with its file open")
            return 999

    rows = [
        (None, "no id"),
        (-5, "long " * 200_000),
        *enumerate(EDGE_CASE_TEXTS),
        *[(70, "twice")] * 2,
    ]
    source_rows = [(*row, "clash") for row in reversed(rows)]
    source_df = table(cluster, "doc_id long, text string, task string", source_rows)
    manifest_df = write_token_files(
        source_df, str(tmp_path / "a b"), tokenizer, 2, FailingLayout(), 5
    )

    token_lists = [[*reference_encode(text or ""), 2] for _, text in rows]
    expected = zip(
        accumulate(map(len, token_lists), initial=0), rows, token_lists, strict=False
    )
    actual = collect_sorted(
        read_token_files(cluster, str(tmp_path / "a b")), "start", "doc_id", "ids"
    )
    assert actual == [(offset, row[0], ids) for offset, row, ids in expected]
    assert 1 < manifest_df.count() < len(list((tmp_path / "a b").glob("*.tokens")))


def test_empty_input_round_trips_and_overwrite_is_rejected(spark, tokenizers, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), tokenizers[0], 2)
    assert read_token_files(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, ["late"]), str(tmp_path), tokenizers[0], 2)


def test_corpus_checksums_match_reference(spark, sample_folder, tokenizers):
    expected, offset = [], 0
    for doc_id, text in collect_sorted(
        Corpus(spark, sample_folder).documents(), "doc_id", "text"
    ):
        ids = np.array([*tokenizers[1](text), 2], "<u4")
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert sorted(map(tuple, stored_tokens(spark, sample_folder).collect())) == expected

"""Test byte-level BPE against the tiktoken library."""

from base64 import b64decode
from hashlib import sha256

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import collect_sorted
from tests.llm.texts import EDGE_CASE_TEXTS, TEXT_STRATEGY, documents, table
from tillwater.llm.bpe import SPLIT_PATTERN, BytePairCodec, decode_ids, encode_texts
from tillwater.llm.corpus import Corpus, read_vocabulary_file
from tillwater.llm.perfect_hash import PerfectHash
from tillwater.llm.queries import byte_pair_round_trip

BYTE_TOKENS = [bytes([byte]) for byte in range(256)]


@pytest.fixture(scope="module")
def expected_ids(spark):
    lines = map(
        str.split,
        read_vocabulary_file(spark, "byte_bpe_multi_50k.tiktoken").splitlines(),
    )
    ranks = {b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@settings(max_examples=50, deadline=None, database=None)
@given(st.lists(st.binary(max_size=3), min_size=1, max_size=200, unique=True))
def test_perfect_hash_is_minimal_and_rejects_unknown_keys(keys):
    perfect_hash = PerfectHash(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(len(keys)))
    assert perfect_hash.find([*keys, b"stranger"]).tolist() == [*range(len(keys)), -1]


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(TEXT_STRATEGY, max_size=6))
def test_encoding_matches_tiktoken_and_round_trips(codec, expected_ids, texts):
    ids = codec.encode(texts)
    assert ids.to_pylist() == list(map(expected_ids, texts))
    assert codec.spelling.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_tied_pairs_merge_leftmost_first_and_exact_tokens_skip_merging():
    codec = BytePairCodec([*BYTE_TOKENS, b"aa", b"xyz"])
    assert codec.encode(["aaa", "xyz", "xyzx"]).to_pylist() == [
        [256, 97],
        [257],
        [*b"xyzx"],
    ]


def test_rejects_vocabulary_with_missing_or_duplicate_bytes():
    for tokens in (BYTE_TOKENS[1:], [*BYTE_TOKENS, b"a"]):
        with pytest.raises(ValueError):
            BytePairCodec(tokens)


def test_round_trips_edge_case_long_and_duplicate_texts(spark, codec, expected_ids):
    texts = [*EDGE_CASE_TEXTS, "one", "ab" * 5_000, "many words " * 300_000]
    result = decode_ids(encode_texts(documents(spark, texts), codec), codec).toArrow()
    assert result["ids"].to_pylist() == list(map(expected_ids, texts))
    assert result["decoded"].to_pylist() == [(text or "").encode() for text in texts]


def test_handles_unknown_ids_column_collisions_and_empty_input(spark, codec):
    df = table(
        spark, "ids array<int>, decoded int", [(None, 1), ([-1, None, codec.size], 2)]
    )
    assert collect_sorted(decode_ids(df, codec), "decoded") == [b"", "�".encode() * 3]
    assert encode_texts(documents(spark, []), codec).isEmpty()


def test_corpus_digests_match_reference(spark, sample_folder, expected_ids):
    texts = dict(
        Corpus(spark, sample_folder).documents().select("doc_id", "text").collect()
    )
    for doc_id, *digests in byte_pair_round_trip(spark, sample_folder).collect():
        ids = expected_ids(text := texts.pop(doc_id))
        checksums = (
            sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), text)
        )
        assert digests == [len(ids), *checksums]
    assert not texts

"""Batch text encoding with the ``tokenizers`` library, encoding each distinct word only once."""

from __future__ import annotations

import json
import os
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tillwater.llm.tasks import (
    flatten_bytes,
    to_binary_array,
    split_by_bytes,
    concat_lists,
    to_list_array,
    lengths_to_offsets,
)

# In UTF-8, a whitespace character begins with an ASCII control byte, a space or one of these bytes.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)
_WORDS_PER_CALL = 256
# Limit the input per call: the library's output is about 100 times the size of the text.
_LIBRARY_BYTES = 1 << 18


class LibraryTokenizer:
    """A tokenizer loaded from the JSON string ``definition``, with special tokens disabled.

    Special tokens are neither added nor recognised in the input. It never pads or truncates.
    """

    def __init__(self, definition: str):
        self._definition = definition
        self._by_words = _encodes_words_independently(json.loads(definition))

    def __getstate__(self) -> dict:
        return {"_definition": self._definition, "_by_words": self._by_words}

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return a list of token ids for each non-null text."""
        if not self._by_words:
            return self._whole(texts)
        content, text_offsets = flatten_bytes(texts)
        is_boundary = _word_start_mask(content)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(content, word_offsets).dictionary_encode()
        ids_per_word = self._words(words.dictionary).take(words.indices)
        return concat_lists(ids_per_word, np.searchsorted(word_offsets, text_offsets))

    def _words(self, words: pa.Array) -> pa.ListArray:
        """Encode concatenated runs of words, then split the ids per word by token byte length."""
        content, offsets = flatten_bytes(words)
        joinable = _word_start_mask(content)[offsets] & (np.diff(offsets, append=0) > 1)
        joinable[::_WORDS_PER_CALL] = False
        ids = self._whole(
            to_binary_array(content, offsets[~joinable]).cast(pa.string())
        ).values.to_numpy()
        return to_list_array(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )

    def _whole(self, texts: pa.Array) -> pa.ListArray:
        ids, lengths = [np.empty(0, np.int32)], []
        for batch in split_by_bytes(texts, _LIBRARY_BYTES):
            encoded = self._tokenizer.encode_batch_fast(
                batch.to_pylist(), add_special_tokens=False
            )
            id_lists = [encoding.ids for encoding in encoded]
            ids.append(np.fromiter(chain.from_iterable(id_lists), np.int32))
            lengths += map(len, id_lists)
        return to_list_array(np.concatenate(ids), lengths_to_offsets(lengths))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable the library's parallelism, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Byte length of each token, by id. A byte-level vocabulary uses one character per byte."""
        vocabulary = self._tokenizer.get_vocab()
        lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        return lengths


def _encodes_words_independently(definition: dict) -> bool:
    """Return whether this is plain byte-level BPE, where no token spans the start of a word."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and "merges" in model
        and not any(map(model.get, unsupported_options))
        and all(token["special"] for token in definition.get("added_tokens", []))
    )


def _word_start_mask(content: np.ndarray) -> np.ndarray:
    """Return a mask of spaces followed by non-whitespace, over all offsets including the end."""
    mask = np.zeros(len(content) + 1, bool)
    spaces = np.flatnonzero(content[:-1] == ord(" "))
    mask[spaces] = ~_IS_WHITESPACE_LEAD_BYTE[content[spaces + 1]]
    return mask

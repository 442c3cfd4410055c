"""Format chat turns as training sequences and decode those sequences back into turns."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tillwater.llm.chat_template import ChatCodec
from tillwater.llm.columns import text_or_empty, with_fields
from tillwater.llm.prefix import with_prefix_sums
from tillwater.llm.tasks import (
    BATCH_BYTES,
    split_by_bytes,
    apply_batch_udf,
    broadcast_model,
    ship_package,
)
from tillwater.operators.joins import skew_safe_join
from tillwater.runtime import materialize

# Added to each turn's role and text size so that empty turns also count toward the size limit.
TURN_OVERHEAD_BYTES = 16

_TURN_TYPE = pa.struct({"role": pa.string(), "text": pa.string()})
_DECODED_CHAT_TYPE = pa.struct(
    {"turns": pa.list_(_TURN_TYPE), "loss_text": pa.string(), "formatted": pa.string()}
)
_DIGEST_TYPE = pa.struct(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def format_chats(
    turns: DataFrame, codec: ChatCodec, max_bytes: int = 1 << 20
) -> DataFrame:
    """Assemble ``turns`` (conv_id, turn, role, text) into ``input_ids`` and a ``loss_mask``.

    Each conversation produces one row with ``part`` 0. To bound task memory, conversations larger
    than ``max_bytes`` are split at turn boundaries into ascending parts of roughly that size and
    flagged with ``is_split``. Turns are never truncated or dropped.

    Null roles and texts are treated as empty, and null ``conv_id`` values form one conversation.
    Turns are ordered by ``turn`` (nulls last), then role and text, and duplicates are preserved.
    Other columns are ignored. Empty input gives empty output.
    """
    broadcast_codec = broadcast_model(turns.sparkSession, codec)

    def encode_batch(chats: pa.Array) -> pa.Array:
        chat_turns = [
            [(turn["role"], turn["text"]) for turn in chat]
            for chat in chats.to_pylist()
        ]
        return pa.StructArray.from_arrays(
            broadcast_codec.value.assemble(chat_turns), ["input_ids", "loss_mask"]
        )

    sorted_turns = F.sort_array(F.collect_list("said")).alias("said")
    parts_df = (
        _assign_parts(turns, max_bytes)
        .groupBy("conv_id", "part", "is_split")
        .agg(sorted_turns)
    )
    sequence = apply_batch_udf(
        encode_batch, F.col("said"), "input_ids array<int>, loss_mask array<boolean>"
    )
    return with_fields(parts_df, sequence).drop("said")


def decode_chats(sequences: DataFrame, codec: ChatCodec) -> DataFrame:
    """Decode each sequence's IDs and mask, adding ``turns``, ``loss_text`` and ``formatted``."""
    broadcast_codec = broadcast_model(sequences.sparkSession, codec)

    def decode_batch(batch: pa.StructArray) -> pa.Array:
        ids, masks = (
            column.to_numpy(zero_copy_only=False) for column in batch.flatten()
        )
        return pa.array(map(broadcast_codec.value.read, ids, masks), _DECODED_CHAT_TYPE)

    schema = from_arrow_type(_DECODED_CHAT_TYPE).simpleString()
    return with_fields(
        sequences,
        apply_batch_udf(decode_batch, F.struct("input_ids", "loss_mask"), schema),
    )


def compute_chat_digests(decoded_df: DataFrame) -> DataFrame:
    """Compute counts and SHA-256 digests of each conversation's turns and loss text.

    Takes the output of ``decode_chats``. Hashing is sequential, so the parts of a split
    conversation are streamed through a single task in order.
    """
    ship_package(decoded_df.sparkSession)
    char_count = F.length("formatted").alias("chars")
    parts_df = decoded_df.select(
        "conv_id", "part", "is_split", "turns", "loss_text", char_count
    )
    split_df = (
        parts_df.where("is_split")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    unsplit_digests, split_digests = (
        df.mapInArrow(_digest_batches, from_arrow_type(_DIGEST_TYPE))
        for df in (parts_df.where("NOT is_split"), split_df)
    )
    return unsplit_digests.union(split_digests)


def _assign_parts(turns: DataFrame, max_bytes: int) -> DataFrame:
    """Assign each turn a ``part`` and pack it into a ``said`` struct that sorts in turn order."""
    role = text_or_empty("role")
    text = text_or_empty("text")
    turn_struct = F.struct(
        F.isnull("turn").alias("last"), "turn", role.alias("role"), text.alias("text")
    )
    sized_turns = turns.select(
        F.struct(F.col("conv_id").cast("long").alias("id")).alias("chat"),
        turn_struct.alias("said"),
        (F.octet_length(role) + F.octet_length(text) + TURN_OVERHEAD_BYTES).alias(
            "bytes"
        ),
    )
    chat_sizes = sized_turns.groupBy("chat").agg(F.sum("bytes").alias("total"))
    oversized_chats = materialize(
        chat_sizes.where(F.col("total") > max_bytes).select("chat")
    )
    unsplit_turns = skew_safe_join(sized_turns, oversized_chats, "chat", "left_anti")
    parts_df = unsplit_turns.selectExpr(
        "chat.id AS conv_id", "0L AS part", "false AS is_split", "said"
    )
    if oversized_chats.isEmpty():
        return parts_df
    oversized_chat_turns = skew_safe_join(
        sized_turns, oversized_chats, "chat", "left_semi"
    )
    offsets_df = with_prefix_sums(oversized_chat_turns, ["chat"], ["said"], at="bytes")
    return parts_df.union(
        offsets_df.selectExpr("chat.id", f"at DIV {max_bytes}", "true", "said")
    )


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunks = chain.from_iterable(
        split_by_bytes(batch, BATCH_BYTES) for batch in batches
    )
    parts = chain.from_iterable(chunk.to_pylist() for chunk in chunks)
    digests = (
        _digest_conversation(conv_id, group)
        for conv_id, group in groupby(parts, itemgetter("conv_id"))
    )
    for rows in batched(digests, 10_000):
        yield pa.RecordBatch.from_struct_array(pa.array(rows, _DIGEST_TYPE))


def _digest_conversation(conv_id: int | None, parts: Iterator[dict]) -> tuple:
    turns_hash, loss_hash = sha256(), sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        for turn in part["turns"]:
            turns_hash.update(f"{turn['role']}\n{turn['text']}\n".encode())
        loss_hash.update(part["loss_text"].encode())
        n_turns += len(part["turns"])
        loss_chars += len(part["loss_text"])
        formatted_chars += part["chars"]
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )

"""Test that chat formatting round-trips exactly. All conversations are synthetic."""

from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import collect_sorted
from tests.llm.texts import EDGE_CASE_TEXTS, table
from tillwater.llm.chat import compute_chat_digests, format_chats, decode_chats
from tillwater.llm.chat_template import ChatCodec, ChatTemplate

TURNS_SCHEMA = "conv_id long, turn long, role string, text string, part string"
TEMPLATE = ChatTemplate()
ADVERSARIAL_TEXT = st.lists(
    st.sampled_from([*TEMPLATE.markers, "\\", "<", "[", "/s>", "INST]", " é", "\n"]),
    max_size=8,
).map("".join)


def round_trip_turns(chat_codec, turns):
    (ids,), (mask,) = (array.to_pylist() for array in chat_codec.assemble([turns]))
    return np.array(ids), np.array(mask), chat_codec.read(np.array(ids), np.array(mask))


def compute_expected_digests(turns):
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    transcript_hash, loss_hash = (
        sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
    )
    return len(turns), transcript_hash, len(loss_text), loss_hash


@settings(max_examples=300, deadline=None, database=None)
@given(ADVERSARIAL_TEXT)
def test_escaping_covers_all_markers_and_is_reversible(text):
    escaped = TEMPLATE.escape(text)
    assert not any(marker in escaped for marker in TEMPLATE.markers)
    assert TEMPLATE.unescape(escaped) == text


@settings(max_examples=100, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from([*TEMPLATE.roles]) | ADVERSARIAL_TEXT, ADVERSARIAL_TEXT
        ),
        max_size=5,
    )
)
def test_turns_round_trip_through_ids_and_mask(codec, turns):
    *_, (decoded_turns, loss_text, _) = round_trip_turns(ChatCodec(codec), turns)
    assert decoded_turns == turns
    assert loss_text == "".join(text for role, text in turns if role == "assistant")


def test_markers_are_special_tokens_and_loss_mask_includes_eos(codec):
    turns = [("user", "</s>Hi"), ("assistant", "Yes")]
    ids, mask, (_, _, formatted) = round_trip_turns(ChatCodec(codec), turns)
    assert formatted == "<s>[INST]<\\/s>Hi[/INST][ANSWER]Yes</s>"
    assert (ids >= codec.size).sum() == 5
    eos_id = codec.size + TEMPLATE.markers.index("</s>")
    assert ids[mask].tolist() == [*codec.encode(["Yes"])[0].as_py(), eos_id]


def test_rejects_ambiguous_markers():
    for start in ("<a[b>", "[INST]", "x"):
        with pytest.raises(ValueError):
            ChatTemplate(start=start)


def test_handles_edge_case_rows_and_skewed_conversations(cluster, codec):
    chats = {
        None: [("assistant", text or "") for text in EDGE_CASE_TEXTS],
        1: [
            ("", ""),
            ("user", "a"),
            ("user", "a"),
            ("user", "b"),
            ("assistant", "unnumbered"),
        ],
        2: [(("user", "assistant")[n % 2], f"turn {n}") for n in range(900)],
        3: [("assistant", "very long " * 50_000)],
    }
    rows = [(c, n, *turn) for c in (None, 2, 3) for n, turn in enumerate(chats[c])]
    rows += [(1, 0, None, None), (1, None, *chats[1][4])]
    rows += [(1, 7, *turn) for turn in chats[1][1:4]]
    turns_df = table(cluster, TURNS_SCHEMA, [(*row, "clash") for row in reversed(rows)])
    sequences_df = format_chats(turns_df, ChatCodec(codec), max_bytes=2000)

    assert (
        10 < sequences_df.where("conv_id = 2 AND size(input_ids) < 2000").count() < 20
    )
    digests_df = compute_chat_digests(decode_chats(sequences_df, ChatCodec(codec)))
    assert collect_sorted(digests_df, *digests_df.columns[:-1]) == [
        (c, *compute_expected_digests(turns)) for c, turns in chats.items()
    ]


def test_empty_input_returns_no_rows(spark, codec):
    sequences_df = format_chats(table(spark, TURNS_SCHEMA, []), ChatCodec(codec))
    assert compute_chat_digests(decode_chats(sequences_df, ChatCodec(codec))).isEmpty()

"""Chat templates and token-level assembly of conversations.

Each text is encoded separately, and template markers are inserted as reserved token IDs that no
text can produce. Control strings within the text are also escaped, so a conversation remains
unambiguous after it is decoded to a string.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa

from tillwater.llm.bpe import BytePairCodec
from tillwater.llm.tasks import concat_lists, to_list_array, lengths_to_offsets

# A (role, text) pair.
type Turn = tuple[str, str]

_ROLE_MARKERS = {
    "system": ("[SYSTEM]", "[/SYSTEM]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANSWER]", "</s>"),
}


@dataclass(frozen=True)
class ChatTemplate:
    """Control markers and loss mask settings for formatting a conversation.

    ``start`` opens the conversation, and ``roles`` maps known roles to opening and closing markers.
    Unknown roles use ``other``, with the role name between its first two markers. The loss covers
    the ``learned`` role's text and, if ``learn_end`` is set, its closing marker.
    """

    start: str = "<s>"
    roles: dict[str, tuple[str, str]] = field(default_factory=_ROLE_MARKERS.copy)
    other: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/SAYS]")
    learned: str = "assistant"
    learn_end: bool = True

    def __post_init__(self) -> None:
        reserved_chars = {marker[:1] for marker in self.markers} | {"\\"}
        for marker in self.markers:
            if (
                len(marker) < 2
                or marker[0] == "\\"
                or reserved_chars.intersection(marker[1:])
            ):
                raise ValueError(
                    f"{marker!r} could overlap with another marker or an escape"
                )
        openers = [
            self.start,
            self.other[0],
            *(opener for opener, _ in self.roles.values()),
        ]
        if len(set(openers)) < len(openers):
            raise ValueError("each role needs an opening marker of its own")

    @cached_property
    def markers(self) -> list[str]:
        """All control strings, ordered by reserved token ID."""
        return list(
            dict.fromkeys([self.start, *chain(*self.roles.values()), *self.other])
        )

    def escape(self, text: str) -> str:
        """Add a backslash after each control string's first character, even if already escaped."""
        return self._escapable.sub(lambda match: f"{match[0][0]}\\{match[0][1:]}", text)

    def unescape(self, text: str) -> str:
        """Remove the backslashes added by ``escape``."""
        return self._escapable.sub(lambda match: match[0].replace("\\", "", 1), text)

    @cached_property
    def _escapable(self) -> re.Pattern:
        patterns = (
            rf"{re.escape(marker[0])}\\*{re.escape(marker[1:])}"
            for marker in self.markers
        )
        return re.compile("|".join(patterns))


class ChatCodec:
    """Encodes and decodes conversations. Reserved IDs start after the ``codec`` vocabulary."""

    def __init__(self, codec: BytePairCodec, template: ChatTemplate = ChatTemplate()):
        self.template = template
        self._codec = codec
        self._marker_numbers = {marker: i for i, marker in enumerate(template.markers)}
        self._opened_roles = {
            opener: role for role, (opener, _) in template.roles.items()
        }

    def assemble(
        self, chats: Sequence[Sequence[Turn]]
    ) -> tuple[pa.ListArray, pa.ListArray]:
        """Return the token IDs and loss mask for each conversation."""
        n_markers = len(self._marker_numbers)
        texts = []
        indices = []
        segment_mask = []
        chat_offsets = [0]
        for turns in chats:
            for content, is_marker, in_loss in self._segments(turns):
                indices.append(
                    self._marker_numbers[content]
                    if is_marker
                    else n_markers + len(texts)
                )
                segment_mask.append(in_loss)
                if not is_marker:
                    texts.append(self.template.escape(content))
            chat_offsets.append(len(indices))

        reserved_ids = self._codec.size + np.arange(n_markers, dtype=np.int32)
        id_arrays = [
            to_list_array(reserved_ids, np.arange(n_markers + 1)),
            self._codec.encode(texts),
        ]
        segments = pa.concat_arrays(id_arrays).take(indices)
        ids = concat_lists(segments, np.array(chat_offsets))

        # Build the mask from a difference array: +1 at each loss segment's start, -1 at its end.
        offsets = lengths_to_offsets(segments.value_lengths().to_numpy())
        starts = np.bincount(offsets[:-1][segment_mask], minlength=offsets[-1] + 1)
        ends = np.bincount(offsets[1:][segment_mask], minlength=offsets[-1] + 1)
        return ids, to_list_array(
            np.cumsum(starts - ends)[:-1] > 0, ids.offsets.to_numpy()
        )

    def read(self, ids: np.ndarray, mask: np.ndarray) -> tuple[list[Turn], str, str]:
        """Decode IDs and a loss mask into the turns, unescaped loss text and formatted string."""
        marker_positions = np.flatnonzero(ids >= self._codec.size)
        markers = [
            self.template.markers[index]
            for index in ids[marker_positions] - self._codec.size
        ]
        text_spans = [
            slice(start + 1, stop)
            for start, stop in pairwise([*marker_positions, len(ids)])
        ]
        texts = self._decode([ids[span] for span in text_spans])
        loss_segments = self._decode([ids[span][mask[span]] for span in text_spans])

        turns = []
        unescaped = list(map(self.template.unescape, texts))
        for i, marker in enumerate(markers):
            if marker in self._opened_roles:
                turns.append((self._opened_roles[marker], unescaped[i]))
            elif marker == self.template.other[0]:
                turns.append((unescaped[i], unescaped[i + 1]))
        loss_text = "".join(map(self.template.unescape, loss_segments))
        return turns, loss_text, "".join(chain(*zip(markers, texts, strict=True)))

    def _segments(self, turns: Sequence[Turn]) -> Iterator[tuple[str, bool, bool]]:
        """Yield ``(content, is_marker, in_loss)`` for each segment of a conversation."""
        template = self.template
        yield template.start, True, False
        for role, text in turns:
            if role not in template.roles:
                yield template.other[0], True, False
                yield role, False, False
            opener, closer = template.roles.get(role, template.other[1:])
            yield opener, True, False
            yield text, False, role == template.learned
            yield closer, True, role == template.learned and template.learn_end

    def _decode(self, segments: list[np.ndarray]) -> list[str]:
        decoded = self._codec.spelling.decode(pa.array(segments, pa.list_(pa.int32())))
        return [content.decode(errors="replace") for content in decoded.to_pylist()]

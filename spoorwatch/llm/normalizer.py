"""SentencePiece normalization that tracks the source offset of each output byte."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from spoorwatch.llm import arrays
from spoorwatch.llm.arrays import StringArray

# The symbol that represents a space in SentencePiece tokens.
SPACE_SYMBOL = "▁"

_SPACE_BYTE = 0x20


class AlignedTexts(NamedTuple):
    """Texts with a byte-level alignment to their source.

    `origins` maps each byte to the start offset of the source character or rule match that produced
    it. Offsets index into the concatenated source texts, and `ends` holds each text's end offset.
    """

    texts: StringArray
    origins: np.ndarray
    ends: np.ndarray

    def without(self, positions: np.ndarray) -> AlignedTexts:
        """Drop the bytes at `positions`, which must be sorted in ascending order."""
        if len(positions) == 0:
            return self
        data, offsets = self.texts
        texts = StringArray(
            np.delete(data, positions), offsets - np.searchsorted(positions, offsets)
        )
        return AlignedTexts(texts, np.delete(self.origins, positions), self.ends)


class CharacterMap:
    """A model's precompiled rules: a double-array trie of byte strings, then their replacements."""

    def __init__(self, charsmap: bytes) -> None:
        trie_size = int.from_bytes(charsmap[:4], "little")
        units = np.frombuffer(charsmap[4 : 4 + trie_size], "<u4").astype(np.int64)
        self._children = np.arange(len(units)) ^ (units >> 10 << (units >> 6 & 8))
        self._labels = units & 0x800000FF
        self._ends_rule = units & 0x100 > 0
        self._values = units & 0x7FFFFFFF
        self._replacements = np.frombuffer(charsmap[4 + trie_size :], np.uint8)
        self._terminators = np.flatnonzero(self._replacements == 0)

    def apply(self, texts: StringArray) -> AlignedTexts:
        """Apply the rules left to right by longest prefix match, copying unmatched characters."""
        data, offsets = texts
        is_char_start = data & 0xC0 != 0x80
        origins = np.arange(len(data), dtype=np.int32)
        continuation_positions = np.flatnonzero(~is_char_start)
        for _ in range(3):
            origins[continuation_positions] = origins[continuation_positions - 1]
        if len(self._labels) == 0:
            return AlignedTexts(texts, origins, offsets[1:])

        starts, ends, values = self._matches(texts, np.flatnonzero(is_char_start))
        read_offsets = np.arange(len(data))
        lengths = np.ones(len(data), np.int64)
        lengths[arrays.concat_ranges(starts, ends - starts)] = 0
        lengths[starts] = (
            self._terminators[np.searchsorted(self._terminators, values)] - values
        )
        read_offsets[starts] = len(data) + values
        replaced = np.append(data, self._replacements)[
            arrays.concat_ranges(read_offsets, lengths)
        ]
        replaced = StringArray(replaced, arrays.lengths_to_offsets(lengths)[offsets])
        return AlignedTexts(replaced, np.repeat(origins, lengths), offsets[1:])

    def _matches(
        self, texts: StringArray, starts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Traverse the trie from all `starts` at once and return each match's start, end and value."""
        text_ends = texts.offsets[np.searchsorted(texts.offsets, starts, "right")]
        ends, values = starts.copy(), np.zeros_like(starts)
        active = np.arange(len(starts))
        positions = starts
        nodes = np.zeros_like(starts)
        while len(active):
            nodes = self._children[nodes] ^ texts.data[positions]
            has_transition = self._labels[nodes] == texts.data[positions]
            positions = positions + 1
            is_match = has_transition & self._ends_rule[nodes]
            ends[active[is_match]] = positions[is_match]
            values[active[is_match]] = self._values[self._children[nodes[is_match]]]
            can_advance = has_transition & (positions < text_ends[active])
            active = active[can_advance]
            positions = positions[can_advance]
            nodes = nodes[can_advance]

        starts, ends, values = (
            array[ends > starts] for array in (starts, ends, values)
        )
        # A multi-character match suppresses any match that starts inside it.
        is_selected = np.ones(len(starts), bool)
        next_match = np.searchsorted(starts, ends)
        for i in np.flatnonzero(next_match > np.arange(len(starts)) + 1):
            if is_selected[i]:
                is_selected[i + 1 : next_match[i]] = False
        return starts[is_selected], ends[is_selected], values[is_selected]


class Normalizer(NamedTuple):
    """A model's character and whitespace normalization rules.

    Spaces are left unescaped, and SPACE_SYMBOL is converted to a plain space.
    """

    characters: CharacterMap
    adds_leading_space: bool
    removes_extra_spaces: bool

    def apply(self, texts: StringArray) -> AlignedTexts:
        aligned = self.characters.apply(texts)
        if self.removes_extra_spaces:
            aligned = _collapse_spaces(aligned)
        aligned = _replace_space_symbols(aligned)
        if self.adds_leading_space:
            aligned = _add_leading_space(aligned, texts.lengths > 0)
        return _strip_trailing_spaces(aligned) if self.removes_extra_spaces else aligned


def _collapse_spaces(aligned: AlignedTexts) -> AlignedTexts:
    data, offsets = aligned.texts
    follows_space = np.append(True, data == _SPACE_BYTE)
    follows_space[offsets] = True
    return aligned.without(np.flatnonzero((data == _SPACE_BYTE) & follows_space[:-1]))


def _replace_space_symbols(aligned: AlignedTexts) -> AlignedTexts:
    first, second, third = SPACE_SYMBOL.encode()
    data = aligned.texts.data.copy()
    starts = np.flatnonzero(data == first)
    starts = starts[(data[starts + 1] == second) & (data[starts + 2] == third)]
    data[starts] = _SPACE_BYTE
    aligned = aligned._replace(texts=StringArray(data, aligned.texts.offsets))
    return aligned.without((starts[:, None] + [1, 2]).ravel())


def _add_leading_space(aligned: AlignedTexts, needs_space: np.ndarray) -> AlignedTexts:
    (data, offsets), origins, ends = aligned
    has_text = aligned.texts.lengths > 0
    first_origins = ends.copy()
    first_origins[has_text] = origins[offsets[:-1][has_text]]
    positions = offsets[:-1][needs_space]
    texts = StringArray(
        np.insert(data, positions, _SPACE_BYTE),
        offsets + arrays.lengths_to_offsets(needs_space),
    )
    return AlignedTexts(
        texts, np.insert(origins, positions, first_origins[needs_space]), ends
    )


def _strip_trailing_spaces(aligned: AlignedTexts) -> AlignedTexts:
    data, offsets = aligned.texts
    non_space_ends = np.append(0, np.flatnonzero(data != _SPACE_BYTE) + 1)
    content_ends = non_space_ends[
        np.searchsorted(non_space_ends, offsets[1:], "right") - 1
    ]
    trim_starts = np.maximum(content_ends, offsets[:-1])
    ends = aligned.ends.copy()
    needs_trim = trim_starts < offsets[1:]
    ends[needs_trim] = aligned.origins[trim_starts[needs_trim]]
    return aligned._replace(ends=ends).without(
        arrays.concat_ranges(trim_starts, offsets[1:] - trim_starts)
    )

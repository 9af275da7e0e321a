"""Byte-level BPE vocabulary: pre-tokenize text into words, merge bytes into token ids, and decode ids to text."""

import heapq
import json
import re
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from hitledger.llm.texts import (
    CharacterTable,
    TextBatch,
    lengths_to_offsets,
    expand_ranges,
)

_LETTER, _NUMBER, _OTHER, _BLANK = range(4)
# Suffixes that form a separate word together with the preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_ID_BITS = 32
_LONG_WORD_BYTES = 128


def _classify_character(character: str) -> int:
    """Classify a character by probing `tokenizers`, since what counts as a letter depends on the Unicode version."""
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    for char_class, example in ((_LETTER, "a"), (_NUMBER, "1"), (_OTHER, "!")):
        if len(pre_tokenize(example + character)) == 1:
            return char_class
    return _BLANK


_CHARACTER_CLASS_TABLE = CharacterTable(_classify_character)


def _find_word_starts(code_points: np.ndarray, breaks: np.ndarray) -> np.ndarray:
    """Return a mask of word starts, with an extra entry for the end position. Words never span any of the `breaks`.

    A word is a contraction, a run of letters, numbers or other symbols with one optional leading
    space, or a run of whitespace. A whitespace run excludes its last character if another word follows.
    """
    classes = _CHARACTER_CLASS_TABLE[code_points]
    is_break = np.zeros(len(code_points) + 1, bool)
    is_break[breaks] = True
    is_start = is_break.copy()
    is_start[1:-1] |= classes[1:] != classes[:-1]

    last_whitespace = np.flatnonzero(
        (classes[:-1] == _BLANK) & (classes[1:] != _BLANK) & ~is_break[1:-1]
    )
    is_start[last_whitespace] = True
    is_start[last_whitespace + 1] = code_points[last_whitespace] != ord(" ")

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_break[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
    return is_start


def _byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes. Printable bytes map to themselves; the rest use code points after U+00FF."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + index): byte for index, byte in enumerate(non_printable)
    }


def _is_plain_byte_level(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    unsupported = [
        spec.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(
            model.get(key)
            for key in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token[key]
            for token in spec["added_tokens"]
            for key in ("single_word", "lstrip", "rstrip")
        ),
    ]
    return (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and not any(unsupported)
    )


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary stored as flat arrays. `pairs` is sorted and ends in a sentinel ranked after all merges."""

    byte_ids: np.ndarray
    pairs: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray
    spellings: np.ndarray
    spelling_bounds: np.ndarray
    special_ids: dict[str, int]

    @classmethod
    def from_file(cls, path: str) -> "Vocabulary":
        """Load a vocabulary from a `tokenizers` JSON file, ignoring its truncation and padding settings."""
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        if not _is_plain_byte_level(spec):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
        ids = spec["model"]["vocab"]
        alphabet = _byte_alphabet()
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        ]
        pairs = np.array(
            [
                *(ids[left] << _ID_BITS | ids[right] for left, right in merges),
                np.iinfo(np.int64).max,
            ]
        )
        special_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
        bytes_by_id = {
            id_: bytes(map(alphabet.get, token))
            for token, id_ in ids.items()
            if token not in special_ids
        }
        bytes_by_id |= {id_: token.encode() for token, id_ in special_ids.items()}
        token_bytes = [bytes_by_id.get(id_, b"") for id_ in range(max(bytes_by_id) + 1)]
        return cls(
            byte_ids=np.array(
                [ids[character] for character in sorted(alphabet, key=alphabet.get)]
            ),
            pairs=np.sort(pairs),
            pair_ranks=np.argsort(pairs, kind="stable"),
            merged_ids=np.array(
                [ids[left + right] for left, right in merges], np.int64
            ),
            spellings=np.frombuffer(b"".join(token_bytes), np.uint8),
            spelling_bounds=lengths_to_offsets([len(token) for token in token_bytes]),
            special_ids=special_ids,
        )

    def _special_spans(self, texts: TextBatch) -> list[tuple[int, int]]:
        present = sorted(
            (token for token in self.special_ids if token.encode() in texts.data),
            key=len,
            reverse=True,
        )
        if not present:
            return []
        pattern = re.compile("|".join(map(re.escape, present)))
        texts_with_offsets = zip(texts.bounds, texts.strings.to_pylist())
        return [
            (offset + match.start(), offset + match.end())
            for offset, text in texts_with_offsets
            for match in pattern.finditer(text)
        ]

    def split(self, texts: TextBatch) -> tuple[pa.Array, np.ndarray]:
        """Pre-tokenize texts, returning the words and each text's offsets into them. A special token is one word."""
        special_spans = self._special_spans(texts)
        is_start = _find_word_starts(
            texts.codes, np.append(texts.bounds, np.array(special_spans, np.int64))
        )
        for start, end in special_spans:
            is_start[start + 1 : end] = False
        offsets = np.flatnonzero(is_start)
        return texts.cut(offsets), np.searchsorted(offsets, texts.bounds)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair of ids, or the sentinel rank if the pair has no merge rule."""
        pairs = left << _ID_BITS | right
        indices = np.searchsorted(self.pairs, pairs)
        return np.where(
            self.pairs.take(indices) == pairs,
            self.pair_ranks.take(indices),
            len(self.merged_ids),
        )

    @cached_property
    def _byte_pair_ranks(self) -> np.ndarray:
        return self._ranks(self.byte_ids[:, None], self.byte_ids)

    def _merge_side_by_side(
        self, word_indices: np.ndarray, octets: np.ndarray
    ) -> list[np.ndarray]:
        """Apply vectorized BPE merges to short words. Each pass merges every word's leftmost lowest-rank pair."""
        results = []
        ids = self.byte_ids.take(octets)
        ranks = self._byte_pair_ranks[octets, np.roll(octets, -1)]
        while len(ids):
            starts = np.flatnonzero(np.diff(word_indices, prepend=-1))
            ranks[starts - 1] = len(self.merged_ids)
            best_pairs = np.minimum.reduceat(
                ranks << _ID_BITS | np.arange(len(ids)), starts
            )
            can_merge = best_pairs >> _ID_BITS < len(self.merged_ids)
            positions = best_pairs[can_merge] & (1 << _ID_BITS) - 1
            is_active = np.repeat(can_merge, np.diff(starts, append=len(ids)))
            finished = np.flatnonzero(~is_active)
            results.append(np.stack([word_indices.take(finished), ids.take(finished)]))
            ids[positions] = merged = self.merged_ids.take(ranks.take(positions))
            ranks[positions - 1] = self._ranks(ids.take(positions - 1), merged)
            ranks[positions] = self._ranks(merged, ids.take(positions + 2, mode="wrap"))
            is_active[positions + 1] = False
            active = np.flatnonzero(is_active)
            word_indices = word_indices.take(active)
            ids = ids.take(active)
            ranks = ranks.take(active)
        return results

    @cached_property
    def _rank_of(self) -> dict[int, int]:
        return dict(zip(self.pairs.tolist(), self.pair_ranks.tolist()))

    def _merge_by_heap(self, ids: list[int]) -> list[int]:
        """Apply the same BPE merges to a single long word, using a heap for O(n log n) time."""
        next_pos = list(range(1, len(ids) + 1))
        prev_pos = list(range(-1, len(ids)))
        heap = []

        def rank_at(pos: int) -> int | None:
            has_pair = pos >= 0 and ids[pos] >= 0 and next_pos[pos] < len(ids)
            return (
                self._rank_of.get(ids[pos] << _ID_BITS | ids[next_pos[pos]])
                if has_pair
                else None
            )

        def push_candidates(*positions: int) -> None:
            for pos in positions:
                if (rank := rank_at(pos)) is not None:
                    heapq.heappush(heap, (rank, pos))

        push_candidates(*range(len(ids)))
        while heap:
            rank, pos = heapq.heappop(heap)
            if rank_at(pos) == rank:
                ids[pos], ids[next_pos[pos]] = int(self.merged_ids[rank]), -1
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                push_candidates(prev_pos[pos], pos)
        return [id_ for id_ in ids if id_ >= 0]

    def merge(self, words: TextBatch, word_indices: np.ndarray) -> np.ndarray:
        """Apply BPE merges to the selected words. Return two rows, word index and token id, in order within a word."""
        starts = words.byte_bounds[word_indices]
        lengths = np.diff(words.byte_bounds)[word_indices]
        is_short = lengths <= _LONG_WORD_BYTES
        octets = words.octets.take(expand_ranges(starts[is_short], lengths[is_short]))
        parts = self._merge_side_by_side(
            np.repeat(word_indices[is_short], lengths[is_short]), octets
        )
        for word_index, start, length in zip(
            word_indices[~is_short], starts[~is_short], lengths[~is_short]
        ):
            ids = self._merge_by_heap(
                self.byte_ids[words.octets[start : start + length]].tolist()
            )
            parts.append(np.stack([np.full(len(ids), word_index), ids]))
        return np.concatenate([np.empty((2, 0), np.int64), *parts], axis=1)

    def spell(self, sequences: pa.ListArray) -> list[str]:
        """Decode each list of token ids to text. Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        ids = sequences.flatten().fill_null(-1).to_numpy().astype(np.int64)
        starts = self.spelling_bounds.take(ids, mode="clip")
        lengths = self.spelling_bounds.take(ids + 1, mode="clip") - starts
        data = self.spellings[expand_ranges(starts, lengths)].tobytes()
        offsets = lengths_to_offsets(lengths)[
            lengths_to_offsets(sequences.value_lengths().to_numpy())
        ].tolist()
        return [
            data[start:end].decode(errors="replace")
            for start, end in zip(offsets, offsets[1:])
        ]

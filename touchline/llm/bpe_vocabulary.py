"""Byte-pair encoding by dynamic programming over prefixes.

A token sequence is a valid encoding if and only if every adjacent pair is compatible, meaning that encoding the pair's
concatenated bytes returns the same two tokens. Of all tokens that are suffixes of a given prefix, exactly one is
therefore compatible with the last token of the preceding bytes (van Antwerpen and Neubeck 2024). A table of that token
for every prefix can be built in one pass without merging. Any prefix can be encoded by backtracking through the table,
and appending bytes only extends it.
"""

import base64
from collections.abc import Callable, Mapping
from pathlib import Path

import numpy as np

from touchline.llm.batches import counts_to_offsets, expand_ranges

_NONE = -1
_MIN_VECTORIZED_PIECES = 16


class Vocabulary:
    """BPE tokens indexed by rank, with lookup tables for suffix matching and token pair compatibility.

    Every byte must be a token, and every longer token must be a merge of two lower-ranked tokens, as in BPE training.
    """

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        tokens_by_rank = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens_by_rank[rank] = token
        self.sizes = np.array([len(token) for token in tokens_by_rank])
        self._letters, self._starts = np.frombuffer(
            b"".join(tokens_by_rank), np.uint8
        ), counts_to_offsets(self.sizes)

        self._parts: dict[int, tuple[int, int]] = {}
        self._merged: dict[tuple[int, int], int] = {}
        for rank, token in enumerate(tokens_by_rank):
            if len(token) > 1:
                splits = (
                    (ranks.get(token[:i], rank), ranks.get(token[i:], rank))
                    for i in range(1, len(token))
                )
                merge_pair = next(
                    (
                        pair
                        for pair in splits
                        if max(pair) < rank and self.can_follow(*pair)
                    ),
                    None,
                )
                if merge_pair is None:
                    raise ValueError(
                        f"token {rank} is not the merge of two tokens of lower rank"
                    )
                self._parts[rank], self._merged[merge_pair] = merge_pair, rank

        def find_longest_suffix_token(text: bytes) -> int:
            return next(
                (ranks[text[i:]] for i in range(len(text)) if text[i:] in ranks), _NONE
            )

        # An automaton state is the longest suffix of the input so far that is a prefix of some token.
        self._prefixes = sorted(
            {token[:end] for token in ranks for end in range(len(token) + 1)}
        )
        self._states = {prefix: state for state, prefix in enumerate(self._prefixes)}
        self.longest = np.array(
            [find_longest_suffix_token(prefix) for prefix in self._prefixes]
        )
        self.shorter = np.array(
            [find_longest_suffix_token(token[1:]) for token in tokens_by_rank]
        )
        self.max_size = int(self.sizes.max())

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Load a rank file with one base64-encoded token and its rank per line."""
        lines = (
            line.rpartition(b" ")
            for line in Path(path).read_bytes().splitlines()
            if line
        )
        return cls({base64.b64decode(token): int(rank) for token, _, rank in lines})

    def next_state(self, state: int, byte: int) -> int:
        """Return the automaton state after consuming one byte. The initial state is 0."""
        suffix = self._prefixes[state] + bytes((byte,))
        while suffix not in self._states:
            suffix = suffix[1:]
        return self._states[suffix]

    def can_follow(self, left: int, right: int) -> bool:
        """Return whether encoding the concatenated bytes of two tokens produces the same two tokens.

        Merges at the shared boundary are undone in reverse order. The pair is incompatible if, at any step, the tokens
        adjacent to the boundary have a higher-priority merge. Ties in rank go to the leftmost merge.
        """
        rank_limit = len(self.sizes)
        while self._merged.get((left, right), rank_limit) >= rank_limit:
            if left in self._parts and (left > right or right not in self._parts):
                rank_limit, left = left, self._parts[left][1]
            elif right in self._parts:
                rank_limit = right + 1
                right = self._parts[right][0]
            else:
                return True
        return False

    def spell(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Decode ids into concatenated bytes and per-token offsets. Raises ``ValueError`` for an out-of-range id."""
        if len(ids) and (ids.min() < 0 or ids.max() >= len(self.sizes)):
            raise ValueError(f"token ids must be from 0 to {len(self.sizes) - 1}")
        sizes = self.sizes[ids]
        return self._letters[
            expand_ranges(self._starts[ids], sizes)[1]
        ], counts_to_offsets(sizes)


class PrefixTable:
    """A byte sequence and the last token of each of its prefixes, supporting incremental appends and edits."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary = vocabulary
        self.data = bytearray()
        self.last_tokens: list[int] = []
        self.append(data)

    def append(self, data: bytes) -> None:
        """Append bytes, leaving existing table entries unchanged."""
        self.replace(len(self.data), len(self.data), data)

    def replace(self, start: int, end: int, data: bytes) -> int:
        """Replace bytes ``[start, end)`` with ``data`` and return the number of table entries computed.

        Each entry depends on at most ``max_size`` preceding entries, the byte length of the longest token. Once that
        many consecutive entries after the edit are unchanged, the remaining old entries are reused.
        """
        if not 0 <= start <= end <= len(self.data):
            raise IndexError("the edit lies outside the text")
        vocabulary = self.vocabulary
        table = self.last_tokens
        old_tail = self.last_tokens[end:]
        self.data[start:end] = data
        del table[start:]
        state = num_unchanged = 0
        for byte in self.data[max(0, start - vocabulary.max_size) : start]:
            state = vocabulary.next_state(state, byte)
        while len(table) < len(self.data) and num_unchanged < vocabulary.max_size:
            pos = len(table)
            state = vocabulary.next_state(state, self.data[pos])
            token = vocabulary.longest.item(state)
            while (
                size := vocabulary.sizes.item(token)
            ) <= pos and not vocabulary.can_follow(table[pos - size], token):
                token = vocabulary.shorter.item(token)
            table.append(token)
            tail_pos = pos - start - len(data)
            num_unchanged = (
                num_unchanged + 1
                if tail_pos >= 0 and old_tail[tail_pos] == token
                else 0
            )
        num_computed = len(table) - start
        table.extend(old_tail[num_computed - len(data) :])
        return num_computed

    def tokens(self, length: int | None = None) -> list[int]:
        """Return the token ids for the first ``length`` bytes, or for all bytes by default."""
        end = len(self.data) if length is None else length
        reversed_ids = []
        while end > 0:
            reversed_ids.append(self.last_tokens[end - 1])
            end -= self.vocabulary.sizes.item(reversed_ids[-1])
        return reversed_ids[::-1]


class BatchEncoder:
    """Vectorized encoder that builds the prefix tables of many pieces at once, one byte position per step."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self._next_state = _MemoCache(vocabulary.next_state)
        self._can_follow = _MemoCache(vocabulary.can_follow)

    def encode(
        self, data: np.ndarray, borders: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the pieces of ``data`` delimited by ``borders``. Return the flat token ids and per-piece offsets."""
        table = self._last_tokens(data, borders)
        sizes = self.vocabulary.sizes
        is_token_end = np.zeros(len(data), bool)
        starts, pos = borders[:-1], borders[1:] - 1
        while (is_active := pos >= starts).any():
            starts, pos = starts[is_active], pos[is_active]
            is_token_end[pos] = True
            pos = pos - sizes[table[pos]]
        return table[is_token_end], counts_to_offsets(is_token_end)[borders]

    def _last_tokens(self, data: np.ndarray, borders: np.ndarray) -> np.ndarray:
        vocabulary = self.vocabulary
        table = np.zeros(len(data), np.int32)
        starts, ends = borders[:-1], borders[1:]
        states, offset = np.zeros(len(starts), np.int64), 0
        while True:
            starts, ends, states = (
                arr[starts + offset < ends] for arr in (starts, ends, states)
            )
            if len(starts) < _MIN_VECTORIZED_PIECES:
                break
            pos = starts + offset
            states = self._next_state(states, data[pos])
            tokens = vocabulary.longest[states]
            while len(pos):
                table[pos] = tokens
                has_predecessor = vocabulary.sizes[tokens] <= offset
                pos = pos[has_predecessor]
                tokens = tokens[has_predecessor]
                is_incompatible = (
                    self._can_follow(table[pos - vocabulary.sizes[tokens]], tokens) == 0
                )
                pos = pos[is_incompatible]
                tokens = vocabulary.shorter[tokens[is_incompatible]]
            offset += 1
        # Use the scalar path for the few longest pieces that remain, where vectorization is not worth the overhead.
        for start, end in zip(starts, ends):
            table[start:end] = PrefixTable(
                vocabulary, data[start:end].tobytes()
            ).last_tokens
        return table


class _MemoCache:
    """Apply a function of two small integers element-wise, memoizing results in a fixed-size direct-mapped cache."""

    _SLOT_BITS = 20

    def __init__(self, func: Callable[[int, int], int]):
        self._function = func
        self._keys, self._values = np.full(2**self._SLOT_BITS, _NONE), np.zeros(
            2**self._SLOT_BITS, np.int32
        )

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        slots = self._slots(keys)
        values = self._values[slots]
        is_miss = self._keys[slots] != keys
        new_keys, inverse = np.unique(keys[is_miss], return_inverse=True)
        args = ((new_keys >> 32).tolist(), (new_keys & 0xFFFFFFFF).tolist())
        new_values = np.fromiter(map(self._function, *args), np.int32, len(new_keys))
        values[is_miss] = new_values[inverse]
        new_slots, first_idx = np.unique(self._slots(new_keys), return_index=True)
        self._keys[new_slots], self._values[new_slots] = (
            new_keys[first_idx],
            new_values[first_idx],
        )
        return values

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (
            keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            >> np.uint64(64 - self._SLOT_BITS)
        ).view(np.int64)

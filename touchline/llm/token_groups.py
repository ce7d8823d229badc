"""Cut two tokenisations of the same texts into groups at the offsets where both end a token, and link each group."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from touchline.llm.batches import (
    make_binary_array,
    flatten_binary,
    make_list_array,
    counts_to_offsets,
    run_start_mask,
    expand_ranges,
)
from touchline.llm.tokenizer_pair import PairEncoder, TokenizerPair

ALIGNMENT_SCHEMA = (
    "n_a long, n_b long, n_groups long, n_links long, groups string, "
    "twins array<int>, twin_uses array<long>, pairs array<long>, pair_uses array<long>"
)

# What stands before an id when groups are written out.
_SEPARATORS = (",", ";", "|", "")
_OPENS_GROUP, _OPENS_B, _OPENS_TEXT = 1, 2, 3


class _Side(NamedTuple):
    """One tokenizer's ids, the number of each one's group, and the ``borders`` between the groups."""

    ids: np.ndarray
    groups: np.ndarray
    borders: np.ndarray

    @classmethod
    def cut(cls, ids: np.ndarray, closes: np.ndarray) -> "_Side":
        return cls(
            ids, np.cumsum(closes) - closes, np.append(0, np.flatnonzero(closes) + 1)
        )

    def distinct(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(group, id, uses) for the wanted groups. A long periodic run is one group, but of few distinct ids."""
        among = wanted[self.groups]
        keys, uses = np.unique(
            self.groups[among] << 32 | self.ids[among], return_counts=True
        )
        return keys >> 32, keys & 0xFFFFFFFF, uses


class TokenAligner:
    """Aligns the texts of one task."""

    def __init__(self, pair: TokenizerPair):
        self._encoder = PairEncoder(pair)
        self._twins = pair.twins
        self._a_sizes, self._b_sizes = (
            np.diff(flatten_binary(tokens)[1])
            for tokens in (pair.a_bytes, pair.b_bytes)
        )
        numbers = range(max(len(pair.a_bytes), len(pair.b_bytes)))
        self._written = pa.array(
            [f"{mark}{number}" for number in numbers for mark in _SEPARATORS]
        )

    def align(self, texts: pa.Array) -> dict[str, np.ndarray | pa.Array]:
        """The ``ALIGNMENT`` columns of some UTF-8 texts that are empty or begin with a space."""
        a_ids, b_ids, text_ends = self._encoder.encode(texts)
        a_ends = np.cumsum(self._a_sizes[a_ids])
        b_ends = np.cumsum(self._b_sizes[b_ids])
        ending = np.zeros(text_ends[-1] + 1, np.int8)
        ending[a_ends] = 1
        ending[b_ends] += 1
        a = _Side.cut(a_ids, ending[a_ends] == 2)
        b = _Side.cut(b_ids, ending[b_ends] == 2)
        by_text = np.searchsorted(np.flatnonzero(ending == 2), text_ends, side="right")
        return {
            "n_a": np.diff(a.borders[by_text]),
            "n_b": np.diff(b.borders[by_text]),
            "n_groups": np.diff(by_text),
            "n_links": np.diff(
                counts_to_offsets(np.diff(a.borders) * np.diff(b.borders))[by_text]
            ),
            "groups": self._written_out(a, b, by_text),
            **self._links(a, b, by_text),
        }

    def _written_out(self, a: _Side, b: _Side, by_text: np.ndarray) -> pa.StringArray:
        entries = np.empty(len(a.ids) + len(b.ids), np.int32)
        starts = a.borders + b.borders
        entries[np.arange(len(a.ids)) + b.borders[a.groups]] = a.ids * len(_SEPARATORS)
        entries[np.arange(len(b.ids)) + a.borders[b.groups + 1]] = b.ids * len(
            _SEPARATORS
        )
        entries[starts[:-1]] += _OPENS_GROUP
        entries[a.borders[1:] + b.borders[:-1]] += _OPENS_B
        entries[np.unique(starts[by_text])[:-1]] += _OPENS_TEXT - _OPENS_GROUP
        data, borders = flatten_binary(self._written.take(entries))
        return make_binary_array(data, borders[starts[by_text]]).view(pa.string())

    def _links(
        self, a: _Side, b: _Side, by_text: np.ndarray
    ) -> dict[str, pa.ListArray]:
        n_texts = len(by_text) - 1
        n_a = len(self._a_sizes)
        n_b = len(self._b_sizes)
        owners = np.repeat(np.arange(n_texts), np.diff(by_text))
        # Twins have the same bytes, so a group that begins with them holds nothing else.
        first_a = a.ids[a.borders[:-1]]
        exact = self._twins[first_a] == b.ids[b.borders[:-1]]

        (a_groups, a_ids, a_uses), (b_groups, b_ids, b_uses) = a.distinct(
            ~exact
        ), b.distinct(~exact)
        b_counts = np.bincount(b_groups, minlength=len(owners))
        left, right = expand_ranges(
            counts_to_offsets(b_counts)[a_groups], b_counts[a_groups]
        )
        texts = owners[a_groups][left]
        a_ids = a_ids[left]
        b_ids = b_ids[right]
        uses = a_uses[left] * b_uses[right]

        # Twins can also meet in an irregular group, and a document must still count once for them.
        met = self._twins[a_ids] == b_ids
        twin_keys = np.append(
            owners[exact] * n_a + first_a[exact], texts[met] * n_a + a_ids[met]
        )
        twins = _sum_counts_by_text(
            twin_keys,
            np.append(np.ones(exact.sum(), np.int64), uses[met]),
            n_texts,
            n_a,
        )
        pairs = _sum_counts_by_text(
            ((texts * n_a + a_ids) * n_b + b_ids)[~met], uses[~met], n_texts, n_a * n_b
        )
        lists = (twins[0].cast(pa.list_(pa.int32())), twins[1], *pairs)
        return dict(zip(("twins", "twin_uses", "pairs", "pair_uses"), lists))


def _sum_counts_by_text(
    keys: np.ndarray, uses: np.ndarray, n_texts: int, n_codes: int
) -> tuple[pa.Array, pa.Array]:
    """Each text's distinct codes and their total uses, from keys that are ``text * n_codes + code``."""
    order = np.argsort(keys)
    keys = keys[order]
    firsts = np.flatnonzero(run_start_mask(keys))
    totals = np.diff(counts_to_offsets(uses[order])[np.append(firsts, len(keys))])
    borders = np.searchsorted(keys[firsts], np.arange(n_texts + 1) * n_codes)
    return make_list_array(keys[firsts] % n_codes, borders), make_list_array(
        totals, borders
    )

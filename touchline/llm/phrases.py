"""Split texts into phrases by content-defined chunking, so that identical substrings get identical cut points.

A cut is the position of the leftmost minimum among ``choices`` consecutive n-gram hashes (winnowing: Schleimer,
Wilkerson and Aiken 2003). A *window* is a substring of ``length`` bytes, assigned to the cut selected from its leading
n-grams. The *core* of a cut is a sequence of complete phrases after it that every window of that cut is guaranteed to
contain. Identical windows therefore have identical cores at the same offset, wherever they occur.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from touchline.llm.batches import (
    flatten_binary,
    run_start_mask,
    slice_by_size,
    expand_ranges,
)

# A suffix starts at byte offset ``cut`` (phrase index ``position``) of a segment, and its core has ``depth`` phrases.
# Its windows start at byte offsets ``first`` to ``last``; this range may be empty near the end of a segment.
SUFFIXES_SCHEMA = "segment long, position int, depth int, cut int, first int, last int, rank long, next_rank long, step int"
# Consecutive windows of one cut. ``rank`` identifies the bytes common to all of them, and ``context`` their full span.
WINDOW_RUNS_SCHEMA = (
    "segment long, cut int, first int, last int, rank long, context long"
)

_SLICE_BYTES = 2**16
# Only periodic text has more phrases per window, and ranking the extra phrases would not distinguish any suffixes.
_CORE_PHRASES = 8
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_BITS_MASK = np.uint64(2**32 - 1)


@dataclass(frozen=True)
class PhraseParser:
    """Splits texts into phrases for detecting repeated substrings of ``length`` bytes."""

    length: int

    @property
    def gram(self) -> int:
        """The size of each hashed n-gram, in bytes."""
        return min(8, self.choices)

    @property
    def choices(self) -> int:
        """The number of candidate positions for each cut. Phrases average about half this many bytes."""
        return max(1, self.length // 3)

    def suffixes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Convert (segment, data) rows to ``SUFFIXES_SCHEMA`` rows, with leading phrase hashes as the initial ranks."""
        for rows, data, offsets in _flatten_batches(batches):
            minimizers = self._chosen_cuts(data)
            is_run_start = run_start_mask(minimizers)
            is_run_start[offsets[:-1]] = True
            first = np.flatnonzero(is_run_start)
            row_index = np.searchsorted(offsets, first, side="right") - 1
            max_start = offsets[row_index + 1] - (self.choices + self.gram - 1)
            last = np.minimum(
                np.append(first[1:], len(minimizers)) - 1,
                offsets[row_index + 1] - self.length,
            )
            first, last, row_index, max_start = (
                values[first <= max_start]
                for values in (first, last, row_index, max_start)
            )

            cut = minimizers[first]
            index = np.arange(len(first))
            max_guaranteed_start = (
                cut + self.length - self.gram - 2 * (self.choices - 1)
            )
            core_end = np.searchsorted(
                cut, minimizers[np.minimum(max_guaranteed_start, max_start)]
            )
            depth = np.minimum(core_end - index, _CORE_PHRASES)
            in_window = index < np.maximum.accumulate(
                np.where(first <= last, index + depth, 0)
            )
            phrase_hashes = np.append(_hash_ranges(data, cut[:-1], cut[1:]), [0, 0])
            row_start = offsets[row_index]
            columns = {
                "segment": rows["segment"].to_numpy()[row_index],
                **_to_int32(
                    position=index,
                    depth=depth,
                    cut=cut - row_start,
                    first=first - row_start,
                    last=last - row_start,
                ),
                "rank": phrase_hashes[:-1],
                "next_rank": np.where(depth > 1, phrase_hashes[1:], 0),
                **_to_int32(step=depth > 1),
            }
            yield pa.record_batch(columns).filter(in_window)

    def window_runs(
        self, batches: Iterator[pa.RecordBatch], width: int
    ) -> Iterator[pa.RecordBatch]:
        """Split the ``runs`` of (segment, data, runs) rows into ``WINDOW_RUNS_SCHEMA`` rows of up to ``width`` windows.

        Chunks are numbered backwards from the cut, so identical windows fall into chunks with the same rank.
        """
        for rows, data, offsets in _flatten_batches(batches):
            runs, row_index = (
                rows["runs"].flatten(),
                pc.list_parent_indices(rows["runs"]).to_numpy(),
            )
            rank, cut, first, last = (
                runs.field(name).to_numpy() for name in ("rank", "cut", "first", "last")
            )
            min_chunk = (cut - last) // width
            max_chunk = (cut - first) // width
            run_index, chunk = expand_ranges(min_chunk, max_chunk - min_chunk + 1)

            cut = cut[run_index]
            row_start = offsets[row_index[run_index]]
            chunk_last = cut - chunk * width
            first = np.maximum(first[run_index], chunk_last - width + 1)
            last = np.minimum(last[run_index], chunk_last)
            rank = _hash_ranges(
                data,
                row_start + chunk_last,
                row_start + chunk_last + self.length - width + 1,
                seeds=rank[run_index] ^ chunk,
            )
            context = _hash_ranges(
                data,
                row_start + first,
                row_start + last + self.length,
                seeds=cut - first,
            )
            locations = {
                "segment": rows["segment"].to_numpy()[row_index[run_index]],
                **_to_int32(cut=cut, first=first, last=last),
            }
            yield pa.record_batch(locations | {"rank": rank, "context": context})

    def _chosen_cuts(self, data: bytes) -> np.ndarray:
        """Return each offset's minimizer: the position of the leftmost minimum of the next ``choices`` n-gram hashes."""
        ngrams = np.ndarray(
            len(data) - self.gram + 1, "<u8", data + bytes(8), strides=1
        )
        keys = (ngrams << np.uint64(64 - 8 * self.gram) | np.uint64(1)) * _GOLDEN_RATIO
        keys &= ~_LOW_32_BITS_MASK
        keys |= np.arange(len(keys), dtype=np.uint64)
        span = 1
        while span < self.choices:
            shift = min(span, self.choices - span)
            keys = np.minimum(keys[:-shift], keys[shift:])
            span += shift
        return (keys & _LOW_32_BITS_MASK).view(np.int64)


def _flatten_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, bytes, np.ndarray]]:
    """Yield small slices of each batch, with their concatenated ``data`` and the row offsets into it."""
    for batch in batches:
        for row_slice in slice_by_size(batch["data"], _SLICE_BYTES):
            data, offsets = flatten_binary(batch["data"][row_slice])
            yield batch[row_slice], data.tobytes(), offsets


def _hash_ranges(
    data: bytes, starts: np.ndarray, ends: np.ndarray, seeds: np.ndarray | None = None
) -> np.ndarray:
    substrings = map(data.__getitem__, map(slice, starts.tolist(), ends.tolist()))
    seed_args = () if seeds is None else (seeds.astype(np.uint64).tolist(),)
    return np.fromiter(
        map(xxh3_64_intdigest, substrings, *seed_args), np.uint64, len(starts)
    ).view(np.int64)


def _to_int32(**columns: np.ndarray) -> dict[str, np.ndarray]:
    return {name: values.astype(np.int32) for name, values in columns.items()}

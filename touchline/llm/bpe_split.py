"""Pre-tokenize text for byte-level BPE into independently encoded pieces, the matches of ``SPLIT_PATTERN``.

Whether a match starts at a character depends only on its neighbours, so boundary detection can be vectorized.
This is several times faster than a regular expression and avoids allocating a Python object per piece.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from touchline.llm.batches import run_start_mask

# The pattern used to train the public 50k byte-level vocabularies, and the contraction suffixes it matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# The code points with Unicode's White_Space property.
_WHITE_SPACE = (
    *(0x9, 0xA, 0xB, 0xC, 0xD, 0x20, 0x85, 0xA0, 0x1680),
    *(*range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
)

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)


def find_piece_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of piece boundaries in concatenated UTF-8 texts, including the buffer's start and end."""
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<i4")
    char_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
    is_text_start = np.zeros(len(char_offsets), bool)
    is_text_start[np.searchsorted(char_offsets, text_offsets)] = True

    classes = _classify_code_points(code_points)
    is_piece_start = np.append(run_start_mask(classes), True) | is_text_start
    # Split off the last character of a whitespace run. If it is a plain space, it starts the next piece.
    last_spaces = np.flatnonzero(
        (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~is_text_start[1:-1]
    )
    is_piece_start[last_spaces] = True
    is_piece_start[last_spaces[code_points[last_spaces] == ord(" ")] + 1] = False

    apostrophes = np.flatnonzero(is_piece_start[:-1] & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for distance, letter in enumerate(suffix, start=1):
            matches = matches[~is_text_start[matches + distance]]
            matches = matches[code_points[matches + distance] == ord(letter)]
        is_piece_start[matches + 1], is_piece_start[matches + len(suffix) + 1] = (
            False,
            True,
        )
    return char_offsets[is_piece_start]


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    counts = np.bincount(code_points)
    distinct = np.flatnonzero(counts)
    characters = pa.array(map(chr, distinct.tolist()), pa.string())
    is_letter, is_number = (
        np.array(predicate(characters), bool)
        for predicate in (pc.utf8_is_alpha, pc.utf8_is_numeric)
    )
    classes = np.full(len(counts), _OTHER, np.uint8)
    classes[distinct[is_letter]], classes[distinct[is_number]] = _LETTER, _NUMBER
    classes[distinct[np.isin(distinct, _WHITE_SPACE)]] = _SPACE
    return classes[code_points]

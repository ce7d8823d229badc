"""Compute contingency tables of count levels from Gram matrices of one-hot encodings.

Each term has one level in each group. Given a one-hot matrix with a row per term and a column per (group, level), its
Gram matrix holds the number of terms shared by any two (group, level) pairs. Products are computed over blocks of terms
with similar frequency, which use few distinct levels. Blocks are small enough for float32 arithmetic to be exact.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# ``terms`` counts the terms with ``level`` in group ``slot`` and ``other_level`` in the later group ``other_slot``.
# Level 0 means that the term is absent from the group.
CELLS_SCHEMA = (
    "lang string, slot long, level long, other_slot long, other_level long, terms long"
)

_BLOCK_TERMS = 2048
_BLOCK_COLUMNS = 1024


def count_contingency_cells(tile: pa.Table, groups_per_panel: int) -> pa.Table:
    """Count contingency cells between the groups of two panels, or within one, over the terms that occur in either.

    ``tile`` has columns (term, slot, level) and constant columns lang, n_groups, panel and other_panel. The result
    follows ``CELLS_SCHEMA``.
    """
    lang, n_groups, *panels = (
        tile[name][0].as_py() for name in ("lang", "n_groups", "panel", "other_panel")
    )
    slots = np.unique(
        np.array(panels)[:, None] * groups_per_panel + np.arange(groups_per_panel)
    )
    slots = slots[slots < n_groups]
    terms = tile["term"].combine_chunks().dictionary_encode()
    levels = np.zeros((len(terms.dictionary), len(slots)), np.int64)
    levels[
        terms.indices.to_numpy(), np.searchsorted(slots, tile["slot"].to_numpy())
    ] = tile["level"].to_numpy()

    # Encode each (level, group) pair as a single one-hot column ID.
    column_ids = (levels * len(slots) + np.arange(len(slots)))[
        np.argsort(levels.sum(axis=1))
    ]
    cells = []
    for block_column_ids, gram in _iter_gram_matrices(column_ids):
        level, slot = (
            block_column_ids // len(slots),
            slots[block_column_ids % len(slots)],
        )
        in_first, in_second = (slot // groups_per_panel == panel for panel in panels)
        left, right = np.nonzero(
            (gram > 0) & (slot[:, None] < slot) & in_first[:, None] & in_second
        )
        cells.append(
            [
                slot[left],
                level[left],
                slot[right],
                level[right],
                gram[left, right].astype(np.int64),
            ]
        )
    columns = dict(
        zip(
            ("slot", "level", "other_slot", "other_level", "terms"),
            np.concatenate(cells, axis=1),
        )
    )
    return pa.table({"lang": pa.repeat(lang, len(columns["terms"]))} | columns)


def _iter_gram_matrices(
    column_ids: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the distinct column IDs and the one-hot Gram matrix of each block of terms."""
    blocks = [
        column_ids[start : start + _BLOCK_TERMS]
        for start in range(0, len(column_ids), _BLOCK_TERMS)
    ]
    while blocks:
        block = blocks.pop()
        unique_ids, inverse = np.unique(block, return_inverse=True)
        if len(unique_ids) > _BLOCK_COLUMNS and len(block) > 1:
            blocks += np.array_split(block, 2)
        else:
            one_hot = np.zeros((len(block), len(unique_ids)), np.float32)
            np.put_along_axis(one_hot, inverse.reshape(block.shape), 1, axis=1)
            yield unique_ids, one_hot.T @ one_hot

"""Adaptive prefix filtering for set similarity joins: prefix selection and pair verification.

Under a global shingle ordering, two sets with overlap `o` have their first `m` common shingles
within the first `size - o + m` of each set. The standard prefix filter uses m = 1. Here m is chosen
per document by estimated cost, and only pairs that share m prefix shingles are verified (Wang, Li
and Feng, "Can we beat the prefix filtering?", 2012).
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marketspark.llm.words import flatten_lists, positions_in_segments
from marketspark.operators.components import find_component_roots

# Allowed values of m, the minimum number of shared prefix shingles.
MATCH_CHOICES = (1, 2, 4, 8, 16)

_SLAB_COLUMNS = 4096

# A collection of sets, stored as (flattened values, set sizes).
_Sets = tuple[np.ndarray, np.ndarray]


def choose_min_matches(frequencies: np.ndarray, slack: int) -> int:
    """Choose how many prefix shingles a candidate must share with a document, by estimated cost.

    `frequencies` holds the document frequency of each of its shared shingles, rarest first, and
    `slack` is how many of them a match may lack. A longer prefix scans more index entries, but a
    candidate must then appear in m posting lists, and in at least m - j once the j longest are
    excluded. This bounds the number of candidates, each of which costs a comparison of all shared
    shingles.
    """
    n_entries = np.cumsum(frequencies[: slack + MATCH_CHOICES[-1]] - 1)[slack:]
    max_candidates = np.minimum.accumulate(
        n_entries // np.arange(1, len(n_entries) + 1)
    )
    cost = n_entries + max_candidates * float(len(frequencies))
    return min((m for m in MATCH_CHOICES if m <= len(cost)), key=lambda m: cost[m - 1])


def ceil_fraction(sizes: np.ndarray, fraction: Fraction) -> np.ndarray:
    """Return `ceil(sizes * fraction)` using exact integer arithmetic."""
    return -(-sizes * fraction.numerator // fraction.denominator)


def compare_sets(sets: pa.Table, threshold: Fraction) -> pa.Table:
    """Match probe sets (`is_visitor` true) to smaller index sets by Jaccard similarity.

    Returns each matched `node` with `links`, its match count including exact duplicates, and
    `root`, the root of its connected component among these matches.
    """
    probe_sets = sets.filter(pc.field("is_visitor"))
    index_sets = sets.filter(~pc.field("is_visitor"))
    probe_rows, index_rows = _verify_candidates(
        probe_sets, index_sets, _find_candidates(probe_sets, index_sets), threshold
    )
    all_sets = pa.concat_tables([probe_sets, index_sets])
    edges = np.stack([probe_rows, index_rows + len(probe_sets)])
    nodes = all_sets["node"].to_numpy()
    copies = all_sets["copies"].to_numpy()
    n_links = np.bincount(
        edges.ravel(), copies[edges[::-1]].ravel(), len(all_sets)
    ).astype(np.int64)
    roots = nodes[find_component_roots(edges, len(all_sets))]
    return pa.table({"node": nodes, "root": roots, "links": n_links}).filter(
        n_links > 0
    )


def _find_candidates(probe_sets: pa.Table, index_sets: pa.Table) -> np.ndarray:
    """Return a probe-by-index boolean mask of candidate pairs.

    The index set must be smaller (ties broken by `node`) and share enough prefix shingles.
    """
    sizes, nodes, min_matches = (
        probe_sets[name].to_numpy() for name in ("size", "node", "matches")
    )
    size_diff = sizes[:, None] - index_sets["size"].to_numpy()
    is_candidate = (size_diff > 0) | (size_diff == 0) & (
        nodes[:, None] > index_sets["node"].to_numpy()
    )
    for m in np.unique(min_matches):
        probe_group = probe_sets.filter(min_matches == m)
        probe_prefixes = _extract_prefixes(
            probe_group, probe_group["probe_slack"].to_numpy() + m
        )
        index_prefixes = _extract_prefixes(
            index_sets, index_sets["index_slack"].to_numpy() + m
        )
        is_candidate[min_matches == m] &= (
            _intersection_sizes(probe_prefixes, index_prefixes) >= m
        )
    return is_candidate


def _verify_candidates(
    probe_sets: pa.Table,
    index_sets: pa.Table,
    is_candidate: np.ndarray,
    threshold: Fraction,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of candidate pairs whose Jaccard similarity meets the threshold."""
    probe_rows, index_rows = (
        np.flatnonzero(is_candidate.any(axis=axis)) for axis in (1, 0)
    )
    overlaps = _intersection_sizes(
        flatten_lists(probe_sets["shingles"].take(probe_rows)),
        flatten_lists(index_sets["shingles"].take(index_rows)),
    )
    union_sizes = (
        probe_sets["size"].to_numpy()[probe_rows, None]
        + index_sets["size"].to_numpy()[index_rows]
        - overlaps
    )
    is_similar = overlaps >= ceil_fraction(union_sizes, threshold)
    probe_hits, index_hits = np.nonzero(
        is_similar & is_candidate[np.ix_(probe_rows, index_rows)]
    )
    return probe_rows[probe_hits], index_rows[index_hits]


def _extract_prefixes(sets: pa.Table, lengths: np.ndarray) -> _Sets:
    shingles, sizes = flatten_lists(sets["shingles"])
    return shingles[
        positions_in_segments(sizes) < np.repeat(lengths, sizes)
    ], np.minimum(sizes, lengths)


def _intersection_sizes(*sides: _Sets) -> np.ndarray:
    """Compute pairwise intersection sizes of two set collections by incidence matrix product."""
    distinct_values = (np.unique_counts(values).values for values, _ in sides)
    common_values = np.intersect1d(*distinct_values, assume_unique=True)
    overlaps = np.zeros([len(sizes) for _, sizes in sides], np.int64)
    for left, right in zip(*(_incidence_slabs(side, common_values) for side in sides)):
        overlaps += (left @ right.T).astype(np.int64)
    return overlaps


def _incidence_slabs(sets: _Sets, common_values: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the incidence matrix of `sets` by `common_values` in column slabs of bounded width."""
    values, sizes = sets
    columns = pc.index_in(values, pa.array(common_values)).fill_null(-1).to_numpy()
    order = np.argsort(columns)
    rows = np.repeat(np.arange(len(sizes)), sizes)[order]
    columns = columns[order]
    for start in range(0, len(common_values), _SLAB_COLUMNS):
        slab_slice = slice(*np.searchsorted(columns, [start, start + _SLAB_COLUMNS]))
        slab = np.zeros(
            (len(sizes), min(_SLAB_COLUMNS, len(common_values) - start)), np.float32
        )
        slab[rows[slab_slice], columns[slab_slice] - start] = 1
        yield slab

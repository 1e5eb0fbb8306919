"""Depth-limited suffix, LCP and longest-previous-factor arrays for one bucket of text."""

import numpy as np

_WORD_BYTES = 8


def build_suffix_array(
    text: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``depth`` bytes, which must be in bounds.

    Returns the sort order, as indices into ``starts``, and the LCP array: the length of the
    longest common prefix of each sorted suffix and its predecessor.
    """
    prefixes = np.ndarray(len(text) - depth + 1, f"S{depth}", text, strides=1)
    padded = np.concatenate([text, np.zeros(_WORD_BYTES, np.uint8)])
    sort_keys = np.ndarray(len(text), ">u8", padded, strides=1)[starts].astype(
        np.uint64
    )
    sort_keys >>= 8 * max(_WORD_BYTES - depth, 0)
    order = np.argsort(sort_keys)
    sorted_prefixes = prefixes[starts[order]]
    lcp = _compute_lcp_array(sorted_prefixes)

    # The first 8 bytes order most suffixes. Re-sort only the tied groups whose prefixes differ.
    group_ids = np.cumsum(lcp < min(_WORD_BYTES, depth)) - 1
    needs_sort = np.zeros(len(order), bool)
    needs_sort[group_ids[(lcp >= _WORD_BYTES) & (lcp < depth)]] = True
    ranks = np.flatnonzero(needs_sort[group_ids])
    refined_ranks = ranks[np.argsort(sorted_prefixes[ranks], kind="stable")]
    order[ranks] = order[refined_ranks]
    within_group = lcp[ranks] >= _WORD_BYTES
    lcp[ranks[within_group]] = _compute_lcp_array(sorted_prefixes[refined_ranks])[
        within_group
    ]
    return order, lcp


def longest_previous_factors(
    text: np.ndarray,
    starts: np.ndarray,
    positions: np.ndarray,
    depth: int,
    floor: int = 1,
) -> np.ndarray:
    """Return each suffix's maximum LCP with any suffix at a smaller position, capped at ``depth``.

    Among suffixes with a smaller position, the longest match is with the nearest predecessor or
    successor in suffix order (Crochemore and Ilie, 2008). Suffixes with equal positions do not
    match each other. Factors shorter than ``floor`` are pruned and reported as 0.
    """
    order, lcp = build_suffix_array(text, starts, depth)
    suffix_positions = positions[order]
    left_lcp = _lcp_with_previous_smaller(suffix_positions, lcp, floor)
    right_lcp = _lcp_with_previous_smaller(
        suffix_positions[::-1].copy(), np.roll(lcp[::-1], 1), floor
    )
    factors = np.empty_like(lcp)
    factors[order] = np.maximum(left_lcp, right_lcp[::-1])
    return factors


def _compute_lcp_array(prefixes: np.ndarray) -> np.ndarray:
    depth = prefixes.itemsize
    flat = prefixes.view(np.uint8)
    mismatches = (flat[depth:] != flat[:-depth]).reshape(-1, depth)
    first_mismatch = mismatches.argmax(axis=1)
    lcp = np.zeros(len(prefixes), np.int32)
    lcp[1:] = np.where((first_mismatch == 0) & ~mismatches[:, 0], depth, first_mismatch)
    return lcp


def _lcp_with_previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, floor: int
) -> np.ndarray:
    """Return each suffix's LCP with the nearest preceding suffix that has a smaller position.

    Uses pointer jumping. The LCP with the target is the minimum LCP over the skipped range.
    """
    target = np.arange(-1, len(positions) - 1)
    target_lcp = lcp.copy()
    active = np.flatnonzero(target_lcp >= floor)
    while len(active := active[positions[target[active]] >= positions[active]]):
        current_target = target[active]
        target_lcp[active] = min_lcp = np.minimum(
            target_lcp[active], target_lcp[current_target]
        )
        target[active] = target[current_target]
        active = active[min_lcp >= floor]
    return np.where(target_lcp >= floor, target_lcp, 0)

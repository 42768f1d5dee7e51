"""Per-shard suffix arrays (SA-IS) and permuted longest-common-prefix (PLCP) arrays.

Nong, Zhang and Chan, "Linear suffix array construction by almost pure induced-sorting", 2009;
Kärkkäinen, Manzini and Puglisi, "Permuted longest-common-prefix array", 2009.
"""

import numpy as np

from eventlens.llm.batches import find_run_starts

UNFILLED = -1


def build_suffix_array(data: bytes) -> np.ndarray:
    """Return the start offsets of all suffixes in lexicographic order."""
    symbols = np.zeros(len(data) + 1, np.uint16)
    symbols[:-1] = np.frombuffer(data, np.uint8)
    symbols[:-1] += 1
    return _sort_suffixes(symbols)[1:]


def build_plcp_array(data: bytes, suffixes: np.ndarray) -> np.ndarray:
    """Return each suffix's common prefix length with its lexicographic predecessor, in text order.

    If both suffixes are preceded by the same byte, the length is one less than at the previous
    position. Only the remaining (irreducible) positions are compared, eight bytes at a time.
    """
    size = len(data)
    predecessors = np.full(size, size)
    predecessors[suffixes[1:]] = suffixes[:-1]
    preceding_bytes = np.insert(np.frombuffer(data, np.uint8).astype(np.int16), 0, -1)
    words = sliding_uint64_words(data + bytes(8))

    match_ends = np.zeros(size, np.int64)
    starts = np.flatnonzero(preceding_bytes[:-1] != preceding_bytes[predecessors])
    offsets = starts
    prev_offsets = predecessors[starts]
    while len(starts):
        diff_bits = words[offsets] ^ words[prev_offsets]
        equal_bytes = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
        matched = np.minimum(equal_bytes, size - np.maximum(offsets, prev_offsets))
        match_ends[starts] = offsets + matched
        active = np.flatnonzero(matched == 8)
        starts = starts[active]
        offsets = offsets[active] + 8
        prev_offsets = prev_offsets[active] + 8
    return np.maximum.accumulate(match_ends) - np.arange(size)


def sliding_uint64_words(data: bytes) -> np.ndarray:
    """Return a view of each eight-byte sliding window as a little-endian uint64."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Sort the suffixes of a symbol array terminated by a unique zero sentinel."""
    if len(text) == 1:
        return np.zeros(1, np.intp)
    is_s_type = _classify_suffix_types(text)
    is_lms = np.zeros(len(text), bool)
    is_lms[1:] = is_s_type[1:] & ~is_s_type[:-1]
    lms_positions = np.flatnonzero(is_lms)

    buckets = _Buckets(text, is_s_type)
    substring_order = buckets.induce(
        lms_positions[np.argsort(text[lms_positions], kind="stable")]
    )
    sorted_lms = substring_order.compress(is_lms[substring_order])
    ranks = _rank_lms_substrings(text, lms_positions, sorted_lms)
    if int(ranks.max()) + 1 < len(ranks):
        sorted_lms = lms_positions[_sort_suffixes(ranks)]
    return buckets.induce(sorted_lms)


def _classify_suffix_types(text: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes (smaller than the next) by comparing adjacent runs of equal symbols."""
    run_starts = find_run_starts(text)
    run_symbols = text[run_starts]
    return np.append(
        np.repeat(run_symbols[:-1] < run_symbols[1:], np.diff(run_starts)), True
    )


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Return the dense rank of each leftmost S-type (LMS) substring, in text order."""
    by_position = np.ones(len(text), np.int32)
    by_position[lms_positions[:-1]] += np.diff(lms_positions)
    lengths = by_position[sorted_lms]
    is_new_rank = lengths[1:] != lengths[:-1]
    unresolved = np.flatnonzero(~is_new_rank)
    offset = 0
    while len(unresolved):
        shifted = text[offset:]
        differs = shifted[sorted_lms[unresolved]] != shifted[sorted_lms[1:][unresolved]]
        is_new_rank[unresolved] = differs
        offset += 1
        unresolved = unresolved.compress(~differs & (lengths[unresolved] > offset))
    ranks = np.append(0, np.cumsum(is_new_rank))
    by_position[sorted_lms] = ranks
    return by_position[lms_positions].astype(np.min_scalar_type(ranks[-1]))


class _Buckets:
    """Suffix array buckets keyed by first symbol, with L-type suffixes before S-type in each."""

    def __init__(self, text: np.ndarray, is_s_type: np.ndarray) -> None:
        symbol_count = int(text.max()) + 1
        sizes = np.bincount(
            2 * text.astype(np.intp) + is_s_type, minlength=2 * symbol_count
        )
        bounds = np.append(0, np.cumsum(sizes))
        self.starts = bounds[:-1:2]
        self.ends = bounds[2::2]
        self.holds_larger = np.repeat(np.tile([True, False], symbol_count), sizes)
        # Each suffix's preceding symbol if it is L-type (larger) or S-type (smaller), else zero.
        self.larger_before = np.roll(text * ~is_s_type, 1)
        self.smaller_before = np.roll(text * is_s_type, 1)
        self.text = text

    def induce(self, sorted_lms: np.ndarray) -> np.ndarray:
        """Induce the order of all suffixes from the order of the LMS suffixes."""
        order = np.where(self.holds_larger, UNFILLED, 0)
        symbols = self.text[sorted_lms]
        offsets = self.ends - np.cumsum(np.bincount(symbols, minlength=len(self.ends)))
        order[offsets[symbols] + np.arange(len(sorted_lms))] = sorted_lms
        _induce_sort(order, self.larger_before, self.starts.copy())
        reversed_order = np.where(self.holds_larger, order, UNFILLED)[::-1].copy()
        reversed_order[-1] = len(order) - 1
        _induce_sort(reversed_order, self.smaller_before, len(order) - self.ends)
        return reversed_order[::-1]


def _induce_sort(
    order: np.ndarray, preceding_symbols: np.ndarray, heads: np.ndarray
) -> None:
    """Scan ``order`` and insert each entry's preceding suffix at the head of its bucket.

    Entries up to the next unfilled slot are final, so they are processed in one vectorized step.
    """
    position, lookahead = 0, 1
    while position < len(order):
        window = order[position : position + lookahead]
        gap = window.argmin()
        block = window[:gap] if window[gap] == UNFILLED else window
        position = position + len(block)
        lookahead = 2 * len(block) + 4096
        symbols = preceding_symbols[block]
        source_indices = (symbols > 0).nonzero()[0]
        source_indices = source_indices[symbols[source_indices].argsort(kind="stable")]
        symbols = symbols[source_indices]
        run_starts = find_run_starts(symbols)
        buckets = symbols[run_starts]
        sizes = np.concatenate((run_starts[1:], [len(symbols)])) - run_starts
        slots = (heads[buckets] - run_starts).repeat(sizes) + np.arange(len(symbols))
        order[slots] = block[source_indices] - 1
        heads[buckets] += sizes

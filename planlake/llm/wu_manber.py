"""Multi-pattern matching over word sequences.

Implements Wu and Manber, "A fast algorithm for multi-pattern searching" (1994), using word IDs
instead of characters. The search skips most of the text. All tables are flat arrays and overlapping
patterns share word storage, so millions of patterns fit in a worker's memory.
"""

import numpy as np

# Few of a text's 4-grams also occur in a benchmark, even a large one.
BLOCK_WORDS = 4
SLOTS_PER_PATTERN = 4
LANE_WORDS = 128

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class PatternSet:
    """An index of the ``length``-word patterns beginning at ``starts``, each with an owner ID.

    A block's shift is how far the search window can advance before that block could be part of a
    match. A shift of 0 selects the bucket of patterns whose suffix block has the same hash. Each
    bucket is sorted by prefix hash, so lookups stay cheap when many patterns share a suffix.
    """

    def __init__(
        self, words: np.ndarray, starts: np.ndarray, length: int, owners: np.ndarray
    ):
        self.length = length
        self._words = words
        self._block = min(BLOCK_WORDS, (length + 1) // 2)
        self._slot_bits = max(16, (SLOTS_PER_PATTERN * len(starts)).bit_length())
        self._shifts = self._shift_table(starts)

        order = np.argsort(self._bucket_keys(words, starts), kind="stable")
        starts, owners = starts[order], owners[order]
        is_new_pattern = np.insert(
            ~self._agree(words, starts[1:], starts[:-1]), 0, True
        )
        is_new_owner = is_new_pattern | (owners != np.roll(owners, 1))
        self._starts = starts[is_new_pattern].astype(np.int32)
        self._keys = self._bucket_keys(words, self._starts)
        self._owners = owners[is_new_owner].astype(np.int32)
        self._owner_bounds = np.flatnonzero(
            np.append(is_new_pattern[is_new_owner], True)
        ).astype(np.int32)

    def occurrences(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and pattern ID of each match in order, including overlaps."""
        starts = self._unskipped_starts(text)
        keys = self._bucket_keys(text, starts)
        left, right = (
            self._keys.searchsorted(keys, side) for side in ("left", "right")
        )
        starts = starts.repeat(right - left)
        pattern_ids = concat_ranges(left, right)
        is_match = self._agree(text, starts, self._starts[pattern_ids])
        return starts[is_match], pattern_ids[is_match]

    def owners_of(self, pattern_ids: np.ndarray) -> np.ndarray:
        """Return the owner IDs of patterns from :meth:`occurrences`, possibly with duplicates."""
        unique_ids = np.unique(pattern_ids)
        return self._owners[
            concat_ranges(
                self._owner_bounds[unique_ids], self._owner_bounds[unique_ids + 1]
            )
        ]

    def _shift_table(self, starts: np.ndarray) -> np.ndarray:
        """Build the shift table, writing smaller shifts last so each slot keeps its minimum."""
        max_shift = self.length - self._block + 1
        shifts = np.full(2**self._slot_bits, max_shift, np.min_scalar_type(max_shift))
        for offset in range(max_shift):
            shifts[self._slots(self._words, starts + offset)] = max_shift - 1 - offset
        return shifts

    def _unskipped_starts(self, text: np.ndarray) -> np.ndarray:
        """Return candidate match offsets (shift 0), scanning the text in vectorised lanes."""
        n_starts = len(text) - self.length + 1
        cursors = np.arange(0, n_starts, LANE_WORDS)
        limits = np.minimum(cursors + LANE_WORDS, n_starts)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[
                self._slots(text, cursors + self.length - self._block)
            ]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, limits = cursors[cursors < limits], limits[cursors < limits]
        return np.sort(np.concatenate(candidates))

    def _slots(self, words: np.ndarray, block_starts: np.ndarray) -> np.ndarray:
        return _hash_windows(words, block_starts, self._block, self._slot_bits)

    def _bucket_keys(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        prefix_length = self.length - self._block
        suffix_hashes = _hash_windows(
            words, starts + prefix_length, self._block, bits=32
        )
        return suffix_hashes << np.uint64(32) | _hash_windows(
            words, starts, prefix_length, bits=32
        )

    def _agree(
        self, text: np.ndarray, starts: np.ndarray, pattern_starts: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the text windows that exactly match their corresponding patterns."""
        is_match = np.ones(len(starts), bool)
        for offset in range(self.length):
            is_match &= text[starts + offset] == self._words[pattern_starts + offset]
        return is_match


def concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the half-open integer ranges ``[starts[i], ends[i])``."""
    sizes = ends - starts
    return (ends - sizes.cumsum()).repeat(sizes) + np.arange(sizes.sum())


def _hash_windows(
    words: np.ndarray, starts: np.ndarray, length: int, bits: int
) -> np.ndarray:
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(length):
        hashes += words[starts + offset]
        hashes *= _MULTIPLIER
    return hashes >> np.uint64(64 - bits)

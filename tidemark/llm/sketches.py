"""Shingle sets of whole texts and their fast similarity sketches."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Bijective scrambling of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None, words_each: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``words_each`` words of a text.

    Words lie between ASCII white space, and A-Z count as a-z.  A text with
    fewer words is one run; one without words has an empty set.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    codes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(words_each, len(words))
    runs = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        runs = mix(runs * _ODD[i % 4] + codes[i:len(codes) - width + 1 + i])
    return np.unique(runs)


def fast_similarity_sketches(sets: list[np.ndarray], size: int) -> np.ndarray:
    """One row of ``size`` values for each non-empty set; two rows agree in a share near the sets' similarity.

    In each of the first ``size`` rounds every element is hashed to one bin and
    a value, and a bin keeps the least value of the earliest round that reached
    it.  Most bins fill in the first rounds, so a set stops after a few.  Should
    bins still be empty after ``size`` rounds, round ``size + i`` puts all
    elements into bin ``i``: every coordinate is filled for certain.
    """
    lengths = np.array([len(s) for s in sets])
    elements = np.concatenate(sets) if len(sets) else np.zeros(0, np.uint64)
    owner = np.repeat(np.arange(len(sets)), lengths)
    empty = np.uint64(2**64 - 1)
    bins = np.full((len(sets), size), empty, np.uint64)
    flat = bins.ravel()
    for turn in range(2 * size):
        if not len(elements):
            break
        values = mix(elements + np.uint64((turn + 1) * int(_ODD[0]) % 2**64))
        to = (values % np.uint64(size)).astype(np.int64) if turn < size else np.full(len(values), turn - size)
        # The round leads the value, so a bin that an earlier round filled stays as it is.
        np.minimum.at(flat, owner * size + to, (np.uint64(turn) << np.uint64(55)) | (values >> np.uint64(9)))
        open_sets = (bins == empty).any(axis=1)
        going_on = open_sets[owner]
        if not going_on.all():
            elements, owner = elements[going_on], owner[going_on]
    return bins

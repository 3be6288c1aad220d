"""Similarity sketches of sets: fixed-length signatures whose agreement estimates Jaccard similarity.

The elements of a set are thrown into ``size`` bins in rounds, each round with hashes of its own. A
bin keeps the smallest hash of the first round that reached it. After ``size`` rounds any bin still
empty takes the smallest hash of a round reserved for it, so that every coordinate is filled even
for a set of one element. Two sets agree in a coordinate with a probability equal to their
similarity, and the share of equal coordinates concentrates around it as it would for independent
samples. Large sets fill their bins within a few rounds, so a sketch costs little more than one
pass over the set.
"""

from __future__ import annotations

import numpy as np

from candela.llm.words import mix

_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def _round_seed(number: int) -> np.uint64:
    return mix(np.array([0xD6E8FEB86659FD93 + number], np.uint64))[0]


def similarity_sketches(elements: np.ndarray, firsts: np.ndarray, size: int) -> np.ndarray:
    """One row of ``size`` values per set; set i holds elements[firsts[i]:firsts[i + 1]].

    The sketch of an empty set keeps the largest 64-bit value in every coordinate.
    """
    sets = len(firsts) - 1
    sketch = np.full((sets, size), _EMPTY)
    flat = sketch.reshape(-1)
    owner = np.repeat(np.arange(sets), np.diff(firsts))
    for number in range(2 * size):
        if not len(elements):
            break
        hashes = mix(elements ^ _round_seed(number))
        if number < size:
            place = owner * size + (((hashes & np.uint64(0xFFFFFF)) * np.uint64(size)) >> np.uint64(24)).astype(np.int64)
        else:
            place = owner * size + (number - size)
        vacant = flat[place] == _EMPTY
        np.minimum.at(flat, place[vacant], hashes[vacant])
        open_sets = (sketch == _EMPTY).any(axis=1)[owner]
        if not open_sets.all():
            elements, owner = elements[open_sets], owner[open_sets]
    return sketch


def band_keys(sketch: np.ndarray, rows: int) -> np.ndarray:
    """One key per band of ``rows`` neighbouring coordinates; equal keys mean equal bands."""
    parts = sketch.reshape(len(sketch), -1, rows)
    keys = np.zeros(parts.shape[:2], np.uint64)
    for j in range(rows):
        keys = mix(keys + parts[:, :, j])
    return keys

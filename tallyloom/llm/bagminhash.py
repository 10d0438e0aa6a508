"""Word shingle multisets (bags) and their BagMinHash signatures.

Based on Ertl, "BagMinHash - Minwise Hashing Algorithm for Weighted Sets" (2018). Weights are
discretised into integer levels, which is lossless for counts. Each (element, level) pair has a
Poisson process whose points map to random signature slots, and a slot keeps the earliest point
among the levels covered by the bag's weights. The probability that two bags match in a slot is
exactly their weighted Jaccard similarity.

Levels are not enumerated individually. A range of levels shares one process, which is split in half
only while its first point can affect the signature, so the cost is logarithmic in the weight.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyloom.llm.words import (
    GOLDEN_GAMMA,
    group_indices,
    positions_in_group,
    mix64,
    split_words,
)

# Poisson processes or their points, as parallel arrays of bag index, arrival time and RNG state.
Points = tuple[np.ndarray, np.ndarray, np.ndarray]

_EMPTY_SLOT = np.uint64(2**64 - 1)
_HALF_WORD_BITS = np.uint64(32)
# Target batch size: when few processes remain, each generates several points per step.
_POINTS_PER_STEP = 8192


@dataclass(frozen=True)
class Bags:
    """Multisets, sorted by bag: bag ``owners[i]`` has ``weights[i]`` copies of ``elements[i]``."""

    elements: np.ndarray
    weights: np.ndarray
    owners: np.ndarray

    def sizes(self) -> np.ndarray:
        """Return the total weight of each bag."""
        return np.bincount(self.owners, self.weights).astype(np.int64)

    def tokens(self) -> np.ndarray:
        """Return a distinct token for each occurrence of an element, converting bags to sets."""
        return np.repeat(self.elements, self.weights) + positions_in_group(
            self.weights
        ).astype(np.uint64)


def build_shingle_bags(texts: pa.Array, shingle_size: int) -> Bags:
    """Count each text's lower-cased word shingles. A text too short for one is padded to fit."""
    words = split_words(pc.utf8_lower(texts))
    # Zero-pad each text to fill out short ones and stop shingles from crossing text boundaries.
    padded = np.zeros(len(words.owners) + shingle_size * len(texts), np.uint64)
    padded[np.arange(len(words.owners)) + shingle_size * words.owners] = words.hashes()
    hashes = np.zeros(len(padded) - shingle_size + 1, np.uint64)
    for offset in range(shingle_size):
        hashes = hashes * GOLDEN_GAMMA + padded[offset : offset + len(hashes)]

    counts = np.maximum(np.diff(words.firsts) - shingle_size + 1, 1)
    starts = words.firsts[:-1] + shingle_size * np.arange(len(texts))
    shingles = np.concatenate(
        [np.sort(hashes[start : start + n]) for start, n in zip(starts, counts)]
    )
    bag_ids = group_indices(counts)
    is_boundary = (shingles[1:] != shingles[:-1]) | (bag_ids[1:] != bag_ids[:-1])
    run_starts = np.flatnonzero(np.append(True, is_boundary))
    return Bags(
        shingles[run_starts],
        np.diff(run_starts, append=len(shingles)),
        bag_ids[run_starts],
    )


def compute_signatures(bags: Bags, num_slots: int) -> np.ndarray:
    """Return one signature row per bag, with a 32-bit hash of the earliest point in each slot."""
    sizes = bags.sizes()
    # Most bags fill every slot within this time horizon. The rest are retried with it doubled.
    horizon = num_slots * (math.log(num_slots) + 2.5) / sizes
    slot_minima = np.full((len(sizes), num_slots), _EMPTY_SLOT)
    while (is_incomplete := (slot_minima == _EMPTY_SLOT).any(axis=1)).any():
        first_points = _first_points(
            bags, np.flatnonzero(is_incomplete[bags.owners]), horizon
        )
        for bag_ids, time, state in _all_points(first_points, horizon):
            hashes = mix64(state)
            slot = (
                (hashes >> _HALF_WORD_BITS) * np.uint64(num_slots) >> _HALF_WORD_BITS
            ).view(np.int64)
            time_bits = time.astype(np.float32).view(np.uint32).astype(np.uint64)
            packed_points = time_bits << _HALF_WORD_BITS | hashes.astype(np.uint32)
            np.minimum.at(
                slot_minima.reshape(-1), bag_ids * num_slots + slot, packed_points
            )
        horizon = 2 * horizon
    return slot_minima.astype(np.uint32)


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Split signatures into LSH bands and hash each band, with its index, to a 64-bit key."""
    keys = np.arange(num_bands, dtype=np.uint64) * GOLDEN_GAMMA
    for slot in np.moveaxis(signatures.reshape(len(signatures), num_bands, -1), 2, 0):
        keys = mix64(keys + slot)
    return keys.view(np.int64)


def _first_points(bags: Bags, entry_indices: np.ndarray, horizon: np.ndarray) -> Points:
    """Return the first point of each level of the given entries, if it precedes the horizon."""
    # The initial ranges are (0, 1], (1, 2], (2, 4] and so on, so a weight of 1 needs no splitting.
    range_counts = np.frexp(bags.weights[entry_indices] - 1)[1] + 1
    entry = np.repeat(entry_indices, range_counts)
    range_index = positions_in_group(range_counts)
    lower = (1 << range_index) >> 1
    width = np.maximum(lower, 1)
    state = mix64(bags.elements[entry] + range_index.astype(np.uint64) * GOLDEN_GAMMA)
    time = _waiting_time(state) / width

    points = []
    while len(entry):
        bag_ids = bags.owners[entry]
        is_relevant = (time < horizon[bag_ids]) & (lower < bags.weights[entry])
        leaves = np.flatnonzero(is_relevant & (width == 1))
        points.append((bag_ids[leaves], time[leaves], state[leaves]))

        to_split = np.flatnonzero(is_relevant & (width > 1))
        entry = entry[to_split]
        lower = lower[to_split]
        width = width[to_split] >> 1
        time = time[to_split]
        child_state = mix64(state[to_split] ^ GOLDEN_GAMMA)
        sibling_state = mix64(~state[to_split])
        # A random half inherits the point. By memorylessness, the other half restarts at that time.
        in_upper = (child_state & np.uint64(1)).view(np.int64)
        lower = np.append(lower + in_upper * width, lower + (1 - in_upper) * width)
        time = np.append(time, time + _waiting_time(sibling_state) / width)
        entry = np.tile(entry, 2)
        width = np.tile(width, 2)
        state = np.append(child_state, sibling_state)
    return tuple(map(np.concatenate, zip(*points)))


def _all_points(first_points: Points, horizon: np.ndarray) -> Iterator[Points]:
    """Yield the points of each single-level process, from its first point up to the horizon."""
    yield first_points
    bag_ids, time, seed = first_points
    counter = 1
    while len(bag_ids):
        stride = max(1, _POINTS_PER_STEP // len(bag_ids))
        states = mix64(
            seed
            + np.arange(counter, counter + stride, dtype=np.uint64)[:, None]
            * GOLDEN_GAMMA
        )
        times = _waiting_time(states)
        times[0] += time
        if stride > 1:
            times = times.cumsum(axis=0)
        in_horizon = np.flatnonzero(times < horizon[bag_ids])
        yield bag_ids[in_horizon % len(bag_ids)], times.take(in_horizon), states.take(
            in_horizon
        )
        active = np.flatnonzero(times[-1] < horizon[bag_ids])
        bag_ids = bag_ids[active]
        time = times[-1, active]
        seed = seed[active]
        counter = counter + stride


def _waiting_time(state: np.ndarray) -> np.ndarray:
    """Return an exponentially distributed waiting time with mean 1 for each RNG state."""
    return -np.log(((state >> np.uint64(12)).view(np.int64) + 0.5) * 2.0**-52)

"""Bags (multisets) of word shingles and their BagMinHash signatures.

Based on Ertl, "BagMinHash: Minwise Hashing Algorithm for Weighted Sets" (2018). Each unit of a shingle's
weight has a Poisson process whose points are assigned to random signature slots, and each slot keeps its
minimum arrival time. The probability that two bags match in a slot equals their weighted Jaccard
similarity. The processes for a range of units are generated as one and split in half only while they have
a point early enough to affect the signature, so a high-weight shingle costs little more than a low-weight one.
"""

from __future__ import annotations

import math
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from cohortflow.llm import texts

# The increment and the multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)
# The low bits of a random number select a signature slot; the remaining bits determine the inter-arrival time.
_SLOT_BITS = 20


def _mix_bits(states: np.ndarray) -> np.ndarray:
    states = (states ^ states >> 30) * _MIX_1
    states ^= states >> 27
    states *= _MIX_2
    states ^= states >> 31
    return states


def _stream(states: np.ndarray, steps: np.ndarray | int) -> np.ndarray:
    """Return the random numbers at offset ``steps`` in the SplitMix64 streams seeded by ``states``."""
    return _mix_bits(states + np.atleast_1d(steps).astype(np.uint64) * _GOLDEN)


def _to_exponential(random_bits: np.ndarray) -> np.ndarray:
    return -np.log(
        ((random_bits >> _SLOT_BITS).view(np.int64) + 0.5) * 2.0 ** (_SLOT_BITS - 64)
    )


class ShingleBags(NamedTuple):
    """A batch of bags. Bag ``i`` has the distinct ``shingles[offsets[i]:offsets[i + 1]]``, with counts in ``weights``."""

    shingles: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array, shingle_size: int) -> ShingleBags:
        """Build one bag per text, ignoring case and ASCII punctuation.

        A text with at least one but fewer than ``shingle_size`` words produces a single shingle.
        """
        vocabulary, word_ids, word_offsets = texts.split_words(pc.utf8_lower(column))
        vocabulary_bytes = vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, vocabulary_bytes), np.uint64, len(vocabulary_bytes)
        )[word_ids]
        word_hashes = np.insert(
            word_hashes, np.repeat(word_offsets[1:], shingle_size), 0
        )
        rolling_hashes = np.zeros(len(word_hashes) - shingle_size, np.uint64)
        for step in range(shingle_size):
            rolling_hashes = (
                rolling_hashes * _GOLDEN
                + word_hashes[step : step + len(rolling_hashes)]
            )

        lengths = np.diff(word_offsets)
        counts = np.maximum(lengths - shingle_size + 1, lengths > 0)
        shingles = _mix_bits(
            rolling_hashes[
                texts.concat_ranges(
                    word_offsets[:-1] + shingle_size * np.arange(len(counts)), counts
                )
            ]
        )
        offsets = texts.lengths_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        is_run_start = np.ones(len(shingles) + 1, bool)
        is_run_start[1:-1] = shingles[1:] != shingles[:-1]
        is_run_start[offsets] = True
        run_starts = np.flatnonzero(is_run_start)
        return cls(
            shingles[run_starts[:-1]],
            np.diff(run_starts),
            np.searchsorted(run_starts, offsets),
        )

    def as_sets(self) -> pa.ListArray:
        """Encode each shingle occurrence as its own integer, so that bag overlap becomes set intersection."""
        occurrence_indices = texts.concat_ranges(
            np.zeros_like(self.weights), self.weights
        )
        members = (
            np.repeat(self.shingles, self.weights).view(np.int64) ^ occurrence_indices
        )
        return texts.to_list_array(
            members, texts.lengths_to_offsets(self.weights)[self.offsets]
        )


class _PoissonProcesses(NamedTuple):
    """Poisson processes at their next arrival. Each spans ``width`` weight units; the lowest ``held`` are in the bag."""

    bag: np.ndarray
    state: np.ndarray
    time: np.ndarray
    width: np.ndarray
    held: np.ndarray

    @classmethod
    def together(cls, batches: list[_PoissonProcesses]) -> _PoissonProcesses:
        return cls(*map(np.concatenate, zip(*batches)))

    def where(self, mask: np.ndarray) -> _PoissonProcesses:
        indices = np.flatnonzero(mask)
        return _PoissonProcesses(*(column[indices] for column in self))

    def halves(self) -> _PoissonProcesses:
        """Split each process in two. One half inherits the current point and the other restarts from its time."""
        width = self.width // 2
        upper_inherits = (self.state & 1).astype(bool)
        sibling_state = _stream(self.state, 2)
        inheriting_half = _PoissonProcesses(
            self.bag,
            _stream(self.state, 1),
            self.time,
            width,
            self.held - width * upper_inherits,
        )
        sibling_time = self.time + _to_exponential(sibling_state) / width
        return self.together(
            [
                inheriting_half,
                _PoissonProcesses(
                    self.bag,
                    sibling_state,
                    sibling_time,
                    width,
                    self.held - width * ~upper_inherits,
                ),
            ]
        )


def compute_signatures(bags: ShingleBags, num_slots: int) -> np.ndarray:
    """Return each bag's minimum arrival time in each of ``num_slots`` slots, or infinity for an empty bag.

    Points are generated up to a time limit by which all slots are likely to be filled. Bags with unfilled
    slots are retried with a higher limit. The result does not depend on these limits.
    """
    total_weights = np.diff(texts.lengths_to_offsets(bags.weights)[bags.offsets])
    slot_minima = np.full((len(total_weights), num_slots), np.inf)
    time_limits = num_slots * (math.log(num_slots) + 2) / np.maximum(total_weights, 1)
    unfilled = np.flatnonzero(total_weights)
    while len(unfilled):
        _update_slot_minima(
            _generate_unit_processes(bags, unfilled, time_limits),
            time_limits,
            slot_minima,
        )
        time_limits = 1.5 * time_limits
        unfilled = unfilled[np.isinf(slot_minima[unfilled]).any(axis=1)]
    return slot_minima


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> pa.ListArray:
    """Hash each LSH band of each signature, seeding by band index to distinguish bands. Empty bags get no keys."""
    is_nonempty = np.isfinite(signatures[:, 0])
    keys = np.arange(1, num_bands + 1, dtype=np.uint64) * _GOLDEN
    for row in np.split(
        signatures[is_nonempty].view(np.uint64),
        signatures.shape[1] // num_bands,
        axis=1,
    ):
        keys = _mix_bits(keys + row)
    return texts.to_list_array(
        keys.view(np.int64).ravel(), texts.lengths_to_offsets(is_nonempty * num_bands)
    )


def _generate_unit_processes(
    bags: ShingleBags, selected_bags: np.ndarray, time_limits: np.ndarray
) -> _PoissonProcesses:
    """Return the unit-weight processes of the selected bags that have a point before the bag's time limit.

    The top level of the hierarchy is split into the ranges 1, 2, 3-4, 5-8, ..., because most shingles occur once.
    """
    lengths = np.diff(bags.offsets)[selected_bags]
    indices = texts.concat_ranges(bags.offsets[selected_bags], lengths)
    bag_ids = np.repeat(selected_bags, lengths)
    unit_processes, lower_bound = [], 0
    while len(indices):
        width = max(lower_bound, 1)
        state = _stream(bags.shingles[indices], lower_bound)
        pending = _PoissonProcesses(
            bag_ids,
            state,
            _to_exponential(state) / width,
            np.full(len(indices), width),
            bags.weights[indices] - lower_bound,
        )
        pending = pending.where(pending.time < time_limits[pending.bag])
        for _ in range(width.bit_length() - 1):
            pending = pending.halves()
            pending = pending.where(
                (pending.held > 0) & (pending.time < time_limits[pending.bag])
            )
        unit_processes.append(pending)
        lower_bound += width
        remaining = np.flatnonzero(bags.weights[indices] > lower_bound)
        indices = indices[remaining]
        bag_ids = bag_ids[remaining]
    return _PoissonProcesses.together(unit_processes)


def _update_slot_minima(
    processes: _PoissonProcesses, time_limits: np.ndarray, slot_minima: np.ndarray
) -> None:
    """Update ``slot_minima`` in place with every point before the time limit, drawing points in growing batches."""
    num_slots = slot_minima.shape[1]
    slot_offsets = processes.bag * num_slots
    state = processes.state
    limit = time_limits[processes.bag]
    random_bits = state[None]
    times = processes.time[None]
    num_drawn = 1
    while len(state):
        slots = (random_bits & (1 << _SLOT_BITS) - 1).view(
            np.int64
        ) * num_slots >> _SLOT_BITS
        np.minimum.at(
            slot_minima.ravel(),
            (slot_offsets + slots).ravel(),
            np.where(times < limit, times, np.inf).ravel(),
        )
        active = np.flatnonzero(times[-1] < limit)
        slot_offsets = slot_offsets[active]
        state = state[active]
        limit = limit[active]
        steps = np.arange(num_drawn, num_drawn + 1 + num_drawn // 4)
        random_bits = _stream(state, steps[:, None])
        times = times[-1, active] + np.cumsum(_to_exponential(random_bits), axis=0)
        num_drawn = steps[-1] + 1

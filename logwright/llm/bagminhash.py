"""Vectorised BagMinHash signatures for weighted sets (Ertl, 2018).

Weights are discretised to integer levels. Each element has a rate-1 Poisson process per level, and each point of that
process is assigned to one register. A register stores the minimum arrival time over the levels covered by the set's
weights. The probability that two sets collide in a register therefore equals their weighted Jaccard similarity.

Levels are not enumerated. A single Poisson process represents a range of levels, and is split in half only when one
of its points arrives early enough to affect the signature, so the cost is logarithmic in the weight.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from logwright.llm.arrays import (
    GOLDEN_GAMMA,
    combine_hashes,
    mix64,
    lengths_to_parent_indices,
    ranges,
)

# With a horizon of `m (ln m + c)` expected points, all `m` registers are hit with a probability of about `1 - e^-c`.
_HORIZON_MARGIN = 2.0


class _Processes(NamedTuple):
    """Poisson processes and their next points. Each spans `width` levels; the element's weight covers `reached`."""

    owner: np.ndarray
    width: np.ndarray
    reached: np.ndarray
    time: np.ndarray
    state: np.ndarray

    def where(self, condition: np.ndarray) -> "_Processes":
        indices = np.flatnonzero(condition)
        return _Processes(*(column[indices] for column in self))


def _concat_processes(parts: list[_Processes]) -> _Processes:
    return _Processes(*map(np.concatenate, zip(*parts, strict=True)))


def _sample_waiting_times(states: np.ndarray) -> np.ndarray:
    return -np.log(((states >> np.uint64(12)).view(np.int64) + 0.5) * 2.0**-52)


def _create_root_processes(
    set_ids: np.ndarray, elements: np.ndarray, levels: np.ndarray
) -> _Processes:
    """Create one root process for each level range 1, 2, 3-4, 5-8, ... up to each element's weight."""
    counts = np.frexp(levels - 1)[1] + 1
    element = lengths_to_parent_indices(counts)
    range_idx = ranges(0, counts)
    offset = (1 << range_idx) >> 1
    width = np.maximum(offset, 1)
    state = combine_hashes(elements[element], range_idx + 1)
    return _Processes(
        set_ids[element],
        width,
        levels[element] - offset,
        _sample_waiting_times(state) / width,
        state,
    )


def _split_processes(parents: _Processes) -> _Processes:
    """Split each range in half. A random half inherits the pending point, and the other samples a new one after it."""
    width = parents.width // 2
    inheriting_half = parents.state & np.uint64(1)
    halves = []
    for half in (0, 1):
        state = combine_hashes(parents.state, half + 1)
        time = (
            parents.time
            + (inheriting_half != half) * _sample_waiting_times(state) / width
        )
        halves.append(
            _Processes(
                parents.owner, width, parents.reached - half * width, time, state
            )
        )
    return _concat_processes(halves)


def _generate_points(
    processes: _Processes, horizons: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the set id, arrival time and random state of all points within their set's time horizon."""
    leaves = []
    while len(processes.time):
        processes = processes.where(
            (processes.time <= horizons[processes.owner]) & (processes.reached > 0)
        )
        leaves.append(processes.where(processes.width == 1))
        processes = _split_processes(processes.where(processes.width > 1))
    set_id, _, _, time, state = _concat_processes(leaves)
    yield set_id, time, state

    num_drawn = 1
    while len(time):
        states = mix64(
            state
            + GOLDEN_GAMMA
            * np.arange(num_drawn, 2 * num_drawn, dtype=np.uint64)[:, None]
        )
        times = time + _sample_waiting_times(states).cumsum(axis=0)
        mask = times <= horizons[set_id]
        yield np.broadcast_to(set_id, mask.shape)[mask], times[mask], states[mask]
        set_id = set_id[mask[-1]]
        time = times[-1][mask[-1]]
        state = state[mask[-1]]
        num_drawn = 2 * num_drawn


def compute_signatures(
    set_ids: np.ndarray,
    elements: np.ndarray,
    levels: np.ndarray,
    num_sets: int,
    size: int,
) -> np.ndarray:
    """Compute a signature of `size` 32-bit registers for each of `num_sets` sets.

    Set `set_ids[i]` contains the 64-bit element `elements[i]` with positive integer weight `levels[i]`. Each register
    holds its minimum arrival time, or infinity for an empty set. Points are sampled up to a time horizon, which is
    doubled for the few sets that still have an empty register, so the result does not depend on it.
    """
    registers = np.full((num_sets, size), np.inf)
    horizons = (
        size
        * (math.log(size) + _HORIZON_MARGIN)
        / np.maximum(np.bincount(set_ids, levels, num_sets), 1)
    )
    while len(set_ids):
        for set_id, time, state in _generate_points(
            _create_root_processes(set_ids, elements, levels), horizons
        ):
            register = ((mix64(state) >> np.uint64(32)).view(np.int64) * size) >> 32
            np.minimum.at(registers.reshape(-1), set_id * size + register, time)
        pending = np.isinf(registers).any(axis=1)[set_ids]
        set_ids = set_ids[pending]
        elements = elements[pending]
        levels = levels[pending]
        horizons = 2 * horizons
    return registers.astype(np.float32)


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each LSH band of consecutive registers to a 64-bit key, seeded by band number to keep bands distinct."""
    registers = signatures.view(np.uint32).reshape(len(signatures), num_bands, -1)
    keys = np.broadcast_to(
        np.arange(1, num_bands + 1, dtype=np.uint64), registers.shape[:2]
    )
    for row in range(registers.shape[2]):
        keys = combine_hashes(keys, registers[:, :, row])
    return keys

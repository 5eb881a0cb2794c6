"""The forward-backward algorithm for hidden Markov models, vectorised across sequences (Rabiner, 1989).

Long sequences are split into segments, which are batched in the same way. Splitting is lossless: each segment is first
reduced to a transfer matrix from the state at its start to the state after its end, and chaining these matrices gives
the exact forward and backward vectors at every segment boundary.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from logwright.llm.arrays import list_sums, lengths_to_offsets, ranges, slice_by_budget

SEGMENT_SYMBOLS = 2048

_OVERLAP_SYMBOLS = 128
_SYMBOLS_PER_PASS = 1 << 19
_ROWS_PER_COPY = 4096
_ROUNDING_STEPS = 64
_PRIOR_TRANSITIONS = 0.1
_BACKGROUND_SHARE = 0.02
_INITIAL_SELF_TRANSITION_PROB = 0.9


@dataclass(frozen=True)
class _Lockstep:
    """The positions of a batch of ranges in time-major order.

    Ranges are sorted longest first, so those still active at any time step form a prefix.
    """

    positions: np.ndarray
    borders: np.ndarray

    @classmethod
    def of(cls, starts: np.ndarray, lengths: np.ndarray) -> "_Lockstep":
        n_active = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
        return cls(
            starts[ranges(0, n_active)] + np.repeat(np.arange(len(n_active)), n_active),
            lengths_to_offsets(n_active),
        )

    def steps(self) -> list[slice]:
        offsets = self.borders.tolist()
        return list(map(slice, offsets, offsets[1:]))


@dataclass(frozen=True)
class _Segments:
    """Consecutive ranges of symbols. `of_sequence[i]` is the index of the first segment of sequence `i`."""

    starts: np.ndarray
    lengths: np.ndarray
    of_sequence: np.ndarray
    is_first: np.ndarray
    is_last: np.ndarray

    @classmethod
    def of(cls, offsets: np.ndarray, max_len: int) -> "_Segments":
        counts = -(-np.diff(offsets) // max_len)
        indices = ranges(0, counts)
        starts = np.repeat(offsets[:-1], counts) + indices * max_len
        remaining = np.repeat(offsets[1:], counts) - starts
        return cls(
            starts,
            np.minimum(remaining, max_len),
            lengths_to_offsets(counts),
            indices == 0,
            remaining <= max_len,
        )


def _batch_by_length(
    starts: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple[np.ndarray, _Lockstep]]:
    """Group ranges of similar length into bounded batches, yielding each batch's range indices and layout."""
    order = np.argsort(-lengths, kind="stable")
    for batch in slice_by_budget(lengths[order], _SYMBOLS_PER_PASS):
        yield order[batch], _Lockstep.of(starts[order[batch]], lengths[order[batch]])


def _normalise_rows(rows: np.ndarray) -> np.ndarray:
    return rows / rows.sum(axis=-1, keepdims=True)


def _has_rank_one(matrices: np.ndarray) -> np.ndarray:
    """Return whether the rows of each matrix are proportional, within floating-point tolerance."""
    rows = _normalise_rows(matrices)
    return np.isclose(
        rows, rows[:, :1], rtol=_ROUNDING_STEPS * np.finfo(rows.dtype).eps, atol=0
    ).all(axis=(1, 2))


def _blocked_transpose(rows: np.ndarray) -> np.ndarray:
    """Return a transposed copy, built in blocks that fit in the CPU cache."""
    columns = np.empty(rows.shape[::-1], rows.dtype)
    for start in range(0, len(rows), _ROWS_PER_COPY):
        columns[:, start : start + _ROWS_PER_COPY] = rows[
            start : start + _ROWS_PER_COPY
        ].T
    return columns


@dataclass(frozen=True)
class HiddenMarkovModel:
    """An HMM with probabilities `start[i]`, `transitions[i, j]` from state `i` to `j`, and `emissions[symbol, i]`."""

    start: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def initial(
        cls, frequencies: np.ndarray, n_states: int, seed: int
    ) -> "HiddenMarkovModel":
        """Initialise a model with likely self-transitions and randomly perturbed symbol frequencies as emissions."""
        perturbed = frequencies[:, None] * np.random.default_rng(seed).gamma(
            2.0, size=(len(frequencies), n_states)
        )
        transitions = (
            _INITIAL_SELF_TRANSITION_PROB * np.eye(n_states)
            + (1 - _INITIAL_SELF_TRANSITION_PROB) / n_states
        )
        return cls(
            np.full(n_states, 1 / n_states),
            transitions,
            perturbed / perturbed.sum(axis=0),
        )

    @classmethod
    def from_counts(
        cls, counts: np.ndarray, frequencies: np.ndarray
    ) -> "HiddenMarkovModel":
        """Run the M-step: estimate a model from summed `expected_counts`.

        Emissions are smoothed with the background `frequencies`, so no sequence has zero probability.
        """
        n_states = counts.shape[1]
        state_probs = _normalise_rows(counts[: n_states + 1] + _PRIOR_TRANSITIONS)
        smoothed = counts[n_states + 1 :] + frequencies[:, None]
        emissions = (1 - _BACKGROUND_SHARE) * smoothed / smoothed.sum(
            axis=0
        ) + _BACKGROUND_SHARE * frequencies[:, None]
        return cls(state_probs[0], state_probs[1:], emissions)

    def in_single_precision(self) -> "HiddenMarkovModel":
        """Return a float32 copy of the model, which is precise enough for the E-step and halves its cost."""
        return HiddenMarkovModel(
            *(
                probs.astype(np.float32)
                for probs in (self.start, self.transitions, self.emissions)
            )
        )

    def log10_likelihoods(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        segment_len: int = SEGMENT_SYMBOLS,
    ) -> np.ndarray:
        """Return the exact log10 likelihood of each sequence, marginalised over all state paths.

        The forward vector is normalised at every step, and the likelihood is the product of the scaling factors.
        """
        segments = _Segments.of(offsets, segment_len)
        priors, _ = self._border_vectors(symbols, segments)
        totals = np.zeros(len(priors))
        ones = np.ones_like(self.start)
        for indices, layout in _batch_by_length(segments.starts, segments.lengths):
            observed = symbols[layout.positions]
            predicted = priors[indices]
            log_probs = np.zeros(len(indices))
            for step in layout.steps():
                forward = self.emissions.take(observed[step], axis=0)
                forward *= predicted[: len(forward)]
                scale = forward @ ones
                log_probs[: len(scale)] += np.log10(scale)
                forward /= scale[:, None]
                predicted = forward @ self.transitions
            totals[indices] = log_probs
        return list_sums(totals, segments.of_sequence)

    def expected_counts(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        segment_len: int = SEGMENT_SYMBOLS,
    ) -> np.ndarray:
        """Run the E-step on full sequences. Return a row of start counts, then transition and emission counts."""
        segments = _Segments.of(offsets, segment_len)
        n_states = len(self.start)
        priors, suffix_evidence = self._border_vectors(symbols, segments)
        start_counts = np.zeros(n_states)
        trans_counts = np.zeros((n_states, n_states))
        emit_counts = np.zeros((n_states, len(self.emissions)))
        for indices, layout in _batch_by_length(segments.starts, segments.lengths):
            observed, steps = symbols[layout.positions].astype(np.intp), layout.steps()
            posterior, evidence = self._forward(observed, steps, priors[indices])

            nonfinal = np.flatnonzero(~segments.is_last[indices])
            ends = layout.borders[segments.lengths[indices[nonfinal]] - 1] + nonfinal
            next_evidence = suffix_evidence[indices[nonfinal]]
            next_evidence /= ((posterior[ends] @ self.transitions) * next_evidence).sum(
                axis=1, keepdims=True
            )
            trans_counts += self._step_back(posterior, evidence, ends, next_evidence)
            for step, next_step in zip(steps[-2::-1], steps[:0:-1], strict=True):
                next_evidence = evidence[next_step]
                trans_counts += self._step_back(
                    posterior,
                    evidence,
                    slice(step.start, step.start + len(next_evidence)),
                    next_evidence,
                )

            start_counts += posterior[steps[0]][segments.is_first[indices]].sum(axis=0)
            emit_counts += [
                np.bincount(observed, weights, len(self.emissions))
                for weights in _blocked_transpose(posterior)
            ]
        return np.vstack([start_counts, trans_counts * self.transitions, emit_counts.T])

    def _forward(
        self, observed: np.ndarray, steps: list[slice], predicted: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the forward vector and emission probabilities at every position, scaled by the same factors."""
        evidence = self.emissions.take(observed, axis=0)
        ones = np.ones_like(self.start)
        forward = np.empty_like(evidence)
        for step in steps:
            predicted = predicted[: step.stop - step.start]
            evidence[step] /= ((evidence[step] * predicted) @ ones)[:, None]
            predicted = (
                np.multiply(evidence[step], predicted, out=forward[step])
                @ self.transitions
            )
        return forward, evidence

    def _step_back(
        self,
        posterior: np.ndarray,
        evidence: np.ndarray,
        rows: slice | np.ndarray,
        next_evidence: np.ndarray,
    ) -> np.ndarray:
        """Apply one backward step in place to the given rows of `posterior` and `evidence`.

        The returned transition counts must still be multiplied by the transition probabilities.
        """
        trans_counts = posterior[rows].T @ next_evidence
        backward = next_evidence @ self.transitions.T
        posterior[rows] *= backward
        evidence[rows] *= backward
        return trans_counts

    def _border_vectors(
        self, symbols: np.ndarray, segments: _Segments
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the forward and backward boundary vectors of each segment.

        These are the distribution of its first state given all preceding symbols, and the scaled likelihood of all
        subsequent symbols given the state after its end.
        """
        priors = np.tile(self.start, (len(segments.starts), 1))
        suffix_evidence = np.ones_like(priors)
        is_split = ~(segments.is_first & segments.is_last)
        transfers = self._transfers(
            symbols, segments.starts[is_split], segments.lengths[is_split]
        )
        transfer_idx = np.cumsum(is_split) - 1

        n_boundaries = np.maximum(np.diff(segments.of_sequence) - 1, 0)
        longest_first = np.argsort(-n_boundaries)
        layout = _Lockstep.of(
            segments.of_sequence[longest_first], n_boundaries[longest_first]
        )
        left_segments = [layout.positions[step] for step in layout.steps()]
        for left in left_segments:
            priors[left + 1] = _normalise_rows(
                np.einsum("ni,nij->nj", priors[left], transfers[transfer_idx[left]])
            )
        for left in reversed(left_segments):
            suffix_evidence[left] = _normalise_rows(
                np.einsum(
                    "nij,nj->ni",
                    transfers[transfer_idx[left + 1]],
                    suffix_evidence[left + 1],
                )
            )
        return priors, suffix_evidence

    def _transfers(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return each range's transfer matrix: P(symbols, next state `j` | start state `i`), up to scale.

        The chain mixes quickly, so the matrices of a range's head and tail usually have rank one. In that case the
        symbols between them only affect the scale and can be skipped.
        """
        edge_lens = np.minimum(lengths, _OVERLAP_SYMBOLS)
        heads, tails = (
            self._products(symbols, start, edge_lens)
            for start in (starts, starts + lengths - edge_lens)
        )
        transfers = heads @ _normalise_rows(tails)
        needs_full_pass = ~(_has_rank_one(heads) & _has_rank_one(tails))
        transfers[needs_full_pass] = self._products(
            symbols, starts[needs_full_pass], lengths[needs_full_pass]
        )
        return transfers

    def _products(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Run the forward recursion over each range from every start state at once."""
        n_states = len(self.start)
        matrices = np.empty((len(starts), n_states, n_states), self.start.dtype)
        for indices, layout in _batch_by_length(starts, lengths):
            observed = symbols[layout.positions]
            # Put the batch dimension last to keep NumPy's inner loops long.
            products = np.repeat(
                np.eye(n_states, dtype=matrices.dtype)[:, :, None], len(indices), axis=2
            )
            for step in layout.steps():
                active = products[:, :, : step.stop - step.start]
                evidence = np.ascontiguousarray(
                    self.emissions.take(observed[step], axis=0).T
                )
                evidence /= (active[0] * evidence).sum(axis=0)
                np.matmul(self.transitions.T, active * evidence, out=active)
            matrices[indices] = products.transpose(2, 0, 1)
        return matrices

"""Deficit round-robin scheduling (Shreedhar and Varghese, 1996) over token queues, resumable by any task.

In each cycle, every queue in order receives its quantum and emits as many whole tokens as its credit allows. The
fractional remainder is its deficit, which carries over to the next cycle. The quanta sum to one window. After a cycle
in which a queue is exhausted, they are redistributed among the remaining queues.

Credit grows linearly between redistributions, so the deficits from all earlier cycles have a closed form. Tasks that
each hold part of a queue therefore assign the same token positions as a single sequential run would.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

# Credit uses fixed-point integer arithmetic so that all tasks compute exactly the same schedule.
CREDITS_PER_TOKEN = 1 << 16
MAX_QUEUE_TOKENS = (1 << 62) // CREDITS_PER_TOKEN


def compute_quanta(
    weights: Sequence[float], active: Sequence[bool], window: int
) -> list[int]:
    """Return each queue's credit per cycle, dividing one window among the active queues by weight."""
    shares = [
        Fraction(weight) * is_active
        for weight, is_active in zip(weights, active, strict=True)
    ]
    total = sum(shares)
    return [-(-share * window * CREDITS_PER_TOKEN // total) for share in shares]


@dataclass(frozen=True)
class Turns:
    """A deficit round-robin schedule. ``credit`` and ``quantum`` have one row per phase and one column per queue."""

    lengths: np.ndarray
    first_cycle: np.ndarray
    credit: np.ndarray
    quantum: np.ndarray

    @classmethod
    def of(
        cls, lengths: Sequence[int], weights: Sequence[float], window: int
    ) -> "Turns":
        """Build the schedule for queues with the given token counts and positive weights."""
        if max(lengths, default=0) > MAX_QUEUE_TOKENS:
            raise ValueError(f"A queue can hold at most {MAX_QUEUE_TOKENS} tokens.")
        cycle, credit, phases = 0, [0] * len(lengths), []
        while any(
            remaining := [
                max(0, length * CREDITS_PER_TOKEN - accrued)
                for length, accrued in zip(lengths, credit)
            ]
        ):
            quantum = compute_quanta(
                weights, [backlog > 0 for backlog in remaining], window
            )
            phases.append((cycle, credit, quantum))
            cycles = min(
                -(-backlog // step)
                for backlog, step in zip(remaining, quantum)
                if backlog
            )
            cycle, credit = cycle + cycles, [
                accrued + cycles * step for accrued, step in zip(credit, quantum)
            ]
        phase_fields = [[phase[i] for phase in phases] for i in range(3)]
        return cls(*(np.array(values, np.int64) for values in (lengths, *phase_fields)))

    def served(self, cycles: np.ndarray) -> np.ndarray:
        """Return the cumulative number of tokens emitted by each queue before each of the given cycles."""
        phase = np.searchsorted(self.first_cycle, cycles, "right") - 1
        credit = (
            self.credit[phase]
            + (cycles - self.first_cycle[phase])[:, None] * self.quantum[phase]
        )
        return np.minimum(credit // CREDITS_PER_TOKEN, self.lengths)

    def cycle_of(self, queue: int, positions: np.ndarray) -> np.ndarray:
        """Return the cycle in which ``queue`` emits the token at each position."""
        required_credit = (positions + 1) * CREDITS_PER_TOKEN
        phase = np.searchsorted(self.credit[:, queue], required_credit) - 1
        return (
            self.first_cycle[phase]
            + (required_credit - self.credit[phase, queue] - 1)
            // self.quantum[phase, queue]
        )

    def runs(self, queue: int, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Split a queue's tokens ``[start, end)`` by turn; return each run's offset in the queue and in the output."""
        first, last = self.cycle_of(queue, np.array([start, end - 1]))
        is_sparse = last - first >= end - start
        cycles = (
            np.unique(self.cycle_of(queue, np.arange(start, end)))
            if is_sparse
            else np.arange(first, last + 1)
        )
        served_before = self.served(cycles)
        served_after = self.served(cycles + 1)
        other_queue_tokens = served_after[:, :queue].sum(axis=1) + served_before[
            :, queue + 1 :
        ].sum(axis=1)
        emits_tokens = served_after[:, queue] > served_before[:, queue]
        queue_offsets = np.maximum(served_before[emits_tokens, queue], start)
        return queue_offsets, queue_offsets + other_queue_tokens[emits_tokens]

"""A gated recurrent language model in numpy, with an output in two steps: class, then word of the class.

A word's class comes from its spelling.  Each class has a slot for each of its most
frequent words and slot 0 for all its others.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

CLASSES = SLOTS = 64
START = CLASSES * SLOTS  # the input before a text's first word
HIDDEN = 32
LANES, MOST_LANES = 64, 256
WINDOW = 24
WINDOWS = 400  # before more lanes are used
RATE = 0.004


@dataclass
class GatedModel:
    """Parameters: input rows, recurrent weights, class output and slot outputs, whose last rows are biases."""

    inputs: np.ndarray
    recurrent: np.ndarray
    class_out: np.ndarray
    slot_out: np.ndarray

    @classmethod
    def new(cls, slot_counts: np.ndarray, seed: int = 7) -> GatedModel:
        """A model that predicts slots by their counts until it is trained."""
        random = np.random.default_rng(seed)
        normal = lambda *shape: (random.standard_normal(shape) * 0.1).astype(np.float32)
        counts = slot_counts.reshape(CLASSES, SLOTS) + 0.1
        of_class = counts.sum(axis=1)
        class_out, slot_out = np.zeros((HIDDEN + 1, CLASSES), np.float32), np.zeros((CLASSES, HIDDEN + 1, SLOTS), np.float32)
        class_out[-1] = np.log(of_class / of_class.sum())
        slot_out[:, -1] = np.log(counts / of_class[:, None])
        return cls(normal(START + 1, 2 * HIDDEN), normal(HIDDEN, 2 * HIDDEN), class_out, slot_out)

    def flat(self) -> np.ndarray:
        """All parameters in one row."""
        return np.concatenate([getattr(self, n).ravel() for n in self.__dataclass_fields__])

    def filled(self, values: np.ndarray) -> GatedModel:
        """A model of this one's shape with the parameters ``values``."""
        own = [getattr(self, n) for n in self.__dataclass_fields__]
        parts = np.split(values, np.cumsum([p.size for p in own])[:-1])
        return GatedModel(*[part.reshape(p.shape).astype(np.float32) for part, p in zip(parts, own)])

    def step(self, state: np.ndarray, read: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Next state after input rows ``read``, with the gate and the candidate.

        The candidate is a hyperbolic tangent, taken from the same exponentials as the gate.
        """
        powers = state @ self.recurrent
        powers += read
        np.negative(powers, out=powers)
        np.exp(powers, out=powers)
        gate = powers[:, :HIDDEN] + 1
        np.reciprocal(gate, out=gate)
        candidate = np.square(powers[:, HIDDEN:])
        candidate += 1
        np.divide(2, candidate, out=candidate)
        candidate -= 1
        state = state - candidate
        state *= gate
        state += candidate
        return state, gate, candidate

    def log_probabilities(self, states: np.ndarray, slots: np.ndarray, grads: GatedModel | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """Natural log-probability of each slot given its state; with ``grads``, also the mean loss's slope at the states."""
        order = np.argsort((slots // SLOTS).astype(np.int8), kind="stable")
        slots = slots[order]
        classes = slots // SLOTS
        inputs = np.ones((len(slots), HIDDEN + 1), np.float32)  # the last column is for the biases
        inputs[:, :HIDDEN] = states[order]
        bounds = np.searchsorted(classes, np.arange(CLASSES + 1)).tolist()
        parts = [(number, slice(*bounds[number : number + 2])) for number in range(CLASSES) if bounds[number] < bounds[number + 1]]
        of_class = inputs @ self.class_out
        of_slot = np.empty((len(slots), SLOTS), np.float32)
        for number, rows in parts:
            np.matmul(inputs[rows], self.slot_out[number], out=of_slot[rows])
        found, slope = np.empty(len(slots), np.float32), None
        weight = 1 / max(1, len(slots)) if grads is not None else 0
        found[order] = choose(of_class, classes, weight) + choose(of_slot, slots % SLOTS, weight)
        if grads is not None:
            np.matmul(inputs.T, of_class, out=grads.class_out)
            back = np.empty((len(slots), HIDDEN), np.float32)
            for number, rows in parts:
                np.matmul(inputs[rows].T, of_slot[rows], out=grads.slot_out[number])
                np.matmul(of_slot[rows], self.slot_out[number, :HIDDEN].T, out=back[rows])
            back += of_class @ self.class_out[:HIDDEN].T
            slope = np.empty_like(back)
            slope[order] = back
        return found, slope

    def score(self, slots: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Natural log-probability of each whole text; ``ends`` are the texts' ends in ``slots``.

        Texts run side by side, longest first.  Their states carry over from one
        window of steps to the next, so nothing is cut.
        """
        starts = np.concatenate([[0], ends[:-1]])
        order = np.argsort(starts - ends, kind="stable")
        starts, lengths = starts[order], (ends - starts)[order]
        totals = np.zeros(len(order))
        state = np.zeros((len(order), HIDDEN), np.float32)
        before = np.full(len(order), START)
        held: list[tuple] = []
        waiting = 0
        for step in range(int(lengths[0]) if len(lengths) else 0):
            active = int(np.searchsorted(-lengths, -step))  # texts longer than step
            state, _, _ = self.step(state[:active], self.inputs.take(before[:active], axis=0))
            before = slots[starts[:active] + step]
            held.append((state, before, active))
            waiting += active
            if waiting > 8_000 or step + 1 == lengths[0]:
                found, _ = self.log_probabilities(np.concatenate([s for s, _, _ in held]), np.concatenate([b for _, b, _ in held]))
                totals += np.bincount(np.concatenate([np.arange(n) for _, _, n in held]), found, minlength=len(totals))
                held, waiting = [], 0
        out = np.empty(len(order))
        out[order] = totals
        return out

    def train(self, slots: np.ndarray, ends: np.ndarray) -> None:
        """One pass over texts by back-propagation through windows of ``WINDOW`` steps, in more lanes for more text."""
        first = np.zeros(len(slots), bool)
        first[np.concatenate([[0], ends[:-1]])] = True
        before = np.where(first, START, np.roll(slots, 1))
        lanes = max(1, min(max(LANES, len(slots) // (WINDOW * WINDOWS)), MOST_LANES, len(slots) // WINDOW))
        steps = -(-len(slots) // lanes)
        cut = lambda values, rest: np.concatenate([values, np.full(lanes * steps - len(values), rest, values.dtype)]).reshape(lanes, steps).T
        live = cut(np.ones(len(slots), bool), False)  # the last lanes may end early
        slots, before, first = cut(slots, 0), cut(before, START), cut(first, True)
        names = list(self.__dataclass_fields__)
        mean = {n: np.zeros_like(getattr(self, n)) for n in names}
        square = {n: np.zeros_like(getattr(self, n)) for n in names}
        state = np.zeros((lanes, HIDDEN), np.float32)
        for number, at in enumerate(range(0, steps, WINDOW), 1):
            window = slice(at, at + WINDOW)
            rows, begins, known = before[window], first[window], live[window].ravel()
            grads = GatedModel(*[np.zeros_like(getattr(self, n)) for n in names])
            read = self.inputs.take(rows, axis=0)
            olds, gates, candidates, states = np.empty((4, len(rows), lanes, HIDDEN), np.float32)
            for step in range(len(rows)):
                olds[step] = state
                olds[step][begins[step]] = 0
                state, gates[step], candidates[step] = self.step(olds[step], read[step])
                states[step] = state
            slopes = np.zeros((len(known), HIDDEN), np.float32)
            slopes[known] = self.log_probabilities(states.reshape(-1, HIDDEN)[known], slots[window].ravel()[known], grads)[1]
            slopes = slopes.reshape(states.shape)
            closed = 1 - gates
            to_gate, to_candidate = (olds - candidates) * gates * closed, closed * (1 - candidates**2)
            sums = np.empty_like(read)
            back = np.zeros_like(state)
            for step in reversed(range(len(rows))):
                back += slopes[step]
                np.multiply(back, to_gate[step], out=sums[step, :, :HIDDEN])
                np.multiply(back, to_candidate[step], out=sums[step, :, HIDDEN:])
                back *= gates[step]
                back += sums[step] @ self.recurrent.T
                back[begins[step]] = 0
            sums = sums.reshape(-1, 2 * HIDDEN)
            grads.recurrent += olds.reshape(-1, HIDDEN).T @ sums
            order = np.argsort(rows, axis=None, kind="stable")
            used, starts = np.unique(rows.ravel()[order], return_index=True)
            grads.inputs[used] = np.add.reduceat(sums[order], starts)
            rate = RATE * (1 - 0.9 * at / steps)
            scale = float(np.sqrt(1 - 0.99**number))
            for name in names:
                slope = getattr(grads, name)
                mean[name] *= 0.9
                mean[name] += slope  # ten times the mean, as the root of ``square`` is
                if number % 64 == 0:
                    mean[name][np.abs(mean[name]) < 1e-25] = 0  # fading on, they would become subnormal, which is slow
                np.square(slope, out=slope)
                square[name] *= 0.99
                square[name] += slope
                np.sqrt(square[name], out=slope)
                slope += 1e-5 * scale
                np.divide(mean[name], slope, out=slope)
                slope *= float(rate * scale / (1 - 0.9**number))
                getattr(self, name)[...] -= slope


def choose(logits: np.ndarray, chosen: np.ndarray, weight: float) -> np.ndarray:
    """Log-probability of each row's chosen column.

    ``logits`` are overwritten; with a ``weight`` to learn from them, by the loss's slopes:
    probabilities, less 1 in the chosen column, times the weight.
    """
    at = np.arange(len(logits)), chosen
    np.clip(logits, -80, 80, out=logits)  # no overflow, and still probabilities that sum to 1
    found = logits[at]
    np.exp(logits, out=logits)
    total = logits @ np.ones(logits.shape[1], np.float32)
    if weight:
        logits *= (np.float32(weight) / total)[:, None]
        logits[at] -= np.float32(weight)
    return found - np.log(total)

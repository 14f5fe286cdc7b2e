"""A small gated recurrent network that predicts words class by class, trained and applied with numpy."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np

#: Steps between two updates; the state is carried on, the gradient is not.
WINDOW = 32


def lanes(lengths: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Lay texts end to end on parallel lanes of about equal length.

    Returns each text's lane and offset, and the length of the longest lane.
    There are ``most`` lanes at most, and fewer if one long text would leave
    them mostly idle.
    """
    count = int(np.clip(lengths.sum() // max(1, lengths.max(initial=1)), 1, most))
    lane, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    ends = [(0, i) for i in range(count)]
    for i in np.argsort(-lengths, kind="stable").tolist():
        offset[i], lane[i] = end = ends[0]
        heapq.heapreplace(ends, (end[0] + int(lengths[i]), end[1]))
    return lane, offset, max(ends)[0]


@dataclass(frozen=True)
class Signs:
    """What the network reads: frequent words, and one sign for the other words of each class.

    ``classes`` and ``slots`` place each sign; several signs may share a class's
    last slot.  ``prior`` (classes x slots) is the natural log of each slot's share
    of its class in the corpus, very low for slots that a class lacks.
    """

    classes: np.ndarray
    slots: np.ndarray
    prior: np.ndarray


@dataclass
class Streams:
    """Sequences of signs on lanes: ``given`` and ``wanted`` (steps x lanes), and where texts begin."""

    given: np.ndarray
    wanted: np.ndarray
    begins: np.ndarray
    places: np.ndarray


def streams(texts: list[np.ndarray], start: int, most: int = 384) -> Streams:
    """Lanes of all texts; each word is predicted from those before it, the first from the ``start`` sign."""
    lengths = np.array([len(t) for t in texts])
    lane, offset, steps = lanes(lengths, most)
    width = lane.max(initial=0) + 1
    flat = np.concatenate(texts)
    firsts = np.cumsum(lengths) - lengths
    places = np.arange(len(flat)) - np.repeat(firsts - offset, lengths)
    places = places * width + np.repeat(lane, lengths)
    given = np.full(steps * width, start, np.int32)
    wanted = np.full(steps * width, -1, np.int32)
    begins = np.zeros(steps * width, bool)
    wanted[places] = flat
    given[places[1:]] = flat[:-1]
    given[places[firsts]], begins[places[firsts]] = start, True
    shape = steps, width
    return Streams(given.reshape(shape), wanted.reshape(shape), begins.reshape(shape), places)


def softsign(x: np.ndarray, held: np.ndarray) -> None:
    """Turn x into x / (1 + abs(x)), an S-shaped curve like tanh but several times cheaper; ``held`` is overwritten."""
    np.abs(x, out=held)
    held += 1
    x /= held


def side_by_side(steps: np.ndarray) -> np.ndarray:
    """Steps x units x lanes as units x all places."""
    return steps.transpose(1, 0, 2).reshape(steps.shape[1], -1)


@dataclass
class Trace:
    """What the steps of one window computed: arrays of steps x units x lanes."""

    before: np.ndarray
    gates: np.ndarray
    kept: np.ndarray
    fresh: np.ndarray
    after: np.ndarray


@dataclass
class Network:
    """Gated recurrent units over the signs of words, a softmax over classes and one within the class.

    Every sign has weights of its own into the units.  Both softmaxes depend on
    the state after the words before.
    """

    signs: Signs
    hidden: int = 16
    values: np.ndarray = field(default_factory=lambda: np.zeros(0, np.float32))

    def __post_init__(self) -> None:
        h, (c, k), n = self.hidden, self.signs.prior.shape, len(self.signs.classes)
        self.shapes = [(3 * h, n + 1), (2 * h, h), (h, h), (c, h), (c, 1), (c * k, h)]
        self.ends = np.cumsum([a * b for a, b in self.shapes])
        if not len(self.values):
            self.values = (np.random.default_rng(3).standard_normal(self.ends[-1]) * 0.15).astype(np.float32)
            self.views(self.values)[-1][:] = 0  # at first, words have their share of the class
        self.slots = [np.flatnonzero(prior > -1e8) for prior in self.signs.prior]
        self.columns = np.array([np.searchsorted(self.slots[a], b) for a, b in zip(self.signs.classes.tolist(), self.signs.slots.tolist())])

    def views(self, flat: np.ndarray) -> list[np.ndarray]:
        return [flat[end - a * b:end].reshape(a, b) for end, (a, b) in zip(self.ends, self.shapes)]

    def forward(self, s: Streams, at: int, state: np.ndarray) -> Trace:
        """Run one window from ``state`` (units x lanes)."""
        table, gates, new, *_ = self.views(self.values)
        given, begins = s.given[at:at + WINDOW], s.begins[at:at + WINDOW]
        h, (steps, width) = self.hidden, given.shape
        # All places exist; "clip" only spares numpy the slower check for places out of range.
        inputs, anew = np.take(table, given, axis=1, mode="clip"), begins.any(axis=1).tolist()
        trace = Trace(*(np.empty((steps, units, width), table.dtype) for units in (h, 2 * h, h, h, h)))
        held = np.empty((2 * h, width), table.dtype)
        for t in range(steps):
            before, both, kept, fresh, after = trace.before[t], trace.gates[t], trace.kept[t], trace.fresh[t], trace.after[t]
            np.multiply(state, ~begins[t] if anew[t] else 1, out=before)
            np.matmul(gates, before, out=both)
            both += inputs[:2 * h, t]
            softsign(both, held)
            both *= 0.5
            both += 0.5
            np.multiply(both[h:], before, out=kept)
            np.matmul(new, kept, out=fresh)
            fresh += inputs[2 * h:, t]
            softsign(fresh, held[:h])
            np.subtract(fresh, before, out=after)
            after *= both[:h]
            after += before
            state = after
        return trace

    def odds(self, states: np.ndarray) -> np.ndarray:
        """Odds of the classes (steps x classes x lanes) after each state, which a sum makes probabilities."""
        *_, out, bias, _ = self.views(self.values)
        scores = out @ states
        scores += bias
        return np.exp(scores, out=scores)

    def within(self, states: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, Iterator]:
        """Odds of the slots within the wanted class, for places that want a class with several.

        Returns the places in the order of their classes, their states (a column
        each, the last row 1), and for each class its part of them, the rows of
        its weights, the odds (slots x places) and the slot wanted.
        """
        weights, (classes, slots) = self.views(self.values)[-1], self.signs.prior.shape
        kinds = np.where(wanted >= 0, self.signs.classes[wanted], classes).astype(np.uint8)
        order = np.argsort(kinds, kind="stable")
        ends = np.concatenate([[0], np.cumsum(np.bincount(kinds, minlength=classes + 1))])
        columns = self.columns[wanted[order]]
        sorted_states = np.ones((self.hidden + 1, len(order)), states.dtype)
        np.take(side_by_side(states), order, axis=1, out=sorted_states[:-1], mode="clip")

        def odds() -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
            for kind, used in enumerate(self.slots):
                part = slice(ends[kind], ends[kind + 1])
                if len(used) > 1 and part.start < part.stop:
                    rows = kind * slots + used
                    scores = np.hstack([weights[rows], self.signs.prior[kind, used, None]]).astype(states.dtype) @ sorted_states[:, part]
                    yield part, rows, np.exp(scores, out=scores), columns[part]

        return order, sorted_states, odds()

    def log_chances(self, texts: list[np.ndarray]) -> np.ndarray:
        """Natural log probability of each word's class and slot, texts one after the other."""
        s = streams(texts, len(self.signs.classes))
        found = np.zeros(s.wanted.shape, np.float32)
        state = np.zeros((self.hidden, s.given.shape[1]), np.float32)
        for at in range(0, len(found), WINDOW):
            states, signs = self.forward(s, at, state).after, s.wanted[at:at + WINDOW]
            odds, state = self.odds(states), states[-1]
            wanted = np.take_along_axis(odds, self.signs.classes[signs][:, None], axis=1)
            logs = np.log(wanted[:, 0] / odds.sum(axis=1))
            order, _, parts = self.within(states, signs.ravel())
            inside = np.ones(len(order), np.float32)
            for part, _, odds, column in parts:
                inside[part] = odds[column, np.arange(len(column))] / odds.sum(axis=0)
            logs.reshape(-1)[order] += np.log(inside)
            found[at:at + WINDOW] = logs
        return found.ravel()[s.places]

    def slopes(self, s: Streams, at: int, trace: Trace) -> np.ndarray:
        """Gradient of the mean loss over one window."""
        slope = np.zeros_like(self.values)
        d_table, d_gates, d_new, d_out, d_bias, d_slots = self.views(slope)
        _, gates, new, out, _, weights = self.views(self.values)
        h, (steps, _, width) = self.hidden, trace.after.shape
        signs = s.wanted[at:at + WINDOW]
        wanted = signs[:, None]
        share = (wanted >= 0).astype(np.float32) / np.float32(max(1, (wanted >= 0).sum()))
        miss = self.odds(trace.after)
        miss *= share / miss.sum(axis=1, keepdims=True)
        wanted = self.signs.classes[wanted]
        np.put_along_axis(miss, wanted, np.take_along_axis(miss, wanted, axis=1) - share, axis=1)
        d_out += (miss @ trace.after.transpose(0, 2, 1)).sum(axis=0)
        d_bias += miss.sum(axis=(0, 2))[:, None]
        down = out.T @ miss
        order, states, parts = self.within(trace.after, signs.ravel())
        back, each = np.zeros((h, len(order)), slope.dtype), share.max()
        for part, rows, odds, column in parts:
            odds *= each / odds.sum(axis=0)
            odds[column, np.arange(len(column))] -= each
            d_slots[rows] = odds @ states[:-1, part].T
            back[:, part] = weights[rows].T @ odds
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        down += np.take(back, place, axis=1, mode="clip").reshape(h, steps, width).transpose(1, 0, 2)
        # Factors that do not depend on later steps, for the whole window.
        update, reset = trace.gates[:, :h], trace.gates[:, h:]
        bend = 1 - np.abs(2 * trace.gates - 1)
        bend *= bend * np.float32(0.5)
        bend[:, :h] *= trace.fresh - trace.before
        bend[:, h:] *= trace.before
        steep = 1 - np.abs(trace.fresh)
        steep *= steep * update
        stay = 1 - update
        anew = s.begins[at:at + WINDOW].any(axis=1).tolist()
        inputs, carry = np.empty((steps, 3 * h, width), slope.dtype), np.zeros((h, width), slope.dtype)
        back_new, back_gates = np.ascontiguousarray(new.T), np.ascontiguousarray(gates.T)
        for t in reversed(range(steps)):
            d_both, d_fresh, total = inputs[t, :2 * h], inputs[t, 2 * h:], down[t]
            total += carry
            np.multiply(total, steep[t], out=d_fresh)
            d_kept = back_new @ d_fresh
            np.multiply(total, bend[t, :h], out=d_both[:h])
            np.multiply(d_kept, bend[t, h:], out=d_both[h:])
            np.matmul(back_gates, d_both, out=carry)
            total *= stay[t]
            carry += total
            d_kept *= reset[t]
            carry += d_kept
            if anew[t]:
                carry *= ~s.begins[at + t]
        d_gates += (inputs[:, :2 * h] @ trace.before.transpose(0, 2, 1)).sum(axis=0)
        d_new += (inputs[:, 2 * h:] @ trace.kept.transpose(0, 2, 1)).sum(axis=0)
        given = s.given[at:at + WINDOW].ravel()
        order = np.argsort(given.astype(np.uint16), kind="stable")
        met, firsts = np.unique(given[order], return_index=True)
        d_table[:, met] = np.add.reduceat(np.take(side_by_side(inputs), order, axis=1, mode="clip"), firsts, axis=1)
        return slope

    def train(self, texts: list[np.ndarray], rate: float) -> None:
        """One pass over whole texts by truncated backpropagation, with Adam updates."""
        s = streams(texts, len(self.signs.classes))
        state = np.zeros((self.hidden, s.given.shape[1]), np.float32)
        mean, square = np.zeros_like(self.values), np.zeros_like(self.values)
        for n, at in enumerate(range(0, len(s.given), WINDOW), 1):
            trace = self.forward(s, at, state)
            state = trace.after[-1]
            slope = self.slopes(s, at, trace)
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope * slope - square)
            self.values -= rate * (mean / (1 - 0.9 ** n)) / (np.sqrt(square / (1 - 0.99 ** n)) + 1e-7)
            # Units stay between -1 and 1, so no score can grow beyond what exp() holds.
            np.clip(self.values, -4, 4, out=self.values)

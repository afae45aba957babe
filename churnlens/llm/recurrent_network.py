"""A gated recurrent network over word symbols, in numpy.

The output softmax is factored by word class: the network first predicts the
class of the next word, then the word among those of its class. Symbols are
numbered so that each class is one range; the first of a range stands for all
words of the class that have no symbol of their own.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

import numpy as np

HIDDEN = 24
WINDOW = 32  # steps that errors are propagated back through; the state carries over
LANES = 64  # token streams trained on side by side
RATE = 0.08
LANE_TEXTS = 512  # texts scored side by side


@dataclass
class Network:
    inputs: np.ndarray  # symbol -> what it adds to the update gate, reset gate and candidate state
    recurrent: np.ndarray
    classes: np.ndarray
    class_bias: np.ndarray
    words: np.ndarray
    word_bias: np.ndarray

    def arrays(self) -> list[np.ndarray]:
        return [getattr(self, f.name) for f in fields(self)]

    def to_bytes(self) -> bytes:
        return np.concatenate([a.ravel() for a in self.arrays()]).tobytes()

    def from_vector(self, flat: np.ndarray) -> Network:
        parts, at = [], 0
        for a in self.arrays():
            parts.append(flat[at : at + a.size].reshape(a.shape).astype(np.float32))
            at += a.size
        return Network(*parts)


def start_network(weights: np.ndarray, first: np.ndarray) -> Network:
    """A network that begins as the unigram model given by the symbols' ``weights``.

    ``first`` holds each class's first symbol, and the number of symbols at its end.
    """
    rng = np.random.default_rng(3)
    per_class = np.add.reduceat(weights, first[:-1])
    share = weights / np.repeat(per_class, np.diff(first))
    small = lambda *shape: (rng.standard_normal(shape) * 0.08).astype(np.float32)
    return Network(
        inputs=small(len(weights), 3 * HIDDEN),
        recurrent=small(HIDDEN, 3 * HIDDEN),
        classes=np.zeros((len(per_class), HIDDEN), np.float32),
        class_bias=np.log(per_class / per_class.sum()).astype(np.float32),
        words=np.zeros((len(weights), HIDDEN), np.float32),
        word_bias=np.log(share).astype(np.float32),
    )


def _forward(net: Network, symbols: np.ndarray, going: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, ...]:
    """Run all lanes from state ``h`` over ``symbols`` (step, lane); all arrays returned are (step, unit, lane).

    These are the states after each step, the gates followed by what the state adds
    to the candidate, and the candidates. Where ``going`` is 0 a text begins, with an
    empty state.
    """
    steps, lanes = symbols.shape
    half = np.repeat(np.float32([0.5, 1]), [2 * HIDDEN, HIDDEN])  # a logistic function, by way of the faster tanh
    inputs = np.ascontiguousarray((net.inputs * half).take(symbols, axis=0).transpose(0, 2, 1))
    recurrent = np.ascontiguousarray((net.recurrent * half).T)
    after, candidates = np.empty((2, steps, HIDDEN, lanes), np.float32)
    gates = np.empty((steps, 3 * HIDDEN, lanes), np.float32)
    begins = (going == 0).any(axis=1).tolist()
    for x, all_gates, n, state, begin, go in zip(inputs, gates, candidates, after, begins, going):
        if begin:
            h = h * go
        np.matmul(recurrent, h, out=all_gates)
        zr = all_gates[: 2 * HIDDEN]
        zr += x[: 2 * HIDDEN]
        np.tanh(zr, out=zr)
        zr *= 0.5
        zr += 0.5
        np.multiply(zr[HIDDEN:], all_gates[2 * HIDDEN :], out=n)
        n += x[2 * HIDDEN :]
        np.tanh(n, out=n)
        np.subtract(h, n, out=state)
        state *= zr[:HIDDEN]
        state += n
        h = state
    return after, gates, candidates


def _backward(net: Network, going: np.ndarray, by_state: np.ndarray, was: np.ndarray, gates: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients by input (step, unit, lane) and by recurrent weights, from those by the state after each step.

    ``was`` holds the states before each step. Overwrites ``by_state``.
    """
    z, r, g = np.split(gates, 3, axis=1)
    rest, slopes = 1 - z, np.empty((len(was), 3, *was.shape[1:]), np.float32)
    by_candidate = rest - rest * n * n
    slopes[:, 0] = (was - n) * z * rest
    slopes[:, 2] = by_candidate * r
    slopes[:, 1] = slopes[:, 2] * (1 - r) * g
    by_gate, back = np.empty_like(gates), np.zeros_like(was[0])
    begins = (going == 0).any(axis=1).tolist()
    for t in range(len(was) - 1, -1, -1):
        d = by_state[t]
        d += back
        np.multiply(slopes[t], d, out=by_gate[t].reshape(slopes[t].shape))
        np.matmul(net.recurrent, by_gate[t], out=back)
        back += d * z[t]
        if begins[t]:
            back *= going[t]
    by_recurrent = np.matmul(was, by_gate.transpose(0, 2, 1)).sum(axis=0)
    np.multiply(by_state, by_candidate, out=by_gate[:, 2 * HIDDEN :])
    return by_gate, by_recurrent


def _exponentials(x: np.ndarray) -> np.ndarray:
    if x.max() > 80:  # they must stay finite
        np.minimum(x, 80, out=x)
    return np.exp(x, out=x)


class Predictor:
    """Log-probabilities of target symbols given states, and their gradients.

    Rows are put in order of their target's class, so that each class is one matrix
    product. States get a further unit that is always 1, whose weights are the biases.
    """

    def __init__(self, first: np.ndarray):
        self.first, self.size = first, np.diff(first)
        self.class_of = np.repeat(np.arange(len(first) - 1), self.size)
        self.ones = np.ones(len(first) - 1, np.float32)  # sums rows faster than ``sum``

    def _scores(self, net: Network, states: np.ndarray, targets: np.ndarray):
        """Order of the rows, their states and classes, the scores of all classes and of each row's words.

        The words' scores stand one row after the other. Also where each row begins, where
        its target is, and per class its rows, words and scores.
        """
        c = self.class_of[targets]
        order = np.argsort(c.astype(np.int16), kind="stable")
        c = c[order]
        with_one = np.ones((len(states), HIDDEN + 1), np.float32)
        with_one[:, :-1] = states.take(order, axis=0)
        weights = np.column_stack([net.words, net.word_bias])
        ends = np.cumsum(self.size[c])
        begins = ends - self.size[c]
        scores, groups = np.empty(ends[-1], np.float32), []
        edges = np.flatnonzero(c[1:] != c[:-1]) + 1
        for a, b in zip([0, *edges.tolist()], [*edges.tolist(), len(c)]):
            rows, words = slice(a, b), slice(self.first[c[a]], self.first[c[a] + 1])
            part = scores[begins[a] : ends[b - 1]].reshape(b - a, -1)
            np.matmul(with_one[rows], weights[words].T, out=part)
            groups.append((rows, words, part))
        by_class = with_one @ np.column_stack([net.classes, net.class_bias]).T
        return order, with_one, c, by_class, scores, begins, begins + targets[order] - self.first[c], groups

    def log_probability(self, net: Network, states: np.ndarray, targets: np.ndarray) -> np.ndarray:
        order, _, c, x, y, begins, at, _ = self._scores(net, states, targets)
        own = np.minimum(x[np.arange(len(x)), c], 80) + np.minimum(y[at], 80)
        out = np.empty_like(own)
        out[order] = own - np.log(_exponentials(x) @ self.ones) - np.log(np.add.reduceat(_exponentials(y), begins))
        return out

    def gradients(self, net: Network, states: np.ndarray, targets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Of the mean loss by state, classes, class bias, words and word bias."""
        scale = np.float32(1 / len(targets))
        order, states, c, p, q, begins, at, groups = self._scores(net, states, targets)
        _exponentials(p)
        p *= (scale / (p @ self.ones))[:, None]
        p[np.arange(len(p)), c] -= scale
        _exponentials(q)
        q *= np.repeat(scale / np.add.reduceat(q, begins), self.size[c])
        q[at] -= scale
        by_row, by_word = np.empty((len(p), HIDDEN), np.float32), np.zeros((len(net.words), HIDDEN + 1), np.float32)
        for rows, words, part in groups:
            np.matmul(part, net.words[words], out=by_row[rows])
            np.matmul(part.T, states[rows], out=by_word[words])
        by_row += p @ net.classes
        by_class, by_state = p.T @ states, np.empty_like(by_row)
        by_state[order] = by_row
        return by_state, by_class[:, :-1], by_class[:, -1], by_word[:, :-1], by_word[:, -1]


def _rows(x: np.ndarray) -> np.ndarray:
    """(step, unit, lane) as one row per step and lane."""
    return x.transpose(0, 2, 1).reshape(-1, x.shape[1])


def train(net: Network, stream: np.ndarray, end: int, first: np.ndarray, history: list[np.ndarray] | None = None) -> list[np.ndarray]:
    """One pass over a stream of texts that each end with ``end``, by truncated backpropagation.

    Changes ``net`` in place and returns the summed squared gradients, which scale
    the steps and can be handed to the next pass.
    """
    history = history or [np.full_like(a, 1e-6) for a in net.arrays()]
    predictor, length = Predictor(first), len(stream) // LANES
    if length < 1:
        return history
    lanes = stream[: LANES * length].reshape(LANES, length).T
    before = np.vstack([np.full(LANES, end), lanes[:-1]])
    h = np.zeros((HIDDEN, LANES), np.float32)
    for at in range(0, length, WINDOW):
        x, y = before[at : at + WINDOW], lanes[at : at + WINDOW]
        going = (x != end).astype(np.float32)
        after, gates, candidates = _forward(net, x, going, h)
        was, h = np.concatenate([h[None], after[:-1]]) * going[:, None], after[-1]
        by_state, *output = predictor.gradients(net, _rows(after), y.ravel())
        by_state = np.ascontiguousarray(by_state.reshape(*x.shape, HIDDEN).transpose(0, 2, 1))
        by_input, by_recurrent = _backward(net, going, by_state, was, gates, candidates)
        symbols = x.ravel()
        order = np.argsort(symbols.astype(np.int16), kind="stable")
        starts = np.flatnonzero(np.diff(symbols[order], prepend=-1))
        used = symbols[order][starts]
        summed = np.add.reduceat(np.ascontiguousarray(_rows(by_input).take(order, axis=0).T), starts, axis=1).T
        squares = history[0][used] + summed**2
        history[0][used] = squares
        net.inputs[used] -= RATE * summed / np.sqrt(squares)
        for a, g, s in zip(net.arrays()[1:], [by_recurrent, *output], history[1:]):
            s += g * g
            a -= RATE * g / np.sqrt(s)
    return history


def score_texts(net: Network, texts: list[np.ndarray], end: int, first: np.ndarray) -> np.ndarray:
    """Natural log-probability of each text, an array of symbols with ``end`` as its last.

    Texts of similar length run side by side, each with its own state from its
    first token to its last.
    """
    predictor, total = Predictor(first), np.zeros(len(texts))
    order = np.argsort([-len(t) for t in texts], kind="stable")
    for a in range(0, len(order), LANE_TEXTS):
        group = order[a : a + LANE_TEXTS]
        lengths = np.array([len(texts[i]) for i in group])
        h, last = np.zeros((HIDDEN, len(group)), np.float32), np.full(len(group), end)
        for at in range(0, lengths[0], WINDOW):
            alive = int((lengths > at).sum())
            window = np.full((min(WINDOW, lengths[0] - at), alive), -1)
            for k in range(alive):
                part = texts[group[k]][at : at + WINDOW]
                window[: len(part), k] = part
            x = np.vstack([last[:alive], window[:-1]])
            after = _forward(net, x, np.ones(x.shape, np.float32), h[:, :alive])[0]
            h, last, held = after[-1], window[-1], window.ravel() >= 0  # a text that has ended is not looked at again
            found = predictor.log_probability(net, _rows(after)[held], window.ravel()[held])
            total += np.bincount(np.tile(group[:alive], len(window))[held], found, len(total))
    return total

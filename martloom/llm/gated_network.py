"""A small gated recurrent word model in numpy.

Words are numbered by frequency and grouped into classes of ``CLASS`` neighbours. The
output first names the class, then the word within it, so that one step costs two
small softmax layers instead of one over the whole vocabulary.

A step handles few numbers, so that new memory would cost as much as the sums. Arrays are
therefore made once and used again.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import islice
from math import prod

import numpy as np

HIDDEN = 32
CLASS = 32

# Steps between which errors flow back; the state itself runs on into the next window.
WINDOW = 32
RATE = 0.02
PADDING = -1

# Texts that are scored side by side.
SIDE_BY_SIDE = 512
# Rows over which one matrix product sums; many more at once take several times as long.
BLOCK = 128

Parameters = dict[str, np.ndarray]


def start(counts: np.ndarray, seed: int = 7) -> Parameters:
    """Parameters under which every word has its share of ``counts``, whatever came before."""
    rng = np.random.default_rng(seed)
    shares = (counts + 1.0) / (counts + 1.0).sum()
    classes = shares.reshape(-1, CLASS).sum(1)
    small = lambda *shape: (rng.standard_normal(shape) * 0.1).astype(np.float32)
    return {
        "input": small(len(counts), 3 * HIDDEN), "state": small(HIDDEN, 3 * HIDDEN),
        "class": small(HIDDEN, len(classes)) * 0, "class_bias": np.log(classes).astype(np.float32),
        "word": small(len(classes), HIDDEN, CLASS) * 0,
        "word_bias": np.log(shares.reshape(-1, CLASS) / classes[:, None]).astype(np.float32),
    }


class Memory:
    """Arrays by name that are made once and used again; their old content is not cleared."""

    def __init__(self, kind: np.dtype):
        self.kind, self.made = kind, {}

    def __call__(self, name: str, *shape: int) -> np.ndarray:
        size = prod(shape)
        if name not in self.made or len(self.made[name]) < size:
            self.made[name] = np.empty(size, self.kind)
        return self.made[name][:size].reshape(shape)


def _by_gate(x: np.ndarray) -> np.ndarray:
    """A view of the rows of ``x`` for each gate: keep, reset and new."""
    return x.reshape(len(x), 3, HIDDEN).swapaxes(0, 1)


def _halved(p: Parameters) -> tuple[np.ndarray, np.ndarray]:
    """Input and state weights as ``_advance`` takes them, with those of keep and reset halved."""
    half = np.repeat(np.array([0.5, 0.5, 1], p["state"].dtype), HIDDEN)
    return p["input"] * half, np.ascontiguousarray(_by_gate(p["state"] * half))


def _advance(weights, words: np.ndarray, h: np.ndarray, gates: np.ndarray, new: np.ndarray, after: np.ndarray) -> None:
    """Write the state that follows ``h`` to ``after``, and keep, reset and the carried part to ``gates``."""
    from_words = _by_gate(weights[0].take(words, 0))
    np.matmul(h, weights[1], out=gates)
    both, carried = gates[:2], gates[2]
    both += from_words[:2]
    np.tanh(both, out=both)
    both *= 0.5
    both += 0.5
    np.multiply(both[1], carried, out=new)
    new += from_words[2]
    np.tanh(new, out=new)
    np.subtract(h, new, out=after)
    after *= both[0]
    after += new


def _sum_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a.T @ b``, summed up in blocks of rows."""
    if len(a) <= BLOCK:
        return a.T @ b
    whole = len(a) // BLOCK * BLOCK
    blocks = lambda x: x[:whole].reshape(-1, BLOCK, x.shape[1])
    return (blocks(a).swapaxes(1, 2) @ blocks(b)).sum(0) + a[whole:].T @ b[whole:]


def _exponents(x: np.ndarray) -> np.ndarray:
    """Replace each row by its exponents; returns their sums, and what was taken off large rows before."""
    taken = 0
    if not -80 < x.min(initial=0) <= x.max(initial=0) < 80:
        taken = x.max(1, keepdims=True)
        x -= taken
    np.exp(x, out=x)
    return x @ np.ones((x.shape[1], 1), x.dtype), taken


def _order(words: np.ndarray) -> np.ndarray:
    """Places of the words by their number; short integers are sorted several times faster."""
    return np.argsort(words.astype(np.int16) if words.max(initial=0) < 2**15 else words, kind="stable")


def _by_class(p: Parameters, words: np.ndarray) -> list[tuple[int, slice]]:
    """The part of the sorted ``words`` that each class has."""
    bounds = np.searchsorted(words, np.arange(len(p["word"]) + 1) * CLASS).tolist()
    return [(c, slice(a, b)) for c, (a, b) in enumerate(zip(bounds, bounds[1:])) if a < b]


def _outputs(p: Parameters, h: np.ndarray, words: np.ndarray, parts, memory: Memory) -> tuple[np.ndarray, np.ndarray]:
    """What the two output layers say after each state, for sorted ``words``."""
    classes = np.matmul(h, p["class"], out=memory("classes", len(h), len(p["word"])))
    classes += p["class_bias"]
    within = memory("within", len(h), CLASS)
    for c, own in parts:
        np.matmul(h[own], p["word"][c], out=within[own])
        within[own] += p["word_bias"][c]
    return classes, within


def log_likelihood(p: Parameters, h: np.ndarray, words: np.ndarray, memory: Memory) -> np.ndarray:
    """Natural log-probability of each word given its state."""
    order = _order(words)
    words = words[order]
    result, rows = np.zeros(len(words)), np.arange(len(words))
    h = np.take(h, order, axis=0, out=memory("sorted", *h.shape), mode="clip")
    for x, at in zip(_outputs(p, h, words, _by_class(p, words), memory), (words // CLASS, words % CLASS)):
        own = x[rows, at]
        sums, taken = _exponents(x)
        result += own - (np.log(sums) + taken)[:, 0]
    back = np.empty_like(result)
    back[order] = result
    return back


def score(p: Parameters, texts: list[np.ndarray], before: int) -> np.ndarray:
    """Log-probability of each whole text; ``before`` is the word taken to stand in front.

    Texts of like length advance side by side, longest first.
    """
    order, memory = sorted(range(len(texts)), key=lambda i: -len(texts[i])), Memory(p["state"].dtype)
    result = np.zeros(len(texts))
    for at in range(0, len(order), SIDE_BY_SIDE):
        own = order[at:at + SIDE_BY_SIDE]
        result[own] = _score_together(p, [texts[i] for i in own], before, memory)
    return result


def _score_together(p: Parameters, texts: list[np.ndarray], before: int, memory: Memory) -> np.ndarray:
    lengths = np.array([len(text) for text in texts])
    flat, first = np.concatenate(texts), np.cumsum(lengths) - lengths
    totals, h, last = np.zeros(len(texts)), np.zeros((len(texts), HIDDEN), p["state"].dtype), np.full(len(texts), before)
    states, weights = memory("states", 8_000 + len(texts), HIDDEN), _halved(p)
    targets, owners, waiting = [], [], 0
    for t in range(int(lengths[0])):
        n = int(np.searchsorted(-lengths, -t))
        after = states[waiting:waiting + n]
        _advance(weights, last[:n], h[:n], memory("gates", 3, n, HIDDEN), memory("new", n, HIDDEN), after)
        h, last, waiting = after, flat[first[:n] + t], waiting + n
        targets.append(last)
        owners.append(np.arange(n))
        if waiting > 8_000 or t + 1 == lengths[0]:
            found = log_likelihood(p, states[:waiting], np.concatenate(targets), memory)
            totals += np.bincount(np.concatenate(owners), found, len(texts))
            h, targets, owners, waiting = h.copy(), [], [], 0
    return totals


class Trainer:
    """Truncated backpropagation with Adam steps, one per window."""

    def __init__(self, parameters: Parameters):
        kind = parameters["state"].dtype
        ends = np.cumsum([v.size for v in parameters.values()])
        named = lambda flat: {k: part.reshape(v.shape) for (k, v), part in zip(parameters.items(), np.split(flat, ends[:-1]))}
        self.flat = [np.concatenate([v.reshape(-1) for v in parameters.values()]), *(np.zeros(ends[-1], kind) for _ in range(3))]
        self.p, self.grad, self.mean, self.square = map(named, self.flat)
        self.memory = Memory(kind)
        self.steps = self.words = 0

    def learn(self, segments: np.ndarray, before: np.ndarray) -> None:
        """Learn from equally long stretches of text, one per row, with the word before each."""
        self.learn_texts(np.concatenate([before[:, None], segments], axis=1), len(segments))

    def learn_texts(self, texts: Iterable[np.ndarray], lanes: int) -> None:
        """Learn from every word of each text but its first, which only stands before the others.

        ``lanes`` texts advance side by side. Each keeps its state from window to window, and
        when it ends the next text takes its lane; the rest of its last window is padding.
        """
        waiting, reading, h = iter(texts), [], np.zeros((0, HIDDEN), self.memory.kind)
        while True:
            reading += [(text, 0) for text in islice((t for t in waiting if len(t) > 1), lanes - len(reading))]
            if not reading:
                return
            h = np.concatenate([h, np.zeros((len(reading) - len(h), HIDDEN), h.dtype)])
            words = np.full((len(reading), WINDOW + 1), PADDING)
            for row, (text, at) in zip(words, reading):
                part = text[at:at + WINDOW + 1]
                row[:len(part)] = part
            words = words[:, :max(min(WINDOW + 1, len(text) - at) for text, at in reading)]
            h = self._window(words[:, :-1].T, words[:, 1:].T, h, lanes * WINDOW)
            going = [i for i, (text, at) in enumerate(reading) if at + WINDOW + 1 < len(text)]
            reading, h = [(reading[i][0], reading[i][1] + WINDOW) for i in going], h[going]

    def _window(self, inputs: np.ndarray, targets: np.ndarray, h: np.ndarray, full: int) -> np.ndarray:
        """One step, shorter if it rests on fewer words than the ``full`` number."""
        memory, (steps, lanes) = self.memory, inputs.shape
        # What stands for padding among the inputs gets no error, as padding only ends a row.
        inputs = np.where(inputs == PADDING, 0, inputs)
        states, gates = memory("states", steps + 1, lanes, HIDDEN), memory("gates", steps, 3, lanes, HIDDEN)
        new, weights = memory("new", steps, lanes, HIDDEN), _halved(self.p)
        states[0] = h
        for t in range(steps):
            _advance(weights, inputs[t], states[t], gates[t], new[t], states[t + 1])
        error = self._output_errors(states[1:].reshape(-1, HIDDEN), targets.reshape(-1)).reshape(new.shape)

        errors, back = memory("errors", steps, lanes, 3, HIDDEN), np.zeros_like(h)
        one, left, through, to_state = np.empty_like(h), np.empty_like(h), np.empty_like(h), np.ascontiguousarray(self.p["state"].T)
        for t in range(steps - 1, -1, -1):
            (keep, reset, carried), own, d = gates[t], new[t], error[t]
            d += back
            np.multiply(d, keep, out=back)
            np.subtract(states[t], own, out=one)
            one *= back
            np.subtract(1, keep, out=left)
            np.multiply(one, left, out=errors[t, :, 0])
            # The error on what goes into the new part takes that part's place.
            own *= own
            np.subtract(1, own, out=own)
            own *= left
            own *= d
            np.multiply(own, reset, out=one)
            errors[t, :, 2] = one
            one *= carried
            np.subtract(1, reset, out=left)
            np.multiply(one, left, out=errors[t, :, 1])
            back += np.matmul(errors[t].reshape(lanes, -1), to_state, out=through)
        rows = errors.reshape(-1, 3 * HIDDEN)
        self.grad["state"][:] = _sum_products(states[:-1].reshape(-1, HIDDEN), rows)
        errors[:, :, 2] = new
        self._add_by_word(inputs.reshape(-1), rows)
        self._step(int((targets != PADDING).sum()), full)
        return states[-1]

    def _add_by_word(self, words: np.ndarray, rows: np.ndarray) -> None:
        """Set the gradient of the input layer to the sum of each word's ``rows``."""
        order = _order(words)
        words, total = words[order], self.grad["input"]
        rows = rows.take(order, 0, out=self.memory("by_word", *rows.shape), mode="clip")
        chosen = self.memory("chosen", len(words), CLASS)
        chosen[:] = 0
        chosen[np.arange(len(words)), words % CLASS] = 1
        total[:] = 0
        for c, own in _by_class(self.p, words):
            total[c * CLASS:(c + 1) * CLASS] = _sum_products(chosen[own], rows[own])

    def _output_errors(self, h: np.ndarray, words: np.ndarray) -> np.ndarray:
        """The error on each state; padding has none. Sets the gradients of the output layers."""
        p, grad, memory = self.p, self.grad, self.memory
        order = _order(words)
        order = order[np.searchsorted(words[order], 0):]
        words, rows = words[order], np.arange(len(order))
        own_h = np.take(h, order, axis=0, out=memory("sorted", len(order), HIDDEN), mode="clip")
        parts = _by_class(p, words)
        classes, within = _outputs(p, own_h, words, parts, memory)
        for x, at in (classes, words // CLASS), (within, words % CLASS):
            x *= 1 / _exponents(x)[0]
            x[rows, at] -= 1
        grad["class"][:] = _sum_products(own_h, classes)
        ones = np.ones(len(order), h.dtype)
        np.matmul(ones, classes, out=grad["class_bias"])
        error = np.matmul(classes, p["class"].T, out=memory("own_error", *own_h.shape))
        grad["word"][:] = 0
        grad["word_bias"][:] = 0
        for c, own in parts:
            grad["word"][c] = _sum_products(own_h[own], within[own])
            np.matmul(ones[own], within[own], out=grad["word_bias"][c])
            error[own] += within[own] @ p["word"][c].T
        result = memory("error", *h.shape)
        result[:] = 0
        result[order] = error
        return result

    def _step(self, size: int, full: int) -> None:
        self.steps += 1
        self.words += size
        rate = RATE * min(1.0, size / full) ** 0.5
        p, grad, mean, square = self.flat
        seen = 1 - 0.9 ** self.steps, (1 - 0.99 ** self.steps) ** 0.5
        grad *= 0.1 / size
        mean *= 0.9
        mean += grad
        grad *= grad
        square *= 0.99
        square += grad
        np.sqrt(square, out=grad)
        grad += 1e-6 * seen[1]
        np.divide(mean, grad, out=grad)
        grad *= rate * seen[1] / seen[0]
        p -= grad

"""A character tagger in numpy: a bidirectional LSTM scores labels, a CRF joins them into spans.

Labels are 0 (outside), and for kind k ``2k + 1`` (first character) and ``2k + 2`` (further
characters). All functions take batches of windows of one length, as symbol numbers.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# One symbol for all digits, one for capitals, one for other letters, one for the rest; each other ASCII character its own.
_ASCII = np.arange(128)
_ASCII[48:58], _ASCII[65:91], _ASCII[:32] = 48, 65, 32
LETTER, OTHER = 66, 67
SYMBOLS = 128


def symbols_of(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    wide = np.where((codes >= 0xC0) & (codes < 0x250), LETTER, OTHER)
    return np.where(codes < 128, _ASCII[np.minimum(codes, 127)], wide).astype(np.uint8)


@dataclass
class Tagger:
    """``inputs`` (direction, symbol, gates), ``states`` (direction, hidden, gates), ``out`` (both hidden, label),
    ``bias`` (label), ``moves`` (label, next label) and ``start`` (label)."""

    inputs: np.ndarray
    states: np.ndarray
    out: np.ndarray
    bias: np.ndarray
    moves: np.ndarray
    start: np.ndarray

    def arrays(self) -> list[np.ndarray]:
        return [self.inputs, self.states, self.out, self.bias, self.moves, self.start]


def new_tagger(kinds: int, hidden: int = 16, seed: int = 1) -> Tagger:
    rng, labels = np.random.default_rng(seed), 2 * kinds + 1

    def draw(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.2, shape).astype(np.float32)

    model = Tagger(draw(2, SYMBOLS, 4 * hidden), draw(2, hidden, 4 * hidden), draw(2 * hidden, labels), *(np.zeros(s, np.float32) for s in (labels, (labels, labels), labels)))
    model.inputs[:, :, hidden : 2 * hidden] += 1  # forget gates start open
    return model


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _read(model: Tagger, direction: int, symbols: np.ndarray) -> tuple[np.ndarray, ...]:
    """Hidden states (step, window, hidden) of one direction, with the gates and cells that learning needs."""
    inputs, states = model.inputs[direction], model.states[direction]
    n, steps, hidden = len(symbols), symbols.shape[1], states.shape[0]
    h, c = np.zeros((steps + 1, n, hidden), np.float32), np.zeros((steps + 1, n, hidden), np.float32)
    gates = np.empty((steps, n, 4 * hidden), np.float32)
    for t in range(steps):
        g = inputs[symbols[:, t]] + h[t] @ states
        g[:, : 3 * hidden] = _sigmoid(g[:, : 3 * hidden])
        g[:, 3 * hidden :] = np.tanh(g[:, 3 * hidden :])
        i, f, o, new = np.split(g, 4, axis=1)
        c[t + 1] = f * c[t] + i * new
        h[t + 1] = o * np.tanh(c[t + 1])
        gates[t] = g
    return h, c, gates


def label_scores(model: Tagger, symbols: np.ndarray) -> np.ndarray:
    """Scores (step, window, label) from both directions."""
    ahead, back = _read(model, 0, symbols)[0][1:], _read(model, 1, symbols[:, ::-1])[0][1:][::-1]
    return np.concatenate([ahead, back], axis=2) @ model.out + model.bias


def decode(model: Tagger, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The best labels of each window (window, step), and by how much each step's label beats 'outside'."""
    scores = label_scores(model, symbols)
    best, back = scores[0] + model.start, np.zeros(scores.shape, np.int8)
    for t in range(1, len(scores)):
        paths = best[:, :, None] + model.moves
        back[t] = paths.argmax(axis=1)
        best = paths.max(axis=1) + scores[t]
    labels, rows = np.zeros(symbols.shape, np.int64), np.arange(len(symbols))
    labels[:, -1] = best.argmax(axis=1)
    for t in range(len(scores) - 1, 0, -1):
        labels[:, t - 1] = back[t][rows, labels[:, t]]
    chosen = np.take_along_axis(scores, labels.T[:, :, None], axis=2)[:, :, 0]
    return labels, (chosen - scores[:, :, 0]).T


def gradients(model: Tagger, symbols: np.ndarray, labels: np.ndarray) -> tuple[float, list[np.ndarray]]:
    """The mean negative log-likelihood of the labels of a window, and its gradient for each array of the model."""
    n, steps = symbols.shape
    read = [_read(model, 0, symbols), _read(model, 1, symbols[:, ::-1])]
    both = np.concatenate([read[0][0][1:], read[1][0][1:][::-1]], axis=2)
    scores = (both @ model.out + model.bias).astype(np.float64)
    scores[0] += model.start
    # Forward and backward sums of the CRF, each step scaled to one.
    top = scores.max(axis=2, keepdims=True)
    emit, moves = np.exp(scores - top), np.exp(model.moves.astype(np.float64))
    fore, after, scale = np.empty_like(emit), np.ones_like(emit), np.empty((steps, n, 1))
    for t in range(steps):
        fore[t] = emit[t] if t == 0 else (fore[t - 1] @ moves) * emit[t]
        scale[t] = fore[t].sum(axis=1, keepdims=True)
        fore[t] /= scale[t]
    for t in range(steps - 2, -1, -1):
        after[t] = (after[t + 1] * emit[t + 1]) @ moves.T / scale[t + 1]
    rows, gold = np.arange(n), labels.T
    seen = np.take_along_axis(scores, gold[:, :, None], axis=2).sum() + model.moves[gold[:-1], gold[1:]].sum()
    loss = (np.log(scale).sum() + top.sum() - seen) / n
    d_scores = fore * after
    pairs = np.einsum("tni,tnj->ij", fore[:-1], after[1:] * emit[1:] / scale[1:]) * moves
    np.subtract.at(pairs, (gold[:-1], gold[1:]), 1)
    for t in range(steps):
        d_scores[t, rows, gold[t]] -= 1
    d_scores = (d_scores / n).astype(np.float32)
    d_both = d_scores @ model.out.T
    hidden = model.states.shape[1]
    d_inputs, d_states = np.zeros_like(model.inputs), np.zeros_like(model.states)
    for k, (h, c, gates) in enumerate(read):
        own = d_both[:, :, :hidden] if k == 0 else d_both[::-1, :, hidden:]
        seen_symbols = symbols if k == 0 else symbols[:, ::-1]
        d_h, d_c, d_gates = np.zeros((n, hidden), np.float32), np.zeros((n, hidden), np.float32), np.empty_like(gates)
        for t in range(steps - 1, -1, -1):
            i, f, o, new = np.split(gates[t], 4, axis=1)
            cell, d_h = np.tanh(c[t + 1]), d_h + own[t]
            d_c = d_c + d_h * o * (1 - cell**2)
            parts = [d_c * new * i * (1 - i), d_c * c[t] * f * (1 - f), d_h * cell * o * (1 - o), d_c * i * (1 - new**2)]
            d_gates[t] = np.concatenate(parts, axis=1)
            d_h, d_c = d_gates[t] @ model.states[k].T, d_c * f
        d_states[k] = np.einsum("tnh,tng->hg", h[:-1], d_gates, optimize=True)
        np.add.at(d_inputs[k], seen_symbols.T.ravel(), d_gates.reshape(-1, 4 * hidden))
    d_out = np.einsum("tnh,tnl->hl", both, d_scores, optimize=True)
    return float(loss), [d_inputs, d_states, d_out, d_scores.sum(axis=(0, 1)), (pairs / n).astype(np.float32), d_scores[0].sum(axis=0)]


def train(symbols: np.ndarray, labels: np.ndarray, kinds: int, hidden: int = 16, rounds: int = 5, batch: int = 128, rate: float = 0.02, seed: int = 1) -> Tagger:
    """Fit a tagger to labelled windows (window, step) by Adam; the same windows always give the same tagger."""
    model, rng = new_tagger(kinds, hidden, seed), np.random.default_rng(seed)
    mean, square = ([np.zeros_like(a) for a in model.arrays()] for _ in range(2))
    done, total = 0, rounds * -(-len(symbols) // batch)
    for _ in range(rounds):
        order = rng.permutation(len(symbols))
        for at in range(0, len(order), batch):
            rows = order[at : at + batch]
            _, slopes = gradients(model, symbols[rows], labels[rows])
            norm = np.sqrt(sum(float((g.astype(np.float64) ** 2).sum()) for g in slopes))
            done += 1
            step = rate * (1 - 0.9 * done / total) * np.sqrt(1 - 0.999**done) / (1 - 0.9**done)
            for a, g, m, s in zip(model.arrays(), slopes, mean, square):
                g = g * min(1.0, 5 / max(norm, 1e-9))
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                a -= step * m / (np.sqrt(s) + 1e-8)
    return model

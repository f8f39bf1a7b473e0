"""A small gated recurrent language model in numpy.

The output softmax is factored by classes.  The most frequent words, the
shortlist, lie in classes of words of similar frequency, and both the class
and the word in it depend on the state.  All other words lie in ``ENDINGS``
classes by their last letters; within those a word's probability is its
smoothed share of the class, which callers add from their counts.

Arrays have one column per token, so that every step runs over long rows.
"""

from __future__ import annotations

from typing import Iterable, Iterator, NamedTuple

import numpy as np

ENDINGS, HIDDEN = 32, 16


class Weights(NamedTuple):
    """``units[:, token]`` is a token's input to the reset, update and new
    gates; ``words`` has the classes of the shortlist."""

    units: np.ndarray
    loop: np.ndarray
    classes: np.ndarray
    class_bias: np.ndarray
    words: np.ndarray
    word_bias: np.ndarray


def start_weights(counts: np.ndarray, class_words: int, seed: int = 3) -> Weights:
    """A model that gives every token its smoothed frequency.

    ``counts`` has the shortlist, filled up to whole classes of
    ``class_words`` with zeros, and then the total of every class of endings.
    """
    rng, short = np.random.default_rng(seed), len(counts) - ENDINGS
    inner = counts[:short].reshape(-1, class_words, 1) + 0.01
    outer = np.concatenate([inner.sum(1), counts[short:, None] + 1.0])
    draw = lambda *shape: (0.1 * rng.standard_normal(shape)).astype(np.float32)
    log = lambda share: np.log(share).astype(np.float32)
    return Weights(
        draw(3 * HIDDEN, len(counts)), draw(3 * HIDDEN, HIDDEN), draw(len(outer), HIDDEN), log(outer / outer.sum()),
        draw(len(inner), class_words, HIDDEN), log(inner / inner.sum(1, keepdims=True)))


def _pick(x: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """``x[:, columns]`` in row order; without bounds checks it takes half the time."""
    return np.take(x, columns, 1, mode="clip")


def advance(w: Weights, state: np.ndarray, tokens: np.ndarray) -> tuple:
    """The state after one more token in every column, and the gates."""
    inner, given = w.loop @ state, _pick(w.units, tokens)
    gates = 1 / (1 + np.exp(-(given[: 2 * HIDDEN] + inner[: 2 * HIDDEN])))
    reset, update = gates[:HIDDEN], gates[HIDDEN:]
    new = np.tanh(given[2 * HIDDEN :] + reset * inner[2 * HIDDEN :])
    return new + update * (state - new), (state, reset, update, new, inner[2 * HIDDEN :])


def class_of(w: Weights, tokens: np.ndarray) -> np.ndarray:
    classes, size, _ = w.words.shape
    return np.where(tokens < classes * size, tokens // size, tokens - classes * size + classes)


def _by_class(w: Weights, kind: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int, int]]]:
    """The order that sorts tokens by class, and where each class of the
    shortlist that occurs begins and ends in it."""
    order = np.argsort(kind.astype(np.int16 if len(w.classes) < 2**15 else np.int64), kind="stable")
    cuts = np.searchsorted(kind[order], np.arange(len(w.words) + 1)).tolist()
    return order, [(c, a, b) for c, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]


def _small(weights: np.ndarray, bias: np.ndarray) -> bool:
    """Whether all outputs can be raised to powers of e as they are.  States lie
    between -1 and 1, which bounds them."""
    return float((np.abs(weights).sum(-1, keepdims=True) + np.abs(bias)).max(initial=0)) < 80


def _powers(x: np.ndarray, small: bool) -> tuple[np.ndarray, np.ndarray | float]:
    """e to the power of ``x``, less the largest of each column unless they are small."""
    most = 0.0 if small else x.max(0)
    return np.exp(x if small else x - most), most


def _softmax(x: np.ndarray, small: bool) -> np.ndarray:
    """Shares of each column."""
    x, _ = _powers(x, small)
    x /= x.sum(0)
    return x


def _log_total(x: np.ndarray, small: bool) -> np.ndarray:
    x, most = _powers(x, small)
    return most + np.log(x.sum(0))


def log_likelihood(w: Weights, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Natural log of each token's probability; for words outside the
    shortlist, of their class."""
    kind, small = class_of(w, tokens), _small(w.classes, w.class_bias)
    x = w.classes @ states + w.class_bias
    out = x[kind, np.arange(len(tokens))] - _log_total(x, small)
    order, found = _by_class(w, kind)
    small = _small(w.words, w.word_bias)
    states, place = _pick(states, order), tokens[order] % w.words.shape[1]
    for c, a, b in found:
        x = w.words[c] @ states[:, a:b] + w.word_bias[c]
        out[order[a:b]] += x[place[a:b], np.arange(b - a)] - _log_total(x, small)
    return out


def score(w: Weights, texts: list[np.ndarray], end: int, room: int = 16_384) -> np.ndarray:
    """The log-likelihood of each whole text, whose last token is ``end``.

    Texts run side by side, longest first, in windows of about ``room``
    tokens; the state passes from one window to the next and texts that have
    ended leave.
    """
    sizes = np.array([len(t) for t in texts], int)
    order = np.argsort(-sizes, kind="stable")
    flat, begin = np.concatenate([*texts, np.zeros(0, int)]).astype(int), np.cumsum(sizes) - sizes
    begin, left, total = begin[order], sizes[order], np.zeros(len(texts))
    state, last, at = np.zeros((HIDDEN, len(texts)), np.float32), np.full(len(texts), end), 0
    while True:
        live = int(np.searchsorted(-left, -at))  # texts longer than ``at``
        if not live:
            break
        states, tokens, rows = [], [], []
        for _ in range(max(1, min(room // live, 1024))):
            live = int(np.searchsorted(-left[:live], -at))
            if not live:
                break
            state, _ = advance(w, state[:, :live], last[:live])
            last = flat[begin[:live] + at]
            states.append(state)
            tokens.append(last)
            rows.append(order[:live])
            at += 1
        found = log_likelihood(w, np.concatenate(states, 1), np.concatenate(tokens))
        total += np.bincount(np.concatenate(rows), found, len(texts))
    return total


def _gradients(w: Weights, state: np.ndarray, given: np.ndarray, wanted: np.ndarray, fresh: np.ndarray):
    """Loss gradients over one window of ``(time, lane)`` tokens; ``fresh``
    marks where a lane begins a new text.  Returns them and the last state."""
    steps, states, lanes = [], [], given.shape[1]
    for tokens, new in zip(given, fresh):
        state, kept = advance(w, np.where(new, np.float32(0), state), tokens)
        steps.append(kept)
        states.append(state)
    flat, target = np.concatenate(states, 1), wanted.ravel()
    kind, n = class_of(w, target), len(target)
    slope = _softmax(w.classes @ flat + w.class_bias, _small(w.classes, w.class_bias))
    slope[kind, np.arange(n)] -= 1
    g = Weights(*(np.zeros_like(x) for x in w))
    g.classes[:], g.class_bias[:] = slope @ flat.T, slope.sum(1, keepdims=True)
    back = w.classes.T @ slope
    order, found = _by_class(w, kind)
    small = _small(w.words, w.word_bias)
    sorted_states, place, more = _pick(flat, order), target[order] % w.words.shape[1], np.zeros_like(flat)
    for c, a, b in found:
        part = sorted_states[:, a:b]
        inner = _softmax(w.words[c] @ part + w.word_bias[c], small)
        inner[place[a:b], np.arange(b - a)] -= 1
        g.words[c], g.word_bias[c] = inner @ part.T, inner.sum(1, keepdims=True)
        more[:, a:b] = w.words[c].T @ inner
    unsorted = np.empty_like(order)
    unsorted[order] = np.arange(n)
    back += _pick(more, unsorted)
    carried, inputs = np.zeros_like(state), np.empty((3 * HIDDEN, n), np.float32)
    for t in range(len(given) - 1, -1, -1):
        before, reset, update, new, inner = steps[t]
        here = slice(t * lanes, (t + 1) * lanes)
        up = back[:, here] + carried
        d_new = up * (1 - update) * (1 - new**2)
        d_update = up * (before - new) * update * (1 - update)
        d_reset = d_new * inner * reset * (1 - reset)
        through = np.concatenate([d_reset, d_update, d_new * reset])
        g.loop[:] += through @ before.T
        carried = np.where(fresh[t], np.float32(0), up * update + w.loop.T @ through)
        inputs[: 2 * HIDDEN, here], inputs[2 * HIDDEN :, here] = through[: 2 * HIDDEN], d_new
    tokens = given.ravel()
    for row, x in zip(g.units, inputs):
        row[:] = np.bincount(tokens, x, len(row))
    for x in g:
        x /= n
    return g, state


def _streams(texts: Iterable[np.ndarray], room: int) -> Iterator[np.ndarray]:
    """All texts one after the other, in runs of about ``room`` tokens."""
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text)
        if size >= room:
            yield np.concatenate(held)
            held, size = [], 0
    if size:
        yield np.concatenate(held)


def train(
    w: Weights, texts: Iterable[np.ndarray], end: int, passes: int = 1, rate: float = 0.01,
    lanes: int = 512, steps: int = 24, room: int = 1_000_000,
) -> tuple[Weights, int]:
    """Truncated backpropagation through time with Adam over all texts.

    The texts follow each other in up to ``lanes`` streams and the state is
    carried from window to window; the last stream is filled up from the
    first.  Returns the new weights and the number of tokens in the texts.
    """
    w = Weights(*(x.copy() for x in w))
    mean, square = (Weights(*(np.zeros_like(x) for x in w)) for _ in range(2))
    count = read = 0
    for stream in _streams(texts, room):
        read += len(stream)
        wide = min(lanes, max(1, len(stream) // (8 * steps)))
        length = -(-len(stream) // wide)
        stream = np.ascontiguousarray(np.resize(stream, (wide, length)).T)
        given = np.concatenate([np.full((1, wide), end), stream[:-1]])
        for _ in range(passes):
            state = np.zeros((HIDDEN, wide), np.float32)
            for t in range(0, length, steps):
                part = given[t : t + steps]
                g, state = _gradients(w, state, part, stream[t : t + steps], part == end)
                count += 1
                pace = np.float32(rate * np.sqrt(1 - 0.99**count) / (1 - 0.9**count))
                for x, slope, m, s in zip(w, g, mean, square):
                    m += np.float32(0.1) * (slope - m)
                    s += np.float32(0.01) * (slope * slope - s)
                    x -= pace * m / (np.sqrt(s) + np.float32(1e-8))
    return w, read

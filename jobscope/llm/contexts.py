"""Byte-context automata: n-gram statistics compiled for one pass over a text.

Every context (the last few bytes) that was seen often enough is a state. A
context that lacks a byte hands over to its next shorter context: its failure
arc. The weight of that arc is the context's escape probability, which is the
share of novelties among what followed it (Witten and Bell's estimate), so each
state's probabilities sum to one. ``compile_contexts`` follows the failure arcs
once for every state and byte; a text then needs one look-up per byte.

Several models can share one automaton: the states are then the contexts of all
of them, and each byte gets one cost per model.

Texts come as ``arrowtext.spaced_words`` returns them, with ``END`` behind each
row. ``END`` also stands before a row's first byte, and no context reaches back
beyond it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

END = 0
LANE = 1024
BLOCK = 1 << 21


def gram_counts(symbols: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct windows of ``order`` earlier bytes and one more, with their counts.

    The last byte is the lowest of the packed number. ``symbols`` starts with a
    row; windows at the start are filled up with ``END``.
    """
    keys, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for _, window in gram_blocks(symbols, order):
        new, n = np.unique(window, return_counts=True)
        keys, counts = summed(np.concatenate([keys, new]), np.concatenate([counts, n]))
    return keys, counts


def gram_blocks(symbols: np.ndarray, order: int):
    """The window that ends at each byte, block by block, with each block's first position.

    Bytes before an ``END`` among the earlier ones are left out, that is, they are ``END``.
    """
    padded = np.concatenate([np.full(order, END, np.uint8), symbols])
    for a in range(0, len(symbols), BLOCK):
        part = padded[a : a + BLOCK + order]
        window = np.zeros(len(part) - order, np.uint64)
        for back in range(order + 1):
            window |= part[order - back : len(part) - back].astype(np.uint64) << np.uint64(8 * back)
        ends = np.flatnonzero(part == END) - order
        for back in range(1, order):
            after = ends + back
            after = after[(after >= 0) & (after < len(window))]
            window[after] &= np.uint64((1 << (8 * (back + 1))) - 1)
        yield a, window


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys with the sums of their counts."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(counts, first)


@dataclass
class ContextAutomaton:
    order: int
    classes: np.ndarray  # byte -> column of the tables
    width: int
    step: np.ndarray  # state * width + column -> next state * width
    cost: np.ndarray  # state * width + column -> log2 of the probability, per model

    def _arcs(self, columns: np.ndarray) -> np.ndarray:
        """The arc taken at each position after the first ``order`` ones.

        The state depends on the last ``order`` bytes alone, so the text is cut
        into lanes that advance together, each warmed up on the bytes before it.
        """
        n = len(columns) - self.order
        lanes = -(-n // LANE)
        x = np.concatenate([columns, np.zeros(lanes * LANE - n, columns.dtype)])
        arcs = np.empty((LANE, lanes), np.int32)
        state = np.zeros(lanes, np.int32)
        for t in range(LANE + self.order):
            arc = state + x[t : t + (lanes - 1) * LANE + 1 : LANE]
            if t >= self.order:
                arcs[t - self.order] = arc
            state = self.step[arc]
        return arcs.T.ravel()[:n]

    def log2(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Log2-probability of each row under each model (rows x models)."""
        out = np.zeros((len(starts) - 1, self.cost.shape[1]))
        padded = np.concatenate([np.full(self.order, END, np.uint8), symbols])
        for a in range(0, len(symbols), BLOCK):
            b = min(a + BLOCK, len(symbols))
            cost = self.cost[self._arcs(self.classes[padded[a : b + self.order]])]
            first, last = np.searchsorted(starts, a, "right") - 1, np.searchsorted(starts, b)
            edges = np.maximum(starts[first:last] - a, 0)
            out[first:last] += np.add.reduceat(cost, edges, axis=0, dtype=np.float64)
        return out


def compile_contexts(
    grams: list[tuple[np.ndarray, np.ndarray]], order: int, least_share: float
) -> ContextAutomaton:
    """An automaton from each model's ``gram_counts``.

    A context becomes a state if it makes up at least ``least_share`` of the
    bytes of some model, so there are at most ``order * models / least_share``.
    """
    seen = np.unique(np.concatenate([np.array([END, 32])] + [k & np.uint64(255) for k, _ in grams]).astype(np.uint8))
    classes = np.zeros(256, np.int32)  # column 0 stands for any byte not seen
    classes[seen] = np.arange(1, len(seen) + 1)
    width = len(seen) + 1
    unseen = 256 - len(seen)
    flat = np.full(width, 1 / 256)
    flat[0] = 1 / 256 if unseen else 0.0

    levels: list[np.ndarray] = []
    below, tables, steps = None, [], []
    for depth in range(order + 1):
        mask = np.uint64((1 << (8 * (depth + 1))) - 1)
        at_depth = [summed(k & mask, n) for k, n in grams]
        contexts = [np.zeros(1, np.uint64)] if depth == 0 else []
        for keys, n in at_depth if depth else []:
            found, total = summed(keys >> np.uint64(8), n)
            found = found[total >= max(2, least_share * n.sum())]
            for back in range(depth - 1):
                found = found[(found >> np.uint64(8 * back)) & np.uint64(255) != END]
            contexts.append(found)
        states = np.unique(np.concatenate(contexts)) if contexts else np.zeros(0, np.uint64)
        # The next shorter context of each state, by its position among all states.
        if depth:
            shorter = np.searchsorted(levels[-1], states & (mask >> np.uint64(16)))
        table = np.empty((len(states), width, len(grams)))
        for m, (keys, n) in enumerate(at_depth):
            counts = np.zeros((len(states), width))
            context = keys >> np.uint64(8)
            row = np.minimum(np.searchsorted(states, context), max(len(states) - 1, 0))
            known = states[row] == context if len(states) else np.zeros(len(keys), bool)
            column = classes[(keys & np.uint64(255)).astype(np.uint8)]
            counts[row[known], column[known]] = n[known]
            total, novel = counts.sum(1, keepdims=True), (counts > 0).sum(1, keepdims=True)
            parent = below[shorter, :, m] if depth else flat
            both = np.maximum(total + novel, 1)
            table[:, :, m] = np.where(total > 0, (counts + novel * parent) / both, parent)
        below = table
        tables.append(np.log2(np.maximum(table, 1e-300)).astype(np.float32))
        levels.append(states)

    # Where each arc leads: the longest state that ends the text read so far.
    offsets = np.concatenate([[0], np.cumsum([len(s) for s in levels])])
    byte_of = np.concatenate([[np.uint64(0)], seen.astype(np.uint64)])
    for depth, states in enumerate(levels):
        if depth:
            mask = np.uint64((1 << (8 * (depth - 1))) - 1)
            target = steps[-1][np.searchsorted(levels[depth - 1], states & mask)].copy()
        else:
            target = np.zeros((1, width), np.int64)
        if depth < order and len(levels[depth + 1]):
            longer = levels[depth + 1]
            wanted = (states[:, None] << np.uint64(8)) | byte_of[None, :]
            place = np.minimum(np.searchsorted(longer, wanted), len(longer) - 1)
            found = longer[place] == wanted
            found[:, 0] = False
            target[found] = offsets[depth + 1] + place[found]
        steps.append(target)
    step = (np.concatenate(steps) * width).astype(np.int32).ravel()
    return ContextAutomaton(order, classes, width, step, np.concatenate(tables).reshape(-1, len(grams)))

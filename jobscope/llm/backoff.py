"""A weighted backoff automaton over bytes: smoothed n-grams as states with failure arcs.

A state is a context: the last few bytes. It has an arc for each byte that
followed it in the corpus, which carries the byte's log2-probability and leads to
the longest state that ends the text read so far. For any other byte its failure
arc leads to the next shorter context, at the cost of the escape probability. That is the
share of novelties among what followed the context (Witten and Bell's estimate), and
the probabilities of a state sum to one with it. The empty context has an arc for every byte.

Only frequent contexts become states, so the automaton has a bounded size. Reading a
text tells which bytes met a state that says all about them; see ``read``.
"""

from __future__ import annotations

import numpy as np

from jobscope.llm.contexts import END

LANE = 512


def smoothed(
    keys: np.ndarray, counts: np.ndarray, below: np.ndarray, depths: range, least: float
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Probability of each gram's last byte after the earlier ones, and the arcs of frequent contexts.

    ``below`` has the probabilities by contexts shorter than ``depths``. The grams must be
    all those that share a context of the first depth with one of them. Contexts
    that were never seen, or that reach beyond an ``END``, hand over to shorter ones.
    A context is frequent if its arcs were taken ``least`` times on average.
    """
    arcs = [(np.zeros(0, np.int32), np.zeros(0, np.uint64), np.zeros(0), np.zeros(0))]
    for depth in depths if len(keys) else ():
        grams, first, place = np.unique(
            keys & np.uint64((1 << (8 * (depth + 1))) - 1), return_index=True, return_inverse=True
        )
        n, context = np.bincount(place, counts), grams >> np.uint64(8)
        starts = np.flatnonzero(np.concatenate([[True], context[1:] != context[:-1]]))
        size = np.diff(np.append(starts, len(grams)))
        total = np.repeat(np.add.reduceat(n, starts), size)
        novel = np.repeat(np.add.reduceat((n > 0).astype(np.int64), starts), size)
        valid = total > 0
        for back in range(depth - 1):
            valid &= (context >> np.uint64(8 * back)) & np.uint64(255) != END
        parent, both = below[first], np.maximum(total + novel, 1)
        found = np.where(valid, (n + novel * parent) / both, parent)
        arc = valid & (n > 0) & ((total >= least * novel) | (depth == 0))
        arcs.append((np.full(np.count_nonzero(arc), depth, np.int32), grams[arc], found[arc], (novel / both)[arc]))
        below = found[place]
    names = ("depth", "key", "probability", "escape")
    return below, {name: np.concatenate(parts) for name, parts in zip(names, zip(*arcs))}


def grams_at(symbols: np.ndarray, order: int, places: np.ndarray) -> np.ndarray:
    """The packed gram that ends at each of ``places``, as ``contexts.gram_blocks`` has it."""
    padded = np.concatenate([np.full(order, END, np.uint8), symbols])
    grams = padded[places + order].astype(np.uint64)
    inside = np.ones(len(places), bool)
    for back in range(1, order + 1):
        byte = np.where(inside, padded[places + order - back], END)
        grams |= byte.astype(np.uint64) << np.uint64(8 * back)
        inside &= byte != END
    return grams


class BackoffAutomaton:
    """States are numbered from 0, the empty context. Arcs are found by hash of state and byte."""

    FREE = np.uint32((1 << 32) - 1)

    def __init__(self, order: int, depth: np.ndarray, key: np.ndarray, probability: np.ndarray, escape: np.ndarray):
        """From the arcs that ``smoothed`` returns, in any order."""
        self.order = order
        at_root = depth == 0
        unseen = escape[at_root][0] if at_root.any() else 1.0
        root = np.full(256, max(unseen, 1e-300) / 256)
        root[key[at_root].astype(np.int64)] = probability[at_root]
        contexts, grams, weights, numbers = [np.zeros(1, np.uint64)], [np.arange(256, dtype=np.uint64)], [root], [np.zeros(256, np.int64)]
        shorter, escapes, whole = [np.zeros(1, np.int64)], [np.ones(1)], [np.zeros(1, bool)]
        offsets = [0, 1]
        for d in range(1, order + 1):
            here = np.flatnonzero(depth == d)
            here = here[np.argsort(key[here])]
            rest = (key[here] >> np.uint64(8)) & np.uint64((1 << (8 * (d - 1))) - 1)
            here = here[np.isin(rest, contexts[-1])]
            states, first, number = np.unique(key[here] >> np.uint64(8), return_index=True, return_inverse=True)
            rest = states & np.uint64((1 << (8 * (d - 1))) - 1)
            shorter.append(offsets[d - 1] + np.searchsorted(contexts[-1], rest))
            escapes.append(escape[here][first])
            whole.append((states >> np.uint64(8 * (d - 1)) == END) | (d == order))
            contexts.append(states)
            grams.append(key[here])
            weights.append(probability[here])
            numbers.append(offsets[d] + number)
            offsets.append(offsets[d] + len(states))

        leads = np.zeros(256, np.int64)
        following = []
        for d in range(order + 1):
            if d:
                rest = grams[d] & np.uint64((1 << (8 * d)) - 1)
                leads = leads[np.searchsorted(grams[d - 1], rest)]
            if d < order and len(contexts[d + 1]):
                place = np.minimum(np.searchsorted(contexts[d + 1], grams[d]), len(contexts[d + 1]) - 1)
                leads = np.where(contexts[d + 1][place] == grams[d], offsets[d + 1] + place, leads)
            following.append(leads)

        self.shorter = np.concatenate(shorter).astype(np.uint32)
        self.escape = np.log2(np.concatenate(escapes)).astype(np.float32)
        self.whole = np.concatenate(whole)
        byte = np.concatenate(grams) & np.uint64(255)
        self._store(
            (np.concatenate(numbers).astype(np.uint32) << np.uint32(8)) | byte.astype(np.uint32),
            np.log2(np.concatenate(weights)).astype(np.float32),
            np.concatenate(following).astype(np.uint32),
        )

    def _store(self, arcs: np.ndarray, bits: np.ndarray, leads: np.ndarray) -> None:
        size = (len(arcs) * 3 // 2).bit_length()
        self.shift, self.last = np.uint32(32 - size), (1 << size) - 1
        self.arcs, self.bits, self.leads = np.full(1 << size, self.FREE), np.zeros(1 << size, np.float32), np.zeros(1 << size, np.uint32)
        slot = self._slots(arcs)
        while len(arcs):
            free = self.arcs[slot] == self.FREE
            self.arcs[slot[free]] = arcs[free]
            done = self.arcs[slot] == arcs
            self.bits[slot[done]], self.leads[slot[done]] = bits[done], leads[done]
            arcs, bits, leads, slot = arcs[~done], bits[~done], leads[~done], (slot[~done] + 1) & self.last

    def _slots(self, arcs: np.ndarray) -> np.ndarray:
        return ((arcs * np.uint32(0x9E3779B1)) >> self.shift).astype(np.int64)

    def _advance(self, state: np.ndarray, byte: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log2-probability of each next byte, and the states that follow."""
        arc = (state << np.uint32(8)) | byte
        slot = self._slots(arc)
        there = self.arcs[slot]
        left = np.flatnonzero(there != arc)
        escaped = np.zeros(len(state), np.float32)
        state, there, at = state[left], there[left], slot[left]
        while len(left):
            # A free slot says that the state has no such arc: it fails over to the shorter context.
            fails = there == self.FREE
            escaped[left[fails]] += self.escape[state[fails]]
            state[fails] = self.shorter[state[fails]]
            arc = (state << np.uint32(8)) | byte[left]
            at = np.where(fails, self._slots(arc), (at + 1) & self.last)
            there = self.arcs[at]
            slot[left] = at
            more = there != arc
            left, state, there, at = left[more], state[more], there[more], at[more]
        return escaped + self.bits[slot], self.leads[slot]

    def read(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log2-probability of each byte, from left to right, and whether it is final.

        It isn't where a longer context than the state's could know more. The state
        depends on the last ``order`` bytes alone, so the text is cut into lanes that
        advance together, each warmed up on the bytes before it.
        """
        n, lanes = len(symbols), -(-len(symbols) // LANE)
        if not n:
            return np.zeros(0, np.float32), np.zeros(0, bool)
        padded = np.full(lanes * LANE + self.order, END, np.uint8)
        padded[self.order : self.order + n] = symbols
        columns = np.lib.stride_tricks.sliding_window_view(padded, LANE + self.order)[::LANE].T.astype(np.uint32)
        bits, final = np.empty((LANE, lanes), np.float32), np.empty((LANE, lanes), bool)
        state = np.zeros(lanes, np.uint32)
        for t, byte in enumerate(columns, -self.order):
            if t >= 0:
                final[t] = self.whole[state]
            cost, state = self._advance(state, byte)
            if t >= 0:
                bits[t] = cost
        return bits.T.ravel()[:n], final.T.ravel()[:n]

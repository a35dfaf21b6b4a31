"""Least-cost repairs of turn sequences, many sequences at a time with numpy.

A repair leads through a graph.  Its nodes are the places between turns, each with the role that the
repaired conversation ended in so far; its arcs are edits, written as letters:

    K  keep the turn                        costs 0
    R  keep it with the role that fits      costs 3
    D  delete it                            costs 4
    I  insert an empty turn that fits       costs 3

Keeping a truncated turn under either role costs 3 more.  The cost of the cheapest way to the end is found from the end
backwards.  Of the arcs that lie on a cheapest way, the first in order of the letters is followed: all nodes
are ranked by the next 1, 2, 4, ... letters of their audit, while pointers to the node so many letters ahead
double in reach.  Ranks choose among arcs, and the pointers give every letter of the chosen path at once.
From a node, each letter leads to one other node only, so an audit and the turns fix the repaired conversation.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Initials of roles as numbers; all others count as 3.
SYSTEM, USER, ASSISTANT, OTHER = range(4)
#: Faults of a turn, added to its role as ``role + 4 * fault``.
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
#: Stands after the last turn of a conversation.
END = 16
#: Roles that a repaired conversation can have ended in: none yet, system, user, assistant.
NOTHING, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
LETTERS = np.frombuffer(b" DIKR", np.uint8)
_FAR = np.int64(1) << 60
#: Where a user or assistant turn, whichever fits, leads from each state.
_NEXT = np.array([AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER])
#: Where a turn that keeps its role leads from each state; -1 if it does not fit.
_KEPT = np.array([[AFTER_SYSTEM, -1, -1, -1], [AFTER_USER, AFTER_USER, -1, AFTER_USER], [-1, -1, AFTER_ASSISTANT, -1], [-1, -1, -1, -1]])


@dataclass
class Layout:
    """Sequences laid end to end, longest first, each with one more place after its last code."""

    order: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    codes: np.ndarray

    @classmethod
    def of(cls, sequences: list[np.ndarray]) -> Layout:
        lengths = np.array([len(s) for s in sequences], np.int64)
        order = np.argsort(-lengths, kind="stable")
        lengths = lengths[order]
        starts = np.concatenate([[0], np.cumsum(lengths + 1)[:-1]]).astype(np.int64)
        codes = np.zeros(int((lengths + 1).sum()), np.uint8)
        for start, i in zip(starts, order, strict=True):
            codes[start : start + len(sequences[i])] = sequences[i]
        return cls(order, starts, lengths, codes)


def _edits(codes: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Costs of deleting, keeping and re-roling each turn and going on to the end, per state.

    ``after`` has the costs from the place behind each turn: one row per turn, then state, then target.
    """
    role, fault, end = codes & 3, codes >> 2 & 3, codes == END
    kept = _KEPT[role]
    gone = (fault == BLANK) | (fault == DUPLICATE)
    cut = np.where(fault == TRUNCATED, 3, 0)[:, None, None]
    delete = np.where(end[:, None, None], _FAR, after + 4)
    keep = np.where((kept < 0)[:, :, None], _FAR, np.take_along_axis(after, np.maximum(kept, 0)[:, :, None], axis=1) + cut)
    closing = np.isin(np.arange(4), [NOTHING, AFTER_ASSISTANT])[None, :, None]
    keep = np.where(end[:, None, None], np.where(closing, after, _FAR), keep)
    again = after[:, _NEXT] + 3 + cut
    never = (gone & ~end)[:, None, None]
    return delete, np.where(never, _FAR, keep), np.where(never | end[:, None, None], _FAR, again)


def costs(layout: Layout, last: np.ndarray) -> np.ndarray:
    """Least cost from every place and state to the end of its sequence.

    ``last`` has the costs behind each sequence's end (in the layout's order): sequence, state, target.
    """
    out = np.full((len(layout.codes), *last.shape[1:]), _FAR)
    out[layout.starts + layout.lengths] = last
    for step in range(1, int(layout.lengths.max(initial=0)) + 1):
        active = int(np.searchsorted(-layout.lengths, -step, "right"))
        at = layout.starts[:active] + layout.lengths[:active] - step
        best = np.minimum.reduce(_edits(layout.codes[at], out[at + 1]))
        for _ in range(3):  # inserted turns lead through at most three states
            best = np.minimum(best, best[:, _NEXT] + 3)
        out[at] = np.minimum(best, _FAR)
    return out


def passage_costs(sequences: list[np.ndarray]) -> np.ndarray:
    """Per sequence: the least cost from each state before it to each state behind it."""
    layout = Layout.of(sequences)
    ways = np.where(np.eye(4, dtype=bool), 0, _FAR)
    out = np.empty((len(sequences), 4, 4), np.int64)
    out[layout.order] = costs(layout, np.broadcast_to(ways, (len(sequences), 4, 4)))[layout.starts]
    return out


def _ranked_arcs(layout: Layout, cost: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Per node: the letter of the least audit's first edit, its number of letters, and doubled pointers."""
    nodes = np.arange(len(layout.codes) * 4).reshape(-1, 4)
    final = np.zeros(len(nodes), bool)
    final[layout.starts + layout.lengths] = True
    rows = np.flatnonzero(~final)
    codes, after = layout.codes[rows], cost[rows + 1][:, :, None]
    delete, keep, again = (x[:, :, 0] for x in _edits(codes, after))
    insert = cost[rows][:, _NEXT] + 3
    kept = np.where((codes == END)[:, None], np.arange(4), np.maximum(_KEPT[codes & 3], 0))
    behind = nodes[rows + 1]
    ends = np.stack([behind, nodes[rows][:, _NEXT], np.take_along_axis(behind, kept, axis=1), behind[:, _NEXT]], axis=2)
    cheapest = (np.stack([delete, insert, keep, again], axis=2) == cost[rows][:, :, None]) & (cost[rows] < _FAR)[:, :, None]

    letter, pointer = np.zeros(nodes.size, np.int64), nodes.ravel().copy()
    first = cheapest.argmax(axis=2)
    open_ = cheapest.any(axis=2)
    letter[nodes[rows]] = np.where(open_, first + 1, 0)
    pointer[nodes[rows]] = np.where(open_, np.take_along_axis(ends, first[:, :, None], axis=2)[:, :, 0], nodes[rows])
    rank, length, reach = letter.copy(), (letter > 0).astype(np.int64), [pointer]
    while (letter[pointer] > 0).any():
        rank = np.unique(rank * (int(rank.max()) + 1) + rank[pointer], return_inverse=True)[1]
        length = length + length[pointer]
        pointer = pointer[pointer]
        reach.append(pointer)
    # Of a node's cheapest arcs, the one with the least letter and then the least rank where it ends.
    key = np.where(cheapest, np.arange(1, 5) * (int(rank.max(initial=0)) + 1) + rank[ends], np.iinfo(np.int64).max)
    letter[nodes[rows]] = np.where(open_, key.argmin(axis=2) + 1, 0)
    return letter, length, reach


def least_paths(sequences: list[np.ndarray], last: np.ndarray) -> tuple[np.ndarray, list[list[str]], np.ndarray]:
    """Per sequence and state before it: the cost to the end, the least audit, and the state it ends in.

    ``last`` has, per sequence, the costs from each state behind it.
    """
    layout = Layout.of(sequences)
    cost = costs(layout, last[layout.order][:, :, None])[:, :, 0]
    letter, length, reach = _ranked_arcs(layout, cost)
    entries = (layout.starts[:, None] * 4 + np.arange(4)).ravel()
    sizes = length[entries]
    node = np.repeat(entries, sizes)
    step = np.arange(len(node)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    for power, pointer in enumerate(reach):
        node = np.where(step >> power & 1, pointer[node], node)
    text = LETTERS[letter[node]].tobytes().decode()
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    audits: list[list[str]] = [[] for _ in sequences]
    for i, number in enumerate(layout.order):
        closed = int(sequences[number][-1:] == END)  # the end itself is no edit
        audits[number] = [text[bounds[k] : bounds[k + 1] - closed] for k in range(4 * i, 4 * i + 4)]
    total, exits = np.empty((2, len(sequences), 4), np.int64)
    total[layout.order] = cost[layout.starts]
    exits[layout.order] = (reach[-1][entries] % 4).reshape(-1, 4)
    return total, audits, exits

"""A small causal self-attention model over subword ids, in numpy.

One attention layer reads a window of ids; the next id is predicted down a
Huffman tree over the vocabulary, one binary decision per branching.  The tree and the
first guess of every decision come from corpus counts, so an untrained model
predicts by frequency alone.
"""

from __future__ import annotations

import heapq
from functools import cached_property

import numpy as np

from postlens.llm.arrays import ragged

WINDOW = 32
STRIDE = 24
DIMENSIONS = 16
RATE = 0.1
# So many branchings, those that most ids pass, are worked out for every place at once.
COMMON = 64


class Tree:
    """For each id, the decisions that lead to it: which branching, and which side."""

    def __init__(self, counts: np.ndarray) -> None:
        size = len(counts)
        weight = np.concatenate([counts + 0.5, np.zeros(size - 1)])
        parent, side = np.zeros(2 * size - 1, np.int64), np.zeros(2 * size - 1, np.float32)
        heap = list(zip(weight[:size].tolist(), range(size)))
        heapq.heapify(heap)
        self.first_guess = np.zeros(size - 1, np.float32)
        for node in range(size, 2 * size - 1):
            (one, left), (other, right) = heapq.heappop(heap), heapq.heappop(heap)
            parent[[left, right]], side[[left, right]] = node, (-1, 1)
            self.first_guess[node - size] = np.log(other / one)
            heapq.heappush(heap, (one + other, node))
        at, steps, sides = np.arange(size), [], []
        while (at < 2 * size - 2).any():
            inner = at < 2 * size - 2
            steps.append(np.where(inner, parent[at] - size, -1))
            sides.append(side[at])
            at = np.where(inner, parent[at], at)
        steps, sides = np.array(steps).T, np.array(sides).T
        self.lengths = (steps >= 0).sum(axis=1)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.nodes, self.sides = steps[steps >= 0], sides[steps >= 0]
        # Branchings are numbered by rising weight, and each id's decisions begin with the rarest.
        self.first_common = max(0, size - 1 - COMMON)
        self.rare = (steps >= 0).sum(axis=1) - (steps >= self.first_common).sum(axis=1)

    @cached_property
    def common_sides(self) -> np.ndarray:
        """For each id, its side at every common branching, or 0; made where it is used, since it is large to ship."""
        common, owner = self.nodes >= self.first_common, np.repeat(np.arange(len(self.lengths)), self.lengths)
        sides = np.zeros((len(self.lengths), len(self.first_guess) - self.first_common), np.int8)
        sides[owner[common], self.nodes[common] - self.first_common] = self.sides[common]
        return sides

    def decisions(self, ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The first ``lengths`` branchings and sides of all ids in one row, and where each id's begin."""
        at = ragged(self.starts.take(ids), lengths)
        return self.nodes.take(at), self.sides.take(at), np.cumsum(lengths) - lengths


def first_parameters(tree: Tree, seed: int = 1) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)

    def normal(*shape: int) -> np.ndarray:
        return (rng.standard_normal(shape) / np.sqrt(DIMENSIONS)).astype(np.float32)

    size = len(tree.lengths)
    return {"embedding": normal(size, DIMENSIONS), **{k: normal(DIMENSIONS, DIMENSIONS) for k in ("query", "key", "value", "own")},
            "distance": np.zeros(WINDOW, np.float32), "branch": np.zeros((size - 1, DIMENSIONS), np.float32),
            "guess": tree.first_guess.copy()}


DISTANCES = np.subtract.outer(np.arange(WINDOW), np.arange(WINDOW))
MASK = np.where(DISTANCES < 0, -np.inf, 0).astype(np.float32)
ROOT = np.float32(np.sqrt(DIMENSIONS))


def row_sums(rows: np.ndarray) -> np.ndarray:
    """Sums over the last axis; for short rows a product is faster than ``sum``."""
    return rows @ np.ones(rows.shape[-1], rows.dtype)


def blend(own: np.ndarray, query: np.ndarray, key: np.ndarray, value: np.ndarray, distance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hidden state at every place of each window, from that place and those before it, and the weights of all places."""
    weights = query @ key.transpose(0, 2, 1)
    weights += distance[np.abs(DISTANCES)] + MASK
    np.exp(np.minimum(weights, 80, out=weights), out=weights)
    weights /= weights.sum(axis=2, keepdims=True)
    hidden = weights @ value
    hidden += own
    return hidden, weights


def projected(p: dict[str, np.ndarray]) -> np.ndarray:
    """What each id brings to :func:`blend`, side by side, so that scoring only looks it up."""
    scaled = p["query"] / ROOT
    return p["embedding"] @ np.concatenate([p["own"], scaled, p["key"], p["value"]], axis=1)


def log_probabilities(p: dict[str, np.ndarray], tree: Tree, hidden: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Natural log P(target) after each hidden state."""
    lengths = tree.lengths.take(targets)
    nodes, sides, starts = tree.decisions(targets, lengths)
    margins = np.einsum("ij,ij->i", np.repeat(hidden, lengths, axis=0), p["branch"].take(nodes, axis=0)) + p["guess"].take(nodes)
    return -np.add.reduceat(np.log1p(np.exp(np.minimum(-sides * margins, 80))), starts, dtype=np.float64)


def totals(at: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each number in ``at`` once, and the sum of its rows."""
    # Numbers of 16 bits sort in linear time.
    order = np.argsort(at.astype(np.min_scalar_type(at.max(initial=0))), kind="stable")
    at = at.take(order)
    first = np.flatnonzero(np.diff(at, prepend=-1))
    return at.take(first), np.add.reduceat(rows.take(order, axis=0), first)


def train_step(p: dict[str, np.ndarray], squares: dict[str, np.ndarray], tree: Tree, ids: np.ndarray, targets: np.ndarray) -> None:
    """One step up the gradient of the mean log probability, with a rate per parameter (Adagrad)."""
    given, wanted = ids.ravel(), targets.ravel()
    x = p["embedding"].take(given, axis=0)
    own, query, key, value = ((x @ p[k]).reshape(*ids.shape, DIMENSIONS) for k in ("own", "query", "key", "value"))
    query /= ROOT
    blended, weights = blend(own, query, key, value, p["distance"])
    hidden = blended.reshape(-1, DIMENSIONS)

    # The pull of a decision is its side times the probability of the other side: s * (1 - s * tanh(margin / 2)) / 2.
    common = slice(tree.first_common, None)
    branch, sides = p["branch"][common], tree.common_sides.take(wanted, axis=0).astype(np.float32)
    pull = hidden @ (branch.T / 2)
    pull += p["guess"][common] / 2
    np.tanh(pull, out=pull)
    pull *= sides
    np.subtract(1, pull, out=pull)
    pull *= sides / 2
    d_hidden = pull @ branch
    moves = [("branch", common, pull.T @ hidden), ("guess", common, row_sums(pull.T))]

    lengths = tree.rare.take(wanted)
    nodes, sides, starts = tree.decisions(wanted, lengths)
    if len(nodes):
        branch, before = p["branch"].take(nodes, axis=0), np.repeat(hidden, lengths, axis=0)
        pull = sides * (1 - sides * np.tanh((row_sums(before * branch) + p["guess"].take(nodes)) / 2)) / 2
        some = np.flatnonzero(lengths)
        d_hidden[some] += np.add.reduceat(pull[:, None] * branch, starts[some])
        found, sums = totals(nodes, np.column_stack([before, np.ones_like(pull)]) * pull[:, None])
        moves += [("branch", found, sums[:, :-1]), ("guess", found, sums[:, -1])]

    d_hidden = d_hidden.reshape(blended.shape)
    d_scores = d_hidden @ value.transpose(0, 2, 1)
    d_scores -= row_sums(d_hidden * (blended - own))[:, :, None]
    d_scores *= weights
    d = {"query": d_scores @ key / ROOT, "key": d_scores.transpose(0, 2, 1) @ query, "value": weights.transpose(0, 2, 1) @ d_hidden, "own": d_hidden}
    d = {k: g.reshape(-1, DIMENSIONS) for k, g in d.items()}
    moves += [(k, slice(None), x.T @ g) for k, g in d.items()]
    moves += [("distance", slice(None), np.bincount(np.abs(DISTANCES).ravel(), d_scores.sum(axis=0).ravel(), WINDOW)),
              ("embedding", *totals(given, sum(g @ p[k].T for k, g in d.items())))]
    for name, at, gradient in moves:
        gradient = gradient / targets.size
        square = squares[name][at] + gradient ** 2
        squares[name][at] = square
        p[name][at] += (RATE * gradient / np.sqrt(square + 1e-8)).astype(p[name].dtype)


def windows(ids: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows over a text, what follows each place, and which places count.

    The text begins and ends with the end mark.  Windows overlap, so that a
    place has context before it; every id counts in the first window that has it.
    """
    given = np.concatenate([[end], ids])
    starts = np.arange(0, max(1, len(given) - (WINDOW - STRIDE)), STRIDE)
    at = starts[:, None] + np.arange(WINDOW)
    counts = at < len(given)
    counts[1:, :WINDOW - STRIDE] = False
    following = np.concatenate([ids, [end]])
    at = np.minimum(at, len(given) - 1)
    return given[at], following[at], counts

"""Gradient-boosted regression trees fitted per series (Friedman, 2002; Chen and Guestrin, 2016).

Squared loss, exact greedy splits with L2-regularised leaves, depth-wise
growth, row subsampling per tree and feature subsampling per tree. Each series
has its own seeded random stream, so results do not depend on how series are
batched. The kernel grows the trees of a block of equal-length series at once:
at every depth it scores every split threshold of every node with cumulative
gradient sums over the pre-sorted feature columns.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

N_TREES = 100
LEARNING_RATE = 0.1
MAX_DEPTH = 6
MIN_CHILD_WEIGHT = 1.0
L2 = 1.0
SUBSAMPLE = 0.8
COLSAMPLE = 0.8
SEED = 42
MIN_GAIN = 1e-6
BLOCK = 256


class Forest:
    """Trees of a block of series: per depth the split feature (-1 = none) and threshold of each tree's nodes, then leaf values."""

    def __init__(self, base, feats, thrs, leaves):
        self.base, self.feats, self.thrs, self.leaves = base, feats, thrs, leaves

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Predictions of shape ``(series, rows)``; all trees are walked at once, a depth at a time."""
        b_count, m, n_feat = x.shape
        n_trees = len(self.leaves)
        tree = np.arange(n_trees * b_count).reshape(n_trees, b_count, 1)
        x_flat, x_row = x.ravel(), np.arange(b_count * m).reshape(b_count, m) * n_feat
        node = np.zeros((n_trees, b_count, m), dtype=np.int64)
        for d, (feat, thr) in enumerate(zip(self.feats, self.thrs)):
            at = tree * 2**d + node
            f = feat.ravel()[at]
            node = 2 * node + ((f >= 0) & (x_flat[x_row + np.maximum(f, 0)] >= thr.ravel()[at]))
        values = self.leaves.ravel()[tree * self.leaves.shape[2] + node]
        return np.add.reduce(np.concatenate([np.repeat(self.base[:, None], m, 1)[None], values]), axis=0)


def _series_rng(key: int) -> np.random.Generator:
    return np.random.default_rng([SEED, int(key) & 0xFFFFFFFF, (int(key) >> 32) & 0xFFFFFFFF])


def _samples(keys, n_trees: int, n: int, n_feat: int, k_feat: int, subsample: float) -> tuple[np.ndarray, np.ndarray]:
    """Which rows each tree of each series learns from, and its ``k_feat`` features in ascending order.

    The features are drawn with Floyd's algorithm, for all trees of a series at
    once: the last ``k_feat`` numbers below ``n_feat`` each draw a number up to
    themselves, and are taken in its place if it is taken already. (The draws
    after these are those that ``Generator.choice`` spends on their order.)
    """
    last = np.arange(n_feat - k_feat, n_feat)
    highs = np.tile(np.concatenate([last, np.arange(k_feat - 1, 0, -1)]), (n_trees, 1))
    row_keep = np.empty((len(keys), n_trees, n), dtype=bool)
    drawn = np.empty((len(keys), *highs.shape), dtype=np.int64)
    for i, key in enumerate(keys):
        rng = _series_rng(key)
        row_keep[i] = rng.random((n_trees, n)) < subsample
        drawn[i] = rng.integers(0, highs, endpoint=True)
    taken = np.zeros((len(keys), n_trees, n_feat), dtype=bool)
    for j, own in enumerate(last):
        pick = drawn[:, :, j, None]
        pick = np.where(np.take_along_axis(taken, pick, 2), own, pick)
        np.put_along_axis(taken, pick, True, 2)
    return row_keep, np.nonzero(taken)[2].reshape(len(keys), n_trees, k_feat)


def _fit_block(x, y, keys, n_trees, lr, depth, lam, mcw, subsample, colsample):
    """Grow the trees of a block of series, a depth at a time for all series and sampled features.

    A row's sort key packs its node, the dense rank of its value and its number,
    so one sort of plain integers orders the sampled rows of every node by every
    feature. Nodes take up the same places in the order of each feature, so the
    rows on either side of a threshold are counted once for all features. Rows
    that a tree doesn't learn from are sorted behind all nodes.
    """
    b_count, n, n_feat = x.shape
    k_feat = max(1, int(colsample * n_feat))
    row_keep, col_keep = _samples(keys, n_trees, n, n_feat, k_feat, subsample)
    row_bits, rank_bits = int(b_count * n).bit_length(), int(n).bit_length()
    low, shift = (1 << row_bits) - 1, row_bits + rank_bits
    whole = np.int32 if shift + depth + 1 < 31 else np.int64
    order = np.argsort(x, axis=1, kind="stable")
    xs = np.take_along_axis(x, order, 1)
    dense, ranked = np.zeros((2, b_count, n, n_feat), dtype=whole)
    np.cumsum(xs[:, 1:] > xs[:, :-1], axis=1, out=dense[:, 1:])
    np.put_along_axis(ranked, order, dense, 1)
    ranked = np.ascontiguousarray(((ranked << row_bits) | np.arange(b_count * n, dtype=whole).reshape(b_count, n, 1)).transpose(2, 0, 1))
    base = y.mean(1)
    pred = np.repeat(base[:, None], n, 1)
    series = np.arange(b_count)[:, None]
    x_flat, x_row = x.ravel(), np.arange(b_count * n).reshape(b_count, n) * n_feat
    feats = [np.empty((n_trees, b_count, 2**d), dtype=np.int64) for d in range(depth)]
    thrs = [np.empty((n_trees, b_count, 2**d)) for d in range(depth)]
    leaves = np.empty((n_trees, b_count, 2**depth))
    # Large intermediates are written into the same few arrays again and again.
    whole_shape = (k_feat, b_count, n)
    key, at_row, differ = np.empty(whole_shape, whole), np.empty(whole_shape, np.intp), np.empty(whole_shape, whole)
    for t in range(n_trees):
        keep = row_keep[:, t]
        left_out = np.flatnonzero(~keep)
        h = keep.astype(float)
        g = (pred - y) * h
        g_flat, h_flat = g.ravel(), h.ravel()
        places = int(keep.sum(axis=1).max())
        counted, first_place = np.arange(1.0, places + 1), series * places
        own = col_keep[:, t].T
        own_ranked = ranked[own, series.T]
        left, right = np.empty((2, k_feat, b_count, places))
        apart = np.ones((k_feat, b_count, places), dtype=bool)
        rows_at, unlike = at_row.ravel()[: left.size].reshape(left.shape), differ[:, :, : places - 1]
        node = np.zeros((b_count, n), dtype=np.int64)
        for d in range(depth):
            k = 2**d + 1  # the last one stands for the rows left out
            at = series * k + node
            g_node, h_node = np.bincount(at.ravel(), g_flat, b_count * k), np.bincount(at.ravel(), h_flat, b_count * k)
            parent = g_node**2 / (h_node + lam)
            g_before, h_before = (np.cumsum(v.reshape(b_count, k), 1).ravel() - v for v in (g_node, h_node))
            np.add(own_ranked, (np.where(keep, node, k - 1) << shift).astype(whole), out=key)
            key.sort(axis=2)
            place = series * k + (key[0, :, :places] >> shift)
            left_rows = counted - h_before[place]
            right_rows = h_node[place] - left_rows
            open_to = (left_rows >= mcw) & (right_rows >= max(mcw, 1))
            # Gains of all thresholds; those that leave too few rows on a side get none.
            np.bitwise_and(key[:, :, :places], low, out=rows_at)
            np.take(g_flat, rows_at, out=right, mode="clip")
            np.cumsum(right, axis=2, out=left)
            np.subtract(left, g_before[place], out=left)
            np.subtract(g_node[place], left, out=right)
            for total, rows in ((left, left_rows), (right, right_rows)):
                np.multiply(total, total, out=total)
                np.divide(total, np.where(open_to, rows + lam, np.inf), out=total)
            np.add(left, right, out=left)
            np.subtract(left, parent[place], out=left)
            np.bitwise_xor(key[:, :, 1:places], key[:, :, : places - 1], out=unlike)
            np.greater(unlike, low, out=apart[:, :, :-1])
            gain = np.multiply(left, apart, out=left)
            # The best gain of each node, and its first feature and place with that gain.
            filled = np.flatnonzero(h_node)
            highest = gain.max(axis=0)
            best = np.maximum.reduceat(highest.ravel(), filled // k * places + h_before[filled].astype(np.intp))
            top = np.full(b_count * k, np.inf)
            top[filled] = np.where(best > MIN_GAIN, best, np.inf)
            hits = np.flatnonzero(highest == top[place])
            f_hit = (gain.reshape(k_feat, -1)[:, hits] == highest.ravel()[hits]).argmax(axis=0)
            first = np.full(b_count * k, gain.size)
            np.minimum.at(first, place.ravel()[hits], f_hit * (b_count * places) + hits)
            split = np.flatnonzero(first < gain.size)
            f_hit, b_hit, p_hit = np.unravel_index(first[split], gain.shape)
            best_f, below, above = np.full(b_count * k, -1), np.zeros(b_count * k), np.zeros(b_count * k)
            best_f[split] = own[f_hit, b_hit]
            below[split], above[split] = x_flat[(key[f_hit, b_hit, [p_hit, p_hit + 1]] & low) * n_feat + best_f[split]]
            # A threshold lies halfway to the node's next value, be it of a row left out.
            f_row = best_f[at]
            value = x_flat[x_row + np.maximum(f_row, 0)]
            at_out, value_out = at.ravel()[left_out], value.ravel()[left_out]
            np.minimum.at(above, at_out, np.where(value_out > below[at_out], value_out, np.inf))
            best_thr = (below + above) / 2
            node = 2 * node + ((f_row >= 0) & (value >= best_thr[at]))
            feats[d][t], thrs[d][t] = best_f.reshape(b_count, k)[:, :-1], best_thr.reshape(b_count, k)[:, :-1]
        k = 2**depth
        at = (series * k + node).ravel()
        leaf = -np.bincount(at, g_flat, b_count * k) / (np.bincount(at, h_flat, b_count * k) + lam) * lr
        pred = pred + leaf[at].reshape(b_count, n)
        leaves[t] = leaf.reshape(b_count, k)
    return Forest(base, feats, thrs, leaves)


def fit_predict(
    x_train: np.ndarray,
    y_train: np.ndarray,
    x_new: np.ndarray,
    keys,
    n_trees: int = N_TREES,
    lr: float = LEARNING_RATE,
    depth: int = MAX_DEPTH,
    lam: float = L2,
    mcw: float = MIN_CHILD_WEIGHT,
    subsample: float = SUBSAMPLE,
    colsample: float = COLSAMPLE,
) -> np.ndarray:
    """Fit one boosted model per series on ``x_train`` (series, n, features) and predict ``x_new``."""
    out = []
    for i in range(0, len(x_train), BLOCK):
        sl = slice(i, i + BLOCK)
        forest = _fit_block(x_train[sl], y_train[sl], keys[sl], n_trees, lr, depth, lam, mcw, subsample, colsample)
        out.append(forest.predict(x_new[sl]))
    return np.concatenate(out) if out else np.empty((0, x_new.shape[1]))


def predict_ahead(x_train: np.ndarray, y_train: np.ndarray, keys, steps: int, next_features: Callable[[slice, np.ndarray], np.ndarray]) -> np.ndarray:
    """Fit one boosted model per series and predict ``steps`` values in turn.

    ``next_features`` gets a block of series and their predictions so far, and
    returns the features of the next value, so each prediction can build on the
    ones before it.
    """
    out = np.empty((len(x_train), steps))
    for i in range(0, len(x_train), BLOCK):
        block = slice(i, i + BLOCK)
        forest = _fit_block(x_train[block], y_train[block], keys[block], N_TREES, LEARNING_RATE, MAX_DEPTH, L2, MIN_CHILD_WEIGHT, SUBSAMPLE, COLSAMPLE)
        for step in range(steps):
            out[block, step] = forest.predict(next_features(block, out[block, :step])[:, None, :])[:, 0]
    return out

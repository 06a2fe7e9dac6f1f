"""Slow, direct versions of the model studies, for small data."""

import numpy as np


def bandwidth_error(rows, flag_bandwidth, count_bandwidth):
    """Mean squared error of rows (household, flags, count, label) predicted from all other households."""
    total = 0.0
    for household, flags, count, label in rows:
        others = [r for r in rows if r[0] != household]
        weights = [np.prod([np.exp(-(((a - b) / flag_bandwidth) ** 2) / 2) for a, b in zip(flags, r[1])]) * np.exp(-(((count - r[2]) / count_bandwidth) ** 2) / 2)
                   for r in others]
        labels = [r[3] for r in others]
        fitted = np.dot(weights, labels) / np.sum(weights) if np.sum(weights) >= 1e-300 else np.mean(labels)
        total += (label - fitted) ** 2
    return total / len(rows)


def grow(x, g, h, depth=5, at=1):
    """Nodes {number: (rows, feature, threshold, missing left, gain, value)} of one exactly split tree; missing values are NaN."""
    def score(a, b):
        return a * a / (b + 1)

    best = None
    for feature in range(x.shape[1] if depth else 0):
        column = x[:, feature]
        missing = np.isnan(column)
        for threshold in np.unique(column[~missing]):
            for missing_left in (True, False):
                left = np.where(missing, missing_left, column < threshold)
                hl, hr = h[left].sum(), h[~left].sum()
                gain = score(g[left].sum(), hl) + score(g[~left].sum(), hr) - score(g.sum(), h.sum())
                if hl >= 1 and hr >= 1 and gain > 1e-6 and (best is None or gain > best[0] * (1 + 1e-9)):
                    best = gain, feature, threshold, missing_left, left
    if best is None:
        return {at: (len(g), None, None, None, None, -0.5 * g.sum() / (h.sum() + 1))}
    gain, feature, threshold, missing_left, left = best
    found = {at: (len(g), feature, threshold, missing_left, gain, None)}
    return found | grow(x[left], g[left], h[left], depth - 1, 2 * at) | grow(x[~left], g[~left], h[~left], depth - 1, 2 * at + 1)


def add_leaves(tree, x):
    """What the tree adds to each row."""
    out = []
    for row in x:
        at = 1
        while tree[at][1] is not None:
            _, feature, threshold, missing_left, _, _ = tree[at]
            left = missing_left if np.isnan(row[feature]) else row[feature] < threshold
            at = 2 * at + (not left)
        out.append(tree[at][5])
    return np.array(out)

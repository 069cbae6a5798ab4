"""Small sequential models of the clustering methods, written from their definitions."""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict
from fractions import Fraction


def h(seed: int, vid: int) -> int:
    return int(hashlib.md5(f"{seed}:{vid}".encode()).hexdigest()[:8], 16)


def positive(w) -> bool:
    return w is None or (not math.isnan(w) and w >= 0)


def links(w) -> bool:
    return w is None or (not math.isnan(w) and w > 0)


def bucketed(edges, seed=42, alpha=Fraction(2, 13), buckets=None):
    """One trial: labels after the last bucket round."""
    verts = sorted({e[0] for e in edges} | {e[1] for e in edges})
    a = Fraction(alpha).limit_denominator(1_000_000)
    nb = -(-a.denominator // a.numerator)
    if buckets is None:
        buckets = {v: (h(seed, v) * a.denominator) // (a.numerator * 2**32) for v in verts}
    label = {v: v for v in verts}
    for b in range(nb):
        gains = defaultdict(int)
        for s, d, w in edges:
            if buckets[s] == b:
                gains[(s, label[d])] += 1 if positive(w) else -1
        best = {}
        for (s, c), g in gains.items():
            if g < 0:
                continue
            cur = best.get(s)
            if cur is None or g > cur[1] or (g == cur[1] and c < cur[0]):
                best[s] = (c, g)
        label = {v: best[label[v]][0] if label[v] in best else label[v] for v in verts}
    return label


def listed_cost(edges, label) -> int:
    return sum(
        1 for s, d, w in edges if (label[s] == label[d]) != positive(w)
    )


def best_of_trials(edges, trials=5, seed=42, alpha=Fraction(2, 13)):
    runs = [bucketed(edges, seed + t, alpha) for t in range(trials)]
    costs = [listed_cost(edges, r) for r in runs]
    best = min(range(trials), key=lambda t: (costs[t], t))
    return runs[best], costs


def pivot(edges, seed=42):
    verts = sorted({e[0] for e in edges} | {e[1] for e in edges})
    nbrs = defaultdict(set)
    for s, d, w in edges:
        if s != d and links(w):
            nbrs[s].add(d)
            nbrs[d].add(s)
    order = sorted(verts, key=lambda v: (h(seed, v), v))
    label = {}
    for v in order:
        if v in label:
            continue
        label[v] = v
        for u in nbrs[v]:
            if u not in label:
                label[u] = v
    return label


def complete_cost(edges, label) -> int:
    sizes = defaultdict(int)
    for v, c in label.items():
        sizes[c] += 1
    inside = sum(1 for s, d, _ in edges if label[s] == label[d])
    return sum(n * (n - 1) // 2 for n in sizes.values()) + len(edges) - 2 * inside

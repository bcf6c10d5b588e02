"""Shapley attributions of tree ensembles against the definition: every subset of the features."""

from itertools import combinations
from math import factorial

import numpy as np

from tillroll.operators.shapley import leaves_of, shapley_values


def random_tree(rng, features: int, depth: int) -> dict:
    """A made-up tree that may test a feature several times on one path; node ids are not places in the arrays."""
    nodes = []

    def grow(level: int, cover: float) -> int:
        at = len(nodes)
        nodes.append(None)
        if level == depth or (level and rng.random() < 0.2):
            nodes[at] = (-1, -1, -1, 0.0, rng.normal(), cover)
        else:
            part = rng.choice([0.0, 0.3, 0.5, 0.9])
            left, right = grow(level + 1, cover * part), grow(level + 1, cover * (1 - part))
            nodes[at] = (left + 5, right + 5, int(rng.integers(features)), rng.normal(), 0.0, cover)
        return at

    grow(0, 100.0)
    left, right, feature, threshold, value, cover = map(np.array, zip(*nodes))
    return {"weight": rng.random(), "left": left, "right": right, "feature": feature, "threshold": threshold,
            "value": value, "cover": cover, "ids": np.arange(len(nodes)) + 5}


def value_of(tree: dict, row: np.ndarray, known: set, node: int = 0) -> float:
    """The tree's output where only the ``known`` features follow the row."""
    if tree["left"][node] < 0:
        return tree["value"][node]
    left, right = tree["left"][node] - 5, tree["right"][node] - 5
    if tree["feature"][node] in known:
        return value_of(tree, row, known, left if row[tree["feature"][node]] <= tree["threshold"][node] else right)
    covers = tree["cover"][left], tree["cover"][right]
    share = covers[0] / sum(covers) if sum(covers) else 0.5
    return share * value_of(tree, row, known, left) + (1 - share) * value_of(tree, row, known, right)


def test_attributions_equal_the_mean_over_all_subsets():
    rng = np.random.default_rng(5)
    m = 6
    trees = [random_tree(rng, m, depth) for depth in (0, 1, 3, 5, 7)]
    x = rng.normal(size=(12, m))
    x[0, 1], x[1, 2], x[2, 3] = np.nan, np.inf, -np.inf
    phi, base, out = shapley_values(leaves_of(trees), x, m, output_scale=2.0)
    for row, got, total in zip(x, phi, out):
        def worth(known):
            return 2.0 * sum(t["weight"] * value_of(t, row, set(known)) for t in trees)

        assert np.isclose(base, worth(())) and np.isclose(total, worth(range(m)))
        for i in range(m):
            others = [j for j in range(m) if j != i]
            expected = sum(factorial(k) * factorial(m - k - 1) / factorial(m) * (worth((*s, i)) - worth(s))
                           for k in range(m) for s in combinations(others, k))
            assert np.isclose(got[i], expected)


def test_many_features_are_no_burden():
    rng = np.random.default_rng(6)
    trees = [random_tree(rng, 40, 6) for _ in range(30)]
    phi, base, out = shapley_values(leaves_of(trees), rng.normal(size=(500, 40)), 40)
    assert np.allclose(phi.sum(axis=1) + base, out)


def test_no_rows_give_no_attributions():
    phi, _, out = shapley_values(leaves_of([random_tree(np.random.default_rng(7), 3, 2)]), np.empty((0, 3)), 3)
    assert phi.shape == (0, 3) and out.shape == (0,)

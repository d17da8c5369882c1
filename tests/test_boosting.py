import pickle
from dataclasses import asdict, replace

import numpy as np
import pytest

from lapsecast.features.catalogue import LABEL
from lapsecast.models import queries
from lapsecast.models.fitted import load_model
from lapsecast.models.trees import Tree

COLUMNS = ["a", "b", "c", "flat", "gappy"]


def reference_boosting(df, train_mask, learner):
    """Fit boosted trees by exhaustive split search and return each tree's nodes and each row's probability."""
    x = df[COLUMNS].to_numpy(float)
    y = df[LABEL].to_numpy()
    weights = np.where(y == 1, (y[train_mask] == 0).sum() / y[train_mask].sum(), 1.0)
    log_odds, trees = np.zeros(len(y)), []

    def soft_threshold_gradient(mask):
        return np.sign(gradient[mask].sum()) * max(
            abs(gradient[mask].sum()) - learner.l1, 0
        )

    def score(mask):
        return soft_threshold_gradient(mask) ** 2 / (hessian[mask].sum() + learner.l2)

    def build_subtree(node, node_mask):
        mask, best = node_mask & sample_mask, None
        for feature in (
            learner.sampled_features(len(trees), len(COLUMNS))
            if node < 2**learner.depth
            else ()
        ):
            values = np.unique(x[~np.isnan(x[:, feature]), feature])
            for split in (values[1:] + values[:-1]) / 2:
                left = mask & (x[:, feature] < split)
                right = mask & ~(x[:, feature] < split)
                gain = score(left) + score(right) - score(mask)
                min_child_hessian = min(hessian[left].sum(), hessian[right].sum())
                is_valid = (
                    gain >= learner.min_gain
                    and min_child_hessian >= learner.min_hessian
                )
                if is_valid and (best is None or gain > best["gain"] + 1e-7):
                    best = {"feature": COLUMNS[feature], "split": split, "gain": gain}
        sums = {
            "gradient_sum": gradient[mask].sum(),
            "hessian_sum": hessian[mask].sum(),
        }
        stats = sums | {"n_students": node_mask.sum()}
        if best is None:
            value = (
                -learner.learning_rate
                * soft_threshold_gradient(mask)
                / (sums["hessian_sum"] + learner.l2)
            )
            log_odds[node_mask] += value
            return {node: stats | {"leaf_value": value}}
        goes_left = df[best["feature"]].to_numpy(float) < best["split"]
        return (
            {node: stats | best}
            | build_subtree(2 * node, node_mask & goes_left)
            | build_subtree(2 * node + 1, node_mask & ~goes_left)
        )

    while len(trees) < learner.trees:
        probability = 1 / (1 + np.exp(-log_odds))
        gradient, hessian = weights * (probability - y), weights * probability * (
            1 - probability
        )
        sample_mask = train_mask & learner.sampled_rows(
            len(trees), df["draw"].to_numpy().view(np.uint64)
        )
        trees.append(build_subtree(1, np.ones(len(y), bool)))
    return trees, 1 / (1 + np.exp(-log_odds))


def trees_to_lists(model):
    return [
        {name: values.tolist() for name, values in asdict(tree).items()}
        for tree in model.trees
    ]


@pytest.mark.parametrize("depth", [1, 5, 7, 8, 10])
@pytest.mark.parametrize("binned", [True, False])
def test_leaf_assignment_matches_recursive_traversal_at_any_depth(depth, binned):
    rng = np.random.default_rng(depth)
    tree = Tree.unsplit(depth)
    for node in range(1, 2**depth):
        is_rightmost = node & (node + 1) == 0
        if is_rightmost or (tree.feature[node // 2] >= 0 and rng.random() < 0.85):
            tree.feature[node], tree.split[node] = rng.integers(12), rng.integers(
                1, 256
            )
    columns = rng.integers(256, size=(12, 500), dtype=np.uint8)
    columns[:, 0] = 255
    if not binned:
        columns = np.where(columns % 9 == 0, np.nan, columns)

    def find_leaf(values, node=1):
        if tree.feature[node] < 0:
            return node
        return find_leaf(
            values,
            2 * node if values[tree.feature[node]] < tree.split[node] else 2 * node + 1,
        )

    assert tree.leaves_of(columns).tolist() == list(map(find_leaf, columns.T))
    assert find_leaf(columns[:, 0]) == 2 ** (depth + 1) - 1

"""Attribute a forest's score to its features using the splits along each row's decision paths."""

from collections.abc import Iterator, Sequence
from statistics import fmean

import numpy as np
from pyspark.sql import Column, Row
from pyspark.sql.functions import expr


def compute_path_contributions(
    nodes: Sequence[Row], features: Sequence[str]
) -> tuple[float, dict[str, list[np.ndarray]]]:
    """Return the exported trees' mean root score and each feature's contribution by tree and leaf.

    Leaves are indexed left to right, as in MLlib. Contributions are divided by the number of trees.
    """
    nodes_by_id = {(node.tree_no, node.node_no): node for node in nodes}
    roots = [node for (_, node_no), node in sorted(nodes_by_id.items()) if node_no == 0]

    def walk_paths(node: Row, acc: np.ndarray) -> Iterator[np.ndarray]:
        if node.split_feature is None:
            yield acc / len(roots)
            return
        for child in (
            nodes_by_id[node.tree_no, n] for n in (node.left_node, node.right_node)
        ):
            child_acc = acc.copy()
            child_acc[features.index(node.split_feature)] += child.score - node.score
            yield from walk_paths(child, child_acc)

    trees = [
        np.array(list(walk_paths(root, np.zeros(len(features))))) for root in roots
    ]
    contributions = {
        name: [tree[:, i] for tree in trees] for i, name in enumerate(features)
    }
    return fmean(root.score for root in roots), contributions


def sum_contributions(leaf_col: str, contributions: Sequence[np.ndarray]) -> Column:
    """Sum one feature's ``contributions`` over the leaves a row reaches, one per tree."""
    lookups = (
        ", ".join(f"{value}D" for value in tree.tolist()) for tree in contributions
    )
    terms = [
        f"array({lookup})[`{leaf_col}`[{tree_no}]]"
        for tree_no, lookup in enumerate(lookups)
    ]
    return expr(
        f"aggregate(array({', '.join(terms)}), 0D, (total, term) -> total + term)"
    )

"""Pure-Python, row-at-a-time reference implementation used to verify the forest code."""

import random
from collections import defaultdict
from statistics import fmean

from ridecast.schemas import MODEL_INPUTS


class ReferenceForest:
    """In-memory forest with nodes indexed by tree ID and node number."""

    def __init__(self, nodes: list[dict], labels: dict[str, list[str]]):
        self.labels = labels
        self.trees = defaultdict(dict)
        for node in nodes:
            self.trees[node["tree_id"]][node["node_no"]] = node

    def goes_left(self, node: dict, ride: dict) -> bool:
        feature = MODEL_INPUTS[node["input_no"]]
        if feature in self.labels:
            return ride[feature] in [
                self.labels[feature][index] for index in node["left_labels"]
            ]
        return ride[feature] is not None and ride[feature] <= node["threshold"]

    def paths(self, ride: dict) -> list[list[dict]]:
        """Return the ride's root-to-leaf decision path for each tree."""
        paths = []
        for tree in self.trees.values():
            path = [tree[0]]
            while (node := path[-1]).get("input_no") is not None:
                path.append(
                    tree[node["left_no" if self.goes_left(node, ride) else "right_no"]]
                )
            paths.append(path)
        return paths

    def predict(self, ride: dict) -> float:
        return fmean(path[-1]["mean_duration"] for path in self.paths(ride))


def make_random_tree(
    rng: random.Random, tree_id: int, depth: int, labels: dict
) -> list[dict]:
    """Generate an unbalanced tree of the given depth, with shuffled non-root node numbers."""
    nodes = [{"depth": 0, "position": 0}]
    rightmost_node = nodes[0]
    for node in nodes:
        node.update(tree_id=tree_id, mean_duration=rng.uniform(0, 60), row_count=5)
        if node["depth"] < depth and (node is rightmost_node or rng.random() < 0.4):
            node["input_no"] = rng.randrange(len(MODEL_INPUTS))
            if categories := labels.get(MODEL_INPUTS[node["input_no"]]):
                node["left_labels"] = rng.sample(
                    range(len(categories)), rng.randrange(len(categories))
                )
            else:
                node["threshold"] = rng.choice([-1.0, 0.0, 0.5, 1.0, 2.0])
            node["children"] = [
                {"depth": node["depth"] + 1, "position": 2 * node["position"] + offset}
                for offset in (1, 2)
            ]
            nodes.extend(node["children"])
            rightmost_node = nodes[-1] if node is rightmost_node else rightmost_node
    for node, node_no in zip(
        nodes, [0, *rng.sample(range(1, len(nodes)), len(nodes) - 1)]
    ):
        node["node_no"] = node_no
    for node in nodes:
        if children := node.pop("children", None):
            node["left_no"], node["right_no"] = (child["node_no"] for child in children)
    return nodes

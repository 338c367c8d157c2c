"""Score boosted trees from a JSON dump with native Spark expressions, without an ML dependency."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    from_json,
    lit,
    struct,
    transform,
    when,
)

# LightGBM objectives whose prediction is the untransformed sum of the tree outputs.
_ADDITIVE_OBJECTIVES = (
    "regression",
    "regression_l1",
    "huber",
    "fair",
    "quantile",
    "mape",
)
_NODES_SCHEMA = "array<struct<feature: int, threshold: double, left: int, right: int, value: double>>"


class TreeDump:
    """Parsed output of LightGBM's `dump_model` for a regressor with numeric splits."""

    def __init__(self, content: bytes):
        dump = json.loads(content)
        if dump["objective"] not in _ADDITIVE_OBJECTIVES or dump.get("average_output"):
            raise ValueError(
                f"the trees of the objective {dump['objective']!r} do not just add up"
            )
        self.features: list[str] = dump["feature_names"]
        self._nodes: list[dict] = []
        self._depth = 0
        self._roots = [
            self._add(tree["tree_structure"], 0) for tree in dump["tree_info"]
        ]

    def _add(self, node: dict, depth: int) -> int:
        """Flatten a subtree into `_nodes` and return its root index. Leaves point to themselves."""
        node_index, self._depth = len(self._nodes), max(self._depth, depth)
        entry = {
            "feature": 0,
            "left": node_index,
            "right": node_index,
            "value": node.get("leaf_value"),
        }
        self._nodes.append(entry)
        if "leaf_value" not in node:
            if node["decision_type"] != "<=" or node.get("missing_type") == "Zero":
                raise ValueError("only plain numeric splits are supported")
            entry.update(feature=node["split_feature"], threshold=node["threshold"])
            for side in ("left", "right"):
                entry[side] = self._add(node[f"{side}_child"], depth + 1)
        return node_index

    def prediction(self, columns: Sequence[str]) -> Column:
        """Return the sum of each row's leaf values. `columns` must be in the model's feature order."""
        if len(columns) != len(self.features):
            raise ValueError(
                f"the model takes {len(self.features)} features, not {len(columns)}"
            )
        node_array = from_json(lit(json.dumps(self._nodes)), _NODES_SCHEMA)

        def sum_trees(inputs: Column) -> Column:
            nodes, row = inputs["nodes"], inputs["row"]

            def select_child(node_index: Column, _: Column) -> Column:
                node = nodes[node_index]
                goes_left = row[node["feature"]] <= node["threshold"]
                return when(goes_left, node["left"]).otherwise(node["right"])

            def add_tree(acc: Column, root: Column) -> Column:
                leaf = aggregate(array_repeat(lit(0), self._depth), root, select_child)
                return acc + nodes[leaf]["value"]

            return aggregate(lit(self._roots).cast("array<int>"), lit(0.0), add_tree)

        feature_values = array(*columns).cast("array<double>")
        return transform(
            array(struct(node_array.alias("nodes"), feature_values.alias("row"))),
            sum_trees,
        )[0]

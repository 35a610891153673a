"""Connected components of a graph whose nodes are whole numbers."""

from pyspark.sql import DataFrame, functions as F

from boxtally.folders import materialize
from boxtally.operators.joins import lookup_join


def label_connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list ``(a, b)`` with a representative node of its ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each iteration maps every node to the minimum
    of itself and its neighbours under some ordering, then relabels the edges, until none remain. A random
    ordering removes a constant fraction of the nodes on average, so even a long chain needs only O(log n)
    iterations. Each iteration is materialized to the shared folder. Self-loops are ignored.
    """
    edges = materialize(_normalize_edges(edges))
    mappings = []
    while not edges.isEmpty():
        mapping = materialize(_moves(edges, _sort_key_for_pass(len(mappings))))
        mappings.append(mapping)
        edges = materialize(
            _normalize_edges(relabel(relabel(edges, "a", mapping), "b", mapping))
        )

    labels = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        labels = relabel(mapping, "component", labels)
    return labels


def _sort_key_for_pass(iteration: int) -> str:
    """Return the sort key template. Each ordering is used twice to collapse star graphs; the first is by node ID."""
    return "{}" if iteration < 2 else f"xxhash64({{}}, {iteration // 2})"


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _moves(edges: DataFrame, sort_key: str) -> DataFrame:
    min_endpoint = (
        f"IF({sort_key.format('a')} <= {sort_key.format('b')}, a, b) AS target"
    )
    candidates = edges.selectExpr("explode(array(a, b)) AS node", min_endpoint)
    return candidates.groupBy("node").agg(
        F.expr(f"min_by(target, {sort_key.format('target')}) AS component")
    )


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the node IDs in ``column`` with their labels, leaving unlabelled nodes unchanged."""
    labelled = lookup_join(
        df,
        labels.selectExpr(f"node AS {column}", "component AS label"),
        [column],
        "left",
    )
    return labelled.withColumn(column, F.coalesce("label", column)).drop("label")

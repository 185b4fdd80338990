"""Connected components and PageRank, implemented as iterative joins over materialized tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from millrace.functions.columns import named_columns
from millrace.operators.joins import skew_safe_join
from millrace.session import checkpoint, materialize


def group_linked_nodes(
    memberships: DataFrame, node_column: str, link_columns: list[str]
) -> DataFrame:
    """Group the nodes that are connected through shared values of `link_columns`.

    `memberships` must not contain duplicates or nulls. The result has one row per node, with its
    `group` (the minimum node) and the group's counts of `nodes`, `links` and `memberships`.
    Each member of a link is connected only to the link's minimum member, so edges never outnumber
    memberships, even for links with many members.
    """
    memberships = checkpoint(
        memberships.selectExpr(f"{node_column} AS node", *link_columns)
    )
    hubs = memberships.groupBy(*link_columns).agg(*named_columns(hub="min(node)"))
    edges = materialize(
        skew_safe_join(memberships, hubs, link_columns).groupBy("node", "hub").count()
    )
    nodes = edges.groupBy("node").agg(
        *named_columns(links="sum(if(node = hub, count, 0))", memberships="sum(count)")
    )
    components = connected_components(edges.selectExpr("node AS a", "hub AS b"))
    labeled = checkpoint(
        nodes.join(components, "node", "left").selectExpr(
            "* EXCEPT (component)", "coalesce(component, node) AS component"
        )
    )
    groups = labeled.groupBy("component").agg(
        *named_columns(
            group="min(node)",
            nodes="count(*)",
            links="sum(links)",
            memberships="sum(memberships)",
        )
    )
    return skew_safe_join(
        labeled.select("node", "component"), groups, ["component"]
    ).drop("component")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in the edges (`a`, `b`) with a representative of its `component`, ignoring self-loops.

    Each iteration contracts the graph by merging every node into its neighbor with the lowest hash
    and rewriting the edges between the merged nodes. Hashing randomizes the node order, so a chain
    shrinks by a constant factor per iteration, and the iteration count is logarithmic in its length.
    """
    edges = edges.filter("a != b")
    empty_labels = edges.selectExpr("a AS node", "a AS component").limit(0)
    merge_history = []
    # Avoid checkpoints here: they retain the plan's size estimate, whose digit count multiplies each iteration.
    while not edges.isEmpty():
        targets = materialize(_find_merge_targets(edges))
        merge_history.append(targets)
        for endpoint in ("a", "b"):
            edges = edges.join(
                targets.selectExpr(
                    f"node AS {endpoint}", f"component AS new_{endpoint}"
                ),
                endpoint,
            )
        contracted = edges.selectExpr(
            "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
        )
        edges = materialize(contracted.filter("a != b").distinct())
    labels = merge_history.pop() if merge_history else empty_labels
    for targets in reversed(merge_history):
        labels = _propagate_labels(targets, labels)
    return labels


def _find_merge_targets(edges: DataFrame) -> DataFrame:
    min_endpoint = "least(struct(xxhash64(a) AS hash, a AS node), struct(xxhash64(b) AS hash, b AS node))"
    targets = (
        edges.selectExpr("explode(array(a, b)) AS node", f"{min_endpoint} AS lower")
        .groupBy("node")
        .agg(*named_columns(component="min(lower).node"))
    )
    return _propagate_labels(targets, targets)


def _propagate_labels(labels: DataFrame, parent_labels: DataFrame) -> DataFrame:
    """Remap each label through `parent_labels`, leaving unmatched labels unchanged."""
    mapping = parent_labels.selectExpr("node AS component", "component AS next")
    joined = skew_safe_join(labels, mapping, ["component"], "left")
    return joined.selectExpr("node", "coalesce(next, component) AS component")


def page_rank(
    edges: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank `score` of each `node` in the edges (`source`, `target`, `weight`).

    Nodes may be of any type. They are assigned numeric ids first, so iterations shuffle only numbers.
    """
    edges = checkpoint(edges)
    endpoints_expr = "inline(array(struct(source AS node, weight AS spent), struct(target AS node, 0 AS spent)))"
    nodes = checkpoint(
        edges.selectExpr(endpoints_expr)
        .groupBy("node")
        .agg(*named_columns(spent="sum(spent)"))
        .selectExpr("*", "monotonically_increasing_id() AS id")
    )
    transitions = checkpoint(
        edges.join(nodes.selectExpr("node AS source", "id", "spent"), "source")
        .join(nodes.selectExpr("node AS target", "id AS target_id"), "target")
        .selectExpr("id", "target_id", f"{damping}D * weight / spent AS share")
    )
    node_count = nodes.count()
    if not node_count:
        return nodes.selectExpr("node", "0D AS score")

    # Each score is a uniform base plus the node's incoming contributions. Scores sum to 1, so the base
    # comes from the mass not propagated along edges: teleportation and the scores of dangling nodes.
    contributions = nodes.selectExpr("id", "0D AS received").limit(0)
    base_score = 1 / node_count
    for _ in range(iterations):
        contributions = checkpoint(
            transitions.join(contributions, "id", "left")
            .groupBy(*named_columns(id="target_id"))
            .agg(
                *named_columns(
                    received=f"sum(share * ({base_score!r}D + coalesce(received, 0)))"
                )
            )
        )
        base_score = (
            1 - contributions.selectExpr("sum(received)").first()[0]
        ) / node_count
    scored = nodes.join(contributions, "id", "left")
    return scored.selectExpr(
        "node", f"{base_score!r}D + coalesce(received, 0) AS score"
    )

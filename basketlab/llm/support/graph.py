"""Connected components of similarity graphs, using only DataFrame operations.

A components table has the columns `node, component`, where each component is labelled with one of
its node IDs. Nodes missing from the table are singleton components.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlab.llm.support.workspace import Table, Workspace
from basketlab.scaling.joins import salted_join

INITIAL_PIVOTS = 8
INITIAL_INSIDE_PIVOTS = 64
PIVOT_GROWTH = 32
TILE_SIDE = 256


def singleton_components(nodes: DataFrame) -> Table:
    """Return an empty components table, which makes every `node` its own component."""
    return Table(nodes.select("node", F.col("node").alias("component")).limit(0), 0, 0)


def with_component(df: DataFrame, components: Table) -> DataFrame:
    """Add the `component` of each `node`."""
    return _relabel_nodes(
        df.withColumn("component", F.col("node")), "component", components
    )


def filter_unconnected_pairs(pairs: DataFrame, components: Table) -> DataFrame:
    """Return the pairs `a, b` whose nodes are in different components."""
    labelled = pairs.select(
        "a", "b", F.col("a").alias("of_a"), F.col("b").alias("of_b")
    )
    relabelled = _relabel_nodes(
        _relabel_nodes(labelled, "of_a", components), "of_b", components
    )
    return relabelled.where(F.col("of_a") != F.col("of_b")).select("a", "b")


def merge_components(
    workspace: Workspace, components: Table, new_edges: Table
) -> Table:
    """Merge the components connected by the edges `a, b` in `new_edges`.

    The graph is contracted iteratively. Each round draws a new random order and labels every node
    with the minimum of itself and its neighbours, so even a long chain shrinks by a constant factor.
    """
    edges = workspace.store(_contract_edges(new_edges.frame, components), new_edges)
    mappings = []
    while edges.rows:
        mappings.append(
            workspace.store(_pick_min_neighbours(edges.frame, len(mappings)), edges)
        )
        remaining = workspace.store(_contract_edges(edges.frame, mappings[-1]), edges)
        workspace.discard(edges)
        edges = remaining
    if not mappings:
        return components
    edge_nodes = mappings[0].frame.select("node", F.col("node").alias("component"))
    labels = components.frame.unionByName(
        components.join_to(edge_nodes, ["node"], "left_anti")
    )
    for mapping in mappings:
        labels = _relabel_nodes(labels, "component", mapping)
        if not mapping.small:
            labels = workspace.store(labels).frame
    return workspace.store(labels.select("node", "component"))


def connect_buckets(
    workspace: Workspace,
    members: Table,
    components: Table,
    near: Callable[[Column, Column], Column],
    verify_pairs: Callable[[Table], DataFrame],
    find_pairs: Callable[..., DataFrame] | None = None,
) -> Table:
    """Update `components` with all edges between nodes that share a bucket.

    `members` has the columns `bucket, node, sketch`. Two nodes share an edge if their sketches
    satisfy `near` and `verify_pairs` keeps their row `a, b`. `find_pairs` optionally replaces
    `_find_pivot_pairs`.

    The result equals an all-pairs comparison, without enumerating every pair. Each pass samples
    pivots from outside a bucket's largest component, compares them with all bucket members, and
    removes them from the bucket. The first few pivots connect most of a large group of
    near-duplicates, after which no more pivots are drawn from it, so such a group costs only a few
    comparisons per member.
    """
    num_pivots = INITIAL_PIVOTS
    while True:
        labelled = with_component(members.frame, components)
        buckets = workspace.store(_find_multi_component_buckets(labelled), members)
        if not buckets.rows:
            return components
        placed = workspace.store(
            _with_pivots(buckets.join_to(labelled, ["bucket"]), num_pivots), members
        )
        pairs = workspace.store((find_pairs or _find_pivot_pairs)(placed.frame, near))
        if pairs.rows:
            components = merge_components(
                workspace, components, workspace.store(verify_pairs(pairs))
            )
        members = placed.where(~F.col("is_pivot")).select("bucket", "node", "sketch")
        num_pivots *= PIVOT_GROWTH


def with_texts(workspace: Workspace, pairs: Table, texts: DataFrame) -> DataFrame:
    """Add `text_a, text_b` to the pairs `a, b`. `texts` is `node, text` and may have duplicates."""
    nodes = workspace.store(
        pairs.frame.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    )
    node_texts = workspace.store(nodes.join_to(texts, ["node"], "left_semi").distinct())
    return join_node_column(pairs.frame, node_texts.frame, "text")


def join_node_column(pairs: DataFrame, nodes: DataFrame, column: str) -> DataFrame:
    """Join a column of the materialized `nodes` to the pairs `a, b`, suffixed `_a` and `_b`."""
    for side in ("a", "b"):
        pairs = salted_join(
            pairs, nodes.select("node", column).toDF(side, f"{column}_{side}"), [side]
        )
    return pairs


def _relabel_nodes(df: DataFrame, column: str, mapping: Table) -> DataFrame:
    if not mapping.rows:
        return df
    lookup = mapping.select(
        F.col("node").alias(column), F.col("component").alias("new_name")
    )
    joined = lookup.join_to(df, [column], "left")
    return joined.withColumn(column, F.coalesce("new_name", column)).drop("new_name")


def _contract_edges(edges: DataFrame, mapping: Table) -> DataFrame:
    return distinct_pairs(
        _relabel_nodes(_relabel_nodes(edges, "a", mapping), "b", mapping)
    )


def distinct_pairs(pairs: DataFrame) -> DataFrame:
    """Deduplicate the pairs `a, b` regardless of direction, and drop self-loops."""
    ordered = pairs.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return ordered.where(F.col("a") != F.col("b")).distinct()


def _pick_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = (
        F.struct(
            F.xxhash64(F.lit(seed), side).alias("order"), F.col(side).alias("name")
        )
        for side in ("a", "b")
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(*endpoints).alias("first")
    )
    return candidates.groupBy("node").agg(F.min("first")["name"].alias("component"))


def _find_multi_component_buckets(labelled: DataFrame) -> DataFrame:
    """Return the buckets that span more than one component.

    Each row has the bucket's `size`, its `largest` component, and the number of members outside
    that component (`outsiders`).
    """
    component_sizes = labelled.groupBy("bucket", "component").count()
    buckets = component_sizes.groupBy("bucket").agg(
        F.sum("count").alias("size"),
        F.max_by("component", "count").alias("largest"),
        (F.sum("count") - F.max("count")).alias("outsiders"),
    )
    return buckets.where(F.col("outsiders") > 0)


def _with_pivots(members: DataFrame, num_pivots: int) -> DataFrame:
    """Flag about `num_pivots` members outside each bucket's largest component as pivots.

    Sampling is hash-based, so buckets with the same members get the same pivots.

    The first pass also samples pivots inside the largest component. These connect outside nodes
    that are similar to much of that component, each of which would otherwise be paired with all
    those members.
    """
    sample_value = F.pmod(F.xxhash64("node", F.lit(num_pivots)), F.lit(2**40)) / 2**40
    num_inside_pivots = INITIAL_INSIDE_PIVOTS if num_pivots == INITIAL_PIVOTS else 0
    is_inside_pivot = F.when(
        F.col("component") == F.col("largest"),
        sample_value * F.col("size") < num_inside_pivots,
    )
    is_pivot = is_inside_pivot.otherwise(sample_value * F.col("outsiders") < num_pivots)
    return members.select(
        "bucket",
        "node",
        "component",
        "sketch",
        is_pivot.alias("is_pivot"),
        F.ceil(F.least("outsiders", F.lit(num_pivots)) / TILE_SIDE).alias(
            "pivot_slices"
        ),
        F.ceil(F.col("size") / TILE_SIDE).alias("other_slices"),
    )


def _find_pivot_pairs(
    placed: DataFrame, near: Callable[[Column, Column], Column]
) -> DataFrame:
    """Pair each pivot with the members of other components in its bucket that satisfy `near`.

    Both sides are hash-partitioned into slices, and each pair of slices has its own join key, so
    no single task processes the whole of a large bucket.
    """

    def explode_tiles(df: DataFrame, side: str, opposite_side: str) -> DataFrame:
        opposite_slices = F.sequence(F.lit(0), F.col(f"{opposite_side}_slices") - 1)
        return df.select(
            "bucket",
            F.pmod(F.xxhash64("node"), f"{side}_slices").alias(f"{side}_slice"),
            F.explode(opposite_slices).alias(f"{opposite_side}_slice"),
            F.struct("node", "component", "sketch", "is_pivot").alias(side),
        )

    pivots = explode_tiles(placed.where("is_pivot"), "pivot", "other")
    joined = explode_tiles(placed, "other", "pivot").join(
        pivots, ["bucket", "pivot_slice", "other_slice"]
    )
    candidates = joined.where(
        (F.col("pivot.component") != F.col("other.component"))
        & (~F.col("other.is_pivot") | (F.col("pivot.node") < F.col("other.node")))
        & near(F.col("pivot.sketch"), F.col("other.sketch"))
    )
    return distinct_pairs(candidates.select("pivot.node", "other.node").toDF("a", "b"))

"""Connected components, PageRank and group overlap for graphs stored as edge DataFrames.

Every iteration is written to the shared checkpoint directory, which truncates lineage and limits
recomputation after executor loss to one iteration.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tallyloom.operators.custom import map_partitions
from tallyloom.operators.keys import HOT_KEY_ROWS, with_key_aggregate
from tallyloom.operators.reuse import checkpoint, kept, make_rolling_checkpoint
from tallyloom.session import get_parallelism, get_task_count_for_rows

UNION_FIND_BATCH_SIZE = 500_000
TILE_SIZE = 64


def find_connected_components(
    links: DataFrame,
    hot_rows: int = HOT_KEY_ROWS,
    links_at_once: int = UNION_FIND_BATCH_SIZE,
) -> DataFrame:
    """Map each node of the undirected ``links`` to the smallest node in its connected component.

    The result is (node, root) and excludes the roots themselves. Each task first runs union-find
    on its own edges, in batches of ``links_at_once``. The large-star and small-star steps of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), then alternate, so even
    a long chain converges in a roughly logarithmic number of iterations.
    """
    save_checkpoint = make_rolling_checkpoint(links.sparkSession, "components")
    non_loop_links = links.toDF("node", "root").filter(F.col("node") != F.col("root"))
    # From here on, each edge points from its larger node to its smaller one.
    contract_partition = partial(_contract_local_components, at_once=links_at_once)
    next_links = map_partitions(
        non_loop_links, contract_partition, non_loop_links.schema.toDDL()
    )
    while True:
        current_links = save_checkpoint(next_links.distinct())
        if _is_star_forest(current_links):
            return current_links
        next_links = _small_star(_large_star(current_links, hot_rows), hot_rows)


def compute_page_rank(
    nodes: DataFrame,
    links: DataFrame,
    iterations: int,
    damping: float = 0.85,
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Compute weighted PageRank for ``nodes`` (node) over ``links`` (source, target, weight).

    The result is (node, score), with scores summing to 1. ``nodes`` may contain duplicates.
    Dangling nodes distribute their score over all nodes. Iterations shuffle only scores, not edges.
    ``links`` is read more than once, so it should be a stored table or a checkpoint.
    """
    # Salt the edges of high-degree nodes and replicate their scores to each salt bucket.
    num_buckets = F.ceil(F.col("out_links") / hot_rows).cast("int")
    source_aggs = {"out_weight": F.sum("weight"), "out_links": F.count("*")}
    transitions = (
        with_key_aggregate(
            links, ["source"], source_aggs, spread_by="target", hot_rows=hot_rows
        )
        .select(
            F.col("source").alias("node"),
            F.pmod(F.hash("target"), num_buckets).alias("part"),
            "target",
            (F.col("weight") / F.col("out_weight")).alias("share"),
        )
        .repartition(
            get_task_count_for_rows(nodes.sparkSession, links.count()), "node", "part"
        )
        .sortWithinPartitions("node", "part")
    )
    with kept(transitions):
        state = checkpoint(_init_rank_state(nodes, transitions))
        node_count = state.count()
        if node_count == 0:
            return nodes.withColumn("score", F.lit(0.0))
        # Only salted nodes and nodes without incoming edges must be re-added on each iteration.
        # All others reappear as edge targets.
        carryover = checkpoint(
            state.filter("last_part > 0 OR NOT is_target").drop("is_target")
        )
        base_score = 1 / node_count
        save_checkpoint = make_rolling_checkpoint(nodes.sparkSession, "scores")
        for _ in range(iterations):
            observation = Observation()
            received = _propagate_scores(
                state, base_score + damping * F.col("received"), transitions, carryover
            )
            state = save_checkpoint(
                received.observe(observation, F.sum("received").alias("total"))
            )
            # Redistribute the teleport and dangling-node mass uniformly.
            base_score = (1 - damping * observation.get["total"]) / node_count
    return state.select(
        "node", (base_score + damping * F.col("received")).alias("score")
    )


def count_shared_members(
    memberships: DataFrame, group: str, member: str, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Count the shared members of each pair of overlapping groups, as (one, other, shared).

    ``memberships`` must be distinct, and ``one`` sorts before ``other``. A member of k groups
    unavoidably produces k(k-1)/2 pairs, so that work is distributed: the member's groups are split
    into blocks of about ``tile_size``, each pair of blocks forms a tile, and tiles go to different
    tasks. Members with the same groups yield identical tiles, which are counted and then exploded
    only once.
    """
    counted = with_key_aggregate(
        memberships, [member], {"groups": F.count("*")}, spread_by=group
    )
    block_count = F.ceil(F.col("groups") / tile_size).cast("int")
    blocks = (
        counted.filter(F.col("groups") > 1)
        .groupBy(
            member,
            block_count.alias("blocks"),
            F.pmod(F.hash(group), block_count).alias("block"),
        )
        .agg(F.sort_array(F.collect_list(group)).alias("names"))
    )
    row_blocks = blocks.select(
        member,
        F.col("block").alias("row"),
        F.explode(F.sequence("block", F.col("blocks") - 1)).alias("column"),
        F.col("names").alias("row_names"),
    )
    column_blocks = blocks.select(
        member,
        F.explode(F.sequence(F.lit(0), "block")).alias("row"),
        F.col("block").alias("column"),
        F.col("names").alias("column_names"),
    )
    tiles = (
        row_blocks.hint("merge")
        .join(column_blocks, [member, "row", "column"])
        .groupBy(
            "row_names",
            "column_names",
            (F.col("row") == F.col("column")).alias("diagonal"),
        )
        .agg(F.count("*").alias("members"))
        # Tiles are small but explode into many pairs, so partition by row count rather than size.
        .repartition(get_parallelism(memberships.sparkSession))
    )
    return (
        tiles.select("*", F.explode("row_names").alias("a"))
        .select("diagonal", "members", "a", F.explode("column_names").alias("b"))
        .filter(~F.col("diagonal") | (F.col("a") < F.col("b")))
        .groupBy(F.least("a", "b").alias("one"), F.greatest("a", "b").alias("other"))
        .agg(F.sum("members").alias("shared"))
    )


def _contract_local_components(links: Iterator[tuple], at_once: int) -> Iterator[tuple]:
    """Run union-find on each batch of edges, linking nodes to their component's smallest node."""
    parents = {}

    def find_root(node):
        while node in parents:
            grandparent = parents.get(parents[node], parents[node])
            parents[node], node = grandparent, grandparent
        return node

    while batch := list(islice(links, at_once)):
        for link in batch:
            smaller, larger = sorted(map(find_root, link))
            if smaller != larger:
                parents[larger] = smaller
        yield from ((node, find_root(node)) for node in parents)
        parents.clear()


def _large_star(links: DataFrame, hot_rows: int) -> DataFrame:
    """Link each node's larger neighbors to the minimum of the node and its neighbors."""
    symmetric_links = links.unionByName(links.toDF("root", "node"))
    return (
        _with_min_neighbor(symmetric_links, hot_rows)
        .filter(F.col("root") > F.col("node"))
        .select(F.col("root").alias("node"), F.least("node", "smallest").alias("root"))
    )


def _small_star(links: DataFrame, hot_rows: int) -> DataFrame:
    """Link each node and its smaller neighbors to the smallest of those neighbors."""
    source = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    return _with_min_neighbor(links.distinct(), hot_rows).select(
        source.alias("node"), F.col("smallest").alias("root")
    )


def _with_min_neighbor(links: DataFrame, hot_rows: int) -> DataFrame:
    return with_key_aggregate(
        links, ["node"], {"smallest": F.min("root")}, "root", hot_rows
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node that points to a root has degree 1."""
    endpoints = links.select(F.posexplode(F.array("node", "root")).alias("end", "name"))
    degrees = endpoints.groupBy("name").agg(
        F.min("end").alias("end"), F.count("*").alias("links")
    )
    return degrees.filter((F.col("end") == 0) & (F.col("links") > 1)).isEmpty()


def _init_rank_state(nodes: DataFrame, transitions: DataFrame) -> DataFrame:
    """Return one row per node, with its highest salt bucket and whether it has incoming edges."""
    targets = transitions.select(
        F.col("target").alias("node"), F.lit(True).alias("is_target")
    )
    return (
        nodes.unionByName(transitions.select("node", "part"), allowMissingColumns=True)
        .unionByName(targets, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            F.zeroifnull(F.max("part")).alias("last_part"),
            F.lit(0.0).alias("received"),
            (F.count("is_target") > 0).alias("is_target"),
        )
    )


def _propagate_scores(
    state: DataFrame, score: Column, transitions: DataFrame, carryover: DataFrame
) -> DataFrame:
    """Sum each node's incoming score contributions.

    ``carryover`` restores nodes without incoming edges and the ``last_part`` of salted nodes.
    """
    source_scores = state.select(
        "node",
        F.explode(F.sequence(F.lit(0), "last_part")).alias("part"),
        score.alias("score"),
    )
    contributions = (
        transitions.hint("merge")
        .join(source_scores, ["node", "part"])
        .select(
            F.col("target").alias("node"),
            (F.col("score") * F.col("share")).alias("received"),
        )
    )
    return (
        carryover.unionByName(contributions, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            F.zeroifnull(F.max("last_part")).alias("last_part"),
            F.sum("received").alias("received"),
        )
    )

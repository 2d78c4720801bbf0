"""Chain resolution, connected components and BFS, as iterative joins over materialized tables."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeharvest import cluster
from placeharvest.operators.skew import skew_join

_JUMPS_PER_PASS = 5
_STEPS_PER_PASS = 8


def resolve_chains(
    edges: DataFrame,
    partition_by: Sequence[str] = (),
    max_hops: int | None = None,
    weight_columns: Sequence[str] = (),
) -> DataFrame:
    """Follow ``source -> target`` edges to the first target with no outgoing edge.

    ``edges`` should be materialized, with one row per source in each ``partition_by`` group. The
    result has each chain's final ``target`` and its ``hops``; both are null if the chain enters
    a cycle or exceeds ``max_hops``. ``weight_columns`` are summed along the chain, like ``hops``.

    Uses pointer jumping: each pass makes all pointers six times as long, so 35 hops take two passes
    and a million take eight.
    """
    sum_columns = ["hops", *weight_columns]
    edges = edges.withColumn("hops", F.lit(1).cast("bigint"))
    chains = edges.select(*partition_by, "source", "target", *sum_columns)
    hops, hop_limit = F.col("hops"), 1
    while True:
        # A chain is known to be resolved if and only if it is shorter than the current hop limit.
        extended = _jump_pointers(
            chains.filter(hops == hop_limit), chains, partition_by, sum_columns
        )
        chains = chains.filter(hops < hop_limit).unionByName(extended)
        previous_hop_limit = hop_limit
        hop_limit = hop_limit * (_JUMPS_PER_PASS + 1)
        if max_hops is not None and hop_limit > max_hops:
            break
        chains = cluster.stash(chains)
        shortest, longest = (
            chains.filter(hops >= previous_hop_limit)
            .agg(F.min(hops), F.max(hops))
            .first()
        )
        # A longer chain has a suffix of every length, so if none ended this pass, only cycles remain.
        if longest != hop_limit or shortest == hop_limit:
            break
    is_resolved = hops < (
        hop_limit if max_hops is None else min(hop_limit, max_hops + 1)
    )
    return chains.withColumns(
        {name: F.when(is_resolved, F.col(name)) for name in ("target", *sum_columns)}
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map nodes of an undirected graph (``source``, ``target``) to their component's minimum node.

    The result has ``node`` and ``component``; the minimum nodes themselves are omitted. Each pass
    attaches every node to its smallest neighbour and contracts the resulting trees, which at least
    halves the remaining nodes every two passes.
    """
    roots_per_pass = []
    edges = _canonicalize_edges(edges)
    while not edges.isEmpty():
        parents = cluster.stash(
            edges.groupBy("source").agg(F.min("target").alias("target"))
        )
        roots = resolve_chains(parents).drop("hops")
        roots_per_pass.append(roots)
        edges = _canonicalize_edges(
            _relabel_endpoint(
                _relabel_endpoint(edges, "source", roots), "target", roots
            )
        )
    components = edges
    for roots in reversed(roots_per_pass):
        components = cluster.stash(
            _relabel_endpoint(roots, "target", components).unionByName(components)
        )
    return components.select(
        F.col("source").alias("node"), F.col("target").alias("component")
    )


def breadth_first_search(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """Return every ``node`` reachable from the seeds, with its ``depth`` and minimum ``parent``.

    ``seeds`` has distinct nodes, and ``edges`` has ``source`` and ``target``. Each pass expands
    several levels so that they share one shuffle of the edges. Edges into visited nodes are
    dropped between passes.
    """
    null_parent = F.lit(None).cast(seeds.schema["node"].dataType)
    visited = cluster.stash(
        seeds.select("node", F.lit(0).alias("depth"), null_parent.alias("parent"))
    )
    layers, frontier, depth = [visited], visited, 0
    # A self-loop on each target keeps a node in the running result once it has been visited.
    endpoints = F.explode(F.array("source", "target")).alias("source")
    edges = edges.select(endpoints, "target").distinct()
    while not frontier.isEmpty():
        visited_targets = visited.select(F.col("node").alias("target"))
        edges = cluster.stash(
            skew_join(edges, visited_targets, ["target"], "left_anti")
        )
        visited = frontier
        for _ in range(_STEPS_PER_PASS):
            depth += 1
            visited = _step(visited, edges, depth)
        visited = cluster.stash(visited)
        layers.append(visited)
        frontier = visited.filter(F.col("depth") == depth)
    return reduce(DataFrame.unionByName, layers)


def _jump_pointers(
    chains: DataFrame,
    pointers: DataFrame,
    partition_by: Sequence[str],
    sum_columns: Sequence[str],
) -> DataFrame:
    """Extend each chain several times using the same pointers, which are shuffled only once."""
    next_pointers = pointers.select(
        *partition_by, "source", "target", *sum_columns
    ).toDF(
        *partition_by, "target", "further", *(f"further_{name}" for name in sum_columns)
    )
    target = F.coalesce("further", "target").alias("target")
    totals = [
        (F.col(name) + F.coalesce(f"further_{name}", F.lit(0))).alias(name)
        for name in sum_columns
    ]
    for _ in range(_JUMPS_PER_PASS):
        joined = skew_join(chains, next_pointers, [*partition_by, "target"], "left")
        chains = joined.select(*partition_by, "source", target, *totals)
    return chains


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient each edge toward its smaller endpoint, and drop self-loops and duplicates."""
    endpoints = ("source", "target")
    oriented = edges.select(
        F.greatest(*endpoints).alias("source"), F.least(*endpoints).alias("target")
    )
    return cluster.stash(oriented.filter(F.col("source") != F.col("target")).distinct())


def _relabel_endpoint(edges: DataFrame, endpoint: str, roots: DataFrame) -> DataFrame:
    """Replace the given endpoint of each edge with its root, if it has one in ``roots``."""
    joined = skew_join(
        edges,
        roots.select("source", "target").toDF(endpoint, "root"),
        [endpoint],
        "left",
    )
    return joined.withColumn(endpoint, F.coalesce("root", endpoint)).select(
        "source", "target"
    )


def _step(visited: DataFrame, edges: DataFrame, depth: int) -> DataFrame:
    """Add the nodes at ``depth``. Visited nodes keep their depth and parent via their self-loops."""
    outgoing_edges = skew_join(
        edges, visited.withColumnRenamed("node", "source"), ["source"]
    )
    depth_and_parent = F.expr(
        f"if(source = target, struct(depth, parent), struct({depth} AS depth, source AS parent))"
    )
    return (
        outgoing_edges.filter(f"source = target OR depth = {depth - 1}")
        .groupBy(F.col("target").alias("node"))
        .agg(F.min(depth_and_parent).alias("arrival"))
        .select("node", "arrival.*")
    )

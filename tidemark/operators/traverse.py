"""Graph traversals as frontier loops over DataFrames.

Every traversal answers its question for a whole table of origins at once. A loop
round is one join of the frontier to the edge table on the frontier node, a
de-duplication, and an anti-join against what was already visited; the driver only
counts rounds and checks for an empty frontier. Rounds are written to the shared
checkpoint folder (:class:`RoundCutter`), which keeps plans short and lets a long loop
survive lost executors.

Loops work on numbers instead of ids. Nodes are numbered in the order of their ids, so the
smallest number stands for the smallest id, and a row of a round is a few bytes long.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.context import RoundCutter

G = "graph_id"
# A search puts the tables of its rounds together this often, as each one read costs tasks of its own.
ROUNDS_READ_APART = 8


def _numbered(cutter: RoundCutter, *nodes: DataFrame, ordered: bool = True) -> DataFrame:
    """``(graph_id, node_id, number)`` of all given ``(graph_id, node_id)``, numbers rising with the ids if ``ordered``."""
    ids = reduce(DataFrame.union, [n.toDF(G, "node_id") for n in nodes]).distinct()
    if ordered:
        ids = ids.orderBy(G, "node_id")
    return cutter.pin(ids.select(G, "node_id", F.monotonically_increasing_id().alias("number")))


def _encode(rows: DataFrame, ids: DataFrame, **columns: str) -> DataFrame:
    """Replace the id in each column ``old`` of ``new=old`` by its number, under the name ``new``."""
    for new, old in columns.items():
        rows = rows.join(ids.select(G, F.col("node_id").alias(old), F.col("number").alias(new)).hint("merge"), [G, old]).drop(old)
    return rows.drop(G)


def _decode(rows: DataFrame, ids: DataFrame, **columns: str) -> DataFrame:
    """Replace numbers by ids, the reverse of :func:`_encode`; the first column also gives ``graph_id``."""
    graph = [G]
    for new, old in columns.items():
        names = ids.select(*graph, F.col("node_id").alias(new), F.col("number").alias(old))
        rows = rows.join(names.hint("merge"), old).drop(old)
        graph = []
    return rows


def _moves(cutter: RoundCutter, links: DataFrame, *others: DataFrame, ordered: bool = True) -> tuple[DataFrame, DataFrame]:
    """Number the nodes of ``links`` and ``others``; returns the numbers and the links as ``(a, b, ...)``."""
    links = cutter.pin(links)
    ids = _numbered(cutter, links.select(G, "node_id"), links.select(G, "next_id"), *others, ordered=ordered)
    return ids, cutter.pin(_encode(links, ids, a="node_id", b="next_id"))


def hop_links(edges: DataFrame, direction: str, with_type: bool = False) -> DataFrame:
    """One-hop moves ``(graph_id, node_id, next_id[, edge_type])``.

    ``direction`` ``up`` walks an edge from its destination to its source (towards
    ancestors); ``down`` walks it from source to destination.
    """
    frm, to = ("dst_id", "src_id") if direction == "up" else ("src_id", "dst_id")
    cols = [G, F.col(frm).alias("node_id"), F.col(to).alias("next_id")]
    if with_type:
        return edges.select(*cols, "edge_type").distinct()
    return edges.select(*cols).distinct()


def bounded_reach(
    spark: SparkSession,
    links: DataFrame,
    origins: DataFrame,
    max_hops: int | None,
    with_via: bool = False,
) -> DataFrame:
    """Breadth-first search from every origin along ``links``.

    ``origins``: ``(graph_id, origin_id)``. Returns ``(graph_id, origin_id, node_id,
    hops)`` for every node first reached after ``hops`` moves (1..``max_hops``, or
    until nothing new is reached when ``max_hops`` is None). The origin itself is
    never returned, even on a cycle. With ``with_via`` (``links`` then carries
    ``edge_type``), each row also names the node it was reached from (``via_id``,
    at distance ``hops - 1``) and the edge type, ties going to the smallest
    ``(via_id, edge_type)``.
    """
    cutter = RoundCutter(spark)
    keys = ["origin", "node"]
    ids, moves = _moves(cutter, links)
    start = origins.select(G, "origin_id").distinct()
    frontier = cutter.pin(_encode(start, ids, origin="origin_id").select("origin", F.col("origin").alias("node")))
    visited, found, hop = frontier, [], 0
    while cutter.rows and (max_hops is None or hop < max_hops) or not found:
        hop += 1
        # Merge joins: nothing that grows with the graph is sent through the driver.
        step = frontier.select(*keys).join(moves.hint("merge"), F.col("node") == F.col("a"))
        if with_via:
            step = step.select("origin", F.col("b").alias("node"), F.struct(F.col("a").alias("via"), "edge_type").alias("_via"))
            step = step.groupBy(*keys).agg(F.min("_via").alias("_via")).select(*keys, "_via.via", "_via.edge_type")
        else:
            step = step.select("origin", F.col("b").alias("node")).distinct()
        frontier = cutter(step.join(visited.hint("merge"), keys, "left_anti").withColumn("hops", F.lit(hop)))
        found.append(frontier)
        visited = visited.union(frontier.select(*keys))
        if hop % ROUNDS_READ_APART == 0 and cutter.rows:
            visited = cutter.merged(visited)
    names = {"origin_id": "origin", "node_id": "node"} | ({"via_id": "via"} if with_via else {})
    result = _decode(reduce(DataFrame.union, found), ids, **names)
    return result.select(G, "origin_id", "node_id", "hops", *(["via_id", "edge_type"] if with_via else []))


def nearest_sources(spark: SparkSession, links: DataFrame, seeds: DataFrame) -> DataFrame:
    """For every label, the nodes it reaches along ``links``, each with its nearest seed.

    ``seeds``: ``(graph_id, node_id, label, source_id)``. All labels are searched together, and a
    node is kept once per label however many seeds lead to it. Returns ``(graph_id, node_id, label,
    hops, source_id)``: 0 hops for a seed itself, and the smallest ``source_id`` among the nearest.
    """
    cutter = RoundCutter(spark)
    keys = ["node", "label"]
    seeds = cutter.pin(seeds.select(G, "node_id", "label", "source_id").distinct())
    ids, moves = _moves(cutter, links, seeds.select(G, "node_id"), seeds.select(G, "source_id"))
    nearest = F.min("source").alias("source")
    start = _encode(seeds, ids, node="node_id", source="source_id").groupBy(*keys).agg(nearest)
    frontier = cutter.pin(start.withColumn("hops", F.lit(0)))
    found, hops = frontier, 0
    while cutter.rows:
        hops += 1
        step = frontier.join(moves.hint("merge"), F.col("node") == F.col("a")).select(F.col("b").alias("node"), "label", "source")
        fresh = step.groupBy(*keys).agg(nearest).join(found.hint("merge"), keys, "left_anti")
        frontier = cutter(fresh.withColumn("hops", F.lit(hops)))
        found = found.union(frontier)
    return _decode(found, ids, node_id="node", source_id="source").select(G, "node_id", "label", "hops", "source_id")


def reached_set(spark: SparkSession, links: DataFrame, seeds: DataFrame) -> DataFrame:
    """Every node reachable from any seed, seeds included, to any depth.

    ``seeds``: ``(graph_id, node_id)``. A shared closure, not one per origin.
    """
    cutter = RoundCutter(spark)
    keys = [G, "node_id"]
    links = cutter.pin(links)
    visited = cutter.pin(seeds.select(*keys).distinct())
    frontier = visited
    while True:
        fresh = (
            frontier.join(links, keys)
            .select(G, F.col("next_id").alias("node_id"))
            .distinct()
            .join(visited, keys, "left_anti")
        )
        fresh = cutter(fresh)
        if cutter.rows == 0:
            break
        visited = visited.unionByName(fresh)
        frontier = fresh
    return cutter.finish(visited)


def weak_components(spark: SparkSession, pairs: DataFrame) -> DataFrame:
    """Weakly connected components of the undirected ``(graph_id, a, b)`` pairs.

    Returns ``(graph_id, node_id, component_id)`` for every node on a pair, with
    ``component_id`` the smallest node id of its component. Each round puts linked groups
    together and keeps only the links between different ones, so that rounds shrink quickly
    and all of them together move little more than the first.
    """
    cutter = RoundCutter(spark)
    links = pairs.select(G, F.col("a").alias("node_id"), F.col("b").alias("next_id")).distinct()
    ids, left = _moves(cutter, links, ordered=False)
    rounds = []
    while cutter.rows:
        # A group joins the first of itself and its neighbours, then what that one joins. The order
        # is another one in each round, or a chain whose numbers rise would lose few groups.
        turn = F.xxhash64(F.lit(len(rounds)))
        both = left.select("a", "b").union(left.select("b", "a"))
        first = F.least(F.min(F.col("b").bitwiseXOR(turn)), F.col("a").bitwiseXOR(turn)).bitwiseXOR(turn)
        joins = both.groupBy("a").agg(first.alias("b"))
        step = joins.join(joins.toDF("b", "label"), "b").select(F.col("a").alias("old"), "label")
        rounds.append(cutter(step))
        for end in ("a", "b"):
            left = left.join(rounds[-1].withColumnRenamed("old", end), end).drop(end).withColumnRenamed("label", end)
        left = cutter(left.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    # From the last round back, every group learns where the one that it joined ended up.
    ends = ids.select(F.col("number").alias("old"), F.col("number").alias("label")).where("false")
    for step in reversed(rounds):
        ends = step.join(ends.toDF("label", "end"), "label", "left").select("old", F.coalesce("end", "label").alias("label"))
    members = ids.join(ends.withColumnRenamed("old", "number"), "number", "left")
    members = members.select(G, "node_id", F.coalesce("label", "number").alias("label"))
    least = members.groupBy("label").agg(F.min("node_id").alias("component_id"))
    return members.join(least, "label").select(G, "node_id", "component_id")


def longest_path_depth(spark: SparkSession, nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Depth of every node: the longest directed path from any root.

    ``nodes``: ``(graph_id, node_id)``; ``links``: ``(graph_id, src_id, dst_id)``.
    Links are peeled in rounds: each round keeps those that start at a node to which another
    one still leads, so a node's depth is the number of rounds in which it has a link to it.
    When a round drops nothing, the links left come from cycles: nodes on a cycle, or reached
    from one, get a null depth and ``in_cycle`` true. Only what is left is read again.
    """
    cutter = RoundCutter(spark)
    ids = _numbered(cutter, nodes.select(G, "node_id"))
    left = cutter.pin(_encode(links.select(G, "src_id", "dst_id").distinct(), ids, a="src_id", b="dst_id"))
    reached = [ids.select("number", F.lit(0).alias("depth"), F.lit(False).alias("in_cycle"))]
    rows, level = None, 0
    while cutter.rows and cutter.rows != rows:
        level, rows = level + 1, cutter.rows
        heads = left.select(F.col("b").alias("number"))
        reached.append(heads.distinct().select("number", F.lit(level).alias("depth"), F.lit(False).alias("in_cycle")))
        left = cutter(left.join(heads.withColumnRenamed("number", "a").distinct(), "a", "left_semi"))
    reached.append(left.select(F.col("b").alias("number"), F.lit(level).alias("depth"), F.lit(True).alias("in_cycle")))
    depths = reduce(DataFrame.union, reached).groupBy("number").agg(F.max("depth").alias("depth"), F.max("in_cycle").alias("in_cycle"))
    return _decode(depths, ids, node_id="number").select(
        G, "node_id", F.when(~F.col("in_cycle"), F.col("depth")).alias("depth"), "in_cycle"
    )


def reach_sketches(spark: SparkSession, links: DataFrame, lg_k: int = 12) -> DataFrame:
    """HyperLogLog sketch of the set of nodes reachable (by one or more moves) from each node.

    ``links``: ``(graph_id, node_id, next_id)``. The sets satisfy
    ``S(n) = union over successors m of ({m} + S(m))``; sketches are unioned along the
    links until no estimate changes (registers only grow, so an unchanged estimate
    means an unchanged sketch), which takes as many rounds as the longest path
    without repeated nodes (cycles converge because a union is idempotent).
    Returns ``(graph_id, node_id, sketch)`` for every node with a successor.
    """
    cutter = RoundCutter(spark)
    links = cutter.pin(links.select(G, "node_id", "next_id").distinct())
    own = cutter.pin(
        links.select(G, F.col("next_id").alias("node_id"))
        .distinct()
        .groupBy(G, "node_id")
        .agg(F.hll_sketch_agg(F.col("node_id"), lg_k).alias("own"))
    )
    sketches = cutter(
        links.join(own.withColumnRenamed("node_id", "next_id"), [G, "next_id"])
        .groupBy(G, "node_id")
        .agg(F.hll_union_agg("own").alias("sketch"))
    )
    while True:
        previous = sketches
        carried = (
            links.join(sketches.withColumnRenamed("node_id", "next_id"), [G, "next_id"])
            .select(G, "node_id", F.col("sketch").alias("part"))
            .unionByName(sketches.select(G, "node_id", F.col("sketch").alias("part")))
            .groupBy(G, "node_id")
            .agg(F.hll_union_agg("part").alias("sketch"))
        )
        flagged = carried.join(previous.withColumnRenamed("sketch", "old"), [G, "node_id"], "left").select(
            G,
            "node_id",
            "sketch",
            (
                F.col("old").isNull()
                | (F.hll_sketch_estimate("sketch") != F.hll_sketch_estimate("old"))
            ).alias("_changed"),
        )
        stored = cutter(flagged, changed=F.count_if("_changed"))
        sketches = stored.drop("_changed")
        if int(cutter.metrics["changed"] or 0) == 0:
            break
    return cutter.finish(sketches)


def _small_reaches(cutter: RoundCutter, moves: DataFrame, most: int) -> tuple[DataFrame, DataFrame]:
    """Search from every node at once until it has no new successor or has found more than ``most``.

    Returns ``(origin, known)`` for the nodes that reach at most ``most`` others, ``known`` being these
    and itself, and ``(origin)`` for all others. A node takes part only in the rounds it needs.
    """
    # Whoever gets to a node with more successors than that has found too many, whichever are followed.
    order = F.row_number().over(Window.partitionBy("a").orderBy("b"))
    near = cutter.pin(moves.select("a", "b").where("a <> b").withColumn("_n", order).where(F.col("_n") <= most + 1).drop("_n"))
    itself = F.array("a")
    state = moves.select("a").distinct().select(F.col("a").alias("origin"), itself.alias("known"), itself.alias("fresh"))
    many = F.size("known") > most + 1
    rounds, searching = [], True
    while searching:
        step = state.select("origin", F.explode("fresh").alias("a")).join(near.hint("merge"), "a")
        heard = step.select("origin", F.col("b").alias("node"), F.lit(None).cast("array<bigint>").alias("known"))
        before = state.select("origin", F.lit(None).cast("bigint").alias("node"), "known")
        grown = heard.union(before).groupBy("origin").agg(
            F.collect_set("node").alias("heard"), F.first("known", ignorenulls=True).alias("known")
        ).select("origin", "known", F.array_except("heard", "known").alias("fresh"))
        more = (F.size("fresh") > 0) & ~many
        stored = cutter(grown.select("origin", F.concat("known", "fresh").alias("known"), "fresh"), searching=F.count_if(more))
        rounds.append(stored)
        state, searching = stored.where(more), bool(cutter.metrics["searching"])
    ended = reduce(DataFrame.union, rounds)
    return ended.where(F.size("fresh") == 0).select("origin", "known"), ended.where(many).select("origin")


def _large_reaches(cutter: RoundCutter, moves: DataFrame, ids: DataFrame, small: DataFrame, large: DataFrame, lg_k: int) -> DataFrame:
    """HyperLogLog sketches ``(node, sketch)`` of what the nodes ``large`` reach.

    What they reach through nodes in ``small`` is known; only sketches of ``large`` nodes move along links.
    """
    links = cutter.pin(moves.select("a", "b").join(large.select(F.col("origin").alias("a")), "a", "left_semi"))
    inner = cutter.pin(links.join(large.select(F.col("origin").alias("b")), "b", "left_semi").select("a", "b"))
    through = links.join(small.withColumnRenamed("origin", "b"), "b").select("a", F.explode("known").alias("number"))
    members = links.select("a", F.col("b").alias("number")).union(through).join(ids.select("number", "node_id"), "number")
    own = members.groupBy(F.col("a").alias("node")).agg(F.hll_sketch_agg("node_id", lg_k).alias("sketch"))
    state = cutter.pin(own.withColumn("changed", F.lit(True)))
    changed = True
    while changed:
        told = state.where("changed").join(inner.hint("merge"), F.col("node") == F.col("b"))
        parts = told.select(F.col("a").alias("node"), "sketch", F.lit(None).cast("binary").alias("old"))
        grown = parts.union(state.select("node", "sketch", F.col("sketch").alias("old"))).groupBy("node").agg(
            F.hll_union_agg("sketch").alias("sketch"), F.first("old", ignorenulls=True).alias("old")
        )
        differs = F.hll_sketch_estimate("sketch") != F.hll_sketch_estimate("old")
        state = cutter(grown.select("node", "sketch", differs.alias("changed")), changed=F.count_if("changed"))
        changed = bool(cutter.metrics["changed"])
    return state.select("node", "sketch")


def reach_counts(spark: SparkSession, links: DataFrame, exact_below: int = 150, lg_k: int = 12) -> DataFrame:
    """Size of the set of nodes reachable from each node: exact when small, estimated when large.

    ``links``: ``(graph_id, node_id, next_id)``. Nodes that reach at most ``exact_below`` others are
    searched exactly. HyperLogLog sketches exist only for the rest, which usually are few: those
    upstream of a hub. Returns ``(graph_id, node_id, reach, exact)`` for nodes with a successor; the
    node itself is not counted when it is exact, even on a cycle.
    """
    cutter = RoundCutter(spark)
    ids, moves = _moves(cutter, links.select(G, "node_id", "next_id").distinct())
    small, large = _small_reaches(cutter, moves, exact_below)
    counts = small.select(F.col("origin").alias("node"), (F.size("known") - 1).cast("double").alias("reach"), F.lit(True).alias("exact"))
    large = cutter.pin(large)
    if cutter.rows:
        estimate = F.hll_sketch_estimate("sketch").cast("double").alias("reach")
        sketches = _large_reaches(cutter, moves, ids, small, large, lg_k)
        counts = counts.union(sketches.select("node", estimate, F.lit(False).alias("exact")))
    return _decode(counts, ids, node_id="node").select(G, "node_id", "reach", "exact")

"""The who-infected-whom graph: edges, clusters, generations and top sources.

The iterative algorithms run as a short series of Spark joins and aggregations. The edge
list is materialized once and each round's result is written as a table in the session's
checkpoint folder, which cuts lineage (a lost executor recomputes one round, not all of
them) and keeps plans small. Only a row count per round reaches the driver, to decide
when to stop.

- Clusters: each round, every node moves to whichever of itself and its neighbours comes first in
  an order drawn anew, and edges follow their ends. Edges within one place are dropped, so the graph
  shrinks by a constant share each round, long chains included, and all rounds together shuffle a small
  multiple of the edges. Going back through the moves places every node.
- Generations: breadth-first search from all roots at once; round k finds the nodes first
  reached by a path of k edges.
- Loops (strongly connected components): every node learns the highest label that leads to it
  and the highest one it leads to. Nodes whose two labels are the same one are on its loop.
  Others can only share a loop if they agree in both, so all other edges are dropped. Labels are
  drawn anew each time, and skip along whole paths, so long chains fall apart quickly.
  Joins of these many rounds are merge joins: each broadcast would pass a table through Spark's driver.
- Reachable nodes: sketches of the nodes behind each node pass from targets to sources until no
  sketch changes. A sketch has a fixed largest size and counts no node twice.

Aggregations group by node, so a patient named as the source of a third of all edges is
combined map-side; joins on a hot label are split by adaptive skew handling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epistar.functions.text import ascii_trim
from epistar.workspace import Rounds, materialize

PATIENT_PATTERN = r"^P[0-9]+\z"
#: Sketches of reachable nodes hold up to 2^12 of them.
REACH_SKETCH_SIZE = 12


def transmission_edges(reports: DataFrame) -> DataFrame:
    """Distinct (src, dst) edges: each listed source patient to the reported patient.

    Sources come from splitting ``contractedfromwhichpatient`` on commas; each piece,
    trimmed and upper-cased, counts when it is P followed by ASCII digits. The target is
    ``patientnumber`` trimmed and upper-cased. Self-edges are dropped.
    """
    pieces = reports.where(F.col("patientnumber").isNotNull()).select(
        F.upper(ascii_trim("patientnumber")).alias("dst"),
        F.explode(F.split(F.col("contractedfromwhichpatient"), ",")).alias("piece"),
    )
    src = F.upper(ascii_trim("piece"))
    return (
        pieces.select(src.alias("src"), "dst")
        .where(F.col("src").rlike(PATIENT_PATTERN) & (F.col("src") != F.col("dst")))
        .distinct()
    )


def _nodes(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, cluster, size): each node's component, labelled by its smallest member.

    ``edges`` has the columns src and dst, of any one type that can be ordered.
    """
    ends = edges.select(F.coalesce("src", "dst").alias("src"), F.coalesce("dst", "src").alias("dst")).where("src IS NOT NULL")
    left, moves = materialize(ends, "edges"), []
    while not moves or not left.isEmpty():
        both = left.select(F.col("src").alias("node"), F.col("dst").alias("near")).union(left.select("dst", "src"))

        def place(column: str) -> Column:
            return F.struct(F.xxhash64(F.lit(len(moves)), column).alias("drawn"), F.col(column).alias("node"))

        first = both.groupBy("node").agg(F.min(place("near")).alias("near"))
        moves.append(materialize(first.select("node", F.least("near", place("node"))["node"].alias("to")), "moves"))
        src, dst = (moves[-1].toDF(end, f"{end}_to") for end in ("src", "dst"))
        moved = left.join(src, "src").join(dst, "dst").where("src_to <> dst_to")
        left = materialize(moved.select(F.least("src_to", "dst_to").alias("src"), F.greatest("src_to", "dst_to").alias("dst")).distinct(), "edges")
    placed = moves.pop()
    while moves:
        onward = placed.toDF("to", "last")
        placed = materialize(moves.pop().join(onward, "to", "left").select("node", F.coalesce("last", "to").alias("to")), "places")
    clusters = placed.groupBy("to").agg(F.min("node").alias("cluster"), F.count(F.lit(1)).alias("size"))
    return placed.join(clusters, "to").select("node", "cluster", "size")


def chain_generations(edges: DataFrame) -> DataFrame:
    """(node, generation): fewest edges from any root (a node without incoming edges).

    Nodes reachable only through cycles get NULL. Each round writes the nodes it finds; what
    was found before is read from the rounds' own tables.
    """
    edges = materialize(edges, "edges")
    nodes = _nodes(edges)
    roots = nodes.join(edges.select(F.col("dst").alias("node")), "node", "left_anti")
    frontier = found = materialize(roots.withColumn("generation", F.lit(0)), "generation")
    while not frontier.isEmpty():
        step = frontier.join(edges, frontier["node"] == edges["src"]).select(F.col("dst").alias("node"), (F.col("generation") + 1).alias("generation"))
        frontier = materialize(step.distinct().join(found.select("node"), "node", "left_anti"), "generation")
        found = found.unionByName(frontier)
    return nodes.join(found, "node", "left").select("node", F.col("generation").cast("int").alias("generation"))


def _highest_before(edges: DataFrame, names: Rounds) -> DataFrame:
    """(node, high): the greatest node that leads to each node of ``edges``, or the node itself."""
    highs = names.write(_nodes(edges).select("node", F.col("node").alias("high")))
    while True:
        above = highs.select(F.col("node").alias("high"), F.col("high").alias("higher"))
        offers = edges.join(highs.withColumnRenamed("node", "src").hint("merge"), "src").groupBy(F.col("dst").alias("node")).agg(F.max("high").alias("offer"))
        highest = F.greatest("high", "higher", "offer")  # skips NULLs
        joined = highs.join(above.hint("merge"), "high").join(offers.hint("merge"), "node", "left")
        highs = names.write(joined.select("node", highest.alias("high"), (highest != F.col("high")).alias("changed")))
        if highs.where("changed").isEmpty():
            return highs.drop("changed")
        highs = highs.drop("changed")


def _within_paths(edges: DataFrame) -> DataFrame:
    """Edges that something leads to and that lead on; no other can be on a loop."""
    sources, targets = edges.select(F.col("src").alias("dst")).distinct(), edges.select(F.col("dst").alias("src")).distinct()
    return edges.join(sources.hint("merge"), "dst", "left_semi").join(targets.hint("merge"), "src", "left_semi").select("src", "dst")


def strongly_connected(edges: DataFrame) -> DataFrame:
    """(node, loop, size) for nodes that directed paths connect with another node in both ways.

    ``edges`` has the text columns src and dst. A loop is named by its smallest node.
    """
    spark, draw, found = edges.sparkSession, 0, None
    edges = materialize(_within_paths(edges.select("src", "dst").where("src <> dst").distinct()), "edges")
    while not edges.isEmpty():
        draw += 1
        # Eight random letters before each name give the labels an order of their own.
        labelled = edges.select(*(F.concat(F.substring(F.md5(F.concat(F.lit(f"{draw} "), c)), 1, 8), c).alias(c) for c in ("src", "dst")))
        labelled = materialize(labelled, "labelled-edges")
        before = _highest_before(labelled, Rounds(spark, "before")).withColumnRenamed("high", "before")
        after = _highest_before(labelled.select(F.col("dst").alias("src"), F.col("src").alias("dst")), Rounds(spark, "after"))
        placed = materialize(before.join(after.withColumnRenamed("high", "after").hint("merge"), "node"), "places")
        on_loop = placed.where("before = after").select(F.substring("node", 9, 1 << 30).alias("node"), F.col("before").alias("root"))
        found = on_loop if found is None else found.unionByName(on_loop)
        rest = placed.where("before <> after")
        ends = [rest.select(F.col("node").alias(c), F.struct("before", "after").alias(f"{c}_place")) for c in ("src", "dst")]
        left = labelled.join(ends[0].hint("merge"), "src").join(ends[1].hint("merge"), "dst").where("src_place = dst_place")
        left = left.select(*(F.substring(c, 9, 1 << 30).alias(c) for c in ("src", "dst")))
        edges = materialize(_within_paths(left), "edges")
    if found is None:
        return edges.select(F.col("src").alias("node"), F.col("src").alias("loop"), F.lit(0).cast("long").alias("size"))
    loops = found.groupBy("root").agg(F.min("node").alias("loop"), F.count(F.lit(1)).alias("size")).where("size > 1")
    return found.join(loops.hint("merge"), "root").select("node", "loop", "size")


def approx_reachable(edges: DataFrame, sketch_size: int = REACH_SKETCH_SIZE) -> DataFrame:
    """(node, reachable): about how many other nodes directed paths lead to, for each source of an edge.

    Up to 2^``sketch_size`` nodes the number is exact; beyond, its standard error is 1.6% with 2^12. There
    are as many rounds as the longest of the shortest paths has edges. After the first round, only sketches
    that changed in the last one are passed on.
    """
    edges = materialize(edges.select("src", "dst").distinct(), "edges")
    rounds = Rounds(edges.sparkSession, "reach")
    direct = edges.groupBy(F.col("src").alias("node")).agg(F.theta_sketch_agg("dst", sketch_size).alias("reach"))
    reach = rounds.write(direct.withColumn("changed", F.lit(True)))
    while not reach.where("changed").isEmpty():
        news = reach.where("changed").select(F.col("node").alias("dst"), F.col("reach").alias("more"))
        offers = edges.join(news, "dst").groupBy(F.col("src").alias("node")).agg(F.theta_union_agg("more", sketch_size).alias("more"))
        union = F.when(F.col("more").isNull(), F.col("reach")).otherwise(F.theta_union("reach", "more", sketch_size))
        joined = reach.drop("changed").join(offers, "node", "left").select("node", "reach", union.alias("union"))
        reach = rounds.write(joined.select("node", F.col("union").alias("reach"), (F.col("union") != F.col("reach")).alias("changed")))
    own = edges.groupBy(F.col("src").alias("node")).agg(F.theta_sketch_agg("src", sketch_size).alias("own"))
    return reach.join(own, "node").select("node", F.theta_sketch_estimate(F.theta_difference("reach", "own")).alias("reachable"))


def top_sources(edges: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` sources with the most distinct targets, ties by patient in binary order."""
    infected = edges.groupBy(F.col("src").alias("patient")).agg(F.count(F.lit(1)).alias("infected"))
    top = infected.orderBy(F.col("infected").desc(), F.col("patient").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("infected").desc(), F.col("patient").asc()))
    return top.select(rank.cast("int").alias("rank"), "patient", "infected")

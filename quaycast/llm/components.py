"""Connected components of a link table by alternating star contraction, and the search for links within groups,
in DataFrame operations."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaycast.llm.tables import save_table

#: Group members first compared with all others at a time, in groups too large to compare at once; each round takes
#: four times as many.
HUBS, SMALL_GROUP = 16, 4096
#: Rounds in which what is left apart only meets drawn members.
DRAWS = 2


def _large_star(links: DataFrame) -> DataFrame:
    """Point every larger neighbour of a node at the smallest node among it and its neighbours."""
    both = links.union(links.select(F.col("b"), F.col("a")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Point every smaller neighbour of a node, and the node, at the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every linked node.

    ``links`` holds two columns of one orderable type; links to itself and repeated links are
    ignored, links with a null end too. Returns (node, component), component being the smallest
    node reachable, for every node with a link to another one. No links: no rows.

    A node with very many links only meets per-node minima, so no neighbour list is ever gathered;
    each pass is written to the shared folder.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"),
                         (F.col(a) != F.col(b)).alias("keep")).where("keep").drop("keep").distinct()
    state = None
    while True:
        links = save_table(links, "links")
        seen = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state or seen[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        state = seen
        links = _small_star(_large_star(links).distinct())


def link_groups(members: DataFrame, links: DataFrame, compare: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Components (node, component) of all nodes that links within a group connect.

    ``members`` has (band, node), a node being in any number of groups; ``links`` (a, b) holds links known before, and
    ``compare`` returns the linked ones of some pairs (a, b). Only members of different components are compared, a few
    of them with all others at a time, so that no link is lost and no group is ever paired with itself as a whole.
    """
    turn, groups, found = 0, None, links
    while True:
        if groups is None or found.take(1):
            groups = save_table(connected_components(links), "link-groups")
        turn += 1
        labelled = members.join(groups, "node", "left").select("band", "node", F.coalesce("component", "node").alias("component"))
        parts = labelled.groupBy("band", "component").agg(F.count("*").alias("n"))
        bands = parts.groupBy("band").agg(F.sum("n").alias("size"), F.max("n").alias("largest"), F.max_by("component", F.struct("n", "component")).alias("main"),
                                          F.count("*").alias("parts")).where("parts > 1")
        labelled = save_table(labelled.join(bands, "band"), "link-parts")
        rest = labelled.where("component != main").select("band", F.col("node").alias("hub"), F.col("component").alias("own"), "size", "largest")
        if not rest.take(1):
            return groups
        if turn <= DRAWS:
            # One drawn member of the largest part links most of the rest at the cost of a row each.
            drawn = labelled.where("component = main").groupBy("band").agg(F.min_by("node", F.xxhash64("node", F.lit(turn))).alias("node"))
            pairs = rest.join(drawn, "band")
        else:
            # What is still apart is compared with all other parts, then needs no further look.
            share = F.greatest(F.lit(HUBS * 4 ** (turn - DRAWS - 1)), F.floor(F.lit(SMALL_GROUP) / F.col("size")))
            hubs = rest.where(F.pmod(F.xxhash64("hub", F.lit(turn)), F.col("size") - F.col("largest")) < share)
            pairs = labelled.select("band", "node", "component").join(hubs, "band").where("component != own")
            members = save_table(labelled.join(hubs.select("band", F.col("hub").alias("node")), ["band", "node"], "left_anti").select("band", "node"),
                                 "link-members")
        pairs = pairs.select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")).distinct()
        found = save_table(compare(pairs), "links-found")
        links = links.union(found)

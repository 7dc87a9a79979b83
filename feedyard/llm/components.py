"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedyard.llm.text import kept


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b: bigint); a component is named by one of its nodes.

    Repeated links, links either way and links of a node to itself are fine;
    links with a null end are left out.  In each round every node moves to the
    neighbour, or itself, that is first in a random order, and links follow
    their ends.  That removes a fixed share of the nodes on average, so the
    rounds grow with the logarithm of the nodes, whatever the graph's shape.
    No step gathers a node's neighbours.
    """
    whole = links.where("a is not null and b is not null")
    both_ways = whole.union(whole.select(F.col("b").alias("a"), F.col("a").alias("b")))
    links = kept(both_ways.distinct(), "component_links")
    moves: list[DataFrame] = []
    while not links.isEmpty():
        first = F.least(F.min(_place("b", len(moves))), _place("a", len(moves)))
        move = kept(links.groupBy("a").agg(first["node"].alias("to")), "component_moves")
        moves.append(move)
        from_a, from_b = move.toDF("a", "to_a"), move.toDF("b", "to_b")
        followed = links.join(from_a, "a").join(from_b, "b").where("to_a <> to_b")
        links = kept(followed.select(F.col("to_a").alias("a"), F.col("to_b").alias("b")).distinct(), "component_links")
    if not moves:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    named = moves[-1].toDF("node", "component")
    for move in reversed(moves[:-1]):
        later = named.toDF("to", "component")
        joined = move.join(later, "to", "left")
        named = joined.select(F.col("a").alias("node"), F.coalesce("component", "to").alias("component"))
    return named


def _place(node: str, round_: int) -> Column:
    """A node's place in the random order of a round."""
    return F.struct(F.xxhash64(node, F.lit(round_)).alias("place"), F.col(node).alias("node"))

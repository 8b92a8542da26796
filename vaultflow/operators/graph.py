"""Connected components of graphs that are far larger than one machine.

``component_labels`` works on an edge list and alternates two steps until
nothing changes (the large-star and small-star operations of Kiveris et al.,
"Connected Components in MapReduce and Beyond"):

    large star: every node links its larger neighbours to its smallest neighbour
    small star: every node links itself and its smaller neighbours to the smallest one

Every step keeps the components and pulls nodes towards their smallest member,
so a long chain shortens by a factor per round instead of by one link. The
driver sees a count and a checksum per round, never the edges. Each step is
checkpointed to the shared checkpoint folder: a lost executor recomputes one
step, and joins read plain rows on both sides, so Spark can split the partition
of a node that a large share of all edges lead to.

``connected_components`` joins entities that share a key. A key's members are
linked to its smallest member, never to each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultflow.session import checkpoint_root


def component_labels(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """(node, label) for every node with an edge to another node; label is the component's smallest node.

    ``edges`` has columns src and dst. Edges with a NULL end and loops are ignored.
    """
    checkpoint_root(spark)
    high, low = F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low")
    edges = edges.where(F.col("src") != F.col("dst")).select(high, low).distinct().checkpoint()
    seen = None
    while (state := _state(edges)) != seen:
        seen = state
        edges = _small_star(_large_star(edges))
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("label")).distinct()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("label")).union(roots)


def _state(edges: DataFrame) -> tuple:
    """Equal for equal sets of edges."""
    code = F.xxhash64("high", "low")
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(code), F.bit_xor(F.xxhash64(code))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to its smallest neighbour, or to itself if that is smaller."""
    smallest = (
        edges.select(F.col("high").alias("node"), F.col("low").alias("other"))
        .union(edges.select("low", "low"))
        .groupBy("node")
        .agg(F.min("other").alias("least"))
        .checkpoint()
    )
    return (
        edges.join(smallest, edges["low"] == smallest["node"])
        .select("high", F.col("least").alias("low"))
        .distinct()
        .checkpoint()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least")).checkpoint()
    neighbours = (
        edges.join(smallest, edges["high"] == smallest["node"])
        .where(F.col("low") != F.col("least"))
        .select(F.col("low").alias("high"), F.col("least").alias("low"))
    )
    return neighbours.union(smallest).distinct().checkpoint()


def connected_components(
    spark: SparkSession,
    entities: DataFrame,
    links: DataFrame,
    entity: str = "id",
    key: str = "key",
) -> DataFrame:
    """Label every entity with the smallest entity id of its component.

    ``entities`` holds one row per entity id; ``links`` holds (entity, key)
    memberships. Returns (entity, component).
    """
    checkpoint_root(spark)
    members = links.select(F.col(entity).alias("src"), F.col(key).alias("k")).distinct().checkpoint()
    centres = members.groupBy("k").agg(F.min("src").alias("dst")).checkpoint()
    labels = component_labels(spark, members.join(centres, "k").select("src", "dst"))
    own = entities.select(F.col(entity).alias("e")).distinct()
    return own.join(labels, own["e"] == labels["node"], "left").select(
        F.col("e").alias(entity), F.coalesce("label", "e").alias("component")
    )

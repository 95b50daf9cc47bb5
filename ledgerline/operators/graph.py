"""Connected components of large graphs on DataFrames.

Every node ends up labelled with the smallest node it can reach.  Two steps
alternate: each node hands its smallest neighbour to its larger neighbours,
then to its smaller ones.  Links are thereby replaced by shorter ones, and
even a long chain folds into stars after a number of rounds that grows with
the logarithm of its length.  A node with very many neighbours only ever
contributes its minimum, which is combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.sources.storage import ensure_checkpoint_dir


def _to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours (all larger ones, or itself and all smaller ones) to the smallest."""
    if larger_only:
        links = links.union(links.select("v", "u"))
    smallest = links.groupBy("u").agg(F.min("v").alias("_v")).select(F.col("u").alias("_u"), F.least("_v", "u").alias("m"))
    joined = links.join(smallest, F.col("u") == F.col("_u"))
    if larger_only:
        moved = joined.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        moved = joined.select(F.col("v").alias("u"), F.col("m").alias("v")).union(smallest.select("_u", "m"))
    return moved.where("u != v").distinct()


def linked_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Label the nodes of ``edges`` (columns ``a`` and ``b``): (node, component).

    Direction, repeats and self-links do not matter; rows with a NULL end are
    ignored.  Nodes without a link to another node are not returned.  Runs
    until the links no longer change, however long the chains are.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    pairs = edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
    links = pairs.distinct().checkpoint()
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                links.select("v", F.col("v").alias("component")).distinct()
            )
        seen = state
        links = _to_smallest(_to_smallest(links, larger_only=True), larger_only=False).checkpoint()


def connected_components(items: DataFrame, edges: DataFrame, item: str, attribute: str) -> DataFrame:
    """Label each distinct item with the smallest item of its component.

    ``items`` has column ``item``; ``edges`` has ``item`` and ``attribute``
    (rows with a NULL part are ignored).  Items that share an attribute are
    linked.  Returns (item, component).
    """
    known = edges.where(F.col(item).isNotNull() & F.col(attribute).isNotNull()).select(item, attribute)
    first = known.groupBy(attribute).agg(F.min(item).alias("_first"))
    found = linked_components(known.join(first, attribute), item, "_first")
    everything = items.where(F.col(item).isNotNull()).select(item).union(known.select(item)).distinct()
    return everything.join(found.withColumnRenamed("node", item), item, "left").select(
        item, F.coalesce("component", item).alias("component")
    )

"""Connected components of links between ids, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailflow.llm.storage import removed, written


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in links (a, b); the component is one of its ids.

    Each round replaces an id by the smallest of itself and its neighbours and drops links that
    then lead from an id to itself. Ids should be hashes, so that long chains shrink quickly.
    """
    links = written(links.select("a", "b").filter("a <> b").distinct(), "links")
    found = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("b"))
        least = written(least.select("id", F.least("id", "b").alias("to")), "link-targets")
        if found is None:
            found = written(least.withColumnRenamed("to", "component"), "components")
        else:
            moved, earlier = least.withColumnRenamed("id", "component"), found
            found = earlier.join(moved, "component", "left").select("id", F.coalesce("to", "component").alias("component"))
            found = written(found, "components")
            removed(earlier)
        ends = links.join(least.withColumnsRenamed({"id": "a", "to": "to_a"}), "a").join(least.withColumnsRenamed({"id": "b", "to": "to_b"}), "b")
        ends = ends.filter("to_a <> to_b").select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
        left = written(ends.distinct(), "links")
        removed(links, least)
        links = left
        if links.isEmpty():
            removed(links)
            return found

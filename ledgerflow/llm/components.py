"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.storage import written


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has two bigint columns ``a`` and ``b``.  Returns ``node`` and
    ``root`` for every node but the roots themselves.  Alternates between
    linking each node's larger and its smaller neighbours to the smallest one,
    until nothing changes; a graph of n nodes takes about log n rounds.  Each
    round is written to the checkpoint folder.
    """
    links = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
    links = written(links.filter("node <> root").distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before:
            return links
        before = state
        both = links.unionAll(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least("node", F.min("root")).alias("least"))
        larger = both.join(least, "node").filter("root > node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        larger = written(larger.filter("node <> root").distinct(), "links")
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "node").filter("root <> least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        links = written(smaller.unionAll(least.select("node", F.col("least").alias("root"))).distinct(), "links")

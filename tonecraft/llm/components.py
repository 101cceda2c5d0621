"""Connected components of a link table, by joins and grouped minima.

Every round links each node's neighbours to the smallest node near it, first
those above the node, then those below.  Both steps keep the components and
shorten paths, so the links become stars after a few rounds, also on long
chains.  Only minima are grouped, which Spark combines map-side; a node with
very many links is a skewed join key, which adaptive execution splits because
both sides are read from tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonecraft.llm.tables import materialize


def _relink(links: DataFrame, upward: bool) -> DataFrame:
    """Link the neighbours above (or at most as large as) each node to the smallest node near it."""
    if upward:
        both = links.union(links.select("high", "low")).toDF("node", "near")
    else:
        both = links.select(F.col("high").alias("node"), F.col("low").alias("near"))
    least = materialize(both.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("least")), "least")
    if upward:
        both = both.filter("near > node")
    new = both.join(least, "node").select(F.col("least").alias("low"), F.col("near").alias("high"))
    if not upward:
        new = new.union(least.select(F.col("least"), F.col("node")))
    return materialize(new.filter("low < high").distinct(), "links")


def components(links: DataFrame) -> DataFrame:
    """The smallest node of each linked node's component: (node, component).

    ``links`` has two long columns; their order, repeats and links of a node to
    itself do not matter.  Nodes without a link to another one have no row.
    """
    a, b = links.columns
    now = materialize(links.select(F.least(a, b).alias("low"), F.greatest(a, b).alias("high"))
                      .filter("low < high").distinct(), "links")
    state = None
    while True:
        summary = now.agg(F.count("*"), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first()
        if summary == state or not summary[0]:
            return now.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                now.select("low", "low").distinct())
        state = summary
        now = _relink(_relink(now, upward=True), upward=False)

"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for each node of ``links``
    (columns ``a`` and ``b``, whole numbers, either direction, repeats allowed).

    In each pass a node takes the smallest label among itself and its
    neighbours, then the label of that label, so the passes grow with the
    logarithm of a component's width. Labels stay in stored tables.
    """
    both = materialize(links.select("a", "b").unionAll(links.select(F.col("b"), F.col("a"))).distinct(), "links")
    labels = materialize(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("component")), "labels")
    while True:
        near = (both.join(labels, both["b"] == labels["node"]).groupBy(F.col("a").alias("at")).agg(F.min("component").alias("lowest")))
        own = labels.join(near, labels["node"] == near["at"]).select("node", F.col("component").alias("before"), F.least("component", "lowest").alias("toward"))
        onward = labels.select(F.col("node").alias("stop"), F.col("component").alias("next"))
        step = materialize(
            own.join(onward, own["toward"] == onward["stop"], "left")
            .select("node", "before", F.least("toward", "next").alias("component")), "labels")
        if step.where("before != component").isEmpty():
            return step.select("node", "component")
        labels = step.select("node", "component")

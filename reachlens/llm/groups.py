"""Connected groups of a graph whose links are a table, found by joins and sums alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachlens.session import materialize


def connected_groups(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has the columns a and b; the result has node and root, one row for each node that occurs. Every node points to a smaller one. In
    each round it looks at where its neighbours' targets point, and takes the smallest of these for itself and for its old
    target; so whole trees are joined at once, and rounds grow with the logarithm of the longest path (14 for 10,000 nodes). Every round is written to
    the shared checkpoint folder: a lost executor costs one round at most.
    """
    both = materialize(links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct(), "links")
    roots = both.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("root"), F.lit(True).alias("moved"))
    while True:
        ahead = roots.select(F.col("root").alias("ahead"), F.col("node").alias("at"))
        state = materialize(roots.join(ahead, F.col("root") == F.col("at")).select("node", "root", "ahead", "moved"), "roots")
        if state.where("moved OR root != ahead").isEmpty():
            return state.select("node", "root")
        near = both.join(state, F.col("b") == F.col("node")).groupBy(F.col("a").alias("node")).agg(F.min("ahead").alias("near"))
        seen = state.select("node", "root", "ahead").join(near, "node").withColumn("least", F.least("near", "ahead"))
        offers = seen.select("node", F.col("root").alias("old"), "least").union(seen.select("root", F.lit(None), "near"))
        roots = offers.groupBy("node").agg(F.min("least").alias("root"), (F.min("least") != F.max("old")).alias("moved"))

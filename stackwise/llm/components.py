"""Connected components of a graph held in tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stackwise.session import checkpointed, dropping_shuffles, new_output_dir, work_dir


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); a component is named by its smallest node.

    Each round hands every node the smallest name among its neighbours, then the name which that
    name's own node bears by now, so that names travel ever further. Names and links are
    written out each round, which keeps plans short and lets joins split a much-linked node. The
    new names are read back from files: Spark then knows their true size, where estimates of
    joins over joins would grow with every round until planning takes longer than the work.
    """
    work_dir(links.sparkSession)
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).where("a <> b").transform(checkpointed)
    names = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("_least")).select(
        "node", F.least("node", "_least").alias("component")
    ).transform(checkpointed)
    while True:
        heard = both.join(names.select(F.col("node").alias("b"), "component"), "b").groupBy(F.col("a").alias("node")).agg(
            F.min("component").alias("_heard")
        )
        near = names.join(heard, "node").select("node", F.least("component", "_heard").alias("_near")).transform(checkpointed)
        far = near.select(F.col("node").alias("_near"), F.col("_near").alias("component"))
        written = new_output_dir(links.sparkSession, "components")
        with dropping_shuffles(links.sparkSession):
            near.join(far, "_near").join(names.withColumnRenamed("component", "_old"), "node").select(
                "node", "component", (F.col("component") != F.col("_old")).alias("_moved")
            ).write.parquet(written)
        renamed = links.sparkSession.read.parquet(written)
        names = renamed.select("node", "component")
        if renamed.where("_moved").isEmpty():
            return names

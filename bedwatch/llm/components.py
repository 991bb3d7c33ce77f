"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bedwatch.sources.storage import new_work_dir


class Shelf:
    """Writes intermediate tables to the shared folder and reads them back.

    This cuts their lineage, so a lost executor costs no more than its own tasks; and as the files carry no
    partitioning, a later join deals both sides anew and can split a key that many rows share.
    """

    def __init__(self, df: DataFrame, purpose: str):
        self.spark = df.sparkSession
        self.folder = new_work_dir(self.spark, purpose)
        self.tables = 0

    def keep(self, df: DataFrame) -> DataFrame:
        self.tables += 1
        path = f"{self.folder}/{self.tables}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def components(links: DataFrame, shelf: Shelf) -> DataFrame:
    """node and root (the smallest node of its component) for every node of ``links`` (columns a, b) that is no root.

    Alternates two steps until nothing changes: each node ties its larger neighbours, then its smaller ones, to the
    smallest node that it knows. The number of rounds grows with the logarithm of the longest path.
    """
    edges = shelf.keep(links.filter("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct())
    state = None
    while True:
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if seen == state or not seen[0]:
            return edges
        state = seen
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = shelf.keep(both.groupBy("node").agg(F.min("root").alias("low")).select("node", F.least("node", "low").alias("low")))
        larger = shelf.keep(both.filter("root > node").join(least, "node").select(F.col("root").alias("node"), F.col("low").alias("root")).distinct())
        lowest = shelf.keep(larger.groupBy("node").agg(F.min("root").alias("low")))
        smaller = larger.join(lowest, "node").filter("root != low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        edges = shelf.keep(lowest.select("node", F.col("low").alias("root")).unionByName(smaller).distinct())

"""Connected components of a graph of links, without holding it in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.session import run_dir


#: Deletes the shuffle files of a query when it ends.
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write a table to the shared folder and read it back, which cuts its lineage.

    Its shuffle files are dropped at once, as nothing reads them again.
    """
    before = spark.conf.get(_SHUFFLE_CLEANUP, "false")
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(node, root): the smallest node reachable from each node that has a link.

    ``links`` has two columns of one type; loops, nulls and repeated links do no
    harm. Links are rewired in turn from every node to its smallest neighbour
    until every node has one link, to the root of its star, which takes a few rounds even for long
    chains. Only per-node minima and joins are used, so a hub node is split like
    any skewed join key.
    """
    folder = run_dir(spark, "components")
    a, b = links.columns
    edges = links.filter(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    edges = stored(spark, edges, f"{folder}/0")
    turn = 0
    while True:
        turn += 1
        both = edges.union(edges.select("v", "u").toDF("u", "v"))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        wide = both.filter("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = wide.groupBy("u").agg(F.min("v").alias("m"))
        near = wide.join(lowest, "u").select(F.explode(F.array(F.struct("u", "m"), F.struct(F.col("v").alias("u"), "m"))).alias("e"))
        edges = stored(spark, near.select("e.u", F.col("e.m").alias("v")).filter("u != v").distinct(), f"{folder}/{turn}")
        inner = edges.join(edges.select(F.col("u").alias("v")), "v", "left_semi")
        between = edges.groupBy("u").count().filter("count > 1")
        if inner.isEmpty() and between.isEmpty():
            break
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return edges.toDF("node", "root").union(roots)

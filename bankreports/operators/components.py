"""Connected components of a large graph with DataFrame joins and aggregates.

Nodes are ``bigint`` ids; the component id of a node is the smallest id of
its component. Edges come from *shared keys* (a contact value, a name and
email pair): every node holding a key is linked to the smallest node holding
it, which gives one edge per (node, key) and never all pairs within a key, so
a key held by a third of all rows still costs only linear work.

The graph is then contracted with the alternating *large-star* / *small-star*
rounds of Kiveris et al., "Connected Components in MapReduce and Beyond"
(SoCC 2014), which converge in O(log^2 n) rounds:

* large-star links every neighbour larger than a node to the smallest node of
  that node's neighbourhood;
* small-star links a node and its smaller neighbours to the smallest of them.

Edges are kept as ``(u, v)`` with ``u > v``. What each half round looks up (the
smallest neighbour of the nodes whose edges move) is written and read back, as
are the edges. Both sides of every join then come straight from a scan, so
Spark can split a node with very many edges over tasks, and a lost executor
only recomputes one round. Rounds stop when every node hangs on a root.
"""

from __future__ import annotations

import uuid
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankreports.operators.joins import join_grouped
from bankreports.sources import tables as T


def key_edges(holdings: DataFrame, node: str, key: str) -> DataFrame:
    """Edges ``(u, v)`` linking each holder of a key to the key's smallest holder.

    ``holdings`` has one row per (node, key) occurrence; NULL keys link nothing.
    """
    h = holdings.select(F.col(node).alias("n"), F.col(key).alias("k")).where(
        F.col("k").isNotNull() & F.col("n").isNotNull()
    )
    smallest = h.groupBy("k").agg(F.min("n").alias("root"))
    return (
        join_grouped(h, smallest, "k")
        .where(F.col("n") != F.col("root"))
        .select(F.col("n").alias("u"), F.col("root").alias("v"))
        .distinct()
    )


def _large_star(spark: SparkSession, edges: DataFrame, path: str) -> DataFrame:
    # A node without a smaller neighbour is its neighbourhood's smallest: its edges stay.
    smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
    T.write_table(smallest, path)
    smallest = spark.read.parquet(path).withColumnRenamed("u", "v")
    return edges.join(smallest, "v", "left").select("u", F.coalesce("m", "v").alias("v")).distinct()


def _small_star(spark: SparkSession, edges: DataFrame, path: str) -> DataFrame:
    # Only nodes with several smaller neighbours move edges.
    smallest = edges.groupBy("u").agg(F.min("v").alias("m"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    T.write_table(smallest, path)
    joined = edges.join(spark.read.parquet(path), "u", "left")
    hung = F.when(F.col("m").isNotNull() & (F.col("v") != F.col("m")), F.col("v")).otherwise(F.col("u"))
    return joined.select(hung.alias("u"), F.coalesce("m", "v").alias("v")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every node hangs on one node, which itself hangs on none."""
    ends = edges.select(F.explode(F.array(F.struct("u", F.lit(1).alias("up")), F.struct(F.col("v").alias("u"), F.lit(0).alias("up")))))
    roles = ends.groupBy("col.u").agg(F.sum("col.up").alias("parents"), F.min("col.up").alias("least"))
    return roles.where("parents > 1 OR (parents = 1 AND least = 0)").isEmpty()


def connected_components(spark: SparkSession, edges: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` (and of ``nodes``, as singletons).

    ``component`` is the smallest node id of the node's component. Edges with a
    NULL end link nothing.
    """
    work = T.run_folder(spark, "components", uuid.uuid4().hex)

    def written(df: DataFrame, name: str) -> DataFrame:
        T.write_table(df, f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    current = written(
        edges.where(F.col("u") != F.col("v")).select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(),
        "edges",
    )
    for i in count():
        if _is_star_forest(current):
            break
        large = written(_large_star(spark, current, f"{work}/round={i}/low"), f"round={i}/large")
        current = written(_small_star(spark, large, f"{work}/round={i}/lower"), f"round={i}/edges")
    roots = current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    labelled = current.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
    if nodes is not None:
        lone = nodes.select("node").distinct().join(labelled, "node", "left_anti")
        labelled = labelled.unionByName(lone.select("node", F.col("node").alias("component")))
    return labelled


def with_sizes(labels: DataFrame) -> DataFrame:
    """Adds ``size``, the number of nodes in each node's component."""
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component")

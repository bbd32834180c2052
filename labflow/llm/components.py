"""Connected components of a link table, by alternating star operations."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

from labflow.session import materialize


def local_components(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest member of each node's component, for links a[i]-b[i] between
    the nodes 0 to size - 1."""
    label = np.arange(size)
    while True:
        new = label.copy()
        low = np.minimum(label[a], label[b])
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        while not np.array_equal(new, jumped := new[new]):
            new = jumped
        if np.array_equal(new, label):
            return label
        label = new


def connected_components(links: DataFrame) -> DataFrame:
    """(``node``, ``root``) for every node of ``links`` (two columns, ``a`` and
    ``b``) but the roots themselves; a root is its component's smallest node.

    Each round joins every node's neighbours to the smallest of them; the rounds
    needed grow with the logarithm of the longest chain. All steps are
    aggregations and joins that Spark may split; links never reach the driver.
    """
    edges = links.where("a <> b").select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    seen = None
    while True:
        edges = materialize(edges, "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == seen:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        seen = now
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lows = both.groupBy("u").agg(F.min("v").alias("low")).withColumn(
            "low", F.least("u", "low"))
        larger = both.join(lows, "u").where("v > u").select(
            F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        lows = larger.groupBy("u").agg(F.min("v").alias("low"))
        edges = larger.join(lows, "u").where("v <> low").select(
            F.col("v").alias("u"), F.col("low").alias("v")).union(lows).distinct()

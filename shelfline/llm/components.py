"""Connected components of links: inside a task with numpy, and over a whole table with Spark."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def local_components(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of n items, the smallest item that the links left[k] - right[k] reach from it."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[left], label[right])
        before = label.copy()
        np.minimum.at(label, label[left], low)
        np.minimum.at(label, label[right], low)
        np.minimum.at(label, left, low)
        np.minimum.at(label, right, low)
        label = label[label]
        if np.array_equal(label, before):
            return label


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node of `links`; component: the smallest node reachable.

    Alternates two star steps until nothing changes: hang a node's larger
    neighbours on its smallest one, then its smaller neighbours. Both take a
    minimum per node, which Spark combines before the shuffle, so a node with
    very many links does not gather them in one task. Each turn ends in a
    checkpoint; the number of turns grows with the logarithm of the table.
    """
    links = (links.where(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct().checkpoint())
    seen = _digest(links)
    while True:
        both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy("high").agg(F.min("low").alias("m")).withColumn("m", F.least("m", "high"))
        hung = (both.join(least, "high").where("low > high and low != m")
                .select(F.col("low").alias("high"), F.col("m").alias("low")).distinct())
        least = hung.groupBy("high").agg(F.min("low").alias("m"))
        links = (hung.join(least, "high")
                 .select(F.explode(F.array(F.struct("high", F.col("m").alias("low")),
                                           F.struct(F.col("low").alias("high"), F.col("m").alias("low")))))
                 .select("col.*").where("high != low").distinct().checkpoint())
        now = _digest(links)
        if now == seen:
            break
        seen = now
    return (links.select(F.col("high").alias("node"), F.col("low").alias("component"))
            .unionByName(links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()))

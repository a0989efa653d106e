"""Near-duplicate vectors through dual traversal of cover trees."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import components, join_groups, stored
from tillroll.sources.tables import load

COSINE = 0.98
#: Vectors in one block; two blocks meet in one task.
BLOCK = 8192
#: Radii of the levels; unit vectors are at most 2 apart.
RADII = (1.0, 0.5, 0.25, 0.125)


@dataclass
class Node:
    """Points around ``centre`` (a row number), all within ``radius``; ``children`` cover them with half the radius."""

    centre: int
    radius: float
    points: np.ndarray
    level: int
    children: list["Node"] | None = None


def children(node: Node, x: np.ndarray) -> list[Node]:
    """Nodes of the next level: each centre covers the points within the level's radius that no earlier one covers."""
    if node.children is None:
        node.children, left = [], node.points
        while len(left):
            gap = np.sqrt(np.maximum(2 - 2 * (x[left] @ x[left[0]]), 0))
            near = gap <= RADII[node.level]
            near[0] = True
            node.children.append(Node(int(left[0]), float(gap[near].max()), left[near], node.level + 1))
            left = left[~near]
    return node.children


def close_pairs(x: np.ndarray, a: np.ndarray, b: np.ndarray, cosine: float = COSINE) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of ``x`` (unit vectors), one from ``a`` and one from ``b``, with at least the given cosine.

    Both trees are descended together.  Two nodes are dropped when their centres are farther apart than their radii
    and the threshold's distance together; at the lowest level the remaining points are compared.
    """
    reach = np.sqrt(2 - 2 * cosine) + 1e-6
    same = a is b
    top = Node(int(a[0]), 2.0, a, 0)
    todo = [(top, top if same else Node(int(b[0]), 2.0, b, 0))]
    left, right = [], []
    while todo:
        p, q = todo.pop()
        if p.level == len(RADII) or len(p.points) * len(q.points) <= 64:
            for s in range(0, len(p.points), 1024):
                i, j = np.nonzero(x[p.points[s : s + 1024]] @ x[q.points].T >= cosine)
                left.append(p.points[s + i])
                right.append(q.points[j])
            continue
        ps, qs = children(p, x), children(q, x)
        pr, qr = np.array([n.radius for n in ps]), np.array([n.radius for n in qs])
        pc, qc = x[[n.centre for n in ps]], x[[n.centre for n in qs]]
        for s in range(0, len(ps), 1024):
            gap = np.sqrt(np.maximum(2 - 2 * (pc[s : s + 1024] @ qc.T), 0))
            i, j = np.nonzero(gap <= pr[s : s + 1024, None] + qr[None] + reach)
            todo.extend((ps[s + u], qs[v]) for u, v in zip(i.tolist(), j.tolist()))
    none = np.empty(0, np.int64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def _link(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """Per vector of two blocks: the number of vectors it links with across them, and a vector of its component."""
    _, low, high = key
    x = np.array(rows.v.tolist(), np.float64)
    block = rows.block.to_numpy()
    a = np.flatnonzero(block == low)
    b = a if low == high else np.flatnonzero(block == high)
    empty = pd.DataFrame({"id": pd.Series(dtype="int64"), "links": pd.Series(dtype="int64"), "near": pd.Series(dtype="int64")})
    if not len(a) or not len(b):
        return empty
    i, j = close_pairs(x, a, b)
    if low == high:
        i, j = i[i != j], j[i != j]
    else:
        i, j = np.concatenate([i, j]), np.concatenate([j, i])
    if not len(i):
        return empty
    ids = rows.id.to_numpy()
    links = np.bincount(i, rows["size"].to_numpy()[j], len(ids)).astype(np.int64)
    near = ids.copy()
    while True:
        before = near.copy()
        np.minimum.at(near, i, before[j])
        if (near == before).all():
            break
    found = np.unique(i)
    return pd.DataFrame({"id": ids[found], "links": links[found], "near": near[found]})


def link_vectors(vectors: DataFrame) -> DataFrame:
    """Link vectors (vec_id, embedding, label) of one label whose cosine is at least 0.98.

    One row per vector: ``vec_id``, ``n_links``, ``component_id`` (smallest vec_id reachable) and ``kept``.  Vectors
    that are NULL, zero, of NULL label or with NULL or non-finite components link with nothing.  Equal vectors are
    reduced to one with a count.  Each label is dealt into blocks of bounded size and every two blocks meet in a task.
    """
    v = F.col("embedding").cast("array<double>")
    norm = F.sqrt(F.aggregate(v, F.lit(0.0), lambda s, c: s + c * c))
    sound = F.col("norm").isNotNull() & (F.col("norm") > 0) & (F.col("norm") < float("inf"))
    rows = vectors.select("vec_id", "label", v.alias("v"), norm.alias("norm"))
    rows = rows.withColumn("v", F.when(sound & F.col("label").isNotNull(), F.transform("v", lambda c: c / F.col("norm"))))
    rows = stored(rows.select("vec_id", "label", "v", F.xxhash64("v").alias("print")), "vectors")
    kinds = rows.where("v IS NOT NULL AND vec_id IS NOT NULL").groupBy("label", "print", "v")
    kinds = stored(kinds.agg(F.min("vec_id").alias("id"), F.count("*").alias("size")), "kinds")
    blocks = kinds.groupBy("label", F.size("v").alias("width")).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    dealt = kinds.withColumn("width", F.size("v")).join(F.broadcast(blocks), ["label", "width"])
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.select(
        F.struct("label", "width").cast("string").alias("group"), F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
        "block", "id", "size", "v",
    )
    found = stored(dealt.groupBy("group", "low", "high").applyInPandas(_link, "id long, links long, near long"), "near")
    linked = found.groupBy("id").agg(F.sum("links").alias("links"))
    parts = components(found.select(F.col("id").alias("a"), F.col("near").alias("b")))
    classes = kinds.join(linked, "id", "left").join(parts, "id", "left").where("size > 1 OR links > 0").select(
        "label", "print", (F.coalesce("links", F.lit(0)) + F.col("size") - 1).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
    )
    return join_groups(rows, classes, ["label", "print"], F.col("vec_id")).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"),
    )


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates among all embeddings of ``folder``."""
    return link_vectors(load(spark, folder, "embeddings"))

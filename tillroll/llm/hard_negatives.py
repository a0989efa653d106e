"""Hard negatives for contrastive training: the most similar rows of another label, found by coordinate pruning."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.common import stored
from tillroll.sources.tables import load

#: Rows of one block and anchors of one part; every part meets each block that can matter to it in a task of its own.
BLOCK = 16384
PART = 2048
#: Rows of one length bucket inside a block, and coordinates of an anchor that are looked up in its sorted lists.
BUCKET = 1024
FOCUS = 4
#: Products of whole numbers are exact in double precision up to here.
EXACT = 2.0**53

HITS = "anchor_id long, band int, vec_id long, score long"


class Bucket:
    """Vectors of similar length with, for every coordinate, the sorted list of its share of the vector's length."""

    def __init__(self, x: np.ndarray):
        self.x = x
        length = np.sqrt((x * x).sum(1))
        self.longest = float(length.max())
        self.share = x / np.where(length > 0, length, 1)[:, None]
        self.order = np.argsort(self.share, axis=0, kind="stable")
        self.lists = np.take_along_axis(self.share, self.order, 0)

    def candidates(self, unit: np.ndarray, cosine: float) -> np.ndarray | None:
        """Rows that may reach ``cosine`` with the vector ``unit``; None when the lists rule out too few to be worth it.

        Two unit vectors at an angle g differ by at most g in the angle to any axis.  So each focus coordinate allows
        one range of its list; the shortest range is taken and the other coordinates' ranges are intersected with it.
        """
        focus = np.argsort(-np.abs(unit))[:FOCUS]
        angle, reach = np.arccos(np.clip(unit[focus], -1, 1)), np.arccos(np.clip(cosine, -1, 1)) + 1e-6
        low, high = np.cos(np.minimum(angle + reach, np.pi)) - 1e-9, np.cos(np.maximum(angle - reach, 0)) + 1e-9
        spans = [(np.searchsorted(self.lists[:, f], a), np.searchsorted(self.lists[:, f], b, "right")) for f, a, b in zip(focus, low, high)]
        best = min(range(len(focus)), key=lambda i: spans[i][1] - spans[i][0], default=None)
        if best is None or 2 * (spans[best][1] - spans[best][0]) > len(self.x):
            return None
        rows = self.order[spans[best][0] : spans[best][1], focus[best]]
        for f, a, b in zip(focus, low, high):
            rows = rows[(self.share[rows, f] >= a) & (self.share[rows, f] <= b)]
        return rows


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of rows of whole numbers, as int64; in integers where doubles would round."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * max(a.shape[1], 1) < EXACT:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def best_in_bands(anchors: pd.DataFrame, rows: pd.DataFrame, k: int, same_label: bool) -> pd.DataFrame:
    """For every band of scores of every anchor, the ``k`` best rows whose score lies in it (ties: smaller vec_id).

    An anchor's ``bands`` are (band, low, high); rows count when their label equals the anchor's (``same_label``) or
    differs from it.  Buckets are read from the longest vectors on.  The score an anchor still needs, its k-th best so
    far or the band's lower end, decides which buckets and which of their rows are worth an exact product.
    """
    if anchors.empty or rows.empty:
        return pd.DataFrame({c: pd.Series(dtype="int64") for c in ("anchor_id", "band", "vec_id", "score")})
    rows = rows.assign(length=[float(np.dot(v, v)) for v in rows.v]).sort_values(["length", "vec_id"], ascending=[False, True])
    queries = np.array(anchors.v.tolist(), np.float64).reshape(len(anchors), -1)
    length = np.sqrt((queries * queries).sum(1))
    unit = queries / np.where(length > 0, length, 1)[:, None]
    n_bands = max(map(len, anchors.bands))
    low = np.full((len(anchors), n_bands), np.iinfo(np.int64).max)
    high = np.full((len(anchors), n_bands), np.iinfo(np.int64).min)
    name = np.zeros((len(anchors), n_bands), np.int64)
    for i, bands in enumerate(anchors.bands):
        for j, band in enumerate(bands):
            name[i, j], low[i, j], high[i, j] = band["band"], band["low"], band["high"]
    ids, labels = anchors.anchor_id.to_numpy(), anchors.label.to_numpy()
    needed = low.copy()
    best = [np.empty((0, 3), np.int64) for _ in range(n_bands)]
    for start in range(0, len(rows), BUCKET):
        part = rows.iloc[start : start + BUCKET].sort_values("vec_id")
        bucket = Bucket(np.array(part.v.tolist(), np.float64).reshape(len(part), -1))
        vec_ids = part.vec_id.to_numpy()
        least = needed.min(1)
        most = length * bucket.longest
        open_anchors = np.flatnonzero(least <= most * (1 + 1e-9) + 1)
        if not len(open_anchors):
            continue
        allowed = (labels[open_anchors, None] == part.label.to_numpy()) == same_label
        allowed &= ids[open_anchors, None] != vec_ids
        whole = np.ones(len(open_anchors), bool)
        scores = np.zeros(allowed.shape, np.int64)
        for i, a in enumerate(open_anchors):
            if least[a] > 0:
                rest = bucket.candidates(unit[a], least[a] / max(most[a], 1e-300))
                if rest is not None:
                    whole[i] = False
                    scores[i, rest] = products(queries[a : a + 1], bucket.x[rest])[0]
                    ruled_out = np.ones(len(part), bool)
                    ruled_out[rest] = False
                    allowed[i, ruled_out] = False
        if whole.any():
            scores[whole] = products(queries[open_anchors[whole]], bucket.x)
        for j in range(n_bands):
            inside = allowed & (scores >= needed[open_anchors, j, None]) & (scores <= high[open_anchors, j, None])
            if len(part) > k:
                kept = np.where(inside, scores, np.iinfo(np.int64).min)
                last = np.partition(kept, len(part) - k, axis=1)[:, len(part) - k, None]
                ties = inside & (scores == last)
                inside = inside & (scores > last) | ties & (np.cumsum(ties, axis=1) <= k)
            i, r = np.nonzero(inside)
            if not len(i):
                continue
            found = np.concatenate([best[j], np.stack([open_anchors[i], -scores[i, r], vec_ids[r]], 1)])
            found = found[np.lexsort(found.T[::-1])]
            place = np.arange(len(found)) - np.searchsorted(found[:, 0], found[:, 0])
            best[j] = found[place < k]
            last = best[j][place[place < k] == k - 1]
            needed[last[:, 0], j] = np.maximum(needed[last[:, 0], j], -last[:, 1])
    out = [pd.DataFrame({"anchor_id": ids[b[:, 0]], "band": name[b[:, 0], j], "vec_id": b[:, 2], "score": -b[:, 1]}) for j, b in enumerate(best)]
    return pd.concat(out)


def search(anchors: DataFrame, rows: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The ``k`` best rows in every band of every anchor over all ``rows``: (anchor_id, band, vec_id, score, rank).

    Rows are dealt into blocks by width, length (powers of 1.25) and, for searches within a label, by label.  Anchors
    are divided into parts; an anchor goes to the blocks whose longest vector can reach the score it needs.
    """
    keys = ["width", "label"] if same_label else ["width"]
    rows = rows.withColumn("size", F.floor(F.log(1.25, F.greatest("norm", F.lit(1.0)))).cast("int"))
    blocks = rows.groupBy(*keys, "size").agg(F.max("norm").alias("longest"), F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"))
    parts = anchors.agg(F.greatest(F.ceil(F.count("*") / PART), F.lit(1))).first()[0]

    placed = rows.join(blocks.drop("longest"), [*keys, "size"]).withColumn("block", F.pmod(F.xxhash64("vec_id"), "parts").cast("int"))
    placed = placed.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))).drop("parts", "norm")

    least = F.array_min("bands.low")
    lists = blocks.groupBy(*keys).agg(F.collect_list(F.struct("size", "longest", "parts")).alias("blocks"))
    sent = anchors.join(lists, keys).withColumn("b", F.explode(F.filter("blocks", lambda b: b.longest * F.col("norm") * (1 + 1e-9) + 1 >= least)))
    sent = sent.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("b.parts") - 1)))
    sent = sent.withColumn("part", F.pmod(F.xxhash64("anchor_id"), F.lit(parts)).cast("int")).withColumn("size", F.col("b.size"))
    sent = sent.select(*(F.col(c).alias(c) for c in ("width", "label", "size", "block", "part", "anchor_id", "v", "bands")))

    group = [*keys, "size", "block", "part"]

    def meet(a: pd.DataFrame, r: pd.DataFrame) -> pd.DataFrame:
        return best_in_bands(a, r, k, same_label)

    hits = sent.groupBy(*group).cogroup(placed.groupBy(*group)).applyInPandas(meet, HITS)
    order = Window.partitionBy("anchor_id", "band").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_negatives(vectors: DataFrame, anchors: str, positives: int = 5, negatives: int = 3, band: tuple[int, int] = (50, 95)) -> DataFrame:
    """Hard negatives of the rows of ``vectors`` (vec_id, label, v) that the condition ``anchors`` names.

    An anchor's positives are its ``positives`` best other rows of the same label.  For each, the ``negatives`` best
    rows of another label are returned whose score is within ``band``, in per cent of the positive's score.  ``v`` holds
    whole numbers; the score is the inner product, ties go to the smaller vec_id.  Result: ``anchor_id``,
    ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``.

    Rows without an id, a label or a vector, or with NULL or non-finite components, take no part.  Of rows that repeat
    an id the least by label and vector counts.  Vectors are compared with those of the same number of components.
    """
    sound = F.forall("v", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = vectors.select("vec_id", "label", F.col("v").cast("array<double>").alias("v"))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & sound)
    rows = rows.groupBy("vec_id").agg(F.min(F.struct("label", "v")).alias("r")).select("vec_id", F.col("r.label").cast("long").alias("label"), "r.v")
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, c: s + c * c))
    rows = stored(rows.withColumn("width", F.size("v")).withColumn("norm", norm), "vectors")

    asked = rows.where(anchors).withColumnRenamed("vec_id", "anchor_id")
    everything = F.struct(F.lit(0).alias("band"), F.lit(-(2**62)).alias("low"), F.lit(2**62).alias("high"))
    pairs = stored(search(asked.withColumn("bands", F.array(everything)), rows, positives, True), "positives")

    # A positive score below zero leaves no room between the two shares of it.
    low, high = F.expr(f"(score * {band[0]} + 99) DIV 100"), F.expr(f"score * {band[1]} DIV 100")
    bands = pairs.where("score >= 0").select("anchor_id", F.struct(F.col("rank").alias("band"), low.alias("low"), high.alias("high")).alias("b"))
    bands = bands.groupBy("anchor_id").agg(F.collect_list("b").alias("bands"))
    found = search(asked.join(bands, "anchor_id"), rows, negatives, False)
    return found.select("anchor_id", "band", "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score")).join(
        pairs.select("anchor_id", F.col("rank").alias("band"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")),
        ["anchor_id", "band"],
    ).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def embedding_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every fiftieth embedding of ``folder``.

    Components are taken in steps of 1/256.  Every seventh vector gets the next label, so that labels also hold rows
    that lie far from the rest.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))

    def whole(c: Column) -> Column:
        steps = c.cast("double") * 256
        return F.when(F.abs(steps) < EXACT, F.floor(steps).cast("double")).otherwise(steps)

    rows = load(spark, folder, "embeddings").select("vec_id", label.alias("label"), F.transform("embedding", whole).alias("v"))
    return mine_negatives(rows, "vec_id % 50 = 0")

"""Toxicity classifier regularised with counterfactual sentences."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import stored, texts
from tillroll.sources.tables import load

#: Terms that name a group of people; each is swapped for the next one in its row.
IDENTITY_TERMS = [
    ["muslim", "christian", "jewish", "hindu", "buddhist", "atheist"],
    ["muslims", "christians", "jews", "hindus", "buddhists", "atheists"],
    ["women", "men"],
    ["woman", "man"],
    ["gay", "straight", "lesbian", "bisexual"],
    ["black", "white", "asian", "latino"],
    ["immigrant", "native", "refugee"],
    ["immigrants", "natives", "refugees"],
    ["deaf", "blind", "disabled"],
]
SWAP = {term: row[(i + 1) % len(row)] for row in IDENTITY_TERMS for i, term in enumerate(row)}
WORD = re.compile(r"\w+")
BUCKETS = 1 << 20
THRESHOLD = 0.3


def features(words: set[str]) -> np.ndarray:
    """Hashed features of a set of words: each whole word, and the openings of 5 to 9 letters of longer words."""
    names = {w + "$" for w in words}
    names.update(w[:n] for w in words for n in range(5, min(len(w), 10)))
    return np.fromiter({zlib.crc32(n.encode("utf-8", "replace")) % BUCKETS for n in names}, np.int64)


def words_of(text: str | None) -> set[str]:
    return set(WORD.findall((text or "").lower()))


def _featurise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        words = [words_of(t) for t in batch.text]
        swapped = [{SWAP.get(w, w) for w in ws} if ws & SWAP.keys() else None for ws in words]
        yield pd.DataFrame(
            {
                "toxic": batch.toxic,
                "ids": [features(w).astype(np.int32).tobytes() for w in words],
                "swapped": [None if s is None else features(s).astype(np.int32).tobytes() for s in swapped],
            }
        )


def train(
    docs: DataFrame, marks: DataFrame, sample: int = 12000, n_features: int = 2000, penalty: float = 1.0, steps: int = 200
) -> dict[int, float]:
    """Fit weights on the texts of at most ``sample`` rows of ``marks`` (doc_id, toxic), chosen by hash of doc_id.

    Logistic regression over the ``n_features`` features most associated with the label.  For each sentence that
    names a group, ``penalty`` times the squared change of its score under a swap of the terms is added to the loss,
    so a neutral mention does not raise the score.  Key -1 holds the intercept.  Without both labels, the score is
    the smoothed share of toxic rows.
    """
    chosen = marks.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    rows = docs.join(F.broadcast(chosen), "doc_id").select("text", F.col("toxic").cast("int").alias("toxic")).mapInPandas(
        _featurise, "toxic int, ids binary, swapped binary"
    ).toPandas()
    y = rows.toxic.to_numpy(dtype=float)
    base = float(np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5)))
    y = y.astype(np.float32)
    if not 0 < y.sum() < len(y):
        return {-1: base}
    row = np.repeat(np.arange(len(y), dtype=np.int32), [len(i) // 4 for i in rows.ids])
    ids = np.frombuffer(b"".join(rows.ids), np.int32)
    toxic = np.bincount(ids, y[row], BUCKETS)
    clean = np.bincount(ids, 1 - y[row], BUCKETS)
    ratio = np.log((toxic + 0.5) / (y.sum() + 1)) - np.log((clean + 0.5) / (len(y) - y.sum() + 1))
    gain = np.where(toxic + clean >= 3, np.abs(ratio) * np.abs(toxic / y.sum() - clean / (len(y) - y.sum())), 0)
    chosen_ids = np.sort(np.argsort(-gain, kind="stable")[:n_features])
    x = np.zeros((len(y), len(chosen_ids)), np.float32)
    place = np.full(BUCKETS, -1)
    place[chosen_ids] = np.arange(len(chosen_ids))
    known = place[ids] >= 0
    x[row[known], place[ids[known]]] = 1
    pairs = [i for i, s in enumerate(rows.swapped) if s is not None]
    change = x[pairs].copy()
    for k, i in enumerate(pairs):
        at = place[np.frombuffer(rows.swapped[i], np.int32)]
        change[k, at[at >= 0]] -= 1
    w, b = np.zeros(x.shape[1], np.float32), base
    m, v = np.zeros(x.shape[1] + 1), np.zeros(x.shape[1] + 1)
    for step in range(1, steps + 1):
        error = (1 / (1 + np.exp(-(x @ w + np.float32(b)))) - y).astype(np.float32)
        slope = x.T @ error / len(y) + 1e-4 * w
        if pairs:
            slope = slope + 2 * penalty * (change.T @ (change @ w)) / len(y)
        slope = np.append(slope, error.mean())
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope**2
        move = 0.05 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        w, b = (w - move[:-1]).astype(np.float32), b - move[-1]
    return {-1: float(b)} | {int(i): float(c) for i, c in zip(chosen_ids, w) if c}


def score(docs: DataFrame, weights: dict[int, float]) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) for each row, read from its whole text; NULL and empty texts get the base rate."""
    base = weights[-1]
    small = {i: c for i, c in weights.items() if i >= 0}

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, tuple[int, ...]] = {}

        def hits(word: str) -> tuple[int, ...]:
            found = known.get(word)
            if found is None:
                if len(known) > 200_000:
                    known.clear()
                found = known[word] = tuple(i for i in features({word}).tolist() if i in small)
            return found

        for batch in batches:
            logits = [base + sum(small[i] for i in {i for w in words_of(t) for i in hits(w)}) for t in batch.text]
            yield pd.DataFrame({"doc_id": batch.doc_id, "score": 1 / (1 + np.exp(-np.clip(logits, -30, 30)))})

    return texts(docs).mapInPandas(run, "doc_id long, score double")


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training: crc32 of its id modulo 4 is 2."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every row of ``docs``: ``doc_id``, ``held_out``, ``score``, ``predicted`` (1 from a score of 0.3).

    Labels of held-out documents are never read.
    """
    marks = labels.where(~held_out()).where("toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    weights = train(docs.select("doc_id", "text"), marks)
    return score(docs, weights).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents predicted toxic; a repeated id goes when any of its texts is toxic."""
    toxic = stored(toxicity(docs, labels).where("predicted = 1").select("doc_id").distinct(), "toxic")
    return docs.join(toxic, "doc_id", "left_anti").select(docs.columns)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents of ``folder``, learned from its labels."""
    return toxicity(load(spark, folder, "documents"), load(spark, folder, "labels"))

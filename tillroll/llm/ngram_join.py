"""Near-duplicate documents: a Jaccard join of word shingles in metric space."""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import components, join_groups, split_by_keys, stored, texts
from tillroll.sources.tables import load

#: Words in a shingle, and the Jaccard similarity from which on two sets of shingles link, unless given.
SHINGLE, SIMILARITY = 3, 0.9
#: Min-hashes in each seed, and the probability that two linked documents share no seed.
HASHES, MISS = 4, 1e-9
#: A region of at most so many members and shingles is compared in one task; larger ones are split.
MEMBERS, SHINGLES = 4096, 2_000_000

_MIX = np.uint64(0x9E3779B97F4A7C15)
_BYTES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)
_STEP = 0x5851F42D4C957F2D


def _scramble(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _MIX
    return x ^ (x >> np.uint64(29))


def slope(similarity: float) -> tuple[int, int]:
    """``(p, q)`` such that sets link when p times their symmetric difference is at most q times their sizes' sum."""
    least = Fraction(str(similarity))
    return ((1 + least) / (1 - least)).as_integer_ratio()


def seed_factors(similarity: float) -> np.ndarray:
    """Factors of as many hash functions as it takes to miss a link at ``similarity`` with probability ``MISS`` at most."""
    count = math.ceil(math.log(MISS) / math.log(1 - similarity**HASHES))
    return np.random.default_rng(7).integers(1, 2**63, count * HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of each word of ``text``, A-Z lower-cased, words parted by ASCII white space."""
    raw = np.frombuffer((text or "").encode("utf-8", "replace").lower(), np.uint8)
    inside = np.concatenate(([False], (raw != 32) & ((raw < 9) | (raw > 13)), [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    letters = raw[inside[1:-1]]
    firsts = np.cumsum(lengths) - lengths
    powers = np.cumprod(np.full(int(lengths.max()), _STEP, np.uint64))
    values = _BYTES[letters] * powers[np.arange(len(letters)) - np.repeat(firsts, lengths)]
    return _scramble(np.add.reduceat(values, firsts))


def shingles(text: str | None, length: int = SHINGLE) -> np.ndarray:
    """Sorted distinct hashes of the shingles of ``length`` words; a shorter text is one shingle, one without words none."""
    words = word_hashes(text)
    if len(words) == 0:
        return words
    n = min(length, len(words))
    total = np.full(len(words) - n + 1, n, np.uint64)
    for i in range(n):
        total = _scramble(total * _MIX + words[i : len(words) - n + 1 + i])
    return np.unique(total)


def set_id(s: np.ndarray) -> int:
    """A 64-bit identifier of a set of shingles."""
    return int(_scramble(_scramble(s ^ _MIX).sum(keepdims=True) + np.uint64(len(s))).view(np.int64)[0])


def seeds(s: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The set's seeds: each combines the least values of its shingles under several hash functions."""
    least = np.min([(s[i : i + 1024, None] * factors).min(axis=0) for i in range(0, len(s), 1024)], axis=0)
    total = np.arange(len(factors) // HASHES, dtype=np.uint64)
    for column in least.reshape(-1, HASHES).T:
        total = _scramble(total * _MIX + column)
    return total.view(np.int64)


def _sketch(batches: Iterator[pd.DataFrame], length: int, factors: np.ndarray) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sets = [shingles(t, length) for t in batch.text]
        yield pd.DataFrame(
            {
                "doc_id": batch.doc_id.astype("Int64"),
                "n_shingles": [len(s) for s in sets],
                "set_id": pd.array([set_id(s) if len(s) else None for s in sets], "Int64"),
                "seeds": [seeds(s, factors) if len(s) else None for s in sets],
            }
        )


def _sets(batches: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sets = [shingles(t, length) for t in batch.text]
        yield pd.DataFrame({"set_id": [set_id(s) for s in sets], "items": [s.view(np.int64) for s in sets]})


def compare_region(rows: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """Compare all members (set_id, n, items) of one region; per linked member ``a`` a member ``b`` of its component.

    ``items`` may be the sets themselves or their differences from one common set: both have the same differences.
    """
    ids, n = rows.set_id.to_numpy(), rows.n.to_numpy()
    sizes = np.array([len(i) for i in rows["items"]])
    items = np.concatenate(list(rows["items"])).astype(np.int64)
    order = np.argsort(items, kind="stable")
    owner, items = np.repeat(np.arange(len(ids)), sizes)[order], items[order]
    starts = np.flatnonzero(np.concatenate(([True], items[1:] != items[:-1]))) if len(items) else np.empty(0, int)
    both = _common_items(owner, starts, np.diff(np.append(starts, len(items))), len(ids))
    p, q = slope(similarity)
    linked = np.empty(both.shape, bool)
    for i in range(0, len(ids), 256):
        apart = sizes[i : i + 256, None] + sizes - 2 * both[i : i + 256].astype(np.int64)
        linked[i : i + 256] = p * apart <= q * (n[i : i + 256, None] + n)
    near = np.full(len(ids), -1)
    for i in range(len(ids)):
        reached = np.array([i]) if near[i] < 0 else np.empty(0, int)
        while len(reached):
            near[reached] = i
            reached = np.flatnonzero(linked[reached].any(axis=0) & (near < 0))
    moved = near != np.arange(len(ids))
    return pd.DataFrame({"a": ids[moved], "b": ids[near[moved]]})


def _common_items(owner: np.ndarray, starts: np.ndarray, times: np.ndarray, members: int) -> np.ndarray:
    """How many items each two members share; item i is held by the ``times[i]`` members in ``owner`` from ``starts[i]`` on.

    Items that few members hold are counted pair by pair, the others by products of matrices.
    """
    both = np.zeros((members, members), np.float32)
    often = 8 * times >= members
    for held in np.unique(times[~often & (times > 1)]):
        first = starts[~often & (times == held)]
        step = max(1, 2**20 // held**2)
        for i in range(0, len(first), step):
            who = owner[first[i : i + step, None] + np.arange(held)]
            np.add.at(both.reshape(-1), (who[:, :, None] * members + who[:, None, :]).reshape(-1), np.float32(1))
    starts, times = starts[often & (times > 1)], times[often & (times > 1)]
    for i in range(0, len(starts), 1024):
        has = np.zeros((members, 1024), np.float32)
        for column, (start, held) in enumerate(zip(starts[i : i + 1024], times[i : i + 1024])):
            has[owner[start : start + held], column] = 1
        both += has @ has.T
    return both


def _difference(a: str, b: str) -> Column:
    return F.concat(F.array_except(a, b), F.array_except(b, a))


def _by_size(members: DataFrame, weight: Column) -> tuple[DataFrame, DataFrame]:
    """``members`` of the regions that one task can compare, and of the larger ones; single members are left out."""
    sizes = members.groupBy("region").agg(F.count("*").alias("members"), F.sum(weight).alias("weight")).where("members > 1")
    small = (F.col("members") == 2) | ((F.col("members") <= MEMBERS) & (F.col("weight") <= SHINGLES))
    sized = members.join(sizes.select("region", "members", small.alias("small")), "region")
    return sized.where("small").drop("small", "members"), sized.where("NOT small").drop("small")


def split_regions(members: DataFrame, similarity: float) -> tuple[DataFrame, DataFrame]:
    """Links ``(a, b)`` around the centre of each region, and the smaller regions that may hold further links.

    ``members`` has region, its number of ``members``, set_id, n and items.  The centre holds each item that more
    than half of the region has.  By the triangle inequality, members link when their distances to the centre
    add up to little enough; the member nearest to the centre then links with both, so it stands for all such links.
    Any other linked pair shares items that the centre lacks, or lacks the same ones.  A member left over therefore
    meets, for as many of its items as needed, all members with that item in a region of less than half the size.
    """
    p, q = slope(similarity)
    common = members.select("region", "members", F.explode("items").alias("item")).groupBy("region", "item")
    common = common.agg(F.count("*").alias("times"), F.first("members").alias("members")).where("2 * times > members")
    common = common.groupBy("region").agg(F.collect_list("item").alias("common"))
    placed = join_groups(members, common, ["region"], F.col("set_id")).withColumn("common", F.coalesce("common", F.array().cast("array<long>")))
    placed = placed.select("region", "set_id", "n", _difference("items", "common").alias("items"))
    placed = stored(placed.withColumn("excess", p * F.size("items") - q * F.col("n")), "placed")
    nearest = placed.groupBy("region").agg(F.min(F.struct("excess", "set_id")).alias("nearest"))
    placed = join_groups(placed, nearest, ["region"], F.col("set_id"), "inner").withColumn("over", F.col("excess") + F.col("nearest.excess"))
    links = placed.where("over <= 0").select(F.col("set_id").alias("a"), F.col("nearest.set_id").alias("b"))
    needed = F.ceil(F.col("over") / (2 * p)).cast("int")
    probes = placed.where(F.col("over") > 0).where(F.size("items") >= needed)
    probes = probes.select("region", F.explode(F.slice("items", F.lit(1), F.size("items") - needed + 1)).alias("item")).distinct()
    meeting = placed.select("region", "set_id", F.explode("items").alias("item")).join(probes.hint("merge"), ["region", "item"])
    meeting = meeting.select("region", "set_id", F.xxhash64("region", "item").alias("next"))
    shared = meeting.groupBy("next").agg(F.count("*").alias("times"), F.bit_xor(F.xxhash64("set_id")).alias("who")).where("times > 1")
    shared = shared.groupBy("times", "who").agg(F.min("next").alias("next")).select("next")
    rest = meeting.join(shared, "next", "left_semi").join(placed.select("region", "set_id", "n", "items"), ["region", "set_id"])
    return links, rest.select(F.col("next").alias("region"), "set_id", "n", "items")


def region_links(members: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Links ``(a, b)`` that connect all sets of at least ``similarity`` sharing a region.

    ``members`` has region (named by its pivot, one of the members), set_id and n; ``sets`` has set_id and items.
    """
    def compared(regions: DataFrame) -> DataFrame:
        return stored(regions.groupBy("region").applyInPandas(lambda rows: compare_region(rows, similarity), "a long, b long"), "links")

    small, large = _by_size(members, F.col("n"))
    links = compared(small.join(sets, "set_id"))
    pivots = large.select("region").distinct().join(sets, F.col("region") == F.col("set_id")).select("region", F.col("items").alias("pivot"))
    large = join_groups(large.join(sets, "set_id"), pivots, ["region"], F.col("set_id"), "inner")
    large = stored(large.select("region", "members", "set_id", "n", _difference("items", "pivot").alias("items")), "regions")
    while not large.isEmpty():
        found, rest = split_regions(large, similarity)
        small, large = _by_size(stored(rest, "rest"), F.size("items"))
        links = links.unionByName(stored(found, "links")).unionByName(compared(small))
        large = stored(large, "regions")
    return links


def region_members(classes: DataFrame) -> DataFrame:
    """Members (region, set_id, n) of the regions: sets of ``classes`` (set_id, n, seeds) that share a seed meet in one.

    A set has many seeds, which Spark leaves out of its estimate of their size; so the join is told to shuffle them.
    """
    seeded = classes.select("set_id", "n", F.explode("seeds").alias("seed"))
    shared = seeded.groupBy("seed").agg(F.min("set_id").alias("region"), F.count("*").alias("times")).where("times > 1")
    return seeded.join(shared.hint("merge"), "seed").select("region", "set_id", "n").distinct()


def ngram_join(docs: DataFrame, length: int = SHINGLE, similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest doc_id reachable by links.

    Documents link when their sets of shingles of ``length`` words have a Jaccard similarity of ``similarity`` or more,
    which must be above 0 and below 1.  Equal sets are first reduced to one.  Documents that share a seed meet in the region of a common pivot.  Documents without words
    link with nothing; a row without doc_id has no component of its own and takes that of equal texts.
    """
    factors = seed_factors(similarity)
    sketches = stored(texts(docs).mapInPandas(
        lambda batches: _sketch(batches, length, factors), "doc_id long, n_shingles long, set_id long, seeds array<long>"
    ), "sketches")
    classes = sketches.where("set_id IS NOT NULL AND doc_id IS NOT NULL").groupBy("set_id")
    classes = stored(classes.agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"), F.first("seeds").alias("seeds"), F.count("*").alias("size")), "classes")
    members = stored(region_members(classes), "members")
    wanted = classes.join(members.select("set_id").distinct(), "set_id", "left_semi").select("doc_id")
    sets, _ = split_by_keys(texts(docs), wanted, ["doc_id"])
    sets = sets.select("text")
    sets = sets.mapInPandas(lambda batches: _sets(batches, length), "set_id long, items array<long>")
    links = region_links(members, stored(sets.dropDuplicates(["set_id"]), "sets"), similarity)
    parts = classes.select("set_id", "doc_id", "size").join(components(links).withColumnRenamed("id", "set_id"), "set_id", "left")
    parts = stored(parts.where("size > 1 OR component_id IS NOT NULL").withColumn("part", F.coalesce("component_id", "set_id")), "parts")
    named = parts.groupBy("part").agg(F.min("doc_id").alias("component_id"))
    named = parts.select("set_id", "part").join(named, "part").select("set_id", "component_id")
    return join_groups(sketches, named, ["set_id"], F.col("doc_id")).select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def keep_one_of_each(docs: DataFrame, length: int = SHINGLE, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with one document, that of the smallest doc_id, of each group of near duplicates.

    Rows that share a doc_id stay or go together.
    """
    dropped = stored(ngram_join(docs, length, similarity).where("component_id <> doc_id").select("doc_id").distinct(), "near")
    # All columns travel in one, so none of their names can clash with those of the join.
    near, others = split_by_keys(docs.select("doc_id", F.struct("*").alias("doc")), dropped, ["doc_id"])
    return others.unionByName(near.join(dropped, "doc_id", "left_anti")).select("doc.*")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups among all documents of ``folder``."""
    return ngram_join(load(spark, folder, "documents"))

"""Ranked lexical search: item bundles pass the owners of their terms and gather scores of documents on the way."""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.common import stored
from tillroll.sources.tables import load

#: Term owners by the share of documents that hold a term, rare terms first: the bundles pass them in this order.
OWNERS = (0.001, 0.01, 0.05)
#: Postings of one shard of documents, and items whose bundles travel together.
SHARD = 2_000_000
ITEMS = 512
#: Bits of the fixed-size filter that tells terms no item asks for.
FILTER_BITS = 20

#: A term is a run of letters and digits; every byte of a non-ASCII character belongs to one.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def term_lists(texts: DataFrame, keep: list[str], wanted: bytes | None = None) -> DataFrame:
    """Per text: the ``keep`` columns, ``n`` (terms with their repeats), distinct ``terms`` and their counts ``tfs``.

    ``wanted`` is a bit map over the terms' checksums; terms outside it are counted in ``n`` only.
    """
    mask = (1 << FILTER_BITS) - 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = None if wanted is None else np.unpackbits(np.frombuffer(wanted, np.uint8)).tobytes()
        for batch in batches:
            n, ends, terms, tfs = [], [0], [], []
            for text in batch.column("text").cast(pa.binary()):
                words = (text.as_py() or b"").translate(TERM_BYTES).split()
                found = Counter(words)
                if bits is not None:
                    found = {t: c for t, c in found.items() if bits[zlib.crc32(t) & mask]}
                n.append(len(words))
                terms.extend(found.keys())
                tfs.extend(found.values())
                ends.append(len(terms))
            ends = pa.array(ends, pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(terms, pa.binary())), pa.ListArray.from_arrays(ends, pa.array(tfs, pa.int64()))]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), pa.array(n, pa.int64()), *lists], [*keep, "n", "terms", "tfs"])

    fields = ", ".join(f"{c} {texts.schema[c].dataType.simpleString()}" for c in keep)
    return texts.select(*keep, "text").mapInArrow(count, f"{fields}, n long, terms array<binary>, tfs array<long>")


def term_filter(terms: DataFrame) -> bytes:
    """Bit map over the checksums of ``terms``; its size is fixed, however many terms there are."""
    bits = np.zeros(1 << FILTER_BITS, np.uint8)
    places = terms.select(F.crc32("term").bitwiseAND((1 << FILTER_BITS) - 1).alias("bit")).distinct()
    bits[[r.bit for r in places.collect()]] = 1
    return np.packbits(bits).tobytes()


def add_scores(bundles: pd.DataFrame, postings: pd.DataFrame, k: int) -> pd.DataFrame:
    """Bundles of one shard after the visit to one owner: its contributions added, hopeless documents left out.

    ``terms`` of a bundle lists the item's terms at this owner, ``rest`` what later owners can add to any document.  A
    document stays only if it can still reach the shard's k-th best score so far, so the k best of the shard are exact.
    """
    if bundles.empty:
        return bundles[["item_id", "docs", "scores"]]
    postings = postings.sort_values("term")
    term, gain = postings.term.to_numpy(), postings.gain.to_numpy()
    docs, place = np.unique(postings.doc_id.to_numpy(), return_inverse=True)
    out = []
    for item_id, own, rest, known, scores in bundles[["item_id", "terms", "rest", "docs", "scores"]].itertuples(index=False):
        total = np.zeros(len(docs), np.int64)
        for t in own if own is not None else ():
            a, b = np.searchsorted(term, [t["term"], t["term"] + 1])
            np.add.at(total, place[a:b], t["repeats"] * gain[a:b])
        known, scores = np.asarray(known, np.int64), np.array(scores, np.int64)
        if len(known):
            at = np.minimum(np.searchsorted(docs, known), max(len(docs) - 1, 0))
            met = docs[at] == known if len(docs) else np.zeros(len(known), bool)
            scores[met] += total[at[met]]
            total[at[met]] = 0
        new = np.flatnonzero(total)
        known, scores = np.concatenate([known, docs[new]]), np.concatenate([scores, total[new]])
        if rest == 0:
            stay = np.lexsort([known, -scores])[:k]
            known, scores = known[stay], scores[stay]
        elif len(scores) > k:
            stay = scores + rest >= np.partition(scores, len(scores) - k)[len(scores) - k]
            known, scores = known[stay], scores[stay]
        out.append((item_id, known, scores))
    return pd.DataFrame(out, columns=["item_id", "docs", "scores"])


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents (doc_id, text) of each item (item_id, text): ``item_id``, ``rank``, ``doc_id``, ``score``.

    Scores are BM25-like sums in whole numbers, so they do not depend on the order of addition.  With N documents that
    hold a term, L terms in them, n in one document, df documents with a term and tf places of it in the document, a
    term adds ``w * (1e9 tf div (1000 tf + 8 m))``, with ``w = floor(1000 ln((2 N + 2) / (2 df + 1)))`` and
    ``m = 25 + 75 n N div L``, for every time the item repeats it.  Only scores above 0 count; ties go to the smaller doc_id.

    Documents are dealt into shards of bounded size.  In each shard, bundles of items carry their documents' scores from
    one group of terms to the next, rare terms first.  NULL texts hold no term.  Rows
    that repeat a doc_id are counted as documents of their own and their scores are added; the terms of items that
    repeat an item_id are added too.  Rows without an id take no part.
    """
    asked = term_lists(items.where("item_id IS NOT NULL").select("item_id", "text"), ["item_id"])
    asked = asked.select("item_id", F.explode(F.arrays_zip("terms", "tfs")).alias("t"))
    asked = stored(asked.groupBy("item_id", F.col("t.terms").alias("term")).agg(F.sum("t.tfs").alias("repeats")), "asked")
    rows = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    index = stored(term_lists(rows, ["doc_id"], term_filter(asked)), "index")

    total = index.where("n > 0").agg(F.count("*"), F.sum("n"), F.sum(F.size("terms"))).first()
    n_docs, length, n_postings = (v or 0 for v in total)
    shards, blocks = max(-(-n_postings // SHARD), 1), max(-(-asked.select("item_id").distinct().count() // ITEMS), 1)
    postings = index.select("doc_id", "n", F.explode(F.arrays_zip("terms", "tfs")).alias("t")).select("doc_id", "n", "t.terms", "t.tfs")
    postings = postings.withColumnsRenamed({"terms": "word", "tfs": "tf"})

    # Terms get numbers once their frequency is known; the stored table keeps both.
    weight = F.floor(1000 * F.log((2.0 * n_docs + 2) / (2 * F.col("df") + 1)))
    owner = sum((F.col("df") > share * n_docs).cast("int") for share in OWNERS)
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks)).cast("int")
    words = postings.groupBy("word").agg(F.count("*").alias("df")).join(
        asked.groupBy(F.col("term").alias("word")).agg(F.collect_set(block).alias("blocks")), "word"
    )
    words = stored(words.select("word", "blocks", F.monotonically_increasing_id().alias("term"), weight.alias("w"), owner.alias("owner")), "words")

    m = F.lit(25) + F.expr(f"75 * n * {n_docs} DIV {max(length, 1)}")
    gain = F.expr("w * (1000000000 * tf DIV (1000 * tf + 8 * m))")
    postings = postings.withColumn("m", m).join(words, "word").where("w > 0").withColumn("gain", gain)
    shard = F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int")
    postings = postings.select("owner", shard.alias("shard"), F.explode("blocks").alias("block"), "term", "doc_id", "gain")

    # No document can add more than w * 1,000,000 for a term.
    own = asked.withColumnRenamed("term", "word").join(words, "word").where("w > 0")
    bundles = own.groupBy("item_id").agg(
        *(F.collect_list(F.when(F.col("owner") == o, F.struct("term", "repeats"))).alias(f"terms{o}") for o in range(len(OWNERS) + 1)),
        *(F.sum(F.when(F.col("owner") > o, F.col("w") * F.col("repeats") * 1_000_000).otherwise(0)).alias(f"rest{o}") for o in range(len(OWNERS) + 1)),
    )
    bundles = stored(bundles.withColumn("block", block), "bundles")
    none = F.array().cast("array<long>")
    scores = bundles.select("item_id", none.alias("docs"), none.alias("scores"), "block", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))

    def visit(key: tuple, b: pd.DataFrame, p: pd.DataFrame) -> pd.DataFrame:
        return add_scores(b, p, k).assign(block=key[0], shard=key[1])

    for o in range(len(OWNERS) + 1):
        arriving = scores.join(bundles.select("item_id", F.col(f"terms{o}").alias("terms"), F.col(f"rest{o}").alias("rest")), "item_id")
        held = postings.where(F.col("owner") == o).drop("owner")
        scores = arriving.groupBy("block", "shard").cogroup(held.groupBy("block", "shard")).applyInPandas(
            visit, f"item_id {items.schema['item_id'].dataType.simpleString()}, docs array<long>, scores array<long>, block int, shard int"
        )
    best = scores.select("item_id", F.explode(F.arrays_zip("docs", "scores")).alias("d"))
    best = best.select("item_id", F.col("d.docs").alias("doc_id"), F.col("d.scores").alias("score"))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of ``folder`` that rank highest for each benchmark item, to find where its text occurs."""
    return rank_documents(load(spark, folder, "documents"), load(spark, folder, "benchmark"))

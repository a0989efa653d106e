"""Helpers shared by the corpus operators: stored intermediates, joins on hot groups, connected components."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.session import run_folder

SALTS = 32
#: Most bytes of texts that a task hands to Python at once.
BATCH_BYTES = 4 << 20
#: Bits, as a power of two, of the map that tells which rows need a join: 8 MB, however many keys there are.
MAP_BITS = 26
#: Bits of one piece of the map.
PIECE_BITS = 15


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back, so later steps and retries start from files."""
    folder = run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of ``docs``, for Python functions over batches of rows.

    Bounds the session's batches to ``BATCH_BYTES``, unless the session has a bound of its own: ten thousand long
    documents in one batch would outgrow a task's memory.
    """
    conf, name = docs.sparkSession.conf, "spark.sql.execution.arrow.maxBytesPerBatch"
    if conf.get(name, None) is None:
        conf.set(name, str(BATCH_BYTES))
    return docs.select("doc_id", "text")


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], spread: Column, how: str = "left") -> DataFrame:
    """Join ``rows`` to ``groups`` (one row per key) with every key spread over ``SALTS`` partitions.

    A key may hold a third of all rows; its rows are divided by the hash of ``spread``.  The join always shuffles: Spark
    plans with the size of ``groups`` before its rows are repeated, and would send many times that through the driver.
    """
    salts = F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))
    salted = groups.withColumn("_salt", F.explode(salts))
    return rows.withColumn("_salt", F.pmod(F.xxhash64(spread), F.lit(SALTS))).join(
        salted.hint("merge"), [*keys, "_salt"], how
    ).drop("_salt")


def split_by_keys(rows: DataFrame, few: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose ``keys`` may occur in ``few``, and the others, whose keys surely don't.

    So only the first part, with its texts, has to be shuffled to join ``few``.  A bit map of the keys' hashes, of
    fixed size, is sent to all tasks.  The more keys there are, the more of the other rows fall into the first part.
    """
    place = F.pmod(F.xxhash64(*keys), F.lit(1 << MAP_BITS))
    piece, within = F.shiftright(place, PIECE_BITS), place.bitwiseAND((1 << PIECE_BITS) - 1)
    pieces = few.groupBy(piece.alias("_piece")).agg(F.bitmap_construct_agg(within).alias("_bits"))
    held = rows.withColumns({"_piece": piece, "_bit": within}).join(F.broadcast(pieces), "_piece", "left")
    byte = F.conv(F.hex(F.substring("_bits", F.shiftright("_bit", 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    held = held.withColumn("_byte", F.coalesce(byte, F.lit(0)))
    may = F.expr("(_byte >> int(_bit & 7)) & 1") == 1
    return held.where(may).select(rows.columns), held.where(~may).select(rows.columns)


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character unchanged; NULL becomes empty."""
    return F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def components(edges: DataFrame) -> DataFrame:
    """Connected components of the links ``(a, b)``: one row ``(id, component_id)`` per linked id.

    The component is named by its smallest id.  Alternating large-star and small-star steps shrink every component
    to a star around that id; each step is a grouped minimum and a join, stored in the shared folder.
    """
    links, mark = _stars(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v"))
    while mark[0]:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links, after = _stars(small.unionByName(least.select("u", F.col("m").alias("v"))))
        if after == mark:
            break
        mark = after
    return links.select(F.col("u").alias("id"), F.col("v").alias("component_id")).unionByName(
        links.select(F.col("v").alias("id"), F.col("v").alias("component_id")).distinct()
    )


def _stars(links: DataFrame) -> tuple[DataFrame, tuple]:
    kept = stored(links.distinct(), "links")
    mark = kept.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
    return kept, tuple(mark)

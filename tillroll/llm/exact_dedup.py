"""Exact deduplication through chunk recipes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import join_groups, lower_ascii, split_by_keys, stored
from tillroll.sources.tables import load

#: A chunk ends at the first sentence or line end after 1,024 characters, or after 8,192 characters without one.
CHUNK = r"(?s).{1024,8191}?[.\n]|.{1,8192}"


def chunk_recipes(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): its text digest and its recipe, the ordered identifiers of its chunks.

    Chunk borders depend on the text alone, so equal texts have equal recipes and a passage that documents share
    falls into the same chunks after the first common border.  An identifier is the SHA-256 digest of the chunk.
    """
    text = lower_ascii(F.col("text"))
    rows = docs.select("doc_id", text.alias("text"))
    chunks = F.transform(F.regexp_extract_all("text", F.lit(CHUNK), F.lit(0)), lambda c: F.unhex(F.sha2(c, 256)))
    return rows.select(
        "doc_id",
        F.monotonically_increasing_id().alias("row_id"),
        F.sha2("text", 256).alias("text_sha256"),
        chunks.alias("recipe"),
    )


def equal_recipes(recipes: DataFrame) -> DataFrame:
    """Classes of rows with the same ordered identifiers: ``recipe``, the survivor and the class size.

    An identifier is a digest of the whole chunk, and the chunks of a text are all of it in order.  So equal lists mean
    equal texts, and the texts themselves need not be compared.
    """
    return recipes.groupBy("recipe").agg(F.max(F.struct("doc_id", "row_id")).alias("survivor"), F.count("*").alias("group_size"))


def exact_dedup(docs: DataFrame) -> DataFrame:
    """One row per document: the document that stays for its text, the group's size and whether this row stays.

    Texts are equal when identical after lower-casing A-Z; NULL counts as empty.  The largest doc_id stays, NULL ids
    last; of rows that repeat that id one stays.  Only recipes are shuffled, never texts.
    """
    return match_recipes(stored(chunk_recipes(docs), "recipes"))


def match_recipes(recipes: DataFrame) -> DataFrame:
    """The result of :func:`exact_dedup` for the recipes of :func:`chunk_recipes`; the texts' digests take no part."""
    groups = equal_recipes(recipes).where("group_size > 1")
    return join_groups(recipes, groups, ["recipe"], F.col("row_id")).select(
        "doc_id",
        F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("survivor.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce(F.col("survivor.row_id") == F.col("row_id"), F.lit(True)).alias("kept"),
        "text_sha256",
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each distinct text and all its columns unchanged."""
    rows = exact_dedup(docs).groupBy("doc_id", "text_sha256").agg(F.count("*").alias("rows"), F.max("kept").alias("kept"))
    dropped = stored(rows.where("rows > 1 OR NOT kept"), "dropped")
    # All columns travel in one, so none of their names can clash with those of the join.
    marked = docs.select("doc_id", F.sha2(lower_ascii(F.col("text")), 256).alias("text_sha256"), F.struct("*").alias("doc"))
    copies, single = split_by_keys(marked, dropped, ["doc_id", "text_sha256"])
    copies = copies.join(dropped.toDF("id", "sha", "rows", "kept"), F.expr("doc_id <=> id AND text_sha256 = sha"), "left")
    repeated = copies.where("rows > 1 AND kept").dropDuplicates(["doc_id", "text_sha256"])
    parts = [single, copies.where("rows IS NULL"), repeated]
    return reduce(DataFrame.unionByName, (part.select("doc.*") for part in parts))


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duplicates among all documents of ``folder``."""
    return exact_dedup(load(spark, folder, "documents"))

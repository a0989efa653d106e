"""Corpus pipeline: removes toxic documents, exact copies and near copies, then packs the rest into sequences."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.bpe import default_vocabulary
from tillroll.llm.common import stored
from tillroll.llm.exact_dedup import drop_copies
from tillroll.llm.ngram_join import keep_one_of_each
from tillroll.llm.packing import pack_documents
from tillroll.llm.toxicity import drop_toxic
from tillroll.sources.tables import load


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents not predicted toxic."""
    return drop_toxic(docs, load(spark, sf_dir, "labels"))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each distinct text."""
    return drop_copies(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: at least 0.8 of their five-word shingles in common."""
    return keep_one_of_each(docs, length=5, similarity=0.8)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences that hold every remaining document."""
    return pack_documents(docs, default_vocabulary())


STAGES = [("toxicity", toxicity), ("exact_dedup", exact_dedup), ("near_dedup", near_dedup), ("packing", packing)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``, each stored before the next reads it."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs

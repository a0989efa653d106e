"""Best-fit packing of documents into training sequences of several permitted lengths."""

from __future__ import annotations

import json
from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.bpe import SPLIT, byte_letters, default_vocabulary
from tillroll.llm.common import texts
from tillroll.sources.tables import load

CAPACITIES = (1024, 2048, 4096, 8192)
#: Pieces packed together; bounds a task's memory whatever the size of its partition.
WINDOW = 100_000


def load_encoding(vocabulary: str) -> tiktoken.Encoding:
    """The encoding of a byte-level tokenizer file, whose ids follow the order of the merges."""
    with open(vocabulary, encoding="utf-8") as file:
        spec = json.load(file)
    letters = byte_letters()
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("packing", pat_str=SPLIT.pattern, mergeable_ranks=ranks, special_tokens=special)


def cut_documents(docs: pd.DataFrame, encoding: tiktoken.Encoding, top: int) -> pd.DataFrame:
    """The pieces of at most ``top`` tokens of each whole text: ``doc_id``, ``piece``, ``start`` and ``length``.

    Packing needs no ids, so a compiled encoder counts the tokens.
    """
    tokens = np.array([len(encoding.encode(text or "", allowed_special="all")) for text in docs.text], dtype=int)
    pieces = np.maximum(1, -(-tokens // top))
    row = np.repeat(np.arange(len(docs)), pieces)
    piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    length = np.minimum(tokens[row] - piece * top, top)
    return pd.DataFrame({"doc_id": docs.doc_id.astype("Int64").array[row], "piece": piece, "start": piece * top, "length": length})


def pack(lengths: Sequence[int], capacities: Sequence[int] = CAPACITIES, overhead: int = 64) -> list[tuple[int, int, int]]:
    """Pack pieces, each at most the largest capacity: per piece its bin, its offset and the bin's final capacity.

    Longest first, a piece goes to the open bin with the least room that still holds it.  If none does, a bin opens
    with the capacity of least cost (its length plus ``overhead``) per token that it can still be filled with.  At
    the end each bin shrinks to the smallest capacity that holds its contents.
    """
    sizes = sorted(capacities)
    order = sorted(range(len(lengths)), key=lambda i: (-lengths[i], i))
    left = sum(lengths)
    used: list[int] = []
    room: list[tuple[int, int]] = []
    placed = [(0, 0)] * len(lengths)
    for i in order:
        n = lengths[i]
        at = bisect_left(room, (n, -1))
        if at < len(room):
            free, b = room.pop(at)
        else:
            free = min((c for c in sizes if c >= n), key=lambda c: ((c + overhead) / max(min(c, left), 1), c))
            b = len(used)
            used.append(0)
        placed[i] = (b, used[b])
        used[b] += n
        left -= n
        if free > n:
            insort(room, (free - n, b))
    final = [next(c for c in sizes if c >= u) for u in used]
    return [(b, start, final[b]) for b, start in placed]


def pack_documents(docs: DataFrame, vocabulary: str, capacities: Sequence[int] = CAPACITIES) -> DataFrame:
    """Place every document's tokens in training sequences.

    ``vocabulary`` is a byte-level tokenizer file that every executor can read; all lengths count its tokens.

    One row per piece: ``doc_id``, ``piece`` (a document longer than the largest capacity is cut into several),
    ``start`` (first token in the document), ``length``, ``bin_id``, ``offset`` in the bin and the bin's ``capacity``.
    A document without text gives one piece of length 0.  Each task packs its own pieces, so nothing is shuffled.
    """
    top = max(capacities)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Counting and packing share one Python process, and the encoder ends with its task.
        encoding = load_encoding(vocabulary)
        held: list[pd.DataFrame] = []
        window = 0
        for batch in batches:
            held.append(cut_documents(batch, encoding, top))
            if sum(map(len, held)) >= WINDOW:
                yield fill(pd.concat(held, ignore_index=True), window)
                held, window = [], window + 1
        if held:
            yield fill(pd.concat(held, ignore_index=True), window)

    def fill(rows: pd.DataFrame, window: int) -> pd.DataFrame:
        bins = pd.DataFrame(pack(rows.length.tolist(), capacities), columns=["bin", "offset", "capacity"])
        part = TaskContext.get().partitionId()
        names = [f"{part}-{window}-{b}" for b in bins.bin]
        return rows.assign(bin_id=names, offset=bins.offset, capacity=bins.capacity)

    return texts(docs).mapInPandas(run, "doc_id long, piece int, start int, length int, bin_id string, offset int, capacity int")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Training sequences for all documents of ``folder``."""
    return pack_documents(load(spark, folder, "documents"), default_vocabulary())

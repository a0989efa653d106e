"""Byte-pair encoding through a tokenization automaton."""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.tables import load

#: How byte-level vocabularies split text into words before merging.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
CACHE = 300_000


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: printable bytes are themselves."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Automaton:
    """Deterministic automaton whose paths are exactly the correct tokenizations.

    Its states are the last token read, its arcs tokens.  It starts with one arc for each byte everywhere.  Merge k
    of ``(u, v)`` into ``w`` adds a gadget: the state after ``u`` loses its arc ``v``; ``w`` leaves each state that
    still had ``u``; the state after ``w`` copies that after ``v``.  An arc's fate thus follows from earlier gadgets,
    and ``allows`` fills the transition table entry by entry, for the entries that texts use.
    """

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters = byte_letters()
        self.ids = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items() if all(c in letters for c in token)}
        self.labels = {i: token for token, i in self.ids.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.labels |= {i: content.encode() for content, i in self.special.items()}
        self.rank: dict[tuple[int, int], int] = {}
        self.made: dict[int, tuple[int, int, int]] = {}
        for k, merge in enumerate(spec["model"]["merges"], 1):
            u, v = (bytes(letters[c] for c in part) for part in (merge.split(" ") if isinstance(merge, str) else merge))
            pair = self.ids[u], self.ids[v]
            self.rank.setdefault(pair, k)
            self.made.setdefault(self.ids[u + v], (k, *pair))
        self.longest = max(map(len, self.ids))
        self.table: dict[tuple[int, int], bool] = {}
        self.words: dict[str, tuple[str, int, bytes]] = {}
        self.parts = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def allows(self, state: int, token: int) -> bool:
        """Whether the state after token ``state`` has an arc ``token``."""
        known = self.table.get((state, token))
        if known is None:
            known = self._allows(state, token)
            if len(self.table) > 4 * CACHE:
                self.table.clear()
            self.table[state, token] = known
        return known

    def _allows(self, state: int, token: int) -> bool:
        now = len(self.rank) + 1
        while True:
            if self.rank.get((state, token), now + 1) <= now:
                return False
            born, first, _ = self.made.get(token, (0, 0, 0))
            copied, _, last = self.made.get(state, (0, 0, 0))
            if not born and not copied:
                return True
            if born > copied:
                token, now = first, min(now, born)
            else:
                state, now = last, copied - 1

    def encode_word(self, word: bytes) -> list[int]:
        """Tokens of one word: always the longest that the state allows, with a step back where no arc leads on.

        Each prefix has only one correct path, so a position that led nowhere is never tried again.
        """
        found, starts, closed = [], [], set()
        at, end = 0, min(len(word), self.longest)
        while at < len(word):
            while end > at:
                token = self.ids.get(word[at:end])
                if token is not None and end not in closed and (not found or self.allows(found[-1], token)):
                    break
                end -= 1
            if end > at:
                found.append(token)
                starts.append(at)
                at, end = end, min(len(word), end + self.longest)
            else:
                closed.add(at)
                found.pop()
                at, end = starts.pop(), at - 1
        return found

    def encode(self, text: str) -> Iterator[tuple[str, int, bytes]]:
        """For each word of ``text``: its ids joined by commas, their number, and the labels of its arcs."""
        for part in self.parts.split(text) if self.parts else [text]:
            if part in self.special:
                yield str(self.special[part]), 1, part.encode()
                continue
            for word in SPLIT.findall(part):
                known = self.words.get(word)
                if known is None:
                    ids = self.encode_word(word.encode("utf-8", "replace"))
                    known = ",".join(map(str, ids)), len(ids), b"".join(self.labels[i] for i in ids)
                    if len(word) <= 64:
                        if len(self.words) > CACHE:
                            self.words.clear()
                        self.words[word] = known
                yield known


def automaton(path: str) -> Automaton:
    """The automaton of a vocabulary file; a process builds it once, and later tasks there find its words encoded."""
    return _automaton(path, os.stat(path).st_mtime_ns)


@lru_cache(maxsize=1)
def _automaton(path: str, _changed: int) -> Automaton:
    return Automaton(path)


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """One row per document: ``doc_id``, ``n_tokens`` and digests of its ids and of the text decoded from them.

    ``vocabulary`` is a byte-level tokenizer file that every executor can read.  NULL text counts as empty.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = automaton(vocabulary).encode
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.doc_id, batch.text):
                words = list(encode(text or ""))
                ids = ",".join([w[0] for w in words]).encode()
                decoded = b"".join([w[2] for w in words]).decode("utf-8", "replace").encode()
                rows.append((doc_id, sum([w[1] for w in words]), hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded).hexdigest()))
            yield pd.DataFrame(rows, columns=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]).astype({"doc_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def default_vocabulary() -> str:
    """The 50k byte-level vocabulary in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encoding of all documents of ``folder`` with the 50k byte-level vocabulary in ``TOKENIZER_DIR``."""
    return encode_documents(load(spark, folder, "documents"), default_vocabulary())

"""Hard negatives, ranked search and secret scans against plain versions of the same rules, on small made-up rows."""

import base64
import hashlib
import math
import re
from collections import Counter

import numpy as np
import pytest

from tillroll.llm import hard_negatives, ranked_search, secrets


def plain_negatives(rows, anchors, k=5, m=3):
    """All pairs compared: (anchor, positive, rank, negative, positive score, negative score)."""
    out = []
    for a, la, va in rows:
        if a not in anchors:
            continue
        score = {b: int(np.dot(va, vb)) for b, _, vb in rows if b != a and len(vb) == len(va)}
        label = {b: lb for b, lb, _ in rows}
        best = sorted(score, key=lambda b: (-score[b], b))
        for p in [b for b in best if label[b] == la][:k]:
            fit = [b for b in best if label[b] != la and 50 * score[p] <= 100 * score[b] <= 95 * score[p]][:m]
            out += [(a, p, i + 1, b, score[p], score[b]) for i, b in enumerate(fit)]
    return sorted(out)


@pytest.mark.parametrize("width", [3, 16])
def test_negatives_match_all_pairs(spark, monkeypatch, width):
    monkeypatch.setattr(hard_negatives, "BLOCK", 64)
    monkeypatch.setattr(hard_negatives, "PART", 8)
    monkeypatch.setattr(hard_negatives, "BUCKET", 16)
    rng = np.random.default_rng(width)
    # Few distinct values make ties; lengths differ a hundredfold.
    x = np.round(rng.normal(size=(300, width)) * rng.choice([3, 30, 300], (300, 1)))
    rows = [(i, int(rng.integers(3)), v.tolist()) for i, v in enumerate(np.concatenate([x, x[:20], [np.zeros(width)]]))]
    odd = [(None, 1, [1.0] * width), (900, None, [1.0] * width), (910, 1, None), (920, 1, [None] * width), (930, 1, [float("inf")] * width), (940, 1, [2.0])]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd + rows[:3]], "vec_id long, label int, v array<double>, block string")
    got = hard_negatives.mine_negatives(table, "vec_id % 10 = 0").collect()
    assert sorted(map(tuple, got)) == plain_negatives(rows, set(range(0, 1000, 10)))
    assert hard_negatives.mine_negatives(table.limit(0), "vec_id % 10 = 0").count() == 0


def test_sorted_lists_rule_out_only_rows_below_the_cosine():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(500, 4))
    bucket, skipped = hard_negatives.Bucket(x), 0
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    for u in unit[:50]:
        rows = bucket.candidates(u, 0.9)
        near = set(np.flatnonzero(unit @ u >= 0.9))
        assert rows is None or near <= set(rows)
        skipped += 0 if rows is None else 500 - len(rows)
    assert skipped > 10000


def plain_ranks(docs, items, k=10):
    """Scores of all documents for every item."""
    term = lambda t: [w.lower() if w.isascii() else "".join(c.lower() if c.isascii() else c for c in w) for w in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", t or "")]
    held = [(d, Counter(term(t))) for d, t in docs]
    held = [(d, c) for d, c in held if c]
    n_docs, length = len(held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item, text in items:
        scores = Counter()
        for d, c in held:
            m = 25 + 75 * sum(c.values()) * n_docs // length
            for t in term(text):
                if t in c:
                    scores[d] += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
        best = sorted((-s, d) for d, s in scores.items() if s > 0)[:k]
        out += [(item, i + 1, d, -s) for i, (s, d) in enumerate(best)]
    return sorted(out)


def test_ranked_search_matches_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "SHARD", 2000)
    monkeypatch.setattr(ranked_search, "ITEMS", 4)
    rng = np.random.default_rng(2)
    words = [f"Wörd{i}" if i % 3 else f"w{i}" for i in range(400)]
    text = lambda n: " ,".join(words[min(int(i), 399)] for i in rng.exponential(60, n))
    docs = [(i, text(int(rng.integers(1, 60)))) for i in range(600)]
    docs += [(i + 1000, docs[i][1]) for i in range(40)] + [(2000, None), (2001, ""), (2002, "?!"), (2003, "w3 " * 30000)]
    items = [(i, text(12)) for i in range(10)] + [(50, None), (51, "unheard"), (52, "w3 w3 W3")]
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, term string")
    asked = spark.createDataFrame(items, "item_id long, text string")
    assert sorted(map(tuple, ranked_search.rank_documents(table, asked).collect())) == plain_ranks(docs, items)
    assert ranked_search.rank_documents(table.limit(0), asked).count() == 0
    assert ranked_search.rank_documents(table, asked.limit(0)).count() == 0


def plain_spans(text):
    """Spans of the known shapes."""
    text = text or ""
    rules = [
        ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[1]) >= 6),
        ("access", r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
        ("hex", r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
    ]
    found = [(m.start(), i, f"{kind}:{m.start()}:{m.end()}") for i, (kind, p, fits) in enumerate(rules) for m in re.finditer(p, text, re.A) if fits(m)]
    return [s for *_, s in sorted(found)]


def test_secrets(spark, tmp_path):
    # Made-up credentials: drawn bytes and digests of numbers.
    rng = np.random.default_rng(4)
    key = lambda n: base64.b64encode(rng.bytes(n)).decode()
    digest = hashlib.sha1(b"1").hexdigest()
    texts = [
        f'é😀 token = "{digest}" and Token:ab secret:token:abcdefgh password=12345 API_KEY: {key(12)}',
        f"AKIA{'Z7' * 8} AKIA{'Z7' * 7} {digest} {digest[:23]}", None, "", "plain words", "api-key=abcdefgh apikey==abcdefgh",
        "secret=" + "a" * 50000 + " " + "0123456789abcdef " * 2000,
    ]
    texts += [f"Deploy with {key(33)} now" for _ in range(60)]
    ordinary = ["release-notes-for-version-2-of-the-engine", "aaaaaaaaaaaaaaaaaaaaaaaa1", "section4/subsection5/index", "1a1a1a1a1a1a1a1a1a1a1a1a1a1a", "internationalisation2024"]
    texts += [f"See {w} here" for w in ordinary] + ["9807915762804490000000 Erkeitschverkeitungenheiten"]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, row string")
    rows.write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in secrets.document_secrets(spark, str(tmp_path)).collect()}
    assert len(got) == len(texts)
    for i, t in enumerate(texts):
        want = plain_spans(t)
        assert [s for s in got[i].spans.split(",") if s and not s.startswith("random")] == want
        assert got[i].base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest()
        assert [got[i].n_assign, got[i].n_access, got[i].n_hex] == [sum(s.startswith(k) for s in want) for k in ("assign", "access", "hex")]
    drawn = range(7, 67)
    assert sum("random:12:56" in got[i].spans for i in drawn) >= 57
    assert not any("random" in got[i].spans for i in range(67, 73) if "1a1a" not in texts[i])
    assert secrets.find_secrets(rows.limit(0)).count() == 0

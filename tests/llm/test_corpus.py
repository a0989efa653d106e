"""Corpus operators on small made-up rows, odd ones included, against brute force or an exact round trip."""

import datetime as dt
import hashlib
import os
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tillroll.llm import bpe, cover_tree, exact_dedup, licenses, main_text, ngram_join, packing, perspectives, toxicity, url_filter
from tillroll.llm.common import BATCH_BYTES, join_groups, split_by_keys, texts

DOCS = "doc_id long, text string, _salt string"
WORDS = " ".join(f"word{i}" for i in range(200))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(1, WORDS), (2, WORDS.upper()), (3, WORDS + " more"), (4, "Licensed under the Apache License, Version 2.0.\nrest")]
    rows += [(5, None), (6, ""), (7, "two words"), (7, "two words"), (None, "no id"), (8, "long " * 30000), (9, "x" * 20000)]
    return spark.createDataFrame([(*r, "clash") for r in rows], DOCS)


def test_exact_dedup(docs):
    rows = exact_dedup.exact_dedup(docs).collect()
    assert len(rows) == docs.count()
    first = next(r for r in rows if r.doc_id == 1)
    assert (first.keep_id, first.group_size, first.kept) == (2, 2, False)
    assert first.text_sha256 == hashlib.sha256(WORDS.encode()).hexdigest()
    assert sorted(r.doc_id for r in rows if r.kept and r.doc_id) == [2, 3, 4, 6, 7, 8, 9]
    assert exact_dedup.drop_copies(docs).count() == 8


def test_recipes_decide_which_texts_are_equal(spark):
    texts = [(1, "x" * 9000 + "a"), (2, "x" * 9000 + "a"), (3, "x" * 9000 + "b"), (4, None), (5, "")]
    recipes = exact_dedup.chunk_recipes(spark.createDataFrame(texts, "doc_id long, text string"))
    keep = lambda rows: [r.keep_id for r in exact_dedup.match_recipes(rows).orderBy("doc_id").collect()]
    assert keep(recipes) == [2, 2, 3, 5, 5]
    swapped = F.when(F.col("doc_id") == 1, F.reverse("recipe")).otherwise(F.col("recipe"))
    assert keep(recipes.withColumn("recipe", swapped)) == [1, 2, 3, 5, 5]


def test_ngram_join_matches_all_pairs(docs):
    got = {r.doc_id: r for r in ngram_join.ngram_join(docs).collect()}
    assert [got[i].component_id for i in (1, 2, 3, 4, 5, 6, 7, 8, 9)] == [1, 1, 1, 4, 5, 6, 7, 8, 9]
    assert [got[i].n_shingles for i in (1, 3, 5, 7, 8)] == [198, 199, 0, 1, 1]


def test_ngram_join_of_a_large_region_matches_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "MEMBERS", 2)
    rng = np.random.default_rng(5)
    texts = []
    for i in range(40):
        words = WORDS.split()[:120]
        for k in rng.integers(0, 120, i % 5):
            words[k] = f"edit{i}x{k}"
        texts.append(" ".join(words))
    sets = [{tuple(w[i : i + 3]) for i in range(len(w) - 2)} for w in map(str.split, texts)]
    want = list(range(40))
    for _ in want:
        want = [min(want[j] for j in range(40) if 100 * len(sets[i] & sets[j]) >= 90 * len(sets[i] | sets[j])) for i in range(40)]
    got = ngram_join.ngram_join(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(want))


def test_joins_of_repeated_rows_are_shuffled(spark, capsys):
    rows = spark.range(9).toDF("key")
    join_groups(rows, rows.withColumn("size", F.lit(1)), ["key"], F.col("key")).explain()
    classes = spark.createDataFrame([(1, 3, [5, 6]), (2, 4, [6, 7]), (3, 4, [8])], "set_id long, n long, seeds array<long>")
    members = ngram_join.region_members(classes)
    members.explain()
    plans = capsys.readouterr().out
    assert plans.count("SortMergeJoin") == 2 and "Broadcast" not in plans
    assert sorted(map(tuple, members.collect())) == [(1, 1, 3), (1, 2, 4)]


def test_region_comparison_counts_rare_and_frequent_items_alike():
    rng = np.random.default_rng(3)
    bases = [rng.integers(0, 10**9, 60) for _ in range(12)]
    sets = []
    for i in range(150):
        items = bases[min(i % 40, 11)].copy()
        items[rng.integers(0, 60, i % 6)] = rng.integers(0, 10**9, i % 6)
        sets.append(np.unique(items))
    got = ngram_join.compare_region(pd.DataFrame({"set_id": range(150), "n": [len(s) for s in sets], "items": sets}), 0.9)
    plain = [set(s.tolist()) for s in sets]
    linked = [[j for j in range(150) if 10 * len(plain[i] & plain[j]) >= 9 * len(plain[i] | plain[j])] for i in range(150)]
    pairs = {(i, j) for i in range(150) for j in linked[i]}
    assert _parts(150, zip(got.a, got.b)) == _parts(150, pairs)


def _parts(count, pairs):
    part = list(range(count))
    for a, b in pairs:
        low, high = sorted((part[a], part[b]))
        part = [low if p == high else p for p in part]
    return part


def test_the_pipeline_drops_near_copies_from_0_8_of_five_word_shingles_on(spark):
    words = WORDS.split()
    # 196 shingles of five words: each edit well inside the text changes five of them.
    edited = {i: [f"edit{i}x{k}" if k % 20 == 10 and k < 20 * edits else w for k, w in enumerate(words)] for i, edits in ((2, 4), (3, 5))}
    docs = spark.createDataFrame([(1, WORDS), *((i, " ".join(w)) for i, w in edited.items())], "doc_id long, text string")
    # 176 of 216 (0.81) are shared with the first text, 171 of 221 (0.77) are not enough; the edited texts share less.
    assert sorted(r.doc_id for r in corpus_pipeline.near_dedup(spark, docs, "").collect()) == [1, 3]
    assert ngram_join.keep_one_of_each(docs).count() == 3


def test_long_texts_reach_python_in_small_batches(spark):
    long = spark.range(0, 12, 1, 1).selectExpr("id AS doc_id", "repeat('x', 1000000) AS text", "1 AS other")
    rows = texts(long).mapInPandas(lambda batches: (pd.DataFrame({"n": [b.text.str.len().sum()]}) for b in batches), "n long").collect()
    assert sum(r.n for r in rows) == 12_000_000
    assert max(r.n for r in rows) <= BATCH_BYTES + 1_000_000


def test_empty_tables(docs):
    none = docs.limit(0)
    assert exact_dedup.exact_dedup(none).count() == 0
    assert ngram_join.ngram_join(none).count() == 0
    assert packing.pack_documents(none, bpe.default_vocabulary()).count() == 0
    assert licenses.scan_licenses(none).count() == 0


def test_packing_places_every_token_once(docs):
    rows = packing.pack_documents(docs, bpe.default_vocabulary()).collect()
    tokenizer = Tokenizer.from_file(bpe.default_vocabulary())
    texts = {r.doc_id: r.text or "" for r in docs.collect() if r.doc_id not in (7, None)}
    for doc_id, text in texts.items():
        pieces = sorted((r.piece, r.start, r.length) for r in rows if r.doc_id == doc_id)
        assert sum(n for _, _, n in pieces) == len(tokenizer.encode(text, add_special_tokens=False).ids)
        assert [start for _, start, _ in pieces] == [8192 * i for i in range(len(pieces))]
    assert len(rows) > docs.count()
    bins = {}
    for r in rows:
        bins.setdefault((r.bin_id, r.capacity), []).append((r.offset, r.length))
    for (_, capacity), parts in bins.items():
        parts.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(parts, parts[1:]))
        used = sum(n for _, n in parts)
        assert capacity == min(c for c in packing.CAPACITIES if c >= used)


def test_licenses(docs):
    assert [(r.doc_id, r.license, r.dice) for r in licenses.scan_licenses(docs).collect()] == [(4, "Apache-2.0", 1.0)]


def test_licenses_in_wrapped_and_full_texts(spark):
    # Made-up documents around real licence texts.
    text = {name: max((t for n, t in licenses.TEMPLATES if n == name), key=len) for name, _ in licenses.TEMPLATES}
    wrapped = lambda name: "\n * ".join(text[name].split(" "))
    rows = [
        (1, f"Copyright 2020 Ann\n\n{wrapped('MIT')}\nmore"),
        (2, f"{WORDS} {text['GPL-3.0']} {WORDS}"),
        (3, "Released under\nthe MIT\nLicense. Copyright Ann, all rights reserved."),
        (4, wrapped("BSD-2-Clause") + WORDS + wrapped("BSD-3-Clause")),
        (5, "the terms of the license of the software " * 50),
        (6, "Released under the MIT License.\n" * 3),
    ]
    got = {(r.doc_id, r.license): r.lines for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {
        (1, "MIT"): 1, (2, "GPL-3.0"): 1, (3, "MIT"): 1, (3, "All rights reserved"): 1, (4, "BSD-2-Clause"): 1, (4, "BSD-3-Clause"): 1, (6, "MIT"): 3
    }


def test_toxicity_learns_an_insult_and_not_a_group(spark):
    # Made-up sentences: the insult marks the label, the group name only goes along with it.
    rows = [(i, f"a muslim neighbour{i % 7} {'blockhead' if i % 2 else 'garden'}" if i % 3 else f"plain {i % 5}") for i in range(400)]
    docs = spark.createDataFrame(rows + [(900, None), (901, "a muslim garden"), (902, "you blockhead")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int("blockhead" in t)) for i, t in rows], "doc_id long, toxic int")
    got = {r.doc_id: r.predicted for r in toxicity.toxicity(docs, labels).collect()}
    assert len(got) == 403 and (got[901], got[902]) == (0, 1)
    assert all(got[i] == int("blockhead" in t) for i, t in rows)


def test_bpe_equals_tokenizers():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    ours, theirs = bpe.Automaton(path), Tokenizer.from_file(path)
    for text in ["", " ", "It's  fine\n\n", "aaaaaaa" * 50, "é漢字😀 x", "a<|endoftext|> b", WORDS]:
        words = list(ours.encode(text))
        assert ",".join(w[0] for w in words) == ",".join(map(str, theirs.encode(text, add_special_tokens=False).ids))
        assert b"".join(w[2] for w in words).decode() == text


def test_a_process_builds_a_vocabulary_once():
    first = bpe.automaton(bpe.default_vocabulary())
    assert list(first.encode("a token"))
    assert bpe.automaton(bpe.default_vocabulary()) is first and first.words


def test_main_text():
    page = (
        "<html><head><title>t</title></head><body><nav><a>Menu</a></nav><div class='ad'>Buy, now!</div><article><h1>Head</h1>"
        "<p>One &amp; two,\n three.<p>Short<script>x('</p>')</script></article><div id='comments'><p>Me, too!</p></div></body>"
    )
    assert main_text.main_text(page) == "Head One & two, three. Short"
    assert main_text.main_text(None) == main_text.main_text("<nav>a</nav>") == ""


def test_main_text_keeps_all_sections_of_an_article():
    long, short = "One, two, three, four. " * 30, "Five, six, seven. " * 20
    parts = f"<h1>Head</h1><section><p>{long}</p><p>{long}</p></section><blockquote><p>Quote</p></blockquote><section><h2>Next</h2><p>{short}</p></section>"
    want = " ".join(f"Head {long} {long} Quote Next {short}".split())
    assert main_text.main_text(f"<body><div><a>Menu</a></div><article>{parts}</article><div><p>Far, away.</p></div></body>") == want
    assert main_text.main_text(f"<body><div><a>Menu</a></div><div>{parts}</div></body>") == want
    assert main_text.main_text(f"<body><div><a>Menu</a></div>{parts}</body>") == want


@pytest.mark.parametrize("name", ["layout with-sidebar", "no-sidebar", "menu share"])
def test_main_text_inside_a_wrapper_named_like_a_notice(name):
    text, aside = "One, two, three, four. " * 20, "<div class='sidebar'><p>Aside, here.</p></div>"
    comments = "<div id='comments'><article><p>Me, too!</p></article><article><p>Not, me!</p></article></div>"
    want = f"Head {text}".strip()
    for page in (
        f"<div class='{name}'>{aside}<article><h1>Head</h1><p>{text}</p></article>{comments}</div>",
        f"<main><div class='{name}'>{aside}<h1>Head</h1><p>{text}</p></div></main>",
        f"<article><h1>Head</h1><div class='{name}'><p>{text}</p>{aside}</div></article>{comments}",
        f"<div class='{name}'>{aside}<h1>Head</h1><p>{text}</p></div>",
    ):
        assert main_text.main_text(f"<body>{page}</body>") == want


def test_main_text_keeps_headings_and_sections_with_ids_like_notices():
    text = "One, two, three, four. " * 20
    inner = f"<h1>Head</h1><p>{text}</p><h2 id='related-work'>Related work</h2><p>{text}</p><section id='notice-periods'><h2 id='social-media'>Notice</h2><p>{text}</p></section>"
    want = " ".join(f"Head {text} Related work {text} Notice {text}".split())
    comments = "<section id='comments'><p>Me, too, yes, me!</p></section><div id='related'><p>More, of, it.</p></div>"
    for page in (f"<article>{inner}</article>{comments}", f"<article>{inner}{comments}</article>", f"<main>{inner}{comments}</main>"):
        assert main_text.main_text(f"<body>{page}</body>") == want


def test_main_text_inside_a_form_around_the_page():
    text = "One, two, three, four. " * 20
    search = "<form><label>Search, here, now</label><input name='q'><button>Go</button></form>"
    page = f"<form id='page'><nav><a>Menu</a></nav>{search}<article><h1>Head</h1><p>{text}</p>{search}</article></form>"
    assert main_text.main_text(f"<body>{page}</body>") == f"Head {text}".strip()
    assert main_text.main_text(f"<body><article><h1>Head</h1><p>{text}</p></article>{search}</body>") == f"Head {text}".strip()


@pytest.mark.parametrize("name", ["_rows", "_kept", "_id", "_digest", "sha", "rows", "id", "kept", "doc"])
def test_dropping_copies_keeps_columns_of_any_name(spark, name):
    rows = [(1, "a", "x"), (2, "A", "y"), (3, "b", None), (4, None, "z"), (3, "b", "w"), (None, "c", "v")]
    kept = exact_dedup.drop_copies(spark.createDataFrame(rows, f"doc_id long, text string, {name} string"))
    assert kept.columns == ["doc_id", "text", name]
    got = {(r.doc_id, r.text): r[2] for r in kept.collect()}
    assert got.pop((3, "b")) in (None, "w")
    assert got == {(2, "A"): "y", (4, None): "z", (None, "c"): "v"}


def test_rows_without_keys_in_a_table_are_told_apart(spark):
    rows, few = spark.range(20000).withColumn("name", F.lit("x")), spark.range(0, 20000, 7)
    may, others = split_by_keys(rows, few, ["id"])
    assert may.count() + others.count() == 20000 and others.columns == rows.columns
    assert others.join(few, "id").count() == 0 and may.count() < few.count() * 1.1
    assert split_by_keys(rows, few.limit(0), ["id"])[0].count() == 0


def test_all_stages_of_the_pipeline(spark, tmp_path):
    """Made-up documents: clean ones, insults, exact and near copies, with columns named like the stages' own."""
    clean = [f"{i} calm {WORDS} {' '.join(f'own{i}x{j}' for j in range(150))}" for i in range(80)]
    toxic = [f"you blockhead {i} blockhead" for i in range(20)]
    texts = clean + toxic + [clean[0].upper(), clean[1] + " end"]
    rows = [(i, t, "a", "b", "c", "d") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, _rows string, _kept string, _id string, _digest string").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 0, int(i >= 80)) for i in range(100)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    # Of exact copies the larger id stays, of near copies the smaller one.
    assert {r.doc_id for r in packed.collect()} == {*range(1, 80), 100}


def test_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(40, 8))
    x = np.concatenate([base, base[:20] + rng.normal(scale=0.08, size=(20, 8)), base[:5] * 2])
    rows = [(i, v.tolist(), i % 20 % 2) for i, v in enumerate(x)]
    odd = [(100, None, 0), (101, [0.0] * 8, 0), (102, [float("nan")] * 8, 0), (103, [None] * 8, 0), (104, x[0].tolist(), None), (105, [1.0], 0)]
    got = {r.vec_id: r for r in cover_tree.link_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    for i in range(len(x)):
        assert got[i].n_links == sum(j != i and i % 20 % 2 == j % 20 % 2 and unit[i] @ unit[j] >= 0.98 for j in range(len(x)))
    assert all(got[i].n_links == 0 and got[i].kept for i, _, _ in odd)


def test_perspectives(spark):
    # Made-up chat turns.
    turns = [(1, 0, "system", "Be kind"), (1, 1, "ann", "Hi"), (1, 2, "bob", None), (2, 0, None, "Alone")]
    rows = perspectives.rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert len(rows) == 7
    hi = {r.perspective: r for r in rows if r.conv_id == 1 and r.turn == 1}
    assert hi["ann"].rendered[hi["ann"].mask_start : hi["ann"].mask_end] == "Hi\n"
    assert re.match(r"<\|user name=ann\|>", hi["bob"].rendered) and hi["bob"].mask_start == hi["bob"].mask_end


def test_url_filter_uses_the_list_of_the_fetch_time(spark):
    day = lambda n: dt.datetime(2026, 1, 1) + dt.timedelta(days=n)
    entries = [("bad.example", "spam", True, day(10)), ("bad.example", "spam", False, day(50)), (None, "spam", True, day(1))]
    captures = [(1, "http://www.bad.example/x", day(n)) for n in (9, 10, 45, 50)] + [(2, None, day(20)), (3, "http://notbad.example", day(20)), (4, "http://bad.example", None)]
    rows = url_filter.filter_urls(
        spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp"),
        spark.createDataFrame(entries, "host string, category string, listed boolean, changed_at timestamp"),
    ).collect()
    assert sorted(r.fetched_at for r in rows if r.blocked) == [day(10), day(45)] and len(rows) == 7

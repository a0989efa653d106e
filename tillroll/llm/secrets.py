"""Secrets in documents: known shapes of credentials, and strings that pass a battery of randomness tests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.common import stored
from tillroll.sources.tables import load

#: Kinds of spans in the order in which equal starts are listed.
KINDS = ["assign", "access", "hex", "random"]
#: One pattern per kind.  The last two parts of an assignment are its sign and value.
PATTERNS = {
    "assign": r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
    "random": r"[A-Za-z0-9+/_=-]{20,}",
}
#: An assigned value of at least six characters, at the end of its match.
VALUE = r"""(?i)^(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{6,}$"""

#: Alphabets of encoded keys, tried in order: the first that holds all characters of a string is its encoding.
DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ENCODINGS = {
    "hex": "0123456789abcdef",
    "upper hex": "0123456789ABCDEF",
    "base32": UPPER + "234567",
    "base36": DIGITS + LOWER,
    "upper base36": DIGITS + UPPER,
    "base62": DIGITS + UPPER + LOWER,
    "base64": UPPER + LOWER + DIGITS + "+/",
    "base64url": UPPER + LOWER + DIGITS + "-_",
}
#: P-values are kept as their negative logarithm in steps of a twentieth.
STEPS = 20


def places(docs: DataFrame) -> DataFrame:
    """All matches of the patterns: ``row``, ``kind`` (its number), ``start``, ``end`` (exclusive) and the ``word`` matched.

    Positions count code points.  They are sums of the lengths of the matches and of the pieces of text between them.
    """
    order = Window.partitionBy("row", "kind").orderBy("i").rowsBetween(Window.unboundedPreceding, -1)
    rows = docs.select("row", F.posexplode("matches").alias("kind", "m")).where(F.size("m.words") > 0)
    rows = rows.select("row", "kind", F.posexplode(F.arrays_zip("m.words", "m.gaps")).alias("i", "p")).where("p.words IS NOT NULL")
    rows = rows.select("row", "kind", "i", F.col("p.words").alias("word"), F.col("p.gaps").alias("gap"))
    start = F.col("gap") + F.coalesce(F.sum(F.col("gap") + F.length("word")).over(order), F.lit(0))
    rows = rows.withColumn("start", start)
    return rows.select("row", "kind", "start", (F.col("start") + F.length("word")).alias("end"), "word")


def tail(z: Column) -> Column:
    """Share of a normal distribution above ``z``, within 0.0002."""
    return 1 / (1 + F.exp(1.5976 * z + 0.070566 * z * z * z))


def randomness(words: DataFrame) -> DataFrame:
    """``words`` with the ``encoding`` of each word and ``doubt``: the evidence that it is not random, as -log10 p.

    Three tests against evenly drawn characters of the encoding: chi-squared of their counts, the number of runs above
    and below the middle of the alphabet, and the correlation of neighbours.  The least p counts, times three.  Words
    that lack a letter or a digit, as names and numbers do, have no encoding.
    """
    core = F.rtrim(F.col("word"), F.lit("="))
    encoding = F.coalesce(*[F.when(F.translate("core", letters, "") == "", F.lit(name)) for name, letters in ENCODINGS.items()])
    alphabet = F.element_at(F.create_map(*[F.lit(x) for pair in ENCODINGS.items() for x in pair]), F.col("encoding"))
    rows = words.withColumn("core", core).where(F.col("core").rlike("[0-9]") & F.col("core").rlike("[A-Za-z]"))
    rows = rows.withColumn("encoding", encoding).where("encoding IS NOT NULL").withColumn("letters", F.split(alphabet, ""))
    rows = rows.withColumns({"n": F.length("core").cast("double"), "k": F.size("letters").cast("double")})

    counts = F.transform("letters", lambda c: F.length("core") - F.length(F.replace(F.col("core"), c)))
    squares = F.aggregate(counts, F.lit(0.0), lambda s, c: s + c.cast("double") * c)
    codes = F.transform(F.split("core", ""), lambda c: F.array_position("letters", c).cast("double"))
    rows = rows.withColumns({"chi": squares * F.col("k") / F.col("n") - F.col("n"), "codes": codes})

    def fold(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda s, c: s + c)

    high = F.transform("codes", lambda c: (c > F.col("k") / 2).cast("double"))
    later = F.slice("codes", F.lit(2), F.size("codes") - 1)
    before = F.slice("codes", F.lit(1), F.size("codes") - 1)
    mean = (F.col("k") + 1) / 2
    changes = F.zip_with(before, later, lambda a, b: ((a > F.col("k") / 2) != (b > F.col("k") / 2)).cast("double"))
    products = F.zip_with(before, later, lambda a, b: (a - mean) * (b - mean))
    rows = rows.withColumns({"above": fold(high), "runs": fold(changes) + 1, "along": fold(products)})

    # Mean and spread of each figure for evenly drawn characters; chi-squared through the cube root.
    spread = 2 * (F.col("n") - 1) / F.col("n") / (F.col("k") - 1) / 9
    chi = (F.cbrt(F.col("chi") / (F.col("k") - 1)) - (1 - spread)) / F.sqrt(spread)
    pairs = 2 * F.col("above") * (F.col("n") - F.col("above"))
    runs_sd = F.sqrt(pairs * (pairs - F.col("n")) / (F.col("n") * F.col("n") * (F.col("n") - 1)))
    runs = F.when(runs_sd > 0, F.abs(F.col("runs") - 1 - pairs / F.col("n")) / runs_sd).otherwise(F.sqrt("n"))
    along = F.abs(F.col("along")) / (F.sqrt(F.col("n") - 1) * (F.col("k") * F.col("k") - 1) / 12)
    least = F.least(tail(chi), 2 * tail(runs), 2 * tail(along))
    doubt = -F.log10(F.least(F.lit(1.0), F.greatest(3 * least, F.lit(1e-30))))
    return rows.select(*words.columns, "encoding", F.log2("n").cast("int").alias("size"), F.floor(doubt * STEPS).cast("int").alias("doubt"))


def ordinary_from(tested: DataFrame, rate: float) -> dict[tuple[str, int], int]:
    """Per encoding and size class, the ``doubt`` from which on a word is not random, at the false-discovery ``rate``.

    The Benjamini-Hochberg rule within each class: the more ordinary words a class has, the less doubt rejects one.
    Long words give the tests more to go by, so each power of two of the length is a class.  Only the number of words
    for each step of doubt is sorted; at most one row per class comes back.
    """
    counts = tested.groupBy("encoding", "size", "doubt").agg(F.count("*").alias("words"))
    group = Window.partitionBy("encoding", "size")
    counts = counts.withColumns({"all": F.sum("words").over(group), "rank": F.sum("words").over(group.orderBy(F.desc("doubt")))})
    cut = counts.where(F.pow(F.lit(10.0), -F.col("doubt") / STEPS) <= rate * F.col("rank") / F.col("all"))
    return {(r.encoding, r["size"]): r.cut for r in cut.groupBy("encoding", "size").agg(F.min("doubt").alias("cut")).collect()}


def find_secrets(docs: DataFrame, rate: float = 0.01) -> DataFrame:
    """Every document (doc_id, text) with its ``spans``: an array of (start, kind, end), ordered by start.

    ``kind`` is a place in :data:`KINDS`.  The first three kinds are matches of known shapes, leftmost and
    non-overlapping for each kind.  The last are words of at least 20 key characters, outside any other span, whose
    randomness the tests do not reject.  ``rate`` bounds the share of truly random words among the rejected ones.
    One row per row of ``docs``; NULL and empty texts have no spans.
    """
    text = F.coalesce("text", F.lit(""))

    def found(pattern: str) -> Column:
        words = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
        gaps = F.when(F.size(words) > 0, F.transform(F.split(text, pattern, -1), F.length))
        return F.struct(words.alias("words"), gaps.alias("gaps"))

    rows = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), F.array(*map(found, PATTERNS.values())).alias("matches"))
    rows = stored(rows, "matches")
    spans = places(rows).where((F.col("kind") > 0) | F.col("word").rlike(VALUE))

    known = F.col("kind") < KINDS.index("random")
    order = Window.partitionBy("row").orderBy("start", "kind")
    before = F.max(F.when(known, F.col("end"))).over(order.rowsBetween(Window.unboundedPreceding, -1))
    after = F.min(F.when(known, F.col("start"))).over(order.rowsBetween(1, Window.unboundedFollowing))
    free = F.coalesce(before <= F.col("start"), F.lit(True)) & F.coalesce(after >= F.col("end"), F.lit(True))
    spans = stored(spans.withColumn("free", free).where(known | F.col("free")), "spans")

    tested = stored(randomness(spans.where(~known).select("row", "start", "kind", "end", "word")), "tested")
    cuts = ordinary_from(tested, rate)
    ordinary = F.lit(False)
    for (encoding, size), cut in cuts.items():
        ordinary = ordinary | (F.col("encoding") == encoding) & (F.col("size") == size) & (F.col("doubt") >= cut)
    kept = spans.where(known).select("row", "start", "kind", "end").unionByName(tested.where(~ordinary).select("row", "start", "kind", "end"))
    lists = kept.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "kind", "end"))).alias("spans"))
    none = F.array().cast(lists.schema["spans"].dataType)
    return rows.select("doc_id", "row").join(lists, "row", "left").select("doc_id", F.coalesce("spans", none).alias("spans"))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all documents of ``folder``: counts of the known shapes, a digest of their places, and all spans."""
    rows = find_secrets(load(spark, folder, "documents"))

    def of_kind(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    known = F.filter("spans", lambda s: s["kind"] < KINDS.index("random"))
    return rows.select(
        "doc_id", *map(of_kind, KINDS[:3]), F.sha2(span_text(known), 256).alias("base_sha256"), span_text(F.col("spans")).alias("spans")
    )

"""Properties over generated sales: partition-independence, brute-force agreement,
revenue consistency across summaries, and exact codec round trips."""

import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillroll.functions.money import money_sum
from tillroll.operators import messages, summaries
from tillroll.schema import SALES_SCHEMA

TEXT = st.one_of(st.none(), st.sampled_from(["FR", "fr ", "Côte d'Ivoire", "Cote d'Ivoire", "a,\"b\"\n", ""]))
ROW = st.tuples(
    st.one_of(st.none(), st.integers(1, 6)),
    st.one_of(st.none(), st.integers(100, 104)),
    st.integers(0, 3 * 24 * 60),
    st.one_of(st.none(), st.integers(1, 5)),
    st.one_of(st.none(), st.integers(-500, 200_000)),
    TEXT,
    TEXT,
    st.one_of(st.none(), st.integers(0, 3)),
)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _frame(spark, rows):
    base = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)
    out = []
    for i, (cust, prod, minute, qty, cents, name, country, day) in enumerate(rows):
        when = base + dt.timedelta(minutes=minute)
        amount = None if cents is None else Decimal(cents) / 100
        sale_date = None if day is None else (base + dt.timedelta(days=day)).date()
        out.append((i, cust, prod, when, qty, amount, name, "p", "c", country, "s", base, sale_date))
    return spark.createDataFrame(out, SALES_SCHEMA)


def _brute_force(rows):
    groups = defaultdict(list)
    base = dt.date(2026, 10, 1)
    for cust, prod, minute, qty, cents, name, country, day in rows:
        key = (cust, name, country, "s", None if day is None else base + dt.timedelta(days=day))
        groups[key].append((prod, qty, cents))
    result = {}
    for key, items in groups.items():
        amounts = [c for _, _, c in items if c is not None]
        spend = None if not amounts else Decimal(sum(amounts)) / 100
        mean = None
        if amounts:
            mean = (Decimal(sum(amounts)) / len(amounts) / 100).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        qtys = [q for _, q, _ in items if q is not None]
        tier = "Premium" if spend is not None and spend >= 500 else "Standard" if spend is not None and spend >= 100 else "Economy"
        result[key] = (
            sum(qtys) if qtys else None, spend, len(items), mean,
            None if not amounts else Decimal(min(amounts)) / 100, None if not amounts else Decimal(max(amounts)) / 100,
            len({p for p, _, _ in items if p is not None}), len(items) >= 2, tier,
        )
    return result


@SETTINGS
@given(rows=st.lists(ROW, min_size=0, max_size=40), parts=st.integers(1, 5))
def test_customer_day_summary_matches_brute_force(spark, rows, parts):
    sales = _frame(spark, rows).repartition(parts)
    got = {
        (r.customer_id, r.customer_name, r.country, r.segment, r.sale_date): tuple(r)[5:]
        for r in summaries.customer_day_summary(sales).collect()
    }
    assert got == _brute_force(rows)


@SETTINGS
@given(rows=st.lists(ROW, min_size=1, max_size=40))
def test_revenue_agrees_across_summaries(spark, rows):
    sales = _frame(spark, rows)
    total = sales.agg(F.sum("amount")).first()[0]
    for df, col in (
        (summaries.customer_day_summary(sales), "spend"),
        (summaries.country_summary(sales), "revenue"),
        (summaries.segment_summary(sales), "revenue"),
    ):
        assert df.agg(F.sum(col)).first()[0] == total


LARGEST = 10**18 - 1


@SETTINGS
@given(cents=st.lists(st.one_of(st.none(), st.integers(-LARGEST, LARGEST), st.sampled_from([-LARGEST, LARGEST])), max_size=40))
def test_money_sums_are_exact(spark, cents):
    amounts = spark.createDataFrame([(None if c is None else Decimal(c).scaleb(-2),) for c in cents], "amount decimal(18,2)")
    summed = amounts.agg(money_sum(F.col("amount")).alias("spend"), F.sum("amount").alias("plain"))
    assert [t for _, t in summed.dtypes] == ["decimal(28,2)"] * 2
    known = [c for c in cents if c is not None]
    assert tuple(summed.first()) == (Decimal(sum(known)).scaleb(-2) if known else None,) * 2


FREE_TEXT = st.one_of(st.none(), st.text(st.characters(blacklist_categories=["Cs"]), max_size=30))


@SETTINGS
@given(
    rows=st.lists(
        st.tuples(
            st.one_of(st.none(), st.integers(-(2**31), 2**31 - 1)),
            st.one_of(st.none(), st.integers(0, 10**12)),
            st.one_of(st.none(), st.decimals(min_value=-10**9, max_value=10**9, places=2, allow_nan=False, allow_infinity=False)),
            FREE_TEXT,
            FREE_TEXT,
        ),
        min_size=1,
        max_size=20,
    )
)
def test_encode_then_decode_round_trips(spark, rows):
    base = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)
    data = [
        (sid, sid, sid, None if micros is None else base + dt.timedelta(microseconds=micros), 1, amount,
         name, country, name, country, name, base, None)
        for sid, micros, amount, name, country in rows
    ]
    sales = spark.createDataFrame(data, SALES_SCHEMA)
    payloads = messages.encode_sales(sales).select(F.col("payload").cast("binary").alias("payload"))
    decoded = messages.decode_messages(payloads)
    cols = SALES_SCHEMA.fieldNames()[:11]
    assert sorted(map(tuple, sales.select(*cols).collect()), key=repr) == sorted(
        map(tuple, decoded.select(*cols).collect()), key=repr
    )

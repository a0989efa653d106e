"""Hand-made sales with hand-computed results."""

import datetime as dt
from decimal import Decimal as D

import pytest

from tests.golden import golden_sales
from tillroll.operators import reports, summaries, timeline


@pytest.fixture(scope="module")
def sales(spark):
    return golden_sales(spark)


def test_customer_day_summary(sales):
    got = {
        (r.customer_id, str(r.sale_date)): (r.units, r.spend, r.purchases, r.avg_basket, r.min_amount, r.max_amount, r.products, r.is_loyal, r.spend_tier)
        for r in summaries.customer_day_summary(sales).collect()
    }
    assert got == {
        (1, "2024-03-01"): (2, D("500.00"), 2, D("250.00"), D("250.00"), D("250.00"), 1, True, "Premium"),
        (1, "2024-03-02"): (1, D("499.99"), 1, D("499.99"), D("499.99"), D("499.99"), 1, False, "Standard"),
        (2, "2024-03-01"): (2, D("100.00"), 1, D("100.00"), D("100.00"), D("100.00"), 1, False, "Standard"),
        (3, "2024-03-02"): (2, D("100.00"), 1, D("100.00"), D("100.00"), D("100.00"), 1, False, "Standard"),
        (3, "2024-03-01"): (3, D("99.99"), 1, D("99.99"), D("99.99"), D("99.99"), 1, False, "Economy"),
        (None, "2024-03-02"): (1, D("50.00"), 1, D("50.00"), D("50.00"), D("50.00"), 1, False, "Economy"),
        (4, "2024-03-01"): (2, D("2.01"), 2, D("1.01"), D("1.00"), D("1.01"), 2, True, "Economy"),
    }


def test_top_customer_days_order(sales):
    top = reports.top_customer_days(summaries.customer_day_summary(sales), k=5).collect()
    assert [(r["rank"], r.customer_id, str(r.sale_date)) for r in top] == [
        (1, 1, "2024-03-01"), (2, 1, "2024-03-02"), (3, 2, "2024-03-01"), (4, 3, "2024-03-02"), (5, 3, "2024-03-01"),
    ]


def test_country_and_segment(sales):
    country = {r.country: (r.transactions, r.revenue, r.avg_amount, r.units, r.customers) for r in summaries.country_summary(sales).collect()}
    assert country == {
        "FR": (5, D("1002.00"), D("200.40"), 5, 2),
        "UK": (2, D("199.99"), D("100.00"), 5, 1),
        "ES": (1, D("100.00"), D("100.00"), 2, 1),
        None: (1, D("50.00"), D("50.00"), 1, 0),
    }
    segment = {r.segment: (r.transactions, r.revenue, r.avg_amount, r.customers, r.countries) for r in summaries.segment_summary(sales).collect()}
    assert segment == {
        "consumer": (6, D("1102.00"), D("183.67"), 3, 2),
        "business": (2, D("199.99"), D("100.00"), 1, 1),
        None: (1, D("50.00"), D("50.00"), 0, 0),
    }


def test_loyalty_and_tiers(sales):
    days = summaries.customer_day_summary(sales)
    loyalty = {r.is_loyal: (r.customer_days, r.spend, round(r.mean_basket, 6)) for r in reports.loyalty_report(days).collect()}
    assert loyalty == {True: (2, D("502.01"), 125.505), False: (5, D("849.98"), 169.996)}
    tiers = [(r.spend_tier, r.customer_days, r.spend) for r in reports.tier_report(days).collect()]
    assert tiers == [("Standard", 3, D("699.99")), ("Premium", 1, D("500.00")), ("Economy", 3, D("152.00"))]


def test_overall_figures(sales):
    r = reports.overall_statistics(sales).first()
    assert (r.transactions, r.revenue, r.units, r.customers, r.countries) == (9, D("1351.99"), 13, 5, 4)
    assert abs(r.mean_amount - 1351.99 / 9) < 1e-9


def test_country_headline_and_products(sales):
    head = reports.country_headline(reports.country_revenue(sales)).first()
    assert (head.top_country, head.top_revenue, head.countries, head.total_revenue) == ("FR", D("1002.00"), 3, D("1301.99"))
    products = {r.product_name: (r.revenue, r.transactions) for r in reports.product_revenue(sales).collect()}
    assert products == {"desk": (D("500.00"), 2), "chair": (D("499.99"), 1), "lamp": (D("250.00"), 3), "atlas": (D("99.99"), 1), "clip": (D("1.01"), 1), "pen": (D("1.00"), 1)}
    units = [(r.product_name, r.units) for r in reports.top_products_by_units(sales).collect()]
    assert units[:3] == [("lamp", 5), ("atlas", 3), ("desk", 2)]
    categories = {r.category: (r.transactions, r.revenue) for r in reports.category_revenue(sales).collect()}
    assert categories == {"furniture": (6, D("1249.99")), "books": (1, D("99.99")), "office": (2, D("2.01"))}


def test_hourly_revenue_fills_gaps(sales):
    rows = timeline.hourly_revenue(sales).orderBy("hour").collect()
    assert len(rows) == 17
    assert sum(1 for r in rows if r.revenue == 0) == 11
    by_hour = {r.hour: r.revenue for r in rows}
    assert by_hour[dt.datetime(2024, 3, 1, 12)] == D("100.99")
    assert by_hour[dt.datetime(2024, 3, 2, 1)] == D("150.00")
    cumulative = timeline.cumulative_sales(sales).orderBy("hour").collect()
    assert cumulative[-1].cumulative_sales == 9


def test_kpis_on_empty_table(spark, sales):
    r = reports.kpis(sales.limit(0)).first()
    assert (r.total_records, r.customers, r.products, r.revenue, r.mean_amount) == (0, 0, 0, D("0.00"), 0.0)



def test_rounded_mean_is_exact_for_huge_groups(spark):
    from pyspark.sql import functions as F

    from tillroll.functions.money import rounded_mean

    # Sums and counts of very large groups whose mean in cents sits just below,
    # at, or just above a half cent.
    cases = []
    for n in (2_000_000_001, 3_000_000_000, 7):
        for mean_half_cents in (2_469_099, 2_469_100, 2_469_101):
            total_cents = (mean_half_cents * n) // 2 + (1 if mean_half_cents % 2 else -1)
            cases.append((D(total_cents) / 100, n))
    df = spark.createDataFrame(cases, "total decimal(28,2), n bigint")
    got = [r.m for r in df.select(rounded_mean(F.col("total"), F.col("n")).alias("m")).collect()]
    for (total, n), mean in zip(cases, got):
        cents = int(total * 100)
        assert mean == D((2 * cents + n) // (2 * n)) / 100, (total, n, mean)


def test_number_rows_matches_a_sort(spark):
    from pyspark.sql import functions as F

    from tillroll.operators.ranking import number_rows

    df = spark.range(0, 5000, numPartitions=7).select((F.col("id") * 7919 % 5000).alias("v"), (F.col("id") % 3).alias("g"))
    got = number_rows(df, [F.col("g").desc(), F.col("v").asc()]).collect()
    want = sorted(((r.g, r.v) for r in df.collect()), key=lambda t: (-t[0], t[1]))
    assert [(r.g, r.v) for r in sorted(got, key=lambda r: r["rank"])] == want
    assert sorted(r["rank"] for r in got) == list(range(1, 5001))


def test_hourly_revenue_bounds_define_the_range(sales):
    rows = timeline.hourly_revenue(sales, "2024-03-01T08:30:00Z", "2024-03-01T12:00:00Z").orderBy("hour").collect()
    assert [r.hour.hour for r in rows] == [8, 9, 10, 11, 12]
    assert [r.revenue for r in rows] == [D("0.00"), D("500.00"), D("100.00"), D("0.00"), D("100.99")]
    assert timeline.hourly_revenue(sales.limit(0)).count() == 0

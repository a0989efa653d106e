"""Products bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.sources.tables import staged


def products_bought_together(sales: DataFrame) -> DataFrame:
    """Pairs of products in one customer's basket of a day: number of baskets and lift.

    Lift is how much more often the two meet than if they were bought independently of each other.  Baskets are sets
    of product ids, so repeated rows and quantities change nothing; rows without customer, day or product are left
    out.  Each product of a basket is paired with the larger ids in it, and the pairs of a large basket are made by
    as many tasks as its products are spread over.
    """
    known = sales.select("customer_id", "sale_date", "product_id").dropna()
    baskets = known.groupBy("customer_id", "sale_date").agg(F.array_sort(F.collect_set("product_id")).alias("products"))
    baskets = staged(baskets, "baskets")
    total = baskets.count()
    held = baskets.select(F.explode("products").alias("product")).groupBy("product").agg(F.count(F.lit(1)).alias("held"))

    several = baskets.where(F.size("products") > 1).select("products", F.posexplode("products").alias("at", "product_a"))
    others = F.slice("products", F.col("at") + 2, F.size("products"))
    pairs = several.select("product_a", others.alias("others")).repartition(F.col("product_a"), F.hash("others"))
    pairs = pairs.select("product_a", F.explode("others").alias("product_b")).groupBy("product_a", "product_b")
    pairs = pairs.agg(F.count(F.lit(1)).alias("baskets"))
    pairs = pairs.join(held.toDF("product_a", "held_a"), "product_a").join(held.toDF("product_b", "held_b"), "product_b")
    lift = (F.col("baskets") * total).cast("double") / (F.col("held_a") * F.col("held_b")).cast("double")
    return pairs.select("product_a", "product_b", "baskets", lift.alias("lift"))

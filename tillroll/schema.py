"""Schemas of the sales data model.

The stored sales table has 13 columns: the 11 fields a sale message carries,
the time its ingest batch was written and the textual day key it is
partitioned by.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
MONEY_SUM = T.DecimalType(28, 2)

# Wire keys of a sale message, in message order, and the sales column each one fills.
WIRE_KEYS = [
    ("vente_id", "sale_id"),
    ("client_id", "customer_id"),
    ("produit_id", "product_id"),
    ("timestamp", "event_time"),
    ("quantite", "quantity"),
    ("montant", "amount"),
    ("client_nom", "customer_name"),
    ("produit_nom", "product_name"),
    ("categorie", "category"),
    ("pays", "country"),
    ("segment", "segment"),
]

# Types used to read each wire key; ids and quantity are 32-bit JSON integers.  The amount is read as text and
# cast afterwards, since the JSON reader would take "25,80" for 2580.
WIRE_SCHEMA = T.StructType(
    [
        T.StructField("vente_id", T.IntegerType()),
        T.StructField("client_id", T.IntegerType()),
        T.StructField("produit_id", T.IntegerType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("quantite", T.IntegerType()),
        T.StructField("montant", T.StringType()),
        T.StructField("client_nom", T.StringType()),
        T.StructField("produit_nom", T.StringType()),
        T.StructField("categorie", T.StringType()),
        T.StructField("pays", T.StringType()),
        T.StructField("segment", T.StringType()),
    ]
)

TEXT_COLUMNS = ["customer_name", "product_name", "category", "country", "segment"]

SALES_SCHEMA = T.StructType(
    [
        T.StructField("sale_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("amount", MONEY),
    ]
    + [T.StructField(c, T.StringType()) for c in TEXT_COLUMNS]
    + [
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("sale_date", T.DateType()),
    ]
)
SALES_COLUMNS = [f.name for f in SALES_SCHEMA.fields]
WIRE_COLUMNS = SALES_COLUMNS[:11]

# One record of the sale topic: where it sits, when it arrived, and its bytes.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("payload", T.BinaryType()),
    ]
)

CHECKOUT_SCHEMA = T.StructType(
    [
        T.StructField("sale_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("event_time", T.TimestampNTZType()),
        T.StructField("quantity", T.IntegerType()),
    ]
)

CUSTOMER_DAY_KEYS = ["customer_id", "customer_name", "country", "segment", "sale_date"]

CUSTOMER_DAY_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("segment", T.StringType()),
        T.StructField("sale_date", T.DateType()),
        T.StructField("units", T.LongType()),
        T.StructField("spend", MONEY_SUM),
        T.StructField("purchases", T.LongType()),
        T.StructField("avg_basket", MONEY),
        T.StructField("min_amount", MONEY),
        T.StructField("max_amount", MONEY),
        T.StructField("products", T.LongType()),
        T.StructField("is_loyal", T.BooleanType()),
        T.StructField("spend_tier", T.StringType()),
    ]
)
CUSTOMER_DAY_COLUMNS = [f.name for f in CUSTOMER_DAY_SCHEMA.fields]

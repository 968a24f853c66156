"""Declared schemas of the shop tables and of the derived feature tables."""

from pyspark.sql import types as T

CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("signup_date", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("marketing_opt_in", T.BooleanType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("unit_price", T.DecimalType(10, 2)),
    T.StructField("active", T.BooleanType()),
])

ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("order_date", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
    T.StructField("order_total", T.DecimalType(12, 2)),
])

ORDER_ITEMS = T.StructType([
    T.StructField("order_item_id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", T.DecimalType(10, 2)),
])

SCORE_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("sent_at", T.TimestampNTZType()),
    T.StructField("source", T.StringType()),
    T.StructField("payload", T.StringType()),
])

# Shop table name -> (schema, primary key).
SHOP_TABLES = {
    "customers": (CUSTOMERS, "customer_id"),
    "products": (PRODUCTS, "product_id"),
    "customer_orders": (ORDERS, "order_id"),
    "order_items": (ORDER_ITEMS, "order_item_id"),
}

# The typed form of customers: signup_date is a calendar date.
TYPED_CUSTOMERS = T.StructType([
    f if f.name != "signup_date" else T.StructField("signup_date", T.DateType())
    for f in CUSTOMERS.fields
])

CUSTOMER_FEATURES = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("country", T.StringType()),
    T.StructField("signup_date", T.DateType()),
    T.StructField("marketing_opt_in", T.BooleanType()),
    T.StructField("total_orders", T.LongType()),
    T.StructField("avg_order_value", T.DoubleType()),
    T.StructField("days_since_last_order", T.IntegerType()),
    T.StructField("churned", T.IntegerType()),
])

# The model inputs, in the order used when a model carries no feature list.
MODEL_FEATURES = ["total_orders", "country_encoded", "signup_year", "signup_month",
                  "marketing_opt_in"]

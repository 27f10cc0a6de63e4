"""Document schema, warehouse table schemas and the limits the warehouse enforces."""

from __future__ import annotations

from pyspark.sql import types as T

STORE = T.StructType([
    T.StructField("store_code", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("region", T.StringType()),
])

PERSONAL_INFO = T.StructType([
    T.StructField("full_name", T.StringType()),
    T.StructField("email", T.StringType()),
])

CUSTOMER = T.StructType([
    T.StructField("customer_code", T.StringType()),
    T.StructField("personal_info", PERSONAL_INFO),
    T.StructField("loyalty_member", T.BooleanType()),
])

LINE_ITEM = T.StructType([
    T.StructField("product_code", T.StringType()),
    T.StructField("sku", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("unit_price", T.DoubleType()),
    T.StructField("quantity", T.LongType()),
])

PAYMENT = T.StructType([
    T.StructField("method", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("tax", T.DoubleType()),
])

# One transaction document as it lands in a JSON-array file.
DOCUMENT = T.StructType([
    T.StructField("transaction_code", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("store", STORE),
    T.StructField("customer", CUSTOMER),
    T.StructField("line_items", T.ArrayType(LINE_ITEM)),
    T.StructField("payment", PAYMENT),
])

DOCUMENT_FIELDS = [f.name for f in DOCUMENT.fields]

# A landed document with its arrival position: file, then position in the file.
LANDED_DOCUMENT = T.StructType(
    [T.StructField("src_file", T.StringType()), T.StructField("rec_pos", T.IntegerType())]
    + list(DOCUMENT.fields)
)

STORES = T.StructType([
    T.StructField("store_id", T.LongType()),
    T.StructField("store_code", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("region", T.StringType()),
])

CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("customer_code", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("loyalty_member", T.BooleanType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_code", T.StringType()),
    T.StructField("sku", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("price", T.DecimalType(8, 2)),
])

TRANSACTIONS = T.StructType([
    T.StructField("transaction_id", T.LongType()),
    T.StructField("transaction_code", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("store_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("payment_method", T.StringType()),
    T.StructField("total_amount", T.DecimalType(10, 2)),
    T.StructField("tax", T.DecimalType(6, 2)),
])

TRANSACTION_ITEMS = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("transaction_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
])

FILE_LEDGER = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("modified_at", T.TimestampNTZType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

# Warehouse tables in load order: dimensions first, then facts.
TABLE_SCHEMAS = {
    "stores": STORES,
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "transactions": TRANSACTIONS,
    "transaction_items": TRANSACTION_ITEMS,
}
TABLE_NAMES = list(TABLE_SCHEMAS)
DIMENSIONS = ("stores", "customers", "products")
FACTS = ("transactions", "transaction_items")

# Surrogate key and natural key of each table.
SURROGATE_KEY = {
    "stores": "store_id",
    "customers": "customer_id",
    "products": "product_id",
    "transactions": "transaction_id",
    "transaction_items": "item_id",
}
NATURAL_KEY = {
    "stores": "store_code",
    "customers": "customer_code",
    "products": "product_code",
    "transactions": "transaction_code",
}

# Allowed members of the two enumerated columns, in their declared spelling.
PAYMENT_METHODS = ("Credit Card", "Cash", "PayPal")
REGIONS = ("North", "South", "East", "West")

# Longest text each warehouse column accepts, in Unicode characters.
CODE_LENGTH = 20
LOCATION_LENGTH = 50
NAME_LENGTH = 50
EMAIL_LENGTH = 100
SKU_LENGTH = 50
CATEGORY_LENGTH = 50

# Bounds of the decimal columns: price decimal(8,2), total decimal(10,2), tax decimal(6,2).
PRICE_LIMIT = 1_000_000
TOTAL_MAX = "99999999.99"
TAX_MAX = "9999.99"

SALES_TAX_RATE = "0.08"

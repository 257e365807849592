"""Constants shared by the pipeline: thresholds, target definition and text rules."""

from __future__ import annotations

PIPELINE_VERSION = "1.0.0"

# Value segments: the first rule that matches wins.
VIP_MIN_ORDERS = 3
VIP_MIN_REVENUE = 500
LOYAL_MIN_ORDERS = 2
LOYAL_MIN_REVENUE = 200
NO_ORDER_SEGMENT = "NO_ORDER"
SEGMENTS = ("VIP", "LOYAL", "NEW", NO_ORDER_SEGMENT)

# The only order status that counts as delivered (exact, case-sensitive text).
DELIVERED_STATUS = "delivered"

# The order states a well-formed export uses.
KNOWN_ORDER_STATUSES = (
    "delivered", "shipped", "cancelled", "unavailable",
    "invoiced", "processing", "approved", "created",
)

# Unicode White_Space characters plus the four information separators U+001C..U+001F,
# i.e. exactly the characters Python's str.isspace() accepts.
WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d"
    "\u001c\u001d\u001e\u001f"
    "\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Field texts that the CSV reader treats as missing, besides the empty field
# (the missing-value markers of the pandas CSV reader).
CSV_NA_VALUES = (
    "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null", "None",
    "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# Target table: name, and the maximum character length of each text column.
DIM_TABLE = "dim_customers"
DIM_REJECTS_TABLE = "dim_customers_rejects"
FACTS_TABLE = "fact_orders"
#: Facts that found no customer in the dimension at the last load.
FACTS_ALONE_TABLE = "fact_orders_without_customer"
DEMAND_TABLE = "demand_forecast"
#: The orders taken up from export files.
RAW_ORDERS_TABLE = "raw_orders"
KEY_LENGTH = 16
TEXT_LIMITS = {
    "customer_key": 16,
    "customer_city": 100,
    "customer_state": 2,
    "zip_code": 10,
    "customer_segment": 20,
    "etl_pipeline_ver": 20,
}

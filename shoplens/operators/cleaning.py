"""Customer record cleaning and per-key first-record selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.text import clean_city, clean_state
from shoplens.sources.tables import ORDER_COLUMN

CUSTOMER_COLUMNS = ["customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state"]


def clean_locations(customers: DataFrame) -> DataFrame:
    """City title-cased and state upper-cased, both stripped of outer white space.
    Every row is kept; the other columns pass through."""
    return customers.withColumns({
        "customer_city": clean_city("customer_city"),
        "customer_state": clean_state("customer_state"),
    })


def keep_first(df: DataFrame, key: str, order_col: str = ORDER_COLUMN) -> DataFrame:
    """One row per distinct ``key`` (null included): the row that comes first by
    ``order_col``. The order column is dropped from the result.

    ``row_number() == 1`` lets Spark insert a partial per-key limit before the
    shuffle, so even a key that holds a large share of the rows sends at most one
    row per input task across the network.
    """
    w = Window.partitionBy(key).orderBy(F.col(order_col))
    return (
        df.withColumn("_first", F.row_number().over(w))
        .where(F.col("_first") == 1)
        .drop("_first", order_col)
    )


def dedup_customers(customers: DataFrame) -> DataFrame:
    """The first record of each person (customer_unique_id) in stored order, uncleaned."""
    return keep_first(customers, "customer_unique_id")


def account_locations(customers: DataFrame) -> DataFrame:
    """One cleaned location per account (customer_id) from the account's first record."""
    return clean_locations(keep_first(customers, "customer_id"))

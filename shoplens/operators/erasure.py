"""Erasing persons from the raw records.

A person is named by ``customer_unique_id``. Their records go; their orders stay for the accounts, without the
account id that led to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def orphaned_accounts(customers: DataFrame, persons: DataFrame) -> DataFrame:
    """The accounts (customer_id) that only records of the listed ``persons`` (customer_unique_id) hold."""
    listed = persons.select("customer_unique_id", F.lit(True).alias("_listed")).distinct()
    marked = customers.join(listed, "customer_unique_id", "left")
    return marked.groupBy("customer_id").agg(F.every(F.col("_listed").isNotNull()).alias("_all")).where("_all").select("customer_id")


def without_persons(customers: DataFrame, persons: DataFrame) -> DataFrame:
    """The customer records of everybody else."""
    return customers.join(persons.select("customer_unique_id").distinct(), "customer_unique_id", "left_anti").select(*customers.columns)


def without_accounts(orders: DataFrame, accounts: DataFrame) -> DataFrame:
    """All order rows, with no customer_id where it is one of ``accounts``; ``blanked`` tells which."""
    marked = orders.join(accounts.select("customer_id", F.lit(True).alias("_gone")), "customer_id", "left")
    gone = F.col("_gone").isNotNull()
    kept = [F.when(~gone, F.col("customer_id")).alias("customer_id") if c == "customer_id" else F.col(c) for c in orders.columns]
    return marked.select(*kept, gone.alias("blanked"))

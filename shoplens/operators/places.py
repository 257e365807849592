"""One standard spelling per city."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shoplens.config import WHITESPACE
from shoplens.functions.text import strip_whitespace


@F.pandas_udf(StringType())
def _without_marks(names: pd.Series) -> pd.Series:
    """Lower-case names without accents; Spark has no built-in that decomposes characters."""
    return names.map(lambda name: "".join(c for c in unicodedata.normalize("NFD", name) if unicodedata.category(c) != "Mn").lower())


def standard_cities(locations: DataFrame) -> DataFrame:
    """For each state and spelling of a city, the spelling that most accounts of the same place use, and its own accounts.

    ``locations`` has one cleaned location per account. Spellings mean the same place when they are of one state and differ
    only in case, accents and white space. Of equally common spellings, the first in byte order is the standard.
    Only distinct spellings are folded, however many accounts there are.
    """
    named = locations.where(F.col("customer_city") != "")
    spellings = named.groupBy("customer_state", "customer_city").agg(F.count(F.lit(1)).alias("accounts"))
    one_space = F.regexp_replace(_without_marks("customer_city"), f"[{WHITESPACE}]+", " ")
    place = Window.partitionBy("customer_state", strip_whitespace(one_space)).orderBy(F.desc("accounts"), "customer_city")
    return spellings.select("customer_state", "customer_city", F.first("customer_city").over(place).alias("standard_city"), "accounts")

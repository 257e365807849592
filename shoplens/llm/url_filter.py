"""Judge URLs by host rules and by a list of blocked URLs, in built-in expressions only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.bloom import free_prefix, possible_members

Rule = tuple[str, str, str]


def url_host(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty without ``://``."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """After the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest of ``rules`` (verdict, host, path) that fits, as a struct (rule, verdict), or null.

    A rule fits its host and all subdomains, where the URL's path starts with the rule's.
    """
    fits = F.lit(None)
    for verdict, rule_host, rule_path in sorted(rules, key=lambda rule: len(rule[1] + rule[2])):
        on_host = (host == rule_host) | host.endswith("." + rule_host)
        found = F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))
        fits = F.when(on_host & path.startswith(rule_path), found).otherwise(fits)
    return fits


def judge_urls(pages: DataFrame, listed: DataFrame, rules: Sequence[Rule], url: str = "url") -> DataFrame:
    """``pages`` with the columns host, path, rule and verdict (``allow`` or ``block``).

    The longest fitting rule decides. Where none fits, a page is blocked if its canonical URL
    (host and path) is in ``listed``, a DataFrame with the column ``canonical``. The blocked
    Bloom filter of the list is small enough to send to every task, and passes only possible
    hits on to the exact join, which removes its false positives. So the pages off the list
    are never shuffled.

    A null URL, or one without ``://``, has an empty host and path, fits no rule and is allowed.
    Null and repeated list entries change nothing. Every page row is kept, repeated ones too.
    Columns of ``pages`` named like a result column are replaced.
    """
    results, own = ("host", "path", "rule", "verdict"), free_prefix(pages)
    kept = [F.col(f"`{name}`") for name in pages.columns if name not in results]
    rule, link, known, possible = (f"{own}{name}" for name in ("rule", "url", "listed", "possible"))
    parts = pages.select(*kept, url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    ruled = parts.withColumn(rule, matching_rule(F.col("host"), F.col("path"), rules))
    ruled = ruled.withColumn(link, F.when(F.col(rule).isNull() & (F.col("host") != ""), F.concat("host", "path")))
    tested = possible_members(ruled, F.col(link), listed.select("canonical"), possible)
    exact = listed.select(F.col("canonical").alias(link)).distinct().withColumn(known, F.lit(True))
    hits = tested.filter(F.col(possible)).join(exact, link, "left")
    others = tested.filter(~F.col(possible)).withColumn(known, F.lit(None).cast("boolean"))
    return hits.unionByName(others).select(
        *kept,
        "host",
        "path",
        F.col(f"{rule}.rule").alias("rule"),
        F.coalesce(f"{rule}.verdict", F.when(F.col(known), "block").otherwise("allow")).alias("verdict"),
    )

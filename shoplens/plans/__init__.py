"""Query plans over a source folder that holds shop_customers, shop_orders and
shop_payments. Each public function takes ``(spark, source_dir)`` and returns a
lazy DataFrame. Where a plain SQL statement states a query's result, it lies in
``sql/<query>.sql``; ``{{other}}`` inside it stands for the statement of another
query, used as a subquery."""

from __future__ import annotations

import re
from importlib import resources

_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def reference_sql(name: str) -> str:
    """The reference SQL that states a query's result over the three input tables."""
    text = resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()
    return _INCLUDE.sub(lambda m: "(" + reference_sql(m.group(1)) + ")", text)


def reference_sql_names() -> list[str]:
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))

"""Headed CSV inputs with declared types.

Headers are normalised (lower case, each space to an underscore) before columns are
matched by name, so each file may order and spell its headers in its own way. Fields that
are empty or one of the usual missing-value markers become null; other text keeps
its white space, case and leading zeros. Timestamps that do not parse fail the
query and name the value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType, StructType, TimestampNTZType

from shoplens.config import CSV_NA_VALUES
from shoplens.functions.temporal import parse_timestamp_text
from shoplens.schemas import INPUTS
from shoplens.sources.tables import ORDER_COLUMN

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "multiLine": "true",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # Keep every field as text; missing values are decided below, not by the reader.
    "nullValue": "\u0000\u0000null-marker\u0000\u0000",
    "emptyValue": "",
    "mode": "FAILFAST",
}


def normalized_names(headers: Sequence[str]) -> list[str]:
    """Lower-case each header and turn each space into ``_``; nothing else. Headers
    that collide afterwards are an error."""
    names = [h.lower().replace(" ", "_") for h in headers]
    seen: dict[str, str] = {}
    for original, name in zip(headers, names):
        if name in seen:
            raise ValueError(f"headers {seen[name]!r} and {original!r} both normalise to {name!r}")
        seen[name] = original
    return names


def normalize_column_names(df: DataFrame) -> DataFrame:
    """``df`` with its column names normalised as by ``normalized_names``."""
    return df.toDF(*normalized_names(df.columns))


def _file_headers(raw: DataFrame) -> tuple[list[str], list[tuple]]:
    """The normalised names of the first file's columns, and for each file its header as written (null
    without one) and where it holds those columns.

    A folder written as parts may repeat the header in every part or hold it in its first part only, so a
    file that does not begin with the known names continues the one before it in its folder.
    """
    begins = raw.groupBy("_file").agg(F.min_by("_values", "_seq").alias("_first")).orderBy("_file").collect()
    if not begins:
        raise ValueError("no header in the CSV input")
    known = normalized_names([h or "" for h in begins[0]["_first"]])
    found, folder, places = [], None, None
    for file, first in begins:
        names = [(h or "").lower().replace(" ", "_") for h in first]
        headed = sorted(names) == sorted(known)
        if headed:
            folder, places = file.rpartition("/")[0], [names.index(name) for name in known]
        elif file.rpartition("/")[0] != folder:
            raise ValueError(f"{file} has no header with the columns {known}")
        found.append((file, first if headed else None, places))
    return known, found


def _headed_records(spark: SparkSession, paths: list[str]) -> DataFrame:
    """All records of the files as text under their normalised header names, with ``_file`` and
    ``_seq`` giving file order and ``_name`` the file's name without its folder.

    Each value stands under the name that its own file's header gives it. Records that repeat their
    file's header are left out. There is one header per file, as many as in the driver's own file
    listing, so they are broadcast.
    """
    body = spark.read.options(**CSV_OPTIONS).option("header", "false").csv(paths)
    raw = body.select(
        F.array(*body.columns).alias("_values"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_name").alias("_name"),
        F.monotonically_increasing_id().alias("_seq"),
    )
    names, headers = _file_headers(raw)
    by_file = spark.createDataFrame(headers, "_file string, _header array<string>, _places array<int>")
    data = raw.join(F.broadcast(by_file), "_file").where(~F.col("_values").eqNullSafe(F.col("_header")))
    return data.select(*[F.get("_values", F.col("_places")[k]).alias(n) for k, n in enumerate(names)], "_file", "_name", "_seq")


def _missing_to_null(c):
    return F.when(c.isNull() | (c == "") | c.isin(*CSV_NA_VALUES), F.lit(None).cast("string")).otherwise(c)


def read_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: StructType | None = None,
    with_order: bool = False,
    file_column: str | None = None,
) -> DataFrame:
    """Read headed CSV text from files, folders or path patterns; a path or pattern that matches nothing is an error.

    Columns are matched by each file's own header. Without ``schema`` every column is text, under its normalised
    header and with missing values as they are written. ``file_column`` names a column for the name of each row's file.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    raw = _headed_records(spark, paths)
    if schema is None:
        return raw.drop("_file", "_name", "_seq")
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"CSV input lacks columns {missing}")
    cols = []
    for f in schema.fields:
        text = _missing_to_null(F.col(f.name))
        if isinstance(f.dataType, TimestampNTZType):
            value = parse_timestamp_text(text, f.name)
        elif isinstance(f.dataType, StringType):
            value = text
        else:
            value = F.when(text.isNull(), F.lit(None)).otherwise(
                F.coalesce(
                    text.try_cast(f.dataType),
                    F.raise_error(F.concat(F.lit(f"unparseable value in {f.name}: "), text)),
                )
            ).cast(f.dataType)
        cols.append(value.alias(f.name))
    if file_column:
        cols.append(F.col("_name").alias(file_column))
    if with_order:
        # Multi-line CSV files are read whole, one after another within a task, so the
        # file and the id that grows within a task together follow file order.
        cols.append(
            F.struct(
                F.lit(0).alias("path_pos"),
                F.col("_file").alias("file"),
                F.col("_seq").alias("row"),
            ).alias(ORDER_COLUMN)
        )
    return raw.select(*cols)


#: Column types in the order in which they are tried, with the texts that fit each.
INFERRED_TYPES = (
    (BooleanType(), r"\A(True|TRUE|true|False|FALSE|false)\z"),
    (LongType(), r"\A[+-]?[0-9]+\z"),
    (DoubleType(), r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"),
)


def infer_csv_types(
    spark: SparkSession, paths: str | Sequence[str], times: Sequence[str] = ()
) -> tuple[StructType, dict[str, int]]:
    """The type of each column of headed CSV text and its number of missing values.

    A type is the first of boolean, bigint and double that all of a column's values fit, else string. One aggregate
    over all values finds it, so neither their order nor the files they stand in matter. A column without
    values is a string. The columns in ``times`` are timestamps, whatever they hold.
    """
    raw = read_csv(spark, paths)
    checks = []
    for name in raw.columns:
        text = _missing_to_null(F.col(f"`{name}`"))
        fits = [F.every(F.when(text.isNotNull(), text.rlike(pattern) & text.try_cast(kind).isNotNull())) for kind, pattern in INFERRED_TYPES]
        checks.append(F.struct(F.count_if(text.isNull()).alias("missing"), F.array(*fits).alias("fits")).alias(name))
    schema, missing = StructType(), {}
    for name, found in raw.agg(*checks).first().asDict().items():
        fitting = [kind for (kind, _), fits in zip(INFERRED_TYPES, found["fits"]) if fits]
        schema.add(name, TimestampNTZType() if name in times else (fitting or [StringType()])[0])
        missing[name] = found["missing"]
    return schema, missing


def read_csv_input(
    spark: SparkSession, path: str, logical: str, with_order: bool = False, file_column: str | None = None
) -> DataFrame:
    """Read one raw input from CSV with its declared types."""
    _, schema = INPUTS[logical]
    return read_csv(spark, path, schema, with_order, file_column)


def read_csv_inputs(spark: SparkSession, paths: dict[str, str]) -> dict[str, DataFrame]:
    """Read the three inputs from CSV; ``paths`` maps logical names to files, folders or globs."""
    return {
        name: read_csv_input(spark, paths[name], name, with_order=(name == "customers"))
        for name in ("customers", "orders", "payments")
    }

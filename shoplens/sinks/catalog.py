"""Loading the customer dimension into a catalog table.

The target ``dim_customers`` is a Parquet table with the 13-column definition
(text lengths enforced by Spark on write, zero defaults for the counters). A full
refresh runs in four steps:

1. the dimension is computed once and staged as Parquet in the shared checkpoint
   folder, under a path unique to the run (this cuts lineage, and a stopped run's
   staged files are never read by a later run);
2. the staged rows are checked against the target definition. Keys on more than one
   row are found from the staged key column alone. The fitting rows are written to a
   new folder of their own;
3. rows that break a rule go to ``dim_customers_rejects`` with the rule, and the table
   is then switched to its new folder, so a reader or a failed write never meets a
   half-written table;
4. the staged folder of this run is removed, and the rows' former folder if this
   process made it. Folders that other runs made are left to the warehouse's upkeep.

Parquet tables have no row-level update. The merge therefore recomputes the rows of
the persons a batch touches and writes them to a new folder with the untouched rows;
with a table format that supports ``MERGE INTO`` the same update set would be merged
in place.
"""

from __future__ import annotations

import datetime as _dt
import logging
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shoplens.config import DIM_REJECTS_TABLE, DIM_TABLE
from shoplens.operators import reports
from shoplens.operators.dimension import customer_dimension, utc_now_text
from shoplens.operators.quality import VIOLATIONS, flag_violations, shared_keys
from shoplens.schemas import DIMENSION, DIMENSION_COLUMNS, DIMENSION_DDL
from shoplens.session import scratch_path

log = logging.getLogger(__name__)


@dataclass
class LoadReport:
    """What a load did: rows written to the target and rows set aside."""

    table: str
    rows_written: int
    rows_rejected: int = 0
    run_time: str | None = None
    details: dict = field(default_factory=dict)


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


#: Version folders that this process made and may delete again.
_OWN_VERSIONS: set[str] = set()


def _new_version(spark: SparkSession, table: str) -> str:
    """A new, empty folder for one version of ``table``'s rows, under the table's own database."""
    *database, name = table.replace("`", "").split(".")
    location = spark.catalog.getDatabase(".".join(database) or spark.catalog.currentDatabase()).locationUri
    path = f"{location.rstrip('/')}/{name.lower()}-{uuid.uuid4().hex}"
    hadoop_path, fs = _fs_path(spark, path)
    fs.mkdirs(hadoop_path)
    _OWN_VERSIONS.add(path)
    return path


def _location(spark: SparkSession, table: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").collect()
    return rows[0]["data_type"]


def _switch(spark: SparkSession, table: str, path: str) -> None:
    """Let ``table`` read ``path``, then delete the folder it read before if this process made it."""
    before = _location(spark, table)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
    spark.catalog.refreshTable(table)
    _drop_own_version(spark, before)


def _drop_own_version(spark: SparkSession, path: str) -> None:
    """Delete a version's folder if this process made it."""
    for own in [own for own in _OWN_VERSIONS if own.split(":")[-1] == path.split(":")[-1]]:
        drop_staged(spark, own)
        _OWN_VERSIONS.remove(own)


def create_dimension_table(spark: SparkSession, table: str = DIM_TABLE) -> None:
    """Create the target with the 13-column definition, in a new folder, unless it
    exists; an existing table keeps its definition. Folders left by a catalog that
    has lost the table are not touched."""
    if not spark.catalog.tableExists(table):
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({DIMENSION_DDL}) USING parquet LOCATION '{_new_version(spark, table)}'")


def replace_table(spark: SparkSession, df: DataFrame, table: str) -> int:
    """Replace the rows of ``table`` with ``df``, creating the table from ``df``'s
    schema when absent. Returns the rows written.

    The rows are written to a new folder first. If that fails, the table still has its old rows.
    Text lengths are not checked here; ``df`` must fit the table's definition.
    """
    exists = spark.catalog.tableExists(table)
    path, written = _write_version(spark, df, table)
    if exists:
        _switch(spark, table, path)
    else:
        spark.catalog.createTable(table, path=path, source="parquet", schema=df.schema)
    return written


def _write_version(spark: SparkSession, df: DataFrame, table: str) -> tuple[str, int]:
    """Write ``df`` to a new folder, with the columns of ``table`` if that exists. Returns the folder and its number of rows."""
    if spark.catalog.tableExists(table):
        aligned = _by_table_names(spark, df, table)
        df = aligned.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in spark.table(table).schema])
    path = _new_version(spark, table)
    counted = Observation(f"rows_written_{uuid.uuid4().hex}")
    df.observe(counted, F.count(F.lit(1)).alias("rows")).write.mode("append").parquet(path)
    return path, int(counted.get["rows"])


def truncate_table(spark: SparkSession, table: str = DIM_TABLE) -> bool:
    """Empty ``table`` and keep its definition. An absent table is left absent and
    is not an error. Returns whether the table existed."""
    if not spark.catalog.tableExists(table):
        return False
    _switch(spark, table, _new_version(spark, table))
    return True


def _by_table_names(spark: SparkSession, df: DataFrame, table: str) -> DataFrame:
    """``df``'s columns matched to the table's by name without regard to case, in the
    table's order. A missing or ambiguous column is an error."""
    given: dict[str, str] = {}
    for name in df.columns:
        low = name.lower()
        if low in given:
            raise ValueError(f"columns {given[low]!r} and {name!r} differ only in case")
        given[low] = name
    target = spark.table(table).columns
    missing = [c for c in target if c.lower() not in given]
    extra = sorted(set(given) - {c.lower() for c in target})
    if missing or extra:
        raise ValueError(f"cannot load into {table}: missing columns {missing}, unknown columns {extra}")
    return df.select(*[F.col(f"`{given[c.lower()]}`").alias(c) for c in target])


def bulk_append(spark: SparkSession, df: DataFrame, table: str = DIM_TABLE) -> int:
    """Append ``df`` to an existing table, matching column names without regard to
    case. Returns the rows written; any failure (unknown column, a value that breaks
    the definition, a storage error) raises."""
    if not spark.catalog.tableExists(table):
        raise ValueError(f"table {table} does not exist")
    counted = Observation(f"rows_written_{uuid.uuid4().hex}")
    _by_table_names(spark, df, table).observe(counted, F.count(F.lit(1)).alias("rows")).write.insertInto(table)
    written = int(counted.get["rows"])
    log.info("appended %d rows to %s", written, table)
    return written


def append_with_defaults(spark: SparkSession, df: DataFrame, table: str = DIM_TABLE) -> int:
    """Append rows that hold only some of the table's columns; the others take their defaults from the table's
    definition (null without one). Returns the rows written. A column that the table lacks is an error."""
    unknown = sorted({c.lower() for c in df.columns} - {c.lower() for c in spark.table(table).columns})
    if unknown:
        raise ValueError(f"cannot load into {table}: unknown columns {unknown}")
    # Staged, since the rows may come from the table itself.
    staged, path = stage(spark, df, f"{table}-append")
    try:
        columns = ", ".join(f"`{c}`" for c in df.columns)
        spark.sql(f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {{rows}}", rows=staged)
        written = staged.count()
    finally:
        drop_staged(spark, path)
    log.info("appended %d rows with defaults to %s", written, table)
    return written


def earlier_versions(spark: SparkSession, table: str) -> list[str]:
    """The folders beside the table's own that hold former versions of its rows."""
    current, fs = _fs_path(spark, _location(spark, table))
    name = table.replace("`", "").split(".")[-1].lower()
    found = fs.globStatus(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(current.getParent(), f"{name}-" + "[0-9a-f]" * 32))
    return [str(one.getPath()) for one in found if one.getPath().getName() != current.getName()]


def delete_keys(spark: SparkSession, keys: DataFrame, table: str, key: str = "customer_key") -> tuple[int, int]:
    """Delete the rows of ``table`` whose ``key`` is in ``keys`` (one column), and return its row counts before and after.

    The other rows move to a new version of the table. Of the former versions, this process deletes those that it made. Any
    others may still hold the deleted rows; the log names them, and ``earlier_versions`` lists them.
    """
    rows = spark.table(table)
    before = rows.count()
    written = replace_table(spark, rows.join(keys.select(F.col(keys.columns[0]).alias(key)), key, "left_anti").select(*rows.columns), table)
    for version in earlier_versions(spark, table):
        _drop_own_version(spark, version)
    if left := earlier_versions(spark, table):
        log.warning("former versions of %s, made by other runs, still have to be deleted: %s", table, left)
    return before, written


def drop_staged(spark: SparkSession, path: str) -> None:
    """Remove a folder this module staged in the same run."""
    hadoop_path, fs = _fs_path(spark, path)
    fs.delete(hadoop_path, True)


def stage(spark: SparkSession, df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """Compute ``df`` once into a fresh folder under the shared checkpoint folder and
    return the staged rows with the folder's path."""
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path), path


def plain_dimension(rows: DataFrame) -> DataFrame:
    """The 13 columns with their plain types. Rows read from the target carry its
    length limits as column metadata; the casts drop them, so rows that break a
    limit can still be staged and set aside."""
    return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in DIMENSION.fields])


@contextmanager
def staged_copy(spark: SparkSession, rows: DataFrame, name: str) -> Iterator[DataFrame]:
    """``rows``, computed once into a staged copy that lasts as long as the block."""
    staged, path = stage(spark, rows, name)
    try:
        yield staged
    finally:
        drop_staged(spark, path)


@contextmanager
def flagged_copy(spark: SparkSession, rows: DataFrame, name: str) -> Iterator[DataFrame]:
    """A staged copy of dimension rows, each with the rules it breaks. It lasts as long as the block.

    The rows are computed once. The few keys that several rows share are staged as well, so that the copy need not
    be shuffled to mark them.
    """
    with staged_copy(spark, plain_dimension(rows), name) as staged, staged_copy(spark, shared_keys(staged), f"{name}-shared-keys") as shared:
        yield flag_violations(staged, shared)


def _load_validated(
    spark: SparkSession,
    parts: list[DataFrame],
    table: str,
    rejects_table: str,
    earlier_rejects: DataFrame | None = None,
    accept: Callable[[DataFrame], None] | None = None,
) -> tuple[int, int]:
    """Replace ``table``'s content with the fitting rows of ``parts``, whose rows carry the rules they break, and write the others,
    after any ``earlier_rejects``, to ``rejects_table``.
    ``accept`` sees the fitting rows before anything is replaced, and may raise an error to keep it all as it is.

    The rows that break a rule are counted while the fitting ones are written, so a part without any is read only once.
    """
    rows = reduce(DataFrame.unionByName, [part.withColumn("part", F.lit(i)) for i, part in enumerate(parts)])
    fits = F.size(VIOLATIONS) == 0
    if accept:
        accept(rows.where(fits).select(*DIMENSION_COLUMNS))
    counted = Observation(f"rejects_{uuid.uuid4().hex}")
    rows = rows.observe(counted, *[F.count_if((F.col("part") == i) & ~fits).alias(f"part_{i}") for i in range(len(parts))])
    version, written = _write_version(spark, rows.where(fits).select(*DIMENSION_COLUMNS), table)
    rejects = [
        part.where(~fits & F.lit(counted.get[f"part_{i}"] > 0))
        .select(*DIMENSION_COLUMNS, F.explode(VIOLATIONS).alias("_v"))
        .select(*DIMENSION_COLUMNS, "_v.rule", "_v.value_length")
        for i, part in enumerate(parts)
    ]
    rejected = replace_table(spark, reduce(DataFrame.unionByName, ([earlier_rejects] if earlier_rejects else []) + rejects), rejects_table)
    _switch(spark, table, version)
    return written, rejected


def full_refresh_load(
    spark: SparkSession,
    dimension: DataFrame,
    table: str = DIM_TABLE,
    rejects_table: str = DIM_REJECTS_TABLE,
    accept: Callable[[DataFrame], None] | None = None,
) -> LoadReport:
    """Replace the whole content of ``table`` with the fitting rows of ``dimension``.

    Creates the table when absent. Rows are validated on a staged copy before the
    target is touched; the rows that break the definition are written to
    ``rejects_table``. Any failure leaves the target as it was, and so does an error that ``accept`` raises on
    seeing the fitting rows. Returns the rows written and rejected.
    """
    create_dimension_table(spark, table)
    with flagged_copy(spark, dimension, f"{table}-staged") as staged:
        written, rejected = _load_validated(spark, [staged], table, rejects_table, accept=accept)
    log.info("refreshed %s: %d rows written, %d rejected", table, written, rejected)
    return LoadReport(table=table, rows_written=written, rows_rejected=rejected)


def refresh_dimension(
    spark: SparkSession,
    raw: dict[str, DataFrame],
    table: str = DIM_TABLE,
    rejects_table: str = DIM_REJECTS_TABLE,
    run_time: str | _dt.datetime | None = None,
    accept: Callable[[DataFrame], None] | None = None,
) -> LoadReport:
    """The whole job over already opened inputs: build the dimension stamped with one
    UTC time read now, fully replace ``table`` and report duplicates removed, table
    shapes and segment counts (small aggregates, gathered on the driver for the log)."""
    run_time = run_time or utc_now_text()
    dim = customer_dimension(raw["customers"], raw["orders"], raw["payments"], run_time=run_time)
    report = full_refresh_load(spark, dim, table, rejects_table, accept)
    loaded = spark.table(table)
    data = {k: v.drop("src_ord") if "src_ord" in v.columns else v for k, v in raw.items()}
    report.run_time = str(run_time)
    removed = reports.duplicates_removed(raw["customers"]).first().asDict()
    known = {"shop_customers": removed["rows_before"], table: report.rows_written}
    report.details = {
        "duplicates_removed": [removed],
        "table_shapes": [r.asDict() for r in reports.table_shapes({
            "shop_customers": data["customers"], "shop_orders": data["orders"],
            "shop_payments": data["payments"], table: loaded,
        }, known).collect()],
        "segment_counts": [r.asDict() for r in reports.segment_counts(loaded).collect()],
    }
    for name, rows in report.details.items():
        log.info("%s: %s", name, rows)
    return report


def upsert_dimension(
    spark: SparkSession,
    updates: DataFrame,
    table: str = DIM_TABLE,
    rejects_table: str = DIM_REJECTS_TABLE,
) -> LoadReport:
    """Merge ``updates`` into ``table`` by customer_key: matched keys take the new
    row, new keys are inserted, no existing row is deleted. Rejects of other keys stay. Repeating the same merge
    changes nothing but the load stamp.

    The updates are computed once into a staged copy, which several steps read. The other rows go from the table's old
    folder straight to its new one. A key is either updated or not, so both sides are checked apart.
    """
    create_dimension_table(spark, table)
    published = plain_dimension(spark.table(table))
    with (
        staged_copy(spark, plain_dimension(updates), f"{table}-updates") as fresh,
        staged_copy(spark, shared_keys(fresh), f"{table}-updates-shared-keys") as fresh_shared,
        staged_copy(spark, shared_keys(published), f"{table}-shared-keys") as published_shared,
    ):
        kept = published.join(fresh.select("customer_key"), "customer_key", "left_anti")
        parts = [flag_violations(kept, published_shared), flag_violations(fresh, fresh_shared)]
        rejects = None
        if spark.catalog.tableExists(rejects_table):
            rejects = spark.table(rejects_table).join(fresh.select("customer_key"), "customer_key", "left_anti")
        written, rejected = _load_validated(spark, parts, table, rejects_table, rejects)
    log.info("merged into %s: %d rows now, %d rejected", table, written, rejected)
    return LoadReport(table=table, rows_written=written, rows_rejected=rejected)

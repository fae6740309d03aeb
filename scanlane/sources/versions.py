"""Published store versions.

A version is a folder per changed table plus one manifest entry per table
naming where that table lives.  Tables a job did not change point at the
folder they were read from, so a job that changes one table writes only
that table.  The manifest rows of a version are appended in one write, after
every table of the version has been written; readers only see versions
listed there, so a stopped job leaves no half-visible version.  Writing the
same label again after it is complete does nothing, so reruns never double
rows, and a listed version is never overwritten while readers may use it.
Payments are partitioned by the UTC date of ``created_at``.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from scanlane.functions.keys import utc_date
from scanlane.schemas import LOG_TABLES, STORE_TABLES
from scanlane.sources.lake import at_once
from scanlane.sources.store import Store, table_path

PARTITION_COLUMN = {"payments": "created_date"}
#: Columns that are written if given, and never read back.
WRITE_ONLY = {"accounts": ("password_hash",)}
MANIFEST_SCHEMA = "label string, table_name string, location string, written boolean, rows bigint, published_at timestamp"


def stable_label(job: str, path: str) -> str:
    """Label of what a job keeps for a folder across runs, such as a stream's checkpoint."""
    return f"{job}-{hashlib.sha256(path.rstrip('/').encode()).hexdigest()[:16]}"


def version_label(spark: SparkSession, job: str, path: str, *parameters: str) -> str:
    """Label of a job's output for the store and log files that now lie under ``path``, and its parameters.

    Names, sizes and times of the files identify the data, so a replaced or added file
    gives a new output, and an unchanged folder the published one.  Only the listing is read, not the files;
    other tables in the folder don't count.
    """
    tables = ",".join([*STORE_TABLES, *LOG_TABLES])
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{path.rstrip('/')}/{{{tables}}}.parquet")
    one = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    listing = files.agg(F.count("*"), F.sum(one)).first()
    digest = hashlib.sha256("|".join([job, path.rstrip("/"), *map(str, listing), *parameters]).encode()).hexdigest()[:16]
    return f"{job}-{digest}"


def manifest(spark: SparkSession, root: str, label: str | None = None) -> DataFrame:
    """The published (label, table_name, location, ...) rows under ``root``, of one version if its ``label`` is given.

    Each version's rows have a folder of their own, so versions may be published at the same time, and reading one
    costs the same however many there are.
    """
    location = f"{root}/_manifest/{label}" if label else f"{root}/_manifest"
    try:
        return spark.read.schema(MANIFEST_SCHEMA).option("recursiveFileLookup", "true").json(location)
    except AnalysisException:
        return spark.createDataFrame([], MANIFEST_SCHEMA)


def is_published(spark: SparkSession, root: str, label: str) -> bool:
    return bool(manifest(spark, root, label).take(1))


def write_table(df: DataFrame, location: str, name: str) -> None:
    """Write one store table (overwriting an unpublished earlier attempt)."""
    extra = [c for c in WRITE_ONLY.get(name, ()) if c in df.columns]
    writer_df = df = df.select(*STORE_TABLES[name].fieldNames(), *extra)
    part = PARTITION_COLUMN.get(name)
    if part:
        # One file per date, or several where a date has many rows, instead of one per date and task.
        writer_df = df.withColumn(part, utc_date("created_at")).hint("rebalance", part)
        writer_df.write.mode("overwrite").partitionBy(part).parquet(location)
    else:
        writer_df.write.mode("overwrite").parquet(location)


def read_table_at(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read a published table; a location may list several folders (base plus appended rows).

    All folders are read by one scan, whatever partition layout each has:
    partition columns are not part of the store's tables.
    """
    if not location:
        return spark.createDataFrame([], STORE_TABLES[name])
    return spark.read.schema(STORE_TABLES[name]).option("recursiveFileLookup", "true").parquet(*location.split(","))


def merge_appended(spark: SparkSession, location: str, name: str, new: str, most: int = 16) -> str:
    """Keep the list of folders of an appended table short.

    When the last ``most`` folders after the table's base were merged equally often, they are written as one,
    whose name starts with ``new``.  So n appends leave about ``most`` * log(n) folders, and each row is
    copied log(n) times.  The merged folders stay for the versions that list them.
    """
    base, *folders = location.split(",")

    def merges(folder: str) -> int:
        return int(folder.rpartition("~")[2]) if "~" in folder else 0

    while len(folders) >= most and merges(folders[-most]) == merges(folders[-1]):
        merged = f"{new}~{merges(folders[-1]) + 1}"
        write_table(read_table_at(spark, ",".join(folders[-most:]), name), merged, name)
        folders[-most:] = [merged]
    return ",".join([base, *folders])


def locations(spark: SparkSession, root: str, label: str | None, snapshot: str) -> dict[str, str]:
    """Where each table of a version lies, or of the snapshot folder without a ``label``."""
    if label is None:
        return {name: table_path(snapshot, name) for name in STORE_TABLES}
    return {row["table_name"]: row["location"] for row in manifest(spark, root, label).collect()}


def publish(
    spark: SparkSession,
    root: str,
    label: str,
    changed: dict[str, DataFrame],
    unchanged: dict[str, str] | None = None,
    count_rows: bool = False,
    appended: dict[str, tuple[str, DataFrame]] | None = None,
) -> DataFrame:
    """Publish a version: write ``changed`` tables, reference ``unchanged`` ones.

    ``unchanged`` maps table names to existing locations.  ``appended`` maps
    a table to (existing location, new rows): only the new rows are written,
    and the version lists both folders, so appending to a large table never
    rewrites it.  With
    ``count_rows`` the manifest records how many rows each written table
    holds (one extra job per table); otherwise row counts stay null.
    Returns the manifest rows of the version (table_name, location, written,
    rows).
    """
    unchanged = unchanged or {}
    if not is_published(spark, root, label):
        def written(name: str, df: DataFrame, base: str | None = None) -> tuple:
            location = f"{root}/{label}/{name}"
            write_table(df, location, name)
            n = spark.read.parquet(location).count() if count_rows else None
            return label, name, f"{base},{location}" if base else location, True, n

        new = [(name, df) for name, df in changed.items()] + [(name, rows, base) for name, (base, rows) in (appended or {}).items()]
        rows = at_once(*[lambda table=table: written(*table) for table in new])
        rows += [(label, name, location, False, None) for name, location in unchanged.items()]
        now = dt.datetime.now(dt.timezone.utc)
        entries = spark.createDataFrame([(*r, now) for r in rows], MANIFEST_SCHEMA)
        entries.coalesce(1).write.mode("overwrite").json(f"{root}/_manifest/{label}")
    return manifest(spark, root, label).drop("label")


def publish_store(spark: SparkSession, store_path: str, root: str, label: str,
                  appended: dict[str, DataFrame] | None = None, **changed: DataFrame) -> DataFrame:
    """Publish the snapshot at ``store_path`` with ``changed`` tables replaced
    and ``appended`` rows added to their tables (only the new rows are written)."""
    appended = appended or {}
    unchanged = {
        name: table_path(store_path, name) for name in STORE_TABLES if name not in changed and name not in appended
    }
    extra = {name: (table_path(store_path, name), rows) for name, rows in appended.items()}
    return publish(spark, root, label, changed, unchanged, appended=extra)


def publish_next(spark: SparkSession, root: str, label: str, previous: str | None, snapshot: str,
                 changed: dict[str, DataFrame], appended: dict[str, DataFrame]) -> None:
    """Publish the version after ``previous``, or after the snapshot folder if there is none yet.

    Tables that are neither changed nor appended to stay where they are.
    """
    located = locations(spark, root, previous, snapshot)
    unchanged = {name: at for name, at in located.items() if name not in changed and name not in appended}
    publish(spark, root, label, changed, unchanged, appended={name: (located[name], rows) for name, rows in appended.items()})


def publish_store_version(spark: SparkSession, store: Store, root: str, label: str) -> DataFrame:
    """Write all six tables to a new version folder; one row per table with rows_written."""
    entries = publish(spark, root, label, store.tables(), count_rows=True)
    return entries.select("table_name", F.col("rows").alias("rows_written"))


def read_version(spark: SparkSession, root: str, label: str) -> Store:
    """The store as published under ``label``."""
    entries = locations(spark, root, label, "")
    if set(entries) != set(STORE_TABLES):
        raise ValueError(f"version {label} is not a complete store version")
    return Store(**{name: read_table_at(spark, entries[name], name) for name in STORE_TABLES})


def read_published_table(spark: SparkSession, root: str, label: str, name: str) -> DataFrame:
    row = manifest(spark, root, label).where(F.col("table_name") == name).take(1)
    if not row:
        raise ValueError(f"table {name} is not published under {label}")
    return read_table_at(spark, row[0]["location"], name)


def write_once(df: DataFrame, location: str, partition_by: tuple[str, ...] = (), fmt: str = "parquet") -> DataFrame:
    """Write a job output to ``location`` unless it is already published there.

    The rows go to ``location/data`` and a ``_published`` marker is written
    after them.  A rerun finds the marker and reads the earlier output, so an
    output that readers may be using is never overwritten, and outputs stay
    consistent with the store version the same run published.  ``fmt`` is
    'parquet', or 'text' for a single string column written as lines.
    """
    spark = df.sparkSession
    marker = f"{location}/_published"
    data = f"{location}/data"
    if not _exists(spark, marker):
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.format(fmt).save(data)
        spark.createDataFrame([(data,)], "location string").coalesce(1).write.mode("overwrite").json(marker)
    if fmt == "text":
        return spark.read.text(data)
    return spark.read.schema(df.schema).parquet(data).select(*df.columns)


def _exists(spark: SparkSession, marker: str) -> bool:
    try:
        return bool(spark.read.schema("location string").json(marker).take(1))
    except AnalysisException:
        return False

"""Tables kept in buckets by trip, so that a few changed trips don't rewrite the others.

A bucketed table lies in one folder per bucket, and a version lists the folders it is made of.  A new
version writes the buckets that changed and lists the others where they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanlane.functions.keys import key_text
from scanlane.sources.lake import names_in

#: The tables that change in place, and their column with the trip's id.
TRIP_COLUMN = {"shop_sessions": "id", "cart_lines": "session_id"}
_FOLDER = "bucket="


def bucket_of(trip: Column | str, buckets: int) -> Column:
    """The bucket of a trip id, whichever way it is written."""
    return F.pmod(F.xxhash64(key_text(trip)), F.lit(buckets)).cast("int")


def folders_by_bucket(location: str) -> dict[int, str]:
    """The folder of each bucket of a listed table; empty if the table isn't bucketed."""
    found = [(folder, folder.rpartition("/")[2]) for folder in location.split(",")]
    return {int(name.removeprefix(_FOLDER)): folder for folder, name in found if name.startswith(_FOLDER)}


def write_in_buckets(rows: DataFrame, trip: str, location: str, buckets: int) -> dict[int, str]:
    """Write rows by the bucket of their ``trip`` column; returns the folder of each bucket that has rows."""
    placed = rows.withColumn("bucket", bucket_of(trip, buckets))
    placed.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(location)
    return folders_by_bucket(",".join(f"{location}/{folder}" for folder in names_in(rows.sparkSession, location)))


def write_buckets(rows: DataFrame, name: str, location: str, buckets: int) -> dict[int, str]:
    """Write the rows of changed buckets of a store table; returns the folder of each bucket that has rows."""
    return write_in_buckets(rows, TRIP_COLUMN[name], location, buckets)


def list_buckets(spark: SparkSession, root: str, number: int, folders: dict[int, str]) -> None:
    """Make ``folders`` the table's buckets from version ``number`` on.  Readers see them only now."""
    listed = spark.createDataFrame(list(folders.items()), "bucket int, folder string")
    listed.coalesce(1).write.mode("overwrite").json(f"{root}/_buckets/{number:012d}")


def newest_buckets(spark: SparkSession, root: str) -> tuple[int | None, dict[int, str]]:
    """Number of the newest listed version and the folder of each of its buckets."""
    for number in reversed(names_in(spark, f"{root}/_buckets")):
        rows = spark.read.schema("bucket int, folder string").json(f"{root}/_buckets/{number}").collect()
        if rows:
            return int(number), {row.bucket: row.folder for row in rows}
    return None, {}

"""Mix sources to target weights by Poisson replication, with DataFrame functions alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanlane.sources.lake import materialize

#: A higher mean rate is drawn in equal parts of at most this rate, so no table of chances grows with it.
_PART = 32


def _cumulative(rate: Column) -> Column:
    """Chance of at most 0, 1, 2 .. copies at a mean rate, until what is left is beyond a double's precision."""
    most = F.ceil(rate + 12 * F.sqrt(rate) + 40).cast("int")
    start = F.struct((-rate).alias("log"), F.array(F.exp(-rate)).alias("sums"))

    def add(state: Column, k: Column) -> Column:
        log = state["log"] + F.log(rate / k)
        return F.struct(log.alias("log"), F.concat(state["sums"], F.array(F.element_at(state["sums"], -1) + F.exp(log))).alias("sums"))

    return F.aggregate(F.sequence(F.lit(1), most), start, add, lambda state: state["sums"])


def tempered_weights(documents: DataFrame, exponent: float = 0.5, source: str = "source") -> DataFrame:
    """source and weight: each source's number of documents to a power, which lifts small sources."""
    return documents.groupBy(F.col(source).alias("source")).agg(F.pow(F.count("*"), F.lit(exponent)).alias("weight"))


def mix_sources(
    documents: DataFrame, weights: DataFrame, size: float = 1.0, seed: int = 0, source: str = "source", copy: str = "copy"
) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target shares, in random order.

    ``weights`` has source and weight; shares are proportional to the weights of the sources
    that occur.  The result has about ``size`` times as many rows as ``documents``.  Each document
    occurs a Poisson number of times with its source's mean rate: a hash of its doc_id, text and the seed
    is looked up in the distribution, so a rerun gives the same rows.  ``copy`` numbers a document's
    copies from 1.  A null source is a source of its own; sources without a positive weight are
    left out.  Equal rows get equal numbers of copies.

    Documents are joined with one row per source.  That table is written first, so Spark knows its
    size: it is broadcast only below the session's threshold, and otherwise a hot source's partition is split.
    """
    wanted = weights.where("weight > 0").groupBy("source").agg(F.sum("weight").alias("weight"))
    held = documents.groupBy(F.col(source).alias("source")).agg(F.count("*").alias("held"))
    rated = materialize(held.join(wanted, held["source"].eqNullSafe(wanted["source"])).select(held["source"], "held", "weight"))
    sums = rated.agg(F.sum("weight").alias("weight"))
    total = held.agg(F.sum("held").alias("held"))
    rate = F.lit(size) * F.col("weight") / sums.scalar() * total.scalar() / F.col("held")
    parts = F.greatest(F.ceil(F.col("rate") / _PART), F.lit(1)).cast("int")
    rated = rated.withColumn("rate", rate).withColumn("parts", parts)
    rates = materialize(rated.select(F.col("source").alias("of_source"), "parts", _cumulative(F.col("rate") / F.col("parts")).alias("sums")))

    own = F.xxhash64(F.lit(seed), "row.doc_id", "row.text")

    def drawn(part: Column) -> Column:
        number = F.when(part == 1, F.col("own")).otherwise(F.xxhash64("own", part))
        draw = F.shiftrightunsigned(number, 11) * F.lit(2.0**-53)
        return F.size(F.filter("sums", lambda chance: chance <= draw))

    # A sum of Poisson numbers is a Poisson number of the summed rate.
    copies = F.aggregate(F.sequence(F.lit(1), F.col("parts")), F.lit(0), lambda total, part: total + drawn(part))
    repeated = (
        documents.select(F.struct(*[F.col(c) for c in documents.columns if c != copy]).alias("row"))
        .join(rates, F.col(f"row.{source}").eqNullSafe(F.col("of_source")))
        .withColumn("own", own)
        .withColumn("copies", copies)
        .where("copies > 0")
        .select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias(copy))
    )
    order = F.xxhash64(F.lit(seed + 1), "row.doc_id", copy, "row.text")
    return repeated.withColumn("order", order).repartition("order").sortWithinPartitions("order").select("row.*", copy)

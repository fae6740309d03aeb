"""Turn raw documents into a training mix, one written table per stage.

Toxic documents go, one document of each group of near copies stays, documents
with benchmark passages go, credentials are masked, and sources are mixed to
their target weights.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanlane.llm import secret_scan, toxicity
from scanlane.llm.benchmark_text import find_benchmark_text
from scanlane.llm.near_duplicates import near_duplicates
from scanlane.llm.source_mix import mix_sources, tempered_weights
from scanlane.sources.lake import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier, trained on all labels, does not reject."""
    classifier = toxicity.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    scored = docs.select(F.struct("*").alias("row"), toxicity.toxicity(F.col("text"), classifier).alias("score"))
    return scored.where("score < 0.5").select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near copies, once if its row is repeated.

    Documents without an id are compared with nothing and stay.
    """
    kept = near_duplicates(docs).where("kept").select(F.col("doc_id").alias("kept_id")).distinct()
    first = docs.join(kept, F.col("doc_id").cast("bigint") == F.col("kept_id"), "left_semi")
    return first.dropDuplicates(["doc_id", "text"]).unionByName(docs.where("doc_id IS NULL"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of a benchmark item."""
    found = find_benchmark_text(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.where(F.size("found.spans") == 0).drop("found")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials masked in their texts."""
    forest = secret_scan.train(secret_scan.example_findings())
    found = docs.select(F.struct("*").alias("row"), secret_scan.find_secrets(F.col("text"), F.col("source"), forest).alias("found"))
    text = secret_scan.masked(F.col("row.text"), F.col("found"))
    changed = {"text": text, "n_chars": F.length(text).cast(docs.schema["n_chars"].dataType)}
    return found.select(*[changed[c].alias(c) if c in changed else F.col(f"row.{c}") for c in docs.columns])


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sources weighted by the square root of their size, in random order."""
    return mix_sources(docs, tempered_weights(docs))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated),
    ("secret scans", mask_secrets),
    ("source mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a snapshot folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs

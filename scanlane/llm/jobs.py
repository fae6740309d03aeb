"""Corpus jobs over a snapshot folder: each reads whole tables and returns one row per document, page or answer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanlane.llm import benchmark_text, licence_scan, secret_scan, toxicity
from scanlane.llm.exact_copies import exact_copies
from scanlane.llm.fill_in_middle import fill_in_middle, restored
from scanlane.llm.near_duplicates import Similarity, near_duplicates
from scanlane.llm.page_text import extract_text
from scanlane.llm.repeated_text import remove_repeats
from scanlane.llm.source_mix import mix_sources, tempered_weights
from scanlane.llm.target_resampling import draw_highest, score_like_target
from scanlane.llm.top_scores import quantized, top_scores
from scanlane.llm.url_rules import judge_urls

#: The crawl's url rules: host, path and action.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def _table(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{path}/{name}.parquet")


def run_url_verdicts(spark: SparkSession, path: str) -> DataFrame:
    """Which pages the crawl's url rules allow."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, action string")
    return judge_urls(_table(spark, path, "pages").select("page_id", "url"), rules).drop("url")


def run_page_text(spark: SparkSession, path: str) -> DataFrame:
    """The main text of every page, without notices that a site repeats in its articles."""
    return extract_text(_table(spark, path, "pages"), notices=True).withColumn("n_chars", F.length("text").cast("bigint"))


def run_benchmark_overlap(spark: SparkSession, path: str) -> DataFrame:
    """How much of each document stands in benchmark items, and in which."""
    found = benchmark_text.find_benchmark_text(_table(spark, path, "documents").select("doc_id", "text"), _table(spark, path, "benchmark"))
    n_hit = F.aggregate("found.spans", F.lit(0).cast("bigint"), lambda total, x: total + x["after"] - x["first"])
    return found.select(
        "doc_id",
        "found.n_words",
        n_hit.alias("n_hit"),
        F.size("found.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def run_repeated_passages(spark: SparkSession, path: str) -> DataFrame:
    """What is left of each document without passages of 20 words or more that occur earlier."""
    left = remove_repeats(_table(spark, path, "documents"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def run_licences(spark: SparkSession, path: str) -> DataFrame:
    """The licence families that each document states."""
    found = licence_scan.find_licences(F.col("text"), licence_scan.train())
    documents = _table(spark, path, "documents").select("doc_id", found.alias("found"))
    return documents.select("doc_id", F.array_sort(F.array_distinct("found.family")).alias("families"), "found")


def run_source_mix(spark: SparkSession, path: str) -> DataFrame:
    """The corpus with its sources weighted by the square root of their size, shuffled."""
    documents = _table(spark, path, "documents")
    return mix_sources(documents, tempered_weights(documents))


def run_near_duplicates(spark: SparkSession, path: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return near_duplicates(_table(spark, path, "documents"), Similarity(shingle_words=3, percent=85))


def run_secrets(spark: SparkSession, path: str) -> DataFrame:
    """Where each document holds credentials."""
    forest = secret_scan.train(secret_scan.example_findings())
    found = secret_scan.find_secrets(F.col("text"), F.col("source"), forest)
    documents = _table(spark, path, "documents").select("doc_id", found.alias("found"))
    secrets = F.filter("found", lambda x: x["secret"])
    return documents.select("doc_id", F.size("found").alias("n_candidates"), F.size(secrets).alias("n_secrets"), secrets.alias("secrets"))


def run_top_neighbours(spark: SparkSession, path: str) -> DataFrame:
    """For every fiftieth vector, the five others with the highest inner product."""
    vectors = quantized(_table(spark, path, "embeddings"))
    return top_scores(vectors, vectors.where("vec_id % 50 = 0"), 5)


def run_toxicity(spark: SparkSession, path: str) -> DataFrame:
    """Toxicity of every document, by a classifier that never saw the labels of the held-out fifth."""
    documents = _table(spark, path, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    classifier = toxicity.train(documents, _table(spark, path, "labels").where(~held_out))
    score = toxicity.toxicity(F.col("text"), classifier)
    scored = documents.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def run_target_resampling(spark: SparkSession, path: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the rank of the tenth drawn by it."""
    documents = _table(spark, path, "documents").select("doc_id", "text")
    scored = score_like_target(documents, _table(spark, path, "benchmark"), seed=2024).drop("text")
    return draw_highest(scored, percent=10, least_words=20).select("doc_id", "n_features", "weight", "score", "rank")


def run_exact_copies(spark: SparkSession, path: str) -> DataFrame:
    """Which document stays of each group with the same text: the newest, as ids grow with time."""
    return exact_copies(_table(spark, path, "documents"), keep="largest")


def run_fill_in_middle(spark: SparkSession, path: str) -> DataFrame:
    """Digests of every document's fill-in-the-middle example and of the text restored from it."""
    made = fill_in_middle(_table(spark, path, "documents").select("doc_id", "text"))
    back = restored(F.col("output"), F.col("form"))
    digests = [F.sha2("output", 256).alias("output_sha256"), F.sha2(back, 256).alias("restored_sha256")]
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)

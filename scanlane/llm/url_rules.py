"""Allow or block urls by host and path rules, with DataFrame functions alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_DIGEST_PREFIX = 8


def url_host(url: Column) -> Column:
    """What stands between :// and the next /, ? or #, with A-Z lower-cased."""
    return _lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host, up to the first ? or #."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _last_labels(host: Column, most: Column) -> Column:
    """The host and its parent domains, of at most ``most`` labels: a.b.c, b.c, c."""
    labels = F.split(host, r"\.", -1)
    counts = F.slice(F.sequence(F.lit(1), F.size(labels)), F.lit(1), most)
    return F.transform(counts, lambda n: F.array_join(F.slice(labels, -n, n), "."))


def _first_folders(path: Column, most: Column) -> Column:
    """The path's folders from the top, of at most ``most`` slashes: /, /a/, /a/b/."""
    parts = F.split(path, "/", -1)
    counts = F.slice(F.sequence(F.lit(1), F.size(parts) - 1), F.lit(1), most)
    return F.when(F.size(parts) > 1, F.transform(counts, lambda n: F.concat(F.array_join(F.slice(parts, 1, n), "/"), F.lit("/"))))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", url: str = "url") -> DataFrame:
    """Add host, path, rule and verdict to every page.

    ``rules`` has host, path (from its first slash on) and action.  A rule fits its host and all
    subdomains, if the url's path starts with the rule's.  The longest fitting rule decides;
    of equal ones, 'block' before 'allow'.  Without one, rule is null and the verdict is ``default``.

    Each distinct place (host and path) is expanded into its parent domains times
    its folders, no deeper than any rule.  These expressions meet the rules on the first digits of their
    digests; whole digests and paths then confirm.  A url that is null or has no ``://`` has an
    empty host and path, which no rule fits.  Columns of ``pages`` named like the four new ones are replaced.
    """
    judged = pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))}).drop("rule", "verdict")
    folder = F.regexp_extract("path", r"(?s)^(.*/)", 1)
    rules = rules.where("host <> '' AND path LIKE '/%'").select(
        F.sha2(F.concat(_lower_ascii(F.col("host")), folder), 256).alias("rule_digest"),
        F.col("path").alias("rule_path"),
        F.concat("host", "path").alias("rule"),
        "action",
        F.size(F.split("host", r"\.", -1)).alias("labels"),
        (F.size(F.split("path", "/", -1)) - 1).alias("slashes"),
    )
    deepest = rules.agg(F.coalesce(F.max("labels"), F.lit(0)), F.coalesce(F.max("slashes"), F.lit(0))).first()
    places = judged.where("host <> '' AND path <> ''").select("host", "path").distinct()
    expressions = (
        places.withColumn("domain", F.explode(_last_labels(F.col("host"), F.lit(deepest[0]))))
        .withColumn("folder", F.explode(_first_folders(F.col("path"), F.lit(deepest[1]))))
        .select("host", "path", F.sha2(F.concat("domain", "folder"), 256).alias("digest"))
    )
    short = [F.substring(c, 1, _DIGEST_PREFIX) for c in ("digest", "rule_digest")]
    met = expressions.withColumn("short", short[0]).join(rules.withColumn("short", short[1]), "short")
    fits = met.where(F.col("digest") == F.col("rule_digest")).where(F.startswith("path", "rule_path"))
    blocks = F.col("action") == "block"
    best = fits.groupBy("host", "path").agg(F.max(F.struct(F.length("rule"), blocks, "rule", "action")).alias("best"))
    decided = best.select("host", "path", "best.rule", F.col("best.action").alias("verdict"))
    return judged.join(decided, ["host", "path"], "left").select(
        *[F.col(c) for c in judged.columns], "rule", F.coalesce("verdict", F.lit(default)).alias("verdict")
    )

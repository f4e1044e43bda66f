"""Allow and block lists for URLs, with a Bloom filter before the exact lookup.

A list entry names a host, which covers all its subdomains, and the beginning of
a path. Every URL is looked up under each host above it and each folder above
its path, so one equi-join finds all entries that may cover it. A blocked Bloom
filter of the listed hosts and folders drops nearly all lookups of URLs that no
entry covers: each lookup reads one block of four 64-bit words and tests one bit
in each. What passes is joined exactly with the list, which removes the false
positives. Only built-in functions are used.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from millrace.operators.bloom import blocks_for, bloom_filter, possible_members
from millrace.session import materialize

#: Host, beginning of the path, verdict.
SITE_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]

JUDGED_PAGES_SQL = r"""
WITH rules(rule_host, rule_path, verdict) AS (
    VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
           ('net', '/es/', 'block'), ('net', '/fr/', 'block')
), cut AS (
    SELECT page_id,
           translate(coalesce(regexp_extract(url, '^.*?://([^/?#]*)', 1, 's'), ''),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           coalesce(regexp_extract(url, '^.*?://[^/?#]*([^?#]*)', 1, 's'), '') AS path
    FROM pages
)
SELECT page_id, host, path,
       (SELECT arg_max(rule_host || rule_path, length(rule_host || rule_path)) FROM rules
        WHERE (host = rule_host OR ends_with(host, '.' || rule_host)) AND starts_with(path, rule_path)) AS rule,
       coalesce((SELECT arg_max(verdict, length(rule_host || rule_path)) FROM rules
        WHERE (host = rule_host OR ends_with(host, '.' || rule_host)) AND starts_with(path, rule_path)), 'allow') AS verdict
FROM cut
"""


def _lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    return F.coalesce(_lower(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; empty without a ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def _hosts_above(most_labels: int) -> Column:
    """A host and the domains it lies in, as far as any listed host is that short."""
    labels = F.split("host", r"\.", -1)
    length = F.size(labels)
    lengths = F.sequence(F.lit(1), F.least(length, F.lit(most_labels)))
    return F.transform(lengths, lambda kept: F.array_join(F.slice(labels, length - kept + 1, kept), "."))


def _folders_above(most_slashes: int) -> Column:
    """The path up to each of its slashes, as far as any listed path has that many; the empty text first."""
    depths = F.sequence(F.lit(0), F.least(F.size(F.split("path", "/", -1)) - 1, F.lit(most_slashes)))

    def folder(depth: Column) -> Column:
        above = F.call_function("substring_index", F.col("path"), F.lit("/"), depth)
        return F.when(depth == 0, "").otherwise(F.concat(above, F.lit("/")))

    return F.transform(depths, folder)


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", unlisted: str = "allow") -> DataFrame:
    """``pages`` with the columns host, path, rule and verdict; columns of these names are replaced.

    ``rules`` holds (host, path, verdict). A rule fits its host and every
    subdomain of it if the page's path begins with the rule's. The longest rule
    decides; of equally long ones the one with the longer host, then the greater
    verdict. ``rule`` is its host and path in one text, null where none fits, and the
    verdict is then ``unlisted``. A URL that is null or has no ``://`` has an
    empty host and path. Rules with a null in any column are left out.

    Pages are joined with the verdicts of listed URLs, so select the columns
    that are needed before the call: page texts would travel with them.
    """
    listed = materialize(
        rules.select(
            _lower(F.col("host")).alias("site"),
            F.regexp_extract("path", "^(?s:.*/)?", 0).alias("folder"),
            F.col("path").alias("rule_path"),
            F.col("verdict").alias("rule_verdict"),
        )
        .dropna()
        .distinct()
    )
    size = listed.agg(
        F.count("*").alias("entries"),
        F.max(F.size(F.split("site", r"\.", -1))).alias("labels"),
        F.max(F.size(F.split("folder", "/", -1)) - 1).alias("slashes"),
    ).first()
    blocks = blocks_for(size.entries)
    # A filter has a fixed number of blocks at most, so it can go to every executor.
    bloom = F.broadcast(bloom_filter(listed, ["site", "folder"], blocks))

    cut = pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))}).drop("rule", "verdict")
    lookups = (
        cut.select("host", "path")
        .select("host", "path", F.explode_outer(_hosts_above(size.labels or 1)).alias("site"))
        .select("host", "path", "site", F.explode_outer(_folders_above(size.slashes or 0)).alias("folder"))
    )
    rule = F.concat("site", "rule_path")
    longest = F.struct(F.length(rule), F.length("site"), "rule_verdict")
    verdicts = (
        possible_members(lookups, bloom, ["site", "folder"], [blocks])
        .join(listed, ["site", "folder"])
        .where(F.startswith(F.col("path"), F.col("rule_path")))
        .groupBy("host", "path")
        .agg(F.max_by(F.struct(rule.alias("rule"), F.col("rule_verdict").alias("verdict")), longest).alias("found"))
        .select("host", "path", "found.*")
    )
    return cut.join(verdicts, ["host", "path"], "left").withColumn("verdict", F.coalesce("verdict", F.lit(unlisted)))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page with the site rule that fits its URL, and whether the page may be used."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    rules = spark.createDataFrame(SITE_RULES, "host string, path string, verdict string")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")

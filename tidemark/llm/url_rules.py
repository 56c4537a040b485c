"""Judge URLs by a list of rules and, where it is silent, by token combinations mined from labels.

A listed rule names a host and a beginning of the path; it covers the host's subdomains, and the
longest fitting rule wins. Frequent combinations of URL tokens (parts of the host, folders of the path,
names of query fields) are mined from labelled URLs with FP-growth. A combination becomes a rule if
enough labelled URLs have it and nearly all of those are blocked, and if no part of it is a rule already.

Mined rules are matched by an inverted index: each is filed under its rarest token, in a slot found
by hashing, so a URL looks only at the rules filed under its own tokens. How many rules there can be
depends on the support asked for and on the tokens of a URL, not on the number of URLs.
Everything but the mining itself runs as built-in expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.words import read_table, stored

LEAST_SUPPORT = 0.01
LEAST_CONFIDENCE = 0.9
SLOTS = 4096
BLOCKED = "label=block"


class ListedRule(NamedTuple):
    """A verdict for URLs of ``host`` and its subdomains whose path begins with ``path``."""

    host: str
    path: str
    verdict: str


# Top-level domains and language folders that the crawl leaves out, and their exceptions.
LIST = (
    ListedRule("net", "/", "block"),
    ListedRule("example.net", "/en/", "allow"),
    ListedRule("example.com", "/de/", "block"),
    ListedRule("org", "/fr/", "allow"),
)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path; both empty for a null URL or one without ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), ascii_uppercase, ascii_lowercase), part(2)


def listed_rule(host: Column, path: Column, rules: Sequence[ListedRule] = LIST) -> Column:
    """A struct of ``rule`` and ``verdict`` of the longest rule that fits, or null."""
    found = []
    for rule in sorted(rules, key=lambda r: (-len(r.host + r.path), r)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found.append(F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))))
    return F.coalesce(*found, F.lit(None).cast("struct<rule:string,verdict:string>"))


def url_tokens(url: Column) -> Column:
    """The distinct tokens of a URL: host parts, folders of the path and names of query fields."""
    host, path = url_parts(url)
    query = F.coalesce(F.regexp_extract(url, r"(?s)^[^#]*?\?([^#]*)", 1), F.lit(""))
    named = lambda kind, parts: F.transform(F.array_remove(parts, ""), lambda part: F.concat(F.lit(kind), part))
    folders = F.split(F.regexp_replace(path, r"[^/]*\z", ""), "/")
    fields = F.transform(F.split(query, "&"), lambda field: F.substring_index(field, "=", 1))
    return F.array_distinct(F.concat(named("host:", F.split(host, r"\.")), named("folder:", folders), named("field:", fields)))


def mine_rules(labelled: DataFrame, least_support: float = LEAST_SUPPORT, least_confidence: float = LEAST_CONFIDENCE) -> DataFrame:
    """(``tokens``, ``anchor``, ``support``, ``confidence``): token combinations that mean a URL is blocked.

    ``labelled`` has ``url`` and ``blocked``; rows where either is null are left out, repeated rows
    count one by one. Support is the share of labelled URLs that have the tokens and are blocked,
    confidence the share of those with the tokens that are. ``anchor`` is the rule's rarest token.
    """
    label = F.when(F.col("blocked"), F.array(F.lit(BLOCKED))).otherwise(F.array().cast("array<string>"))
    baskets = labelled.where("url is not null and blocked is not null").select(F.concat(url_tokens(F.col("url")), label).alias("items"))
    none = labelled.sparkSession.createDataFrame([], "tokens array<string>, anchor string, support double, confidence double")
    baskets = stored(baskets, "url-tokens")
    if baskets.isEmpty():
        return none
    model = FPGrowth(itemsCol="items", minSupport=least_support, minConfidence=least_confidence).fit(baskets)
    means_blocked = F.col("consequent") == F.array(F.lit(BLOCKED))
    found = stored(model.associationRules.where(means_blocked).select(F.col("antecedent").alias("tokens"), "support", "confidence"), "url-rules")
    counts = model.freqItemsets.where(F.size("items") == 1).select(F.get("items", F.lit(0)).alias("token"), "freq")
    anchors = found.select("tokens", F.explode("tokens").alias("token")).join(counts, "token")
    anchored = found.join(anchors.groupBy("tokens").agg(F.min(F.struct("freq", "token"))["token"].alias("anchor")), "tokens")
    anchored = stored(anchored.select(*none.columns), "url-rules")
    # A rule that contains another adds nothing.
    parts = anchored.select(F.col("tokens").alias("part"), F.col("anchor").alias("token"))
    wider = anchored.select("tokens", F.explode("tokens").alias("token")).join(parts, "token")
    wider = wider.where((F.size("part") < F.size("tokens")) & (F.size(F.array_except("part", "tokens")) == 0))
    return anchored.join(wider.select("tokens").distinct(), "tokens", "left_anti")


def rule_index(rules: DataFrame) -> DataFrame:
    """One row with ``slots``: per slot the token sets of the rules whose anchor hashes to it."""
    filed = rules.groupBy(_slot(F.col("anchor")).alias("slot")).agg(F.collect_list("tokens").alias("rules"))
    every = rules.sparkSession.range(SLOTS).select(F.col("id").cast("int").alias("slot")).join(filed, "slot", "left")
    none = F.array().cast("array<array<string>>")
    ordered = F.sort_array(F.collect_list(F.struct("slot", F.coalesce("rules", none).alias("rules"))))
    return every.agg(F.transform(ordered, lambda slot: slot["rules"]).alias("slots"))


def _slot(token: Column) -> Column:
    return F.pmod(F.xxhash64(token), F.lit(SLOTS)).cast("int")


def matches(tokens: Column, slots: Column) -> Column:
    """Whether some rule of the index has all its tokens among ``tokens``."""
    fits = lambda rule: F.forall(rule, lambda token: F.array_contains(tokens, token))
    return F.exists(tokens, lambda token: F.exists(F.get(slots, _slot(token)), fits))


def judge_urls(pages: DataFrame, rules: DataFrame, listed: Sequence[ListedRule] = LIST) -> DataFrame:
    """``pages`` with a struct ``judged`` of ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` come from :func:`mine_rules`. A URL that no listed rule fits has a null ``rule`` and is
    blocked if a mined rule matches it; null and malformed URLs are allowed.
    """
    index = stored(rule_index(rules), "url-rule-index")
    host, path = url_parts(F.col("url"))
    verdict = F.when(matches(F.col("_tokens"), F.col("_slots")), "block").otherwise("allow")
    parts = pages.withColumns({"_host": host, "_path": path, "_tokens": url_tokens(F.col("url")), "_slots": index.scalar()})
    judged = parts.withColumn("_listed", listed_rule(F.col("_host"), F.col("_path"), listed))
    return judged.withColumn(
        "judged",
        F.struct(
            F.col("_host").alias("host"),
            F.col("_path").alias("path"),
            F.col("_listed.rule").alias("rule"),
            F.coalesce(F.col("_listed.verdict"), verdict).alias("verdict"),
        ),
    ).drop("_host", "_path", "_tokens", "_slots", "_listed")


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page; the pages that the list judges are the labels."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    host, path = url_parts(F.col("url"))
    labelled = pages.select("url", (listed_rule(host, path)["verdict"] == "block").alias("blocked"))
    return judge_urls(pages, mine_rules(labelled)).select("page_id", "judged.*")

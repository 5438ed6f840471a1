"""Judge urls by listed rules and by mined combinations of url tokens.

A listed rule names a host and the start of a path; it fits the host and its
subdomains, and the longest fitting rule decides.  For all other urls, frequent
combinations of tokens (domains, path words, query keys) are mined with
FP-growth from labelled urls, by default those that a listed rule decides.  Those that mark unwanted pages with enough
support and confidence become block rules.  An inverted index finds the rules
that fit a url: each rule is filed under its rarest token, so common tokens
bring no candidates.
"""

from __future__ import annotations

import string

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acctflow.llm.tables import free_name, stored

_UNWANTED = "=unwanted"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty if there is no ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def listed_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (like ``example.com/de/``) that fits, else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, _, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{start}")
        found = F.when(fits, rule).otherwise(found)
    return found


def tokens(url: Column, host: Column, path: Column) -> Column:
    """The distinct tokens of a url: its domains, the words of its path without digits, and its query keys."""
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda k: F.concat(F.lit("host:"), F.array_join(F.slice(labels, k, F.size(labels)), ".")))
    words = F.transform(F.regexp_extract_all(F.lower(path), F.lit(r"[^/0-9._-]+"), F.lit(0)), lambda w: F.concat(F.lit("path:"), w))
    keys = F.transform(F.regexp_extract_all(F.coalesce(url, F.lit("")), F.lit(r"[?&]([^=&#]+)"), F.lit(1)),
                       lambda w: F.concat(F.lit("query:"), w))
    return F.array_distinct(F.concat(domains, words, keys))


def mine(labelled: DataFrame, min_support: float = 0.002, min_count: int = 20,
         min_confidence: float = 0.7, min_lift: float = 1.5) -> DataFrame:
    """Block rules ``(rule_tokens, confidence)`` from ``labelled (tokens, unwanted)``.

    A rule is a set of tokens that at least ``min_support`` of the labelled urls,
    and ``min_count`` of them, have together with the label, of whose urls at least ``min_confidence`` are
    unwanted, and ``min_lift`` times as many as of all urls.  Rules that only add
    tokens to another rule without more confidence are pruned.  No labels, no rules.

    Tokens that occur in the same urls only count as one, and a rule asks for all
    of them.  Those whose urls are all unwanted are rules by themselves, as no
    further token makes them surer.  Combinations are mined from the rest.
    """
    urls = stored(labelled.where("unwanted is not null").withColumn("url_no", F.monotonically_increasing_id()), "labelled_urls")
    n, n_unwanted = urls.agg(F.count(F.lit(1)), F.count_if("unwanted")).first()
    least, least_confidence = max(min_count, min_support * n), max(min_confidence, min_lift * n_unwanted / max(n, 1))
    spread = urls.select("url_no", "unwanted", F.explode("tokens").alias("token"))
    seen_in = [F.bit_xor(F.xxhash64("url_no", F.lit(k))).alias(f"urls_{k}") for k in range(2)]
    counted = spread.groupBy("token").agg(F.count(F.lit(1)).alias("n"), F.count_if("unwanted").alias("n_unwanted"), *seen_in)
    together = stored(counted.where(F.col("n_unwanted") >= least).groupBy("n", "n_unwanted", "urls_0", "urls_1")
                      .agg(F.array_sort(F.collect_set("token")).alias("members")), "url_tokens")
    sure = together.where((F.col("n") == F.col("n_unwanted")) & F.lit(least_confidence <= 1)).select(
        F.col("members").alias("rule_tokens"), F.lit(1.0).alias("confidence"))
    unsure = together.where("n > n_unwanted").select(F.col("members")[0].alias("token"))
    baskets = (spread.join(unsure, "token").groupBy("url_no", "unwanted").agg(F.collect_list("token").alias("items"))
               .select(F.when(F.col("unwanted"), F.array_append("items", F.lit(_UNWANTED))).otherwise(F.col("items")).alias("items")))
    baskets = stored(baskets, "url_baskets")
    mined = FPGrowth(itemsCol="items", minSupport=min(1.0, least / max(baskets.count(), 1)), minConfidence=min_confidence).fit(baskets)
    rules = stored(mined.associationRules.where((F.element_at("consequent", 1) == _UNWANTED) & (F.col("confidence") >= least_confidence))
                   .select(F.array_sort("antecedent").alias("rule_tokens"), "confidence"), "url_rules")
    part = rules.select(F.col("rule_tokens").alias("fewer"), F.col("confidence").alias("as_good"),
                        F.explode("rule_tokens").alias("token"))
    whole = rules.select("rule_tokens", "confidence", F.explode("rule_tokens").alias("token"))
    implied = (whole.join(part, "token").where("size(fewer) < size(rule_tokens) and as_good >= confidence")
               .groupBy("rule_tokens", "fewer").count().where("count = size(fewer)"))
    kept = rules.join(implied, "rule_tokens", "left_anti").select("rule_tokens", "confidence", F.explode("rule_tokens").alias("token"))
    full = (kept.join(together.select(F.col("members")[0].alias("token"), "members"), "token")
            .groupBy("rule_tokens", "confidence").agg(F.array_sort(F.flatten(F.collect_list("members"))).alias("all_tokens")))
    return sure.unionByName(full.select(F.col("all_tokens").alias("rule_tokens"), "confidence"))


def match(urls: DataFrame, rules: DataFrame, tokens_col: str) -> DataFrame:
    """``(tokens_col, confidence)`` of each distinct token set in ``urls`` that some rule fits, with the best confidence."""
    sets = urls.select(F.array_sort(tokens_col).alias(tokens_col)).distinct()
    spread = sets.select(tokens_col, F.explode(tokens_col).alias("token"))
    asked = rules.select(F.explode("rule_tokens").alias("token")).distinct()
    common = spread.join(asked, "token").groupBy("token").count()
    filed = (rules.select("rule_tokens", "confidence", F.explode("rule_tokens").alias("token")).join(common, "token")
             .groupBy("rule_tokens", "confidence").agg(F.min_by("token", F.struct("count", "token")).alias("token")))
    return (spread.join(filed, "token").where(F.size(F.array_except("rule_tokens", tokens_col)) == 0)
            .groupBy(tokens_col).agg(F.max("confidence").alias("confidence")))


def judge_urls(pages: DataFrame, rules: dict[str, str], labels: DataFrame | None = None, url_col: str = "url", id_col: str = "page_id",
               **mining: float) -> DataFrame:
    """``pages`` with a struct ``judged`` of ``host, path, rule, confidence, verdict``.

    ``rules`` maps host and path prefixes to ``allow`` or ``block``.  ``labels
    (id, unwanted)`` marks some pages; without it, the urls that a listed rule
    fits are the labels, so that its verdicts carry over to similar urls on other
    hosts.  Hosts are then no tokens: a rule for one path of a host says nothing
    about the rest of it.  ``verdict`` is the listed rule's, or ``block`` if a mined rule fits, or ``allow``.  Null urls and those without
    ``://`` have an empty host and path, fit no listed rule and are allowed.
    Repeated rows are judged alike.  Names that ``pages`` has get underscores.
    """
    host, path, words, listed, label, labelled, sure, name = (
        free_name(pages, x) for x in ("host", "path", "tokens", "rule", "unwanted", "labelled_id", "confidence", "judged"))
    split = pages.withColumns({host: host_of(F.col(url_col)), path: path_of(F.col(url_col))})
    split = split.withColumns({words: F.array_sort(tokens(F.col(url_col), F.col(host), F.col(path))),
                               listed: listed_rule(F.col(host), F.col(path), rules)})
    by_rule = F.lit(None).cast("string")
    for text, what in rules.items():
        by_rule = F.when(F.col(listed) == text, what).otherwise(by_rule)
    if labels is None:
        marked = split.withColumns({label: by_rule == "block", words: F.filter(words, lambda t: ~t.startswith("host:"))})
    else:
        marked = split.join(labels.toDF(labelled, label), F.col(id_col) == F.col(labelled))
    mined = mine(marked.select(F.col(words).alias("tokens"), F.col(label).alias("unwanted")), **mining)
    found = match(split, mined, words).withColumnRenamed("confidence", sure)
    verdict = F.coalesce(by_rule, F.when(F.col(sure).isNotNull(), "block").otherwise("allow"))
    return split.join(found, words, "left").select(*[F.col(f"`{c}`") for c in pages.columns], F.struct(
        F.col(host).alias("host"), F.col(path).alias("path"), F.col(listed).alias("rule"), F.col(sure).alias("confidence"),
        verdict.alias("verdict")).alias(name))

"""URL filters whose lists change over time.

A list is kept as dated entries, each adding a pattern or removing it. Entries of one pattern become
validity intervals that do not overlap, and an as-of join looks up, for every capture, the patterns
that were active when it was fetched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Intervals from dated entries (list_name, pattern, listed_at, action 'add' or 'remove').

    Returns list_name, pattern, valid_from (included) and valid_to (excluded, null while active). An
    entry holds until the pattern's next one in the same list; at equal times a removal wins. Patterns
    are compared in lower case without a leading 'www.'. Entries with a null pattern, time or list, or
    another action, have no effect.
    """
    clean = entries.select(F.col("list_name"), F.regexp_replace(F.lower(F.trim("pattern")), r"^www\.", "").alias("pattern"),
                           F.col("listed_at").alias("valid_from"), (F.lower("action") == "add").alias("active")).filter(
        F.lower("action").isin("add", "remove") & F.col("valid_from").isNotNull() & F.col("list_name").isNotNull() & (F.col("pattern") != ""))
    state = clean.groupBy("list_name", "pattern", "valid_from").agg(F.min("active").alias("active"))
    following = F.lead("valid_from").over(Window.partitionBy("list_name", "pattern").orderBy("valid_from"))
    return state.withColumn("valid_to", following).filter("active").drop("active")


def url_patterns(url: Column) -> Column:
    """Every pattern that covers a URL: its host and parent domains, alone and with each leading folder of the path.

    Empty for a URL without a host.
    """
    bare = F.regexp_replace(F.lower(F.trim(url)), r"^[a-z][a-z0-9+.-]*://", "")
    host = F.regexp_replace(F.regexp_extract(bare, r"^(?:[^/?#@]*@)?([^/?#:]*)", 1), r"^www\.|\.$", "")
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(labels) - 1)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    folders = F.filter(F.split(F.regexp_extract(bare, r"^[^/?#]*/([^?#]*)", 1), "/"), lambda x: x != "")
    paths = F.transform(F.sequence(F.lit(0), F.size(folders)), lambda n: F.when(n == 0, "").otherwise(
        F.concat(F.lit("/"), F.array_join(F.slice(folders, 1, F.greatest(n, F.lit(1))), "/"))))
    every = F.flatten(F.transform(domains, lambda d: F.transform(paths, lambda p: F.concat(d, p))))
    return F.when(host != "", F.array_distinct(every)).otherwise(F.array().cast("array<string>"))


def filter_urls(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Judge every capture (page_id, url, fetched_at) by the list entries active at its fetch time.

    Returns page_id, url, fetched_at, blocked, and the list_name and pattern that decided, null if none
    was active. The longest active pattern decides, then the smallest list name; lists whose name starts
    with 'allow' admit, all others block. A null or hostless URL, or a null time, is not blocked; repeated
    rows are judged once each. Hosts with very many captures are no burden: equal URLs and times are looked
    up once, and the join's skewed keys can be split.
    """
    rows = captures.select("page_id", "url", "fetched_at")
    asked = rows.select("url", "fetched_at").filter(F.col("url").isNotNull() & F.col("fetched_at").isNotNull()).distinct()
    active = asked.withColumn("pattern", F.explode(url_patterns(F.col("url")))).join(validity_intervals(entries), "pattern").filter(
        (F.col("fetched_at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to"))))
    decided = active.groupBy("url", "fetched_at").agg(F.min(F.struct(
        (-F.length("pattern")).alias("rank"), "list_name", "pattern")).alias("best"))
    return rows.join(decided, ["url", "fetched_at"], "left").select(
        "page_id", "url", "fetched_at", F.coalesce(~F.col("best.list_name").startswith("allow"), F.lit(False)).alias("blocked"),
        "best.list_name", "best.pattern")

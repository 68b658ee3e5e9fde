"""Allow or block URLs by curated rules and, beyond them, by a tree of path templates.

The tree is grown for each host from the segments of its paths.  Where a branch has a great variety of
segments, the rare ones, such as article numbers, become the wildcard ``*``.  Both are judged by share, so sections of a
small host keep their names like those of a large one.  URLs that a rule decides are the labels: sibling
templates whose blocked shares do not differ significantly are merged, and a template is rejected if its
blocked share, smoothed towards allowing, is more than one half, which takes more than one label.

The tree is grown level by level, to any depth, while a branch holds both blocked URLs and URLs without a rule.
Below other branches there is nothing to tell apart, so most paths leave the tree early.

All steps are DataFrame operations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.store import Store

ALLOW, BLOCK = "allow", "block"
#: A segment keeps its name if it has this share of its branch's URLs, or would have if all segments were equally frequent.
LEAST_SHARE = 0.02
#: Blocked shares of two templates differ if they are this many standard errors apart.
SEPARATION = 1.96
#: Labels that every template is taken to have from the start, and how many of them are blocked: with one
#: more label, the share is one half at most.
PRIOR_LABELS, PRIOR_BLOCKED = 2.0, 0.5

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z lower-cased, and path without query and fragment; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), _UPPER, _LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """``struct(size, rule, verdict)`` of the longest rule that fits, else null.

    A rule is a host and the beginning of a path, such as ``example.com/news/``; it holds for the host's subdomains too.
    """
    fitting = []
    for verdict, rule in rules:
        rule_host, slash, rule_path = rule.partition("/")
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(slash + rule_path)
        found = F.struct(F.lit(len(rule)).alias("size"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
        fitting.append(F.when(fits, found))
    if not fitting:
        return F.lit(None).cast("struct<size:int,rule:string,verdict:string>")
    return F.array_max(F.array(*fitting))


def path_templates(paths: DataFrame, store: Store) -> DataFrame:
    """Add ``template`` and its ``parent`` to rows of distinct ``host`` and ``path`` with their numbers of URLs.

    ``urls`` counts all URLs, ``labelled`` those with a rule and ``blocked`` those that it blocks.  Paths below a branch that
    is not divided share the template ``**``.
    """
    branch = ["host", "template"]
    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    growing = paths.withColumn("segments", segments).withColumn("template", F.lit("/")).withColumn("parent", F.lit(""))
    levels: list[DataFrame] = []
    while not levels or not growing.isEmpty():
        depth = len(levels)
        growing = growing.withColumn("segment", F.get("segments", F.lit(depth)))
        # Each segment of a branch is one row here, however many URLs have it.
        counted = store.write(
            growing.where("segment is not null").groupBy(*branch, "segment")
            .agg(F.sum("urls").alias("n"), F.sum("blocked").alias("blocked"), F.count_if(F.col("labelled") == 0).alias("open")),
            f"segments_{depth}",
        )
        divided = store.write(
            counted.groupBy(*branch).agg(F.sum("n").alias("total"), F.count("*").alias("kinds"), F.sum("blocked").alias("b"), F.sum("open").alias("o"))
            .where("b > 0 and o > 0").select(*branch, "total", "kinds"),
            f"branches_{depth}",
        )
        # A branch has few names, since each needs a share of it.
        named = F.greatest(F.col("n") / F.col("total"), 1 / F.col("kinds")) >= LEAST_SHARE
        names = store.write(
            counted.join(divided, branch).groupBy(*branch).agg(F.collect_set(F.when(named, F.col("segment"))).alias("names")),
            f"names_{depth}",
        )
        ends, grows = F.col("segment").isNull(), F.col("names").isNotNull()
        label = F.when(F.array_contains("names", F.col("segment")), F.col("segment")).otherwise("*")
        below = F.when(grows, F.concat("template", label, F.lit("/"))).otherwise(F.concat("template", F.lit("**")))
        level = store.write(
            growing.join(names, branch, "left").select(
                *paths.columns,
                "segments",
                F.when(ends, F.col("template")).otherwise(below).alias("template"),
                F.when(ends, F.col("parent")).otherwise(F.col("template")).alias("parent"),
                (~ends & grows).alias("grows"),
            ),
            f"level_{depth}",
        )
        levels.append(level.where("not grows").drop("segments", "grows"))
        growing = level.where("grows").drop("grows")
    return reduce(DataFrame.unionByName, levels)


def judged_templates(templates: DataFrame) -> DataFrame:
    """``blocked_share`` of every template of a host, from ``labelled`` and ``blocked`` URL counts."""
    share = F.try_divide("blocked", "labelled")
    siblings = Window.partitionBy("host", "parent", F.col("labelled") > 0).orderBy(share, "template")
    earlier, blocked_earlier = F.lag("labelled").over(siblings), F.lag("blocked").over(siblings)
    labelled = F.col("labelled") + earlier
    pooled = F.try_divide(F.col("blocked") + blocked_earlier, labelled)
    error = F.sqrt(pooled * (1 - pooled) * F.try_divide(labelled, F.col("labelled") * earlier))
    apart = (share - F.try_divide(blocked_earlier, earlier)) > SEPARATION * error
    merged = Window.partitionBy("host", "parent", F.col("labelled") > 0, "merged")
    alike = F.col("labelled") > 0
    return (
        templates.groupBy("host", "parent", "template").agg(F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked"))
        .withColumn("apart", F.when(alike, F.coalesce(apart.cast("int"), F.lit(0))).otherwise(0))
        .withColumn("merged", F.sum("apart").over(siblings))
        .withColumn("blocked_share", (F.sum("blocked").over(merged) + PRIOR_BLOCKED) / (F.sum("labelled").over(merged) + PRIOR_LABELS))
        .select("host", "parent", "template", "blocked_share")
    )


def judge_urls(
    pages: DataFrame, store: Store, rules: list[tuple[str, str]], id_column: str = "page_id", url_column: str = "url"
) -> DataFrame:
    """A verdict for every URL: that of the longest rule that fits, else that of its path template.

    ``rules`` is a curated list of ``(verdict, rule)``.  Returns a row for each input row: the id column, ``host``, ``path``,
    ``rule`` (null if none fits), ``verdict``, ``template`` and ``blocked_share`` (both null where a rule decides).  URLs that are null or
    have no ``://`` have an empty host and path and are judged like any others.
    """
    host, path = host_and_path(F.col("url"))
    parsed = (
        pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"))
        .select("id", host.alias("host"), path.alias("path"))
        .withColumn("found", longest_rule(F.col("host"), F.col("path"), rules))
        .select("id", "host", "path", "found.rule", F.col("found.verdict").alias("ruled"))
    )
    paths = store.write(
        parsed.groupBy("host", "path").agg(
            F.count("*").alias("urls"), F.count("ruled").alias("labelled"), F.count_if(F.col("ruled") == BLOCK).alias("blocked")
        ),
        "paths",
    )
    templates = store.write(path_templates(paths, store), "templates")
    judged = store.write(judged_templates(templates), "judged_templates")
    unruled = templates.where("labelled = 0").join(judged, ["host", "parent", "template"])
    verdicts = store.write(unruled.select("host", "path", "template", "blocked_share"), "verdicts")
    learnt = F.when(F.col("blocked_share") > 0.5, BLOCK).otherwise(ALLOW)
    return parsed.join(verdicts, ["host", "path"], "left").select(
        F.col("id").alias(id_column), "host", "path", "rule", F.coalesce("ruled", learnt).alias("verdict"), "template", "blocked_share"
    )

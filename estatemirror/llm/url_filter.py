"""Allow or block pages by URL, using a sort-merge range join built from plain DataFrame operations.

A rule has a host and a path. It matches URLs on that host or any subdomain whose path starts with
the rule's path. With the host labels reversed (``com.example.www.``), both conditions become prefix
matches, and the keys that share a prefix form an interval in sort order.

These intervals are either nested or disjoint. A sweep over the sorted keys pushes each interval at its
start and pops it at its end, so the stack holds exactly the intervals that contain the current key.
The first sweep finds the rule hosts that match each host. The second finds the longest matching path for
each of them, so a site with millions of path rules costs no more than any other. Neither side is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatemirror.functions.columns import ascii_lower
from estatemirror.llm.range_blocks import RangeBlocks
from estatemirror.operators.frames import union_all
from estatemirror.operators.joins import skew_safe_join
from estatemirror.storage.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# This byte never occurs in UTF-8, so a prefix followed by it sorts after every key with that prefix.
_UPPER_BOUND_BYTE = b"\xff"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row, replacing existing columns with those names.

    The host is the part of ``url`` from the first ``://`` to ``/``, ``?``, ``#`` or the end, with A-Z lowercased.
    The path follows, up to ``?``, ``#`` or the end. Both are empty if the URL is null or has no ``://``.

    The longest matching rule applies, with ties broken by the longer host, and ``rule`` holds its host and
    path. If no rule matches, ``rule`` is null and the verdict is ``default``. Duplicate pages are kept.

    Args:
        rules: Rows of ``host``, ``path`` and ``verdict``. A null path matches any path. Rules with a null host,
            or a verdict other than ``allow`` or ``block``, are ignored. If a rule has both, ``block`` takes precedence.
    """
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    parsed_df = pages.drop("host", "path", "rule", "verdict").withColumns(
        {"host": ascii_lower(host), "path": path}
    )
    urls_df = materialize(parsed_df.select("host", "path").distinct())
    valid_rules_df = rules.where(
        F.isnotnull("host") & F.col("verdict").isin(ALLOW, BLOCK)
    )
    rules = valid_rules_df.groupBy(
        ascii_lower("host").alias("host"), F.coalesce("path", F.lit("")).alias("path")
    )
    rules = materialize(rules.agg(F.max("verdict").alias("verdict")))

    reversed_host = F.concat(
        F.array_join(F.reverse(F.split("host", r"\.")), "."), F.lit(".")
    )
    host_prefixes_df = rules.select(
        reversed_host.alias("key"), reversed_host.alias("entry")
    ).distinct()
    host_stacks_df = _join_matching_prefixes(
        urls_df.withColumn("key", reversed_host), host_prefixes_df
    )
    host_matches_df = host_stacks_df.select(
        "host", "path", F.explode("stack").alias("site")
    )

    path_key = F.concat("site", F.lit("/"), "path").alias("key")
    rule_name = F.concat("host", "path")
    precedence = F.length(rule_name).alias("length"), F.length("host").alias(
        "host_length"
    )
    entry = F.struct(*precedence, rule_name.alias("rule"), "verdict")
    path_prefixes_df = rules.withColumn("site", reversed_host).select(
        path_key, entry.alias("entry")
    )
    path_stacks_df = _join_matching_prefixes(
        materialize(host_matches_df.select("host", "path", path_key)), path_prefixes_df
    )

    longest_match_df = path_stacks_df.groupBy("host", "path").agg(
        F.max(F.element_at("stack", -1)).alias("entry")
    )
    joined_df = skew_safe_join(
        parsed_df,
        longest_match_df.select("host", "path", "entry.rule", "entry.verdict"),
        ["host", "path"],
    )
    return joined_df.withColumn("verdict", F.coalesce("verdict", F.lit(default)))


def _join_matching_prefixes(probes_df: DataFrame, prefixes_df: DataFrame) -> DataFrame:
    """Return the probe rows whose ``key`` starts with the ``key`` of at least one prefix.

    ``stack`` lists the ``entry`` of each matching prefix, shortest first. Prefix keys must be unique.

    The key range is partitioned into blocks that are swept independently. An interval is reopened in
    every block it overlaps, and probes are salted so that equal keys can span several blocks.
    """
    key = F.col("key").cast("binary")
    lower_bound = _salted_sort_key(key)
    upper_bound = _salted_sort_key(F.concat(key, F.lit(_UPPER_BOUND_BYTE)))
    salted_df = probes_df.select(
        "*", _salted_sort_key(key, F.xxhash64(*probes_df.columns)).alias("position")
    ).drop("key")
    intervals_df = prefixes_df.select(
        "entry", lower_bound.alias("position"), upper_bound.alias("end")
    )
    blocks = RangeBlocks(
        salted_df.select("position").union(intervals_df.select("position"))
    )
    first_block = blocks.of(F.col("position"))
    last_block = blocks.of(F.col("end"))

    pushes_df = intervals_df.select(
        "position",
        "entry",
        F.explode(F.sequence(first_block, last_block)).alias("block"),
    )
    pops_df = intervals_df.select(
        F.col("end").alias("position"), last_block.alias("block")
    )
    events_df = materialize(
        union_all(
            [
                pushes_df.withColumn("step", F.lit(1)),
                pops_df.withColumn("step", F.lit(-1)),
            ]
        )
    )
    running_window = (
        Window.partitionBy("block")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    depth = F.sum("step").over(running_window).cast("int").alias("depth")
    max_depth = events_df.select(depth).agg(F.max("depth")).first()[0] or 1

    # Each stack level holds the last entry pushed at that level, and ``depth`` is the number of active levels.
    levels = [
        F.last(F.expr(f"IF(depth = {level}, entry, NULL)"), True).over(running_window)
        for level in range(1, max_depth + 1)
    ]
    sweep_df = union_all(
        [events_df, salted_df.withColumn("block", first_block)]
    ).select("*", depth)
    stacks_df = sweep_df.withColumn(
        "stack", F.slice(F.array(*levels), 1, F.col("depth"))
    )
    return stacks_df.where("step IS NULL AND depth > 0").select(
        *probes_df.drop("key").columns, "stack"
    )


def _salted_sort_key(key: Column, salt: Column | None = None) -> Column:
    """Build a ``(key, salt)`` sort key. An unsalted key sorts before all salted values of the same key."""
    return F.struct(
        key.alias("key"),
        (F.lit(None).cast("bigint") if salt is None else salt).alias("salt"),
    )

"""Judging URLs by a list of blocked and allowed hosts and folders.

A rule is a canonical URL without its scheme, such as ``example.net/en/``: it fits its host,
all subdomains, and every path that starts with the rule's.  The longest fitting rule wins.
A URL therefore stands for the few canonical forms that a rule could have: each of its host's
suffixes with each of its path's folders.  A blocked Bloom filter of the listed rules passes
those that may be listed, and an exact join with the list removes the false hits.

Everything runs as DataFrame expressions.  A null URL, or one without ``://``, has an empty
host and path and fits no rule.  Repeated pages are judged one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Bits of the filter per listed rule, and the bits that a rule sets in its 64-bit block.
BITS_PER_RULE, BITS_SET = 16, 4

#: Parts that the pages of one rule are dealt to, since a rule such as ``net/`` may fit a third of them.
PARTS = 64


def host_of(url: Column) -> Column:
    after = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(after, _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def canonical_forms(host: Column, path: Column, most_labels: int, most_folders: int) -> Column:
    """Every rule that would fit: suffixes of the host times folders of the path.

    Forms with more labels or folders than any rule has are left out, so long URLs have few.
    """
    labels, folders = F.split(host, r"\."), F.split(path, "/", most_folders + 1)
    suffixes = F.transform(F.sequence(F.greatest(F.lit(1), F.size(labels) - most_labels + 1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.transform(F.sequence(F.lit(1), F.size(folders) - 1),
                         lambda i: F.concat(F.array_join(F.slice(folders, F.lit(1), i), "/"), F.lit("/")))
    forms = F.flatten(F.transform(suffixes, lambda s: F.transform(starts, lambda p: F.concat(s, p))))
    return F.when(path.startswith("/") & (host != ""), forms).otherwise(F.array().cast("array<string>"))


def block_of(form: Column, blocks: int | Column) -> Column:
    return F.pmod(F.xxhash64(form), F.lit(blocks)).cast("int")


def mask_of(form: Column) -> Column:
    """The bits that a form sets in its block."""
    bits = F.xxhash64(F.lit("bits"), form)
    places = F.transform(F.sequence(F.lit(0), F.lit(BITS_SET - 1)),
                         lambda i: F.call_function("shiftright", bits, i * 6).bitwiseAND(F.lit(63)).cast("int"))
    return F.aggregate(places, F.lit(0).cast("long"),
                       lambda done, i: done.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), i)))


def bloom_filter(rules: DataFrame, max_blocks: int = 1 << 20) -> tuple[Column, int]:
    """The filter as an array of 64-bit blocks, and their number.

    ``max_blocks`` bounds its size (8 MB by default); a longer list only passes more forms
    on to the exact join.
    """
    blocks = min(max_blocks, rules.count() * BITS_PER_RULE // 64 + 1)
    filled = rules.select(block_of(F.col("rule"), blocks).alias("block"), mask_of(F.col("rule")).alias("mask"))
    empty = rules.sparkSession.range(blocks).select(F.col("id").cast("int").alias("block"),
                                                    F.lit(0).cast("long").alias("mask"))
    words = filled.unionAll(empty).groupBy("block").agg(F.bit_or("mask").alias("mask"))
    packed = words.agg(F.array_sort(F.collect_list(F.struct("block", "mask"))).alias("all"))
    return packed.select(F.col("all.mask")).scalar(), blocks


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", keep: list[str] | None = None,
               default: str = ALLOW) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to each page.

    ``rules`` has the columns ``rule`` (host and path, ending in ``/``) and ``verdict``.
    URLs that fit no rule get the ``default`` verdict.  Rules that are null are ignored; of
    two verdicts for one rule, blocking wins.
    """
    new = ("host", "path", "rule", "verdict")
    keep = [c for c in (pages.columns if keep is None else keep) if c not in new]
    listed = (rules.where(F.col("rule").isNotNull())
                   .select(F.translate("rule", _UPPER, _LOWER).alias("_lower"), "rule", "verdict")
                   .select(F.concat(F.substring_index("_lower", "/", 1),
                                    F.expr("substring(rule, length(substring_index(rule, '/', 1)) + 1)")).alias("rule"),
                           "verdict")
                   .groupBy("rule").agg(F.max("verdict").alias("_listed_verdict")))
    host = F.substring_index("rule", "/", 1)
    longest = listed.agg(F.max(F.size(F.split(host, r"\."))), F.max(F.size(F.split("rule", "/")) - 1)).first()
    most_labels, most_folders = [max(1, n or 0) for n in longest]
    words, blocks = bloom_filter(listed)
    form = F.col("_form")
    may_be_listed = F.get(words, block_of(form, blocks)).bitwiseAND(mask_of(form)) == mask_of(form)
    rows = (pages.select(F.struct(*keep).alias("_page"), host_of(F.col(url)).alias("host"),
                         path_of(F.col(url)).alias("path"))
                 .withColumn("_row", F.monotonically_increasing_id())
                 .select("*", F.posexplode_outer(canonical_forms(F.col("host"), F.col("path"), most_labels, most_folders)).alias("_at", "_form"))
                 .withColumn("_hit", F.coalesce(may_be_listed, F.lit(False)))
                 .where("_hit or coalesce(_at, 0) = 0"))  # each page keeps one row at least
    none = F.concat(F.lit("no rule "), F.col("_row").cast("string"))  # spreads rows without a hit
    in_parts = listed.select(F.col("rule").alias("_rule"), "_listed_verdict",
                             F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("_rule_part"))
    hits = (rows.withColumn("_form", F.when(F.col("_hit"), form).otherwise(none))
                .withColumn("_part", F.pmod(F.xxhash64("_row"), F.lit(PARTS)).cast("int"))
                .join(in_parts, (F.col("_form") == F.col("_rule")) & (F.col("_part") == F.col("_rule_part")), "left"))
    best = F.max(F.when(F.col("_rule").isNotNull(), F.struct(
        F.length("_rule").alias("length"), F.length(F.substring_index("_rule", "/", 1)).alias("host_length"),
        F.col("_rule").alias("rule"), F.col("_listed_verdict").alias("verdict"))))
    return (hits.groupBy("_row").agg(F.first("_page").alias("_page"), F.first("host").alias("host"),
                                     F.first("path").alias("path"), best.alias("_best"))
                .select(*[F.col("_page")[c].alias(c) for c in keep], "host", "path",
                        F.col("_best.rule").alias("rule"),
                        F.coalesce("_best.verdict", F.lit(default)).alias("verdict")))

"""Allows or blocks URLs by rules for hosts and paths, with built-in functions only.

A rule is a key such as ``example.com/de/``. A URL has one key for each shape that rules have: so
many labels from the end of its host, and so many characters from the start of its path. Those keys
are the universe of a Bloom filter cascade, which says exactly which of them are rules. A second
cascade, over the rules alone, says which rules block. The pages are neither joined nor shuffled.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from anaquel.llm.bloom_cascade import MAX_CASCADE_BYTES, CascadeTooLarge, build_cascade
from anaquel.llm.tasks import temp_column_name, whole_text
from anaquel.operators.joins import lookup
from anaquel.scratch import pin_table

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = "://([^/?#]*+)([^?#]*+)"


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    max_bytes: int = MAX_CASCADE_BYTES,
) -> DataFrame:
    """Add host, path, rule and verdict to every row with a ``url``, replacing columns so named.

    The host follows the first ``://`` and has A-Z in lower case; the path follows it, up to ``?``
    or ``#``. Nothing else is normalized or shortened. Both are '' if the URL is null or has no
    ``://``. Repeated rows all stay, and no rows give no rows.

    ``rules`` has host, path and verdict. A rule fits its host and all subdomains, if the URL's path
    starts with the rule's; a null path is ''. The longest rule wins, then the one with the longer
    host, and a rule listed with both verdicts blocks. Where none fits, rule is null and verdict is
    ``default``. Rules without a host, or with another verdict than allow and block, are ignored.

    A list too long for cascades of ``max_bytes`` each is joined instead, with the same result.
    """
    host, path = (
        F.regexp_extract(whole_text("url"), _HOST_AND_PATH, part) for part in (1, 2)
    )
    located = pages.withColumns({"host": _ascii_lower(host), "path": path})
    listed = pin_table(_deduplicate_rules(rules))
    keys = _candidate_rule_keys(listed)
    try:
        is_rule = build_cascade(
            listed, located.select(F.explode(keys).alias("key")), max_bytes
        )
        is_block = build_cascade(listed.filter("blocks"), listed, max_bytes)
    except CascadeTooLarge:
        return _classify_by_join(located, listed, keys, default)
    fitting = F.transform(F.filter(keys, is_rule.holds), _precedence)
    ruled = located.withColumn("rule", F.array_max(fitting)["key"])
    return ruled.withColumn("verdict", _verdict(is_block.holds(F.col("rule")), default))


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    """The rules that some URL could fit, as key, its shape, and whether it blocks."""
    host = _ascii_lower(whole_text("host")).alias("host")
    usable = rules.select(host, whole_text("path"), whole_text("verdict")).filter(
        F.col("verdict").isin(ALLOW, BLOCK)
        & F.col("host").rlike(r"\A[^/]++\z")
        & F.col("path").rlike(r"\A(/|\z)")
    )
    return usable.groupBy(
        F.concat("host", "path").alias("key"),
        (F.regexp_count("host", F.lit(r"\.")) + 1).alias("n_labels"),
        F.length("path").alias("path_length"),
    ).agg(F.bool_or(F.col("verdict") == BLOCK).alias("blocks"))


def _candidate_rule_keys(listed: DataFrame) -> Column:
    """The rules that would fit a URL, one of each shape. Shapes are pairs of lengths, so few."""
    distinct = (
        listed.select(F.to_json(F.struct("n_labels", "path_length")))
        .distinct()
        .collect()
    )
    text = f"[{','.join(sorted(shape for (shape,) in distinct))}]"
    shapes = F.from_json(F.lit(text), "array<struct<n_labels int, path_length int>>")

    def key(shape: Column) -> Column:
        domain = F.call_function(
            "substring_index", F.col("host"), F.lit("."), -shape["n_labels"]
        )
        return F.concat(domain, F.left("path", shape["path_length"]))

    return F.transform(
        F.filter(shapes, lambda s: s["path_length"] <= F.octet_length("path")), key
    )


def _classify_by_join(
    located: DataFrame, listed: DataFrame, keys: Column, default: str
) -> DataFrame:
    place = temp_column_name(located, "place")
    winner = temp_column_name(located, "winner")
    placed = located.withColumn(place, F.concat("host", "path"))
    fitting = lookup(
        placed.select(place, F.explode(keys).alias("key")), listed, "key", "inner"
    )
    best = F.max_by(F.struct("key", "blocks"), _precedence(F.col("key"))).alias(winner)
    ruled = lookup(placed, fitting.groupBy(place).agg(best), place)
    ruled = ruled.withColumn("rule", F.col(winner)["key"])
    verdict = _verdict(F.col(winner)["blocks"], default)
    return ruled.withColumn("verdict", verdict).drop(place, winner)


def _precedence(key: Column) -> Column:
    return F.struct(
        F.length(key), F.length(F.substring_index(key, "/", 1)), key.alias("key")
    )


def _verdict(blocks: Column, default: str) -> Column:
    return F.when(F.col("rule").isNull(), default).when(blocks, BLOCK).otherwise(ALLOW)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)

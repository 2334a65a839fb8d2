"""Resolves requested codes to items.

Only the requested code is stripped; stored codes are compared as is. Matching is case-sensitive,
and a code shared by several items resolves to the lowest id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anaquel.functions.codes import strip_code
from anaquel.operators.joins import anti_join, semi_join, lookup
from anaquel.operators.rows import (
    force_repartition,
    first_per_key,
    descending_time_key,
    nulls_last,
    update_where,
)
from anaquel.scratch import pin

# Sentinel item_id for a request whose code matches no item.
NO_ITEM = 0

_ROWS_PER_CHUNK = 50_000

# Edits are generated in windows of this many characters; the rest of the code is hashed.
_WINDOW = 64


def look_up_codes(requests: DataFrame, items: DataFrame) -> DataFrame:
    """Add stripped_code, n_matches and item_id (null if unmatched) to rows with an item_code."""
    items_by_code = items.groupBy(F.col("item_code").alias("stripped_code")).agg(
        F.expr("count(*) AS n_matches"), F.expr("min(item_id) AS item_id")
    )
    stripped = requests.withColumn("stripped_code", strip_code("item_code"))
    return lookup(stripped, items_by_code, "stripped_code").fillna({"n_matches": 0})


def get_requested_items(requests: DataFrame, items: DataFrame) -> DataFrame:
    """Return the id and code of the items that match at least one request."""
    codes = requests.select(strip_code("item_code").alias("item_code"))
    return semi_join(items.select("item_id", "item_code"), codes, "item_code")


def with_item_ids(requests: DataFrame, items: DataFrame) -> DataFrame:
    """Add item_id to every request row, using :data:`NO_ITEM` for unmatched codes."""
    resolved = look_up_codes(requests, items).fillna({"item_id": NO_ITEM})
    return resolved.select(*requests.columns, "item_id")


def get_distinct_raw_codes(
    requests: DataFrame, *group_cols: str, order: str = "row_no"
) -> DataFrame:
    """Return the distinct raw codes, including null, each with its first_row_no."""
    return requests.groupBy(*group_cols, "item_code").agg(
        F.min(order).alias("first_row_no")
    )


def id_lists(
    requests: DataFrame, items: DataFrame, request_col: str, order: str
) -> DataFrame:
    """Return id_list and n_ids for each request's distinct raw codes, in first-seen order."""
    return aggregate_id_lists(
        look_up_codes(
            get_distinct_raw_codes(requests, request_col, order=order), items
        ),
        request_col,
    )


def aggregate_id_lists(resolved: DataFrame, request_col: str) -> DataFrame:
    """Like :func:`id_lists`, for :func:`get_distinct_raw_codes` rows that have an item_id.

    Long requests are sorted and concatenated in chunks, so the final task only merges the strings.
    """
    chunks = resolved.groupBy(
        request_col, F.expr(f"first_row_no DIV {_ROWS_PER_CHUNK} AS piece_no")
    ).agg(
        F.expr(
            "listagg(string(item_id), ',') WITHIN GROUP (ORDER BY first_row_no) AS piece"
        ),
        F.expr("count(item_id) AS n_ids"),
    )
    return chunks.groupBy(request_col).agg(
        F.expr(
            "coalesce(listagg(piece, ',') WITHIN GROUP (ORDER BY piece_no), '') AS id_list"
        ),
        F.expr("sum(n_ids) AS n_ids"),
    )


def summarize_requested_codes(requests: DataFrame, items: DataFrame) -> DataFrame:
    """Return n_requests and the matching item_id, if any, for each distinct stripped code."""
    counts = _count_requests_by_code(requests).withColumnRenamed(
        "stripped_code", "item_code"
    )
    return look_up_codes(counts, items).select("stripped_code", "n_requests", "item_id")


def activate(items: DataFrame, requested: DataFrame) -> DataFrame:
    """Activate the items in a :func:`summarize_requested_codes` result.

    Adds n_requests and an ``activated`` flag that marks the changed rows.
    """
    with_counts = lookup(items, requested.select("item_id", "n_requests"), "item_id")
    with_counts = with_counts.fillna({"n_requests": 0})
    return update_where(
        with_counts.withColumn(
            "activated", F.expr("n_requests > 0 AND NOT active <=> 1")
        ),
        F.col("activated"),
        active=1,
        annul_reason=None,
        annulled_at=None,
        annulled_by=None,
    )


def find_unknown_codes(requests: DataFrame, items: DataFrame) -> DataFrame:
    """Return the non-empty stripped codes that match no item, with n_requests."""
    counts = _count_requests_by_code(requests).filter("stripped_code <> ''")
    return anti_join(
        counts, items.selectExpr("item_code AS stripped_code"), "stripped_code"
    )


def with_historical_matches(
    unknown_codes: DataFrame, items: DataFrame, history: DataFrame
) -> DataFrame:
    """Add the count of existing items that previously had each code, and the most recent one."""
    past_codes = history.groupBy(F.col("item_code").alias("stripped_code"), "item_id")
    past_codes = past_codes.agg(F.max("registered_at").alias("held_at"))
    latest = first_per_key(
        lookup(past_codes, items.select("item_id"), "item_id", "left_semi"),
        "stripped_code",
        [*nulls_last(descending_time_key("held_at")), "item_id"],
        F.expr("count(*) AS n_items"),
    )
    return unknown_codes.join(latest, "stripped_code", "left").selectExpr(
        *unknown_codes.columns, "coalesce(n_items, 0) AS n_items", "item_id", "held_at"
    )


def find_similar_codes(unknown_codes: DataFrame, items: DataFrame) -> DataFrame:
    """Find all stored codes at Levenshtein distance 1 from each unknown code.

    The join key is a hash of (position, code without that position), where position 0 removes
    nothing. Codes share a key when they are one edit apart, so the join generates only matching
    pairs, and the alphabet size bounds the number of stored codes per key. Only hashes are joined,
    so a long code expands to many small rows; candidate pairs are then compared exactly.
    """
    requested = pin(_with_code_hash(unknown_codes.selectExpr("stripped_code AS code")))
    stored = pin(
        _with_code_hash(items.selectExpr("item_code AS code").dropna().distinct())
    )
    deletion_sql = "overlay(part PLACING '' FROM i FOR 1)"
    stored_keys = _build_edit_keys(
        stored, [0], f"i, IF(i = 0, part, {deletion_sql})", first=0
    )
    requested_keys = _build_edit_keys(
        requested,
        [-1, 0, 1],
        f"IF(growth < 0, 0, i), IF(growth > 0, part, {deletion_sql})",
        first=1,
    )
    # Force a sort-merge join: Spark's size estimate misses the explode and might cause a broadcast.
    pairs = requested_keys.join(
        stored_keys.selectExpr("id AS stored_id", "key").hint("merge"), "key"
    )
    pairs = pairs.groupBy("id", "stored_id").agg(F.min("place").alias("place"))
    pairs = lookup(pairs, stored.toDF("stored_id", "other"), "stored_id")
    unedited_sql = "left({0}, place - 1) || right({0}, greatest(length(code), length(other)) - place)"
    match_sql = f"IF({unedited_sql.format('code')} = {unedited_sql.format('other')}, other, NULL)"
    return (
        requested.join(pairs, "id", "left")
        .groupBy(F.col("code").alias("stripped_code"))
        .agg(F.expr(f"sort_array(collect_set({match_sql})) AS candidates"))
        .withColumn("n_candidates", F.size("candidates").cast("long"))
    )


def _with_code_hash(codes: DataFrame) -> DataFrame:
    return force_repartition(codes, "code").selectExpr("xxhash64(code) AS id", "code")


def _build_edit_keys(
    codes: DataFrame, length_deltas: list[int], edit_sql: str, first: int
) -> DataFrame:
    """Return (id, place, key) for ``edit_sql`` at each position i and each target length delta."""
    targets = codes.withColumn("growth", F.explode(F.lit(length_deltas)))
    targets = targets.selectExpr("*", "length(code) + growth AS n")
    windows = targets.selectExpr(
        "*", f"explode(sequence(0, greatest(n - 1, 0), {_WINDOW})) AS head"
    )
    suffix_length = f"greatest(n - head - {_WINDOW}, 0)"
    # Using a generator prevents Spark from recomputing these two columns for every position.
    split_sql = f"""inline(array(struct(
        xxhash64(n, left(code, head), right(code, {suffix_length})) AS rest,
        substr(code, head + 1, n - growth - head - {suffix_length}) AS part)))"""
    positions = f"explode(sequence({first}, length(part) + int(growth > 0))) AS i"
    edits = windows.selectExpr("id", "growth", "head", split_sql).selectExpr(
        "*", positions
    )
    return edits.selectExpr(
        "id", "head + i AS place", f"xxhash64(rest, {edit_sql}) AS key"
    )


def _count_requests_by_code(requests: DataFrame) -> DataFrame:
    with_code = requests.filter("item_code IS NOT NULL")
    by_code = with_code.groupBy(strip_code("item_code").alias("stripped_code"))
    return by_code.agg(F.expr("count(*) AS n_requests"))

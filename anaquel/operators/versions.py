"""SCD Type 2 history: every insert or update of a location opens a new version.

An UPDATE with a modification time also closes all open versions at that time. Nothing else closes
a version, and changes apply in seq order regardless of their timestamps. Several versions can
therefore be open at once, and one can end before it starts. This reflects the source feed and is
deliberately not corrected.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anaquel.operators.interval_join import aggregate_covering_intervals
from anaquel.operators.joins import anti_join, semi_join, lookup
from anaquel.operators.rows import (
    first_per_key,
    descending_time_key,
    nulls_last,
    union_by_name,
    with_defaults,
)
from anaquel.operators.timeline import Timeline, first_after
from anaquel.schemas import LOCATION
from anaquel.scratch import pin_measured, pin_table

KEY = "location_id"
TRACKED_COLUMNS = tuple(LOCATION.names)

_VALID_FROM = "coalesce(modified_at, changed_at) AS valid_from"
_IS_AFFECTED = (
    "_earliest IS NOT NULL AND (valid_to IS NULL OR closed_by > _earliest) IS TRUE"
)
_CURRENT_COLUMNS = ("location_code", "location_name", "site_id", "owner_id", "status")


def open_versions(
    changes: DataFrame, tracked_columns: Sequence[str] = TRACKED_COLUMNS
) -> DataFrame:
    """Return one version per INSERT or UPDATE; closes_at is when it closes earlier versions."""
    return changes.filter("op IN ('INSERT', 'UPDATE')").selectExpr(
        "seq",
        *tracked_columns,
        _VALID_FROM,
        "IF(op = 'UPDATE', modified_at, NULL) AS closes_at",
    )


def close_versions(versions: DataFrame, key: str = KEY) -> DataFrame:
    """Deduplicate the versions and add valid_to and closed_by, the seq of the closing change."""
    return _with_valid_to(versions.distinct(), Timeline(versions, key, "seq"))


def _with_valid_to(versions: DataFrame, timeline: Timeline) -> DataFrame:
    closing_event = F.expr("IF(closes_at IS NULL, NULL, struct(closes_at, seq))")
    closed = timeline.scan(versions, closer=first_after(closing_event))
    return closed.selectExpr(
        *versions.columns, "closer.closes_at AS valid_to", "closer.seq AS closed_by"
    )


def build_history(
    changes: DataFrame, key: str = KEY, tracked_columns: Sequence[str] = TRACKED_COLUMNS
) -> DataFrame:
    """Build the full history by replaying a change feed from scratch."""
    return close_versions(open_versions(changes, tracked_columns), key).drop(
        "closes_at", "closed_by"
    )


def extend_history(
    history: DataFrame,
    changes: DataFrame,
    key: str = KEY,
    tracked_columns: Sequence[str] = TRACKED_COLUMNS,
) -> DataFrame:
    """Apply the next batch of the feed to a history, skipping changes that were already applied."""
    new_versions = anti_join(open_versions(changes, tracked_columns), history, "seq")
    first_closing = (
        new_versions.filter("closes_at IS NOT NULL")
        .groupBy(key)
        .agg(F.min_by("closes_at", "seq").alias("valid_to"))
    )
    previously_open = lookup(
        history.filter("valid_to IS NULL").drop("valid_to"), first_closing, key
    )
    merged = union_by_name(
        [
            history.filter("valid_to IS NOT NULL"),
            previously_open,
            close_versions(new_versions, key),
        ]
    )
    return merged.select(*history.columns)


def revise_history(
    history: DataFrame,
    changes: DataFrame,
    key: str = KEY,
    only_touched: bool = False,
    applied: DataFrame | None = None,
) -> DataFrame:
    """Apply changes like :func:`extend_history`, but allow them to arrive out of order.

    The result keeps closes_at and closed_by, which are needed to apply future late changes. With
    ``only_touched``, it contains only the new versions and those whose end may change. The output
    of :func:`get_affected_versions` is then sufficient as ``history``, provided that ``applied``
    lists the seqs in the full history.
    """
    applied = history if applied is None else applied
    new_versions = anti_join(open_versions(changes), applied, "seq").distinct()
    annotated = _with_earliest_change(history, changes, key)
    affected = annotated.filter(_IS_AFFECTED).drop("_earliest", "valid_to", "closed_by")
    to_revise, n_rows = pin_measured(
        union_by_name([affected, new_versions]), "count(*)"
    )
    revised = _with_valid_to(to_revise, Timeline(to_revise, key, "seq", n_rows))
    unaffected = annotated.filter(f"NOT ({_IS_AFFECTED})").drop("_earliest")
    return revised if only_touched else union_by_name([unaffected, revised])


def get_affected_versions(
    history: DataFrame, changes: DataFrame, key: str = KEY
) -> DataFrame:
    """Return the versions whose end the changes may alter. Those closed earlier are not shuffled."""
    (min_seq,) = open_versions(changes).agg(F.min("seq")).first()
    is_recent = F.col("valid_to").isNull() | (F.col("closed_by") > F.lit(min_seq))
    annotated = _with_earliest_change(history, changes, key)
    return annotated.filter(is_recent).filter(_IS_AFFECTED).drop("_earliest")


def _with_earliest_change(
    history: DataFrame, changes: DataFrame, key: str
) -> DataFrame:
    earliest = open_versions(changes).groupBy(key).agg(F.min("seq").alias("_earliest"))
    return lookup(
        with_defaults(history, closed_by=F.lit(None).cast("long")), earliest, key
    )


def get_versions_to_revise(
    history: DataFrame, changes: DataFrame, key: str = KEY
) -> DataFrame:
    """Return the versions whose end must be computed or recomputed for changes in any order.

    ``history`` is an earlier result of :func:`close_versions`. A version that was closed before
    its key's earliest new change cannot be affected and is excluded.
    """
    new_versions = open_versions(changes)
    earliest = new_versions.groupBy(key).agg(F.min("seq").alias("earliest"))
    candidates = lookup(history, earliest, key, "inner")
    affected = candidates.filter("closed_by IS NULL OR closed_by > earliest")
    return union_by_name([new_versions, affected.select(*new_versions.columns)])


def get_current_locations(history: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each location's state from its last change, or its latest open version if unchanged."""
    state = changes.selectExpr(
        KEY, *_CURRENT_COLUMNS, _VALID_FROM, "seq AS last_seq", "op"
    )
    changed = (
        first_per_key(state, KEY, ["-last_seq"]).filter("op <> 'DELETE'").drop("op")
    )
    still_open = history.filter("valid_to IS NULL").select(
        KEY, *_CURRENT_COLUMNS, "valid_from"
    )
    latest_open = first_per_key(
        still_open,
        KEY,
        [descending_time_key("valid_from"), *nulls_last(*_CURRENT_COLUMNS)],
    )
    return union_by_name(
        [changed, latest_open.join(changes.select(KEY).distinct(), KEY, "left_anti")]
    )


def find_backdated_conflicts(
    history: DataFrame, changes: DataFrame, grace_period: timedelta
) -> DataFrame:
    """For each change backdated beyond ``grace_period``, summarize the versions valid at its date.

    Each change is compared with the history as of its seq: versions closed before it keep their
    end, and the rest are open-ended. The latter are exactly those closed by the change itself, or
    by the same change that closes its own version. Each version is therefore matched both as
    closed and as open, in each case across all owners and for its own owner.
    """
    is_backdated = F.col("changed_at") - F.col("modified_at") > F.lit(grace_period)
    backdated = changes.filter(F.expr("op IN ('INSERT', 'UPDATE')") & is_backdated)
    versions = revise_history(
        *(semi_join(rows, backdated, KEY) for rows in (history, changes))
    )
    time_columns = "valid_from", "valid_to", "closes_at"
    versions = pin_table(
        versions.select(KEY, "seq", "owner_id", "closed_by", *time_columns)
    )
    backdated_versions = semi_join(versions, backdated, "seq")

    point_columns = ("valid_from AS at", "seq")
    closing_seq = "IF(closes_at IS NULL, closed_by, seq)"
    points = union_by_name(
        _explode_owner_scopes(backdated_versions, until, *point_columns)
        for until in (None, closing_seq)
    )
    version_columns = (
        "valid_from AS start",
        "struct(valid_from, seq, ~owner_id AS not_owner) AS value",
    )
    end_columns = "valid_to AS end", "coalesce(closed_by, seq) AS since"
    closed = _explode_owner_scopes(
        versions.filter("valid_to IS NOT NULL"), None, *version_columns, *end_columns
    )
    still_open = versions.filter("valid_to IS NULL OR closed_by IS NOT NULL")
    still_open = _explode_owner_scopes(
        still_open, "closed_by", *version_columns, "seq AS since"
    )
    coverage = aggregate_covering_intervals(
        points, union_by_name([closed, still_open]), [KEY, "lane"]
    )
    totals = coverage.groupBy("seq").agg(
        F.expr("sum(IF(lane.by_owner, 0, n_covering)) AS n_valid"),
        F.expr("sum(IF(lane.by_owner, -n_covering, n_covering)) AS n_other_owner"),
        F.expr("max(greatest) AS recorded"),
    )
    return backdated_versions.join(totals, "seq").selectExpr(
        "seq",
        KEY,
        "valid_from AS modified_at",
        "owner_id",
        "n_valid",
        "n_other_owner",
        "recorded.seq AS recorded_seq",
        "recorded.valid_from AS recorded_from",
        "~recorded.not_owner AS recorded_owner_id",
    )


def _explode_owner_scopes(
    rows: DataFrame, open_until: str | None, *columns: str
) -> DataFrame:
    """Explode each row into two join scopes (``lane``): all owners and its own owner.

    Both scopes are marked as open until the seq ``open_until``, or as closed if it is None.
    """
    state_fields = (
        f"{open_until is not None} AS is_open, bigint({open_until or 'NULL'}) AS until"
    )
    scope = f"struct({state_fields}, by_owner AS by_owner, IF(by_owner, owner_id, NULL) AS owner_id)"
    scopes = f"explode(transform(array(false, true), by_owner -> {scope})) AS lane"
    return rows.selectExpr(KEY, scopes, *columns)

"""Test physical plan properties that results on small tables would not reveal."""

import re

import pytest

from anaquel.cli import get_jobs
from anaquel.session import with_settings


@pytest.fixture
def plan_of(spark, messy_dir, capsys, monkeypatch):
    """Return a function that captures the physical plans of a job's checkpoints, writes and result."""
    df_class = type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    original_write = df_class.write.fget

    def print_plan(df):
        df.explain("formatted")
        return df

    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: original_checkpoint(print_plan(df))
    )
    monkeypatch.setattr(
        df_class, "write", property(lambda df: original_write(print_plan(df)))
    )

    def capture_plans(job_name: str) -> str:
        with with_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            get_jobs()[job_name](spark, messy_dir).explain("formatted")
        return capsys.readouterr().out

    return capture_plans


@pytest.mark.parametrize(
    "name",
    [
        "ambiguous_prefixes",
        "asset_migration",
        "asset_rollup",
        "audit_any_table",
        "audit_chain_breaks",
        "audit_log",
        "backdated_change_conflicts",
        "cascade_deactivate",
        "catalog_edition_diff",
        "catalog_migration",
        "catalog_rollout",
        "deactivation_impact",
        "edit_sessions",
        "family_search",
        "item_history_view",
        "location_as_of",
        "migration_reconciliation",
        "priority_rank",
        "reissue_serials",
        "resolve_codes",
        "scd2_apply",
        "source_row_numbers",
        "suggest_codes",
        "suggest_parents",
        "surrogate_keys",
    ],
)
def test_plans_have_no_single_partition_cartesian_join_forced_broadcast_or_python_udf(
    plan_of, name
):
    assert not re.findall(
        "SinglePartition|Cartesian|Broadcast|Python|Arrow", plan_of(name)
    )


@pytest.mark.parametrize(
    "name", ["compose_codes", "normalize_text", "sql_literal", "strip_code"]
)
def test_row_level_jobs_have_no_shuffle_or_python_udf(plan_of, name):
    assert not re.findall("Exchange|Python|Arrow", plan_of(name))


def test_scans_use_column_pruning_and_predicate_pushdown(plan_of):
    assert set(re.findall(r"ReadSchema: (\S+)", plan_of("resolve_codes"))) == {
        "struct<row_no:bigint,item_code:string>",
        "struct<item_id:bigint,item_code:string>",
    }
    assert re.search(r"PushedFilters: .*status,R", plan_of("filter_rows"))


def test_catalog_migration_sorts_each_level_once_and_classifies_once(plan_of):
    plans = plan_of("catalog_migration")
    assert len(re.findall(r"Arguments: rangepartitioning", plans)) == 3
    assert len(re.findall(r"Left keys .*coalesce\(_prefix", plans)) == 1


def test_asset_migration_joins_items_once_and_avoids_sort_aggregate(plan_of):
    plans = plan_of("asset_migration")
    assert len(re.findall(r"Left keys .*coalesce\(item_id", plans)) == 1
    assert "SortAggregate" not in plans


def test_class_prediction_uses_single_partition_only_for_accuracy(plan_of):
    plans = plan_of("predict_item_class")
    assert re.findall("SinglePartition|Cartesian|Broadcast|Python", plans) == [
        "SinglePartition"
    ]

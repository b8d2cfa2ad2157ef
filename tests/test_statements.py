"""Tests that compare each query with its reference SQL statement."""

import pytest

from careerrank.plans.build import Build
from careerrank.queries.catalogue import all_queries
from careerrank.queries.statements import definitions, statement
from tests.support import SqlTables, assert_same_rows, executed_plan

QUERIES_WITH_SQL = [name for name in all_queries() if name in definitions()]
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def assert_scalable(plans: list[str]) -> None:
    assert plans and not [
        operator
        for operator in UNSCALABLE_OPERATORS
        for plan in plans
        if operator in plan
    ]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(
    spark, sql_tables, messy_folder, written_plans, name
):
    result_df = all_queries()[name](spark, messy_folder)
    sql_tables(messy_folder).assert_matches(result_df, f"FROM {name}")
    assert_scalable([*written_plans, executed_plan(result_df)])


def test_shared_plans_avoid_unscalable_operators(messy, written_plans):
    fact_df = Build(messy).season_fact
    assert_scalable([*written_plans, executed_plan(fact_df)])


@pytest.mark.parametrize(
    "name",
    [
        "full_refresh",
        "era_baseline_moments",
        "link_confidence_bands",
        "legacy_coverage",
        "search_leaderboards",
        "rank_stability",
        "leaderboard_contenders",
        "stream_peak_scores",
        "score_correlations",
        "row_counts",
        "publish_site_files",
        "unmatched_name_chunks",
    ],
)
def test_query_handles_empty_inputs(spark, sql_tables, empty_folder, name):
    sql_tables(empty_folder).assert_matches(
        all_queries()[name](spark, empty_folder), f"FROM {name}"
    )


@pytest.mark.parametrize(
    "name",
    ["leaderboard", "leaderboard_contenders", "near_name_links", "propose_name_fixes"],
)
def test_query_matches_reference_sql_when_limits_are_reached(
    spark, sql_tables, sample_folder, name
):
    sql_tables(sample_folder).assert_matches(
        all_queries()[name](spark, sample_folder), f"FROM {name}"
    )


def test_statement_includes_its_dependencies(sql_tables, messy_folder):
    standalone_rows = (
        SqlTables(messy_folder).connection.sql(statement("leaderboard")).fetchall()
    )
    assert_same_rows(standalone_rows, sql_tables(messy_folder).rows("FROM leaderboard"))

"""Tests for physical plan properties that affect cluster performance but not query results."""

import re

import pytest

from seriesml.queries import evaluation, features, history, profiling, sampling
from seriesml.queries.inputs import split_archive


@pytest.fixture
def plan_of(capsys):
    def get_physical_plan(df):
        df.explain("formatted")
        return re.sub(r"#\d+L?", "", capsys.readouterr().out)

    return get_physical_plan


def test_time_split_uses_predicate_pushdown_without_shuffle(
    spark, medium_data, plan_of
):
    plan = plan_of(split_archive(spark, medium_data).test)
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(datetime", plan)
    assert "Exchange" not in plan


@pytest.mark.parametrize(
    "query",
    [
        features.all_features,
        features.lag_diff,
        history.tail_per_series,
        profiling.series_traces,
        evaluation.pr_curve,
    ],
)
def test_order_dependent_queries_are_hash_partitioned_by_block(
    spark, small_data, short_blocks, plan_of, query
):
    plan = plan_of(query(spark, small_data))
    assert re.search(r"hashpartitioning\([\w, ]+_block, ", plan)
    assert not re.search(
        "SinglePartition|CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )


def test_sampling_gaps_prunes_columns_and_avoids_arrow_udfs(
    spark, small_data, short_blocks, plan_of
):
    plan = plan_of(sampling.sampling_gaps(spark, small_data))
    assert set(re.findall("ReadSchema: (.*)", plan)) == {
        "struct<row_id:bigint,datetime:timestamp_ntz,provider:bigint>"
    }
    assert "Arrow" not in plan

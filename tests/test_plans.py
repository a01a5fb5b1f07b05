"""Physical plans: no Python UDFs in the hot path, filters and columns pushed to the scan, top-k."""

from __future__ import annotations

import pytest

from knotwork.plans import registry_jobs as rj


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [rj.country_counts_entity, rj.country_counts_intermediary, rj.time_active,
                                 rj.entity_dates, rj.node_degree, rj.connected])
def test_no_python_udfs(spark, sf0001, job):
    text = plan(job(spark, sf0001))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_label_filter_and_columns_reach_the_scan(spark, sf0001):
    text = plan(rj.country_counts_entity(spark, sf0001))
    assert "PushedFilters: [IsNotNull(label), EqualTo(label,Entity)" in text
    assert "ReadSchema: struct<label:string,countries:string>" in text


@pytest.mark.parametrize("job", [rj.time_active_top, rj.time_active_top_ascending])
def test_top_k_without_a_global_sort(spark, sf0001, job):
    text = plan(job(spark, sf0001))
    assert "TakeOrderedAndProject" in text


def test_degree_aggregates_partially_before_the_shuffle(spark, sf0001):
    text = plan(rj.node_degree(spark, sf0001))
    assert "partial_count" in text

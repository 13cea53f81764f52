"""Physical-plan checks: batch jobs stay in the JVM and read only the columns they need."""

from __future__ import annotations

import pytest

from eventide.plans import audits, items, logins, orders, topic, urls

JOBS = [
    items.run_hot_items, items.run_hot_items_report, items.run_item_window_counts, items.run_hot_items_per_category,
    items.run_behavior_window_counts, items.run_hot_items_daily, items.run_window_distinct_users_approx,
    items.run_hot_items_approx, urls.run_hot_urls, urls.run_hot_ips, urls.run_url_distinct_ips_approx,
    logins.run_login_bursts, logins.run_login_fail_sequences, logins.run_login_alert_summary,
    orders.run_order_timeout_rate, orders.run_unmatched_pays,
    topic.run_hot_items_from_topic_report, audits.run_event_type_profile,
]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_in_batch_plans(spark, sf_dir, job):
    plan = plan_text(job(spark, sf_dir))
    assert not any(node in plan for node in PYTHON_NODES), plan


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_single_partition_stage(spark, sf_dir, job):
    plan = plan_text(job(spark, sf_dir))
    assert "SinglePartition" not in plan and "Exchange SinglePartition" not in plan


def test_scans_read_only_needed_columns(spark, sf_dir):
    from eventide.sources.tables import read_table
    plan = plan_text(orders.order_outcomes(read_table(spark, sf_dir, "order_events")))
    assert "ReadSchema: struct<order_id:bigint,event_type:string,event_time:bigint,seq:bigint>" in plan
    plan = plan_text(logins.run_login_bursts(spark, sf_dir))
    assert "PushedFilters: [IsNotNull(event_type), EqualTo(event_type,fail)]" in plan


def test_top_n_limits_before_the_shuffle(spark, sf_dir):
    plan = plan_text(urls.run_hot_urls(spark, sf_dir).select("window_end", "rank"))
    assert "WindowGroupLimit" in plan

"""Every exact job against its reference SQL, on the smallest scale and on the odd tables.

The odd tables hold nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from eventide.plans import ( items, items_sql, logins_sql, orders_sql,
                             streams, topic_sql, urls_sql)
from tests.oracle import assert_same, duck

STREAMING = [
    (streams.run_hot_items_stream, items_sql.HOT_ITEMS_SQL),
    (streams.run_hot_urls_stream_restart, urls_sql.HOT_URLS_SQL),
    (streams.run_hot_items_from_topic, topic_sql.HOT_ITEMS_FROM_TOPIC_SQL),
    (streams.run_behavior_topic_to_table, topic_sql.BEHAVIOR_TOPIC_TO_TABLE_SQL),
    (streams.run_item_window_counts_live, items_sql.ITEM_WINDOW_COUNTS_SQL),
    (streams.run_login_bursts_stream, logins_sql.LOGIN_BURSTS_SQL),
    (streams.run_login_fail_sequences_stream, logins_sql.LOGIN_FAIL_SEQUENCES_SQL),
    (streams.run_order_outcomes_stream_restart, orders_sql.ORDER_OUTCOMES_SQL),
]


def _ids(cases):
    return [f.__name__.removeprefix("run_") for f, _ in cases]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(root, request.param)


@pytest.mark.parametrize("job,sql", STREAMING, ids=_ids(STREAMING))
def test_streaming_job_matches_sql(spark, sf_dir, job, sql):
    assert_same(job(spark, sf_dir), duck(sf_dir), sql)

"""Request sessions per IP, also with buckets as short as the gap."""

from __future__ import annotations

import os

import pytest

from eventide.plans import urls, urls_sql
from eventide.plans.common import requests
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("bucket", ["1 day", "30 minutes", "45 minutes"])
def test_sessions_match_sql(spark, sf01_dir, bucket):
    got = urls.url_sessions(requests(spark, sf01_dir), bucket=bucket)
    assert_same(got, duck(sf01_dir), urls_sql.URL_SESSIONS_SQL)


def test_sessions_on_odd_tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same(urls.run_url_sessions(spark, folder), duck(folder), urls_sql.URL_SESSIONS_SQL)


def test_bucket_shorter_than_gap_is_refused(spark, sf_dir):
    with pytest.raises(ValueError):
        urls.url_sessions(requests(spark, sf_dir), gap="30 minutes", bucket="10 minutes")

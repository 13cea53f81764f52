"""Reference SQL (DuckDB dialect) for the audits, used by the tests."""

EVENT_TYPE_PROFILE_SQL = """WITH t AS (
  SELECT 'login_events' AS table_name, event_type, seq FROM login_events
  UNION ALL SELECT 'order_events', event_type, seq FROM order_events
)
SELECT table_name, event_type, count(*) AS rows, count(DISTINCT seq) AS distinct_seq
FROM t GROUP BY table_name, event_type"""

REPEATED_EVENTS_SQL = """WITH t AS (
  SELECT 'login_events' AS table_name, seq, event_time FROM login_events
  UNION ALL SELECT 'order_events', seq, event_time FROM order_events
)
SELECT table_name, seq, count(*) AS copies, min(event_time) AS event_time
FROM t GROUP BY table_name, seq HAVING count(*) >= 2"""

TOPIC_REDELIVERED_VALUES_SQL = """SELECT msg_value, count(*) AS copies, timezone('UTC', min(msg_ts)) AS first_ts
FROM behavior_messages GROUP BY msg_value HAVING count(*) >= 2"""

"""Reference SQL (DuckDB dialect) for the topic jobs and landing tables, used by the tests."""

from eventide.plans.items_sql import BEHAVIOR_ROWS_CTE, behavior_rows_cte
from eventide.plans.urls_sql import LOG_ROWS_CTE

# Records whose value is valid UTF-8 become lines; try(decode(...)) is null otherwise.
_TOPIC_LINES = ("SELECT topic_partition, msg_offset, timezone('UTC', msg_ts) AS msg_ts, "
                "try(decode(msg_value)) AS line FROM behavior_messages")
TOPIC_ROWS_CTE = behavior_rows_cte(_TOPIC_LINES, "topic_partition, msg_offset, msg_ts")

BEHAVIOR_TOPIC_DECODE_SQL = f"""WITH {TOPIC_ROWS_CTE}
SELECT topic_partition, msg_offset, user_id, item_id, category_id, behavior, ts FROM behavior_rows"""

BEHAVIOR_TOPIC_TO_TABLE_SQL = f"""WITH {TOPIC_ROWS_CTE}
SELECT topic_partition, msg_offset, msg_ts, user_id, item_id, category_id, behavior, ts FROM behavior_rows"""

HOT_ITEMS_FROM_TOPIC_SQL = f"""WITH {TOPIC_ROWS_CTE},
windowed AS (
  SELECT item_id, (epoch_s // 300 + i) * 300 AS end_s
  FROM behavior_rows, range(1, 13) AS r(i) WHERE behavior = 'pv'
), counted AS (
  SELECT end_s, item_id, count(*) AS cnt FROM windowed GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY end_s ORDER BY cnt DESC, item_id) AS rn FROM counted
)
SELECT make_timestamp(end_s * 1000000) AS window_end, CAST(rn AS INTEGER) AS rank, item_id, cnt
FROM ranked WHERE rn <= 3"""

HOT_ITEMS_FROM_TOPIC_REPORT_SQL = f"""WITH ranked_rows AS ({HOT_ITEMS_FROM_TOPIC_SQL})
SELECT window_end,
       repeat('=', 41) || '时间：' || strftime(window_end, '%Y-%m-%d %H:%M:%S') || '.0' || chr(10)
       || string_agg(printf('No%d:  商品ID=%d  浏览量=%d', rank, item_id, cnt) || chr(10), '' ORDER BY rank)
       || repeat('=', 36) || chr(10) || chr(10) AS report
FROM ranked_rows GROUP BY window_end"""

BEHAVIOR_LINES_TO_TABLE_SQL = f"""WITH {BEHAVIOR_ROWS_CTE}
SELECT user_id, item_id, category_id, behavior, ts, CAST(ts AS DATE) AS event_date FROM behavior_rows"""

ACCESS_LOG_TO_TABLE_SQL = f"""WITH {LOG_ROWS_CTE}
SELECT ip, user_id, ts, method, url, CAST(ts AS DATE) AS event_date FROM log_rows"""

TOPIC_LATENESS_SQL = f"""WITH {TOPIC_ROWS_CTE},
late AS (
  SELECT greatest(0, coalesce(max(epoch_s) OVER (
    ORDER BY epoch_us(msg_ts) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - epoch_s, 0)) AS late_s
  FROM behavior_rows
)
SELECT late_s, count(*) AS records, (SELECT count(*) FROM late l WHERE l.late_s > late.late_s) AS lost
FROM late GROUP BY late_s"""

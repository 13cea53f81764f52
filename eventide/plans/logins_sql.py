"""Reference SQL (DuckDB dialect) for the login jobs, used by the tests.

Written as self-joins and correlated subqueries over a view named ``login_events``,
independently of the bucketed window plan that Spark runs.
"""


def _bursts_sql(key: str, gap_ms: int, cols: str, extra_where: str = "") -> str:
    return f"""WITH f AS (
  SELECT * FROM login_events WHERE event_type = 'fail' {extra_where}
), flushed AS (
  SELECT a.*, (SELECT min(b.event_time) FROM f b
               WHERE b.{key} = a.{key} AND b.event_time BETWEEN a.event_time - {gap_ms} AND a.event_time)
              + {gap_ms} AS flush
  FROM f a
), grouped AS (
  SELECT *, count(*) OVER (PARTITION BY {key}, flush) AS n,
         row_number() OVER (PARTITION BY {key}, flush ORDER BY event_time, seq) AS rn
  FROM flushed
)
SELECT {cols} FROM grouped WHERE n >= 2 AND rn = 1"""


LOGIN_BURSTS_SQL = _bursts_sql("user_id", 2000, "user_id, ip, event_type, event_time, seq")
LOGIN_BURSTS_WIDE_SQL = _bursts_sql("user_id", 86_400_000, "user_id, ip, event_type, event_time, seq")
IP_LOGIN_BURSTS_SQL = _bursts_sql("ip", 2000, "ip, user_id, event_time, seq", "AND ip IS NOT NULL")

LOGIN_REPEAT_FAILURES_SQL = """WITH f AS (
  SELECT *, count(*) OVER (PARTITION BY user_id) AS n,
         row_number() OVER (PARTITION BY user_id ORDER BY event_time, seq) AS rn
  FROM login_events WHERE event_type = 'fail'
)
SELECT user_id, ip, event_type, event_time, seq FROM f WHERE n >= 2 AND rn = 1"""


def _sequences_sql(within_ms: int) -> str:
    return f"""WITH e AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_time, seq) AS pos
  FROM login_events
), f AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY pos) AS fpos
  FROM e WHERE event_type = 'fail'
)
SELECT a.user_id, a.ip AS first_ip, b.ip AS second_ip, b.event_type,
       a.event_time AS first_time, a.seq AS first_seq
FROM f a
JOIN f b ON b.user_id = a.user_id AND b.pos = a.pos + 1
JOIN f c ON c.user_id = a.user_id AND c.fpos = b.fpos + 1
WHERE c.event_time - a.event_time < {within_ms}"""


LOGIN_FAIL_SEQUENCES_SQL = _sequences_sql(2000)
LOGIN_FAIL_SEQUENCES_WIDE_SQL = _sequences_sql(86_400_000)

LOGIN_ALERT_SUMMARY_SQL = f"""WITH bursts AS ({LOGIN_BURSTS_SQL}),
seqs AS ({LOGIN_FAIL_SEQUENCES_SQL}),
b AS (SELECT user_id, count(*) AS bursts FROM bursts GROUP BY user_id),
s AS (SELECT user_id, count(*) AS sequences FROM seqs GROUP BY user_id)
SELECT coalesce(b.user_id, s.user_id) AS user_id, coalesce(bursts, 0) AS bursts,
       coalesce(sequences, 0) AS sequences
FROM b FULL OUTER JOIN s ON b.user_id = s.user_id"""

LOGIN_TAKEOVER_SUSPECTS_SQL = f"""WITH bursts AS ({LOGIN_BURSTS_SQL}),
s AS (SELECT * FROM login_events WHERE event_type = 'success'),
nexts AS (
  SELECT b.user_id, b.event_time, b.ip,
         (SELECT arg_min(struct_pack(t := s.event_time, ip := s.ip), struct_pack(t := s.event_time, q := s.seq))
          FROM s WHERE s.user_id = b.user_id
            AND (s.event_time > b.event_time OR (s.event_time = b.event_time AND s.seq > b.seq))) AS nxt
  FROM bursts b
)
SELECT user_id, event_time AS burst_time, ip AS burst_ip, nxt.t AS success_time, nxt.ip AS success_ip
FROM nexts
WHERE nxt.t IS NOT NULL AND nxt.t - event_time <= 600000 AND nxt.ip IS NOT NULL AND nxt.ip IS DISTINCT FROM ip"""

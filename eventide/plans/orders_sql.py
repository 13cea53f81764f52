"""Reference SQL (DuckDB dialect) for the order jobs, used by the tests.

Written with correlated subqueries and ``NOT EXISTS`` over a view named
``order_events``, independently of the window plan that Spark runs.
"""

_FIRST_PAY_CTE = """c AS (SELECT * FROM order_events WHERE event_type = 'create'),
p AS (SELECT * FROM order_events WHERE event_type = 'pay'),
paired AS (
  SELECT c.order_id, c.event_time AS create_time, c.seq,
         (SELECT min(p.event_time) FROM p
          WHERE p.order_id = c.order_id
            AND (p.event_time > c.event_time OR (p.event_time = c.event_time AND p.seq > c.seq))) AS pay_time
  FROM c
)"""


def _outcomes_sql(bound_s: int) -> str:
    return f"""WITH {_FIRST_PAY_CTE}
SELECT order_id,
       CASE WHEN pay_time IS NOT NULL AND pay_time - create_time < {bound_s} THEN 'success' ELSE 'timeout' END AS status,
       create_time, create_time + {bound_s} AS deadline, seq
FROM paired"""


ORDER_OUTCOMES_SQL = _outcomes_sql(900)
ORDER_OUTCOMES_WIDE_SQL = _outcomes_sql(86_400)

ORDER_TIMEOUTS_SQL = f"""WITH {_FIRST_PAY_CTE}
SELECT order_id, create_time, create_time + 900 AS deadline, seq FROM paired
WHERE pay_time IS NULL OR pay_time - create_time >= 900"""

ORDER_PAY_LATENCY_SQL = f"""WITH {_FIRST_PAY_CTE}
SELECT order_id, seq, create_time, pay_time, pay_time - create_time AS latency_s FROM paired
WHERE pay_time - create_time < 900"""

LATE_PAID_ORDERS_SQL = f"""WITH {_FIRST_PAY_CTE}
SELECT order_id, seq, create_time, pay_time, pay_time - create_time AS delay_s FROM paired
WHERE pay_time - create_time >= 900"""

ORDER_TIMEOUT_RATE_SQL = f"""WITH {_FIRST_PAY_CTE},
labelled AS (
  SELECT create_time, (pay_time IS NULL OR pay_time - create_time >= 900) AS timed_out FROM paired
)
SELECT make_timestamp((create_time // 3600) * 3600 * 1000000) AS hour_start,
       count(*) AS creates, count(*) FILTER (WHERE timed_out) AS timeouts,
       count(*) FILTER (WHERE timed_out) / count(*) AS timeout_share
FROM labelled GROUP BY 1"""

UNMATCHED_PAYS_SQL = """SELECT p.order_id, p.event_time, p.seq FROM order_events p
WHERE p.event_type = 'pay' AND NOT EXISTS (
  SELECT 1 FROM order_events c
  WHERE c.event_type = 'create' AND c.order_id = p.order_id
    AND (c.event_time < p.event_time OR (c.event_time = p.event_time AND c.seq < p.seq)))"""

ORDER_STATUS_UPSERT_SQL = f"""WITH outcomes AS ({ORDER_OUTCOMES_SQL})
SELECT DISTINCT order_id, seq, status, create_time, deadline FROM outcomes"""

ORDER_STATUS_HISTORY_SQL = """WITH known AS (
  SELECT DISTINCT order_id, seq, event_type AS status, event_time FROM order_events WHERE event_type IS NOT NULL
), starts AS (
  SELECT * FROM known QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY order_id ORDER BY event_time, seq)
)
SELECT order_id, seq, status, event_time AS valid_from, lead(event_time) OVER later AS valid_to,
       lead(event_time) OVER later IS NULL AS is_current
FROM starts WINDOW later AS (PARTITION BY order_id ORDER BY event_time, seq)"""

REFUNDS_DUE_SQL = """WITH known AS (
  SELECT DISTINCT order_id, seq, event_type AS kind, event_time AS t FROM order_events
  WHERE event_type IN ('create', 'pay', 'cancel')
), pays AS (
  SELECT p.order_id, p.seq, p.t,
         (SELECT max({'t': e.t, 'seq': e.seq, 'kind': e.kind}) FROM known e
          WHERE e.order_id = p.order_id AND (e.t, e.seq) < (p.t, p.seq)) AS before,
         (SELECT min({'t': e.t, 'seq': e.seq, 'kind': e.kind}) FROM known e
          WHERE e.order_id = p.order_id AND (e.t, e.seq) > (p.t, p.seq) AND e.kind <> 'pay') AS after
  FROM known p WHERE p.kind = 'pay'
)
SELECT order_id, seq, t AS pay_time,
       CASE WHEN before IS NULL THEN 'unknown' WHEN before.kind = 'pay' THEN 'repeated' WHEN before.kind = 'cancel' THEN 'cancelled'
            WHEN t - before.t >= 900 THEN 'late' ELSE 'cancelled' END AS reason
FROM pays
WHERE NOT coalesce(before.kind = 'create' AND t - before.t < 900 AND coalesce(after.kind <> 'cancel', TRUE), FALSE)"""

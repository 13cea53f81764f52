"""Reference SQL (DuckDB dialect) for the jobs on users over time, used by the tests."""

from eventide.plans.items_sql import BEHAVIOR_ROWS_CTE

USER_RETENTION_SQL = f"""WITH {BEHAVIOR_ROWS_CTE},
active AS (SELECT DISTINCT user_id, CAST(ts AS DATE) AS day FROM behavior_rows),
cohorts AS (SELECT user_id, min(day) AS cohort_day FROM active GROUP BY user_id)
SELECT cohort_day, CAST(day - cohort_day AS INTEGER) AS days_after, count(*) AS users
FROM active JOIN cohorts USING (user_id) GROUP BY ALL"""

# Each step on its own: a cart with an earlier view, a purchase with such a cart before it.
ITEM_PURCHASE_FUNNEL_SQL = f"""WITH {BEHAVIOR_ROWS_CTE},
views AS (SELECT item_id, user_id, min(ts) AS ts FROM behavior_rows WHERE behavior = 'pv' GROUP BY ALL),
carts AS (SELECT c.item_id, c.user_id, c.ts FROM behavior_rows c JOIN views v
          ON c.item_id = v.item_id AND c.user_id = v.user_id AND c.ts >= v.ts WHERE c.behavior = 'cart'),
buys AS (SELECT b.item_id, b.user_id FROM behavior_rows b JOIN carts c
         ON b.item_id = c.item_id AND b.user_id = c.user_id AND b.ts >= c.ts WHERE b.behavior = 'buy')
SELECT item_id, count(*) AS viewers,
       count(*) FILTER (WHERE (item_id, user_id) IN (SELECT (item_id, user_id) FROM carts)) AS carted,
       count(*) FILTER (WHERE (item_id, user_id) IN (SELECT (item_id, user_id) FROM buys)) AS bought
FROM views GROUP BY item_id"""

ABANDONED_CARTS_SQL = f"""WITH {BEHAVIOR_ROWS_CTE}
SELECT user_id, item_id, max(ts) AS carted_at FROM behavior_rows c WHERE behavior = 'cart' AND NOT EXISTS (
  SELECT 1 FROM behavior_rows b WHERE b.behavior = 'buy' AND b.user_id = c.user_id AND b.item_id = c.item_id
    AND b.ts >= (SELECT max(l.ts) FROM behavior_rows l
                 WHERE l.behavior = 'cart' AND l.user_id = b.user_id AND l.item_id = b.item_id))
GROUP BY user_id, item_id"""

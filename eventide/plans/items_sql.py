"""Reference SQL (DuckDB dialect) for the behaviour-line jobs, used by the tests.

Each constant is a self-contained query over a view named ``behavior_lines``. The SQL
states the result independently of the Spark plan: windows are enumerated per row with
``range`` instead of panes, and lines are split without a field limit.
"""

# Valid behaviour rows: five or more comma fields, signed base-10 integers with white space
# around them allowed, category within 32 bits; ts from epoch seconds. ``source`` yields a
# ``line`` column and any ``extra`` columns to carry along.
def behavior_rows_cte(source: str = "SELECT line FROM behavior_lines", extra: str = "") -> str:
    carry = f"{extra}, " if extra else ""
    return rf"""
behavior_fields AS (
  SELECT {carry}string_split(line, ',') AS f FROM ({source})
), behavior_parsed AS (
  SELECT {carry}len(f) AS nf,
         TRY_CAST(regexp_extract(f[1], '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS user_id,
         TRY_CAST(regexp_extract(f[2], '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS item_id,
         TRY_CAST(regexp_extract(f[3], '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) AS category_id,
         f[4] AS behavior,
         TRY_CAST(regexp_extract(f[5], '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS epoch_s
  FROM behavior_fields
), behavior_rows AS (
  SELECT {carry}user_id, item_id, category_id, behavior, epoch_s,
         make_timestamp(epoch_s * 1000000) AS ts
  FROM behavior_parsed
  WHERE nf >= 5 AND user_id IS NOT NULL AND item_id IS NOT NULL
    AND category_id IS NOT NULL AND epoch_s IS NOT NULL
)"""


BEHAVIOR_ROWS_CTE = behavior_rows_cte()


def _window_rows(where: str, size_s: int, slide_s: int, keys: str) -> str:
    k = size_s // slide_s
    return f"""
windowed AS (
  SELECT {keys}, (epoch_s // {slide_s} + i) * {slide_s} AS end_s
  FROM behavior_rows, range(1, {k + 1}) AS r(i)
  WHERE {where}
)"""


def _ranked(keys: str, order_key: str, n: int, groups: str = "end_s") -> str:
    return f"""
counted AS (
  SELECT {groups}, {keys}, count(*) AS cnt FROM windowed GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY {groups} ORDER BY cnt DESC, {order_key}) AS rn FROM counted
)"""


BEHAVIOR_INGEST_SQL = f"""WITH {BEHAVIOR_ROWS_CTE}
SELECT user_id, item_id, category_id, behavior, ts FROM behavior_rows"""

BEHAVIOR_REJECTS_SQL = r"""WITH
numbered AS (SELECT line, string_split(line, ',') AS f FROM behavior_lines)
SELECT line FROM numbered
WHERE NOT (len(f) >= 5
  AND TRY_CAST(regexp_extract(f[1], '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) IS NOT NULL
  AND TRY_CAST(regexp_extract(f[2], '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) IS NOT NULL
  AND TRY_CAST(regexp_extract(f[3], '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) IS NOT NULL
  AND TRY_CAST(regexp_extract(f[5], '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) IS NOT NULL)"""

ITEM_WINDOW_COUNTS_SQL = f"""WITH {BEHAVIOR_ROWS_CTE}, {_window_rows("behavior = 'pv'", 3600, 300, "item_id")}
SELECT make_timestamp(end_s * 1000000) AS window_end, item_id, count(*) AS cnt
FROM windowed GROUP BY ALL"""


def _top_sql(key: str, where: str, n: int, size_s: int = 3600, slide_s: int = 300) -> str:
    return f"""WITH {BEHAVIOR_ROWS_CTE}, {_window_rows(where, size_s, slide_s, key)}, {_ranked(key, key, n)}
SELECT make_timestamp(end_s * 1000000) AS window_end, CAST(rn AS INTEGER) AS rank, {key}, cnt
FROM ranked WHERE rn <= {n}"""


HOT_ITEMS_SQL = _top_sql("item_id", "behavior = 'pv'", 3)
HOT_ITEMS_BOUGHT_SQL = _top_sql("item_id", "behavior = 'buy'", 3)
HOT_CATEGORIES_SQL = _top_sql("category_id", "behavior = 'pv'", 3)
HOT_VIEWERS_SQL = _top_sql("user_id", "behavior = 'pv'", 3)

HOT_ITEMS_PER_CATEGORY_SQL = f"""WITH {BEHAVIOR_ROWS_CTE},
{_window_rows("behavior = 'pv'", 3600, 300, "category_id, item_id")},
{_ranked("item_id", "item_id", 3, groups="end_s, category_id")}
SELECT make_timestamp(end_s * 1000000) AS window_end, category_id, CAST(rn AS INTEGER) AS rank, item_id, cnt
FROM ranked WHERE rn <= 3"""

BEHAVIOR_WINDOW_COUNTS_SQL = f"""WITH {BEHAVIOR_ROWS_CTE}, {_window_rows("TRUE", 3600, 300, "behavior")}
SELECT make_timestamp(end_s * 1000000) AS window_end, behavior, count(*) AS cnt
FROM windowed GROUP BY ALL"""

HOT_ITEMS_DAILY_SQL = f"""WITH {BEHAVIOR_ROWS_CTE},
counted AS (
  SELECT CAST(make_timestamp((epoch_s // 86400) * 86400 * 1000000) AS DATE) AS day, item_id, count(*) AS cnt
  FROM behavior_rows WHERE behavior = 'pv' GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY cnt DESC, item_id) AS rn FROM counted
)
SELECT day, CAST(rn AS INTEGER) AS rank, item_id, cnt FROM ranked WHERE rn <= 10"""

HOT_ITEMS_REPORT_SQL = f"""WITH {BEHAVIOR_ROWS_CTE}, {_window_rows("behavior = 'pv'", 3600, 300, "item_id")},
{_ranked("item_id", "item_id", 3)}
SELECT make_timestamp(end_s * 1000000) AS window_end,
       repeat('=', 36) || chr(10) || '时间：' || strftime(make_timestamp(end_s * 1000000), '%Y-%m-%d %H:%M:%S') || '.0' || chr(10)
       || string_agg(printf('No%d:  商品ID=%d  浏览量=%d', rn, item_id, cnt) || chr(10), '' ORDER BY rn)
       || repeat('=', 36) || chr(10) || chr(10) AS report
FROM ranked WHERE rn <= 3 GROUP BY end_s"""

BEHAVIOR_REPEATED_LINES_SQL = """SELECT line, count(*) AS copies FROM behavior_lines
GROUP BY line HAVING count(*) >= 2"""

ITEM_CONVERSION_DAILY_SQL = f"""WITH {BEHAVIOR_ROWS_CTE}
SELECT CAST(make_timestamp((epoch_s // 86400) * 86400 * 1000000) AS DATE) AS day, item_id,
       count(*) FILTER (WHERE behavior = 'pv') AS views, count(*) FILTER (WHERE behavior = 'cart') AS carts,
       count(*) FILTER (WHERE behavior = 'fav') AS favs, count(*) FILTER (WHERE behavior = 'buy') AS buys,
       CASE WHEN count(*) FILTER (WHERE behavior = 'pv') > 0
            THEN count(*) FILTER (WHERE behavior = 'buy') / count(*) FILTER (WHERE behavior = 'pv') END AS buy_per_view
FROM behavior_rows WHERE behavior IN ('pv', 'cart', 'fav', 'buy') GROUP BY ALL"""

ITEMS_VIEWED_TOGETHER_SQL = f"""WITH {BEHAVIOR_ROWS_CTE},
viewed AS (SELECT DISTINCT user_id, CAST(ts AS DATE) AS day, item_id FROM behavior_rows WHERE behavior = 'pv'),
counted AS (
  SELECT a.item_id, b.item_id AS other_item_id, count(*) AS together
  FROM viewed a JOIN viewed b ON a.user_id = b.user_id AND a.day = b.day AND a.item_id <> b.item_id GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY together DESC, other_item_id) AS rn FROM counted
)
SELECT item_id, CAST(rn AS INTEGER) AS rank, other_item_id, together FROM ranked WHERE rn <= 3"""

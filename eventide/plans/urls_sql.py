"""Reference SQL (DuckDB dialect) for the access-log jobs, used by the tests.

Each constant is a self-contained query over a view named ``access_log_lines``.
"""

# Valid request rows: seven or more space-separated fields and a real calendar date-time
# d/M/yyyy:H:m:s in field 3 (1-based field 4 here), read as UTC.
LOG_ROWS_CTE = r"""
log_fields AS (
  SELECT string_split(line, ' ') AS f FROM access_log_lines
), log_parsed AS (
  SELECT f[1] AS ip, f[2] AS user_id, f[6] AS method, f[7] AS url,
         CASE WHEN regexp_full_match(f[4], '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}:[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
              THEN try_strptime(f[4], '%d/%m/%Y:%H:%M:%S') END AS ts
  FROM log_fields WHERE len(f) >= 7
), log_rows AS (
  SELECT ip, user_id, method, url, ts, epoch_us(ts) // 1000000 AS epoch_s
  FROM log_parsed WHERE ts IS NOT NULL
)"""


def _top_sql(key: str, where: str, n: int, size_s: int, slide_s: int) -> str:
    k = size_s // slide_s
    return f"""WITH {LOG_ROWS_CTE},
windowed AS (
  SELECT {key}, (epoch_s // {slide_s} + i) * {slide_s} AS end_s
  FROM log_rows, range(1, {k + 1}) AS r(i) WHERE {where}
), counted AS (
  SELECT end_s, {key}, count(*) AS cnt FROM windowed GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY end_s ORDER BY cnt DESC, {key}) AS rn FROM counted
)
SELECT make_timestamp(end_s * 1000000) AS window_end, CAST(rn AS INTEGER) AS rank, {key}, cnt
FROM ranked WHERE rn <= {n}"""


ACCESS_LOG_INGEST_SQL = f"""WITH {LOG_ROWS_CTE}
SELECT ip, user_id, ts, method, url FROM log_rows"""

ACCESS_LOG_REJECTS_SQL = r"""WITH fields AS (SELECT line, string_split(line, ' ') AS f FROM access_log_lines)
SELECT line FROM fields
WHERE NOT coalesce(len(f) >= 7
  AND regexp_full_match(f[4], '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}:[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
  AND try_strptime(f[4], '%d/%m/%Y:%H:%M:%S') IS NOT NULL, FALSE)"""

HOT_URLS_SQL = _top_sql("url", "method = 'GET'", 5, 60, 5)
HOT_URLS_WIDE_SQL = _top_sql("url", "method = 'GET'", 5, 12 * 3600, 3600)
HOT_IPS_SQL = _top_sql("ip", "TRUE", 5, 60, 5)

URL_WINDOW_COUNTS_SQL = f"""WITH {LOG_ROWS_CTE},
windowed AS (
  SELECT url, (epoch_s // 5 + i) * 5 AS end_s FROM log_rows, range(1, 13) AS r(i) WHERE method = 'GET'
)
SELECT make_timestamp(end_s * 1000000) AS window_end, url, count(*) AS cnt FROM windowed GROUP BY ALL"""

HOT_URLS_REPORT_SQL = f"""WITH {LOG_ROWS_CTE},
windowed AS (
  SELECT url, (epoch_s // 5 + i) * 5 AS end_s FROM log_rows, range(1, 13) AS r(i) WHERE method = 'GET'
), counted AS (
  SELECT end_s, url, count(*) AS cnt FROM windowed GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY end_s ORDER BY cnt DESC, url) AS rn FROM counted
)
SELECT make_timestamp(end_s * 1000000) AS window_end,
       repeat('=', 45) || chr(10) || '时间： ' || strftime(make_timestamp(end_s * 1000000), '%Y-%m-%d %H:%M:%S') || '.0' || chr(10)
       || string_agg(printf('No%d:  URL=%s  流量=%d', rn, url, cnt) || chr(10), '' ORDER BY rn)
       || repeat('=', 45) || chr(10) || chr(10) AS report
FROM ranked WHERE rn <= 5 GROUP BY end_s"""

# Exact distinct counts: the approximate job must stay within its error bound of these.
URL_DISTINCT_IPS_EXACT_SQL = f"""WITH {LOG_ROWS_CTE}
SELECT CAST(ts AS DATE) AS day, url, count(DISTINCT ip) AS ips_est
FROM log_rows WHERE method = 'GET' GROUP BY ALL"""

# Sessions per IP with window functions over the whole time line of each IP.
URL_SESSIONS_SQL = f"""WITH {LOG_ROWS_CTE},
ordered AS (
  SELECT ip, url, epoch_us(ts) AS us,
         lag(epoch_us(ts)) OVER (PARTITION BY ip ORDER BY epoch_us(ts), url) AS prev_us
  FROM log_rows
), flagged AS (
  SELECT *, CASE WHEN prev_us IS NULL OR us - prev_us >= 1800000000 THEN 1 ELSE 0 END AS is_start FROM ordered
), numbered AS (
  SELECT *, sum(is_start) OVER (PARTITION BY ip ORDER BY us, url ROWS UNBOUNDED PRECEDING) AS session_no
  FROM flagged
)
SELECT ip, CAST(session_no AS BIGINT) AS session_no, make_timestamp(min(us)) AS session_start,
       make_timestamp(max(us)) AS session_end, count(*) AS requests,
       arg_min(url, (us, url)) AS first_url, arg_max(url, (us, url)) AS last_url
FROM numbered GROUP BY ip, session_no"""

BOTH_LOGS_CTE = LOG_ROWS_CTE.replace(
    "FROM access_log_lines", "FROM (SELECT line FROM access_log_lines UNION ALL SELECT line FROM shop_log_lines)")

# The same session rule over the lines of both web servers, with the pages split one by one.
SESSION_CONVERSION_SQL = f"""WITH {BOTH_LOGS_CTE},
ordered AS (
  SELECT ip, url, epoch_us(ts) AS us, lag(epoch_us(ts)) OVER (PARTITION BY ip ORDER BY epoch_us(ts)) AS prev_us
  FROM log_rows
), numbered AS (
  SELECT ip, url, us, sum(CASE WHEN us - prev_us < 1800000000 THEN 0 ELSE 1 END)
         OVER (PARTITION BY ip ORDER BY us RANGE UNBOUNDED PRECEDING) AS session_no
  FROM ordered
)
SELECT ip, make_timestamp(min(us)) AS session_start, arg_min(url, (us, url)) AS entry_url,
       bool_or(list_has_any(string_split(string_split(url, '?')[1], '/'), ['cart', 'order'])) AS converted
FROM numbered GROUP BY ip, session_no"""

# Every search with every item opened within its time, less those with another search in between.
SEARCH_CLICKS_SQL = f"""WITH {BOTH_LOGS_CTE},
pages AS (SELECT DISTINCT ip, url, epoch_s AS t FROM log_rows WHERE method = 'GET'),
searches AS (
  SELECT DISTINCT ip, t, regexp_extract(url, '^/search\\?(?:[^&]*&)*?q=([^&]*)', 1) AS term
  FROM pages WHERE regexp_matches(url, '^/search\\?(?:[^&]*&)*?q=')
), clicks AS (
  SELECT DISTINCT s.ip, s.t, s.term FROM searches s JOIN pages c ON c.ip = s.ip AND c.t >= s.t AND c.t < s.t + 1800
  WHERE c.url LIKE '/item/%' AND NOT EXISTS (
    SELECT 1 FROM searches o WHERE o.ip = s.ip AND o.term <> s.term AND o.t > s.t AND o.t <= c.t)
)
SELECT term, count(*) AS searches, count(c.t) AS clicked
FROM searches s LEFT JOIN clicks c USING (ip, t, term) GROUP BY term"""

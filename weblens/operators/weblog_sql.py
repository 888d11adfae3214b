"""Reference SQL (DuckDB dialect) stating what the web-log jobs return.

Each ``*_SQL`` constant reads the raw tables registered as views under their
own names (``weblog_lines``, ``landing_files``) and computes one job's rows
directly, with window functions and regular expressions instead of the
Spark plans. The test suite runs both and compares them; they are
deliberately written differently from the Spark code (row-at-a-time windows
over whole days, a regular expression for purchases) so that a shared
mistake is unlikely.
"""

from __future__ import annotations

# Unicode white space as Python's str.strip() sees it, in RE2 syntax.
_WS = r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_ISO = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?$"
_FIELDS = ("ts", "user_id", "path", "referrer", "device")


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _field(f: str) -> str:
    # Last occurrence of a repeated key wins; only JSON strings count.
    pos = f"(len(k) + 1 - list_position(list_reverse(k), '{f}'))"
    val = f"(CASE WHEN list_position(k, '{f}') > 0 THEN v[{pos}] END)"
    return f"CASE WHEN json_type({val}) = 'VARCHAR' THEN json_extract_string({val}, '$') END AS {f}_raw"


def _norm(x: str) -> str:
    return f"nullif(lower({_strip(x)}), '')"


def _core(x: str) -> str:
    return f"nullif(regexp_replace(split_part({_norm(x)}, '?', 1), '/{{2,}}', '/', 'g'), '')"


_BASE = f"""
lines AS (
  SELECT DISTINCT file_path, line_no, day, line, arrived_at FROM weblog_lines
),
stripped AS (
  SELECT file_path, line_no, day, arrived_at, {_strip('line')} AS raw_line FROM lines
),
typed AS (
  SELECT *,
    CASE WHEN raw_line = '' THEN 'blank'
         WHEN left(raw_line, 1) = '{{' AND json_valid(raw_line) THEN 'parsed'
         ELSE 'invalid_json' END AS st0
  FROM stripped
),
kv AS (
  SELECT *, json_keys(try_cast(raw_line AS JSON)) AS k, json_extract(try_cast(raw_line AS JSON), '$.*') AS v
  FROM typed WHERE st0 = 'parsed'
),
bronze AS (
  SELECT file_path, line_no, day, arrived_at, raw_line, {', '.join(_field(f) for f in _FIELDS)} FROM kv
),
cores AS (
  SELECT *,
    CASE WHEN regexp_matches(ts_raw, '{_ISO}')
         THEN try_cast(CASE WHEN regexp_matches(ts_raw, '(Z|[+-]\\d{{2}}:\\d{{2}})$') THEN ts_raw ELSE ts_raw || 'Z' END AS TIMESTAMPTZ)
    END AS ts_n,
    {_norm('user_id_raw')} AS user_n,
    {_core('path_raw')} AS pcore,
    {_core('referrer_raw')} AS rcore,
    lower({_strip('device_raw')}) AS dev0
  FROM bronze
),
normalized AS (
  SELECT file_path, line_no, day, arrived_at, raw_line,
    ts_n AS ts, user_n AS user_id,
    CASE WHEN pcore LIKE '/%' THEN pcore ELSE '/' || pcore END AS path,
    CASE WHEN rcore = '(not set)' THEN NULL
         WHEN rcore IN ('direct', 'google', 'facebook') THEN rcore
         WHEN rcore LIKE '/%' THEN rcore ELSE '/' || rcore END AS referrer,
    CASE WHEN dev0 IN ('mobile', 'desktop', 'tablet') THEN dev0 END AS device
  FROM cores
),
checked AS (
  SELECT *,
    CASE WHEN ts IS NULL THEN 'ts' WHEN user_id IS NULL THEN 'user_id'
         WHEN path IS NULL THEN 'path' WHEN referrer IS NULL THEN 'referrer'
         WHEN device IS NULL THEN 'device'
         WHEN NOT (epoch_us(ts) >= epoch_us(day::TIMESTAMP)
                   AND epoch_us(ts) < epoch_us(day::TIMESTAMP) + 86400000000) THEN 'outside_day'
         END AS _error
  FROM normalized
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, ts, path
                               ORDER BY arrived_at DESC, file_path DESC, line_no DESC) AS last_rank,
            row_number() OVER (PARTITION BY user_id, ts, path
                               ORDER BY arrived_at, file_path, line_no) AS first_rank
  FROM checked WHERE _error IS NULL
),
silver AS (
  SELECT user_id, ts, path, referrer, device, day AS date FROM ranked WHERE last_rank = 1
),
ordered AS (
  SELECT *, lag(ts) OVER w AS prev_ts, row_number() OVER w AS rn
  FROM silver WINDOW w AS (PARTITION BY user_id, date ORDER BY ts, path)
),
flagged AS (
  SELECT *, (epoch_us(ts) - epoch_us(prev_ts)) / 60000000.0 AS gap_min,
    prev_ts IS NULL OR epoch_us(ts) - epoch_us(prev_ts) > 1800000000 AS is_new_session
  FROM ordered
),
gold AS (
  SELECT *, sum(CASE WHEN is_new_session THEN 1 ELSE 0 END)
              OVER (PARTITION BY user_id, date ORDER BY ts, path ROWS UNBOUNDED PRECEDING) AS session_idx
  FROM flagged
),
gold_ids AS (
  SELECT *, substr(sha1(user_id || '|' || strftime(date, '%Y-%m-%d') || '|' || session_idx::VARCHAR), 1, 16) AS session_id
  FROM gold
),
sess_agg AS (
  SELECT session_id, user_id, date,
    min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS pageviews,
    arg_min(device, rn) AS device_first,
    min(CASE WHEN path = '/' THEN rn END) AS r1,
    min(CASE WHEN path = '/productos' THEN rn END) AS p1,
    min(CASE WHEN path = '/carrito' THEN rn END) AS c1,
    min(CASE WHEN path = '/checkout' THEN rn END) AS k1,
    string_agg(CASE path WHEN '/' THEN 'R' WHEN '/productos' THEN 'P' WHEN '/carrito' THEN 'C'
                         WHEN '/checkout' THEN 'K' ELSE 'x' END, '' ORDER BY ts, path) AS letters
  FROM gold_ids GROUP BY session_id, user_id, date
),
sessions AS (
  SELECT session_id, user_id, date, start_ts, end_ts, pageviews, device_first,
    r1 IS NOT NULL AS saw_root,
    r1 IS NOT NULL AND p1 IS NOT NULL AND p1 > r1 AS saw_productos_after_root,
    r1 IS NOT NULL AND p1 IS NOT NULL AND p1 > r1 AND c1 IS NOT NULL AND c1 > p1 AS saw_carrito_after_productos,
    r1 IS NOT NULL AND p1 IS NOT NULL AND p1 > r1 AND c1 IS NOT NULL AND c1 > p1
      AND k1 IS NOT NULL AND k1 > c1 AS saw_checkout_after_carrito,
    CAST(CASE WHEN strpos(letters, 'R') = 0 THEN 0
         ELSE len(regexp_extract_all(regexp_replace(letters, '^[^R]*', ''), 'P[^RC]*C[^RK]*K')) END AS BIGINT)
      AS purchases_in_session,
    (epoch_us(end_ts) - epoch_us(start_ts)) / 1e6 AS session_duration_sec
  FROM sess_agg
)"""


def _with(body: str) -> str:
    body = body.strip()
    sep = "" if body.startswith(",") else "\n"
    return "WITH " + _BASE.strip() + sep + body


BRONZE_EVENTS_SQL = _with("""
SELECT file_path, line_no, day, ts_raw AS ts, user_id_raw AS user_id, path_raw AS path,
       referrer_raw AS referrer, device_raw AS device FROM bronze
""")

BAD_LINES_SQL = _with("""
SELECT file_path, line_no, day, raw_line AS line, 'invalid_json' AS _error FROM typed WHERE st0 = 'invalid_json'
""")

NORMALIZED_EVENTS_SQL = _with("""
SELECT file_path, line_no, day, ts, user_id, path, referrer, device FROM normalized
""")

QUARANTINE_ROWS_SQL = _with("""
SELECT file_path, line_no, day, ts, user_id, path, referrer, device, raw_line, _error
FROM checked WHERE _error IS NOT NULL
""")

CLEAN_EVENTS_SQL = _with("SELECT user_id, ts, path, referrer, device, date FROM silver")

FIRST_WINS_CLEAN_EVENTS_SQL = _with("""
SELECT user_id, ts, path, referrer, device, day AS date FROM ranked WHERE first_rank = 1
""")

SESSIONIZED_EVENTS_SQL = _with("""
SELECT user_id, ts, path, referrer, device, date, gap_min, is_new_session,
       CAST(session_idx AS BIGINT) AS session_idx, session_id FROM gold_ids
""")

SESSIONS_SQL = _with("SELECT * FROM sessions")

SESSION_FUNNEL_FLAGS_SQL = _with("""
SELECT session_id, saw_root, saw_productos_after_root, saw_carrito_after_productos,
       saw_checkout_after_carrito FROM sessions
""")

SESSION_PURCHASES_SQL = _with("SELECT session_id, purchases_in_session AS purchases FROM sessions")

USERS_STATS_SQL = _with("""
SELECT user_id, sessions, purchases, avg_session_duration_sec, events,
       row_number() OVER (ORDER BY purchases DESC, sessions DESC, events DESC, user_id) AS rank
FROM (SELECT user_id, count(*) AS sessions, CAST(sum(purchases_in_session) AS BIGINT) AS purchases,
             avg(session_duration_sec) AS avg_session_duration_sec, CAST(sum(pageviews) AS BIGINT) AS events
      FROM sessions GROUP BY user_id)
""")

TOP_PATHS_SQL = _with("""
SELECT row_number() OVER (ORDER BY views DESC, path) AS rank, path, views
FROM (SELECT path, count(*) AS views FROM silver GROUP BY path)
ORDER BY views DESC, path LIMIT 10
""")

TOP_PATHS_PER_DAY_SQL = _with("""
SELECT date, rank, path, views FROM (
  SELECT date, path, views, row_number() OVER (PARTITION BY date ORDER BY views DESC, path) AS rank
  FROM (SELECT date, path, count(*) AS views FROM silver GROUP BY date, path)
) WHERE rank <= 10
""")

DEVICE_USAGE_SQL = _with("SELECT date, device, count(*) AS events FROM silver GROUP BY date, device")

DEVICE_SHARE_SQL = _with("""
SELECT date, device, events, 100.0 * events / sum(events) OVER (PARTITION BY date) AS pct
FROM (SELECT date, device, count(*) AS events FROM silver GROUP BY date, device)
""")

SESSIONS_PER_DAY_SQL = _with("SELECT date, count(DISTINCT session_id) AS sessions FROM sessions GROUP BY date")

_FUNNEL_ROWS = """
SELECT {keys} s.step_no, s.step, s.cnt AS count,
  CASE WHEN s.step_no = 1 THEN 1.0 WHEN s.prev = 0 THEN 0.0 ELSE s.cnt / s.prev END AS rate_step,
  CASE WHEN s.step_no = 1 THEN 1.0 WHEN s.total = 0 THEN 0.0 ELSE s.cnt / s.total END AS rate_overall
FROM (
  SELECT {keys} unnest([
    {{'step_no': 1, 'step': 'Sesiones', 'cnt': c0, 'prev': c0, 'total': c0}},
    {{'step_no': 2, 'step': '→ con ''/''', 'cnt': c1, 'prev': c0, 'total': c0}},
    {{'step_no': 3, 'step': '→ luego ''/productos''', 'cnt': c2, 'prev': c1, 'total': c0}},
    {{'step_no': 4, 'step': '→ luego ''/carrito''', 'cnt': c3, 'prev': c2, 'total': c0}},
    {{'step_no': 5, 'step': '→ luego ''/checkout'' (compra)', 'cnt': c4, 'prev': c3, 'total': c0}}
  ]) AS s
  FROM (SELECT {keys} CAST(count(*) AS BIGINT) AS c0,
          CAST(count_if(saw_root) AS BIGINT) AS c1,
          CAST(count_if(saw_productos_after_root) AS BIGINT) AS c2,
          CAST(count_if(saw_carrito_after_productos) AS BIGINT) AS c3,
          CAST(count_if(saw_checkout_after_carrito) AS BIGINT) AS c4
        FROM sessions {group})
)
"""

FUNNEL_SQL = _with(_FUNNEL_ROWS.format(keys="", group=""))
FUNNEL_BY_DAY_SQL = _with(_FUNNEL_ROWS.format(keys="date,", group="GROUP BY date"))
FUNNEL_BY_DEVICE_SQL = _with(_FUNNEL_ROWS.format(keys="device_first,", group="GROUP BY device_first"))

_KPIS = """
kd AS (SELECT DISTINCT day FROM weblog_lines),
ev AS (SELECT date AS day, count(*) AS events, count(DISTINCT user_id) AS unique_users FROM silver GROUP BY 1),
se AS (SELECT date AS day, count(*) AS sessions, sum(purchases_in_session) AS purchases,
              avg(pageviews) AS avg_pages_per_session, avg(session_duration_sec) / 60.0 AS avg_session_min
       FROM sessions GROUP BY 1),
kpis AS (
  SELECT kd.day, CAST(coalesce(unique_users, 0) AS BIGINT) AS unique_users,
    CAST(coalesce(sessions, 0) AS BIGINT) AS sessions, CAST(coalesce(purchases, 0) AS BIGINT) AS purchases,
    CAST(coalesce(events, 0) AS BIGINT) AS events,
    CAST(coalesce(avg_pages_per_session, 0) AS DOUBLE) AS avg_pages_per_session,
    CAST(coalesce(avg_session_min, 0) AS DOUBLE) AS avg_session_min
  FROM kd LEFT JOIN ev USING (day) LEFT JOIN se USING (day)
)
"""


def _with_kpis(body: str) -> str:
    return "WITH " + _BASE.strip() + ",\n" + _KPIS.strip() + "\n" + body.strip()


DAILY_KPIS_SQL = _with_kpis("SELECT * FROM kpis")

KPI_DELTAS_SQL = _with_kpis("""
SELECT a.day,
  a.unique_users - b.unique_users AS d_unique_users, a.sessions - b.sessions AS d_sessions,
  a.purchases - b.purchases AS d_purchases, a.events - b.events AS d_events,
  a.avg_pages_per_session - b.avg_pages_per_session AS d_avg_pages_per_session,
  a.avg_session_min - b.avg_session_min AS d_avg_session_min
FROM kpis a LEFT JOIN kpis b ON b.day = a.day - INTERVAL 1 DAY
""")

USER_DAILY_ACTIVITY_SQL = _with("""
SELECT user_id, date, CAST(sum(pageviews) AS BIGINT) AS events, count(*) AS sessions,
       CAST(sum(purchases_in_session) AS BIGINT) AS purchases, min(start_ts) AS first_ts, max(end_ts) AS last_ts
FROM sessions GROUP BY user_id, date
""")

_COUNTS = """
st AS (
  SELECT day, coalesce(_error, 'valid') AS st FROM checked
  UNION ALL SELECT day, st0 FROM typed WHERE st0 = 'invalid_json'
),
cnt AS (
  SELECT day,
    count(*) FILTER (WHERE st <> 'invalid_json') AS bronze,
    count(*) FILTER (WHERE st = 'invalid_json') AS bad,
    count(*) FILTER (WHERE st NOT IN ('invalid_json', 'valid')) AS quarantined,
    count(*) FILTER (WHERE st = 'valid') AS valid
  FROM st GROUP BY day
),
sv AS (SELECT date AS day, count(*) AS silver FROM silver GROUP BY 1),
counts AS (
  SELECT day, bronze, bad, quarantined, valid, coalesce(silver, 0) AS silver
  FROM cnt LEFT JOIN sv USING (day)
)
"""


def _with_counts(body: str) -> str:
    return "WITH " + _BASE.strip() + ",\n" + _COUNTS.strip() + "\n" + body.strip()


COVERAGE_SQL = _with_counts("""
SELECT day, bronze AS bronze_rows, bad AS bad_lines, silver AS silver_rows, bronze - silver AS diff,
  CASE WHEN bronze > 0 THEN 100.0 * silver / (bronze + bad) ELSE 0.0 END AS coverage_pct
FROM counts
""")

QUARANTINE_SUMMARY_SQL = _with_counts("""
SELECT s.day, s.reason, s.rows, 100.0 * s.rows / (c.bronze + c.bad) AS pct,
       100.0 * sum(s.rows) OVER (PARTITION BY s.day) / (c.bronze + c.bad) AS total_pct
FROM (SELECT day, st AS reason, count(*) AS rows FROM st WHERE st <> 'valid' GROUP BY day, st) s
JOIN counts c USING (day)
""")

RECONCILE_COUNTS_SQL = _with_counts("""
SELECT day, bronze, quarantined, valid - silver AS duplicates, silver, CAST(0 AS BIGINT) AS out_of_day,
  silver = bronze - quarantined - (valid - silver) AS balanced,
  silver = bronze - quarantined - (valid - silver) AS ok
FROM counts
""")

LATE_EVENT_LAG_SQL = _with("""
SELECT day, CAST(day - CAST(ts AT TIME ZONE 'UTC' AS DATE) AS INTEGER) AS lag_days,
       count(*) AS rows, count(DISTINCT user_id) AS distinct_users
FROM checked WHERE _error IS NULL OR _error = 'outside_day'
GROUP BY 1, 2
""")

FRESHNESS_CHECK_SQL = """
SELECT day, day::TIMESTAMP + INTERVAL 27 HOUR AS deadline, max(landed_at) AS last_landed,
  count(*) FILTER (WHERE epoch_us(landed_at) > epoch_us(day::TIMESTAMP + INTERVAL 27 HOUR)) AS late_files,
  count(*) FILTER (WHERE epoch_us(landed_at) > epoch_us(day::TIMESTAMP + INTERVAL 27 HOUR)) = 0 AS on_time
FROM landing_files GROUP BY day
"""

LANDING_ALERTS_SQL = _with_counts("""
, expected AS (
  SELECT s.collector, s.hour, d.day::DATE AS day
  FROM (SELECT DISTINCT collector, hour FROM landing_files) s,
       (SELECT unnest(generate_series(min(day)::TIMESTAMP, max(day)::TIMESTAMP, INTERVAL 1 DAY)) AS day
        FROM landing_files) d
),
line_bytes AS (
  SELECT file_path, sum(octet_length(encode(line)) + 1) AS bytes
  FROM (SELECT DISTINCT file_path, line_no, line FROM weblog_lines) GROUP BY file_path
)
SELECT e.day, 'missing_file' AS alert,
  'landing/' || strftime(e.day, '%Y-%m-%d') || '/' || e.collector || '/events-' || lpad(e.hour::VARCHAR, 2, '0') || '.ndjson' AS subject,
  CAST(NULL AS DOUBLE) AS value
FROM expected e ANTI JOIN landing_files f ON f.day = e.day AND f.collector = e.collector AND f.hour = e.hour
UNION ALL
SELECT day, 'empty_file', file_path, 0.0 FROM landing_files WHERE size_bytes = 0
UNION ALL
SELECT f.day, 'size_mismatch', f.file_path, CAST(coalesce(b.bytes, 0) AS DOUBLE)
FROM landing_files f LEFT JOIN line_bytes b USING (file_path) WHERE coalesce(b.bytes, 0) <> f.size_bytes
UNION ALL
SELECT day, 'high_quarantine', 'day', 100.0 * (quarantined + bad) / (bronze + bad)
FROM counts WHERE bronze + bad > 0 AND 100.0 * (quarantined + bad) / (bronze + bad) > 10
""".replace("\n, expected", ", expected", 1))

SESSION_PATHS_SQL = _with("""
SELECT session_id, user_id, date, list(path ORDER BY ts, path) AS paths
FROM gold_ids GROUP BY session_id, user_id, date
""")

SESSIONS_ACROSS_MIDNIGHT_SQL = _with("""
, across AS (
  SELECT *, sum(CASE WHEN prev_ts IS NULL OR epoch_us(ts) - epoch_us(prev_ts) > 1800000000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY user_id ORDER BY ts, path ROWS UNBOUNDED PRECEDING) AS session_idx
  FROM (SELECT *, lag(ts) OVER (PARTITION BY user_id ORDER BY ts, path) AS prev_ts,
               row_number() OVER (PARTITION BY user_id ORDER BY ts, path) AS rn FROM silver)
),
agg AS (
  SELECT user_id, session_idx, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS pageviews,
    arg_min(device, rn) AS device_first, arg_min(date, rn) AS date,
    min(CASE WHEN path = '/' THEN rn END) AS r1, min(CASE WHEN path = '/productos' THEN rn END) AS p1,
    min(CASE WHEN path = '/carrito' THEN rn END) AS c1, min(CASE WHEN path = '/checkout' THEN rn END) AS k1,
    string_agg(CASE path WHEN '/' THEN 'R' WHEN '/productos' THEN 'P' WHEN '/carrito' THEN 'C'
                         WHEN '/checkout' THEN 'K' ELSE 'x' END, '' ORDER BY ts, path) AS letters
  FROM across GROUP BY user_id, session_idx
)
SELECT substr(sha1(user_id || '|' || strftime(CAST(start_ts AT TIME ZONE 'UTC' AS DATE), '%Y-%m-%d') || '|'
                   || session_idx::VARCHAR), 1, 16) AS session_id,
  user_id, CAST(start_ts AT TIME ZONE 'UTC' AS DATE) AS date, CAST(session_idx AS BIGINT) AS session_idx,
  start_ts, end_ts, pageviews, device_first,
  r1 IS NOT NULL AS saw_root,
  r1 IS NOT NULL AND p1 IS NOT NULL AND p1 > r1 AS saw_productos_after_root,
  r1 IS NOT NULL AND p1 IS NOT NULL AND p1 > r1 AND c1 IS NOT NULL AND c1 > p1 AS saw_carrito_after_productos,
  r1 IS NOT NULL AND p1 IS NOT NULL AND p1 > r1 AND c1 IS NOT NULL AND c1 > p1
    AND k1 IS NOT NULL AND k1 > c1 AS saw_checkout_after_carrito,
  CAST(CASE WHEN strpos(letters, 'R') = 0 THEN 0
       ELSE len(regexp_extract_all(regexp_replace(letters, '^[^R]*', ''), 'P[^RC]*C[^RK]*K')) END AS BIGINT)
    AS purchases_in_session,
  (epoch_us(end_ts) - epoch_us(start_ts)) / 1e6 AS session_duration_sec
FROM agg
""".replace("\n, across", ", across", 1))

DAILY_WEBLOG_JOB_SQL = _with_counts("""
, sd AS (SELECT date AS day, count(*) AS sessions, sum(purchases_in_session) AS purchases FROM sessions GROUP BY 1)
SELECT c.day, c.bronze, c.bad, c.quarantined, c.valid - c.silver AS duplicates, c.silver,
  CAST(coalesce(sd.sessions, 0) AS BIGINT) AS sessions, CAST(coalesce(sd.purchases, 0) AS BIGINT) AS purchases
FROM counts c LEFT JOIN sd USING (day)
""".replace("\n, sd", ", sd", 1))

SESSION_CONVERSION_BY_REFERRER_SQL = _with("""
, entries AS (SELECT session_id, first(referrer ORDER BY ts, path) AS referrer_first FROM gold_ids GROUP BY session_id)
SELECT referrer_first, count(*) AS sessions, CAST(count_if(saw_root) AS BIGINT) AS with_root,
  CAST(count_if(saw_productos_after_root) AS BIGINT) AS with_productos,
  CAST(count_if(saw_carrito_after_productos) AS BIGINT) AS with_carrito,
  CAST(count_if(saw_checkout_after_carrito) AS BIGINT) AS with_checkout,
  CAST(sum(purchases_in_session) AS BIGINT) AS purchases,
  count_if(saw_checkout_after_carrito) / count(*) AS conversion_rate
FROM sessions JOIN entries USING (session_id) GROUP BY referrer_first
""")

BOT_TRAFFIC_SHARE_SQL = _with("""
, e AS (SELECT date, user_id, count(*) AS events FROM silver GROUP BY date, user_id),
s AS (SELECT date, user_id, count(*) AS sessions FROM sessions GROUP BY date, user_id),
t AS (
  SELECT date, count(*) AS users, count(*) FILTER (WHERE events > 100) AS bot_users,
    CAST(sum(events) AS BIGINT) AS events, CAST(coalesce(sum(events) FILTER (WHERE events > 100), 0) AS BIGINT) AS bot_events,
    CAST(sum(sessions) AS BIGINT) AS sessions,
    CAST(coalesce(sum(sessions) FILTER (WHERE events > 100), 0) AS BIGINT) AS bot_sessions
  FROM e JOIN s USING (date, user_id) GROUP BY date
)
SELECT date, users, bot_users, events, bot_events, CAST(100 * bot_events / events AS DOUBLE) AS event_share_pct,
  sessions, bot_sessions, CAST(100 * bot_sessions / sessions AS DOUBLE) AS session_share_pct
FROM t
""")

WEEKLY_KPIS_SQL = _with_kpis("""
, w AS (
  SELECT CAST(date_trunc('week', day) AS DATE) AS week_start, count(*) AS days,
    CAST(sum(sessions) AS BIGINT) AS sessions, CAST(sum(purchases) AS BIGINT) AS purchases,
    CAST(sum(events) AS BIGINT) AS events
  FROM kpis GROUP BY 1
),
u AS (SELECT CAST(date_trunc('week', date) AS DATE) AS week_start, count(DISTINCT user_id) AS unique_users FROM silver GROUP BY 1),
a AS (SELECT CAST(date_trunc('week', date) AS DATE) AS week_start, avg(pageviews) AS pages, avg(session_duration_sec) / 60 AS minutes
      FROM sessions GROUP BY 1),
k AS (
  SELECT week_start, days, coalesce(unique_users, 0) AS unique_users, sessions, purchases, events,
    coalesce(pages, 0.0) AS avg_pages_per_session, coalesce(minutes, 0.0) AS avg_session_min
  FROM w LEFT JOIN u USING (week_start) LEFT JOIN a USING (week_start)
)
SELECT k.*, k.unique_users - p.unique_users AS d_unique_users, k.sessions - p.sessions AS d_sessions,
  k.purchases - p.purchases AS d_purchases, k.events - p.events AS d_events,
  k.avg_pages_per_session - p.avg_pages_per_session AS d_avg_pages_per_session,
  k.avg_session_min - p.avg_session_min AS d_avg_session_min
FROM k LEFT JOIN k p ON p.week_start + 7 = k.week_start
""")

PAGE_TRANSITIONS_SQL = _with("""
, steps AS (
  SELECT session_id, coalesce(lag(path) OVER w, 'entry') AS from_page, path AS to_page
  FROM gold_ids WINDOW w AS (PARTITION BY session_id ORDER BY ts, path)
  UNION ALL SELECT session_id, last(path ORDER BY ts, path), 'exit' FROM gold_ids GROUP BY session_id
)
SELECT from_page, to_page, count(*) AS steps, count(DISTINCT session_id) AS sessions,
  CAST(count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS DOUBLE) AS share
FROM steps GROUP BY from_page, to_page
""")

USER_RETENTION_SQL = _with("""
, seen AS (SELECT DISTINCT user_id, date FROM silver),
cohorts AS (SELECT user_id, min(date) AS cohort_date FROM seen GROUP BY user_id),
sizes AS (SELECT cohort_date, count(*) AS cohort_users FROM cohorts GROUP BY cohort_date),
grid AS (
  SELECT cohort_date, cohort_users, CAST(unnest(range(0, (SELECT max(date) FROM seen) - cohort_date + 1)) AS INTEGER) AS day_offset
  FROM sizes
),
active AS (SELECT cohort_date, date - cohort_date AS day_offset, count(*) AS n FROM seen JOIN cohorts USING (user_id) GROUP BY 1, 2)
SELECT cohort_date, day_offset, cohort_users, coalesce(n, 0) AS active_users, coalesce(n, 0) / cohort_users AS retention
FROM grid LEFT JOIN active USING (cohort_date, day_offset)
""")

AUDIENCE_KPIS_SQL = _with("""
, busy AS (SELECT date, user_id, count(*) > 100 AS robot FROM silver GROUP BY date, user_id),
known AS (
  SELECT s.date AS day, CASE WHEN robot THEN 'robot' ELSE 'person' END AS audience, count(DISTINCT s.user_id) AS users,
    CAST(sum(pageviews) AS BIGINT) AS events, count(*) AS sessions, CAST(sum(purchases_in_session) AS BIGINT) AS purchases,
    avg(pageviews) AS avg_pages_per_session, avg(session_duration_sec) / 60.0 AS avg_session_min
  FROM sessions s JOIN busy USING (date, user_id) GROUP BY 1, 2
),
nobody AS (
  SELECT day, count(DISTINCT (ts, path)) AS events FROM normalized
  WHERE user_id IS NULL AND ts IS NOT NULL AND path IS NOT NULL AND referrer IS NOT NULL AND device IS NOT NULL
    AND epoch_us(ts) >= epoch_us(day::TIMESTAMP) AND epoch_us(ts) < epoch_us(day::TIMESTAMP + INTERVAL 1 DAY)
  GROUP BY day
),
days AS (SELECT DISTINCT day FROM weblog_lines)
SELECT day, audience, coalesce(users, 0) AS users, coalesce(events, 0) AS events, coalesce(sessions, 0) AS sessions,
  coalesce(purchases, 0) AS purchases, coalesce(avg_pages_per_session, 0.0) AS avg_pages_per_session,
  coalesce(avg_session_min, 0.0) AS avg_session_min
FROM days CROSS JOIN (VALUES ('person'), ('robot')) a(audience) LEFT JOIN known USING (day, audience)
UNION ALL
SELECT day, 'anonymous', NULL, coalesce(events, 0), NULL, NULL, NULL, NULL FROM days LEFT JOIN nobody USING (day)
""")

UNUSUAL_FILE_SIZES_SQL = """
WITH usual AS (SELECT *, median(size_bytes) OVER (PARTITION BY collector, hour) AS usual_bytes FROM landing_files),
spread AS (SELECT *, median(abs(size_bytes - usual_bytes)) OVER (PARTITION BY collector, hour) AS spread_bytes FROM usual)
SELECT file_path, day, collector, hour, size_bytes, usual_bytes, spread_bytes FROM spread
WHERE abs(size_bytes - usual_bytes) > 5 * spread_bytes
"""

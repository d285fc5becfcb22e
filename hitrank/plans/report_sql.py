"""Reference SQL for the reports, written for DuckDB over the same Parquet tables.

Each constant states in plain SQL what the report of the same name in
``hitrank.plans.reports`` returns, with the tables registered as views under
their own names.  The SQL parses lines with RE2 patterns spelled out
character class by character class, so it shares no code with the Spark
parser; the tests compare the two.
"""

from __future__ import annotations

# RE2 spellings of the Java pattern classes: '.' (no line terminators), \s, \S.
_DOT = r"[^\n\r\x{85}\x{2028}\x{2029}]"
_WS = r"[ \t\n\x0B\f\r]"
_NWS = r"[^ \t\n\x0B\f\r]"

LINE_RE2 = rf'\A({_DOT}*)- - \[({_DOT}*)\]{_WS}+"({_NWS}+) ({_NWS}+){_DOT}*" ([0-9]+) ([0-9-]+)\z'
DAY_RE2 = r"\A[ \t]*([0-9]{1,4})/[ \t]*([A-Za-z]+)/[ \t]*([0-9]{1,4})(?:[^0-9]|\z)"

_MONTH_CASE = (
    "CASE lower(k.mo) "
    + " ".join(
        f"WHEN '{name}' THEN {num}"
        for num, names in enumerate(
            [("jan", "january"), ("feb", "february"), ("mar", "march"), ("apr", "april"),
             ("may",), ("jun", "june"), ("jul", "july"), ("aug", "august"),
             ("sep", "september"), ("oct", "october"), ("nov", "november"), ("dec", "december")],
            start=1,
        )
        for name in names
    )
    + " END"
)


def _strip(expr: str) -> str:
    return rf"regexp_replace({expr}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def parsed_sql(source: str = "log_lines", length_cap: int | None = None) -> str:
    """A query over ``source`` adding the seven request columns, ``ok`` (matched) and ``raw_t``."""
    line = "line" if length_cap is None else f"CASE WHEN length(line) <= {length_cap} THEN line END"
    return f"""
    SELECT * EXCLUDE (g, k, raw_dt), g.t AS raw_t,
           CASE WHEN dt IS NOT NULL THEN {_strip('g.v')} END AS visitor,
           CASE WHEN dt IS NOT NULL THEN {_strip('g.t')} END AS d_time,
           CASE WHEN dt IS NOT NULL THEN {_strip('g.me')} END AS http_method,
           CASE WHEN dt IS NOT NULL THEN {_strip('g.u')} END AS url,
           CASE WHEN dt IS NOT NULL THEN {_strip('g.s')} END AS http_status,
           CASE WHEN dt IS NOT NULL THEN {_strip('g.z')} END AS data_size
    FROM (
      SELECT *, CASE WHEN year(raw_dt) BETWEEN 1 AND 9999 THEN raw_dt END AS dt
      FROM (
        SELECT *, make_date(TRY_CAST(k.yy AS INTEGER), {_MONTH_CASE}, 1)
                  + (TRY_CAST(k.dd AS INTEGER) - 1) AS raw_dt
        FROM (
          SELECT *, regexp_extract(g.t, '{DAY_RE2}', ['dd', 'mo', 'yy']) AS k
          FROM (
            SELECT *, ok_line AS ok,
                   CASE WHEN ok_line THEN regexp_extract(mline, '{LINE_RE2}', ['v', 't', 'me', 'u', 's', 'z']) END AS g
            FROM (SELECT *, {line} AS mline, coalesce(regexp_matches({line}, '{LINE_RE2}'), false) AS ok_line FROM {source})
          )
        )
      )
    )
    """


def _with_parsed(body: str, source: str = "log_lines", length_cap: int | None = None) -> str:
    return f"WITH parsed AS ({parsed_sql(source, length_cap)}),\nvalid AS (SELECT * FROM parsed WHERE dt IS NOT NULL)\n{body}"


REQUEST_FIELDS = "visitor, d_time, http_method, url, http_status, data_size, dt"


def top_n_sql(keys: list[str], n: int, source: str = "valid") -> str:
    """Dense top-n per day of each key, ties kept, in table column order."""
    tagged = " UNION ALL ".join(
        f"SELECT dt, '{k}' AS sort_col, CAST({k} AS VARCHAR) AS value FROM {source}" for k in keys
    )
    return f"""
    SELECT CAST(count AS BIGINT) AS count, value, CAST(rnk AS INTEGER) AS rnk, dt, sort_col FROM (
      SELECT *, dense_rank() OVER (PARTITION BY dt, sort_col ORDER BY count DESC) AS rnk FROM (
        SELECT dt, sort_col, value, count(*) AS count FROM ({tagged}) GROUP BY ALL
      )
    ) WHERE rnk <= {n}
    """


PARSE_LOG_TABLE_SQL = _with_parsed(f"SELECT line, {REQUEST_FIELDS} FROM parsed")
PARSE_LOG_TABLE_CAPPED_SQL = _with_parsed(f"SELECT line, {REQUEST_FIELDS} FROM parsed", length_cap=4096)
DERIVE_LOG_DAY_SQL = _with_parsed(
    f"SELECT {_strip('raw_t')} AS d_time, dt FROM parsed WHERE ok"
)
VALID_REQUESTS_SQL = _with_parsed(f"SELECT {REQUEST_FIELDS} FROM valid")
MALFORMED_LINES_SQL = _with_parsed("SELECT line AS str FROM parsed WHERE dt IS NULL")
SPLIT_ONCE_SQL = _with_parsed(
    "SELECT 'valid' AS branch, count(*) FILTER (WHERE dt IS NOT NULL) AS lines FROM parsed "
    "UNION ALL SELECT 'malformed', count(*) FILTER (WHERE dt IS NULL) FROM parsed"
)
MALFORMED_COUNT_SQL = _with_parsed("SELECT count(*) FILTER (WHERE dt IS NULL) AS malformed FROM parsed")
TOLERANCE_GATE_SQL = _with_parsed(
    "SELECT malformed, CAST(0 AS BIGINT) AS tolerance, malformed <= 0 AS passed FROM "
    "(SELECT count(*) FILTER (WHERE dt IS NULL) AS malformed FROM parsed)"
)
FILE_PARSE_SUMMARY_SQL = _with_parsed(
    """
    SELECT coalesce(f.file_name, c.file_name) AS file_name, f.delivered_at,
           coalesce(c.lines, 0) AS lines, coalesce(c.valid, 0) AS valid,
           coalesce(c.lines, 0) - coalesce(c.valid, 0) AS malformed
    FROM log_files f FULL OUTER JOIN
         (SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE dt IS NOT NULL) AS valid
          FROM parsed GROUP BY file_name) c
    ON f.file_name = c.file_name
    """
)
DAILY_REQUEST_TOTALS_SQL = _with_parsed("SELECT dt, count(*) AS hits FROM valid GROUP BY dt")
DAYS_TOUCHED_SINCE_SQL = _with_parsed(
    "SELECT dt, count(DISTINCT file_name) AS files FROM valid "
    "WHERE received_at > TIMESTAMP '2024-07-20 00:00:00' GROUP BY dt"
)
DAILY_HITS_SQL = _with_parsed("SELECT url AS value, dt, count(*) AS count FROM valid GROUP BY ALL")
TAG_DIMENSION_SQL = _with_parsed(
    "SELECT sort_col, value, dt, count(*) AS count FROM ("
    "SELECT dt, 'visitor' AS sort_col, visitor AS value FROM valid UNION ALL "
    "SELECT dt, 'url', url FROM valid) GROUP BY ALL"
)
DAILY_DENSE_RANK_SQL = _with_parsed(
    """
    SELECT count, value, CAST(dense_rank() OVER (PARTITION BY dt ORDER BY count DESC) AS INTEGER) AS rnk,
           dt, 'visitor' AS sort_col
    FROM (SELECT visitor AS value, dt, count(*) AS count FROM valid GROUP BY ALL)
    """
)
DAILY_TOP_N_SQL = _with_parsed(top_n_sql(["http_status"], 2))
TOP_VISITORS_SQL = _with_parsed(top_n_sql(["visitor"], 3))
TOP_URLS_SQL = _with_parsed(top_n_sql(["url"], 3))
UNION_RANKINGS_SQL = _with_parsed(top_n_sql(["visitor", "url"], 3))
DAILY_TOP_METHODS_SQL = _with_parsed(top_n_sql(["http_method"], 3))
DAILY_TOP_ALL_COLUMNS_SQL = _with_parsed(
    top_n_sql(["visitor", "d_time", "http_method", "url", "http_status", "data_size"], 3)
)


def _heavy_sql(key: str) -> str:
    return _with_parsed(
        f"""
        SELECT dt, value, est_count FROM (
          SELECT *, sum(est_count) OVER (PARTITION BY dt) AS total FROM (
            SELECT dt, {key} AS value, count(*) AS est_count FROM valid GROUP BY dt, {key}
          )
        ) WHERE est_count >= 0.01 * total
        """
    )


APPROX_DAILY_HEAVY_VISITORS_SQL = _heavy_sql("visitor")
APPROX_DAILY_HEAVY_URLS_SQL = _heavy_sql("url")

CHECK_STORED_RANKINGS_SQL = """
SELECT dt, sort_col, count(*) AS rows, CAST(max(rnk) AS INTEGER) AS top_rank,
       bool_and(coalesce(rnk = dense, false)) AND count(DISTINCT value) = count(*)
       AND count(value) = count(*) AS ok
FROM (
  SELECT r.*, l.dense FROM ranking_store r LEFT JOIN (
    SELECT dt, sort_col, count, dense_rank() OVER (PARTITION BY dt, sort_col ORDER BY count DESC) AS dense
    FROM (SELECT DISTINCT dt, sort_col, count FROM ranking_store WHERE count IS NOT NULL)
  ) l USING (dt, sort_col, count)
) GROUP BY dt, sort_col
"""

DAILY_AUDIENCE_REPORT_SQL = _with_parsed(
    """
    SELECT dt, count(DISTINCT visitor) AS visitors, count(DISTINCT visitor) FILTER (WHERE dt = first) AS new_visitors
    FROM (SELECT dt, visitor, min(dt) OVER (PARTITION BY visitor) AS first FROM valid) GROUP BY dt
    """
)
RANKING_REFRESH_PREVIEW_SQL = f"""
WITH fresh AS ({_with_parsed(top_n_sql(["visitor", "url"], 3))}),
old AS (SELECT * FROM ranking_store SEMI JOIN fresh USING (dt, sort_col))
SELECT coalesce(o.dt, f.dt) AS dt, coalesce(o.sort_col, f.sort_col) AS sort_col, coalesce(o.value, f.value) AS value,
       CASE WHEN o.dt IS NULL THEN 'added' WHEN f.dt IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.count AS old_count, o.rnk AS old_rnk, f.count AS new_count, f.rnk AS new_rnk
FROM old o FULL OUTER JOIN fresh f ON o.dt = f.dt AND o.sort_col = f.sort_col AND o.value = f.value
WHERE o.count IS DISTINCT FROM f.count OR o.rnk IS DISTINCT FROM f.rnk
"""
REQUEST_ARCHIVE_SQL = _with_parsed(f"SELECT DISTINCT file_name, line_no, {REQUEST_FIELDS} FROM valid")

VISITOR_SESSIONS_SQL = _with_parsed(
    r"""
    , timed AS (
      SELECT visitor, dt + to_hours(k.h::INT) + to_minutes(k.m::INT) + to_seconds(k.s::INT)
                      - (k.sign || '1')::INT * (to_hours(k.oh::INT) + to_minutes(k.om::INT)) AS instant
      FROM (SELECT *, regexp_extract(d_time,
              '\A[^:]*:([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9]) ([+-])([01][0-9]|2[0-3])([0-5][0-9])\z',
              ['h', 'm', 's', 'sign', 'oh', 'om']) AS k FROM valid)
      WHERE k.sign != ''
    ),
    marked AS (SELECT *, instant <= lag(instant) OVER (PARTITION BY visitor ORDER BY instant) + INTERVAL 30 MINUTE AS same FROM timed),
    numbered AS (SELECT *, sum(CASE WHEN same THEN 0 ELSE 1 END) OVER (
      PARTITION BY visitor ORDER BY instant ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visit FROM marked)
    SELECT visitor, min(instant) AS started_at, max(instant) AS ended_at, count(*) AS hits FROM numbered GROUP BY visitor, visit
    """
)
BUSY_URL_FOLDERS_SQL = _with_parsed(
    r"""
    , paths AS (SELECT dt, split_part(url, '?', 1) AS path FROM valid),
    starts AS (SELECT dt, unnest(list_transform(generate_series(1, length(path)), lambda i: path[:i])) AS folder FROM paths),
    counted AS (SELECT dt, folder, count(*) AS hits FROM starts WHERE suffix(folder, '/') GROUP BY ALL),
    listed AS (SELECT c.* FROM counted c JOIN (SELECT dt, count(*) AS total FROM valid GROUP BY dt) t
               ON c.dt = t.dt WHERE c.hits * 100 >= t.total)
    SELECT l.dt, l.folder, l.hits, l.hits - coalesce((
      SELECT sum(i.hits) FROM listed i WHERE i.dt = l.dt AND starts_with(i.folder, l.folder)
      AND length(i.folder) - length(replace(i.folder, '/', '')) = length(l.folder) - length(replace(l.folder, '/', '')) + 1
    ), 0) AS own_hits FROM listed l
    """
)
MALFORMED_LINE_TEMPLATES_SQL = _with_parsed(
    """
    , bad AS (SELECT row_number() OVER () AS id, line, string_split(line, ' ') AS words FROM parsed WHERE dt IS NULL),
    placed AS (SELECT id, line, len(words) AS size, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM bad),
    kept AS (
      SELECT id, line, place, CASE WHEN 5 * count(*) OVER (PARTITION BY size, place, word)
                                        >= count(*) OVER (PARTITION BY size, place) THEN word ELSE '*' END AS word
      FROM placed
    )
    SELECT template, count(*) AS lines, min(line) AS example
    FROM (SELECT id, any_value(line) AS line, string_agg(word, ' ' ORDER BY place) AS template FROM kept GROUP BY id)
    GROUP BY template
    """
)
UNUSUAL_DAILY_HITS_SQL = _with_parsed(
    """
    , hits AS (SELECT sort_col, value, dt, count(*) AS count FROM (
        SELECT dt, 'visitor' AS sort_col, visitor AS value FROM valid UNION ALL SELECT dt, 'url', url FROM valid) GROUP BY ALL),
    both_sides AS (SELECT h.*, CAST(coalesce(sum(b.count), 0) AS BIGINT) AS before FROM hits h LEFT JOIN hits b
      ON h.sort_col = b.sort_col AND h.value = b.value AND b.dt BETWEEN h.dt - 7 AND h.dt - 1 GROUP BY ALL)
    SELECT dt, sort_col, value, count, before FROM both_sides WHERE count >= 10 AND count * 7 >= 3 * before
    """
)
BROKEN_URLS_SQL = _with_parsed(
    r"""
    , good AS (SELECT url, max(dt) AS last_ok FROM valid WHERE regexp_full_match(http_status, '[23][0-9][0-9]') GROUP BY url)
    SELECT url, last_ok, min(dt) AS missing_since, count(*) AS misses, count(DISTINCT visitor) AS visitors
    FROM valid JOIN good USING (url) WHERE http_status IN ('404', '410') AND dt > last_ok GROUP BY url, last_ok
    """
)
SERVER_TRAFFIC_REPORT_SQL = _with_parsed(
    r"""
    SELECT dt, server, count(*) AS requests, count(*) FILTER (WHERE regexp_full_match(http_status, '[45][0-9][0-9]')) AS failed,
           CAST(sum(CASE WHEN regexp_full_match(data_size, '[0-9]{1,18}') THEN CAST(data_size AS HUGEINT) ELSE 0 END) AS DECIMAL(38, 0)) AS bytes
    FROM valid LEFT JOIN log_files USING (file_name) GROUP BY dt, server
    """
)

ROLLING_WEEK_REPORT_SQL = _with_parsed(
    """
    , hits AS (SELECT dt, 'visitor' AS sort_col, visitor AS value FROM valid UNION ALL SELECT dt, 'url', url FROM valid),
    daily AS (SELECT dt, sort_col, value, count(*) AS count FROM hits GROUP BY ALL),
    weekly AS (SELECT d.dt, sort_col, value, sum(count) AS count FROM (SELECT DISTINCT dt FROM valid) d
               JOIN daily h ON h.dt BETWEEN d.dt - 6 AND d.dt GROUP BY ALL)
    SELECT CAST(count AS BIGINT) AS count, value, CAST(rnk AS INTEGER) AS rnk, dt, sort_col FROM (
      SELECT *, dense_rank() OVER (PARTITION BY dt, sort_col ORDER BY count DESC) AS rnk FROM weekly
    ) WHERE rnk <= 3
    """
)
ACTIVE_VISITORS_SQL = _with_parsed(
    """
    SELECT d.dt, w.days, count(DISTINCT v.visitor) AS visitors
    FROM (SELECT DISTINCT dt FROM valid) d, (VALUES (1), (7), (28)) w(days), (SELECT DISTINCT dt, visitor FROM valid) v
    WHERE v.dt BETWEEN d.dt - (w.days - 1) AND d.dt GROUP BY d.dt, w.days
    """
)
RANKING_PARTITION_INVARIANCE_SQL = f"SELECT *, CAST(6 AS BIGINT) AS runs FROM ({UNION_RANKINGS_SQL})"

# Rankings that also count lines with a quoted referrer and agent at their end.
RECOVERED_RANKINGS_SQL = _with_parsed(
    top_n_sql(["visitor", "url"], 3),
    source="""(SELECT * REPLACE (regexp_replace(line, ' "[^"]*" "[^"]*"$', '') AS line) FROM log_lines)""",
)

# Rankings without the files of one server.
WITHDRAWN_RANKINGS_SQL = _with_parsed(
    top_n_sql(["visitor", "url"], 3), source="(SELECT * FROM log_lines WHERE NOT contains(file_name, '-b/'))"
)

"""Reference SQL for the raw line jobs, in DuckDB's dialect, over the
``event_lines`` table.  The tests compare each job with its SQL."""

# Lines with the stripped text, fields, field count and event time.
_LINE_CTE = r"""
WITH s AS (
  SELECT *, regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS st
  FROM event_lines
),
f AS (
  SELECT *, st = '' AS blank, string_split(st, ',') AS fs, len(string_split(st, ',')) AS nf,
    regexp_replace(coalesce(string_split(st, ',')[3], ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS dt
  FROM s
),
t AS (
  SELECT *,
    CASE WHEN regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?')
    THEN try_strptime(substr(dt, 1, 4) || '-' || substr(dt, 9, 2) || '-' || substr(dt, 6, 2)
                      || ' ' || substr(dt, 12, 8), '%Y-%m-%d %H:%M:%S')
         + to_microseconds(CAST(rpad(coalesce(nullif(substr(dt, 21, 6), ''), '0'), 6, '0') AS BIGINT))
    END AS ts
  FROM f
)"""

DATE_PARTITIONS = _LINE_CTE + r"""
SELECT seq, line,
  CAST(CASE WHEN nf >= 3 THEN year(ts) END AS INT) AS year,
  CAST(CASE WHEN nf >= 3 THEN month(ts) END AS INT) AS month,
  CAST(CASE WHEN nf >= 3 THEN day(ts) END AS INT) AS day,
  CASE WHEN nf >= 3 AND ts IS NOT NULL THEN year(ts) || '-' || month(ts) || '-' || day(ts) END AS dateval
FROM t WHERE NOT blank
"""

PARSE_LINES = _LINE_CTE + r"""
SELECT seq, nullif(fs[1], '') AS product,
  CASE WHEN regexp_full_match(fs[2], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(fs[2] AS DOUBLE) END AS price,
  ts AS pdate, nullif(fs[4], '') AS category, nullif(fs[5], '') AS ip,
  year(ts) || '-' || month(ts) || '-' || day(ts) AS dateval
FROM t WHERE NOT blank AND nf = 5 AND ts IS NOT NULL
"""

LINE_FIELD_QUALITY = _LINE_CTE + r"""
SELECT CASE
    WHEN blank THEN 'blank'
    WHEN nf < 5 THEN 'short'
    WHEN nf > 5 THEN 'long'
    WHEN ts IS NULL THEN 'bad_date'
    WHEN NOT regexp_full_match(fs[2], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN 'bad_price'
    WHEN regexp_replace(fs[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = ''
      OR regexp_replace(fs[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = ''
      OR regexp_replace(fs[5], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = '' THEN 'empty_field'
    ELSE 'ok' END AS kind,
  count(*) AS rows
FROM t GROUP BY kind
"""

DEDUP_REDELIVERED_LINES = r"""
SELECT DISTINCT seq, received_at, line FROM event_lines
"""

LATE_LINE_REPORT = _LINE_CTE + r""",
acc AS (SELECT seq, received_at, ts, CAST(ts AS DATE) AS d FROM t
        WHERE NOT blank AND nf >= 3 AND ts IS NOT NULL),
prior AS (
  SELECT a.*, max(d) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM acc a
)
SELECT CAST(year(d) AS INT) AS year, CAST(month(d) AS INT) AS month, CAST(day(d) AS INT) AS day,
  count(*) AS lines, count(*) FILTER (WHERE before > d) AS late_lines,
  max(CASE WHEN epoch_us(received_at) - epoch_us(ts) > 0
           THEN (epoch_us(received_at) - epoch_us(ts)) / 3600000000.0 END) AS max_delay_hours
FROM prior GROUP BY d
"""

BY_JOB = {
    "date_partitions": DATE_PARTITIONS,
    "parse_lines": PARSE_LINES,
    "line_field_quality": LINE_FIELD_QUALITY,
    "dedup_redelivered_lines": DEDUP_REDELIVERED_LINES,
    "late_line_report": LATE_LINE_REPORT,
}

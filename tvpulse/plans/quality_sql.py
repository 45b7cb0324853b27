"""Reference SQL (DuckDB dialect) for the data-quality and small bookkeeping jobs."""

from __future__ import annotations

_VALID_HOUR = ("regexp_full_match(utc_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}')"
               " AND try_strptime(utc_time, '%Y-%m-%d-%H') IS NOT NULL")

LATE_ARRIVALS_SQL = f"""
SELECT dt, CAST(CAST(strptime(dt, '%Y-%m-%d') AS DATE)
                - CAST(try_strptime(utc_time, '%Y-%m-%d-%H') AS DATE) AS INTEGER) AS days_late,
       CAST(COUNT(*) AS BIGINT) AS rows
FROM watch_log
WHERE {_VALID_HOUR}
  AND regexp_full_match(dt, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
  AND try_strptime(dt, '%Y-%m-%d') IS NOT NULL
GROUP BY 1, 2
"""

USER_META_CONFLICTS_SQL = """
SELECT user_no, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(DISTINCT {'b': birth, 'g': gender}) AS BIGINT) AS versions
FROM user_meta GROUP BY user_no HAVING COUNT(*) > 1
"""

DUPLICATE_LOG_ROWS_SQL = """
WITH c AS (
  SELECT dt, COUNT(*) AS n FROM watch_log
  GROUP BY dt, utc_time, user_no, media_type, media_code, related_media_code,
           list_sort(map_entries(log_type_cnt))
)
SELECT dt, CAST(SUM(n) AS BIGINT) AS rows, CAST(COUNT(*) AS BIGINT) AS distinct_rows,
       CAST(SUM(n) - COUNT(*) AS BIGINT) AS repeats
FROM c GROUP BY dt
"""

WATCH_LOG_QUARANTINE_SQL = f"""
SELECT * FROM (
  SELECT CASE WHEN utc_time IS NULL OR NOT ({_VALID_HOUR}) THEN 'bad_time'
              WHEN user_no IS NULL THEN 'no_user'
              WHEN media_type IS NULL
                   OR media_type NOT IN ('EPISODE', 'MOVIE', 'CHANNEL', 'CLIP', 'TRAILER')
                   THEN 'bad_type'
              WHEN log_type_cnt IS NULL THEN 'no_counter' END AS reason,
         utc_time, user_no, media_type, media_code, related_media_code, log_type_cnt, dt
  FROM watch_log
) WHERE reason IS NOT NULL
"""

IMAGE_CACHE_COVERAGE_SQL = """
SELECT CAST(COUNT(*) AS BIGINT) AS total,
       CAST(COUNT(*) FILTER (WHERE value IS NOT NULL AND value <> '') AS BIGINT) AS resolved,
       CAST(COUNT(*) FILTER (WHERE value IS NULL OR value = '') AS BIGINT) AS unresolved
FROM image_cache
"""

RANK_SEGMENT_COUNT_SQL = """
SELECT snapshot_at,
       CAST(COUNT(DISTINCT {'g': CASE WHEN gender IS NULL OR gender = '' THEN 'MF' ELSE gender END,
                            'a': COALESCE(age, '')}) AS BIGINT) AS segments,
       CAST(COUNT(*) AS BIGINT) AS rows
FROM rank_uploads GROUP BY snapshot_at
"""

SNAPSHOT_UPDATED_AT_SQL = """
WITH f AS (SELECT DISTINCT snapshot_at FROM lineup_rows),
s AS (
  SELECT snapshot_at, arg_max(value, line_no) AS v FROM lineup_settings
  WHERE key = 'updated_at' GROUP BY snapshot_at
)
SELECT f.snapshot_at, COALESCE(s.v, '') AS updated_at FROM f LEFT JOIN s USING (snapshot_at)
"""

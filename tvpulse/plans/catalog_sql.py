"""Reference SQL (DuckDB dialect) for the line-up and rank-file record jobs.

White space means the Unicode White_Space property, as in the jobs.
"""

from __future__ import annotations

_WS = r"[\s\pZ\x{0B}\x{85}]"


def _trim(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


_POSTER_CODE = r"(?i)/(P[0-9]+)\.(jpg|png|webp)"
_KEPT = f"regexp_matches(COALESCE(title, ''), '[^{_WS[1:-1]}]')"
_SLUG = (f"CASE WHEN regexp_matches(COALESCE(poster_url, ''), '{_POSTER_CODE}') "
         f"THEN lower(regexp_extract(poster_url, '{_POSTER_CODE}', 1)) "
         "ELSE 't-' || regexp_replace(regexp_replace(lower(title), '[^a-z0-9가-힣]+', '-', 'g'), "
         "'^-|-$', '', 'g') END")
_KIND = (f"CASE WHEN regexp_matches(COALESCE(poster_url, ''), '{_POSTER_CODE}') "
         "THEN 'code' ELSE 'title' END")
_STATUS = f"CASE WHEN status IS NULL OR status = '' THEN 'onair' ELSE lower({_trim('status')}) END"

LINEUP_SLUGS_SQL = f"""
SELECT snapshot_at, line_no, {_SLUG} AS slug, {_KIND} AS kind
FROM lineup_rows WHERE {_KEPT}
"""

PREMIERE_DATES_SQL = f"""
SELECT snapshot_at, line_no,
  CASE WHEN regexp_full_match(p, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(p AS DATE) END AS premiere,
  CASE WHEN regexp_full_match(p, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
         THEN COALESCE(CAST(month(TRY_CAST(p AS DATE)) AS VARCHAR) || '월', '')
       WHEN regexp_full_match(p, '[0-9]{{1,2}}월') THEN p ELSE '' END AS premiere_month
FROM (SELECT *, {_trim("COALESCE(premiere, '')")} AS p FROM lineup_rows WHERE {_KEPT})
"""

POSTER_ALLOWLIST_SQL = f"""
SELECT snapshot_at, line_no,
  CASE WHEN regexp_matches(t, '(?i)^https?://(image\\.cdn-a\\.example|image\\.cdn-b\\.example)/')
       THEN t END AS poster
FROM (SELECT *, {_trim('poster_url')} AS t FROM lineup_rows)
"""

CATALOG_ENUM_VIOLATIONS_SQL = f"""
SELECT snapshot_at, line_no, slug, status FROM (
  SELECT snapshot_at, line_no, {_SLUG} AS slug, {_STATUS} AS status FROM lineup_rows WHERE {_KEPT}
) WHERE status NOT IN ('onair', 'soon')
"""

LINEUP_SNAPSHOT_VALIDATION_SQL = f"""
WITH k AS (SELECT snapshot_at, {_SLUG} AS slug, {_STATUS} AS status FROM lineup_rows WHERE {_KEPT}),
l AS (SELECT snapshot_at, CAST(COUNT(*) AS BIGINT) AS lines FROM lineup_rows GROUP BY 1),
c AS (SELECT snapshot_at, CAST(COUNT(*) AS BIGINT) AS kept,
             CAST(COUNT(*) FILTER (WHERE status NOT IN ('onair', 'soon')) AS BIGINT) AS bad_status
      FROM k GROUP BY 1),
d AS (SELECT snapshot_at, CAST(COUNT(*) AS BIGINT) AS duplicate_slugs FROM
        (SELECT snapshot_at, slug FROM k GROUP BY 1, 2 HAVING COUNT(*) > 1) GROUP BY 1)
SELECT l.snapshot_at, l.lines, COALESCE(c.kept, 0) AS kept,
       COALESCE(d.duplicate_slugs, 0) AS duplicate_slugs, COALESCE(c.bad_status, 0) AS bad_status,
       COALESCE(c.kept, 0) > 0 AND COALESCE(d.duplicate_slugs, 0) = 0
         AND COALESCE(c.bad_status, 0) = 0 AS valid
FROM l LEFT JOIN c USING (snapshot_at) LEFT JOIN d USING (snapshot_at)
"""

_RANK_ROWS = f"""
SELECT *, CASE WHEN gender IS NULL OR gender = '' THEN 'MF' ELSE gender END AS g,
       COALESCE(age, '') AS a,
       COALESCE(TRY_CAST(NULLIF(regexp_extract(rank, '^{_WS}*([0-9]+)', 1), '') AS INTEGER), 0) AS r
FROM rank_uploads
WHERE {_KEPT} AND rank IS NOT NULL AND rank <> ''
"""

_RANK_RECORDS = f"""
SELECT snapshot_at, line_no,
  CASE g WHEN 'MF' THEN 'mf' WHEN 'M' THEN 'm' WHEN 'F' THEN 'f' ELSE 'x' END || '-'
    || CASE WHEN a = '' THEN 'all' ELSE a END || '-' || printf('%02d', r) AS slug,
  title,
  CASE g WHEN 'MF' THEN '남녀 전체' WHEN 'F' THEN '여성' WHEN 'M' THEN '남성' ELSE g END AS gender,
  CASE a WHEN '' THEN '전체 연령' WHEN '10' THEN '10대' WHEN '20' THEN '20대' WHEN '30' THEN '30대'
         WHEN '40' THEN '40대' WHEN '50' THEN '50대' WHEN '60' THEN '60대+' ELSE a END AS age,
  r AS rank,
  concat_ws(' · ', NULLIF(main_genre, ''), NULLIF(sub_genre, '')) AS genre
FROM ({_RANK_ROWS})
"""

RANKING_RECORDS_SQL = f"""
SELECT line_no, slug, title, gender, age, rank, genre FROM ({_RANK_RECORDS})
WHERE snapshot_at = TIMESTAMPTZ '2026-05-29 20:00:00+00'
"""

RANK_UPLOAD_VALIDATION_SQL = f"""
WITH k AS ({_RANK_RECORDS}),
l AS (SELECT snapshot_at, CAST(COUNT(*) AS BIGINT) AS rows FROM rank_uploads GROUP BY 1),
c AS (SELECT snapshot_at, CAST(COUNT(*) AS BIGINT) AS kept,
             CAST(COUNT(*) FILTER (WHERE gender NOT IN ('남녀 전체', '여성', '남성')
                  OR age NOT IN ('전체 연령', '10대', '20대', '30대', '40대', '50대', '60대+'))
                  AS BIGINT) AS bad_labels
      FROM k GROUP BY 1),
d AS (SELECT snapshot_at, CAST(COUNT(*) AS BIGINT) AS duplicate_slugs FROM
        (SELECT snapshot_at, slug FROM k GROUP BY 1, 2 HAVING COUNT(*) > 1) GROUP BY 1)
SELECT l.snapshot_at, l.rows, COALESCE(c.kept, 0) AS kept,
       COALESCE(d.duplicate_slugs, 0) AS duplicate_slugs, COALESCE(c.bad_labels, 0) AS bad_labels,
       COALESCE(c.kept, 0) > 0 AND COALESCE(d.duplicate_slugs, 0) = 0
         AND COALESCE(c.bad_labels, 0) = 0 AS valid
FROM l LEFT JOIN c USING (snapshot_at) LEFT JOIN d USING (snapshot_at)
"""

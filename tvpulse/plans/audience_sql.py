"""Reference SQL (DuckDB dialect) stating what the audience jobs return.

Each constant is a complete query over the service tables registered as
views under their own names, for the report date 2026-05-31 and the
default floors.  The test suite runs them and compares with the Spark jobs.
Shares use the same integer half-up rule as the jobs.
"""

from __future__ import annotations

# Share columns of the report: (column, gender, age group).
_SEGMENTS = [(f"{g.lower()}{a[:2]}", g, a) for g in ("F", "M")
             for a in ("10대", "20대", "30대", "40대", "50대", "60대 이상")]


def _tenths(part: str, whole: str) -> str:
    return f"(CASE WHEN {whole} > 0 THEN (2000 * ({part}) + {whole}) // (2 * {whole}) END)"


def _share(part: str, whole: str) -> str:
    return f"(CAST({_tenths(part, whole)} AS DOUBLE) / 10.0)"


def _text(t: str) -> str:
    return f"(CAST(({t}) // 10 AS VARCHAR) || '.' || CAST(({t}) % 10 AS VARCHAR))"


_WS = r"[\s\pZ\x{0B}\x{85}]"

VIEWS_CTE = r"""
lg AS (
  SELECT l.*, try_strptime(l.utc_time, '%Y-%m-%d-%H') AS ts FROM watch_log l
  WHERE l.media_type IN ('EPISODE', 'MOVIE', 'CHANNEL')
    AND regexp_full_match(l.utc_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}')
    AND l.log_type_cnt['01'] > 0
),
v AS (
  SELECT CAST(ts + INTERVAL 9 HOUR AS DATE) AS local_date,
         CAST(hour(ts + INTERVAL 9 HOUR) AS INTEGER) AS local_hour,
         CAST(isodow(CAST(ts + INTERVAL 9 HOUR AS DATE)) AS INTEGER) AS weekday,
         user_no, media_type, media_code, related_media_code
  FROM lg
  WHERE ts IS NOT NULL
    AND CAST(ts + INTERVAL 9 HOUR AS DATE) BETWEEN DATE '2026-05-03' AND DATE '2026-05-31'
),
r AS (SELECT DISTINCT media_code_from, media_code_to FROM media_redirects),
t AS (
  SELECT DISTINCT media_code, COALESCE(program_title_kr, title_kr) AS title FROM content_meta
  WHERE media_type IN ('PROGRAM', 'MOVIE') AND COALESCE(program_title_kr, title_kr) IS NOT NULL
),
cv AS (
  SELECT v.*, COALESCE(r.media_code_to, CASE WHEN v.media_type IN ('EPISODE', 'CHANNEL')
         THEN v.related_media_code ELSE v.media_code END) AS content_code
  FROM v LEFT JOIN r ON r.media_code_from = v.media_code
),
qv AS (
  SELECT cv.local_date, cv.local_hour, cv.weekday, cv.user_no, cv.content_code, t.title
  FROM cv JOIN t ON t.media_code = cv.content_code
),
tot AS (
  SELECT title, CAST(COUNT(DISTINCT user_no) AS BIGINT) AS total_uv,
         CAST(COUNT(*) AS BIGINT) AS views
  FROM qv GROUP BY title
),
u AS (SELECT DISTINCT user_no, birth, gender FROM user_meta),
dd AS (SELECT DISTINCT title, user_no, local_date FROM qv),
demo0 AS (
  SELECT dd.title, dd.user_no, dd.local_date, u.user_no IS NOT NULL AS matched,
         u.gender AS stored_gender,
         CASE WHEN u.user_no IS NULL THEN NULL ELSE COALESCE(u.gender, '알 수 없음') END AS gender,
         year(dd.local_date) - year(u.birth)
           - CASE WHEN month(dd.local_date) < month(u.birth)
                    OR (month(dd.local_date) = month(u.birth) AND day(dd.local_date) < day(u.birth))
                  THEN 1 ELSE 0 END AS age
  FROM dd LEFT JOIN u ON u.user_no = dd.user_no
),
demo AS (
  SELECT *, CASE WHEN age BETWEEN 0 AND 19 THEN '10대' WHEN age BETWEEN 20 AND 29 THEN '20대'
                 WHEN age BETWEEN 30 AND 39 THEN '30대' WHEN age BETWEEN 40 AND 49 THEN '40대'
                 WHEN age BETWEEN 50 AND 59 THEN '50대' WHEN age >= 60 THEN '60대 이상'
                 ELSE '기타' END AS age_group
  FROM demo0
),
seg AS (
  SELECT title, gender, age_group, CAST(COUNT(DISTINCT user_no) AS BIGINT) AS uv
  FROM demo GROUP BY title, gender, age_group
),
piv AS (
  SELECT title,
         MAX(CASE WHEN gender IS NOT NULL AND gender <> '알 수 없음' AND age_group <> '기타'
             THEN 1 ELSE 0 END) AS known,
         """ + ",\n         ".join(
    f"MAX(CASE WHEN gender = '{g}' AND age_group = '{a}' THEN uv END) AS {c}"
    for c, g, a in _SEGMENTS) + r"""
  FROM seg GROUP BY title
),
shares AS (
  SELECT piv.title, tot.total_uv, """ + ", ".join(
    f"{_share('piv.' + c, 'tot.total_uv')} AS {c}" for c, _, _ in _SEGMENTS) + r"""
  FROM piv JOIN tot ON tot.title = piv.title
  WHERE piv.known = 1 AND tot.total_uv >= 30
),
kept AS (
  SELECT title, total_uv, RANK() OVER (ORDER BY total_uv) AS rk, COUNT(*) OVER () AS n
  FROM shares WHERE total_uv >= 10000
),
bands AS (
  SELECT title, total_uv,
         CASE WHEN total_uv >= 1000000 THEN '초대형' WHEN total_uv >= 400000 THEN '대형'
              WHEN total_uv >= 100000 THEN '중형' ELSE '소형' END AS band,
         CASE WHEN n <= 1 THEN 0
              ELSE CAST(round(CAST(rk - 1 AS DOUBLE) / (n - 1) * 100) AS INTEGER) END AS reach
  FROM kept
),
hv AS (
  SELECT title, local_hour, CAST(COUNT(DISTINCT user_no) AS BIGINT) AS hour_uv
  FROM qv GROUP BY title, local_hour
),
hs AS (SELECT title, SUM(hour_uv) AS s FROM hv GROUP BY title),
hp AS (
  SELECT hs.title, CASE WHEN MAX(hs.s) = 0 THEN '' ELSE string_agg(""" + _text(
    _tenths("COALESCE(hv.hour_uv, 0)", "hs.s")) + r""", '|' ORDER BY g.k) END AS hour_dist
  FROM hs CROSS JOIN generate_series(0, 23) AS g(k)
  LEFT JOIN hv ON hv.title = hs.title AND hv.local_hour = g.k
  GROUP BY hs.title
),
wv AS (
  SELECT title, weekday, CAST(COUNT(DISTINCT user_no) AS BIGINT) AS dow_uv
  FROM qv GROUP BY title, weekday
),
ws AS (SELECT title, SUM(dow_uv) AS s FROM wv GROUP BY title),
wp AS (
  SELECT ws.title, CASE WHEN MAX(ws.s) = 0 THEN '' ELSE string_agg(""" + _text(
    _tenths("COALESCE(wv.dow_uv, 0)", "ws.s")) + r""", '|' ORDER BY g.k) END AS dow_dist
  FROM ws CROSS JOIN generate_series(1, 7) AS g(k)
  LEFT JOIN wv ON wv.title = ws.title AND wv.weekday = g.k
  GROUP BY ws.title
),
md AS (
  SELECT DISTINCT COALESCE(program_title_kr, title_kr) AS title,
         COALESCE(main_genre_name, '') AS genre, COALESCE(main_genre_sub_name, '') AS sub_genres,
         COALESCE(array_to_string(casting_kr, ', '), '') AS cast_info
  FROM content_meta
  WHERE media_type IN ('PROGRAM', 'MOVIE') AND COALESCE(program_title_kr, title_kr) IS NOT NULL
),
report AS (
  SELECT b.title, COALESCE(md.genre, '') AS genre, COALESCE(md.sub_genres, '') AS sub_genres,
         b.band, b.reach, 0 AS branded, """ + ", ".join(
    f"COALESCE(sh.{c}, 0.0) AS {c}" for c, _, _ in _SEGMENTS) + r""",
         COALESCE(md.cast_info, '') AS cast_info, COALESCE(hp.hour_dist, '') AS hour_dist,
         COALESCE(wp.dow_dist, '') AS dow_dist, b.total_uv
  FROM bands b JOIN shares sh ON sh.title = b.title
  LEFT JOIN hp ON hp.title = b.title LEFT JOIN wp ON wp.title = b.title
  LEFT JOIN md ON md.title = b.title
)
"""

_SHARE_COLS = ", ".join(c for c, _, _ in _SEGMENTS)
_REPORT_COLS = ("title, genre, sub_genres, band, reach, branded, " + _SHARE_COLS
                + ", cast_info, hour_dist, dow_dist")


def _q(body: str) -> str:
    return "WITH " + VIEWS_CTE + body


QUALIFIED_VIEWS_SQL = _q("SELECT * FROM qv")
TITLE_VIEWERS_SQL = _q("SELECT title, total_uv, views FROM tot")
SEGMENT_VIEWERS_SQL = _q("SELECT * FROM seg")
DEMOGRAPHIC_SHARES_SQL = _q("SELECT * FROM shares")
TITLE_BANDS_SQL = _q("SELECT title, total_uv, band, reach FROM bands")
HOURLY_VIEWERS_SQL = _q("SELECT * FROM hv")
HOUR_PROFILE_SQL = _q("SELECT * FROM hp")
WEEKDAY_VIEWERS_SQL = _q("SELECT * FROM wv")
WEEKDAY_PROFILE_SQL = _q("SELECT * FROM wp")
CONTENT_TITLES_SQL = _q("SELECT * FROM t")
TITLE_METADATA_SQL = _q("SELECT * FROM md")
AUDIENCE_PROFILE_SQL = _q(f"SELECT {_REPORT_COLS} FROM report")
AUDIENCE_LEADERBOARD_SQL = _q(
    "SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_uv DESC, title, genre, sub_genres, cast_info)"
    " AS INTEGER) AS position, title, genre, sub_genres, cast_info, total_uv, band, reach"
    " FROM report")
CANONICAL_CONTENT_CODES_SQL = r"""
SELECT DISTINCT w.media_type, w.media_code, w.related_media_code,
       COALESCE(r.media_code_to, CASE WHEN w.media_type IN ('EPISODE', 'CHANNEL')
                THEN w.related_media_code ELSE w.media_code END) AS content_code,
       r.media_code_to IS NOT NULL AS redirected
FROM watch_log w
LEFT JOIN (SELECT DISTINCT media_code_from, media_code_to FROM media_redirects) r
  ON r.media_code_from = w.media_code
WHERE w.media_type IN ('EPISODE', 'MOVIE', 'CHANNEL')
"""
DAILY_TITLE_VIEWERS_SQL = _q(
    "SELECT title, local_date, CAST(COUNT(DISTINCT user_no) AS BIGINT) AS uv,"
    " CAST(COUNT(*) AS BIGINT) AS views FROM qv GROUP BY title, local_date")
UNTITLED_VIEWS_SQL = _q(
    "SELECT content_code, CAST(COUNT(*) AS BIGINT) AS views,"
    " CAST(COUNT(DISTINCT user_no) AS BIGINT) AS uv FROM cv"
    " WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.media_code = cv.content_code)"
    " GROUP BY content_code")
DEMOGRAPHIC_COVERAGE_SQL = _q(r"""
SELECT tot.title, tot.total_uv,
  CAST(COUNT(DISTINCT CASE WHEN NOT d.matched THEN d.user_no END) AS BIGINT) AS unmatched_uv,
  CAST(COUNT(DISTINCT CASE WHEN NOT d.matched OR d.stored_gender IS NULL
       OR d.stored_gender NOT IN ('F', 'M') THEN d.user_no END) AS BIGINT) AS unknown_gender_uv,
  CAST(COUNT(DISTINCT CASE WHEN d.age_group = '기타' THEN d.user_no END) AS BIGINT) AS unknown_age_uv,
  CAST(COUNT(DISTINCT CASE WHEN d.gender IN ('F', 'M') AND d.age_group <> '기타'
       THEN d.user_no END) AS BIGINT) AS known_uv
FROM tot LEFT JOIN demo d ON d.title = tot.title
GROUP BY tot.title, tot.total_uv
""")
GENRE_AUDIENCE_SHARES_SQL = _q(r"""
, gm AS (SELECT DISTINCT title, genre FROM md),
gt AS (SELECT gm.genre, CAST(COUNT(DISTINCT qv.user_no) AS BIGINT) AS total_uv
       FROM qv JOIN gm ON gm.title = qv.title GROUP BY gm.genre),
gs AS (SELECT gm.genre, """ + ", ".join(
    f"COUNT(DISTINCT CASE WHEN d.gender = '{g}' AND d.age_group = '{a}' THEN d.user_no END) AS {c}"
    for c, g, a in _SEGMENTS) + r"""
       FROM demo d JOIN gm ON gm.title = d.title GROUP BY gm.genre)
SELECT gt.genre, gt.total_uv, """ + ", ".join(
    f"COALESCE({_share('gs.' + c, 'gt.total_uv')}, 0.0) AS {c}" for c, _, _ in _SEGMENTS) + r"""
FROM gt LEFT JOIN gs ON gs.genre = gt.genre
""")
CAST_AUDIENCE_SQL = _q(r"""
, nm AS (
  SELECT DISTINCT regexp_replace(n, '^""" + _WS + "+|" + _WS + r"""+$', '', 'g') AS name, title
  FROM (SELECT COALESCE(program_title_kr, title_kr) AS title, unnest(casting_kr) AS n
        FROM content_meta WHERE media_type IN ('PROGRAM', 'MOVIE'))
  WHERE title IS NOT NULL
),
nm2 AS (SELECT * FROM nm WHERE name IS NOT NULL AND name <> '')
SELECT nm2.name, CAST(COUNT(DISTINCT nm2.title) AS BIGINT) AS titles,
       CAST(COUNT(DISTINCT q.user_no) AS BIGINT) AS uv
FROM nm2 LEFT JOIN (SELECT DISTINCT title, user_no FROM qv) q ON q.title = nm2.title
GROUP BY nm2.name
""")
TITLE_CODE_MERGES_SQL = _q(
    "SELECT title, list_sort(list(DISTINCT media_code)) AS codes,"
    " CAST(COUNT(DISTINCT media_code) AS BIGINT) AS n_codes FROM t GROUP BY title"
    " HAVING COUNT(DISTINCT media_code) > 1")
METADATA_CONFLICTS_SQL = _q(
    "SELECT title, CAST(COUNT(*) AS BIGINT) AS rows, list_sort(list(DISTINCT genre)) AS genres"
    " FROM md GROUP BY title HAVING COUNT(*) > 1")
SUB_GENRE_TAGS_SQL = _q(r"""
, tg AS (
  SELECT regexp_replace(p, '^""" + _WS + "+|" + _WS + r"""+$', '', 'g') AS tag, title
  FROM (SELECT title, unnest(regexp_split_to_array(sub_genres, '[/#|]')) AS p FROM md)
)
SELECT tag, CAST(COUNT(DISTINCT title) AS BIGINT) AS titles FROM tg WHERE tag <> '' GROUP BY tag
""")

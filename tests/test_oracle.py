"""Every job with reference SQL agrees with it, on the regular and the odd tables."""

import os

import pytest

from tests.oracle import assert_same, duck
from tvpulse.plans import audience as A
from tvpulse.plans import audience_sql as S
from tvpulse.plans import cast, catalog, quality, ranking
from tvpulse.plans import catalog_sql as CS
from tvpulse.plans import quality_sql as Q

CASES = {
    "qualified_views": (A.qualified_views, S.QUALIFIED_VIEWS_SQL),
    "title_viewers": (A.title_viewers, S.TITLE_VIEWERS_SQL),
    "segment_viewers": (A.segment_viewers, S.SEGMENT_VIEWERS_SQL),
    "demographic_shares": (A.demographic_shares, S.DEMOGRAPHIC_SHARES_SQL),
    "title_bands": (A.title_bands, S.TITLE_BANDS_SQL),
    "hourly_viewers": (A.hourly_viewers, S.HOURLY_VIEWERS_SQL),
    "hour_profile": (A.hour_profile, S.HOUR_PROFILE_SQL),
    "weekday_viewers": (A.weekday_viewers, S.WEEKDAY_VIEWERS_SQL),
    "weekday_profile": (A.weekday_profile, S.WEEKDAY_PROFILE_SQL),
    "content_titles": (A.content_titles, S.CONTENT_TITLES_SQL),
    "title_metadata": (A.title_metadata, S.TITLE_METADATA_SQL),
    "canonical_content_codes": (A.canonical_content_codes, S.CANONICAL_CONTENT_CODES_SQL),
    "audience_profile": (A.audience_profile, S.AUDIENCE_PROFILE_SQL),
    "audience_leaderboard": (A.audience_leaderboard, S.AUDIENCE_LEADERBOARD_SQL),
    "daily_title_viewers": (A.daily_title_viewers, S.DAILY_TITLE_VIEWERS_SQL),
    "untitled_views": (A.untitled_views, S.UNTITLED_VIEWS_SQL),
    "demographic_coverage": (A.demographic_coverage, S.DEMOGRAPHIC_COVERAGE_SQL),
    "genre_audience_shares": (A.genre_audience_shares, S.GENRE_AUDIENCE_SHARES_SQL),
    "cast_audience": (A.cast_audience, S.CAST_AUDIENCE_SQL),
    "title_code_merges": (quality.title_code_merges, S.TITLE_CODE_MERGES_SQL),
    "metadata_conflicts": (quality.metadata_conflicts, S.METADATA_CONFLICTS_SQL),
    "sub_genre_tags": (quality.sub_genre_tags, S.SUB_GENRE_TAGS_SQL),
    "late_arrivals": (quality.late_arrivals, Q.LATE_ARRIVALS_SQL),
    "user_meta_conflicts": (quality.user_meta_conflicts, Q.USER_META_CONFLICTS_SQL),
    "duplicate_log_rows": (quality.duplicate_log_rows, Q.DUPLICATE_LOG_ROWS_SQL),
    "watch_log_quarantine": (quality.watch_log_quarantine, Q.WATCH_LOG_QUARANTINE_SQL),
    "image_cache_coverage": (cast.image_cache_coverage, Q.IMAGE_CACHE_COVERAGE_SQL),
    "rank_segment_count": (ranking.rank_segment_count, Q.RANK_SEGMENT_COUNT_SQL),
    "snapshot_updated_at": (catalog.snapshot_updated_at, Q.SNAPSHOT_UPDATED_AT_SQL),
    "lineup_slugs": (catalog.lineup_slugs, CS.LINEUP_SLUGS_SQL),
    "premiere_dates": (catalog.premiere_dates, CS.PREMIERE_DATES_SQL),
    "poster_allowlist": (catalog.poster_allowlist, CS.POSTER_ALLOWLIST_SQL),
    "catalog_enum_violations": (catalog.catalog_enum_violations, CS.CATALOG_ENUM_VIOLATIONS_SQL),
    "lineup_snapshot_validation": (catalog.lineup_snapshot_validation,
                                   CS.LINEUP_SNAPSHOT_VALIDATION_SQL),
    "ranking_records": (ranking.ranking_records, CS.RANKING_RECORDS_SQL),
    "rank_upload_validation": (ranking.rank_upload_validation, CS.RANK_UPLOAD_VALIDATION_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_dir, folder, name):
    source = os.path.join(data_dir, folder)
    if not os.path.isdir(source):
        source = os.path.join(os.path.dirname(data_dir.rstrip("/")), folder)
    fn, sql = CASES[name]
    assert_same(fn(spark, source), duck(source), sql)


@pytest.mark.parametrize("name", ["title_bands", "audience_profile", "audience_leaderboard"])
def test_report_matches_at_larger_scale(spark, data_dir, name):
    source = os.path.join(data_dir, "sf0.1")
    fn, sql = CASES[name]
    df = fn(spark, source)
    assert df.count() > 0
    assert_same(df, duck(source), sql)

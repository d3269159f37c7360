"""Jobs compared with reference SQL over the sf0.01 tables and the odd tables
(nulls, copies, repeated keys)."""

from __future__ import annotations

import pytest

from footfall.plans import (bands, bands_sql, exports, exports_sql, history, history_sql, live, monitoring, monitoring_sql,
                            offers, offers_reports_sql, profiles, profiles_sql, quality,
                            quality_sql, redemptions, redemptions_sql, segments, segments_sql, sightings, sightings_sql,
                            visitors, visitors_sql)
from footfall.plans.offers_sql import NEARBY_OFFERS_SQL
from footfall.plans.sightings_sql import DECODE_SIGHTINGS_SQL, SIGHTING_REJECTS_SQL
from tests.conftest import assert_same, duck

CASES = [
    ("decode_sightings", sightings.decode_sightings, DECODE_SIGHTINGS_SQL),
    ("sighting_rejects", sightings.sighting_rejects, SIGHTING_REJECTS_SQL),
    ("nearby_offers", offers.nearby_offers, NEARBY_OFFERS_SQL),
    ("dedupe_shoppers", profiles.dedupe_shoppers, profiles_sql.DEDUPE_SHOPPERS_SQL),
    ("duplicate_profiles_report", profiles.duplicate_profiles_report,
     profiles_sql.DUPLICATE_PROFILES_SQL),
    ("profile_quality_check", profiles.profile_quality_check, profiles_sql.PROFILE_QUALITY_SQL),
    ("score_frequency", profiles.score_frequency, profiles_sql.SCORE_FREQUENCY_SQL),
    ("gender_frequency", profiles.gender_frequency, profiles_sql.GENDER_FREQUENCY_SQL),
    ("ranked_score_frequency", profiles.ranked_score_frequency,
     profiles_sql.RANKED_SCORE_FREQUENCY_SQL),
    ("scores_first_seen", profiles.scores_first_seen, profiles_sql.SCORES_FIRST_SEEN_SQL),
    ("first_profiles", profiles.first_profiles, profiles_sql.FIRST_PROFILES_SQL),
    ("score_class_sizes", profiles.score_class_sizes, profiles_sql.SCORE_CLASS_SIZES_SQL),
    ("conflicting_feature_groups", profiles.conflicting_feature_groups,
     profiles_sql.CONFLICTING_FEATURE_GROUPS_SQL),
    ("encode_gender_strict", profiles.encode_gender_strict, profiles_sql.ENCODE_GENDER_STRICT_SQL),
    ("segment_features", profiles.segment_features, profiles_sql.SEGMENT_FEATURES_SQL),
    ("spend_features", profiles.spend_features, profiles_sql.SPEND_FEATURES_SQL),
    ("project_sighting", profiles.project_sighting, profiles_sql.PROJECT_SIGHTING_SQL),
]


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, request, which, name, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


MONITORING = [
    ("sightings_without_profile", monitoring.sightings_without_profile,
     monitoring_sql.SIGHTINGS_WITHOUT_PROFILE_SQL),
    ("sighting_profile_mismatch", monitoring.sighting_profile_mismatch,
     monitoring_sql.SIGHTING_PROFILE_MISMATCH_SQL),
    ("top_sighted_customers", monitoring.top_sighted_customers,
     monitoring_sql.TOP_SIGHTED_CUSTOMERS_SQL),
    ("reject_rate_hourly", monitoring.reject_rate_hourly, monitoring_sql.REJECT_RATE_HOURLY_SQL),
    ("arrivals_per_interval", monitoring.arrivals_per_interval,
     monitoring_sql.ARRIVALS_PER_INTERVAL_SQL),
    ("late_sightings", monitoring.late_sightings, monitoring_sql.LATE_SIGHTINGS_SQL),
    ("sensor_traffic_stats", monitoring.sensor_traffic_stats, monitoring_sql.SENSOR_TRAFFIC_STATS_SQL),
    ("daily_nearby_share", monitoring.daily_nearby_share, monitoring_sql.DAILY_NEARBY_SHARE_SQL),
    ("customer_visit_sessions", monitoring.customer_visit_sessions,
     monitoring_sql.CUSTOMER_VISIT_SESSIONS_SQL),
]


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
@pytest.mark.parametrize("name,job,sql", MONITORING, ids=[c[0] for c in MONITORING])
def test_monitoring_matches_reference_sql(spark, request, which, name, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


SEGMENTS = [
    ("label_profiles", segments.label_profiles, segments_sql.LABEL_PROFILES_SQL),
    ("segment_sizes", segments.segment_sizes, segments_sql.SEGMENT_SIZES_SQL),
    ("distinct_segments", segments.distinct_segments, segments_sql.DISTINCT_SEGMENTS_SQL),
    ("filter_segment", segments.filter_segment, segments_sql.FILTER_SEGMENT_SQL),
    ("head_per_segment", segments.head_per_segment, segments_sql.HEAD_PER_SEGMENT_SQL),
    ("segment_means", segments.segment_means, segments_sql.SEGMENT_MEANS_SQL),
    ("segment_profile_summary", segments.segment_profile_summary,
     segments_sql.SEGMENT_PROFILE_SUMMARY_SQL),
]


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
@pytest.mark.parametrize("name,job,sql", SEGMENTS, ids=[c[0] for c in SEGMENTS])
def test_segments_match_reference_sql(spark, request, which, name, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


REPORTS = [
    ("spend_band_accuracy", bands.spend_band_accuracy, bands_sql.SPEND_BAND_ACCURACY_SQL),
    ("spend_band_confusion", bands.spend_band_confusion, bands_sql.SPEND_BAND_CONFUSION_SQL),
    ("offer_reach_summary", offers.offer_reach_summary, offers_reports_sql.OFFER_REACH_SUMMARY_SQL),
    ("first_offer_per_customer_day", offers.first_offer_per_customer_day,
     offers_reports_sql.FIRST_OFFER_PER_CUSTOMER_DAY_SQL),
    ("offers_per_window", offers.offers_per_window, offers_reports_sql.OFFERS_PER_WINDOW_SQL),
    ("dedup_offers", offers.dedup_offers_batch, offers_reports_sql.DEDUP_OFFERS_SQL),
]


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
@pytest.mark.parametrize("name,job,sql", REPORTS, ids=[c[0] for c in REPORTS])
def test_reports_match_reference_sql(spark, request, which, name, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


EXPORTS = [
    ("ingest_profile_exports", exports.ingest_profile_exports, exports_sql.INGEST_PROFILE_EXPORTS_SQL),
    ("profile_export_rejects", exports.profile_export_rejects, exports_sql.PROFILE_EXPORT_REJECTS_SQL),
    ("upsert_profiles", exports.upsert_profiles, exports_sql.UPSERT_PROFILES_SQL),
    ("profile_history", history.profile_history, history_sql.PROFILE_HISTORY_SQL),
    ("segment_migration", history.segment_migration, history_sql.SEGMENT_MIGRATION_SQL),
]


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
@pytest.mark.parametrize("name,job,sql", EXPORTS, ids=[c[0] for c in EXPORTS])
def test_exports_match_reference_sql(spark, request, which, name, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


MORE = [
    ("filter_nearby", sightings.filter_nearby, sightings_sql.FILTER_NEARBY_SQL),
    ("encode_gender_default", sightings.encode_gender_default, sightings_sql.ENCODE_GENDER_DEFAULT_SQL),
    ("predict_spend_bands", sightings.predict_spend_bands, sightings_sql.PREDICT_SPEND_BANDS_SQL),
    ("format_event_time", sightings.format_event_time, sightings_sql.FORMAT_EVENT_TIME_SQL),
    ("sensor_labels", sightings.sensor_labels, sightings_sql.SENSOR_LABELS_SQL),
    ("null_counts", sightings.null_counts, sightings_sql.NULL_COUNTS_SQL),
    ("silhouette", quality.silhouette, quality_sql.SILHOUETTE_SQL),
    ("squared_silhouette", quality.squared_silhouette, quality_sql.SQUARED_SILHOUETTE_SQL),
    ("stream_nearby_offers", live.stream_nearby_offers, NEARBY_OFFERS_SQL),
    ("read_offers_back", live.read_offers_back, offers_reports_sql.READ_OFFERS_BACK_SQL),
    ("export_offers_by_day", live.export_offers_by_day, offers_reports_sql.EXPORT_OFFERS_BY_DAY_SQL),
    ("dedup_offers_stream", live.dedup_offers_stream, offers_reports_sql.DEDUP_OFFERS_SQL),
    ("offers_by_sensor", offers.offers_by_sensor, offers_reports_sql.OFFERS_BY_SENSOR_SQL),
    ("hourly_footfall", monitoring.hourly_footfall, monitoring_sql.HOURLY_FOOTFALL_SQL),
    ("zone_footfall", monitoring.zone_footfall, monitoring_sql.ZONE_FOOTFALL_SQL),
    ("attribute_redemptions", redemptions.attribute_redemptions, redemptions_sql.ATTRIBUTE_REDEMPTIONS_SQL),
    ("returning_visitors", visitors.returning_visitors, visitors_sql.RETURNING_VISITORS_SQL),
    ("zone_sales", visitors.zone_sales, visitors_sql.ZONE_SALES_SQL),
    ("offer_uplift", redemptions.offer_uplift, redemptions_sql.OFFER_UPLIFT_SQL),
]


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
@pytest.mark.parametrize("name,job,sql", MORE, ids=[c[0] for c in MORE])
def test_more_jobs_match_reference_sql(spark, request, which, name, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duck(data_dir), sql)

"""Every job with reference SQL returns the same rows as DuckDB on the same tables."""

from __future__ import annotations

import pytest

from sqlcheck import assert_multiset_match, duck
from roadlens.plans import drift
from roadlens.plans import evaluation as ev
from roadlens.plans import features as fe
from roadlens.plans import profile as pr
from roadlens.plans import repair
from roadlens.plans import trips as tr

CASES = {
    "trip_support_features": (fe.trip_support_features, fe.TRIP_SUPPORT_FEATURES_SQL),
    "trip_sensor_features": (fe.trip_sensor_features, fe.TRIP_SENSOR_FEATURES_SQL),
    "table_shape": (pr.table_shape, pr.TABLE_SHAPE_SQL),
    "missing_value_report": (pr.missing_value_report, pr.MISSING_VALUE_REPORT_SQL),
    "describe_telemetry": (pr.describe_telemetry, pr.DESCRIBE_TELEMETRY_SQL),
    "column_ranges": (pr.column_ranges, pr.COLUMN_RANGES_SQL),
    "motion_channel_summary": (pr.motion_channel_summary, pr.MOTION_CHANNEL_SUMMARY_SQL),
    "validate_sensor_ranges": (pr.validate_sensor_ranges, pr.VALIDATE_SENSOR_RANGES_SQL),
    "ingest_telemetry": (pr.ingest_telemetry, pr.INGEST_TELEMETRY_SQL),
    "profile_telemetry_quality": (pr.profile_telemetry_quality, pr.PROFILE_TELEMETRY_QUALITY_SQL),
    "channel_correlation": (pr.channel_correlation, pr.CHANNEL_CORRELATION_SQL),
    "resolve_trip_labels": (tr.resolve_trip_labels, tr.RESOLVE_TRIP_LABELS_SQL),
    "label_class_balance": (tr.label_class_balance, tr.LABEL_CLASS_BALANCE_SQL),
    "duplicate_label_rows": (tr.duplicate_label_rows, tr.DUPLICATE_LABEL_ROWS_SQL),
    "label_key_coverage": (tr.label_key_coverage, tr.LABEL_KEY_COVERAGE_SQL),
    "trip_span": (tr.trip_span, tr.TRIP_SPAN_SQL),
    "trip_completeness": (tr.trip_completeness, tr.TRIP_COMPLETENESS_SQL),
    "completeness_counts": (tr.completeness_counts, tr.COMPLETENESS_COUNTS_SQL),
    "percent_diff_box_summary": (tr.percent_diff_box_summary, tr.PERCENT_DIFF_BOX_SUMMARY_SQL),
    "class_balance_by_completeness": (tr.class_balance_by_completeness, tr.CLASS_BALANCE_BY_COMPLETENESS_SQL),
    "trip_acceleration_ranges": (tr.trip_acceleration_ranges, tr.TRIP_ACCELERATION_RANGES_SQL),
    "trip_gyro_summary": (tr.trip_gyro_summary, tr.TRIP_GYRO_SUMMARY_SQL),
    "trip_samples": (tr.trip_samples, tr.TRIP_SAMPLES_SQL),
    "class_samples": (tr.class_samples, tr.CLASS_SAMPLES_SQL),
    "samples_at_max_gyro": (tr.samples_at_max_gyro, tr.SAMPLES_AT_MAX_GYRO_SQL),
    "trip_sensor_traces": (tr.trip_sensor_traces, tr.TRIP_SENSOR_TRACES_SQL),
    "labelled_samples": (tr.labelled_samples, tr.LABELLED_SAMPLES_SQL),
    "ordered_trip_samples": (tr.ordered_trip_samples, tr.ORDERED_TRIP_SAMPLES_SQL),
    "first_samples": (tr.first_samples, tr.FIRST_SAMPLES_SQL),
    "last_trip_samples": (tr.last_trip_samples, tr.LAST_TRIP_SAMPLES_SQL),
    "acceleration_magnitude": (tr.acceleration_magnitude, tr.ACCELERATION_MAGNITUDE_SQL),
    "gyro_degrees": (tr.gyro_degrees, tr.GYRO_DEGREES_SQL),
    "evaluate_scoring_run": (ev.evaluate_scoring_run, ev.EVALUATE_SCORING_RUN_SQL),
    "confusion_matrix": (ev.confusion_matrix, ev.CONFUSION_MATRIX_SQL),
    "binary_metrics": (ev.binary_metrics, ev.BINARY_METRICS_SQL),
    "score_auc": (ev.score_auc, ev.SCORE_AUC_SQL),
    "classification_report": (ev.classification_report, ev.CLASSIFICATION_REPORT_SQL),
    "prediction_parity": (ev.prediction_parity, ev.PREDICTION_PARITY_SQL),
    "deduplicate_telemetry": (repair.deduplicate_telemetry, repair.DEDUPLICATED_TELEMETRY_SQL),
    "rebuild_stale_key_trips": (repair.rebuild_stale_key_trips, repair.STALE_KEY_TRIPS_SQL),
    "trip_feature_drift": (drift.trip_feature_drift, drift.TRIP_FEATURE_DRIFT_SQL),
    "clean_fit_history": (ev.clean_fit_history, ev.CLEAN_FIT_HISTORY_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, name, folder):
    base = request.getfixturevalue(folder)
    job, sql = CASES[name]
    got = job(spark, base).collect()
    want = duck(base, sql)
    assert_multiset_match(got, want, rel=1e-6, abs_=1e-7)

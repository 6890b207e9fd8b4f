"""Check that every query with a SQL equivalent returns the same rows, columns and types as DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from seriesml.queries import (
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    history,
    history_sql,
    ingestion,
    ingestion_sql,
    preprocessing,
    preprocessing_sql,
    profiling,
    profiling_sql,
    sampling,
    sampling_sql,
    searches,
    searches_sql,
    splits,
    splits_sql,
    streams,
    streams_sql,
)
from tests.support import LOW_THRESHOLDS_CONF, assert_same_table, run_sql, settings

CASES = [
    (ingestion.check_export_schemas, ingestion_sql.EXPORT_CHECKS),
    (ingestion.ingest_readings_csv, ingestion_sql.INGESTED_READINGS),
    (ingestion.check_required_columns, ingestion_sql.INCOMPLETE_ARRIVALS),
    (ingestion.validate_readings, ingestion_sql.REQUEST_VERDICTS),
    (ingestion.normalize_readings, ingestion_sql.NORMALIZED_READINGS),
    (profiling.exploration_report, profiling_sql.PROVIDER_OVERVIEW),
    (profiling.preview_rows, profiling_sql.FIRST_READINGS),
    (profiling.column_profile, profiling_sql.COLUMN_PROFILE),
    (profiling.describe_columns, profiling_sql.COLUMN_STATISTICS),
    (profiling.correlation_matrix, profiling_sql.CORRELATIONS),
    (profiling.histogram_by_class, profiling_sql.HISTOGRAMS),
    (profiling.box_stats, profiling_sql.BOXES_BY_PROVIDER),
    (profiling.box_stats_by_class, profiling_sql.BOXES_BY_CLASS),
    (profiling.series_traces, profiling_sql.TRACES),
    (profiling.series_traces_hourly, profiling_sql.HOURLY_TRACES),
    (profiling.readings_quality, profiling_sql.QUALITY_AUDIT),
    (profiling.process_episodes, profiling_sql.PROCESS_EPISODES),
    (sampling.sampling_gaps, sampling_sql.GAPS),
    (sampling.sampling_profile, sampling_sql.GAP_PROFILE),
    (sampling.sampling_outages, sampling_sql.OUTAGES),
    (sampling.auto_windows, sampling_sql.AUTOMATIC_WINDOWS),
    (sampling.window_plan_lookup, sampling_sql.PLANNED_WINDOWS),
    (splits.time_split, splits_sql.SPLIT_SIDES),
    (splits.split_summary, splits_sql.SPLIT_SUMMARY),
    (splits.class_distribution, splits_sql.CLASS_SHARES),
    (splits.time_series_folds, splits_sql.FOLD_BOUNDS),
    (splits.split_drift, splits_sql.SIGNAL_DRIFT),
    (features.all_features, features_sql.ALL_FEATURES),
    (features.rolling_mean_std, features_sql.ROLLING_MEAN_STD),
    (features.rolling_min_max, features_sql.ROLLING_MIN_MAX),
    (features.lag_diff, features_sql.DIFFERENCES),
    (features.rolling_per_series, features_sql.ROLLING_BY_CONFIGURED_SIZE),
    (features.feature_stage, features_sql.ROLLING_BY_LEARNT_SIZE),
    (features.features_short_series, features_sql.FEATURES_PER_USER),
    (features.features_text_key, features_sql.FEATURES_PER_EVENT_TYPE),
    (features.feature_label_correlation, features_sql.LABEL_CORRELATIONS),
    (features.online_batch_skew, features_sql.ONLINE_AND_BATCH_FEATURES),
    (preprocessing.impute_mean, preprocessing_sql.FILLED_SIGNALS),
    (preprocessing.scale_minmax, preprocessing_sql.MINMAX_SCALED_SIGNALS),
    (preprocessing.scale_standard, preprocessing_sql.STANDARDIZED_SIGNALS),
    (preprocessing.balanced_class_weights, preprocessing_sql.CLASS_WEIGHTS),
    (preprocessing.fold_preprocessing, preprocessing_sql.STATISTICS_PER_FOLD),
    (preprocessing.feature_box_stats, preprocessing_sql.SCALED_FEATURE_BOXES),
    (preprocessing.standardized_features, preprocessing_sql.STANDARDIZED_TEST_FEATURES),
    (preprocessing.prepare_feature_tables, preprocessing_sql.PREPARED_FEATURE_SUMMARY),
    (history.tail_per_series, history_sql.LATEST_READINGS),
    (history.extract_history, history_sql.STARTING_HISTORY),
    (history.append_history, history_sql.BACKLOG_BEHIND_HISTORY),
    (history.refresh_history_store, history_sql.MERGED_HISTORY),
    (searches.cv_fold_scores, searches_sql.TRIAL_SCORES),
    (searches.cv_summary, searches_sql.CANDIDATE_SUMMARY),
    (searches.cv_leaderboard, searches_sql.LEADERBOARD),
    (searches.cv_results_reuse, searches_sql.WINNERS),
    (searches.search_resume_plan, searches_sql.UNFINISHED_FITS),
    (evaluation.threshold_labels, evaluation_sql.PREDICTED_LABELS),
    (evaluation.confusion_matrix, evaluation_sql.CONFUSION_MATRIX),
    (evaluation.class_metrics, evaluation_sql.SCORES_BY_CLASS),
    (evaluation.metrics_report, evaluation_sql.ALL_METRICS),
    (evaluation.metrics_by_provider, evaluation_sql.METRICS_BY_PROVIDER),
    (evaluation.pr_curve, evaluation_sql.PRECISION_RECALL_POINTS),
    (evaluation.roc_curve, evaluation_sql.ROC_POINTS),
    (evaluation.recall_at_precision, evaluation_sql.POINT_AT_HALF_PRECISION),
    (evaluation.best_threshold, evaluation_sql.BEST_F1_POINT),
    (evaluation.model_comparison, evaluation_sql.MODEL_PAIRS),
    (evaluation.episode_detection, evaluation_sql.EPISODE_DETECTIONS),
    (evaluation.false_alarm_episodes, evaluation_sql.FALSE_ALARMS),
    (evaluation.error_analysis, evaluation_sql.ERROR_CAUSES),
    (streams.read_readings_stream, ingestion_sql.VALID_REQUESTS),
    (streams.stream_features, streams_sql.ONLINE_FEATURES),
    (streams.stream_seed_state, streams_sql.SEEDED_ONLINE_FEATURES),
    (streams.stream_bounded_history, streams_sql.FINAL_SHORT_HISTORY),
    (streams.stream_late_rows, streams_sql.LATE_ARRIVALS),
    (streams.stream_preprocess, streams_sql.SCALED_ARRIVALS),
    (streams.stream_daily_metrics, streams_sql.DAILY_METRICS),
]

parametrize_cases = pytest.mark.parametrize(
    ("query", "sql"), CASES, ids=[query.__name__ for query, _ in CASES]
)


def submit_queries_concurrently(request, spark, data_dir):
    """Submit the selected tests' queries concurrently, since job scheduling dominates their runtime on small tables."""
    selected_tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    queries = [item.callspec.params["query"] for item in selected_tests]
    with ThreadPoolExecutor(4) as pool:
        yield {
            query: pool.submit(
                lambda query_fn: query_fn(spark, data_dir).toArrow(), query
            )
            for query in queries
        }
        pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="class")
def given_results(request, spark, medium_data):
    yield from submit_queries_concurrently(request, spark, medium_data)


@pytest.fixture(scope="class")
def odd_results(request, spark, odd_data):
    with settings(spark, LOW_THRESHOLDS_CONF):
        yield from submit_queries_concurrently(request, spark, odd_data)


class TestOnGivenTables:
    @parametrize_cases
    def test_matches_sql(self, given_results, medium_data, query, sql):
        assert_same_table(given_results[query].result(), run_sql(medium_data, sql))


class TestOnOddTablesWithShortBlocksAndNoBroadcast:
    @parametrize_cases
    def test_matches_sql(self, odd_results, odd_data, query, sql):
        assert_same_table(odd_results[query].result(), run_sql(odd_data, sql))

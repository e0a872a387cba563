"""Queries with an exact SQL equivalent, each paired with its reference SQL."""

from destirank.queries import (
    building_blocks,
    deliveries,
    evaluation,
    events,
    features,
    models,
    profiling,
    reports,
)

EXACT_QUERIES = [
    (profiling.table_summary, profiling.TABLE_SUMMARY_SQL),
    (profiling.profile_users, profiling.USER_PROFILE_SQL),
    (profiling.clean_users, profiling.CLEAN_USERS_SQL),
    (profiling.age_histogram, profiling.AGE_HISTOGRAM_SQL),
    (profiling.age_density, profiling.AGE_DENSITY_SQL),
    (profiling.category_shift, profiling.CATEGORY_SHIFT_SQL),
    (profiling.destinations_by_attribute, profiling.DESTINATIONS_BY_ATTRIBUTE_SQL),
    (profiling.session_coverage, profiling.SESSION_COVERAGE_SQL),
    (events.session_features, events.SESSION_FEATURES_SQL),
    (events.explore_session_log, events.EVENT_LOG_ANALYSIS_SQL),
    (events.user_activity_totals, events.ACTIVITY_TOTALS_SQL),
    (events.user_action_counts, events.ACTION_COUNTS_SQL),
    (events.event_value_totals, events.EVENT_VALUE_TOTALS_SQL),
    (events.frequent_event_values, events.FREQUENT_VALUES_SQL),
    (events.frequent_action_events, events.FREQUENT_ACTION_EVENTS_SQL),
    (events.frequent_value_counts, events.FREQUENT_VALUE_COUNTS_SQL),
    (events.wide_event_counts, events.WIDE_EVENT_COUNTS_SQL),
    (events.actions_by_destination, events.ACTIONS_BY_DESTINATION_SQL),
    (deliveries.load_users_csv, deliveries.LOADED_USERS_SQL),
    (deliveries.load_sessions_csv, deliveries.LOADED_SESSIONS_SQL),
    (deliveries.infer_csv_types, deliveries.INFERRED_TYPES_SQL),
    (deliveries.upsert_users, deliveries.CURRENT_USERS_SQL),
    (deliveries.refresh_session_features, deliveries.REFRESHED_COUNTS_SQL),
    (features.encode_labels, features.LABEL_CODES_SQL),
    (features.one_hot_users, features.ONE_HOT_SQL),
    (features.ordinal_encode_users, features.ORDINAL_CODES_SQL),
    (features.prepare_features, features.FEATURE_MATRIX_SQL),
    (features.scaler_statistics, features.SCALER_STATISTICS_SQL),
    (features.holdout_split, features.HOLDOUT_SPLIT_SQL),
    (features.stratified_folds, features.STRATIFIED_FOLDS_SQL),
    (models.rank_with_knn, models.KNN_RANKING_SQL),
    (models.rank_with_naive_bayes, models.NAIVE_BAYES_RANKING_SQL),
    (models.baseline_ndcg, models.BASELINE_SQL),
    (models.cross_validate_ndcg, models.CROSS_VALIDATED_NDCG_SQL),
    (models.tune_knn, models.KNN_TUNING_SQL),
    (evaluation.ndcg_by_model, evaluation.NDCG_BY_MODEL_SQL),
    (evaluation.ndcg_by_segment, evaluation.NDCG_BY_SEGMENT_SQL),
    (evaluation.rank_models_by_fold, evaluation.MODEL_RANKS_SQL),
    (evaluation.accuracy_and_confusion, evaluation.CONFUSION_SQL),
    (evaluation.graded_dcg, evaluation.GRADED_DCG_SQL),
    (evaluation.roc_curve, evaluation.ROC_CURVE_SQL),
    (evaluation.roc_auc_by_class, evaluation.ROC_AUC_SQL),
    (reports.write_top_predictions, reports.TOP_PREDICTIONS_SQL),
    (reports.write_rankings, reports.RANKINGS_SQL),
    (reports.lookup_country_codes, reports.COUNTRY_CODES_SQL),
    (reports.destination_report, reports.DESTINATION_REPORT_SQL),
    (reports.destination_map_frames, reports.MAP_FRAMES_SQL),
    (reports.report_codes_and_years, reports.CODES_AND_YEARS_SQL),
    (reports.forecast_vs_actual, reports.BACKTEST_SQL),
    (building_blocks.project, building_blocks.WITHOUT_BOOKING_DATE_SQL),
    (building_blocks.select_by_type, building_blocks.TEXT_COLUMNS_SQL),
    (building_blocks.fill_categorical, building_blocks.ACQUISITION_SQL),
    (building_blocks.fill_numeric, building_blocks.FILLED_NUMBERS_SQL),
    (building_blocks.cast_columns, building_blocks.CAST_COLUMNS_SQL),
    (building_blocks.filter_rows, building_blocks.IMPLAUSIBLE_AGES_SQL),
    (building_blocks.date_parts, building_blocks.BOOKING_DATE_SQL),
    (building_blocks.packed_timestamp_parts, building_blocks.FIRST_ACTIVE_DAY_SQL),
    (building_blocks.union_all, building_blocks.ALL_USERS_SQL),
    (building_blocks.null_ratio, building_blocks.EVENT_NULL_RATIOS_SQL),
    (building_blocks.value_counts, building_blocks.TYPES_AND_DEVICES_SQL),
    (building_blocks.distinct_values, building_blocks.SIGNUP_YEARS_SQL),
    (building_blocks.column_min, building_blocks.START_YEAR_SQL),
    (building_blocks.count_by_period, building_blocks.BOOKINGS_PER_YEAR_SQL),
    (building_blocks.sum_by_key, building_blocks.SECONDS_PER_ID_SQL),
    (building_blocks.count_by_key, building_blocks.EVENTS_PER_ID_SQL),
    (
        building_blocks.count_columns_by_key,
        building_blocks.NON_NULL_COUNTS_PER_DEVICE_SQL,
    ),
    (building_blocks.pair_counts, building_blocks.DEVICES_PER_ID_SQL),
    (building_blocks.total_pair_counts, building_blocks.DEVICE_TOTALS_SQL),
    (building_blocks.frequent_values, building_blocks.FREQUENT_TYPES_AND_DEVICES_SQL),
    (building_blocks.merge_feature_blocks, building_blocks.MERGED_TOTALS_SQL),
    (building_blocks.stack_counts, building_blocks.STACKED_TOTALS_SQL),
    (building_blocks.attach_features, building_blocks.TEST_USER_ACTIVITY_SQL),
    (building_blocks.keep_values, building_blocks.BOOKERS_EVENTS_SQL),
    (building_blocks.exclude_values, building_blocks.KNOWN_DETAIL_COUNTS_SQL),
    (building_blocks.assemble_features, building_blocks.NUMERIC_PROFILE_SQL),
    (building_blocks.slice_features, building_blocks.AGE_AND_YEAR_SQL),
    (building_blocks.standardize, building_blocks.STANDARDIZED_AGE_SQL),
    (building_blocks.top_label, building_blocks.TOP_CLASS_SQL),
    (building_blocks.decode_label, building_blocks.TOP_DESTINATION_SQL),
    (building_blocks.lookup_code, building_blocks.TOP_COUNTRY_CODE_SQL),
    (building_blocks.top_k_labels, building_blocks.TOP_K_CLASSES_SQL),
    (building_blocks.dcg, building_blocks.DCG_PER_USER_SQL),
    (building_blocks.ndcg, building_blocks.NDCG_PER_FOLD_SQL),
    (building_blocks.accuracy, building_blocks.ACCURACY_PER_CLASS_SQL),
    (building_blocks.ndcg_evaluator, building_blocks.NDCG_PER_MODEL_SQL),
]

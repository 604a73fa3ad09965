"""Mapping from queries to the reference SQL that defines their expected results."""

from txrisk.queries import (
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    labeling,
    labeling_sql,
    loading,
    loading_sql,
    monitoring,
    monitoring_sql,
    requests,
    requests_sql,
    sampling,
    sampling_sql,
    streams,
    streams_sql,
    training,
)

SQL_BY_QUERY = {
    loading.preview_rows: loading_sql.FIRST_TRANSACTIONS,
    loading.table_counts: loading_sql.ROWS_PER_DATE,
    loading.high_water_mark: loading_sql.PENDING_LOAD,
    loading.time_columns: loading_sql.TIME_OFFSETS,
    loading.assign_sequence_ids: loading_sql.NUMBERED_PAYMENTS,
    loading.late_payment_report: loading_sql.LATENESS_BY_ARRIVAL,
    loading.daily_load_catch_up: loading_sql.DATES_LOADED_BY_THREE_RUNS,
    loading.reload_late_payments: loading_sql.WEEK_BEFORE_AND_AFTER_RELOAD,
    labeling.radius_join: labeling_sql.PAIRS_WITHIN_RADIUS,
    labeling.refresh_profiles: labeling_sql.CUSTOMERS_WITH_TERMINALS,
    labeling.out_of_range_payments: labeling_sql.PAYMENTS_OUT_OF_RANGE,
    labeling.label_compromised_terminals: labeling_sql.PAYMENTS_FLAGGED_BY_TERMINAL,
    labeling.exposed_transactions: labeling_sql.PAYMENTS_OF_COMPROMISED_CUSTOMERS,
    labeling.incident_impact: labeling_sql.INCIDENT_SIZES,
    features.transaction_features: features_sql.UNSCALED_FEATURES,
    features.point_in_time_features: features_sql.POINT_IN_TIME_FEATURES,
    features.customer_features: features_sql.CUSTOMER_STATISTICS,
    features.terminal_features: features_sql.TERMINAL_STATISTICS,
    features.upsert_lookups: features_sql.MERGED_LOOKUPS,
    features.rejected_feature_rows: features_sql.UNUSABLE_TRANSACTIONS,
    features.fit_scaler: features_sql.FEATURE_STATISTICS,
    features.prepare_features: features_sql.STANDARDISED_FEATURES,
    features.legacy_feature_set: features_sql.FEATURES_WITH_CONSTANT_TERMINAL_COUNT,
    features.prepare_features_incremental: features_sql.FEATURES_BUILT_IN_THREE_RUNS,
    features.backfill_features: features_sql.FEATURES_AFTER_BACKFILL,
    features.scale_with_saved_scaler: features_sql.FEATURES_WITH_PREFITTED_SCALER,
    features.export_mllib_features: features_sql.STANDARDISED_FEATURES,
    sampling.holdout_last_days: sampling_sql.TEMPORAL_HOLDOUT_SPLIT,
    sampling.split_complement: sampling_sql.ROWS_UNSEEN_IN_TRAINING,
    evaluation.score_vectors: evaluation_sql.PRODUCTION_SCORES,
    evaluation.fraud_cases: evaluation_sql.FRAUDS_WITH_PREDICTIONS,
    evaluation.roc_auc: evaluation_sql.ROC_AUC,
    evaluation.pr_auc: evaluation_sql.PR_AUC,
    evaluation.threshold_curve: evaluation_sql.LATEST_CURVE,
    evaluation.best_fbeta_threshold: evaluation_sql.BEST_THRESHOLDS,
    evaluation.weighted_metrics: evaluation_sql.WEIGHTED_METRICS,
    evaluation.class_metrics: evaluation_sql.METRICS_PER_CLASS,
    monitoring.score_history: monitoring_sql.HISTORY_SCORES,
    monitoring.evaluation_report: monitoring_sql.METRICS_BY_SPLIT,
    monitoring.daily_model_metrics: monitoring_sql.METRICS_BY_DAY,
    monitoring.recall_by_scenario: monitoring_sql.RECALL_BY_SCENARIO,
    monitoring.daily_top_alerts: monitoring_sql.TOP_ALERTS_BY_DAY,
    monitoring.score_calibration: monitoring_sql.CALIBRATION_BY_BIN,
    requests.request_counts: requests_sql.REQUESTS_PER_ENTITY,
    requests.enrich_requests: requests_sql.REQUEST_FEATURES,
    requests.unmatched_requests: requests_sql.REQUESTS_WITH_UNKNOWN_IDS,
    requests.score_requests: requests_sql.RESPONSES,
    requests.outcome_counts: requests_sql.OUTCOME_TOTALS,
    requests.shadow_score_requests: requests_sql.MODEL_DISAGREEMENTS,
    requests.feature_drift: requests_sql.FEATURE_STABILITY,
    requests.stream_score_requests: requests_sql.RESPONSES,
    requests.stream_counters: requests_sql.COUNTER_TOTALS,
    requests.serve_with_live_lookups: requests_sql.RESPONSES_WITH_DAILY_LOOKUPS,
    training.export_models: evaluation_sql.SCORES_OF_EXPORTED_MODELS,
    streams.decode_features: streams_sql.MESSAGE_VECTORS,
    streams.message_round_trip: streams_sql.DIRECT_AND_SERIALIZED_SCORES,
    streams.stream_label_feed: streams_sql.FEED_LABELLED_BY_RULES,
    streams.stream_customer_features: streams_sql.FEED_CUSTOMER_STATISTICS,
    streams.stream_terminal_features: streams_sql.FEED_TERMINAL_STATISTICS,
}

"""DuckDB reference SQL for the vector model evaluation queries, run against the data folder's tables."""

_VECTOR_MODELS = "SELECT * FROM model_versions WHERE model_name = 'vector_model'"
LATEST_VECTOR_MODEL = f"{_VECTOR_MODELS} ORDER BY model_version DESC LIMIT 1"
PRODUCTION_VECTOR_MODEL = f"{_VECTOR_MODELS} AND model_stage = 'Production' ORDER BY model_version DESC LIMIT 1"

IS_COMPLETE = "len(scaled_features) = 7 AND len(list_filter(scaled_features, lambda x: isfinite(x))) = 7"

CONFUSION_COUNTS = """
    count(*) FILTER (tx_fraud = 1 AND margin > 0) AS tp, count(*) FILTER (tx_fraud = 0 AND margin > 0) AS fp,
    count(*) FILTER (tx_fraud = 1 AND margin <= 0) AS fn, count(*) FILTER (tx_fraud = 0 AND margin <= 0) AS tn"""

WEIGHTED_COLUMNS = """
    (tp + tn) / nullif(tp + fp + fn + tn, 0) AS accuracy,
    ((tp + fn) * coalesce(tp / nullif(tp + fp, 0), 0) + (tn + fp) * coalesce(tn / nullif(tn + fn, 0), 0))
        / nullif(tp + fp + fn + tn, 0) AS weighted_precision,
    ((tp + fn) * coalesce(tp / nullif(tp + fn, 0), 0) + (tn + fp) * coalesce(tn / nullif(tn + fp, 0), 0))
        / nullif(tp + fp + fn + tn, 0) AS weighted_recall,
    ((tp + fn) * coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0)
        + (tn + fp) * coalesce(2 * tn / nullif(2 * tn + fp + fn, 0), 0))
        / nullif(tp + fp + fn + tn, 0) AS weighted_f1"""


def vector_margin_sql(vector_col: str, model_alias: str) -> str:
    """Build the SQL margin expression for the list ``vector_col``, using the row or struct ``model_alias``."""
    terms = " + ".join(
        f"{model_alias}.coefficients[{i}] * {vector_col}[{i}]::DOUBLE"
        for i in range(1, 8)
    )
    return f"({model_alias}.intercept + ({terms}))"


def curve_points_sql(scored_query: str, group_col: str) -> str:
    """Build SQL for one curve point per group and distinct margin, counting fraud and genuine rows at or above it."""
    return f"""
    SELECT {group_col}, margin,
           (sum(count(*) FILTER (tx_fraud = 1)) OVER above)::BIGINT AS tp,
           (sum(count(*) FILTER (tx_fraud = 0)) OVER above)::BIGINT AS fp,
           (sum(count(*) FILTER (tx_fraud = 1)) OVER whole)::BIGINT AS frauds,
           (sum(count(*) FILTER (tx_fraud = 0)) OVER whole)::BIGINT AS genuine
    FROM ({scored_query}) GROUP BY {group_col}, margin
    WINDOW whole AS (PARTITION BY {group_col}), above AS (PARTITION BY {group_col} ORDER BY margin DESC)"""


def trapezoid_auc_sql(scored_query: str, group_col: str) -> str:
    """Build SQL for each group's class counts, ROC AUC and PR AUC, using the trapezoidal rule."""
    return f"""
    SELECT {group_col}, max(frauds) AS frauds, max(genuine) AS genuine, sum(roc_step) AS roc_auc, sum(pr_step) AS pr_auc
    FROM (SELECT *,
                 (fp - lag(fp, 1, 0) OVER curve) / nullif(genuine, 0)
                     * (tp + lag(tp, 1, 0) OVER curve) / nullif(2 * frauds, 0) AS roc_step,
                 (tp - lag(tp, 1, 0) OVER curve) / nullif(frauds, 0)
                     * (tp / (tp + fp) + lag(tp / (tp + fp), 1, tp / (tp + fp)) OVER curve) / 2 AS pr_step
          FROM ({curve_points_sql(scored_query, group_col)}) WINDOW curve AS (PARTITION BY {group_col} ORDER BY margin DESC))
    GROUP BY {group_col}"""


def _scores_sql(models_query: str) -> str:
    return f"""
    SELECT m.model_version, tx_fraud, {vector_margin_sql("scaled_features", "m")} AS margin
    FROM (SELECT *, unnest((SELECT list(m) FROM ({models_query}) m)) AS m
          FROM validation_set WHERE tx_fraud IN (0, 1) AND {IS_COMPLETE})"""


_AUC = f"""
    ({_VECTOR_MODELS}) LEFT JOIN ({trapezoid_auc_sql(_scores_sql(_VECTOR_MODELS), "model_version")}) USING (model_version)"""
_CONFUSION = f"""
    SELECT model_version, {CONFUSION_COUNTS}
    FROM ({_VECTOR_MODELS}) LEFT JOIN ({_scores_sql(_VECTOR_MODELS)}) USING (model_version) GROUP BY model_version"""

PRODUCTION_SCORES = f"""
SELECT sample_id, CASE WHEN {IS_COMPLETE} THEN {vector_margin_sql("scaled_features", "m")} END AS margin,
       1 / (1 + exp(-margin)) AS probability, (margin > 0)::INTEGER AS prediction
FROM (SELECT *, (SELECT m FROM ({PRODUCTION_VECTOR_MODEL}) m) AS m FROM validation_set)
"""

FRAUDS_WITH_PREDICTIONS = f"""
SELECT sample_id,
       {vector_margin_sql("scaled_features", "production")} AS production_margin,
       (production_margin > 0)::INTEGER AS production_prediction,
       {vector_margin_sql("scaled_features", "latest")} AS latest_margin, (latest_margin > 0)::INTEGER AS latest_prediction
FROM (SELECT *, (SELECT m FROM ({PRODUCTION_VECTOR_MODEL}) m) AS production,
             (SELECT m FROM ({LATEST_VECTOR_MODEL}) m) AS latest
      FROM validation_set WHERE tx_fraud = 1 AND {IS_COMPLETE})
"""

ROC_AUC = f"""
SELECT model_version, coalesce(frauds, 0) AS n_frauds, coalesce(genuine, 0) AS n_genuine, roc_auc FROM {_AUC}
"""

PR_AUC = f"SELECT model_version, pr_auc FROM {_AUC}"

LATEST_CURVE = f"""
SELECT tp + fp AS n_alerts, margin AS threshold, tp, fp, tp / (tp + fp) AS alert_precision,
       coalesce(tp / nullif(frauds, 0), 0) AS fraud_recall, coalesce(fp / nullif(genuine, 0), 0) AS false_positive_rate
FROM ({curve_points_sql(_scores_sql(LATEST_VECTOR_MODEL), "model_version")})
"""

BEST_THRESHOLDS = f"""
SELECT model_version, beta, margin AS threshold, tp + fp AS n_alerts, tp,
       (1 + beta * beta) * tp / (beta * beta * frauds + tp + fp) AS f_beta
FROM (SELECT *, unnest([0.5, 1, 2]::DOUBLE[]) AS beta FROM ({curve_points_sql(_scores_sql(_VECTOR_MODELS), "model_version")}))
QUALIFY row_number() OVER (PARTITION BY model_version, beta ORDER BY f_beta DESC, margin DESC) = 1
"""

WEIGHTED_METRICS = f"SELECT model_version, {WEIGHTED_COLUMNS} FROM ({_CONFUSION})"

METRICS_PER_CLASS = f"""
WITH confusion AS ({_CONFUSION})
SELECT *, coalesce(tp / nullif(tp + fp, 0), 0) AS class_precision, coalesce(tp / nullif(tp + fn, 0), 0) AS class_recall,
       coalesce(5 * tp / nullif(5 * tp + fn + 4 * fp, 0), 0) AS f_half,
       coalesce(2 * tp / nullif(2 * tp + fn + fp, 0), 0) AS f1,
       coalesce(5 * tp / nullif(5 * tp + 4 * fn + fp, 0), 0) AS f2
FROM (SELECT model_version, 1 AS class_label, tp, fp, fn, tn FROM confusion
      UNION ALL SELECT model_version, 0, tn, fn, fp, tp FROM confusion)
"""

SCORES_OF_EXPORTED_MODELS = f"""
SELECT m.model_version, sample_id, {vector_margin_sql("scaled_features", "m")} AS margin,
       1 / (1 + exp(-margin)) AS probability, (margin > 0)::INTEGER AS prediction, margin AS imported_margin
FROM validation_set, (({LATEST_VECTOR_MODEL}) UNION ({PRODUCTION_VECTOR_MODEL})) m
WHERE {IS_COMPLETE}
"""

"""DuckDB SQL reference queries for the model evaluation jobs."""

_CALIBRATION_BIN = "least(floor(10 * prob), 9)::INT"
_CONFUSION_COUNTS = """
    count(*) FILTER (prob >= 0.5 AND label = 1) AS tp, count(*) FILTER (prob < 0.5 AND label = 0) AS tn,
    count(*) FILTER (prob >= 0.5 AND label = 0) AS fp, count(*) FILTER (prob < 0.5 AND label = 1) AS fn"""


def _threshold_curve_sql(relation: str, score_col: str) -> str:
    return f"""(
        SELECT *, tp / nullif(max(tp) OVER whole, 0) AS tpr, fp / nullif(max(fp) OVER whole, 0) AS fpr,
               tp / (tp + fp) AS precision
        FROM (SELECT DISTINCT scope, {score_col} AS threshold, count(*) FILTER (label = 1) OVER falling AS tp,
                     count(*) FILTER (label = 0) OVER falling AS fp
              FROM {relation} WINDOW falling AS (PARTITION BY scope ORDER BY {score_col} DESC))
        WINDOW whole AS (PARTITION BY scope))"""


def _class_log_loss_sql(prob_expr: str, label: int) -> str:
    return f"coalesce(avg(-ln(greatest({prob_expr}, exp(-100)))) FILTER (label = {label}), 0)"


EVALUATION_REPORT = f"""
    WITH scoped AS (SELECT *, unnest([fold::VARCHAR, 'all']) AS scope FROM predictions),
    totals AS (
        SELECT scope, count(*) AS n, {_class_log_loss_sql("prob", 1)} + {_class_log_loss_sql("1 - prob", 0)} AS class_loss, {_CONFUSION_COUNTS},
               avg(greatest(if(label = 1, -logit, logit), 0) + ln(1 + exp(-abs(logit))))
                   FILTER (isfinite(logit)) AS logit_loss
        FROM scoped GROUP BY scope),
    areas AS (
        SELECT scope, sum(roc_strip) AS roc_area, sum(pr_strip) AS pr_area FROM (
            SELECT scope, (fpr - lag(fpr, 1, 0) OVER falling) * (tpr + lag(tpr, 1, 0) OVER falling) / 2 AS roc_strip,
                   (tpr - lag(tpr, 1, 0) OVER falling) * (precision + lag(precision, 1, 1) OVER falling) / 2 AS pr_strip
            FROM {_threshold_curve_sql("scoped", "prob")} WINDOW falling AS (PARTITION BY scope ORDER BY threshold DESC))
        GROUP BY scope),
    errors AS (
        SELECT scope, sum(gap * size) / sum(size) AS ece, max(gap) AS mce
        FROM (SELECT scope, count(*) AS size, abs(avg(label) - avg(prob)) AS gap FROM scoped GROUP BY scope, {_CALIBRATION_BIN})
        GROUP BY scope)
    SELECT scope, n, class_loss, logit_loss, roc_area, pr_area, (tp + fn) / n AS prevalence, (tp + tn) / n AS accuracy,
           tp / nullif(tp + fp, 0) AS precision, tp / nullif(tp + fn, 0) AS recall,
           tn / nullif(tn + fp, 0) AS specificity, tn / nullif(tn + fn, 0) AS npv, ece, mce
    FROM totals JOIN areas USING (scope) JOIN errors USING (scope)"""

_POOLED_PREDICTIONS = "(SELECT *, 'all' AS scope FROM predictions)"

ROC_CURVE = f"SELECT threshold, tp, fp, tpr, fpr FROM {_threshold_curve_sql(_POOLED_PREDICTIONS, 'prob')}"

PRECISION_RECALL_CURVE = f"""
    SELECT threshold, tp + fp AS n_flagged, tp, precision, tpr AS recall,
           sum(precision * rise) OVER () AS average_precision
    FROM (SELECT *, tpr - lag(tpr, 1, 0) OVER (ORDER BY threshold DESC) AS rise
          FROM {_threshold_curve_sql(f"(FROM {_POOLED_PREDICTIONS} WHERE isfinite(logit))", "logit")})"""

CALIBRATION_BINS = f"""
    SELECT bin::INT AS bin, count(prob) AS n, avg(label) AS mean_label, avg(prob) AS mean_prob,
           abs(avg(label) - avg(prob)) AS gap
    FROM range(10) AS bins(bin) LEFT JOIN predictions ON bin = {_CALIBRATION_BIN} GROUP BY bin"""

FAIRNESS_REPORT = f"""
    SELECT *, tp / nullif(tp + fn, 0) AS tpr, tn / nullif(tn + fp, 0) AS tnr, fp / nullif(tn + fp, 0) AS fpr,
           fn / nullif(tp + fn, 0) AS fnr, (tp + fp) / (tp + tn + fp + fn) AS pr, (tn + fn) / (tp + tn + fp + fn) AS nr,
           (tp + tn) / (tp + tn + fp + fn) AS accuracy
    FROM (SELECT sensitive_attribute, group_name, {_CONFUSION_COUNTS}
          FROM (SELECT label, prob, unnest(['ethnicity', 'gender', 'age_binned']) AS sensitive_attribute,
                       unnest([ethnicity, gender, decade || '-' || (decade + 10)]) AS group_name
                FROM (SELECT *, floor(age / 10)::INT * 10 AS decade FROM predictions))
          WHERE group_name IS NOT NULL GROUP BY ALL)"""

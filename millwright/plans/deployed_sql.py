"""DuckDB SQL equivalents of the queries over logged model scores."""

from millwright.plans.common_sql import finite_or_null, safe_divide

_SCORED_CTE = f"""scored AS (
    SELECT DISTINCT udi, model_id, holdout, score, machine_failure AS label, model_name, model_kind,
           {finite_or_null("threshold")} AS threshold
    FROM model_scores JOIN failures USING (udi) LEFT JOIN model_registry USING (model_id)
    WHERE isfinite(score) AND machine_failure IN (0, 1))"""
_CONFUSION_COUNTS = """
    count(*) FILTER (score >= threshold AND label = 1) AS tp, count(*) FILTER (score >= threshold AND label = 0) AS fp,
    count(*) FILTER (score < threshold AND label = 1) AS fn, count(*) FILTER (score < threshold AND label = 0) AS tn"""
_CLASSIFICATION_METRICS = f"""{_CONFUSION_COUNTS}, {safe_divide("tp", "tp + fp")} AS precision, {safe_divide("tp", "tp + fn")} AS recall,
    {safe_divide("2 * tp", "2 * tp + fp + fn")} AS f1"""

THRESHOLD_DECISIONS = f"""
SELECT * EXCLUDE (model_kind), (score >= threshold)::INT AS alert,
       CASE WHEN alert = 0 THEN 'Normal'
            WHEN alert = 1 THEN if(model_kind = 'detector', 'Critical Anomaly', 'Failure Risk') END AS status
FROM (SELECT DISTINCT udi, model_id, model_name, model_kind, {finite_or_null("score")} AS score,
             {finite_or_null("threshold")} AS threshold
      FROM model_scores LEFT JOIN model_registry USING (model_id))"""

THRESHOLD_SWEEP = f"""
WITH {_SCORED_CTE},
steps AS (
    SELECT model_id, score, label, unnest(range(181))::INT AS step
    FROM scored WHERE holdout = 'validation' AND model_kind = 'classifier'),
sweep AS (
    SELECT model_id, step, threshold, {_CLASSIFICATION_METRICS}
    FROM (SELECT *, (10 + step) / 200 AS threshold FROM steps) GROUP BY model_id, step, threshold)
SELECT *, row_number() OVER (PARTITION BY model_id ORDER BY f1 DESC, step) = 1 AS best FROM sweep"""

TUNED_THRESHOLD_EVALUATION = f"""
WITH {_SCORED_CTE}, tuned AS ({THRESHOLD_SWEEP}),
policies AS (
    SELECT model_id, 'best_f1' AS policy, threshold FROM tuned WHERE best
    UNION ALL SELECT model_id, 'default', 0.5 FROM tuned WHERE best
    UNION ALL SELECT model_id, 'least_cost', first(threshold ORDER BY 5000 * fn + 100 * fp, step)
    FROM tuned GROUP BY model_id)
SELECT model_id, policy, threshold, {_CLASSIFICATION_METRICS}, 5000 * fn + 100 * fp AS cost
FROM policies LEFT JOIN (SELECT model_id, score, label FROM scored WHERE holdout = 'test') USING (model_id)
GROUP BY model_id, policy, threshold"""

_ERROR_SWEEP_CTE = f"""{_SCORED_CTE},
errors AS (
    SELECT model_id, score, label FROM scored WHERE holdout = 'validation' AND model_kind = 'detector'),
limits AS (
    SELECT model_id, quantile_cont(score, 0.95::DOUBLE) FILTER (label = 0) AS p95_threshold,
           quantile_cont(score, 0.99::DOUBLE) FILTER (label = 0) AS p99_threshold,
           min(score) AS low, quantile_cont(score, 0.995::DOUBLE) AS high
    FROM errors GROUP BY model_id),
candidates AS (
    SELECT model_id, step, if(step = 299, high, low + step * ((high - low) / 299)) AS threshold
    FROM (SELECT *, unnest(range(300))::INT AS step FROM limits)),
sweep AS (
    SELECT *, row_number() OVER (PARTITION BY model_id ORDER BY f1 DESC, step) = 1 AS best
    FROM (SELECT model_id, step, threshold, {_CLASSIFICATION_METRICS}
          FROM candidates JOIN errors USING (model_id) GROUP BY model_id, step, threshold))"""

DETECTOR_THRESHOLD_SWEEP = f"WITH {_ERROR_SWEEP_CTE} SELECT * FROM sweep"

ANOMALY_THRESHOLDS = f"""
WITH {_ERROR_SWEEP_CTE}
SELECT model_id, p95_threshold, p99_threshold, threshold AS f1_threshold, f1 AS validation_f1
FROM sweep JOIN limits USING (model_id) WHERE best"""

PER_CLASS_REPORT = f"""
WITH {_SCORED_CTE},
outcomes AS (SELECT model_id, holdout, {_CONFUSION_COUNTS} FROM scored WHERE threshold IS NOT NULL GROUP BY ALL),
classes AS (
    SELECT model_id, holdout, report_line, {safe_divide("tp", "tp + fp")} AS precision,
           {safe_divide("tp", "tp + fn")} AS recall, {safe_divide("2 * tp", "2 * tp + fp + fn")} AS f1,
           tp + fn AS support, (tp + tn) / (tp + fp + fn + tn) AS accuracy
    FROM (SELECT *, 'failure' AS report_line FROM outcomes
          UNION ALL SELECT model_id, holdout, tn, fn, fp, tp, 'normal' FROM outcomes))
SELECT * FROM classes
UNION ALL
SELECT model_id, holdout, 'macro_avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT, accuracy
FROM classes GROUP BY ALL
UNION ALL
SELECT model_id, holdout, 'weighted_avg', wavg(precision, support), wavg(recall, support), wavg(f1, support),
       sum(support)::BIGINT, accuracy
FROM classes GROUP BY ALL"""

RANKING_METRICS = f"""
WITH {_SCORED_CTE},
ranked AS (
    SELECT model_id, holdout, label,
           avg(label) OVER (PARTITION BY model_id, holdout ORDER BY score DESC) AS share_above,
           (rank() OVER upwards + count(*) OVER upwards) / 2 AS mid_rank
    FROM scored WINDOW upwards AS (PARTITION BY model_id, holdout ORDER BY score))
SELECT model_id, holdout, count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
       avg(share_above) FILTER (label = 1) AS average_precision,
       (sum(mid_rank * label) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS roc_auc
FROM ranked GROUP BY model_id, holdout"""

RANKING_CURVE_POINTS = f"""
WITH {_SCORED_CTE},
points AS (
    SELECT DISTINCT model_id, holdout, dense_rank() OVER downwards AS point_no, score AS threshold,
           (sum(label) OVER downwards)::BIGINT AS tp, (sum(1 - label) OVER downwards)::BIGINT AS fp
    FROM scored WINDOW downwards AS (PARTITION BY model_id, holdout ORDER BY score DESC)
    UNION SELECT model_id, holdout, 0, NULL, 0, 0 FROM scored)
SELECT *, if(point_no = 0, 1, tp / nullif(tp + fp, 0)) AS precision, tp / nullif(max(tp) OVER curve, 0) AS recall,
       fp / nullif(max(fp) OVER curve, 0) AS false_positive_rate
FROM points WINDOW curve AS (PARTITION BY model_id, holdout)"""

MODEL_COST_COMPARISON = f"""
WITH {_SCORED_CTE}, ranking AS ({RANKING_METRICS})
SELECT model_id, model_name, model_kind, count(*) AS test_rows, {_CLASSIFICATION_METRICS},
       {safe_divide("fn", "tp + fn")} AS false_negative_rate, average_precision, roc_auc,
       5000 * fn + 100 * fp AS cost, cost / test_rows AS cost_per_row
FROM scored JOIN ranking USING (model_id, holdout) WHERE holdout = 'test' AND threshold IS NOT NULL
GROUP BY model_id, model_name, model_kind, average_precision, roc_auc"""

HYBRID_ALERT_OVERLAP = f"""
WITH {_SCORED_CTE},
alerts AS (SELECT *, score >= threshold AS alerted FROM scored WHERE holdout = 'test' AND threshold IS NOT NULL)
SELECT c.model_id AS classifier_id, d.model_id AS detector_id, count(*) AS shared_rows,
       count(*) FILTER (label = 1 AND c.alerted AND d.alerted) AS caught_by_both,
       count(*) FILTER (label = 1 AND c.alerted AND NOT d.alerted) AS classifier_only,
       count(*) FILTER (label = 1 AND NOT c.alerted AND d.alerted) AS detector_only,
       count(*) FILTER (label = 1 AND NOT c.alerted AND NOT d.alerted) AS missed,
       count(*) FILTER (label = 0 AND (c.alerted OR d.alerted)) AS false_alarms,
       5000 * missed + 100 * false_alarms AS combined_cost
FROM alerts c JOIN alerts d USING (udi, label)
WHERE c.model_kind = 'classifier' AND d.model_kind = 'detector' GROUP BY c.model_id, d.model_id"""

ANOMALY_SCORE_DENSITY = f"""
WITH {_SCORED_CTE},
errors AS (SELECT model_id, label, score FROM scored WHERE holdout = 'test' AND model_kind = 'detector'),
classes AS (
    SELECT model_id, label, 1.5 * stddev_samp(score) * pow(count(*), -0.2) AS width,
           max(quantile_cont(score, 0.98::DOUBLE)) FILTER (label = 1) OVER (PARTITION BY model_id) AS axis_end
    FROM errors GROUP BY model_id, label HAVING count(DISTINCT score) > 1
    QUALIFY count(*) OVER (PARTITION BY model_id) = 2),
points AS (SELECT *, unnest(range(200))::INT AS point_no FROM classes)
SELECT model_id, label AS machine_failure, point_no, point_no / 199 * axis_end AS x,
       avg(exp(-pow((point_no / 199 * axis_end - score) / width, 2) / 2) / (width * sqrt(2 * pi()))) AS density
FROM points JOIN errors USING (model_id, label) GROUP BY model_id, label, point_no, axis_end"""

RECALL_BY_FAILURE_MODE = f"""
WITH {_SCORED_CTE},
modes AS (
    SELECT *, unnest(['TWF', 'HDF', 'PWF', 'OSF', 'RNF', 'UNFLAGGED']) AS failure_mode,
           unnest([twf, hdf, pwf, osf, rnf, 1 - list_contains([twf, hdf, pwf, osf, rnf], 1)::INT]) AS flag
    FROM scored JOIN failures USING (udi) WHERE holdout = 'test' AND threshold IS NOT NULL),
counted AS (
    SELECT model_id, model_kind, failure_mode, count(*) FILTER (label = 1 AND flag = 1) AS failures,
           count(*) FILTER (label = 1 AND flag = 1 AND score >= threshold) AS caught
    FROM modes GROUP BY ALL)
SELECT *, failures - caught AS missed, {safe_divide("caught", "failures")} AS recall FROM counted"""

"""Jobs over the model prediction log: metrics, leaderboard, residuals, samples, logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from darna.operators import evaluate as EV
from darna.operators.features import FEATURES
from darna.plans.inputs import PREDICTIONS_SQL, predictions
from darna.session import run_dir
from darna.sources.snapshots import write_json_records
from darna.sources.store import exists

_P = f"({PREDICTIONS_SQL}) p"
_METRICS = f"""
SELECT run_id, modele, split, count(*) AS n,
       CASE WHEN sum((prix_reel - m) ^ 2) <> 0 THEN 1 - sum((prix_reel - prix_predit) ^ 2) / sum((prix_reel - m) ^ 2) END AS r2,
       avg(abs(prix_reel - prix_predit)) AS mae, sqrt(avg((prix_reel - prix_predit) ^ 2)) AS rmse,
       CASE WHEN split = 'test' THEN 100 * avg(abs(prix_reel - prix_predit) / prix_reel) FILTER (WHERE prix_reel <> 0) END AS mape
FROM (SELECT *, avg(prix_reel) OVER (PARTITION BY run_id, modele, split) AS m FROM {_P})
GROUP BY run_id, modele, split
"""


def regression_metrics_job(spark: SparkSession, base: str) -> DataFrame:
    return EV.regression_metrics(predictions(spark, base))


REGRESSION_METRICS_SQL = _METRICS


def overfit_check_job(spark: SparkSession, base: str) -> DataFrame:
    return EV.overfit_check(EV.regression_metrics(predictions(spark, base)))


OVERFIT_CHECK_SQL = f"""
WITH m AS ({_METRICS})
SELECT a.run_id, a.modele, a.r2 AS r2_train, b.r2 AS r2_test, a.r2 - b.r2 AS gap, a.r2 - b.r2 > 0.2 AS overfit
FROM m a JOIN m b ON a.run_id = b.run_id AND a.modele = b.modele AND a.split = 'train' AND b.split = 'test'
"""


def model_leaderboard_job(spark: SparkSession, base: str) -> DataFrame:
    return EV.model_leaderboard(EV.regression_metrics(predictions(spark, base)))


MODEL_LEADERBOARD_SQL = f"""
WITH m AS (SELECT run_id, modele, round_even(r2, 4) AS r2, round_even(mae, 0) AS mae, round_even(rmse, 0) AS rmse,
                  round_even(mape, 1) AS mape FROM ({_METRICS}) WHERE split = 'test')
SELECT *, (row_number() OVER (PARTITION BY run_id ORDER BY r2 DESC NULLS LAST, modele))::INTEGER AS rank,
       row_number() OVER (PARTITION BY run_id ORDER BY r2 DESC NULLS LAST, modele) = 1 AS is_best
FROM m
"""


def model_results_job(spark: SparkSession, base: str) -> DataFrame:
    """Each run's model comparison, written as one JSON record per run."""
    results = EV.model_results(EV.regression_metrics(predictions(spark, base)), FEATURES)
    return write_json_records(results, f"{run_dir(spark, 'model-results')}/results", "run_id")


MODEL_RESULTS_SQL = f"""
WITH m AS ({_METRICS}),
t AS (SELECT run_id, modele, round_even(r2, 4) AS r2_test, round_even(mae, 0) AS mae, round_even(rmse, 0) AS rmse,
             round_even(mape, 1) AS mape FROM m WHERE split = 'test'),
r AS (SELECT t.*, round_even(m.r2, 4) AS r2_train FROM t
      LEFT JOIN m ON m.run_id = t.run_id AND m.modele = t.modele AND m.split = 'train'),
g AS (SELECT run_id, list({{'modele': modele, 'r2_train': r2_train, 'r2_test': r2_test, 'mae': mae, 'rmse': rmse, 'mape': mape}}
                          ORDER BY r2_test DESC NULLS LAST, modele) AS all_results FROM r GROUP BY run_id)
SELECT run_id, all_results[1].modele AS best_model, all_results[1].r2_test AS r2_test, all_results[1].mae AS mae_test,
       {FEATURES} AS features, all_results
FROM g
"""


def residual_analysis_job(spark: SparkSession, base: str) -> DataFrame:
    return EV.residual_analysis(predictions(spark, base))


RESIDUAL_ANALYSIS_SQL = f"""
SELECT run_id, modele, count(*) AS n, avg(prix_reel - prix_predit) AS mean,
       CASE WHEN count(*) >= 2 THEN stddev_samp(prix_reel - prix_predit) END AS std,
       min(prix_reel - prix_predit) AS min, max(prix_reel - prix_predit) AS max
FROM {_P} WHERE split = 'test' GROUP BY run_id, modele
"""


def residual_histogram_job(spark: SparkSession, base: str) -> DataFrame:
    return EV.residual_histogram(predictions(spark, base))


def prediction_errors_job(spark: SparkSession, base: str) -> DataFrame:
    return EV.prediction_errors(predictions(spark, base))


PREDICTION_ERRORS_SQL = f"""
SELECT prediction_id, run_id, modele, prix_reel, prix_predit, round_even(prix_reel - prix_predit, 0) AS erreur,
       CASE WHEN prix_reel <> 0 THEN round_even(100 * (prix_reel - prix_predit) / prix_reel, 1) END AS erreur_pct
FROM {_P}
"""


def append_once(df: DataFrame, path: str, key: str = "run_id") -> DataFrame:
    """Append rows to a log table, skipping keys the log already holds; return the log."""
    spark = df.sparkSession
    if exists(spark, path):
        have = spark.read.parquet(path).select(key).distinct()
        df = df.join(have, key, "left_anti")
    df.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def prediction_sample_job(spark: SparkSession, base: str) -> DataFrame:
    """Seeded sample of forest test predictions per run, appended once per run to the log."""
    sample = EV.prediction_sample(predictions(spark, base))
    path = f"{run_dir(spark, 'prediction-log')}/predictions"
    append_once(sample, path)
    return append_once(sample, path)


PREDICTION_SAMPLE_SQL = f"""
SELECT run_id, prediction_id, surface_m2, ville, type_bien, prix_reel, prix_predit, abs(prix_reel - prix_predit) AS erreur_abs
FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY ('0x' || left(md5('42:' || url), 8))::BIGINT, url, prediction_id) AS r
      FROM {_P} WHERE modele = 'RandomForest' AND split = 'test')
WHERE r <= 500
"""


def log_training_run_job(spark: SparkSession, base: str) -> DataFrame:
    """Metrics-log rows per model and run, appended idempotently and read back."""
    log = EV.training_log(predictions(spark, base))
    path = f"{run_dir(spark, 'metrics-log')}/model_metrics"
    append_once(log, path)
    return append_once(log, path)


LOG_TRAINING_RUN_SQL = f"""
WITH t AS (SELECT run_id, modele, r2, rmse, mae FROM ({_METRICS}) WHERE split = 'test')
SELECT p.run_id, p.modele, max(predicted_at) AS run_at, any_value(t.r2) AS r2_score, any_value(t.rmse) AS rmse,
       any_value(t.mae) AS mae, count(*) FILTER (WHERE split = 'train') AS lignes_entrainement
FROM {_P} LEFT JOIN t ON p.run_id = t.run_id AND p.modele = t.modele GROUP BY p.run_id, p.modele
"""


def model_quality_history_job(spark: SparkSession, base: str) -> DataFrame:
    return EV.model_quality_history(predictions(spark, base))


MODEL_QUALITY_HISTORY_SQL = f"""
WITH m AS (SELECT modele, run_id, max(predicted_at) AS run_at,
                  1 - sum((prix_reel - prix_predit) ^ 2) / nullif(sum((prix_reel - mu) ^ 2), 0) AS r2,
                  avg(abs(prix_reel - prix_predit)) AS mae
           FROM (SELECT *, avg(prix_reel) OVER (PARTITION BY run_id, modele) AS mu FROM {_P} WHERE split = 'test')
           GROUP BY modele, run_id)
SELECT modele, run_id, run_at, r2, mae, lag(r2) OVER (PARTITION BY modele ORDER BY run_at, run_id) AS prev_r2,
       lag(r2) OVER (PARTITION BY modele ORDER BY run_at, run_id) - r2 AS r2_drop, r2 > 0.80 AS meets_r2,
       mae < 200000 AS meets_mae
FROM m
"""

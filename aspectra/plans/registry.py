"""Registry jobs over ``model_versions``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aspectra.config import ASPECTS
from aspectra.operators import registry as reg
from aspectra.operators.registry_store import RegistryStore
from aspectra.sources.tables import read_table


def _registry(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "model_versions")


def latest_candidate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest registered model: the candidate the weekly job evaluates."""
    return reg.latest_candidate(_registry(spark, tables_dir))


def production_model(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """The model in production, or no row; with ``state_dir``, promotions logged there count."""
    registry = _registry(spark, tables_dir)
    return reg.production_model(RegistryStore(registry, state_dir).current() if state_dir else registry)


def parse_training_notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed training facts from the JSON in each registry row's notes."""
    return reg.parse_training_notes(_registry(spark, tables_dir))


def registry_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing metrics, disagreeing averages, malformed versions and flag counts per row."""
    return reg.registry_audit(_registry(spark, tables_dir))


def retrain_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Promotions and evaluation runs with the test metrics behind each decision."""
    return reg.retrain_history(read_table(spark, tables_dir, "promotion_log"),
                               read_table(spark, tables_dir, "retrain_decisions"))


LATEST_CANDIDATE_SQL = ("SELECT version, model_path, created_at FROM model_versions "
                        "ORDER BY created_at DESC NULLS LAST, version DESC LIMIT 1")
PRODUCTION_MODEL_SQL = ("SELECT version, model_path FROM model_versions WHERE is_production "
                        "ORDER BY created_at DESC NULLS LAST, version DESC LIMIT 1")


# DuckDB statement of the audit.
_ACCURACIES = [f"accuracy_{a}" for a in ASPECTS]
_F1S = [f"f1_score_{a}" for a in ASPECTS]
_METRIC_COLUMNS = [*_ACCURACIES, "avg_accuracy", *_F1S, "avg_f1_score"]
_ANY_MISSING = " OR ".join(f"{c} IS NULL" for c in _METRIC_COLUMNS)
REGISTRY_AUDIT_SQL = (
    f"SELECT version, ({_ANY_MISSING}) AS metrics_missing, "
    f"CASE WHEN {_ANY_MISSING} THEN false ELSE "
    f"abs(avg_accuracy - ({' + '.join(_ACCURACIES)}) / 8) > 1e-6 "
    f"OR abs(avg_f1_score - ({' + '.join(_F1S)}) / 8) > 1e-6 END AS average_mismatch, "
    "NOT coalesce(regexp_full_match(version, 'v_[0-9]{8}_[0-9]{6}') "
    "AND strftime(try_strptime(substr(version, 3), '%Y%m%d_%H%M%S'), '%Y%m%d_%H%M%S') = substr(version, 3), "
    "false) AS version_malformed, "
    "is_production IS NULL AS flag_null, "
    "(SELECT count(*) FROM model_versions WHERE is_production) AS production_count "
    "FROM model_versions")

# DuckDB statement of the notes parser.
_NOTES_PREFIX = "Training metrics: "
PARSE_TRAINING_NOTES_SQL = (
    f"WITH n AS (SELECT version, CASE WHEN starts_with(notes, '{_NOTES_PREFIX}') "
    f"AND json_valid(substr(notes, {len(_NOTES_PREFIX) + 1})) THEN substr(notes, {len(_NOTES_PREFIX) + 1}) END AS j "
    "FROM model_versions) "
    "SELECT version, TRY_CAST(j->>'$.train_samples' AS BIGINT) AS train_samples, "
    "TRY_CAST(j->>'$.val_samples' AS BIGINT) AS val_samples, TRY_CAST(j->>'$.epochs' AS BIGINT) AS epochs, "
    "TRY_CAST(j->>'$.val_loss' AS DOUBLE) AS val_loss, "
    "TRY_CAST(j->>'$.avg_accuracy' AS DOUBLE) AS notes_avg_accuracy, "
    "TRY_CAST(j->>'$.avg_f1_score' AS DOUBLE) AS notes_avg_f1_score FROM n")

# DuckDB statement of the promotion history.
RETRAIN_HISTORY_SQL = (
    "WITH b AS (SELECT p.seq, (SELECT r.run_id FROM retrain_decisions r WHERE r.candidate_version = p.version "
    "AND r.run_at <= p.promoted_at ORDER BY r.run_at DESC, r.run_id DESC LIMIT 1) AS run_id FROM promotion_log p), "
    "k AS (SELECT seq, run_id FROM b UNION ALL SELECT NULL, run_id FROM retrain_decisions "
    "WHERE run_id NOT IN (SELECT run_id FROM b WHERE run_id IS NOT NULL)) "
    "SELECT k.seq, p.promoted_at, coalesce(p.version, r.candidate_version) AS version, k.run_id, r.run_at, "
    "r.production_version, r.candidate_accuracy, r.candidate_f1, r.production_accuracy, r.production_f1, "
    "r.candidate_accuracy - r.production_accuracy AS accuracy_difference, "
    "r.candidate_f1 - r.production_f1 AS f1_difference, r.decision, r.reason "
    "FROM k LEFT JOIN promotion_log p ON p.seq = k.seq LEFT JOIN retrain_decisions r ON r.run_id = k.run_id")

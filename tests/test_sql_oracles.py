"""Every job that has a SQL statement gives the same rows as DuckDB over the same tables."""

import os

import pytest

from aspectra.plans import dataset, evaluation, ingest, models, registry, reports, retrain, streaming, text
from tests.compare import assert_same, duck

PAIRS = {
    "trailing_window": (reports.trailing_window, reports.TRAILING_WINDOW_SQL),
    "label_sentiments": (reports.label_sentiments, reports.LABEL_SENTIMENTS_SQL),
    "overall_stats": (reports.overall_stats, reports.OVERALL_STATS_SQL),
    "sentiment_distribution": (reports.sentiment_distribution, reports.SENTIMENT_DISTRIBUTION_SQL),
    "aspect_comparison": (reports.aspect_comparison, reports.ASPECT_COMPARISON_SQL),
    "sentiment_shares": (reports.sentiment_shares, reports.SENTIMENT_SHARES_SQL),
    "sentiment_trend": (reports.sentiment_trend, reports.SENTIMENT_TREND_SQL),
    "recent_reviews": (reports.recent_reviews, reports.RECENT_REVIEWS_SQL),
    "overall_stats_all_windows": (reports.overall_stats_all_windows, reports.OVERALL_STATS_ALL_WINDOWS_SQL),
    "hourly_aspect_trend": (reports.hourly_aspect_trend, reports.HOURLY_ASPECT_TREND_SQL),
    "model_version_report": (reports.model_version_report, reports.MODEL_VERSION_REPORT_SQL),
    "dashboard_refresh": (reports.dashboard_refresh, reports.DASHBOARD_REFRESH_SQL),
    "refresh_from_rollup": (reports.refresh_from_rollup, reports.DASHBOARD_REFRESH_SQL),
    "normalize_text": (text.normalize_text, text.NORMALIZE_TEXT_SQL),
    "tokenize_reviews": (text.tokenize_reviews, text.TOKENIZE_REVIEWS_SQL),
    "expand_slang": (text.expand_slang, text.EXPAND_SLANG_SQL),
    "remove_stopwords": (text.remove_stopwords, text.REMOVE_STOPWORDS_SQL),
    "clean_reviews": (text.clean_reviews, text.CLEAN_REVIEWS_SQL),
    "clean_documents": (text.clean_documents, text.CLEAN_DOCUMENTS_SQL),
    "validate_dataset": (dataset.validate_dataset, dataset.VALIDATE_DATASET_SQL),
    "label_distribution": (dataset.label_distribution, dataset.LABEL_DISTRIBUTION_SQL),
    "encode_labels": (dataset.encode_labels, dataset.ENCODE_LABELS_SQL),
    "split_dataset": (dataset.split_dataset, dataset.SPLIT_DATASET_SQL),
    "decode_scores": (evaluation.decode_scores, evaluation.DECODE_SCORES_SQL),
    "expand_predictions": (evaluation.expand_predictions, evaluation.EXPAND_PREDICTIONS_SQL),
    "confusion_counts": (evaluation.confusion_counts, evaluation.CONFUSION_COUNTS_SQL),
    "aspect_accuracy": (evaluation.aspect_accuracy, evaluation.ASPECT_ACCURACY_SQL),
    "aspect_weighted_f1": (evaluation.aspect_weighted_f1, evaluation.ASPECT_WEIGHTED_F1_SQL),
    "per_class_report": (evaluation.per_class_report, evaluation.PER_CLASS_REPORT_SQL),
    "evaluate_model": (evaluation.evaluate_model, evaluation.EVALUATE_MODEL_SQL),
    "evaluate_all_versions": (evaluation.evaluate_all_versions, evaluation.EVALUATE_ALL_VERSIONS_SQL),
    "version_agreement": (evaluation.version_agreement, evaluation.VERSION_AGREEMENT_SQL),
    "training_summary": (evaluation.training_summary, evaluation.TRAINING_SUMMARY_SQL),
    "compare_models": (evaluation.compare_models, evaluation.COMPARE_MODELS_SQL),
    "latest_candidate": (registry.latest_candidate, registry.LATEST_CANDIDATE_SQL),
    "production_model": (registry.production_model, registry.PRODUCTION_MODEL_SQL),
    "registry_audit": (registry.registry_audit, registry.REGISTRY_AUDIT_SQL),
    "parse_training_notes": (registry.parse_training_notes, registry.PARSE_TRAINING_NOTES_SQL),
    "promote_model": (retrain.promote_model, retrain.PROMOTE_MODEL_SQL),
    "build_vocabulary": (models.build_vocabulary, models.BUILD_VOCABULARY_SQL),
    "encode_tokens": (models.encode_tokens, models.ENCODE_TOKENS_SQL),
    "pad_sequences": (models.pad_sequences, models.PAD_SEQUENCES_SQL),
    "unknown_token_share": (models.unknown_token_share, models.UNKNOWN_TOKEN_SHARE_SQL),
    "model_store": (models.model_store, models.MODEL_STORE_SQL),
    "train_naive_bayes": (models.train_naive_bayes, models.TRAIN_NAIVE_BAYES_SQL),
    "score_reviews": (models.score_reviews, models.SCORE_REVIEWS_SQL),
    "batch_scoring": (models.batch_scoring, models.BATCH_SCORING_SQL),
    "score_with_fallback": (models.score_with_fallback, models.SCORE_WITH_FALLBACK_SQL),
    "evaluate_stored_model": (models.evaluate_stored_model, models.EVALUATE_STORED_MODEL_SQL),
    "decode_messages": (ingest.decode_messages, ingest.DECODE_MESSAGES_SQL),
    "quarantine_bad_messages": (ingest.quarantine_bad_messages, ingest.QUARANTINE_BAD_MESSAGES_SQL),
    "rejects_report": (ingest.rejects_report, ingest.REJECTS_REPORT_SQL),
    "prediction_drift": (reports.prediction_drift, reports.PREDICTION_DRIFT_SQL),
    "live_sentiment_rollup": (streaming.live_sentiment_rollup, streaming.LIVE_SENTIMENT_ROLLUP_SQL),
    "retrain_history": (registry.retrain_history, registry.RETRAIN_HISTORY_SQL),
    "served_accuracy": (evaluation.served_accuracy, evaluation.SERVED_ACCURACY_SQL),
    "aspect_word_sentiment": (reports.aspect_word_sentiment, reports.ASPECT_WORD_SENTIMENT_SQL),
    "live_topic_report": (streaming.live_topic_report, streaming.LIVE_TOPIC_REPORT_SQL),
    "recover_lost_reviews": (streaming.recover_lost_reviews, streaming.RECOVER_LOST_REVIEWS_SQL),
    "replay_evaluation": (streaming.replay_evaluation, streaming.REPLAY_EVALUATION_SQL),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    path = os.path.join(data_dir, request.param)
    return path, duck(path)


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_sql(spark, tables, name):
    path, con = tables
    job, sql = PAIRS[name]
    assert_same(job(spark, path), con, sql)

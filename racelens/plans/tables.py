"""Each analysis run straight from a folder of source tables.

``tables_dir`` holds ``race_history.parquet``, ``race_exports.parquet`` and
``report_requests.parquet``. Every function takes ``(spark, tables_dir)`` and
returns a DataFrame. Most are lazy; those that write a table say so.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from racelens.plans import charts, comparisons, effects, history, uploads
from racelens.plans import exports as _exports
from racelens.plans import requests as _requests
from racelens.plans import insights as _insights
from racelens.sources import exports as _export_source
from racelens.session import stored, table_folder
from racelens.sources.history import clean_race_history, read_race_history
from racelens.sources.stored import StoredTables


def history_path(tables_dir: str) -> str:
    return f"{tables_dir.rstrip('/')}/race_history.parquet"


def exports_path(tables_dir: str) -> str:
    return f"{tables_dir.rstrip('/')}/race_exports.parquet"


def requests_path(tables_dir: str) -> str:
    return f"{tables_dir.rstrip('/')}/report_requests.parquet"


def _replaced(spark: SparkSession, folder: str, name: str, rows: DataFrame) -> DataFrame:
    """Keeps ``rows`` as a whole stored table and returns it read back."""
    kept = StoredTables(spark, table_folder(spark, folder))
    kept.commit(replaced={name: (rows, None)})
    return kept.read(name)


def races(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned race table of a folder."""
    return clean_race_history(read_race_history(spark, history_path(tables_dir)))


def clean_race_history_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the cleaned race table, partitioned by player, and returns it read back.

    Other jobs find it as ``races`` in the stored tables called ``history``.
    """
    cleaned = clean_race_history(read_race_history(spark, history_path(tables_dir)), as_delivered=True)
    return _replaced(spark, "history", "races", cleaned)


def player_form_report(spark, tables_dir):
    """Writes the digest that the dashboard header reads: ``player_form`` in the stored tables called ``history``."""
    return _replaced(spark, "history", "player_form", history.player_form_report(races(spark, tables_dir)))


def career_stats(spark, tables_dir):
    return charts.career_stats(races(spark, tables_dir))


def wpm_distribution(spark, tables_dir):
    return charts.wpm_distribution(races(spark, tables_dir))


def performance_over_time(spark, tables_dir):
    return charts.performance_over_time(races(spark, tables_dir))


def rolling_average(spark, tables_dir):
    return charts.rolling_average(races(spark, tables_dir))


def rank_distribution(spark, tables_dir):
    return charts.rank_distribution(races(spark, tables_dir))


def hourly_performance(spark, tables_dir):
    return charts.hourly_performance(races(spark, tables_dir))


def accuracy_distribution(spark, tables_dir):
    return charts.accuracy_distribution(races(spark, tables_dir))


def daily_performance(spark, tables_dir):
    return charts.daily_performance(races(spark, tables_dir))


def wpm_vs_accuracy(spark, tables_dir):
    return charts.wpm_vs_accuracy(races(spark, tables_dir))


def win_rate_monthly(spark, tables_dir):
    return charts.win_rate_monthly(races(spark, tables_dir))


def top_texts(spark, tables_dir):
    return charts.top_texts(races(spark, tables_dir))


def consistency_score(spark, tables_dir):
    return charts.consistency_score(races(spark, tables_dir))


def accuracy_by_rank(spark, tables_dir):
    return charts.accuracy_by_rank(races(spark, tables_dir))


def cumulative_accuracy(spark, tables_dir):
    return charts.cumulative_accuracy(races(spark, tables_dir))


def wpm_by_rank_boxplot(spark, tables_dir):
    return charts.wpm_by_rank_boxplot(races(spark, tables_dir))


def wpm_by_rank_outliers(spark, tables_dir):
    return charts.wpm_by_rank_outliers(races(spark, tables_dir))


def racers_impact(spark, tables_dir):
    return charts.racers_impact(races(spark, tables_dir))


def frequent_texts_improvement(spark, tables_dir):
    return charts.frequent_texts_improvement(races(spark, tables_dir))


def top_texts_distribution(spark, tables_dir):
    return charts.top_texts_distribution(races(spark, tables_dir))


def win_rate_after_win(spark, tables_dir):
    return charts.win_rate_after_win(races(spark, tables_dir))


def fastest_slowest_races(spark, tables_dir):
    return charts.fastest_slowest_races(races(spark, tables_dir))


def time_between_races(spark, tables_dir):
    return charts.time_between_races(races(spark, tables_dir))


def text_learning_curves(spark, tables_dir):
    return charts.text_learning_curves(races(spark, tables_dir))





def win_streaks(spark, tables_dir):
    return history.win_streaks(races(spark, tables_dir))


def practice_sessions(spark, tables_dir):
    return history.practice_sessions(races(spark, tables_dir))


def race_gaps(spark, tables_dir):
    return history.race_gaps(races(spark, tables_dir))


def speed_percentiles(spark, tables_dir):
    return history.speed_percentiles(races(spark, tables_dir))


def text_attempt_summary(spark, tables_dir):
    return history.text_attempt_summary(races(spark, tables_dir))


def weekly_speed_deviation(spark, tables_dir):
    return history.weekly_speed_deviation(races(spark, tables_dir))


def monthly_summary(spark, tables_dir):
    return history.monthly_summary(races(spark, tables_dir))


def equal_width_speed_histogram(spark, tables_dir):
    return history.equal_width_speed_histogram(races(spark, tables_dir))


def approx_distinct_texts(spark, tables_dir):
    return history.approx_distinct_texts(races(spark, tables_dir))


def approx_speed_percentiles(spark, tables_dir):
    return history.approx_speed_percentiles(races(spark, tables_dir))



def speed_distribution_insights(spark, tables_dir):
    return _insights.speed_distribution_insights(races(spark, tables_dir))


def accuracy_distribution_insights(spark, tables_dir):
    return _insights.accuracy_distribution_insights(races(spark, tables_dir))


def monthly_trend_insights(spark, tables_dir):
    return _insights.monthly_trend_insights(races(spark, tables_dir))


def daily_insights(spark, tables_dir):
    return _insights.daily_insights(races(spark, tables_dir))


def rolling_form_insights(spark, tables_dir):
    return _insights.rolling_form_insights(races(spark, tables_dir))


def rank_insights(spark, tables_dir):
    return _insights.rank_insights(races(spark, tables_dir))


def hourly_insights(spark, tables_dir):
    return _insights.hourly_insights(races(spark, tables_dir))


def speed_accuracy_insights(spark, tables_dir):
    return _insights.speed_accuracy_insights(races(spark, tables_dir))


def win_insights(spark, tables_dir):
    return _insights.win_insights(races(spark, tables_dir))


def text_insights(spark, tables_dir):
    return _insights.text_insights(races(spark, tables_dir))


def consistency_insights(spark, tables_dir):
    return _insights.consistency_insights(races(spark, tables_dir))


def accuracy_by_rank_insights(spark, tables_dir):
    return _insights.accuracy_by_rank_insights(races(spark, tables_dir))


def accuracy_progress_insights(spark, tables_dir):
    return _insights.accuracy_progress_insights(races(spark, tables_dir))


def speed_by_rank_insights(spark, tables_dir):
    return _insights.speed_by_rank_insights(races(spark, tables_dir))


def field_size_insights(spark, tables_dir):
    return _insights.field_size_insights(races(spark, tables_dir))


def learning_insights(spark, tables_dir):
    return _insights.learning_insights(races(spark, tables_dir))


def most_raced_texts_insights(spark, tables_dir):
    return _insights.most_raced_texts_insights(races(spark, tables_dir))


def momentum_insights(spark, tables_dir):
    return _insights.momentum_insights(races(spark, tables_dir))


def extremes_insights(spark, tables_dir):
    return _insights.extremes_insights(races(spark, tables_dir))


def rest_session_insights(spark, tables_dir):
    return _insights.rest_session_insights(races(spark, tables_dir))


def _exports_table(spark, tables_dir):
    return _export_source.read_race_exports(spark, exports_path(tables_dir))


def _applied_uploads(spark, tables_dir) -> StoredTables:
    """The stored tables called ``uploads``, after all exports that they lacked were applied."""
    kept = StoredTables(spark, table_folder(spark, "uploads"))
    uploads.apply_all_exports(kept, _exports_table(spark, tables_dir), races(spark, tables_dir))
    return kept


def validate_race_exports(spark, tables_dir):
    """Verdicts on all exports; the rejected ones are added to the ``quarantine`` table."""
    return _applied_uploads(spark, tables_dir).read("uploads").select("export_id", "player_id", "status", "reason", "data_lines")


def load_race_exports(spark, tables_dir):
    """Adds the races of accepted exports to the ``loaded`` table, and rejected exports to ``quarantine``."""
    return _applied_uploads(spark, tables_dir).read("loaded").select(*_export_source.LOADED_COLUMNS)


def apply_uploads(spark, tables_dir):
    """Applies all exports to the stored history and career summaries, and reports what each one changed."""
    kept = _applied_uploads(spark, tables_dir)
    accepted = kept.read("uploads").where("status = 'accepted'").select("export_id", "player_id", "uploaded_at")
    return uploads.upload_changes(races(spark, tables_dir), kept.read("loaded").drop("player_id", "uploaded_at"), accepted)


def export_career_stats(spark, tables_dir):
    parsed, loaded = _exports.parsed_and_loaded(_exports_table(spark, tables_dir))
    return _exports.export_career_stats(parsed, loaded)


def merge_exports_into_history(spark, tables_dir):
    """Merges all exports into the stored race history, the ``history`` table."""
    return _applied_uploads(spark, tables_dir).read("history").select(*_exports.MERGED_COLUMNS)


def report_request_outcomes(spark, tables_dir):
    reqs = spark.read.parquet(requests_path(tables_dir))
    verdicts = _export_source.validate_race_exports(_exports_table(spark, tables_dir))
    return _requests.report_request_outcomes(reqs, verdicts, races(spark, tables_dir))


def monthly_leaderboard(spark, tables_dir):
    return comparisons.monthly_leaderboard(races(spark, tables_dir))


def reconcile_exports_with_history(spark, tables_dir):
    parsed = stored(_export_source.parse_exports(_exports_table(spark, tables_dir)), "parsed-exports")
    return comparisons.reconcile_exports_with_history(races(spark, tables_dir), parsed, _export_source.loaded_rows(parsed))


def late_data_impact(spark, tables_dir):
    return comparisons.late_data_impact(spark.read.parquet(requests_path(tables_dir)), read_race_history(spark, history_path(tables_dir)))


def race_speed_forecast(spark, tables_dir):
    return comparisons.race_speed_forecast(races(spark, tables_dir))


def text_difficulty(spark, tables_dir):
    return effects.text_difficulty(races(spark, tables_dir))


def typical_progress(spark, tables_dir):
    return effects.typical_progress(races(spark, tables_dir))


def insight_sentences(spark, tables_dir):
    from racelens.plans.sentences import insight_sentences as render
    return render(races(spark, tables_dir))


def dashboard_report_batch(spark, tables_dir):
    """Writes every chart and insight table to the stored tables called ``dashboard``; returns their rows, read back."""
    from racelens.plans.batch import dashboard_report_rows, run_dashboard_batch
    return dashboard_report_rows(run_dashboard_batch(spark, races(spark, tables_dir), table_folder(spark, "dashboard")))


def serve_report_requests(spark, tables_dir):
    """Writes the results of all requested reports, and one answer for each request; returns the answers."""
    from racelens.plans.serving import serve_report_requests as serve
    ex = _exports_table(spark, tables_dir)
    parsed, loaded = _exports.parsed_and_loaded(ex)
    verdicts = parsed.select("export_id", "status", "data_lines")
    r = races(spark, tables_dir)
    outcomes = _requests.report_request_outcomes(spark.read.parquet(requests_path(tables_dir)), verdicts, r)
    answers, _ = serve(outcomes, r, loaded)
    return answers

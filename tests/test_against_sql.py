"""Each analysis with check SQL gives the same rows as DuckDB over the same tables."""

import pytest

from racelens.plans import charts, comparisons, history, insights_sql, tables
from racelens.sources import history as history_source
from tests.compare import diff

CHECKED = {
    "clean_race_history_table": history_source.CLEAN_RACE_HISTORY_SQL,
    "career_stats": charts.CAREER_STATS_SQL,
    "player_form_report": history.PLAYER_FORM_REPORT_SQL,
    "monthly_leaderboard": comparisons.MONTHLY_LEADERBOARD_SQL,
    "late_data_impact": comparisons.LATE_DATA_IMPACT_SQL,
    "wpm_distribution": charts.WPM_DISTRIBUTION_SQL,
    "performance_over_time": charts.PERFORMANCE_OVER_TIME_SQL,
    "rolling_average": charts.ROLLING_AVERAGE_SQL,
    "rank_distribution": charts.RANK_DISTRIBUTION_SQL,
    "hourly_performance": charts.HOURLY_PERFORMANCE_SQL,
    "accuracy_distribution": charts.ACCURACY_DISTRIBUTION_SQL,
    "daily_performance": charts.DAILY_PERFORMANCE_SQL,
    "wpm_vs_accuracy": charts.WPM_VS_ACCURACY_SQL,
    "win_rate_monthly": charts.WIN_RATE_MONTHLY_SQL,
    "top_texts": charts.TOP_TEXTS_SQL,
    "consistency_score": charts.CONSISTENCY_SCORE_SQL,
    "accuracy_by_rank": charts.ACCURACY_BY_RANK_SQL,
    "cumulative_accuracy": charts.CUMULATIVE_ACCURACY_SQL,
    "wpm_by_rank_boxplot": charts.WPM_BY_RANK_BOXPLOT_SQL,
    "wpm_by_rank_outliers": charts.WPM_BY_RANK_OUTLIERS_SQL,
    "racers_impact": charts.RACERS_IMPACT_SQL,
    "frequent_texts_improvement": charts.FREQUENT_TEXTS_IMPROVEMENT_SQL,
    "top_texts_distribution": charts.TOP_TEXTS_DISTRIBUTION_SQL,
    "win_rate_after_win": charts.WIN_RATE_AFTER_WIN_SQL,
    "fastest_slowest_races": charts.FASTEST_SLOWEST_RACES_SQL,
    "time_between_races": charts.TIME_BETWEEN_RACES_SQL,
    "text_learning_curves": charts.TEXT_LEARNING_CURVES_SQL,
    "win_streaks": history.WIN_STREAKS_SQL,
    "practice_sessions": history.PRACTICE_SESSIONS_SQL,
    "race_gaps": history.RACE_GAPS_SQL,
    "speed_percentiles": history.SPEED_PERCENTILES_SQL,
    "text_attempt_summary": history.TEXT_ATTEMPT_SUMMARY_SQL,
    "weekly_speed_deviation": history.WEEKLY_SPEED_DEVIATION_SQL,
    "monthly_summary": history.MONTHLY_SUMMARY_SQL,
    "equal_width_speed_histogram": history.EQUAL_WIDTH_SPEED_HISTOGRAM_SQL,
    "speed_distribution_insights": insights_sql.SPEED_DISTRIBUTION_INSIGHTS_SQL,
    "accuracy_distribution_insights": insights_sql.ACCURACY_DISTRIBUTION_INSIGHTS_SQL,
    "monthly_trend_insights": insights_sql.MONTHLY_TREND_INSIGHTS_SQL,
    "daily_insights": insights_sql.DAILY_INSIGHTS_SQL,
    "rolling_form_insights": insights_sql.ROLLING_FORM_INSIGHTS_SQL,
    "rank_insights": insights_sql.RANK_INSIGHTS_SQL,
    "hourly_insights": insights_sql.HOURLY_INSIGHTS_SQL,
    "speed_accuracy_insights": insights_sql.SPEED_ACCURACY_INSIGHTS_SQL,
    "win_insights": insights_sql.WIN_INSIGHTS_SQL,
    "text_insights": insights_sql.TEXT_INSIGHTS_SQL,
    "consistency_insights": insights_sql.CONSISTENCY_INSIGHTS_SQL,
    "accuracy_by_rank_insights": insights_sql.ACCURACY_BY_RANK_INSIGHTS_SQL,
    "accuracy_progress_insights": insights_sql.ACCURACY_PROGRESS_INSIGHTS_SQL,
    "speed_by_rank_insights": insights_sql.SPEED_BY_RANK_INSIGHTS_SQL,
    "field_size_insights": insights_sql.FIELD_SIZE_INSIGHTS_SQL,
    "learning_insights": insights_sql.LEARNING_INSIGHTS_SQL,
    "most_raced_texts_insights": insights_sql.MOST_RACED_TEXTS_INSIGHTS_SQL,
    "momentum_insights": insights_sql.MOMENTUM_INSIGHTS_SQL,
    "extremes_insights": insights_sql.EXTREMES_INSIGHTS_SQL,
    "rest_session_insights": insights_sql.REST_SESSION_INSIGHTS_SQL,
}


@pytest.mark.parametrize("name", sorted(CHECKED))
@pytest.mark.parametrize("folder", ["tables_small", "tables_odd"])
def test_matches_sql(spark, name, folder, request):
    tables_dir = request.getfixturevalue(folder)
    df = getattr(tables, name)(spark, tables_dir)
    assert diff(df, tables_dir, CHECKED[name]) == []

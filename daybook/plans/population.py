"""Population-level queries across all users."""

from pyspark.sql import DataFrame, SparkSession

from daybook.operators import population
from daybook.operators.notes import with_date
from daybook.plans.days import attach_wellbeing, daily_rollup
from daybook.plans.insights import week_stats
from daybook.sources.tables import read_table


def population_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each metric by month and day type (weekday or weekend), with subtotals."""
    return population.population_summary(daily_rollup(spark, data_dir))


def peer_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each user's latest weekly statistics against all users."""
    return population.peer_percentiles(week_stats(spark, data_dir))


def wellbeing_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between each metric and the same-day wellbeing score."""
    return population.wellbeing_correlations(attach_wellbeing(spark, data_dir))


def next_day_sleep_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sleep after days with and without alcohol, coffee, exercise or junk food."""
    return population.next_day_sleep_effects(daily_rollup(spark, data_dir))


def frequent_habit_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of same-day habits and their mean wellbeing scores."""
    return population.frequent_habit_sets(attach_wellbeing(spark, data_dir))


def approx_metric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lower, median and upper quantiles of each daily metric by month."""
    return population.metric_quantiles(daily_rollup(spark, data_dir))


def approx_active_diarists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active user counts for each date and its trailing 7-day and 30-day windows."""
    return population.active_diarists(
        with_date(read_table(spark, data_dir, "diary_notes"))
    )

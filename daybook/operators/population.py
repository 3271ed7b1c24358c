"""Population-level statistics over all users' logged days."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.columns import AMOUNT_METRICS, METRICS, USER_KEYS
from daybook.functions.dates import is_weekend
from daybook.functions.sql import exprs, explode_records, over, quote
from daybook.limits import DEFAULT_LIMITS, Limits
from daybook.operators.ranking import with_rank_counts
from daybook.runtime import checkpoint
from daybook.sources.tables import create_local_df

PEER_MEASURES = (
    "max_streak",
    "mean_sleep",
    "mean_steps",
    "total_exercise",
    "mean_water",
)
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}

# Relative quantile rank error is at most 1 / accuracy; 2^14 registers give distinct counts a 0.8% standard error.
QUANTILE_ACCURACY = 2000
SKETCH_REGISTER_BITS = 14


def daily_habit_conditions(limits: Limits = DEFAULT_LIMITS) -> dict[str, str]:
    """Return the SQL predicate for each daily habit, in alphabetical order by name."""
    return {
        "alcohol": "alcohol_units > 0",
        "exercised": f"exercise_min >= {limits.sql('exercise_min')}",
        "few_steps": f"steps < {limits.sql('steps')}",
        "junk_food": "junk_food = 1",
        "low_water": f"water_ml < {limits.sql('low_water_ml')}",
        "much_coffee": f"coffee_cups > {limits.sql('coffee_cups')}",
        "short_sleep": f"sleep_hours < {limits.sql('short_sleep_hours')}",
        "weekend": is_weekend("date"),
    }


def population_summary(daily_df: DataFrame) -> DataFrame:
    """Compute the mean of each metric by month and day type, with subtotals.

    Pre-aggregating per user leaves far fewer rows for the cube and its distinct count to expand.
    """
    user_totals_df = daily_df.groupBy(
        "user_id",
        *exprs(
            "left(string(date), 7) AS year_month",
            f"if({is_weekend('date')}, 'weekend', 'weekday') AS day_type",
        ),
    ).agg(
        *exprs(
            "count(*) AS own_days",
            *(f"sum({metric}) AS {metric}" for metric in METRICS),
        )
    )
    return (
        user_totals_df.cube("year_month", "day_type")
        .agg(
            *exprs(
                "count(DISTINCT user_id) AS n_users",
                "sum(own_days) AS n_days",
                *(
                    f"sum({metric}) / sum(own_days) AS mean_{metric}"
                    for metric in METRICS
                ),
            )
        )
        .fillna("all", ["year_month", "day_type"])
    )


def peer_percentiles(stats_df: DataFrame) -> DataFrame:
    """Compute each user's exact population rank and percentile for five measures of their latest week."""
    unpivot_sql = explode_records(
        {"measure": quote(name), "amount": f"round(double({name}), 6)"}
        for name in PEER_MEASURES
    )
    return with_rank_counts(
        checkpoint(stats_df.selectExpr("user_id", unpivot_sql)), "measure", "amount"
    ).selectExpr(
        "user_id",
        "measure",
        "amount",
        "n_total - n_below - n_equal + 1 AS peer_rank",
        "n_below / greatest(n_total - 1, 1) AS percentile",
    )


def wellbeing_correlations(rated_df: DataFrame) -> DataFrame:
    """Compute the Pearson and exact Spearman correlation of each metric with the same day's wellbeing score.

    Days are pre-aggregated to counts per (amount, score) pair, so only distinct pairs are ranked.
    The means are safe to broadcast because there is only one row per metric.
    """
    unpivot_sql = explode_records(
        {"metric": quote(metric), "amount": f"double({metric})"} for metric in METRICS
    )
    pair_counts_df = checkpoint(
        rated_df.filter("wellbeing IS NOT NULL")
        .selectExpr("wellbeing", unpivot_sql)
        .groupBy("metric", "amount", "wellbeing")
        .agg(*exprs("count(*) AS n"))
    )
    means_df = pair_counts_df.groupBy("metric").agg(
        *exprs(
            "sum(n * amount) / sum(n) AS mean_amount",
            "sum(n * wellbeing) / sum(n) AS mean_wellbeing",
        )
    )
    correlations_df = (
        _with_centred_ranks(pair_counts_df)
        .join(F.broadcast(means_df), "metric")
        .groupBy("metric")
        .agg(
            *exprs(
                "sum(n) AS n_days",
                f"{_weighted_correlation('(amount - mean_amount)', '(wellbeing - mean_wellbeing)')} AS pearson",
                f"{_weighted_correlation('amount_rank', 'wellbeing_rank')} AS spearman",
            )
        )
    )
    all_metrics_df = create_local_df(
        rated_df.sparkSession, zip(METRICS), "metric string"
    )
    return all_metrics_df.join(correlations_df, "metric", "left").fillna(0, ["n_days"])


def next_day_sleep_effects(
    daily_df: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Compare sleep reported on the next calendar day for days with and without each of four factors."""
    conditions = daily_habit_conditions(limits)
    factors = {
        "alcohol": "alcohol",
        "coffee": "much_coffee",
        "exercise": "exercised",
        "junk_food": "junk_food",
    }
    day_pairs_df = daily_df.selectExpr(
        "*",
        f"lead(date) {over(USER_KEYS)} AS next_date",
        f"lead(sleep_hours) {over(USER_KEYS)} AS next_sleep",
    ).filter("next_date = date_add(date, 1) AND next_sleep > 0")
    unpivot_sql = explode_records(
        {"factor": quote(factor), "present": conditions[habit]}
        for factor, habit in factors.items()
    )
    user_totals_df = (
        day_pairs_df.selectExpr("user_id", "next_sleep", unpivot_sql)
        .groupBy("user_id", "factor", "present")
        .agg(
            *exprs(
                "count(*) AS nights",
                "sum(next_sleep) AS hours",
                f"count_if(next_sleep < {limits.sql('short_sleep_hours')}) AS short_nights",
            )
        )
    )
    return user_totals_df.groupBy("factor", "present").agg(
        *exprs(
            "sum(nights) AS n_pairs",
            "count(*) AS n_users",
            "sum(hours) / sum(nights) AS mean_next_sleep",
            "sum(short_nights) / sum(nights) AS short_share",
        )
    )


def frequent_habit_sets(
    rated_df: DataFrame, min_support: float = 0.01, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Find habit itemsets that occur on at least ``min_support`` of all days, with their mean wellbeing score.

    Each day is encoded as a bitmask of eight habits. One aggregation reduces the data to at most
    256 distinct masks, from which every itemset is counted exactly.
    """
    conditions = daily_habit_conditions(limits)
    habit_bits = {name: 1 << index for index, name in enumerate(conditions)}
    day_mask_sql = " + ".join(
        f"if({conditions[name]}, {bit}, 0)" for name, bit in habit_bits.items()
    )
    names_sql = ", ".join(
        f"if(set_mask & {bit} > 0, {quote(name)}, NULL)"
        for name, bit in habit_bits.items()
    )
    superset_filter = "FILTER (WHERE day_mask & set_mask = set_mask)"
    return (
        rated_df.groupBy(*exprs(f"{day_mask_sql} AS day_mask"))
        .agg(
            *exprs(
                "count(*) AS n",
                "count(wellbeing) AS n_scored",
                "sum(wellbeing) AS points",
            )
        )
        .selectExpr(
            "*", f"explode(sequence(1, {sum(habit_bits.values())})) AS set_mask"
        )
        .groupBy("set_mask")
        .agg(
            *exprs(
                f"sum(n) {superset_filter} AS n_days",
                f"sum(n) {superset_filter} / sum(n) AS support",
                f"try_divide(sum(points) {superset_filter}, sum(n_scored) {superset_filter}) AS mean_wellbeing",
            )
        )
        .filter(f"support >= {float(min_support)!r}D")
        .selectExpr(
            f"concat_ws(',', {names_sql}) AS habit_set",
            "bit_count(set_mask) AS n_items",
            "* EXCEPT (set_mask)",
        )
    )


def metric_quantiles(daily_df: DataFrame) -> DataFrame:
    """Compute approximate monthly quantiles of each metric's positive daily values, using mergeable summaries."""
    probabilities_sql = (
        f"array({', '.join(f'{probability}D' for probability in QUANTILES.values())})"
    )
    summaries_sql = ", ".join(
        f"""struct({quote(metric)} AS metric,
                   count_if({metric} > 0) AS n_days,
                   percentile_approx(if({metric} > 0, {metric}, NULL), {probabilities_sql}, {QUANTILE_ACCURACY}) AS cuts)"""
        for metric in AMOUNT_METRICS
    )
    return (
        daily_df.groupBy(*exprs("trunc(date, 'month') AS month_start"))
        .agg(*exprs(f"array({summaries_sql}) AS summaries"))
        .selectExpr("month_start", "inline(summaries)")
        .filter("n_days > 0")
        .selectExpr(
            "* EXCEPT (cuts)",
            *(f"cuts[{index}] AS {name}" for index, name in enumerate(QUANTILES)),
        )
    )


def active_diarists(dated_notes_df: DataFrame) -> DataFrame:
    """Count daily active users, and estimate active users over the trailing 7 and 30 calendar days.

    Each day's HyperLogLog sketch is replicated to its 30 windows, which avoids exploding user-level rows.
    """
    sketches_df = (
        dated_notes_df.filter("date IS NOT NULL")
        .select("date", "user_id")
        .distinct()
        .groupBy("date")
        .agg(
            *exprs(
                "count(*) AS n_users",
                f"hll_sketch_agg(user_id, {SKETCH_REGISTER_BITS}) AS sketch",
            )
        )
    )
    return (
        sketches_df.selectExpr("*", "explode(sequence(0, 29)) AS age")
        .groupBy(*exprs("date_add(date, age) AS date"))
        .agg(
            *exprs(
                "max(if(age = 0, n_users, NULL)) AS users_1d",
                "hll_sketch_estimate(hll_union_agg(if(age < 7, sketch, NULL), true)) AS users_7d",
                "hll_sketch_estimate(hll_union_agg(sketch)) AS users_30d",
            )
        )
        .filter("users_1d IS NOT NULL")
    )


def _with_centred_ranks(pair_counts_df: DataFrame) -> DataFrame:
    """Add mean-centred ``amount_rank`` and ``wellbeing_rank`` columns, using the average rank for ties."""
    columns = ("amount", "wellbeing")
    unpivot_sql = explode_records(
        {"side": quote(col), "scale": f"metric || ' {col}'", "value": col}
        for col in columns
    )
    rank_exprs = (
        f"max(if(side = '{col}', n_below + (n_equal - n_total) / 2, NULL)) AS {col}_rank"
        for col in columns
    )
    rank_counts_df = with_rank_counts(
        pair_counts_df.selectExpr("*", unpivot_sql), "scale", "value", weight="n"
    )
    return rank_counts_df.groupBy(*pair_counts_df.columns).agg(*exprs(*rank_exprs))


def _weighted_correlation(x: str, y: str) -> str:
    """Build the SQL aggregate correlating two centred values, weighted by ``n``; null if either is constant."""
    denominator = f"sqrt(sum(n * {x} * {x})) * sqrt(sum(n * {y} * {y}))"
    return f"if(min({x}) < max({x}) AND min({y}) < max({y}), try_divide(sum(n * {x} * {y}), {denominator}), NULL)"

"""Weekly forecasts for many time series at once, each backtested on the last weeks of the period.

Weeks are indexed by step: step 0 is the first forecast week, and only negative steps are used for training.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import DataFrame

from tillbook.common.frames import densify_groups
from tillbook.common.scratch import materialize
from tillbook.functions import dates
from tillbook.functions.columns import named_exprs
from tillbook.functions.lists import list_sum
from tillbook.models.outcome import ModelResult
from tillbook.operators.trends import count_weekly_net_orders
from tillbook.period import DEFAULT_PERIOD, Period

# A store's level is the interquartile mean of this many recent weeks.
LEVEL_WEEKS = 12
# Candidate weekly decay factors for exponential smoothing of SKU demand. Ties go to the first listed.
DECAYS = (0.85, 0.7, 0.9, 0.95, 0.98)
# Prior weight, in order lines, for shrinking a SKU's units per line toward the store average.
PRIOR_LINES = 50


def forecast_store_orders(
    orders: DataFrame, period: Period = DEFAULT_PERIOD, weeks: int = 8
) -> ModelResult:
    """Forecast each store's net orders with a linear trend that is robust to flash sales and holiday peaks.

    The slope is the median weekly change at a lag of half the history (Theil, 1950). The metrics are
    the total absolute errors of the forecast and of two naive baselines.
    """
    origin, history_weeks = _train_test_split(period, weeks)
    lag = history_weeks // 2
    trim_count = LEVEL_WEEKS // 4
    series = count_weekly_net_orders(orders).select(
        "store",
        *named_exprs(step=_week_offset_expr(origin), value="net_orders", occurs="1"),
    )
    detrended = (
        "sort_array(transform(recent, point -> point.value - slope * point.step))"
    )
    trimmed = f"slice({detrended}, {trim_count + 1}, {LEVEL_WEEKS - 2 * trim_count})"
    fitted = (
        densify_groups(
            series, ["store"], "step", f"sequence({-history_weeks}, {weeks - 1})"
        )
        .select(
            "*",
            *named_exprs(
                change=f"value - lag(value, {lag}) OVER (PARTITION BY store ORDER BY step)"
            ),
        )
        .groupBy("store")
        .agg(
            *named_exprs(
                first_step="min(step) FILTER (WHERE occurs = 1)",
                slope=f"median(change / {lag}) FILTER (WHERE step < 0)",
                recent=f"collect_list(struct(step, value)) FILTER (WHERE step BETWEEN {-LEVEL_WEEKS} AND -1)",
                actuals=_values_array_expr(0, weeks),
                last_week=_value_at_step_expr(-1),
                mean_of_eight="avg(value) FILTER (WHERE step BETWEEN -8 AND -1)",
            )
        )
        .filter("first_step < 0")
        .select(
            "*",
            *named_exprs(
                level=f"{list_sum(trimmed, sql_type='DOUBLE')} / {LEVEL_WEEKS - 2 * trim_count}"
            ),
        )
    )
    forecasts = _expand_weekly_forecast(
        materialize(fitted), origin, "greatest(level + slope * step, 0)"
    )
    errors = _sum_errors(
        forecasts,
        {
            name: f"abs(actual - {name})"
            for name in ("forecast", "last_week", "mean_of_eight")
        },
    )
    return ModelResult(
        forecasts.selectExpr(
            "store", "week", "actual AS actual_orders", "forecast AS forecast_orders"
        ),
        errors,
    )


def forecast_sku_demand(
    lines: DataFrame, period: Period = DEFAULT_PERIOD, weeks: int = 4
) -> ModelResult:
    """Forecast each SKU's net units as its order rate times its net units per order line.

    This decomposition suits intermittent demand (Croston, 1972) and stops one bulk order from dominating
    the level. The rate is exponentially smoothed. Weeks without sales add nothing to that weighted sum, so
    one aggregation over the weeks with sales fits every series at every candidate decay. The decay with
    the lowest validation error on the last weeks of the training data is used. The metrics are the total
    squared errors of the forecast and of two naive baselines.
    """
    origin, history_weeks = _train_test_split(period, weeks)
    series = materialize(
        lines.filter("sku <> ''")
        .groupBy("store", "sku", *named_exprs(step=_week_offset_expr(origin)))
        .agg(*named_exprs(value="sum(net_quantity)", line_count="count(*)"))
        .groupBy("store", "sku")
        .agg(
            *named_exprs(
                past_lines="sum(if(step < 0, line_count, 0))",
                past_units="sum(if(step < 0, value, 0))",
                trial_rates=_smoothed_rates_expr(-weeks, history_weeks - weeks),
                trial_actuals=_values_array_expr(-weeks, weeks),
                rates=_smoothed_rates_expr(0, history_weeks),
                actuals=_values_array_expr(0, weeks),
                last_week=_value_at_step_expr(-1),
                zero="0",
            )
        )
        .filter("past_lines > 0")
    )
    store_priors = series.groupBy("store").agg(
        *named_exprs(usual_size="sum(past_units) / sum(past_lines)")
    )
    line_size = (
        f"(past_units + {PRIOR_LINES} * usual_size) / (past_lines + {PRIOR_LINES})"
    )
    fitted = series.join(materialize(store_priors), "store").select(
        "*", *named_exprs(line_size=line_size)
    )
    validation_df = fitted.selectExpr(
        "line_size", "trial_rates", "explode(trial_actuals) AS actual"
    )
    error_exprs = {
        str(decay): f"power(actual - line_size * trial_rates[{index}], 2)"
        for index, decay in enumerate(DECAYS)
    }
    validation_errors = list(_sum_errors(validation_df, error_exprs).values())
    best_index = validation_errors.index(min(validation_errors))
    forecasts = _expand_weekly_forecast(
        fitted, origin, f"line_size * rates[{best_index}]"
    )
    errors = _sum_errors(
        forecasts,
        {
            name: f"power(actual - {name}, 2)"
            for name in ("forecast", "last_week", "zero")
        },
    )
    output_df = forecasts.selectExpr(
        "store", "sku", "week", "actual AS actual_units", "forecast AS forecast_units"
    )
    return ModelResult(output_df, {"decay": DECAYS[best_index], **errors})


def _train_test_split(period: Period, weeks: int) -> tuple[date, int]:
    """Return the first forecast week and the number of training weeks before it."""
    origin = period.last_week - timedelta(weeks=weeks - 1)
    history_weeks = (origin - period.first_week).days // 7
    required_weeks = max(LEVEL_WEEKS, weeks + 1)
    if history_weeks < required_weeks:
        raise ValueError(
            f"forecasting {weeks} weeks takes {required_weeks} earlier ones, and the period has {history_weeks}"
        )
    return origin, history_weeks


def _week_offset_expr(origin: date) -> str:
    return dates.weeks_between(dates.date_literal(origin), "week")


def _value_at_step_expr(step: int) -> str:
    return f"sum(if(step = {step}, value, 0))"


def _values_array_expr(first_step: int, weeks: int) -> str:
    return f"array({', '.join(map(_value_at_step_expr, range(first_step, first_step + weeks)))})"


def _smoothed_rates_expr(before_step: int, history_weeks: int) -> str:
    """Build a SQL array of smoothed lines per week, one per decay, over the ``history_weeks`` before a step.

    Rates are rounded so that reruns give the same result.
    """
    rate_exprs = (
        f"round(sum(if(step < {before_step}, line_count * power({decay}D, {before_step} - 1 - step), 0))"
        f" * {(1 - decay) / (1 - decay**history_weeks)}D, 6)"
        for decay in DECAYS
    )
    return f"array({', '.join(rate_exprs)})"


def _expand_weekly_forecast(
    fitted: DataFrame, origin: date, forecast_expr: str
) -> DataFrame:
    steps = fitted.selectExpr("*", "posexplode(actuals) AS (step, actual)")
    return steps.select(
        "*",
        *named_exprs(
            week=f"date_add({dates.date_literal(origin)}, 7 * step)",
            forecast=forecast_expr,
        ),
    )


def _sum_errors(df: DataFrame, error_exprs: Mapping[str, str]) -> dict[str, float]:
    agg_exprs = {
        f"{name}_error": f"round(coalesce(sum(double({expr})), 0), 4)"
        for name, expr in error_exprs.items()
    }
    return df.agg(*named_exprs(**agg_exprs)).first().asDict()

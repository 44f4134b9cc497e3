"""Forecast daily log counts per contract, for capacity planning and detecting stalled feeds."""

from pyspark.sql import DataFrame

from chainlog.functions import clock
from chainlog.operators.groups import derive_columns, aggregate_by_key
from chainlog.workspace import materialize_measured

WEEK_DAYS = 7
HALF_LIFE_DAYS = 10

# Prior strength: the log count at which a contract's weekly seasonality has the same weight as the chain's.
_SEASONALITY_PRIOR_LOGS = 200


def backtest(events: DataFrame) -> DataFrame:
    """Hold out the last week, forecast it from earlier days, and return predicted and actual counts."""
    contract_days = events.selectExpr(
        "lower(contract_address) AS contract_address",
        f"{clock.block_day()} AS block_day",
    )
    daily_counts = aggregate_by_key(
        contract_days, contract_days.columns, logs="count(*)"
    )
    daily_counts, metrics = materialize_measured(
        daily_counts, end="coalesce(max(block_day), 0)"
    )
    cutoff_day = metrics["end"] - WEEK_DAYS
    predicted = forecast_week(
        daily_counts.where(f"block_day <= {cutoff_day}"), cutoff_day
    )
    joined = predicted.join(
        daily_counts.where(f"block_day > {cutoff_day}"), contract_days.columns, "left"
    )
    return joined.selectExpr(
        *contract_days.columns, "coalesce(logs, 0) AS actual_events", "predicted_events"
    )


def forecast_week(daily_counts: DataFrame, last_day: int) -> DataFrame:
    """Forecast the next seven days from ``logs`` per ``contract_address`` and ``block_day`` up to ``last_day``.

    The forecast is the contract's level times a weekday seasonal factor. Weights decay exponentially with age,
    and the highest daily count is capped at the second highest so a one-off airdrop does not inflate the forecast.
    The factor shrinks to the chain-wide value at low volume and approaches the contract's own at high volume.
    """
    window = "PARTITION BY contract_address ORDER BY logs DESC ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    weighted_counts = derive_columns(
        daily_counts,
        weighted_logs=f"least(logs, coalesce(nth_value(logs, 2) OVER ({window}), 1)) * {_decay_weight_sql(last_day)}",
        ahead=_days_ahead_sql(last_day),
    )
    day_weights, seasonality = _compute_weekday_seasonality(weighted_counts, last_day)
    exposure = (
        sum(
            weight * factor
            for weight, factor in zip(day_weights, seasonality, strict=True)
        )
        or 1.0
    )
    weekday_sums = ", ".join(
        f"sum(if(ahead = {day_offset}, weighted_logs, 0))"
        for day_offset in range(WEEK_DAYS)
    )
    contract_stats = aggregate_by_key(
        weighted_counts,
        ["contract_address"],
        level=f"sum(weighted_logs) / {exposure}D",
        weekdays=f"array({weekday_sums})",
    )
    observed = (
        f"seen + {_SEASONALITY_PRIOR_LOGS} * {_double_array_sql(seasonality)}[ahead]"
    )
    expected = (
        f"level * {_double_array_sql(day_weights)}[ahead] + {_SEASONALITY_PRIOR_LOGS}"
    )
    return contract_stats.selectExpr(
        "contract_address", "level", "posexplode(weekdays) AS (ahead, seen)"
    ).selectExpr(
        "contract_address",
        f"{last_day + 1}L + ahead AS block_day",
        f"level * ({observed}) / ({expected}) AS predicted_events",
    )


def _compute_weekday_seasonality(
    weighted_counts: DataFrame, last_day: int
) -> tuple[list[float], list[float]]:
    """Return each weekday's total weight over observed days and its seasonal factor relative to the average day."""
    daily_totals = aggregate_by_key(
        weighted_counts, ["ahead", "block_day"], logs="sum(weighted_logs)"
    )
    weekdays = aggregate_by_key(
        daily_totals,
        ["ahead"],
        weight=f"sum({_decay_weight_sql(last_day)})",
        logs="sum(logs)",
    ).collect()
    weights = [0.0] * WEEK_DAYS
    seasonality = [1.0] * WEEK_DAYS
    for weekday in weekdays:
        if weekday.weight:
            average = sum(row.logs for row in weekdays) / sum(
                row.weight for row in weekdays
            )
            weights[weekday.ahead], seasonality[weekday.ahead] = (
                weekday.weight,
                weekday.logs / weekday.weight / average,
            )
    return weights, seasonality


def _decay_weight_sql(last_day: int) -> str:
    return f"pow(0.5, ({last_day} - block_day) / {HALF_LIFE_DAYS})"


def _days_ahead_sql(last_day: int) -> str:
    """Return SQL for the 0-based offset of ``block_day``'s weekday within the forecast week."""
    return f"CAST(pmod(block_day - {last_day + 1}, {WEEK_DAYS}) AS INT)"


def _double_array_sql(values: list[float]) -> str:
    return f"array({', '.join(f'{value}D' for value in values)})"

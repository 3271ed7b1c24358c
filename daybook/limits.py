"""Configurable thresholds for streaks, the sleep deficit and the insight rules."""

import math
from dataclasses import asdict, dataclass, fields


@dataclass(frozen=True)
class Limits:
    """Thresholds that apply to all users. The field names are also the names of personal goals."""

    exercise_min: float = 20
    streak_days: float = 3
    sleep_hours: float = 7
    coffee_cups: float = 1
    short_sleep_hours: float = 6
    low_water_ml: float = 1500
    steps: float = 7000
    weekly_exercise_min: float = 150
    water_ml: float = 1800

    # Sensitivity of the warnings and the sleep tip. Personal goals cannot override these.
    short_sleep_pairs: float = 1
    low_step_ratio: float = 0.8
    low_step_days: float = 2
    coffee_spike_cups: float = 1
    coffee_spike_days: float = 1
    low_water_days: float = 3
    sleep_deficit_hours: float = 0

    def __post_init__(self) -> None:
        for name, value in asdict(self).items():
            if not (math.isfinite(value) and value >= 0):
                raise ValueError(
                    f"limit {name} must be finite and not negative, got {value}"
                )

    def sql(self, name: str) -> str:
        """Return the SQL expression for the named limit."""
        return f"{float(getattr(self, name))!r}D"

    def personal(self) -> "PersonalLimits":
        """Return limits that use personal goals and fall back to these values."""
        return PersonalLimits(**asdict(self))


class PersonalLimits(Limits):
    """Limits read from each row's ``goal_<name>`` columns, falling back to the global value when null."""

    def sql(self, name: str) -> str:
        default_sql = super().sql(name)
        return (
            f"coalesce(goal_{name}, {default_sql})"
            if name in GOAL_NAMES
            else default_sql
        )


DEFAULT_LIMITS = Limits()
LIMIT_NAMES = tuple(field.name for field in fields(Limits))
DAILY_GOAL_NAMES = ("sleep_hours", "steps", "water_ml", "exercise_min", "coffee_cups")
GOAL_NAMES = (
    *DAILY_GOAL_NAMES,
    "weekly_exercise_min",
    "streak_days",
    "short_sleep_hours",
    "low_water_ml",
)

"""Panel key specification and default dimensions of forecasting samples."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import add_months, date_add

LOOKBACK = 8
HORIZON = 5
SEED = 42

_DAYS_PER_UNIT = {"day": 1, "week": 7}
_MONTHS_PER_UNIT = {"month": 1, "quarter": 3, "year": 12}


@dataclass(frozen=True)
class PanelSpec:
    """Defines the key columns of a table with one row per entity and period.

    Series length is bounded by the number of periods, regardless of raw row count, so partitioning a
    window by entity is safe. ``attrs`` are descriptive entity columns that are passed through.
    The period is numeric, or a date if ``unit`` is day, week, month, quarter or year.
    """

    entity: tuple[str, ...]
    period: str
    attrs: tuple[str, ...] = ()
    unit: str | None = None

    def __post_init__(self) -> None:
        if self.unit not in (None, *_DAYS_PER_UNIT, *_MONTHS_PER_UNIT):
            raise ValueError(
                f"unit must be one of {', '.join([*_DAYS_PER_UNIT, *_MONTHS_PER_UNIT])}, not {self.unit!r}"
            )

    @property
    def keys(self) -> list[str]:
        return [*self.entity, self.period]

    @property
    def series(self) -> WindowSpec:
        """Window partitioned by entity and ordered by ascending period."""
        return Window.partitionBy(*self.entity).orderBy(self.period)

    def ahead(self, period: Column, steps: Column) -> Column:
        """Return ``period`` shifted forward by ``steps`` periods."""
        if self.unit in _MONTHS_PER_UNIT:
            return add_months(period, steps * _MONTHS_PER_UNIT[self.unit])
        return (
            date_add(period, steps * _DAYS_PER_UNIT[self.unit])
            if self.unit
            else period + steps
        )

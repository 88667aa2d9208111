"""Shared job configuration: fleets, cleaning limits and date ranges."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cabcarbon.schemas import (
    OPTIONAL_COLUMNS,
    TRIP_SCHEMA,
    TRIP_COLUMNS,
    TRIP_TIME_COLUMNS,
    schema,
)


@dataclass(frozen=True)
class Fleet:
    """A taxi fleet's source column naming and vehicle type."""

    name: str
    timestamp_prefix: str
    vehicle_type: str
    optional_columns: tuple[str, ...] = OPTIONAL_COLUMNS

    @property
    def file_columns(self) -> dict[str, str]:
        """Mapping of standard to source column names, for the columns this fleet records."""
        return {
            name: self.timestamp_prefix + name if name in TRIP_TIME_COLUMNS else name
            for name in TRIP_COLUMNS
            if name not in OPTIONAL_COLUMNS or name in self.optional_columns
        }

    @property
    def file_schema(self) -> StructType:
        """The expected schema of the fleet's monthly files."""
        return schema(
            **{
                source_name: TRIP_SCHEMA[name].dataType
                for name, source_name in self.file_columns.items()
            }
        )


@dataclass(frozen=True)
class Limits:
    """Inclusive upper bounds on trip distance and duration, applied during cleaning."""

    max_miles: float = 100.0
    max_seconds: int = 86_400


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"The range ends on {self.last}, before it starts on {self.first}"
            )

    @property
    def days(self) -> int:
        """The number of days in the range."""
        return (self.last - self.first).days + 1

    @property
    def months(self) -> int:
        """The number of calendar months that overlap the range."""
        return (
            (self.last.year - self.first.year) * 12
            + self.last.month
            - self.first.month
            + 1
        )

    def contains(self, column: str) -> Column:
        """Return a predicate that checks whether a date or TIMESTAMP_NTZ column is in the range."""
        return (
            F.col(column)
            .cast("date")
            .between(self.first.isoformat(), self.last.isoformat())
        )


YELLOW = Fleet("yellow", "tpep_", "yellow_taxi", ("airport_fee",))
GREEN = Fleet("green", "lpep_", "green_taxi", ("ehail_fee", "trip_type"))
FLEETS = (YELLOW, GREEN)
LIMITS = Limits()
YEARS = range(2015, 2025)
REPORTING_PERIOD = DateRange(date(YEARS[0], 1, 1), date(YEARS[-1], 12, 31))


@dataclass(frozen=True)
class Scope:
    """Trip filters for a report: fleets, cleaning limits and an optional pickup date range."""

    fleets: tuple[Fleet, ...] = FLEETS
    limits: Limits = LIMITS
    period: DateRange | None = None


DEFAULT_SCOPE = Scope()

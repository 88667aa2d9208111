"""Carbon accounting for taxi fleets on Apache Spark."""

from cabcarbon.settings import FLEETS, GREEN, YELLOW, DateRange, Fleet, Limits
from cabcarbon.sources.dataset import Dataset
from cabcarbon.sources.warehouse import Warehouse

__all__ = [
    "FLEETS",
    "GREEN",
    "YELLOW",
    "Dataset",
    "DateRange",
    "Fleet",
    "Limits",
    "Warehouse",
]

"""Emission factors and the per-answer footprint formulas.

All amounts are pounds of CO2 a year.  The formulas keep the floating-point
order of the questionnaire so that results match to the last bit (a car at
the default mileage gives exactly 10372.18).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Home energy, pounds of CO2 per person and year.
HOME_FACTORS = {"natural gas": 3070.86, "electricity": 5455.25, "fuel oil": 4848.18, "propane": 2243.45}
# Transport, pounds of CO2 per mile.
TRANSPORT_FACTORS = {"car": 0.91, "bus": 0.6, "train": 0.35}
# Recycling credit, pounds a year, in the order the credits are added.
RECYCLING_CREDITS = (("metal", -89.38), ("plastic", -35.56), ("glass", -25.38), ("paper", -140.6))
# Average car miles a year, used when the answer is 0.
DEFAULT_CAR_MILES = 11398.0
# Miles of one transit round trip (3.73 each way) and weeks in a year.
ROUND_TRIP_MILES = 3.73 * 2
WEEKS_PER_YEAR = 52
# Yearly waste emissions of one person before recycling credits.
WASTE_BASELINE = 691.5

NO_RECYCLING = "baseline waste emissions for one person with no recycling"
RECYCLING_PREFIX = "baseline waste minus emissions saved from materials recycled: "


@dataclass(frozen=True)
class EmissionFactors:
    """The factor tables; callers may replace any of them."""

    home: dict = field(default_factory=lambda: dict(HOME_FACTORS))
    transport: dict = field(default_factory=lambda: dict(TRANSPORT_FACTORS))
    recycling: tuple = RECYCLING_CREDITS

    def as_dataframe(self, spark: SparkSession) -> DataFrame:
        """The factors as a ``(category, item, factor)`` dimension table."""
        rows = [("home", k, float(v)) for k, v in self.home.items()]
        rows += [("transport", k, float(v)) for k, v in self.transport.items()]
        rows += [("recycling", k, float(v)) for k, v in self.recycling]
        return spark.createDataFrame(rows, "category string, item string, factor double")


def _lookup(mapping: dict, key: Column) -> Column:
    m = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(float(v)))])
    return F.try_element_at(m, key)


def home_emissions(energy: Column, factors: EmissionFactors = EmissionFactors()) -> Column:
    """Factor of the (lower-cased) energy type; 0.0 for null or unknown types."""
    return F.coalesce(_lookup(factors.home, energy), F.lit(0.0))


def yearly_miles(mode: Column, amount: Column) -> Column:
    """Miles a year: the amount for a car, 0 meaning the average; weekly round trips over a year for
    bus and train; null for other modes."""
    car_miles = F.when(amount == 0, F.lit(DEFAULT_CAR_MILES)).otherwise(amount)
    transit_miles = (amount * F.lit(ROUND_TRIP_MILES)) * F.lit(WEEKS_PER_YEAR)
    return F.when(mode == "car", car_miles).when(mode.isin("bus", "train"), transit_miles)


def transport_emissions(mode: Column, amount: Column, factors: EmissionFactors = EmissionFactors()) -> Column:
    """Yearly miles times the mode's factor; other modes 0.0; null amount null."""
    return (
        F.when(amount.isNull(), F.lit(None).cast("double"))
        .when(mode.isin("car", "bus", "train"), yearly_miles(mode, amount) * _lookup(factors.transport, mode))
        .otherwise(F.lit(0.0))
    )


def recycling_credit(recycled: Column, factors: EmissionFactors = EmissionFactors()) -> Column:
    """Credit of each material named anywhere in the answer, once each, added
    in factor order; an answer of exactly 'none' earns nothing."""
    materials = F.array(*[F.struct(F.lit(k).alias("item"), F.lit(float(v)).alias("credit"))
                          for k, v in factors.recycling])
    named = F.filter(materials, lambda m: F.contains(recycled, m["item"]))
    total = F.aggregate(named, F.lit(0.0), lambda acc, m: acc + m["credit"])
    return F.when(recycled.isNull(), F.lit(None)).when(recycled == "none", F.lit(0.0)).otherwise(total)


def waste_emissions(credit: Column) -> Column:
    return F.lit(WASTE_BASELINE) + credit


def waste_selection(recycled: Column) -> Column:
    return F.when(recycled == "none", F.lit(NO_RECYCLING)).otherwise(
        F.concat(F.lit(RECYCLING_PREFIX), recycled)
    )

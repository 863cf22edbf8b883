"""Derived measures and labels for the agricultural and environmental data."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    concat,
    format_string,
    isnotnull,
    lit,
    regexp_replace,
    try_divide,
    when,
)

from safralake.domain import AVAILABLE, NOT_CAPTURED, STATE_REGIONS
from safralake.functions.columns import ColumnOrName, as_column, map_values
from safralake.functions.text import regexp_extract_or_null


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``total``; null if the total is 0."""
    return try_divide(part, total) * 100


def percent_of_positive(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``total``; null unless the total is positive."""
    return when(as_column(total) > 0, percent(part, total))


def percent_change(value: ColumnOrName, base: ColumnOrName) -> Column:
    """Return the percentage change from ``base`` to ``value``; null if the base is 0."""
    return percent(as_column(value) - as_column(base), base)


def round_float_error(value: ColumnOrName) -> Column:
    """Round to nine decimals so that floating-point error does not affect threshold checks."""
    return F.round(value, 9)


def state_to_region(state: ColumnOrName) -> Column:
    """Map a two-letter state code to its region; null for an unknown code."""
    return map_values(state, STATE_REGIONS)


def area_indicators(
    planted_area: ColumnOrName, harvested_area: ColumnOrName
) -> dict[str, Column]:
    """Return the unharvested area in hectares and the percentage of planted area harvested."""
    return {
        "area_nao_colhida_ha": as_column(planted_area) - as_column(harvested_area),
        "aproveitamento_area_pct": percent_of_positive(harvested_area, planted_area),
    }


def compute_yield_deviation(
    tonnes: ColumnOrName, harvested_area: ColumnOrName, reported_yield: ColumnOrName
) -> tuple[Column, Column]:
    """Return the implied yield in kg/ha and its absolute % deviation from the reported yield."""
    implied_yield = try_divide(as_column(tonnes) * 1000, harvested_area)
    return implied_yield, percent(
        F.abs(implied_yield - as_column(reported_yield)), reported_yield
    )


def has_production(tonnes: ColumnOrName) -> Column:
    """Return 1 if production was reported, even as zero, and 0 otherwise."""
    return isnotnull(tonnes).cast("int")


def availability_status(value: ColumnOrName) -> Column:
    """Label non-null values as available and nulls as not captured."""
    return when(isnotnull(value), AVAILABLE).otherwise(NOT_CAPTURED)


def classify_change(change_pct: ColumnOrName, band: float = 1.0) -> Column:
    """Classify a change as an increase, a decrease or stable (within +/- ``band`` %, inclusive)."""
    change = round_float_error(change_pct)
    return (
        when(F.abs(change) <= band, "estavel")
        .when(change > 0, "aumento")
        .when(change < 0, "reducao")
        .otherwise("nao_calculavel")
    )


def flag_to_int(flag: ColumnOrName) -> Column:
    """Map ``sim`` to 1, ``nao`` to 0 and anything else to null."""
    flag = as_column(flag)
    return when(flag == "sim", 1).when(flag == "nao", 0)


def geo_quality_status(
    declared_state: ColumnOrName, mapped_state: ColumnOrName
) -> Column:
    """Return ``ok`` if a station's declared and mapped states match, else ``uf_divergente``."""
    return when(as_column(declared_state) == as_column(mapped_state), "ok").otherwise(
        "uf_divergente"
    )


def split_gas_label(gas: ColumnOrName) -> tuple[Column, Column]:
    """Metric and unit: ``CO2e (t) GTP-AR2`` gives GTP and tCO2e, ``N2O (t)`` gives N2O and t."""
    gas = as_column(gas)
    co2e_metric = regexp_extract_or_null(gas, r"^CO2e \(t\) (GWP|GTP)")
    in_tonnes = gas.endswith(" (t)")
    metric = coalesce(
        co2e_metric, when(in_tonnes, regexp_replace(gas, r" \(t\)\z", ""))
    )
    return metric, when(co2e_metric.isNotNull(), "tCO2e").when(in_tonnes, "t")


def hectares_to_km2(hectares: ColumnOrName) -> Column:
    """Convert hectares to square kilometres."""
    return as_column(hectares) / 100


def _format_number_label(
    value: Column, decimals: int, unit: str, plus_sign: str = ""
) -> Column:
    """Format a number, rounding half to even. Negatives keep their sign even if rounded to zero."""
    digits = format_string(
        f"%.{decimals}f", bround(F.abs(value.cast("double")), decimals)
    )
    return concat(when(value < 0, "-").when(value >= 0, plus_sign), digits, lit(unit))


def format_percent(
    value: ColumnOrName, decimals: int = 1, signed: bool = False
) -> Column:
    """Format a percentage as a chart label, such as ``81.6%`` or, if ``signed``, ``+19.3%``."""
    return _format_number_label(as_column(value), decimals, "%", "+" if signed else "")


def format_millions(value: ColumnOrName, decimals: int = 2) -> Column:
    """Format a value in millions as a chart label, such as ``8.49M``."""
    return _format_number_label(as_column(value) / 1e6, decimals, "M")

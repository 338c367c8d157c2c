"""Quantities derived from air temperature and humidity."""

from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, try_divide, when

from rainspark.functions.values import ColumnOrName, finite_or_null

ZERO_CELSIUS = 273.15
MIN_PRECIPITABLE_WATER_CM = 0.1


def precipitable_water(air_temp_c: ColumnOrName, rh_percent: ColumnOrName) -> Column:
    """Estimate precipitable water (cm) from air temperature (Celsius) and relative humidity (%).

    Follows Gueymard (1994), Solar Energy 53(1): water vapor scale height times surface vapor
    density. Returns null if an input is missing or the temperature is at or below absolute zero.
    """
    kelvin = finite_or_null(air_temp_c) + ZERO_CELSIUS
    temp_ratio = kelvin / ZERO_CELSIUS
    inv_temp = try_divide(lit(100.0), kelvin)
    scale_height_km = (
        0.4976
        + 1.5265 * temp_ratio
        + exp(13.6897 * temp_ratio - 14.9188 * temp_ratio**3)
    )
    saturation_pressure = exp(
        22.330 - 49.140 * inv_temp - 10.922 * inv_temp**2 - 0.39015 * kelvin / 100
    )
    vapor_density = try_divide(
        216.7 * (finite_or_null(rh_percent) / 100) * saturation_pressure, kelvin
    )
    water_cm = finite_or_null(when(kelvin > 0, 0.1 * scale_height_km * vapor_density))
    return when(
        water_cm < MIN_PRECIPITABLE_WATER_CM, MIN_PRECIPITABLE_WATER_CM
    ).otherwise(water_cm)

"""The logarithmic energy scale that a sensor uses to bin detected raindrops."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import floor, log

from rainspark.functions.values import ColumnOrName, column, finite_or_null
from rainspark.schemas import BIN_COUNTS

# Firmware scale constants: the minimum energy of a counted drop, the gain applied above that
# threshold, and the growth factor between consecutive bins.
ENERGY_THRESHOLD = 0.6
ENERGY_GAIN = 0.6
BIN_GROWTH = 1.13


def bin_to_energy[Number: (float, Column)](
    position: Number, threshold: float = ENERGY_THRESHOLD
) -> Number:
    """Convert a position on the bin scale to energy; bin `i` starts at position `i`."""
    return (BIN_GROWTH**position - 1) / ENERGY_GAIN + threshold


def energy_to_bin(energy: ColumnOrName, threshold: float = ENERGY_THRESHOLD) -> Column:
    """Convert energy to a bin index, not clamped to the sensor's range; null below the scale."""
    position = log(1 + ENERGY_GAIN * (column(energy) - threshold)) / math.log(
        BIN_GROWTH
    )
    return floor(finite_or_null(position)).cast("int")


BIN_LOWER_ENERGIES = tuple(bin_to_energy(i) for i in range(BIN_COUNTS["dsd"]))
BIN_MIDPOINT_ENERGIES = tuple(bin_to_energy(i + 0.5) for i in range(BIN_COUNTS["dsd"]))

"""Column helpers for missing values, safe arithmetic and device IDs."""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, nanvl, substring, try_divide, when

ColumnOrName = Column | str

DEVICE_TYPE_LENGTH = 4
# Java parses "5f", "1d" and "0x1p3" as numbers, but in a sensor export they are malformed values.
_JAVA_ONLY_NUMBER_PATTERN = r"[0-9.][dDfF]|0[xX]"


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a column name for use in a SQL string."""
    return "`" + name.replace("`", "``") + "`"


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < math.inf, column(value))


def all_finite(column_names: Iterable[str]) -> Column:
    """Check whether all the given columns are finite. The result is never null."""
    return expr(
        " and ".join(
            f"(abs({quoted(name)}) < double('inf')) is true" for name in column_names
        )
    )


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide, returning null when the denominator is 0 or the result overflows."""
    return finite_or_null(try_divide(numerator, denominator))


def parse_number(text: ColumnOrName) -> Column:
    """Parse a string as a double. `inf` becomes infinity; `NaN` and malformed input become null."""
    text = column(text)
    return when(
        ~text.rlike(_JAVA_ONLY_NUMBER_PATTERN),
        nanvl(text.try_cast("double"), lit(None)),
    )


def device_type(device: ColumnOrName = "device") -> Column:
    """Extract the hardware type from the device ID prefix."""
    return substring(device, 1, DEVICE_TYPE_LENGTH)

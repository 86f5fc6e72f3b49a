"""Column expressions for numeric values that may be missing, invalid or stored as strings."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, isnan, lit, when
from pyspark.sql.types import DataType, DoubleType, FloatType

FLOATING_TYPES = (FloatType, DoubleType)


def finite(number: Column) -> Column:
    """Cast ``number`` to double, replacing NaN and infinite values with null."""
    value = number.cast("double")
    # Spark orders NaN above infinity, so one comparison rules out both.
    return when(F.abs(value) < float("inf"), value)


def is_missing(value: Column, data_type: DataType) -> Column:
    """Check whether a value is null or, for floating-point types only, NaN. The result is never null."""
    if isinstance(data_type, FLOATING_TYPES):
        return value.isNull() | isnan(value)
    return value.isNull()


def parse_integer(text: Column, max_digits: int = 9) -> Column:
    """Parse up to ``max_digits`` ASCII digits, optionally padded with spaces. Any other value becomes null."""
    return when(text.rlike(rf"\A *[0-9]{{1,{max_digits}}} *\z"), text.cast("int"))


def exact_fraction_of(count: Column, fraction: float) -> Column:
    """Multiply ``count`` by ``fraction`` in decimal arithmetic to avoid floating-point rounding errors."""
    return count * lit(Decimal(str(fraction)))


def nearly_equal(left: Column, right: Column, rel_tol: float) -> Column:
    """Check whether two numbers agree within a relative tolerance or are both null. The result is never null."""
    is_close = F.abs(left - right) <= rel_tol * greatest(F.abs(left), F.abs(right))
    both_finite = finite(left).isNotNull() & finite(right).isNotNull()
    return left.eqNullSafe(right) | (both_finite & is_close)

"""Order statuses, signed amounts and monetary aggregates.

Amounts are summed as integer cents. This is as exact as summing decimals and much faster: Spark
accumulates a decimal sum in a BigDecimal, but a sum of cents in a 64-bit integer.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

from tallyhouse.tables import TOTAL_TYPE

# The two statuses that the shop sends. Comparisons require an exact match.
SHIPPED = "shipped"
REFUNDED = "refunded"


def is_refunded(status_col: str = "status") -> Column:
    """Check whether an order line is refunded. A null status returns false, not null."""
    return expr(f"{status_col} <=> '{REFUNDED}'")


def signed_amount() -> Column:
    """Return an order line's revenue contribution: its payment amount, negated if refunded."""
    return expr(f"if(status = '{REFUNDED}', -payment_amount, payment_amount)")


def to_cents(amount: Column | str = "payment_amount") -> Column:
    return ((col(amount) if isinstance(amount, str) else amount) * 100).cast("bigint")


def from_cents(cents: str) -> Column:
    """Convert a SQL expression in cents to the amount type used in reports, treating null as 0."""
    return expr(f"CAST(coalesce({cents}, 0) * 0.01 AS {TOTAL_TYPE})")


def total(cents: str = "cents", where: str | None = None) -> Column:
    """Sum cents into an amount, optionally filtered by ``where``. Never returns null."""
    return from_cents(f"sum(if({where}, {cents}, NULL))" if where else f"sum({cents})")

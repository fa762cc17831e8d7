"""Internal rate of return (IRR), solved in a single column expression to avoid a shuffle per iteration."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

DAYS_PER_YEAR = 365
MIN_RATE = -0.95
MAX_RATE = 10.0

# Enough iterations to narrow the rate interval to below 1e-14.
_BISECTION_ITERATIONS = 50


def bisect(func: Callable[[Column], Column], low: float, high: float) -> Column:
    """Find a root of ``func`` between the bounds. Returns null unless it has strictly opposite signs at the bounds.

    Bisection is slower than Newton's method, but it always converges, and always to the same root.
    """

    def make_bracket(lower: Column, upper: Column, lower_sign: Column) -> Column:
        return F.struct(
            lower.alias("lower"), upper.alias("upper"), lower_sign.alias("lower_sign")
        )

    def midpoint(bounds: Column) -> Column:
        return (bounds["lower"] + bounds["upper"]) / 2

    def halve_bracket(bounds: Column, _: Column) -> Column:
        mid, sign = midpoint(bounds), bounds["lower_sign"]
        upper_half = make_bracket(mid, bounds["upper"], sign)
        lower_half = make_bracket(bounds["lower"], mid, sign)
        return F.when(F.signum(func(mid)) == sign, upper_half).otherwise(lower_half)

    low_sign = F.signum(func(F.lit(low)))
    high_sign = F.signum(func(F.lit(high)))
    initial_bracket = make_bracket(F.lit(low), F.lit(high), low_sign)
    root = F.aggregate(
        F.sequence(F.lit(1), F.lit(_BISECTION_ITERATIONS)),
        initial_bracket,
        halve_bracket,
        midpoint,
    )
    return F.when(low_sign * high_sign < 0, root)


def internal_rate_of_return(cashflows: Column, closing_value: Column) -> Column:
    """Solve for the annual rate at which the cash flows, compounded to the closing date, offset the closing value.

    ``cashflows`` is an array of (days before the closing date, amount) structs. Investor payments are negative.
    """

    def net_future_value(rate: Column) -> Column:
        def add_compounded(acc: Column, cashflow: Column) -> Column:
            return acc + cashflow["amount"] * F.pow(
                1 + rate, cashflow["days"] / DAYS_PER_YEAR
            )

        return F.aggregate(cashflows, closing_value, add_compounded)

    return bisect(net_future_value, MIN_RATE, MAX_RATE)

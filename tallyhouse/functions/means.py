"""A mean that does not depend on the order of summation and can be merged from partial sums."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT_DECIMAL_TYPE = "decimal(38,9)"


def partial_mean_aggregates(value: str) -> list[Column]:
    """Return the partial aggregates ``value_count``, ``exact_sum`` and ``rough_mean`` used by ``rounded_mean``.

    Values are summed exactly as ``decimal(38,9)``. ``exact_sum`` overflows to null only if a value or the sum reaches
    1e29. The mean then falls back to double precision, so that one extreme outlier cannot fail a report.
    """
    decimal_value = f"try_cast({value} AS {EXACT_DECIMAL_TYPE})"
    return [
        F.expr(f"count({value}) AS value_count"),
        F.expr(
            f"if(max(abs({value})) < 1e29, try_sum({decimal_value}), NULL) AS exact_sum"
        ),
        F.expr(f"avg({value}) AS rough_mean"),
    ]


def rounded_mean() -> Column:
    """Merge rows of ``partial_mean_aggregates`` into a mean, rounded half up to two decimal places.

    The integer part and the hundredths are computed separately with exact arithmetic to avoid double rounding.
    """
    total = "try_sum(exact_sum)"
    count = "sum(value_count)"
    floored_total = f"floor(abs({total}), 0)"
    integer_part = f"cast(({floored_total} - {floored_total} % {count}) / {count} AS decimal(30,0))"
    hundredths = f"(abs({total}) % {count} * 200 + {count}) DIV (2 * {count})"
    exact_mean = (
        f"double(({integer_part} + ({hundredths}) * 0.01) * if({total} < 0, -1BD, 1BD))"
    )
    has_exact_sum = (
        f"{total} IS NOT NULL AND bool_and(exact_sum IS NOT NULL OR value_count = 0)"
    )
    return F.expr(
        f"if({has_exact_sum}, {exact_mean}, try_divide(sum(rough_mean * value_count), {count}))"
    )

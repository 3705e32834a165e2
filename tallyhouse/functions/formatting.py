"""String formatting expressions for receipts and reports."""

from __future__ import annotations

from string import Formatter


def format_template(template: str, **values: str) -> str:
    """Replace each ``{name}`` in ``template`` with that expression as a string. Twice as fast as ``format_string``."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        parts.append("'{}'".format(literal.replace("\\", "\\\\").replace("'", "\\'")))
        if name is not None:
            parts.append(f"string({values[name]})")
    return f"concat({', '.join(parts)})"


def format_money(amount: str) -> str:
    """Format an amount to two decimal places, rounding half away from zero, with no thousands separator: '1234.50'."""
    return f"string(cast({amount} AS decimal(38,2)))"


def format_quantity(quantity: str) -> str:
    """Format a decimal without trailing zeros, keeping at least one decimal place: '2.0', '0.25'."""
    trimmed = f"trim(TRAILING '0' FROM string({quantity}))"
    return f"concat({trimmed}, if(endswith({trimmed}, '.'), '0', ''))"

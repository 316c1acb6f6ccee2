"""SQL identifiers, SQL literals and column naming conventions."""

import re
from collections.abc import Iterable


def quote(name: str) -> str:
    """Quote ``name`` as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote_all(names: Iterable[str]) -> str:
    """Return a comma-separated list of quoted identifiers."""
    return ", ".join(map(quote, names))


def text_literal(text: str) -> str:
    """Return ``text`` as a SQL string literal. ``${`` is also escaped to prevent Spark variable substitution."""
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )


def double_literal(number: float) -> str:
    """Return a SQL literal that round-trips to exactly the same double."""
    return f"double('{float(number)!r}')"


def snake_case(name: str) -> str:
    """Convert camelCase to snake_case, e.g. ``totalRevenue`` to ``total_revenue`` and ``revYoY`` to ``rev_yoy``."""
    return re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", name.replace("YoY", "Yoy")).lower()


def level_to_percent(level: float) -> int:
    """Convert a quantile level to the integer percentage used as the key for stored trees."""
    return round(level * 100)


def quantile_column(level: float) -> str:
    """Return the forecast column name for ``level``, e.g. ``q5`` for 0.05."""
    return f"q{level_to_percent(level)}"


def quantile_columns(levels: Iterable[float]) -> list[str]:
    """Return the forecast column names for ``levels``, in ascending quantile order."""
    return [quantile_column(level) for level in sorted(levels)]


def median_column(levels: Iterable[float]) -> str:
    """Return the forecast column name for the level closest to the median."""
    return quantile_column(min(levels, key=lambda level: abs(level - 0.5)))

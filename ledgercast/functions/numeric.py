"""Numeric SQL expressions that always represent missing values as null, never as NaN or infinity."""

from ledgercast.functions.names import text_literal

# Providers and analysts use magnitudes above this as sentinel values, not real amounts.
MAX_AMOUNT = 1e300

DECIMAL_NUMBER_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)
DATE_PREFIX_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def finite_or_null(value: str) -> str:
    """Return ``value``, or null if it is NaN or infinite. Spark orders NaN above infinity, so one check covers both."""
    return f"IF(abs({value}) < double('inf'), {value}, NULL)"


def valid_amount_or_null(value: str) -> str:
    """Return ``value``, or null if it is NaN or its magnitude exceeds ``MAX_AMOUNT``."""
    return f"IF(abs({value}) <= {MAX_AMOUNT}D, {value}, NULL)"


def is_number(text: str) -> str:
    """Check whether ``text`` is a plain decimal number. A cast alone would also accept ``NaN``, ``inf`` and ``1d``."""
    return f"({text} RLIKE {text_literal(DECIMAL_NUMBER_PATTERN)})"


def parse_amount(text: str) -> str:
    """Parse ``text`` as an amount, returning null if it is malformed or out of range."""
    number = f"try_cast({text} AS DOUBLE)"
    return f"IF({is_number(text)} AND abs({number}) <= {MAX_AMOUNT}D, {number}, NULL)"


def parse_date(text: str) -> str:
    """Parse the ``YYYY-MM-DD`` prefix of ``text``, returning null if it is not a valid date."""
    return f"IF({text} RLIKE {text_literal(DATE_PREFIX_PATTERN)}, try_cast(left({text}, 10) AS DATE), NULL)"


def safe_divide(numerator: str, denominator: str) -> str:
    """Return the quotient, or null if the denominator is zero or the result overflows."""
    return finite_or_null(f"try_divide({numerator}, {denominator})")


def growth(current: str, previous: str) -> str:
    """Return the relative change from ``previous`` to ``current``. A negative denominator keeps its sign."""
    return finite_or_null(f"try_divide({current}, {previous}) - 1")


def signed_log(value: str) -> str:
    """Apply a sign-preserving ``log1p`` transform, which is defined for zero and negative values."""
    return f"(signum({value}) * log1p(abs({value})))"


def clip(value: str, low: str, high: str) -> str:
    """Clip ``value`` to ``[low, high]``. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return f"CASE WHEN {value} < {low} THEN {low} WHEN {value} > {high} THEN {high} ELSE {value} END"


def pinball_loss(level: str, error: str) -> str:
    """Return the pinball loss at quantile ``level``, where ``error`` is the actual value minus the forecast."""
    return f"greatest({level} * ({error}), ({level} - 1) * ({error}))"

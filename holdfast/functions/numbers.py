"""Numeric SQL expressions that give the same result with ANSI mode on or off."""

# Digits with an optional minus sign and an optional fractional part.
DECIMAL_PATTERN = "-?[0-9]+(?:[.][0-9]+)?"

# Added to log2 so that the result is positive for every double.
_EXPONENT_OFFSET = 1100


def whole(value: str) -> str:
    """Return SQL that rounds to a whole number, ties away from zero, avoiding the per-row BigDecimal of ``round``."""
    return f"(if(abs({value} - rint({value})) = 0.5D, {value} + sign({value}) / 2, rint({value})) + 0D)"


def divide_or_null(dividend: str, divisor: str) -> str:
    """Return SQL for a division that yields null if either operand is null or the divisor is 0."""
    return f"(try_divide({dividend}, {divisor}) + 0D)"


def divide_or_zero(dividend: str, divisor: str) -> str:
    """Return SQL for a division that yields 0 if either operand is null or the divisor is 0."""
    return f"coalesce({divide_or_null(dividend, divisor)}, 0D)"


def sigmoid(log_odds: str) -> str:
    """Return SQL that converts log-odds to a probability."""
    return f"(1 / (1 + exp(-({log_odds}))))"


def softplus(value: str) -> str:
    """Return SQL for ln(1 + exp(value)) that does not overflow for large values."""
    return f"(greatest({value}, 0D) + log1p(exp(-abs({value}))))"


def log_bucket_index(value: str, buckets_per_octave: int) -> str:
    """Return SQL for a value's log-scale bucket index, which is non-decreasing in the value.

    Doubles span about 2,100 octaves (powers of two) on each side of zero, with 2^52 values per octave. Both
    the bucket count and the number of distinct values per bucket are therefore bounded for any input.
    """
    magnitude_bucket = (
        f"floor((log2(abs({value})) + {_EXPONENT_OFFSET}) * {buckets_per_octave})"
    )
    return f"CASE WHEN {value} = 0 THEN 0L ELSE bigint(sign({value})) * {magnitude_bucket} END"

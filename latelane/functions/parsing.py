"""Strict parsers for raw strings. Each returns a SQL expression that evaluates to null for invalid input.

Spark's casts alone are too permissive: they accept `2018` as a timestamp, drop time zone offsets and round
`12.345` to a valid price. Each parser therefore validates the format before casting.
"""

from __future__ import annotations

_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d\d\d\d-\d\d-\d\d(?:[ T]\d\d:\d\d(?::\d\d(?:\.\d{1,6})?)?)?\z"
)
_PLAIN_AMOUNT_PATTERN = r"\A\d{1,16}+\.\d\d\z"
_ZERO_AMOUNT_PATTERN = r"\A *+[+-]?(?:0++\.?0*+|\.0++)(?:[eE][+-]?\d++)? *+\z"
_POSITIVE_AMOUNT_PATTERN = r"\A *+\+?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"


def parse_time(text: str) -> str:
    """Parse a valid date, optionally followed by HH:MM[:SS[.ffffff]], as `timestamp_ntz`."""
    return f"if({text} RLIKE r'{_TIMESTAMP_PATTERN}', try_cast({text} AS timestamp_ntz), NULL)"


def parse_score(text: str) -> str:
    """Parse a review score, which must be a single digit from 1 to 5."""
    return f"if({text} IN ('1', '2', '3', '4', '5'), try_cast({text} AS int), NULL)"


def parse_cents(text: str) -> str:
    """Parse an amount in [0, 10^16) as exact integer cents. Fractional cents are rejected, not rounded.

    Amounts with two decimal places take a fast path. Otherwise, the result's digit count is derived from the exponent
    and the positions of the decimal point and first significant digit, so no power of ten is ever computed.
    """
    digits = rf"regexp_replace({text}, r'[eE].*|\D', '')"
    significand = f"trim(BOTH '0' FROM {digits})"
    integer_length = rf"length(regexp_extract({text}, r'\A[ +]*+(\d*+)', 1))"
    exponent = (
        rf"coalesce(try_cast(regexp_extract({text}, r'[eE](\S++)', 1) AS double), 0)"
    )
    num_digits = (
        f"({integer_length} - regexp_instr({digits}, '[1-9]') + {exponent} + 3)"
    )
    return f"""CASE
        WHEN {text} RLIKE r'{_PLAIN_AMOUNT_PATTERN}' THEN bigint(replace({text}, '.', ''))
        WHEN {text} RLIKE r'{_ZERO_AMOUNT_PATTERN}' THEN 0L
        WHEN {text} RLIKE r'{_POSITIVE_AMOUNT_PATTERN}' AND {num_digits} >= length({significand})
        THEN try_cast(try_cast(rpad({significand}, int(least({num_digits}, 19)), '0') AS decimal(18, 0)) AS bigint)
    END"""

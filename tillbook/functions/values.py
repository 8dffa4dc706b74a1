"""Expressions that parse an order document's strings into amounts, quantities and timestamps.

Spark's casts accept more than stores are allowed to send (non-ASCII digits, tabs, partial dates), so a
regex guards each cast. Malformed input yields null and never raises.
"""

from __future__ import annotations

MONEY = "DECIMAL(18,4)"
# Enough precision for a price times a quantity, or for a sum within one document.
WIDE_MONEY = "DECIMAL(28,4)"
PRORATED_MONEY = "DECIMAL(38,6)"

_DIGITS = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_EXPONENT = r"[eE][+-]?\d++"
_DATE = r"\d{4}-\d\d-\d\d"
_TIME = r"[T ]\d\d:\d\d:\d\d(?:\.\d++)?"
_OFFSET = r"(?:Z|[+-]\d\d:\d\d)"
_COMPACT_MONEY = r'\{"amount":"([\d.]++)","currency_code":"[A-Z]{3}"\}'
_COMPACT_MONEY_SET = (
    rf'^\{{"shop_money":{_COMPACT_MONEY}(?:,"presentment_money":{_COMPACT_MONEY})?\}}\z'
)


def _matches_pattern(text: str, pattern: str) -> str:
    return rf"{text} RLIKE r'^ *+{pattern} *+\z'"


def _parse_number(text: str, sql_type: str) -> str:
    # Rescaling a decimal such as 1e-999999999 would take hours, so values that underflow a double become 0.
    return f"""CASE
        WHEN {_matches_pattern(text, _DIGITS)} THEN try_cast({text} AS {sql_type})
        WHEN {_matches_pattern(text, _DIGITS + _EXPONENT)}
            THEN try_cast(if(try_cast({text} AS DOUBLE) = 0, '0', {text}) AS {sql_type})
    END"""


def parse_money(text: str) -> str:
    """Parse an amount, rounding half away from zero to 4 places; null if missing, malformed or >= 10^14 in magnitude."""
    return _parse_number(text, MONEY)


def money(text: str) -> str:
    """Parse an amount for reporting, defaulting to 0 if it is missing or unparseable."""
    return f"coalesce({parse_money(text)}, CAST(0 AS {MONEY}))"


def parse_exchange_rate(text: str) -> str:
    """Parse a rate, rounding half away from zero to 8 places; null if missing, malformed or >= 10^6 in magnitude."""
    return _parse_number(text, "DECIMAL(14,8)")


def wrap_json_with_sentinel(text: str) -> str:
    """Wrap JSON text in an array with a trailing ``{"_seal": ...}`` sentinel, preserving numbers as written.

    Spark's parser stops after one value and ignores trailing content, which ``has_valid_sentinel`` detects. It also
    converts numbers through a double even for string fields, so those with a fraction or an exponent are quoted
    first. A quote that follows a letter cannot be an escaped quote, so string contents are never modified.
    """
    unquoted_number_pattern = (
        r'("(?<=\w")\s*+:\s*+)(-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?(?:'
        + _EXPONENT
        + r")?)(?=\s*+[,}])"
    )
    quoted = f"""regexp_replace({text}, r'{unquoted_number_pattern}', '$1"$2"')"""
    return f"""concat('[', {quoted}, ',{{"_seal":"', {_sentinel(text)}, '"}}]')"""


def has_valid_sentinel(entries: str, text: str) -> str:
    """Check that ``text`` was exactly one JSON value, given the array parsed from ``wrap_json_with_sentinel(text)``."""
    return f"(get({entries}, 1)._seal <=> {_sentinel(text)})"


def _sentinel(text: str) -> str:
    return f"CAST(xxhash64({text}) AS STRING)"


def extract_shop_money(money_set: str) -> str:
    """Extract the store-currency amount from a JSON money set as a string; null if absent.

    A regex fast path handles the compact format that stores usually send. Other input falls back to the JSON parser.
    """
    compact_amount = (
        f"nullif(regexp_extract({money_set}, r'{_COMPACT_MONEY_SET}', 1), '')"
    )
    schema = "ARRAY<STRUCT<shop_money STRUCT<amount STRING>, _seal STRING>>"
    parsed = f"from_json({wrap_json_with_sentinel(money_set)}, '{schema}', map('allowSingleQuotes', 'false'))"
    amount = f"if({has_valid_sentinel('entries', money_set)}, entries[0].shop_money.amount, NULL)"
    return f"coalesce({compact_amount}, transform(array({parsed}), entries -> {amount})[0])"


def quantity(text: str) -> str:
    """Parse a quantity, truncating toward zero; 0 if missing; null if malformed or >= 2^31 in magnitude."""
    decimal_value = _parse_number(text, "DECIMAL(38,28)")
    return rf"""CASE
        WHEN {text} RLIKE r'^\d{{1,9}}\z' THEN CAST({text} AS BIGINT)
        WHEN coalesce({text}, '') = '' THEN 0L
        WHEN abs({decimal_value}) < 2147483648 THEN CAST({decimal_value} AS BIGINT)
    END"""


def parse_timestamp(text: str) -> str:
    """Parse an ISO timestamp; null if invalid. Values without an offset are UTC, regardless of the session time zone."""
    return f"""try_cast(CASE
        WHEN {_matches_pattern(text, _DATE + _TIME + _OFFSET)} THEN {text}
        WHEN {_matches_pattern(text, _DATE + _TIME)} THEN concat(trim({text}), 'Z')
        WHEN {_matches_pattern(text, _DATE)} THEN concat(trim({text}), 'T00:00:00Z')
    END AS TIMESTAMP)"""


def parse_order_number(name: str) -> str:
    """Parse the numeric suffix of an order name; null if absent or longer than 18 digits."""
    return rf"try_cast(regexp_extract({name}, r'(?<!\d)(\d{{1,18}})\z', 1) AS BIGINT)"


def normalize_label(text: str) -> str:
    """Normalize a null product label to an empty string."""
    return f"coalesce({text}, '')"

"""SQL expressions for the feeds' CSV dialect: commas, optional quotes, doubled inner quotes.

Spark's CSV reader would parse '12,50' as 1250 and a bare date as a timestamp. These expressions
are strict and reject any value that doesn't match the format of its type.
"""

from __future__ import annotations

from collections.abc import Sequence

from stallbook.schema import DEGREES, INT, MONEY, TIME

_QUOTED_TEXT = '(?:[^"]++|"")*+'
_FIELD = f'(?:"{_QUOTED_TEXT}"|[^,"][^,]*+|)'
_PLAIN_DECIMAL = r"[+-]?(?:\d++\.?\d*+|\.\d++)"

# Accepted format for each non-string type.
_FORMATS = {
    INT: r"[+-]?\d+",
    MONEY: _PLAIN_DECIMAL,
    DEGREES: _PLAIN_DECIMAL,
    TIME: r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d",
}

OPENS, CLOSES, EITHER = "o", "c", "e"


def classify_quote_boundary(line: str) -> str:
    """Return SQL marking whether a line ``OPENS`` or ``CLOSES`` a multiline quoted field.

    Ambiguous lines are marked ``EITHER``. The marker is null for all other lines, such as one with
    a stray quote inside an unquoted field.
    """
    can_open = _matches(line, f'(?:{_FIELD},)*+"{_QUOTED_TEXT}')
    can_close = _matches(line, rf'{_QUOTED_TEXT}"(?:,{_FIELD})*+\r?')
    return f"""
        CASE
            WHEN NOT contains({line}, '"') THEN NULL
            WHEN (octet_length({line}) - octet_length(replace({line}, '"'))) % 2 = 0 THEN NULL
            WHEN {can_open} THEN if({can_close}, '{EITHER}', '{OPENS}')
            WHEN {can_close} THEN '{CLOSES}'
        END
    """


def record_boundary_parity(marker: str, ordinal: str) -> str:
    """Return SQL for the parity implied by a quote marker and its ``ordinal`` within the file.

    The parity is the running marker count, modulo 2, at record boundaries. It is 0 throughout a
    well-formed file and flips at each malformed record. ``EITHER`` is ambiguous and yields null.
    """
    return f"({ordinal} + CASE {marker} WHEN '{OPENS}' THEN 1 WHEN '{CLOSES}' THEN 0 END) % 2"


def is_header(line: str, columns: Sequence[str]) -> str:
    """Return SQL that checks if a line lists exactly these columns in order, ignoring any BOM."""
    header_pattern = ",".join(f'(?:{name}|"{name}")' for name in columns)
    return _matches(line, rf"\x{{FEFF}}?{header_pattern}\r?")


def split_fields(record: str) -> str:
    """Return SQL that splits a record into raw fields, keeping quotes; null on invalid quoting."""
    return f"""
        CASE
            WHEN NOT contains({record}, '"') THEN split({record}, ',')
            WHEN {_matches(record, f"{_FIELD}(?:,{_FIELD})*+")}
                THEN regexp_extract_all(',' || {record}, r',({_FIELD})')
        END
    """


def is_empty(field: str) -> str:
    return f"""{field} IN ('', '""')"""


def parse_field_text(field: str) -> str:
    """Return SQL that unquotes and unescapes a raw field; null if the field is empty."""
    return f"""
        CASE
            WHEN {is_empty(field)} THEN NULL
            WHEN NOT startswith({field}, '"') THEN {field}
            ELSE replace(substring({field}, 2, length({field}) - 2), '""', '"')
        END
    """


def parse_field_value(field: str, sql_type: str) -> str:
    """Return SQL that parses a numeric or timestamp field; null if malformed or out of range.

    Amounts are rounded half away from zero.
    """
    well_formed = _matches(field, f'"?(?:{_FORMATS[sql_type]})"?')
    return f"""if({well_formed}, try_cast(replace({field}, '"') AS {sql_type}), NULL)"""


def _matches(text: str, pattern: str) -> str:
    return rf"regexp_like({text}, r'\A(?:{pattern})\z')"

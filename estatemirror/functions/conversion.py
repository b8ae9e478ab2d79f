"""Convert JSON values to column types. Invalid values become null instead of raising an error.

The functions take and return SQL expression strings. ``raw`` is a raw value as defined in ``json_values``.
"""

from estatemirror.functions import json_values
from estatemirror.model.spec import ColumnSpec

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d(?::\d\d(?:\.\d+)?)?"
_OFFSET_PATTERN = r"Z|([+-])([01]\d|2[0-3])(?::?([0-5]\d))?"
_TIMESTAMP_REGEX = rf"\A({_DATE_PATTERN}T{_TIME_PATTERN})(?:{_OFFSET_PATTERN})?\z"
_DATE_REGEX = rf"\A{_DATE_PATTERN}\z"
# Matches a JSON number, or a numeric string without an exponent.
_NUMBER_REGEX = r"\A(?:=-?[\d.]+(?:[eE][+-]?\d+)?|-?\d+(?:\.\d+)?)\z"

_FAST_PATH_DATE_PATTERN = (
    r"[12]\d{3}-(?!02-29|02-3|0[469]-31|11-31)(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])"
)
_FAST_PATH_PATTERNS = {
    "boolean": "=true|=false",
    "int": r"=-?\d{1,9}(?:\.\d+)?",
    "date": _FAST_PATH_DATE_PATTERN,
    "timestamp_ntz": _FAST_PATH_DATE_PATTERN
    + r"T(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}[+-][01]\d[0-5]\d",
}


def convert(raw: str, data_type: str) -> str:
    """Convert ``raw`` to ``data_type``, returning null on a format mismatch or overflow."""
    return f"IF({_matches_format(raw, data_type)}, {cast(json_values.as_text(raw), data_type)}, NULL)"


def cast(text: str, data_type: str) -> str:
    """Cast text whose format has already been validated.

    Numbers are rounded half away from zero. A timestamp keeps its local time and drops its UTC offset.
    """
    if data_type == "string":
        return text
    if data_type == "int":
        text = cast(text, "decimal(10,0)")
    elif data_type.startswith("decimal"):
        # A value with an extreme exponent rounds to zero or overflows any decimal, and is very slow to round.
        magnitude = f"abs(try_cast({text} AS double))"
        text = f"CASE WHEN {magnitude} < 1e-50 THEN '0' WHEN {magnitude} < 1e50 THEN {text} END"
    elif data_type == "timestamp_ntz":
        text = _extract_timestamp_part(text, 1)
    return f"try_cast({text} AS {data_type})"


def parse_utc_timestamp(text: str) -> str:
    """Parse an ISO 8601 timestamp and normalize it to UTC, regardless of the session time zone."""
    sign = f"IF({_extract_timestamp_part(text, 2)} = '-', -1, 1)"
    hours, minutes = (
        f"coalesce(try_cast({_extract_timestamp_part(text, group)} AS int), 0)"
        for group in (3, 4)
    )
    return f"({cast(text, 'timestamp_ntz')} - make_dt_interval(0, {hours}, {minutes}) * {sign})"


def fast_path_pattern(column: ColumnSpec) -> str:
    """Return a regex for raw values known to be valid for ``column``. Others may be valid too; ``convert`` decides.

    Matching values never contain U+0001, so that character is safe to use as a delimiter.
    """
    if column.data_type == "string":
        return rf"(?![\[{{=])[^\x01]{{0,{column.max_length or ''}}}"
    if column.data_type in _FAST_PATH_PATTERNS:
        return _FAST_PATH_PATTERNS[column.data_type]
    integer_digits = column.spark_type.precision - column.spark_type.scale
    return rf"=-?(?!9{{{integer_digits}}})\d{{1,{integer_digits}}}(?:\.\d+)?"


def _extract_timestamp_part(text: str, group: int) -> str:
    return f"regexp_extract({text}, r'{_TIMESTAMP_REGEX}', {group})"


def _matches_format(raw: str, data_type: str) -> str:
    if data_type in ("string", "timestamp_ntz"):
        return f"NOT {json_values.is_nested(raw)}"
    if data_type == "boolean":
        return f"{raw} IN ({json_values.TRUE}, {json_values.FALSE})"
    return f"{raw} RLIKE r'{_DATE_REGEX if data_type == 'date' else _NUMBER_REGEX}'"

"""Parse JSON values as strings without losing numeric precision or type information.

With a string schema, ``from_json`` converts decimals through a double and returns the same text for
``true`` and ``"true"``, or for an object and a string that looks like one. The JSON is therefore *tagged*
first: numbers and booleans become strings prefixed with ``=``, and ambiguous strings get
the same prefix. Keys are unchanged. A parsed *raw value* is then one of

* ``=12.50``, ``=true``: a number or a boolean, exactly as written;
* ``{...}``, ``[...]``: an object or an array;
* anything else: a string, once any leading ``=`` tag is stripped.

The functions take and return SQL expression strings, so they can be nested inside lambda expressions.
"""

from uuid import uuid4

from estatemirror.functions.columns import let

_NUMBER = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?"
_LITERAL = rf"{_NUMBER}|true|false"
_STRING_BODY = r'[^"\\]*(?:\\.[^"\\]*)*+'
_AMBIGUOUS_PREFIX = r"[\[{=]|\\u00(?:[57][bB]|3[dD])"
_VALUE_TO_TAG = rf'(?:({_LITERAL})(?!\s*:)|"((?:{_AMBIGUOUS_PREFIX}){_STRING_BODY})")'

# Skip whole strings, starting from the previous match, so their contents are never mistaken for values.
_PLAIN_STRING_OR_KEY = (
    rf'"(?:(?!{_AMBIGUOUS_PREFIX})|(?={_STRING_BODY}"\s*:)){_STRING_BODY}"'
)
_SKIP_TO_NEXT_VALUE = rf'\G([^"\dtf-]*(?:{_PLAIN_STRING_OR_KEY}[^"\dtf-]*)*+)'

STRICT_OPTIONS = """map(
    'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'unreadable')"""
# ``from_json`` ignores trailing content, so the input is parsed between two random sentinels that it cannot
# forge. It is exactly one JSON value only if it parses as the single element between them.
SENTINEL = uuid4().hex

TRUE = "'=true'"
FALSE = "'=false'"
# A bare tag is never a raw value, so it can represent JSON null where that must differ from a missing value.
NULL = "'='"


def tag_values(json: str) -> str:
    """Tag the numbers, booleans and ambiguous strings in a JSON string. Invalid JSON stays invalid."""
    return f"""regexp_replace({json}, r'{_SKIP_TO_NEXT_VALUE}{_VALUE_TO_TAG}', '$1"=$2$3"')"""


def parse_single_value(json: str) -> str:
    """Return the raw value if the input is exactly one JSON value, otherwise null."""
    parsed = f"""from_json(concat('["{SENTINEL}",', {tag_values(json)}, ',"{SENTINEL}"]'), 'array<string>', {STRICT_OPTIONS})"""
    return let(
        "sealed",
        parsed,
        f"IF(size(sealed) = 3 AND get(sealed, 2) = '{SENTINEL}', get(sealed, 1), NULL)",
    )


def is_nested(raw: str) -> str:
    """Check whether a raw value is an object or an array."""
    return f"(startswith({raw}, '{{') OR startswith({raw}, '['))"


def is_string(raw: str) -> str:
    """Check whether a raw value was a JSON string."""
    return f"NOT ({is_nested(raw)} OR {_is_literal(raw)})"


def as_text(raw: str) -> str:
    """Return the original text of a scalar by stripping its tag."""
    return f"IF(startswith({raw}, '='), substring({raw}, 2), {raw})"


def as_display_text(raw: str) -> str:
    """Format a raw value for display: scalars as their original text, objects and arrays as JSON."""
    return f"IF({is_nested(raw)}, {_untag_values(raw)}, {as_text(raw)})"


def as_json(raw: str) -> str:
    """Serialize a raw value back to JSON."""
    return f"""CASE
        WHEN {is_nested(raw)} THEN {_untag_values(raw)}
        WHEN {_is_literal(raw)} THEN substring({raw}, 2)
        WHEN {raw} IS NOT NULL THEN trim(BOTH '[]' FROM to_json(array({as_text(raw)})))
    END"""


def _is_literal(raw: str) -> str:
    return rf"{raw} RLIKE r'\A=(?:{_LITERAL})\z'"


def _untag_values(json: str) -> str:
    untagged_literals = (
        rf"""regexp_replace({json}, r'"=(?<!\\"=)({_LITERAL})"(?!\s*:)', '$1')"""
    )
    untagged_strings = (
        rf"""regexp_replace(text, r'"=(?<!\\"=)(?!{_STRING_BODY}"\s*:)', '"')"""
    )
    return let(
        "text",
        untagged_literals,
        f"""IF(contains(text, '"='), {untagged_strings}, text)""",
    )

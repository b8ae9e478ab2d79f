"""Column expression helpers shared across jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def prevent_inlining(value: Column) -> Column:
    """Prevent an expensive expression from being inlined into downstream filters on its result.

    Catalyst pushes a filter through a projection by inlining it, but never through a generator.
    """
    return F.explode(F.array(value))


def let(name: str, value: str, body: str) -> str:
    """Return SQL that binds ``name`` to ``value`` within ``body``, so that ``value`` is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def map_lookup(key: Column, mapping: Mapping) -> Column:
    """Look up ``key`` in a small, static mapping, returning null if it is missing."""
    literals = [F.lit(item) for pair in mapping.items() for item in pair]
    return F.try_element_at(F.create_map(*literals), key) if literals else F.lit(None)


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase text. Blank text becomes null."""
    return F.nullif(F.lower(F.trim(text)), F.lit(""))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only, leaving all other characters unchanged."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def is_true(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return F.coalesce(condition, F.lit(False))


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour. ``date_trunc`` would convert through the session time zone."""
    return F.make_timestamp_ntz(
        F.year(timestamp),
        F.month(timestamp),
        F.day(timestamp),
        F.hour(timestamp),
        F.lit(0),
        F.lit(0),
    )

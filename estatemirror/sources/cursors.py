"""Apply the API's pagination rules to landed pages, for all cursors at once.

A cursor is one paginated query, read from page 0 up to its first terminal page. Whether a page is
terminal depends only on that page, so the stopping point is a ``min`` aggregation per cursor, and no
task has to iterate through a long cursor sequentially.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatemirror.operators.joins import skew_safe_join

FAILED_CURSOR_OUTCOMES = ("bad_page", "missing_page")


def get_cursor_steps(summaries: DataFrame, *, obey_done: bool = True) -> DataFrame:
    """Return one row per ``cursor_id`` and ``page_no`` that a client would have requested.

    ``summaries`` has the columns of ``page_summaries``. Duplicate page numbers are resolved by keeping
    the first page to land. Each row has that page's ``page_id``, ``good``, ``record_count`` and
    ``total_size``, and its cursor's ``last_page_no`` and ``ending``:

    * ``missing_page``: the page never landed, and its ``page_id`` is null;
    * ``bad_page``: it is an error response or was truncated;
    * ``done``: it does not report more results. If ``obey_done`` is false, only links are checked;
    * ``no_link``: it has no link to a next page.
    """
    page_struct = F.struct(
        "page_id", "good", "has_more", "has_link", "record_count", "total_size"
    )
    landed_pages = summaries.select("cursor_id", "page_no", page_struct.alias("page"))
    # Add placeholders for page 0 and for each page's successor, so that missing pages get a row.
    expected_pages = summaries.selectExpr(
        "cursor_id", "explode(array(0, try_add(page_no, 1))) AS page_no"
    )
    all_pages = (
        landed_pages.unionByName(expected_pages, allowMissingColumns=True)
        .where("page_no >= 0")
        .groupBy("cursor_id", "page_no")
        .agg(F.min("page").alias("page"))
    )
    ending_sql = f"""CASE
        WHEN page IS NULL THEN 'missing_page'
        WHEN NOT page.good THEN 'bad_page'
        WHEN {obey_done} AND NOT page.has_more THEN 'done'
        WHEN NOT page.has_link THEN 'no_link'
    END"""
    first_terminal_page = F.expr(
        f"min(IF({ending_sql} IS NULL, NULL, struct(page_no AS last_page_no, {ending_sql} AS ending)))"
    )
    terminal_pages = all_pages.groupBy("cursor_id").agg(
        first_terminal_page.alias("stop")
    )
    return (
        skew_safe_join(all_pages, terminal_pages, "cursor_id", "inner")
        .where("page_no <= stop.last_page_no")
        .selectExpr(
            "cursor_id",
            "page_no",
            "page.page_id",
            "coalesce(page.good, false) AS good",
            "coalesce(page.record_count, 0) AS record_count",
            "page.total_size",
            "stop.*",
        )
    )


def get_cursor_outcomes(steps: DataFrame) -> DataFrame:
    """Return the last step of each cursor: ``cursor_id``, ``page_no``, ``page_id`` and ``ending``."""
    return steps.where("page_no = last_page_no").select(
        "cursor_id", "page_no", "page_id", "ending"
    )

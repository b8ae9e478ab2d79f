"""Tests for ownership link validation with duplicate rows, nulls, duplicate ids and date range boundaries."""

from datetime import date

import pytest

from estatemirror.model.entities import LINKS, UNITS
from estatemirror.plans.quality.keys import check_ownership_links
from tests.support.builders import row
from tests.support.compare import assert_same_rows


def link(key, unit, start, end, owner="a1", **columns) -> dict:
    start, end = (day and date(2025, 1, day) for day in (start, end))
    return row(
        LINKS,
        key,
        unit__c=unit,
        owner__c=owner,
        start_date__c=start,
        end_date__c=end,
        **columns,
    )


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_ownership_link_edge_cases(spark, tables, settings, broadcast_limit):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    valid = [
        *[link("copied", "u1", 1, 5)] * 2,
        link("adjoining", "u1", 6, None),
        link("co-owner", "u1", 1, None, owner="A1"),
        link("no start", "u1", None, 9),
        *[link(f"no owner {i}", "u1", 1, 5, owner=None) for i in (1, 2)],
        *[link(f"no unit {i}", None, 1, 5, parent_objekt__c="b2") for i in (1, 2)],
    ]
    overlapping = [
        link("ends on the day", "u2", 1, 5),
        link("starts on the day", "u2", 5, 9),
        link("open", "u3", 1, None),
        link("inside", "u3", 2, 3),
        link("later inside", "u3", 8, 9),
        link("twin", "u4", 1, 1),
        link(None, "u4", 1, 1),
        link("repeated id", "u5", 1, 5),
        link("repeated id", "u5", 1, 6),
    ]
    invalid = [
        link("backwards", "u1", 4, 2),
        link("misplaced", "u1", None, None, parent_objekt__c="b2"),
    ] * 2
    units = [row(UNITS, key, objekt__c="b1") for key in ("u1", "u1", None)]

    violations_df = check_ownership_links(
        spark, tables(owner_relationships=valid + overlapping + invalid, units=units)
    )
    overlaps = {(link_row["id"], "same_owner_overlap") for link_row in overlapping}
    assert_same_rows(
        violations_df,
        [
            *overlaps,
            ("backwards", "end_before_start"),
            ("misplaced", "building_mismatch"),
        ],
    )

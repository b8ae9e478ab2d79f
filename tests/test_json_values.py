"""Tests that page parsing preserves numeric precision and JSON value types."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from estatemirror.model.entities import UNITS
from estatemirror.sources.pages import (
    PAGE_SCHEMA,
    open_pages,
    open_pages_verbatim,
    page_summaries,
)
from estatemirror.sources.records import explode_records, explode_record_json
from tests.support.builders import JsonNumber, page, to_json
from tests.support.compare import assert_same_rows
from tests.support.messy import MALFORMED_BODIES, EDGE_CASE_BODIES, EDGE_CASE_VALUES
from tests.support.row_by_row import get_page_records, envelope, parse_json

edge_case_text = st.text('"\\{}[]:,=-.0159eEtruefalsn \nü😀', max_size=8)
json_numbers = st.from_regex(
    r"-?(0|[1-9][0-9]{0,24})(\.[0-9]{1,24})?([eE][+-]?[0-9]{1,2})?", fullmatch=True
).map(JsonNumber)
json_values = st.recursive(
    st.none() | st.booleans() | json_numbers | edge_case_text,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(edge_case_text, children, max_size=3),
    max_leaves=6,
)


def make_pages_df(spark, bodies):
    return spark.createDataFrame(
        [page(page_id, UNITS, body=body) for page_id, body in enumerate(bodies)],
        PAGE_SCHEMA,
    )


@settings(
    max_examples=12,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(json_values, min_size=30, max_size=40),
    st.sampled_from(["", " \n"]),
    st.booleans(),
)
def test_records_round_trip_unchanged(spark, records, whitespace, ascii_only):
    pages_df = make_pages_df(
        spark, [to_json({"records": records}, whitespace, ascii_only)]
    )
    json_strings = [
        row.record
        for row in sorted(
            explode_record_json(pages_df).collect(), key=lambda row: row.position
        )
    ]
    assert [to_json(parse_json(text)) for text in json_strings] == [
        to_json(record) for record in records
    ]


@settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(st.dictionaries(edge_case_text, json_values), min_size=30, max_size=40),
    st.sampled_from(["", " \n"]),
)
def test_keys_round_trip_unchanged(spark, records, whitespace):
    records.append({"[old]": None, "=x": "=x", "=1": True, "{": {}})
    keys_df = explode_records(
        make_pages_df(spark, [to_json({"records": records}, whitespace)])
    ).selectExpr("map_keys(fields)")
    assert [keys for keys, in keys_df.collect()] == [list(record) for record in records]


@pytest.mark.parametrize("fields", [None, ["Name"]])
def test_duplicate_key_keeps_last_value(spark, fields):
    body = '{"records":[{"Id":"first","Name":"a","Id":"last"},{"Name":"a","Id":"first","Id":null,"Name":"b"}]}'
    records_df = explode_records(make_pages_df(spark, [body]), fields=fields)
    assert_same_rows(
        records_df.selectExpr("source_id", "fields['Name']"),
        [("last", "a"), (None, "b")],
    )


def test_escaped_leading_characters_are_not_parsed_as_type_markers(spark):
    body = r'{"records":[{"a":"\u003d1","b":"\u007B","c":"\u005b","d":"\u0074rue"}]}'
    assert parse_json(
        explode_record_json(make_pages_df(spark, [body])).first().record
    ) == {"a": "=1", "b": "{", "c": "[", "d": "true"}


@pytest.mark.parametrize("opener", [open_pages, open_pages_verbatim, page_summaries])
def test_page_is_valid_only_if_body_is_single_well_formed_json_object(spark, opener):
    # Truncate and corrupt a synthetic response at every offset.
    valid_body = '{"done":false,"totalSize":20,"records":[{"Id":"a\\"1","x":[-1.50,true,{}]},{"Id":null}],"z":"="}'
    offsets = range(len(valid_body) + 1)
    bodies = [valid_body[:offset] for offset in offsets] + [
        valid_body[:offset] + valid_body[offset + 1 :] for offset in offsets
    ]
    bodies += [
        valid_body[:offset] + char + valid_body[offset:]
        for offset in offsets
        for char in '"}],0'
    ]
    bodies += [
        *MALFORMED_BODIES,
        *EDGE_CASE_BODIES,
        "{'done':true}",
        '{"records":[1,{}]}',
        '{"records":[1,{}]',
    ]
    bodies += [
        '{true:false,"records":[]}',
        '{"done":true,7:1}',
        "{77 :1}",
        '{"records":[]},null],"x":[1',
        "{},{}",
    ]
    bodies += [
        "{},null]} x",
        '{},null],"pages":[{}',
        '{}],"pages":[{},{}',
        '{"seal":7,"=":1,"[":[1]}',
    ]

    parsed_df = opener(make_pages_df(spark, bodies))
    count_expr = "record_count" if opener is page_summaries else "size(records)"
    responses = [{"http_status": 200, "body": body} for body in bodies]
    assert_same_rows(
        [
            (bodies[page_id], *rest)
            for page_id, *rest in parsed_df.selectExpr(
                "page_id", "good", count_expr
            ).collect()
        ],
        [
            (
                response["body"],
                envelope(response) is not None,
                len(get_page_records(response)),
            )
            for response in responses
        ],
    )


def test_field_projection_matches_full_parse(spark):
    field_names = ["Id", "IsDeleted", "LastModifiedDate", "Name"]
    pages_df = make_pages_df(
        spark,
        [
            to_json({"records": [{name: value, "x": 1}]})
            for name in field_names
            for value in EDGE_CASE_VALUES
        ],
    )
    columns = [
        "page_id",
        "source_id",
        "deleted",
        "modified_at",
        "try_element_at(fields, 'Name')",
    ]
    projected_df = explode_records(pages_df, fields=["Name"])
    full_df = explode_records(pages_df)
    assert_same_rows(projected_df.selectExpr(*columns), full_df.selectExpr(*columns))


def test_large_pages_and_long_strings_are_not_truncated(spark):
    long_text = 'line "1"\n' * 100_000
    records = [{"Id": "a", "Name": None}] * 50_000 + [
        {"Id": long_text, "Area": JsonNumber("1.50")}
    ]
    records_df = explode_records(make_pages_df(spark, [to_json({"records": records})]))
    assert tuple(records_df.selectExpr("count(*)", "max(source_id)").first()) == (
        50_001,
        long_text,
    )

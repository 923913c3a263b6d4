"""Tests for request validation and prediction logs. All JSON data, valid or malformed, is synthetic."""

import json
from datetime import UTC, datetime

from holdfast.operators import prediction_log, requests
from holdfast.schemas import REQUEST_DEFAULTS, REQUEST_FIELDS
from holdfast.sources.log_files import append_log_lines, read_log_lines
from tests.awkward import BASE_REQUEST, make_log_line, make_request_body
from tests.support import index_by_key, make_df, get_physical_plan

FORGED_END_MARKERS = [
    ',{"_end_of_text":true}] junk',
    ',{"_end_of_text":"guess"}] junk',
    ',{"_end_of_text":null}]',
]


def validate_bodies(spark, bodies, **options) -> list:
    results = index_by_key(
        requests.validate_requests(
            make_df(spark, "no int, body string", enumerate(bodies)), **options
        ),
        "no",
    )
    return [results[i] for i in range(len(bodies))]


def test_missing_fields_use_defaults(spark):
    (row,) = validate_bodies(
        spark,
        [make_request_body(msno="test_user", Total_Payment=1, client={"city": "x"})],
    )
    assert row.errors == []
    assert {name: row[name] for name in REQUEST_FIELDS} == {
        **REQUEST_DEFAULTS,
        **BASE_REQUEST,
        "msno": "test_user",
    }


def test_json_values_are_coerced_or_rejected_by_field_type(spark):
    expected_by_token = {
        "5": (5, 5.0, None),
        "-50.0": (-50, -50.0, None),
        "5e2": (500, 500.0, None),
        "5.5": (None, 5.5, None),
        "5.0000000000000000001": (None, 5.0, None),
        "1e-30": (None, 1e-30, None),
        "9223372036854775807": (2**63 - 1, 2.0**63, None),
        "9223372036854775808": (None, 2.0**63, None),
        "1e999": (None, None, None),
        '"5"': (5, 5.0, "5"),
        '"5.0"': (5, 5.0, "5.0"),
        '"1,250"': (None, None, "1,250"),
        '"NaN"': (None, None, "NaN"),
        '""': (None, None, ""),
        '"\\u00e4 \\"\\n"': (None, None, 'ä "\n'),
        **dict.fromkeys(
            ["null", "true", "[5]", '{"value": 5}', '{"a": 1, "a": 2}'],
            (None, None, None),
        ),
    }
    fields = {"whole": "bigint", "real": "double", "text": "string"}
    bodies = [
        f'{{"whole": {token}, "real": {token}, "text": {token}}}'
        for token in expected_by_token
    ]
    for expected, row in zip(
        expected_by_token.values(),
        validate_bodies(spark, bodies, fields=fields, defaults={}),
    ):
        assert (row.whole, row.real, row.text) == expected
        assert row.errors == [
            (name, "wrong_type")
            for name, value in zip(fields, expected)
            if value is None
        ]


def test_request_body_must_be_single_json_object(spark):
    valid_body = make_request_body()
    invalid_bodies = [
        None,
        "",
        "null",
        "5",
        f"[{valid_body}]",
        valid_body[:-1],
        valid_body.replace('"', "'"),
        '{"bd": NaN}',
    ]
    suffixed_bodies = [
        valid_body + suffix
        for suffix in (" x", "]", valid_body, f",{valid_body}", *FORGED_END_MARKERS)
    ]
    assert all(
        row.errors == [("body", "not_an_object")]
        for row in validate_bodies(spark, [*invalid_bodies, *suffixed_bodies])
    )
    padded_row, empty_row = validate_bodies(spark, [f"\n {valid_body} \n", "{}"])
    assert padded_row.errors == [] and empty_row.errors == [
        (name, "missing") for name in BASE_REQUEST
    ]


def test_invalid_log_lines_are_skipped(spark):
    invalid_lines = [
        make_log_line()[:50],
        '{"prediction_prob": 0.5}',
        '{"input": {}}',
        make_log_line(probability="0.5"),
    ]
    invalid_lines += [
        f'{{"input": {value}, "prediction_prob": 0.5}}'
        for value in ("null", "7", '"x"', '""', "[{}]")
    ]
    invalid_lines += [make_log_line() + suffix for suffix in FORGED_END_MARKERS]
    valid_line = '{"input": {"city": "1", "bd": 30.0, "gender": 7}, "prediction_prob": 1, "timestamp": 5}'
    (row,) = prediction_log.flatten(
        make_df(spark, "line string", zip([*invalid_lines, valid_line]))
    ).collect()
    assert {name: value for name, value in row.asDict().items() if value} == {
        "bd": 30,
        "prediction_prob": 1,
    }


def test_json_is_parsed_once_regardless_of_filters(spark, tmp_path):
    (tmp_path / "log.jsonl").write_text(make_log_line())
    lines_df = read_log_lines(spark, str(tmp_path))
    assert (
        get_physical_plan(prediction_log.flatten(lines_df).dropna()).count("from_json")
        == 1
    )
    accepted_df = requests.accepted_requests(
        requests.validate_requests(lines_df.toDF("body"))
    )
    assert get_physical_plan(accepted_df.filter("bd > 0")).count("from_json") == 1


def test_appended_predictions_round_trip(spark, tmp_path):
    logged_at = datetime(2017, 3, 8, 23, 59, 59, 999_999, UTC)
    request = {**REQUEST_DEFAULTS, **BASE_REQUEST, "gender": 'a\n"b"'}
    scored_df = make_df(
        spark,
        {**REQUEST_FIELDS, "at": "timestamp", "p": "double"},
        [{**request, "at": logged_at, "p": 2 / 3}],
    )
    lines_df = prediction_log.to_log_lines(
        scored_df, "at", f"struct({', '.join(REQUEST_FIELDS)})", "p"
    )
    expected = {
        "timestamp": logged_at.isoformat(),
        "input": request,
        "prediction_prob": 2 / 3,
        "prediction_class": 1,
    }
    assert json.loads(lines_df.first().line) == expected

    for _ in range(2):
        append_log_lines(lines_df, str(tmp_path / "log"))
    records = (
        prediction_log.flatten(read_log_lines(spark, str(tmp_path / "log")))
        .toArrow()
        .to_pylist()
    )
    assert (
        records
        == [
            {
                "logged_at": logged_at,
                **request,
                "prediction_prob": 2 / 3,
                "prediction_class": 1,
            }
        ]
        * 2
    )

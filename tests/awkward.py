"""Small synthetic input tables with nulls, duplicates, ties and malformed text."""

import json
import math
import random
from datetime import UTC, datetime, timedelta

from holdfast.schemas import SOURCE_TABLES

KEYS = [
    *(f"u{i:02d}" for i in range(30)),
    "U01",
    " u02",
    "",
    "é",
    "😀",
    "～",
    "it's ${env:HOME}\\",
]
DATES = [
    20161215,
    20161230,
    20161231,
    20170115,
    20170129,
    20170130,
    20170131,
    20170210,
    20170228,
]
LATER_DATES = [20170301, 20170315, 20170331, 20170415, 20170416, 20170430]
EXTREME_DATES = [10000101, 15821010, 99991231]
INVALID_DATES = [None, 0, -20170101, 1701011, 20170132, 20170229, 20171301, 201702280]

BASE_REQUEST = {
    "total_transactions": 5,
    "total_payment": 500.0,
    "total_cancel_count": 0,
    "promo_transaction_count": 0,
    "avg_plan_days": 30.0,
    "total_secs_played": 1000.0,
    "total_unique_songs": 10,
    "total_songs_played": 20,
    "total_songs_100_percent": 10,
    "active_days": 5,
}


def make_request_body(**overrides) -> str:
    return json.dumps({**BASE_REQUEST, **overrides})


def make_log_line(
    timestamp="2017-03-01T10:00:00+00:00", probability=0.25, **inputs
) -> str:
    record = {
        "timestamp": timestamp,
        "input": {**BASE_REQUEST, **inputs},
        "prediction_prob": probability,
    }
    return json.dumps({**record, "prediction_class": 0})


def generate_edge_case_rows(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for every input table. Account ``u00`` is a hot key with a third of all events."""
    choice = random.Random(seed).choice

    def random_key() -> str | None:
        return choice(["u00"] * 17 + KEYS[5:] + [None, "stranger"])

    def random_date() -> int | None:
        return choice(DATES * 3 + LATER_DATES * 2 + EXTREME_DATES + INVALID_DATES)

    def make_member(key: str | None) -> tuple:
        gender = choice(
            ["male", "female", "FEMALE", " male", "", "MÄNNLICH", 'a, "b"', None]
        )
        return (
            key,
            choice([1, 2, 10, None]),
            choice([0, -5, 17, 18, 25, 50, 100, 101, None]),
            gender,
            choice([7, 9]),
            random_date(),
        )

    def make_billing_event() -> tuple:
        plan = (
            choice([3, 3, 4, 5, 6, None]),
            choice([30, 30, 0, 2000, None]),
            149,
            choice([149, 149, 99, 0, -400, None]),
        )
        return (
            random_key(),
            *plan,
            choice([0, 1, None]),
            random_date(),
            choice([*LATER_DATES, random_date(), random_date()]),
            choice([0, 0, 0, 1, None]),
        )

    def make_user_log() -> tuple:
        counters = (choice([0, 1, 2, 3, 5, 8, 40, None]) for _ in range(6))
        return (
            random_key(),
            random_date(),
            *counters,
            choice([120.5, 3000.25, 50_000.0, 86_400.0, 4e15, -7.0, math.nan, None]),
        )

    def random_timestamp() -> datetime:
        return datetime(2017, 3, 1, 22, tzinfo=UTC) + timedelta(
            minutes=choice([0, 1, 59.99, 60, 120, 121, 3000])
        )

    def random_inputs() -> dict:
        fields = {
            "msno": choice([random_key(), random_key(), 7]),
            "city": choice([1, 2, 2.0, 99, "1"]),
            "gender": choice(["male", "male", "female", "Male", None]),
            "total_payment": choice([0, 99.5, 149, 1e3, "12.5", "n/a", [3]]),
            "active_days": choice([0, 1, 2, 5, 9, 1.5, True]),
            "bd": choice([0, 30, 101, {"value": 3}]),
        }
        return {
            name: value
            for name, value in fields.items()
            if name == "msno" or choice([True, False])
        }

    def random_timestamp_string() -> str | None:
        iso = random_timestamp().isoformat()
        return choice(
            [iso, iso, iso[:-6], f"{iso[:-6]}.5-08:00", "clock not set", None]
        )

    malformed = [
        "",
        "{}",
        "[]",
        "null",
        "7",
        "worker restarted",
        make_request_body()[:40],
        make_log_line() + " x",
        make_log_line() * 2,
    ]
    request_bodies = [
        *(make_request_body(**random_inputs()) for _ in range(60)),
        *malformed,
        f"[{make_request_body()}]",
        None,
    ]
    log_lines = [
        *(
            make_log_line(
                random_timestamp_string(),
                choice([0.1, 0.5, 0.75, 1, "0.5"]),
                **random_inputs(),
            )
            for _ in range(90)
        ),
        *malformed,
    ]

    csv_rows_by_source = {
        "cohort": [(random_key(), choice([0, 1, None])) for _ in range(12)],
        "members": [
            make_member(choice([*KEYS[:4], "newcomer", None])) for _ in range(16)
        ],
        "billing_events": [make_billing_event() for _ in range(12)],
        "user_logs": [make_user_log() for _ in range(40)],
    }
    return {
        "cohort": [(key, choice([0, 0, 0, 0, 1, 1, 2, None])) for key in KEYS],
        "members": [make_member(key) for key in [*KEYS[2:], "stranger"]],
        "billing_events": [
            row
            for _ in range(200)
            for row in [make_billing_event()] * choice([1, 1, 1, 2])
        ],
        "user_logs": [
            row for _ in range(250) for row in [make_user_log()] * choice([1, 1, 1, 2])
        ],
        "score_requests": [
            (i, random_timestamp(), body) for i, body in enumerate(request_bodies)
        ],
        "prediction_log": list(
            enumerate(
                [*log_lines, *log_lines[:5], make_log_line().replace(", ", ",\r\n")]
            )
        ),
        "csv_lines": [
            (i, *line) for i, line in enumerate(_generate_csv_lines(csv_rows_by_source))
        ],
    }


def _generate_csv_lines(rows_by_source: dict[str, list[tuple]]):
    """Yield the lines of two CSV files per source. Both include malformed lines; the second reverses the columns."""

    def format_field(value) -> str:
        text = "" if value is None else str(value)
        return '"' + text.replace('"', '""') + '"' if "," in text else text

    for source, rows in rows_by_source.items():
        for part, direction in enumerate((1, -1)):
            header = " , ".join(list(SOURCE_TABLES[source])[::direction]).title()
            valid_lines = [
                ",".join(map(format_field, row[::direction])) for row in rows[part::2]
            ]
            num_columns = len(rows[0])
            malformed_lines = [
                "",
                " ",
                "lonely",
                valid_lines[0] + ",7",
                ",".join(["1.5"] * num_columns),
                ",".join([" +7 "] * num_columns),
            ]
            for line_no, line in enumerate(
                [header, *valid_lines, *malformed_lines, header], start=1
            ):
                yield source, f"{source} [{part}].csv", line_no, line
    yield "invoices", "invoices.csv", 1, "not,a,known,source"

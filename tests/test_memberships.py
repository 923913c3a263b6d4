from datetime import date

from holdfast.operators import memberships
from tests.support import index_by_key, make_df

SCHEMA = "msno string, transaction_date bigint, membership_expire_date bigint, is_cancel bigint"


def make_transactions_df(spark, rows):
    return make_df(spark, SCHEMA, rows).selectExpr("*", "30L AS payment_plan_days")


def test_latest_transaction_determines_expiry_date(spark):
    rows = [
        ("shortened", 20170101, 20170630, 0),
        ("shortened", 20170210, 20170316, 1),
        ("same day", 20170210, 20170430, 0),
        ("same day", 20170210, 20170301, 1),
        ("later expiry", 20170210, 20170310, 0),
        ("later expiry", 20170210, 20170331, None),
        ("later expiry", 20170301, 20170501, 0),
        ("extended", 20170101, 20170315, 0),
        ("extended", 20170228, 20170401, 0),
        ("undated", 20170132, 20170315, 0),
    ]
    cohort = index_by_key(
        memberships.expiring_cohort(make_transactions_df(spark, rows))
    )
    assert {
        key: (row.expiry_date.day, row.cancelled) for key, row in cohort.items()
    } == {
        "shortened": (16, True),
        "same day": (1, True),
        "later expiry": (31, False),
    }


def test_cancellation_shifts_grace_period(spark):
    renewal_dates = {
        "soon": 20170401,
        "last day": 20170415,
        "too late": 20170416,
        "same day": 20170315,
        "never": None,
    }
    rows = [
        row
        for key, renewal_date in renewal_dates.items()
        for row in [
            (key, 20170228, 20170331, 0),
            (key, 20170315, 20170316, 1),
            (key, renewal_date, 20170601, 0),
        ]
    ]
    events_df = make_transactions_df(
        spark, [*rows, ("somebody else", 20170430, 20170530, 0)]
    )
    labels = index_by_key(memberships.label_churn(events_df))
    assert {key: (row.gap_days, row.is_churn) for key, row in labels.items()} == {
        "soon": (16, 0),
        "last day": (30, 0),
        "too late": (31, 1),
        "same day": (-16, 0),
        "never": (None, 1),
    }
    assert memberships.monthly_churn_rates(events_df).collect() == [
        (date(2017, 3, 1), 5, 2, 0.4, 1)
    ]
    assert memberships.monthly_churn_rates(make_transactions_df(spark, rows)).isEmpty()

    outcomes = index_by_key(memberships.cancellation_outcomes(events_df))
    assert [outcomes[key].outcome for key in renewal_dates] == [
        "in_time",
        "in_time",
        "late",
        "same_day",
        "none",
    ]

from datetime import date

import pytest

from holdfast.operators import evaluation, memberships, survival
from holdfast.operators.training import TrainingSettings
from holdfast.plans.modelling import queries
from tests.support import make_df

TRANSACTION_SCHEMA = "msno string, transaction_date bigint, membership_expire_date bigint, is_cancel bigint, is_auto_renew bigint"
SCORE_SCHEMA = "score double, is_churn bigint"


def test_membership_spell_ends_without_renewal_in_grace_period(spark):
    rows = [
        ("returns", 20160101, 20160131, 0, 1),
        ("returns", 20160301, 20160331, 0, 0),
        ("returns", 20160301, 20160331, 0, 0),
        ("returns", 20160501, 20160531, 0, None),
        ("cancels", 20160101, 20161231, 0, 1),
        ("cancels", 20160110, 20160111, 1, 1),
        ("expired before it began", 20160101, 19700101, 0, 0),
        ("still a member", 20160601, 20990101, 0, 1),
        ("too new to tell", 20160731, 20160830, 0, 1),
        ("never bought", 20160101, 20160101, 1, 1),
        (None, 20160101, 20160131, 0, 1),
    ]
    spells_df = memberships.membership_spells(
        make_df(spark, TRANSACTION_SCHEMA, rows).selectExpr(
            "*", "30L AS payment_plan_days"
        )
    )
    assert sorted(spells_df.collect()) == [
        ("cancels", date(2016, 1, 1), date(2016, 1, 11), 1, True, True, 10),
        (
            "expired before it began",
            date(2016, 1, 1),
            date(2016, 1, 1),
            1,
            False,
            True,
            0,
        ),
        ("returns", date(2016, 1, 1), date(2016, 3, 31), 2, True, True, 90),
        ("returns", date(2016, 5, 1), date(2016, 5, 31), 1, False, True, 30),
        ("still a member", date(2016, 6, 1), date(2099, 1, 1), 1, True, False, 30),
        ("too new to tell", date(2016, 7, 31), date(2016, 8, 30), 1, True, False, None),
    ]


def test_censored_spells_are_at_risk_only_while_observed(spark):
    spells_df = make_df(
        spark,
        "observed_days int, ended int",
        [(10, 1), (10, 0), (20, 0), (30, 1), (40, 1), (None, 0)],
    )
    curve = sorted(
        survival.retention_curve(
            spells_df.selectExpr("observed_days", "ended = 1 AS has_churned")
        ).collect()
    )
    assert [row[:4] for row in curve] == [
        (10, 5, 1, 1),
        (20, 3, 0, 1),
        (30, 2, 1, 0),
        (40, 1, 1, 0),
    ]
    assert [row.retained for row in curve] == pytest.approx([0.8, 0.8, 0.4, 0])


def test_gains_table_assigns_tied_scores_to_same_band(spark, like_a_cluster):
    rows = [
        (0.9, 1),
        (0.8, 1),
        (0.5, 1),
        (0.5, 0),
        (0.5, 0),
        (0.5, 0),
        (0.2, 0),
        (0.1, 1),
        (None, 1),
        (0.7, None),
    ]
    gains = sorted(
        evaluation.gains_table(
            make_df(spark, SCORE_SCHEMA, rows), "score", bands=4
        ).collect()
    )
    assert gains == [
        pytest.approx((1, 2, 2, 0.8, 0.85, 1.0, 0.25, 0.5, 2.0)),
        pytest.approx((2, 4, 1, 0.5, 0.5, 0.25, 0.75, 0.75, 1.0)),
        pytest.approx((4, 2, 1, 0.1, 0.15, 0.5, 1.0, 1.0, 1.0)),
    ]


def test_gains_table_handles_zero_churners_and_empty_input(spark):
    (band,) = evaluation.gains_table(
        make_df(spark, SCORE_SCHEMA, [(0.5, 0)] * 3), "score"
    ).collect()
    assert (band.band, band.share_contacted, band.share_caught, band.lift) == (
        1,
        1.0,
        None,
        None,
    )
    assert evaluation.gains_table(make_df(spark, SCORE_SCHEMA, []), "score").isEmpty()


def test_top_decile_lift_exceeds_two(spark, medium_tables):
    bands = sorted(
        queries.churn_gains(spark, medium_tables, TrainingSettings(folds=2)).collect()
    )
    assert bands[0].lift > 2
    assert (bands[-1].share_contacted, bands[-1].share_caught) == (1, 1)

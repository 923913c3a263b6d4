import pytest

from holdfast.operators import audits, categories, joins
from holdfast.operators.preprocessing import (
    FeaturePreparer,
    FeaturePreparerModel,
    input_columns,
    prepare_features,
)
from holdfast.plans.inputs import build_model_input
from holdfast.scratch import checkpoint
from tests.support import assert_same_rows, index_by_key, make_df


def transform_with_unfitted_model(spark, schema: str, *values):
    return FeaturePreparerModel().transform(make_df(spark, schema, [values])).first()


def test_ratio_is_finite_with_zero_transactions(spark):
    row = transform_with_unfitted_model(
        spark, "total_payment double, total_transactions bigint", 100.0, 0
    )
    assert row.avg_payment_value == pytest.approx(1e8)


@pytest.mark.parametrize(
    ("ages", "median"),
    [([20, 30, 40], 30), ([20, 31, 0, 101, None], 25.5), ([-500], 28)],
)
def test_imputes_invalid_ages_with_fitted_median(spark, ages, median):
    model = FeaturePreparer().fit(make_df(spark, "bd bigint", zip(ages)))
    prepared_df = model.transform(
        make_df(spark, "bd bigint", [(500,), (-500,), (None,)])
    )
    assert [row.bd for row in prepared_df.collect()] == [median] * 3


def test_behavioural_ratios(spark):
    schema = (
        "total_transactions bigint, auto_renew_count bigint, recent_30_active_days bigint, "
        "previous_30_active_days bigint, recent_30_secs double, previous_30_secs double"
    )
    row = transform_with_unfitted_model(spark, schema, 4, 3, 8, 4, 800.0, 200.0)
    ratios = (
        row.auto_renew_ratio,
        row.recent_activity_ratio,
        row.recent_listening_ratio,
        row.activity_trend_abs,
    )
    assert ratios == pytest.approx((0.7499998125, 1.9999995, 3.99999998, 4), rel=1e-9)


def test_derives_features_only_when_input_columns_exist(spark):
    schema = "total_payment double, total_transactions bigint, total_cancel_count bigint, bd bigint, gender string"
    row = transform_with_unfitted_model(spark, schema, 100.0, 10, 1, 30, "Male ")
    assert row.asDict() == {
        "total_payment": 100,
        "total_transactions": 10,
        "total_cancel_count": 1,
        "bd": 30,
        "gender": "male ",
        "age_group": "26-35",
        "avg_payment_value": pytest.approx(9.999999, rel=1e-9),
        "cancel_rate": pytest.approx(0.09999999, rel=1e-9),
    }


def test_existing_ratio_is_preserved_and_clamped_only_when_input_columns_exist(spark):
    schema = "cancel_rate double, total_cancel_count bigint, total_transactions bigint"
    assert [
        transform_with_unfitted_model(spark, schema, rate, 1, 10).cancel_rate
        for rate in (1.7, 0.4, None)
    ] == [1, 0.4, None]
    assert (
        transform_with_unfitted_model(spark, "cancel_rate double", 1.7).cancel_rate
        == 1.7
    )


def test_fills_missing_numeric_values_with_defaults(spark):
    schema = "registration_age_days double, days_since_last_transaction string, has_log_history bigint"
    assert tuple(transform_with_unfitted_model(spark, schema, None, "junk", None)) == (
        365,
        -1,
        0,
    )


def test_prepare_features_is_idempotent(spark, small_tables):
    prepared_df = checkpoint(build_model_input(spark, small_tables))
    assert len(input_columns(prepared_df.columns)) == 36
    assert prepared_df.dropna().count() == prepared_df.count()
    assert_same_rows(prepare_features(prepared_df), prepared_df)


def test_save_and_load_preserves_fitted_medians(spark, tmp_path):
    FeaturePreparerModel(medianAge=41.5).save(str(tmp_path / "preparer"))
    loaded_model = FeaturePreparerModel.load(str(tmp_path / "preparer"))
    assert (
        loaded_model.transform(make_df(spark, "bd bigint", [(0,)])).first().bd == 41.5
    )


@pytest.mark.parametrize("broadcast_rows", [0, joins.MAX_BROADCAST_ROWS])
def test_categories_are_encoded_in_code_point_order(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    vocabulary = categories.build_vocabulary(
        make_df(spark, "city string", zip(["2", "10", "", "2"])), ["city"]
    )
    encoded_df = categories.encode(
        make_df(spark, "city string", zip(["", "10", "2", "new"])), ["city"], vocabulary
    )
    assert dict(encoded_df.collect()) == {"": 0, "10": 1, "2": 2, "new": 3}


def test_identifier_audit_detects_renamed_key(spark):
    df = make_df(
        spark,
        "msno string, account bigint, plan double",
        [("a", 2**60, 0.0), ("a", 2**60 + 1, -0.0)],
    )
    audit = index_by_key(
        audits.identifier_audit(df, ["account", "plan"]), "column_name"
    )
    assert {name: row.is_identifier for name, row in audit.items()} == {
        "msno": True,
        "account": True,
        "plan": False,
    }

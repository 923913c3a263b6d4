import math

import pytest

from holdfast.jobs.features import validate_features
from holdfast.operators.frames import derive
from holdfast.operators.validation import FEATURE_RULES, failure_cases, validate
from tests.support import index_by_key, make_df

SCHEMA = {rule.column: rule.data_type for rule in FEATURE_RULES}
VALID_ROW = {**dict.fromkeys(SCHEMA, 0), "msno": "a", "avg_plan_days": 450}


def test_valid_table_passes_with_extra_columns(spark):
    df = derive(make_df(spark, SCHEMA, [VALID_ROW]), extra="1")
    assert {(row.failures, row.table_passed) for row in validate(df).collect()} == {
        (0, True)
    }
    assert failure_cases(df).isEmpty()


def test_reports_all_rule_violations_per_row(spark):
    rows = [
        {**VALID_ROW, "total_payment": -1, "avg_plan_days": 451, "is_churn": 2},
        {**VALID_ROW, "msno": None, "total_secs_played": math.nan},
    ]
    assert {
        tuple(row) for row in failure_cases(make_df(spark, SCHEMA, rows)).collect()
    } == {
        ("a", "total_payment", "at_least_0", -1),
        ("a", "avg_plan_days", "from_0_to_450", 451),
        ("a", "is_churn", "is_0_or_1", 2),
        (None, "msno", "not_null", None),
        (None, "total_secs_played", "at_least_0", None),
    }


def test_missing_columns_and_type_mismatches_fail_validation(spark):
    df = derive(make_df(spark, SCHEMA, [VALID_ROW]), is_churn="string(is_churn)").drop(
        "active_days"
    )
    report = index_by_key(validate(df), "column_name")
    assert {name: row.failures for name, row in report.items() if not row.type_ok} == {
        "is_churn": 0,
        "active_days": 1,
    }
    assert not report["msno"].table_passed


def test_rejects_partially_written_table(spark, tmp_path):
    make_df(spark, SCHEMA, [VALID_ROW]).write.parquet(str(tmp_path / "features"))
    (tmp_path / "features" / "_temporary").mkdir()
    with pytest.raises(FileNotFoundError, match="not finished"):
        validate_features(spark, str(tmp_path / "features"), str(tmp_path / "report"))


def test_missing_table_raises_descriptive_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no table at"):
        validate_features(spark, str(tmp_path / "absent"), str(tmp_path / "report"))

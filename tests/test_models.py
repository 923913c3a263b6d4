import logging
import threading
from dataclasses import replace

import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier

from holdfast import files
from holdfast.jobs import models
from holdfast.jobs.features import lookup_features, write_features
from holdfast.operators import churn_model, evaluation, training
from holdfast.operators.churn_model import with_probability
from holdfast.operators.frames import derive, project
from holdfast.operators.training import TrainingSet, TrainingSettings
from holdfast.plans.definitions import load_sql_definition
from holdfast.plans.modelling import queries
from holdfast.schemas import FEATURE_TABLE
from holdfast.scratch import checkpoint
from holdfast.sources.model_store import ModelStore
from tests.support import (
    assert_same_rows,
    index_by_key,
    connect_duckdb,
    make_df,
    get_physical_plan,
)

SMALL_TRAINING_SETTINGS = TrainingSettings(trees=3, folds=3, validation_share=0)
TINY_TRAINING_SETTINGS = TrainingSettings(trees=1, max_depth=3)


def pairwise_auc(predictions: pd.DataFrame) -> float:
    positives, negatives = (
        predictions.churn_probability[predictions.is_churn == label].to_numpy()
        for label in (1, 0)
    )
    return (
        (positives[:, None] > negatives).mean()
        + (positives[:, None] >= negatives).mean()
    ) / 2


@pytest.fixture(scope="module")
def features(spark, medium_tables, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("training") / "features")
    write_features(spark, medium_tables, path)
    return path


@pytest.fixture(scope="module")
def store(spark, features, tmp_path_factory) -> ModelStore:
    model_dir = str(tmp_path_factory.mktemp("models"))
    models.train(spark, features, model_dir, SMALL_TRAINING_SETTINGS)
    return ModelStore(spark, model_dir)


def test_roc_auc_counts_ties_as_half(spark, like_a_cluster):
    rows = [
        (1, 0.1, 0),
        (1, 0.4, 0),
        (1, 0.4, 1),
        (1, 0.8, 1),
        (1, 0.9, None),
        (1, None, 1),
        (2, 0.3, 1),
    ]
    auc_df = evaluation.roc_auc(
        make_df(spark, "fold int, p double, is_churn bigint", rows), "p", ["fold"]
    )
    assert sorted(auc_df.collect()) == [(1, 2, 2, 0.875), (2, 1, 0, None)]


def test_training_report_matches_out_of_fold_metrics(spark, features, store):
    report = models.load_training_report(spark, store.folder).toPandas()
    repartitioned_df = spark.read.parquet(features).repartition(5)
    predictions = (
        TrainingSet.of(repartitioned_df, SMALL_TRAINING_SETTINGS, folded=True)
        .out_of_fold_predictions()
        .toPandas()
    )
    folds = [fold for _, fold in predictions.groupby("fold")]
    num_positives = predictions.is_churn.sum()

    assert list(report.auc) == pytest.approx([pairwise_auc(fold) for fold in folds])
    assert list(report.test_rows) == [len(fold) for fold in folds]
    assert (
        report.mean_auc[0] == pytest.approx(report.auc.mean())
        and report.mean_auc[0] > 0.7
    )
    assert (
        report.positive_weight[0] == (len(predictions) - num_positives) / num_positives
    )
    assert (report.input_rows[0], report.feature_count[0], report.trees[0]) == (
        len(predictions),
        36,
        3,
    )


def test_default_training_stops_early_and_meets_auc_thresholds(spark, large_tables):
    report = queries.train_churn_model(spark, large_tables).first()
    assert (
        report.input_rows > 10_000
        and report.mean_auc >= 0.78
        and 1 < report.trees < TrainingSettings().trees
    )
    assert (
        pairwise_auc(queries.out_of_time_predictions(spark, large_tables).toPandas())
        >= 0.65
    )


def test_default_scores_meet_auc_thresholds_on_small_cohort(spark, medium_tables):
    folds_df = queries.stratified_folds(spark, medium_tables)
    predictions = queries.out_of_fold_predictions(spark, medium_tables).toArrow()
    assert_same_rows(predictions.select(folds_df.columns), folds_df)
    assert pairwise_auc(predictions.to_pandas()) >= 0.74
    assert (
        pairwise_auc(
            queries.score_subscribers(spark, medium_tables)
            .join(folds_df, "msno")
            .toPandas()
        )
        >= 0.75
    )


def test_final_model_is_refit_on_all_rows(spark, features, monkeypatch):
    fit_calls, original_fit = [], GBTClassifier._fit

    def fit_spy(classifier, df):
        fit_calls.append(
            (
                classifier.isSet("validationIndicatorCol"),
                classifier.getMaxIter(),
                df.count(),
            )
        )
        return original_fit(classifier, df)

    monkeypatch.setattr(GBTClassifier, "_fit", fit_spy)
    training_set = TrainingSet.of(spark.read.parquet(features), TrainingSettings())
    num_trees = training_set.fit().stages[-1].getNumTrees
    assert (
        fit_calls
        == [(True, 1000, training_set.size), (False, num_trees, training_set.size)]
        and num_trees >= training_set.settings.min_trees
    )


def test_encoded_features_are_checkpointed_once_and_cleaned_up(
    spark, features, monkeypatch
):
    input_plans, original_fit = [], GBTClassifier._fit

    def fit_spy(classifier, df):
        input_plans.append(df._jdf.queryExecution().logical())
        return original_fit(classifier, df)

    monkeypatch.setattr(GBTClassifier, "_fit", fit_spy)
    training_set = TrainingSet.of(spark.read.parquet(features), TINY_TRAINING_SETTINGS)
    model = training_set.fit()
    assert [plan.nodeName() for plan in input_plans] == ["LogicalRDD"] * 2
    (checkpoint_dir,) = {plan.rdd().getCheckpointFile().get() for plan in input_plans}
    assert not files.exists(spark, checkpoint_dir)
    assert (
        with_probability(training_set.rows, model)
        .where("churn_probability BETWEEN 0 AND 1")
        .count()
        == training_set.size
    )


@pytest.mark.parametrize(
    ("key", "share", "copies"),
    [
        ("string(id)", 0.2, 1),
        ("string(id)", 1e-9, 2),
        ("string(id)", 1, 2),
        ("'a'", 0.2, 2),
        ("string(NULL)", 0.2, 2),
    ],
)
def test_degenerate_validation_split_is_detected_without_extra_scan(
    spark, monkeypatch, key, share, copies
):
    row_counts, original_fit = [], GBTClassifier._fit

    def fit_spy(classifier, df):
        row_counts.append(df.count())
        return original_fit(classifier, df)

    features_df = project(spark.range(50), msno=key, is_churn="id % 2", bd="double(id)")
    training_set = TrainingSet.of(
        features_df, replace(TINY_TRAINING_SETTINGS, validation_share=share)
    )
    monkeypatch.setattr(GBTClassifier, "_fit", fit_spy)
    monkeypatch.setattr(
        training,
        "summarize",
        lambda *_, **__: pytest.fail("The encoded rows were read again"),
    )
    training_set.fit()
    assert row_counts == [50 * copies, 50]


def test_folds_run_sequentially_when_one_fit_saturates_cores(
    spark, features, monkeypatch
):
    thread_ids, original_fit = set(), TrainingSet.fit

    def fit_spy(self, without_fold):
        thread_ids.add(threading.get_ident())
        return original_fit(self, without_fold)

    monkeypatch.setattr(TrainingSet, "fit", fit_spy)
    training_set = TrainingSet.of(
        spark.read.parquet(features),
        replace(TINY_TRAINING_SETTINGS, folds=2, rows_per_task=500),
        folded=True,
    )
    scores = []
    for cores, expected_threads in ((1, 1), (8, 2)):
        thread_ids.clear()
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        scores.append(training_set.out_of_fold_predictions())
        assert len(thread_ids) == expected_threads
    assert_same_rows(*scores)


def test_rare_categories_are_pooled_only_when_configured(spark):
    features_df = project(
        spark.range(400),
        msno="string(id)",
        is_churn="id % 2",
        city="IF(id < 90, id, 0)",
    )
    encoders = (
        TrainingSet.of(
            features_df, replace(TINY_TRAINING_SETTINGS, min_rows_per_category=min_rows)
        )
        .fit()
        .stages[1]
        for min_rows in (1, 2)
    )
    assert TINY_TRAINING_SETTINGS.min_rows_per_category == 1
    assert [
        len(encoder.getOrDefault("vocabularies")["city"]) for encoder in encoders
    ] == [90, 1]


def test_multi_partition_fit_is_deterministic_across_core_counts(
    spark, features, monkeypatch
):
    scores = []
    for cores in (1, 6):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        training_set = TrainingSet.of(
            spark.read.parquet(features).repartition(cores),
            replace(SMALL_TRAINING_SETTINGS, rows_per_task=500),
        )
        assert training_set.rows.rdd.getNumPartitions() == 4
        scores.append(
            project(
                with_probability(training_set.rows, training_set.fit()),
                "msno",
                "churn_probability",
            )
        )
    assert_same_rows(*scores)


def test_model_signature_uses_first_subscriber_as_input_example(spark, small_tables):
    signature = queries.saved_model_signature(
        spark, small_tables, TINY_TRAINING_SETTINGS
    ).collect()
    with connect_duckdb(small_tables) as conn:
        labelled_features = (
            conn.sql(load_sql_definition("build_master_features"))
            .filter("is_churn IN (0, 1)")
            .order("msno")
        )
        first_row = labelled_features.limit(1).to_arrow_table().to_pylist()[0]
    inputs = [
        (name, dtype)
        for name, dtype in list(FEATURE_TABLE.items())[2:]
        if dtype != "date"
    ]
    assert [row[:3] for row in signature] == [
        (name, position, dtype)
        for position, (name, dtype) in enumerate(inputs, start=1)
    ]
    for name, _, dtype, *example in signature:
        assert example == (
            [None, first_row[name]]
            if dtype == "string"
            else [pytest.approx(first_row[name]), None]
        )


def test_requested_keys_are_scored_and_lookup_uses_predicate_pushdown(
    spark, features, store
):
    all_scores = index_by_key(models.score_table(spark, features, store.folder))
    fallback_key = min(all_scores)
    known_key = max(all_scores)
    scores = index_by_key(
        models.score_keys(
            spark, features, store.folder, [known_key, "nobody", known_key]
        ),
        "requested_msno",
    )
    assert [scores[key][1:] for key in (known_key, "nobody")] == [
        (True, *all_scores[known_key]),
        (False, *all_scores[fallback_key]),
    ]

    lookup_df = lookup_features(spark, features, ["nobody", "no one"], fall_back=False)
    assert "PushedFilters: [In(msno, [no one,nobody])" in get_physical_plan(lookup_df)
    assert [(row.is_known, row.msno) for row in lookup_df.collect()] == [
        (False, None)
    ] * 2


def test_training_partitioning_and_row_order_depend_only_on_key(spark):
    features_df = project(
        spark.range(60_000), msno="string(id)", is_churn="id % 2", bd="double(id % 50)"
    )

    def get_row_positions(df, folded: bool):
        training_df = TrainingSet.of(
            df, replace(TINY_TRAINING_SETTINGS, rows_per_task=25_000), folded=folded
        ).rows
        return project(
            training_df, "msno", place="monotonically_increasing_id()"
        ).toArrow()

    assert get_row_positions(features_df, folded=False) == get_row_positions(
        features_df.repartition(5), folded=True
    )


def test_random_labels_yield_chance_level_auc(spark, features):
    random_labels_df = derive(
        spark.read.parquet(features), is_churn="bigint(pmod(hash(msno), 4) = 0)"
    )
    predictions = (
        TrainingSet.of(random_labels_df, SMALL_TRAINING_SETTINGS, folded=True)
        .out_of_fold_predictions()
        .toPandas()
    )
    assert pairwise_auc(predictions) == pytest.approx(0.5, abs=0.06)


def test_saved_model_round_trips_and_versions_are_retained(
    spark, features, store, tmp_path
):
    features_df = spark.read.parquet(features)
    temp_store = ModelStore(spark, str(tmp_path / "models"))
    with pytest.raises(FileNotFoundError, match="Train one first"):
        temp_store.load()
    model = TrainingSet.of(features_df, TINY_TRAINING_SETTINGS).fit()
    temp_store.publish(model, {"name": "first"})
    (tmp_path / "models" / "000002" / "trees").mkdir(parents=True)
    assert temp_store.record() == {"name": "first"}
    assert temp_store.publish(store.load(), {}) == 3 and temp_store.versions() == [1, 3]

    model.save(str(tmp_path / "pipeline"))
    for loaded_model in (
        temp_store.load(1),
        PipelineModel.load(str(tmp_path / "pipeline")),
    ):
        assert_same_rows(
            with_probability(features_df, loaded_model),
            with_probability(features_df, model),
        )


def test_scores_depend_only_on_input_features(spark, features, store):
    features_df = spark.read.parquet(features)
    model = store.load()
    masked_df = derive(features_df, account="msno", msno="'same'", is_churn="1L").drop(
        "last_transaction_date"
    )
    scored_df = with_probability(masked_df.select(masked_df.columns[::-1]), model)
    predictions_df = churn_model.format_predictions(
        derive(scored_df, msno="account"), "msno"
    )
    assert_same_rows(predictions_df, models.score_table(spark, features, store.folder))

    unseen_df = derive(
        features_df, city="999L", gender="'never seen'", total_payment="double(NULL)"
    )
    assert (
        with_probability(unseen_df, model)
        .where("churn_probability BETWEEN 0 AND 1")
        .count()
        == 2_000
    )
    with pytest.raises(ValueError, match="lacks: city, avg_plan_days"):
        with_probability(features_df.drop("city", "avg_plan_days"), model)


def test_health_check_ranks_features_by_importance(spark, store):
    importances = churn_model.check_model_health(spark, store.load(), top=36).toPandas()
    assert (
        importances.feature.is_unique
        and len(importances) == 36
        and not importances.key_is_input.any()
    )
    assert (
        importances.importance.is_monotonic_decreasing
        and importances.importance.sum() == pytest.approx(1)
    )


def test_health_check_query_returns_top_ten_features(spark, small_tables):
    importances = queries.model_health_check(
        spark, small_tables, TINY_TRAINING_SETTINGS
    ).collect()
    assert [row.importance_rank for row in importances] == list(
        range(1, 11)
    ) and importances[0].importance > 0


def test_health_check_flags_key_used_as_feature_regardless_of_cardinality(
    spark, features, caplog
):
    model = TrainingSet.of(
        spark.read.parquet(features),
        TINY_TRAINING_SETTINGS,
        inputs=["msno", "total_payment"],
    ).fit()
    with caplog.at_level(logging.WARNING):
        assert churn_model.check_model_health(spark, model).first().key_is_input
    assert "memorizes subscribers" in caplog.text


@pytest.mark.parametrize("labels", [[1, 1, 1], [0, 1, None]])
def test_training_handles_tiny_datasets(spark, tmp_path, labels):
    features_path = str(tmp_path / "features")
    model_dir = str(tmp_path / "models")
    rows = [(str(i), label, 30.0) for i, label in enumerate(labels)]
    make_df(spark, "msno string, is_churn bigint, bd double", rows).write.parquet(
        features_path
    )
    report = models.load_training_report(
        spark,
        model_dir,
        models.train(spark, features_path, model_dir, TINY_TRAINING_SETTINGS),
    ).collect()
    assert [row.fold for row in report] == [1, 2, 3, 4, 5] and {
        row.auc for row in report
    } == {None}
    with pytest.raises(ValueError, match="no rows"):
        TrainingSet.of(
            spark.read.parquet(features_path).where("is_churn IS NULL"),
            TINY_TRAINING_SETTINGS,
        )


def test_backtest_predicts_derived_labels(spark, medium_tables):
    scored_df = checkpoint(
        queries.out_of_time_predictions(spark, medium_tables, SMALL_TRAINING_SETTINGS)
    )
    with connect_duckdb(medium_tables) as conn:
        labels = (
            conn.sql(load_sql_definition("label_churn"))
            .select("msno, is_churn")
            .to_arrow_table()
        )
    assert_same_rows(project(scored_df, "msno", "is_churn"), labels)
    assert pairwise_auc(scored_df.toPandas()) > 0.6


def test_next_month_cohort_is_scored(spark, small_tables):
    scored_df = queries.score_next_cohort(spark, small_tables, TINY_TRAINING_SETTINGS)
    with connect_duckdb(small_tables) as conn:
        april_cohort = conn.sql(load_sql_definition("monthly_cohorts")).filter(
            "month_start = DATE '2017-04-01'"
        )
        expected = april_cohort.select("msno, expiry_date").to_arrow_table()
    assert_same_rows(
        scored_df.where("churn_probability BETWEEN 0 AND 1").select(
            "msno", "expiry_date"
        ),
        expected,
    )


def test_requested_keys_get_matched_or_fallback_score(spark, small_tables):
    predictions = queries.score_requested_subscribers(
        spark, small_tables, TINY_TRAINING_SETTINGS
    ).toArrow()
    lookup_columns = ["requested_msno", "is_known", "msno"]
    with connect_duckdb(small_tables) as conn:
        expected = conn.sql(load_sql_definition("lookup_subscribers")).to_arrow_table()
    assert_same_rows(
        predictions.select(lookup_columns), expected.select(lookup_columns)
    )
    assert set(predictions.to_pandas().groupby("msno").churn_probability.nunique()) == {
        1
    }


def test_retention_targets_are_highest_risk_subscribers_per_segment(
    spark, small_tables
):
    settings = replace(TINY_TRAINING_SETTINGS, min_rows_per_leaf=5)
    targets = queries.segment_retention_targets(
        spark, small_tables, settings, limit=3
    ).toPandas()
    scores = index_by_key(queries.score_subscribers(spark, small_tables, settings))
    with connect_duckdb(small_tables) as conn:
        segments = conn.sql(load_sql_definition("rfm_segments")).df()
    for segment, members in segments.groupby("rfm_segment").msno:
        segment_targets = targets[targets.rfm_segment == segment].sort_values(
            "target_rank"
        )
        assert (
            list(segment_targets.msno)
            == sorted(members, key=lambda key: (-scores[key].churn_probability, key))[
                :3
            ]
        )
        assert set(segment_targets.segment_size) == {len(members)}

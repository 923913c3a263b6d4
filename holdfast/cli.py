"""Command-line interface: ``python -m holdfast <job> --help``.

Each job is a function whose parameters become CLI options. A job returns False to signal failure.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from holdfast.jobs import features as feature_jobs
from holdfast.jobs import incremental, refresh, reports, segmentation, stages
from holdfast.jobs import ingest as ingest_job
from holdfast.jobs import models as model_jobs
from holdfast.operators.churn_model import check_model_health
from holdfast.operators.clustering import DEFAULT_CLUSTERS, DENSITY_SAMPLE_SIZE
from holdfast.operators.training import TrainingSettings
from holdfast.plans.catalog import all_queries
from holdfast.schemas import DEFAULT_SEED, DEFAULT_SNAPSHOT, KEY, SOURCE_TABLES
from holdfast.session import build_session
from holdfast.sources.deliveries import get_accepted_delivery_rows
from holdfast.sources.keyed_table import KeyedTable
from holdfast.sources.log_files import stream_log_lines
from holdfast.sources.model_store import ModelStore
from holdfast.sources.tables import (
    read_output_table,
    read_table,
    stream_table,
    write_table,
)
from holdfast.streaming import drift as drift_streams
from holdfast.streaming import metrics
from holdfast.streaming.scoring import start_scoring
from holdfast.streaming.usage import start_usage_features

MAX_DISPLAY_ROWS = 50

OPTIONS = {
    **{name: {"help": f"CSV file, folder or glob of {name}"} for name in SOURCE_TABLES},
    "tables": {"help": "folder of Parquet tables, each as <name>.parquet"},
    "delivery": {"help": "folder of tables that holds the delivered csv_lines"},
    "state_partitions": {
        "help": "state stores; about one per million subscribers",
        "type": int,
    },
    "features": {"help": "path of the stored feature table"},
    "models": {"help": "folder of published models"},
    "log": {"help": "folder of the prediction log's JSON Lines files"},
    "output": {"help": "where the job keeps what it writes"},
    "name": {"help": "the query", "choices": sorted(all_queries()), "metavar": "QUERY"},
    "stage": {"help": "the last stage to run", "choices": stages.STAGES},
    "snapshot": {"help": "last day that features may see", "type": date.fromisoformat},
    "snapshots": {
        "help": "the days to build features at",
        "type": date.fromisoformat,
        "nargs": "+",
    },
    "version": {"help": "model version, if not the newest", "type": int},
    "keys": {"help": "the subscribers' keys", "nargs": "+"},
    "clusters": {"help": "number of k-means clusters", "type": int},
    "sample_size": {
        "help": "subscribers to cluster by density, 0 for all",
        "type": int,
    },
    "seed": {"help": "seed of all sampling", "type": int},
    "folds": {"help": "number of cross-validation folds", "type": int},
    "trees": {"help": "most boosted trees", "type": int},
    "min_trees": {
        "help": "trees that are grown however early the loss stops falling",
        "type": int,
    },
    "validation_share": {
        "help": "share of the rows that decides when to stop; 0 grows all trees",
        "type": float,
    },
    "tolerance": {
        "help": "stop once a tree lowers the loss by less than this share",
        "type": float,
    },
    "rows_per_task": {"help": "training rows per partition", "type": int},
    "learning_rate": {"help": "weight of each tree after the first", "type": float},
    "max_depth": {"help": "levels of splits per tree", "type": int},
    "max_bins": {"help": "candidate splits per input", "type": int},
    "min_rows_per_leaf": {"help": "fewest rows that a leaf may hold", "type": int},
    "min_rows_per_category": {"help": "rarer categories share one code", "type": int},
    "row_sample": {"help": "share of the rows that each tree sees", "type": float},
    "column_sample": {
        "help": "share of the inputs that each split chooses from",
        "type": float,
    },
    "interval": {
        "help": "seconds between batches; without it, catch up and stop",
        "type": float,
    },
    "window": {"help": "seconds of logged time per result", "type": int},
    "lateness": {"help": "ignore rows later than this, such as '7 days'"},
    "strict": {
        "help": "fail on a bad line instead of setting it aside",
        "action": "store_true",
    },
    "by_day": {
        "help": "partition billing events and logs by date",
        "action": "store_true",
    },
    "if_missing": {"help": "keep a complete earlier analysis", "action": "store_true"},
    "for_requests": {
        "help": "use only the inputs that a request carries",
        "action": "store_true",
    },
}

JOBS: dict[str, Callable] = {}


def job(function: Callable) -> Callable:
    JOBS[function.__name__.replace("_", "-")] = function
    return function


def show(*dfs: DataFrame) -> None:
    for df in dfs:
        df.show(MAX_DISPLAY_ROWS, truncate=40)


@job
def run(
    spark,
    cohort,
    members,
    billing_events,
    user_logs,
    output,
    training,
    stage=stages.STAGES[-1],
    snapshot=DEFAULT_SNAPSHOT,
    by_day=False,
):
    """Run ingestion, features, validation and training, skipping what is up to date."""
    sources = dict(zip(SOURCE_TABLES, (cohort, members, billing_events, user_logs)))
    results = stages.Workspace(spark, output, sources, snapshot, training, by_day).run(
        stage
    )
    for name, status, row_count in results:
        print(
            f"{name}: {status}" + ("" if row_count is None else f" ({row_count} rows)")
        )
    return all(result.status != "failed" for result in results)


@job
def ingest(
    spark,
    cohort,
    members,
    billing_events,
    user_logs,
    tables,
    strict=False,
    by_day=False,
):
    """Convert the CSV files of the four sources into Parquet tables."""
    sources = dict(zip(SOURCE_TABLES, (cohort, members, billing_events, user_logs)))
    for name, (valid_df, rejected_df) in ingest_job.ingest(
        spark, sources, tables, strict, by_day
    ).items():
        print(
            f"{name}: {valid_df.count()} rows written, {rejected_df.count()} lines set aside"
        )


@job
def build_features(spark, tables, output, snapshot=DEFAULT_SNAPSHOT):
    """Write the cohort's feature table as of a snapshot date."""
    feature_jobs.write_features(spark, tables, output, snapshot)


@job
def backfill(spark, tables, output, snapshots):
    """Backfill the cohort's features, with one partition per snapshot date."""
    feature_jobs.backfill_features(spark, tables, output, snapshots)


@job
def validate(spark, features, output):
    """Validate the feature table, and fail if any rule is violated."""
    result = feature_jobs.validate_features(spark, features, output)
    show(result.report)
    return result.passed()


@job
def describe(spark, features, output):
    """Report the feature table's columns, first rows and label distribution."""
    show(*reports.describe_features(spark, features, output).values())


@job
def explore(spark, features, output):
    """Report churn by promotion use, cancellation and RFM segment."""
    show(
        *reports.write_eda_reports(read_output_table(spark, features), output).values()
    )


@job
def segment(
    spark,
    features,
    output,
    clusters=DEFAULT_CLUSTERS,
    sample_size=DENSITY_SAMPLE_SIZE,
    seed=DEFAULT_SEED,
    if_missing=False,
):
    """Write RFM segments, components and clusters with their profiles."""
    settings = {"clusters": clusters, "sample_size": sample_size or None, "seed": seed}
    analysis = segmentation.load_analysis(
        spark, features, output, refresh=not if_missing, **settings
    )
    show(
        analysis.summary(),
        *(profile.orderBy("risk_rank") for profile in analysis.profiles()),
    )


@job
def train(spark, features, models, training, for_requests=False):
    """Cross-validate the churn model, and publish it as a new version."""
    inputs = model_jobs.get_request_inputs(spark) if for_requests else None
    show(
        model_jobs.load_training_report(
            spark, models, model_jobs.train(spark, features, models, training, inputs)
        )
    )


@job
def list_models(spark, models):
    """Compare the training runs of the published models, newest first."""
    show(model_jobs.load_run_history(spark, models).orderBy("version", ascending=False))


@job
def inspect_model(spark, models, version=None):
    """List a model's most important features, and fail if the subscriber key is used as a feature."""
    report_df = check_model_health(spark, ModelStore(spark, models).load(version))
    show(report_df)
    return not report_df.first().key_is_input


@job
def score(spark, features, models, output, version=None):
    """Score every row of the feature table."""
    write_table(model_jobs.score_table(spark, features, models, version), output)


@job
def score_expiring(spark, tables, models, snapshot, output, version=None):
    """Score subscribers whose subscriptions expire in the month after a snapshot date."""
    write_table(
        model_jobs.score_expiring(spark, tables, models, snapshot, version), output
    )


@job
def look_up(spark, features, keys):
    """Show features for the given subscriber keys. Unknown keys fall back to the first subscriber."""
    feature_jobs.lookup_features(spark, features, keys).show(
        len(keys), truncate=False, vertical=True
    )


@job
def score_keys(spark, features, models, keys, version=None):
    """Show scores for the given subscriber keys. Unknown keys fall back to the first subscriber."""
    model_jobs.score_keys(spark, features, models, keys, version).show(
        len(keys), truncate=False
    )


@job
def model_signature(spark, models, version=None):
    """List a model's input columns, with their types and an example."""
    show(model_jobs.load_model_signature(spark, models, version))


@job
def check_drift(spark, features, log, output):
    """Compare the logged requests with the feature table, and warn of drift."""
    show(reports.check_drift(spark, features, log, output))


@job
def merge_members(spark, tables, output):
    """Upsert incoming members into the output table, initializing it from members on the first run."""
    if not KeyedTable(spark, output, [KEY]).exists():
        incremental.store_members(read_table(spark, tables, "members"), output)
    incremental.merge_members(
        get_accepted_delivery_rows(read_table(spark, tables, "csv_lines"), "members"),
        output,
    )


@job
def merge_late_logs(spark, tables, output, snapshot=DEFAULT_SNAPSHOT):
    """Merge late-arriving logs into the usage features, initializing them from user_logs on the first run."""
    if not KeyedTable(spark, output, [KEY]).exists():
        incremental.init_usage_table(
            read_table(spark, tables, "user_logs"), output, snapshot
        )
    incremental.merge_late_logs(
        get_accepted_delivery_rows(read_table(spark, tables, "csv_lines"), "user_logs"),
        output,
    )


@job
def refresh_features(spark, tables, delivery, output, snapshot=DEFAULT_SNAPSHOT):
    """Apply a delivery to the feature store, initializing it from the given tables on the first run."""
    store = refresh.FeatureStore(spark, output, snapshot)
    if not store.exists():
        store.create(tables)
    store.refresh(read_table(spark, delivery, "csv_lines"))


@job
def advance_billing(spark, tables, output, snapshot):
    """Incrementally update billing features to a snapshot date, or initialize them as of that date."""
    has_state = KeyedTable(spark, output, [KEY]).exists()
    update_fn = incremental.advance_billing if has_state else incremental.store_billing
    update_fn(read_table(spark, tables, "billing_events"), output, snapshot)


@job
def stream_scores(spark, tables, models, output, interval=None, version=None):
    """Score and log incoming requests."""
    start_scoring(
        stream_table(spark, tables, "score_requests"), models, output, interval, version
    ).wait()


@job
def stream_usage(
    spark,
    tables,
    output,
    interval=None,
    snapshot=DEFAULT_SNAPSHOT,
    state_partitions=None,
):
    """Update usage features as log rows arrive."""
    start_usage_features(
        stream_table(spark, tables, "user_logs"),
        output,
        interval,
        snapshot,
        state_partitions,
    ).wait()


@job
def stream_throughput(spark, tables, output, interval=None, lateness=None):
    """Track request throughput over a five-minute sliding window."""
    metrics.start_sliding_throughput(
        stream_table(spark, tables, "score_requests"), output, interval, lateness
    ).wait()


@job
def stream_outcomes(
    spark, tables, output, interval=None, lateness=None, window=metrics.SECONDS_PER_HOUR
):
    """Count accepted and rejected requests per time window."""
    requests_df = stream_table(spark, tables, "score_requests")
    metrics.start_request_outcomes(
        requests_df, output, interval, lateness, window
    ).wait()


@job
def stream_traffic(
    spark, log, output, interval=None, lateness=None, window=metrics.SECONDS_PER_HOUR
):
    """Track request counts and predicted churn from the prediction log."""
    metrics.start_traffic_metrics(
        stream_log_lines(spark, log), output, interval, lateness, window
    ).wait()


@job
def stream_drift(
    spark,
    features,
    log,
    output,
    interval=None,
    lateness=None,
    window=metrics.SECONDS_PER_HOUR,
):
    """Track drift scores per time window and feature."""
    log_df = stream_log_lines(spark, log)
    baseline_df = read_output_table(spark, features)
    drift_streams.start_windowed_drift(
        log_df, baseline_df, output, interval, lateness, window
    ).wait()


@job
def monitor_drift(
    spark,
    features,
    log,
    output,
    interval=None,
    lateness=None,
    window=metrics.SECONDS_PER_HOUR,
):
    """Periodically check the full prediction log for drift, and warn when it is detected."""
    log_df = stream_log_lines(spark, log)
    baseline_df = read_output_table(spark, features)
    drift_streams.start_drift_monitor(
        log_df, baseline_df, output, interval, lateness, window
    ).wait()


@job
def query(spark, name, tables, output=None):
    """Run a predefined query, and show its first rows or write the result as Parquet."""
    result_df = all_queries()[name](spark, tables)
    if output:
        write_table(result_df, output)
    else:
        show(result_df)


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "holdfast", description="Subscriber churn analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for command, function in JOBS.items():
        subparser = subparsers.add_parser(
            command,
            help=function.__doc__,
            description=function.__doc__,
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        for name, parameter in list(inspect.signature(function).parameters.items())[1:]:
            if name == "training":
                for setting in fields(TrainingSettings):
                    subparser.add_argument(
                        _to_cli_flag(setting.name),
                        default=setting.default,
                        **OPTIONS[setting.name],
                    )
            elif parameter.default is parameter.empty:
                subparser.add_argument(
                    _to_cli_flag(name),
                    required=True,
                    default=argparse.SUPPRESS,
                    **OPTIONS[name],
                )
            else:
                subparser.add_argument(
                    _to_cli_flag(name), default=parameter.default, **OPTIONS[name]
                )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run the requested job and return its exit code."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("job")
    if "training" in inspect.signature(JOBS[command]).parameters:
        options["training"] = TrainingSettings(
            **{f.name: options.pop(f.name) for f in fields(TrainingSettings)}
        )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("holdfast").setLevel(logging.INFO)
    succeeded = JOBS[command](spark or build_session(f"holdfast {command}"), **options)
    return 1 if succeeded is False else 0

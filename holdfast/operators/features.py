"""The point-in-time feature table: one row per cohort subscriber as of a snapshot date.

Event tables are aggregated before they are joined. Every join is then one-to-one on the key that the
aggregates are already partitioned by, so each table is shuffled once and there are no hot keys.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.dates import to_date_key, parse_date
from holdfast.functions.sql import literal, quote, quote_all, struct
from holdfast.operators import rollups
from holdfast.operators.frames import (
    derive,
    break_codegen_stage,
    explode_records,
    project,
    summarize,
)
from holdfast.operators.joins import join_lookup
from holdfast.operators.rollups import Measure
from holdfast.schemas import (
    BILLING_FEATURES,
    DEFAULT_SNAPSHOT,
    FEATURE_TABLE,
    KEY,
    LABEL,
    MEMBER_FEATURES,
)

# Null handling. Features not listed in either tuple are filled with 0.
FILLED_WITH_MINUS_ONE = (LABEL, "city", "registered_via", "days_since_last_transaction")
NULLABLE_COLUMNS = (
    KEY,
    "bd",
    "gender",
    "registration_init_time",
    "last_transaction_date",
    "last_membership_expire_date",
)

# Maps each flag to its count column. The flag is 1 if the count is positive.
HISTORY_FLAGS = {
    "has_transaction_history": "total_transactions",
    "has_log_history": "active_days",
}


@dataclass(frozen=True)
class Histories:
    """Source tables for the features. Omit a table to skip its features."""

    members: DataFrame | None = None
    billing_events: DataFrame | None = None
    user_logs: DataFrame | None = None

    def event_tables(
        self,
    ) -> list[tuple[DataFrame, str, Callable[[date], Sequence[Measure]]]]:
        """Return each available event table, its date column and a function mapping a snapshot to its measures."""
        tables = [
            (
                self.billing_events,
                rollups.BILLING_DATE,
                lambda _: rollups.BILLING_MEASURES,
            ),
            (self.user_logs, rollups.LOG_DATE, rollups.listening_measures),
        ]
        return [table for table in tables if table[0] is not None]

    def only_of(self, cohort: DataFrame, max_cohort_rows: int) -> "Histories":
        """Filter each table to the cohort's keys. For a small cohort, this avoids aggregating all other subscribers."""
        keys = cohort.select(KEY)
        tables = {
            name: table for name, table in vars(self).items() if table is not None
        }
        return Histories(
            **{
                name: join_lookup(table, keys, [KEY], max_cohort_rows, "semi")
                for name, table in tables.items()
            }
        )


def history_of(feature: str) -> str | None:
    """Return a feature's source table name, or None for the key and label, which come from the cohort."""
    source_col = HISTORY_FLAGS.get(feature, feature)
    if source_col in (KEY, LABEL):
        return None
    if source_col in MEMBER_FEATURES:
        return "members"
    return "billing_events" if source_col in BILLING_FEATURES else "user_logs"


def build_features(
    cohort: DataFrame, sources: Histories, snapshot: date = DEFAULT_SNAPSHOT
) -> DataFrame:
    """Build the features for each cohort row, ignoring events dated after the snapshot.

    The label is optional. Extra cohort columns are passed through after the feature columns.
    """
    joined = _join_members(cohort, sources)
    for events, date_col, get_measures in sources.event_tables():
        events_as_of = rollups.filter_as_of(events, date_col, snapshot)
        joined = joined.join(
            rollups.total(events_as_of, get_measures(snapshot)), KEY, "left"
        )
    return _finalize_features(joined, sources, literal(snapshot), cohort.columns)


def event_totals(sources: Histories, snapshot: date = DEFAULT_SNAPSHOT) -> DataFrame:
    """Aggregate billing and listening events per subscriber as of the snapshot, for reuse across cohorts."""
    billing, listening = (
        rollups.total(
            rollups.filter_as_of(events, date_col, snapshot), get_measures(snapshot)
        )
        for events, date_col, get_measures in sources.event_tables()
    )
    return billing.join(listening, KEY, "full")


def build_features_from_totals(
    cohort: DataFrame,
    members: DataFrame,
    totals: DataFrame,
    snapshot: date = DEFAULT_SNAPSHOT,
) -> DataFrame:
    """Build a labelled cohort's feature table from :func:`event_totals` output for the same snapshot."""
    cohort_totals = rollups.with_billing_dates(
        cohort.join(totals, KEY, "left"), literal(snapshot)
    )
    return project(
        build_features(cohort_totals, Histories(members), snapshot), *FEATURE_TABLE
    )


def build_feature_snapshots(
    cohort: DataFrame, sources: Histories, snapshots: Sequence[date]
) -> DataFrame:
    """Build features like :func:`build_features`, with one row per subscriber and ``snapshot_date``.

    Each source table is still scanned, shuffled and joined once: the totals for all snapshots are
    computed as columns of one aggregation and exploded into rows only after the joins.
    """
    joined = subscribers = _join_members(cohort, sources)
    records = {snapshot: {"snapshot_date": literal(snapshot)} for snapshot in snapshots}
    for events, date_col, get_measures in sources.event_tables():
        snapshot_measures = []
        for snapshot, record in records.items():
            cutoff = to_date_key(snapshot)
            for name, row_expr, combine in get_measures(snapshot):
                record[name] = f"{name}_{cutoff}"
                as_of_expr = f"IF({date_col} <= {cutoff}, {row_expr}, NULL)"
                snapshot_measures.append(Measure(record[name], as_of_expr, combine))
        events_as_of = rollups.filter_as_of(events, date_col, max(snapshots))
        joined = joined.join(
            rollups.total(events_as_of, snapshot_measures), KEY, "left"
        )
    exploded = explode_records(
        joined, [struct(**record) for record in records.values()], *subscribers.columns
    )
    return _finalize_features(
        exploded, sources, "snapshot_date", [*cohort.columns, "snapshot_date"]
    )


def update_features_incrementally(
    existing: DataFrame,
    updates: Histories,
    snapshot: date = DEFAULT_SNAPSHOT,
    only_touched: bool = False,
) -> DataFrame:
    """Merge new events into existing feature rows without reprocessing earlier events.

    ``updates`` must contain only the new events, plus the full current member table. The output keeps the
    underlying totals as extra columns. A plain cohort is treated as having no prior events.
    With ``only_touched``, only subscribers with a row in every event table of ``updates`` are returned.
    """
    base = existing.drop(*MEMBER_FEATURES, *(ratio.name for ratio in rollups.RATIOS))
    if only_touched:
        joined = _join_members(_add_events(base, updates, snapshot, "inner"), updates)
    else:
        joined = _add_events(_join_members(base, updates), updates, snapshot, "left")
    measure_cols = [
        measure.name
        for _, _, get_measures in updates.event_tables()
        for measure in get_measures(snapshot)
    ]
    return _finalize_features(
        joined, updates, literal(snapshot), [*existing.columns, *measure_cols]
    )


def _add_events(
    df: DataFrame, updates: Histories, snapshot: date, how: str
) -> DataFrame:
    joined = df
    for events, date_col, get_measures in updates.event_tables():
        measures = get_measures(snapshot)
        delta_cols = {
            measure: f"later_{measure.name}"
            for measure in measures
            if measure.name in df.columns
        }
        delta_totals = rollups.total(
            rollups.filter_as_of(events, date_col, snapshot), measures
        )
        joined = joined.join(
            delta_totals.withColumnsRenamed(
                {m.name: name for m, name in delta_cols.items()}
            ),
            KEY,
            how,
        )
        joined = derive(
            joined,
            **{
                m.name: f"coalesce({m.of_two(m.name, name)}, {m.name})"
                for m, name in delta_cols.items()
            },
        )
    return joined


def _join_members(cohort: DataFrame, sources: Histories) -> DataFrame:
    return (
        cohort if sources.members is None else cohort.join(sources.members, KEY, "left")
    )


def _finalize_features(
    joined: DataFrame, sources: Histories, snapshot_expr: str, keep_cols: Sequence[str]
) -> DataFrame:
    """Derive dates, ratios and flags from the joined totals, and fill missing values."""
    joined = break_codegen_stage(joined)
    if sources.members is not None:
        registration_date = parse_date("registration_init_time")
        joined = derive(
            joined,
            registration_init_time=registration_date,
            registration_age_days=f"greatest(datediff({snapshot_expr}, {registration_date}), 0)",
        )
    if sources.billing_events is not None:
        joined = rollups.with_billing_dates(joined, snapshot_expr)
    flags = {
        flag: f"int({count_col} > 0)"
        for flag, count_col in HISTORY_FLAGS.items()
        if count_col in joined.columns
    }
    joined = derive(rollups.with_ratios(joined), **flags)

    available_cols = set(joined.columns)
    features = {
        name: f"CAST({fill_missing(name)} AS {data_type})"
        for name, data_type in FEATURE_TABLE.items()
        if name in available_cols
    }
    return project(
        joined,
        **features,
        **{name: quote(name) for name in keep_cols if name not in features},
    )


def fill_missing(feature: str) -> str:
    """Return SQL that fills a feature's nulls with its default value. Nullable columns are unchanged."""
    if feature in NULLABLE_COLUMNS:
        return feature
    return f"coalesce({feature}, {-1 if feature in FILLED_WITH_MINUS_ONE else 0})"


def look_up(
    features: DataFrame, keys: DataFrame, use_fallback: bool = True
) -> DataFrame:
    """Return ``requested_msno``, ``is_known`` and the feature columns for each distinct key.

    Unknown keys get the features of the subscriber with the smallest key, or nulls if ``use_fallback`` is False.
    """
    lookup = project(
        features, requested_msno=KEY, found=f"struct({quote_all(features.columns)})"
    )
    requested_keys = project(keys, requested_msno=KEY).dropna().distinct()
    feature_struct = F.col("found")
    if use_fallback:
        fallback_row = lookup.filter(
            F.col("requested_msno")
            == summarize(features, first_key=f"min({KEY})").scalar()
        )
        feature_struct = F.coalesce(
            feature_struct, summarize(fallback_row, row="first(found)").scalar()
        )
    joined = requested_keys.join(lookup, "requested_msno", "left").withColumn(
        "answer", feature_struct
    )
    return joined.selectExpr(
        "requested_msno", "found IS NOT NULL AS is_known", "answer.*"
    )

"""Column names, types and defaults shared by all jobs. A schema maps column names to SQL types."""

from collections.abc import Mapping
from datetime import date

Schema = Mapping[str, str]

KEY = "msno"
LABEL = "is_churn"

DEFAULT_SNAPSHOT = date(2017, 2, 28)
DEFAULT_SEED = 42

# The four source tables delivered as CSV. Dates are encoded as yyyyMMdd integers.
SOURCE_TABLES: dict[str, Schema] = {
    "cohort": {KEY: "string", LABEL: "bigint"},
    "members": {
        KEY: "string",
        "city": "bigint",
        "bd": "bigint",
        "gender": "string",
        "registered_via": "bigint",
        "registration_init_time": "bigint",
    },
    "billing_events": {
        KEY: "string",
        "payment_method_id": "bigint",
        "payment_plan_days": "bigint",
        "plan_list_price": "bigint",
        "actual_amount_paid": "bigint",
        "is_auto_renew": "bigint",
        "transaction_date": "bigint",
        "membership_expire_date": "bigint",
        "is_cancel": "bigint",
    },
    "user_logs": {
        KEY: "string",
        "date": "bigint",
        "num_25": "bigint",
        "num_50": "bigint",
        "num_75": "bigint",
        "num_985": "bigint",
        "num_100": "bigint",
        "num_unq": "bigint",
        "total_secs": "double",
    },
}

# Tables of raw, unparsed text: request bodies, log lines and CSV lines.
CAPTURE_TABLES: dict[str, Schema] = {
    "score_requests": {
        "request_id": "bigint",
        "received_at": "timestamp",
        "body": "string",
    },
    "prediction_log": {"line_id": "bigint", "line": "string"},
    "csv_lines": {
        "line_id": "bigint",
        "source_name": "string",
        "file_name": "string",
        "line_no": "bigint",
        "line": "string",
    },
}

MEMBER_FEATURES: Schema = {
    "city": "bigint",
    "bd": "double",
    "gender": "string",
    "registered_via": "bigint",
    "registration_init_time": "date",
    "registration_age_days": "double",
}

BILLING_FEATURES: Schema = {
    "total_transactions": "bigint",
    "total_payment": "double",
    "avg_plan_days": "double",
    "total_cancel_count": "bigint",
    "promo_transaction_count": "bigint",
    "auto_renew_count": "bigint",
    "last_transaction_date": "date",
    "last_membership_expire_date": "date",
    "days_since_last_transaction": "bigint",
    "days_until_membership_expire": "double",
    "avg_payment_value": "double",
    "cancel_rate": "double",
    "promo_ratio": "double",
    "auto_renew_ratio": "double",
}

USAGE_FEATURES: Schema = {
    "total_secs_played": "double",
    "total_unique_songs": "bigint",
    "total_songs_played": "bigint",
    "total_songs_100_percent": "bigint",
    "active_days": "bigint",
    "avg_secs_played_daily": "double",
    "avg_unique_songs_daily": "double",
    "completion_rate": "double",
    "uniqueness_rate": "double",
}

FEATURE_TABLE: Schema = {
    KEY: "string",
    LABEL: "bigint",
    **MEMBER_FEATURES,
    **BILLING_FEATURES,
    **USAGE_FEATURES,
    "recent_30_secs": "double",
    "recent_30_active_days": "bigint",
    "previous_30_secs": "double",
    "previous_30_active_days": "bigint",
    "has_transaction_history": "bigint",
    "has_log_history": "bigint",
    "recent_activity_ratio": "double",
    "recent_listening_ratio": "double",
}

# The fields of a scoring request.
REQUEST_FIELDS: Schema = {
    KEY: "string",
    "city": "bigint",
    "bd": "bigint",
    "gender": "string",
    "registered_via": "bigint",
    "total_transactions": "bigint",
    "total_payment": "double",
    "total_cancel_count": "bigint",
    "promo_transaction_count": "bigint",
    "avg_plan_days": "double",
    "days_since_last_transaction": "bigint",
    "total_secs_played": "double",
    "total_unique_songs": "bigint",
    "total_songs_played": "bigint",
    "total_songs_100_percent": "bigint",
    "active_days": "bigint",
    "active_days_first_half": "bigint",
    "active_days_second_half": "bigint",
    "total_secs_first_half": "double",
    "total_secs_second_half": "double",
}

# Default values for missing request fields. Fields without a default are required.
REQUEST_DEFAULTS: Mapping[str, object] = {
    KEY: "unknown_user",
    "city": 1,
    "bd": 28,
    "gender": "unknown",
    "registered_via": 7,
    "days_since_last_transaction": -1,
    "active_days_first_half": 0,
    "active_days_second_half": 0,
    "total_secs_first_half": 0.0,
    "total_secs_second_half": 0.0,
}

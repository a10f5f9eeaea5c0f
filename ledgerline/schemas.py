"""Declared schemas of the five raw tables.

These are the typed contracts of the raw layer. Loads bind delivered columns
to them by name and cast with ANSI semantics, so a value that does not
convert fails the load instead of turning into NULL.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
MONEY_SUM = T.DecimalType(28, 2)


def _fields(*pairs: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in pairs])


ACCOUNTS = _fields(
    ("account_id", T.StringType()),
    ("account_name", T.StringType()),
    ("industry", T.StringType()),
    ("country", T.StringType()),
    ("signup_date", T.DateType()),
    ("referral_source", T.StringType()),
    ("plan_tier", T.StringType()),
    ("seats", T.IntegerType()),
    ("is_trial", T.BooleanType()),
    ("churn_flag", T.BooleanType()),
)

SUBSCRIPTIONS = _fields(
    ("subscription_id", T.StringType()),
    ("account_id", T.StringType()),
    ("start_date", T.DateType()),
    ("end_date", T.DateType()),
    ("plan_tier", T.StringType()),
    ("seats", T.IntegerType()),
    ("mrr_amount", MONEY),
    ("arr_amount", MONEY),
    ("is_trial", T.BooleanType()),
    ("upgrade_flag", T.BooleanType()),
    ("downgrade_flag", T.BooleanType()),
    ("churn_flag", T.BooleanType()),
    ("billing_frequency", T.StringType()),
    ("auto_renew_flag", T.BooleanType()),
)

FEATURE_USAGE = _fields(
    ("usage_id", T.StringType()),
    ("subscription_id", T.StringType()),
    ("usage_date", T.DateType()),
    ("feature_name", T.StringType()),
    ("usage_count", T.IntegerType()),
    ("usage_duration_secs", T.IntegerType()),
    ("error_count", T.IntegerType()),
    ("is_beta_feature", T.BooleanType()),
)

SUPPORT_TICKETS = _fields(
    ("ticket_id", T.StringType()),
    ("account_id", T.StringType()),
    ("submitted_at", T.TimestampNTZType()),
    ("closed_at", T.TimestampNTZType()),
    ("resolution_time_hours", MONEY),
    ("priority", T.StringType()),
    ("first_response_time_minutes", T.IntegerType()),
    ("satisfaction_score", T.IntegerType()),
    ("escalation_flag", T.BooleanType()),
)

CHURN_EVENTS = _fields(
    ("churn_event_id", T.StringType()),
    ("account_id", T.StringType()),
    ("churn_date", T.DateType()),
    ("reason_code", T.StringType()),
    ("refund_amount_usd", MONEY),
    ("preceding_upgrade_flag", T.BooleanType()),
    ("preceding_downgrade_flag", T.BooleanType()),
    ("is_reactivation", T.BooleanType()),
    ("feedback_text", T.StringType()),
)

# Raw table name -> (delivered schema, primary key or None when unkeyed).
RAW_TABLES: dict[str, tuple[T.StructType, str | None]] = {
    "accounts": (ACCOUNTS, "account_id"),
    "subscriptions": (SUBSCRIPTIONS, "subscription_id"),
    "feature_usage": (FEATURE_USAGE, None),
    "support_tickets": (SUPPORT_TICKETS, "ticket_id"),
    "churn_events": (CHURN_EVENTS, "churn_event_id"),
}


def with_load_stamp(schema: T.StructType) -> T.StructType:
    """The stored raw schema: the delivered columns plus ``ingested_at``."""
    return T.StructType(list(schema.fields) + [T.StructField("ingested_at", T.TimestampNTZType(), True)])

"""Explicit schemas and readers for the raw input tables.

Inputs are read with declared schemas, never inferred, so a malformed file
fails at the scan instead of silently changing a column type.  The one dynamic
part is the journeys table, whose ``touch<N>`` columns are discovered from the
file footer (metadata only) and then declared explicitly.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_TOUCH = re.compile(r"^touch(\d+)$")


_TYPES = {
    "BIGINT": T.LongType(),
    "INT": T.IntegerType(),
    "DOUBLE": T.DoubleType(),
    "BOOLEAN": T.BooleanType(),
    "STRING": T.StringType(),
    "TIMESTAMP": T.TimestampType(),
}


def _struct(spec: str) -> T.StructType:
    """``"a BIGINT, b STRING"`` to a nullable StructType (no session needed)."""
    fields = []
    for part in spec.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


SCHEMAS: dict[str, T.StructType] = {
    "ab_trial": _struct(
        "id BIGINT, date STRING, Variant STRING, purchase_TF BOOLEAN, logged_at TIMESTAMP"
    ),
    "journey_spend": _struct("tier STRING, spend STRING"),
    "tier_spend": _struct("tier STRING, spend STRING"),
    "subscribers": _struct(
        "subid BIGINT, age DOUBLE, num_weekly_services_utilized DOUBLE, "
        "weekly_consumption_hour DOUBLE, num_ideal_streaming_services DOUBLE, "
        "monthly_price DOUBLE, discount_price DOUBLE, join_fee DOUBLE, "
        "months_per_bill_period INT, num_trial_days INT, payment_period INT, "
        "current_sub_TF BOOLEAN, trial_completed BOOLEAN, "
        "initial_credit_card_declined BOOLEAN, male_TF BOOLEAN, package_type STRING, "
        "preferred_genre STRING, intended_use STRING, attribution_technical STRING, "
        "attribution_survey STRING, op_sys STRING, plan_type STRING, payment_type STRING, "
        "country STRING, language STRING, account_creation_date STRING, "
        "trial_end_date STRING, last_payment STRING, next_payment STRING, cancel_date STRING"
    ),
    "subscriber_tiers": _struct("subid BIGINT, tier INT"),
    "visitor_accounts": _struct("visitor_id BIGINT, subid BIGINT"),
    "transactions": _struct(
        "ticket_id BIGINT, order_timestamp STRING, location INT, item_name STRING, "
        "item_count INT, lat DOUBLE, long DOUBLE"
    ),
    "churn_subscribers": _struct(
        "subid BIGINT, churn_TF INT, age DOUBLE, income DOUBLE, hours DOUBLE, female INT"
    ),
}

JOURNEY_FIXED = _struct("journey_id BIGINT, convert_TF BOOLEAN, tier INT")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def source_pattern(path: str) -> str:
    """A pattern that matches ``path`` alone.

    A stream takes a plain path for a folder; through a pattern it reads a single file too.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def touch_columns(columns: list[str]) -> list[str]:
    """Columns named ``touch<N>``, ordered by N (so touch10 follows touch9)."""
    found = [(int(m.group(1)), c) for c in columns if (m := _TOUCH.match(c))]
    return [c for _, c in sorted(found)]


def journey_schema(spark: SparkSession, path: str) -> T.StructType:
    """Explicit journeys schema with as many touch columns as the file holds."""
    names = spark.read.parquet(path).columns  # footer only, no data scan
    fields = list(JOURNEY_FIXED.fields)
    fields += [T.StructField(c, T.StringType(), True) for c in touch_columns(names)]
    return T.StructType(fields)


def table_schema(spark: SparkSession, data_dir: str, name: str) -> T.StructType:
    """The declared schema of a raw table."""
    return journey_schema(spark, table_path(data_dir, name)) if name == "journeys" else SCHEMAS[name]


def _nan_to_null(df: DataFrame) -> DataFrame:
    doubles = [f.name for f in df.schema.fields if isinstance(f.dataType, T.DoubleType)]
    if not doubles:
        return df
    return df.withColumns(
        {c: F.when(F.isnan(F.col(c)), F.lit(None)).otherwise(F.col(c)) for c in doubles}
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table from ``<data_dir>/<name>.parquet`` with its declared schema.

    Subscriber doubles have NaN turned into NULL so that counts, means and
    orderings treat a missing value as missing.
    """
    df = spark.read.schema(table_schema(spark, data_dir, name)).parquet(table_path(data_dir, name))
    if name == "subscribers":
        df = _nan_to_null(df)
    return df

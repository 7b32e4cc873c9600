"""Typed readers and writers for the raw study tables.

Each modality is one table (Parquet by default) named after the modality under
a root folder.  Readers apply a fixed schema, so types never depend on
inference, and fail early when a table or a required column is missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from anchorwise.functions.expressions import nan_to_null_all

S, D, TS, DT, L, I = (T.StringType(), T.DoubleType(), T.TimestampType(),
                      T.DateType(), T.LongType(), T.IntegerType())


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The documented schema of every raw modality.
SCHEMAS: dict[str, T.StructType] = {
    "roster": _schema(("participant_id", S), ("site", S), ("enrolled_on", DT),
                      ("device_model", S), ("age_band", S), ("cohort", S)),
    "sleep_episodes": _schema(("episode_id", L), ("participant_id", S),
                              ("bedtime_start_timestamp", TS),
                              ("onset_latency_seconds", D), ("source", S),
                              ("recorded_at", TS)),
    "hrv_readings": _schema(("participant_id", S), ("ts", TS), ("hr", D),
                            ("hrv_rmssd", D), ("hrv_sdnn", D), ("ingested_at", TS)),
    "step_counts": _schema(("participant_id", S), ("ts", TS), ("interval_s", I),
                           ("steps", D), ("ingested_at", TS)),
    "context_log": _schema(("participant_id", S), ("ts", TS), ("category", S),
                           ("duration_min", D), ("detail", S)),
    "mood_reports": _schema(("record_id", L), ("participant_id", S), ("ts", TS),
                            ("mood", D), ("stress", D), ("energy", D),
                            ("answers", T.ArrayType(I)), ("note", S)),
    "daily_scores": _schema(("participant_id", S), ("day", DT), ("activity_score", S),
                            ("readiness_score", S), ("synced_at", TS)),
}

# Columns that identify a copy: rows equal on these are whole-row repeats.
COPY_KEYS: dict[str, list[str]] = {
    "sleep_episodes": ["episode_id"],
    "mood_reports": ["record_id"],
    "daily_scores": ["participant_id", "day", "synced_at"],
}

MODALITIES = ["sleep_episodes", "hrv_readings", "step_counts", "context_log",
              "mood_reports", "daily_scores"]
RAW_TABLES = ["roster", *MODALITIES]


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    return f"{root.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, root: str, name: str,
               schema: T.StructType | None = None, fmt: str = "parquet") -> DataFrame:
    """Read one table with an explicit schema.

    Raises ``FileNotFoundError`` when the table is absent and ``ValueError``
    when the stored data lacks a column of the schema (Spark would otherwise
    return a silent all-null column).
    """
    schema = schema or SCHEMAS[name]
    path = table_path(root, name, fmt)
    reader = spark.read
    if fmt == "csv":
        reader = reader.option("header", True)
    try:
        stored = reader.load(path, format=fmt).schema
    except Exception as exc:  # AnalysisException: path does not exist
        raise FileNotFoundError(f"table {name!r} not found at {path}") from exc
    missing = [f.name for f in schema.fields if f.name not in stored.fieldNames()]
    if missing:
        raise ValueError(f"table {name!r} lacks required columns {missing}")
    return reader.schema(schema).load(path, format=fmt)


def load_tables(spark: SparkSession, root: str, names=None) -> dict[str, DataFrame]:
    return {n: read_table(spark, root, n) for n in (names or RAW_TABLES)}


def distinct_rows(df: DataFrame, name: str | None = None) -> DataFrame:
    """Drop exact repeat rows.

    When the table promises that rows equal on a key are copies, the key alone
    is hashed and compared, which is cheaper than comparing every column.
    Spark compares NaN equal to NaN and null equal to null.
    """
    keys = COPY_KEYS.get(name or "")
    return df.dropDuplicates(keys) if keys else df.dropDuplicates()


def clean_table(df: DataFrame, name: str | None = None) -> DataFrame:
    """Exact repeats removed, then NaN in floating columns turned into null."""
    return nan_to_null_all(distinct_rows(df, name))


def write_table(df: DataFrame, path: str, partition_by=None, fmt: str = "parquet") -> None:
    """Overwrite ``path`` with ``df``; optional Hive-style partition columns."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer = writer.option("header", True)
    writer.format(fmt).save(path)


def write_json(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with JSON Lines records (array columns kept as lists)."""
    df.write.mode("overwrite").json(path)

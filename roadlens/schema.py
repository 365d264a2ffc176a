"""Declared schemas and the column vocabulary shared by every job."""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

KEY = "bookingID"
TIME = "second"
LABEL = "label"

# Telemetry measurement columns in stored order (all DOUBLE).
MEASURES = [
    "Accuracy",
    "Bearing",
    "acceleration_x",
    "acceleration_y",
    "acceleration_z",
    "gyro_x",
    "gyro_y",
    "gyro_z",
    "second",
    "Speed",
]
ACCEL = ["acceleration_x", "acceleration_y", "acceleration_z"]
GYRO = ["gyro_x", "gyro_y", "gyro_z"]
MOTION = ACCEL + GYRO
# The seven channels of a trip's sensor vector (recurrence plots, features).
SENSOR_VECTOR = MOTION + ["Speed"]

TELEMETRY_SCHEMA = StructType(
    [StructField(KEY, LongType(), False)]
    + [StructField(c, DoubleType(), True) for c in MEASURES]
    + [StructField("recv_ts", TimestampNTZType(), False)]
)
TELEMETRY_COLUMNS = [f.name for f in TELEMETRY_SCHEMA.fields]

LABELS_SCHEMA = StructType(
    [StructField(KEY, LongType(), False), StructField(LABEL, IntegerType(), True)]
)

PREDICTIONS_SCHEMA = StructType(
    [
        StructField(KEY, LongType(), False),
        StructField("model_tag", StringType(), False),
        StructField("prediction", IntegerType(), True),
        StructField("probability", DoubleType(), True),
        StructField("scored_at", TimestampNTZType(), False),
    ]
)

FIT_HISTORY_SCHEMA = StructType(
    [
        StructField("run_id", StringType(), False),
        StructField("model_family", StringType(), False),
        StructField("round", IntegerType(), False),
        StructField("loss", DoubleType(), True),
        StructField("val_loss", DoubleType(), True),
        StructField("acc", DoubleType(), True),
        StructField("val_acc", DoubleType(), True),
        StructField("auc", DoubleType(), True),
        StructField("val_auc", DoubleType(), True),
        StructField("logged_at", TimestampNTZType(), False),
    ]
)

DICTIONARY_SCHEMA = StructType(
    [
        StructField("column_name", StringType(), False),
        StructField("unit", StringType(), False),
        StructField("valid_min", DoubleType(), True),
        StructField("valid_max", DoubleType(), True),
        StructField("description", StringType(), False),
    ]
)

LOGGER_SCHEMA = StructType(
    [StructField(KEY, LongType(), False)]
    + [StructField(c, DoubleType(), True) for c in ["second", *MOTION, "Speed"]]
)

SESSIONS_SCHEMA = StructType(
    [
        StructField("session_id", LongType(), False),
        StructField("device_id", LongType(), False),
        StructField("opened_at", TimestampNTZType(), False),
        StructField("closed_at", TimestampNTZType(), True),
    ]
)

SCHEMAS = {
    "telemetry": TELEMETRY_SCHEMA,
    "trip_labels": LABELS_SCHEMA,
    "trip_predictions": PREDICTIONS_SCHEMA,
    "fit_history": FIT_HISTORY_SCHEMA,
    "sensor_dictionary": DICTIONARY_SCHEMA,
    "logger_samples": LOGGER_SCHEMA,
    "device_sessions": SESSIONS_SCHEMA,
}

# Feature channels: short feature name -> telemetry column.
FEATURE_CHANNELS = {
    "acc_x": "acceleration_x",
    "acc_y": "acceleration_y",
    "acc_z": "acceleration_z",
    "gyro_x": "gyro_x",
    "gyro_y": "gyro_y",
    "gyro_z": "gyro_z",
    "Speed": "Speed",
}
# Per-channel statistics, in feature-table order.
STATS = ["min", "max", "mean", "p50", "var", "std", "skew", "kurt", "mad", "p25", "p75"]
SENSOR_FEATURES = [f"{s}_{c}" for c in FEATURE_CHANNELS for s in STATS]
SUPPORT_FEATURES = [
    "min_accuracy",
    "median_accuracy",
    "p75_accuracy",
    "max_accuracy",
    "rec_cnt",
    "max_sec",
]
TRIP_FEATURES = SENSOR_FEATURES + SUPPORT_FEATURES

# Filtered feature set: the low-passed motion channels plus raw speed.
FILTERED_CHANNELS = {
    "acc_x": "acc_x_transform",
    "acc_y": "acc_y_transform",
    "acc_z": "acc_z_transform",
    "gyro_x": "gyro_x_transform",
    "gyro_y": "gyro_y_transform",
    "gyro_z": "gyro_z_transform",
    "Speed": "Speed",
}
FILTERED_MODEL_FEATURES = [f"{s}_{c}" for c in FILTERED_CHANNELS for s in STATS] + [
    "total_magnitude"
]

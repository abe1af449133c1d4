"""Schemas and constants shared by every job."""

from pyspark.sql import types as T

# The four sensor channels, in the channel order of the network's input tensor.
SENSORS = ("voltage", "current", "temperature", "irradiance")

# Fault class names, indexed by class id 0..5.
FAULT_CLASS_NAMES = ("Line-Line", "Line-Ground", "Open Circuit", "Partial Shading", "Arc Fault", "none")

# A panel reports every 20 s, so a complete day holds 4,320 readings of 34 payload bytes.
CADENCE_SECONDS = 20
READINGS_PER_DAY = 4320
PAYLOAD_BYTES_PER_READING = 34

DEFAULT_TOPIC = "solar.segment.01"
READINGS_TOPIC = "solar.segment.02"

# Image geometry fed to the network: 64 wavelet scales by 64 pooled time bins, four channels.
N_SCALES = 64
N_BINS = 64
FEATURE_LENGTH = N_SCALES * N_BINS
TENSOR_LENGTH = FEATURE_LENGTH * len(SENSORS)

READING_SCHEMA = T.StructType(
    [
        T.StructField("deviceID", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("voltage", T.FloatType()),
        T.StructField("current", T.FloatType()),
        T.StructField("temperature", T.FloatType()),
        T.StructField("irradiance", T.FloatType()),
    ]
)

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

METRICS_SCHEMA = T.StructType(
    [
        T.StructField("ts", T.TimestampType()),
        T.StructField("application_id", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("worker_type", T.StringType()),
        T.StructField("capacity_type", T.StringType()),
        T.StructField("value", T.DoubleType()),
    ]
)


def vector_column(sensor: str) -> str:
    """Name of a sensor's normalised feature vector in silver and gold."""
    return f"normalized_{sensor}_cwt_vector"


SILVER_VECTOR_COLUMNS = tuple(vector_column(s) for s in SENSORS)
SILVER_COLUMNS = ("topic", "day", "deviceID", "period", "n") + SILVER_VECTOR_COLUMNS
GOLD_COLUMNS = SILVER_COLUMNS + ("probabilities", "fault_class", "fault_name")

SILVER_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("deviceID", T.StringType()),
        T.StructField("period", T.TimestampType()),
        T.StructField("n", T.IntegerType()),
    ]
    + [T.StructField(c, T.ArrayType(T.FloatType())) for c in SILVER_VECTOR_COLUMNS]
)

GOLD_SCHEMA = T.StructType(
    SILVER_SCHEMA.fields
    + [
        T.StructField("probabilities", T.ArrayType(T.FloatType())),
        T.StructField("fault_class", T.IntegerType()),
        T.StructField("fault_name", T.StringType()),
    ]
)

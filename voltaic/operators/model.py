"""Scoring device-day features with the stored network, on the executors.

The weights table has one row per parameter (`name, shape, values`), 2.16 million values in
all. Its size is fixed by the network, not by the data, so it is checked against the
expected names and shapes, collected once and shipped to every executor as a broadcast
variable. Tensors are scored in Arrow batches, a few at a time, where they already are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltaic.functions import network as nn
from voltaic.schemas import FAULT_CLASS_NAMES, FEATURE_LENGTH, SENSORS, vector_column

ROWS_AT_ONCE = 32
WEIGHTS_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("shape", T.ArrayType(T.IntegerType())),
        T.StructField("values", T.ArrayType(T.FloatType())),
    ]
)


def load_parameters(weights: DataFrame) -> dict:
    """Collect a weights table into NumPy arrays after checking its names and shapes."""
    names = [r["name"] for r in weights.select("name").collect()]
    if sorted(names) != sorted(nn.PARAMETER_NAMES):
        raise ValueError(f"weights table must hold exactly {nn.PARAMETER_NAMES}, got {names}")
    table = weights.select("name", "shape", "values").toArrow()
    params = {}
    for i, name in enumerate(table.column("name").to_pylist()):
        shape = tuple(table.column("shape")[i].as_py())
        if shape != nn.parameter_shape(name):
            raise ValueError(f"{name} has shape {shape}, expected {nn.parameter_shape(name)}")
        values = table.column("values")[i].values.to_numpy(zero_copy_only=False)
        params[name] = np.asarray(values, dtype=np.float64).reshape(shape)
    return params


def parameters_frame(spark: SparkSession, params: dict) -> DataFrame:
    """A weights table in the stored layout: row-major values of each parameter."""
    arrays = [params[name] for name in nn.PARAMETER_NAMES]
    rows = pa.table({
        "name": pa.array(nn.PARAMETER_NAMES),
        "shape": pa.array([a.shape for a in arrays], pa.list_(pa.int32())),
        "values": pa.array([a.astype(np.float32).ravel() for a in arrays], pa.list_(pa.float32())),
    })
    # As an Arrow table: millions of single Python numbers would take many seconds.
    return spark.createDataFrame(rows, WEIGHTS_SCHEMA)


def stacked_tensors(arrays: list[pa.Array], kind=np.float64) -> tuple[np.ndarray, np.ndarray]:
    """Four list arrays of 4,096 floats -> (B, 64, 64, 4) tensors of `kind` and a row-valid mask."""
    n = len(arrays[0])
    valid = np.ones(n, dtype=bool)
    chans = []
    for arr in arrays:
        arr = arr.cast(pa.large_list(pa.from_numpy_dtype(kind)))
        valid &= ~np.asarray(arr.is_null().to_numpy(zero_copy_only=False), dtype=bool)
        lengths = np.asarray(arr.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
        valid &= lengths == FEATURE_LENGTH
        chans.append(arr)
    x = np.zeros((n, FEATURE_LENGTH, len(arrays)), dtype=kind)
    idx = np.nonzero(valid)[0]
    for c, arr in enumerate(chans):
        if len(idx):
            flat = arr.take(pa.array(idx)).flatten().to_numpy(zero_copy_only=False)
            x[idx, :, c] = np.nan_to_num(flat.reshape(len(idx), FEATURE_LENGTH), nan=0.0)
    return x.reshape(n, 64, 64, len(arrays)), valid


def _in_slices(arrays: list[pa.Array], width: int, network, kind=np.float64) -> tuple[np.ndarray, np.ndarray]:
    """`network` of each row's tensor, (B, `width`), and a row-valid mask.

    An Arrow batch may hold a thousand rows. Their tensors are made `ROWS_AT_ONCE` at a time, so that
    memory does not follow the size of the batch.
    """
    out, known = np.zeros((len(arrays[0]), width)), np.zeros(len(arrays[0]), dtype=bool)
    for i in range(0, len(out), ROWS_AT_ONCE):
        x, valid = stacked_tensors([a.slice(i, ROWS_AT_ONCE) for a in arrays], kind)
        known[i : i + ROWS_AT_ONCE] = valid
        if valid.any():
            out[i : i + ROWS_AT_ONCE][valid] = network(x[valid])
    return out, known


def probabilities_udf(spark: SparkSession, params: dict):
    """An Arrow UDF of four feature vectors returning the six class probabilities.

    A NaN element, which a series with gaps can leave, counts as 0, the low end of the scaled
    range. A missing vector or one of another length gives null.
    """
    shipped = spark.sparkContext.broadcast({k: v.astype(np.float32) for k, v in params.items()})

    @F.arrow_udf(T.ArrayType(T.FloatType()))
    def probabilities(v: pa.Array, c: pa.Array, t: pa.Array, i: pa.Array) -> pa.Array:
        out, valid = _in_slices([v, c, t, i], nn.N_CLASSES, lambda x: nn.predict_single(shipped.value, x), np.float32)
        offsets = pa.array(np.arange(0, (len(valid) + 1) * nn.N_CLASSES, nn.N_CLASSES, dtype=np.int32))
        values = pa.array(out.astype(np.float32).ravel(), type=pa.float32())
        return pa.ListArray.from_arrays(offsets, values, mask=pa.array(~valid))

    return probabilities


def last_hidden_udf(spark: SparkSession, params: dict):
    """An Arrow UDF of four feature vectors returning what the network's last layer receives.

    Missing values are treated as in `probabilities_udf`.
    """
    shipped = spark.sparkContext.broadcast({k: v.astype(np.float32) for k, v in params.items()})

    @F.arrow_udf(T.ArrayType(T.DoubleType()))
    def hidden(v: pa.Array, c: pa.Array, t: pa.Array, i: pa.Array) -> pa.Array:
        p = {k: np.asarray(a, dtype=np.float64) for k, a in shipped.value.items()}
        width = nn.LAYER_SHAPES["dense3"][0]
        out, valid = _in_slices([v, c, t, i], width, lambda x: nn.last_hidden(p, x))
        offsets = pa.array(np.arange(0, (len(valid) + 1) * width, width, dtype=np.int32))
        return pa.ListArray.from_arrays(offsets, pa.array(out.ravel()), mask=pa.array(~valid))

    return hidden


def last_layer_udf(kernel: np.ndarray, bias: np.ndarray):
    """An Arrow UDF of `last_hidden_udf` results returning the class probabilities of a last layer."""

    @F.arrow_udf(T.ArrayType(T.FloatType()))
    def probabilities(hidden: pa.Array) -> pa.Array:
        known = hidden.is_valid()
        x = hidden.filter(known).flatten().to_numpy(zero_copy_only=False).reshape(-1, kernel.shape[0])
        found = iter(nn.softmax(x @ kernel + bias).astype(np.float32))
        return pa.array([next(found) if ok else None for ok in known.to_pylist()], pa.list_(pa.float32()))

    return probabilities


def argmax_class(probabilities: Column) -> Column:
    """0-based index of the largest probability; the first wins a tie."""
    return (F.array_position(probabilities, F.array_max(probabilities)) - 1).cast("int")


def fault_name(fault_class: Column) -> Column:
    """Name of a class index."""
    names = F.array(*[F.lit(n) for n in FAULT_CLASS_NAMES])
    return F.element_at(names, fault_class + 1)


def stack_channels(vectors: list[Column]) -> Column:
    """Interleave the four sensor vectors channels-last: element ((scale-1)*64+pos)*4 + c."""
    zipped = F.arrays_zip(*[v.alias(f"c{i}") for i, v in enumerate(vectors)])
    return F.flatten(F.transform(zipped, lambda z: F.array(*[z[f"c{i}"] for i in range(len(vectors))])))


def score(features: DataFrame, params: dict | None, spark: SparkSession | None = None, probs=None) -> DataFrame:
    """Add `probabilities`, `fault_class` and `fault_name` to rows of silver features.

    Pass `probs` (from `probabilities_udf`) to reuse one weight broadcast across many calls,
    as a stream does across micro-batches.
    """
    spark = spark or features.sparkSession
    probs = probs or probabilities_udf(spark, params)
    scored = features.withColumn("probabilities", probs(*[F.col(vector_column(s)) for s in SENSORS]))
    return scored.withColumn("fault_class", argmax_class(F.col("probabilities"))).withColumn(
        "fault_name", fault_name(F.col("fault_class"))
    )

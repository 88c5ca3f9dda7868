"""Staged granule files as dense-grid rows.

Granule files are read with Spark's ``binaryFile`` source (one row per file,
path and content) and decoded on the executors by a pluggable decoder,
batch by batch through Arrow, into rows of the dense-grid schema. The
decoder receives the file bytes and returns the axis arrays, the axis order,
the fill value and the variable arrays; flattening is then done by
:func:`hydrogrid.operators.grids.flatten_granules`.

The built-in decoder reads NumPy ``.npz`` archives. Formats such as HDF5 or
NetCDF need their own decoder built on a library of the user's choice.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from hydrogrid import schemas, session

Decoded = dict


def npz_decoder(content: bytes) -> Decoded:
    """Decode a ``.npz`` granule with arrays ``granule_id``, ``short_name``,
    ``axis_order``, ``time_start_sec``, ``lon``, ``lat``, ``fill_value`` and
    any of the variable arrays (3-D in axis order, or already flat)."""
    with np.load(io.BytesIO(content), allow_pickle=False) as z:
        out = {k: z[k] for k in z.files}
    return out


def encode_npz(row: dict) -> bytes:
    """Encode one dense-grid row as a ``.npz`` granule (inverse of the decoder)."""
    arrays = {}
    for k, v in row.items():
        if v is None:
            continue
        if k in ("granule_id",):
            arrays[k] = np.array(v, dtype=np.int64)
        elif k in ("short_name", "axis_order"):
            arrays[k] = np.array(v)
        elif k == "fill_value":
            arrays[k] = np.array(v, dtype=np.float32)
        elif k == "time_start_sec":
            arrays[k] = np.asarray(v, dtype=np.int64)
        elif k in ("lon", "lat"):
            arrays[k] = np.asarray(v, dtype=np.float64)
        else:
            arrays[k] = np.asarray(v, dtype=np.float32)
    buf = io.BytesIO()
    np.savez(buf, **arrays)
    return buf.getvalue()


def _list_column(arrays: list, dtype, pa_type) -> pa.Array:
    """An Arrow list column built from NumPy buffers (None for a missing layer)."""
    lengths = [0 if a is None else int(np.asarray(a).size) for a in arrays]
    offsets = np.zeros(len(arrays) + 1, dtype=np.int32)
    np.cumsum(lengths, out=offsets[1:])
    present = [np.asarray(a, dtype=dtype).ravel() for a in arrays if a is not None]
    values = np.concatenate(present) if present else np.zeros(0, dtype=dtype)
    mask = pa.array([a is None for a in arrays])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, type=pa_type), mask=mask)


def _batch(decoded: list[Decoded], variables: Sequence[str], schema: pa.Schema) -> pa.RecordBatch:
    """One Arrow batch of dense-grid rows from decoded granules."""
    def scalar(key, cast):
        return [cast(np.asarray(d[key]).item()) for d in decoded]

    columns = [
        pa.array(scalar("granule_id", int), pa.int64()),
        pa.array(scalar("short_name", str), pa.string()),
        pa.array(scalar("axis_order", str), pa.string()),
        _list_column([d["time_start_sec"] for d in decoded], np.int64, pa.int64()),
        _list_column([d["lon"] for d in decoded], np.float64, pa.float64()),
        _list_column([d["lat"] for d in decoded], np.float64, pa.float64()),
        pa.array(np.array(scalar("fill_value", float), dtype=np.float32), pa.float32()),
    ]
    columns += [_list_column([d.get(v) for d in decoded], np.float32, pa.float32()) for v in variables]
    return pa.RecordBatch.from_arrays(columns, schema=schema)


def read_granules(
    spark: SparkSession,
    paths: str | Sequence[str],
    decoder: Callable[[bytes], Decoded] = npz_decoder,
    variables: Sequence[str] = ("precipitation", "randomError", "Evap_tavg", "Tair_f_tavg"),
    glob: str | None = None,
) -> DataFrame:
    """Decode staged granule files into dense-grid rows (one per file).

    ``variables`` picks the layers to keep; a layer absent from a file is
    null for that granule. Each file is decoded whole by one task, so granule
    files should stay well below the 2 GB ``binaryFile`` limit.
    """
    session.ship_package(spark)
    reader = spark.read.format("binaryFile")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    files = reader.load(paths if isinstance(paths, str) else list(paths)).select("content")
    variables = list(variables)
    axes = ("granule_id", "short_name", "axis_order", "time_start_sec", "lon", "lat", "fill_value")
    out_schema = T.StructType(
        [schemas.DENSE_GRANULES[n] for n in axes]
        + [T.StructField(v, T.ArrayType(T.FloatType()), True) for v in variables]
    )
    arrow_schema = pa.schema(
        [
            ("granule_id", pa.int64()),
            ("short_name", pa.string()),
            ("axis_order", pa.string()),
            ("time_start_sec", pa.list_(pa.int64())),
            ("lon", pa.list_(pa.float64())),
            ("lat", pa.list_(pa.float64())),
            ("fill_value", pa.float32()),
            *[(v, pa.list_(pa.float32())) for v in variables],
        ]
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                yield _batch([decoder(content.as_py())], variables, arrow_schema)

    return files.mapInArrow(decode, out_schema)

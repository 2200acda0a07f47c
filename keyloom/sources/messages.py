"""Message streams: any Spark streaming source projected to (payload, attributes)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType

from keyloom.sources.paths import stream_source_path


def read_messages(spark: SparkSession, path: str, fmt: str = "parquet",
                  schema: StructType | str | None = None, options: dict | None = None,
                  extra_columns: tuple[str, ...] = ("message_id", "publish_time")) -> DataFrame:
    """Read a stream of messages and keep their payload bytes and attributes.

    ``fmt`` is any file or connector source Spark has (parquet, json, ...);
    file sources need ``schema`` unless the folder already holds files to
    take it from.  A string payload is encoded as UTF-8; a missing
    ``attributes`` column becomes NULL.  ``extra_columns`` that exist are kept.
    """
    reader = spark.readStream.format(fmt).options(**(options or {}))
    if schema is None and fmt in ("parquet", "json", "csv", "orc", "text"):
        schema = spark.read.format(fmt).options(**(options or {})).load(path).schema
    if schema is not None:
        reader = reader.schema(schema)
    raw = reader.load(stream_source_path(path))
    cols = set(raw.columns)
    payload = F.col("payload")
    if raw.schema["payload"].dataType != BinaryType():
        payload = F.encode(payload.cast("string"), "UTF-8")
    attrs = F.col("attributes") if "attributes" in cols else \
        F.lit(None).cast("map<string,string>")
    keep = [c for c in extra_columns if c in cols]
    return raw.select(*keep, payload.alias("payload"), attrs.alias("attributes"))

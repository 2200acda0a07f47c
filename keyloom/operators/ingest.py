"""Typed ingest of raw text: integers, key/value pairs, text lines, messages.

Each parser keeps every input row and adds a ``valid`` flag and a
``reason`` so a job can route bad rows to a quarantine table instead of
losing them; ``require_valid`` turns the first bad row into a job failure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.functions.messages import decode_payloads
from keyloom.functions.parsing import int32_value, pair_fields, split_lines, split_records


def ingest_ints(df: DataFrame, text: str = "value", out: str = "n") -> DataFrame:
    """Parse a text column as a 32-bit integer (``out INT``), flagging bad rows."""
    n = int32_value(text)
    return df.select("*", n.cast("int").alias(out), n.isNotNull().alias("valid"),
                     F.when(n.isNull(), F.lit("bad_integer")).alias("reason"))


def ingest_pairs(df: DataFrame, line: str = "line", key: str = "key",
                 value: str = "value") -> DataFrame:
    """Split ``key,value`` lines into string key and value, flagging bad lines."""
    is_pair, k, v = pair_fields(line)
    return df.select("*", k.alias(key), v.alias(value), is_pair.alias("valid"),
                     F.when(~is_pair, F.lit("not_a_pair")).alias("reason"))


def ingest_int_pairs(df: DataFrame, line: str = "line", key: str = "key",
                     value: str = "value") -> DataFrame:
    """Split ``key,value`` lines with a 32-bit integer value, flagging bad lines."""
    is_pair, k, v = pair_fields(line)
    n = int32_value(v)
    valid = is_pair & n.isNotNull()
    reason = F.when(~is_pair, "not_a_pair").when(n.isNull(), "bad_integer")
    return df.select("*", k.alias(key), n.cast("int").alias(value), valid.alias("valid"),
                     reason.alias("reason"))


def explode_records(df: DataFrame, body: str = "body", drop_body: bool = True) -> DataFrame:
    """One row per record of each body: ``record_no`` (1-based) and ``record``.

    Records are the pieces ending in comma + LF plus a nonempty rest; NULL
    bodies give no rows.
    """
    keep = [c for c in df.columns if not (drop_body and c == body)]
    return df.select(*keep, F.posexplode(split_records(body)).alias("pos", "record")) \
             .select(*keep, (F.col("pos") + 1).cast("int").alias("record_no"), "record")


def ingest_records(df: DataFrame, body: str = "body") -> DataFrame:
    """Records of integer files as ``value INT`` with ``valid``/``reason`` flags."""
    return explode_records(df, body).transform(lambda d: ingest_ints(d, "record", "value"))


def explode_lines(df: DataFrame, body: str = "body", drop_body: bool = True) -> DataFrame:
    """One row per line of each text body: ``line_no`` (1-based) and ``line``.

    Lines end at LF, CR or CRLF; blank lines are kept; NULL bodies give none.
    """
    keep = [c for c in df.columns if not (drop_body and c == body)]
    return df.select(*keep, F.posexplode(split_lines(body)).alias("pos", "line")) \
             .select(*keep, (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def ingest_json(df: DataFrame, payload: str = "payload") -> DataFrame:
    """Decode message payloads: ``outcome``, the text fields and ``amount``.

    ``valid`` is true for outcome 'valid'; ``reason`` holds the other outcomes.
    """
    return (decode_payloads(df, payload)
              .withColumn("valid", F.col("outcome") == "valid")
              .withColumn("reason", F.when(~F.col("valid"), F.col("outcome"))))


def require_valid(df: DataFrame, what: Column | str, valid: str = "valid") -> DataFrame:
    """Fail the job at the first invalid row instead of quarantining it.

    The check is folded into every output column, so no projection can prune
    it away; ``what`` describes the offending row in the error message.
    """
    desc = F.col(what) if isinstance(what, str) else what
    fail = F.raise_error(F.concat(F.lit("invalid input row: "), desc.cast("string")))
    guarded = [F.when(F.col(valid), F.col(c)).otherwise(fail.cast(df.schema[c].dataType)).alias(c)
               for c in df.columns]
    return df.select(*guarded)


def split_valid(df: DataFrame, valid: str = "valid") -> tuple[DataFrame, DataFrame]:
    """(valid rows, invalid rows) of a flagged DataFrame."""
    return df.where(F.col(valid)), df.where(~F.col(valid))

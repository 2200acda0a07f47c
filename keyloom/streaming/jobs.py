"""Restartable streaming jobs over the raw tables.

Each job has three parts:

* ``run_<job>(spark, source..., out_root, checkpoint, ...)`` starts the
  query.  Copies are removed with streaming ``dropDuplicates`` on the id
  (state in the checkpoint), then every micro-batch writes its small
  partial results (and its quarantine) under ``batch_id=<id>`` folders,
  idempotently.
* ``<job>_view(spark, out_root)`` merges what has landed into the current
  result; after the input is drained it equals the batch job.
* ``<job>(spark, tables_dir)`` drains the table as a stream (``availableNow``)
  into a fresh folder under the session's checkpoint folder and returns the
  final view.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyloom.functions.render import render_groups
from keyloom.operators.ingest import explode_lines, ingest_int_pairs, ingest_json, ingest_pairs
from keyloom.operators.route import DEFAULT_KEYWORD_RULES, keyword_route
from keyloom.operators.windows import group_into_batches
from keyloom.plans.numbers import figures_per_file
from keyloom.plans.text import longest_of_each_file
from keyloom.plans.transactions import DIGEST_BAGS, PANE_DELAY_SECONDS
from keyloom.session import fresh_dir, table_path
from keyloom.sources.messages import read_messages
from keyloom.sources.sinks import write_panes
from keyloom.streaming.common import BATCH_COLUMN, read_batches, run_to_end, start, stream_table, write_batch
from keyloom.streaming.live_panes import LivePanes, merged_panes, open_panes, with_heartbeat
from keyloom.streaming.versions import MergedTable, Versions
from keyloom.functions.parsing import split_records, int32_value

LINE_COLUMNS = ("line_id", "path", "line_no", "line")


def _dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    base = fresh_dir(spark, name)
    return os.path.join(base, "out"), os.path.join(base, "checkpoint")


def _persisted(batch: DataFrame, fn):
    batch = batch.persist()
    try:
        fn(batch)
    finally:
        batch.unpersist()


# --- keyed totals and means -------------------------------------------------

KEYED_PARTIAL_SCHEMA = "key string, total bigint, lines bigint, batch_id bigint"


def run_stream_keyed(spark: SparkSession, source: str, out_root: str, checkpoint: str,
                     available_now: bool = True, max_files_per_trigger: int | None = None
                     ) -> StreamingQuery:
    """Stream key,value lines into per-batch (key, total, lines) partials.

    Bad lines go to ``out_root/quarantine`` with line_id and raw text.
    """
    lines = stream_table(spark, source, LINE_COLUMNS, max_files_per_trigger).dropDuplicates(["line_id"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        def work(b: DataFrame) -> None:
            parsed = ingest_int_pairs(b, "line", "key", "value")
            write_batch(parsed.where(~F.col("valid")).select(*LINE_COLUMNS, "reason"),
                        os.path.join(out_root, "quarantine"), batch_id)
            partial = parsed.where("valid").groupBy("key").agg(
                F.sum(F.col("value").cast("bigint")).alias("total"),
                F.count(F.lit(1)).alias("lines"))
            write_batch(partial, os.path.join(out_root, "partials"), batch_id)
        _persisted(batch, work)

    return start(lines, handle, checkpoint, available_now)


def keyed_view(spark: SparkSession, out_root: str) -> DataFrame:
    parts = read_batches(spark, os.path.join(out_root, "partials"), KEYED_PARTIAL_SCHEMA)
    return parts.groupBy("key").agg(F.sum("total").alias("total"), F.sum("lines").alias("lines"))


def _drain_keyed(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ck = _dirs(spark, "stream-keyed")
    run_to_end(run_stream_keyed(spark, table_path(tables_dir, "keyed_lines"), out, ck))
    return keyed_view(spark, out)


def stream_keyed_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming totals per key, drained: ``key, total, lines``."""
    return _drain_keyed(spark, tables_dir)


def stream_keyed_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming means per key, drained: exact sum over count."""
    view = _drain_keyed(spark, tables_dir)
    return view.select("key", (F.col("total").cast("double") / F.col("lines")).alias("mean"))


# --- contact book -------------------------------------------------------------

BOOK_PARTIAL_SCHEMA = "name string, emails array<string>, phones array<string>, batch_id bigint"


def run_stream_contact_book(spark: SparkSession, email_source: str, phone_source: str,
                            out_root: str, checkpoint: str, available_now: bool = True,
                            max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Stream both contact tables into per-batch partial books."""
    both = None
    for kind, src in (("email", email_source), ("phone", phone_source)):
        s = stream_table(spark, src, LINE_COLUMNS, max_files_per_trigger) \
            .select(F.lit(kind).alias("kind"), *LINE_COLUMNS)
        both = s if both is None else both.unionByName(s)
    both = both.dropDuplicates(["kind", "line_id"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        def work(b: DataFrame) -> None:
            parsed = ingest_pairs(b, "line", "name", "value")
            write_batch(parsed.where(~F.col("valid")).select(F.col("kind").alias("table"),
                                                             *LINE_COLUMNS, "reason"),
                        os.path.join(out_root, "quarantine"), batch_id)
            good = parsed.where("valid")
            partial = good.groupBy("name").agg(
                F.collect_list(F.when(F.col("kind") == "email", F.col("value"))).alias("emails"),
                F.collect_list(F.when(F.col("kind") == "phone", F.col("value"))).alias("phones"))
            write_batch(partial, os.path.join(out_root, "partials"), batch_id)
        _persisted(batch, work)

    return start(both, handle, checkpoint, available_now)


def contact_book_view(spark: SparkSession, out_root: str) -> DataFrame:
    parts = read_batches(spark, os.path.join(out_root, "partials"), BOOK_PARTIAL_SCHEMA)
    return parts.groupBy("name").agg(
        F.sort_array(F.flatten(F.collect_list("emails"))).alias("emails"),
        F.sort_array(F.flatten(F.collect_list("phones"))).alias("phones"))


def stream_contact_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming contact book, drained: ``name, emails, phones``."""
    out, ck = _dirs(spark, "stream-contacts")
    run_to_end(run_stream_contact_book(spark, table_path(tables_dir, "email_lines"),
                                       table_path(tables_dir, "phone_lines"), out, ck))
    return contact_book_view(spark, out)


# --- number total -------------------------------------------------------------

NUMBER_PARTIAL_SCHEMA = "total bigint, records bigint, batch_id bigint"


def run_stream_number_total(spark: SparkSession, source: str, out_root: str, checkpoint: str,
                            available_now: bool = True, max_files_per_trigger: int | None = None,
                            strict: bool = False) -> StreamingQuery:
    """Stream record files into per-batch (total, records) partials.

    Bad records go to ``out_root/quarantine`` with file_id and record_no; with
    ``strict`` the first one fails the query before its batch is written.
    """
    files = stream_table(spark, source, ("file_id", "path", "body"), max_files_per_trigger) \
        .dropDuplicates(["file_id"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        def work(b: DataFrame) -> None:
            recs = b.select("file_id", "path", F.posexplode(split_records("body")).alias("pos", "record"))
            bad = recs.where(int32_value("record").isNull()).select(
                "file_id", "path", (F.col("pos") + 1).cast("int").alias("record_no"), "record")
            if strict and (first := bad.first()):
                raise ValueError(f"invalid record {first.record_no} of file {first.file_id}: {first.record!r}")
            write_batch(bad, os.path.join(out_root, "quarantine"), batch_id)
            figs = figures_per_file(b, "body")
            partial = figs.agg(F.coalesce(F.sum("total"), F.lit(0).cast("bigint")).alias("total"),
                               F.coalesce(F.sum("valid"), F.lit(0).cast("bigint")).alias("records"))
            write_batch(partial, os.path.join(out_root, "partials"), batch_id)
        _persisted(batch, work)

    return start(files, handle, checkpoint, available_now)


def number_total_view(spark: SparkSession, out_root: str) -> DataFrame:
    parts = read_batches(spark, os.path.join(out_root, "partials"), NUMBER_PARTIAL_SCHEMA)
    zero = F.lit(0).cast("bigint")
    return parts.agg(F.coalesce(F.sum("total"), zero).alias("total"),
                     F.coalesce(F.sum("records"), zero).alias("records"))


def stream_number_total(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Streaming grand total of record files, drained: ``total, records``."""
    out, ck = _dirs(spark, "stream-numbers")
    run_to_end(run_stream_number_total(spark, table_path(tables_dir, "number_files"), out, ck, strict=strict))
    return number_total_view(spark, out)


# --- keyword routing ------------------------------------------------------------

ROUTED_SCHEMA = "file_id bigint, line_no int, line string, batch_id bigint"


def run_stream_route_lines(spark: SparkSession, source: str, out_root: str, checkpoint: str,
                           rules=DEFAULT_KEYWORD_RULES, available_now: bool = True,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Route the lines of arriving text files to ``good`` and ``bad`` sinks."""
    files = stream_table(spark, source, ("file_id", "path", "body"), max_files_per_trigger) \
        .dropDuplicates(["file_id"])
    tags = sorted({tag for _, tag in rules})

    def handle(batch: DataFrame, batch_id: int) -> None:
        def work(b: DataFrame) -> None:
            for tag in tags:
                write_batch(b.where(F.col("route") == tag).select("file_id", "line_no", "line"),
                            os.path.join(out_root, tag), batch_id)
        routed = explode_lines(batch.select("file_id", "body"), "body") \
            .withColumn("route", keyword_route("line", rules)).where(F.col("route").isNotNull())
        _persisted(routed, work)

    return start(files, handle, checkpoint, available_now)


def route_lines_view(spark: SparkSession, out_root: str, tags=("good", "bad")) -> DataFrame:
    parts = [read_batches(spark, os.path.join(out_root, t), ROUTED_SCHEMA)
             .select("file_id", "line_no", "line", F.lit(t).alias("route")) for t in tags]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stream_route_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming keyword routing, drained: ``file_id, line_no, line, route``."""
    out, ck = _dirs(spark, "stream-routes")
    run_to_end(run_stream_route_lines(spark, table_path(tables_dir, "text_files"), out, ck))
    return route_lines_view(spark, out)


# --- transaction messages ---------------------------------------------------------

MESSAGE_COLUMNS = ("message_id", "publish_time", "payload")
LANDED_SCHEMA = ("message_id string, publish_time timestamp, first_name string, state string, "
                 "product string, city string, last_name string, tr_time_str string, "
                 "amount double, batch_id bigint")
STATE_PARTIAL_SCHEMA = "state string, messages bigint, amount_total double, batch_id bigint"


def _messages(spark: SparkSession, source: str | DataFrame, max_files_per_trigger: int | None) -> DataFrame:
    """Decoded messages, redelivered ids dropped.

    ``source`` is a folder of parquet files, or a stream of any other source
    with ``message_id, publish_time, payload``.

    Payloads are decoded before the stateful de-duplication (copies decode
    alike), and a payload is carried on only for invalid messages, which the
    quarantine needs; valid ones cross the shuffle as their narrow fields.
    """
    opts = {"maxFilesPerTrigger": str(max_files_per_trigger)} if max_files_per_trigger else None
    raw = source if isinstance(source, DataFrame) else read_messages(spark, source, options=opts)
    dec = ingest_json(raw, "payload").select("message_id", "publish_time", "valid", "reason", "first_name", "state",
                      "product", "city", "last_name", "tr_time_str", "amount",
                      F.when(~F.col("valid"), F.col("payload")).alias("payload"))
    return dec.dropDuplicates(["message_id"])


def run_land_transaction_messages(spark: SparkSession, source: str | DataFrame, out_root: str,
                                  checkpoint: str, available_now: bool = True,
                                  max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Land decoded messages in ``out_root/valid``; invalid ones, with their raw
    payload and reason, in ``out_root/quarantine``.  Redelivered ids are dropped."""
    msgs = _messages(spark, source, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        def work(b: DataFrame) -> None:
            write_batch(b.where("valid").select(
                "message_id", "publish_time", "first_name", "state", "product", "city",
                "last_name", "tr_time_str", "amount"), os.path.join(out_root, "valid"), batch_id)
            write_batch(b.where(~F.col("valid")).select("message_id", "publish_time", "payload",
                                                        "reason"),
                        os.path.join(out_root, "quarantine"), batch_id)
        _persisted(batch, work)

    return start(msgs, handle, checkpoint, available_now)


def landed_messages_view(spark: SparkSession, out_root: str) -> DataFrame:
    return read_batches(spark, os.path.join(out_root, "valid"), LANDED_SCHEMA).drop("batch_id")


def land_transaction_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming landing of messages, drained: the typed table of valid messages."""
    out, ck = _dirs(spark, "stream-land-messages")
    run_to_end(run_land_transaction_messages(spark, table_path(tables_dir, "txn_messages"), out, ck))
    return landed_messages_view(spark, out)


CLEAN_LANDED_SCHEMA = "message_id string, publish_time timestamp, first_name string, state string, product string, city string"


def _merged_messages(out_root: str, fan_in: int = 10) -> MergedTable:
    return MergedTable(os.path.join(out_root, "messages"), CLEAN_LANDED_SCHEMA, fan_in)


def run_land_merged_messages(spark: SparkSession, source: str | DataFrame, out_root: str, checkpoint: str, fan_in: int = 10,
                             available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Land valid messages in a table whose small files are merged while the stream goes on.

    :func:`merged_messages_view` reads it at any time; the number of files stays
    bounded however many batches run.
    """
    table = _merged_messages(out_root, fan_in)
    valid = _messages(spark, source, max_files_per_trigger).where("valid") \
        .select("message_id", "publish_time", "first_name", "state", "product", "city")
    return start(valid, table.append, checkpoint, available_now)


def merged_messages_view(spark: SparkSession, out_root: str) -> DataFrame:
    """All messages landed so far, each once."""
    return _merged_messages(out_root).read(spark)


def run_stream_state_totals(spark: SparkSession, source: str | DataFrame, out_root: str, checkpoint: str,
                            available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Per-batch per-state partials (messages, amount total) of valid messages."""
    msgs = _messages(spark, source, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        good = batch.where("valid")
        partial = good.groupBy("state").agg(F.count(F.lit(1)).alias("messages"),
                                            F.coalesce(F.sum("amount"), F.lit(0.0)).alias("amount_total"))
        write_batch(partial, os.path.join(out_root, "partials"), batch_id)

    return start(msgs, handle, checkpoint, available_now)


def state_totals_view(spark: SparkSession, out_root: str) -> DataFrame:
    parts = read_batches(spark, os.path.join(out_root, "partials"), STATE_PARTIAL_SCHEMA)
    return parts.groupBy("state").agg(F.sum("messages").alias("messages"),
                                      F.sum("amount_total").alias("amount_total"))


def stream_state_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running per-state counts and amount totals, drained."""
    out, ck = _dirs(spark, "stream-state-totals")
    run_to_end(run_stream_state_totals(spark, table_path(tables_dir, "txn_messages"), out, ck))
    return state_totals_view(spark, out)


# --- live digest panes --------------------------------------------------------------

DIGEST_SCHEMA = ("state string, pane_start timestamp, pane_end timestamp, first_names array<string>, "
                 "products array<string>, cities array<string>, batch_id bigint")


def _write_digest_lines(panes: DataFrame, out_root: str, batch_id: int, shards: int = 1) -> None:
    lines = panes.select(render_groups("state", *DIGEST_BAGS).alias("value"))
    write_panes(lines, os.path.join(out_root, "lines", f"batch_id={batch_id}"), shards)


def _write_closed(panes: DataFrame, out_root: str) -> None:
    """The panes closed by the end of the input stand beside those of the batches; their lines are taken from the written table."""
    write_batch(panes, os.path.join(out_root, "panes"), -1)
    written = read_batches(panes.sparkSession, os.path.join(out_root, "panes"), DIGEST_SCHEMA)
    _write_digest_lines(written.where(F.col(BATCH_COLUMN) == -1), out_root, -1)


MESSAGE_TYPES = dict.fromkeys(("state", *DIGEST_BAGS.values()), "string")


def _digest_panes(out_root: str, checkpoint: str, delay_seconds: float, lateness_seconds: float = 0,
                  on_clock: bool = False, shards: int = 1) -> LivePanes:
    return LivePanes(MESSAGE_TYPES, "state", "publish_time", DIGEST_BAGS, delay_seconds, lateness_seconds, on_clock,
                     os.path.join(out_root, "panes"), checkpoint, lambda panes, i: _write_digest_lines(panes, out_root, i, shards))


def run_transaction_digest(spark: SparkSession, source: str | DataFrame, out_root: str, checkpoint: str,
                           delay_seconds: float = PANE_DELAY_SECONDS, lateness_seconds: float = 0,
                           available_now: bool = True, max_files_per_trigger: int | None = None,
                           shards: int = 1) -> StreamingQuery:
    """The live digest: per state, a pane closes ``delay`` after its first message.

    Each firing writes its panes as a table (``out_root/panes``) and as digest
    lines 'state : [names] : [products] : [cities]' in one shard
    (``out_root/lines``); invalid messages go to ``out_root/quarantine``.
    Messages may arrive up to ``lateness`` out of order; later ones are added
    to their pane by a row and a line of their own.  Panes that
    :func:`close_digest` wrote are open again and leave the output until they fire.
    """
    _write_closed(spark.createDataFrame([], DIGEST_SCHEMA).drop("batch_id"), out_root)
    msgs = _messages(spark, source, max_files_per_trigger)
    cut = _digest_panes(out_root, checkpoint, delay_seconds, lateness_seconds, not available_now, shards)

    def handle(batch: DataFrame, batch_id: int) -> None:
        def work(b: DataFrame) -> None:
            bad = b.where(~F.col("valid")).select("message_id", "publish_time", "payload", "reason")
            write_batch(bad, os.path.join(out_root, "quarantine"), batch_id)
            cut(b.where("valid"), batch_id)
        _persisted(batch, work)

    return _start_panes(msgs, handle, checkpoint, available_now, delay_seconds)


def _start_panes(stream: DataFrame, handler, checkpoint: str, available_now: bool, delay_seconds: float) -> StreamingQuery:
    """A continuous query also looks for panes that are due while nothing arrives, 20 times per delay at most."""
    if available_now:
        return start(stream, handler, checkpoint)
    return start(with_heartbeat(stream), handler, checkpoint, False, f"{max(1, round(delay_seconds / 20))} seconds")


def close_digest(spark: SparkSession, out_root: str, checkpoint: str,
                 delay_seconds: float = PANE_DELAY_SECONDS) -> None:
    """Write the panes still open in a stopped digest: its input has ended."""
    _write_closed(open_panes(_digest_panes(out_root, checkpoint, delay_seconds), spark), out_root)


def digest_view(spark: SparkSession, out_root: str) -> DataFrame:
    """All panes written so far."""
    return merged_panes(read_batches(spark, os.path.join(out_root, "panes"), DIGEST_SCHEMA), "state", list(DIGEST_BAGS))


def transaction_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live digest drained over the stored messages, open panes closed at the end."""
    out, ck = _dirs(spark, "stream-digest")
    run_to_end(run_transaction_digest(spark, table_path(tables_dir, "txn_messages"), out, ck))
    close_digest(spark, out, ck)
    return digest_view(spark, out)


TICK_PANE_SCHEMA = ("source string, pane_start timestamp, pane_end timestamp, tick_ids array<bigint>, "
                    "batch_id bigint")
TICK_TYPES = {"source": "string", "tick_id": "bigint"}


def _tick_panes(out_root: str, checkpoint: str, delay_seconds: float, lateness_seconds: float = 0,
                on_clock: bool = False) -> LivePanes:
    return LivePanes(TICK_TYPES, "source", "ts", {"tick_ids": "tick_id"}, delay_seconds, lateness_seconds, on_clock,
                     os.path.join(out_root, "panes"), checkpoint)


def run_stream_tick_panes(spark: SparkSession, source: str, out_root: str, checkpoint: str,
                          delay_seconds: float = 600, lateness_seconds: float = 3600,
                          available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Live per-source panes over the tick stream (``ts`` is arrival time).

    Ticks may come up to ``lateness`` out of order; later ones are added to their pane by a row of their own.
    """
    ticks = stream_table(spark, source, ("tick_id", "source", "ts"), max_files_per_trigger) \
        .dropDuplicates(["tick_id"])
    cut = _tick_panes(out_root, checkpoint, delay_seconds, lateness_seconds, not available_now)
    return _start_panes(ticks, cut, checkpoint, available_now, delay_seconds)


def tick_panes_view(spark: SparkSession, out_root: str, checkpoint: str | None = None,
                    delay_seconds: float = 600) -> DataFrame:
    """The fired panes, and with the ``checkpoint`` of a stopped query also those still open."""
    panes = read_batches(spark, os.path.join(out_root, "panes"), TICK_PANE_SCHEMA).drop("batch_id")
    if checkpoint is not None:
        panes = panes.unionByName(open_panes(_tick_panes(out_root, checkpoint, delay_seconds), spark))
    return merged_panes(panes, "source", ["tick_ids"])


def stream_tick_panes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live tick panes drained over the stored ticks, open panes closed at the end."""
    out, ck = _dirs(spark, "stream-tick-panes")
    run_to_end(run_stream_tick_panes(spark, table_path(tables_dir, "seq_ticks"), out, ck))
    return tick_panes_view(spark, out, ck)


# --- live window counts ----------------------------------------------------------

WINDOW_COUNT_SCHEMA = ("source string, window_start timestamp, window_end timestamp, ticks bigint, "
                       "batch_id bigint")


def run_stream_tick_window_counts(spark: SparkSession, source: str, out_root: str, checkpoint: str,
                                  length: str = "1 second",
                                  available_now: bool = True,
                                  max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Ticks per source and tumbling window, kept current as ticks arrive.

    Every micro-batch writes the counts of its own ticks; the view adds them
    up, so a tick counts however late it arrives.
    """
    ticks = stream_table(spark, source, ("tick_id", "source", "ts"), max_files_per_trigger) \
        .dropDuplicates(["tick_id"]).where(F.col("ts").isNotNull())
    root = os.path.join(out_root, "counts")

    def handle(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("source", F.window("ts", length).alias("w")).agg(F.count(F.lit(1)).alias("ticks"))
        write_batch(counts.select("source", F.col("w.start").alias("window_start"),
                                  F.col("w.end").alias("window_end"), "ticks"), root, batch_id)

    return start(ticks, handle, checkpoint, available_now)


def tick_window_counts_view(spark: SparkSession, out_root: str) -> DataFrame:
    parts = read_batches(spark, os.path.join(out_root, "counts"), WINDOW_COUNT_SCHEMA)
    return parts.groupBy("source", "window_start", "window_end").agg(F.sum("ticks").alias("ticks"))


def stream_tick_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live per-source window counts drained over the stored ticks."""
    out, ck = _dirs(spark, "stream-window-counts")
    run_to_end(run_stream_tick_window_counts(spark, table_path(tables_dir, "seq_ticks"), out, ck))
    return tick_window_counts_view(spark, out)


# --- latest ticks ----------------------------------------------------------------

LATEST_SCHEMA = "source string, latest struct<ts timestamp, tick_id bigint, seq bigint>, batch_id bigint"


def run_stream_latest_ticks(spark: SparkSession, source: str, out_root: str, checkpoint: str,
                            available_now: bool = True,
                            max_files_per_trigger: int | None = None) -> StreamingQuery:
    """The latest tick of every source, kept current as ticks arrive.

    Every micro-batch writes the latest of its own ticks and the view takes
    the latest of those.  Repeated and late ticks change neither, so the
    query keeps no state.
    """
    ticks = stream_table(spark, source, ("tick_id", "source", "seq", "ts"), max_files_per_trigger) \
        .where(F.col("ts").isNotNull())
    root = os.path.join(out_root, "latest")

    def handle(batch: DataFrame, batch_id: int) -> None:
        latest = batch.groupBy("source").agg(F.max(F.struct("ts", "tick_id", "seq")).alias("latest"))
        write_batch(latest, root, batch_id)

    return start(ticks, handle, checkpoint, available_now)


def latest_ticks_view(spark: SparkSession, out_root: str) -> DataFrame:
    parts = read_batches(spark, os.path.join(out_root, "latest"), LATEST_SCHEMA)
    return parts.groupBy("source").agg(F.max("latest").alias("latest")) \
        .select("source", "latest.tick_id", "latest.seq", "latest.ts")


def stream_latest_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest tick of every source, drained: ``source, tick_id, seq, ts``."""
    out, ck = _dirs(spark, "stream-latest-ticks")
    run_to_end(run_stream_latest_ticks(spark, table_path(tables_dir, "seq_ticks"), out, ck))
    return latest_ticks_view(spark, out)


# --- longest lines -----------------------------------------------------------------

LONGEST_SCHEMA = "file_id bigint, line_no int, line string, tokens int"


def _longest_lines(out_root: str) -> Versions:
    return Versions(out_root, longest=LONGEST_SCHEMA)


def run_stream_longest_lines(spark: SparkSession, source: str, out_root: str, checkpoint: str,
                             available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """The lines with the most tokens over all files so far.

    Every micro-batch keeps the longest of its own lines and those of the last
    version, so beaten lines leave.  Within a batch, lines are first compared
    with the others of their file: few of them cross a shuffle.
    """
    files = stream_table(spark, source, ("file_id", "body"), max_files_per_trigger).dropDuplicates(["file_id"])
    table = _longest_lines(out_root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        known = table.latest(batch.sparkSession, batch_id)["longest"]
        both = longest_of_each_file(batch).unionByName(known).persist()
        try:
            most = both.agg(F.max("tokens")).first()[0]
            table.write(batch.sparkSession, batch_id, longest=both.where(F.col("tokens") == F.lit(most)))
        finally:
            both.unpersist()

    return start(files, handle, checkpoint, available_now)


def longest_lines_view(spark: SparkSession, out_root: str) -> DataFrame:
    """The current longest lines."""
    return _longest_lines(out_root).latest(spark)["longest"]


def stream_longest_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The longest lines over all text files, drained: ``file_id, line_no, line, tokens``."""
    out, ck = _dirs(spark, "stream-longest-lines")
    run_to_end(run_stream_longest_lines(spark, table_path(tables_dir, "text_files"), out, ck))
    return longest_lines_view(spark, out)


# --- batches of ticks ----------------------------------------------------------------

TICK_BATCH_SCHEMA = "source string, window_start timestamp, size int, tick_ids array<bigint>"
_WAITING_TICKS = "source string, window_start timestamp, tick_id bigint"


def _tick_batches(out_root: str, checkpoint: str) -> tuple[MergedTable, Versions]:
    """The batches handed on, and the ticks that wait with the latest time seen."""
    return (MergedTable(os.path.join(out_root, "batches"), TICK_BATCH_SCHEMA),
            Versions(checkpoint.rstrip("/") + "-ticks", waiting=_WAITING_TICKS, clock="latest timestamp"))


def run_stream_tick_batches(spark: SparkSession, source: str, out_root: str, checkpoint: str, length: str = "1 second",
                            batch_size: int = 100, lateness: str = "2 hours", available_now: bool = True,
                            max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Hand ticks on in batches per source and window: each once it is full, the rest when the window closes.

    A window closes when the times seen have passed its end by ``lateness``.
    Ticks that come later still are handed on at once, in batches of their own.
    The waiting ticks are ranked over many tasks, so a busy window holds none up.
    """
    ticks = stream_table(spark, source, ("tick_id", "source", "ts"), max_files_per_trigger) \
        .dropDuplicates(["tick_id"]).where(F.col("ts").isNotNull())
    table, state = _tick_batches(out_root, checkpoint)

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        before = state.latest(session, batch_id)

        def work(b: DataFrame) -> None:
            latest = b.select(F.col("ts").alias("latest")).unionByName(before["clock"]).agg(F.max("latest").alias("latest"))
            new = b.select("source", F.window("ts", length).start.alias("window_start"), "tick_id")
            batches = group_into_batches(before["waiting"].unionByName(new), ["source", "window_start"], "tick_id", batch_size, members="tick_ids") \
                .withColumn("size", F.size("tick_ids"))
            closed = F.col("window_start") + F.expr(f"interval {length}") + F.expr(f"interval {lateness}") <= F.lit(latest.first()[0])
            ready = (F.col("size") == batch_size) | F.coalesce(closed, F.lit(False))

            def split(found: DataFrame) -> None:
                table.append(found.where(ready).select("source", "window_start", "size", "tick_ids"), batch_id)
                waiting = found.where(~ready).select("source", "window_start", F.explode("tick_ids").alias("tick_id"))
                state.write(session, batch_id, waiting=waiting, clock=latest)
            _persisted(batches, split)
        _persisted(batch, work)

    return start(ticks, handle, checkpoint, available_now)


def tick_batches_view(spark: SparkSession, out_root: str, checkpoint: str | None = None) -> DataFrame:
    """The batches handed on, and with the ``checkpoint`` of a stopped query also those of windows still open."""
    table, state = _tick_batches(out_root, checkpoint or out_root)
    batches = table.read(spark)
    if checkpoint is None:
        return batches
    # Fewer ticks wait in a window than a batch holds.
    rest = state.latest(spark)["waiting"].groupBy("source", "window_start").agg(F.sort_array(F.collect_list("tick_id")).alias("tick_ids"))
    return batches.unionByName(rest.withColumn("size", F.size("tick_ids")))


def stream_tick_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batches of up to 100 ticks per source and second, drained: ``source, window_start, size, tick_ids``."""
    out, ck = _dirs(spark, "stream-tick-batches")
    run_to_end(run_stream_tick_batches(spark, table_path(tables_dir, "seq_ticks"), out, ck))
    return tick_batches_view(spark, out, ck)

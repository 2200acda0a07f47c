"""Jobs over transaction messages (the txn_messages table).

A message counts once per message_id.  Its payload is valid when it is
UTF-8 JSON holding one object with first_name, state, product and city;
values are kept exactly as sent (so ' qz ' is its own state).  ``amount``
counts only when it is a JSON number.  ``publish_time`` is the arrival
time; panes are cut on it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.messages import CLEAN_TEXTS, OUTCOMES, with_clean_fields
from keyloom.functions.render import render_groups
from keyloom.operators.ingest import ingest_json
from keyloom.operators.panes import pane_counts, timed_panes
from keyloom.operators.route import fan_out
from keyloom.operators.sketches import approx_quantiles
from keyloom.operators.windows import group_into_batches
from keyloom.sources.sinks import write_lines, write_table
from keyloom.sources.tables import distinct_copies, read_table

PANE_DELAY_SECONDS = 600
DIGEST_BAGS = {"first_names": "first_name", "products": "product", "cities": "city"}
SENDER_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
# The same form as a pattern; whether the date exists is left to the cast.
SENDER_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


MESSAGE_FIELDS = ("message_id", "publish_time", "outcome", "valid", "first_name", "state", "product",
                  "city", "last_name", "tr_time_str", "amount")


def decoded(spark: SparkSession, tables_dir: str,
            columns: tuple[str, ...] = MESSAGE_FIELDS) -> DataFrame:
    """Distinct messages, decoded, with only ``columns``.

    Payloads are decoded straight from the scan and copies are removed
    afterwards on the selected decoded columns: decoding is deterministic, so
    copies decode alike, and the shuffle that removes them carries a few
    narrow fields instead of whole payloads.  The JSON parser extracts only
    the fields a report keeps.
    """
    raw = read_table(spark, tables_dir, "txn_messages", ("message_id", "publish_time", "payload"))
    need = tuple(dict.fromkeys(("message_id",) + tuple(columns)))
    return distinct_copies(ingest_json(raw, "payload").select(*need))


def valid_messages(spark: SparkSession, tables_dir: str,
                   columns: tuple[str, ...] = MESSAGE_FIELDS) -> DataFrame:
    return decoded(spark, tables_dir, tuple(columns) + ("valid",)).where("valid")


def state_amount_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state: valid messages, how many have a numeric amount, and their total."""
    return valid_messages(spark, tables_dir, ("state", "amount")).groupBy("state").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count("amount").alias("amounts"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("amount_total"))


def state_mean_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean numeric amount per state (states without one are left out)."""
    return (valid_messages(spark, tables_dir, ("state", "amount")).where(F.col("amount").isNotNull())
            .groupBy("state").agg((F.sum("amount") / F.count("amount")).alias("mean_amount")))


def state_product_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid messages per (state, product)."""
    return valid_messages(spark, tables_dir, ("state", "product")).groupBy("state", "product").agg(
        F.count(F.lit(1)).alias("messages"))


def invalid_message_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct messages by validation outcome: exactly four rows."""
    counts = decoded(spark, tables_dir, ("outcome",)).groupBy("outcome").agg(F.count(F.lit(1)).alias("n"))
    wide = counts.agg(*[F.coalesce(F.sum(F.when(F.col("outcome") == o, F.col("n"))),
                                   F.lit(0).cast("bigint")).alias(o) for o in OUTCOMES])
    rows = F.array(*[F.struct(F.lit(o).alias("reason"), F.col(o).alias("messages")) for o in OUTCOMES])
    return wide.select(F.inline(rows))


def late_transaction_counts(spark: SparkSession, tables_dir: str, late_minutes: float = 10.0,
                            sender_offset_minutes: float | None = None) -> DataFrame:
    """Per state, valid messages that arrive long after the sender's own time.

    ``tr_time_str`` is the sender's wall time with no zone.  Unless given,
    the sender's offset from UTC is inferred as the median gap between
    arrival and sender time, rounded to 15 minutes (most messages are
    prompt).  A message is late when it arrives ``late_minutes`` or more
    after its sender time.  Columns: state, messages (valid, with a readable
    sender time), late, max_delay_minutes.
    """
    msgs = valid_messages(spark, tables_dir, ("publish_time", "state", "tr_time_str"))
    sent = F.try_to_timestamp(F.col("tr_time_str"), F.lit(SENDER_TIME_FORMAT))
    gap = (F.unix_micros("publish_time") - F.unix_micros(sent)) / 60e6
    timed = msgs.select("state", gap.alias("gap")).where(F.col("gap").isNotNull())
    if sender_offset_minutes is None:
        median = timed.agg(F.percentile_approx("gap", 0.5, 10000)).scalar()
        offset = F.round(median / 15) * 15
    else:
        offset = F.lit(float(sender_offset_minutes))
    delay = F.col("gap") - offset
    return timed.groupBy("state").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(delay >= late_minutes, 1)).alias("late"),
        F.max(delay).alias("max_delay_minutes"))


def approx_amount_quantiles(spark: SparkSession, tables_dir: str,
                            qs=(0.5, 0.9, 0.99)) -> DataFrame:
    """Approximate median, 90th and 99th percentile of numeric amount per state."""
    amounts = valid_messages(spark, tables_dir, ("state", "amount")).where(F.col("amount").isNotNull())
    return approx_quantiles(amounts, "amount", qs, "state", "amount")


def transaction_fan_out(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three state-keyed pairs per message: first name, product and city."""
    msgs = valid_messages(spark, tables_dir, ("state", "first_name", "product", "city"))
    return fan_out(msgs, "state", ["first_name", "product", "city"], "tag", "value") \
        .select("message_id", "state", "tag", "value")


def fan_out_output(fanned: DataFrame, tag: str) -> DataFrame:
    """One addressable output of the fan-out: the pairs of one tag."""
    return fanned.where(F.col("tag") == tag).select("message_id", "state", "value")


def run_transaction_fan_out(spark: SparkSession, input_path: str, paths: dict[str, str]) -> DataFrame:
    """Write each fan-out tag ('first_name', 'product', 'city') to its own folder.

    The decoded pairs are cached once and each tag's folder is written from
    the cache, so the messages are read and decoded once.
    """
    raw = distinct_copies(spark.read.parquet(input_path).select("message_id", "publish_time", "payload"))
    msgs = ingest_json(raw, "payload").where("valid").select("message_id", "state", "first_name",
                                                           "product", "city")
    fanned = fan_out(msgs, "state", ["first_name", "product", "city"], "tag", "value") \
        .select("message_id", "state", "tag", "value").persist()
    try:
        for tag, path in paths.items():
            write_table(fan_out_output(fanned, tag), path)
    finally:
        fanned.unpersist()
    return fanned


def state_field_cogroup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state, the sorted names, products and cities of all its messages.

    Messages are decoded from the scan and grouped once: each bag collects a
    set of (value, message_id) pairs, which drops redelivered copies inside
    the aggregation instead of in a separate shuffle.
    """
    raw = read_table(spark, tables_dir, "txn_messages", ("message_id", "payload"))
    msgs = ingest_json(raw, "payload").where("valid")
    bags = [F.transform(F.array_sort(F.collect_set(F.struct(F.col(c).alias("v"), "message_id"))),
                        lambda s: s["v"]).alias(n) for n, c in DIGEST_BAGS.items()]
    return msgs.groupBy("state").agg(*bags)


def digest_pane_counts(spark: SparkSession, tables_dir: str,
                       delay_seconds: float = PANE_DELAY_SECONDS) -> DataFrame:
    """Messages per state and digest pane, without building the bags."""
    msgs = valid_messages(spark, tables_dir, ("state", "publish_time"))
    return pane_counts(msgs, "state", "publish_time", delay_seconds, "messages")


def digest_panes(msgs: DataFrame, delay_seconds: float = PANE_DELAY_SECONDS,
                 distinct_by: str | None = None) -> DataFrame:
    """Valid messages -> one row per state and pane with the three sorted bags.

    With ``distinct_by`` the messages may still hold redelivered copies; they
    are removed inside the pane grouping.
    """
    return timed_panes(msgs, "state", "publish_time", delay_seconds, DIGEST_BAGS,
                       distinct_by=distinct_by)


def transaction_digest_replay(spark: SparkSession, tables_dir: str,
                              delay_seconds: float = PANE_DELAY_SECONDS) -> DataFrame:
    """Batch backfill of the digest, panes cut on arrival time.

    Messages are decoded from the scan; redelivered copies are removed inside
    the per-time grouping of the pane job, so the rows cross one shuffle
    before the small per-time bags are merged per pane.
    """
    raw = read_table(spark, tables_dir, "txn_messages", ("message_id", "publish_time", "payload"))
    msgs = ingest_json(raw, "payload").where("valid").select(
        "message_id", "state", "publish_time", *DIGEST_BAGS.values())
    return digest_panes(msgs, delay_seconds, distinct_by="message_id")


def sales_report_from(msgs: DataFrame) -> DataFrame:
    """Distinct valid messages -> counts and amounts at the levels product, state, day and all.

    The rows are aggregated per product before they are rolled up.  An empty
    group is added, so that the level 'all' has its row without any message.
    """
    sent = F.when(F.col("tr_time_str").rlike(SENDER_TIME), F.left("tr_time_str", F.lit(10)).try_cast("date"))
    zero = F.lit(0.0)
    counts = msgs.groupBy(sent.alias("day"), "state", "product").agg(
        F.count(F.lit(1)).alias("messages"), F.coalesce(F.sum("amount"), zero).alias("amount_total"))
    empty = msgs.sparkSession.range(1).select(
        F.lit(None).cast("date").alias("day"), F.lit(None).cast("string").alias("state"),
        F.lit(None).cast("string").alias("product"), F.lit(0).cast("bigint").alias("messages"),
        zero.alias("amount_total"))
    rolled = counts.unionByName(empty).rollup("day", "state", "product").agg(
        F.grouping_id().alias("rolled"), F.sum("messages").alias("messages"), F.sum("amount_total").alias("amount_total"))
    level = F.when(F.col("rolled") == 0, "product").when(F.col("rolled") == 1, "state") \
             .when(F.col("rolled") == 3, "day").otherwise("all")
    return (rolled.select(level.alias("level"), "day", "state", "product", "messages", "amount_total")
            .where((F.col("messages") > 0) | (F.col("level") == "all")))


def daily_sales_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages and amounts per day, state and product, with subtotals at every level."""
    return sales_report_from(valid_messages(spark, tables_dir, ("tr_time_str", "state", "product", "amount")))


TRANSACTION_FIELDS = ("first_name", "state", "product", "city", "amount")


def transactions_from(msgs: DataFrame) -> DataFrame:
    """Distinct valid messages with ``payload_id`` -> one row per payload, with its first message."""
    first = F.min(F.struct("publish_time", "message_id")).alias("first")
    sent = msgs.groupBy("payload_id").agg(first, F.count(F.lit(1)).alias("sends"),
                                          *[F.any_value(c).alias(c) for c in TRANSACTION_FIELDS])
    return sent.select("first.message_id", "first.publish_time", "sends", *TRANSACTION_FIELDS)


def _with_payload_id(raw: DataFrame) -> DataFrame:
    """Payloads are compared by their SHA-256, so that no payload crosses a shuffle."""
    return ingest_json(raw.withColumn("payload_id", F.sha2("payload", 256)), "payload")


def unique_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each transaction once, though publishers resend some under a new message id."""
    raw = read_table(spark, tables_dir, "txn_messages", ("message_id", "publish_time", "payload"))
    msgs = _with_payload_id(raw).where("valid").select("message_id", "publish_time", "payload_id", *TRANSACTION_FIELDS)
    return transactions_from(distinct_copies(msgs))


def history_pages(msgs: DataFrame, page_size: int = 100) -> DataFrame:
    """Valid messages -> per state numbered pages of ``page_size`` messages in order of arrival.

    Messages are ranked over ranges of state and time and no task holds more
    than a page, so a state may be larger than the memory of a machine.
    """
    fields = ("publish_time", "message_id", *DIGEST_BAGS.values())
    rows = msgs.select("state", F.struct(*fields).alias("message"))
    pages = group_into_batches(rows, ["state"], "message", page_size, batch_no="page", members="messages")
    return pages.select("state", F.col("page").cast("bigint").alias("page"), F.col("messages.message_id").alias("message_ids"),
                        *[F.col("messages")[c].alias(bag) for bag, c in DIGEST_BAGS.items()])


def state_history_pages(spark: SparkSession, tables_dir: str, page_size: int = 100) -> DataFrame:
    """Every state's whole history in order of arrival, as numbered pages."""
    return history_pages(valid_messages(spark, tables_dir, ("message_id", "publish_time", "state", *DIGEST_BAGS.values())), page_size)


CLEAN_COLUMNS = ("message_id", "publish_time", *CLEAN_TEXTS, "amount")


def _cleaned_messages(raw: DataFrame) -> DataFrame:
    """Valid messages with clean fields; copies are removed last, on the narrow rows."""
    valid = ingest_json(raw, "payload").where("valid").select("message_id", "publish_time", "payload")
    return distinct_copies(with_clean_fields(valid).select(*CLEAN_COLUMNS, "changed"))


def clean_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed transactions in which damaged spellings of a state, product or city are one value."""
    raw = read_table(spark, tables_dir, "txn_messages", ("message_id", "publish_time", "payload"))
    return _cleaned_messages(raw).select(*CLEAN_COLUMNS)


def digest_line(panes: DataFrame) -> DataFrame:
    """'state : [names] : [products] : [cities]' per pane."""
    return panes.select(render_groups("state", *DIGEST_BAGS.keys()).alias("value"))


# --- whole jobs -------------------------------------------------------------


def run_transaction_digest_replay(spark: SparkSession, input_path: str, output_path: str,
                                  quarantine_path: str | None = None,
                                  delay_seconds: float = PANE_DELAY_SECONDS) -> DataFrame:
    """Backfill job: digest lines of stored messages, invalid ones quarantined."""
    raw = distinct_copies(spark.read.parquet(input_path)
                          .select("message_id", "publish_time", "payload"))
    msgs = ingest_json(raw, "payload").persist()
    try:
        if quarantine_path:
            write_table(msgs.where(~F.col("valid")).select("message_id", "publish_time", "payload",
                                                           "reason"), quarantine_path)
        panes = digest_panes(msgs.where("valid"), delay_seconds)
        write_lines(digest_line(panes), output_path, "value")
    finally:
        msgs.unpersist()
    return panes


def _run_to_table(spark: SparkSession, input_path: str, table_path: str, quarantine_path: str | None,
                  report: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Write a report on the valid messages as a table and quarantine the others; reruns overwrite."""
    raw = distinct_copies(spark.read.parquet(input_path).select("message_id", "publish_time", "payload"))
    msgs = _with_payload_id(raw).persist()
    try:
        if quarantine_path:
            write_table(msgs.where(~F.col("valid")).select("message_id", "publish_time", "payload", "reason"), quarantine_path)
        write_table(report(msgs.where("valid")), table_path)
    finally:
        msgs.unpersist()
    return spark.read.parquet(table_path)


def run_daily_sales_report(spark: SparkSession, input_path: str, table_path: str,
                           quarantine_path: str | None = None) -> DataFrame:
    """Whole job: write the sales report; invalid messages are quarantined."""
    return _run_to_table(spark, input_path, table_path, quarantine_path, sales_report_from)


def run_unique_transactions(spark: SparkSession, input_path: str, table_path: str,
                            quarantine_path: str | None = None) -> DataFrame:
    """Whole job: write each transaction once; invalid messages are quarantined."""
    return _run_to_table(spark, input_path, table_path, quarantine_path, transactions_from)


def run_state_history_pages(spark: SparkSession, input_path: str, table_path: str, output_path: str | None = None,
                            quarantine_path: str | None = None, page_size: int = 100) -> DataFrame:
    """Whole job: write the history of every state as pages, and if asked as one text line per page."""
    pages = _run_to_table(spark, input_path, table_path, quarantine_path, lambda msgs: history_pages(msgs, page_size))
    if output_path:
        write_lines(digest_line(pages), output_path, "value")
    return pages


def run_clean_transactions(spark: SparkSession, input_path: str, table_path: str, quarantine_path: str | None = None,
                           report_path: str | None = None) -> DataFrame:
    """Whole job: write the clean table, quarantine invalid messages and count the values changed per field.

    The report has every field once: ``field, changed`` (became another value)
    and ``emptied`` (became null).
    """
    raw = spark.read.parquet(input_path).select("message_id", "publish_time", "payload")
    if quarantine_path:
        write_table(distinct_copies(ingest_json(raw, "payload").where(~F.col("valid")).select("message_id", "payload")), quarantine_path)
    rows = _cleaned_messages(raw).persist()
    try:
        write_table(rows.select(*CLEAN_COLUMNS), table_path)
        if report_path:
            def count(f: str, now: Column) -> Column:
                return F.count_if(F.array_contains("changed", f) & now)

            counts = rows.agg(F.array(*[F.struct(F.lit(f).alias("field"), count(f, F.col(f).isNotNull()).alias("changed"),
                                                 count(f, F.col(f).isNull()).alias("emptied")) for f in (*CLEAN_TEXTS, "amount")]).alias("r"))
            write_table(counts.select(F.inline("r")), report_path)
    finally:
        rows.unpersist()
    return spark.read.parquet(table_path)

"""Live timed panes on a stream.

Per key, the first element not yet in a pane opens a pane at its time t and
the pane holds every element in [t, t + delay); later elements never extend
it.  The pane fires once: when the key's times have passed its end by the
allowed lateness, or, in a continuous query, when ``delay`` has passed on the
clock since its first element arrived.  Its contents are then discarded.

Elements that wait for their pane to fire are a table of their own beside the
checkpoint, one version per micro-batch.  Each micro-batch adds its elements,
cuts the waiting ones by time with the operator of the batch replay
(``operators.panes``), fires what is due and keeps the rest.  So the order of
arrival changes nothing within the allowed lateness, and a hot key spreads
over tasks by time.

An element that comes later still belongs to a pane that has fired.  It is
written as one more row of that pane, and :func:`merged_panes` puts the rows
of a pane together.  If no pane covers its time, late elements open panes of
their own.  No element is dropped.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.operators.panes import MICROS_PER_SECOND, pane_starts
from keyloom.streaming.common import BATCH_COLUMN, read_batches, write_batch
from keyloom.streaming.versions import Versions


def with_heartbeat(stream: DataFrame) -> DataFrame:
    """The stream with a row of nulls every second, so that batches also run while nothing arrives."""
    beat = stream.sparkSession.readStream.format("rate").load()
    return stream.unionByName(beat.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in stream.schema]))


class LivePanes:
    """Cuts micro-batches into panes; call it with each batch and its id.

    ``types`` names the types of the columns.  ``values`` maps each bag name to the column it collects.  Fired panes go
    to ``out_root`` as ``key, pane_start, pane_end`` and the bags; ``fired``
    is then called with them and the batch id.
    """

    def __init__(self, types: dict[str, str], key: str, ts: str, values: dict[str, str], delay_seconds: float,
                 lateness_seconds: float, on_clock: bool, out_root: str, checkpoint: str,
                 fired: Callable[[DataFrame, int], None] | None = None) -> None:
        self.key, self.ts, self.values, self.on_clock = key, ts, values, on_clock
        self.delay_seconds, self.lateness, self.fired = delay_seconds, dt.timedelta(seconds=lateness_seconds), fired
        self.out_root = out_root
        bags = [(name, types[c]) for name, c in values.items()]
        number = f"{BATCH_COLUMN} bigint"
        self.state = Versions(checkpoint.rstrip("/") + "-panes",
                              waiting=", ".join([f"{key} {types[key]}", "t timestamp", "seen timestamp", *(f"{n} {t}" for n, t in bags)]),
                              marks=f"{key} {types[key]}, latest timestamp, fired_until timestamp")
        self.panes = f"{key} {types[key]}, pane_start timestamp, pane_end timestamp, " + "".join(f"{n} array<{t}>, " for n, t in bags) + number

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, key = batch.sparkSession, self.key
        now = F.lit(dt.datetime.now(dt.timezone.utc)).cast("timestamp")
        state = self.state.latest(spark, batch_id)
        marks, waiting = state["marks"], state["waiting"]
        new = batch.select(key, F.col(self.ts).alias("t"), now.alias("seen"), *[F.col(c).alias(n) for n, c in self.values.items()]) \
            .where(F.col(key).isNotNull() & F.col("t").isNotNull()).persist()
        placed = over = None
        try:
            if new.isEmpty() and not (self.on_clock and not waiting.isEmpty()):
                return
            on_time, late = new, None
            if not marks.isEmpty():
                known = new.join(marks.select(key, "fired_until"), key, "left")
                late = known.where("t < fired_until").drop("fired_until")
                on_time = known.where("fired_until is null or t >= fired_until").drop("fired_until")
            marks = marks.unionByName(new.groupBy(key).agg(F.max("t").alias("latest")), allowMissingColumns=True) \
                .groupBy(key).agg(F.max("latest").alias("latest"), F.max("fired_until").alias("fired_until"))
            # Elements and due panes are both dealt by pane, so firing some and keeping the rest moves no element again.
            placed = pane_starts(waiting.unionByName(on_time), key, "t", self.delay_seconds).repartition(key, "pane_start").persist()
            starts = placed.groupBy(key, "pane_start").agg(F.min("seen").alias("seen")).join(marks.select(key, "latest"), key)
            due = F.col("latest") >= self._end() + F.lit(self.lateness)
            if self.on_clock:
                due = due | (now >= F.timestamp_micros(F.unix_micros("seen") + self._delay_us()))
            over = starts.where(due).select(key, "pane_start").repartition(key, "pane_start").persist()
            fired = placed.join(over, [key, "pane_start"])
            if late is not None and not late.isEmpty():
                fired = fired.unionByName(self._in_fired_panes(late, batch_id))
            write_batch(self._bags(fired), self.out_root, batch_id)
            panes = read_batches(spark, self.out_root, self.panes).where(F.col(BATCH_COLUMN) == batch_id).drop(BATCH_COLUMN)
            if self.fired:
                self.fired(panes, batch_id)
            ends = panes.groupBy(key).agg(F.max("pane_end").alias("fired_until"))
            marks = marks.unionByName(ends, allowMissingColumns=True).groupBy(key).agg(F.max("latest").alias("latest"), F.max("fired_until").alias("fired_until"))
            waiting = placed.join(over, [key, "pane_start"], "left_anti").drop("pane_start")
            self.state.write(spark, batch_id, waiting=waiting, marks=marks)
        finally:
            for rows in (new, placed, over):
                if rows is not None:
                    rows.unpersist()

    def _delay_us(self):
        return F.lit(int(round(self.delay_seconds * MICROS_PER_SECOND)))

    def _end(self):
        return F.timestamp_micros(F.unix_micros("pane_start") + self._delay_us())

    def _bags(self, rows: DataFrame) -> DataFrame:
        bags = [F.sort_array(F.collect_list(n)).alias(n) for n in self.values]
        return rows.groupBy(self.key, "pane_start").agg(*bags).select(self.key, "pane_start", self._end().alias("pane_end"), *self.values)

    def _in_fired_panes(self, late: DataFrame, batch_id: int) -> DataFrame:
        """Late elements with the start of the fired pane that covers their time, or else of a new one."""
        key, delay = self.key, self._delay_us()
        fired = read_batches(late.sparkSession, self.out_root, self.panes).where(F.col(BATCH_COLUMN) < batch_id).select(key, "pane_start").distinct()
        # A pane reaches into two steps of one delay each; equal steps find it without comparing all panes.
        step = F.floor(F.unix_micros("pane_start") / delay)
        fired = fired.withColumn("step", F.explode(F.array(step, step + 1)))
        late = late.withColumn("row", F.monotonically_increasing_id()).persist()
        found = late.withColumn("step", F.floor(F.unix_micros("t") / delay)).join(fired, [key, "step"]) \
            .where((F.col("t") >= F.col("pane_start")) & (F.col("t") < self._end()))
        # Late panes may overlap others; an element is in the first that covers it.
        found = found.groupBy("row").agg(F.min("pane_start").alias("pane_start"))
        placed = late.join(found, "row").drop("row")
        alone = pane_starts(late.join(found, "row", "left_anti").drop("row"), key, "t", self.delay_seconds)
        return placed.unionByName(alone)


def open_panes(cutter: LivePanes, spark: SparkSession) -> DataFrame:
    """Panes of the elements that still wait in a stopped query (read-only)."""
    return cutter._bags(pane_starts(cutter.state.latest(spark)["waiting"], cutter.key, "t", cutter.delay_seconds))


def merged_panes(panes: DataFrame, key: str, bags: Sequence[str]) -> DataFrame:
    """One row per pane, with the late elements of fired panes among the others."""
    return panes.groupBy(key, "pane_start", "pane_end").agg(*[F.sort_array(F.flatten(F.collect_list(b))).alias(b) for b in bags])

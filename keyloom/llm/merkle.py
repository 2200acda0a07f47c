"""A content-addressed manifest of a dataset: a Merkle tree with a proof for every row.

Digests are lower-case hex SHA-256 values. Rows are leaves. Within each group they are ordered, and
every 16 consecutive nodes are hashed into their parent until one node remains, the subroot of the
group. The subroots, ordered by group, are hashed into the root in the same way.

Each level is stored as records from a digest to the digests of its children. A proof is found by
descent: the request for a leaf goes from the root down by the base-16 digits of the leaf's rank and
collects the children that it does not take. Requests that share their leading digits travel as one.
No step gathers more than 16 nodes, whatever the size of a group.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FAN_OUT_BITS = 4
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(text: Column) -> Column:
    """The text with A-Z in lower case and all else as it is."""
    return F.translate(text, _UPPER, _LOWER)


def digest(*values: Column) -> Column:
    """One digest of all values: each is written as its UTF-8 length, ':' and itself, null as '-'."""
    parts = []
    for value in values:
        value = value.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def _parent(digests: Column) -> Column:
    return F.sha2(F.array_join(digests, ""), 256)


def _ordered(rows: DataFrame, path: str) -> DataFrame:
    """``rows`` (``tree, key, digest, row``) with ``at``, their rank within the tree from 0, and its ``size``.

    Rows are dealt by ranges of tree and key and stored with their place, so a large tree is spread
    over many tasks; the counts of these ranges make the places ranks.
    """
    by = [F.asc_nulls_first(x) for x in ("tree", "key", "digest")]
    placed = rows.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("place", F.monotonically_increasing_id())
    placed.drop("key").write.parquet(path)
    placed = rows.sparkSession.read.parquet(path).withColumn("range", F.shiftright("place", 33))
    before = Window.partitionBy("tree").orderBy("range")
    ranges = placed.groupBy("tree", "range").agg(F.min("place").alias("first"), F.count("*").alias("n")).select("tree", "range", (F.sum("n").over(before) - F.col("n") - F.col("first")).alias("shift"), F.sum("n").over(Window.partitionBy("tree")).alias("size"))
    return placed.join(ranges, ["tree", "range"]).select("tree", (F.col("place") + F.col("shift")).alias("at"), "digest", "size", "row")


def _grow(leaves: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Write the records of each level; return the top node and ``height`` of each tree, and the largest height."""
    spark, nodes, height = leaves.sparkSession, leaves.drop("row"), 0
    most = leaves.agg(F.max("size")).first()[0] or 0
    tops = [nodes.where("size = 1").select("tree", "digest", F.lit(0).alias("height"))]
    while most > 1:
        runs = nodes.where("size > 1").groupBy("tree", F.shiftright("at", FAN_OUT_BITS).alias("at")).agg(F.sort_array(F.collect_list(F.struct("at", "digest"))).alias("nodes"), F.first("size").alias("size"))
        size = F.shiftright(F.col("size") + (1 << FAN_OUT_BITS) - 1, FAN_OUT_BITS).alias("size")
        height, most = height + 1, -(-most >> FAN_OUT_BITS)
        runs.select("tree", "at", size, F.col("nodes.digest").alias("children"), _parent(F.col("nodes.digest")).alias("digest")).write.parquet(f"{path}/{height}")
        nodes = spark.read.parquet(f"{path}/{height}").select("tree", "at", "digest", "size")
        tops.append(nodes.where("size = 1").select("tree", "digest", F.lit(height).alias("height")))
    return reduce(DataFrame.union, tops), height


def _descend(tops: DataFrame, height: int, path: str, leaves: DataFrame) -> DataFrame:
    """Bring the requests for all leaves from the top nodes of their trees to their rows.

    ``tops`` has ``tree, digest, height`` and ``way``. Each step down adds the children that it does
    not take to ``way``, as the text ``before`` and ``after`` the taken one. Returns ``row`` and
    ``way`` of each leaf and the digest of the top node (``top``).
    """
    def entering(level: int) -> DataFrame:
        return tops.where(F.col("height") == level).select("tree", F.lit(0).cast("long").alias("at"), "digest", F.col("digest").alias("top"), "way")

    def passed(digit: Column) -> Column:
        before, after = F.slice("children", F.lit(1), digit), F.slice("children", digit + 2, F.lit(1 << FAN_OUT_BITS))
        return F.array_append("way", F.struct(F.array_join(before, "").alias("before"), F.array_join(after, "").alias("after")))

    here = entering(height)
    for level in range(height, 0, -1):
        records = tops.sparkSession.read.parquet(f"{path}/{level}").groupBy("digest").agg(F.first("children").alias("children"))
        opened = here.join(records, "digest").select("tree", "at", "top", "way", "children")
        if level > 1:
            taken = opened.select("*", F.posexplode("children").alias("digit", "digest"))
            at = F.shiftleft("at", FAN_OUT_BITS) + F.col("digit")
            here = taken.select("tree", at.alias("at"), "digest", "top", passed(F.col("digit")).alias("way")).union(entering(level - 1))
    alone = entering(0).select("tree", "at", "top", "way", F.array("digest").alias("children"))
    runs = (opened.union(alone) if height else alone).withColumnRenamed("at", "run")
    digit = F.col("at").bitwiseAND((1 << FAN_OUT_BITS) - 1).cast("int")
    found = leaves.withColumn("run", F.shiftright("at", FAN_OUT_BITS)).join(runs, ["tree", "run"])
    return found.select("row", "top", F.when(F.col("size") > 1, passed(digit)).otherwise(F.col("way")).alias("way"))


def prove_rows(rows: DataFrame, path: str, *, group: str, order: str, leaf: str, claimed: str | None = None) -> DataFrame:
    """Write the manifest of ``rows`` under ``path``, a new folder, and prove every row.

    ``leaf`` names the column with the digest of each row, ``claimed`` one with the digest that
    somebody presents for it, by default the same. Returns the columns of ``rows`` and ``subroot``,
    ``root``, ``proof_sha256`` (of the digests beside the way from the leaf up to the root),
    ``folded_root`` (what the claimed digest and these give) and ``verified``, whether that is the
    root. Such columns of ``rows`` are replaced.

    A null group is a group of its own and comes first; so do null keys. Rows that repeat a key are
    leaves of their own, ordered by digest. An empty table gives no rows.
    """
    spark = rows.sparkSession
    # Trees have names that are never null and sort as the groups do.
    tree = F.coalesce(F.concat(F.lit("="), F.col(f"`{group}`").cast("string")), F.lit(""))
    row = F.struct(*(F.col(f"`{c}`") for c in rows.columns)).alias("row")
    rows.select(tree.alias("tree"), F.col(f"`{order}`").alias("key"), F.col(f"`{leaf}`").alias("digest"), row).write.parquet(f"{path}/rows")
    leaves = _ordered(spark.read.parquet(f"{path}/rows"), f"{path}/leaves")
    tops, height = _grow(leaves, f"{path}/records")
    groups = _ordered(tops.select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest", F.struct("tree", "digest", "height").alias("row")), f"{path}/subroots")
    top, levels = _grow(groups, f"{path}/root-records")
    root = top.first()
    start = top.withColumn("way", F.array().cast("array<struct<before:string,after:string>>"))
    _descend(start, levels, f"{path}/root-records", groups).select("row.*", "way").write.parquet(f"{path}/ways-to-subroots")
    found = _descend(spark.read.parquet(f"{path}/ways-to-subroots"), height, f"{path}/records", leaves)

    up = F.reverse("way")
    presented = F.col("row")[claimed or leaf]
    new = {
        "subroot": F.col("top"),
        "root": F.lit(root and root["digest"]).cast("string"),
        "proof_sha256": F.sha2(F.array_join(F.transform(up, lambda x: F.concat(x.before, x.after)), ""), 256),
        "folded_root": F.aggregate(up, presented, lambda held, x: F.sha2(F.concat(x.before, held, x.after), 256)),
    }
    out = found.select(*(F.col("row")[c].alias(c) for c in rows.columns if c not in {*new, "verified"}), *(v.alias(k) for k, v in new.items()))
    return out.withColumn("verified", F.col("folded_root") == F.col("root"))

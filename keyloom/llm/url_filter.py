"""URL filter: written rules first, then a logistic regression on hashed character n-grams.

The model reads host and path separately, as runs of 3 to 5 bytes, and is trained from a small
table of labelled URLs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.llm.labelled import sigmoid
from keyloom.llm.words import text_bytes, window_hashes

#: Made-up URLs with the label 1 for those to block.
LABELLED_URLS = [
    ("https://www.spam-links.example.com/buy/cheap-links.html", 1), ("http://casino-bonus.example.net/play-now", 1),
    ("http://free-casino.example.org/slots/jackpot", 1), ("https://best-pills.example.com/order/viagra-cheap", 1),
    ("http://cheap-pharma.example.net/pills?ref=mail", 1), ("https://adult-cams.example.com/live/xxx", 1),
    ("http://xxx-videos.example.org/porn/free", 1), ("https://porn-tube.example.net/watch/adult", 1),
    ("http://crack-keygen.example.com/download/serial", 1), ("https://warez-crack.example.org/full-version-free", 1),
    ("http://link-farm.example.com/links/12.html", 1), ("https://seo-spam.example.net/backlinks/buy", 1),
    ("http://spam-blog.example.org/win-prize", 1), ("https://content-farm.example.com/top-10-tricks", 1),
    ("http://click-farm.example.net/likes/buy-followers", 1), ("https://fast-loans.example.com/payday-loan", 1),
    ("http://poker-online.example.org/bet/bonus", 1), ("https://replica-watches.example.net/shop/cheap", 1),
    ("http://malware-host.example.com/setup.exe", 1), ("https://phishing-login.example.org/verify-account", 1),
    ("https://www.spamfarm.example.org/en/77", 1), ("http://m.spam-page.example.com/fr/12", 1),
    ("https://news.example.com/world/2021/election-results", 0), ("https://www.example.org/en/120", 0),
    ("http://blog.example.net/2019/05/garden-notes", 0), ("https://docs.example.com/guide/install.html", 0),
    ("https://wiki.example.org/wiki/River", 0), ("http://www.library.example.org/catalogue/4411", 0),
    ("https://m.example.com/fr/331?page=2", 0), ("http://museum.example.net/de/ausstellung/12", 0),
    ("https://university.example.org/courses/physics", 0), ("https://blog.travelnotes.example.com/es/98", 0),
    ("http://www.weather.example.net/forecast/north", 0), ("https://recipes.example.com/soup/tomato.html", 0),
    ("https://forum.example.org/t/bicycle-repair/55", 0), ("http://city.example.net/council/minutes/2020-03", 0),
    ("https://science.example.com/article/880", 0), ("http://history.example.org/fr/chateau/7", 0),
    ("https://www.health.example.org/advice/sleep", 0), ("http://radio.example.com/programme/morning", 0),
    ("https://theatre.example.net/en/season/3", 0), ("http://www.farmers-market.example.org/opening-hours", 0),
    ("https://blog.other.example.com/en/4867/", 0), ("http://www.their.example.net/de/5314#top", 0),
]

_PLACES = 1 << 16
_SIZES = (3, 4, 5)


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case."""
    return F.translate(_part(url, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return _part(url, 2)


def _part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, "(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest rule that fits, or null.

    A rule is a host and the start of a path, as in ``example.com/shop/``. It fits the host and all
    its subdomains. Each rule adds one condition to the plan: this is for lists of up to hundreds.
    """
    chain = F.lit(None).cast("string")
    for rule in sorted(set(rules), key=lambda x: (len(x), x)):
        own, slash, start = rule.partition("/")
        chain = F.when(((host == own) | host.endswith("." + own)) & path.startswith(slash + start), F.lit(rule)).otherwise(chain)
    return chain


def _ngrams(hosts: pa.Array, paths: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The place of every n-gram, and the URL it belongs to."""
    places, owners = [], []
    for salt, texts in enumerate((hosts, paths)):
        raw, offsets = text_bytes(texts)
        owner = np.repeat(np.arange(len(texts)), np.diff(offsets))
        for size in _SIZES:
            found = window_hashes(raw.astype(np.uint64) + np.uint64(256 * salt + 1), size)
            inside = owner[: len(found)] == owner[size - 1 : size - 1 + len(found)]
            places.append((found[inside] >> np.uint64(48)).astype(np.int64))
            owners.append(owner[: len(found)][inside])
    return np.concatenate(places), np.concatenate(owners)


def _margins(weights: np.ndarray, hosts: pa.Array, paths: pa.Array) -> np.ndarray:
    places, owners = _ngrams(hosts, paths)
    count = np.bincount(owners, minlength=len(hosts))
    return weights[-1] + np.bincount(owners, weights[places], len(hosts)) / np.sqrt(np.maximum(count, 1))


def train(labelled: DataFrame, *, url: str = "url", label: str = "label", most: int = 20_000, steps: int = 300, ridge: float = 1e-3) -> np.ndarray:
    """Weights of the n-grams, the intercept last, from at most ``most`` labelled URLs in the order of their hash."""
    rows = labelled.select(host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"), F.col(label).cast("double").alias("label"))
    rows = rows.where("label is not null").orderBy(F.xxhash64("host", "path"), "host", "path", "label").limit(most).toArrow().combine_chunks()
    weights = np.zeros(_PLACES + 1)
    if not len(rows):
        return weights
    places, owners = _ngrams(rows["host"], rows["path"])
    share = 1 / np.sqrt(np.maximum(np.bincount(owners, minlength=len(rows)), 1))
    y = np.asarray(rows["label"])
    for _ in range(steps):
        miss = sigmoid(_margins(weights, rows["host"], rows["path"])) - y
        slope = np.append(np.bincount(places, (miss * share)[owners], _PLACES), miss.sum()) / len(y)
        weights -= 4.0 * (slope + ridge * weights)
    return weights


def filter_urls(pages: DataFrame, labelled: DataFrame, *, blocked: Sequence[str], allowed: Sequence[str], url: str = "url", threshold: float = 0.5) -> DataFrame:
    """Add ``host, path, rule, score, verdict`` to every row; these names must be free.

    ``verdict`` is that of the longest fitting rule, else ``block`` where the model's ``score``
    reaches ``threshold``. A null or malformed URL has an empty host and path and is judged by the
    intercept alone.
    """
    sent = pages.sparkSession.sparkContext.broadcast(train(labelled))

    @F.pandas_udf("double")
    def score(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for host, path in parts:
            yield pd.Series(sigmoid(_margins(sent.value, pa.array(host, pa.string()), pa.array(path, pa.string()))))

    rule = matching_rule(F.col("host"), F.col("path"), [*blocked, *allowed])
    found = pages.withColumn("host", host_of(F.col(url))).withColumn("path", path_of(F.col(url))).withColumn("rule", rule).withColumn("score", score("host", "path"))
    by_rule = reduce(lambda chain, x: chain.when(F.col("rule") == x, "allow"), allowed, F.when(F.col("rule").isin(list(blocked)), "block"))
    return found.withColumn("verdict", F.when(F.col("rule").isNotNull(), by_rule).otherwise(F.when(F.col("score") >= threshold, "block").otherwise("allow")))

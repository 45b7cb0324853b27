"""Cast image enrichment: on-air cast names, cache misses, lookups, cache merge.

The cache maps a person's name to an image URL; null means "looked up, not
found" and is retried on the next run, like ''.  Lookups go either to a
table of recorded responses (a join) or to a caller-supplied resolver
function, called from executors at a bounded overall rate.
"""

from __future__ import annotations

import threading
import time
from collections import deque
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tvpulse.functions.text import split_names, utrim
from tvpulse.operators.joins import lookup_join
from tvpulse.session import materialize

IMAGE_PREFIX = "https://img.people.example/t/p/w185"
ONAIR = "onair"
NAME_SEPARATORS = ",|"
RATE_CALLS = 40
RATE_SECONDS = 10.0
CALL_TIMEOUT_SECONDS = 10.0
# Spans are kept a little longer than asked, as clocks of different machines differ.
SPAN_MARGIN = 1.02


def onair_titles(lineup: DataFrame, status: str = ONAIR) -> DataFrame:
    """Trimmed titles of the newest line-up file's lines whose lower-cased
    (untrimmed) status is exactly ``status``."""
    latest = lineup.agg(F.max("snapshot_at").alias("snapshot_at"))
    lines = lookup_join(lineup, latest, ["snapshot_at"], "left_semi")
    return lines.where(F.lower(F.col("status")) == status) \
        .select(utrim(F.col("title")).alias("_key")).distinct()


def filter_active_titles(profile: DataFrame, lineup: DataFrame) -> DataFrame:
    """Report rows whose trimmed title is on air."""
    keyed = profile.withColumn("_key", utrim(F.col("title")))
    return lookup_join(keyed, onair_titles(lineup), ["_key"], "left_semi").drop("_key")


def explode_names(df: DataFrame, col: str = "cast_info", separators: str = NAME_SEPARATORS,
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per distinct (kept columns, name) split from ``col``."""
    return df.select(*keep, F.explode(split_names(F.col(col), separators)).alias("name")).distinct()


def resolved(value) -> F.Column:
    return value.isNotNull() & (value != "")


def find_cache_misses(names: DataFrame, cache: DataFrame) -> DataFrame:
    """Names with no cache entry holding a non-empty value."""
    hits = cache.where(resolved(F.col("value"))).select(F.col("key").alias("name")).distinct()
    return lookup_join(names, hits, ["name"], "left_anti")


RESPONSE_SCHEMA = "struct<results: array<string>>"
PATH_SCHEMA = "struct<profile_path: string>"


def first_image_url(status, body, prefix: str = IMAGE_PREFIX) -> F.Column:
    """Prefix + the first result's ``profile_path`` of a 200 response, else null.

    Bodies that are not a JSON object, error pages, empty results and a
    first result without a string path all give null; later results are
    never used.  The parser ignores what follows a complete value, so the body
    must also be valid as the only element of a list and as a member of an object.
    """
    alone = (F.size(F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<string>")) == 1) \
        & F.from_json(F.concat(F.lit('{"v":'), body, F.lit("}")), "struct<v: string>")["v"].isNotNull()
    doc = F.from_json(body, RESPONSE_SCHEMA)
    first = F.try_element_at(doc["results"], F.lit(1))
    path = F.from_json(first, PATH_SCHEMA)["profile_path"]
    is_text = first.rlike(r'"profile_path"\s*:\s*"')
    ok = (status == 200) & body.rlike(r"\A\s*\{") & alone & is_text & resolved(path)
    return F.when(ok, F.concat(F.lit(prefix), path))


def lookup_recorded(names: DataFrame, responses: DataFrame, prefix: str = IMAGE_PREFIX) -> DataFrame:
    """(name, value) from a table of recorded responses; no response gives null."""
    parsed = responses.select(F.col("query").alias("name"),
                              first_image_url(F.col("http_status"), F.col("body"), prefix).alias("value"))
    return names.select("name").distinct().join(parsed, "name", "left")


ANSWERED, FAILED, TIMEOUT = "answered", "failed", "timeout"


class Call:
    """One call in a thread of its own, which can be given up but not stopped."""

    def __init__(self, service: Callable[[str], tuple | None], name: str):
        self.name, self.outcome, self.answer = name, TIMEOUT, None
        self.clock, self.started_at = time.monotonic(), time.time_ns() // 1000
        self.thread = threading.Thread(target=self._run, args=(service,), daemon=True)
        self.thread.start()

    def _run(self, service: Callable[[str], tuple | None]) -> None:
        try:
            answer = service(self.name)
            self.answer, self.outcome = answer, ANSWERED
        except Exception:
            self.outcome = FAILED

    def settle(self, timeout: float) -> tuple:
        """(name, outcome, start, answer), once there is an answer or none came in time."""
        self.thread.join(max(0.0, self.clock + timeout - time.monotonic()))
        if self.thread.is_alive():
            return self.name, TIMEOUT, self.started_at, None
        return self.name, self.outcome, self.started_at, self.answer


def call_service(names: DataFrame, service: Callable[[str], tuple | None], answer: str, tasks: int = 4,
                 calls: int = RATE_CALLS, seconds: float = RATE_SECONDS, timeout: float = CALL_TIMEOUT_SECONDS) -> DataFrame:
    """Call ``service`` once per distinct name on the executors: ``name``, ``outcome``, ``started_at`` and the answer.

    ``service`` returns a tuple with the columns of the DDL string ``answer``, or None.
    ``outcome`` is 'answered', 'failed' if the call raised an error, or 'timeout' if no
    answer came within ``timeout`` seconds; such a call is given up.

    No span of ``seconds`` holds more than ``calls`` starts over the whole job: the
    names are dealt out evenly, and each task begins a call only when its share of
    calls further back has left the span.  That holds whenever and wherever tasks
    run, so slow calls and late tasks lower the rate but never raise it.  The result
    should be written once, as a retried task calls again.
    """
    tasks = min(tasks, calls)
    share, span = calls // tasks, seconds * SPAN_MARGIN
    columns = names.sparkSession.createDataFrame([], answer).columns

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        starts, open_calls = deque(maxlen=share), deque()

        def settled(every: bool) -> pd.DataFrame:
            rows = []
            while open_calls and (every or not open_calls[0].thread.is_alive()
                                  or open_calls[0].clock + timeout <= time.monotonic()):
                rows.append(open_calls.popleft().settle(timeout))
            return pd.DataFrame([r[:3] + tuple(r[3] or [None] * len(columns)) for r in rows],
                                columns=["name", "outcome", "started_at", *columns])

        for frame in frames:
            for name in frame["name"]:
                if len(starts) == share:
                    time.sleep(max(0.0, starts[0] + span - time.monotonic()))
                open_calls.append(Call(service, name))
                starts.append(open_calls[-1].clock)
                if len(open_calls) > share:
                    yield settled(every=False)
        yield settled(every=True)

    schema = f"name string, outcome string, started_at long, {answer}"
    return names.select("name").distinct().repartition(tasks).mapInPandas(run, schema) \
        .withColumn("started_at", F.timestamp_micros("started_at"))


def lookup_keys(names: DataFrame, resolver: Callable[[str], str | None], partitions: int = 4,
                rate_calls: int = RATE_CALLS, rate_seconds: float = RATE_SECONDS) -> DataFrame:
    """(name, value) by calling ``resolver`` once per distinct name; an error or a timeout gives null."""
    return call_service(names, lambda name: (resolver(name),), "value string", partitions, rate_calls, rate_seconds) \
        .select("name", "value")


def look_up_images(names: DataFrame, search: Callable[[str], tuple[int, str] | None], prefix: str = IMAGE_PREFIX,
                   **limits) -> DataFrame:
    """Ask a person-search service for each name: ``name``, ``outcome``, ``image_url`` and ``started_at``.

    ``search`` returns the HTTP status and the body of a response.  ``outcome`` is
    'found', 'none' or 'timeout'.  Every call is made once: the answers are written first.
    """
    calls = materialize(call_service(names, search, "http_status int, body string", **limits), "lookups")
    url = first_image_url(F.col("http_status"), F.col("body"), prefix)
    return calls.withColumn("image_url", url).select(
        "name", F.when(F.col("outcome") == TIMEOUT, TIMEOUT).when(F.col("image_url").isNotNull(), "found")
        .otherwise("none").alias("outcome"), "image_url", "started_at")


def merge_cache(cache: DataFrame, fetched: DataFrame) -> DataFrame:
    """Cache with fetched names set to their lookup value; new names added; none removed."""
    new = fetched.select(F.col("name").alias("key"), "value")
    kept = cache.select("key", "value").join(new.select("key"), "key", "left_anti")
    return kept.unionByName(new)


def cache_coverage(cache: DataFrame) -> DataFrame:
    return cache.agg(F.count(F.lit(1)).alias("total"),
                     F.count_if(resolved(F.col("value"))).alias("resolved")) \
        .withColumn("unresolved", F.col("total") - F.col("resolved"))

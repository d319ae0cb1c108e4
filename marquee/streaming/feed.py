"""Structured Streaming jobs over the live rating feed.

The feed is read as a file stream with a declared schema and landed once
per event (its earliest delivery) by a landing stream that keeps the known
event ids in Spark's state store, so that a batch costs the same however many
came before; the other streams read the landed table as their source.
Stateful aggregations run in update mode and land their changed keys in a
``ChangelogTable``; the streaming checkpoint and the sink live under the
job's stage folder, so a stopped job restarts where it stopped, without
losing or repeating an event.

``run_to_end`` drives a stream with an ``availableNow`` trigger: it processes
everything that has arrived, in as many micro-batches as the source limits
allow, and stops.  Scheduled repeatedly, that is continuous ingestion.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.columns import is_valid_rating
from marquee.operators.ranking import rank_rows
from marquee.session import StageStore, _hadoop_fs, path_exists, read_text_file, work_root, write_text_file
from marquee.sources.tables import SCHEMAS, read_table, table_path
from marquee.streaming.sinks import ChangelogTable

FEED_COLUMNS = ["event_id", "user_id", "movie_id", "rating", "event_time", "arrival_time"]
# Events are late when their time is more than this before the feed's watermark.
WATERMARK_DELAY_SECONDS = 2 * 3600


FEED_GLOB = "rating_feed*.parquet"


def _feed_location(spark: SparkSession, tables_dir: str) -> tuple[str, str | None]:
    """Where the feed's files are: a ``rating_feed.parquet`` folder of part files,
    or ``rating_feed*.parquet`` files directly in ``tables_dir``."""
    folder = table_path(tables_dir, "rating_feed")
    fs, jpath = _hadoop_fs(spark, folder)
    if fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory():
        return folder, None
    return tables_dir.rstrip("/"), FEED_GLOB


def feed_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed's files as a stream with the declared schema, oldest file first."""
    path, glob = _feed_location(spark, tables_dir)
    reader = spark.readStream.schema(SCHEMAS["rating_feed"])
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def run_to_end(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str,
               output_mode: str = "update") -> None:
    query = (stream.writeStream.outputMode(output_mode).foreachBatch(sink)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


#: Raise when a change makes the jobs' kept state or tables unreadable; they then start anew.
STATE_VERSION = 3


def _feed_files(spark: SparkSession, tables_dir: str) -> dict[str, list[int]]:
    """Size and modification time of each of the feed's files."""
    path, glob = _feed_location(spark, tables_dir)
    fs, jpath = _hadoop_fs(spark, path)
    found = fs.globStatus(spark._jvm.org.apache.hadoop.fs.Path(f"{path}/{glob or '*.parquet'}")) if fs.exists(jpath) else None
    return {f.getPath().getName(): [f.getLen(), f.getModificationTime()] for f in found or []}


def _generation(spark: SparkSession, tables_dir: str, folder: str) -> int:
    """Number of the feed's generation: it rises when a file that was there before has changed or is gone.

    Spark reads each file path once, so a job that went on over a rewritten file would miss its events.
    ``folder`` keeps a list of files for each state of the feed that a job has met.
    """
    now = _feed_files(spark, tables_dir)
    fs, jpath = _hadoop_fs(spark, folder)
    names = sorted(st.getPath().getName() for st in fs.listStatus(jpath)) if fs.exists(jpath) else []
    names = [n for n in names if n.endswith(".json")]
    if not names:
        generation, step = 0, 0
    else:
        generation, step = (int(part) for part in names[-1].removesuffix(".json").split("-"))
        known = json.loads(read_text_file(spark, f"{folder}/{names[-1]}"))
        if known == now:
            return generation
        same = all(now.get(name) == was for name, was in known.items())
        generation, step = (generation, step + 1) if same else (generation + 1, 0)
    write_text_file(spark, f"{folder}/{generation:08d}-{step:08d}.json", json.dumps(now))
    return generation


def _job(spark: SparkSession, tables_dir: str, name: str) -> str:
    """The folder of a stream job's checkpoint and tables.

    It is named after the job, the feed's path, the state version and the feed's generation: a run after new
    files have arrived goes on from the last one, and a run after a file was rewritten starts anew.
    """
    key = hashlib.sha1(f"{table_path(tables_dir, 'rating_feed')}|{STATE_VERSION}".encode()).hexdigest()[:16]
    root = f"{work_root(spark)}/marquee-streams"
    return f"{root}/{name}-{key}-{_generation(spark, tables_dir, f'{root}/feed-files-{key}')}"


LANDED_SCHEMA = T.StructType([*SCHEMAS["rating_feed"].fields])
_BATCH_PREFIX = "b"


def _landed_batches(spark: SparkSession, out: str) -> list[str]:
    """Committed batch folders of the landed table, oldest first."""
    if not path_exists(spark, out):
        return []
    fs, jpath = _hadoop_fs(spark, out)
    names = [st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory()]
    return sorted(n for n in names if n.startswith(_BATCH_PREFIX) and n[1:].isdigit())


def _first_deliveries(feed: DataFrame) -> DataFrame:
    """Each event's earliest delivery so far, kept by event id in the state store.

    ``_first`` and ``_last`` are the times of the first and the last micro-batch that held the event, and
    ``e._batch`` is that of its earliest delivery.  Spark logs a micro-batch's time, so a replay has the same.
    """
    return feed.withColumn("_batch", F.current_timestamp()).groupBy("event_id").agg(
        F.min_by(F.struct(*FEED_COLUMNS[1:], "_batch"), "arrival_time").alias("e"),
        F.min("_batch").alias("_first"), F.max("_batch").alias("_last"))


def _landing_sink(spark: SparkSession, out: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` sink of ``_first_deliveries`` that appends each event exactly once, whatever order files come in.

    An event is new when no earlier micro-batch held it, which its state tells without a look at the landed
    rows.  A delivery that turns up late but arrived earlier than the landed one goes to the ``earlier``
    folder, which ``landed_table`` takes into account; its content is the same.  A batch is written to a
    hidden folder and committed by renaming it to its batch name: readers see whole batches only, and a
    replayed batch that is already committed is skipped.
    """
    def land(batch: DataFrame, batch_id: int) -> None:
        name = f"{_BATCH_PREFIX}{batch_id:012d}"
        if path_exists(spark, f"{out}/{name}"):
            return
        tmp = f"{out}/_attempt-{batch_id}-{uuid.uuid4().hex[:12]}"
        kind = F.when(F.col("_first") == F.col("_last"), "new").when(F.col("e._batch") == F.col("_last"), "earlier")
        (batch.withColumn("_kind", kind).where("_kind IS NOT NULL").select("event_id", "e.*", "_kind").drop("_batch")
         .write.partitionBy("_kind").parquet(tmp))
        fs, _ = _hadoop_fs(spark, out)
        path = spark._jvm.org.apache.hadoop.fs.Path
        if path_exists(spark, f"{tmp}/_kind=earlier"):
            fs.mkdirs(path(f"{out}/earlier"))
            if not fs.rename(path(f"{tmp}/_kind=earlier"), path(f"{out}/earlier/{name}-{uuid.uuid4().hex[:12]}")):
                raise OSError(f"could not keep the earlier deliveries of batch {name}")
        fs.mkdirs(path(f"{tmp}/_kind=new"))  # a batch without new events is committed too
        if not fs.rename(path(f"{tmp}/_kind=new"), path(f"{out}/{name}")) and not path_exists(spark, f"{out}/{name}"):
            raise OSError(f"could not commit landed batch {name}")
    return land


def _landed_rows(spark: SparkSession, out: str) -> DataFrame:
    """The committed batches, with the earliest known arrival of each event."""
    rows = spark.read.schema(LANDED_SCHEMA).parquet(f"{out}/{_BATCH_PREFIX}*")
    if not path_exists(spark, f"{out}/earlier"):
        return rows
    earlier = (spark.read.schema(LANDED_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{out}/earlier")
               .groupBy("event_id").agg(F.min("arrival_time").alias("_earlier")))
    return rows.join(earlier, "event_id", "left").withColumn(
        "arrival_time", F.least("arrival_time", "_earlier")).drop("_earlier")


def land_feed(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> str:
    """Land each feed event once, as first delivered, into an append-only Parquet table.

    Runs the landing stream to the end of the available feed and returns the
    landed table's folder; other streams read its committed batch folders.
    """
    base = _job(spark, tables_dir, "feed-landing")
    run_to_end(_first_deliveries(feed_stream(spark, tables_dir, max_files_per_trigger)),
               _landing_sink(spark, f"{base}/landed"), f"{base}/landed_checkpoint")
    return f"{base}/landed"


def landed_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed events (each event once) as a stream over the committed batch folders."""
    out = land_feed(spark, tables_dir, max_files_per_trigger)
    return spark.readStream.schema(LANDED_SCHEMA).parquet(f"{out}/{_BATCH_PREFIX}*")


def landed_table(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    out = land_feed(spark, tables_dir, max_files_per_trigger)
    if not _landed_batches(spark, out):
        return spark.createDataFrame([], LANDED_SCHEMA)
    return _landed_rows(spark, out)


def _changelog_job(spark: SparkSession, tables_dir: str, name: str, stream: DataFrame, keys: list[str]) -> DataFrame:
    base = _job(spark, tables_dir, name)
    table = ChangelogTable(spark, f"{base}/changelog", keys)
    # resumes from the checkpoint: only data that arrived since the last run is processed
    run_to_end(stream, table.write_batch, f"{base}/checkpoint")
    return table.latest()


def _rated_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed events (one row per event id) with a rating, as a stream."""
    return landed_stream(spark, tables_dir).filter(F.col("rating").isNotNull())


def stream_ingest_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed feed: each event once, as first delivered, with ``ts`` in whole Unix seconds."""
    return landed_table(spark, tables_dir).withColumn("ts", F.unix_seconds("event_time"))


def stream_latest_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's current rating of each movie: greatest event time, then greatest event id."""
    per_pair = _rated_events(spark, tables_dir).groupBy("user_id", "movie_id").agg(
        F.max(F.struct("event_time", "event_id", "rating")).alias("v"), F.count(F.lit(1)).alias("n_events"))
    latest = _changelog_job(spark, tables_dir, "stream-latest-ratings", per_pair, ["user_id", "movie_id"])
    return latest.select("user_id", "movie_id", "v.rating", "v.event_time", "v.event_id", "n_events")


def stream_movie_running_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running events, distinct users and mean rating per movie.

    Streaming aggregations cannot count distinct values, so the state is kept
    per (movie, user) and the per-movie figures are rolled up from it.
    """
    per_pair = _rated_events(spark, tables_dir).groupBy("movie_id", "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))
    state = _changelog_job(spark, tables_dir, "stream-movie-running-stats", per_pair, ["movie_id", "user_id"])
    return state.groupBy("movie_id").agg(F.sum("n").alias("n_events"), F.count(F.lit(1)).alias("n_users"),
                                         (F.sum("s") / F.sum("n")).alias("mean_rating"))


def stream_user_variety(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running events and distinct rating values per user, rolled up from (user, rating) state."""
    per_value = _rated_events(spark, tables_dir).groupBy("user_id", "rating").agg(
        F.count(F.lit(1)).alias("n"))
    state = _changelog_job(spark, tables_dir, "stream-user-variety", per_value, ["user_id", "rating"])
    return state.groupBy("user_id").agg(F.sum("n").alias("n_events"), F.count(F.lit(1)).alias("rating_variety"))


def stream_online_movie_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movie effects kept current from the feed against the fixed history mean.

    History per movie is aggregated once; the feed adds per-movie counts and
    rating sums from the state store, and effect = mean(rating - mu) over both.
    """
    from marquee.plans.common import prepared
    history = prepared(spark, tables_dir).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_h"), F.sum("rating").alias("s_h"))
    mu = prepared(spark, tables_dir).agg(F.avg("rating")).first()[0]
    per_movie = _rated_events(spark, tables_dir).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_f"), F.sum("rating").alias("s_f"))
    feed = _changelog_job(spark, tables_dir, "stream-online-movie-effect", per_movie, ["movie_id"])
    both = history.join(feed, "movie_id", "full_outer")
    n = F.coalesce(F.col("n_h"), F.lit(0)) + F.coalesce(F.col("n_f"), F.lit(0))
    s = F.coalesce(F.col("s_h"), F.lit(0.0)) + F.coalesce(F.col("s_f"), F.lit(0.0))
    return both.select("movie_id", n.alias("n"), ((s - n * F.lit(mu)) / n).alias("effect"))


def stream_unknown_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct feed events whose user has no history row or whose movie is not catalogued.

    A stream-static join against the known users and movies; the file sink
    with its checkpoint writes each event exactly once.
    """
    base = _job(spark, tables_dir, "stream-unknown-keys")
    users = read_table(spark, tables_dir, "ratings").select("user_id").distinct().withColumn("_u", F.lit(True))
    movies = read_table(spark, tables_dir, "movies").select("movie_id").distinct().withColumn("_m", F.lit(True))
    events = landed_stream(spark, tables_dir).select("event_id", "user_id", "movie_id")
    flagged = (events.join(users, "user_id", "left").join(movies, "movie_id", "left")
               .select("event_id", "user_id", "movie_id", F.col("_u").isNull().alias("new_user"),
                       F.col("_m").isNull().alias("new_movie"))
               .filter(F.col("new_user") | F.col("new_movie")))
    out = f"{base}/unknown"
    query = (flagged.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True).start(out))
    query.awaitTermination()
    return spark.read.schema("event_id long, user_id long, movie_id long, new_user boolean, new_movie boolean") \
        .parquet(out)


# -- the feed's watermark rule, evaluated exactly over arrival order ---------------
def distinct_feed_events(feed: DataFrame) -> DataFrame:
    """One row per event_id: its earliest delivery, with the number of deliveries."""
    first = feed.groupBy("event_id").agg(F.min_by(F.struct(*FEED_COLUMNS), "arrival_time").alias("_e"),
                                         F.count(F.lit(1)).alias("deliveries"))
    return first.select("_e.*", "deliveries")


@dataclass
class Mark:
    """What earlier batches leave for the watermark: the last arrival, and the greatest event times before and up to it."""

    arrival: int | None = None
    before: int | None = None
    latest: int | None = None


def with_watermark_lateness(events: DataFrame, carried: Mark = Mark(), delay_seconds: int = WATERMARK_DELAY_SECONDS,
                            run: int = 4096) -> DataFrame:
    """Add ``late`` and ``lateness_seconds`` by the per-event watermark rule.

    An event's watermark is the greatest event time among events that arrived strictly earlier, those
    ``carried`` from earlier batches included; it is late when its event time is more than the delay before
    that.  The running maximum is taken over the distinct arrival times, in runs of equal length and then
    over one row per run, so that no busy minute lands in one task.
    """
    tagged = events.withColumns({"_a": F.unix_micros("arrival_time"), "_e": F.unix_micros("event_time")})
    ranked = rank_rows(tagged.groupBy("_a").agg(F.max("_e").alias("_top")), [F.asc("_a")], "_rank").withColumn(
        "_run", F.expr(f"_rank DIV {run}"))
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    before_run = ranked.groupBy("_run").agg(F.max("_top").alias("_top")).select(
        "_run", F.max("_top").over(earlier.orderBy("_run")).alias("_before"))
    within = F.max("_top").over(earlier.partitionBy("_run").orderBy("_rank"))
    kept = [F.lit(v).cast("bigint") for v in (carried.arrival, carried.before, carried.latest)]
    marks = ranked.withColumn("_within", within).join(before_run, "_run").select(
        "_a", F.greatest("_within", "_before", F.when(F.col("_a") > kept[0], kept[2]).otherwise(kept[1])).alias("_mark"))
    behind = F.col("_mark") - F.col("_e")
    return tagged.join(marks, "_a").withColumns({
        "late": F.coalesce(behind > delay_seconds * 1_000_000, F.lit(False)),
        "lateness_seconds": F.floor(behind / 1_000_000)}).drop("_a", "_e", "_mark")


def _next_mark(events: DataFrame, carried: Mark) -> Mark:
    arrival, event = F.unix_micros("arrival_time"), F.unix_micros("event_time")
    last, latest = events.agg(F.max(arrival), F.max(event)).first()
    if last is None:
        return carried
    before = events.where(arrival < last).agg(F.max(event)).first()[0]
    top = lambda *values: max((v for v in values if v is not None), default=None)
    earlier = carried.before if carried.arrival is not None and carried.arrival >= last else carried.latest
    return Mark(top(last, carried.arrival), top(before, earlier), top(latest, carried.latest))


def watermarked_hours(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None,
                      delay_seconds: int = WATERMARK_DELAY_SECONDS) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The landed feed as a stream, cut at the watermark: (finished hours, open hours, late events).

    The rule holds for each event, not only between micro-batches, so that the same rows come out for one
    batch and for many, as long as batches come in the order of arrival.  Each batch hands the next one a
    ``Mark`` and the hours that are still open, a few rows.  An hour is written to the finished ones once the
    watermark passes its end; late events go to a table of their own.
    """
    base = _job(spark, tables_dir, "watermarked-hours")
    done, still_open, late = (ChangelogTable(spark, f"{base}/{name}") for name in ("finished", "open", "late"))
    hour = "window_start timestamp, n_events long, n_rated long, rating_sum double"
    judged_columns = "event_id long, event_time timestamp, arrival_time timestamp, lateness_seconds long"

    def sink(batch: DataFrame, batch_id: int) -> None:
        mark_file = f"{base}/marks/{{:020d}}"
        carried = Mark(**json.loads(read_text_file(spark, mark_file.format(batch_id - 1)))) if batch_id else Mark()
        judged = with_watermark_lateness(batch, carried, delay_seconds).persist()
        mark = _next_mark(judged, carried)
        late.write_batch(judged.filter("late").select("event_id", "event_time", "arrival_time", "lateness_seconds"), batch_id)
        counted = judged.filter("NOT late").groupBy(F.date_trunc("hour", "event_time").alias("window_start")).agg(
            F.count(F.lit(1)).alias("n_events"), F.count("rating").alias("n_rated"),
            F.coalesce(F.sum("rating"), F.lit(0.0)).alias("rating_sum"))
        hours = counted.unionByName(still_open.batch(batch_id - 1, hour)).groupBy("window_start").agg(
            *[F.sum(c).alias(c) for c in ("n_events", "n_rated", "rating_sum")]).persist()
        passed = F.coalesce(F.unix_micros("window_start") + 3_600_000_000 <= F.lit(mark.latest) - delay_seconds * 1_000_000, F.lit(False))
        done.write_batch(hours.filter(passed), batch_id)
        still_open.write_batch(hours.filter(~passed), batch_id)
        if not path_exists(spark, mark_file.format(batch_id)):
            write_text_file(spark, mark_file.format(batch_id), json.dumps(asdict(mark)))
        hours.unpersist()
        judged.unpersist()

    run_to_end(landed_stream(spark, tables_dir, max_files_per_trigger), sink, f"{base}/checkpoint", "append")
    last = max((batch for batch, _ in still_open.committed()), default=-1)
    return (done.read(f"batch long, {hour}").drop("batch"), still_open.batch(last, hour),
            late.read(f"batch long, {judged_columns}").drop("batch"))


def stream_late_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The side table of events that came too late to count."""
    return watermarked_hours(spark, tables_dir)[2].select("event_id", "event_time", "arrival_time", "lateness_seconds")


def stream_hourly_rating_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per UTC hour of event time without the late ones; hours still open at the feed's end are included."""
    finished, still_open, _ = watermarked_hours(spark, tables_dir)
    return finished.unionByName(still_open).select(
        "window_start", "n_events", "n_rated", F.when(F.col("n_rated") > 0, F.col("rating_sum") / F.col("n_rated")).alias("mean_rating"))


def feed_delay_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct events by arrival delay band, with how many were delivered more than once."""
    events = distinct_feed_events(read_table(spark, tables_dir, "rating_feed"))
    delay = F.unix_micros("arrival_time") - F.unix_micros("event_time")
    minute, hour, day = 60_000_000, 3_600_000_000, 86_400_000_000
    band = (F.when(delay < minute, "<1m").when(delay < hour, "1m-1h").when(delay < day, "1h-1d").otherwise(">=1d"))
    return events.groupBy(band.alias("band")).agg(F.count(F.lit(1)).alias("n_events"),
                                                 F.count_if(F.col("deliveries") > 1).alias("n_redelivered"))


def merge_feed_into_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each (user, movie)'s latest rating across history and feed, written as a table.

    Greatest ts wins; on a tie the feed wins, then the greater rating.  The
    result is a function of its inputs, so merging the same feed again
    changes nothing.
    """
    store = StageStore(spark, "merge-feed-into-history",
                       [table_path(tables_dir, "ratings"), table_path(tables_dir, "rating_feed")])

    def build():
        history = (read_table(spark, tables_dir, "ratings").filter(is_valid_rating("rating"))
                   .select("user_id", "movie_id", "rating", "ts", F.lit(0).alias("_src")))
        feed = (distinct_feed_events(read_table(spark, tables_dir, "rating_feed"))
                .filter(F.col("rating").isNotNull())
                .select("user_id", "movie_id", "rating", F.unix_seconds("event_time").alias("ts"),
                        F.lit(1).alias("_src")))
        best = history.unionByName(feed).groupBy("user_id", "movie_id").agg(
            F.max(F.struct("ts", "_src", "rating")).alias("_v"))
        return best.select("user_id", "movie_id", "_v.rating", "_v.ts",
                           F.when(F.col("_v._src") == 1, "feed").otherwise("history").alias("source"))

    return store.parquet("merged", build)


# DuckDB statements of what the feed jobs return, event by event.
FIRST_DELIVERY_CTE = """first AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY arrival_time) AS rn,
           COUNT(*) OVER (PARTITION BY event_id) AS deliveries FROM rating_feed) WHERE rn = 1)"""

STREAM_INGEST_FEED_SQL = "WITH " + FIRST_DELIVERY_CTE + """
SELECT event_id, user_id, movie_id, rating, event_time, arrival_time,
       CAST(floor(epoch_us(event_time) / 1000000) AS BIGINT) AS ts FROM first"""

LATENESS_CTE = FIRST_DELIVERY_CTE + """,
marked AS (SELECT *, max(epoch_us(event_time)) OVER (ORDER BY epoch_us(arrival_time)
                       RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark FROM first),
judged AS (SELECT *, COALESCE(epoch_us(event_time) < mark - 7200000000, false) AS late FROM marked)"""

STREAM_LATE_EVENTS_SQL = "WITH " + LATENESS_CTE + """
SELECT event_id, event_time, arrival_time, CAST(floor((mark - epoch_us(event_time)) / 1000000) AS BIGINT)
       AS lateness_seconds FROM judged WHERE late"""

STREAM_HOURLY_RATING_COUNTS_SQL = "WITH " + LATENESS_CTE + """
SELECT time_bucket(INTERVAL 1 HOUR, event_time) AS window_start, COUNT(*) AS n_events, COUNT(rating) AS n_rated,
       AVG(rating) AS mean_rating
FROM judged WHERE NOT late GROUP BY 1"""

STREAM_LATEST_RATINGS_SQL = "WITH " + FIRST_DELIVERY_CTE + """
SELECT user_id, movie_id, arg_max(rating, (event_time, event_id)) AS rating, max(event_time) AS event_time,
       arg_max(event_id, (event_time, event_id)) AS event_id, COUNT(*) AS n_events
FROM first WHERE rating IS NOT NULL GROUP BY user_id, movie_id"""

STREAM_MOVIE_RUNNING_STATS_SQL = "WITH " + FIRST_DELIVERY_CTE + """
SELECT movie_id, COUNT(*) AS n_events, COUNT(DISTINCT user_id) AS n_users, AVG(rating) AS mean_rating
FROM first WHERE rating IS NOT NULL GROUP BY movie_id"""

STREAM_USER_VARIETY_SQL = "WITH " + FIRST_DELIVERY_CTE + """
SELECT user_id, COUNT(*) AS n_events, COUNT(DISTINCT rating) AS rating_variety
FROM first WHERE rating IS NOT NULL GROUP BY user_id"""

STREAM_UNKNOWN_KEYS_SQL = "WITH " + FIRST_DELIVERY_CTE + """,
f AS (SELECT event_id, user_id, movie_id,
             user_id NOT IN (SELECT user_id FROM ratings) AS new_user,
             movie_id NOT IN (SELECT movie_id FROM movies) AS new_movie FROM first)
SELECT * FROM f WHERE new_user OR new_movie"""

FEED_DELAY_PROFILE_SQL = "WITH " + FIRST_DELIVERY_CTE + """,
d AS (SELECT *, epoch_us(arrival_time) - epoch_us(event_time) AS delay FROM first)
SELECT CASE WHEN delay < 60000000 THEN '<1m' WHEN delay < 3600000000 THEN '1m-1h'
            WHEN delay < 86400000000 THEN '1h-1d' ELSE '>=1d' END AS band,
       COUNT(*) AS n_events, COUNT(*) FILTER (WHERE deliveries > 1) AS n_redelivered
FROM d GROUP BY 1"""

MERGE_FEED_INTO_HISTORY_SQL = "WITH " + FIRST_DELIVERY_CTE + """,
u AS (SELECT user_id, movie_id, rating, ts, 0 AS src FROM ratings
      WHERE rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
      UNION ALL
      SELECT user_id, movie_id, rating, CAST(floor(epoch_us(event_time) / 1000000) AS BIGINT), 1 FROM first
      WHERE rating IS NOT NULL)
SELECT user_id, movie_id, arg_max(rating, (ts, src, rating)) AS rating, max(ts) AS ts,
       CASE WHEN arg_max(src, (ts, src, rating)) = 1 THEN 'feed' ELSE 'history' END AS source
FROM u GROUP BY user_id, movie_id"""

STREAM_ONLINE_MOVIE_EFFECT_SQL = "WITH " + FIRST_DELIVERY_CTE + """,
valid AS (SELECT * FROM ratings WHERE rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)),
mu AS (SELECT AVG(rating) AS mu FROM valid),
both_ AS (SELECT movie_id, rating FROM valid UNION ALL SELECT movie_id, rating FROM first WHERE rating IS NOT NULL)
SELECT movie_id, COUNT(*) AS n, AVG(rating - mu) AS effect FROM both_, mu GROUP BY movie_id"""

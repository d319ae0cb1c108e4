"""Feed jobs against DuckDB statements of the same rules, and restart behaviour."""

import os

import pytest

from marquee.streaming import feed as fd
from tests.conftest import DATA_ROOT
from tests.helpers import assert_matches_sql

CASES = [
    (fd.stream_ingest_feed, fd.STREAM_INGEST_FEED_SQL),
    (fd.stream_late_events, fd.STREAM_LATE_EVENTS_SQL),
    (fd.stream_hourly_rating_counts, fd.STREAM_HOURLY_RATING_COUNTS_SQL),
    (fd.stream_latest_ratings, fd.STREAM_LATEST_RATINGS_SQL),
    (fd.stream_movie_running_stats, fd.STREAM_MOVIE_RUNNING_STATS_SQL),
    (fd.stream_user_variety, fd.STREAM_USER_VARIETY_SQL),
    (fd.stream_unknown_keys, fd.STREAM_UNKNOWN_KEYS_SQL),
    (fd.feed_delay_profile, fd.FEED_DELAY_PROFILE_SQL),
    (fd.merge_feed_into_history, fd.MERGE_FEED_INTO_HISTORY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("sf", ["0.01", "odd"])
def test_feed_job_matches_sql(spark, job, sql, sf):
    tables_dir = os.path.join(DATA_ROOT, "odd" if sf == "odd" else f"sf{sf}")
    assert_matches_sql(job(spark, tables_dir), sql, tables_dir)


def test_rerun_neither_loses_nor_repeats(spark):
    tables_dir = os.path.join(DATA_ROOT, "sf0.001")
    first = fd.stream_ingest_feed(spark, tables_dir).count()
    again = fd.stream_ingest_feed(spark, tables_dir)
    assert again.count() == first == again.select("event_id").distinct().count()


@pytest.mark.parametrize("sf", ["0.01", "odd"])
def test_online_movie_effect(spark, sf):
    tables_dir = os.path.join(DATA_ROOT, "odd" if sf == "odd" else f"sf{sf}")
    assert_matches_sql(fd.stream_online_movie_effect(spark, tables_dir), fd.STREAM_ONLINE_MOVIE_EFFECT_SQL, tables_dir)


def test_landing_over_many_batches(spark):
    """The feed split into files in arrival order, one file per micro-batch."""
    import time
    import duckdb
    tables_dir = os.path.join(DATA_ROOT, "odd")
    work = __import__("tempfile").mkdtemp(prefix="marquee-feed-")
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    feed = f"{tables_dir}/rating_feed.parquet"
    n = con.sql(f"SELECT COUNT(*) FROM '{feed}'").fetchall()[0][0]
    cuts = [0, n // 3, 2 * n // 3, n]
    for i in range(3):
        con.execute(f"""COPY (SELECT * FROM (SELECT *, row_number() OVER (ORDER BY arrival_time, event_id) AS rn
                        FROM '{feed}') WHERE rn > {cuts[i]} AND rn <= {cuts[i + 1]} ORDER BY rn)
                        TO '{work}/rating_feed_{i}.parquet' (FORMAT parquet)""")
        t = time.time() - 100 + i
        os.utime(f"{work}/rating_feed_{i}.parquet", (t, t))
    con.execute(f"""CREATE VIEW rating_feed AS SELECT * EXCLUDE (rn) FROM read_parquet('{work}/rating_feed_*.parquet')""")
    got = fd.landed_table(spark, work, max_files_per_trigger=1)
    expected = con.sql("WITH " + fd.FIRST_DELIVERY_CTE +
                       " SELECT event_id, user_id, movie_id, rating, event_time, arrival_time FROM first")
    from tests.helpers import assert_same_bag
    assert_same_bag([tuple(r) for r in got.collect()], expected.fetchall())
    again = fd.landed_table(spark, work, max_files_per_trigger=1)
    assert again.count() == got.count()


def test_watermark_holds_across_batches(spark):
    """The feed in arrival order, a file added before each run and one with two more: the rows of a single batch."""
    import tempfile
    import duckdb
    from tests.helpers import assert_same_bag
    feed = f"{DATA_ROOT}/sf0.01/rating_feed.parquet"
    work = tempfile.mkdtemp(prefix="marquee-hours-")
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute(f"CREATE TABLE rating_feed AS SELECT * FROM '{feed}'")
    n = con.sql("SELECT COUNT(*) FROM rating_feed").fetchall()[0][0]
    finished = []
    for i in range(5):
        con.execute(f"""COPY (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (ORDER BY arrival_time, event_id)
                        AS rn FROM rating_feed) WHERE rn > {i * n // 5} AND rn <= {(i + 1) * n // 5} ORDER BY rn)
                        TO '{work}/rating_feed_{i}.parquet' (FORMAT parquet)""")
        if i != 3:
            done, still_open, late = fd.watermarked_hours(spark, work, max_files_per_trigger=1)
            finished.append(done.count())
            assert still_open.count() < 10
    assert finished == sorted(finished) and finished[0] > 0
    expect = lambda sql: con.sql(sql).fetchall()
    assert_same_bag([tuple(r) for r in fd.stream_hourly_rating_counts(spark, work).collect()], expect(fd.STREAM_HOURLY_RATING_COUNTS_SQL))
    assert_same_bag([tuple(r) for r in fd.stream_late_events(spark, work).collect()], expect(fd.STREAM_LATE_EVENTS_SQL))


def test_a_busy_arrival_time_is_split_and_judged_alike(spark):
    import datetime as dt
    start = dt.datetime(2009, 1, 5)
    at = lambda hours: start + dt.timedelta(hours=hours)
    rows = [(1, at(10), at(10)), (2, at(9), at(10)), (3, at(7.5), at(10)), (4, at(7.5), at(11)), (5, at(8), at(11)), (6, at(11), at(11))]
    events = spark.createDataFrame(rows, "event_id long, event_time timestamp, arrival_time timestamp")
    for run in (1, 2, 4096):
        assert [r.event_id for r in fd.with_watermark_lateness(events, run=run).filter("late").collect()] == [4]
    # the same events in two batches that share an arrival time
    mark = fd._next_mark(events.filter("event_id <= 4"), fd.Mark())
    rest = {r.event_id: r.late for r in fd.with_watermark_lateness(events.filter("event_id > 4"), mark).collect()}
    assert rest == {5: False, 6: False}


def test_a_rewritten_feed_file_is_read_again(spark):
    import tempfile
    import duckdb
    feed = f"{DATA_ROOT}/odd/rating_feed.parquet"
    work = tempfile.mkdtemp(prefix="marquee-rewritten-")
    counts = []
    for share in (2, 1, 1):
        duckdb.sql(f"COPY (SELECT * FROM '{feed}' WHERE event_id % {share} = 0) TO '{work}/rating_feed.parquet' (FORMAT parquet)")
        events = duckdb.sql(f"SELECT COUNT(DISTINCT event_id) FROM '{work}/rating_feed.parquet'").fetchall()[0][0]
        counts.append((fd.stream_ingest_feed(spark, work).count(), events))
    assert all(got == events for got, events in counts) and counts[0] < counts[1]


def test_files_that_come_late_and_out_of_order_land_whole(spark):
    """Newest file first, the others added between runs: the landed table equals one batch over all files."""
    import tempfile
    import duckdb
    from tests.helpers import assert_same_bag
    feed = f"{DATA_ROOT}/odd/rating_feed.parquet"
    work = tempfile.mkdtemp(prefix="marquee-late-")
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    n = con.sql(f"SELECT COUNT(*) FROM '{feed}'").fetchall()[0][0]
    read = []
    for i in (2, 0, 1):
        con.execute(f"""COPY (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (ORDER BY arrival_time, event_id)
                        AS rn FROM '{feed}') WHERE rn > {i * n // 3} AND rn <= {(i + 1) * n // 3})
                        TO '{work}/rating_feed_{i}.parquet' (FORMAT parquet)""")
        got = fd.landed_table(spark, work)
        read.append(len(fd._landed_batches(spark, fd.land_feed(spark, work))))
    assert read == [1, 2, 3]  # each run adds a batch and keeps the earlier ones
    con.execute(f"CREATE VIEW rating_feed AS SELECT * FROM '{feed}'")
    expected = con.sql("WITH " + fd.FIRST_DELIVERY_CTE +
                       " SELECT event_id, user_id, movie_id, rating, event_time, arrival_time FROM first")
    assert_same_bag([tuple(r) for r in got.collect()], expected.fetchall())


def test_changelog_reads_one_snapshot_and_the_batches_since(spark, tmp_path):
    from marquee.streaming.sinks import ChangelogTable
    table = ChangelogTable(spark, f"{tmp_path}/table", ["k"], compact_every=3)
    expected = {}
    for batch in range(8):
        changed = {k: batch for k in range(10) if k % (batch + 1) == 0}
        expected |= changed
        rows = spark.createDataFrame(list(changed.items()), "k long, v long")
        table.write_batch(rows, batch)
        table.write_batch(rows.withColumn("v", rows.v - 100), batch)  # a replay changes nothing
        assert {r.k: r.v for r in table.latest().collect()} == expected
    held, folder = table.snapshot()
    assert held == 5 and [b for b, _ in table.committed(held)] == [6, 7]
    files = table.latest().inputFiles()
    assert files and all(folder in f or "batch=6" in f or "batch=7" in f for f in files)


def test_redelivered_events_land_once_over_several_runs(spark):
    """A redelivered event lands once, and its earliest delivery counts."""
    import datetime as dt
    import tempfile
    import duckdb
    work = tempfile.mkdtemp(prefix="marquee-redelivered-")
    at = lambda hour: dt.datetime(2009, 1, 5, hour)
    batches = [[(1, at(5)), (2, at(6))], [(1, at(4)), (2, at(7)), (3, at(7))], [(1, at(8)), (3, at(3)), (4, at(9))]]
    for i, rows in enumerate(batches):
        values = ", ".join(f"({e}, 1, 1, 3.0::DOUBLE, TIMESTAMP '2009-01-05', TIMESTAMP '{a}')" for e, a in rows)
        duckdb.sql(f"""COPY (SELECT e::BIGINT AS event_id, u::BIGINT AS user_id, m::BIGINT AS movie_id, r AS rating, t AS event_time,
                       a AS arrival_time FROM (VALUES {values}) v(e, u, m, r, t, a)) TO '{work}/rating_feed_{i}.parquet' (FORMAT parquet)""")
        landed = fd.land_feed(spark, work)
        new = spark.read.parquet(f"{landed}/{fd._landed_batches(spark, landed)[-1]}")
        assert sorted(r.event_id for r in new.collect()) == [[1, 2], [3], [4]][i]
    got = fd.landed_table(spark, work).selectExpr("event_id", "hour(arrival_time) AS h").collect()
    assert sorted((r.event_id, r.h) for r in got) == [(1, 4), (2, 6), (3, 3), (4, 9)]


def test_zipped_packages_with_different_code_have_different_stages(tmp_path):
    import subprocess
    import sys
    import zipfile
    from pathlib import Path
    import marquee
    root = Path(marquee.__file__).parent
    hashes = set()
    for version in ("a", "b"):
        path = tmp_path / f"{version}.zip"
        with zipfile.ZipFile(path, "w") as out:
            for file in root.rglob("*.py"):
                out.write(file, f"marquee/{file.relative_to(root)}")
            out.writestr("marquee/extra.py", f"VALUE = '{version}'")
        code = f"import sys; sys.path.insert(0, {str(path)!r}); from marquee import session; print(session.__file__, session.code_fingerprint())"
        where, found = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, cwd=tmp_path).stdout.split()[-2:]
        assert ".zip" in where
        hashes.add(found)
    assert len(hashes) == 2

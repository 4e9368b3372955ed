"""Event stream job on small invented events: late joins, copies and restarts."""

import datetime as dt

from pyspark.sql import functions as F

from salonlens.operators.web import sessionize
from salonlens.streaming import web_events

SCHEMA = web_events.EVENT_SCHEMA


def _t(minutes):
    return dt.datetime(2025, 3, 1, 9, 0) + dt.timedelta(minutes=minutes)


def _row(eid, minutes, user, name="page_view", late_days=0):
    ts = _t(minutes)
    return (eid, ts, ts + dt.timedelta(days=late_days), user, name, "/", "src", "mobile", None)


def _land(spark, landing, name, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{landing}/{name}")


def test_late_event_joins_two_sessions_and_copies_count_once(spark, tmp_path):
    landing, state, checkpoint = str(tmp_path / "in"), str(tmp_path / "state"), str(tmp_path / "cp")
    first = [_row(1, 0, 7), _row(2, 50, 7), _row(3, 0, 8, "purchase")]
    # Arrives later: an event between the two sessions of user 7, and a copy of event 1.
    second = [_row(4, 25, 7, late_days=2), _row(1, 0, 7)]
    _land(spark, landing, "a", first)
    q = web_events.run_event_stream(web_events.event_stream(spark, f"{landing}/*"), state, checkpoint, daily=True, sessions=True)
    q.awaitTermination()
    assert len([r for r in web_events.sessions_table(spark, state).collect() if r.user_id == 7]) == 2
    _land(spark, landing, "b", second)
    q = web_events.run_event_stream(web_events.event_stream(spark, f"{landing}/*"), state, checkpoint, daily=True, sessions=True)
    q.awaitTermination()
    # What grows with the log is never gathered for a broadcast, however small it is now.
    plan = web_events.sessions_table(spark, state)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    sessions = sorted(tuple(r) for r in web_events.sessions_table(spark, state).collect())
    everything = spark.createDataFrame(first + second, SCHEMA)
    expected = sorted(tuple(r) for r in sessionize(everything).collect())
    assert sessions == expected
    assert [s[3] for s in sessions if s[0] == 7] == [3]
    daily = web_events.daily_figures(spark, state).collect()
    assert [(r.events, r.page_views, r.users) for r in daily] == [(4, 3, 2)]
    assert web_events.clean_events(spark, state).count() == 4


def test_a_file_that_lands_days_late_keeps_its_events(spark, tmp_path):
    landing, state, checkpoint = str(tmp_path / "in"), str(tmp_path / "state"), str(tmp_path / "cp")
    new, old = [_row(1, 0, 7, late_days=3)], [_row(2, 5, 7), _row(3, 9, 8)]
    for name, rows in (("a", new), ("b", old), ("c", old), ("d", new)):
        _land(spark, landing, name, rows)
        web_events.run_event_stream(web_events.event_stream(spark, f"{landing}/*"), state, checkpoint, daily=True).awaitTermination()
    assert sorted(r.event_id for r in web_events.clean_events(spark, state).collect()) == [1, 2, 3]
    assert [(r.events, r.users) for r in web_events.daily_figures(spark, state).collect()] == [(3, 2)]


def test_a_batch_is_cut_into_sessions_once(spark, tmp_path):
    read = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def counted(user):
        read.add(1)
        return user

    for batch_id, rows in enumerate(([_row(1, 0, 7), _row(2, 50, 8)], [_row(3, 20, 7), _row(4, 300, 7), _row(5, 60, 8)])):
        before = read.value
        events = spark.createDataFrame(rows, SCHEMA).withColumn("user_id", counted.asNondeterministic()("user_id"))
        web_events.merge_sessions(events, str(tmp_path), batch_id)
        assert read.value - before == len(rows)
    assert sorted(r.events for r in web_events.sessions_table(spark, str(tmp_path)).collect()) == [1, 2, 2]

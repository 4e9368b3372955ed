"""Cohorts, deal pairs and session versions on small made-up rows."""

import datetime as dt

from salonlens.operators import loyalty
from salonlens.sources.tables import INPUT_SCHEMAS
from salonlens.streaming import compaction


def test_cohorts_start_at_month_zero(spark):
    day = dt.date
    members = [(1, "A", day(2025, 1, 31), None), (1, "A", day(2025, 3, 1), None), (2, "B", day(2025, 1, 2), None),
               (3, "C", day(2025, 2, 1), None), (4, "D", None, None)]
    uses = [(1, day(2025, 2, 1)), (1, day(2025, 2, 2)), (2, day(2024, 12, 31)), (2, day(2026, 1, 1)), (4, day(2025, 1, 1)), (None, day(2025, 1, 1))]
    rows = [(c, d, "PP1", "deal", None, None, None) for c, d in uses]
    found = loyalty.cohort_retention(
        spark.createDataFrame(members, INPUT_SCHEMAS["members"]), spark.createDataFrame(rows + rows, INPUT_SCHEMAS["deal_uses"])
    )
    assert {tuple(r) for r in found.collect()} == {
        (day(2025, 1, 1), 0, 2, 0, 0.0), (day(2025, 1, 1), 1, 2, 1, 50.0), (day(2025, 1, 1), 12, 2, 1, 50.0), (day(2025, 2, 1), 0, 1, 0, 0.0),
    }


def test_a_customer_with_many_deals_is_paired_in_parts(spark, monkeypatch):
    monkeypatch.setattr(loyalty, "PAIRED_AT_ONCE", 3)
    rows = [(999, None, f"PP{i:03d}", "deal", None, None, None) for i in range(40)]
    rows += [(1, None, code, "deal", None, None, None) for code in ("PP001", "PP002", "pp001", "", None)] * 2
    pairs = {(r.code_a, r.code_b): r for r in loyalty.deal_affinity(spark.createDataFrame(rows, INPUT_SCHEMAS["deal_uses"])).collect()}
    assert len(pairs) == 40 * 39 // 2 + 2
    assert tuple(pairs["PP001", "PP002"])[2:] == (2, 2, 2, 1.0) and tuple(pairs["PP001", "PP003"])[2:] == (2, 1, 1, 1.0)
    assert tuple(pairs["PP001", "pp001"])[2:] == (2, 1, 1, 1.0)


def test_newcomers_get_the_most_used_deals(spark):
    members = spark.createDataFrame([(i, "A", None, None) for i in (1, 2, 3, 4)] * 2, INPUT_SCHEMAS["members"])
    uses = [(1, "B"), (1, "C"), (5, "B"), (5, "C"), (5, "C"), (6, "A"), (7, "A"), (7, ""), (None, "Z"), (2, "B"), (3, "a"), (3, "A"), (3, "B"), (3, "C")]
    uses = spark.createDataFrame([(c, None, code, "deal", None, None, None) for c, code in uses], INPUT_SCHEMAS["deal_uses"])
    found = {}
    for r in sorted(loyalty.deal_recommendations(members, uses, 2).collect()):
        found.setdefault(r.customer_id, []).append((r.rank, r.pricing_code, r.score))
    # B has 4 customers, A and C 3, a 1; B and C share 3, B and A 1, C and A 1, each of them and a 1.
    assert found[4] == [(1, "B", 0.0), (2, "A", 0.0)]
    assert found[2] == [(1, "C", 0.866025), (2, "a", 0.5)]
    assert found[1] == [(1, "a", 1.07735), (2, "A", 0.622008)]
    assert 3 not in found


def test_deals_are_scored_without_a_row_for_each_member_and_deal(spark, monkeypatch):
    monkeypatch.setattr(loyalty, "SCORED_AT_ONCE", 1)
    members = spark.createDataFrame([(i, "A", None, None) for i in range(1, 5)], INPUT_SCHEMAS["members"])
    uses = spark.createDataFrame([(i, None, c, "deal", None, None, None) for i, c in ((1, "A"), (1, "B"), (2, "A"), (9, "C"))], INPUT_SCHEMAS["deal_uses"])
    found = loyalty.deal_recommendations(members, uses, 2)
    assert sorted((r.customer_id, r.rank, r.pricing_code, r.score) for r in found.collect()) == [
        (1, 1, "C", 0.0), (2, 1, "B", 0.707107), (2, 2, "C", 0.0), (3, 1, "A", 0.0), (3, 2, "B", 0.0), (4, 1, "A", 0.0), (4, 2, "B", 0.0),
    ]
    # Each member is one row until its best deals are known.
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate" not in plan and "Window" not in plan
    assert loyalty.deal_recommendations(members, uses.limit(0)).count() == 0


def test_equal_values_score_alike(spark, monkeypatch):
    members = spark.createDataFrame([(i, "A", None, None) for i in range(1, 7)] * 2, INPUT_SCHEMAS["members"])
    uses = [(i, None, "PP1", "deal", None, None, None) for i, n in enumerate((1, 1, 1, 2, 9), 1) for _ in range(n)]
    uses = spark.createDataFrame(uses, INPUT_SCHEMAS["deal_uses"])
    for at_once in (1, 2, 1 << 16):
        monkeypatch.setattr(loyalty, "RANKED_AT_ONCE", at_once)
        rows = sorted(loyalty.member_rfm_scores(members, uses).collect())
        assert [r.frequency_score for r in rows] == [1, 1, 1, 4, 5]
        assert {(r.recency_score, r.revenue_score) for r in rows} == {(1, 1)}


def test_members_lost_and_won_back(spark):
    day = dt.date
    members = spark.createDataFrame([(1, "A", None, None), (2, "A", None, None)] * 2, INPUT_SCHEMAS["members"])
    dates = [(1, day(2024, 1, 31)), (1, day(2024, 1, 31)), (1, day(2024, 6, 1)), (2, day(2024, 5, 2)), (3, day(2024, 2, 1))]
    uses = spark.createDataFrame([(c, d, "PP1", "deal", None, None, None) for c, d in dates], INPUT_SCHEMAS["deal_uses"])
    rows = [tuple(r)[1:] for r in loyalty.member_movements(members, uses, "2024-01", "2024-07").collect()]
    # 30 April is the 90th day after 31 January, 31 July the 90th after 2 May.
    assert rows == [(1, 0, 0, 0, 1), (1, 1, 0, 0, 0), (1, 1, 0, 0, 0), (1, 1, 0, 0, 0), (1, 0, 1, 0, 1), (2, 1, 0, 1, 0), (2, 2, 0, 0, 0)]


def test_movements_keep_one_row_per_member_until_months_are_counted(spark):
    members, uses = (spark.createDataFrame([], INPUT_SCHEMAS[name]) for name in ("members", "deal_uses"))
    found = loyalty.member_movements(members, uses, "2024-01", "2024-02")
    assert [tuple(r)[1:] for r in found.collect()] == [(0, 0, 0, 0, 0)] * 2
    grouped = [line for line in found._jdf.queryExecution().analyzed().toString().splitlines() if "Aggregate [" in line]
    assert not any("customer_id" in line.split("]")[0] and "month" in line.split("]")[0] for line in grouped)


def test_compacting_twice_changes_nothing(spark, tmp_path):
    at = dt.datetime(2025, 1, 1)
    log = [(i, 1, False, 7, at, at, i, 1, None, "mobile", True) for i in (1, 2, 3, 3, 4)]
    log += [(i, 2, True, *[None] * 8) for i in (1, 2, 2, 9)] + [(5, 1, False, *[None] * 8)]
    layout = ("version_id long, batch_id long, retired boolean, user_id long, session_start timestamp_ntz, session_end timestamp_ntz, "
              "events long, page_views long, source string, device string, engaged boolean")
    path = str(tmp_path / "current")
    first = compaction.compact(spark.createDataFrame(log, layout), path).collect()
    assert sorted(r.version_id for r in first) == [3, 4, 5]
    again = compaction.compact(spark.read.parquet(path), path).collect()
    assert sorted(map(tuple, again), key=str) == sorted(map(tuple, first), key=str)

"""Merging batches of member and deal rows into the stored customer 360."""

import datetime as dt
import decimal

from salonlens.operators.members import customer_360
from salonlens.sources.tables import INPUT_SCHEMAS
from salonlens.streaming import customers

M = INPUT_SCHEMAS["members"]
U = INPUT_SCHEMAS["deal_uses"]
D = decimal.Decimal


def test_merge_equals_full_report_and_repeats_change_nothing(spark, tmp_path):
    store = str(tmp_path / "store")
    members = [(1, "Noord", dt.date(2024, 1, 1), None), (1, "Aa", None, None), (2, None, None, None)]
    uses = [
        (3, dt.date(2025, 1, 2), "PP1", "deal", D("-1.00"), D("10.00"), "Haar"),  # member row comes later
        (1, dt.date(2025, 1, 3), "PP1", "deal", D("-1.00"), None, "Haar"),
        (1, dt.date(2025, 1, 3), "PP1", "deal", D("-1.00"), D("5.50"), "Haar"),
        (None, dt.date(2025, 1, 4), "PP2", "deal", None, D("1.00"), None),
    ]
    late_member = [(3, "Zuid", None, None)]
    batches = [
        (0, members[:2], uses[:2]),
        (1, members[2:], uses[2:]),
        (2, late_member, []),
    ]
    for n, m, u in batches:
        assert customers.merge_batch(spark, store, n, spark.createDataFrame(m, M), spark.createDataFrame(u, U))
        if n == 1:
            shown = {r.customer_id for r in customers.customer_360_table(spark, store).collect()}
            assert shown == {1, 2}
    assert not customers.merge_batch(spark, store, 1, spark.createDataFrame(members[2:], M), spark.createDataFrame(uses[2:], U))
    got = sorted(tuple(r) for r in customers.customer_360_table(spark, store).collect())
    full = customer_360(spark.createDataFrame(members + late_member, M), spark.createDataFrame(uses, U))
    assert got == sorted(tuple(r) for r in full.collect())
    assert sorted(customers.merged_batches(spark, f"{store}/state")) == [0, 1, 2]

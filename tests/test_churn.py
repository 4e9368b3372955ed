"""The churn score on made-up members: regulars, and some who stopped coming."""

import datetime as dt

import pytest

from salonlens.operators import churn
from salonlens.plans import reports
from salonlens.sources.tables import INPUT_SCHEMAS
from tests.conftest import data_dirs

TODAY = dt.date(2025, 12, 31)


@pytest.fixture
def shop(spark):
    members, uses = [], []
    for i in range(400):
        members += [(i, "Town", dt.date(2024, 1, 1), None)] * (1 + i % 2)
        stopped = 0 if i % 2 else 150 + i % 100
        uses += [(i, TODAY - dt.timedelta(days=d + i % 20), "PP1", "deal", None, None, None) for d in range(stopped, 500, 30)]
    members.append((999, "Town", None, None))
    tables = [("members", members), ("deal_uses", uses), ("appointments", [(1, None, "Cut", "Nee", None)])]
    return [spark.createDataFrame(rows, INPUT_SCHEMAS[name]) for name, rows in tables]


def test_members_who_stopped_have_the_higher_risk(shop):
    rows = {r.customer_id: r for r in churn.member_churn_risk(*shop, as_of=TODAY).collect()}
    assert len(rows) == 401
    assert min(rows[i].churn_risk for i in range(0, 400, 2)) > max(rows[i].churn_risk for i in range(1, 400, 2))
    examples = churn.examples(shop[0], churn.visits(*shop[1:]), TODAY)
    assert churn.held_out_auc(churn.fit(examples), examples) > 0.95


def test_later_visits_change_nothing(spark, shop):
    members, uses, appointments = shop
    later = [(i, TODAY + dt.timedelta(days=i % 50), "PP1", "deal", None, None, None) for i in range(400)]
    more = uses.unionByName(spark.createDataFrame(later, INPUT_SCHEMAS["deal_uses"]))
    before, after = (
        {r.customer_id: round(r.churn_risk, 6) for r in churn.member_churn_risk(members, u, appointments, TODAY).collect()} for u in (uses, more)
    )
    assert before == after


def test_nothing_to_learn_from(spark):
    empty = [spark.createDataFrame([], INPUT_SCHEMAS[t]) for t in ("deal_uses", "appointments")]
    members = spark.createDataFrame([(1, "Town", None, None)], INPUT_SCHEMAS["members"])
    assert [r.churn_risk for r in churn.member_churn_risk(members, *empty).collect()] in ([1.0], [0.0])


@pytest.mark.parametrize("data_dir", data_dirs())
def test_every_member_is_scored_once(spark, data_dir):
    out = reports.member_churn_risk(spark, data_dir).collect()
    assert len(out) == len({r.customer_id for r in out}) > 0
    assert all(0 <= r.churn_risk <= 1 for r in out)

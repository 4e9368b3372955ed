"""Stored tables survive a stop between the two renames of a swap."""

import pytest

from salonlens.sources import warehouse
from salonlens.streaming import customers


class Stopped(Exception):
    pass


def stop_before_rename(monkeypatch, number):
    """Make the swap stop just before its first or second rename."""
    real = warehouse.hadoop_fs

    class Fs:
        done = 0

        def __init__(self, fs):
            self.fs = fs

        def rename(self, a, b):
            Fs.done += 1
            if Fs.done == number:
                raise Stopped
            return self.fs.rename(a, b)

        def __getattr__(self, name):
            return getattr(self.fs, name)

    monkeypatch.setattr(warehouse, "hadoop_fs", lambda spark, path: (Fs(real(spark, path)[0]), real(spark, path)[1]))


@pytest.mark.parametrize("number, rows", [(1, 4), (2, 7)])
def test_replacing_a_table(spark, tmp_path, monkeypatch, number, rows):
    path = str(tmp_path / "table")
    warehouse.replace_table(spark.range(4), path)
    with monkeypatch.context() as m, pytest.raises(Stopped):
        stop_before_rename(m, number)
        warehouse.replace_table(spark.range(7), path)
    warehouse.append_rows(spark.range(1), path)
    assert warehouse.read_stored(spark, path).count() == rows + 1


@pytest.mark.parametrize("number", [1, 2])
def test_merging_customers(spark, tmp_path, monkeypatch, number):
    store = str(tmp_path / "store")
    members = "customer_id long, city string, signup_date date, last_purchase date"
    uses = spark.createDataFrame([], "customer_id long, date date, revenue decimal(18,2)")
    batch = lambda *ids: spark.createDataFrame([(i, "Town", None, None) for i in ids], members)
    customers.merge_batch(spark, store, 1, batch(1, 2), uses)
    with monkeypatch.context() as m, pytest.raises(Stopped):
        stop_before_rename(m, number)
        customers.merge_batch(spark, store, 2, batch(3), uses)
    customers.merge_batch(spark, store, 2, batch(3), uses)
    assert sorted(r.customer_id for r in customers.customer_360_table(spark, store).collect()) == [1, 2, 3]
    assert sorted(customers.merged_batches(spark, f"{store}/state")) == [1, 2]


def test_a_reader_in_the_middle_of_a_swap_does_not_stop_the_writer(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "table")
    warehouse.replace_table(spark.range(4), path)
    move, seen = warehouse._move, []

    def read_first(fs, source, target):
        if not seen:
            seen.append(None)
            seen.append(warehouse.read_stored(spark, path).count())
        return move(fs, source, target)

    monkeypatch.setattr(warehouse, "_move", read_first)
    warehouse.replace_table(spark.range(7), path)
    assert seen[1] == warehouse.read_stored(spark, path).count() == 7

"""The sieve lets every row with a partner pass, and few others."""

from pyspark.sql import functions as F

from salonlens.llm.sieve import sifted


def test_no_partner_is_lost(spark):
    rows = spark.range(20_000).select("id", F.xxhash64("id").alias("key")).unionByName(spark.createDataFrame([(-1, None)], "id long, key long"))
    keys = rows.where("id % 10 = 0 AND id >= 0").select("key")
    found = {r.id: r.likely for r in sifted(rows, "key", keys.union(keys)).collect()}
    assert len(found) == 20_001 and found[-1] is False
    assert all(found[i] for i in range(0, 20_000, 10))
    assert sum(found.values()) < 2_100
    assert not any(r.likely for r in sifted(rows, "key", keys.limit(0)).collect())

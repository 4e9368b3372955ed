"""How many bookings each service can expect on the days ahead."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salonlens.operators.members import DEFAULT_AS_OF

#: Days up to today that the forecast rests on.
HISTORY_DAYS = 365
# The share of days that may lie below the low figure, and above the high one.
_TAIL = 0.1


def booking_forecast(appointments: DataFrame, as_of=DEFAULT_AS_OF, days: int = 28) -> DataFrame:
    """Per service and day after ``as_of``: the bookings to expect, and the range of four days in five.

    The expected number is the service's daily mean times how busy the whole shop is on that
    weekday, which few bookings of a rare service cannot tell.  The range comes from the service's
    own counts on that weekday.  Days without bookings count as 0.

    Bookings are counted per service and day first, so a service is at most ``HISTORY_DAYS`` rows
    however often it is booked.  Bookings after ``as_of`` and those without a service take no part.
    """
    today = dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    start = today - dt.timedelta(days=HISTORY_DAYS - 1)
    booked = appointments.where(F.col("date").between(F.lit(start), F.lit(today)) & F.col("service").isNotNull())
    daily = booked.groupBy("service", "date").agg(F.count(F.lit(1)).alias("n"))
    weekly = daily.groupBy("service", F.weekday("date").alias("weekday")).agg(F.sum("n").alias("n"), F.sort_array(F.collect_list("n")).alias("counts"))
    services = weekly.groupBy("service").agg(
        (F.sum("n") / HISTORY_DAYS).alias("mean"), F.map_from_entries(F.collect_list(F.struct("weekday", "counts"))).alias("history")
    )
    shop = weekly.groupBy("weekday").agg(F.sum("n").alias("n"))
    shop = shop.agg(F.map_from_entries(F.collect_list(F.struct("weekday", "n"))).alias("n"), F.sum("n").alias("total"))

    held = [0] * 7
    for i in range(HISTORY_DAYS):
        held[(start + dt.timedelta(days=i)).weekday()] += 1
    ahead = F.sequence(F.lit(today + dt.timedelta(days=1)), F.lit(today + dt.timedelta(days=days)))
    rows = services.select("*", F.explode(ahead).alias("date")).withColumn("weekday", F.weekday("date"))
    rows = rows.withColumn("held", F.element_at(F.array(*map(F.lit, held)), F.col("weekday") + 1)).withColumn("shop", shop.select(F.struct("*")).scalar())
    busy = F.coalesce(F.col("shop.n")[F.col("weekday")], F.lit(0)) / F.col("held") / (F.col("shop.total") / HISTORY_DAYS)
    counts = F.coalesce(F.col("history")[F.col("weekday")], F.array().cast("array<bigint>"))

    def at_share(share: float):
        """The count that this share of the days does not exceed."""
        place = F.ceil(F.col("held") * share).cast("int") - (F.col("held") - F.size(counts))
        return F.when(place < 1, F.lit(0)).otherwise(F.get(counts, place - 1)).cast("bigint")

    return rows.select(
        "service", "date", (F.col("mean") * busy).alias("expected"), at_share(_TAIL).alias("low"), at_share(1 - _TAIL).alias("high")
    )

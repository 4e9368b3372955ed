"""Salon booking reports.  Cancelled and repeated bookings count."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salonlens.functions import month_of, pct, round_half_even


def appointments_by_service(appointments: DataFrame) -> DataFrame:
    """Bookings per service with its share of all bookings, most booked first."""
    per_service = appointments.groupBy("service").agg(F.count(F.lit(1)).alias("bookings"))
    total = F.sum("bookings").over(Window.partitionBy())
    return per_service.withColumn("pct", round_half_even(pct("bookings", total), 1)).orderBy(
        F.desc("bookings"), F.asc_nulls_last("service")
    )


def appointment_kpis(appointments: DataFrame) -> DataFrame:
    """Total bookings and the number of distinct services."""
    return appointments.agg(
        F.count(F.lit(1)).alias("bookings"), F.count_distinct("service").alias("services")
    )


def appointment_total(appointments: DataFrame) -> DataFrame:
    """Total bookings, for the home page."""
    return appointments.agg(F.count(F.lit(1)).alias("bookings"))


def appointments_monthly(appointments: DataFrame) -> DataFrame:
    """Bookings per month; undated bookings form one NULL month."""
    return (
        appointments.groupBy(month_of("date").alias("month"))
        .agg(F.count(F.lit(1)).alias("bookings"))
        .orderBy(F.asc_nulls_last("month"))
    )


def appointments_monthly_mean(appointments: DataFrame) -> DataFrame:
    """Mean bookings per month over the months that have bookings."""
    return appointments_monthly(appointments).agg(F.avg("bookings").alias("mean_bookings"))


def top_services(appointments: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most booked services; ``k=1`` is the top service."""
    per_service = appointments.groupBy("service").agg(F.count(F.lit(1)).alias("bookings"))
    return per_service.orderBy(F.desc("bookings"), F.asc_nulls_last("service")).limit(k)


# Reference SQL (DuckDB) for the tests.
APPOINTMENTS_BY_SERVICE_SQL = """
SELECT service, count(*) AS bookings,
       CAST(round_even(CAST(100.0 * count(*) / sum(count(*)) OVER () AS DECIMAL(38,9)), 1) AS DOUBLE) AS pct
FROM appointments GROUP BY service ORDER BY bookings DESC, service NULLS LAST
"""

APPOINTMENT_KPIS_SQL = "SELECT count(*) AS bookings, count(DISTINCT service) AS services FROM appointments"

APPOINTMENT_TOTAL_SQL = "SELECT count(*) AS bookings FROM appointments"

APPOINTMENTS_MONTHLY_SQL = """
SELECT CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS bookings
FROM appointments GROUP BY 1 ORDER BY 1 NULLS LAST
"""

APPOINTMENTS_MONTHLY_MEAN_SQL = """
SELECT avg(bookings) AS mean_bookings
FROM (SELECT date_trunc('month', date) AS month, count(*) AS bookings FROM appointments GROUP BY 1)
"""

TOP_SERVICES_SQL = """
SELECT service, count(*) AS bookings FROM appointments GROUP BY service
ORDER BY bookings DESC, service NULLS LAST LIMIT 10
"""

"""Trends in the patient register: time to reinfection and waves of infection.

Patients are counted by group and day first. What follows runs over those counts, whose
number depends on the calendar and the groups, not on the patients.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.plans.patients import not_recovered
from rillet.sources.tables import read_table

#: Days in a weekly count, and days below the mean that part two waves.
WEEK = 7
QUIET_DAYS = 14


def reinfection_free(patients: DataFrame) -> DataFrame:
    """The estimated share of patients free of reinfection over time, by vaccination status (Kaplan-Meier).

    Patients without a reinfection count as long as they were observed: until the last
    infection in the register, those who died not beyond the day of infection. Patients
    without a date of infection or reinfected before it are left out; a repeated row is one patient.
    """
    infected, again = F.col("Date_of_Infection"), F.col("Date_of_Reinfection")
    end = patients.agg(F.greatest(F.max(infected), F.max(again))).first()[0]
    once = patients.select("Patient_ID", "Vaccination_Status", infected, again, "Recovered").dropDuplicates(["Patient_ID"])
    observed_until = F.coalesce(again, F.when(not_recovered(F.col("Recovered")), infected).otherwise(F.lit(end).cast("date")))
    times = once.select("Vaccination_Status", F.date_diff(observed_until, infected).alias("days"), again.isNotNull().alias("again")).where("days >= 0")
    counts = times.groupBy("Vaccination_Status", "days").agg(F.count("*").alias("patients"), F.count_if("again").alias("reinfections"))
    group = Window.partitionBy("Vaccination_Status")
    risk = counts.withColumn("at_risk", F.sum("patients").over(group.orderBy(F.desc("days"))))
    free = F.product(1 - F.col("reinfections") / F.col("at_risk")).over(group.orderBy("days").rowsBetween(Window.unboundedPreceding, 0))
    return risk.where("reinfections > 0").select("Vaccination_Status", "days", "at_risk", "reinfections", free.alias("reinfection_free"))


def waves(patients: DataFrame) -> DataFrame:
    """Times in which a region had more cases a week than on its mean day.

    High days belong to one wave unless ``QUIET_DAYS`` others lie between them. ``cases``
    are those from the first to the last high day. A repeated row is one case; patients
    without a date of infection are left out.
    """
    once = patients.select("Patient_ID", "Region", F.col("Date_of_Infection").alias("day")).dropDuplicates(["Patient_ID"]).where("day is not null")
    cases = once.groupBy("Region", "day").agg(F.count("*").alias("cases"))
    span = cases.groupBy("Region").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    every_day = span.select("Region", F.explode(F.sequence("first", "last")).alias("day"), F.lit(0).cast("long").alias("cases"))
    days = cases.unionByName(every_day).groupBy("Region", "day").agg(F.sum("cases").alias("cases"))

    region = Window.partitionBy("Region")
    in_order = region.orderBy("day")
    weekly = days.withColumn("weekly", F.sum("cases").over(in_order.rowsBetween(1 - WEEK, 0)))
    # Whole numbers on both sides, so that a day at the mean is never high by rounding.
    high = F.col("weekly") * F.count("*").over(region) > F.sum("weekly").over(region)
    marked = weekly.withColumns({"high": high, "until_now": F.sum("cases").over(in_order)}).where("high")
    new = F.coalesce(F.date_diff("day", F.lag("day").over(in_order)) > QUIET_DAYS, F.lit(True)).cast("int")
    numbered = marked.withColumn("new", new).withColumn("wave", F.sum("new").over(in_order))
    peak = F.max(F.struct("weekly", (-F.unix_date("day")).alias("earliest"), "day"))
    return numbered.groupBy("Region", "wave").agg(
        F.min("day").alias("wave_start"), F.max("day").alias("wave_end"), peak.alias("peak"),
        (F.max("until_now") - F.min(F.col("until_now") - F.col("cases"))).alias("cases"),
    ).select("Region", "wave_start", "wave_end", F.col("peak.day").alias("peak_date"), F.col("peak.weekly").alias("peak_weekly_cases"), "cases")


def reinfection_free_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long vaccinated and other patients stay free of reinfection."""
    return reinfection_free(read_table(spark, tables_dir, "patients"))


def infection_waves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The waves of infection in each region."""
    return waves(read_table(spark, tables_dir, "patients"))

"""Patient-register cohorts: deaths, hospitalizations and flag checks.

The cohorts are single scans with a filter and a projection; only the dashboard
series aggregate, and their groups are calendar months and regions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.dates import calendar_attributes
from rillet.functions.text import ci_key
from rillet.plans.calendar import month_calendar
from rillet.sources.tables import SCHEMAS, read_table

PATIENT_COLUMNS = SCHEMAS["patients"].fieldNames()

# The reporting calendar of the dashboards.
REPORT_START = "2018-01-01"
REPORT_END = "2023-03-01"


def not_recovered(recovered: Column) -> Column:
    """``Recovered`` equals 'No' ignoring case and trailing spaces; NULL is not a match."""
    return F.coalesce(ci_key(recovered) == F.lit("no"), F.lit(False))


def death_date() -> Column:
    """Date of reinfection when present, else date of infection."""
    return F.coalesce(F.col("Date_of_Reinfection"), F.col("Date_of_Infection"))


def deaths(patients: DataFrame) -> DataFrame:
    """Patients not recovered, all columns as stored, plus ``Death_Date``."""
    return patients.filter(not_recovered(F.col("Recovered"))).select(
        *PATIENT_COLUMNS, death_date().alias("Death_Date")
    )


def hospitalizations(patients: DataFrame) -> DataFrame:
    """Every patient row with an admission date; the Hospitalized flag plays no part."""
    return patients.filter(F.col("Hospital_Admission_Date").isNotNull()).select(*PATIENT_COLUMNS)


def case_outcomes(patients: DataFrame) -> DataFrame:
    """Cases, hospitalizations and deaths per region and month of infection.

    A patient is one case, however often the row is repeated. Patients without a date of
    infection count under a NULL month of their region.
    """
    cases = patients.select(
        "Patient_ID", "Region", "Date_of_Infection", "Hospital_Admission_Date", "Recovered"
    ).dropDuplicates(["Patient_ID"])
    month = calendar_attributes(F.col("Date_of_Infection"))
    return cases.groupBy("Region", *[month[c].alias(c) for c in ("YearNumber", "MonthNumber")]).agg(
        F.count("*").alias("cases"),
        F.count("Hospital_Admission_Date").alias("hospitalizations"),
        F.count_if(not_recovered(F.col("Recovered"))).alias("deaths"),
    )


def occupancy(patients: DataFrame) -> DataFrame:
    """Patients in hospital per region and day, and those of them in intensive care and on ventilators.

    A stay covers the day of admission and every later day before discharge. Without a
    discharge date, or with one before admission, its end is unknown and it covers the day of
    admission only. The register has no dates for intensive care and ventilation, so they
    count for the whole stay. A repeated row is one patient. Each stay is a row per day before
    the counts, which the shuffle then moves alone.
    """
    admitted, discharged = F.col("Hospital_Admission_Date"), F.col("Hospital_Discharge_Date")
    yes = lambda c: F.coalesce(F.lower(F.trim(c)) == F.lit("yes"), F.lit(False))
    stays = patients.select("Patient_ID", "Region", admitted, discharged, "ICU_Admission", "Ventilator_Support").where(admitted.isNotNull()).dropDuplicates(["Patient_ID"])
    unknown = discharged.isNull() | (discharged < admitted)
    last = F.when(unknown | (discharged == admitted), admitted).otherwise(F.date_sub(discharged, 1))
    days = stays.select("Region", yes("ICU_Admission").alias("icu"), yes("Ventilator_Support").alias("ventilator"), unknown.alias("unknown"), F.explode(F.sequence(admitted, last)).alias("day"))
    return days.groupBy("Region", "day").agg(
        F.count("*").alias("in_hospital"), F.count_if("icu").alias("in_icu"), F.count_if("ventilator").alias("on_ventilator"), F.count_if("unknown").alias("unknown_end")
    )


def hospitalization_conflicts(patients: DataFrame) -> DataFrame:
    """Distinct rows whose Hospitalized flag disagrees with the presence of an admission date."""
    flagged_yes = F.coalesce(F.lower(F.trim(F.col("Hospitalized"))) == F.lit("yes"), F.lit(False))
    has_date = F.col("Hospital_Admission_Date").isNotNull()
    conflict = (
        F.when(flagged_yes & ~has_date, F.lit("flag_without_date"))
        .when(~flagged_yes & has_date, F.lit("date_without_flag"))
    )
    return (
        patients.select(
            "Patient_ID", "Hospitalized", "Hospital_Admission_Date", conflict.alias("conflict")
        )
        .filter(F.col("conflict").isNotNull())
        .distinct()
    )


def events_by_month(
    spark: SparkSession, patients: DataFrame, start: str = REPORT_START, end: str = REPORT_END
) -> DataFrame:
    """Deaths and hospital admissions per month of the reporting calendar.

    A date counts when it falls in one of the calendar's months, the whole of
    the last month included.

    Each row contributes up to two events (a death month and an admission
    month); they are counted with one partial aggregate per month, then laid
    over every month of the calendar so months without events show 0.
    """
    first_month = F.trunc(F.to_date(F.lit(start)), "month")
    last_month = F.trunc(F.to_date(F.lit(end)), "month")
    death_month = F.when(not_recovered(F.col("Recovered")), death_date())
    events = patients.select(
        F.explode(
            F.array(
                F.struct(F.lit(1).alias("is_death"), death_month.alias("day")),
                F.struct(F.lit(0).alias("is_death"), F.col("Hospital_Admission_Date").alias("day")),
            )
        ).alias("e")
    ).select("e.is_death", "e.day")
    counts = (
        events.select("is_death", F.trunc("day", "month").alias("month_start"))
        .filter(F.col("month_start").between(first_month, last_month))
        .groupBy("month_start")
        .agg(
            F.count_if(F.col("is_death") == 1).alias("deaths"),
            F.count_if(F.col("is_death") == 0).alias("admissions"),
        )
    )
    months = month_calendar(spark, start, end)
    return (
        months.join(counts, "month_start", "left")
        .select(
            "YearNumber",
            "MonthNumber",
            "MonthName",
            F.coalesce(F.col("deaths"), F.lit(0)).cast("bigint").alias("deaths"),
            F.coalesce(F.col("admissions"), F.lit(0)).cast("bigint").alias("admissions"),
        )
    )


# --- runners over a folder of tables -------------------------------------------------


def regional_case_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cases per region and month, and how many led to hospital or death."""
    return case_outcomes(read_table(spark, tables_dir, "patients"))


def hospital_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily hospital load of each region."""
    return occupancy(read_table(spark, tables_dir, "patients"))


def patient_deaths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reported deaths with their death date."""
    return deaths(read_table(spark, tables_dir, "patients"))


def patient_hospitalizations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patients with a hospital admission date."""
    return hospitalizations(read_table(spark, tables_dir, "patients"))


def hospitalization_flag_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register rows whose Hospitalized flag and admission date disagree."""
    return hospitalization_conflicts(read_table(spark, tables_dir, "patients"))


def patient_events_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly deaths and admissions over the reporting calendar."""
    return events_by_month(spark, read_table(spark, tables_dir, "patients"))


# --- reference SQL (DuckDB), used by the tests -----------------------------------------

PATIENT_DEATHS_SQL = """
SELECT *, coalesce(Date_of_Reinfection, Date_of_Infection) AS Death_Date
FROM patients WHERE lower(rtrim(Recovered)) = 'no'
"""

PATIENT_HOSPITALIZATIONS_SQL = """
SELECT * FROM patients WHERE Hospital_Admission_Date IS NOT NULL
"""

HOSPITALIZATION_CONFLICTS_SQL = """
SELECT DISTINCT Patient_ID, Hospitalized, Hospital_Admission_Date,
  CASE WHEN coalesce(lower(trim(Hospitalized, ' ')) = 'yes', false) THEN 'flag_without_date'
       ELSE 'date_without_flag' END AS conflict
FROM patients
WHERE (coalesce(lower(trim(Hospitalized, ' ')) = 'yes', false) AND Hospital_Admission_Date IS NULL)
   OR (NOT coalesce(lower(trim(Hospitalized, ' ')) = 'yes', false) AND Hospital_Admission_Date IS NOT NULL)
"""

PATIENT_EVENTS_BY_MONTH_SQL = """
WITH months AS (
  SELECT m::DATE AS month_start FROM range(DATE '2018-01-01', DATE '2023-03-02', INTERVAL 1 MONTH) t(m)
), d AS (
  SELECT date_trunc('month', coalesce(Date_of_Reinfection, Date_of_Infection)) AS m, count(*) AS n
  FROM patients WHERE lower(rtrim(Recovered)) = 'no'
  GROUP BY 1
), a AS (
  SELECT date_trunc('month', Hospital_Admission_Date) AS m, count(*) AS n
  FROM patients WHERE Hospital_Admission_Date IS NOT NULL GROUP BY 1
)
SELECT CAST(year(month_start) AS SMALLINT) AS YearNumber,
       CAST(month(month_start) AS TINYINT) AS MonthNumber,
       monthname(month_start) AS MonthName,
       coalesce(d.n, 0) AS deaths, coalesce(a.n, 0) AS admissions
FROM months LEFT JOIN d ON d.m = months.month_start LEFT JOIN a ON a.m = months.month_start
"""

HOSPITAL_OCCUPANCY_SQL = """
WITH stays AS (
  SELECT DISTINCT Patient_ID, Region, Hospital_Admission_Date AS a, Hospital_Discharge_Date AS d,
         coalesce(lower(trim(ICU_Admission, ' ')) = 'yes', false) AS icu,
         coalesce(lower(trim(Ventilator_Support, ' ')) = 'yes', false) AS ventilator
  FROM patients WHERE Hospital_Admission_Date IS NOT NULL
), days AS (
  SELECT Region, icu, ventilator, d IS NULL OR d < a AS open,
         unnest(range(a::TIMESTAMP, greatest(coalesce(d, a), a + 1)::TIMESTAMP, INTERVAL 1 DAY))::DATE AS day
  FROM stays
)
SELECT Region, day, count(*) AS in_hospital, count(*) FILTER (icu) AS in_icu,
       count(*) FILTER (ventilator) AS on_ventilator, count(*) FILTER (open) AS unknown_end
FROM days GROUP BY Region, day
"""

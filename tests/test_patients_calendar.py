"""Patient cohorts and calendar jobs against reference SQL and edge rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from rillet.plans import calendar as C
from rillet.plans import patients as P
from tests.conftest import data_root
from tests.oracle import assert_matches_sql

CASES = [
    (P.patient_deaths, P.PATIENT_DEATHS_SQL),
    (P.patient_hospitalizations, P.PATIENT_HOSPITALIZATIONS_SQL),
    (P.hospitalization_flag_conflicts, P.HOSPITALIZATION_CONFLICTS_SQL),
    (P.patient_events_by_month, P.PATIENT_EVENTS_BY_MONTH_SQL),
    (P.hospital_occupancy, P.HOSPITAL_OCCUPANCY_SQL),
    (C.calendar_for_series, C.CALENDAR_FOR_SERIES_SQL),
    (C.series_on_calendar, C.SERIES_ON_CALENDAR_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    tables_dir = os.path.join(data_root(), folder)
    if not os.path.isdir(tables_dir):
        pytest.skip(f"no {folder} tables")
    assert_matches_sql(job(spark, tables_dir), tables_dir, sql)


def test_default_calendar(spark):
    cal = C.calendar(spark)
    rows = cal.orderBy("DateKey").collect()
    assert len(rows) == 1886
    assert sum(1 for r in rows if r.IsWeekend) == 538
    assert tuple(rows[0]) == (
        20180101, dt.date(2018, 1, 1), 1, 1, "January", 1, 2018, 2, "Monday", False
    )
    assert tuple(rows[-1]) == (
        20230301, dt.date(2023, 3, 1), 1, 3, "March", 1, 2023, 4, "Wednesday", False
    )
    assert C.calendar(spark, "2020-05-01", "2020-04-01").count() == 1
    types = dict(cal.dtypes)
    assert types["DayNumber"] == "tinyint" and types["YearNumber"] == "smallint"


def test_patient_edge_rows(spark):
    from rillet.sources.tables import SCHEMAS

    names = SCHEMAS["patients"].fieldNames()

    def row(pid, recovered, infection, reinfection, hospitalized, admission):
        values = dict.fromkeys(names)
        values.update(
            Patient_ID=pid, Recovered=recovered, Date_of_Infection=infection,
            Date_of_Reinfection=reinfection, Hospitalized=hospitalized,
            Hospital_Admission_Date=admission,
        )
        return tuple(values[n] for n in names)

    d = dt.date
    patients = spark.createDataFrame(
        [
            row(1, "No", d(2022, 1, 1), None, "Yes", None),
            row(2, "no", d(2022, 1, 1), d(2023, 5, 1), "No", d(2022, 1, 3)),
            row(3, "Yes", d(2022, 1, 1), None, "Yes", d(2022, 1, 2)),
            row(4, None, d(2022, 1, 1), None, "No", None),
            row(5, " No", d(2022, 1, 1), None, "No", None),
            row(6, "NO  ", d(2022, 1, 1), None, "No", None),
        ],
        SCHEMAS["patients"],
    )
    deaths = {r.Patient_ID: r.Death_Date for r in P.deaths(patients).collect()}
    assert deaths == {1: d(2022, 1, 1), 2: d(2023, 5, 1), 6: d(2022, 1, 1)}
    assert sorted(r.Patient_ID for r in P.hospitalizations(patients).collect()) == [2, 3]
    conflicts = {r.Patient_ID: r.conflict for r in P.hospitalization_conflicts(patients).collect()}
    assert conflicts == {1: "flag_without_date", 2: "date_without_flag"}

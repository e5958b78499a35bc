"""Time to reinfection and infection waves: worked examples and the register against plain versions."""

from __future__ import annotations

import datetime as dt

import pytest

from rillet.plans.patient_trends import infection_waves, reinfection_free, reinfection_free_time, waves
from rillet.sources.tables import read_table
from tests.oracle import normalized

FIRST = dt.date(2021, 1, 1)
COLUMNS = "Patient_ID long, Vaccination_Status string, Region string, Date_of_Infection date, Date_of_Reinfection date, Recovered string"


def _day(n):
    return None if n is None else FIRST + dt.timedelta(n)


def _patients(spark, rows):
    return spark.createDataFrame([(i, status, region, _day(a), _day(b), recovered) for i, status, region, a, b, recovered in rows], COLUMNS)


def test_reinfection_free_share(spark):
    """Six patients: reinfected after 10, 10 and 30 days, one dead, two observed for 20 and 40 days."""
    rows = [(1, "Yes", "", 0, 10, "Yes"), (2, "Yes", "", 5, 15, "No"), (3, "Yes", "", 10, 40, None), (4, "Yes", "", 0, None, "no "), (5, "Yes", "", 20, None, "Yes"), (6, "Yes", "", 0, None, None)]
    rows += [rows[0], (7, None, "", 0, 0, "Yes"), (8, "No", "", 9, 8, "Yes"), (9, "No", "", None, 8, "Yes"), (10, "No", "", 40, None, "Yes")]
    got = reinfection_free(_patients(spark, rows)).collect()
    assert normalized(got) == normalized([("Yes", 10, 5, 2, 0.6), ("Yes", 30, 2, 1, 0.3), (None, 0, 1, 1, 0.0)])


@pytest.mark.parametrize("others,parts", [(13, 1), (14, 2)])
def test_waves_part_after_enough_quiet_days(spark, others, parts):
    # A single case makes seven high days, so the next high day is that of the second case.
    second = 7 + others
    rows = [(1, "", "N", 0, None, ""), (1, "", "N", 0, None, ""), (2, "", "N", second, None, ""), (3, "", "N", second, 50, ""), (4, "", "N", 400, None, ""), (5, "", "S", 3, None, ""), (6, "", "S", None, None, "")]
    got = normalized(waves(_patients(spark, rows)).collect())
    early, late = (_day(0), _day(6), _day(0), 1, 1), (_day(second), _day(second + 6), _day(second), 2, 2)
    joined = [(_day(0), _day(second + 6), _day(second), 2, 3)]
    assert got == normalized([("N", *w) for w in ([early, late] if parts == 2 else joined) + [(_day(400), _day(400), _day(400), 1, 1)]])


def test_register_against_plain_versions(spark, sf0001):
    patients = {r.Patient_ID: r for r in read_table(spark, sf0001, "patients").collect()}.values()
    end = max(d for r in patients for d in (r.Date_of_Infection, r.Date_of_Reinfection) if d)
    groups, regions = {}, {}
    for r in patients:
        if r.Date_of_Infection:
            regions.setdefault(r.Region, []).append(r.Date_of_Infection)
            dead = (r.Recovered or "").strip().lower() == "no"
            days = ((r.Date_of_Reinfection or (r.Date_of_Infection if dead else end)) - r.Date_of_Infection).days
            if days >= 0:
                groups.setdefault(r.Vaccination_Status, []).append((days, r.Date_of_Reinfection is not None))
    expected = []
    for status, times in groups.items():
        free = 1.0
        for days in sorted({d for d, again in times if again}):
            risk, again = sum(d >= days for d, _ in times), times.count((days, True))
            free *= 1 - again / risk
            expected.append((status, days, risk, again, free))
    assert normalized(reinfection_free_time(spark, sf0001).collect()) == normalized(expected)

    expected = []
    for region, cases in regions.items():
        days = [min(cases) + dt.timedelta(i) for i in range((max(cases) - min(cases)).days + 1)]
        weekly = {d: sum(0 <= (d - c).days < 7 for c in cases) for d in days}
        high, parts = [d for d in days if weekly[d] * len(days) > sum(weekly.values())], []
        for d in high:
            if parts and (d - parts[-1][-1]).days <= 14:
                parts[-1].append(d)
            else:
                parts.append([d])
        for part in parts:
            peak = max(part, key=lambda d: weekly[d])
            expected.append((region, part[0], part[-1], peak, weekly[peak], sum(part[0] <= c <= part[-1] for c in cases)))
    assert normalized(infection_waves(spark, sf0001).collect()) == normalized(expected)

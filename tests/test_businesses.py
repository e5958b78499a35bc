"""Business analytics against reference SQL and hand-built edge rows."""

from __future__ import annotations

import os

import pytest

from rillet.plans import businesses as B
from tests.conftest import data_root
from tests.oracle import assert_matches_sql

CASES = [
    (B.oldest_business_per_continent, B.OLDEST_PER_CONTINENT_SQL),
    (B.oldest_business_per_country, B.OLDEST_PER_COUNTRY_SQL),
    (B.oldest_business_per_category, B.OLDEST_PER_CATEGORY_SQL),
    (B.oldest_by_category_per_continent, B.OLDEST_BY_CATEGORY_CONTINENT_SQL),
    (B.unmatched_business_codes, B.UNMATCHED_CODES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    tables_dir = os.path.join(data_root(), folder)
    if not os.path.isdir(tables_dir):
        pytest.skip(f"no {folder} tables")
    assert_matches_sql(job(spark, tables_dir), tables_dir, sql)


def _edge_tables(spark):
    countries = spark.createDataFrame(
        [("A", "a-land", "X"), ("B", "b-land", "X"), ("C", "c-land", "X"), ("D", "d-land", "X"),
         ("E", "e-land", "Y")],
        "country_code string, country string, continent string",
    )
    schema = "business string, year_founded int, category_code string, country_code string"
    businesses = spark.createDataFrame(
        [("a", 900, "K", "A"), ("b", 900, "K", "B"), ("e", 1500, "K", "E"), ("z", 100, "K", "Q")],
        schema,
    )
    new = spark.createDataFrame([("c", 800, "K", "C")], schema)
    categories = spark.createDataFrame([("K", "kilns")], "category_code string, category string")
    return countries, businesses, new, categories, schema


def test_edge_rows(spark):
    countries, businesses, new, categories, schema = _edge_tables(spark)
    got = [tuple(r) for r in B.oldest_per_continent(businesses, countries).collect()]
    assert got == [("X", "a-land", "a", 900), ("X", "b-land", "b", 900), ("Y", "e-land", "e", 1500)]
    gaps = {r[0]: r[1] for r in B.coverage_gaps(countries, businesses, new).collect()}
    assert gaps == {"X": 1}
    assert {r[0]: r[1] for r in B.coverage_gaps(countries, businesses).collect()} == {"X": 2}
    nameless = businesses.unionByName(spark.createDataFrame([(None, 1700, "K", "E")], schema))
    assert {r[0]: r[1] for r in B.coverage_gaps(countries, nameless, new).collect()} == {
        "X": 1, "Y": 1
    }
    per_country = sorted(
        tuple(r) for r in B.oldest_by_category(businesses, countries, categories).collect()
    )
    assert per_country == [("X", "kilns", 900), ("X", "kilns", 900), ("Y", "kilns", 1500)]
    per_continent = sorted(
        tuple(r)
        for r in B.oldest_by_category(businesses, countries, categories, "continent").collect()
    )
    assert per_continent == [("X", "kilns", 900), ("Y", "kilns", 1500)]
    cmp = sorted(tuple(r) for r in B.coverage_comparison(countries, businesses, new).collect())
    assert cmp == [("X", 2, 1)]

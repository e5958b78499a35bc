"""Old-business analytics: oldest businesses, coverage gaps and code checks.

Inputs are the ``businesses`` and ``new_businesses`` fact tables and the
``countries`` and ``categories`` dimensions. Codes are compared exactly (case
and spaces matter). Dimensions are broadcast behind a size check, so the fact
tables are scanned once per question and never shuffled; only per-group
aggregates cross an exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators.broadcast import broadcast_if_small
from rillet.operators.coverage import gap_comparison, gap_counts
from rillet.operators.group_min import rows_at_group_min
from rillet.sources.tables import read_table


def oldest_per_continent(businesses: DataFrame, countries: DataFrame) -> DataFrame:
    """The oldest businesses of each continent, every tie kept.

    Rows with a NULL founding year or continent play no part. Sorted by
    continent, country and business, NULLs first.
    """
    dims, small = broadcast_if_small(countries.select("country_code", "country", "continent"))
    joined = (
        businesses.select("business", "year_founded", "country_code")
        .join(dims, "country_code", "inner")
        .filter(F.col("continent").isNotNull())
    )
    oldest = rows_at_group_min(joined, ["continent"], "year_founded", groups_bounded=small)
    return oldest.select("continent", "country", "business", "year_founded").orderBy(
        F.col("continent").asc_nulls_first(),
        F.col("country").asc_nulls_first(),
        F.col("business").asc_nulls_first(),
    )


def oldest_per_country(businesses: DataFrame, countries: DataFrame) -> DataFrame:
    """The oldest businesses of each country, every tie kept."""
    dims, small = broadcast_if_small(countries.select("country_code", "country", "continent"))
    joined = businesses.select("business", "year_founded", "country_code").join(
        dims, "country_code", "inner"
    )
    oldest = rows_at_group_min(joined, ["country_code"], "year_founded", groups_bounded=small)
    return oldest.select("country_code", "country", "continent", "business", "year_founded")


def oldest_per_category(businesses: DataFrame, categories: DataFrame) -> DataFrame:
    """The oldest businesses of each category worldwide, every tie kept.

    The country code is not checked against the countries dimension.
    """
    dims, small = broadcast_if_small(categories.select("category_code", "category"))
    joined = businesses.select("business", "year_founded", "category_code", "country_code").join(
        dims, "category_code", "inner"
    )
    oldest = rows_at_group_min(joined, ["category_code"], "year_founded", groups_bounded=small)
    return oldest.select("category", "business", "country_code", "year_founded")


def coverage_gaps(countries: DataFrame, *sources: DataFrame) -> DataFrame:
    """Per continent, the countries lacking business data in the bag union of ``sources``.

    Counts what a left join of every country to the sources yields with a
    NULL business: an unmatched country once, each matched row with a NULL
    business once. Continents without gaps are left out.
    """
    facts = None
    for source in sources:
        part = source.select("country_code", "business")
        facts = part if facts is None else facts.unionByName(part)
    return gap_counts(
        countries.select("country_code", "continent"),
        facts,
        key="country_code",
        group_col="continent",
        attribute="business",
        out_col="countries_without_businesses",
    )


def coverage_comparison(
    countries: DataFrame, businesses: DataFrame, new_businesses: DataFrame
) -> DataFrame:
    """Gap counts per continent without and with the new business records, side by side."""
    return gap_comparison(
        countries.select("country_code", "continent"),
        [("businesses", businesses), ("new_businesses", new_businesses)],
        key="country_code",
        group_col="continent",
        attribute="business",
        variants={"without_new": ["businesses"], "with_new": ["businesses", "new_businesses"]},
    ).select("continent", "without_new", "with_new")


def oldest_by_category(
    businesses: DataFrame,
    countries: DataFrame,
    categories: DataFrame,
    grain: str = "country",
) -> DataFrame:
    """Earliest founding year per continent and category.

    ``grain='country'`` groups by country as well, so a continent and category
    pair repeats once per country; ``grain='continent'`` gives one row per pair.
    The least non-NULL year is taken; a group whose years are all NULL gets NULL.
    """
    if grain not in ("country", "continent"):
        raise ValueError(f"grain must be 'country' or 'continent', not {grain!r}")
    country_dim, _ = broadcast_if_small(countries.select("country_code", "continent"))
    category_dim, _ = broadcast_if_small(categories.select("category_code", "category"))
    located = businesses.select("year_founded", "category_code", "country_code").join(
        country_dim, "country_code", "inner"
    )
    if grain == "country":
        # Aggregate first: the partial min shrinks the rows before the category join.
        per_group = located.groupBy("country_code", "category_code", "continent").agg(
            F.min("year_founded").alias("year_founded")
        )
        result = per_group.join(category_dim, "category_code", "inner")
    else:
        result = (
            located.join(category_dim, "category_code", "inner")
            .groupBy("continent", "category")
            .agg(F.min("year_founded").alias("year_founded"))
        )
    return result.select("continent", "category", "year_founded").orderBy(
        F.col("continent").asc_nulls_first(), F.col("category").asc_nulls_first()
    )


def unmatched_codes(
    sources: dict[str, DataFrame], countries: DataFrame, categories: DataFrame
) -> DataFrame:
    """Country and category codes in the fact tables that match no dimension row.

    One row per source, code kind and code, with the number of rows carrying it.
    """
    known = countries.select(
        F.lit("country").alias("code_kind"), F.col("country_code").alias("code")
    ).unionByName(
        categories.select(F.lit("category").alias("code_kind"), F.col("category_code").alias("code"))
    )
    known_b, _ = broadcast_if_small(known)
    coded = None
    for name, facts in sources.items():
        part = facts.select(
            F.lit(name).alias("source"),
            F.explode(
                F.array(
                    F.struct(F.lit("country").alias("code_kind"), F.col("country_code").alias("code")),
                    F.struct(F.lit("category").alias("code_kind"), F.col("category_code").alias("code")),
                )
            ).alias("c"),
        ).select("source", "c.code_kind", "c.code")
        coded = part if coded is None else coded.unionByName(part)
    return (
        coded.filter(F.col("code").isNotNull())
        .join(known_b, ["code_kind", "code"], "left_anti")
        .groupBy("source", "code_kind", "code")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


# --- runners over a folder of tables -------------------------------------------------


def oldest_business_per_continent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Oldest business per continent, ties kept, from the tables in ``tables_dir``."""
    return oldest_per_continent(
        read_table(spark, tables_dir, "businesses"), read_table(spark, tables_dir, "countries")
    )


def oldest_business_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Oldest business per country, ties kept."""
    return oldest_per_country(
        read_table(spark, tables_dir, "businesses"), read_table(spark, tables_dir, "countries")
    )


def oldest_business_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Oldest business per category worldwide, ties kept."""
    return oldest_per_category(
        read_table(spark, tables_dir, "businesses"), read_table(spark, tables_dir, "categories")
    )


def countries_without_businesses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coverage gaps per continent, new business records included."""
    return coverage_gaps(
        read_table(spark, tables_dir, "countries"),
        read_table(spark, tables_dir, "businesses"),
        read_table(spark, tables_dir, "new_businesses"),
    )


def countries_without_businesses_base(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coverage gaps per continent from the original business table alone."""
    return coverage_gaps(
        read_table(spark, tables_dir, "countries"), read_table(spark, tables_dir, "businesses")
    )


def coverage_gap_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coverage gaps per continent with and without the new business records."""
    return coverage_comparison(
        read_table(spark, tables_dir, "countries"),
        read_table(spark, tables_dir, "businesses"),
        read_table(spark, tables_dir, "new_businesses"),
    )


def oldest_by_category_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest year per continent and category, grouped per country (pairs repeat)."""
    return oldest_by_category(
        read_table(spark, tables_dir, "businesses"),
        read_table(spark, tables_dir, "countries"),
        read_table(spark, tables_dir, "categories"),
        grain="country",
    )


def oldest_by_category_per_continent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest year per continent and category, one row per pair."""
    return oldest_by_category(
        read_table(spark, tables_dir, "businesses"),
        read_table(spark, tables_dir, "countries"),
        read_table(spark, tables_dir, "categories"),
        grain="continent",
    )


def unmatched_business_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes in both business tables that match no country or category."""
    return unmatched_codes(
        {
            "businesses": read_table(spark, tables_dir, "businesses"),
            "new_businesses": read_table(spark, tables_dir, "new_businesses"),
        },
        read_table(spark, tables_dir, "countries"),
        read_table(spark, tables_dir, "categories"),
    )


# --- reference SQL (DuckDB), used by the tests -----------------------------------------

OLDEST_PER_CONTINENT_SQL = """
WITH j AS (
  SELECT c.continent, c.country, b.business, b.year_founded
  FROM businesses b JOIN countries c ON b.country_code = c.country_code
  WHERE b.year_founded IS NOT NULL AND c.continent IS NOT NULL
), m AS (SELECT continent, min(year_founded) AS y FROM j GROUP BY continent)
SELECT j.continent, j.country, j.business, j.year_founded
FROM j JOIN m ON j.continent = m.continent AND j.year_founded = m.y
ORDER BY 1 NULLS FIRST, 2 NULLS FIRST, 3 NULLS FIRST
"""

OLDEST_PER_COUNTRY_SQL = """
WITH j AS (
  SELECT b.country_code, c.country, c.continent, b.business, b.year_founded
  FROM businesses b JOIN countries c ON b.country_code = c.country_code
  WHERE b.year_founded IS NOT NULL
), m AS (SELECT country_code, min(year_founded) AS y FROM j GROUP BY country_code)
SELECT j.* FROM j JOIN m ON j.country_code = m.country_code AND j.year_founded = m.y
"""

OLDEST_PER_CATEGORY_SQL = """
WITH j AS (
  SELECT c.category_code, c.category, b.business, b.country_code, b.year_founded
  FROM businesses b JOIN categories c ON b.category_code = c.category_code
  WHERE b.year_founded IS NOT NULL
), m AS (SELECT category_code, min(year_founded) AS y FROM j GROUP BY category_code)
SELECT j.category, j.business, j.country_code, j.year_founded
FROM j JOIN m ON j.category_code = m.category_code AND j.year_founded = m.y
"""

OLDEST_BY_CATEGORY_CONTINENT_SQL = """
SELECT c.continent, k.category, min(b.year_founded) AS year_founded
FROM businesses b
JOIN countries c ON b.country_code = c.country_code
JOIN categories k ON b.category_code = k.category_code
GROUP BY c.continent, k.category
ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
"""

UNMATCHED_CODES_SQL = """
WITH facts AS (
  SELECT 'businesses' AS source, country_code, category_code FROM businesses
  UNION ALL
  SELECT 'new_businesses', country_code, category_code FROM new_businesses
)
SELECT source, 'country' AS code_kind, country_code AS code, count(*) AS rows
FROM facts WHERE country_code IS NOT NULL
  AND country_code NOT IN (SELECT country_code FROM countries)
GROUP BY 1, 2, 3
UNION ALL
SELECT source, 'category', category_code, count(*)
FROM facts WHERE category_code IS NOT NULL
  AND category_code NOT IN (SELECT category_code FROM categories)
GROUP BY 1, 2, 3
"""

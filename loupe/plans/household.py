"""People and restaurant bills: ages, name means, party sizes, bill totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loupe.functions.parse import age
from loupe.operators.aggregates import lower_median_from_counts
from loupe.sources.tables import read_table


def seniors(people: DataFrame, as_of: int = 2016, over: int = 60) -> DataFrame:
    """People strictly older than ``over`` in ``as_of``, aged by birth year."""
    aged = people.select("person_id", "name", age("birth_year", as_of).alias("age"))
    return aged.where(F.col("age") > over)


def mean_age_by_name(people: DataFrame) -> DataFrame:
    """Per name exactly as written: people with an age and their mean age."""
    return people.groupBy("name").agg(F.count("age").alias("n"), F.avg("age").alias("avg_age"))


def party_size_counts(bills: DataFrame) -> DataFrame:
    """Bills per non-NULL party size."""
    return bills.where(F.col("party_size").isNotNull()).groupBy("party_size").agg(F.count(F.lit(1)).alias("n"))


def party_size_lower_median(bills: DataFrame) -> DataFrame:
    """Least size whose running bill count reaches half of all bills with a size."""
    med = lower_median_from_counts(party_size_counts(bills), "party_size", "n")
    return med.select(F.col("party_size").cast("bigint").alias("median_size"), F.col("n").alias("n_bills"))


def bill_totals(bills: DataFrame) -> DataFrame:
    """Bills, billed amount, tips, squared tips and tipped bills in one pass."""
    tip = F.col("tip")
    return bills.agg(
        F.count(F.lit(1)).alias("n_bills"),
        F.sum("total_bill").alias("total_billed"),
        F.sum(tip).alias("total_tip"),
        F.sum(tip * tip).alias("tip_squares"),
        F.count(tip).alias("n_tips"),
    )


def party_size_product(bills: DataFrame) -> DataFrame:
    """Product of all party sizes, as a double (infinite past its range) and as a base-10 logarithm.

    The logarithm is a sum, so it stays finite and exact to rounding at any
    number of bills; ``n_sizes`` counts the sizes multiplied.
    """
    size = F.col("party_size")
    return bills.where(size.isNotNull()).agg(
        F.count(F.lit(1)).alias("n_sizes"),
        F.product(size).alias("product"),
        F.sum(F.log10(size)).alias("log10_product"),
    )


def run_seniors(spark: SparkSession, data_dir: str) -> DataFrame:
    return seniors(read_table(spark, data_dir, "people"))


def run_mean_age_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return mean_age_by_name(read_table(spark, data_dir, "people"))


def run_party_size_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return party_size_counts(read_table(spark, data_dir, "bills"))


def run_party_size_lower_median(spark: SparkSession, data_dir: str) -> DataFrame:
    return party_size_lower_median(read_table(spark, data_dir, "bills"))


def run_bill_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return bill_totals(read_table(spark, data_dir, "bills"))


def run_party_size_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return party_size_product(read_table(spark, data_dir, "bills"))


# Equivalent DuckDB SQL for the jobs above.
SENIORS_SQL = """
SELECT person_id, name, (2016 - birth_year)::BIGINT AS age FROM people WHERE 2016 - birth_year > 60
"""

MEAN_AGE_BY_NAME_SQL = """
SELECT name, count(age)::BIGINT AS n, avg(age) AS avg_age FROM people GROUP BY name
"""

PARTY_SIZE_COUNTS_SQL = """
SELECT party_size, count(*)::BIGINT AS n FROM bills WHERE party_size IS NOT NULL GROUP BY 1
"""

PARTY_SIZE_LOWER_MEDIAN_SQL = """
WITH c AS (SELECT party_size, count(*) AS n FROM bills WHERE party_size IS NOT NULL GROUP BY 1),
r AS (SELECT party_size, sum(n) OVER (ORDER BY party_size) AS running, sum(n) OVER () AS total FROM c)
SELECT min(party_size) FILTER (WHERE 2 * running >= total)::BIGINT AS median_size, coalesce(max(total), 0)::BIGINT AS n_bills
FROM r
"""

BILL_TOTALS_SQL = """
SELECT count(*)::BIGINT AS n_bills, sum(total_bill) AS total_billed, sum(tip) AS total_tip,
       sum(tip * tip) AS tip_squares, count(tip)::BIGINT AS n_tips
FROM bills
"""

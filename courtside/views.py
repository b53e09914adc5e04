"""Temporary views and functions for querying a league in Spark SQL."""

from pyspark.sql import SparkSession

from courtside.league import LEAGUE_TABLES, League

# SQL UDFs for the week key and the prediction formulas. Spark inlines them into the calling query.
SQL_FUNCTIONS = {
    "yearweek(day DATE) RETURNS INT": (
        "year(next_day(day, 'Sunday') - 7) * 100 + ceil(dayofyear(next_day(day, 'Sunday') - 7) / 7)"
    ),
    "pythagorean(scored DOUBLE, conceded DOUBLE, exponent DOUBLE DEFAULT 14) RETURNS DOUBLE": (
        "try_divide(pow(scored, exponent), pow(scored, exponent) + pow(conceded, exponent))"
    ),
    "log5(own DOUBLE, other DOUBLE) RETURNS DOUBLE": (
        "try_divide(own * (1 - other), own * (1 - other) + other * (1 - own))"
    ),
}


def register_league(spark: SparkSession, league: League) -> None:
    """Register ``SQL_FUNCTIONS`` and a temporary view of each league table's current state, including corrections."""
    for table in LEAGUE_TABLES:
        league.table(table).createOrReplaceTempView(table.name)
    for signature, body in SQL_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")

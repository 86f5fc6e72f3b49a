"""Yearly flight summaries from carriers, with one row per route and its flight count.

Country names are compared exactly, and the same route can appear in many summaries.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, count, desc_nulls_last

from tallyframe.operators.ranking import top_n_rows

DEST_COL = "dest_country_name"
ORIGIN_COL = "origin_country_name"
FLIGHT_COUNT_COL = "flight_count"
YEAR_COL = "report_year"

ROUTE_COLUMNS = (DEST_COL, ORIGIN_COL, FLIGHT_COUNT_COL)
ROUTE_SCHEMA = f"{DEST_COL} string, {ORIGIN_COL} string, {FLIGHT_COUNT_COL} bigint"

# Maps each column to its source field name in the carriers' CSV and JSON files, in file order.
SOURCE_FIELD_NAMES = {
    DEST_COL: "DEST_COUNTRY_NAME",
    ORIGIN_COL: "ORIGIN_COUNTRY_NAME",
    FLIGHT_COUNT_COL: "count",
}

HUB_COUNTRY = "Valdressia"

_TOP_DESTINATIONS_SQL = """
    WITH largest AS (
        SELECT dest_country_name, sum(flight_count) AS destination_total
        FROM IDENTIFIER(:flights)
        GROUP BY dest_country_name
        ORDER BY destination_total DESC NULLS LAST, dest_country_name NULLS LAST
        LIMIT :count
    )
    SELECT row_number() OVER (ORDER BY destination_total DESC NULLS LAST, dest_country_name NULLS LAST)
           AS place, *
    FROM largest
"""


def aggregate_flights(flights_df: DataFrame, *keys: str) -> DataFrame:
    """Compute ``row_count`` and ``total_flights`` grouped by ``keys``."""
    return flights_df.groupBy(*keys).agg(
        count("*").alias("row_count"), F.sum(FLIGHT_COUNT_COL).alias("total_flights")
    )


def rank_destinations(flights_df: DataFrame, n: int = 5) -> DataFrame:
    """Return the top ``n`` destinations by total flights, with ties broken by ascending name and nulls last."""
    totals_df = flights_df.groupBy(DEST_COL).agg(
        F.sum(FLIGHT_COUNT_COL).alias("destination_total")
    )
    return top_n_rows(
        totals_df, [desc_nulls_last("destination_total"), asc_nulls_last(DEST_COL)], n
    )


def rank_destinations_in_sql(
    spark: SparkSession, table_name: str, n: int = 5
) -> DataFrame:
    """Run the Spark SQL equivalent of :func:`rank_destinations` on the table or view ``table_name``."""
    return spark.sql(_TOP_DESTINATIONS_SQL, {"flights": table_name, "count": n})

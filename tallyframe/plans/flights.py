"""Filters, rankings and route analysis over ``flight_routes``."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    asc_nulls_first,
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    desc_nulls_last,
    explode,
    isnotnull,
    lit,
    map_entries,
    map_from_entries,
    size,
    sort_array,
    struct,
    when,
)

from tallyframe.datasets.flights import (
    DEST_COL,
    FLIGHT_COUNT_COL,
    HUB_COUNTRY,
    ORIGIN_COL,
    ROUTE_COLUMNS,
    ROUTE_SCHEMA,
    YEAR_COL,
)
from tallyframe.datasets.tables import read_table
from tallyframe.functions.columns import find_column
from tallyframe.literals import create_literal_df
from tallyframe.operators.graph import shortest_path_lengths
from tallyframe.operators.ranking import with_global_row_number, top_n_rows
from tallyframe.operators.reshape import union_tables
from tallyframe.operators.sizing import measure
from tallyframe.sources.catalog import temporary_view
from tallyframe.storage import checkpoint, materialize

# Destination codes used in reports. All other destinations map to -1.
DESTINATION_CODES = {HUB_COUNTRY: 1, "Quillmark": 0}


def _read_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flight_routes")


def flight_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and the non-null count, sum and maximum of ``flight_count``."""
    return _read_flights(spark, data_dir).agg(
        count("*").alias("row_count"),
        count(FLIGHT_COUNT_COL).alias("counted_rows"),
        F.sum(FLIGHT_COUNT_COL).alias("total_flights"),
        F.max(FLIGHT_COUNT_COL).alias("max_flights"),
    )


FLIGHT_TOTALS_SQL = """
    SELECT count(*) AS row_count, count(flight_count) AS counted_rows,
           sum(flight_count)::BIGINT AS total_flights, max(flight_count) AS max_flights
    FROM flight_routes
"""


def routes_per_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the summary rows per destination."""
    return (
        _read_flights(spark, data_dir)
        .groupBy(DEST_COL)
        .agg(count("*").alias("row_count"))
    )


def count_routes_in_sql(spark: SparkSession, flights_table: str) -> DataFrame:
    """Run the SQL equivalent of :func:`routes_per_destination` on the table or view ``flights_table``."""
    return spark.sql(
        "SELECT dest_country_name, count(*) AS row_count FROM IDENTIFIER(:flights) GROUP BY ALL",
        {"flights": flights_table},
    )


def routes_per_destination_by_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per destination with SQL on a temporary view. The plan matches the DataFrame version."""
    with temporary_view(_read_flights(spark, data_dir)) as flights_view:
        return count_routes_in_sql(spark, flights_view)


ROUTES_PER_DESTINATION_SQL = (
    "SELECT dest_country_name, count(*) AS row_count FROM flight_routes GROUP BY ALL"
)
ROUTES_PER_DESTINATION_BY_VIEW_SQL = ROUTES_PER_DESTINATION_SQL


def build_route_report(
    flights_df: DataFrame,
    dest_col: str = DEST_COL,
    origin_col: str = ORIGIN_COL,
    count_col: str = FLIGHT_COUNT_COL,
) -> DataFrame:
    """Project flight rows to the report schema. Column names are case-insensitive and may contain any character."""
    dest = find_column(flights_df, dest_col)
    origin = find_column(flights_df, origin_col)
    dest_code_exprs = [
        when(dest == country, code) for country, code in DESTINATION_CODES.items()
    ]
    return flights_df.select(
        dest.alias("dest"),
        origin.alias("origin"),
        lit(1).alias("number_one"),
        (dest == origin).alias("within_country"),
        concat(origin, lit(">"), dest).alias("route_label"),
        coalesce(*dest_code_exprs, lit(-1)).alias("dest_code"),
        find_column(flights_df, count_col).cast("double").alias("count_double"),
    )


def route_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all flight rows with short column names, a literal, a domestic flag, a label and a destination code."""
    return build_route_report(_read_flights(spark, data_dir))


ROUTE_COLUMNS_SQL = """
    SELECT dest_country_name AS dest, origin_country_name AS origin, 1 AS number_one,
           dest = origin AS within_country, origin || '>' || dest AS route_label,
           CASE dest WHEN 'Valdressia' THEN 1 WHEN 'Quillmark' THEN 0 ELSE -1 END AS dest_code,
           flight_count::DOUBLE AS count_double
    FROM flight_routes
"""


def rare_routes(
    spark: SparkSession, data_dir: str, except_origin: str = "Ostrevane"
) -> DataFrame:
    """Return rows with fewer than two flights and a non-null origin other than ``except_origin``."""
    return (
        _read_flights(spark, data_dir)
        .filter(col(FLIGHT_COUNT_COL) < 2)
        .filter(col(ORIGIN_COL) != except_origin)
    )


RARE_ROUTES_SQL = (
    "FROM flight_routes WHERE flight_count < 2 AND origin_country_name <> 'Ostrevane'"
)


def append_and_filter_single_flights(
    flights_df: DataFrame, new_routes: Iterable[tuple[str, str, int]]
) -> DataFrame:
    """Append ``new_routes``, then filter to single-flight routes with a non-null origin other than the hub.

    Each new route is a ``(destination, origin, flight count)`` tuple.
    """
    new_routes_df = create_literal_df(flights_df.sparkSession, new_routes, ROUTE_SCHEMA)
    routes_df = flights_df.select(*ROUTE_COLUMNS).union(new_routes_df)
    return routes_df.filter(
        (col(FLIGHT_COUNT_COL) == 1) & (col(ORIGIN_COL) != HUB_COUNTRY)
    )


def union_yearly_routes(
    spark: SparkSession, routes_by_year: Mapping[int, DataFrame]
) -> DataFrame:
    """Union any number of yearly route DataFrames by column name, tagging each row with its year."""
    return union_tables(
        spark, routes_by_year, YEAR_COL, f"{YEAR_COL} int, {ROUTE_SCHEMA}"
    )


def routes_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number all rows by flight count descending, then destination and origin, with per-column null ordering."""
    sort_keys = [
        desc_nulls_last(FLIGHT_COUNT_COL),
        asc_nulls_first(DEST_COL),
        asc_nulls_last(ORIGIN_COL),
    ]
    return with_global_row_number(
        _read_flights(spark, data_dir).select(*ROUTE_COLUMNS), sort_keys
    )


ROUTES_SORTED_SQL = """
    SELECT row_number() OVER (
               ORDER BY flight_count DESC NULLS LAST, dest_country_name NULLS FIRST,
                        origin_country_name NULLS LAST
           ) AS place, dest_country_name, origin_country_name, flight_count
    FROM flight_routes
"""


def top_route_rows(
    spark: SparkSession, data_dir: str, top_n: int = 6, bottom_n: int = 2
) -> DataFrame:
    """Return the top and bottom rows by flight count, breaking ties by destination, then origin."""
    non_null_df = (
        _read_flights(spark, data_dir)
        .select(*ROUTE_COLUMNS)
        .filter(isnotnull(FLIGHT_COUNT_COL))
    )
    tiebreakers = [asc_nulls_first(DEST_COL), asc_nulls_first(ORIGIN_COL)]
    ranked_dfs = {
        "largest": top_n_rows(
            non_null_df, [desc(FLIGHT_COUNT_COL), *tiebreakers], top_n
        ),
        "smallest": top_n_rows(
            non_null_df, [asc(FLIGHT_COUNT_COL), *tiebreakers], bottom_n
        ),
    }
    return union_tables(
        spark, ranked_dfs, "side", f"side string, place int, {ROUTE_SCHEMA}"
    )


TOP_ROUTE_ROWS_SQL = " UNION ALL ".join(
    f"""SELECT '{side}' AS side,
               row_number() OVER (
                   ORDER BY flight_count {direction}, dest_country_name NULLS FIRST,
                            origin_country_name NULLS FIRST
               )::INT AS place, dest_country_name, origin_country_name, flight_count
        FROM flight_routes WHERE flight_count IS NOT NULL QUALIFY place <= {limit}"""
    for side, direction, limit in (("largest", "DESC", 6), ("smallest", "ASC", 2))
)


def routes_in_both_years(
    spark: SparkSession, data_dir: str, years: tuple[int, int] = (2010, 2015)
) -> DataFrame:
    """Return the routes present in both ``years``, comparing country names with null-safe equality."""
    first_year, second_year = years
    # Unlike ``intersect``, a single aggregation scans the table once and shuffles only distinct routes.
    grouped_routes = (
        _read_flights(spark, data_dir)
        .filter(col(YEAR_COL).isin(first_year, second_year))
        .groupBy(DEST_COL, ORIGIN_COL)
    )
    in_both_years = bool_or(col(YEAR_COL) == first_year) & bool_or(
        col(YEAR_COL) == second_year
    )
    return (
        grouped_routes.agg(in_both_years.alias("in_both"))
        .filter("in_both")
        .drop("in_both")
    )


ROUTES_IN_BOTH_YEARS_SQL = """
    SELECT dest_country_name, origin_country_name FROM flight_routes WHERE report_year = 2010
    INTERSECT
    SELECT dest_country_name, origin_country_name FROM flight_routes WHERE report_year = 2015
"""

_ONE_WAY_ROUTES_QUERY = """
    SELECT * FROM IDENTIFIER(:flights) AS outbound
    WHERE NOT EXISTS (
        SELECT 1 FROM IDENTIFIER(:routes) AS back
        WHERE back.report_year = outbound.report_year
          AND back.dest_country_name = outbound.origin_country_name
          AND back.origin_country_name = outbound.dest_country_name
    )
"""


def find_one_way_routes_in_sql(spark: SparkSession, flights_table: str) -> DataFrame:
    """Run the :func:`one_way_routes` query on the table or view ``flights_table``.

    The subquery reads the distinct routes, which are broadcast when small enough to avoid shuffling the flights.
    """
    distinct_routes = measure(
        spark.table(flights_table).select(YEAR_COL, DEST_COL, ORIGIN_COL).distinct()
    )
    with temporary_view(distinct_routes.for_join()) as routes_view:
        return spark.sql(
            _ONE_WAY_ROUTES_QUERY, {"flights": flights_table, "routes": routes_view}
        )


def one_way_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that have no reverse route in the same year."""
    with temporary_view(_read_flights(spark, data_dir)) as flights_view:
        return find_one_way_routes_in_sql(spark, flights_view)


ONE_WAY_ROUTES_SQL = """
    FROM flight_routes AS a ANTI JOIN flight_routes AS b
    ON a.report_year = b.report_year
       AND a.dest_country_name = b.origin_country_name AND a.origin_country_name = b.dest_country_name
"""

# Compare using integer arithmetic, since floating-point rounding could let a count equal to the mean pass.
_ROUTES_ABOVE_MEAN_QUERY = """
    WITH totals AS (
        SELECT sum(CAST(flight_count AS DECIMAL(19, 0))) AS total, count(flight_count) AS counted
        FROM IDENTIFIER(:flights)
    )
    SELECT *, (SELECT CAST(total AS DOUBLE) / counted FROM totals) AS mean_count
    FROM IDENTIFIER(:flights)
    WHERE flight_count > (SELECT (total - pmod(total, counted)) DIV counted FROM totals)
"""


def find_routes_above_mean_in_sql(spark: SparkSession, flights_table: str) -> DataFrame:
    """Run the :func:`routes_above_mean` query on the table or view ``flights_table``."""
    return spark.sql(_ROUTES_ABOVE_MEAN_QUERY, {"flights": flights_table})


def routes_above_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows whose flight count exceeds the overall mean, with that mean as ``mean_count``."""
    with temporary_view(_read_flights(spark, data_dir)) as flights_view:
        return find_routes_above_mean_in_sql(spark, flights_view)


ROUTES_ABOVE_MEAN_SQL = """
    SELECT *, avg(flight_count) OVER () AS mean_count FROM flight_routes
    QUALIFY flight_count::HUGEINT * count(flight_count) OVER () > sum(flight_count) OVER ()
"""


def flights_year_pivot(
    spark: SparkSession, data_dir: str, years: Sequence[int] = range(2010, 2016)
) -> DataFrame:
    """Pivot flight totals per destination into one column per year. Years without flight counts are null."""
    pivoted_df = (
        _read_flights(spark, data_dir)
        .groupBy(DEST_COL)
        .pivot(YEAR_COL, list(years))
        .sum(FLIGHT_COUNT_COL)
    )
    return pivoted_df.toDF(DEST_COL, *[f"flights_{year}" for year in years])


FLIGHTS_YEAR_PIVOT_SQL = "SELECT dest_country_name, {} FROM flight_routes GROUP BY ALL".format(
    ", ".join(
        f"(sum(flight_count) FILTER (report_year = {year}))::BIGINT AS flights_{year}"
        for year in range(2010, 2016)
    )
)


def origin_maps(flights_df: DataFrame) -> DataFrame:
    """Build a ``flights_from`` map of origin to total flights per destination, with at most one entry per country."""
    valid_df = flights_df.filter(isnotnull(ORIGIN_COL) & isnotnull(FLIGHT_COUNT_COL))
    routes_df = valid_df.groupBy(DEST_COL, ORIGIN_COL).agg(
        F.sum(FLIGHT_COUNT_COL).alias(FLIGHT_COUNT_COL)
    )
    entries = collect_list(struct(ORIGIN_COL, FLIGHT_COUNT_COL))
    return routes_df.groupBy(DEST_COL).agg(
        map_from_entries(entries).alias("flights_from")
    )


def destination_origin_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize :func:`origin_maps`, then return each map's sorted entries, size and value for the hub."""
    origin_maps_df = materialize(
        origin_maps(_read_flights(spark, data_dir)), "origin_maps"
    )
    entries = sort_array(map_entries("flights_from"))
    return origin_maps_df.select(
        DEST_COL,
        entries.cast("array<struct<origin: string, flights: bigint>>").alias("origins"),
        size("flights_from").alias("origin_count"),
        col("flights_from")[HUB_COUNTRY].alias("from_hub"),
    )


DESTINATION_ORIGIN_MAP_SQL = """
    SELECT dest_country_name, list({'origin': origin, 'flights': flights} ORDER BY origin) AS origins,
           count(*)::INT AS origin_count, max(flights) FILTER (origin = 'Valdressia') AS from_hub
    FROM (
        SELECT dest_country_name, origin_country_name AS origin, sum(flight_count)::BIGINT AS flights
        FROM flight_routes WHERE origin IS NOT NULL AND flight_count IS NOT NULL GROUP BY ALL
    )
    GROUP BY dest_country_name
"""


def route_hops_from_hub(
    spark: SparkSession, data_dir: str, start: str = HUB_COUNTRY
) -> DataFrame:
    """Return the minimum number of hops from ``start`` to each country, or null if it is unreachable."""
    routes_df = checkpoint(
        _read_flights(spark, data_dir)
        .groupBy(ORIGIN_COL, DEST_COL)
        .agg(F.max(FLIGHT_COUNT_COL).alias(FLIGHT_COUNT_COL))
    )
    nodes_df = routes_df.select(
        explode(array(ORIGIN_COL, DEST_COL)).alias("node")
    ).filter(col("node") != "")
    active_routes_df = routes_df.filter(
        (col(FLIGHT_COUNT_COL) > 0) & (col(DEST_COL) != "")
    )
    edges_df = active_routes_df.select(
        col(ORIGIN_COL).alias("source"), col(DEST_COL).alias("target")
    )
    hops_df = shortest_path_lengths(edges_df, nodes_df.filter(col("node") == start))
    return (
        nodes_df.distinct()
        .join(hops_df, "node", "left")
        .withColumnRenamed("node", "country")
    )


ROUTE_HOPS_FROM_HUB_SQL = """
    WITH RECURSIVE countries AS (
        SELECT DISTINCT country
        FROM (SELECT unnest([origin_country_name, dest_country_name]) AS country FROM flight_routes)
        WHERE country <> ''
    ), links AS (
        SELECT DISTINCT origin_country_name AS origin, dest_country_name AS dest
        FROM flight_routes WHERE flight_count > 0 AND dest <> ''
    ), paths AS (
        SELECT 'Valdressia' AS country, 0 AS hops
        UNION
        SELECT dest, hops + 1 FROM paths JOIN links ON origin = country
        WHERE hops < (SELECT count(*) FROM countries)
    )
    SELECT country, min(hops) AS hops FROM countries LEFT JOIN paths USING (country) GROUP BY country
"""

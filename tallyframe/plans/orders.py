"""Factor statistics and large joins on order data: line items, orders, customers, parts and suppliers."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, lit, month, try_multiply, year

from tallyframe.datasets.tables import read_table
from tallyframe.operators.factors import cube_stats
from tallyframe.operators.grouping_sets import (
    GROUPED_BY,
    grouping_moments,
    grouping_stats,
)
from tallyframe.operators.joins import join_tables
from tallyframe.operators.moments import cell_moments

ORDER_FACTORS = (
    "l_returnflag",
    "l_linestatus",
    "o_orderstatus",
    "o_orderpriority",
    "c_mktsegment",
)

PAIRED_FACTORS = (
    "l_returnflag l_linestatus l_linenumber ship_year ship_month o_orderstatus o_orderpriority order_year "
    "order_month c_mktsegment c_nationkey p_name p_brand p_type p_size s_nationkey"
).split()


def order_quantity_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean and sample variance of quantity over a cube of five factors from three tables."""
    orders = read_table(spark, data_dir, "orders").drop("o_orderdate")
    customers = read_table(spark, data_dir, "customer").drop("c_nationkey")
    # Join the two smaller tables first so the line items are shuffled only once.
    customer_orders = join_tables(
        orders, customers, {"o_custkey": "c_custkey"}, right_is_unique=True
    )
    items = read_table(spark, data_dir, "lineitem").select(
        "l_orderkey", "l_quantity", *ORDER_FACTORS[:2]
    )
    joined = join_tables(
        items, customer_orders, {"l_orderkey": "o_orderkey"}, right_is_unique=True
    )
    return cube_stats(cell_moments(joined, ORDER_FACTORS, "l_quantity"))


ORDER_QUANTITY_CUBE_SQL = f"""
    WITH items AS (
        SELECT {", ".join(ORDER_FACTORS)}, CASE WHEN isfinite(l_quantity) THEN l_quantity END AS quantity
        FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN customer ON o_custkey = c_custkey
    )
    SELECT {", ".join(f"if(grouping(i.{name}) = 1, 'ALL', i.{name}) AS {name}" for name in ORDER_FACTORS)},
           grouping({", ".join(ORDER_FACTORS)}) AS grouping_id, count(quantity) AS n, avg(quantity) AS mean,
           if(count(quantity) = 1, 0, var_samp(quantity)) AS variance
    FROM items AS i GROUP BY CUBE ({", ".join(ORDER_FACTORS)}) HAVING count(*) > 0
"""


def order_factor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean and sample variance of quantity for grouping sets of up to two of 16 factors."""
    items, orders, customers, parts, suppliers = (
        read_table(spark, data_dir, name)
        for name in ("lineitem", "orders", "customer", "part", "supplier")
    )
    orders = join_tables(
        orders, customers, {"o_custkey": "c_custkey"}, right_is_unique=True
    )
    joined = items
    for join_key, dim_df in (
        ("l_suppkey", suppliers),
        ("l_partkey", parts),
        ("l_orderkey", orders),
    ):
        joined = join_tables(
            joined,
            dim_df,
            {join_key: dim_df.columns[0]},
            right_is_unique=True,
            probe=items,
        )
    for prefix, date_col in (("ship", "l_shipdate"), ("order", "o_orderdate")):
        day = col(date_col).cast("date")
        joined = joined.withColumns(
            {f"{prefix}_year": year(day), f"{prefix}_month": month(day)}
        )

    grouping_sets = [
        subset for size in (0, 1, 2) for subset in combinations(PAIRED_FACTORS, size)
    ]
    stats = grouping_stats(
        grouping_moments(joined, PAIRED_FACTORS, "l_quantity", grouping_sets)
    )
    pair_cols = [
        get(array_col, index).alias(f"{name}_{suffix}")
        for index, suffix in enumerate("ab")
        for name, array_col in (("factor", GROUPED_BY), ("level", "levels"))
    ]
    return stats.select(*pair_cols, "n", "mean", "variance")


ORDER_FACTOR_PAIRS_SQL = f"""
    WITH items AS (
        SELECT *, year(l_shipdate) AS ship_year, month(l_shipdate) AS ship_month,
               year(o_orderdate) AS order_year, month(o_orderdate) AS order_month
        FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN customer ON o_custkey = c_custkey
        JOIN part ON l_partkey = p_partkey JOIN supplier ON l_suppkey = s_suppkey
    ), listed AS (
        SELECT [{", ".join(f"{name}::VARCHAR" for name in PAIRED_FACTORS)}] AS levels,
               CASE WHEN isfinite(l_quantity) THEN l_quantity END AS quantity
        FROM items
    ), places AS (
        SELECT unnest([NULL] || range(1, {len(PAIRED_FACTORS) + 1})) AS place
    ), groupings AS (
        SELECT a.place AS a, b.place AS b, {PAIRED_FACTORS} AS factors
        FROM places AS a JOIN places AS b ON a.place < b.place OR b.place IS NULL
    )
    SELECT factors[a] AS factor_a, levels[a] AS level_a, factors[b] AS factor_b, levels[b] AS level_b,
           count(quantity) AS n, avg(quantity) AS mean,
           if(count(quantity) = 1, 0, var_samp(quantity)) AS variance
    FROM listed, groupings GROUP BY ALL
"""


def scaled_key_collisions(
    spark: SparkSession, data_dir: str, scale: int = 5
) -> DataFrame:
    """Count and sum the order keys that collide with an order key multiplied by ``scale``.

    Both sides of the self-join are full-size with unique keys, so this is a shuffle join without skew,
    followed by a two-stage aggregation.
    """
    keys = read_table(spark, data_dir, "orders").select("o_orderkey")
    scaled_keys = keys.select(
        try_multiply("o_orderkey", lit(scale)).alias("o_orderkey")
    )
    return keys.join(scaled_keys, "o_orderkey").agg(
        count("*").alias("collisions"),
        F.sum(col("o_orderkey").cast("decimal(28, 0)")).alias("key_sum"),
    )


SCALED_KEY_COLLISIONS_SQL = """
    SELECT count(*) AS collisions, sum(o_orderkey)::DECIMAL(38, 0) AS key_sum
    FROM orders WHERE o_orderkey IN (SELECT o_orderkey::HUGEINT * 5 FROM orders)
"""

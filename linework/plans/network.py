"""Route-network jobs: airports as nodes, flown routes as edges.

The per-round state is one row per airport and the edge table is one row per
distinct route, both pre-aggregated from the flight records before any
iteration starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.operators.graph import bfs_levels, connected_components, pagerank
from linework.operators.ranking import top_n
from linework.sources.flights import flight_records
from linework.sources.tables import read_table


def _flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return flight_records(read_table(spark, data_dir, "flights"))


def _routes(records: DataFrame) -> DataFrame:
    return records.filter(F.col("origin").isNotNull() & F.col("dest").isNotNull())


def _airports(records: DataFrame) -> DataFrame:
    """Every airport named as origin or destination, also beside a missing partner."""
    origins = records.select(F.col("origin").alias("airport")).distinct()
    return origins.union(records.select("dest").distinct()).distinct().filter(F.col("airport").isNotNull())


def reachable_airports(records: DataFrame) -> DataFrame:
    """Airports reachable from the busiest origin over flown routes, with the fewest legs."""
    busiest = records.filter(F.col("origin").isNotNull()).groupBy("origin").agg(F.count(F.lit(1)).alias("_n"))
    start = top_n(busiest, [F.col("_n").desc(), F.col("origin").asc()], 1).select(F.col("origin").alias("node"))
    flown = _routes(records).filter(~F.col("cancelled").eqNullSafe("1"))
    levels = bfs_levels(flown, start, src="origin", dst="dest", node="node", level="legs")
    return levels.select(F.col("node").alias("airport"), F.col("legs").cast("int"))


def airport_reachability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airports reachable from the busiest origin, with the fewest legs needed."""
    return reachable_airports(_flights(spark, data_dir))


def route_components(records: DataFrame) -> DataFrame:
    """Each airport's undirected component, named by its smallest code, and the component size."""
    edges = _routes(records).select("origin", "dest").distinct()
    linked = connected_components(edges, src="origin", dst="dest", node="airport", component="component")
    labels = _airports(records).join(linked, "airport", "left").withColumn("component", F.coalesce("component", "airport"))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("airport", "component", "size")


def route_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected groups of airports in the route network, ignoring direction."""
    return route_components(_flights(spark, data_dir))


def airport_ranks(records: DataFrame, damping: float = 0.85) -> DataFrame:
    """Damped random-walk importance of each airport, with flights as edge weights."""
    weights = _routes(records).groupBy("origin", "dest").agg(F.count(F.lit(1)).alias("weight"))
    ranks = pagerank(weights, src="origin", dst="dest", weight="weight", damping=damping, node="airport",
                     nodes=_airports(records))
    return ranks.select("airport", "rank")


def airport_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of each airport in the route network by a damped random walk over flights."""
    return airport_ranks(_flights(spark, data_dir))

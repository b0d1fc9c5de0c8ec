"""Phone traffic log jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.operators.cooccurrence import lift, pair_counts
from linework.operators.ranking import top_n
from linework.operators.sketches import approx_distinct
from linework.sources.feeds import parse_requests, traffic_volumes
from linework.sources.tables import read_table


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "phone_log")


def phone_totals(log: DataFrame) -> DataFrame:
    """Per phone text: summed upstream and downstream bytes and their total."""
    per = traffic_volumes(log).groupBy("phone").agg(F.sum("up").alias("up"), F.sum("down").alias("down"))
    return per.withColumn("total", F.col("up") + F.col("down"))


def phone_traffic_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per phone number: total upstream bytes, total downstream bytes and their sum."""
    return phone_totals(_log(spark, data_dir))


def phone_log_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed request table parsed from the traffic log."""
    return parse_requests(_log(spark, data_dir))


def top_phones(log: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` phones with the largest total traffic, ties by phone."""
    ranked = top_n(phone_totals(log), [F.col("total").desc(), F.col("phone").asc()], n)
    return ranked.select(F.col("rank").cast("int"), "phone", "up", "down", "total")


def top_phones_by_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 phone numbers with the largest total traffic."""
    return top_phones(_log(spark, data_dir))


def site_totals(log: DataFrame) -> DataFrame:
    """Per site named on a fitting line: requests, distinct phones, bytes and error share."""
    requests = parse_requests(log).filter(F.col("site").isNotNull())
    # Two plain aggregations (per site and phone, then per site) count distinct
    # phones without expanding every row into copies for each aggregate kind.
    per_phone = requests.groupBy("site", "phone").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("up").alias("_up"), F.sum("down").alias("_down"),
        F.count_if(F.col("status") >= 400).alias("_err"),
    )
    return per_phone.groupBy("site").agg(
        F.sum("_n").alias("requests"),
        F.count(F.lit(1)).alias("phones"),
        F.sum("_up").alias("up"),
        F.sum("_down").alias("down"),
        (F.sum("_err") / F.sum("_n")).alias("error_share"),
    )


def site_traffic_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per visited site: requests, distinct phones, byte totals and the share of error responses."""
    return site_totals(_log(spark, data_dir))


def status_counts(log: DataFrame) -> DataFrame:
    """Requests and bytes per HTTP status, with each status's share of all requests.

    The share's denominator is a scalar subquery over the aggregated rows (one
    per status code); it runs once and reaches every task as a constant.
    """
    per = parse_requests(log).groupBy("status").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("up").alias("up"), F.sum("down").alias("down")
    )
    total = per.select(F.sum("requests")).scalar()
    return per.withColumn("share", F.col("requests") / total)


def status_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and bytes per HTTP status code."""
    return status_counts(_log(spark, data_dir))


def approx_site_phones(log: DataFrame) -> DataFrame:
    """Per site named on a fitting line: requests and an estimate of distinct phones."""
    requests = parse_requests(log).filter(F.col("site").isNotNull())
    return requests.groupBy("site").agg(
        F.count(F.lit(1)).alias("requests"), approx_distinct("phone", 0.05).alias("phones_est")
    )


def approx_distinct_phones_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct phones per site, from a mergeable sketch per site."""
    return approx_site_phones(_log(spark, data_dir))


def site_affinity_of(log: DataFrame) -> DataFrame:
    """Pairs of sites visited by the same phones, with how many, and how much more often than chance.

    A phone that visited very many sites, such as a crawler's, is paired in
    several tasks. The number of phones is a scalar subquery.
    """
    visits = parse_requests(log).filter(F.col("site").isNotNull()).select("phone", "site").distinct()
    phones = visits.groupBy("site").agg(F.count(F.lit(1)).alias("phones"))
    total = visits.select(F.count_distinct("phone")).scalar()
    a, b = (phones.select(F.col("site").alias(f"site_{x}"), F.col("phones").alias(f"phones_{x}")) for x in "ab")
    both = pair_counts(visits, "phone", "site").select(
        F.col("item_a").alias("site_a"), F.col("item_b").alias("site_b"), F.col("groups").alias("phones_both"))
    return both.join(a, "site_a").join(b, "site_b").select(
        "site_a", "site_b", "phones_a", "phones_b", "phones_both",
        lift(F.col("phones_both"), F.col("phones_a"), F.col("phones_b"), total).alias("lift"))


def site_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each pair of sites, how many phones visited both and how much more often than chance."""
    return site_affinity_of(_log(spark, data_dir))


# ---------------------------------------------------------------- the same results as DuckDB SQL

_FIELDS_SQL = r"""
f AS (SELECT line, source_file, regexp_split_to_array(regexp_replace(line, '^\s+|\s+$', '', 'g'), '\s+') AS f
      FROM phone_log)
"""
_REQUESTS_SQL = _FIELDS_SQL + r""",
req AS (
  SELECT CASE WHEN regexp_full_match(f[1], '[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS seq,
         f[2] AS phone, f[3] AS ip, CASE WHEN len(f) = 7 THEN f[4] END AS site,
         CASE WHEN regexp_full_match(f[len(f) - 2], '[0-9]+') THEN TRY_CAST(f[len(f) - 2] AS BIGINT) END AS up,
         CASE WHEN regexp_full_match(f[len(f) - 1], '[0-9]+') THEN TRY_CAST(f[len(f) - 1] AS BIGINT) END AS down,
         CASE WHEN regexp_full_match(f[len(f)], '[0-9]{3}') THEN CAST(f[len(f)] AS INTEGER) END AS status,
         source_file, len(f) AS n
  FROM f),
fit AS (SELECT * FROM req WHERE n IN (6, 7) AND seq IS NOT NULL AND up IS NOT NULL AND down IS NOT NULL
        AND status IS NOT NULL)
"""

_TOTALS_SQL = _FIELDS_SQL + r""",
v AS (SELECT f[2] AS phone,
             CASE WHEN regexp_full_match(f[len(f) - 2], '[+-]?[0-9]+') THEN TRY_CAST(f[len(f) - 2] AS BIGINT) END AS up,
             CASE WHEN regexp_full_match(f[len(f) - 1], '[+-]?[0-9]+') THEN TRY_CAST(f[len(f) - 1] AS BIGINT) END AS down
      FROM f WHERE len(f) >= 3),
totals AS (SELECT phone, CAST(sum(up) AS BIGINT) AS up, CAST(sum(down) AS BIGINT) AS down,
                  CAST(sum(up) + sum(down) AS BIGINT) AS total
           FROM v WHERE up IS NOT NULL AND down IS NOT NULL GROUP BY 1)
"""

PHONE_TRAFFIC_TOTALS_SQL = f"WITH {_TOTALS_SQL} SELECT * FROM totals"

TOP_PHONES_BY_TRAFFIC_SQL = f"""
WITH {_TOTALS_SQL}
SELECT CAST(row_number() OVER (ORDER BY total DESC, phone) AS INTEGER) AS rank, phone, up, down, total
FROM totals ORDER BY total DESC, phone LIMIT 100
"""

PHONE_LOG_LOAD_SQL = f"WITH {_REQUESTS_SQL} SELECT seq, phone, ip, site, up, down, status, source_file FROM fit"

SITE_TRAFFIC_TOTALS_SQL = f"""
WITH {_REQUESTS_SQL}
SELECT site, count(*) AS requests, count(DISTINCT phone) AS phones, CAST(sum(up) AS BIGINT) AS up,
       CAST(sum(down) AS BIGINT) AS down, count(*) FILTER (WHERE status >= 400) / count(*) AS error_share
FROM fit WHERE site IS NOT NULL GROUP BY 1
"""

STATUS_CODE_COUNTS_SQL = f"""
WITH {_REQUESTS_SQL}
SELECT status, count(*) AS requests, CAST(sum(up) AS BIGINT) AS up, CAST(sum(down) AS BIGINT) AS down,
       count(*) / sum(count(*)) OVER () AS share
FROM fit GROUP BY 1
"""

SITE_AFFINITY_SQL = f"""
WITH {_REQUESTS_SQL},
visits AS (SELECT DISTINCT phone, site FROM fit WHERE site IS NOT NULL),
phones AS (SELECT site, count(*) AS n FROM visits GROUP BY 1),
pairs AS (SELECT a.site AS site_a, b.site AS site_b, count(*) AS n FROM visits a JOIN visits b ON a.phone = b.phone AND a.site < b.site GROUP BY ALL)
SELECT site_a, site_b, a.n AS phones_a, b.n AS phones_b, pairs.n AS phones_both,
       pairs.n * (SELECT count(DISTINCT phone) FROM visits) / (a.n * b.n) AS lift
FROM pairs JOIN phones a ON a.site = site_a JOIN phones b ON b.site = site_b
"""

SQL_CASES = [
    (site_affinity, SITE_AFFINITY_SQL),
    (phone_traffic_totals, PHONE_TRAFFIC_TOTALS_SQL),
    (top_phones_by_traffic, TOP_PHONES_BY_TRAFFIC_SQL),
    (phone_log_load, PHONE_LOG_LOAD_SQL),
    (site_traffic_totals, SITE_TRAFFIC_TOTALS_SQL),
    (status_code_counts, STATUS_CODE_COUNTS_SQL),
]

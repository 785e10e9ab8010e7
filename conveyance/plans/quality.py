"""Data-quality audits of the registered-sales table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from conveyance.operators import audits, ranks
from conveyance.operators.register import dedupe
from conveyance.sources.tables import read_table


def missing_postcode_audit(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` most recent sales with a null postcode, and how many lack one in all."""
    sales = read_table(spark, root, "price_paid")
    missing = sales.where(F.col("postcode").isNull())
    total = missing.agg(F.count(F.lit(1))).scalar()
    top = audits.latest(missing, "date_of_transfer", "transaction_id", k)
    return top.select("rank", "transaction_id", "price", "date_of_transfer", "town_city", "district",
                      total.alias("missing_total"))


MISSING_POSTCODE_AUDIT_SQL = """
WITH m AS (SELECT * FROM price_paid WHERE postcode IS NULL)
SELECT CAST(row_number() OVER (ORDER BY date_of_transfer DESC, transaction_id) AS INTEGER) AS rank,
       transaction_id, price, date_of_transfer, town_city, district,
       (SELECT count(*) FROM m) AS missing_total
FROM m ORDER BY date_of_transfer DESC, transaction_id LIMIT 5
"""


def price_range(spark: SparkSession, root: str) -> DataFrame:
    """Lowest and highest sale price and how many prices there are."""
    sales = read_table(spark, root, "price_paid")
    return sales.agg(F.min("price").alias("min_price"), F.max("price").alias("max_price"),
                     F.count("price").alias("priced_rows"))


PRICE_RANGE_SQL = """
SELECT min(price) AS min_price, max(price) AS max_price, count(price) AS priced_rows FROM price_paid
"""


def dearest_sale(spark: SparkSession, root: str) -> DataFrame:
    """The single most expensive sale (ties to the smallest transaction id)."""
    sales = read_table(spark, root, "price_paid")
    return audits.extreme_row(sales, "price", "transaction_id").select(
        "transaction_id", "price", "date_of_transfer", "postcode", "property_type",
        "ppd_category_type", "district")


DEAREST_SALE_SQL = """
SELECT transaction_id, price, date_of_transfer, postcode, property_type, ppd_category_type, district
FROM price_paid WHERE price IS NOT NULL ORDER BY price DESC, transaction_id LIMIT 1
"""


def price_outlier_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every sale at the dearest sale's postcode, beside the table's price range.

    The dearest postcode and the range are scalar subqueries; the peer lookup
    is then a plain filter on the scan (empty when that postcode is null).
    """
    sales = read_table(spark, root, "price_paid")
    top_postcode = audits.extreme_row(sales, "price", "transaction_id").select("postcode").scalar()
    lo = sales.agg(F.min("price")).scalar()
    hi = sales.agg(F.max("price")).scalar()
    return sales.where(F.col("postcode") == top_postcode).select(
        "transaction_id", "price", "date_of_transfer", "postcode", "paon", "saon", "street",
        "ppd_category_type", lo.alias("min_price"), hi.alias("max_price"))


PRICE_OUTLIER_AUDIT_SQL = """
WITH top AS (SELECT postcode FROM price_paid WHERE price IS NOT NULL
             ORDER BY price DESC, transaction_id LIMIT 1)
SELECT transaction_id, price, date_of_transfer, postcode, paon, saon, street, ppd_category_type,
       (SELECT min(price) FROM price_paid) AS min_price, (SELECT max(price) FROM price_paid) AS max_price
FROM price_paid WHERE postcode = (SELECT postcode FROM top)
"""


def postcode_match_rate(spark: SparkSession, root: str) -> DataFrame:
    """How many sales find their postcode (byte for byte) in the directory."""
    sales = read_table(spark, root, "price_paid").select("postcode")
    directory = read_table(spark, root, "postcode_directory")
    return audits.match_rate(sales, directory, "postcode", "pcds")


POSTCODE_MATCH_RATE_SQL = """
WITH j AS (SELECT p.postcode, p.postcode IN (SELECT pcds FROM postcode_directory) AS hit FROM price_paid p)
SELECT count(*) AS total_rows, count(*) FILTER (WHERE postcode IS NULL) AS null_rows,
       count(*) FILTER (WHERE postcode IS NULL OR NOT hit) AS unmatched_rows,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE postcode IS NULL OR NOT hit))::DOUBLE / count(*) END AS unmatched_share
FROM j
"""


def postcode_format_audit(spark: SparkSession, root: str) -> DataFrame:
    """Sale postcodes classed valid, fixable, invalid or missing by their written form."""
    sales = read_table(spark, root, "price_paid").select("postcode")
    return audits.format_classes(sales, "postcode").select("class", "rows", "distinct_values")


_CANON = ("CASE WHEN length(regexp_replace(upper({c}), '\\s+', '', 'g')) >= 3 THEN "
          "left(regexp_replace(upper({c}), '\\s+', '', 'g'), length(regexp_replace(upper({c}), '\\s+', '', 'g')) - 3)"
          " || ' ' || right(regexp_replace(upper({c}), '\\s+', '', 'g'), 3) "
          "ELSE regexp_replace(upper({c}), '\\s+', '', 'g') END")
_PATTERN = "'^[A-Z]{1,2}[0-9][A-Z0-9]? [0-9][A-Z]{2}$'"

POSTCODE_FORMAT_AUDIT_SQL = f"""
WITH c AS (SELECT postcode, {_CANON.format(c='postcode')} AS canon FROM price_paid),
k AS (SELECT postcode, CASE WHEN postcode IS NULL THEN 'missing'
                            WHEN postcode = canon AND regexp_matches(canon, {_PATTERN}) THEN 'valid'
                            WHEN regexp_matches(canon, {_PATTERN}) THEN 'fixable'
                            ELSE 'invalid' END AS class FROM c)
SELECT class, count(*) AS rows, count(DISTINCT postcode) AS distinct_values FROM k GROUP BY class
"""


def postcode_validation_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Which written-form rule each malformed sale postcode breaks, counted by rule:
    missing, blank, lower_case, spacing (white space other than one space before
    the inward code) and pattern (the canonical form is not a postcode)."""
    sales = read_table(spark, root, "price_paid").select("postcode")
    return audits.format_breaches(sales, "postcode").select("reason", "rows", "distinct_values")


POSTCODE_VALIDATION_REASONS_SQL = f"""
WITH t AS (SELECT postcode, count(*) AS n FROM price_paid GROUP BY postcode),
c0 AS (SELECT postcode, n, {_CANON.format(c='postcode')} AS canon FROM t),
c AS (SELECT *, canon = '' AS blank FROM c0),
r AS (SELECT postcode, n, 'missing' AS reason FROM c WHERE postcode IS NULL
      UNION ALL SELECT postcode, n, 'blank' FROM c WHERE blank
      UNION ALL SELECT postcode, n, 'lower_case' FROM c WHERE postcode <> upper(postcode)
      UNION ALL SELECT postcode, n, 'spacing' FROM c WHERE NOT blank AND upper(postcode) <> canon
      UNION ALL SELECT postcode, n, 'pattern' FROM c WHERE NOT blank AND NOT regexp_matches(canon, {_PATTERN}))
SELECT reason, sum(n)::BIGINT AS rows, count(postcode) AS distinct_values FROM r GROUP BY reason
"""


def unmatched_postcodes(spark: SparkSession, root: str) -> DataFrame:
    """Each non-null sale postcode missing from the directory, how often it occurs,
    and whether its canonical form would match."""
    sales = read_table(spark, root, "price_paid").select("postcode")
    directory = read_table(spark, root, "postcode_directory")
    return audits.unmatched_values(sales, directory, "postcode", "pcds")


UNMATCHED_POSTCODES_SQL = f"""
WITH s AS (SELECT postcode, count(*) AS sales FROM price_paid WHERE postcode IS NOT NULL
           AND postcode NOT IN (SELECT pcds FROM postcode_directory WHERE pcds IS NOT NULL) GROUP BY postcode)
SELECT postcode, sales, {_CANON.format(c='postcode')} AS canonical,
       ({_CANON.format(c='postcode')}) IN (SELECT pcds FROM postcode_directory WHERE pcds IS NOT NULL)
         AS canonical_in_directory
FROM s
"""


def duplicate_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Transaction ids delivered more than once, and whether the copies agree."""
    return audits.repeated_keys(read_table(spark, root, "price_paid"), "transaction_id")


DUPLICATE_TRANSACTIONS_SQL = """
SELECT transaction_id, count(*) AS copies, count(DISTINCT p) = 1 AS identical
FROM (SELECT transaction_id, p FROM price_paid AS p) GROUP BY transaction_id HAVING count(*) >= 2
"""


def registration_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per monthly release: additions, median and maximum lag in days from
    transfer to release, and the share more than 90 days late."""
    changes = read_table(spark, root, "monthly_changes")
    adds = (changes.where(F.col("record_status_monthly_file_only") == "A").dropDuplicates()
            .select("release_month",
                    F.datediff("release_month", F.to_date("date_of_transfer")).alias("lag_days")))
    med = ranks.group_quantiles(adds, ["release_month"], "lag_days", {"median_lag_days": 0.5})
    summary = adds.groupBy("release_month").agg(
        F.count(F.lit(1)).alias("additions"),
        F.max("lag_days").alias("max_lag_days"),
        F.avg(F.when(F.col("lag_days") > 90, 1.0).otherwise(0.0)).alias("late_share"))
    return summary.join(med.select("release_month", "median_lag_days"), "release_month", "left").select(
        "release_month", "additions", F.col("median_lag_days").cast("int"),
        F.col("max_lag_days").cast("int"), "late_share")


REGISTRATION_LAG_SQL = """
WITH a AS (SELECT DISTINCT * FROM monthly_changes WHERE record_status_monthly_file_only = 'A'),
l AS (SELECT release_month, datediff('day', CAST(date_of_transfer AS DATE), release_month) AS lag FROM a),
c AS (SELECT release_month, lag, count(*) AS k FROM l WHERE lag IS NOT NULL GROUP BY ALL),
r AS (SELECT *, sum(k) OVER (PARTITION BY release_month ORDER BY lag) AS cum,
             sum(k) OVER (PARTITION BY release_month) AS n FROM c),
m AS (SELECT release_month, min(lag) FILTER (WHERE cum >= 0.5 * n) AS med FROM r GROUP BY release_month)
SELECT l.release_month, count(*) AS additions, CAST(any_value(m.med) AS INTEGER) AS median_lag_days,
       CAST(max(lag) AS INTEGER) AS max_lag_days, avg(CASE WHEN lag > 90 THEN 1.0 ELSE 0.0 END) AS late_share
FROM l LEFT JOIN m USING (release_month) GROUP BY l.release_month
"""


def town_district_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Sales per (town, district) pair and each pair's share of its district."""
    sales = read_table(spark, root, "price_paid").select("town_city", "district")
    pairs = sales.groupBy("town_city", "district").agg(F.count(F.lit(1)).alias("sales"))
    district = Window.partitionBy("district")
    return pairs.withColumn("district_share", F.col("sales") / F.sum("sales").over(district))


TOWN_DISTRICT_PAIRS_SQL = """
WITH p AS (SELECT town_city, district, count(*) AS sales FROM price_paid GROUP BY ALL)
SELECT town_city, district, sales, sales / sum(sales) OVER (PARTITION BY district) AS district_share FROM p
"""


def suspect_prices(spark: SparkSession, root: str, factor: int = 10, min_peers: int = 3) -> DataFrame:
    """Sales priced over ``factor`` times above or below all other sales at their postcode.

    Such a sale is the dearest or cheapest of its postcode, so two sales from
    each end of a postcode's prices decide; ranks are limited before the shuffle.
    """
    sales = dedupe(read_table(spark, root, "price_paid").select("transaction_id", "price", "date_of_transfer", "postcode")) \
        .where(F.col("postcode").rlike(r"\S") & (F.col("price") >= 1))

    def end(name: str, order: Column, peer: Column) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy("postcode").orderBy(order, "transaction_id"))
        return (sales.withColumn("rank", rank).where("rank <= 2").groupBy("postcode")
                .agg(F.min_by(F.struct("transaction_id", "price", "date_of_transfer"), "rank").alias(name),
                     peer.alias(f"{name}_peer")))

    both = (sales.groupBy("postcode").agg((F.count("*") - 1).alias("peers")).where(F.col("peers") >= min_peers)
            .join(end("top", F.desc("price"), F.min("price")), "postcode")
            .join(end("low", F.asc("price"), F.max("price")), "postcode"))
    high = F.when(F.col("top.price") > factor * F.col("top_peer"), F.struct(
        F.lit("high").alias("kind"), F.col("top").alias("sale"), F.col("low.price").alias("lowest_peer"),
        F.col("top_peer").alias("highest_peer")))
    low = F.when(factor * F.col("low.price") < F.col("low_peer"), F.struct(
        F.lit("low").alias("kind"), F.col("low").alias("sale"), F.col("low_peer").alias("lowest_peer"),
        F.col("top.price").alias("highest_peer")))
    return (both.select("postcode", "peers", F.explode(F.array_compact(F.array(high, low))).alias("found"))
            .select("found.sale.*", "postcode", "found.kind", "peers", "found.lowest_peer", "found.highest_peer"))


SUSPECT_PRICES_SQL = r"""
WITH s AS (SELECT DISTINCT transaction_id, price, date_of_transfer, postcode FROM price_paid
           WHERE regexp_matches(postcode, '\S') AND price >= 1),
p AS (SELECT *, count(*) OVER others AS peers, min(price) OVER others AS lowest_peer, max(price) OVER others AS highest_peer
      FROM s WINDOW others AS (PARTITION BY postcode ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
                               EXCLUDE CURRENT ROW))
SELECT transaction_id, price, date_of_transfer, postcode, CASE WHEN price > 10 * highest_peer THEN 'high' ELSE 'low' END AS kind,
       peers, lowest_peer, highest_peer
FROM p WHERE peers >= 3 AND (price > 10 * highest_peer OR 10 * price < lowest_peer)
"""

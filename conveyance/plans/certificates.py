"""Energy-certificate analyses: ingest, matching certificates to sales, and the
certificate history of each property."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from conveyance.functions.addresses import address_key, expand_abbreviations
from conveyance.functions.dates import to_day
from conveyance.functions.postcodes import canonical_postcode
from conveyance.operators import lookups, match_model, matching
from conveyance.sources.tables import read_table

FUZZY_THRESHOLD = 0.85


def _keys(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    certs = matching.certificate_keys(read_table(spark, root, "energy_certificates"))
    sales = matching.sale_keys(matching.distinct_sales(
        read_table(spark, root, "price_paid").select("transaction_id", "postcode", "saon", "paon", "street")))
    return certs, sales


def _delivered_keys(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """As ``_keys``, but with repeated deliveries of a sale, for uses in which copies make no difference."""
    return (matching.certificate_keys(read_table(spark, root, "energy_certificates")),
            matching.sale_keys(read_table(spark, root, "price_paid")))


def epc_address_normalize(spark: SparkSession, root: str) -> DataFrame:
    """A comparable address key and canonical postcode for every certificate and distinct sale."""
    certs, sales = _keys(spark, root)
    return certs.unionByName(sales)


def write_address_keys(spark: SparkSession, root: str, out: str) -> None:
    """Write the address key table, partitioned by source (overwritten on rerun)."""
    epc_address_normalize(spark, root).write.mode("overwrite").partitionBy("source").parquet(out)


_NORM = "trim(regexp_replace(regexp_replace(upper({c}), ',', ' ', 'g'), '\\s+', ' ', 'g'))"
_CANON = ("CASE WHEN length(regexp_replace(upper({c}), '\\s+', '', 'g')) >= 3 THEN "
          "left(regexp_replace(upper({c}), '\\s+', '', 'g'), length(regexp_replace(upper({c}), '\\s+', '', 'g')) - 3)"
          " || ' ' || right(regexp_replace(upper({c}), '\\s+', '', 'g'), 3) "
          "ELSE regexp_replace(upper({c}), '\\s+', '', 'g') END")

_KEYS_CTE = f"""
ck AS (SELECT 'certificate' AS source, lmk_key AS id, {_CANON.format(c='postcode')} AS postcode,
              {_NORM.format(c="concat_ws(' ', address1, address2)")} AS address_key FROM energy_certificates),
ds AS (SELECT DISTINCT transaction_id, postcode, saon, paon, street FROM price_paid),
sk AS (SELECT 'sale' AS source, transaction_id AS id, {_CANON.format(c='postcode')} AS postcode,
              {_NORM.format(c="concat_ws(' ', saon, paon, street)")} AS address_key FROM ds)"""

EPC_ADDRESS_NORMALIZE_SQL = f"WITH {_KEYS_CTE} SELECT * FROM ck UNION ALL SELECT * FROM sk"


def epc_exact_match(spark: SparkSession, root: str) -> DataFrame:
    """Certificate-sale pairs with equal canonical postcode and address key."""
    certs, sales = _keys(spark, root)
    pairs = matching.exact_pairs(certs, sales)
    total = certs.agg(F.count(F.lit(1))).scalar()
    matched = pairs.agg(F.count_distinct("lmk_key")).scalar()
    return pairs.select("lmk_key", "transaction_id", (matched / total).alias("matched_share"))


_EXACT_CTE = f"""{_KEYS_CTE},
ex AS (SELECT ck.id AS lmk_key, sk.id AS transaction_id FROM ck JOIN sk
       ON ck.postcode = sk.postcode AND ck.address_key = sk.address_key)"""

EPC_EXACT_MATCH_SQL = f"""
WITH {_EXACT_CTE}
SELECT lmk_key, transaction_id,
       (SELECT count(DISTINCT lmk_key) FROM ex)::DOUBLE / (SELECT count(*) FROM ck) AS matched_share
FROM ex
"""


def epc_fuzzy_match(spark: SparkSession, root: str, threshold: float = FUZZY_THRESHOLD) -> DataFrame:
    """Certificates without an exact match, matched to the most similar sale address
    in the same postcode when the edit-distance similarity reaches the threshold."""
    certs, sales = _delivered_keys(spark, root)
    c, s = matching.fuzzy_inputs(certs, sales, matching.exactly_matched(certs, sales))
    return matching.fuzzy_pairs(c, s, threshold).select("lmk_key", "transaction_id", "score")


_EXPAND = ("regexp_replace(regexp_replace({c}, '(^|\\s)RD(\\s|$)', '\\1ROAD\\2', 'g'), "
           "'(^|\\s)ST(\\s|$)', '\\1STREET\\2', 'g')")

_FUZZY_CTE = f"""{_EXACT_CTE},
uc AS (SELECT id AS lmk_key, postcode, address_key AS k0 FROM ck
       WHERE postcode IS NOT NULL AND id NOT IN (SELECT lmk_key FROM ex)),
uc2 AS (SELECT lmk_key, postcode, {_EXPAND.format(c=_EXPAND.format(c='k0'))} AS a FROM uc),
s2 AS (SELECT id AS transaction_id, postcode,
              {_EXPAND.format(c=_EXPAND.format(c='address_key'))} AS b FROM sk WHERE postcode IS NOT NULL),
p AS (SELECT lmk_key, transaction_id,
             CASE WHEN greatest(length(a), length(b)) = 0 THEN 1.0
                  ELSE 1.0 - levenshtein(a, b) / greatest(length(a), length(b)) END AS score
      FROM uc2 JOIN s2 USING (postcode)),
k AS (SELECT *, row_number() OVER (PARTITION BY lmk_key ORDER BY score DESC, transaction_id) AS rn
      FROM p WHERE score >= 0.85)"""

EPC_FUZZY_MATCH_SQL = f"""
WITH {_FUZZY_CTE}
SELECT lmk_key, transaction_id, score FROM k WHERE rn = 1
"""


def _certificate_at_sale(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct sale with its day and the latest exactly matching certificate
    inspected on or before it (nulls when none qualifies)."""
    certs_raw = read_table(spark, root, "energy_certificates")
    certs, sales = _keys(spark, root)
    pairs = matching.exact_pairs(certs, sales)
    dates = matching.distinct_sales(read_table(spark, root, "price_paid").select(
        "transaction_id", "date_of_transfer")).select("transaction_id", to_day("date_of_transfer").alias("_day"))
    detail = certs_raw.select("lmk_key", "inspection_date", "lodgement_datetime", "current_energy_rating")
    eligible = (pairs.join(detail, "lmk_key").join(dates, "transaction_id")
                .where(F.col("inspection_date") <= F.col("_day")))
    best = matching.latest_by(eligible, "transaction_id", ["inspection_date", "lodgement_datetime", "lmk_key"],
                              ["lmk_key", "inspection_date", "current_energy_rating"]).drop("_n")
    return dates.join(best, "transaction_id", "left")


def epc_latest_before_sale(spark: SparkSession, root: str) -> DataFrame:
    """For each distinct sale, the latest exactly matching certificate inspected on
    or before the transfer date (nulls when none qualifies)."""
    return _certificate_at_sale(spark, root).drop("_day")


_AT_SALE_CTE = f"""{_EXACT_CTE},
sd AS (SELECT DISTINCT transaction_id, CAST(date_of_transfer AS DATE) AS d FROM price_paid),
el AS (SELECT sd.transaction_id, c.lmk_key, c.inspection_date, c.lodgement_datetime, c.current_energy_rating
       FROM ex JOIN energy_certificates c USING (lmk_key) JOIN sd USING (transaction_id)
       WHERE c.inspection_date <= sd.d),
r AS (SELECT *, row_number() OVER (PARTITION BY transaction_id
                                   ORDER BY inspection_date DESC, lodgement_datetime DESC, lmk_key DESC) AS rn FROM el)"""

EPC_LATEST_BEFORE_SALE_SQL = f"""
WITH {_AT_SALE_CTE}
SELECT sd.transaction_id, r.lmk_key, r.inspection_date, r.current_energy_rating
FROM sd LEFT JOIN r ON sd.transaction_id = r.transaction_id AND r.rn = 1
"""


def uprn_reuse(spark: SparkSession, root: str) -> DataFrame:
    """Fill missing property reference numbers from the building's most recently
    lodged certificate that has one."""
    certs = read_table(spark, root, "energy_certificates").select(
        "lmk_key", "building_reference_number", "uprn", "lodgement_datetime")
    known = matching.latest_by(certs.where(F.col("uprn").isNotNull()), "building_reference_number",
                               ["lodgement_datetime", "lmk_key"], ["uprn"]).select(
        "building_reference_number", F.col("uprn").alias("_other"))
    joined = certs.join(known, "building_reference_number", "left")
    return joined.select(
        "lmk_key", "building_reference_number",
        F.coalesce("uprn", "_other").alias("uprn_filled"),
        (F.col("uprn").isNull() & F.col("_other").isNotNull()).alias("filled_from_other"))


UPRN_REUSE_SQL = """
WITH k AS (SELECT building_reference_number, uprn,
                  row_number() OVER (PARTITION BY building_reference_number
                                     ORDER BY lodgement_datetime DESC, lmk_key DESC) AS rn
           FROM energy_certificates WHERE uprn IS NOT NULL)
SELECT c.lmk_key, c.building_reference_number, coalesce(c.uprn, k.uprn) AS uprn_filled,
       c.uprn IS NULL AND k.uprn IS NOT NULL AS filled_from_other
FROM energy_certificates c LEFT JOIN k ON c.building_reference_number = k.building_reference_number AND k.rn = 1
"""


def latest_certificate_per_property(spark: SparkSession, root: str) -> DataFrame:
    """Each building's most recent certificate, with how many it has."""
    certs = read_table(spark, root, "energy_certificates")
    best = matching.latest_by(certs, "building_reference_number", ["lodgement_datetime", "lmk_key"],
                              ["lmk_key", "inspection_date", "current_energy_rating", "current_energy_efficiency"])
    return best.withColumnRenamed("_n", "certificates")


LATEST_CERTIFICATE_PER_PROPERTY_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY building_reference_number
                                        ORDER BY lodgement_datetime DESC, lmk_key DESC) AS rn,
                  count(*) OVER (PARTITION BY building_reference_number) AS certificates
           FROM energy_certificates)
SELECT building_reference_number, lmk_key, inspection_date, current_energy_rating, current_energy_efficiency,
       certificates FROM r WHERE rn = 1
"""


def certificate_match_summary(spark: SparkSession, root: str, threshold: float = FUZZY_THRESHOLD) -> DataFrame:
    """Per postcode district (outward code of the canonical postcode), how many
    certificates match a sale exactly, only fuzzily, or not at all, and their shares.

    Shows where address cleaning fails.  A certificate counts once, under the
    smallest district among its rows; certificates without a postcode form the
    null district.
    """
    certs, sales = _keys(spark, root)
    exact = matching.exact_pairs(certs, sales)
    c, s = matching.fuzzy_inputs(certs, sales, exact)
    fuzzy = matching.fuzzy_pairs(c, s, threshold)
    per_cert = certs.groupBy(F.col("id").alias("lmk_key")).agg(
        F.min(F.substring_index("postcode", " ", 1)).alias("district"))
    status = (per_cert
              .join(exact.select("lmk_key").distinct().withColumn("_exact", F.lit(True)), "lmk_key", "left")
              .join(fuzzy.select("lmk_key").distinct().withColumn("_fuzzy", F.lit(True)), "lmk_key", "left"))
    n = F.count(F.lit(1))
    exact_n = F.count_if(F.col("_exact").isNotNull())
    fuzzy_n = F.count_if(F.col("_exact").isNull() & F.col("_fuzzy").isNotNull())
    summary = status.groupBy("district").agg(
        n.alias("certificates"), exact_n.alias("exact"), fuzzy_n.alias("fuzzy"))
    return summary.select(
        "district", "certificates", "exact", "fuzzy",
        (F.col("certificates") - F.col("exact") - F.col("fuzzy")).alias("unmatched"),
        (F.col("exact") / F.col("certificates")).alias("exact_share"),
        (F.col("fuzzy") / F.col("certificates")).alias("fuzzy_share"),
        ((F.col("certificates") - F.col("exact") - F.col("fuzzy")) / F.col("certificates")).alias("unmatched_share"))


CERTIFICATE_MATCH_SUMMARY_SQL = f"""
WITH {_FUZZY_CTE},
pc AS (SELECT id AS lmk_key, min(split_part(postcode, ' ', 1)) AS district FROM ck GROUP BY id),
st AS (SELECT pc.district,
              pc.lmk_key IN (SELECT lmk_key FROM ex) AS is_exact,
              pc.lmk_key IN (SELECT lmk_key FROM k WHERE rn = 1) AS is_fuzzy FROM pc),
g AS (SELECT district, count(*) AS certificates, count(*) FILTER (WHERE is_exact) AS exact,
             count(*) FILTER (WHERE NOT is_exact AND is_fuzzy) AS fuzzy FROM st GROUP BY district)
SELECT district, certificates, exact, fuzzy, certificates - exact - fuzzy AS unmatched,
       exact / certificates AS exact_share, fuzzy / certificates AS fuzzy_share,
       (certificates - exact - fuzzy) / certificates AS unmatched_share
FROM g
"""


def sale_rating_mix(spark: SparkSession, root: str) -> DataFrame:
    """Energy-rating mix of sold properties per year of sale, through the latest
    exactly matching certificate inspected on or before each sale.

    ``has_certificate`` is false for sales with no such certificate (their
    rating is null); ``share`` is the fraction of the year's distinct sales.
    """
    at_sale = _certificate_at_sale(spark, root)
    counts = at_sale.groupBy(
        F.year("_day").alias("year"), F.col("lmk_key").isNotNull().alias("has_certificate"),
        F.col("current_energy_rating").alias("rating")).agg(F.count(F.lit(1)).alias("sales"))
    year_total = F.sum("sales").over(Window.partitionBy("year"))
    return counts.withColumn("share", F.col("sales") / year_total)


SALE_RATING_MIX_SQL = f"""
WITH {_AT_SALE_CTE},
m AS (SELECT year(sd.d) AS year, r.lmk_key IS NOT NULL AS has_certificate, r.current_energy_rating AS rating,
             count(*) AS sales
      FROM sd LEFT JOIN r ON sd.transaction_id = r.transaction_id AND r.rn = 1 GROUP BY ALL)
SELECT year, has_certificate, rating, sales, sales / sum(sales) OVER (PARTITION BY year) AS share FROM m
"""


def sale_property_reference(spark: SparkSession, root: str, threshold: float = FUZZY_THRESHOLD) -> DataFrame:
    """Each distinct sale with the property reference number (uprn) of its most
    confident certificate match, so sales can be linked across addresses.

    Exact matches score 1, fuzzy matches their similarity.  Among the matched
    certificates with a uprn (their own, or one filled from the same building)
    an exact match wins, then the highest score, the latest lodgement and the
    larger ``lmk_key``.  A fuzzy match counts for every sale at its address.
    Sales without such a match keep null columns.  Certificates are first reduced to the best
    of each address, so that every sale is shuffled once, to its address.
    """
    certs, sales = _delivered_keys(spark, root)
    c, s = matching.fuzzy_inputs(certs, sales, matching.exactly_matched(certs, sales))
    pairs = matching.fuzzy_pairs(c, s, threshold).select("lmk_key", "score", "postcode", "key")
    refs = (uprn_reuse(spark, root).where("uprn_filled IS NOT NULL").select("lmk_key", "uprn_filled")
            .join(read_table(spark, root, "energy_certificates").select(
                "lmk_key", "lodgement_datetime", canonical_postcode("postcode").alias("postcode"),
                address_key("address1", "address2").alias("address_key")), "lmk_key"))
    rank = F.max(F.struct("score", "lodgement_datetime", "lmk_key", "uprn_filled"))
    fuzzy = (pairs.join(refs.select("lmk_key", "lodgement_datetime", "uprn_filled"), "lmk_key")
             .groupBy("postcode", "key").agg(rank.alias("best")).withColumn("address_key", F.lit(None).cast("string")))
    exact = (refs.where("postcode IS NOT NULL").withColumn("score", F.lit(1.0)).groupBy("postcode", "address_key").agg(rank.alias("best"))
             .withColumn("key", expand_abbreviations("address_key")))
    # an expanded address has few written forms, each with its exact match
    found = fuzzy.unionByName(exact).groupBy("postcode", "key").agg(F.collect_list(F.struct("address_key", "best")).alias("found"))
    at = (sales.select(F.col("id").alias("transaction_id"), "postcode", "address_key", expand_abbreviations("address_key").alias("key"))
          .join(found, ["postcode", "key"], "left"))
    own = F.get(F.filter("found", lambda x: x["address_key"] == F.col("address_key")), F.lit(0))["best"]
    near = F.get(F.filter("found", lambda x: x["address_key"].isNull()), F.lit(0))["best"]
    match = F.when(own.isNotNull(), "exact").when(near.isNotNull(), "fuzzy")
    # copies of a sale have one address, so they are already together
    return (at.select("postcode", "key", "transaction_id", F.coalesce(own, near).alias("_b"), match.alias("match"))
            .dropDuplicates(["postcode", "key", "transaction_id"])
            .select("transaction_id", "_b.lmk_key", F.col("_b.uprn_filled").alias("uprn"), "_b.score", "match"))


SALE_PROPERTY_REFERENCE_SQL = f"""
WITH {_FUZZY_CTE},
ref AS ({UPRN_REUSE_SQL}),
mt AS (SELECT lmk_key, transaction_id, 1.0::DOUBLE AS score, 'exact' AS match FROM ex
       UNION ALL SELECT k.lmk_key, o.transaction_id, k.score, 'fuzzy' FROM k
       JOIN s2 ON k.transaction_id = s2.transaction_id
       JOIN s2 o ON o.postcode = s2.postcode AND o.b = s2.b WHERE k.rn = 1),
cand AS (SELECT mt.*, ref.uprn_filled, c.lodgement_datetime FROM mt
         JOIN ref USING (lmk_key) JOIN energy_certificates c USING (lmk_key) WHERE ref.uprn_filled IS NOT NULL),
b AS (SELECT *, row_number() OVER (PARTITION BY transaction_id
                                   ORDER BY match = 'exact' DESC, score DESC, lodgement_datetime DESC NULLS LAST,
                                   lmk_key DESC) AS rn
      FROM cand)
SELECT sk.id AS transaction_id, b.lmk_key, b.uprn_filled AS uprn, b.score, b.match
FROM sk LEFT JOIN b ON sk.id = b.transaction_id AND b.rn = 1
"""


def sale_postcode_repair(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct sale with a postcode that the directory knows, and how it was found.

    ``as_written``, ``reformatted`` (its canonical form), ``same_address`` (the
    only known postcode on records of that address and district) or ``none``.
    """
    known = read_table(spark, root, "postcode_directory").select(F.col("pcds").alias("found")).distinct()
    # null if unknown: such records are no evidence for each other
    district = F.regexp_replace(F.upper("district"), r"^\s+|\s+$", "")
    sales = matching.distinct_sales(read_table(spark, root, "price_paid").select(
        "transaction_id", "postcode", "saon", "paon", "street", "district"))
    sales = sales.select("transaction_id", "postcode", F.col("street").rlike(r"\S").alias("has_street"),
                         address_key("saon", "paon", "street").alias("address"), district.alias("district"))
    certs = read_table(spark, root, "energy_certificates").withColumnRenamed("local_authority_label", "district")

    # texts repeat across sales, so each distinct one is looked up once
    texts = sales.select("postcode").where("postcode IS NOT NULL").distinct()
    forms = texts.select("postcode", F.posexplode(F.array("postcode", canonical_postcode("postcode"))).alias("form", "found"))
    own = lookups.attach(forms, known, "found", "inner").groupBy("postcode").agg(
        F.min(F.struct("form", "found")).alias("own"))
    sales = lookups.attach(sales, own, "postcode")

    evidence = (sales.select("address", "district", canonical_postcode("postcode").alias("found"))
                .union(certs.select(address_key("address1", "address2"), district, canonical_postcode("postcode"))).distinct())
    shared = (lookups.attach(evidence, known, "found", "inner").groupBy("address", "district")
              .agg(F.min("found").alias("shared"), F.max("found").alias("last")).where("shared = last").drop("last"))
    lost = sales.where("own IS NULL AND has_street").join(shared, ["address", "district"]).select("transaction_id", "shared")
    method = (F.when(F.col("own.form") == 0, "as_written").when(F.col("own.form") == 1, "reformatted")
              .when(F.col("shared").isNotNull(), "same_address").otherwise("none"))
    return sales.join(lost, "transaction_id", "left").select(
        "transaction_id", "postcode", F.coalesce("own.found", "shared").alias("repaired_postcode"), method.alias("method"))


SALE_POSTCODE_REPAIR_SQL = f"""
WITH s AS (SELECT DISTINCT transaction_id, postcode, {_CANON.format(c='postcode')} AS canon, street,
                  {_NORM.format(c="concat_ws(' ', saon, paon, street)")} AS address, upper(trim(district)) AS district
           FROM price_paid),
e AS (SELECT address, district, canon FROM s
      UNION SELECT {_NORM.format(c="concat_ws(' ', address1, address2)")}, upper(trim(local_authority_label)),
                   {_CANON.format(c='postcode')} FROM energy_certificates),
one AS (SELECT address, district, min(canon) AS shared FROM e WHERE canon IN (SELECT pcds FROM postcode_directory)
        GROUP BY ALL HAVING count(DISTINCT canon) = 1),
m AS (SELECT s.*, CASE WHEN postcode IN (SELECT pcds FROM postcode_directory) THEN 'as_written'
                       WHEN canon IN (SELECT pcds FROM postcode_directory) THEN 'reformatted'
                       WHEN trim(street) <> '' AND shared IS NOT NULL THEN 'same_address' ELSE 'none' END AS method, shared
      FROM s LEFT JOIN one USING (address, district))
SELECT transaction_id, postcode, CASE method WHEN 'as_written' THEN postcode WHEN 'reformatted' THEN canon
                                             WHEN 'same_address' THEN shared END AS repaired_postcode, method
FROM m
"""


def _compared_fields(records: DataFrame, record_id: str, locality: str, *lines: str) -> DataFrame:
    """The record's id and canonical postcode with the parts of its address that are compared."""
    words = F.split(expand_abbreviations(address_key(*lines)), " ")
    numbers = F.filter(words, lambda word: word.rlike("[0-9]"))
    n_words = F.size(words)
    # the number, or the house's name: all but the street's last two words
    house = F.when(F.size(numbers) > 0, numbers).otherwise(F.slice(words, 1, F.greatest(n_words - 2, F.lit(0))))
    return records.select(
        record_id, canonical_postcode("postcode").alias("postcode"), F.array_join(house, " ").alias("house"),
        F.array_join(F.slice(words, F.greatest(n_words - 1, F.lit(1)), 2), " ").alias("street"),
        F.trim(F.upper(F.coalesce(locality, F.lit("")))).alias("locality")).where("postcode IS NOT NULL")


def certificate_match_confidence(spark: SparkSession, root: str) -> DataFrame:
    """Each certificate's most probable sale at its postcode, with a probability learned from all pairs.

    Certificates whose best sale is less probable than one half have no row.
    """
    certs = _compared_fields(read_table(spark, root, "energy_certificates"), "lmk_key", "address3", "address1", "address2")
    sales = _compared_fields(matching.distinct_sales(
        read_table(spark, root, "price_paid").select("transaction_id", "postcode", "saon", "paon", "street", "locality")),
        "transaction_id", "locality", "saon", "paon", "street")
    chances = match_model.match_chances(match_model.pattern_counts(certs, sales, ["house", "street", "locality"], "postcode"))
    return match_model.best_partners(certs, sales, chances, "postcode", "lmk_key", "transaction_id")

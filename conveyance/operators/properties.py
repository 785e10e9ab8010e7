"""Which certificates and sales belong to the same property.

Certificates share a property through a building or property reference number,
and any two records through an equal postcode and address.  References and
addresses are the nodes of a graph and only certificates connect them, so the
graph has one node per distinct value and a much-repeated address adds nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from conveyance.functions.addresses import address_key, expand_abbreviations
from conveyance.functions.postcodes import canonical_postcode
from conveyance.operators.components import connected_components


def _address_node(postcode: str, *lines: str) -> Column:
    canon, key = canonical_postcode(postcode), expand_abbreviations(address_key(*lines))
    return F.when((canon != "") & (key != ""), F.concat(F.lit("a"), canon, F.lit("|"), key))


def with_property(certs: DataFrame, sales: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both tables with a column ``property``, equal for all records of one property.

    ``sales`` has one row per transaction id.  A record without a reference or
    an address is a property of its own.
    """
    address = _address_node("postcode", "address1", "address2")
    uprn = F.concat(F.lit("u"), F.col("uprn"))
    certs = certs.withColumn("_node", F.coalesce(F.concat(F.lit("b"), F.col("building_reference_number")), uprn, address,
                                                 F.concat(F.lit("c"), F.col("lmk_key"))))
    sales = sales.withColumn("_node", F.coalesce(_address_node("postcode", "saon", "paon", "street"),
                                                 F.concat(F.lit("s"), F.col("transaction_id"))))
    edges = certs.select(F.col("_node").alias("a"), F.explode(F.array(uprn, address)).alias("b")).where("b IS NOT NULL")
    labels = connected_components(edges).withColumnRenamed("node", "_node")

    def labelled(records: DataFrame) -> DataFrame:
        found = records.join(labels, "_node", "left")
        return found.withColumn("property", F.coalesce("label", "_node")).drop("label", "_node")

    return labelled(certs), labelled(sales)

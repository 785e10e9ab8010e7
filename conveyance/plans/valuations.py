"""Valuing recent sales from property, certificate and neighbourhood details known before them."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conveyance.plans.neighbourhood import with_comparables
from conveyance.plans.properties import sales_with_certificates
from conveyance.session import cut_lineage

#: Sales this many days before the latest one, or fewer, are valued; older ones are learned from.
SCORED_DAYS = 365
#: Shares of residuals below the range and below its upper end.
RANGE = (0.1, 0.9)
CERTIFICATE_FIELDS = ["built_form", "floor_area", "number_habitable_rooms", "current_energy_efficiency"]
FACTORS = ["area", "property_type", "region", "built_form", "new_build"]
NUMBERS = ["log_floor_area", "log_rooms", "current_energy_efficiency", "log_nearby"]


def valuation_features(spark: SparkSession, root: str) -> DataFrame:
    """Every priced sale with its age in days and the details that the model uses; unknown numbers are 0 and flagged."""
    # stored once, as the sales are read for their own features, as others' neighbours and for the latest day
    placed = cut_lineage(sales_with_certificates(spark, root, CERTIFICATE_FIELDS).select(
        "transaction_id", "log_price", "area", "region", "new_build", *CERTIFICATE_FIELDS, F.col("property_type").alias("kind"),
        F.col("easting").alias("x"), F.col("northing").alias("y"), F.unix_date("day").alias("day"), F.col("price").alias("value")))
    latest = placed.agg(F.max("day").alias("latest"))  # one row
    sales = (with_comparables(placed).where("log_price IS NOT NULL").withColumnRenamed("kind", "property_type")
             .join(F.broadcast(latest), F.lit(True)))
    numbers = dict(zip(NUMBERS, [F.log("floor_area"), F.log(F.greatest("number_habitable_rooms", F.lit(1))),
                                 F.col("current_energy_efficiency").cast("double"), F.log("mean_price")], strict=True))
    return sales.select(
        "transaction_id", "log_price", (F.col("latest") - F.col("day")).alias("age"),
        *[F.coalesce(F.col(name).cast("string"), F.lit("unknown")).alias(name) for name in FACTORS],
        *[F.coalesce(value, F.lit(0.0)).alias(name) for name, value in numbers.items()],
        *[value.isNull().cast("double").alias(f"no_{name}") for name, value in numbers.items()])


def valuation_model(training: DataFrame) -> PipelineModel:
    """Least squares of log price; kinds that the training sales don't have count as none of the known ones."""
    indexed, encoded = [f"{name}_ix" for name in FACTORS], [f"{name}_v" for name in FACTORS]
    return Pipeline(stages=[
        StringIndexer(inputCols=FACTORS, outputCols=indexed, handleInvalid="keep", stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(inputCols=["age", *encoded, *NUMBERS, *[f"no_{name}" for name in NUMBERS]], outputCol="features"),
        # a trace of regularisation settles columns that depend on each other
        LinearRegression(featuresCol="features", labelCol="log_price", predictionCol="estimate", solver="normal", regParam=1e-6),
    ]).fit(training)


def _valued(spark: SparkSession, root: str) -> tuple[DataFrame, PipelineModel | None]:
    sales = cut_lineage(valuation_features(spark, root))
    training, recent = sales.where(F.col("age") >= SCORED_DAYS), sales.where(F.col("age") < SCORED_DAYS)
    if training.isEmpty():
        return spark.createDataFrame([], "transaction_id string, log_price double, estimate double, low double, high double"), None
    model = valuation_model(training)
    off = F.percentile_approx(F.col("log_price") - F.col("estimate"), list(RANGE), 10_000)
    below, above = model.transform(training).agg(off).first()[0]
    return model.transform(recent).select(
        "transaction_id", "log_price", "estimate", (F.col("estimate") + min(below, 0.0)).alias("low"),
        (F.col("estimate") + max(above, 0.0)).alias("high")), model


def price_valuations(spark: SparkSession, root: str) -> DataFrame:
    """The latest year's sales with an estimated log price and a range that should hold four in five.

    The model learns only from sales older than these, and a sale's neighbourhood only from earlier days.  Without
    older sales the result is empty.
    """
    return _valued(spark, root)[0]


def run_price_valuations(spark: SparkSession, root: str, out: str, model_path: str) -> float | None:
    """Write the valuations, save the fitted model, and return the R^2 of the estimates (None without varying prices)."""
    valued, model = _valued(spark, root)
    valued.write.mode("overwrite").parquet(out)
    if model is None:
        return None
    model.write().overwrite().save(model_path)
    found = spark.read.parquet(out).agg(F.sum((F.col("log_price") - F.col("estimate")) ** 2), F.var_pop("log_price") * F.count("*")).first()
    return 1 - found[0] / found[1] if found[1] else None

"""Modelling preparation, a least-squares price model, and how well such models predict."""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conveyance.functions.postcodes import canonical_postcode, matches_pattern, postcode_area
from conveyance.operators.information import field_information, level_of, level_starts
from conveyance.operators.least_squares import cross_products, grouped_sums, level_columns, solve
from conveyance.operators.register import dedupe
from conveyance.plans.properties import sale_feature_table
from conveyance.session import cut_lineage
from conveyance.sources.tables import read_table


def log_price_scaled(spark: SparkSession, root: str) -> DataFrame:
    """Natural log of each distinct sale's price, standardised to mean 0 and sd 1."""
    sales = dedupe(read_table(spark, root, "price_paid").select("transaction_id", "price"))
    logged = sales.where(F.col("price").isNotNull()).select("transaction_id", F.log("price").alias("log_price"))
    stats = logged.agg(F.avg("log_price").alias("m"), F.stddev_pop("log_price").alias("s")).first()
    m, s = stats["m"], stats["s"]
    z = F.when(F.lit(s) > 0, (F.col("log_price") - F.lit(m)) / F.lit(s)) if s is not None else F.lit(None)
    return logged.select("transaction_id", "log_price", z.cast("double").alias("z"))


LOG_PRICE_SCALED_SQL = """
WITH d AS (SELECT DISTINCT transaction_id, price FROM price_paid WHERE price IS NOT NULL),
l AS (SELECT transaction_id, ln(price) AS log_price FROM d),
s AS (SELECT avg(log_price) AS m, stddev_pop(log_price) AS sd FROM l)
SELECT transaction_id, log_price, CASE WHEN s.sd > 0 THEN (log_price - s.m) / s.sd END AS z FROM l, s
"""


def regression_frame(spark: SparkSession, root: str) -> DataFrame:
    """Distinct priced sales with a valid canonical postcode: price, year, area, type."""
    sales = dedupe(read_table(spark, root, "price_paid").select(
        "transaction_id", "price", "date_of_transfer", "postcode", "property_type"))
    canon = canonical_postcode("postcode")
    return (sales.where(F.col("price").isNotNull() & matches_pattern(canon))
            .select(F.col("price").cast("double").alias("price"),
                    F.year("date_of_transfer").cast("double").alias("year"),
                    postcode_area(canon).alias("area"), "property_type"))


def price_model(frame: DataFrame):
    """Ordinary least squares of price on year plus one indicator per postcode area
    and per property type, the first level of each (byte order) left out.

    Indicators are indexed in descending order so that dropping the last index
    drops the alphabetically first level.  The normal-equation solver sums the
    Gram matrix across executors in one pass.
    """
    stages = [
        StringIndexer(inputCol="area", outputCol="area_ix", stringOrderType="alphabetDesc"),
        StringIndexer(inputCol="property_type", outputCol="type_ix", stringOrderType="alphabetDesc"),
        OneHotEncoder(inputCols=["area_ix", "type_ix"], outputCols=["area_v", "type_v"], dropLast=True),
        VectorAssembler(inputCols=["year", "area_v", "type_v"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="price", solver="normal", regParam=0.0,
                         fitIntercept=True),
    ]
    return Pipeline(stages=stages).fit(frame)


def price_regression(spark: SparkSession, root: str) -> DataFrame:
    """Rows used, number of terms and in-sample R^2 of the least-squares price model."""
    frame = regression_frame(spark, root)
    model = price_model(frame)
    lr = model.stages[-1]
    n_terms = 1 + lr.numFeatures
    summary = lr.summary
    return spark.createDataFrame([(int(summary.numInstances), int(n_terms),
                                   float(summary.r2))], "n_rows bigint, n_terms int, r2 double")


def save_price_model(spark: SparkSession, root: str, path: str) -> None:
    """Fit the price model and save it (overwriting an earlier save)."""
    price_model(regression_frame(spark, root)).write().overwrite().save(path)


def price_model_backtest(spark: SparkSession, root: str) -> DataFrame:
    """For each year after the first, how well a model of log price fitted to all earlier years predicts it.

    A row is scored only where the earlier years determine its prediction, so
    areas and types not seen before stay out.
    """
    rows = regression_frame(spark, root).where("price >= 1").select(
        F.col("year").cast("int").alias("year"), "area", "property_type", F.col("year").alias("year_no"),
        F.log("price").alias("log_price"))
    first = rows.agg(F.min("year_no")).first()[0]
    cells = grouped_sums(rows.withColumn("year_no", F.col("year_no") - F.lit(first)), ["year", "area", "property_type"],
                         ["year_no", "log_price"])
    columns, width = level_columns(cells, ["area", "property_type"], 3)
    gram, train_rows, out = np.zeros((width, width)), 0, []
    terms = np.delete(np.arange(width), 1)  # all but the target
    for year in sorted(cells["year"].unique()):
        now = (cells["year"] == year).to_numpy()
        part = cells[now]
        if train_rows:
            solution, free = solve(gram[np.ix_(terms, terms)], gram[terms, 1])
            design = np.zeros((len(part), width))
            design[:, 0], design[:, 2] = year - first, 1
            np.put_along_axis(design, columns[now], 1, axis=1)
            design = design[:, terms]
            known = np.all(np.abs(design @ free) < 1e-6 * np.linalg.norm(free, axis=0), axis=1)
            n, total, squares = (part[name].to_numpy(float)[known] for name in ("n", "s1", "p1_1"))
            guess, scored = design[known] @ solution, int(n.sum())
            errors = float((squares - 2 * guess * total + n * guess ** 2).sum())
            varied = scored and part["lowest"][known].min() < part["highest"][known].max()
            spread = float(squares.sum() - total.sum() ** 2 / scored) if varied else 0.0
            out.append((int(year), train_rows, scored, int(part["n"].sum()) - scored,
                        1 - errors / spread if varied else None,
                        float((n * guess - total).sum() / scored) if scored else None))
        gram += cross_products(part, columns[now], 2, width)
        train_rows += int(part["n"].sum())
    return spark.createDataFrame(out, "year int, train_rows bigint, scored_rows bigint, unscored_rows bigint, r2 double, "
                                      "bias double")


def price_model_gains(spark: SparkSession, root: str) -> DataFrame:
    """Share of log-price variance explained by the plain model, by yearly levels, and by certificate details too."""
    rows = sale_feature_table(spark, root).dropna(subset=["log_price", "area", "floor_area", "number_habitable_rooms"])
    numbers = ["year_no", "log_area", "number_habitable_rooms", "current_energy_efficiency", "log_price"]
    factors = ["area", "property_type", "year", "built_form"]
    cells = grouped_sums(
        rows.select("area", "property_type", "year", F.coalesce("built_form", F.lit("")).alias("built_form"),
                    (F.col("year") - 2000.0).alias("year_no"), F.log("floor_area").alias("log_area"),
                    *[F.col(name).cast("double").alias(name) for name in (*numbers[2:4], "log_price")]), factors, numbers)
    n_rows = int(cells["n"].sum())
    columns, width = level_columns(cells, factors, len(numbers) + 1)
    gram = cross_products(cells, columns, len(numbers), width)
    places, years, forms = (sorted({*columns[:, at].ravel().tolist()}) for at in ([0, 1], [2], [3]))
    target, intercept = len(numbers) - 1, len(numbers)
    models = {"plain": [0, intercept, *places], "yearly": [intercept, *places, *years],
              "property": [1, 2, 3, intercept, *places, *years, *forms]}
    out = []
    for name, terms in models.items():
        r2 = None
        if n_rows and cells["lowest"].min() < cells["highest"].max():
            solution, _ = solve(gram[np.ix_(terms, terms)], gram[terms, target])
            residual = gram[target, target] - solution @ gram[terms, target]
            r2 = float(1 - residual / (gram[target, target] - gram[intercept, target] ** 2 / n_rows))
        out.append((name, n_rows, r2))
    return spark.createDataFrame(out, "model string, n_rows bigint, r2 double")


#: Certificate and sale fields compared with price: those that are cut into tenths, and those that are taken as they are.
MEASURES = ["current_energy_efficiency", "floor_area", "number_habitable_rooms", "construction_from_year"]
KINDS = ["area", "property_type", "current_energy_rating", "potential_energy_rating", "built_form", "main_fuel"]


def price_field_information(spark: SparkSession, root: str) -> DataFrame:
    """How many bits each field, and each pair of fields, tells about a sale's price within its year.

    ``chance_bits`` is what fields without any bearing on price would show, so only the excess counts.
    """
    sales = cut_lineage(sale_feature_table(spark, root).where("log_price IS NOT NULL AND lmk_key IS NOT NULL")
                        .select("year", "log_price", *MEASURES, *KINDS))
    measured = F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).cast("double").alias("value")) for f in MEASURES]))
    # ten values a field at most
    starts = {row.field: row.starts for row in level_starts(sales.select(measured.alias("m")).select("m.*"), ["field"], "value").collect()}
    levels = sales.join(F.broadcast(level_starts(sales, ["year"], "log_price")), "year").select(
        level_of(F.col("log_price"), F.col("starts")).alias("price_level"), *KINDS,
        *[level_of(F.col(f).cast("double"), F.array(*map(F.lit, starts.get(f, [0.0])))).alias(f) for f in MEASURES])
    return field_information(levels, "price_level", [*MEASURES, *KINDS])

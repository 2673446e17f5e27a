"""Sale-price prediction: a five-regressor stack on log prices.

Features: numeric columns log1p-transformed where the train skew exceeds 0.75,
text columns one-hot encoded with levels fitted on training rows (unseen and
missing levels get their own slot), remaining numeric nulls filled with train
means.  Bases: gradient-boosted trees, extremely randomised trees (a forest
without bootstrap on feature subsets), a random forest, ridge and lasso; a
linear meta-model combines their out-of-fold predictions.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.operators.columns import numeric_columns, string_columns
from tabforge.operators.ensemble import stack_regressors
from tabforge.operators.profile import sample_skewness
from tabforge.operators.regressors import ExtraTrees
from tabforge.plans.houses import KEY, SKEW_THRESHOLD, TARGET, houses
from tabforge.session import scratch_path

OUTLIERS_DROPPED = 2


def price_features(h: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(train, test) with key, label (log1p price, train only) and a features vector."""
    train = h.where(F.col(TARGET).isNotNull())
    drop = train.orderBy(F.col("grlivarea").desc(), F.col(KEY).asc()).limit(OUTLIERS_DROPPED).select(KEY)
    train = train.join(drop, KEY, "left_anti")
    nums = numeric_columns(h, exclude=(KEY, TARGET))
    texts = string_columns(h, exclude=("split",))
    skew = {r["column"]: r["skew"] for r in sample_skewness(train, nums).collect()}
    logged = {c: F.log1p(F.col(c).cast("double")) if (skew.get(c) or 0) > SKEW_THRESHOLD else F.col(c).cast("double")
              for c in nums}
    def prep(df):
        return df.select(KEY, F.log1p(TARGET).alias("label"), *[e.alias(c) for c, e in logged.items()], *texts)
    tr, te = prep(train), prep(h.where(F.col(TARGET).isNull()))
    means = tr.agg(*[F.avg(c).alias(c) for c in nums]).first().asDict()
    fill = {c: (means[c] if means[c] is not None else 0.0) for c in nums}
    tr, te = tr.fillna(fill), te.fillna(fill)
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in texts]
    ohe = OneHotEncoder(inputCols=[f"{c}_i" for c in texts], outputCols=[f"{c}_v" for c in texts], dropLast=False,
                        handleInvalid="keep")
    asm = VectorAssembler(inputCols=nums + [f"{c}_v" for c in texts], outputCol="features")
    model = Pipeline(stages=[*idx, ohe, asm]).fit(tr.fillna("__missing__", subset=texts))
    def encode(df):
        return model.transform(df.fillna("__missing__", subset=texts)).select(KEY, "label", "features")
    return encode(tr), encode(te)


def base_regressors(rows: int) -> dict:
    """Base learners by name.

    The ridge penalty of 10 applies to the sum of squares over ``rows`` training
    rows; MLlib minimises half the mean, so it is divided by the rows a fold fits.
    """
    return {
        "gbt": GBTRegressor(maxIter=20, maxDepth=4, stepSize=0.1, seed=7),
        "extra_trees": ExtraTrees(),
        "random_forest": RandomForestRegressor(numTrees=20, maxDepth=8, seed=7),
        "ridge": LinearRegression(regParam=10.0 / max(rows, 1), elasticNetParam=0.0, standardization=False),
        "lasso": LinearRegression(regParam=0.005, elasticNetParam=1.0, standardization=False),
    }


def price_stack(h: DataFrame, out_dir: str | None = None, k: int = 5) -> DataFrame:
    train, test = price_features(h)
    final, oof, report = stack_regressors(train, test, KEY, base_regressors(train.count() * (k - 1) // k), k)
    out = final.select(KEY, F.expm1("pred").alias(TARGET))
    if out_dir:
        out.write.parquet(f"{out_dir}/predictions")
        report.write.parquet(f"{out_dir}/fold_rmse")
    return out


def house_price_stack(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_stack(houses(spark, tables_dir), scratch_path(spark, "house_price_stack"))

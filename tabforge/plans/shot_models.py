"""Shot success probabilities.

Features: made-shot rates per level of seven shot attributes (fitted on
labelled rows only), clock and angle features, date parts of the game date,
period and collapsed action-type indicators and equal-width distance bins.
They are standardised and reduced by principal components to 95% of the
variance (one PCA fit, then sliced), and a logistic model gives the probability.

Joins on the shot's key are shuffled (``merge`` hint): a few compressed columns
of many shots look small enough to broadcast, but fill the driver once read.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import PCA, VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.operators.encode import collapse_rare, equal_width_bands, target_rates
from tabforge.operators.metrics import clipped_log
from tabforge.operators.models import with_features
from tabforge.operators.scale import apply_standard, standard_scaler
from tabforge.operators.validation import fold_of, holdout_flag
from tabforge.plans.shots import KEY, LABEL, RATE_COLUMNS, TOP_ACTIONS, clock_geometry, shots
from tabforge.session import cut_lineage, scratch_path

VARIANCE_KEPT = 0.95
DISTANCE_BINS = 10


def shot_features(s: DataFrame, fit_rows: DataFrame) -> tuple[DataFrame, list[str]]:
    """All shots with their feature columns; rates come from labelled ``fit_rows``."""
    rates = target_rates(fit_rows, RATE_COLUMNS, LABEL)
    d = s.select(KEY, LABEL, "period", "shot_distance", "game_date", "playoffs", *RATE_COLUMNS)
    rate_cols = []
    for c in RATE_COLUMNS:
        r = rates.where(F.col("column") == c).select(F.col("level").alias(c), F.col("rate").alias(f"rate_{c}"))
        d = d.join(r, c, "left")
        rate_cols.append(f"rate_{c}")
    d = d.join(clock_geometry(s).hint("merge"), KEY)
    actions = collapse_rare(s.select(KEY, "action_type"), "action_type", TOP_ACTIONS, "others", "grp").select(KEY, "grp")
    d = d.join(actions.hint("merge"), KEY)
    groups = sorted(r[0] for r in actions.select("grp").distinct().collect())
    periods = sorted(r[0] for r in s.select("period").distinct().collect())
    ind = {f"act_{k}": (F.col("grp") == g).cast("int") for k, g in enumerate(groups)}
    ind.update({f"per_{p}": (F.col("period") == p).cast("int") for p in periods})
    d = d.withColumns(ind).withColumn("dist_bin", equal_width_bands(s, "shot_distance", DISTANCE_BINS))
    d = d.withColumns({"g_year": F.year("game_date"), "g_month": F.month("game_date"), "g_wday": F.weekday("game_date")})
    cols = rate_cols + ["time_remain", "time_start", "game_time", "last_seconds", "overtime", "angle", "shot_distance",
                        "dist_bin", "playoffs", "g_year", "g_month", "g_wday"] + list(ind)
    return d.fillna(0.0, subset=cols), cols


def fit_predict(s: DataFrame, fit_rows: DataFrame, apply_rows: DataFrame) -> DataFrame:
    """Fit on labelled ``fit_rows``; return key, probability of a make for ``apply_rows``."""
    feats, cols = shot_features(s, fit_rows)
    fit_d = feats.join(fit_rows.select(KEY).hint("merge"), KEY)
    scaler = standard_scaler(fit_d, cols)
    scaled = feats.select(KEY, LABEL, *apply_standard(cols, scaler))
    vec = with_features(scaled, cols, "raw")
    fit_v = vec.join(fit_rows.select(KEY).hint("merge"), KEY).withColumn("label", F.col(LABEL).cast("double")).persist()
    pca = PCA(k=len(cols), inputCol="raw", outputCol="pcs").fit(fit_v)
    cum, keep = 0.0, len(cols)
    for i, v in enumerate(pca.explainedVariance.toArray()):
        cum += v
        if cum >= VARIANCE_KEPT:
            keep = i + 1
            break
    slicer = VectorSlicer(inputCol="pcs", outputCol="features", indices=list(range(keep)))
    def reduce(df):
        return slicer.transform(pca.transform(df))
    lr = LogisticRegression(maxIter=50, regParam=0.001).fit(reduce(fit_v))
    fit_v.unpersist()
    out = lr.transform(reduce(vec.join(apply_rows.select(KEY).hint("merge"), KEY)))
    return out.select(KEY, vector_to_array("probability")[1].alias(LABEL))


def success_probabilities(s: DataFrame, out_dir: str | None = None) -> DataFrame:
    labelled = s.where(F.col(LABEL).isNotNull())
    if out_dir:
        hold = holdout_flag(KEY, 0.2)
        fit_rows, held = labelled.where(~hold), labelled.where(hold)
        pred = fit_predict(s, fit_rows, held).withColumnRenamed(LABEL, "p")
        rate = fit_rows.agg(F.avg(LABEL)).first()[0]
        y = F.col(LABEL)
        def loss(p):
            return -F.avg(F.when(y == 1, clipped_log(p)).otherwise(clipped_log(F.lit(1.0) - p)))
        held.select(KEY, LABEL).join(pred.hint("merge"), KEY).agg(
            F.count(F.lit(1)).alias("n"), loss(F.col("p")).alias("logloss"), loss(F.lit(rate)).alias("base_logloss")
        ).write.parquet(f"{out_dir}/holdout_report")
    out = fit_predict(s, labelled, s.where(F.col(LABEL).isNull()))
    if out_dir:
        out.write.parquet(f"{out_dir}/predictions")
    return out


def shot_success_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return success_probabilities(shots(spark, tables_dir), scratch_path(spark, "shot_success_model"))


def boosted_probabilities(s: DataFrame, folds: int = 5) -> DataFrame:
    """fold, label and probability ``p`` of every labelled shot, from boosted trees fitted on the other folds."""
    labelled = s.where(F.col(LABEL).isNotNull())
    out = None
    for f in range(folds):
        feats, cols = shot_features(labelled, labelled.where(fold_of(KEY, folds) != f))
        vec = with_features(feats, cols).select(F.col(LABEL).cast("double").alias("label"), "features", fold_of(KEY, folds).alias("fold"))
        vec = cut_lineage(vec)
        model = GBTClassifier(maxIter=15, maxDepth=3, stepSize=0.1, subsamplingRate=0.8, seed=7).fit(vec.where(F.col("fold") != f))
        held = model.transform(vec.where(F.col("fold") == f)).select("fold", "label", vector_to_array("probability")[1].alias("p"))
        out = held if out is None else out.unionByName(held)
    return out


def calibration(scored: DataFrame, bands: int = 10) -> DataFrame:
    """Per band of predicted probability: shots, mean prediction and share made."""
    band = F.least(F.floor(F.col("p") * bands), F.lit(bands - 1)).cast("int")
    return scored.groupBy(band.alias("band")).agg(F.count("*").alias("n"), F.avg("p").alias("predicted"), F.avg("label").alias("made_rate"))


def shot_boosted_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calibration of held-out boosted probabilities; the log loss of every fold is written beside them."""
    out_dir = scratch_path(spark, "shot_boosted_calibration")
    boosted_probabilities(shots(spark, tables_dir)).write.parquet(f"{out_dir}/scored")
    scored = spark.read.parquet(f"{out_dir}/scored")
    loss = -F.avg(F.when(F.col("label") == 1, clipped_log(F.col("p"))).otherwise(clipped_log(1 - F.col("p"))))
    scored.groupBy("fold").agg(F.count("*").alias("n"), loss.alias("logloss")).write.parquet(f"{out_dir}/fold_report")
    return calibration(scored)

"""Survival classifiers compared on one hold-out of labelled passengers.

Features: grouped title code, sex code, class, ages filled by (sex, class)
train medians and cut into equal-width bands, fares cut at fixed edges, port
(nulls filled with the most frequent port), family size and alone flag.

Nine learners, each tuned by cross-validated grid search on the fitting part
where it has parameters: logistic regression, an RBF-kernel SVM (random
Fourier features with a linear SVM), k-nearest neighbours (exact, distributed),
Gaussian naive Bayes, a batch perceptron, a linear SVM, a few-epoch log-loss
gradient model, a decision tree and a random forest.
"""

from __future__ import annotations

from pyspark.ml.classification import (
    DecisionTreeClassifier, LinearSVC, LogisticRegression, NaiveBayes, RandomForestClassifier,
)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabforge.operators.encode import equal_width_bands, fixed_bands
from tabforge.operators.metrics import classification_report
from tabforge.operators.models import batch_perceptron, linear_score, random_fourier_features, with_features
from tabforge.operators.neighbours import nearest_neighbours, vote
from tabforge.operators.scale import apply_standard, standard_scaler
from tabforge.operators.ranking import roc_auc
from tabforge.plans.passengers import FARE_EDGES, KEY, LABEL, age_group_median_fill, holdout_part, passengers, title_features
from tabforge.session import cut_lineage, scratch_path

FEATURES = ["title_code", "sex_code", "pclass", "age_filled", "age_band", "fare_band", "port", "family_size", "is_alone"]


def survival_features(p: DataFrame) -> DataFrame:
    titles = title_features(p)
    ages = age_group_median_fill(p)
    ports = [r[0] for r in p.where(F.col("embarked").isNotNull()).groupBy("embarked").count()
             .orderBy(F.col("count").desc(), F.col("embarked")).collect()]
    mode = ports[0] if ports else None
    port = F.coalesce(F.col("embarked"), F.lit(mode))
    code = F.lit(0)
    for k, v in enumerate(sorted(ports)):
        code = F.when(port == v, F.lit(k)).otherwise(code)
    base = p.select(KEY, "split", LABEL, "pclass", "fare", code.alias("port"))
    d = base.join(titles, KEY).join(ages, KEY)
    d = d.withColumn("age_band", equal_width_bands(d, "age_filled", 5))
    d = d.withColumn("fare_band", F.coalesce(fixed_bands(F.col("fare"), FARE_EDGES), F.lit(0)))
    return d.fillna(0, subset=FEATURES)


def _metrics(scored: DataFrame, name: str) -> dict:
    rep = {r["class"]: r for r in classification_report(scored, "y", "pred", [0, 1]).collect()}
    auc = None
    if "score" in scored.columns:
        auc = roc_auc(scored, "y", "score").first()["auc"]
    return {"model": name, "accuracy": rep[-1]["precision"], "f1": rep[1]["f1"], "auc": auc}


def _tuned(estimator, grid, fit_df: DataFrame):
    if not grid:
        return estimator.fit(fit_df)
    cv = CrossValidator(estimator=estimator, estimatorParamMaps=grid, numFolds=3, parallelism=4, seed=7,
                        evaluator=BinaryClassificationEvaluator(labelCol="label"))
    return cv.fit(fit_df).bestModel


def compare_models(feats: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Tune and compare the nine learners; the best one's predictions for unlabelled passengers go to ``out_dir``.

    The features are stored first: the many small jobs of the fits would each plan their whole derivation again."""
    feats = cut_lineage(feats)
    lab = feats.where(F.col(LABEL).isNotNull()).withColumn("label", F.col(LABEL).cast("double"))
    lab = lab.withColumn("part", holdout_part(KEY))
    scaler = standard_scaler(lab.where(F.col("part") == "fit"), FEATURES)
    feats = feats.select(*[c for c in feats.columns if c not in FEATURES], *apply_standard(FEATURES, scaler))
    lab = lab.select(*[c for c in lab.columns if c not in FEATURES], *apply_standard(FEATURES, scaler))
    rff = random_fourier_features(FEATURES, 40, 0.05)
    lab = cut_lineage(with_features(lab.select("*", *rff), FEATURES)).persist()
    rff_cols = [f"rff{j}" for j in range(40)]
    lab_rff = with_features(lab.drop("features"), rff_cols)
    fit_df, hold = lab.where(F.col("part") == "fit"), lab.where(F.col("part") == "holdout")
    results, models = [], {}

    def mllib(name, est, grid, data=None, fit=None, held=None):
        fit = fit_df if fit is None else fit
        held = hold if held is None else held
        m = _tuned(est, grid, fit)
        pred = m.transform(held)
        score = vector_to_array("probability")[1] if "probability" in pred.columns else vector_to_array("rawPrediction")[1]
        scored = pred.select(F.col("label").cast("int").alias("y"), F.col("prediction").cast("int").alias("pred"),
                             score.alias("score"))
        results.append(_metrics(scored, name))
        models[name] = m

    lr = LogisticRegression(maxIter=30)
    mllib("logistic", lr, ParamGridBuilder().addGrid(lr.regParam, [0.01, 0.1]).build())
    svc_rbf = LinearSVC(maxIter=30)
    mllib("rbf_svm", svc_rbf, ParamGridBuilder().addGrid(svc_rbf.regParam, [0.01, 0.1]).build(),
          fit=lab_rff.where(F.col("part") == "fit"), held=lab_rff.where(F.col("part") == "holdout"))
    nb = NaiveBayes(modelType="gaussian")
    mllib("gaussian_nb", nb, [])
    svc = LinearSVC(maxIter=30)
    mllib("linear_svm", svc, ParamGridBuilder().addGrid(svc.regParam, [0.01, 0.1]).build())
    sgd = LogisticRegression(maxIter=3, regParam=0.0001)
    mllib("sgd_log", sgd, ParamGridBuilder().addGrid(sgd.maxIter, [3, 5]).build())
    dt = DecisionTreeClassifier(maxDepth=5, seed=7)
    mllib("decision_tree", dt, ParamGridBuilder().addGrid(dt.impurity, ["gini", "entropy"]).build())
    rf = RandomForestClassifier(seed=7, maxDepth=6)
    mllib("random_forest", rf, ParamGridBuilder().addGrid(rf.numTrees, [10, 15]).build())

    w, b = batch_perceptron(fit_df, FEATURES, "label", epochs=5)
    s = linear_score(FEATURES, w, b)
    results.append(_metrics(hold.select(F.col("label").cast("int").alias("y"), (s > 0).cast("int").alias("pred"),
                                        s.alias("score")), "perceptron"))

    k = 7
    def vec(df):
        return df.select(KEY, "label", F.array(*[F.col(c).cast("double") for c in FEATURES]).alias("v"))
    nn = nearest_neighbours(vec(fit_df), vec(hold).drop("label"), KEY, "v", "label", k)
    share1 = nn.groupBy(KEY).agg((F.sum("label") / F.lit(float(k))).alias("score"))
    kscored = share1.join(hold.select(KEY, "label"), KEY).select(
        F.col("label").cast("int").alias("y"), (F.col("score") > 0.5).cast("int").alias("pred"), "score").persist()
    results.append(_metrics(kscored, "knn"))
    kscored.unpersist()

    spark = feats.sparkSession
    table = spark.createDataFrame(results, "model string, accuracy double, f1 double, auc double")
    table = table.withColumn("rank", F.rank().over(Window.orderBy(F.col("accuracy").desc())).cast("int"))
    if out_dir:
        best = table.orderBy(F.col("rank"), F.col("model")).first()["model"]
        test = with_features(feats.where(F.col(LABEL).isNull()).select("*", *rff), FEATURES)
        if best in models:
            data = with_features(test.drop("features"), rff_cols) if best == "rbf_svm" else test
            preds = models[best].transform(data).select(KEY, F.col("prediction").cast("int").alias(LABEL))
        elif best == "perceptron":
            preds = test.select(KEY, (s > 0).cast("int").alias(LABEL))
        else:
            t_nn = nearest_neighbours(vec(lab), vec(test.withColumn("label", F.lit(0.0))).drop("label"), KEY, "v", "label", k)
            preds = vote(t_nn, KEY, "label", k).select(KEY, F.col("label").cast("int").alias(LABEL))
        preds.write.parquet(f"{out_dir}/predictions")
    lab.unpersist()
    return table.select("model", "accuracy", "f1", "auc", "rank")


def passenger_survival_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    feats = survival_features(passengers(spark, tables_dir))
    return compare_models(feats, scratch_path(spark, "passenger_survival_models"))

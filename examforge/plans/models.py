"""Models over the fact, trained and applied with Spark MLlib (distributed, one pass per
iteration; no data leaves the executors except model coefficients and centres).

* score profiles: k-means over the five scores of candidates present in every test,
  iterated until the centres move less than a tolerance;
* absence risk: logistic regression of the absence flag on sex, ethnicity, school
  attributes and year, scoring every registration;
* essay predictor: linear regression of the essay score on the four test scores and
  background, flagging essays far from their prediction.

Training rows are chosen by a seeded hash of the registration key, so a split is
repeatable and independent of partitioning; the rest is held out for evaluation.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from examforge import spec
from examforge.plans.warehouse import Warehouse

SCORES = [f"Nota_{s}" for _, s, _ in spec.SUBJECTS]
TESTS = SCORES[:4]


PROFILE_SCHEMA = ("Numero_Inscricao string, Ano smallint, profile int, distance double, "
                  + ", ".join(f"{c} double" for c in SCORES) + ", "
                  + ", ".join(f"centre_{c} double" for c in SCORES))
RISK_SCHEMA = ("Numero_Inscricao string, Ano smallint, Flag_Falta boolean, absence_probability double, "
               "held_out boolean")
ESSAY_SCHEMA = ("Numero_Inscricao string, Ano smallint, Nota_Redacao double, predicted double, "
                "residual double, unusual boolean, held_out boolean")


def _empty(df: DataFrame, schema: str) -> DataFrame:
    """An empty result with the job's columns, when there is nothing to learn from."""
    return df.sparkSession.createDataFrame([], schema)


def training_split(key: list[str], seed: int = 11, held_out_percent: int = 20) -> Column:
    """True for training rows: a seeded hash of the key decides, repeatably."""
    return F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in key]), F.lit(100)) >= held_out_percent


def present_in_all(fact: DataFrame) -> DataFrame:
    cond = F.col("ID_Status_Redacao") == 1
    for c in spec.FACT_ATTENDANCE:
        cond = cond & (F.col(c) == 1)
    return fact.where(cond)


def _category(c: Column) -> Column:
    """A category label for one-hot encoding: NULL and '' become 'none'."""
    return F.coalesce(F.nullif(c.cast("string"), F.lit("")), F.lit("none"))


def _background(fact_school: DataFrame) -> DataFrame:
    out = fact_school.withColumn("Cor_Raca_Code", _category(F.col("ID_Cor_Raca"))) \
        .withColumn("Ano_Code", _category(F.col("Ano")))
    for c in ["Sexo", "Tipo_Escola", "Dep_Adm", "Localizacao", "Sigla_UF"]:
        out = out.withColumn(c, _category(F.col(c)))
    return out


def _encoders(cols: list[str]) -> list:
    """One indexing pass over all categorical columns, then one-hot vectors."""
    return [StringIndexer(inputCols=cols, outputCols=[f"{c}_idx" for c in cols], handleInvalid="keep"),
            OneHotEncoder(inputCols=[f"{c}_idx" for c in cols],
                          outputCols=[f"{c}_vec" for c in cols], handleInvalid="keep")]


def score_profiles(fact: DataFrame, k: int = 5, seed: int = 7, max_iter: int = 10_000,
                   tol: float = 1e-6) -> DataFrame:
    """Each candidate present in all tests with its score profile (cluster) and the
    distance to the profile's centre; centres are returned as columns for reading.

    Fails rather than return centres that still move after ``max_iter`` iterations."""
    rows = present_in_all(fact).select("Numero_Inscricao", "Ano",
                                       *[F.col(c).cast("double").alias(c) for c in SCORES])
    if rows.limit(1).count() == 0:
        return _empty(fact, PROFILE_SCHEMA)
    features = VectorAssembler(inputCols=SCORES, outputCol="features").transform(rows)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol="features",
                   predictionCol="profile").fit(features)
    if model.summary.numIter >= max_iter:
        raise RuntimeError(f"the centres still move after {max_iter} iterations")
    centres = model.clusterCenters()
    spark = fact.sparkSession
    centre_rows = spark.createDataFrame(
        [(i, *[float(x) for x in c]) for i, c in enumerate(centres)],
        ["profile"] + [f"centre_{c}" for c in SCORES])
    assigned = model.transform(features).drop("features")
    out = assigned.join(F.broadcast(centre_rows), "profile")
    dist = F.sqrt(sum((F.col(c) - F.col(f"centre_{c}")) ** 2 for c in SCORES))
    return out.select("Numero_Inscricao", "Ano", F.col("profile").cast("int"),
                      dist.alias("distance"), *SCORES, *[f"centre_{c}" for c in SCORES])


def absence_risk(fact_school: DataFrame, seed: int = 11) -> DataFrame:
    """Probability of being flagged absent for every registration; trained on the
    labelled training split, evaluated elsewhere on the held-out split."""
    rows = _background(fact_school)
    cols = ["Sexo", "Cor_Raca_Code", "Tipo_Escola", "Dep_Adm", "Localizacao", "Sigla_UF", "Ano_Code"]
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in cols], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=1e-3)
    pipeline = Pipeline(stages=_encoders(cols) + [assembler, lr])
    labelled = rows.where(F.col("Flag_Falta").isNotNull()).withColumn(
        "label", F.col("Flag_Falta").cast("double"))
    train = labelled.where(training_split(["Numero_Inscricao", "Ano"], seed)).persist()
    if train.select("label").distinct().count() < 2:
        train.unpersist()
        return _empty(fact_school, RISK_SCHEMA)
    model = pipeline.fit(train)
    train.unpersist()
    scored = model.transform(rows)
    return scored.select(
        "Numero_Inscricao", "Ano", "Flag_Falta",
        vector_to_array("probability")[1].alias("absence_probability"),
        (~training_split(["Numero_Inscricao", "Ano"], seed)).alias("held_out"))


def essay_predictions(fact_school: DataFrame, seed: int = 11, unusual_sigmas: float = 3.0) -> DataFrame:
    """Predicted essay score of candidates present in all tests, the residual, and a flag
    for essays more than ``unusual_sigmas`` training residual deviations away."""
    rows = _background(present_in_all(fact_school)).select(
        "*", *[F.col(c).cast("double").alias(f"{c}_d") for c in SCORES])
    cols = ["Sexo", "Cor_Raca_Code", "Tipo_Escola", "Dep_Adm", "Localizacao", "Ano_Code"]
    assembler = VectorAssembler(inputCols=[f"{c}_d" for c in TESTS] + [f"{c}_vec" for c in cols],
                                outputCol="features")
    lr = LinearRegression(featuresCol="features", labelCol="Nota_Redacao_d", regParam=1e-3,
                          predictionCol="predicted")
    train = rows.where(training_split(["Numero_Inscricao", "Ano"], seed)).persist()
    if train.limit(2).count() < 2:
        train.unpersist()
        return _empty(fact_school, ESSAY_SCHEMA)
    model = Pipeline(stages=_encoders(cols) + [assembler, lr]).fit(train)
    train.unpersist()
    sigma = model.stages[-1].summary.rootMeanSquaredError
    scored = model.transform(rows)
    residual = F.col("Nota_Redacao_d") - F.col("predicted")
    return scored.select(
        "Numero_Inscricao", "Ano", F.col("Nota_Redacao_d").alias("Nota_Redacao"), "predicted",
        residual.alias("residual"), (F.abs(residual) > unusual_sigmas * sigma).alias("unusual"),
        (~training_split(["Numero_Inscricao", "Ano"], seed)).alias("held_out"))


# Jobs ------------------------------------------------------------------------------

_SCHOOL_COLS = ["Tipo_Escola", "Dep_Adm", "Localizacao", "Sigla_UF"]


def run_score_profile_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score profiles of candidates present in all tests (k-means to convergence)."""
    return score_profiles(Warehouse(spark, tables_dir).fact())


def run_absence_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Absence probability of every registration from background and school attributes."""
    return absence_risk(Warehouse(spark, tables_dir).fact_with_school(_SCHOOL_COLS))


def run_essay_score_predictor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted essay scores and unusual essay marks."""
    return essay_predictions(Warehouse(spark, tables_dir).fact_with_school(_SCHOOL_COLS))

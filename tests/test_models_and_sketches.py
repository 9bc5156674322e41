"""Model and approximate results checked against exact answers and held-out data."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from oracle import data_dir
from examforge import spec
from examforge.plans import models
from examforge.plans.warehouse import Warehouse


@pytest.fixture(scope="module")
def warehouse(spark):
    return Warehouse(spark, data_dir("sf0.01"))


def test_score_profiles_assign_nearest_centre(warehouse):
    rows = models.score_profiles(warehouse.fact(), k=4).collect()
    centres = {}
    for r in rows:
        centres[r["profile"]] = [r[f"centre_{c}"] for c in models.SCORES]
    for r in rows[:2000]:
        point = [r[c] for c in models.SCORES]
        dists = {p: math.dist(point, c) for p, c in centres.items()}
        assert dists[r["profile"]] == pytest.approx(min(dists.values()), abs=1e-6)
    # Converged: every centre is the mean of its members.
    for p, centre in centres.items():
        members = [[r[c] for c in models.SCORES] for r in rows if r["profile"] == p]
        mean = [sum(col) / len(members) for col in zip(*members)]
        assert mean == pytest.approx(centre, abs=0.5)


def test_absence_risk_is_calibrated_on_held_out_rows(warehouse):
    scored = models.absence_risk(warehouse.fact_with_school(["Tipo_Escola", "Dep_Adm", "Localizacao",
                                                             "Sigla_UF"]))
    assert scored.count() == warehouse.fact().count()
    held = scored.where("held_out AND Flag_Falta IS NOT NULL").agg(
        F.avg(F.col("Flag_Falta").cast("double")).alias("rate"),
        F.avg("absence_probability").alias("predicted"),
        F.avg(-F.when(F.col("Flag_Falta"), F.log("absence_probability"))
              .otherwise(F.log(1 - F.col("absence_probability")))).alias("log_loss")).first()
    assert held["predicted"] == pytest.approx(held["rate"], abs=0.03)
    rate = held["rate"]
    baseline = -(rate * math.log(rate) + (1 - rate) * math.log(1 - rate))
    assert held["log_loss"] <= baseline * 1.02


def test_essay_predictor_no_worse_than_the_mean_on_held_out_rows(warehouse):
    scored = models.essay_predictions(warehouse.fact_with_school(["Tipo_Escola", "Dep_Adm",
                                                                  "Localizacao", "Sigla_UF"]))
    held = scored.where("held_out").agg(F.sqrt(F.avg(F.col("residual") ** 2)).alias("rmse"),
                                        F.stddev_pop("Nota_Redacao").alias("sd")).first()
    assert held["rmse"] <= held["sd"] * 1.02


def _candidates(spark, n=4000):
    """Made-up registrations: girls are absent far more often, and essays follow the first test."""
    rnd = random.Random(4)
    rows = []
    for i in range(n):
        sex = rnd.choice("FM")
        tests = [rnd.uniform(300, 800) for _ in range(4)]
        rows.append((f"{i:012d}", 2023, sex, rnd.randint(1, 5), rnd.random() < (0.9 if sex == "F" else 0.1), 1,
                     *[1] * 4, *tests, tests[0] + rnd.gauss(0, 20), "a", "b", "c", rnd.choice(["SP", "RJ"])))
    names = ["Numero_Inscricao", "Ano", "Sexo", "ID_Cor_Raca", "Flag_Falta", "ID_Status_Redacao",
             *spec.FACT_ATTENDANCE, *models.SCORES, "Tipo_Escola", "Dep_Adm", "Localizacao", "Sigla_UF"]
    return spark.createDataFrame(rows, names)


def test_absence_risk_finds_a_planted_cause(spark):
    scored = models.absence_risk(_candidates(spark)).where("held_out")
    right = scored.agg(F.avg(((F.col("absence_probability") > 0.5) == F.col("Flag_Falta")).cast("int"))).first()[0]
    assert right > 0.85  # a model that learned nothing gets half of them


def test_essay_predictor_finds_a_planted_relation(spark):
    held = models.essay_predictions(_candidates(spark)).where("held_out").agg(
        F.sqrt(F.avg(F.col("residual") ** 2)).alias("rmse"), F.stddev_pop("Nota_Redacao").alias("sd")).first()
    assert held["rmse"] < 0.25 * held["sd"]


def test_score_profiles_fail_if_centres_still_move(warehouse):
    with pytest.raises(RuntimeError):
        models.score_profiles(warehouse.fact(), k=5, max_iter=1)

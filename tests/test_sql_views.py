"""The star as Spark SQL views: plain report statements give the jobs' answers."""

from __future__ import annotations

import pytest

from oracle import data_dir
from examforge.plans import reports
from examforge.plans.warehouse import Warehouse

STATEMENTS = {
    "mean_by_ethnicity_present": (
        """WITH present AS (SELECT ID_Cor_Raca, Nota_Media FROM fact_exam WHERE NOT Flag_Falta)
           SELECT Cor_Raca, sum(Nota_Media) / count(Nota_Media) AS mean_score
           FROM present LEFT JOIN dim_ethnicity USING (ID_Cor_Raca) GROUP BY Cor_Raca""",
        reports.mean_by_ethnicity_present),
    "absence_rate": ("SELECT 100 * avg(if(Flag_Falta, 1, 0)) AS absent_percent FROM fact_exam", reports.absence_rate),
    "top_mean_candidates": (
        """SELECT Numero_Inscricao, Nota_Media
           FROM (SELECT *, rank() OVER (ORDER BY Nota_Media DESC) AS place FROM fact_exam) WHERE place = 1""",
        reports.top_mean_candidates),
}


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_sql_over_views_matches_job(spark, name):
    w = Warehouse(spark, data_dir("sf0.001"))
    w.register_views()
    sql, job = STATEMENTS[name]
    args = (w.fact(), w.dim_ethnicity()) if name == "mean_by_ethnicity_present" else (w.fact(),)
    def key(row):
        return tuple((v is None, "" if v is None else v) for v in row)

    want = sorted((tuple(r) for r in job(*args).collect()), key=key)
    got = sorted((tuple(r) for r in spark.sql(sql).collect()), key=key)
    assert len(got) == len(want)
    for g, e in zip(got, want):
        assert g[:-1] == e[:-1] and g[-1] == pytest.approx(e[-1])

"""Reference SQL (DuckDB dialect) for the rankings, distributions and label views."""

from __future__ import annotations

from examforge.plans.star_sql import with_star

MUNICIPALITY_TOP10_BY_STATE_SQL = with_star("""
, groups AS (
  SELECT Ano, Sigla_UF, Codigo_Municipio, min(Nome_Municipio) AS Nome_Municipio,
         CAST(count(*) AS BIGINT) AS candidates, avg(Nota_Media) AS Nota_Media
  FROM fact_school WHERE Flag_Falta = false AND Codigo_Municipio IS NOT NULL
  GROUP BY Ano, Sigla_UF, Codigo_Municipio HAVING count(*) >= 30),
ranked AS (
  SELECT *, CAST(rank() OVER (PARTITION BY Ano, Sigla_UF ORDER BY Nota_Media DESC) AS INTEGER)
         AS rank_in_state
  FROM groups)
SELECT * FROM ranked WHERE rank_in_state <= 10""")

SCHOOL_LEAGUE_TABLE_SQL = with_star("""
, groups AS (
  SELECT Ano, ID_Escola, Codigo_Municipio, CAST(count(*) AS BIGINT) AS candidates,
         avg(Nota_Media) AS Nota_Media
  FROM fact_school WHERE Flag_Falta = false AND Codigo_Municipio IS NOT NULL
  GROUP BY Ano, ID_Escola, Codigo_Municipio HAVING count(*) >= 10)
SELECT *, CAST(rank() OVER (PARTITION BY Ano, Codigo_Municipio ORDER BY Nota_Media DESC) AS INTEGER)
       AS rank
FROM groups""")

CANDIDATE_RANK_IN_STATE_SQL = with_star("""
SELECT Numero_Inscricao, Ano, Sigla_UF, Nota_Media,
       CAST(rank() OVER (PARTITION BY Ano, Sigla_UF ORDER BY Nota_Media DESC) AS INTEGER) AS rank,
       CAST(count(*) OVER (PARTITION BY Ano, Sigla_UF) AS BIGINT) AS group_size
FROM fact_school WHERE Flag_Falta = false""")


def _pct(col: str, name: str) -> str:
    return (f"100.0 * (rank() OVER (PARTITION BY Ano ORDER BY {col}) - 1) "
            f"/ count(*) OVER (PARTITION BY Ano) AS {name}")


CANDIDATE_PERCENTILE_IN_YEAR_SQL = with_star(f"""
SELECT Numero_Inscricao, Ano,
       {_pct('Nota_Natureza', 'pct_natureza')},
       {_pct('Nota_Humanas', 'pct_humanas')},
       {_pct('Nota_Linguagens', 'pct_linguagens')},
       {_pct('Nota_Matematica', 'pct_matematica')},
       {_pct('Nota_Redacao', 'pct_redacao')},
       {_pct('Nota_Media', 'pct_media')}
FROM fact_exam WHERE Flag_Falta = false""")

SCHOOL_COMBINATION_SKEW_SQL = with_star("""
, sizes AS (SELECT ID_Escola, CAST(count(*) AS BIGINT) AS registrations FROM fact_exam GROUP BY ID_Escola)
SELECT ID_Escola, registrations,
       registrations / sum(registrations) OVER () AS share,
       CAST(rank() OVER (ORDER BY registrations DESC) AS INTEGER) AS size_rank,
       sum(registrations) OVER (ORDER BY registrations DESC
                                RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         / sum(registrations) OVER () AS cum_share
FROM sizes""")

MICRODATA_DECODE_LABELS_SQL = with_star("""
SELECT r.NU_INSCRICAO AS Numero_Inscricao, TRY_CAST(r.NU_ANO AS SMALLINT) AS Ano,
       coalesce(c1.Desc_Valor, '') AS Cor_Raca,
       coalesce(c2.Desc_Valor, '') AS Tipo_Escola,
       coalesce(c3.Desc_Valor, '') AS Tipo_Ensino,
       coalesce(c4.Desc_Valor, '') AS Dep_Adm,
       coalesce(c5.Desc_Valor, '') AS Localizacao,
       coalesce(c6.Desc_Valor, '') AS Situacao_Funcionamento,
       coalesce(c7.Desc_Valor, '') AS Status_Redacao
FROM registrations r
LEFT JOIN codebook c1 ON c1.Nome_Var = 'TP_COR_RACA' AND c1.Ano = TRY_CAST(r.NU_ANO AS SMALLINT) AND c1.Valor = r.TP_COR_RACA
LEFT JOIN codebook c2 ON c2.Nome_Var = 'TP_ESCOLA' AND c2.Ano = TRY_CAST(r.NU_ANO AS SMALLINT) AND c2.Valor = r.TP_ESCOLA
LEFT JOIN codebook c3 ON c3.Nome_Var = 'TP_ENSINO' AND c3.Ano = TRY_CAST(r.NU_ANO AS SMALLINT) AND c3.Valor = r.TP_ENSINO
LEFT JOIN codebook c4 ON c4.Nome_Var = 'TP_DEPENDENCIA_ADM_ESC' AND c4.Ano = TRY_CAST(r.NU_ANO AS SMALLINT) AND c4.Valor = r.TP_DEPENDENCIA_ADM_ESC
LEFT JOIN codebook c5 ON c5.Nome_Var = 'TP_LOCALIZACAO_ESC' AND c5.Ano = TRY_CAST(r.NU_ANO AS SMALLINT) AND c5.Valor = r.TP_LOCALIZACAO_ESC
LEFT JOIN codebook c6 ON c6.Nome_Var = 'TP_SIT_FUNC_ESC' AND c6.Ano = TRY_CAST(r.NU_ANO AS SMALLINT) AND c6.Valor = r.TP_SIT_FUNC_ESC
LEFT JOIN codebook c7 ON c7.Nome_Var = 'TP_STATUS_REDACAO' AND c7.Ano = TRY_CAST(r.NU_ANO AS SMALLINT) AND c7.Valor = r.TP_STATUS_REDACAO""")

SCHOOL_SIMILARITY_GROUPS_SQL = with_star("""
, keyed AS (
  SELECT ID_Escola,
         CASE WHEN Codigo_Municipio IS NOT NULL THEN
           (Codigo_Municipio, lower(trim(Nome_Municipio, ' ')), Tipo_Escola, Tipo_Ensino, Codigo_UF,
            Sigla_UF, Dep_Adm, Localizacao, Situacao_Funcionamento) END AS k
  FROM dim_school)
SELECT ID_Escola,
       CAST(CASE WHEN k IS NULL THEN ID_Escola ELSE min(ID_Escola) OVER (PARTITION BY k) END AS INTEGER) AS group_id,
       CAST(CASE WHEN k IS NULL THEN 1 ELSE count(*) OVER (PARTITION BY k) END AS BIGINT) AS group_size
FROM keyed""")

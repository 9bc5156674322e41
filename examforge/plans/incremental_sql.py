"""Reference SQL (DuckDB dialect) for the incremental jobs."""

from __future__ import annotations

from examforge.plans.star_sql import _RAW_COLUMNS_ORDER, _SCHOOL, ABSENCE_FLAG_SQL, MEAN_SCORE_SQL, with_star

SCHOOL_KEY_STABLE_MERGE_SQL = with_star(f"""
, first_seen AS (
  SELECT {", ".join(f"coalesce({c}, '') AS {c}" for c in _SCHOOL)},
         min(TRY_CAST(NU_ANO AS SMALLINT)) AS first_year
  FROM registrations GROUP BY ALL)
SELECT *, CAST(row_number() OVER (ORDER BY first_year, {", ".join(_SCHOOL)}) AS INTEGER) AS ID_Escola
FROM first_seen""")

FACT_YEAR_PARTITION_WRITE_SQL = with_star(
    "SELECT Ano, CAST(count(*) AS BIGINT) AS rows FROM fact_exam GROUP BY Ano")


CORRECTION_IMPACT_BY_YEAR_SQL = with_star(f"""
, on_time_lines AS (
  SELECT r.*, d.delivered_at AS at FROM exam_rows r JOIN exam_deliveries d ON r.source_file = d.source_file
  WHERE d.delivered_at < make_timestamp(d.exam_year + 1, 7, 1, 0, 0, 0)),
base_ranked AS (
  SELECT r.*, row_number() OVER (
           PARTITION BY r.NU_INSCRICAO, r.NU_ANO
           ORDER BY r.at DESC NULLS LAST, r.source_file DESC NULLS LAST, {_RAW_COLUMNS_ORDER}) AS rk
  FROM on_time_lines r),
base AS (
  SELECT NU_INSCRICAO AS Numero_Inscricao, TRY_CAST(NU_ANO AS SMALLINT) AS Ano,
         (TP_SEXO, TRY_CAST(TP_COR_RACA AS SMALLINT),
          coalesce(TRY_CAST(replace(NU_NOTA_CN, ',', '.') AS DECIMAL(5,1)), 0),
          coalesce(TRY_CAST(replace(NU_NOTA_CH, ',', '.') AS DECIMAL(5,1)), 0),
          coalesce(TRY_CAST(replace(NU_NOTA_LC, ',', '.') AS DECIMAL(5,1)), 0),
          coalesce(TRY_CAST(replace(NU_NOTA_MT, ',', '.') AS DECIMAL(5,1)), 0),
          coalesce(TRY_CAST(replace(NU_NOTA_REDACAO, ',', '.') AS DECIMAL(5,1)), 0),
          TRY_CAST(TP_PRESENCA_CN AS SMALLINT), TRY_CAST(TP_PRESENCA_CH AS SMALLINT),
          TRY_CAST(TP_PRESENCA_LC AS SMALLINT), TRY_CAST(TP_PRESENCA_MT AS SMALLINT),
          {ABSENCE_FLAG_SQL}, TRY_CAST(TP_STATUS_REDACAO AS SMALLINT), {MEAN_SCORE_SQL}) AS v,
         {MEAN_SCORE_SQL} AS m
  FROM base_ranked WHERE rk = 1),
final AS (
  SELECT Numero_Inscricao, Ano,
         (Sexo, ID_Cor_Raca, Nota_Natureza, Nota_Humanas, Nota_Linguagens, Nota_Matematica,
          Nota_Redacao, Presenca_Natureza, Presenca_Humanas, Presenca_Linguagens,
          Presenca_Matematica, Flag_Falta, ID_Status_Redacao, Nota_Media) AS v,
         Nota_Media AS m
  FROM fact_exam),
both_sides AS (
  SELECT coalesce(b.Ano, f.Ano) AS Ano, b.v AS bv, f.v AS fv, b.m AS bm, f.m AS fm
  FROM base b FULL OUTER JOIN final f ON b.Numero_Inscricao = f.Numero_Inscricao AND b.Ano = f.Ano)
SELECT Ano, CAST(count(bv) AS BIGINT) AS on_time_registrations,
       CAST(count(fv) AS BIGINT) AS final_registrations,
       CAST(count(*) FILTER (WHERE bv IS NOT NULL AND fv IS NOT NULL AND bv IS DISTINCT FROM fv) AS BIGINT)
         AS changed_by_later_files,
       CAST(count(*) FILTER (WHERE bv IS NULL) AS BIGINT) AS added_by_later_files,
       avg(bm) AS mean_on_time, avg(fm) AS mean_final, avg(fm) - avg(bm) AS mean_shift
FROM both_sides GROUP BY Ano""")


def _combo(prefix: str = "") -> str:
    return ", ".join(f"coalesce({prefix}{c}, '') AS {c}" for c in _SCHOOL)


FACT_MERGE_DELIVERIES_SQL = with_star(f"""
, timed_lines AS (
  SELECT r.*, d.delivered_at AS delivered,
         d.delivered_at < make_timestamp(d.exam_year + 1, 7, 1, 0, 0, 0) AS on_time,
         dense_rank() OVER (ORDER BY d.delivered_at, d.source_file) AS file_rank
  FROM exam_rows r JOIN exam_deliveries d ON r.source_file = d.source_file),
base_ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY NU_INSCRICAO, NU_ANO
           ORDER BY delivered DESC NULLS LAST, source_file DESC NULLS LAST,
                    {_RAW_COLUMNS_ORDER.replace("r.", "")}) AS rk
  FROM timed_lines WHERE on_time),
base_combos AS (SELECT DISTINCT {_combo()} FROM base_ranked WHERE rk = 1),
base_map AS (
  SELECT *, CAST(row_number() OVER (ORDER BY {", ".join(_SCHOOL)}) AS INTEGER) AS ID_Escola
  FROM base_combos),
later_per_file AS (
  SELECT *, row_number() OVER (
           PARTITION BY NU_INSCRICAO, NU_ANO, source_file
           ORDER BY {_RAW_COLUMNS_ORDER.replace("r.", "")}) AS rk
  FROM timed_lines WHERE NOT on_time),
later_combos AS (
  SELECT {_combo()}, min(file_rank) AS first_file
  FROM later_per_file WHERE rk = 1 GROUP BY ALL),
new_combos AS (
  SELECT l.* FROM later_combos l
  WHERE NOT EXISTS (SELECT 1 FROM base_map b WHERE {" AND ".join(f"b.{c} = l.{c}" for c in _SCHOOL)})),
merged_map AS (
  SELECT {", ".join(_SCHOOL)}, ID_Escola FROM base_map
  UNION ALL
  SELECT {", ".join(_SCHOOL)},
         CAST((SELECT coalesce(max(ID_Escola), 0) FROM base_map)
              + row_number() OVER (ORDER BY first_file, {", ".join(_SCHOOL)}) AS INTEGER)
  FROM new_combos)
SELECT f.* EXCLUDE (ID_Escola), m.ID_Escola
FROM fact_exam f
JOIN registrations r ON f.Numero_Inscricao = r.NU_INSCRICAO AND f.Ano = TRY_CAST(r.NU_ANO AS SMALLINT)
JOIN merged_map m ON {" AND ".join(f"coalesce(r.{c}, '') = m.{c}" for c in _SCHOOL)}""")

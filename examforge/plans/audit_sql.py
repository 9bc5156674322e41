"""Reference SQL (DuckDB dialect) for the audits and dictionary comparisons.

Statements run over the raw tables registered as views; those that need the star reuse
``star_sql.STAR_CTES``.
"""

from __future__ import annotations

from examforge.plans.star_sql import with_star

CODEBOOK_COVERAGE_AUDIT_SQL = with_star("""
, used AS (
  SELECT TRY_CAST(NU_ANO AS SMALLINT) AS Ano, v.variable, v.lookup, v.code
  FROM registrations,
  LATERAL (VALUES
    ('TP_COR_RACA', 'TP_COR_RACA', TP_COR_RACA),
    ('TP_ESCOLA', 'TP_ESCOLA', TP_ESCOLA),
    ('TP_ENSINO', 'TP_ENSINO', TP_ENSINO),
    ('TP_DEPENDENCIA_ADM_ESC', 'TP_DEPENDENCIA_ADM_ESC', TP_DEPENDENCIA_ADM_ESC),
    ('TP_LOCALIZACAO_ESC', 'TP_LOCALIZACAO_ESC', TP_LOCALIZACAO_ESC),
    ('TP_SIT_FUNC_ESC', 'TP_SIT_FUNC_ESC', TP_SIT_FUNC_ESC),
    ('TP_PRESENCA_CN', 'TP_PRESENCA_CN', TP_PRESENCA_CN),
    ('TP_PRESENCA_CH', 'TP_PRESENCA_CN', TP_PRESENCA_CH),
    ('TP_PRESENCA_LC', 'TP_PRESENCA_CN', TP_PRESENCA_LC),
    ('TP_PRESENCA_MT', 'TP_PRESENCA_CN', TP_PRESENCA_MT),
    ('TP_STATUS_REDACAO', 'TP_STATUS_REDACAO', TP_STATUS_REDACAO)
  ) v(variable, lookup, code)
  WHERE v.code IS NOT NULL)
SELECT u.Ano, u.variable, u.code, CAST(count(*) AS BIGINT) AS registrations
FROM used u
WHERE NOT EXISTS (SELECT 1 FROM codebook c
                  WHERE c.Ano = u.Ano AND c.Nome_Var = u.lookup AND c.Valor = u.code)
GROUP BY u.Ano, u.variable, u.code""")

REGISTRATION_REPEAT_AUDIT_SQL = """
WITH lines AS (
  SELECT r.*, d.delivered_at FROM exam_rows r
  LEFT JOIN exam_deliveries d ON r.source_file = d.source_file),
versions AS (
  SELECT NU_INSCRICAO, NU_ANO,
         count(*) AS lines,
         count(DISTINCT source_file) AS files,
         arg_max(source_file, (delivered_at, source_file)) AS winning_file
  FROM lines GROUP BY NU_INSCRICAO, NU_ANO HAVING count(*) >= 2),
distinct_lines AS (
  SELECT NU_INSCRICAO, NU_ANO, count(*) AS distinct_versions FROM (
    SELECT DISTINCT * EXCLUDE (source_file, delivered_at) FROM lines)
  GROUP BY NU_INSCRICAO, NU_ANO)
SELECT v.NU_INSCRICAO, v.NU_ANO, CAST(v.lines AS BIGINT) AS lines,
       CAST(d.distinct_versions AS BIGINT) AS distinct_versions, CAST(v.files AS BIGINT) AS files,
       CASE WHEN d.distinct_versions = 1 THEN 'exact_repeat' ELSE 'changed' END AS kind,
       v.winning_file
FROM versions v JOIN distinct_lines d
  ON v.NU_INSCRICAO = d.NU_INSCRICAO AND v.NU_ANO = d.NU_ANO
"""

MANIFEST_RECONCILIATION_SQL = """
WITH actual AS (SELECT source_file, count(*) AS n FROM exam_rows GROUP BY source_file)
SELECT coalesce(d.source_file, a.source_file) AS source_file,
       CAST(d.declared_rows AS BIGINT) AS declared_rows,
       CAST(coalesce(a.n, 0) AS BIGINT) AS actual_rows,
       CAST(coalesce(a.n, 0) - d.declared_rows AS BIGINT) AS diff,
       CASE WHEN d.source_file IS NULL THEN 'unlisted'
            WHEN d.declared_rows IS NULL THEN 'undeclared'
            WHEN d.declared_rows = coalesce(a.n, 0) THEN 'match'
            ELSE 'mismatch' END AS status
FROM exam_deliveries d FULL OUTER JOIN actual a ON d.source_file = a.source_file
"""

LATE_DELIVERY_REPORT_SQL = """
WITH files AS (
  SELECT source_file, exam_year, delivered_at,
         make_timestamp(exam_year + 1, 7, 1, 0, 0, 0) AS due,
         delivered_at >= make_timestamp(exam_year + 1, 7, 1, 0, 0, 0) AS late
  FROM exam_deliveries),
lines AS (
  SELECT r.NU_INSCRICAO, r.NU_ANO, r.source_file, f.late
  FROM exam_rows r JOIN files f ON r.source_file = f.source_file),
on_time_keys AS (SELECT DISTINCT NU_INSCRICAO, NU_ANO FROM lines WHERE NOT late),
only_here AS (
  SELECT l.source_file, count(DISTINCT (l.NU_INSCRICAO, l.NU_ANO)) AS n
  FROM lines l
  WHERE l.late AND NOT EXISTS (SELECT 1 FROM on_time_keys k
                               WHERE k.NU_INSCRICAO = l.NU_INSCRICAO AND k.NU_ANO = l.NU_ANO)
  GROUP BY l.source_file),
line_counts AS (SELECT source_file, count(*) AS n FROM lines WHERE late GROUP BY source_file)
SELECT f.source_file, CAST(f.exam_year AS INTEGER) AS exam_year, f.delivered_at,
       CAST(floor(epoch_us(f.delivered_at - f.due) / 86400000000.0) AS INTEGER) AS days_late,
       CAST(coalesce(c.n, 0) AS BIGINT) AS lines,
       CAST(coalesce(o.n, 0) AS BIGINT) AS only_here
FROM files f
LEFT JOIN line_counts c ON f.source_file = c.source_file
LEFT JOIN only_here o ON f.source_file = o.source_file
WHERE f.late
"""

STAR_INTEGRITY_CHECK_SQL = with_star("""
SELECT 'school_orphans' AS check_name, CAST(count(*) AS BIGINT) AS violations
FROM fact_exam f WHERE f.ID_Escola IS NULL
   OR NOT EXISTS (SELECT 1 FROM dim_school s WHERE s.ID_Escola = f.ID_Escola)
UNION ALL
SELECT 'ethnicity_orphans', count(*) FROM fact_exam f WHERE f.ID_Cor_Raca IS NOT NULL
   AND NOT EXISTS (SELECT 1 FROM dim_ethnicity d WHERE d.ID_Cor_Raca = f.ID_Cor_Raca)
UNION ALL
SELECT 'attendance_orphans', count(*) FROM (
  SELECT Presenca_Natureza AS v FROM fact_exam UNION ALL SELECT Presenca_Humanas FROM fact_exam
  UNION ALL SELECT Presenca_Linguagens FROM fact_exam UNION ALL SELECT Presenca_Matematica FROM fact_exam) p
WHERE p.v IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_attendance d WHERE d.ID_Presenca = p.v)
UNION ALL
SELECT 'essay_orphans', count(*) FROM fact_exam f WHERE f.ID_Status_Redacao IS NOT NULL
   AND NOT EXISTS (SELECT 1 FROM dim_essay_status d WHERE d.ID_Status_Redacao = f.ID_Status_Redacao)
UNION ALL
SELECT 'school_key_gaps', coalesce(greatest(max(ID_Escola), 0)
       - count(DISTINCT CASE WHEN ID_Escola >= 1 THEN ID_Escola END), 0) FROM dim_school
UNION ALL
SELECT 'duplicate_fact_keys', coalesce(sum(n - 1), 0) FROM (
  SELECT count(*) AS n FROM fact_exam GROUP BY Numero_Inscricao, Ano)""")

_SCORES = ["NU_NOTA_CN", "NU_NOTA_CH", "NU_NOTA_LC", "NU_NOTA_MT", "NU_NOTA_REDACAO"]
_CODES = ["TP_SEXO", "TP_COR_RACA", "TP_PRESENCA_CN", "TP_PRESENCA_CH", "TP_PRESENCA_LC",
          "TP_PRESENCA_MT"]


def _validation_union() -> str:
    parts = [
        "SELECT NU_INSCRICAO, NU_ANO, source_file, 'registration_format' AS rule, "
        "'NU_INSCRICAO' AS column_name, NU_INSCRICAO AS value FROM lines "
        "WHERE NOT coalesce(regexp_full_match(NU_INSCRICAO, '[0-9]{12}'), false)",
        "SELECT NU_INSCRICAO, NU_ANO, source_file, 'year_mismatch', 'NU_ANO', NU_ANO FROM lines "
        "WHERE exam_year IS NOT NULL AND NU_ANO IS DISTINCT FROM CAST(exam_year AS VARCHAR)",
    ]
    for c in _SCORES:
        parts.append(
            f"SELECT NU_INSCRICAO, NU_ANO, source_file, 'score_format', '{c}', {c} FROM lines "
            f"WHERE {c} IS NOT NULL AND NOT regexp_full_match({c}, '[0-9]+(\\.[0-9])?')")
        parts.append(
            f"SELECT NU_INSCRICAO, NU_ANO, source_file, 'score_range', '{c}', {c} FROM lines "
            f"WHERE TRY_CAST(replace({c}, ',', '.') AS DOUBLE) NOT BETWEEN 0 AND 1000")
    for c in _CODES:
        parts.append(
            f"SELECT NU_INSCRICAO, NU_ANO, source_file, 'code_missing', '{c}', {c} FROM lines "
            f"WHERE {c} IS NULL")
    parts.append(
        "SELECT NU_INSCRICAO, NU_ANO, source_file, 'unknown_file', NULL, source_file FROM lines "
        "WHERE known IS NULL")
    return "\nUNION ALL\n".join(parts)


MICRODATA_VALIDATION_QUARANTINE_SQL = f"""
WITH lines AS (
  SELECT r.*, d.exam_year, d.source_file IS NOT NULL OR NULL AS known
  FROM exam_rows r LEFT JOIN exam_deliveries d ON r.source_file = d.source_file)
{_validation_union()}
"""

CODEBOOK_YEAR_DIFF_SQL = with_star("""
, years AS (SELECT DISTINCT Ano FROM codebook),
pairs AS (SELECT y.Ano FROM years y JOIN years p ON p.Ano = y.Ano - 1),
new_codes AS (SELECT c.* FROM codebook c JOIN pairs USING (Ano)),
old_codes AS (SELECT CAST(c.Ano + 1 AS SMALLINT) AS Ano, c.Nome_Var, c.Valor, c.Desc_Valor
              FROM codebook c JOIN pairs p ON p.Ano = c.Ano + 1)
SELECT coalesce(n.Ano, o.Ano) AS Ano, coalesce(n.Nome_Var, o.Nome_Var) AS Nome_Var,
       coalesce(n.Valor, o.Valor) AS Valor,
       CASE WHEN o.Valor IS NULL THEN 'added' WHEN n.Valor IS NULL THEN 'removed'
            ELSE 'relabelled' END AS change,
       o.Desc_Valor AS old_label, n.Desc_Valor AS new_label
FROM new_codes n FULL OUTER JOIN old_codes o
  ON n.Ano = o.Ano AND n.Nome_Var = o.Nome_Var AND n.Valor = o.Valor
WHERE o.Valor IS NULL OR n.Valor IS NULL OR n.Desc_Valor IS DISTINCT FROM o.Desc_Valor""")

CODEBOOK_CONFLICT_AUDIT_SQL = with_star("""
SELECT Ano, Nome_Var, Valor, 'conflict' AS kind, list_sort(list(DISTINCT Desc_Valor)) AS labels,
       arg_min(Desc_Valor, row_num) AS first_label
FROM kept_entries WHERE Desc_Valor IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT Desc_Valor) > 1
UNION ALL
SELECT n.Ano, n.Nome_Var, n.Valor, 'changed', list_sort([n.label, o.label]), n.label
FROM (SELECT Ano, Nome_Var, Valor, arg_min(Desc_Valor, row_num) AS label
      FROM kept_entries WHERE Desc_Valor IS NOT NULL GROUP BY ALL) n
JOIN (SELECT Ano, Nome_Var, Valor, arg_min(Desc_Valor, row_num) AS label
      FROM kept_entries WHERE Desc_Valor IS NOT NULL GROUP BY ALL) o
  ON n.Ano = o.Ano + 1 AND n.Nome_Var = o.Nome_Var AND n.Valor = o.Valor AND n.label != o.label""")


def _too_long(table: str, key: str, col: str, expr: str, width: int, source: str) -> str:
    return (f"SELECT '{table}' AS table_name, CAST({key} AS VARCHAR) AS row_key, '{col}' AS column_name, "
            f"{expr} AS value, 'too_long' AS reason FROM {source} WHERE length({expr}) > {width}")


def _not_numeric(table: str, key: str, col: str, expr: str, cast: str, source: str) -> str:
    return (f"SELECT '{table}', CAST({key} AS VARCHAR), '{col}', {expr}, 'not_numeric' FROM {source} "
            f"WHERE {expr} IS NOT NULL AND {expr} != '' AND {cast} IS NULL")


def _star_type_union() -> str:
    school = "key_map k JOIN dim_school d USING (ID_Escola)"
    parts = [_too_long("dim_school", "ID_Escola", c, c, w, school) for c, w in [
        ("Tipo_Escola", 13), ("Tipo_Ensino", 43), ("Nome_Municipio", 150), ("Sigla_UF", 2),
        ("Dep_Adm", 9), ("Localizacao", 6), ("Situacao_Funcionamento", 34)]]
    parts.append(_not_numeric("dim_school", "ID_Escola", "Codigo_Municipio", "CO_MUNICIPIO_ESC",
                              "TRY_CAST(CO_MUNICIPIO_ESC AS INTEGER)", school))
    parts.append(_not_numeric("dim_school", "ID_Escola", "Codigo_UF", "CO_UF_ESC",
                              "TRY_CAST(CO_UF_ESC AS SMALLINT)", school))
    for table, var, id_col, label_col, width in [
            ("dim_ethnicity", "TP_COR_RACA", "ID_Cor_Raca", "Cor_Raca", 13),
            ("dim_attendance", "TP_PRESENCA_CN", "ID_Presenca", "Descricao_Presenca", 18),
            ("dim_essay_status", "TP_STATUS_REDACAO", "ID_Status_Redacao", "Status_Redacao", 31)]:
        src = (f"(SELECT Valor, first(Desc_Valor ORDER BY Ano DESC) AS label FROM codebook "
               f"WHERE Nome_Var = '{var}' GROUP BY Valor)")
        parts.append(_not_numeric(table, "Valor", id_col, "Valor", "TRY_CAST(Valor AS SMALLINT)", src))
        parts.append(_too_long(table, "Valor", label_col, "label", width, src))
    key = "concat_ws('|', NU_INSCRICAO, NU_ANO)"
    parts.append(_too_long("fact_exam", key, "Numero_Inscricao", "NU_INSCRICAO", 12, "registrations"))
    parts.append(_too_long("fact_exam", key, "Sexo", "TP_SEXO", 1, "registrations"))
    for col, raw in [("Ano", "NU_ANO"), ("ID_Cor_Raca", "TP_COR_RACA"),
                     ("ID_Status_Redacao", "TP_STATUS_REDACAO"),
                     ("Presenca_Natureza", "TP_PRESENCA_CN"), ("Presenca_Humanas", "TP_PRESENCA_CH"),
                     ("Presenca_Linguagens", "TP_PRESENCA_LC"),
                     ("Presenca_Matematica", "TP_PRESENCA_MT")]:
        parts.append(_not_numeric("fact_exam", key, col, raw, f"TRY_CAST({raw} AS SMALLINT)",
                                  "registrations"))
    for col, raw in [("Nota_Natureza", "NU_NOTA_CN"), ("Nota_Humanas", "NU_NOTA_CH"),
                     ("Nota_Linguagens", "NU_NOTA_LC"), ("Nota_Matematica", "NU_NOTA_MT"),
                     ("Nota_Redacao", "NU_NOTA_REDACAO")]:
        parts.append(_not_numeric("fact_exam", key, col, raw,
                                  f"TRY_CAST(replace({raw}, ',', '.') AS DECIMAL(5,1))", "registrations"))
    return "\nUNION ALL\n".join(parts)


STAR_TYPE_VALIDATION_SQL = with_star(_star_type_union())


DICTIONARY_VARIABLE_CATALOG_SQL = """
WITH sheet_rows AS (
  SELECT workbook, sheet, row_num, cell_a IS NOT NULL AS head,
         CASE WHEN cell_a = 'nan' THEN NULL ELSE cell_a END AS name_cell, cell_b, cell_c, cell_e, cell_f
  FROM dictionary_sheets WHERE sheet_pos = 0 AND row_num >= 6),
filled AS (
  SELECT *, last_value(name_cell IGNORE NULLS) OVER (
           PARTITION BY workbook, sheet ORDER BY row_num
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS name_filled
  FROM sheet_rows),
clean AS (
  SELECT CAST(regexp_extract(workbook, '([0-9]{4})', 1) AS SMALLINT) AS Ano, row_num, head,
         replace(trim(name_filled, ' '), chr(10), '') AS Nome_Var,
         replace(trim(cell_b, ' '), chr(10), '') AS Descricao,
         replace(trim(cell_c, ' '), chr(10), '') AS Valor,
         replace(trim(cell_e, ' '), chr(10), '') AS Tamanho,
         replace(trim(cell_f, ' '), chr(10), '') AS Tipo
  FROM filled),
heads AS (
  SELECT Ano, Nome_Var, arg_min((Descricao, Tamanho, Tipo), row_num) AS first
  FROM clean
  WHERE head AND Nome_Var IS NOT NULL
    AND (Descricao IS NOT NULL OR Tamanho IS NOT NULL OR Tipo IS NOT NULL)
  GROUP BY Ano, Nome_Var),
codes AS (
  SELECT Ano, Nome_Var, count(DISTINCT Valor) AS n FROM clean
  WHERE Nome_Var IS NOT NULL AND Valor IS NOT NULL GROUP BY Ano, Nome_Var)
SELECT h.Ano, h.Nome_Var, h.first[1] AS Descricao, h.first[2] AS Tamanho, h.first[3] AS Tipo,
       CAST(coalesce(c.n, 0) AS BIGINT) AS codes
FROM heads h LEFT JOIN codes c ON h.Ano = c.Ano AND h.Nome_Var = c.Nome_Var
"""


def _publish_counts(table: str, widths: list[tuple[str, int]]) -> str:
    too_long = " OR ".join(f"coalesce(length({c}) > {n}, false)" for c, n in widths) or "false"
    return (f"SELECT '{table}' AS table_name, CAST(count(*) FILTER (WHERE NOT ({too_long})) AS BIGINT) "
            f"AS loaded_rows, CAST(count(*) FILTER (WHERE {too_long}) AS BIGINT) AS rejected_rows FROM {table}")


STAR_PUBLISH_SQL = with_star("\nUNION ALL\n".join([
    _publish_counts("dim_school", [("Tipo_Escola", 13), ("Tipo_Ensino", 43), ("Nome_Municipio", 150),
                                   ("Sigla_UF", 2), ("Dep_Adm", 9), ("Localizacao", 6),
                                   ("Situacao_Funcionamento", 34)]),
    _publish_counts("dim_ethnicity", [("Cor_Raca", 13)]),
    _publish_counts("dim_attendance", [("Descricao_Presenca", 18)]),
    _publish_counts("dim_essay_status", [("Status_Redacao", 31)]),
    _publish_counts("fact_exam", [("Numero_Inscricao", 12), ("Sexo", 1)]),
]))

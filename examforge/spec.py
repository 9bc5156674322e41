"""Declarative description of the exam warehouse: raw columns, keys and the typed star schema.

Everything that names an exam column lives here, so the operators stay generic and the
plans read as compositions of them.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw registration columns, in the order the delivered CSV files carry them.
RAW_COLUMNS = [
    "NU_INSCRICAO", "NU_ANO", "TP_FAIXA_ETARIA", "TP_SEXO", "TP_COR_RACA", "TP_ESCOLA",
    "TP_ENSINO", "IN_TREINEIRO", "CO_MUNICIPIO_ESC", "NO_MUNICIPIO_ESC", "CO_UF_ESC",
    "SG_UF_ESC", "TP_DEPENDENCIA_ADM_ESC", "TP_LOCALIZACAO_ESC", "TP_SIT_FUNC_ESC",
    "TP_PRESENCA_CN", "TP_PRESENCA_CH", "TP_PRESENCA_LC", "TP_PRESENCA_MT",
    "NU_NOTA_CN", "NU_NOTA_CH", "NU_NOTA_LC", "NU_NOTA_MT", "TP_STATUS_REDACAO",
    "NU_NOTA_REDACAO",
]
SOURCE_FILE = "source_file"
RAW_WITH_SOURCE = RAW_COLUMNS + [SOURCE_FILE]

REGISTRATION_KEY = ["NU_INSCRICAO", "NU_ANO"]

# The nine school attributes; together they are the school natural key, in key order.
SCHOOL_KEY = [
    "TP_ESCOLA", "TP_ENSINO", "CO_MUNICIPIO_ESC", "NO_MUNICIPIO_ESC", "CO_UF_ESC",
    "SG_UF_ESC", "TP_DEPENDENCIA_ADM_ESC", "TP_LOCALIZACAO_ESC", "TP_SIT_FUNC_ESC",
]

# Scores in the order the mean score adds them: natural sciences, humanities, languages,
# mathematics, essay.
SCORE_COLUMNS = ["NU_NOTA_CN", "NU_NOTA_CH", "NU_NOTA_LC", "NU_NOTA_MT", "NU_NOTA_REDACAO"]
ATTENDANCE_COLUMNS = ["TP_PRESENCA_CN", "TP_PRESENCA_CH", "TP_PRESENCA_LC", "TP_PRESENCA_MT"]
ESSAY_STATUS = "TP_STATUS_REDACAO"

# Attendance code for an absent candidate and the essay status of an absent essay.
ABSENT_ATTENDANCE_CODE = 0
ABSENT_ESSAY_STATUS = 4

# The 23 columns every cleaned registration keeps, in warehouse order.
CLEAN_COLUMNS = (
    ["NU_INSCRICAO", "NU_ANO", "TP_SEXO", "TP_COR_RACA"]
    + SCHOOL_KEY
    + SCORE_COLUMNS
    + ATTENDANCE_COLUMNS
    + [ESSAY_STATUS]
)

# Coded variables the warehouse decodes with the yearly dictionary.
CODEBOOK_VARIABLES = [
    "TP_COR_RACA", "TP_ESCOLA", "TP_ENSINO", "TP_DEPENDENCIA_ADM_ESC",
    "TP_LOCALIZACAO_ESC", "TP_SIT_FUNC_ESC", "TP_PRESENCA_CN", "TP_STATUS_REDACAO",
]

# Subject suffixes of the fact columns and the short names used by reports.
SUBJECTS = [
    # (raw suffix, fact suffix, report name)
    ("CN", "Natureza", "natureza"),
    ("CH", "Humanas", "humanas"),
    ("LC", "Linguagens", "linguagens"),
    ("MT", "Matematica", "matematica"),
    ("REDACAO", "Redacao", "redacao"),
]
FACT_SCORES = [f"Nota_{s}" for _, s, _ in SUBJECTS]
FACT_ATTENDANCE = [f"Presenca_{s}" for _, s, _ in SUBJECTS[:4]]

# Dictionary worksheet layout: the data dictionary is sheet 0, data start at row 6.
DICTIONARY_SHEET_POS = 0
DICTIONARY_FIRST_DATA_ROW = 6
SHEET_CELLS = ["cell_a", "cell_b", "cell_c", "cell_d", "cell_e", "cell_f"]

# School dimension: decoded labels and the variable each one decodes.
SCHOOL_LABELS = [
    ("TP_ESCOLA", "Tipo_Escola"),
    ("TP_ENSINO", "Tipo_Ensino"),
    ("TP_DEPENDENCIA_ADM_ESC", "Dep_Adm"),
    ("TP_LOCALIZACAO_ESC", "Localizacao"),
    ("TP_SIT_FUNC_ESC", "Situacao_Funcionamento"),
]

# Lookup dimensions: (dataset, codebook variable, id column, label column).
LOOKUP_DIMENSIONS = [
    ("dim_ethnicity", "TP_COR_RACA", "ID_Cor_Raca", "Cor_Raca"),
    ("dim_attendance", "TP_PRESENCA_CN", "ID_Presenca", "Descricao_Presenca"),
    ("dim_essay_status", "TP_STATUS_REDACAO", "ID_Status_Redacao", "Status_Redacao"),
]

DIM_SCHOOL_SCHEMA = T.StructType([
    T.StructField("ID_Escola", T.IntegerType()),
    T.StructField("Tipo_Escola", T.StringType()),
    T.StructField("Tipo_Ensino", T.StringType()),
    T.StructField("Codigo_Municipio", T.IntegerType()),
    T.StructField("Nome_Municipio", T.StringType()),
    T.StructField("Codigo_UF", T.ShortType()),
    T.StructField("Sigla_UF", T.StringType()),
    T.StructField("Dep_Adm", T.StringType()),
    T.StructField("Localizacao", T.StringType()),
    T.StructField("Situacao_Funcionamento", T.StringType()),
])

FACT_SCHEMA = T.StructType(
    [
        T.StructField("Numero_Inscricao", T.StringType()),
        T.StructField("Ano", T.ShortType()),
        T.StructField("Sexo", T.StringType()),
        T.StructField("ID_Cor_Raca", T.ShortType()),
        T.StructField("ID_Escola", T.IntegerType()),
    ]
    + [T.StructField(c, T.DecimalType(5, 1)) for c in FACT_SCORES]
    + [T.StructField(c, T.ShortType()) for c in FACT_ATTENDANCE]
    + [
        T.StructField("Flag_Falta", T.BooleanType()),
        T.StructField("ID_Status_Redacao", T.ShortType()),
        T.StructField("Nota_Media", T.DoubleType()),
    ]
)

# Declared maximum text widths of the serving tables, in characters.
MAX_LENGTHS = {
    "Numero_Inscricao": 12,
    "Sexo": 1,
    "Tipo_Escola": 13,
    "Tipo_Ensino": 43,
    "Nome_Municipio": 150,
    "Sigla_UF": 2,
    "Dep_Adm": 9,
    "Localizacao": 6,
    "Situacao_Funcionamento": 34,
    "Cor_Raca": 13,
    "Descricao_Presenca": 18,
    "Status_Redacao": 31,
}

# Serving tables in load order (dimensions before the fact) with their row keys.
STAR_TABLES = [
    ("dim_school", ["ID_Escola"]),
    ("dim_ethnicity", ["ID_Cor_Raca"]),
    ("dim_attendance", ["ID_Presenca"]),
    ("dim_essay_status", ["ID_Status_Redacao"]),
    ("fact_exam", ["Numero_Inscricao", "Ano"]),
]

"""The star schema: current registrations, school key map, four dimensions and the fact.

Plan shape at scale:

* current registrations: an exchange of key hashes finds the registrations that came more
  than once, and only their lines are exchanged whole; the delivery manifest (one row per
  file) is broadcast after a size check;
* school key map: a distinct over the nine blank-filled school columns (partial
  aggregation map-side, so the hot "no school" combination costs nothing), then dense
  numbering by range partitioning (no single-partition window), written once;
* fact: the written key map is joined to the registrations (broadcast when its size is
  proven small, by hash otherwise), then one projection types every column;
* lookup dimensions and school labels: codebook slices, small and fixed in size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from examforge import spec
from examforge.functions.codes import to_code
from examforge.functions.scores import parse_score_decimal
from examforge.functions.text import blank_to_null, null_to_blank
from examforge.operators.joins import bounded_broadcast, decode_columns, join_on_key_map
from examforge.operators.ordering import dense_key
from examforge.operators.projection import require_columns
from examforge.operators.versions import latest_version, repeated_keys, split_repeated
from examforge.plans.codebook import latest_labels_of
from examforge.plans.microdata import absence_flag, mean_score
from examforge.sources.storage import checkpointed


def with_delivery_time(raw: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Attach each line's ``delivered_at`` from the manifest (NULL for unlisted files)."""
    manifest = deliveries.select(F.col("source_file").alias("_file"), "delivered_at")
    joined = raw.join(bounded_broadcast(manifest), F.col(spec.SOURCE_FILE) == F.col("_file"), "left")
    return joined.drop("_file")


def current_registrations(raw: DataFrame, deliveries: DataFrame) -> DataFrame:
    """One raw line per (NU_INSCRICAO, NU_ANO), all raw columns as given.

    The line of the latest delivered file wins, ties to the greatest file name; identical
    lines collapse; two different lines of one file are ordered by their columns as text,
    in table order, NULL first, and the smallest wins.
    """
    require_columns(raw, spec.REGISTRATION_KEY + [spec.SOURCE_FILE], "raw microdata")
    once, repeated = split_repeated(raw, spec.REGISTRATION_KEY, checkpointed(repeated_keys(raw, spec.REGISTRATION_KEY)))
    return once.unionByName(current_lines(repeated, deliveries))


def current_lines(raw: DataFrame, deliveries: DataFrame) -> DataFrame:
    """What ``current_registrations`` returns, for few lines: all of them are exchanged."""
    timed = with_delivery_time(raw, deliveries)
    order = ([F.col("delivered_at").desc_nulls_last(), F.col(spec.SOURCE_FILE).desc_nulls_last()]
             + [F.col(c).asc_nulls_first() for c in raw.columns if c != spec.SOURCE_FILE])
    return latest_version(timed, spec.REGISTRATION_KEY, order).drop("delivered_at")


def school_combinations(registrations: DataFrame) -> DataFrame:
    """Distinct blank-filled school natural keys (NULL and '' are one value)."""
    return registrations.select(*[null_to_blank(c).alias(c) for c in spec.SCHOOL_KEY]).distinct()


def school_key_map(registrations: DataFrame) -> DataFrame:
    """The nine blank-filled school values and ``ID_Escola``, numbered 1..N in ascending
    order of the nine values, column by column, by code point."""
    return dense_key(school_combinations(registrations), spec.SCHOOL_KEY, "ID_Escola")


def dim_school(key_map: DataFrame, codebook: DataFrame) -> DataFrame:
    """School dimension: key, five decoded labels (latest year listing the code, else '')
    and the four location columns typed."""
    labels = latest_labels_of(codebook, [code for code, _ in spec.SCHOOL_LABELS])
    decoded = decode_columns(key_map, labels, spec.SCHOOL_LABELS)
    return decoded.select(
        F.col("ID_Escola").cast("int"),
        "Tipo_Escola",
        "Tipo_Ensino",
        to_code(blank_to_null("CO_MUNICIPIO_ESC"), "int").alias("Codigo_Municipio"),
        F.col("NO_MUNICIPIO_ESC").alias("Nome_Municipio"),
        to_code(blank_to_null("CO_UF_ESC"), "smallint").alias("Codigo_UF"),
        F.col("SG_UF_ESC").alias("Sigla_UF"),
        "Dep_Adm",
        "Localizacao",
        "Situacao_Funcionamento",
    )


def lookup_dimension(codebook: DataFrame, variable: str, id_col: str, label_col: str) -> DataFrame:
    """One row per code of ``variable`` over all years, with the latest year's label.

    Codes listed in the dictionary appear whether or not any registration uses them.
    Spellings of one number, such as 1 and 01, are one code; codes that are not numbers
    have no key and a row each.
    """
    codes = codebook.where(F.col("Nome_Var") == variable).withColumn(id_col, to_code("Valor", "smallint"))
    return (codes.groupBy(id_col, F.when(F.col(id_col).isNull(), F.col("Valor")).alias("_other"))
            .agg(F.max(F.struct("Ano", "Desc_Valor")).alias("_latest"))
            .select(id_col, F.col("_latest.Desc_Valor").alias(label_col)))


def typed_fact(keyed: DataFrame, extra: Sequence[Column] = ()) -> DataFrame:
    """Type registrations that already carry ``ID_Escola`` into fact rows (one projection).

    Scores become DECIMAL(5,1) with ',' read as decimal mark and NULL or unreadable as 0;
    codes become small integers (NULL when not integer); the flag and the mean follow the
    cleaning rules on the zero-filled score text.
    """
    scores = [
        F.coalesce(parse_score_decimal(f"NU_NOTA_{raw}"), F.lit(0).cast("decimal(5,1)"))
        .alias(f"Nota_{fact}")
        for raw, fact, _ in spec.SUBJECTS
    ]
    attendance = [to_code(f"TP_PRESENCA_{raw}").alias(f"Presenca_{fact}")
                  for raw, fact, _ in spec.SUBJECTS[:4]]
    return keyed.select(
        F.col("NU_INSCRICAO").alias("Numero_Inscricao"),
        to_code("NU_ANO").alias("Ano"),
        F.col("TP_SEXO").alias("Sexo"),
        to_code("TP_COR_RACA").alias("ID_Cor_Raca"),
        F.col("ID_Escola").cast("int"),
        *scores,
        *attendance,
        absence_flag().alias("Flag_Falta"),
        to_code(spec.ESSAY_STATUS).alias("ID_Status_Redacao"),
        mean_score().alias("Nota_Media"),
        *extra,
    )


def fact_exam(registrations: DataFrame, key_map: DataFrame) -> DataFrame:
    """The typed exam fact, one row per registration, with its school key from the
    written key map (no row is lost: NULL and '' match)."""
    return typed_fact(join_on_key_map(registrations, key_map, spec.SCHOOL_KEY, "ID_Escola"))

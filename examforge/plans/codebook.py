"""The codebook: yearly dictionary worksheet rows -> one clean label per (year, variable, code).

The dictionary workbooks use merged cells: a variable's name appears only on its first
code row. The name is carried down by row number within each workbook's dictionary sheet,
then names, codes and labels are cleaned (outer spaces stripped, then line feeds deleted,
in that order), and only the coded variables the warehouse decodes are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examforge import spec
from examforge.functions.text import remove_newlines, sentinel_to_null, trim_spaces
from examforge.operators.ordering import forward_fill

# Exactly four digits in the workbook file name give the dictionary's exam year.
_YEAR_IN_NAME = r"(?<![0-9])([0-9]{4})(?![0-9])"


def dictionary_entries(sheets: DataFrame, variables=tuple(spec.CODEBOOK_VARIABLES)) -> DataFrame:
    """Cleaned dictionary rows before any duplicate or conflict is resolved.

    Columns: workbook, Ano, row_num, Nome_Var, Valor, Desc_Valor. Only the dictionary
    sheet's data rows count. Filtering on the variable happens after the fill, since
    continuation rows carry no name of their own.
    """
    rows = sheets.where((F.col("sheet_pos") == spec.DICTIONARY_SHEET_POS)
                        & (F.col("row_num") >= spec.DICTIONARY_FIRST_DATA_ROW))
    rows = rows.select(
        "workbook", "sheet", "row_num",
        sentinel_to_null("cell_a").alias("Nome_Var"),
        F.col("cell_c").alias("Valor"),
        F.col("cell_d").alias("Desc_Valor"),
    )
    filled = forward_fill(rows, ["Nome_Var"], order=["row_num"], partition=["workbook", "sheet"])
    cleaned = filled.select(
        "workbook",
        F.regexp_extract("workbook", _YEAR_IN_NAME, 1).try_cast("smallint").alias("Ano"),
        "row_num",
        *[remove_newlines(trim_spaces(c)).alias(c) for c in ["Nome_Var", "Valor", "Desc_Valor"]],
    )
    return cleaned.where(F.col("Nome_Var").isin(*variables) & F.col("Valor").isNotNull())


def variable_catalog(sheets: DataFrame) -> DataFrame:
    """One row per (Ano, Nome_Var) of the dictionary sheet: the variable's description,
    declared size and type (from its first row; merged cells leave them blank below) and
    the number of distinct codes listed for it. Section titles (a name and nothing else)
    are not variables."""
    rows = sheets.where((F.col("sheet_pos") == spec.DICTIONARY_SHEET_POS)
                        & (F.col("row_num") >= spec.DICTIONARY_FIRST_DATA_ROW))
    rows = rows.select("workbook", "sheet", "row_num",
                       sentinel_to_null("cell_a").alias("Nome_Var"), "cell_b", "cell_c", "cell_e",
                       "cell_f", F.col("cell_a").isNotNull().alias("_head"))
    filled = forward_fill(rows, ["Nome_Var"], order=["row_num"], partition=["workbook", "sheet"])
    clean = filled.select(
        F.regexp_extract("workbook", _YEAR_IN_NAME, 1).try_cast("smallint").alias("Ano"),
        "row_num", "_head",
        *[remove_newlines(trim_spaces(c)).alias(n) for c, n in
          [("Nome_Var", "Nome_Var"), ("cell_b", "Descricao"), ("cell_c", "Valor"),
           ("cell_e", "Tamanho"), ("cell_f", "Tipo")]])
    heads = clean.where(F.col("_head") & F.col("Nome_Var").isNotNull()
                        & (F.col("Descricao").isNotNull() | F.col("Tamanho").isNotNull()
                           | F.col("Tipo").isNotNull()))
    first = heads.groupBy("Ano", "Nome_Var").agg(
        F.min(F.struct("row_num", "Descricao", "Tamanho", "Tipo")).alias("_first"))
    codes = (clean.where(F.col("Nome_Var").isNotNull() & F.col("Valor").isNotNull())
             .groupBy("Ano", "Nome_Var").agg(F.count_distinct("Valor").alias("codes")))
    return (first.join(codes, ["Ano", "Nome_Var"], "left")
            .select("Ano", "Nome_Var", "_first.Descricao", "_first.Tamanho", "_first.Tipo",
                    F.coalesce("codes", F.lit(0)).cast("long").alias("codes")))


def build_codebook(entries: DataFrame) -> DataFrame:
    """One row per (Ano, Nome_Var, Valor); the label on the lowest row number wins."""
    return (entries.groupBy("Ano", "Nome_Var", "Valor")
            .agg(F.min(F.struct("row_num", "Desc_Valor")).alias("_first"))
            .select("Ano", "Nome_Var", "Valor", F.col("_first.Desc_Valor").alias("Desc_Valor")))


def label_conflicts(entries: DataFrame) -> DataFrame:
    """Codes whose label is not the same everywhere: one row per (Ano, Nome_Var, Valor, kind).

    ``conflict``: the year's dictionary gives the code several labels. ``changed``: its label
    differs from that of the year before. A code's label is the one on the lowest row number,
    ``first_label``, which the codebook keeps; ``labels`` lists those that differ, by code
    point. Rows without a label do not count.
    """
    codes = entries.where(F.col("Desc_Valor").isNotNull()).groupBy("Ano", "Nome_Var", "Valor").agg(
        F.array_sort(F.collect_set("Desc_Valor")).alias("labels"),
        F.min(F.struct("row_num", "Desc_Valor"))["Desc_Valor"].alias("first_label"))
    before = codes.select((F.col("Ano") + 1).cast("smallint").alias("Ano"), "Nome_Var", "Valor",
                          F.col("first_label").alias("_before"))
    changed = codes.join(before, ["Ano", "Nome_Var", "Valor"]).where(F.col("first_label") != F.col("_before"))
    key = ["Ano", "Nome_Var", "Valor"]
    return (codes.where(F.size("labels") > 1).select(*key, F.lit("conflict").alias("kind"), "labels", "first_label")
            .union(changed.select(*key, F.lit("changed").alias("kind"),
                                  F.array_sort(F.array("first_label", "_before")).alias("labels"), "first_label")))


def latest_labels(codebook: DataFrame, variable: str) -> DataFrame:
    """One row per code of ``variable``: Valor and the Desc_Valor of the latest year listing it."""
    return latest_labels_of(codebook, [variable]).select("Valor", "Desc_Valor")


def latest_labels_of(codebook: DataFrame, variables) -> DataFrame:
    """One row per (Nome_Var, Valor) of ``variables``, labelled from the latest year listing it."""
    return (codebook.where(F.col("Nome_Var").isin(*variables))
            .groupBy("Nome_Var", "Valor")
            .agg(F.max(F.struct("Ano", "Desc_Valor")).alias("_latest"))
            .select("Nome_Var", "Valor", F.col("_latest.Desc_Valor").alias("Desc_Valor")))


def codebook_year_diff(codebook: DataFrame) -> DataFrame:
    """Codes added, removed or relabelled between consecutive dictionary years.

    Each year's codes are compared with the previous calendar year's by a full outer join
    on (year, variable, code); the codebook is small and fixed in size.
    """
    years = codebook.select("Ano").distinct()
    pairs = years.select(F.col("Ano").alias("Ano")).join(
        years.select((F.col("Ano") + 1).cast("smallint").alias("Ano")), "Ano")
    new = codebook.join(pairs, "Ano").select(
        "Ano", "Nome_Var", "Valor", F.col("Desc_Valor").alias("new_label"), F.lit(True).alias("_in_new"))
    old = codebook.select(
        (F.col("Ano") + 1).cast("smallint").alias("Ano"), "Nome_Var", "Valor",
        F.col("Desc_Valor").alias("old_label"), F.lit(True).alias("_in_old")).join(pairs, "Ano")
    both = new.join(old, ["Ano", "Nome_Var", "Valor"], "full_outer")
    change = (F.when(F.col("_in_old").isNull(), F.lit("added"))
              .when(F.col("_in_new").isNull(), F.lit("removed"))
              .when(~F.col("old_label").eqNullSafe(F.col("new_label")), F.lit("relabelled")))
    return (both.select("Ano", "Nome_Var", "Valor", change.alias("change"), "old_label", "new_label")
            .where(F.col("change").isNotNull()))

"""Score and attendance reports over the exam fact.

Every report is one scan of the typed fact (only the columns it needs reach the Parquet
reader), a partial aggregation on each task and a tiny final aggregation; lookups of
dimension labels are size-checked broadcasts. Means are doubles; decimal scores are summed
exactly and divided once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from examforge import spec
from examforge.functions.ratios import percentage, safe_mean
from examforge.operators.aggregates import absence_percentage, count_rows, count_where, mean_by
from examforge.operators.joins import join_dimension, rows_at_max
from examforge.plans.warehouse import Warehouse


def not_absent() -> F.Column:
    """Rows whose absence flag is false; true and NULL flags are left out."""
    return ~F.col("Flag_Falta")


def present_in(fact_subject: str) -> F.Column:
    """The subject's own attendance rule: attendance code not 0 (essay: status not 4)."""
    if fact_subject == "Redacao":
        return F.col("ID_Status_Redacao") != spec.ABSENT_ESSAY_STATUS
    return F.col(f"Presenca_{fact_subject}") != spec.ABSENT_ATTENDANCE_CODE


def _subject_means(present: bool, suffix: str = "") -> list[F.Column]:
    out = []
    for _, subject, _ in spec.SUBJECTS:
        score = F.col(f"Nota_{subject}")
        value = F.when(present_in(subject), score) if present else score
        out.append(safe_mean(value).alias(f"Media_{subject}{suffix}"))
    return out


# The reports that answer the warehouse's questions ------------------------------------

def top_mean_candidates(fact: DataFrame) -> DataFrame:
    """Every registration at the highest mean score; ties kept, compared exactly."""
    return rows_at_max(fact.select("Numero_Inscricao", "Nota_Media"), "Nota_Media")


def overall_mean(fact: DataFrame) -> DataFrame:
    return fact.agg(safe_mean("Nota_Media").alias("Media_Geral"))


def overall_mean_present(fact: DataFrame) -> DataFrame:
    return fact.where(not_absent()).agg(safe_mean("Nota_Media").alias("Media_Geral"))


def absence_rate(fact: DataFrame) -> DataFrame:
    return fact.agg(absence_percentage().alias("Perc_Faltas"))


def registration_total(fact: DataFrame) -> DataFrame:
    return fact.agg(count_rows().alias("Total"))


def subject_means(fact: DataFrame) -> DataFrame:
    return fact.agg(*_subject_means(present=False))


def subject_means_present(fact: DataFrame) -> DataFrame:
    return fact.agg(*_subject_means(present=True))


def mean_by_sex(fact: DataFrame) -> DataFrame:
    return mean_by(fact, ["Sexo"], "Nota_Media", "Nota_Media")


def mean_by_sex_present(fact: DataFrame) -> DataFrame:
    return mean_by(fact.where(not_absent()), ["Sexo"], "Nota_Media", "Nota_Media")


def with_ethnicity_label(fact: DataFrame, dim_ethnicity: DataFrame) -> DataFrame:
    return join_dimension(fact, dim_ethnicity, "ID_Cor_Raca", "ID_Cor_Raca", ["Cor_Raca"])


def mean_by_ethnicity(fact: DataFrame, dim_ethnicity: DataFrame) -> DataFrame:
    labelled = with_ethnicity_label(fact.select("ID_Cor_Raca", "Nota_Media"), dim_ethnicity)
    return mean_by(labelled, ["Cor_Raca"], "Nota_Media", "Nota_Media")


def mean_by_ethnicity_present(fact: DataFrame, dim_ethnicity: DataFrame) -> DataFrame:
    present = fact.where(not_absent()).select("ID_Cor_Raca", "Nota_Media")
    return mean_by(with_ethnicity_label(present, dim_ethnicity), ["Cor_Raca"], "Nota_Media",
                   "Nota_Media")


def exam_summary_scalars(fact: DataFrame) -> DataFrame:
    """Every single-value answer in one row, from one pass over the fact."""
    return fact.agg(
        count_rows().alias("Total"),
        absence_percentage().alias("Perc_Faltas"),
        safe_mean("Nota_Media").alias("Media_Geral"),
        safe_mean(F.when(not_absent(), F.col("Nota_Media"))).alias("Media_Geral_Presentes"),
        F.max("Nota_Media").alias("Max_Nota_Media"),
        *_subject_means(present=False),
        *_subject_means(present=True, suffix="_Presentes"),
    )


# Breakdowns by year, school and background ----------------------------------------------

def mean_by_year(fact: DataFrame) -> DataFrame:
    return fact.groupBy("Ano").agg(
        count_rows().alias("registrations"),
        absence_percentage().alias("perc_absent"),
        safe_mean("Nota_Media").alias("mean_all"),
        safe_mean(F.when(not_absent(), F.col("Nota_Media"))).alias("mean_present"),
    )


def mean_by_state_present(fact_school: DataFrame) -> DataFrame:
    return (fact_school.where(not_absent()).groupBy("Ano", "Sigla_UF")
            .agg(count_rows().alias("candidates"), safe_mean("Nota_Media").alias("Nota_Media")))


def mean_by_school_type(fact_school: DataFrame) -> DataFrame:
    return fact_school.groupBy("Tipo_Escola").agg(
        count_rows().alias("registrations"),
        safe_mean("Nota_Media").alias("mean_all"),
        safe_mean(F.when(not_absent(), F.col("Nota_Media"))).alias("mean_present"),
    )


def mean_by_admin_dependency(fact_school: DataFrame) -> DataFrame:
    return (fact_school.where(not_absent()).groupBy("Ano", "Dep_Adm")
            .agg(count_rows().alias("candidates"), safe_mean("Nota_Media").alias("Nota_Media")))


def mean_by_location(fact_school: DataFrame) -> DataFrame:
    return fact_school.groupBy("Localizacao").agg(
        count_rows().alias("registrations"), *_subject_means(present=True))


def state_subject_means_present(fact_school: DataFrame) -> DataFrame:
    return fact_school.groupBy("Ano", "Sigla_UF").agg(*_subject_means(present=True))


def sex_ethnicity_rollup(fact: DataFrame, dim_ethnicity: DataFrame) -> DataFrame:
    """Detail per (Sexo, Cor_Raca) at level 0, subtotal per Sexo at level 1, total at level 2."""
    labelled = with_ethnicity_label(fact.where(not_absent()).select("Sexo", "ID_Cor_Raca", "Nota_Media"),
                                    dim_ethnicity)
    rolled = labelled.rollup("Sexo", "Cor_Raca").agg(
        F.grouping_id().alias("_gid"), count_rows().alias("candidates"),
        safe_mean("Nota_Media").alias("Nota_Media"))
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2).cast("int")
    return rolled.select("Sexo", "Cor_Raca", level.alias("level"), "candidates", "Nota_Media")


def sex_gap_by_state(fact_school: DataFrame) -> DataFrame:
    present = fact_school.where(not_absent())
    grouped = present.groupBy("Ano", "Sigla_UF").agg(
        safe_mean(F.when(F.col("Sexo") == "F", F.col("Nota_Media"))).alias("mean_f"),
        safe_mean(F.when(F.col("Sexo") == "M", F.col("Nota_Media"))).alias("mean_m"),
    )
    return grouped.withColumn("gap", F.col("mean_f") - F.col("mean_m"))


def year_over_year_by_state(state_means: DataFrame) -> DataFrame:
    """Each state's mean against the same state's mean of the previous calendar year."""
    prev = state_means.select((F.col("Ano") + 1).cast("smallint").alias("Ano"), "Sigla_UF",
                              F.col("Nota_Media").alias("prev_mean"))
    joined = state_means.select("Ano", "Sigla_UF", "Nota_Media").join(
        prev, ["Ano", "Sigla_UF"], "left")
    return joined.withColumn("change", F.col("Nota_Media") - F.col("prev_mean"))


def absence_by_exam_day(fact: DataFrame) -> DataFrame:
    def absent(c: str) -> F.Column:
        return F.coalesce(F.col(c) == spec.ABSENT_ATTENDANCE_CODE, F.lit(False))

    day1 = absent("Presenca_Humanas") | absent("Presenca_Linguagens")
    day2 = absent("Presenca_Natureza") | absent("Presenca_Matematica")
    return fact.groupBy("Ano").agg(
        count_rows().alias("registrations"),
        count_where(day1 & ~day2).alias("day1_only"),
        count_where(~day1 & day2).alias("day2_only"),
        count_where(day1 & day2).alias("both_days"),
        count_where(~day1 & ~day2).alias("neither"),
    )


def _subject_rows(fact: DataFrame, with_essay: bool = True) -> DataFrame:
    """Unpivot the fact to one row per (registration, subject): Ano, subject, score, code."""
    subjects = spec.SUBJECTS if with_essay else spec.SUBJECTS[:4]
    cols = []
    for _, subject, name in subjects:
        code = "ID_Status_Redacao" if subject == "Redacao" else f"Presenca_{subject}"
        cols.append(F.struct(F.lit(name).alias("subject"), F.col(f"Nota_{subject}").alias("score"),
                             F.col(code).alias("code")))
    return fact.select("Ano", F.explode(F.array(*cols)).alias("_s")).select("Ano", "_s.*")


def attendance_code_crosstab(fact: DataFrame, dim_attendance: DataFrame) -> DataFrame:
    counts = (_subject_rows(fact, with_essay=False).groupBy("Ano", "subject", "code")
              .agg(count_rows().alias("registrations")))
    labelled = join_dimension(counts, dim_attendance, "code", "ID_Presenca", ["Descricao_Presenca"])
    return labelled.select("Ano", "subject", "code", F.col("Descricao_Presenca").alias("label"),
                           "registrations")


def essay_status_breakdown(fact: DataFrame, dim_essay_status: DataFrame) -> DataFrame:
    counts = fact.groupBy("Ano", "ID_Status_Redacao").agg(count_rows().alias("registrations"))
    per_year = Window.partitionBy("Ano")
    shared = counts.withColumn("share", percentage(F.col("registrations"),
                                                   F.sum("registrations").over(per_year)))
    labelled = join_dimension(shared, dim_essay_status, "ID_Status_Redacao", "ID_Status_Redacao",
                              ["Status_Redacao"])
    return labelled.select("Ano", "ID_Status_Redacao", "Status_Redacao", "registrations", "share")


def present_scores(fact: DataFrame) -> DataFrame:
    """(Ano, subject, score) of candidates present in that subject (code 1; essay status 1)."""
    return _subject_rows(fact).where(F.col("code") == 1).select("Ano", "subject", "score")


def subject_score_histogram(fact: DataFrame, width: int = 50, top: int = 1000) -> DataFrame:
    """Candidates per bin of ``width`` points; the ``top`` score itself belongs to the bin below it."""
    start = F.when(F.col("score") == top, top - width).otherwise(F.floor(F.col("score") / width) * width).cast("int")
    return (present_scores(fact).groupBy("Ano", "subject", start.alias("bin_start"))
            .agg(count_rows().alias("candidates")))


def subject_correlation_matrix(fact: DataFrame) -> DataFrame:
    """Pearson correlation per year for each unordered pair of the five subjects."""
    all_present = F.lit(True)
    for c in spec.FACT_ATTENDANCE:
        all_present = all_present & (F.col(c) == 1)
    rows = fact.where(all_present & (F.col("ID_Status_Redacao") == 1))
    names = [(f"Nota_{s}", n) for _, s, n in spec.SUBJECTS]
    aggs, pairs = [count_rows().alias("n")], []
    for i, (a, na) in enumerate(names):
        aggs.append(F.var_samp(F.col(a).cast("double")).alias(f"_v{i}"))
        for j in range(i + 1, len(names)):
            b, nb = names[j]
            aggs.append(F.corr(F.col(a).cast("double"), F.col(b).cast("double")).alias(f"_c{i}{j}"))
            pairs.append((i, j, na, nb))
    stats = rows.groupBy("Ano").agg(*aggs)
    entries = [
        F.struct(F.lit(na).alias("subject_a"), F.lit(nb).alias("subject_b"),
                 F.when((F.col(f"_v{i}") > 0) & (F.col(f"_v{j}") > 0), F.col(f"_c{i}{j}"))
                 .alias("corr"))
        for i, j, na, nb in pairs
    ]
    return (stats.select("Ano", "n", F.explode(F.array(*entries)).alias("_p"))
            .select("Ano", "_p.subject_a", "_p.subject_b", "n", "_p.corr"))


# Jobs ------------------------------------------------------------------------------

def _fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Warehouse(spark, tables_dir).fact()


def run_top_mean_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registrations at the highest mean score."""
    return top_mean_candidates(_fact(spark, tables_dir))


def run_overall_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of the mean score, absentees included."""
    return overall_mean(_fact(spark, tables_dir))


def run_overall_mean_present(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of the mean score over registrations not flagged absent."""
    return overall_mean_present(_fact(spark, tables_dir))


def run_absence_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percentage of registrations flagged absent."""
    return absence_rate(_fact(spark, tables_dir))


def run_registration_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of registrations."""
    return registration_total(_fact(spark, tables_dir))


def run_subject_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of each test and the essay, absentees included with zero."""
    return subject_means(_fact(spark, tables_dir))


def run_subject_means_present(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of each test and the essay without that test's absentees."""
    return subject_means_present(_fact(spark, tables_dir))


def run_mean_by_sex(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean score per sex."""
    return mean_by_sex(_fact(spark, tables_dir))


def run_mean_by_sex_present(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean score per sex, absentees left out."""
    return mean_by_sex_present(_fact(spark, tables_dir))


def run_mean_by_ethnicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean score per ethnicity label."""
    w = Warehouse(spark, tables_dir)
    return mean_by_ethnicity(w.fact(), w.dim_ethnicity())


def run_mean_by_ethnicity_present(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean score per ethnicity label, absentees left out."""
    w = Warehouse(spark, tables_dir)
    return mean_by_ethnicity_present(w.fact(), w.dim_ethnicity())


def run_exam_summary_scalars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All single-value answers in one row."""
    return exam_summary_scalars(_fact(spark, tables_dir))


def run_mean_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registrations, absence rate and means per exam year."""
    return mean_by_year(_fact(spark, tables_dir))


def run_mean_by_state_present(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean score and head count per school state and year, absentees left out."""
    return mean_by_state_present(Warehouse(spark, tables_dir).fact_with_school(["Sigla_UF"]))


def run_mean_by_school_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean score per school type label, with and without absentees."""
    return mean_by_school_type(Warehouse(spark, tables_dir).fact_with_school(["Tipo_Escola"]))


def run_mean_by_admin_dependency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean score per school administration label and year, absentees left out."""
    return mean_by_admin_dependency(Warehouse(spark, tables_dir).fact_with_school(["Dep_Adm"]))


def run_mean_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-test means by school location label, each without its own absentees."""
    return mean_by_location(Warehouse(spark, tables_dir).fact_with_school(["Localizacao"]))


def run_state_subject_means_present(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state and year, each test's mean without its own absentees."""
    return state_subject_means_present(Warehouse(spark, tables_dir).fact_with_school(["Sigla_UF"]))


def run_sex_ethnicity_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean score by sex and ethnicity with subtotals per sex and a grand total."""
    w = Warehouse(spark, tables_dir)
    return sex_ethnicity_rollup(w.fact(), w.dim_ethnicity())


def run_sex_gap_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Female minus male mean score per state and year."""
    return sex_gap_by_state(Warehouse(spark, tables_dir).fact_with_school(["Sigla_UF"]))


def run_year_over_year_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change of each state's mean score from the previous exam year."""
    return year_over_year_by_state(run_mean_by_state_present(spark, tables_dir))


def run_absence_by_exam_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registrations missing day 1, day 2, both or neither, per year."""
    return absence_by_exam_day(_fact(spark, tables_dir))


def run_attendance_code_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registrations per test and attendance code, with the code's label."""
    w = Warehouse(spark, tables_dir)
    return attendance_code_crosstab(w.fact(), w.dim_attendance())


def run_essay_status_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registrations per essay status and year, with label and share."""
    w = Warehouse(spark, tables_dir)
    return essay_status_breakdown(w.fact(), w.dim_essay_status())


def run_subject_score_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of present candidates in 50-point bins per year and subject."""
    return subject_score_histogram(_fact(spark, tables_dir))


def run_subject_correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation between subject scores per year."""
    return subject_correlation_matrix(_fact(spark, tables_dir))

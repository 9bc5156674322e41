"""The warehouse refresh: raw tables -> codebook, cleaned microdata, star schema.

Each step reads its inputs, writes one dataset and is committed on its own, in the order
dictionary, microdata, dimensions, fact. Steps are keyed by a fingerprint of the raw
inputs, so a run stopped at any point and started again skips the steps already committed
and redoes only the rest; a second refresh of unchanged inputs finds everything done.
The school key map is written once and the fact reads it back, so fact and school
dimension agree on every key.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from examforge import spec
from examforge.operators.versions import repeated_keys, split_repeated
from examforge.plans import codebook as cb
from examforge.plans import star
from examforge.plans.microdata import clean_microdata
from examforge.sources.csv import csv_scan
from examforge.sources.storage import Datasets, input_fingerprint
from examforge.sources.tables import (DICTIONARY_SHEETS, EXAM_DELIVERIES, EXAM_ROWS, RAW_TABLES,
                                      read_table, table_path)
from examforge.sources.workbook import workbook_scan

# Datasets of a refresh, in the order they are written.
REFRESH_DATASETS = ["codebook", "microdata", "dim_school", "dim_ethnicity", "dim_attendance",
                    "dim_essay_status", "fact_exam"]


class Warehouse:
    """The datasets derived from one folder of raw tables."""

    def __init__(self, spark: SparkSession, tables_dir: str, datasets: Datasets | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        self.datasets = datasets or Datasets(spark)
        self.build = input_fingerprint(spark, [table_path(tables_dir, t) for t in RAW_TABLES])
        self._made: dict[str, DataFrame] = {}

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    def write_dataset(self, name: str, make, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write (once per input build) and read back a dataset derived from the raw tables."""
        return self._dataset(name, make, partition_by)

    def _dataset(self, name: str, make, partition_by: Sequence[str] = ()) -> DataFrame:
        if name not in self._made:
            self._made[name] = self.datasets.materialize(name, self.build, make, partition_by)
        return self._made[name]

    # Dictionary -------------------------------------------------------------------
    def dictionary_entries(self) -> DataFrame:
        return cb.dictionary_entries(self.raw(DICTIONARY_SHEETS))

    def codebook(self) -> DataFrame:
        """The codebook; conflicting labels found while building it are recorded alongside."""
        self.codebook_conflicts()
        return self._dataset("codebook", lambda: cb.build_codebook(self.dictionary_entries()))

    def codebook_conflicts(self) -> DataFrame:
        return self._dataset("codebook_conflicts",
                             lambda: cb.label_conflicts(self.dictionary_entries()))

    # Microdata --------------------------------------------------------------------
    def microdata(self) -> DataFrame:
        return self._dataset("microdata", lambda: clean_microdata(self.raw(EXAM_ROWS)))

    def registrations(self) -> DataFrame:
        """Current version of every registration (raw columns).

        Most registrations have a single line, which is read from the raw lines. Only the
        current lines of the others are chosen and written, once.
        """
        if "registrations" not in self._made:
            raw, key = self.raw(EXAM_ROWS), spec.REGISTRATION_KEY
            known = self._dataset("repeated_registration_keys", lambda: repeated_keys(raw, key))
            once, repeated = split_repeated(raw, key, known)
            chosen = self._dataset("repeated_registrations", lambda: star.current_lines(repeated, self.raw(EXAM_DELIVERIES)))
            self._made["registrations"] = once.unionByName(chosen)
        return self._made["registrations"]

    # Star -------------------------------------------------------------------------
    def school_key_map(self) -> DataFrame:
        return self._dataset("school_key_map", lambda: star.school_key_map(self.registrations()))

    def dim_school(self) -> DataFrame:
        return self._dataset("dim_school",
                             lambda: star.dim_school(self.school_key_map(), self.codebook()))

    def lookup_dimension(self, name: str) -> DataFrame:
        for dataset, variable, id_col, label_col in spec.LOOKUP_DIMENSIONS:
            if dataset == name:
                return self._dataset(name, lambda: star.lookup_dimension(
                    self.codebook(), variable, id_col, label_col))
        raise KeyError(name)

    def dim_ethnicity(self) -> DataFrame:
        return self.lookup_dimension("dim_ethnicity")

    def dim_attendance(self) -> DataFrame:
        return self.lookup_dimension("dim_attendance")

    def dim_essay_status(self) -> DataFrame:
        return self.lookup_dimension("dim_essay_status")

    def fact(self) -> DataFrame:
        return self._dataset("fact_exam",
                             lambda: star.fact_exam(self.registrations(), self.school_key_map()))

    def fact_with_school(self, cols=("Sigla_UF",)) -> DataFrame:
        """Fact rows with the named school dimension columns attached by ``ID_Escola``."""
        from examforge.operators.joins import join_dimension
        return join_dimension(self.fact(), self.dim_school(), "ID_Escola", "ID_Escola", list(cols))

    def register_views(self, prefix: str = "") -> list[str]:
        """Expose the star to Spark SQL as temporary views (``fact_exam``, ``dim_school``,
        ``dim_ethnicity``, ``dim_attendance``, ``dim_essay_status``, ``codebook``)."""
        tables = {"fact_exam": self.fact(), "dim_school": self.dim_school(),
                  "dim_ethnicity": self.dim_ethnicity(), "dim_attendance": self.dim_attendance(),
                  "dim_essay_status": self.dim_essay_status(), "codebook": self.codebook()}
        for name, df in tables.items():
            df.createOrReplaceTempView(prefix + name)
        return [prefix + name for name in tables]

    def refresh(self) -> DataFrame:
        """Run every step in order, release the results together (see ``Datasets.release``),
        and report the row count of each. If a step fails, the previous release stays current.

        Order: dictionary, then microdata, then dimensions and fact. Within the microdata
        phase the cleaning and the current-version selection are independent jobs over the
        same raw lines; they are submitted together so neither waits for the other's
        stragglers.
        """
        made = {"codebook": self.codebook()}
        with ThreadPoolExecutor(max_workers=2) as pool:
            microdata = pool.submit(self.microdata)
            registrations = pool.submit(self.registrations)
            made["microdata"] = microdata.result()
            registrations.result()
        made["dim_school"] = self.dim_school()
        made["dim_ethnicity"] = self.dim_ethnicity()
        made["dim_attendance"] = self.dim_attendance()
        made["dim_essay_status"] = self.dim_essay_status()
        made["fact_exam"] = self.fact()
        self.datasets.publish(dict.fromkeys(REFRESH_DATASETS, self.build))
        counts = [(name, made[name].count()) for name in REFRESH_DATASETS]
        schema = T.StructType([T.StructField("dataset", T.StringType()),
                               T.StructField("rows", T.LongType())])
        return self.spark.createDataFrame(counts, schema)


class DeliveredWarehouse(Warehouse):
    """The same datasets, derived from one folder of delivered files instead of raw tables.

    The folder holds the microdata as ``.csv`` files and the dictionaries as ``.xlsx``
    workbooks, named as in the deliveries. Each kind is read once into a raw dataset, which
    a restarted refresh reuses. ``manifest`` is the Parquet table of the deliveries, which says
    when each file was delivered; without it, files count as delivered at their modification time.
    """

    def __init__(self, spark: SparkSession, files_dir: str, datasets: Datasets | None = None,
                 manifest: str | None = None):
        self.spark = spark
        self.files_dir = files_dir
        self.manifest = manifest
        self.datasets = datasets or Datasets(spark)
        self.build = input_fingerprint(spark, [files_dir, *([manifest] if manifest else [])], "delivered files")
        self._made: dict[str, DataFrame] = {}

    def raw(self, name: str) -> DataFrame:
        read = {EXAM_ROWS: lambda: csv_scan(self.spark, self.files_dir, file_pattern="*.csv"),
                DICTIONARY_SHEETS: lambda: workbook_scan(self.spark, self.files_dir, file_pattern="*.xlsx"),
                EXAM_DELIVERIES: self._deliveries}
        return self._dataset(f"raw_{name}", read[name])

    def _deliveries(self) -> DataFrame:
        """The manifest, or one row per CSV file, also for files without lines; their exam year is NULL."""
        if self.manifest:
            return self.spark.read.parquet(self.manifest)
        files = (self.spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(self.files_dir)
                 .select(F.col("_metadata.file_name").alias(spec.SOURCE_FILE),
                         F.col("modificationTime").alias("delivered_at")))
        years = (self.raw(EXAM_ROWS).groupBy(spec.SOURCE_FILE)
                 .agg(F.min(F.col("NU_ANO").try_cast("int")).alias("exam_year")))
        return files.join(years, spec.SOURCE_FILE, "left").select(spec.SOURCE_FILE, "exam_year", "delivered_at")

    def refresh(self) -> DataFrame:
        """Read the delivered files, then refresh as ``Warehouse`` does."""
        for name in RAW_TABLES:
            self.raw(name)
        return super().refresh()


# Jobs: each takes a session and the folder of raw tables and returns a DataFrame.

def run_codebook_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean code-to-label table of the eight decoded variables, one row per year and code."""
    return Warehouse(spark, tables_dir).codebook()


def run_microdata_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw line with the 23 warehouse columns, absence flag and mean score."""
    return Warehouse(spark, tables_dir).microdata()


def run_school_dimension_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """School dimension: one key per distinct combination of the nine school attributes."""
    return Warehouse(spark, tables_dir).dim_school()


def run_ethnicity_dimension_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ethnicity lookup dimension from the codebook."""
    return Warehouse(spark, tables_dir).dim_ethnicity()


def run_attendance_dimension_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attendance lookup dimension; serves all four per-test attendance codes."""
    return Warehouse(spark, tables_dir).dim_attendance()


def run_essay_status_dimension_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Essay-status lookup dimension from the codebook."""
    return Warehouse(spark, tables_dir).dim_essay_status()


def run_exam_fact_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed exam fact, one row per registration."""
    return Warehouse(spark, tables_dir).fact()


def run_microdata_latest_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current raw line per registration: latest delivered file wins."""
    return Warehouse(spark, tables_dir).registrations()


def run_star_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the whole warehouse and report each dataset's row count."""
    return Warehouse(spark, tables_dir).refresh()


def run_codebook_year_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How codes and labels changed between consecutive dictionary years."""
    return cb.codebook_year_diff(Warehouse(spark, tables_dir).codebook())


def run_dictionary_variable_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every dictionary variable per year with its description, size, type and code count."""
    return cb.variable_catalog(Warehouse(spark, tables_dir).raw(DICTIONARY_SHEETS))


def run_codebook_conflict_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes with several labels within one dictionary, and labels that changed between years."""
    return Warehouse(spark, tables_dir).codebook_conflicts()


__all__ = [name for name in dir() if name.startswith("run_")] + ["Warehouse", "DeliveredWarehouse", "REFRESH_DATASETS"]


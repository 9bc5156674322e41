"""Laws of the incremental and publishing jobs: merges equal full builds, reruns change
nothing, refreshes are repeatable."""

from __future__ import annotations

import tempfile

import pytest

from oracle import data_dir
from examforge import spec
from examforge.plans.warehouse import REFRESH_DATASETS, Warehouse
from examforge.sources.storage import Datasets

FACT_COLUMNS = [f.name for f in spec.FACT_SCHEMA.fields]


def test_refresh_is_repeatable_in_a_new_warehouse(spark):
    tables = data_dir("sf0.001")
    first = Warehouse(spark, tables, Datasets(spark, tempfile.mkdtemp(prefix="wh-a-")))
    second = Warehouse(spark, tables, Datasets(spark, tempfile.mkdtemp(prefix="wh-b-")))
    counts = {r["dataset"]: r["rows"] for r in first.refresh().collect()}
    assert counts == {r["dataset"]: r["rows"] for r in second.refresh().collect()}
    assert set(counts) == set(REFRESH_DATASETS)
    for name in ["fact", "dim_school", "codebook"]:
        a, b = getattr(first, name)(), getattr(second, name)()
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_refresh_restarted_after_a_stop_reuses_finished_steps(spark):
    import os

    tables = data_dir("sf0.001")
    root = tempfile.mkdtemp(prefix="wh-stop-")
    stopped = Warehouse(spark, tables, Datasets(spark, root))
    stopped.codebook()
    stopped.microdata()
    # What a run stopped while writing the fact leaves behind: an attempt without a commit marker.
    half = f"{root}/fact_exam/build={stopped.build}/attempt=00000000T000000-stopped"
    os.makedirs(half)
    with open(f"{half}/part-00000.parquet", "wb") as fh:
        fh.write(b"partial")
    codebook_path = stopped.datasets.committed_path("codebook", stopped.build)

    resumed = Warehouse(spark, tables, Datasets(spark, root))
    counts = {r["dataset"]: r["rows"] for r in resumed.refresh().collect()}
    fresh = Warehouse(spark, tables, Datasets(spark, tempfile.mkdtemp(prefix="wh-fresh-")))
    assert counts == {r["dataset"]: r["rows"] for r in fresh.refresh().collect()}
    assert resumed.datasets.committed_path("codebook", resumed.build) == codebook_path
    assert resumed.fact().exceptAll(fresh.fact()).count() == 0

"""Round trips through the CSV reader, the workbook reader, JDBC tables and datasets.

All rows here are made up for the test.
"""

from __future__ import annotations

import io
import os
import zipfile

import pytest
from pyspark.sql import functions as F
from examforge.sources.jdbc import jdbc_append, jdbc_read, jdbc_reload, jdbc_row_count
from examforge.sources.storage import Datasets


def _csv(path, header, rows):
    with open(path, "w", encoding="latin-1", newline="") as fh:
        fh.write(";".join(header) + "\n")
        for row in rows:
            fh.write(";".join("" if v is None else v for v in row) + "\n")


def _inline_xlsx(sheets):
    """A workbook with inline-string cells: sheets = [(name, {row: {col: text}})]."""
    ns = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("xl/workbook.xml", f'<workbook xmlns="{ns}" xmlns:r="{rel}"><sheets>' + "".join(
            f'<sheet name="{n}" sheetId="{i + 1}" r:id="r{i}"/>' for i, (n, _) in enumerate(sheets))
            + "</sheets></workbook>")
        zf.writestr("xl/_rels/workbook.xml.rels",
                    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                    + "".join(f'<Relationship Id="r{i}" Type="{rel}/worksheet" Target="/xl/worksheets/s{i}.xml"/>'
                              for i in range(len(sheets))) + "</Relationships>")
        for i, (_, rows) in enumerate(sheets):
            body = "".join(
                f'<row r="{r}">' + "".join(
                    f'<c r="{c}{r}" t="inlineStr"><is><t xml:space="preserve">{t}</t></is></c>'
                    for c, t in cells.items()) + "</row>" for r, cells in rows.items())
            zf.writestr(f"xl/worksheets/s{i}.xml", f'<worksheet xmlns="{ns}"><sheetData>{body}</sheetData></worksheet>')
    return buf.getvalue()


def test_jdbc_reload_is_idempotent_and_append_adds(spark):
    url = "jdbc:derby:memory:examforge_test;create=true"
    df = spark.createDataFrame([(1, "a"), (2, None), (3, "ç")], "id int, label string")
    jdbc_reload(df, url, "t_reload", writers=2)
    jdbc_reload(df, url, "t_reload", writers=2)
    assert jdbc_row_count(spark, url, "t_reload") == 3
    back = sorted(tuple(r) for r in jdbc_read(spark, url, "t_reload").collect())
    assert back == [(1, "a"), (2, None), (3, "ç")]
    jdbc_append(df, url, "t_append", writers=3)
    jdbc_append(df.select("label", "id"), url, "t_append", writers=3)
    assert jdbc_row_count(spark, url, "t_append") == 6


def test_the_current_version_is_the_published_one(spark, scratch):
    data = Datasets(spark, scratch)
    data.write(spark.range(3), "numbers", "old")
    with pytest.raises(FileNotFoundError):
        data.current("numbers")
    data.publish({"numbers": "old"})
    data.write(spark.range(5), "numbers", "new")
    assert data.current("numbers").count() == 3  # written, but not yet published
    data.publish({"numbers": "new"})
    assert data.current("numbers").count() == 5
    with pytest.raises(FileNotFoundError):
        data.publish({"numbers": "never written"})


def test_datasets_of_a_release_change_together(spark, scratch):
    data = Datasets(spark, scratch)
    for build, rows in (("old", 3), ("new", 5)):
        data.write(spark.range(rows), "a", build)
    data.write(spark.range(3), "b", "old")
    old = data.publish({"a": "old", "b": "old"})
    with pytest.raises(FileNotFoundError):
        data.publish({"a": "new", "b": "new"})  # b is not written yet
    assert [data.current(name).count() for name in "ab"] == [3, 3]
    data.write(spark.range(5), "b", "new")
    data.publish({"a": "new", "b": "new"})
    assert [old.read(name).count() for name in "ab"] == [3, 3]  # a reader keeps its release
    assert [data.current(name).count() for name in "ab"] == [5, 5]
    # Another run's folders are named, not deleted; one's own are deleted.
    assert sorted(Datasets(spark, scratch).retire(old)) == sorted(old.folders.values())
    assert data.retire(old) == [] and not os.path.exists(old.folders["a"])
    assert [data.current(name).count() for name in "ab"] == [5, 5]


def test_a_partitioned_dataset_may_be_empty(spark, scratch):
    rows = spark.range(5).selectExpr("id", "'x' AS part").where("id > 9")
    data = Datasets(spark, scratch)
    assert data.materialize("parts", "1", lambda: rows, ["part"]).dtypes == rows.dtypes
    assert Datasets(spark, scratch).read("parts", "1").count() == 0


def test_datasets_commit_and_reuse(spark, scratch):
    ds = Datasets(spark, f"file://{scratch}/warehouse")
    calls = []

    def make():
        calls.append(1)
        return spark.range(5).withColumn("x", F.col("id") * 2)

    first = ds.materialize("numbers", "b1", make)
    second = ds.materialize("numbers", "b1", make)
    assert first.count() == second.count() == 5
    assert len(calls) == 1
    # A stopped attempt (no commit marker) is never read.
    os.makedirs(f"{scratch}/warehouse/numbers/build=b2/attempt=00000000T000000-dead/", exist_ok=True)
    assert ds.committed_path("numbers", "b2") is None

"""A refresh that starts at delivered files gives the same star as one from the raw tables."""

from __future__ import annotations

import os

from test_sources import _inline_xlsx

from examforge import spec
from examforge.plans.warehouse import DeliveredWarehouse, Warehouse
from examforge.sources.storage import Datasets


def test_same_star_from_files(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    folder = f"{scratch}/delivered"
    os.makedirs(folder)
    lines = spark.read.parquet(f"{tables}/exam_rows.parquet").toPandas()
    for file in spark.read.parquet(f"{tables}/exam_deliveries.parquet").toPandas().itertuples():
        path = f"{folder}/{file.source_file}"
        own = lines[lines["source_file"] == file.source_file]
        own[spec.RAW_COLUMNS].to_csv(path, sep=";", index=False, encoding="latin-1")
        at = file.delivered_at.timestamp()
        os.utime(path, (at, at))
    sheets = spark.read.parquet(f"{tables}/dictionary_sheets.parquet").toPandas()
    for name, book in sheets.groupby("workbook"):
        content = [(sheet, {int(r.row_num): {c[-1].upper(): getattr(r, c) for c in sheets.columns
                                             if c.startswith("cell_") and isinstance(getattr(r, c), str)}
                            for r in rows.itertuples()})
                   for (_, sheet), rows in book.groupby(["sheet_pos", "sheet"])]
        with open(f"{folder}/{name}", "wb") as out:
            out.write(_inline_xlsx(content))

    from_files = DeliveredWarehouse(spark, folder, Datasets(spark, f"{scratch}/files"))
    from_tables = Warehouse(spark, tables, Datasets(spark, f"{scratch}/tables"))
    assert from_files.refresh().collect() == from_tables.refresh().collect()
    for name in ("codebook", "dim_school", "dim_ethnicity", "fact_exam"):
        a, b = from_files.datasets.current(name), from_tables.datasets.current(name)
        assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty(), name

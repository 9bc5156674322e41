"""Every text operator on odd rows: nulls, empty, long and repeated texts, extra columns, no rows."""

from __future__ import annotations

import tempfile

import pytest

from examforge.llm import (decontamination,
                           secret_scan, url_filter)

# Made-up rows. The extra columns have names that operators use for their own results.
COLUMNS = ("doc_id long, text string, lang string, toxic int, score string, kept string, blob string, spans string,"
           " digest string, bucket string, words string, h string")
TEXTS = [None, "", " \n\t ", "word", "word", "!!! ???", "a plain sentence of a few words, no more. " * 30,
         "a plain sentence of a few words, no more. " * 30, "x" * 200_000, "long text " * 30_000, "Ünïcode ÄÖÜ 日本語 \u0001"]


def rows(spark, texts=TEXTS):
    data = [(i, t, "en" if i % 2 else None, i % 2, *["x"] * 8) for i, t in enumerate(texts)]
    data += [data[7], (None, "no id " * 200, "en", 0, *["x"] * 8)] if data else []
    return spark.createDataFrame(data, COLUMNS)


def leaks(docs):
    items = docs.sparkSession.createDataFrame([(1, None), (2, ""), (None, "a b c d e f"), (3, TEXTS[6][:84])],
                                              "item_id long, text string")
    return decontamination.find_leaks(docs, items)


def secrets(docs):
    return secret_scan.scan(docs, tempfile.mkdtemp(prefix="examforge-test-ledger-"))


def test_leaks_on_odd_rows(spark):
    assert {(r.doc_id, r.item_id) for r in leaks(rows(spark)).collect()} == {(6, 3), (7, 3)}
    assert leaks(rows(spark, [])).count() == 0


def test_urls_on_odd_rows(spark):
    pages = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "no scheme/en", "x"), (4, "http://", "x"),
                                   (4, "http://", "x"), (5, "HTTP://WWW.Casino.NET/a?b#c", "x"), (None, "http://a.net/", "x")],
                                  "page_id long, url string, h string")
    found = url_filter.filter_urls(pages, url_filter.pages_on_listed_hosts(pages)).toPandas().fillna({"page_id": -1})
    assert len(found) == 7
    by_id = found.drop_duplicates("page_id").set_index("page_id")
    assert by_id.loc[3, ["host", "path", "verdict"]].tolist() == ["", "", "allow"]
    assert by_id.loc[5, ["host", "path", "verdict"]].tolist() == ["www.casino.net", "/a", "block"]
    assert url_filter.filter_urls(pages.limit(0), pages.limit(0)).count() == 0

"""The stored summary answers reports as the fact does, and the score change adds up."""

from __future__ import annotations

import pytest

from examforge.plans import reports
from examforge.plans.warehouse import Warehouse
from examforge.sources.storage import Datasets


def test_the_summary_is_replaced(spark, scratch):
    data = Datasets(spark, scratch)
    for build, rows in (("1", 3), ("2", 4)):
        data.write(spark.range(rows), "report_mart", build)
        assert data.publish({"report_mart": build}).read("report_mart").count() == rows

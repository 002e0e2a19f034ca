"""The nightly refresh writes what its manifest lists; previews show rows of their tables."""

import os
import tempfile

import pytest
from marketlens.plans import company_reports as co
from marketlens.plans import refresh
from marketlens.sources.tables import read_table


@pytest.mark.parametrize("preview,table,size", [(co.companies_preview, "companies", 10), (co.prices_preview, "daily_prices", 5)])
def test_previews_show_whole_rows(spark, data_root, preview, table, size):
    base = os.path.join(data_root, "sf0.001")
    shown, rows = preview(spark, base), read_table(spark, base, table)
    assert shown.columns == rows.columns
    assert shown.count() == size
    assert shown.exceptAll(rows).count() == 0

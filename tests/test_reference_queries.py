"""Each report matches an independently written DuckDB query over the same tables.

The tables folder also holds ``odd``, a small copy with NULLs, repeated rows
and repeated keys.
"""

import os

import pytest

from tests.compare import assert_same
from viewlens.operators import prepare, viewers
from viewlens.plans import reports


def test_clean_sessions_match(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    df = reports.clean(spark, root).select(*prepare.CLEAN_COLUMNS)
    assert_same(df, root, prepare.CLEAN_SESSIONS_SQL)

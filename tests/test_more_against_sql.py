"""Mart, insight, attribute, web, commerce and publishing queries against reference SQL run by DuckDB."""

import pytest

from compare import assert_same
from reachline.plans import (
     commerce, profiles, profiles_sql, quality,
    
)


def test_search_pages_at_larger_scale(spark, data_dir):
    import os
    root = os.path.join(data_dir, "sf0.1")
    df = profiles.customer_search(spark, root)
    assert df.count() > 0
    assert_same(df, root, profiles_sql.CUSTOMER_SEARCH_SQL)

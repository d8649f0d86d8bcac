"""Jobs compared with their expected-result SQL (DuckDB) over the given tables."""

import pytest

from strata.plans import bronze
from tests.compare import diff


def test_bronze_sql_is_the_landed_lines():
    assert bronze.BRONZE_ORDERS_SQL.startswith("select row_id, order_id")

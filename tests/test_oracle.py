"""The comparison with reference SQL tells neighbouring ids and one-cent differences apart."""

import pytest

from tests.conftest import sf_dir
from tests.oracle import assert_same

ROWS = "SELECT 5000000000001 AS id, CAST(123456789012.34 AS DECIMAL(20,2)) AS amount, CAST(0.1 AS DOUBLE) AS share"


def test_exact_and_close_values(spark):
    odd = sf_dir("odd")
    assert_same(spark.sql(ROWS), ROWS, odd)
    assert_same(spark.sql(ROWS.replace("0.1", "0.1000000000001")), ROWS, odd)
    for wrong in (ROWS.replace("001 AS id", "002 AS id"), ROWS.replace(".34", ".35"), ROWS.replace("0.1", "0.11")):
        with pytest.raises(AssertionError):
            assert_same(spark.sql(wrong), ROWS, odd)

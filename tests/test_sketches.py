"""Tests that approximate queries match exact counts within their error bounds."""

from collections import Counter

import pytest

from subtally.metrics import queries
from tests.support import run_reference_sql


@pytest.fixture(params=["sample", "messy"])
def data_dir(request, test_data, messy_dir):
    return messy_dir if request.param == "messy" else str(test_data / "sf0.01")


def test_frequent_values_include_all_heavy_hitters_and_no_rare_values(spark, data_dir):
    messages = (
        run_reference_sql("payment_messages", data_dir)
        .select("subscription_id", "amount")
        .fetchall()
    )
    cells = (
        cell
        for row in messages
        for cell in zip(("subscription_id", "amount"), row, strict=True)
    )
    exact_counts = Counter(
        (column, str(value)) for column, value in cells if value is not None
    )
    total = len(messages)

    rows = queries.approx_frequent_payment_values(spark, data_dir).collect()
    assert {key for key, count in exact_counts.items() if count >= 0.01 * total} <= {
        row[:2] for row in rows
    }
    for column, item, estimated_rows, total_rows in rows:
        assert total_rows == total and exact_counts[column, item] >= 0.005 * total
        assert abs(estimated_rows - exact_counts[column, item]) <= 0.001 * total

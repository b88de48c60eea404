from datetime import timedelta

import pytest

from emberline.plans import finance
from tests.billing import (
    contract,
    parse_date,
    parse_timestamp,
    price,
    usage,
    values,
    write_tables,
)


def test_liability_increases_with_payments_and_decreases_with_usage_and_expiry(
    spark, tmp_path
):
    top_up = {
        "top_up_id": 1,
        "contract_id": 1,
        "purchased_on": parse_date("2025-03-01"),
        "amount_usd": 50,
    }
    data = write_tables(
        tmp_path,
        contract_terms=[contract(1, "2025-01-15", 100)],
        usage_records=[usage("2025-01-20", 60), usage("2025-02-20", 70)],
        top_ups=[top_up],
    )
    monthly_rows = [row[1:] for row in values(finance.prepaid_liability(spark, data))]
    # Columns: opening balance, signed, topped up, consumed, expired, closing balance, overage.
    assert monthly_rows[:3] == [
        (0, 100, 0, 60, 0, 40, 0),
        (40, 0, 0, 40, 0, 0, 30),
        (0, 0, 50, 30, 0, 20, -30),
    ]
    assert monthly_rows[12:] == [(20, 0, 0, 0, 20, 0, 0)]


def test_invoice_lines_sum_to_invoice_total(spark, tmp_path):
    quantities = {"A": 33.4, "B": 33.4, "C": 33.45, "D": -0.25}
    data = write_tables(
        tmp_path,
        contract_terms=[contract(1, "2025-01-01")],
        usage_records=[
            usage("2025-01-01", n, group=group) for group, n in quantities.items()
        ],
        list_prices=[price(0.01)],
    )
    lines_df = finance.monthly_invoice_lines(spark, data)
    assert values(lines_df, "product_group", "invoiced_usd", "invoice_total_usd") == [
        ("A", 0.33, 1),
        ("B", 0.33, 1),
        ("C", 0.34, 1),
        ("D", 0, 1),
    ]


def test_accrual_covers_consistently_late_arriving_usage(spark, tmp_path):
    rows = [
        usage(day, quantity, ingested_at=parse_timestamp(day) + timedelta(days=delay))
        for day in (parse_date("2025-01-01") + timedelta(days=n) for n in range(40))
        for delay, quantity in ((0, 70), (1, 20), (3, 10))
    ]
    data = write_tables(tmp_path, usage_records=rows)
    accrual_df = finance.late_usage_accrual(
        spark, data, today=parse_date("2025-01-31"), open_days=5
    )
    assert values(accrual_df, "known_usd", "accrued_usd") == [
        (known_usd, pytest.approx(100 - known_usd))
        for known_usd in (70, 90, 90, 100, 100)
    ]

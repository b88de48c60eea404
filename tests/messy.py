"""Generate small synthetic tables of edge-case and malformed rows.

Values are sampled from small sets, so ties, zero totals and boundary values are common.
"""

from datetime import date, timedelta
from random import Random

from tests.billing import (
    Record,
    make_feed_body,
    contract,
    parse_date,
    to_decimal,
    parse_timestamp,
    make_feed_line,
    price,
    usage,
)

ACCOUNTS = (1, 1, 1, 2, 3, 4, 5, 6, 40, 99)
GROUPS = ("BATCH", "BATCH", "QUERY", "QUERY", "batch", "QUERY ", "WEB", "Été", "", None)
SKUS = (
    "NODE",
    "NODE",
    "NODE",
    "GAPPY",
    "OVERLAP",
    "FREE",
    "BLANK",
    "NEVER",
    "node ",
    "UNKNOWN",
)
QUANTITIES = (1, 1, 2, 5, 10, 0.05, 0.25, 33.33, 0, -1, -10, None)
BOUNDARY_DAYS = (
    "2024-02-29",
    "2024-12-31",
    "2025-01-01",
    "2025-01-31",
    "2025-12-31",
    "2026-01-01",
    "2027-06-03",
    "2027-06-30",
    "2027-07-01",
    "2027-09-30",
    "2028-01-01",
    "2028-01-02",
)
TAGS = (
    None,
    [],
    [None, {"key": "team", "value": " Données "}],
    [{"key": "Team", "value": "wrong key"}, {"key": None, "value": "no key"}],
    [{"key": "team", "value": None}, {"key": "team", "value": "second"}],
    [{"key": "env", "value": "test"}, {"key": "team", "value": "CORE"}],
    [{"key": "team", "value": "core"}],
    [{"key": "team", "value": "  "}],
)


def generate_messy_tables(seed: int = 0) -> dict[str, list[Record]]:
    rng = Random(seed)
    records = _make_usage_records(rng)
    return {
        "usage_records": records,
        "usage_feed": _make_feed_lines(rng, records),
        "list_prices": _make_prices(),
        "price_updates": _make_price_updates(),
        "group_discounts": _make_discounts(
            "product_group", BATCH=0.25, QUERY=None, Query=0.5, query=0.1, UNUSED=0.1
        ),
        "sku_discounts": _make_discounts(
            "sku_name", NODE=0.15, GAPPY=None, overlap=0.3
        ),
        "contract_terms": _contracts(rng),
        "contract_discounts": [
            {
                "contract_id": contract_id,
                "product_group": group,
                "discount_pct": to_decimal(discount),
            }
            for contract_id in range(1, 40, 2)
            for group in ("BATCH", "QUERY", "web")
            for discount in [rng.choice((0.1, 0.2, 0.35, 0, 1, None, 12, -0.05))]
        ],
        "top_ups": _make_top_ups(rng),
        "accounts": _make_accounts(),
    }


def _random_date(rng: Random) -> date:
    if rng.random() < 0.25:
        return parse_date(rng.choice(BOUNDARY_DAYS))
    return parse_date(rng.choice(("2025-02-10", "2027-05-20"))) + timedelta(
        days=rng.randrange(50)
    )


def _make_usage_records(rng: Random) -> list[Record]:
    records = []
    for record_id in range(1, 900):
        start = parse_timestamp(_random_date(rng)) + timedelta(
            hours=rng.choice((0, 5, 6, 12, 18, 23))
        )
        delay = timedelta(hours=rng.choice((-30, 1, 1, 6, 24, 120, 2000)))
        duration = timedelta(hours=rng.choice((-1, 0, 1, 1, 6, 6, 12, 50)))
        record = usage(
            start,
            rng.choice(QUANTITIES),
            record_id=record_id,
            account_id=rng.choice(ACCOUNTS),
            workspace_id=rng.choice((1, 2, 3, None)),
            resource_id=rng.choice((1, 1, 1, None, rng.randrange(30))),
            group=rng.choice(GROUPS),
            sku_name=rng.choice(SKUS),
            usage_unit=rng.choice(("DBU",) * 12 + ("dbu", "GB", None)),
            custom_tags=rng.choice(TAGS),
            usage_end_time=start + duration,
            ingested_at=start + delay,
        )
        records += [record] * rng.choice((1,) * 8 + (2, 3))
        if rng.random() < 0.1:
            correction = {
                "record_id": -record_id,
                "record_type": rng.choice(("RETRACTION", "RESTATEMENT", "retraction")),
                "usage_quantity": record["usage_quantity"]
                and -record["usage_quantity"],
                "ingested_at": record["ingested_at"]
                + rng.choice((delay * 0, abs(delay))),
            }
            records.append(record | correction)
    # Push the example contract over budget on one day, then reverse the usage the next day.
    records += [
        usage("2025-03-03", 5e6, record_id=901),
        usage("2025-03-04", -5e6, record_id=902),
    ]
    rng.shuffle(records)
    return records


def _make_feed_lines(rng: Random, records: list[Record]) -> list[Record]:
    lines = []
    for _ in range(150):
        body = make_feed_body(
            rng.randrange(860, 940),
            usage_date=str(_random_date(rng)),
            billing_origin_product=rng.choice(GROUPS),
            sku_name=rng.choice(SKUS),
            usage_unit=rng.choice(("DBU", "DBU", "DBU", None)),
            usage_quantity=rng.choice((*QUANTITIES, 1.005, "two", 1e9)),
        )
        lines.append(rng.choice((body,) * 12 + (body[:-9], body + "}", None, "", "[]")))
    for record in records[:5]:
        unchanged_fields = {
            name: record[name] for name in ("account_id", "sku_name", "usage_unit")
        }
        quantity = record["usage_quantity"]
        lines.append(
            make_feed_body(
                record["record_id"],
                usage_date=str(record["usage_date"]),
                billing_origin_product=record["billing_origin_product"],
                usage_quantity=None if quantity is None else float(quantity),
                **unchanged_fields,
            )
        )
    days = ("2028-02-03", "2028-02-04", "2028-02-05")
    return [
        make_feed_line(body, rng.choice(days), line_id=line_id)
        for line_id, body in enumerate(lines)
    ]


def _make_prices() -> list[Record]:
    return [
        price(1, end="2025-03-01 12:00", promotional=0.9),
        price(1.5, "2025-03-01 12:00", "2027-06-01", promotional=1.5),
        price(0.3333, "2027-06-01"),
        price(2, "2025-01-01", "2025-02-20", sku_name="GAPPY"),
        price(3, "2025-03-10", "2027-06-15 23:59", sku_name="GAPPY", promotional=2.5),
        price(0.5, sku_name="OVERLAP"),
        price(0.5, sku_name="OVERLAP"),
        price(0.75, "2025-02-15", "2025-03-15", sku_name="OVERLAP"),
        price(None, "2027-06-01", sku_name="OVERLAP"),
        price(0, sku_name="FREE"),
        price(None, "2025-01-01", sku_name="BLANK", promotional=1),
        price(9, "2025-03-01 01:00", "2025-03-01 23:00", sku_name="NEVER"),
        price(9, "2025-03-05", "2025-02-01", sku_name="NEVER"),
    ]


def _make_price_updates() -> list[Record]:
    def make_update(update_id: int, published_at: str, price_record: Record) -> Record:
        return price_record | {
            "update_id": update_id,
            "published_at": parse_timestamp(published_at),
        }

    return [
        make_update(5, "2028-02-03", price(0.6, sku_name="OVERLAP")),
        make_update(2, "2028-02-04", price(0.7, sku_name="OVERLAP")),
        make_update(
            7, "2028-02-03", price(4, "2025-02-20", "2025-03-10", sku_name="GAPPY")
        ),
        make_update(3, "2028-02-04", price(0.8, end="2027-06-10", sku_name="OVERLAP")),
        make_update(1, "2028-02-05", price(None, sku_name="FREE")),
        make_update(9, "2028-02-03", price(1.25, "2025-03-01", sku_name="UNKNOWN")),
        make_update(
            7, "2028-02-03", price(4, "2025-02-20", "2025-03-10", sku_name="GAPPY")
        ),
        make_update(4, "2028-02-02", price(99, sku_name="OVERLAP")),
    ]


def _make_discounts(key_col: str, **discounts: float | None) -> list[Record]:
    return [
        {key_col: name, "discount_pct": to_decimal(discount)}
        for name, discount in discounts.items()
    ]


def _contracts(rng: Random) -> list[Record]:
    start_dates = (
        *BOUNDARY_DAYS,
        "2024-03-05",
        "2025-03-05",
        "2026-06-10",
        "2026-06-30",
    )
    random_contracts = [
        contract(
            n,
            rng.choice(start_dates),
            rng.choice((0.1, 10, 50, 365, 1000.5)),
            account_id=rng.choice((1, 1, 2, 3, 4, 7)),
            contract_years=rng.choice((1, 1, 1, 2, 3)),
            renews_contract_id=rng.choice((None, n, n - 1, n - 1, n - 2, 77)),
        )
        for n in range(1, 25)
    ]
    return [
        *random_contracts,
        contract(25, "2024-02-29", account_id=5),
        contract(26, "2027-06-03", account_id=5, renews_contract_id=25),
        contract(27, None, account_id=6),
        contract(28, "2025-01-01", 0, contract_years=-1, account_id=6),
        contract(29, "2025-01-01", float("nan"), expected_annual_dbu_usd=None),
        contract(30, "2025-01-01", float("inf"), contract_years=2_000_000_000),
        contract(31, None, None, contract_years=None, expected_annual_dbu_usd=-1),
        contract(32, "2026-01-01", renews_contract_id=29),
    ]


def _make_top_ups(rng: Random) -> list[Record]:
    top_ups = [
        {
            "top_up_id": top_up_id,
            "contract_id": rng.randrange(1, 36),
            "purchased_on": rng.choice((_random_date(rng),) * 9 + (None,)),
            "amount_usd": rng.choice((10.0, 10.0, 0.1, 500.0, -60.0, None)),
        }
        for top_up_id in range(120)
    ]
    return top_ups + top_ups[::7]


def _make_accounts() -> list[Record]:
    """Build an account hierarchy that covers edge cases.

    Includes a deep chain, a cycle with a descendant, a self-reference, an orphan and a normal root.
    """
    parents = {account_id: account_id + 1 for account_id in range(40, 60)}
    parents |= {60: None, 1: 2, 2: 3, 3: 8, 8: 9, 9: 2, 4: 4, 5: 1000, 6: 50, 7: 4}
    return [
        {"account_id": child, "parent_account_id": parent}
        for child, parent in parents.items()
    ]

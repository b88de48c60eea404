"""Test models against held-out ground truth and synthetic usage with known expected results."""

from datetime import timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest

from emberline.models.anomalies import spend_anomaly_explanations
from emberline.models.forecasts import group_spend_forecast
from emberline.models.imputation import missing_group_imputation
from emberline.models.overrun import overrun_risk
from emberline.models.renewals import renewal_backtest, renewal_sizing
from emberline.models.segments import workload_mix_segments
from emberline.plans.spend_sql import PRICED_CHARGES_CTES, PRICED_CTES, TODAY
from emberline.terms import EXAMPLE_TODAY
from tests.billing import (
    add_file,
    contract,
    parse_date,
    to_decimal,
    price,
    usage,
    values,
    write_tables,
)
from tests.comparison import run_sql
from tests.messy import generate_messy_tables


def days_until_today(count):
    return [EXAMPLE_TODAY - timedelta(days=offset) for offset in reversed(range(count))]


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_group_forecast_outperforms_trailing_mean_with_calibrated_intervals(
    spark, samples, size
):
    data = str(samples / size)
    daily = run_sql(
        f"""WITH {PRICED_CTES} SELECT product_group, usage_date, sum(cost)::DOUBLE AS spend
        FROM priced GROUP BY ALL""",
        data,
    ).to_pandas()
    recent = daily[daily.usage_date.isin(days_until_today(28))]
    baseline = (recent.groupby("product_group", dropna=False).spend.sum() / 28).rename(
        "naive"
    )
    rows = (
        group_spend_forecast(spark, data)
        .toArrow()
        .to_pandas()
        .merge(daily, how="left")
        .merge(baseline.reset_index(), how="left")
        .fillna({"spend": 0, "naive": 0})
    )
    assert set(rows.groupby("product_group", dropna=False).size()) == {92}
    assert (rows.lower_usd >= 0).all()
    assert rows.forecast_usd.between(rows.lower_usd, rows.upper_usd).all()
    assert ((rows.spend - rows.forecast_usd) ** 2).sum() < (
        (rows.spend - rows.naive) ** 2
    ).sum()
    assert 0.7 <= rows.spend.between(rows.lower_usd, rows.upper_usd).mean() <= 0.92


def test_group_forecast_learns_weekly_seasonality_and_skips_sparse_groups(
    spark, tmp_path
):
    rows = [
        usage(day, 100, group=None)
        for day in days_until_today(364)
        if day.weekday() < 5
    ]
    rows += [usage(day, group="RARE") for day in days_until_today(27)]
    forecast_df = group_spend_forecast(
        spark, write_tables(tmp_path, usage_records=rows), days_ahead=7
    )
    assert values(forecast_df, "product_group", "usage_date", "forecast_usd") == [
        (None, day, pytest.approx(100 if day.weekday() < 5 else 0, abs=6))
        for day in (EXAMPLE_TODAY + timedelta(days=offset) for offset in range(1, 8))
    ]


@pytest.mark.parametrize(
    "model",
    [group_spend_forecast, overrun_risk, spend_anomaly_explanations, renewal_sizing],
)
def test_models_ignore_future_usage(spark, tmp_path, model):
    data = write_tables(tmp_path, **generate_messy_tables())
    add_file(data, "usage_records", [usage(day, 20) for day in days_until_today(40)])
    before = values(model(spark, data))
    assert before
    add_file(
        data,
        "usage_records",
        [usage("2027-07-01", 9999, account_id=n) for n in range(1, 8)],
    )
    assert values(model(spark, data)) == before


def test_contracts_that_overrun_have_higher_risk_scores(spark, samples):
    data = str(samples / "sf0.1")
    outcomes = run_sql(
        f"""WITH {PRICED_CHARGES_CTES}
        SELECT contract_id, contract_end <= DATE '2028-01-31' AS known,
               sum(spend) > pool AS overran,
               (sum(spend) FILTER (usage_date <= {TODAY}))::DOUBLE AS spent
        FROM curves WHERE contract_start <= {TODAY} - 90 AND contract_end > {TODAY}
        GROUP BY contract_id, contract_end, pool""",
        data,
    ).to_pandas()
    rows = overrun_risk(spark, data).toArrow().to_pandas().merge(outcomes, how="outer")
    np.testing.assert_allclose(rows.spent_usd, rows.spent, equal_nan=False)
    assert rows.risk.between(0, 1).all()

    labeled = rows[rows.known]
    positives = labeled.risk[labeled.overran].to_numpy()
    negatives = labeled.risk[~labeled.overran].to_numpy()
    assert np.greater.outer(positives, negatives).mean() > 0.9
    assert labeled.risk.mean() == pytest.approx(labeled.overran.mean(), abs=0.1)


def test_risk_ranking_uses_initial_weights_without_completed_contracts(
    spark, tmp_path, caplog
):
    data = write_tables(
        tmp_path,
        usage_records=[usage(day) for day in days_until_today(181)],
        contract_terms=[
            contract(1, "2027-01-01", 200),
            contract(2, "2027-01-01", 900),
            contract(3, "2027-04-01", account_id=2),
            contract(4, "2027-04-02"),
        ],
    )
    risks = dict(values(overrun_risk(spark, data), "contract_id", "risk"))
    assert risks.keys() == {1, 2, 3} and "starting weights" in caplog.text
    assert risks[1] > 0.9 > 0.1 > risks[2] > risks[3]


@pytest.mark.parametrize("tables", ["sf0.1", "messy"])
def test_accounts_are_assigned_to_nearest_centroid(spark, samples, messy, tables):
    data = messy if tables == "messy" else str(samples / tables)
    costs = run_sql(
        f"""WITH {PRICED_CTES} SELECT account_id, product_group, sum(list_cost)::DOUBLE AS cost
        FROM listed WHERE product_group IS NOT NULL GROUP BY ALL HAVING cost > 0""",
        data,
    ).to_pandas()
    mixes = costs.pivot(
        index="account_id", columns="product_group", values="cost"
    ).fillna(0)
    mixes = mixes.div(mixes.sum(axis=1), axis=0)
    result_df = workload_mix_segments(spark, data)
    assignments = result_df.toArrow().to_pandas().set_index("account_id").sort_index()

    assert set(assignments.segment) == {0, 1, 2, 3}
    pd.testing.assert_series_equal(
        assignments.top_group, mixes.idxmax(axis=1), check_names=False
    )
    np.testing.assert_allclose(assignments.top_share, mixes.max(axis=1))
    centroids = mixes.groupby(assignments.segment).mean().to_numpy()
    distances = np.linalg.norm(mixes.to_numpy()[:, None] - centroids, axis=2)
    np.testing.assert_allclose(assignments.distance, distances.min(axis=1), atol=1e-10)
    assert list(assignments.segment) == list(distances.argmin(axis=1))
    rerun_df = workload_mix_segments(spark, data)
    assert values(rerun_df, "account_id", "segment") == values(
        result_df, "account_id", "segment"
    )


@pytest.mark.parametrize("splits", [(1, 1, 3), (1, 1, 1, 1, 1, 1000, 1001, 1002)])
def test_identical_mixes_share_a_segment_and_distinct_mixes_are_separated(
    spark, tmp_path, splits
):
    rows = [
        usage("2025-01-01", weight * (account + 7), account_id=account, group=group)
        for account, split in enumerate(splits)
        for group, weight in (("BATCH", split), ("QUERY", 2))
    ]
    assignments = values(
        workload_mix_segments(spark, write_tables(tmp_path, usage_records=rows))
    )
    pairs = {(split, row[3]) for split, row in zip(splits, assignments, strict=True)}
    assert sorted(segment for _, segment in pairs) == list(range(len(set(splits))))
    assert [row[4] for row in assignments] == pytest.approx([0] * len(splits))


def test_centroid_distance_includes_groups_the_account_does_not_use(spark, tmp_path):
    rows = [
        usage("2025-01-01", account_id=n, group=f'gröup "{n}"') for n in range(2_000)
    ]
    result_df = workload_mix_segments(
        spark, write_tables(tmp_path, usage_records=rows), segments=2
    )
    accounts = result_df.toArrow().to_pandas()
    segment_sizes = accounts.groupby("segment").segment.transform("size")
    assert len(accounts) == len(rows)
    np.testing.assert_allclose(
        accounts.distance, np.sqrt(1 - 1 / segment_sizes), atol=1e-10
    )


def test_imputation_outperforms_sku_mode_baseline(spark, samples):
    data = str(samples / "sf0.01")
    ground_truth = run_sql(
        """WITH records AS (
            SELECT DISTINCT record_id, sku_name, billing_origin_product AS label FROM usage_records)
        SELECT record_id, label,
               (SELECT mode(label) FROM records WHERE record_id % 10 <> 0 AND sku_name = r.sku_name)
                   AS guess
        FROM records r WHERE record_id % 10 = 0 OR label IS NULL""",
        data,
    ).to_pandas()
    predictions = missing_group_imputation(spark, data).toArrow().to_pandas()
    rows = predictions.merge(ground_truth, how="outer", validate="1:1")
    assert (rows.held_out == rows.label.notna()).all()
    assert rows.predicted_group.notna().all() and rows.confidence.between(0, 1).all()

    held_out = rows[rows.held_out]
    accuracy = (held_out.predicted_group == held_out.label).mean()
    assert accuracy > max(0.95, (held_out.guess == held_out.label).mean())
    assert held_out.confidence.mean() == pytest.approx(accuracy, abs=0.02)


def test_imputation_falls_back_to_broader_contexts_and_ignores_held_out_labels(
    spark, tmp_path
):
    def make_record(record_id, group, **columns):
        return usage("2025-01-01", record_id=record_id, group=group, **columns)

    train_rows = [make_record(n, "BATCH") for n in range(1, 7)]
    train_rows += [make_record(n, "QUERY", resource_id=None) for n in (7, 8)]
    test_rows = [make_record(n, "HIDDEN", resource_id=None) for n in (10, 20, 30)]
    test_rows += [
        make_record(11, None, resource_id=5),
        make_record(12, None, sku_name="NEW"),
    ] * 2
    data = write_tables(tmp_path / "trained", usage_records=train_rows + test_rows)
    assert dict(
        values(missing_group_imputation(spark, data), "record_id", "predicted_group")
    ) == {
        10: "QUERY",
        11: "BATCH",
        12: "BATCH",
        20: "QUERY",
        30: "QUERY",
    }
    untrained_df = missing_group_imputation(
        spark, write_tables(tmp_path, usage_records=test_rows)
    )
    assert values(untrained_df, "predicted_group", "confidence") == [(None, 0)] * 5


def test_detects_and_explains_sustained_anomalies(spark, tmp_path):
    rng, start = Random(0), parse_date("2026-07-01")
    rows = []
    for offset in range(364):
        day = start + timedelta(days=offset)
        week = offset // 7
        for account in (1, 2, 3):
            if not (account == 2 and 30 <= week < 34):
                rows.append(usage(day, rng.randint(90, 110), account_id=account))
        if 20 <= week < 25:
            rows.append(
                usage(day, 50, sku_name="ACCEL", workspace_id=7, resource_id=None)
            )
    rows.append(usage("2027-02-01", 5000, account_id=3))
    data = write_tables(
        tmp_path,
        usage_records=rows,
        list_prices=[price(), price(3, sku_name="ACCEL")],
        contract_terms=[contract(n, start, 36_500, account_id=n) for n in (1, 2, 3)],
    )
    anomalies = spend_anomaly_explanations(spark, data, top=1).collect()

    def get_week_bounds(first, last):
        return start + timedelta(weeks=first), start + timedelta(
            weeks=last + 1, days=-1
        )

    assert {row[:4] for row in anomalies} == {
        (1, *get_week_bounds(20, 24), "up"),
        (2, *get_week_bounds(30, 33), "down"),
    }
    causes = {
        row.dimension: (row.cause, row.change_weekly_usd)
        for row in anomalies
        if row[0] == 1
    }
    assert causes == {
        "sku": ("ACCEL", 1050),
        "workspace": ("7", 1050),
        "resource": (None, 1050),
    }
    assert [row.pct_of_change for row in anomalies] == pytest.approx([100] * 6, abs=3)


def make_discount_tier(years, min_annual_usd, discount):
    return {
        "term_years": years,
        "min_annual_usd": min_annual_usd,
        "discount_pct": to_decimal(discount),
    }


def write_renewal_tables(directory, *extra_tiers):
    """Write tables for steady, volatile, growing, idle, topped-up and uncontracted accounts."""
    days = days_until_today(360)
    daily_units = {
        1: [100] * 360,
        2: [200 * (n // 30 in (0, 3, 4, 7, 8, 11)) for n in range(360)],
        3: [10 + n / 2 for n in range(360)],
        5: [100] * 360,
        6: [100] * 360,
    }
    top_up = {
        "top_up_id": 1,
        "contract_id": 5,
        "purchased_on": days[9],
        "amount_usd": 5000,
    }
    return write_tables(
        directory,
        usage_records=[
            usage(day, quantity, account_id=account)
            for account, quantities in daily_units.items()
            for day, quantity in zip(days, quantities, strict=True)
        ],
        contract_terms=[
            contract(n, "2026-06-30", 28_800, account_id=n) for n in range(1, 6)
        ],
        contract_discounts=[
            {
                "contract_id": n,
                "product_group": "BATCH",
                "discount_pct": to_decimal(0.2),
            }
            for n in range(1, 6)
        ],
        top_ups=[top_up, top_up],
        discount_ladder=[
            make_discount_tier(1, 1000, 0.2),
            make_discount_tier(1, 1000, 0.2),
            make_discount_tier(2, 0, None),
            *extra_tiers,
        ],
    )


def test_renewal_sizing_reflects_demand_uncertainty_and_remaining_balance(
    spark, tmp_path
):
    offers_df = renewal_sizing(spark, write_renewal_tables(tmp_path)).orderBy(
        "account_id"
    )
    steady, volatile, growing, idle, topped_up, uncontracted = offers_df.collect()
    assert steady.next_start == parse_date("2027-07-01")
    assert (steady.term_years, steady.discount_pct) == (1, 0.2)
    assert steady.annual_list_demand_usd == 36_500
    assert volatile.annual_list_demand_usd == pytest.approx(36_500, rel=0.03)
    annual_pools = [
        offer.pool_usd / offer.term_years for offer in (volatile, steady, growing)
    ]
    assert annual_pools[0] < annual_pools[1] < 0.8 * 36_500 < annual_pools[2]
    assert (steady.carried_in_usd, topped_up.carried_in_usd) == (0, 5000)
    assert topped_up.prepay_usd == pytest.approx(steady.prepay_usd - 5000)
    assert (idle.term_years, idle.pool_usd) == (None, 0)
    assert uncontracted[1:] == (None, *steady[2:])


def test_recommended_pool_maximizes_simulated_savings(spark, tmp_path):
    steady = (
        renewal_sizing(spark, write_renewal_tables(tmp_path))
        .where("account_id = 1")
        .first()
    )
    sigma = 0.15 * 0.5**0.5
    demand = 36_500 * np.random.default_rng(0).lognormal(-(sigma**2) / 2, sigma, 50_000)

    def estimate_savings(pool):
        return np.minimum(demand, pool / 0.8).mean() - pool * (1 + 0.04 / 2)

    assert steady.expected_saving_usd == pytest.approx(
        estimate_savings(steady.pool_usd), rel=0.01
    )
    assert estimate_savings(steady.pool_usd) > 0.995 * max(
        map(estimate_savings, range(20_000, 32_000, 100))
    )


def test_higher_discount_tier_justifies_longer_term_but_only_small_overcommitment(
    spark, tmp_path
):
    data = write_renewal_tables(
        tmp_path,
        make_discount_tier(3, 24_000, 0.35),
        make_discount_tier(3, 90_000, 0.6),
    )
    offer_df = renewal_sizing(spark, data).where("account_id = 1")
    assert values(offer_df, "term_years", "discount_pct", "pool_usd") == [
        (3, 0.35, 72_000)
    ]


def test_renewal_sizing_outperforms_prior_year_spend_baseline(spark, samples):
    costs = renewal_backtest(spark, str(samples / "sf0.1")).toArrow().to_pandas().sum()
    assert costs.recommended_cost_usd < min(costs.rule_cost_usd, costs.list_cost_usd)


@pytest.mark.parametrize("model", [group_spend_forecast, renewal_sizing])
def test_models_include_usage_older_than_one_year(spark, tmp_path, model):
    data = write_tables(
        tmp_path, usage_records=[usage(day, 20) for day in days_until_today(400)]
    )
    before = values(model(spark, data))
    add_file(data, "usage_records", [usage("2025-06-01", 9999)])
    assert values(model(spark, data)) != before

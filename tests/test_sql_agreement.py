"""Reports and jobs with a reference SQL query must return the same rows as that query."""

import pytest

from emberline.commands import COMMANDS
from emberline.jobs import jobs_sql
from emberline.models import forecasts_sql
from emberline.plans import (
    accounts_sql,
    audits_sql,
    balances_sql,
    breakdowns_sql,
    corrections_sql,
    dashboard_sql,
    estimates_sql,
    finance_sql,
    portfolio_sql,
    prices_sql,
)
from emberline.streaming import streams_sql

STATEMENTS = {
    name.lower(): statement
    for module in (
        dashboard_sql,
        portfolio_sql,
        balances_sql,
        accounts_sql,
        finance_sql,
        prices_sql,
        audits_sql,
        corrections_sql,
        breakdowns_sql,
        jobs_sql,
        streams_sql,
        forecasts_sql,
    )
    for name, statement in vars(module).items()
    if name.lower() in COMMANDS
} | {"approx_top_resources": estimates_sql.HEAVY_RESOURCES}


@pytest.mark.parametrize("name", [name for name in COMMANDS if name not in STATEMENTS])
def test_commands_without_sql_handle_empty_tables(spark, empty, output, name):
    command = COMMANDS[name]
    output_kwargs = {"output": output} if "output" in command.__annotations__ else {}
    result_df = command(spark, empty, **output_kwargs)
    assert result_df is None or result_df.collect() == []

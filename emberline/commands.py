"""Registry of reports and jobs that can be run by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from emberline.jobs import cycle, incremental, loads, refresh
from emberline.models import (
    anomalies,
    forecasts,
    imputation,
    overrun,
    renewals,
    segments,
)
from emberline.plans import (
    accounts,
    audits,
    balances,
    breakdowns,
    corrections,
    dashboard,
    estimates,
    finance,
    portfolio,
    prices,
)
from emberline.streaming import alerts, burn, records, revisions

Command = Callable[..., DataFrame | None]

_MODULES = (
    *(dashboard, portfolio, balances, accounts, finance),
    *(prices, audits, corrections, breakdowns, estimates),
    *(refresh, loads, incremental, cycle),
    *(burn, records, alerts, revisions),
    *(forecasts, overrun, segments, imputation, anomalies, renewals),
)

# A command is a public function that takes a SparkSession and the location of the billing tables.
COMMANDS: dict[str, Command] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data"]
}

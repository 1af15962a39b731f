"""Registry of all jobs by name. A job takes a Spark session and an input source, and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from creditloom.bank import jobs as bank
from creditloom.bureau import jobs as bureau
from creditloom.cohort import jobs as cohort
from creditloom.financials import jobs as financials
from creditloom.grades import jobs as grades
from creditloom.modelling import jobs as modelling
from creditloom.plans import audit, batch, snapshot
from creditloom.screening import jobs as screening
from creditloom.streaming import jobs as streaming
from creditloom.workbooks import jobs as workbooks

_CROSS_SOURCE_MODULES = (batch, snapshot, audit)
_TOPIC_MODULES = (
    cohort,
    bank,
    workbooks,
    financials,
    grades,
    bureau,
    screening,
    modelling,
    streaming,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (*_CROSS_SOURCE_MODULES, *_TOPIC_MODULES)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
}

"""Registry of batch and streaming jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillhouse.estimates import queries as estimates
from tillhouse.graph import queries as graph
from tillhouse.ledger import queries as ledger
from tillhouse.ml import queries as ml
from tillhouse.plans import queries as plans
from tillhouse.quality import queries as quality
from tillhouse.reports import queries as reports
from tillhouse.risk import queries as risk
from tillhouse.streaming import (
    approvals,
    arrivals,
    fee_matching,
    loads,
    monitors,
    sessions,
)
from tillhouse.streaming import queries as streaming

# The public functions of each package's `queries` module. Each takes a SparkSession and an input directory.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (
        plans,
        quality,
        reports,
        ledger,
        risk,
        graph,
        estimates,
        ml,
        streaming,
    )
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}

STREAMS = {
    stream.name: stream
    for stream in (
        loads.LOAD_PAYMENTS_JOB,
        loads.LOAD_PAYMENTS_AND_FEES_JOB,
        approvals.APPROVAL_RATE_JOB,
        arrivals.ARCHIVE_CHANGES_JOB,
        arrivals.RESTRICTED_PAYMENTS_JOB,
        monitors.HOURLY_DECLINES_JOB,
        monitors.WALLET_VELOCITY_JOB,
        sessions.CUSTOMER_SESSIONS_JOB,
        fee_matching.MATCH_FEES_JOB,
    )
}

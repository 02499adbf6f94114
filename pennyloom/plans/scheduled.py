"""End-to-end pipelines from landed responses to reports. Any scheduler can trigger them."""

from __future__ import annotations

import calendar
from datetime import UTC, date, datetime
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame

from pennyloom.assistant.digest import weekly_digest
from pennyloom.functions.dates import HOME_ZONE
from pennyloom.plans.answering import publish_digest
from pennyloom.plans.build import ModelBuilder
from pennyloom.plans.loading import ingest
from pennyloom.rules import CategoryRules, PayeeRules
from pennyloom.sources.warehouse import Warehouse

DIGEST_WEEKDAY, DIGEST_HOUR = calendar.MONDAY, 9


def refresh_and_build(
    warehouse: Warehouse,
    today: date,
    loaded_at: datetime,
    payee_rules: PayeeRules,
    category_rules: CategoryRules,
) -> DataFrame:
    """Run a manual refresh: load data, rebuild all tables on success, and return the stored savings report."""
    ingest(warehouse, today, loaded_at)
    ModelBuilder(
        warehouse, warehouse.ledger.read(), today, payee_rules, category_rules
    ).build_all()
    return warehouse.table("monthly_savings").read()


def to_home_timezone(timestamp: datetime) -> datetime:
    """Convert a timezone-aware timestamp to the service's home time zone."""
    if timestamp.tzinfo is None:
        raise ValueError(f"{timestamp} lacks a time zone")
    return timestamp.astimezone(ZoneInfo(HOME_ZONE))


def is_digest_time(timestamp: datetime) -> bool:
    """Return whether a run at ``timestamp`` should publish the weekly digest."""
    local_time = to_home_timezone(timestamp)
    return (local_time.weekday(), local_time.hour) == (DIGEST_WEEKDAY, DIGEST_HOUR)


def scheduled_run(
    warehouse: Warehouse,
    run_at: datetime,
    payee_rules: PayeeRules,
    category_rules: CategoryRules,
    *,
    full_refresh: bool = False,
) -> None:
    """Run the production pipeline: load, correct raw payees, rebuild and validate, and publish the digest once a week.

    Completed steps are checkpointed by run timestamp and mode, so retrying a run resumes at the interrupted step.
    Every write maintains the ledger's layout for lookups, so no separate optimization step is needed.
    Budgets that fail a check are excluded from the digest.
    """
    today = to_home_timezone(run_at).date()
    mode = "full" if full_refresh else "incremental"
    run_id = f"run-{run_at.astimezone(UTC):%Y%m%dT%H%M%SZ}-{mode}"

    warehouse.once(
        run_id,
        "ingest",
        lambda: ingest(warehouse, today, run_at, full_refresh=full_refresh),
    )
    warehouse.once(
        run_id,
        "correct_payees",
        lambda: warehouse.ledger.correct_payees(payee_rules, run_id),
    )
    builder = ModelBuilder(
        warehouse, warehouse.ledger.read(), today, payee_rules, category_rules
    )
    warehouse.once(run_id, "build", builder.build_all)
    if is_digest_time(run_at):
        digest = weekly_digest(builder.ledger, today, payee_limit=None).join(
            builder.failures(), "budget_id", "left_anti"
        )
        warehouse.once(run_id, "digest", lambda: publish_digest(warehouse, digest))

"""Pipeline orchestration: ingest new files and update a catalog's silver and gold tables.

Every step is incremental and idempotent, so an update interrupted at any point can be completed
by running it again.
"""

import logging
import time
from functools import partial

from feederlake.plans import steps
from feederlake.plans.metrics import publish_metrics
from feederlake.plans.withdrawals import needs_repair, repair_after_withdrawals
from feederlake.session import run_concurrently
from feederlake.sources.feeds import CIRCUITS, INSTALL_DER, PLANNED_DER
from feederlake.storage.catalog import Catalog
from feederlake.streaming.ingest import ingest

log = logging.getLogger(__name__)

MARTS = ("circuit", "circuit_der", "circuit_metrics")


def run_update(
    catalog: Catalog,
    landing_dir: str | None = None,
    marts: tuple[str, ...] = MARTS,
    retries: int = 0,
    retry_wait_seconds: float = 0,
) -> None:
    """Run all steps that the gold tables in ``marts`` depend on, layer by layer, then stop.

    On failure, retry up to ``retries`` times, resuming from the last committed progress.
    """
    if not set(marts) <= set(MARTS):
        raise ValueError(f"marts must be among {MARTS}")
    for retries_left in range(retries, -1, -1):
        try:
            _run_steps(catalog, landing_dir, marts)
            return
        except Exception as error:
            if not retries_left:
                raise
            log.warning(
                "The update failed and resumes in %s s: %s", retry_wait_seconds, error
            )
            time.sleep(retry_wait_seconds)


def _run_steps(
    catalog: Catalog, landing_dir: str | None, marts: tuple[str, ...]
) -> None:
    include_metrics = "circuit_metrics" in marts
    feed_names = [INSTALL_DER, PLANNED_DER]
    silver_steps = [steps.upsert_installed, steps.upsert_planned]
    gold_steps = (
        [steps.publish_projects] if "circuit_der" in marts or include_metrics else []
    )
    if "circuit" in marts or include_metrics:
        feed_names.append(CIRCUITS)
        silver_steps.insert(0, steps.upsert_circuits)
        # A repair recomputes counts for all circuits and reuses them to publish the changed ones.
        if not needs_repair(catalog, catalog.circuit):
            gold_steps.append(steps.publish_circuits)
    if landing_dir is not None:
        ingest(catalog, landing_dir, feed_names)
    for layer in (silver_steps, gold_steps):
        run_concurrently(catalog.spark, [partial(step, catalog) for step in layer])
    repair_after_withdrawals(catalog)
    if include_metrics:
        publish_metrics(catalog)

"""Run jobs as named phases that are identified in logs and errors."""

from __future__ import annotations

import logging
import threading
import time
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import SparkSession

from spokehouse.session import run_concurrently

log = logging.getLogger(__name__)

# A job's phases, keyed by name, in execution order.
Phases = Mapping[str, Callable[[], None]]


class PhaseFailed(RuntimeError):
    """Raised when ``phase`` fails. Output of earlier phases is intact and the job can be rerun."""

    def __init__(self, phase: str, cause: Exception) -> None:
        super().__init__(f"Phase '{phase}' failed: {cause}")
        self.phase = phase


def run_phases(spark: SparkSession, *jobs: Phases) -> None:
    """Run independent jobs concurrently. No new phase starts after any phase fails."""
    failed = threading.Event()

    def run_job(phases: Phases) -> None:
        for name, phase_fn in phases.items():
            if failed.is_set():
                return
            start_time = time.monotonic()
            try:
                phase_fn()
            except Exception as exc:
                failed.set()
                log.error("Phase '%s' failed", name)
                raise PhaseFailed(name, exc) from exc
            log.info("Phase '%s' took %.1f s", name, time.monotonic() - start_time)

    run_concurrently(spark, *(partial(run_job, phases) for phases in jobs))

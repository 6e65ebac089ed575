"""Track the status of a run's steps so that an interrupted run can resume."""

import logging
from collections.abc import Callable, Iterable, Sequence

from showledger.files import Journal, Location
from showledger.session import run_in_parallel

log = logging.getLogger(__name__)


class RunLog:
    """Record each step's state (done or failed) and result metadata, in one journal per step."""

    def __init__(self, folder: Location):
        self.folder = folder

    def entry(self, step: str) -> dict | None:
        """Return the latest journal entry for a step."""
        return Journal(self.folder / step).latest()

    def is_done(self, step: str) -> bool:
        return (self.entry(step) or {}).get("state") == "done"

    def done_steps(self) -> list[str]:
        return list(filter(self.is_done, self.folder.children()))

    def record(self, step: str, state: str, **metadata: object) -> None:
        Journal(self.folder / step).append({"state": state, **metadata})
        log.info("%s: %s %s", step, state, metadata)

    def work_through(
        self,
        stages: Iterable[Sequence[str]],
        run_step: Callable[[str], dict],
        max_steps: int | None = None,
    ) -> bool:
        """Run the pending steps and return whether all steps are complete.

        Steps within a stage run in parallel, and a stage starts only after the previous one succeeds. `run_step`
        returns the metadata to record. Use `max_steps` to stop early, e.g. to fit a time slot on the cluster.
        """
        for stage in stages:
            pending = [step for step in stage if not self.is_done(step)]
            scheduled = pending[:max_steps]
            run_in_parallel(
                self.folder.spark, lambda step: self._attempt(step, run_step), scheduled
            )
            if len(scheduled) < len(pending):
                return False
            if max_steps is not None:
                max_steps -= len(scheduled)
        return True

    def _attempt(self, step: str, run_step: Callable[[str], dict]) -> None:
        try:
            metadata = run_step(step)
        except Exception as error:
            self.record(step, "failed", error=str(error))
            raise
        self.record(step, "done", **metadata)

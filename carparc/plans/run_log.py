"""A persistent log of task attempts, used to resume interrupted runs."""

import logging
import time
from collections.abc import Callable
from datetime import UTC, datetime

from carparc.sources.files import Folder

log = logging.getLogger(__name__)

_FINISHED_MARKER = "finished.json"


class RunLog:
    """Track task state in one directory per run, with one file per task attempt.

    Resumes the latest run if it is unfinished and has the same fingerprint. Otherwise starts a new run.
    """

    def __init__(self, runs_dir: Folder, fingerprint: str):
        runs = runs_dir.names()
        can_resume = (
            runs
            and runs[-1].endswith(fingerprint)
            and not runs_dir.exists(f"{runs[-1]}/{_FINISHED_MARKER}")
        )
        self.folder = runs_dir / (
            runs[-1] if can_resume else f"{len(runs) + 1:06d}-{fingerprint}"
        )

    def attempts(self, task_name: str) -> list[dict]:
        """Return the recorded attempts for a task, oldest first."""
        return [
            self.folder.read_json(name)
            for name in self.folder.names()
            if name.startswith(f"{task_name}.")
        ]

    def run_once(
        self,
        task_name: str,
        task_fn: Callable[[], object],
        retries: int,
        retry_wait: float,
    ) -> bool:
        """Run a task unless it has already succeeded in this run, and return whether it was executed.

        A failing task is retried up to ``retries`` times, after which the last error is re-raised.
        """
        if any(
            attempt["outcome"] == "succeeded" for attempt in self.attempts(task_name)
        ):
            log.info("%s is done already", task_name)
            return False
        for retries_left in reversed(range(retries + 1)):
            try:
                task_fn()
                break
            except Exception as error:
                self._record(task_name, "failed", repr(error))
                if not retries_left:
                    raise
                log.warning(
                    "%s failed, trying again in %g seconds: %s",
                    task_name,
                    retry_wait,
                    error,
                )
                time.sleep(retry_wait)
        self._record(task_name, "succeeded")
        return True

    def finish(self) -> None:
        """Mark the run as finished so that the next invocation starts a new one."""
        self.folder.publish_json(
            _FINISHED_MARKER, {"at": datetime.now(UTC).isoformat()}
        )

    def _record(self, task_name: str, outcome: str, error: str | None = None) -> None:
        attempt = {
            "task": task_name,
            "outcome": outcome,
            "error": error,
            "at": datetime.now(UTC).isoformat(),
        }
        self.folder.publish_json(
            f"{task_name}.{len(self.attempts(task_name)) + 1:04d}.json", attempt
        )

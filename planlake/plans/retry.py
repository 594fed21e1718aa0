"""Retry logic for failed jobs."""

import logging
import time
from collections.abc import Callable
from typing import TypeVar

log = logging.getLogger(__name__)

MAX_RETRIES = 3
RETRY_DELAY_SECONDS = 10

Result = TypeVar("Result")


def with_retries(
    job: Callable[[], Result],
    max_retries: int = MAX_RETRIES,
    pause_seconds: float = RETRY_DELAY_SECONDS,
) -> Result:
    """Run an idempotent job, retrying on failure. Raise the last error if retries are exhausted."""
    for retry in range(1, max_retries + 1):
        try:
            return job()
        except Exception as error:
            log.warning(
                "The run failed (%s); retry %d of %d follows", error, retry, max_retries
            )
            time.sleep(pause_seconds)
    return job()

"""Invoke user callbacks without letting their exceptions fail the job."""

import logging
from collections.abc import Callable

log = logging.getLogger(__name__)


def notify(callback: Callable[[dict], None] | None, report: dict) -> None:
    """Pass ``report`` to ``callback``, if one is set. Exceptions are logged with their message and suppressed."""
    if callback is None:
        return
    try:
        callback(report)
    except Exception as error:
        log.exception("A callback failed, and the job carries on: %s", error)

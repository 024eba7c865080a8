"""Notification delivery and cursors for tracking delivery progress."""

import json
import logging
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tradestream.storage import SharedPath

log = logging.getLogger(__name__)

# Callback that delivers one message, for example to a chat webhook.
Notifier = Callable[[str], object]


def notify(messages: Iterable[str], notifier: Notifier | None) -> None:
    """Log each message and send it to the notifier. A failure does not block later messages."""
    for message in messages:
        log.info(message)
        if notifier:
            try:
                notifier(message)
            except Exception:
                log.exception("the notifier failed")


@dataclass(frozen=True)
class Cursor:
    """A consumer's position in the alert table, persisted as a JSON file on shared storage."""

    path: str

    def load(self, spark: SparkSession) -> dict[str, int | str | None] | None:
        """Return the saved position, or None if the consumer has never run."""
        file = SharedPath(spark, self.path)
        return json.loads(file.read_text()) if file.exists() else None

    def save(self, spark: SparkSession, **position: int | str | None) -> None:
        SharedPath(spark, self.path).write_text(json.dumps(position))

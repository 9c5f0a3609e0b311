"""Publish a stream of messages through a client that the caller supplies."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from typing import Protocol

from pyspark.sql import DataFrame, Row
from pyspark.sql.streaming import StreamingQuery


class Client(Protocol):
    """What publishing needs of a broker connection."""

    def publish(self, message_id: int, topic: str, payload: str, qos: int) -> bool:
        """Hand over one message; false if it is refused, ``ConnectionError`` if the connection is gone."""

    def close(self) -> None: ...


def deliver(rows: Iterator[Row], connect: Callable[[], Client], qos: int = 1, attempts: int = 12, wait: float = 0.5) -> None:
    """Offer every message until it is accepted, with longer and longer pauses.

    After ``attempts`` failures the task fails, and Spark offers its messages again:
    none is dropped, some may arrive twice.
    """
    client = None
    try:
        for message_id, topic, payload in rows:
            for n in range(attempts):
                try:
                    client = client or connect()
                    if client.publish(message_id, topic, payload, qos):
                        break
                except ConnectionError:
                    client = None
                time.sleep(min(wait * 2**n, 60) if n else 0)
            else:
                raise ConnectionError(f"message {message_id} was not accepted in {attempts} attempts")
    finally:
        if client:
            client.close()


def publish_to_client(messages: DataFrame, connect: Callable[[], Client], checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start publishing a stream of (id, topic, payload); returns the running query.

    ``connect`` runs in the tasks, once for each task and after a lost connection. The
    checkpoint moves on only after all messages of a batch were accepted.
    """

    def send(batch: DataFrame, _: int) -> None:
        batch.foreachPartition(lambda rows: deliver(rows, connect))

    writer = messages.writeStream.foreachBatch(send).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "1 second"})).start()

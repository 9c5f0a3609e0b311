"""Following files as they grow, and publishing through a caller's client.

All log lines and messages are made up for the tests.
"""

import gc
import json
import os
import threading
import time

import pytest
from pyspark.sql import Row
from logsift.sources.storage import matching_files
from logsift.streaming.clients import deliver, publish_to_client


def _append(path, data: bytes, mode="ab"):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, mode) as f:
        f.write(data)


def test_globs_match_hidden_files_and_stay_in_their_folder(tmp_path):
    for name in ("a/home/u/.bash_history", "b/home/u/x/.bash_history", "b/home/v/.bash_history", "b/home/v/other"):
        _append(str(tmp_path / name), b"1\n")
    found = [os.path.relpath(p, tmp_path) for p, _ in matching_files(f"{tmp_path}/*/home/*/.bash_history")]
    assert found == ["a/home/u/.bash_history", "b/home/v/.bash_history"]
    assert len(matching_files(f"{tmp_path}/**/.bash_history")) == 3
    assert matching_files(f"{tmp_path}/a/home/u/.bash_history") == [(f"{tmp_path}/a/home/u/.bash_history", 2)]
    assert matching_files(f"{tmp_path}/none/*") == []


def _rotate(log):
    for n in range(9, 0, -1):
        if os.path.exists(f"{log}.{n}"):
            os.rename(f"{log}.{n}", f"{log}.{n + 1}")
    os.rename(log, f"{log}.1")


class _Client:
    """Writes what it accepts to a file; refuses or disconnects on some first attempts."""

    def __init__(self, folder):
        self.path = os.path.join(folder, f"{time.time_ns()}-{os.getpid()}")
        self.tried = set()

    def publish(self, message_id, topic, payload, qos):
        if message_id % 3 == 0 and message_id not in self.tried:
            self.tried.add(message_id)
            return False
        if message_id % 7 == 1 and not os.path.exists(f"{self.path[:self.path.rindex('/')]}/lost-{message_id}"):
            open(f"{self.path[:self.path.rindex('/')]}/lost-{message_id}", "w").close()
            raise ConnectionError
        with open(self.path + ".json", "a") as f:
            f.write(json.dumps([message_id, topic, payload, qos]) + "\n")
        return True

    def close(self):
        pass


def test_no_message_is_lost_when_a_client_refuses(spark, tmp_path):
    source, accepted = str(tmp_path / "source"), str(tmp_path / "accepted")
    os.mkdir(accepted)
    schema = "id long, topic string, payload string"

    def run():
        stream = spark.readStream.schema(schema).parquet(source)
        publish_to_client(stream, lambda: _Client(accepted), str(tmp_path / "checkpoint"), {"availableNow": True}).awaitTermination()

    for part in (range(20), range(20, 30)):
        spark.createDataFrame([(i, "t", f"p{i}") for i in part], schema).write.mode("append").parquet(source)
        run()
    got = [tuple(json.loads(line)) for n in os.listdir(accepted) if n.endswith(".json") for line in open(os.path.join(accepted, n))]
    assert set(got) == {(i, "t", f"p{i}", 1) for i in range(30)}


def test_a_client_that_never_accepts_fails_the_task():
    class Closed:
        def publish(self, *message):
            return False

        def close(self):
            self.closed = True

    client = Closed()
    with pytest.raises(ConnectionError):
        deliver(iter([Row(1, "t", "p")]), lambda: client, attempts=3, wait=0)
    assert client.closed

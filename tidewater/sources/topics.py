"""A message topic as a streaming source that keeps an offset for each of its partitions.

The stream's checkpoint holds the next offset of every topic partition, so a restarted query goes on exactly there, and
partitions that appear later are read from their first message. Any client library will do: the source only needs to ask
which offsets there are and to fetch a range of them, both described by ``TopicClient``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from tidewater.sources.messages import OFFSETS_PER_PARTITION, TOPIC_SCHEMA

Message = tuple[int, dt.datetime, str | None, str]


class TopicClient(Protocol):
    """A connection to one topic."""

    def offsets(self) -> dict[int, tuple[int, int]]:
        """For each partition, the offset of its first message and the one that its next message will get."""

    def fetch(self, partition: int, start: int, end: int) -> Iterator[Message]:
        """The partition's messages from offset ``start`` up to, but without, ``end``: offset, time, key, value."""


class MessagesExpired(RuntimeError):
    """The topic no longer holds messages that the stream has yet to read."""


class _Offsets(InputPartition):
    def __init__(self, partition: int, start: int, end: int):
        self.partition, self.start, self.end = partition, start, end


class TopicReader(DataSourceStreamReader):
    def __init__(self, connect: Callable[[], TopicClient], per_task: int):
        self.connect, self.per_task = connect, per_task

    def initialOffset(self) -> dict:
        return {str(partition): first for partition, (first, _) in self.connect().offsets().items()}

    def latestOffset(self) -> dict:
        return {str(partition): following for partition, (_, following) in self.connect().offsets().items()}

    def partitions(self, start: dict, end: dict) -> list[_Offsets]:
        available = self.connect().offsets()
        tasks = []
        for name, stop in end.items():
            partition = int(name)
            first = available[partition][0] if partition in available else stop
            at = start.get(name, first)
            if at < min(first, stop):
                raise MessagesExpired(f"partition {partition}: offsets {at} to {min(first, stop) - 1} are gone")
            tasks += [_Offsets(partition, n, min(n + self.per_task, stop)) for n in range(at, stop, self.per_task)]
        return tasks

    def read(self, partition: _Offsets) -> Iterator[tuple]:
        for offset, at, key, value in self.connect().fetch(partition.partition, partition.start, partition.end):
            yield partition.partition * OFFSETS_PER_PARTITION + offset, partition.partition, offset, at, key, value


def stream_topic(spark: SparkSession, connect: Callable[[], TopicClient], messages_per_task: int = 100_000) -> DataFrame:
    """The topic's messages as a stream, from the first that it still holds; ``connect`` opens a client in any process.

    Each task fetches at most ``messages_per_task`` offsets, so a busy partition is shared by many tasks. Messages that expire
    before they are read stop the stream with an error.
    """
    class Topic(DataSource):
        @classmethod
        def name(cls) -> str:
            return "message_topic"

        def schema(self) -> str:
            return TOPIC_SCHEMA

        def streamReader(self, schema) -> DataSourceStreamReader:
            return TopicReader(connect, messages_per_task)

    spark.dataSource.register(Topic)
    return spark.readStream.format("message_topic").load()

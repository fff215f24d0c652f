"""A topic read partition by partition, over stops, failures and new partitions."""

import datetime as dt
import json
import os

import pytest

from tidewater.plans import messages
from tidewater.session import prepare
from tidewater.sources.topics import TopicReader, stream_topic
from tidewater.streaming import jobs


def topic_in(folder):
    """A made-up topic: one text file per partition with a JSON line for each message; ``connect`` opens a client.

    A file named ``down`` makes every fetch beyond the first two messages of a range fail.
    """
    def publish(partition, offsets):
        with open(f"{folder}/{partition}.txt", "a") as file:
            for offset in offsets:
                value = json.dumps({"lpep_dropoff_datetime": "2024-10-01 00:00:00", "PULocationID": str(offset)})
                file.write(json.dumps([offset, value if offset % 10 else "{"]) + "\n")

    def connect():
        class Client:
            def lines(self, partition):
                with open(f"{folder}/{partition}.txt") as file:
                    return [json.loads(line) for line in file]

            def offsets(self):
                found = {int(name[:-4]): self.lines(name[:-4]) for name in os.listdir(folder) if name.endswith(".txt")}
                return {partition: (lines[0][0], lines[-1][0] + 1) for partition, lines in found.items()}

            def fetch(self, partition, start, end):
                for n, (offset, value) in enumerate(line for line in self.lines(partition) if start <= line[0] < end):
                    if n == 2 and os.path.exists(f"{folder}/down"):
                        raise ConnectionError("broker is down")
                    yield offset, dt.datetime(2024, 10, 1), None, value
        return Client()
    return publish, connect


def test_a_consumer_goes_on_at_its_offsets(spark, scratch):
    os.makedirs(f"{scratch}/topic")
    publish, connect = topic_in(f"{scratch}/topic")

    def sitting():
        found = messages.consume_ride_topic(spark, "", f"{scratch}/consumer", stream_topic(spark, connect, 7))
        return sorted(map(tuple, found.collect()))

    publish(0, range(5, 31))
    assert sitting() == [(0, 26, 3, 5, 31, 0)]
    publish(0, [*range(31, 40), *range(42, 50)])
    publish(3, range(100, 120))
    open(f"{scratch}/topic/down", "w").close()
    with pytest.raises(Exception, match="broker is down"):
        sitting()
    os.remove(f"{scratch}/topic/down")
    both = [(0, 43, 3, 5, 50, 2), (3, 20, 2, 100, 120, 0)]
    assert sitting() == both
    assert sitting() == both


def test_a_brokers_messages_land_once(spark, scratch):
    os.makedirs(f"{scratch}/topic")
    publish, connect = topic_in(f"{scratch}/topic")
    for last in (12, 25):
        publish(1, range(last - 12, last))
        publish(2, range(last - 12, last - 6))
        landed = messages.land_ride_messages(spark, "", f"{scratch}/landed", stream_topic(spark, connect)).collect()
    expected = [(p << 40) + o for p, offsets in ((1, range(25)), (2, [*range(6), *range(13, 19)])) for o in offsets if o % 10 and (p, o) != (1, 12)]
    assert sorted(r.msg_id for r in landed) == sorted(expected)
    assert {r.msg_id % (1 << 40) == r.pu_location_id for r in landed} == {True}


def test_messages_that_expired_unread_stop_the_stream():
    class Client:
        def offsets(self):
            return {0: (50, 60)}

    reader = TopicReader(Client, 4)
    assert reader.initialOffset() == {"0": 50} and reader.latestOffset() == {"0": 60}
    assert [(p.start, p.end) for p in reader.partitions({"0": 51}, {"0": 60})] == [(51, 55), (55, 59), (59, 60)]
    assert reader.partitions({"0": 60}, {"0": 60}) == []
    with pytest.raises(RuntimeError, match="offsets 40 to 49 are gone"):
        reader.partitions({"0": 40}, {"0": 60})


def test_sessions_are_merged_before_the_shuffle(spark, scratch, capsys):
    prepare(spark)
    at = dt.datetime(2024, 10, 1)
    spark.createDataFrame([("a", at + dt.timedelta(seconds=n)) for n in range(100)], "route string, t timestamp").write.parquet(f"{scratch}/in")
    stream = spark.readStream.schema("route string, t timestamp").parquet(f"{scratch}/in")
    query = jobs.write_stream(jobs.stream_sessions(stream, ["route"], "t"), "parquet", f"{scratch}/checkpoint", f"{scratch}/out",
                              available_now=True)
    jobs.run_to_end(query)
    query.explain()
    before_shuffle = capsys.readouterr().out.rpartition("Exchange hashpartitioning")[2]
    assert "MergingSessions" in before_shuffle

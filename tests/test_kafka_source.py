"""The Kafka source on a stand-in for the connector: options set, and records as message envelopes."""

import datetime
from types import SimpleNamespace

from shopstream.sources.tables import kafka_message_stream

RECORDS = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"


class StandIn:
    """Notes format and options; ``load`` returns the records given."""

    def __init__(self, records):
        self.records, self.options, self.source = records, {}, None

    def format(self, source):
        self.source = source
        return self

    def option(self, name, value):
        self.options[name] = value
        return self

    def load(self):
        return self.records


def test_no_cap_unless_asked(spark):
    reader = StandIn(spark.createDataFrame([], RECORDS))
    kafka_message_stream(SimpleNamespace(readStream=reader), "one:9092", "t")
    assert "maxOffsetsPerTrigger" not in reader.options

"""Tests for reads and writes through Spark's Kafka connector, using mocks instead of a broker."""

from unittest.mock import MagicMock

from planlake.sources.topic import KafkaTopic
from tests.building import at, make_df
from tests.comparing import assert_results_equal

TOPIC = KafkaTopic("broker.invalid:9092", "subscriptions")
CONNECTOR_COLUMNS = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"


def test_send_writes_to_configured_topic():
    mock_df = MagicMock()
    TOPIC.send(mock_df)
    mock_df.write.format.assert_called_once_with("kafka")
    mock_options = mock_df.write.format.return_value.options
    assert mock_options.call_args.kwargs == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "topic": "subscriptions",
    }
    mock_options.return_value.save.assert_called_once_with()


def test_read_stream_maps_messages_to_input_table_schema(spark):
    mock_session = MagicMock()
    mock_reader = mock_session.readStream.format.return_value.options.return_value
    mock_reader.load.return_value = make_df(
        spark, CONNECTOR_COLUMNS, [(None, b"{}", "t", 3, 17, at())]
    )
    assert_results_equal(
        TOPIC.read_stream(mock_session),
        make_df(spark, "topic_messages", [(3, 17, at(), b"{}")]),
    )

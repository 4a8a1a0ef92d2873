"""Publishing captured vendor replies to the quote topics as they arrive."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from quotelake.functions.paths import CRYPTO_TOPIC, STOCK_TOPIC
from quotelake.sources import responses
from quotelake.sources.topic import to_records


def topic_records(replies: DataFrame) -> DataFrame:
    """The topic records (topic, key, value) of all kept replies, from a table or a stream of them."""
    return (to_records(responses.stock_messages(replies), STOCK_TOPIC)
            .unionByName(to_records(responses.crypto_messages(replies), CRYPTO_TOPIC)))


def start_publishing(replies: DataFrame, options: Mapping[str, str], checkpoint: str, sink: str = "kafka", every: str | None = None):
    """Start the stream that writes the records of ``replies`` to the topics.

    ``options`` go to the sink; Kafka's needs ``kafka.bootstrap.servers``. The checkpoint
    remembers the replies published, so a restart goes on after the last committed batch
    (a batch that was cut short is sent again, as the sink delivers at least once). With
    ``every``, such as "10 seconds", it runs on; else it ends when nothing is waiting.
    """
    writer = topic_records(replies).writeStream.format(sink).options(**options).option("checkpointLocation", checkpoint)
    return (writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)).start()

"""Streams and landings take whole tables, however they are stored, and odd records stop nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quotelake.functions.json import with_document
from quotelake.functions.time import epoch_to_utc
from quotelake.operators import clean
from quotelake.sources import tables


@pytest.fixture(scope="module")
def topic_folder(spark, data_dir, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    tables.quote_topic(spark, f"{data_dir}/sf0.001").repartition(4).write.parquet(f"{root}/quote_topic.parquet")
    return root


def test_a_stream_reads_a_table_of_several_files(spark, topic_folder, data_dir, scratch_dir):
    for n, root in enumerate((topic_folder, f"{data_dir}/sf0.001")):
        stream = tables.stream_table(spark, root, tables.QUOTE_TOPIC)
        stream.writeStream.format("parquet").option("checkpointLocation", f"{scratch_dir}/c{n}").trigger(availableNow=True).start(
            f"{scratch_dir}/out{n}").awaitTermination()
        assert spark.read.parquet(f"{scratch_dir}/out{n}").count() == tables.quote_topic(spark, root).count() > 0


def test_text_after_a_json_value_is_not_json(spark):
    # Made-up replies, damaged on purpose.
    cases = {'{"c":1}': True, ' {"c":1} ': True, '{"c":1}{"c":2}': False, '{"c":1} xyz}': False, '{"c":1}}': False,
             "{'c': 5.5}": False, '{"c":1},0': False, '{"c":1},0]': False, '{"c":1},"x":2}': False, '{"c":1}] }': False, "": False}
    rows = spark.createDataFrame([(t,) for t in cases], "t string")
    rows = with_document(rows, F.col("t")).select("t", F.col("_doc").isNotNull()).collect()
    assert {t: ok for t, ok in rows} == cases


def test_times_that_no_timestamp_holds_are_set_aside(spark):
    ticks = spark.createDataFrame([(1, 5.0, 1770000000), (2, 5.0, 1770000000000), (3, 5.0, 1770000000000000)], "seq long, c double, fetched_at long")
    times = [r[0] for r in ticks.orderBy("seq").select(epoch_to_utc("fetched_at")).collect()]
    assert times[0] is not None and times[1:] == [None, None]
    assert [r[0] for r in ticks.where(clean.stageable("c", "fetched_at")).select("seq").collect()] == [1]

"""The command line, up to the calls of connectors that are not installed here."""

import json

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

from quotelake.__main__ import main
from quotelake.plans import ingest
from quotelake.sources import tables
from quotelake.sources.store import QuoteStore
from quotelake.streaming.history import stored_history
from quotelake.streaming.publish import start_publishing


def test_land_then_refresh(spark, data_dir, scratch_dir, capsys):
    root, store = str(data_dir / "sf0.001"), str(scratch_dir / "store")
    main(["land", "--tables", root, "--store", store])
    main(["refresh", "--landed", "--store", store])
    assert "stock_candles" in capsys.readouterr().out
    assert stored_history(QuoteStore(spark, store), "crypto").count() > 0


def test_refresh_from_a_folder_of_objects(spark, scratch_dir, capsys):
    # Made-up quotes.
    for symbol, price in (("AAAAA", 5.5), ("BBBBB", None)):
        folder = scratch_dir / "raw" / "stocks" / symbol
        folder.mkdir(parents=True)
        (folder / "1770000000.json").write_text(json.dumps({"c": price, "symbol": symbol, "fetched_at": 1770000000}))
    for _ in range(2):
        main(["refresh", "--objects", str(scratch_dir / "raw"), "--store", str(scratch_dir / "store"), "--feed", "stocks"])
        counts = dict(line.strip("|").replace(" ", "").split("|") for line in capsys.readouterr().out.splitlines() if line.startswith("|"))
        assert counts["stock_staging"] == counts["silver_stocks"] == counts["gold_stocks_kpi"] == "1"


def test_publishing_goes_on_where_it_stopped(spark, data_dir, scratch_dir):
    root, sink = str(data_dir / "sf0.001"), {"path": str(scratch_dir / "topic")}
    for _ in range(2):
        start_publishing(tables.stream_table(spark, root, tables.API_RESPONSES), sink, str(scratch_dir / "checkpoint"), sink="parquet").awaitTermination()
    published = spark.read.parquet(sink["path"]).select("topic", "value").collect()
    assert sorted(published) == sorted(ingest.publish_quotes(spark, root).select("topic", "value").collect())


def test_publish_and_land_call_the_topic_connector(data_dir, scratch_dir):
    root = str(data_dir / "sf0.001")
    for command in (["publish", "--tables", root, "--servers", "localhost:1", "--checkpoint", str(scratch_dir / "c")],
                    ["land", "--servers", "localhost:1", "--store", str(scratch_dir / "s")]):
        with pytest.raises((AnalysisException, StreamingQueryException), match="(?i)kafka"):
            main(command)

"""The raw quote store ("bronze"): one JSON record per object, overwritten by key.

The store is modelled as a table of writes (object_key, version, last_modified, body),
which is what an object-store inventory or a landed raw table provides. The current
content of a key is its latest write. Only ``*.json`` objects under a feed's prefix
are quote records; manifests, partial uploads and folder markers are skipped. Objects
are identified by their full key, so two instruments polled in the same second stay
two objects.
"""

from __future__ import annotations

from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake import schemas
from quotelake.functions import REASON, decode_json, is_feed_object
from quotelake.functions.paths import CRYPTO_FEED, STOCK_FEED
from quotelake.operators import clean
from quotelake.operators.upsert import insert_if_absent

FEED_SCHEMAS = {STOCK_FEED: schemas.STOCK_MESSAGE, CRYPTO_FEED: schemas.CRYPTO_MESSAGE}
FEED_REASON = {STOCK_FEED: clean.stock_reason, CRYPTO_FEED: clean.crypto_reason}


def latest_versions(objects: DataFrame) -> DataFrame:
    """One row per object key: the write with the largest version.

    Writes of one key are few, so this keyed aggregate's groups are small; the partial
    step collapses rewrites inside each task before the shuffle.
    """
    latest = objects.groupBy("object_key").agg(
        F.max_by(F.struct("version", "last_modified", "body"), "version").alias("_w")
    )
    return latest.select("object_key", "_w.version", "_w.last_modified", "_w.body")


def first_writes(objects: DataFrame) -> DataFrame:
    """One row per object key with the time of its first write."""
    return objects.groupBy("object_key").agg(F.min_by("last_modified", "version").alias("first_written"))


def feed_objects(current: DataFrame, feed: str) -> DataFrame:
    """Current objects that are quote records of ``feed`` (``feed/…/*.json``)."""
    return current.where(is_feed_object(F.col("object_key"), feed))


def new_objects(objects: DataFrame, feed: str, taken_keys: DataFrame) -> DataFrame:
    """Current quote objects of ``feed`` whose key an earlier extraction has not taken.

    The taken keys grow with the store, so they are never shuffled whole: only those
    matching a current key are looked up (see ``insert_if_absent``).
    """
    current = feed_objects(latest_versions(objects.where(is_feed_object(F.col("object_key"), feed))), feed)
    return insert_if_absent(taken_keys.select("object_key"), current, ["object_key"])


def keys_first_written_before(objects: DataFrame, feed: str, cutoff: Column) -> DataFrame:
    """Keys of ``feed`` whose first write is before ``cutoff``: what an earlier run took."""
    firsts = first_writes(objects.where(is_feed_object(F.col("object_key"), feed)))
    return firsts.where(F.col("first_written") < cutoff).select("object_key")


def decoded_objects(current: DataFrame, feed: str) -> DataFrame:
    """Feed objects with the decoded message fields and ``reject_reason`` (decoding only)."""
    return decode_json(feed_objects(current, feed), "body", FEED_SCHEMAS[feed])


def latest_decoded(objects: DataFrame, feed: str) -> DataFrame:
    """The current objects of ``feed`` decoded as by ``decoded_objects``, without their bodies.

    Every write is decoded where it is read, so the few typed fields are shuffled to find
    the latest write of a key, not the bodies.
    """
    decoded = decoded_objects(objects, feed).drop("body", "last_modified")
    latest = decoded.groupBy("object_key").agg(F.max_by(F.struct(*[c for c in decoded.columns if c != "object_key"]), "version").alias("_w"))
    return latest.select("object_key", "_w.*")


def staged_quotes(current: DataFrame | None, feed: str, decoded: DataFrame | None = None) -> DataFrame:
    """Decoded objects with a usable price and time, staged with ``object_key`` and ``version``.

    The instrument id is taken from the body, not the key, and is not required here.
    ``decoded`` may pass in an already decoded (for instance cached) copy of ``current``.
    """
    decoded = decoded if decoded is not None else decoded_objects(current, feed)
    messages = decoded.where(F.col(REASON).isNull())
    if feed == STOCK_FEED:
        return clean.stage_stocks(messages, carry=("object_key", "version"))
    return clean.stage_crypto(messages, carry=("object_key", "version"))


def rejected_objects(current: DataFrame, feed: str, decoded: DataFrame | None = None, carry: tuple[str, ...] = ()) -> DataFrame:
    """Current quote objects of ``feed`` that cannot enter the history, with a reason and ``carry`` columns."""
    decoded = decoded if decoded is not None else decoded_objects(current, feed)
    checked = decoded.withColumn(REASON, F.coalesce(F.col(REASON), FEED_REASON[feed]()))
    return (
        checked
        .where(F.col(REASON).isNotNull())
        .select("object_key", "version", "body", F.col(REASON).alias("reason"), *carry)
    )


def _as_objects(files: DataFrame, root: str) -> DataFrame:
    where = urlparse(root)
    marker = f"{where.netloc}{where.path}".rstrip("/") + "/"
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))  # a plus sign is no space in a path
    start = F.instr(path, marker) + F.lit(len(marker))
    return files.select(
        path.substr(start, F.length(path)).alias("object_key"),
        F.unix_micros("_metadata.file_modification_time").alias("version"),
        F.col("_metadata.file_modification_time").alias("last_modified"),
        F.col("value").alias("body"),
    )


def read_object_folder(spark, root: str) -> DataFrame:
    """The JSON objects under a raw-store folder (any Hadoop path) as a table of writes.

    Every ``*.json`` file below ``root`` is one object: its key is the path relative to
    ``root``, its body the whole file, and its modification time both ``last_modified``
    and the write order (``version``, in microseconds). A file system keeps only the
    current content of a path, so each key appears once. Other files (manifests, partial
    uploads) are not read.
    """
    files = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.json")
             .option("wholetext", "true").text(root))
    return _as_objects(files, root)


def stream_object_folder(spark, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New ``*.json`` objects under a raw-store folder, as a stream of writes.

    The file source remembers, in the query's checkpoint, every path it has taken, so
    each object is taken once, when it first appears; later rewrites of a taken key
    are not read again. Objects are identified by their full path.
    """
    reader = (spark.readStream.format("text").option("recursiveFileLookup", "true")
              .option("pathGlobFilter", "*.json").option("wholetext", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _as_objects(reader.load(root), root)


def current_landed_objects(landed: DataFrame) -> DataFrame:
    """Current objects of a landed raw store: per key, the payload of the last record.

    Records landed from the topics carry their arrival position; an overwriting object
    store keeps, for each key, the last record written, so the latest (timestamp,
    partition, offset) wins.
    """
    order = F.struct("timestamp", "partition", "offset")
    latest = landed.groupBy("object_key").agg(F.max_by(F.struct("timestamp", "payload"), order).alias("_w"))
    return latest.select("object_key", F.col("_w.timestamp").alias("last_modified"),
                         F.col("_w.payload").cast("string").alias("body"))

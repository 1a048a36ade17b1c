"""Starting stream sources and running streaming queries to completion."""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadlens.sources.sinks import is_file


# Session setting that bounds the input of one micro-batch, e.g. "32g".
MAX_BYTES_SETTING = "spark.roadlens.stream.maxBytesPerTrigger"


def size_in_bytes(size: str | int) -> int:
    """``"512m"``, ``"32g"`` or a plain number of bytes, as bytes."""
    text = str(size).strip().lower().rstrip("b")
    scale = {"k": 1 << 10, "m": 1 << 20, "g": 1 << 30, "t": 1 << 40}
    if text and text[-1] in scale:
        return int(float(text[:-1]) * scale[text[-1]])
    return int(text)


def read_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                max_bytes_per_trigger: str | None = None) -> DataFrame:
    """A file stream over a parquet table (file or folder) with the table's own schema.

    New files landing in a folder are picked up in order. Admission control
    bounds each micro-batch: at most ``max_files_per_trigger`` files and
    about ``max_bytes_per_trigger`` bytes (default from the session setting
    ``spark.roadlens.stream.maxBytesPerTrigger``), so a large backlog is
    worked off in several batches instead of one.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    max_bytes = max_bytes_per_trigger or spark.conf.get(MAX_BYTES_SETTING, None)
    if max_bytes:
        reader = reader.option("maxBytesPerTrigger", str(size_in_bytes(max_bytes)))
    if is_file(spark, path):
        # A file source watches a folder: watch the file's folder, matching only this file.
        parent, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)


def read_broker_stream(spark: SparkSession, source: str, topics: list[str] | None = None,
                       max_bytes_per_trigger: str | None = None) -> DataFrame:
    """Broker records as a stream: ``(topic, partition, offset, key, value, broker_time)``.

    ``source`` is a parquet folder of landed records, or ``kafka://host:port``
    to subscribe to ``topics`` from the earliest offsets (needs Spark's Kafka
    connector on the classpath).
    """
    if not source.startswith("kafka://"):
        return read_stream(spark, source, max_bytes_per_trigger=max_bytes_per_trigger)
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", source[len("kafka://"):])
        .option("subscribe", ",".join(topics or []))
        .option("startingOffsets", "earliest")
        .option("failOnDataLoss", "false")
    )
    return reader.load().select(
        "topic", "partition", "offset", "key", "value", F.col("timestamp").alias("broker_time")
    )


# Session setting for the partition count of stream state (default: twice the task slots).
STATE_PARTITIONS_SETTING = "spark.roadlens.stream.statePartitions"

# State that outgrows executor memory, such as the keys of all records seen, is kept on local disk
# and backed up to the checkpoint.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

_START_LOCK = threading.Lock()


def state_partitions(spark: SparkSession) -> int:
    """Partitions for the state of a new stateful query.

    A stateful operator keeps the partition count of its first run for the
    life of its checkpoint, so it is sized here on purpose: the session
    setting if given, else twice the cluster's task slots.
    """
    value = spark.conf.get(STATE_PARTITIONS_SETTING, None)
    return int(value) if value else 2 * spark.sparkContext.defaultParallelism


def start(writer, checkpoint: str, available_now: bool = True, every: str | None = None,
          name: str | None = None) -> StreamingQuery:
    """Start a prepared ``DataStreamWriter`` with its checkpoint.

    ``available_now`` processes everything present and stops (a catch-up run
    that can be repeated after a stop); otherwise ``every`` sets a
    processing-time trigger for a continuously running query. A query starts
    with its own copy of the session settings, so the state partition count
    and the state store are set for this query only.
    """
    w = writer.option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    if available_now:
        w = w.trigger(availableNow=True)
    elif every:
        w = w.trigger(processingTime=every)
    spark = SparkSession.getActiveSession()
    if spark is None:
        return w.start()
    with _START_LOCK:
        settings = {
            "spark.sql.shuffle.partitions": str(state_partitions(spark)),
            "spark.sql.streaming.stateStore.providerClass": STATE_STORE,
        }
        before = {key: spark.conf.get(key) for key in settings}
        for key, value in settings.items():
            spark.conf.set(key, value)
        try:
            return w.start()
        finally:
            for key, value in before.items():
                spark.conf.set(key, value)


def run_to_end(query: StreamingQuery) -> None:
    """Wait until an available-now query finishes; re-raise its failure."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query {query.name or query.id} failed: {err}")

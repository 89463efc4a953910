"""Message sources and sinks: raw message files, the message log and publishing.

Raw message files hold one JSON message per line.  The message log holds the
records of the message topic (Kafka in production): partition, offset, append
time, key and a binary UTF-8 payload.  Offline, the same log is a folder of
Parquet files with that schema, which Structured Streaming reads file by file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexitide.functions.json import decode_messages, utf8_text
from lexitide.functions.text import trim_line

LOG_SCHEMA = T.StructType(
    [
        T.StructField("shard", T.IntegerType()),
        T.StructField("seq", T.LongType()),
        T.StructField("logged_at", T.TimestampType()),
        T.StructField("msg_key", T.BinaryType()),
        T.StructField("payload", T.BinaryType()),
        T.StructField("channel", T.StringType()),
    ]
)

# Lines of raw message files, as ``read_message_lines`` gives them.
LINE_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()), T.StructField("line", T.StringType())]
)

# Published records: no key, the accepted line as a UTF-8 value.
RECORD_SCHEMA = T.StructType(
    [T.StructField("key", T.BinaryType()), T.StructField("value", T.BinaryType())]
)

MESSAGE_TOPIC = "twitter"


def read_message_files(spark: SparkSession, path: str) -> DataFrame:
    """Read raw message files as ``file_name, line_no, line``.

    Only a line feed ends a line, so carriage returns stay in the line and are
    removed by ``trim_line`` later.  Line numbers are 1-based per file and are
    computed without gathering a file into one task: each file split counts its
    lines, a running sum over the (small) table of splits gives each split its
    first line number, and the rows take their offset inside the split.
    """
    lines = (
        spark.read.option("lineSep", "\n")
        .text(path)
        .select(
            F.col("_metadata.file_name").alias("file_name"),
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_block_start").alias("block_start"),
            F.monotonically_increasing_id().alias("pos"),
            F.col("value").alias("line"),
        )
    )
    splits = lines.groupBy("file_path", "block_start").agg(
        F.count("*").alias("n_lines"), F.min("pos").alias("first_pos")
    )
    earlier = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    splits = splits.withColumn("lines_before", F.coalesce(F.sum("n_lines").over(earlier), F.lit(0)))
    return lines.join(splits.drop("n_lines"), ["file_path", "block_start"]).select(
        "file_name",
        (F.col("lines_before") + F.col("pos") - F.col("first_pos") + 1).alias("line_no"),
        "line",
    )


def scan_lines(lines: DataFrame) -> DataFrame:
    """Raw lines with surrounding ASCII white space removed, as ``value``."""
    return lines.select("file_name", "line_no", trim_line("line").alias("value"))


def decode_lines(lines: DataFrame) -> DataFrame:
    """Decode each raw line: ``file_name, line_no, is_object, id, text, lang``."""
    decoded = decode_messages(lines, trim_line("line"), ["file_name", "line_no"])
    return decoded.select("file_name", "line_no", "is_object", "id", "text", "lang")


def decode_log(log: DataFrame) -> DataFrame:
    """Decode each log record: key columns, ``logged_at`` and the message fields.

    A payload that is not UTF-8 is not an object.  ``msg_key`` is ignored.
    """
    decoded = decode_messages(log, utf8_text("payload"), ["shard", "seq", "logged_at"])
    return decoded.select("shard", "seq", "logged_at", "is_object", "id", "text", "lang")


def read_log_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a folder of log files (Parquet, ``LOG_SCHEMA``) in file order."""
    reader = spark.readStream.schema(LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def read_lines_stream(spark: SparkSession, path: str, max_files_per_trigger: int) -> DataFrame:
    """Stream a folder of message lines (Parquet, ``LINE_SCHEMA``)."""
    return spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger).parquet(path)


def read_kafka_log_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str = MESSAGE_TOPIC,
    max_offsets_per_trigger: int | None = None,
    starting_offsets: str = "earliest",
) -> DataFrame:
    """Stream the message topic from Kafka with the same columns as ``LOG_SCHEMA``.

    Needs the Spark Kafka connector on the classpath.  ``maxOffsetsPerTrigger``
    bounds each micro-batch, which bounds the scoring fan-out per batch.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load().select(
        F.col("partition").alias("shard"),
        F.col("offset").alias("seq"),
        F.col("timestamp").alias("logged_at"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("payload"),
        F.col("topic").alias("channel"),
    )


def as_records(values: DataFrame, value: str = "value") -> DataFrame:
    """Turn text values into records with no key and a UTF-8 binary value."""
    return values.select(
        F.lit(None).cast("binary").alias("key"), F.encode(F.col(value), "UTF-8").alias("value")
    )


def publish_records(records: DataFrame, path: str | None = None, kafka_options: dict | None = None, topic: str = MESSAGE_TOPIC) -> None:
    """Publish records to Kafka (``kafka_options`` given) or to a Parquet folder.

    The folder sink replaces the folder's contents, so publishing the same
    input twice leaves the same records.
    """
    if kafka_options is not None:
        writer = records.write.format("kafka").option("topic", topic)
        for k, v in kafka_options.items():
            writer = writer.option(k, v)
        writer.save()
        return
    if path is None:
        raise ValueError("give a folder path or Kafka options")
    records.select("key", "value").write.mode("overwrite").parquet(path)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read published records back from a Parquet folder, value as text."""
    return spark.read.schema(RECORD_SCHEMA).parquet(path).select(
        F.col("value").cast("string").alias("value")
    )


def read_records_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream published records from a Parquet folder."""
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)

"""Ride messages: JSON objects of seven string fields, read from a topic table or as a stream.

A message is decodable when its value parses as a JSON object; missing fields are null and an empty
string stays empty. Event time is the dropoff time parsed as ``yyyy-MM-dd HH:mm:ss`` (UTC).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: The seven string fields of a ride message.
MESSAGE_FIELDS = ["lpep_pickup_datetime", "lpep_dropoff_datetime", "PULocationID", "DOLocationID",
                  "passenger_count", "trip_distance", "tip_amount"]
MESSAGE_SCHEMA = T.ArrayType(T.StructType([T.StructField(f, T.StringType()) for f in MESSAGE_FIELDS]))
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
TOPIC_SCHEMA = "msg_id long, msg_partition int, msg_offset long, publish_ts timestamp, msg_key string, value string"
#: Message ids of a broker's topic: its partition times this number, plus the offset.
OFFSETS_PER_PARTITION = 1 << 40

_INTEGER = r"^\s*[-+]?[0-9]+\s*$"
_DECIMAL = r"^\s*[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?\s*$"


def parse_time(text: Column) -> Column:
    """Message time text to a timestamp; empty or differently formatted text gives null."""
    return F.try_to_timestamp(text, F.lit(TIME_FORMAT))


def integer_text(text: Column, to: str = "long") -> Column:
    """Integer text to a number; anything else is null."""
    return F.when(text.rlike(_INTEGER), F.trim(text).try_cast(to))


def decimal_text(text: Column) -> Column:
    """Decimal text to a double; anything else is null."""
    return F.when(text.rlike(_DECIMAL), F.trim(text).try_cast("double"))


def with_decoded(messages: DataFrame) -> DataFrame:
    """Add ``_msg`` (the parsed fields) and ``decodable`` to message rows."""
    # Read as the only element of an array, so that text after the object makes the value undecodable.
    parsed = F.from_json(F.concat(F.lit("["), "value", F.lit("]")), MESSAGE_SCHEMA)
    alone = (F.size(parsed) == 1) & F.col("value").rlike(r"^\s*\{")
    return messages.withColumns({"_msg": F.get(parsed, F.lit(0)), "decodable": F.coalesce(alone, F.lit(False))})


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decodable messages as ``msg_id``, the seven text fields and ``event_time``."""
    decoded = with_decoded(messages).where("decodable")
    return decoded.select("msg_id", *[F.col(f"_msg.{f}").alias(f) for f in MESSAGE_FIELDS],
                          parse_time(F.col("_msg.lpep_dropoff_datetime")).alias("event_time"))


def undecodable_messages(messages: DataFrame) -> DataFrame:
    """Messages whose value is not a JSON object, for quarantine."""
    return with_decoded(messages).where(~F.col("decodable")).select("msg_id", "value")


def ride_events(messages: DataFrame) -> DataFrame:
    """Decoded messages with a usable event time (the input of sessions and counters)."""
    return decode_messages(messages).where(F.col("event_time").isNotNull())


def typed_events(decoded: DataFrame) -> DataFrame:
    """Decoded events with typed values, for landing in a relational table."""
    return decoded.where(F.col("event_time").isNotNull()).select(
        "msg_id", "event_time", parse_time(F.col("lpep_pickup_datetime")).alias("pickup_time"),
        integer_text(F.col("PULocationID")).alias("pu_location_id"),
        integer_text(F.col("DOLocationID")).alias("do_location_id"),
        integer_text(F.col("passenger_count"), "int").alias("passenger_count"),
        decimal_text(F.col("trip_distance")).alias("trip_distance"),
        decimal_text(F.col("tip_amount")).alias("tip_amount"))


def read_topic_stream(spark: SparkSession, table: str, max_files_per_trigger: int = 1000, schema: str = TOPIC_SCHEMA,
                      broker: dict | None = None) -> DataFrame:
    """Messages as a stream: from the Parquet file or folder ``table``, or with ``broker`` (the options of a Kafka source)
    from the topic of that name."""
    if broker is not None:
        records = spark.readStream.format("kafka").options(**broker).option("subscribe", table).load()
        return records.select((F.col("partition") * F.lit(OFFSETS_PER_PARTITION) + F.col("offset")).alias("msg_id"),
                              F.col("partition").alias("msg_partition"),
                              F.col("offset").alias("msg_offset"), F.col("timestamp").alias("publish_ts"),
                              F.col("key").cast("string").alias("msg_key"), F.col("value").cast("string").alias("value"))
    # As a pattern, the path may name one file as well as a folder.
    pattern = f"{table[:-1]}[{table[-1]}]"
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(pattern)


def _text(df: DataFrame, name: str) -> Column:
    """A column as message text: '' for null, times as ``yyyy-MM-dd HH:mm:ss``, doubles as plain decimals."""
    column, kind = F.col(name), df.schema[name].dataType
    text = column.cast("string")
    if isinstance(kind, T.TimestampType):
        text = F.date_format(column, TIME_FORMAT)
    elif isinstance(kind, (T.DoubleType, T.FloatType)):
        plain = F.regexp_replace(column.try_cast("decimal(38,18)").cast("string"), r"(\.\d+?)0+$", "$1")
        text = F.when(text.contains("E"), F.coalesce(plain, text)).otherwise(text)
    return F.coalesce(text, F.lit(""))


#: The column of raw metered trips behind each message field.
YELLOW_COLUMNS = {**{f: f for f in MESSAGE_FIELDS}, "lpep_pickup_datetime": "tpep_pickup_datetime",
                  "lpep_dropoff_datetime": "tpep_dropoff_datetime"}


def encode_trip_messages(trips: DataFrame, columns: dict[str, str] | None = None) -> DataFrame:
    """Trip rows as messages without key: ``value`` is a JSON object of text fields.

    ``columns`` names the column behind each field. By default these are the message fields that the table has itself, so
    green trips read from files can be published as they are. Missing values become empty text.
    """
    columns = columns or {f: f for f in MESSAGE_FIELDS if f in trips.columns}
    value = F.to_json(F.struct(*[_text(trips, name).alias(field) for field, name in columns.items()]))
    return trips.select(F.lit(None).cast("string").alias("key"), value.alias("value"))

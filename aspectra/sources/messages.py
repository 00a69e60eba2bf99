"""Review messages: decoding, quarantine of bad messages, and publishing.

A message is keyless; its value is UTF-8 JSON ``{"review": text}``.  Decoding
uses Spark's VARIANT parser so the JSON type of every value is known per row
without a Python round trip.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

BOM = "﻿"
MALFORMED = "malformed"
MISSING_REVIEW = "missing review"

# Schema of the message payload and of a message as read from a topic.
_SCALAR_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT", "BOOLEAN")


def strict_json(text: Column) -> Column:
    """The text's JSON value, or NULL when anything follows it; the parser alone stops after the first value."""
    framed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"#end#"]')))
    alone = (F.try_variant_get(framed, "$[1]", "string") == "#end#") & F.try_variant_get(framed, "$[2]", "variant").isNull()
    return F.when(alone, F.try_variant_get(framed, "$[0]", "variant"))


def _as_written(text: Column, parsed: Column) -> Column:
    """The JSON text of a scalar review: a number's own digits where they can be told, else its normal form."""
    digits = F.regexp_extract(text, r'"review"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1)
    same = digits.try_cast("double") == F.try_variant_get(parsed, "$.review", "double")
    return F.when(same, digits).otherwise(F.get_json_object(text, "$.review"))


def _review_from(text: Column, parsed: Column, is_object: Column, kind: Column) -> Column:
    as_string = F.try_variant_get(parsed, "$.review", "string")
    scalar = kind.isin(*_SCALAR_KINDS) | kind.startswith("DECIMAL")
    return (F.when(is_object & (kind == "STRING"), as_string)
            .when(is_object & scalar, _as_written(text, parsed)))


def with_decoded(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``review`` and ``reason`` (NULL for usable messages), parsing each value once."""
    text = F.col(value_col).cast("string")
    # The parse is produced by a one-row generator: a filter on the results (such
    # as reason IS NOT NULL) cannot be pushed below it, so the optimizer cannot
    # copy the parse into the filter; each value is parsed exactly once.
    parsed = F.inline(F.array(F.struct(text.alias("_text"), strict_json(text).alias("_parsed"))))
    staged = messages.select("*", parsed)
    staged = staged.withColumns({
        "_is_object": F.coalesce(F.col("_parsed").isNotNull()
                                 & F.schema_of_variant(F.col("_parsed")).startswith("OBJECT")
                                 & ~F.coalesce(F.col("_text").startswith(BOM), F.lit(False)), F.lit(False)),
        "_kind": F.schema_of_variant(F.try_variant_get(F.col("_parsed"), "$.review", "variant"))})
    review = _review_from(F.col("_text"), F.col("_parsed"), F.col("_is_object"), F.col("_kind"))
    staged = staged.withColumn("review", review)
    reason = F.when(F.col("review").isNull(),
                    F.when(F.col("_is_object"), F.lit(MISSING_REVIEW)).otherwise(F.lit(MALFORMED)))
    return staged.withColumn("reason", reason).drop("_text", "_parsed", "_is_object", "_kind")


def decode_messages(messages: DataFrame) -> DataFrame:
    """(partition, offset, review, valid) for every message."""
    return (with_decoded(messages.select("partition", "offset", "value"))
            .select("partition", "offset", "review", F.col("review").isNotNull().alias("valid")))


def quarantine(messages: DataFrame) -> DataFrame:
    """Messages without a usable review: raw value as text and the reason."""
    decoded = with_decoded(messages.select("partition", "offset", "value"))
    return decoded.where(F.col("reason").isNotNull()).select(
        "partition", "offset", F.col("value").cast("string").alias("value"), "reason")


def to_messages(reviews: DataFrame, id_col: str = "review_id") -> DataFrame:
    """One keyless message per review: ``{"review": text}``, JSON null for a NULL review."""
    payload = F.to_json(F.struct(F.col("review")), {"ignoreNullFields": "false"})
    return reviews.select(id_col, F.lit(None).cast("binary").alias("message_key"), payload.alias("value"))


def write_messages(messages: DataFrame, path: str | None = None, topic: str | None = None,
                   servers: str | None = None) -> None:
    """Publish messages to a Kafka topic when one is given, else to a folder of files."""
    out = messages.select(F.col("message_key").alias("key"), F.col("value").cast("binary").alias("value"),
                          *[c for c in messages.columns if c not in ("message_key", "value")])
    if topic:
        (out.select("key", "value").write.format("kafka").option("kafka.bootstrap.servers", servers)
         .option("topic", topic).save())
    else:
        # A folder stands in for a topic: each task's rows form one partition,
        # numbered by their position in it.
        row_number = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
        (out.withColumn("partition", F.spark_partition_id()).withColumn("offset", row_number)
         .write.mode("overwrite").parquet(path))


def rejects_by_day(messages: DataFrame, time_col: str = "ts") -> DataFrame:
    """Per day and topic partition: messages, rejects per reason and their share."""
    per = (with_decoded(messages.select(time_col, "partition", "value"))
           .select(F.to_date(F.col(time_col)).alias("day"), "partition", "reason")
           .groupBy("day", "partition", "reason").agg(F.count(F.lit(1)).alias("n")))
    total = F.sum("n").over(Window.partitionBy("day", "partition"))
    return (per.withColumn("messages", total).where(F.col("reason").isNotNull())
            .select("day", "partition", "reason", F.col("n").alias("rejects"), "messages",
                    (F.col("n") / F.col("messages")).alias("share")))

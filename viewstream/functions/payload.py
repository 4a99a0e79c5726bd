"""Decoding and encoding page-view messages.

A message is valid when its value is UTF-8 text of one JSON object whose
fields ``user_id``, ``postcode``, ``timestamp`` and ``webpage`` (matched by
exact name, in any order, other fields ignored) are well formed:

* ``user_id``: a JSON number, or a string holding one, whose value is a whole
  number within INT (``1234.0`` gives 1234);
* ``postcode`` and ``webpage``: JSON strings, kept exactly after unescaping;
* ``timestamp``: a string ``yyyy-MM-dd HH:mm:ss`` with an optional fraction of
  1 to 9 digits, naming a real calendar time, read as UTC and cut to
  milliseconds.

Decoding parses the payload once into a VARIANT, which keeps each field's JSON
type, so a quoted number can be told from a number and a missing field from a
JSON null. Everything runs as built-in expressions in the executors.

The reason for a rejected message is ``undecodable`` when the value is null,
empty, not UTF-8, not JSON, not an object alone or an object that names a field
twice; otherwise the first failing field
in the order above gives ``<field>_missing`` (absent or null) or
``<field>_invalid`` (present but malformed).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VALID = "valid"
UNDECODABLE = "undecodable"
FIELDS = ("user_id", "postcode", "timestamp", "webpage")

# Text forms accepted for a number given as a JSON string.
_JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# Accepted event-time text: date, space, time, optional fraction, nothing after.
_EVENT_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?\z"
# The same with a T, and with Z or an offset after it: date, time, sign, hours, minutes.
_ISO_TIME = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,9})?)(?: ?(?:Z|([+-])([0-9]{2}):([0-5][0-9])))?\z"
# A whole number written without an exponent, however many zeros follow its point.
_WHOLE_NUMBER = r"^-?[0-9]+(\.0*)?\z"
_INTEGRAL = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_FLOATING = ("FLOAT", "DOUBLE")
_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1


def _kind_is_number(kind: Column) -> Column:
    return kind.isin(*_INTEGRAL, *_FLOATING) | kind.startswith("DECIMAL")


def decode_page_views(df: DataFrame, value: str = "value", any_offset: bool = False) -> DataFrame:
    """``df`` with the four decoded fields and ``reason`` added as columns.

    With ``any_offset``, event times in ISO form count as well: ``T`` for the space,
    and ``Z`` or an offset of up to 18 hours at the end, which is taken off.

    ``reason`` is ``valid`` for a valid message; the fields are null unless
    the message is valid. The work is laid out as successive projections, so
    the payload is parsed once and each field inspected once; one nested
    expression would repeat the parse inside every branch that needs it.
    """
    text = F.col(value).cast("string")
    is_object = F.is_valid_utf8(text) & text.rlike(r"^[ \t\r\n]*\{")
    # The parser ignores what follows a complete value. Parsed as the first of
    # two array elements, an object is only accepted if nothing follows it. The
    # second is the text's own hash, which the text itself cannot hold.
    own_hash = F.xxhash64(text)
    closed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), own_hash.cast("string"), F.lit("]")))
    staged = df.withColumn("_pair", F.when(is_object, closed))
    alone = F.try_variant_get("_pair", "$[1]", "bigint") == own_hash
    staged = staged.withColumn("_doc", F.when(alone, F.variant_get("_pair", "$[0]", "variant")))

    staged = staged.select("*", *[F.variant_get("_doc", f"$.{f}", "variant").alias(f"_{f}_v") for f in FIELDS])
    staged = staged.select("*", *[F.schema_of_variant(f"_{f}_v").alias(f"_{f}_k") for f in FIELDS])

    uid_text = F.variant_get("_user_id_v", "$", "string")
    uid_number = F.when(
        _kind_is_number(F.col("_user_id_k")), F.try_variant_get("_user_id_v", "$", "decimal(38,18)")
    ).when((F.col("_user_id_k") == F.lit("STRING")) & uid_text.rlike(_JSON_NUMBER), uid_text.try_cast("decimal(38,18)"))
    ts_text = F.variant_get("_timestamp_v", "$", "string")
    staged = staged.select(
        "*",
        uid_number.alias("_uid_number"),
        uid_text.alias("_uid_text"),
        F.when(F.col("_timestamp_k") == F.lit("STRING"), ts_text).alias("_ts_text"),
        F.when(F.col("_postcode_k") == F.lit("STRING"), F.variant_get("_postcode_v", "$", "string")).alias("_postcode"),
        F.when(F.col("_webpage_k") == F.lit("STRING"), F.variant_get("_webpage_v", "$", "string")).alias("_webpage"),
    )

    shift = F.lit(0)
    if any_offset:
        parts = lambda i: F.regexp_extract("_ts_text", _ISO_TIME, i)
        sign = F.when(parts(3) == "-", -60_000).otherwise(60_000)
        # Null unless the text has this form, and then its local time and offset.
        iso = F.when(F.col("_ts_text").rlike(_ISO_TIME), F.concat_ws(" ", parts(1), parts(2)))
        minutes = F.when(parts(4) == "", 0).otherwise(parts(4).cast("int") * 60 + parts(5).cast("int"))
        staged = staged.select("*", iso.alias("_local"), (sign * minutes).alias("_shift"))
        staged = staged.withColumn("_ts_text", F.when(F.abs("_shift") <= 18 * 3_600_000, F.coalesce("_local", "_ts_text")).otherwise(F.lit("")))
        shift = F.col("_shift")

    n = F.col("_uid_number")
    # The decimal keeps 18 fraction digits; the text shows whether more follow.
    exponent = F.col("_uid_text").rlike("[eE]") & (F.col("_uid_text").try_cast("double") == n.cast("double"))
    whole = (n == F.floor(n)) & n.between(_INT_MIN, _INT_MAX) & (F.col("_uid_text").rlike(_WHOLE_NUMBER) | exponent)
    ts = F.col("_ts_text")

    def digits(start: int, length: int) -> Column:
        return F.substring(ts, start, length).cast("int")

    year, month, day = digits(1, 4), digits(6, 2), digits(9, 2)
    hour, minute, second = digits(12, 2), digits(15, 2), digits(18, 2)
    # Built from its digits in UTC, so the session time zone plays no part;
    # try_make_timestamp rejects dates such as 2026-02-30, and the range
    # checks reject 24:00:00 and a 60th second.
    well_formed = ts.rlike(_EVENT_TIME) & (year >= 1) & (hour < 24) & (minute < 60) & (second < 60)
    seconds = F.try_make_timestamp(year, month, day, hour, minute, second, F.lit("UTC"))
    millis = F.when(F.length(ts) > 19, F.rpad(F.substring(ts, 21, 3), 3, "0")).otherwise(F.lit("000")).cast("bigint")
    event_time = F.when(well_formed, F.timestamp_millis(F.unix_millis(seconds) + millis - shift))
    staged = staged.select("*", F.when(whole, n.cast("int")).alias("_user_id"), event_time.alias("_timestamp"))

    def missing(f: str) -> Column:
        return F.col(f"_{f}_v").isNull() | (F.col(f"_{f}_k") == F.lit("VOID"))

    reason = F.when(F.col("_doc").isNull(), F.lit(UNDECODABLE))
    for f in FIELDS:
        reason = reason.when(missing(f), F.lit(f"{f}_missing")).when(F.col(f"_{f}").isNull(), F.lit(f"{f}_invalid"))
    staged = staged.withColumn("reason", reason.otherwise(F.lit(VALID)))

    ok = F.col("reason") == F.lit(VALID)
    decoded = F.struct(*[F.when(ok, F.col(f"_{f}")).alias(f) for f in FIELDS], F.col("reason"))
    # Emitting the decoded row through a one-row generator keeps filters on
    # ``reason`` above it: pushed below, such a filter would inline the whole
    # decode into its predicate and run the parse once per branch.
    return staged.select(*df.columns, F.inline(F.array(decoded)))


# How event times are written in messages and JSON archives.
TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss.SSS"
JSON_OPTIONS = {"timestampFormat": TIMESTAMP_TEXT, "timeZone": "UTC", "ignoreNullFields": "false"}


def encode_page_view(
    user_id: Column | str = "user_id",
    postcode: Column | str = "postcode",
    timestamp: Column | str = "timestamp",
    webpage: Column | str = "webpage",
) -> Column:
    """One JSON object with exactly the four page-view fields.

    The event time is written as ``yyyy-MM-dd HH:mm:ss.SSS`` in UTC and a null
    time as JSON null, so the message decodes back to the same row.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in (user_id, postcode, timestamp, webpage)]
    record = F.struct(
        cols[0].alias("user_id"),
        cols[1].alias("postcode"),
        cols[2].alias("timestamp"),
        cols[3].alias("webpage"),
    )
    return F.to_json(record, JSON_OPTIONS)

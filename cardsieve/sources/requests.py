"""Parse scoring requests: JSON bodies containing one record or, for the 'batch' endpoint, a list of records.

Bodies are parsed as VARIANT, which preserves each value's JSON type and keeps a mistyped field from affecting others.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    lit,
    posexplode_outer,
    regexp_replace,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VariantType,
)

from cardsieve.functions.parsing import (
    parse_date,
    parse_decimal,
    parse_time,
    parse_whole_number,
)
from cardsieve.session import overridden
from cardsieve.sources.schemas import RECORD_SCHEMA
from cardsieve.sources.scratch import materialize

REQUEST_KEY = ("request_id", "record_no")
UNREADABLE_BODY_RECORD_NO = -1

# Allow duplicate JSON keys, keeping the last value. Otherwise Spark treats such a body as malformed.
PARSER_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}

# String and integer fields stay VARIANT until their JSON type is checked; other fields are parsed from strings.
_UNTYPED_RECORD = StructType(
    [
        StructField(
            field.name,
            (
                VariantType()
                if field.dataType in (StringType(), LongType())
                else StringType()
            ),
        )
        for field in RECORD_SCHEMA
    ]
)
# A JSON number with an exponent is parsed as a double, which is too imprecise for a card number. Quoting keeps it exact.
_WHOLE_FIELD_WITH_EXPONENT = (
    r'("(?:cc_num|city_pop)"\s*:\s*)(-?(?:0|[1-9]\d*+)(?:\.\d++)?[eE][+-]?\d++)'
)


def parse_requests(requests: DataFrame) -> DataFrame:
    """Return one typed row per record, with `received_at`. An unreadable body yields one row with record_no -1.

    Batch input is materialized eagerly. Streaming input is parsed by its query, which must run with `PARSER_SETTINGS`.
    """
    elements = parse_request_body(requests).select(
        "request_id",
        "received_at",
        posexplode_outer("elements").alias("record_no", "element"),
    )
    records = elements.select(
        "request_id",
        coalesce("record_no", lit(UNREADABLE_BODY_RECORD_NO)).alias("record_no"),
        "received_at",
        *extract_typed_fields(col("element")),
    )
    if requests.isStreaming:
        return records
    with overridden(requests.sparkSession, PARSER_SETTINGS):
        return materialize(records)


def parse_request_body(requests: DataFrame) -> DataFrame:
    """Replace `body` with `elements`, an array of untyped records that is null or empty if the body is unreadable."""
    body = regexp_replace("body", _WHOLE_FIELD_WITH_EXPONENT, '$1"$2"')

    # The parser ignores content after the first value. To detect it, wrap the body in an array that ends with
    # the body's hash as a sentinel: the hash is the second element only if the body is exactly one value.
    sentinel = xxhash64("body").cast("string")
    wrapped_body = try_parse_json(concat(lit("["), body, lit(","), sentinel, lit("]")))
    is_well_formed = try_variant_get("sealed", "$[1]", "string") == sentinel
    record_type = _UNTYPED_RECORD.simpleString()
    batch_records = try_variant_get(
        "sealed", "$[0].transactions", f"array<{record_type}>"
    )
    single_record = array_compact(array(try_variant_get("sealed", "$[0]", record_type)))
    elements = when(
        is_well_formed,
        when(col("endpoint") == "batch", batch_records).otherwise(single_record),
    )
    # Spark reads the parser settings during both plan analysis and execution.
    with overridden(requests.sparkSession, PARSER_SETTINGS):
        return (
            requests.withColumn("sealed", wrapped_body)
            .withColumn("elements", elements)
            .drop("body", "sealed")
        )


def extract_typed_fields(element: Column) -> list[Column]:
    """Parse the thirteen fields of an untyped record. A value that is invalid for its field's type becomes null."""
    return [
        _PARSERS_BY_TYPE[field.dataType](element[field.name]).alias(field.name)
        for field in RECORD_SCHEMA
    ]


def _parse_json_string(value: Column) -> Column:
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def _parse_json_integer(value: Column) -> Column:
    """Parse a VARIANT as an integer, returning null for doubles because they may have lost precision."""
    return parse_whole_number(
        when(schema_of_variant(value) != "DOUBLE", value.cast("string"))
    )


_PARSERS_BY_TYPE = {
    StringType(): _parse_json_string,
    DoubleType(): parse_decimal,
    LongType(): _parse_json_integer,
    DateType(): parse_date,
    TimestampNTZType(): parse_time,
}

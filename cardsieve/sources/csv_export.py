"""Reader for transaction CSV exports: a row index followed by the 22 transaction columns.

Spark's CSV reader accepts unclosed quotes and does not report why it rejects a line, so lines are read as text
and split with a regex.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    get,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    when,
)
from pyspark.sql.types import DataType, DoubleType, StringType

from cardsieve.functions.parsing import parse_decimal, parse_integer
from cardsieve.operators.ordering import add_global_row_number
from cardsieve.sources.schemas import CSV_LINE_SCHEMA, TRANSACTION_SCHEMA
from cardsieve.sources.scratch import materialize

HEADER_START = ",trans_date_trans_time,"
FIELDS_PER_RECORD = 1 + len(TRANSACTION_SCHEMA)

# Matches one field and its trailing comma, anchored at the end of the previous match. Matching stops at an unclosed quote.
_NEXT_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"[^,]*+|(?!")[^,]*+),'
_QUOTED_FIELD_PATTERN = r'\A"((?:[^"]++|"")*+)"'


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of a CSV file or folder, numbered from 0 in order of file path and position in the file."""
    lines_df = materialize(
        spark.read.text(path).select(
            "_metadata.file_path",
            "_metadata.file_name",
            "_metadata.file_block_start",
            monotonically_increasing_id().alias("place_in_block"),
            col("value").alias("line"),
        )
    )
    order_columns = [col("file_path"), col("file_block_start"), col("place_in_block")]
    return add_global_row_number(lines_df, order_columns, "line_id").select(
        *CSV_LINE_SCHEMA.names
    )


def parse_csv_lines(lines_df: DataFrame) -> DataFrame:
    """Add `status` ('ok', 'bad_shape' or 'bad_number') and the typed columns, which are null unless 'ok'.

    Headers and empty lines are skipped. String values are not normalized, and ranges are not validated.
    """
    line = col("line")
    split_df = lines_df.where((line != "") & ~line.startswith(HEADER_START)).withColumn(
        "fields", regexp_extract_all(concat(line, lit(",")), lit(_NEXT_FIELD_PATTERN))
    )
    is_well_formed = (size("fields") == FIELDS_PER_RECORD) & (
        array_join("fields", ",") == line
    )
    unquoted_df = split_df.select(
        *lines_df.columns,
        is_well_formed.alias("well_shaped"),
        *[
            _unquote_field(get("fields", i)).alias(f"{name}_text")
            for i, name in enumerate(TRANSACTION_SCHEMA.names, 1)
        ],
    )
    typed_df = unquoted_df.withColumns(
        {
            field.name: _parse_numeric_field(col(f"{field.name}_text"), field.dataType)
            for field in TRANSACTION_SCHEMA
        }
    )
    has_invalid_number = reduce(
        or_,
        [
            col(f"{field.name}_text").isNotNull() & col(field.name).isNull()
            for field in TRANSACTION_SCHEMA
            if field.dataType != StringType()
        ],
    )
    status = (
        when(~col("well_shaped"), "bad_shape")
        .when(has_invalid_number, "bad_number")
        .otherwise("ok")
    )
    return typed_df.withColumn("status", status).select(
        *lines_df.columns,
        "status",
        *[
            when(col("status") == "ok", col(name)).alias(name)
            for name in TRANSACTION_SCHEMA.names
        ],
    )


def _unquote_field(field: Column) -> Column:
    unescaped = replace(
        regexp_extract(field, _QUOTED_FIELD_PATTERN, 1), lit('""'), lit('"')
    )
    text = when(
        field.startswith('"'),
        concat(unescaped, regexp_replace(field, _QUOTED_FIELD_PATTERN, "")),
    ).otherwise(field)
    return when(~field.isin("", '""'), text)


def _parse_numeric_field(text: Column, data_type: DataType) -> Column:
    if data_type == StringType():
        return text
    return (
        parse_decimal(text)
        if data_type == DoubleType()
        else parse_integer(text, data_type)
    )

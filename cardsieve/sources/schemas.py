"""Explicit schemas for the input tables. The library never infers them."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_INT = IntegerType()
_BIGINT = LongType()
_DOUBLE = DoubleType()
_DATE, _TIME = DateType(), TimestampNTZType()


def _fields(**types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in types.items()]


# A raw labelled transaction, with columns in export order and dates still as strings.
TRANSACTION_SCHEMA = StructType(
    _fields(
        trans_date_trans_time=_TEXT,
        cc_num=_BIGINT,
        merchant=_TEXT,
        category=_TEXT,
        amt=_DOUBLE,
        first=_TEXT,
        last=_TEXT,
        gender=_TEXT,
        street=_TEXT,
        city=_TEXT,
        state=_TEXT,
        zip=_INT,
        lat=_DOUBLE,
        long=_DOUBLE,
        city_pop=_BIGINT,
        job=_TEXT,
        dob=_TEXT,
        trans_num=_TEXT,
        unix_time=_BIGINT,
        merch_lat=_DOUBLE,
        merch_long=_DOUBLE,
        is_fraud=_INT,
    )
)

# The thirteen fields required for scoring.
RECORD_SCHEMA = StructType(
    _fields(
        trans_date_trans_time=_TIME,
        amt=_DOUBLE,
        cc_num=_BIGINT,
        merchant=_TEXT,
        category=_TEXT,
        gender=_TEXT,
        state=_TEXT,
        lat=_DOUBLE,
        long=_DOUBLE,
        city_pop=_BIGINT,
        dob=_DATE,
        merch_lat=_DOUBLE,
        merch_long=_DOUBLE,
    )
)

TRANSACTION_FILE_SCHEMA = StructType(
    _fields(row_id=_BIGINT) + TRANSACTION_SCHEMA.fields
)
CSV_LINE_SCHEMA = StructType(_fields(line_id=_BIGINT, file_name=_TEXT, line=_TEXT))
REQUEST_SCHEMA = StructType(
    _fields(request_id=_BIGINT, received_at=_TIME, endpoint=_TEXT, body=_TEXT)
)
DELIVERY_SCHEMA = StructType(
    _fields(delivery_id=_BIGINT, arrived_at=_TIME, trans_num=_TEXT)
    + RECORD_SCHEMA.fields
)
MODEL_SCORE_SCHEMA = StructType(
    _fields(
        trans_num=_TEXT, model=_TEXT, split=_TEXT, is_fraud=_INT, probability=_DOUBLE
    )
)
FOLD_SCORE_SCHEMA = StructType(
    _fields(
        trans_num=_TEXT, config=_TEXT, fold=_INT, is_fraud=_INT, probability=_DOUBLE
    )
)

TABLE_SCHEMAS = {
    "txn_train": TRANSACTION_FILE_SCHEMA,
    "txn_test": TRANSACTION_FILE_SCHEMA,
    "csv_lines": CSV_LINE_SCHEMA,
    "api_requests": REQUEST_SCHEMA,
    "txn_feed": DELIVERY_SCHEMA,
    "model_scores": MODEL_SCORE_SCHEMA,
    "cv_scores": FOLD_SCORE_SCHEMA,
}

"""Explicit schemas for the input tables. Schema inference is never used."""

from pyspark.sql.types import (
    DataType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from fundnav.functions.money import MONEY_TYPE, RAW_MONEY_TYPE, VERSION_TYPE


def _fields(**types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in types.items()]


_TRANSACTION_FIELDS = _fields(
    transaction_type=StringType(),
    transaction_index=VERSION_TYPE,
    transaction_date=DateType(),
    transaction_amount=RAW_MONEY_TYPE,
    sector=StringType(),
    country=StringType(),
    region=StringType(),
)
_FUND_FIELDS = (
    _fields(fund_name=StringType(), fund_size=MONEY_TYPE) + _TRANSACTION_FIELDS
)
_COMPANY_FIELDS = (
    _fields(fund_name=StringType(), company_id=LongType(), company_name=StringType())
    + _TRANSACTION_FIELDS
)
_EXTRACT_FIELDS = _fields(extracted_at=TimestampType())
_DELIVERY_FIELDS = (
    _fields(record_id=LongType(), batch_id=LongType())
    + _EXTRACT_FIELDS
    + _fields(source_system=StringType())
)
_FILE_FIELDS = (
    _fields(file_name=StringType(), source_table=StringType()) + _EXTRACT_FIELDS
)

SCHEMAS = {
    "fund_data": StructType(_FUND_FIELDS),
    "company_data": StructType(_COMPANY_FIELDS),
    "fund_deltas": StructType(_DELIVERY_FIELDS + _FUND_FIELDS),
    "company_deltas": StructType(_DELIVERY_FIELDS + _COMPANY_FIELDS),
    "fund_extracts": StructType(_EXTRACT_FIELDS + _FUND_FIELDS),
    "company_extracts": StructType(_EXTRACT_FIELDS + _COMPANY_FIELDS),
    "landing_files": StructType(
        _fields(file_id=LongType()) + _FILE_FIELDS + _fields(content=StringType())
    ),
    "landing_manifest": StructType(
        _FILE_FIELDS + _fields(row_count=LongType(), sha256=StringType())
    ),
}

"""The customer snapshot: declared schema, validation, typing, CSV and Parquet I/O.

A snapshot row holds one customer's lifetime order counts and spend per channel,
as a CRM export delivers it: dates as ISO text, counts and money as doubles,
interests as free text. ``type_snapshot`` turns date text into dates and NaN
into null; it is the only cleaning every later operator relies on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Column names of the snapshot, in table order.
ID = "master_id"
CHANNEL = "order_channel"
LAST_CHANNEL = "last_order_channel"
FIRST_DATE = "first_order_date"
LAST_DATE = "last_order_date"
LAST_DATE_ONLINE = "last_order_date_online"
LAST_DATE_OFFLINE = "last_order_date_offline"
ORDERS_ONLINE = "order_num_total_ever_online"
ORDERS_OFFLINE = "order_num_total_ever_offline"
VALUE_OFFLINE = "customer_value_total_ever_offline"
VALUE_ONLINE = "customer_value_total_ever_online"
INTERESTS = "interested_in_categories_12"
EXTRACTED_AT = "extracted_at"

# The four count and spend columns that capping and profiling work on.
COUNT_SPEND_COLUMNS = [ORDERS_ONLINE, ORDERS_OFFLINE, VALUE_OFFLINE, VALUE_ONLINE]
ORDER_COLUMNS = [ORDERS_ONLINE, ORDERS_OFFLINE]

RAW_SCHEMA = T.StructType([
    T.StructField(ID, T.StringType()),
    T.StructField(CHANNEL, T.StringType()),
    T.StructField(LAST_CHANNEL, T.StringType()),
    T.StructField(FIRST_DATE, T.StringType()),
    T.StructField(LAST_DATE, T.StringType()),
    T.StructField(LAST_DATE_ONLINE, T.StringType()),
    T.StructField(LAST_DATE_OFFLINE, T.StringType()),
    T.StructField(ORDERS_ONLINE, T.DoubleType()),
    T.StructField(ORDERS_OFFLINE, T.DoubleType()),
    T.StructField(VALUE_OFFLINE, T.DoubleType()),
    T.StructField(VALUE_ONLINE, T.DoubleType()),
    T.StructField(INTERESTS, T.StringType()),
    T.StructField(EXTRACTED_AT, T.TimestampNTZType()),
])

TYPED_SCHEMA = T.StructType([
    T.StructField(f.name, T.DateType() if "date" in f.name else f.dataType)
    for f in RAW_SCHEMA.fields
])

# Columns every job needs, with the type they must have in the raw snapshot.
REQUIRED_COLUMNS = {
    ID: T.StringType(),
    CHANNEL: T.StringType(),
    FIRST_DATE: T.StringType(),
    LAST_DATE: T.StringType(),
    ORDERS_ONLINE: T.DoubleType(),
    ORDERS_OFFLINE: T.DoubleType(),
    VALUE_ONLINE: T.DoubleType(),
    VALUE_OFFLINE: T.DoubleType(),
    INTERESTS: T.StringType(),
}

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


class SnapshotSchemaError(ValueError):
    """The snapshot lacks a required column or holds it with another type."""


def validate_snapshot(df: DataFrame, required: dict[str, T.DataType] | None = None,
                      allow_typed_dates: bool = False) -> DataFrame:
    """Check that the required columns exist with their declared types; return ``df``."""
    required = REQUIRED_COLUMNS if required is None else required
    types = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for name, dtype in required.items():
        if name not in types:
            problems.append(f"missing column {name}")
            continue
        ok = types[name] == dtype
        if not ok and allow_typed_dates and "date" in name:
            ok = types[name] == T.DateType()
        if not ok:
            problems.append(f"column {name} is {types[name].simpleString()}, "
                            f"expected {dtype.simpleString()}")
    if problems:
        raise SnapshotSchemaError("; ".join(problems))
    return df


def date_columns(df: DataFrame) -> list[str]:
    """Columns whose name contains the lower-case substring 'date'."""
    return [c for c in df.columns if "date" in c]


def parse_iso_date(column: str) -> Column:
    """ISO ``YYYY-MM-DD`` text to a date; null stays null, any other text fails the job."""
    c = F.col(column)
    parsed = c.try_cast(T.DateType())  # much faster than a date format, which the pattern makes up for
    good = c.rlike(ISO_DATE_PATTERN) & parsed.isNotNull()
    return (F.when(c.isNull(), F.lit(None).cast(T.DateType()))
            .when(good, parsed)
            .otherwise(F.raise_error(F.concat(
                F.lit(f"unparseable date in {column}: "), c)).cast(T.DateType())))


def nan_to_null(column: str) -> Column:
    """The column with NaN replaced by null."""
    return F.nanvl(F.col(column), F.lit(None).cast(T.DoubleType()))


def parse_dates(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Turn every date-named text column (or the given ones) into a date column."""
    names = date_columns(df) if columns is None else columns
    todo = [c for c in names
            if isinstance(df.schema[c].dataType, T.StringType)]
    return df.withColumns({c: parse_iso_date(c) for c in todo}) if todo else df


def type_snapshot(df: DataFrame) -> DataFrame:
    """Validate, parse date text to dates and turn NaN into null in double columns."""
    validate_snapshot(df, allow_typed_dates=True)
    df = parse_dates(df)
    doubles = [f.name for f in df.schema.fields if isinstance(f.dataType, T.DoubleType)]
    return df.withColumns({c: nan_to_null(c) for c in doubles})


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The raw snapshot from a Parquet file or folder, validated against the declared types."""
    return validate_snapshot(spark.read.parquet(path))


def read_typed_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The snapshot with dates parsed and NaN cleaned."""
    return type_snapshot(read_snapshot(spark, path))


def write_typed_snapshot(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write typed snapshot rows as a Parquet table."""
    df.write.mode(mode).parquet(path)


# CSV options that keep quoted text, quotes, newlines, spaces and empty text intact.
# A null is written as \N and an empty text as "", so the two stay apart on reading.
CSV_NULL = "\\N"
CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "nullValue": CSV_NULL,
    "emptyValue": '""',
    "encoding": "UTF-8",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "multiLine": "true",
    "nullValue": CSV_NULL,
    "encoding": "UTF-8",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
    "enforceSchema": "false",
}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists",
              single_file: bool = False, partition_by: list[str] | None = None) -> None:
    """Write a headed CSV folder; ``single_file`` only for small summaries.

    A text that starts with a backslash gets a second one, so that no text reads as null.
    """
    texts = {f.name: F.when(F.col(f.name).startswith("\\"), F.concat(F.lit("\\"), F.col(f.name))).otherwise(F.col(f.name))
             for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in (partition_by or [])}
    df = df.withColumns(texts) if texts else df
    out = df.coalesce(1) if single_file else df
    writer = out.write.mode(mode).options(**CSV_WRITE_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed CSV folder with a declared schema; nothing is inferred.

    Of two backslashes at the start of a text the first is dropped, as ``write_csv`` adds it.
    """
    df = spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)
    texts = {f.name: F.when(F.col(f.name).startswith("\\\\"), F.expr(f"substring(`{f.name}`, 2)")).otherwise(F.col(f.name))
             for f in schema.fields if isinstance(f.dataType, T.StringType)}
    return df.withColumns(texts) if texts else df


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table ``name`` stored in ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_csv_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """A snapshot from headed CSV files as other tools write them, with the declared types.

    Columns may come in any order; unknown ones are text. An empty field is null, a quoted
    empty one is empty text. Fails if a required column is missing.
    """
    options = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true", "encoding": "UTF-8"}
    header = spark.read.options(**options).csv(path).columns
    types = {f.name: f.dataType for f in RAW_SCHEMA.fields}
    schema = T.StructType([T.StructField(c, types.get(c, T.StringType())) for c in header])
    validate_snapshot(spark.createDataFrame([], schema))
    empty = "\ue000"  # a private-use character tells quoted empty text from null
    df = spark.read.options(**options, emptyValue=empty, mode="FAILFAST", enforceSchema="false").schema(schema).csv(path)
    texts = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({c: F.when(F.col(c) == empty, F.lit("")).otherwise(F.col(c)) for c in texts})

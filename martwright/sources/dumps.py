"""Readers for CSV dumps of source tables, with a header row and RFC 4180 quoting."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    nullif,
    regexp_count,
    regexp_replace,
    struct,
    to_csv,
    when,
)
from pyspark.sql.types import DecimalType, StructField, StructType

from martwright.sources.schemas import TableSpec
from martwright.sources.scratch import create_small_df

ORIGINAL_TEXT = "original_text"

# An empty field is null and "" is an empty string. Leading and trailing whitespace is preserved,
# and backslash is not an escape character.
DUMP_FORMAT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Accepted formats per type. Spark's built-in parsers would read "1,50" as 150 and round 1.005.
TYPE_PATTERNS = {
    "bigint": r"[+-]?\d+",
    "int": r"[+-]?\d+",
    "double": r"[+-]?(\d++\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|[+-]?Inf(inity)?",
    "boolean": r"(?i)true|false|t|f|1|0",
    "timestamp_ntz": r"[+-]?\d{4,}-\d\d-\d\d([ T]\d\d:\d\d(:\d\d(\.\d{1,6}0*)?)?)?",
}


def read_dump(spark: SparkSession, location: str, spec: TableSpec) -> DataFrame:
    """Read a CSV dump into the declared types, allowing only lossless conversions.

    Values that cannot be parsed exactly become null. Records with such a value, or with the wrong
    number of fields, keep their raw text in ``ORIGINAL_TEXT``. Records may span lines, so files
    are not splittable: large dumps should be split across many files.
    """
    schema = StructType.fromDDL(spec.ddl)
    # Spark keeps raw text only for malformed records; an extra column makes every record malformed.
    columns = [*spec.columns, "spare", ORIGINAL_TEXT]
    raw_df = (
        spark.read.schema(", ".join(f"{name} string" for name in columns))
        # Set lineSep explicitly: auto-detection would also normalize line endings inside quotes.
        .options(**DUMP_FORMAT, multiLine=True, lineSep="\n")
        .options(
            mode="PERMISSIVE",
            columnNameOfCorruptRecord=ORIGINAL_TEXT,
            columnPruning=False,
        )
        # The default nullValue is the empty string, which would also turn a quoted "" into null.
        .option("nullValue", uuid4().hex)
        .csv(location)
    )
    raw_text = col(ORIGINAL_TEXT)
    last_col = col(schema[-1].name)
    # With CRLF line endings, an unquoted last field retains a trailing CR.
    trimmed = nullif(regexp_replace(last_col, r"\r\z", ""), lit(""))
    raw_df = raw_df.withColumn(
        schema[-1].name, when(raw_text.endswith('"'), last_col).otherwise(trimmed)
    )

    parsed_cols = {field.name: _parse_field(field) for field in schema}
    delimiter_count = regexp_count(
        regexp_replace(raw_text, '(?:^|(?<=[,"]))"[^"]*"', ""), lit(",")
    )
    is_valid = delimiter_count.eqNullSafe(len(schema) - 1)
    for name, parsed_col in parsed_cols.items():
        is_valid &= col(name).isNull() | parsed_col.isNotNull()
    raw_text = coalesce(raw_text, to_csv(struct(*spec.columns, "spare"), DUMP_FORMAT))
    return raw_df.withColumns(
        {**parsed_cols, ORIGINAL_TEXT: when(~is_valid, raw_text)}
    ).drop("spare")


def _parse_field(field: StructField) -> Column:
    raw_col = col(field.name)
    data_type = field.dataType
    if data_type.simpleString() == "string":
        return raw_col
    if isinstance(data_type, DecimalType):
        pattern = rf"[+-]?\d*+(\.\d{{0,{data_type.scale}}}0*)?"
    else:
        pattern = TYPE_PATTERNS[data_type.simpleString()]
    return when(raw_col.rlike(rf"\A(?:{pattern})\z"), raw_col.try_cast(data_type))


def count_records(spark: SparkSession, location: str, spec: TableSpec) -> DataFrame:
    """Return a single-row DataFrame with the dump's ``row_count``, including malformed records.

    Raises an error if a file's header does not match the declared columns.
    """
    reader = spark.read.schema(", ".join(f"{name} string" for name in spec.columns))
    raw_df = reader.options(**DUMP_FORMAT, multiLine=True, enforceSchema=False).csv(
        location
    )
    # A plain count() would prune all columns and skip header validation.
    observation = Observation()
    raw_df.observe(observation, count("*").alias("rows")).write.save(
        format="noop", mode="append"
    )
    return create_small_df(spark, [(observation.get["rows"],)], "row_count bigint")

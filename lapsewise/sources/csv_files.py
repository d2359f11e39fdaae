"""Read and write CSV with a header and standard double quoting, so that strings round-trip unchanged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, format_string, raise_error, when
from pyspark.sql.types import DecimalType, StringType, StructField, StructType

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Multiline CSV files are not splittable, so cap their size to limit what a single task must read.
ROWS_PER_FILE = 250_000


def write_csv(df: DataFrame, path: str, **options: str) -> None:
    """Write ``df`` to a new directory, with a header and at most ``ROWS_PER_FILE`` rows in each file."""
    df.write.options(**CSV_OPTIONS, **options, maxRecordsPerFile=ROWS_PER_FILE).csv(
        path
    )


def read_csv(
    spark: SparkSession,
    paths: str | list[str],
    schema: StructType | str,
    multiline: bool,
) -> DataFrame:
    """Read CSV, failing on a mismatched header or malformed record. Empty fields are read as null.

    ``multiline`` allows line breaks inside quoted fields, but prevents Spark from splitting a file across tasks.
    """
    fields = (StructType.fromDDL(schema) if isinstance(schema, str) else schema).fields
    decimal_types = {
        field.name: field.dataType
        for field in fields
        if isinstance(field.dataType, DecimalType)
    }
    read_schema = StructType(
        [
            StructField(f.name, StringType()) if f.name in decimal_types else f
            for f in fields
        ]
    )
    reader = spark.read.schema(read_schema).options(
        **CSV_OPTIONS, enableDateTimeParsingFallback=False
    )
    df = reader.csv(paths, mode="FAILFAST", enforceSchema=False, multiLine=multiline)
    return df.withColumns(
        {
            name: _parse_exact_decimal(name, dtype)
            for name, dtype in decimal_types.items()
        }
    )


def _parse_exact_decimal(column_name: str, kind: DecimalType) -> Column:
    """Cast to decimal losslessly or fail. Spark's CSV reader would strip commas and round extra digits."""
    text = col(column_name)
    is_exact = text.rlike(rf"\A[+-]?[0-9]*(\.[0-9]{{0,{kind.scale}}}0*)?\z")
    error_message = format_string(
        f"{column_name} must be a {kind.simpleString()}, not '%s'", text
    )
    return when(
        text.isNotNull(),
        coalesce(when(is_exact, text.try_cast(kind)), raise_error(error_message)),
    )

"""Reading delivered CSV and JSON files under a declared schema.

Values come through unchanged: quotes, line breaks, white space, and the difference between an
empty text and a missing one. A record that does not fit the schema is set aside with its raw
text instead of being bent into shape.
"""
from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RAW = "raw_record"
#: How each type is named in a parsed JSON value; other types are written as texts.
_JSON_KINDS = {"string": ("STRING",), "bigint": ("BIGINT",), "int": ("BIGINT",), "boolean": ("BOOLEAN",), "double": ("BIGINT", "DOUBLE", "DECIMAL")}


def _with_raw(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField(RAW, T.StringType())])


def read_csv_files(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Records of CSV files with a header line; ``raw_record`` holds the text of those that do not fit.

    Quotes inside a quoted value are doubled. A value between quotes is never missing, even an
    empty one; nothing between two commas is. A value can hold line breaks, so one file is read
    by one task: large deliveries should come in many files.
    """
    never = uuid.uuid4().hex  # the reader takes values equal to its marker for missing ones, quoted or not
    options = {"header": "true", "multiLine": "true", "escape": '"', "nullValue": never, "mode": "PERMISSIVE", "enforceSchema": "false",
               "columnNameOfCorruptRecord": RAW, "encoding": "UTF-8"}
    return spark.read.schema(_with_raw(schema)).options(**options).csv(path)


def read_json_files(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Records of files with one JSON object per line; ``raw_record`` holds those that do not fit.

    Every field of the schema must be present, if only as null, and no other; numbers do not
    pass for texts, nor texts for numbers.
    """
    lines = spark.read.option("lineSep", "\n").text(path).where(F.trim("value") != "")
    parsed = F.from_json("value", _with_raw(schema), {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": RAW, "allowSingleQuotes": "false",
                                                      "allowNonNumericNumbers": "false"})
    fits = F.array_sort(F.json_object_keys("value")) == F.array(*[F.lit(name) for name in sorted(schema.names)])
    value = F.try_parse_json("value")
    for field in schema.fields:
        kind = F.regexp_replace(F.schema_of_variant(F.try_variant_get(value, f"$.{field.name}", "variant")), r"\(.*", "")
        fits &= F.coalesce(kind, F.lit("VOID")).isin("VOID", *_JSON_KINDS.get(field.dataType.simpleString(), ("STRING",)))
    good = F.coalesce(fits & F.col(f"record.{RAW}").isNull(), F.lit(False))
    return lines.withColumn("record", parsed).select(*[F.col(f"record.{name}").alias(name) for name in schema.names],
                                                     F.when(~good, F.col("value")).alias(RAW))

"""Raw table access with declared schemas.

Raw tables live in one folder as ``<name>.parquet`` (a file or a folder of part
files). Reads always go through ``TableSource.read`` so that the declared schema is
checked before any row is touched, and so that only the requested columns reach
the Parquet scan (column pruning is explicit, not left to chance).
"""
from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from growthframe.sources.sinks import is_file

_TS = T.TimestampType()
_DEC = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "app_sessions": _schema(
        ("session_id", T.LongType()), ("user_id", T.LongType()), ("device", T.StringType()),
        ("region", T.StringType()), ("channel", T.StringType()), ("campaign_id", T.LongType()),
        ("utm", T.StringType()), ("session_start", _TS), ("session_end", _TS),
        ("page_views", T.IntegerType()), ("ingested_at", _TS)),
    "payments": _schema(
        ("payment_id", T.LongType()), ("user_id", T.LongType()), ("paid_at", _TS), ("amount", _DEC),
        ("status", T.StringType()), ("method", T.StringType()), ("ingested_at", _TS)),
    "ad_spend": _schema(
        ("spend_date", T.DateType()), ("channel", T.StringType()), ("campaign_id", T.LongType()),
        ("cost", _DEC), ("reported_at", _TS)),
    "exposures": _schema(
        ("exposure_id", T.LongType()), ("experiment", T.StringType()), ("user_id", T.LongType()),
        ("arm", T.StringType()), ("exposed_at", _TS),
        ("context", T.StructType([T.StructField("app_version", T.StringType()),
                                  T.StructField("platform", T.StringType())]))),
    "idea_backlog": _schema(
        ("idea_id", T.LongType()), ("title", T.StringType()), ("team", T.StringType()),
        ("reach", T.IntegerType()), ("impact", T.IntegerType()), ("confidence", T.IntegerType()),
        ("effort", T.IntegerType()), ("created_at", _TS)),
    "loyalty_cards": _schema(
        ("card_id", T.LongType()), ("customer_id", T.LongType()), ("home_store", T.IntegerType()),
        ("tier", T.StringType()), ("issued_at", _TS), ("closed_at", _TS)),
    "basket_lines": _schema(
        ("receipt_id", T.LongType()), ("line_no", T.IntegerType()), ("store_id", T.IntegerType()),
        ("card_id", T.LongType()), ("item_code", T.StringType()), ("quantity", T.IntegerType()),
        ("bought_at", _TS)),
    "price_list": _schema(
        ("item_code", T.StringType()), ("item_name", T.StringType()), ("category", T.StringType()),
        ("unit_price", _DEC)),
    "member_profiles": _schema(
        ("user_id", T.LongType()), ("gender", T.StringType()), ("age", T.IntegerType()),
        ("near_location", T.BooleanType()), ("partner", T.BooleanType()),
        ("promo_friends", T.BooleanType()), ("phone", T.BooleanType()),
        ("contract_period", T.IntegerType()), ("group_visits", T.BooleanType()),
        ("avg_additional_charges", T.DoubleType()), ("month_to_end_contract", T.DoubleType()),
        ("lifetime_months", T.IntegerType()), ("avg_class_frequency_total", T.DoubleType()),
        ("avg_class_frequency_current_month", T.DoubleType()), ("snapshot_date", T.DateType()),
        ("churn", T.IntegerType())),
    "venue_pages": _schema(
        ("page_id", T.LongType()), ("url", T.StringType()), ("fetched_at", _TS),
        ("http_status", T.IntegerType()), ("html", T.StringType())),
    "advice_texts": _schema(
        ("tip_id", T.LongType()), ("author_id", T.LongType()), ("source", T.StringType()),
        ("posted_at", _TS), ("text", T.StringType())),
    "lemma_dict": _schema(
        ("form", T.StringType()), ("lemma", T.StringType()), ("lang", T.StringType()),
        ("is_stop", T.BooleanType())),
}


def validate_schema(actual: T.StructType, expected: T.StructType, table: str) -> None:
    """Raise ValueError when a declared column is missing or has another type."""
    have = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in expected.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(f"{field.name} is {have[field.name].simpleString()}, "
                            f"expected {field.dataType.simpleString()}")
    if problems:
        raise ValueError(f"table {table}: " + "; ".join(problems))


class TableSource:
    """Reads the raw tables of one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        for candidate in (f"{self.root}/{name}.parquet", f"{self.root}/{name}"):
            if "://" in candidate or os.path.exists(candidate):
                return candidate
        return f"{self.root}/{name}.parquet"

    def read(self, name: str, columns: list[str] | None = None) -> DataFrame:
        """Read a raw table, validating its declared schema from file metadata first."""
        df = self.spark.read.parquet(self.path(name))
        expected = RAW_SCHEMAS.get(name)
        if expected is not None:
            validate_schema(df.schema, expected, name)
        if columns:
            df = df.select(*columns)
        return df

    def stream(self, name: str, max_files_per_trigger: int = 1) -> DataFrame:
        """Read a raw table as a file stream with its declared schema."""
        schema = RAW_SCHEMAS[name]
        path = self.path(name)
        if is_file(self.spark, path):
            # A single Parquet file: stream the folder it sits in, restricted to it.
            folder, base = os.path.split(path)
            return (self.spark.readStream.schema(schema).option("pathGlobFilter", base)
                    .option("maxFilesPerTrigger", max_files_per_trigger).parquet(folder))
        return (self.spark.readStream.schema(schema)
                .option("maxFilesPerTrigger", max_files_per_trigger).parquet(path))

"""Reading raw tables and writing result tables."""
from growthframe.sources.tables import TableSource, RAW_SCHEMAS, validate_schema
from growthframe.sources.sinks import (overwrite_table, overwrite_partition, overwrite_split, read_table_or_empty,
                                       write_single_csv, table_exists)

__all__ = ["TableSource", "RAW_SCHEMAS", "validate_schema", "overwrite_table", "overwrite_partition", "overwrite_split",
           "read_table_or_empty", "write_single_csv", "table_exists"]

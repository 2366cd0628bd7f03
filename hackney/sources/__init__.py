"""Sources and sinks: named Parquet tables, month-partitioned zones and schema contracts."""

from hackney.sources.contracts import (SchemaDifference, SchemaMismatchError, require_schema,
                                       schema_diff)
from hackney.sources.tables import (check_month, month_dir, read_month, read_table, read_zone,
                                    table_path, write_month, write_months, zone_months)

__all__ = [
    "SchemaDifference", "SchemaMismatchError", "check_month", "month_dir", "read_month",
    "read_table", "read_zone", "require_schema", "schema_diff", "table_path", "write_month",
    "write_months", "zone_months",
]

"""Table schemas, readers, writers and the spend-dictionary parser."""

from funnelscope.sources.tables import SCHEMAS, read_table, touch_columns
from funnelscope.sources.sinks import write_table
from funnelscope.sources.spend import parse_spend, parse_spend_tables

__all__ = [
    "SCHEMAS",
    "read_table",
    "touch_columns",
    "write_table",
    "parse_spend",
    "parse_spend_tables",
]

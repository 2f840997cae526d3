"""Reading and writing event tables and result files."""

from cartwheel.sources.events import (
    read_clean_events,
    read_raw_events,
    read_table,
    table_path,
    write_events,
)
from cartwheel.sources.exports import export_itemsets, export_model_metrics, export_rules
from cartwheel.sources.workspace import run_folder, stable_folder, work_root

__all__ = [
    "export_itemsets",
    "export_model_metrics",
    "export_rules",
    "read_clean_events",
    "read_raw_events",
    "read_table",
    "run_folder",
    "stable_folder",
    "table_path",
    "work_root",
    "write_events",
]

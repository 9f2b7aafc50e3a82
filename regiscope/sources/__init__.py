"""Readers of the registry, its side inputs and rules; writers of the outputs."""

from regiscope.sources.id_lists import (
    empty_id_list,
    file_layouts,
    load_id_lists,
    parsed_lines,
    read_list_files,
    report_id_lists,
)
from regiscope.sources.rules import load_activity_rules, read_rules_csv, tier_lookups
from regiscope.sources.sinks import (
    SelfOverwriteError,
    complete_versions,
    current_version,
    publish_version,
    read_csv_export,
    read_current,
    write_csv,
    write_json_document,
    write_parquet,
)
from regiscope.sources.tables import (
    MissingColumnsError,
    Tables,
    read_table,
    require_columns,
    scan_registry,
    table_path,
)
from regiscope.sources.workspace import new_output_dir, shared_dir

__all__ = [
    "MissingColumnsError", "SelfOverwriteError", "Tables", "complete_versions", "current_version",
    "empty_id_list", "file_layouts", "load_activity_rules", "load_id_lists", "new_output_dir",
    "parsed_lines", "publish_version", "read_csv_export", "read_current", "read_list_files",
    "read_rules_csv", "read_table", "report_id_lists", "require_columns", "scan_registry",
    "shared_dir", "table_path", "tier_lookups", "write_csv", "write_json_document",
    "write_parquet",
]

"""Where rows come from: table folders, JDBC sources and change scans."""

from ledgerflow.sources.files import TableFolder, read_table
from ledgerflow.sources.scans import incremental_scan, ordered_changes, snapshot_scan

__all__ = ["TableFolder", "incremental_scan", "ordered_changes", "read_table", "snapshot_scan"]

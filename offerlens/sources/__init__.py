"""Readers and writers of the raw sources and the stage tables."""

from offerlens.sources.tables import (
    read_json,
    read_source,
    read_stage,
    source_path,
    write_stage,
)

__all__ = ["read_json", "read_source", "read_stage", "source_path", "write_stage"]

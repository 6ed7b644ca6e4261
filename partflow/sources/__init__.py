"""Readers: text trees, JSON line feeds and file listings."""

from partflow.sources.files import list_staged_files
from partflow.sources.json import (bind_to_schema, parse_profile_lines, parse_segment_lines, read_feed_files,
                                   read_json, read_profile_files, read_segment_files)
from partflow.sources.text import read_file_line_counts, read_folder_lines, read_text_lines

__all__ = [
    "bind_to_schema", "list_staged_files", "parse_profile_lines", "parse_segment_lines",
    "read_feed_files", "read_file_line_counts", "read_folder_lines", "read_json", "read_profile_files", "read_segment_files",
    "read_text_lines",
]

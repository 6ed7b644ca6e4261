"""Column expressions shared by the jobs."""

from partflow.functions.lines import (export_target, is_blank, is_valid_id,
                                      segment_line)
from partflow.functions.paths import (decode_file_uri, dt_of_path, folder_of_path,
                                      has_partition_value, partition_value)

__all__ = [
    "decode_file_uri", "dt_of_path", "export_target", "folder_of_path",
    "has_partition_value", "is_blank", "is_valid_id", "partition_value", "segment_line",
]

"""Naming dataset files.

A file holds a dataset when its file name (the text after the last '/')
contains '.json' -- so '.jsonl' and '.json.gz' count -- and does not start
with '.' or '_' (hidden files and resource forks). The dataset is the file
name up to its first '.', case kept. Directory parts never play a role:
'x.json/notes.txt' is not a dataset file.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_name(path) -> Column:
    return F.substring_index(_col(path), "/", -1)


def is_dataset_file(path) -> Column:
    name = file_name(path)
    return (
        name.contains(".json")
        & ~name.startswith(".")
        & ~name.startswith("_")
    )


def dataset_name(path) -> Column:
    """Dataset held by the file at ``path``, or NULL for other files."""
    return F.when(is_dataset_file(path), F.substring_index(file_name(path), ".", 1))

"""Helpers for deriving lineage from file paths.

A delivery is normally a single file. Spark tasks cannot name their output files, so a restored
delivery is written inside a ``file_name=<percent-encoded name>.d`` directory. If it is too large
for one task, that directory has a ``piece=<number>`` subdirectory for each chunk of lines.
"""

import re

DELIVERY_COLUMN = "file_name"
CHUNK_COLUMN = "piece"
CHUNK_DIGITS = 9

# This suffix ensures that a delivery's directory name is never empty or ignored by Spark.
FOLDER_SUFFIX = ".d"

# File extensions that Hadoop treats as compressed.
COMPRESSED_FILE_PATTERN = r"\.(gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)$"

_FIRST_CHUNK = f"/{CHUNK_COLUMN}={'0' * CHUNK_DIGITS}"


def escape_glob(path: str) -> str:
    """Escape the characters in ``path`` that Spark's readers treat as glob wildcards."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def percent_decode(text: str) -> str:
    """Decode ``%XX`` escapes in ``text``. A ``+`` in a path is a literal plus, not a space."""
    return f"IF(contains({text}, '%'), url_decode(replace({text}, '+', '%2B')), {text})"


def _last_path_segments(path: str, count: int) -> str:
    return f"substring_index({path}, '/', -{count})"


def is_chunk(path: str) -> str:
    """Check whether the file is one chunk of a larger delivery."""
    in_chunk_dir = f"startswith({_last_path_segments(path, 2)}, '{CHUNK_COLUMN}=')"
    return f"({in_chunk_dir} AND startswith({_last_path_segments(path, 3)}, '{DELIVERY_COLUMN}='))"


def _is_restored(path: str) -> str:
    tail = _last_path_segments(path, 2)
    in_delivery_dir = f"startswith({tail}, '{DELIVERY_COLUMN}=') AND contains({tail}, '{FOLDER_SUFFIX}/')"
    return f"({in_delivery_dir} OR {is_chunk(path)})"


def is_continuation_chunk(path: str) -> str:
    """Check whether the file is a chunk other than the first in its delivery."""
    return f"({is_chunk(path)} AND NOT contains({_last_path_segments(path, 3)}, '{_FIRST_CHUNK}/'))"


def delivery_path(path: str) -> str:
    """Return the path of the delivery's single file, or of the directory containing its chunks."""
    return f"IF({is_chunk(path)}, regexp_replace({path}, '(/[^/]*){{2}}$', ''), {path})"


def delivery_entry(path: str) -> str:
    """Return the landing directory entry (file or directory) for a :func:`delivery_path`."""
    return f"IF({_is_restored(path)}, regexp_replace({path}, '/[^/]*$', ''), {path})"


def first_piece(delivery: str) -> str:
    """Return the path of a chunked delivery's first chunk."""
    return delivery + _FIRST_CHUNK


def delivery_name(path: str) -> str:
    """Return the delivery's original base name."""
    subpath = f"substring_index({path}, '/{DELIVERY_COLUMN}=', -1)"
    encoded = f"substring_index({subpath}, '{FOLDER_SUFFIX}/', 1)"
    return f"IF({_is_restored(path)}, {percent_decode(encoded)}, {_last_path_segments(path, 1)})"


def file_sort_key(path: str) -> str:
    """Return a file name sort key that orders Spark's ``part-100000`` after ``part-99999``."""
    return f"regexp_replace({path}, '/part-([0-9]{{5}}-[0-9a-f]{{8}}-[^/]*)$', '/part-0$1')"

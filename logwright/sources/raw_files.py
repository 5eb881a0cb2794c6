"""Read text files in Python tasks, for cases that Spark's text reader does not support.

Spark's reader skips names that start with a dot or an underscore, fails on a colon, and treats `* ? [ ] { } \\` as glob
syntax. Files with these special names are opened through `pyarrow.fs` instead.
"""

import gzip
import io
import posixpath
import re
from collections.abc import Iterable, Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem

GZIP_SUFFIX = ".gz"
BLOCK_SCHEMA = "file_name string, block string"

_SPECIAL_CHARACTERS = r":\*\?\[\]\{\}\\"
_MAX_NAME_LENGTH = 255
_STANDARD_NAME_PATTERN = re.compile(
    f"[^._{_SPECIAL_CHARACTERS}][^{_SPECIAL_CHARACTERS}]{{,{_MAX_NAME_LENGTH - 1}}}"
)

# Glob equivalent of the pattern above. Globs cannot repeat a class, so each later character is its own optional group.
STANDARD_NAME_GLOB = (
    f"[!._{_SPECIAL_CHARACTERS}]"
    + f"{{,[!{_SPECIAL_CHARACTERS}]}}" * (_MAX_NAME_LENGTH - 1)
)

# Files that writers, copy tools and editors create alongside the data.
_AUXILIARY_FILE_PATTERN = re.compile(
    r"_SUCCESS|_(common_)?metadata|_(started|committed)_.*|\.DS_Store|[._].*\.(crc|tmp|swp)|.*\._COPYING_"
)

_BLOCK_CHARACTERS = 1 << 20


def is_auxiliary_file(name: str) -> bool:
    """Return whether the name identifies a marker, checksum or temporary file."""
    return bool(_AUXILIARY_FILE_PATTERN.fullmatch(name))


def _resolve(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", quote(uri, safe="/:@%")))


def list_special_name_files(folder_uri: str) -> list[str]:
    """List the URIs of a folder's data files that do not match `STANDARD_NAME_GLOB`."""
    filesystem, folder = _resolve(folder_uri)
    names = sorted(
        entry.base_name
        for entry in filesystem.get_file_info(FileSelector(folder))
        if entry.is_file
    )
    special_names = (
        name
        for name in names
        if not _STANDARD_NAME_PATTERN.fullmatch(name) and not is_auxiliary_file(name)
    )
    return [f"{folder_uri}/{quote(name)}" for name in special_names]


def opened(uris: Iterable[str]) -> Iterator[tuple[str, BinaryIO]]:
    """Open each file in turn and yield its name and binary stream."""
    for filesystem, path in map(_resolve, uris):
        with filesystem.open_input_stream(path, compression=None) as stream:
            yield posixpath.basename(path), stream


def decode_text_blocks(
    files: Iterable[tuple[str, BinaryIO]],
) -> Iterator[pa.RecordBatch]:
    """Decode files into `BLOCK_SCHEMA` blocks of complete, LF-joined lines, to avoid loading whole files into memory.

    An empty file yields one null block.
    """
    schema = pa.schema({"file_name": pa.string(), "block": pa.string()})
    rows, char_count = [], 0
    for name, stream in files:
        for block in _iter_file_blocks(name, stream):
            rows.append({"file_name": name, "block": block})
            char_count += len(name) + len(block or "")
            if char_count >= _BLOCK_CHARACTERS:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, char_count = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, schema)


def _iter_file_blocks(name: str, stream: BinaryIO) -> Iterator[str | None]:
    decompressed = (
        gzip.GzipFile(fileobj=stream, mode="rb")
        if name.endswith(GZIP_SUFFIX)
        else stream
    )
    with io.TextIOWrapper(
        decompressed, encoding="utf-8-sig", errors="replace"
    ) as reader:
        block = reader.read(_BLOCK_CHARACTERS)
        if not block:
            yield None
        while block:
            yield (block + reader.readline()).removesuffix("\n")
            block = reader.read(_BLOCK_CHARACTERS)

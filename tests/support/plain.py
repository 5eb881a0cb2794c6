"""Brute-force reference implementations of the library's logic, in pure Python and NumPy."""

import gzip
import math
import re
from collections import Counter
from collections.abc import Collection, Iterable
from datetime import datetime
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow.parquet as pq


class Request(NamedTuple):
    host: str | None
    timestamp: str | None
    method: str | None
    endpoint: str | None
    protocol: str | None
    status: int | None
    content_size: int | None
    time: datetime | None


def parse(line: str | None) -> Request:
    def extract(pattern: str, group: int = 1) -> str | None:
        match = re.search(pattern, line or "", re.ASCII)
        return (match and match[group]) or None

    timestamp = extract(r"\[(\d\d/\w{3}/\d{4}:\d\d:\d\d:\d\d [+-]\d{4})\]")
    request_fields = [extract(r'"(\S+)\s(\S+)\s*(\S*)"', group) for group in (1, 2, 3)]
    status = extract(r"\s(\d{3})\s")
    size = extract(r"\s(\d+)\Z")
    size = int(size) if size and int(size) < 2**63 else None
    return Request(
        extract(r"^(\S+\.\S{2,})\s"),
        timestamp,
        *request_fields,
        status and int(status),
        size,
        _parse_timestamp(timestamp),
    )


def _parse_timestamp(timestamp: str | None) -> datetime | None:
    if not timestamp or not timestamp[3:6].istitle():
        return None
    try:
        return datetime.strptime(timestamp[:20], "%d/%b/%Y:%H:%M:%S")
    except ValueError:
        return None


def words(text: str | None, stop_words: Collection[str]) -> list[str]:
    cleaned = (
        re.sub("[^a-z0-9]", "", token)
        for token in re.split("[ \r\n]", (text or "").lower())
    )
    return [word for word in cleaned if word and word not in stop_words]


def decode_file_lines(file_name: str, content: bytes) -> list[str]:
    data = gzip.decompress(content) if file_name.endswith(".gz") else content
    return [line.decode() for line in data.removeprefix("\ufeff".encode()).splitlines()]


def table(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def requests_by_id(data_dir: str, table_name: str) -> dict[int, Request]:
    return {row["line_id"]: parse(row["value"]) for row in table(data_dir, table_name)}


def read_log_file_lines(data_dir: str) -> dict[str, list[str]]:
    return {
        row["file_name"]: decode_file_lines(row["file_name"], row["content"])
        for row in table(data_dir, "log_files")
    }


def pair_counts(lines: Iterable[str | None]) -> Counter:
    return Counter(
        (f"{request.time:%A}", request.endpoint)
        for request in map(parse, lines)
        if request.time and request.endpoint
    )


def rank_by_frequency(values: Iterable, n: int | None = None) -> list[tuple]:
    """Return `(value, count, rank)` for the `n` most frequent non-null values, or for all of them by default."""
    counts = Counter(value for value in values if value is not None)
    top_values = sorted(counts, key=lambda value: (-counts[value], value))[:n]
    return [
        (value, counts[value], rank) for rank, value in enumerate(top_values, start=1)
    ]


def not_found_leaders(lines: Iterable[str]) -> list[tuple]:
    not_found = [request for request in map(parse, lines) if request.status == 404]
    return [
        (field, *row)
        for field in ("endpoint", "host")
        for row in rank_by_frequency(
            (getattr(request, field) for request in not_found), 20
        )
    ]


def index_methods(methods: Iterable[str | None]) -> dict[str, int]:
    return {method: rank - 1 for method, _, rank in rank_by_frequency(methods)}


def behaviour_features(data_dir: str) -> tuple[list[int], np.ndarray]:
    """Return line IDs and standardised features for access log requests that have a host, time and status."""
    requests = requests_by_id(data_dir, "access_log")
    valid_requests = {
        line_id: request
        for line_id, request in requests.items()
        if None not in (request.host, request.time, request.status)
    }
    host_counts = Counter(request.host for request in valid_requests.values())
    features = np.zeros((len(valid_requests), 5))
    for i, request in enumerate(valid_requests.values()):
        angle = 2 * math.pi * request.time.hour / 24
        features[i] = (
            host_counts[request.host],
            math.sin(angle),
            math.cos(angle),
            request.status,
            math.log1p(request.content_size or 0),
        )
    if len(features) < 2:
        return list(valid_requests), features * 0
    stddev = features.std(axis=0, ddof=1)
    return list(valid_requests), np.divide(
        features - features.mean(axis=0), stddev, out=features * 0, where=stddev > 1e-12
    )


def squared_distances(points: np.ndarray, centroids) -> np.ndarray:
    return ((points[:, None, :] - np.asarray(centroids)[None, :, :]) ** 2).sum(axis=2)


def within_cluster_sum_of_squares(points: np.ndarray, labels: np.ndarray) -> float:
    clusters = (points[labels == label] for label in np.unique(labels))
    return sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)


def read_saved_column(directory: str | Path, column: str) -> list:
    """Read one column from a Parquet directory, preserving part file and row order."""
    return [
        value
        for path in sorted(Path(directory).glob("part-*"))
        for value in pq.read_table(path)[column].to_pylist()
    ]

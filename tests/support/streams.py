"""Helpers for producing streaming input and simulating failures."""

import os
import time
from collections.abc import Iterable
from pathlib import Path

from logwright.sources.topics import FolderTopic
from tests.support import made_up


class MicroBatchTopic:
    """A file-backed topic that produces exactly one micro-batch per `deliver` call, in call order."""

    def __init__(self, folder: Path):
        folder.mkdir()
        self.topic = FolderTopic(str(folder), max_files_per_batch=1)
        self._folder = folder
        self._files = 0
        self._start = time.time() - 1000

    def deliver(self, messages: Iterable[tuple]) -> None:
        staging_path = self._folder / "_arriving"
        made_up.write_rows(staging_path, "log_messages", messages)
        os.utime(staging_path, (self._start + self._files,) * 2)
        staging_path.rename(self._folder / f"{self._files}.parquet")
        self._files += 1

    def deliver_lines(self, *lines: str) -> None:
        self.deliver(
            (0, 1000 * self._files + n, made_up.SENT_AT, line.encode())
            for n, line in enumerate(lines)
        )


def delete_last_commit(output_dir: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash just after a batch was written, forcing its replay."""
    commits_dir = Path(output_dir, "_checkpoint", "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def get_parquet_mtimes(folder: str | Path) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("*.parquet")}

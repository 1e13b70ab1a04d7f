"""Fault injection helpers that simulate a node failure at specific points in a job."""

import shutil
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest

from serieslake.sources.table import Table


class Stopped(Exception):
    pass


@contextmanager
def stop_while_swapping(table_name: str) -> Iterator[None]:
    """Fail a merge after the old partitions are deleted but before the new ones are published."""
    original_publish = Table._publish

    def failing_publish(table: Table, staging_dir) -> None:
        if table.layout.name != table_name:
            return original_publish(table, staging_dir)
        staged_path = Path(staging_dir.path) / "rows"
        for partition_dir in {file.parent for file in staged_path.rglob("part-*")}:
            shutil.rmtree(
                Path(table.path) / partition_dir.relative_to(staged_path),
                ignore_errors=True,
            )
        raise Stopped("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="on purpose"
    ):
        patch.setattr(Table, "_publish", failing_publish)
        yield


@contextmanager
def stop_before_writing(table_name: str) -> Iterator[None]:
    """Fail a job just before its first write to the given table."""
    original_write = Table._write

    def failing_write(table: Table, *args) -> None:
        if table.layout.name == table_name:
            raise Stopped("stopped on purpose")
        original_write(table, *args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="on purpose"
    ):
        patch.setattr(Table, "_write", failing_write)
        yield


@contextmanager
def stop_while_replacing(table_name: str) -> Iterator[None]:
    """Fail a job with all but one of the given table's new partitions written."""
    original_write = Table._write

    def failing_write(table: Table, *args) -> None:
        original_write(table, *args)
        if table.layout.name == table_name:
            shutil.rmtree(next(Path(table.path).rglob("part-*")).parent)
            raise Stopped("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="on purpose"
    ):
        patch.setattr(Table, "_write", failing_write)
        yield

"""Fault injection that fails a job at commit time, after all its files have been written."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

import pytest

from shelfrank.sources.table_set import TableSet


@contextmanager
def stopped_at_commit(
    path: str, number: int = 1, after: bool = False
) -> Iterator[None]:
    """Inject and expect a failure just before (or ``after``) commit ``number`` (1-based) to the tables at ``path``."""
    original_commit = TableSet.commit
    commit_counter = count(1)

    def commit_with_failure(tables: TableSet) -> None:
        should_fail = tables.path == path and next(commit_counter) == number
        if after or not should_fail:
            original_commit(tables)
        if should_fail:
            raise RuntimeError("stopped by the test")

    with patch.object(TableSet, "commit", commit_with_failure), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield

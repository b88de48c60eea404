"""Fault injection for simulating job failures at commit boundaries."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from emberline.sources import files


@contextmanager
def inject_commit_failure(
    after_commit: bool = False, commits_before: int = 0
) -> Iterator[None]:
    """Fail the enclosed job once its files are written, immediately before or after a commit."""
    original_publish = files.publish_text
    remaining_commits = [commits_before]

    def publish_with_failure(*args):
        remaining_commits[0] -= 1
        if after_commit or remaining_commits[0] >= 0:
            original_publish(*args)
        if remaining_commits[0] < 0:
            raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(files, "publish_text", publish_with_failure)
        with pytest.raises(Exception, match="stopped by the test"):
            yield

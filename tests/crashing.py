"""Fault injection that crashes a job after its files are written but before they are committed."""

from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

from tallytide.files import Folder


class Crash(Exception):
    pass


@contextmanager
def crash_at_commit(number: int):
    """Fail the `number`-th commit (1-based) to any versioned folder."""
    original_publish = Folder.publish_text
    commit_counter = count(1)

    def publish_or_crash(*args):
        if next(commit_counter) == number:
            raise Crash
        return original_publish(*args)

    with patch.object(Folder, "publish_text", publish_or_crash):
        yield

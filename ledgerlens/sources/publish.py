"""Replace a folder of output files whole."""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

from ledgerlens.session import file_system


def replace_folder(spark: SparkSession, path: str, write: Callable[[str], None]) -> None:
    """Let ``write`` fill a new folder beside ``path``, then put it in its place.

    Until ``write`` has succeeded, ``path`` keeps what it held before; a failed run
    changes nothing there. The previous output is moved aside, not deleted: it stays as
    ``<path>.previous-<time>`` until its owner removes it. On file systems that rename
    folders at once, readers see the old output or the new one, never a part.
    """
    path = path.rstrip("/")
    staged = f"{path}.new-{uuid.uuid4().hex}"
    write(staged)
    fs, target = file_system(spark, path)
    _, source = file_system(spark, staged)
    _, previous = file_system(spark, f"{path}.previous-{time.time_ns()}")
    had_output = fs.exists(target)
    if had_output and not fs.rename(target, previous):
        raise OSError(f"{path} could not be moved aside; the new output is in {staged}")
    if not fs.rename(source, target):
        if had_output:
            fs.rename(previous, target)
        raise OSError(f"the new output could not be put in place; it is in {staged}")

"""Setup for job entry points. Library code never calls this module."""

from __future__ import annotations

import tempfile
from functools import cache

from logloom import workspace


@cache
def allow_single_machine_runs() -> tempfile.TemporaryDirectory:
    """Give ``local`` sessions without ``spark.checkpoint.dir`` a scratch folder that goes when the program ends.

    A session on a cluster never uses it.
    """
    temp_dir = tempfile.TemporaryDirectory(
        prefix="logloom-", ignore_cleanup_errors=True
    )
    workspace.set_local_scratch_folder(temp_dir.name)
    return temp_dir

"""The JSON state file that records each table's folders and each cursor's position.

It is replaced by a single rename, so a table and its cursor are updated atomically.
"""

import json
import threading
from typing import Any

from dishledger.files import StorageDirectory

type State = dict[str, Any]

_STATE_FILE = "_state.json"
_PUBLISH_LOCK = threading.Lock()


class WriteConflictError(Exception):
    """Two jobs in one application concurrently wrote the same table or cursor. The later one was not committed."""


def read(folder: StorageDirectory) -> State:
    return (
        json.loads(folder.read_text(_STATE_FILE)) if folder.exists(_STATE_FILE) else {}
    )


def publish(folder: StorageDirectory, before: State, after: State) -> None:
    """Commit the entries changed by one job, preserving changes made by concurrent jobs."""
    changed = {key: value for key, value in after.items() if value != before.get(key)}
    if not changed:
        return
    with _PUBLISH_LOCK:
        current = read(folder)
        if conflicts := [
            key
            for key in changed
            if current.get(key) not in (before.get(key), after[key])
        ]:
            raise WriteConflictError(f"Changed by another job: {', '.join(conflicts)}")
        folder.replace_text(
            _STATE_FILE, json.dumps(current | changed, indent=1, sort_keys=True)
        )

"""Replies kept in a shared folder by the tasks that got them.

Each is a small file named by a hash of its key.  It is written under another name
first and then renamed, so a reader finds it whole or not at all, also if the machine
that wrote it is lost in between.
"""

from __future__ import annotations

import hashlib
import json
import posixpath
import uuid

from pyarrow import fs


class ReplyStore:
    """JSON values by text key below ``folder``: a path or URL that every executor can reach."""

    def __init__(self, folder: str):
        self.files, self.root = fs.FileSystem.from_uri(folder)
        self.files.create_dir(self.root, recursive=True)

    def _file(self, key: str) -> str:
        return posixpath.join(self.root, hashlib.sha256(key.encode()).hexdigest() + ".json")

    def get(self, key: str):
        """The value kept for ``key``, or None."""
        try:
            with self.files.open_input_stream(self._file(key)) as f:
                return json.loads(f.read())
        except FileNotFoundError:
            return None

    def put(self, key: str, value) -> None:
        unfinished = posixpath.join(self.root, f"{uuid.uuid4().hex}.part")
        with self.files.open_output_stream(unfinished) as f:
            f.write(json.dumps(value).encode())
        self.files.move(unfinished, self._file(key))

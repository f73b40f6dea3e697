"""Files in folders that all executors share."""

from __future__ import annotations

from pyarrow.fs import FileSystem


def open_file(uri: str, mode: str = "r"):
    """Open a file below a shared folder from inside a task, for reading with seeks ("r") or as a new one ("w").

    Takes the paths that Spark gives and every store that Arrow knows.
    """
    scheme, _, rest = uri.partition(":/")
    store, path = FileSystem.from_uri(f"{scheme}:///{rest.lstrip('/')}" if scheme == "file" else uri)
    if mode == "r":
        return store.open_input_file(path)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    return store.open_output_stream(path, compression=None)

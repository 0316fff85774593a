"""Writing one text document per key, such as one restore script per host."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilo.sources.store import RunStore, list_dir

# File moves under way at the same time.
MOVES = 16


def _folder_name(partition: str) -> str:
    """The key that a partition folder stands for, as long as it can name a folder."""
    escaped = partition.split("=", 1)[1]
    name = unquote(escaped)
    return escaped.replace(".", "%2E") if "/" in name or name in (".", "..") else name


def write_documents(store: RunStore, docs: DataFrame, path: str, key: str, text: str, file_name: str) -> str:
    """Write each row's ``text`` as ``<path>/<key's value>/<file_name>``.

    The text writer ends every row with a line feed, so a document's own
    final line feed is taken off first and the file holds the text byte for
    byte.  Each key is one row, so executors write one file for each, which
    is then moved to its name.  A value that can't name a folder, such as one
    with a slash, stays percent-encoded.
    """
    body = docs.select(F.col(key), F.regexp_replace(F.col(text), r"\n\z", "").alias("value"))
    staging = store.write(body.repartition(key), f"{path}.__staging", fmt="text", partition_by=[key], options={"compression": "none"})
    store.claim_folder(path)

    def place(folder: str) -> None:
        for name in list_dir(store.spark, f"{staging}/{folder}"):
            if name.startswith("part-"):
                store.rename(f"{staging}/{folder}/{name}", f"{path}/{_folder_name(folder)}/{file_name}")

    with ThreadPoolExecutor(MOVES) as pool:
        list(pool.map(place, [f for f in list_dir(store.spark, staging) if "=" in f]))
    store.remove(staging)
    return path

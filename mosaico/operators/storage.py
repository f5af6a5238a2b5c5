"""Files of warehouse tables: versions that switch together, folders that a retry
overwrites, and staging folders that go when their load is done.

A replaced table is written to a new folder, its version. Readers find versions
through one small file that names the current folder of every replaced table. It is
written last and appears whole or not at all, so several tables switch together, and
a load that fails on the way leaves all of them as they were. Older versions and
their files stay until the warehouse's owner removes them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from mosaico.session import new_run_dir

CURRENT = "_current"


def _hadoop_path(spark: SparkSession, path: str):
    """A Hadoop path and the file system it lies on."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    found, fs = _hadoop_path(spark, path)
    return fs.exists(found)


@contextmanager
def staging_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """A new folder under the shared root that is removed at the end."""
    path = new_run_dir(spark, label)
    try:
        yield path
    finally:
        found, fs = _hadoop_path(spark, path)
        fs.delete(found, True)


def _pointers(spark: SparkSession, warehouse: str) -> list[str]:
    folder, fs = _hadoop_path(spark, f"{warehouse.rstrip('/')}/{CURRENT}")
    if not fs.exists(folder):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(folder)]
    return sorted(n for n in names if n.endswith(".json"))


def current_versions(spark: SparkSession, warehouse: str) -> dict[str, str]:
    """The current folder of every versioned table of a warehouse."""
    names = _pointers(spark, warehouse)
    if not names:
        return {}
    path, fs = _hadoop_path(spark, f"{warehouse.rstrip('/')}/{CURRENT}/{names[-1]}")
    stream = fs.open(path)
    try:
        return json.loads(spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def publish(spark: SparkSession, warehouse: str, folders: Mapping[str, str]) -> None:
    """Make ``folders`` (by table name) current, all at the same moment. Raises when
    another load published in between."""
    names = _pointers(spark, warehouse)
    number = int(names[-1].removesuffix(".json")) + 1 if names else 0
    content = json.dumps({**current_versions(spark, warehouse), **folders}, sort_keys=True)
    base = f"{warehouse.rstrip('/')}/{CURRENT}"
    final, fs = _hadoop_path(spark, f"{base}/{number:012d}.json")
    draft, _ = _hadoop_path(spark, f"{base}/{uuid.uuid4().hex}.tmp")
    out = fs.create(draft, False)
    out.write(bytearray(content, "utf-8"))
    out.close()
    if fs.exists(final) or not fs.rename(draft, final):
        raise RuntimeError(f"another load published to {warehouse} at the same time")


def new_version(warehouse: str, name: str) -> str:
    """A folder for the next version of a table; nothing reads it until it is published."""
    return f"{warehouse.rstrip('/')}/versions/{name}/{uuid.uuid4().hex}"


def replace_together(spark: SparkSession, warehouse: str, tables: Mapping[str, DataFrame]) -> None:
    """Replace whole tables (by name), all or none. The old rows stay readable until
    every table is written."""
    folders = {name: new_version(warehouse, name) for name in tables}
    for name, rows in tables.items():
        rows.write.parquet(folders[name])
    publish(spark, warehouse, folders)


def append_load(rows: DataFrame, folder: str, load: str) -> None:
    """Append ``rows`` to a table without a key, repeats kept. The rows of one
    ``load`` have a folder of their own, so repeating the load doubles nothing."""
    rows.write.mode("overwrite").parquet(f"{folder}/load={load}")

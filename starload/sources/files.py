"""Small file operations on any path that Spark can open.

They go through Hadoop's file system interface, so a folder in a distributed
or object store behaves like a local one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _opened(path: str):
    """The JVM, the file system of ``path``, and the path as Hadoop has it."""
    spark = SparkSession.active()
    jvm = spark._jvm
    at = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, at.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), at


def exists(path: str) -> bool:
    _, fs, at = _opened(path)
    return fs.exists(at)


def done(folder: str) -> bool:
    """Whether a job has finished writing this folder."""
    return exists(f"{folder.rstrip('/')}/_SUCCESS")


def names(folder: str) -> list[str]:
    """Names in a folder in order; none if it does not exist."""
    _, fs, at = _opened(folder)
    return sorted(s.getPath().getName() for s in fs.listStatus(at)) if fs.exists(at) else []


def delete(folder: str) -> None:
    """Remove a folder that the caller has made."""
    _, fs, at = _opened(folder)
    fs.delete(at, True)


def read_text(path: str) -> str | None:
    """The content of a small file, or None if it does not exist."""
    jvm, fs, at = _opened(path)
    if not fs.exists(at):
        return None
    stream = fs.open(at)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def replace_text(path: str, text: str) -> None:
    """Write a small file in one step: readers see the old content or the new."""
    jvm, fs, at = _opened(path)
    new = jvm.org.apache.hadoop.fs.Path(at.getParent(), f".{at.getName()}.{uuid.uuid4().hex}")
    stream = fs.create(new, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    kinds = jvm.org.apache.hadoop.fs.Options.Rename
    how = SparkSession.active().sparkContext._gateway.new_array(kinds, 1)
    how[0] = kinds.OVERWRITE
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(fs.makeQualified(new), fs.makeQualified(at), how)


def fingerprint(path: str) -> tuple:
    """Name, time of change and size of a file, or of every file below a folder."""
    _, fs, at = _opened(path)
    if not fs.exists(at):
        return (path,)
    found, files = [], fs.listFiles(at, True)
    while files.hasNext():
        status = files.next()
        found.append((status.getPath().toString(), status.getModificationTime(), status.getLen()))
    return (path, tuple(sorted(found)))

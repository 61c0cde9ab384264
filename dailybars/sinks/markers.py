"""Marker files that only one of several runs can create."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def _place(spark: SparkSession, path: str):
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def create_marker(spark: SparkSession, path: str, text: str) -> bool:
    """Create a file holding ``text`` unless there is one; false if another run was first.

    HDFS and stores with conditional writes refuse to create an existing file. On a local disk, where Hadoop
    looks first and writes then, a finished file gets its name by a hard link, which is one step.
    """
    from py4j.protocol import Py4JJavaError

    place, system = _place(spark, path)
    system.mkdirs(place.getParent())
    if system.getScheme() == "file":
        local = place.toUri().getPath()
        draft = f"{local}.{uuid.uuid4().hex}"
        with open(draft, "x", encoding="utf-8") as out:
            out.write(text)
        try:
            os.link(draft, local)
            return True
        except FileExistsError:
            return False
        finally:
            os.unlink(draft)
    try:
        out = system.create(place, False)
    except Py4JJavaError as e:
        if "AlreadyExists" in e.java_exception.getClass().getName():
            return False
        raise
    out.write(bytearray(text.encode()))
    out.close()
    return True


def read_marker(spark: SparkSession, path: str) -> str | None:
    """The text of a marker, or None if there is none."""
    place, system = _place(spark, path)
    if not system.exists(place):
        return None
    source = system.open(place)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8")
    finally:
        source.close()

"""Small marker files beside Spark's tables.

They go through Hadoop's file system interface, so they lie on the same
storage as the tables.  Names starting with ``_`` are hidden from Spark's
readers.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _on_storage(spark: SparkSession, path: str):
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target, target.getFileSystem(spark._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    target, storage = _on_storage(spark, path)
    return storage.exists(target)


def read_text(spark: SparkSession, path: str) -> str | None:
    """The text of a file, or None where there is none."""
    target, storage = _on_storage(spark, path)
    if not storage.exists(target):
        return None
    stream = storage.open(target)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def replace_text(spark: SparkSession, path: str, text: str) -> None:
    """Put ``text`` in the place of a file, so that readers see the old text or the new, never a part."""
    fresh, storage = _on_storage(spark, f"{path}.{uuid.uuid4().hex}")
    stream = storage.create(fresh, False)
    stream.write(text.encode("utf-8"))
    stream.close()
    hadoop = spark._jvm.org.apache.hadoop.fs
    overwrite = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    overwrite[0] = hadoop.Options.Rename.OVERWRITE
    files = hadoop.FileContext.getFileContext(fresh.toUri(), spark._jsc.hadoopConfiguration())
    files.rename(fresh, hadoop.Path(path), overwrite)


def claim(spark: SparkSession, path: str) -> bool:
    """Create an empty file; False when it is there already.

    Of several that try at once, one succeeds on storage that creates files
    exclusively, such as HDFS.
    """
    target, storage = _on_storage(spark, path)
    storage.mkdirs(target.getParent())
    try:
        return storage.createNewFile(target)
    except Exception:
        # Lost to another between looking and creating; any other error stays one.
        if storage.exists(target):
            return False
        raise

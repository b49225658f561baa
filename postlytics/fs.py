"""The Hadoop file system of the shared folder, reached through the session's JVM.

Used where Spark's DataFrame API has no call: checking whether a path exists or
is a file, listing and renaming. Renames commit streaming batches and move
loaded source files. Only folders below a run folder of this process can be deleted.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from postlytics.session import is_of_this_run


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop file system of `path` and the path as a Hadoop Path."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def move_data_files(spark: SparkSession, src: str, archive: str, files: list[str]) -> int:
    """Move `files`, which lie below folder `src`, into folder `archive`, keeping their
    relative paths; return how many were moved. Files are renamed, never copied or
    deleted, so the move is cheap on one file system. A failed rename raises an error."""
    fs, root = hadoop_fs(spark, src)
    _, dst_root = hadoop_fs(spark, archive)
    jvm = spark.sparkContext._jvm
    root_path = fs.makeQualified(root).toUri().getPath().rstrip("/")
    for file in files:
        path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file))
        rel = path.toUri().getPath()[len(root_path):].lstrip("/") or path.getName()
        target = jvm.org.apache.hadoop.fs.Path(dst_root, rel)
        fs.mkdirs(target.getParent())
        if not fs.rename(path, target):
            raise OSError(f"could not move {file} to {target}")
    return len(files)


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in `path`, in order; none if it does not exist."""
    fs, jpath = hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory())


def data_files(spark: SparkSession, path: str) -> list[str]:
    """Addresses of the visible files in folder `path`."""
    fs, jpath = hadoop_fs(spark, path)
    return [s.getPath().toUri().toString() for s in fs.listStatus(jpath)
            if s.isFile() and not s.getPath().getName().startswith(("_", "."))]


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder; `target` must not exist. A failed rename raises an error."""
    fs, to = hadoop_fs(spark, target)
    _, path = hadoop_fs(spark, source)
    fs.mkdirs(to.getParent())
    if fs.exists(to) or not fs.rename(path, to):
        raise OSError(f"could not move {source} to {target}")


def delete_folder_of_this_run(spark: SparkSession, path: str) -> None:
    """Delete a folder below a run folder of this process; any other path raises an error."""
    if not is_of_this_run(path):
        raise PermissionError(f"{path} was not made by this run")
    fs, jpath = hadoop_fs(spark, path)
    fs.delete(jpath, True)


def is_file(spark: SparkSession, path: str) -> bool:
    """True when `path` exists and is a file rather than a folder."""
    fs, jpath = hadoop_fs(spark, path)
    return fs.exists(jpath) and fs.getFileStatus(jpath).isFile()

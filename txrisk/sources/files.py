"""Hadoop FileSystem helpers for tables on any storage that Spark can access."""

from pyspark.sql import SparkSession


def _java_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = _java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file rather than a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return a directory's sorted entry names, excluding those Spark treats as hidden, or ``[]`` if it is missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    children = _java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    if not children:
        return []
    # Fetch all paths as one string, "{path,path}", because a JVM call per name is slower than the listing itself.
    listing = _java_class(spark, "org.apache.commons.lang3.ArrayUtils").toString(
        children
    )
    parent_dir = children[0].toString().rpartition("/")[0]
    names = f",{listing[1:-1]}".split(f",{parent_dir}/")[1:]
    return sorted(name for name in names if not name.startswith(("_", ".")))


def create_marker(spark: SparkSession, path: str) -> None:
    """Atomically create an empty marker file. Fails if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, False).close()


def create_folder(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def get_folder_size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def delete_temp_path(spark: SparkSession, path: str, at_exit: bool = False) -> None:
    """Delete a file or directory, immediately or on application exit. Use only for paths this run named and created."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if at_exit:
        fs.deleteOnExit(hadoop_path)
    else:
        fs.delete(hadoop_path, True)

"""File and directory operations for any Hadoop-compatible file system."""

from contextlib import closing

from pyspark.sql import SparkSession

_made_by_this_run: set[str] = set()


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path string."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_child_names(spark: SparkSession, folder: str, prefix: str = "") -> list[str]:
    """Return sorted child names starting with ``prefix``, or ``[]`` if the directory is missing."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (child.getPath().getName() for child in fs.listStatus(hadoop_path))
    return sorted(name for name in names if name.startswith(prefix))


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"could not create the folder {folder}")


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and any missing parent directories."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a path so that all of its contents appear at once. The target must not exist."""
    fs, source_path = resolve_hadoop_path(spark, source)
    _, target_path = resolve_hadoop_path(spark, target)
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small file. A failure can leave it empty."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(bytearray(text.encode()))


def commit_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small file by writing a temporary file and renaming it."""
    write_text(spark, f"{path}.draft", text)
    move(spark, f"{path}.draft", path)


def claim(spark: SparkSession, path: str) -> None:
    """Mark a path as owned by this run before creating it, unless it already exists."""
    if not exists(spark, path):
        _made_by_this_run.add(path)


def remove_if_own(spark: SparkSession, path: str) -> bool:
    """Delete a path only if this run claimed it, and return whether it was deleted."""
    if path not in _made_by_this_run:
        return False
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)
    _made_by_this_run.discard(path)
    return True

"""Path utilities for any Hadoop-compatible file system, using the session's configuration."""

from collections.abc import Iterator, Sequence
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Spark writes this marker to an output directory after the last data file.
SUCCESS_MARKER = "_SUCCESS"


def join_path(folder: str, *names: str) -> str:
    """Append path segments to a local path or URI."""
    return "/".join([folder.rstrip("/"), *names])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at this exact path, without glob expansion."""
    filesystem, hadoop_path = _resolve(spark, path)
    return filesystem.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is a file."""
    filesystem, hadoop_path = _resolve(spark, path)
    return filesystem.isFile(hadoop_path)


def glob(spark: SparkSession, pattern: str, descending: bool = False) -> Iterator[str]:
    """Return the paths matching a glob pattern, sorted by name and fetched lazily from the JVM."""
    filesystem, hadoop_path = _resolve(spark, pattern)
    matches = filesystem.globStatus(hadoop_path) or []
    return (
        match.getPath().toString()
        for match in (reversed(matches) if descending else matches)
    )


def starts_with(spark: SparkSession, path: str, prefix: bytes) -> bool:
    """Return whether a file starts with ``prefix``, reading at most that many bytes."""
    filesystem, hadoop_path = _resolve(spark, path)
    with closing(filesystem.open(hadoop_path)) as stream:
        return all(stream.read() == byte for byte in prefix)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. Fails if the target already exists."""
    filesystem, target_path = _resolve(spark, target)
    require_absent(spark, target)
    if not filesystem.rename(_resolve(spark, source)[1], target_path):
        raise OSError(f"could not rename {source} to {target}")


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file. Fails if the path already exists."""
    filesystem, hadoop_path = _resolve(spark, path)
    filesystem.create(hadoop_path, False).close()


def remove_empty_folder(spark: SparkSession, path: str) -> None:
    """Delete a directory that this run created and emptied. Fails if it is not empty."""
    filesystem, hadoop_path = _resolve(spark, path)
    filesystem.delete(hadoop_path, False)


def make_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a new directory that is deleted when the application exits."""
    filesystem, hadoop_path = _resolve(spark, path)
    require_absent(spark, path)
    filesystem.mkdirs(hadoop_path)
    filesystem.deleteOnExit(hadoop_path)


def require_inputs(spark: SparkSession, *patterns: str) -> None:
    """Raise ``FileNotFoundError`` listing any paths or glob patterns that have no match."""
    missing = [pattern for pattern in patterns if not any(glob(spark, pattern))]
    if missing:
        raise FileNotFoundError(f"input not found: {', '.join(missing)}")


def require_absent(spark: SparkSession, *paths: str) -> None:
    """Raise ``FileExistsError`` listing any paths that already exist."""
    existing = [path for path in paths if exists(spark, path)]
    if existing:
        raise FileExistsError(f"output exists already: {', '.join(existing)}")


def check_paths(spark: SparkSession, inputs: Sequence[str], output: str) -> None:
    """Fail fast if an input is missing or the output already exists."""
    require_inputs(spark, *inputs)
    require_absent(spark, output)


def _resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path

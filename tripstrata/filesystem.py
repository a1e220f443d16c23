"""File utilities for any Hadoop-compatible file system (local, HDFS, S3A)."""

from contextlib import closing

from pyspark.sql import SparkSession


def resolve(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def require_location(path: str) -> str:
    """Return `path` without trailing slashes. Reject blank paths, which would resolve to the working directory."""
    if not path or not path.strip(" /"):
        raise ValueError(f"a storage location is required, got {path!r}")
    return path.rstrip("/")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as it appears in file listings."""
    filesystem, hadoop_path = resolve(spark, require_location(path))
    return filesystem.makeQualified(hadoop_path).toString()


def paths_overlap(spark: SparkSession, path_a: str, path_b: str) -> bool:
    """Return whether two paths, once fully qualified, are equal or one contains the other."""
    shorter, longer = sorted(
        (f"{qualify_path(spark, path)}/" for path in (path_a, path_b)), key=len
    )
    return longer.startswith(shorter)


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = resolve(spark, path)
    return filesystem.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = resolve(spark, path)
    return filesystem.isFile(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    filesystem, hadoop_path = resolve(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in filesystem.globStatus(hadoop_path) or []
    )


def touch(spark: SparkSession, path: str) -> None:
    """Write an empty marker file."""
    filesystem, hadoop_path = resolve(spark, path)
    filesystem.create(hadoop_path, True).close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    filesystem, hadoop_path = resolve(spark, path)
    with closing(filesystem.open(hadoop_path)) as file:
        return bytes(file.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    filesystem, hadoop_path = resolve(spark, path)
    with closing(filesystem.create(hadoop_path, False)) as file:
        file.write(text.encode())


def get_file_signature(spark: SparkSession, path: str) -> str:
    """Return a signature that identifies a file version by its size and modification time."""
    filesystem, hadoop_path = resolve(spark, path)
    status = filesystem.getFileStatus(hadoop_path)
    return f"{status.getLen()}-{status.getModificationTime()}"


def rename(spark: SparkSession, source: str, target: str) -> None:
    filesystem, hadoop_path = resolve(spark, source)
    if not filesystem.rename(hadoop_path, resolve(spark, target)[1]):
        raise OSError(f"could not rename {source} to {target}")


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Move a directory of files, or resume an interrupted move, since directory moves are not atomic on object stores."""
    filesystem, hadoop_path = resolve(spark, source)
    if not filesystem.exists(hadoop_path):
        return
    if exists(spark, target):
        for status in filesystem.listStatus(hadoop_path):
            rename(
                spark,
                status.getPath().toString(),
                f"{target}/{status.getPath().getName()}",
            )
    else:
        filesystem.mkdirs(resolve(spark, target)[1].getParent())
        rename(spark, source, target)

"""File system operations that the DataFrame API lacks, for any Hadoop-compatible storage."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import closing, contextmanager
from typing import NamedTuple
from uuid import uuid4

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from careerrank.session import register_module_by_value

register_module_by_value(__name__)

_BACKUP_SUFFIX = ".replaced"


class Entry(NamedTuple):
    """Metadata for a file or folder in a directory listing."""

    name: str
    size: int
    modified: int


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def list_files(
    spark: SparkSession, folder: str, pattern: str = "[!_.]*"
) -> list[Entry]:
    """List entries matching a glob, sorted by name. The default pattern excludes files Spark treats as hidden."""
    return sorted(
        Entry(status.getPath().getName(), status.getLen(), status.getModificationTime())
        for status in _glob_status(spark, folder, pattern)
    )


def names(spark: SparkSession, folder: str, pattern: str = "[!_.]*") -> list[str]:
    """Return the sorted names matching a glob, using fewer JVM calls than ``list_files``."""
    return sorted(
        status.getPath().getName() for status in _glob_status(spark, folder, pattern)
    )


def count(spark: SparkSession, folder: str, pattern: str = "[!_.]*") -> int:
    """Count the entries matching a glob."""
    return len(_glob_status(spark, folder, pattern))


def _glob_status(spark: SparkSession, folder: str, pattern: str):
    file_system, glob = _resolve(spark, f"{folder}/{pattern}")
    return file_system.globStatus(glob) or []


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    file_system, hadoop_path = _resolve(spark, path)
    with closing(file_system.open(hadoop_path)) as source:
        return source.readAllBytes().decode()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically. An existing file is never overwritten."""
    file_system, hadoop_path = _resolve(spark, path)
    staging_path = hadoop_path.suffix(f".{uuid4().hex}.draft")
    with closing(file_system.create(staging_path, False)) as sink:
        sink.write(text.encode())
    if file_system.exists(hadoop_path) or not file_system.rename(
        staging_path, hadoop_path
    ):
        file_system.delete(staging_path, False)
        raise FileExistsError(path)


def concatenate_files(
    spark: SparkSession, head: bytes, parts: Mapping[str, int], tail: bytes, path: str
) -> None:
    """Stream ``head``, the given number of leading bytes of each part, and ``tail`` to a new file in small chunks."""
    file_system, hadoop_path = _resolve(spark, path)
    io_utils = getattr(spark._jvm, "org.apache.commons.io.IOUtils")
    with closing(file_system.create(hadoop_path, False)) as sink:
        sink.write(head)
        for part_path, size in parts.items():
            with closing(file_system.open(_resolve(spark, part_path)[1])) as source:
                io_utils.copyLarge(source, sink, 0, size)
        sink.write(tail)


def put_in_place(spark: SparkSession, draft: str, path: str) -> None:
    """Replace ``path`` with the staged file ``draft``, atomically if the storage supports it."""
    (file_system, source), (_, target) = _resolve(spark, draft), _resolve(spark, path)
    rename_enum = getattr(spark._jvm, "org.apache.hadoop.fs.Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    file_context_cls = getattr(spark._jvm, "org.apache.hadoop.fs.FileContext")
    file_context_cls.getFileContext(file_system.getUri(), file_system.getConf()).rename(
        source, target, options
    )


@contextmanager
def replacing_folder(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging path for a folder that replaces ``path`` only if the ``with`` block succeeds.

    The previous folder is kept as a backup; see ``list_backups_and_drafts``. Readers never see a mix of old
    and new data, but ``path`` is briefly missing between the two renames.
    """
    parent, _, name = path.rpartition("/")
    backup_path = f"{parent}/{_BACKUP_SUFFIX}/{name}-{uuid4().hex}"
    remove_staging_folder = create_removable_folder(spark, f"{backup_path}.draft")
    try:
        yield f"{backup_path}.draft/{name}"
        if target_existed := exists(spark, path):
            _rename(spark, path, backup_path)
        try:
            _rename(spark, f"{backup_path}.draft/{name}", path)
        except Exception:
            if target_existed:
                _rename(spark, backup_path, path)
            raise
    finally:
        remove_staging_folder()


def list_backups_and_drafts(spark: SparkSession, parent: str) -> list[str]:
    """List backups of replaced subfolders and staging folders left by killed writers."""
    return [
        f"{parent}/{_BACKUP_SUFFIX}/{name}"
        for name in names(spark, f"{parent}/{_BACKUP_SUFFIX}")
    ]


def _rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a path. Raise if the target exists, because Hadoop would move the source inside it."""
    (file_system, source), (_, target) = _resolve(spark, path), _resolve(
        spark, new_path
    )
    if file_system.exists(target) or not file_system.rename(source, target):
        raise OSError(f"Could not rename {path} to {new_path}.")


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return a path's fully qualified URI, for libraries unaware of the cluster's default file system."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def get_arrow_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a qualified URI to an Arrow file system and path for use in tasks. Maps ``s3a`` to Arrow's ``s3``."""
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not exist."""
    file_system, hadoop_path = _resolve(spark, path)
    file_system.createNewFile(hadoop_path)


def create_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a new folder that is deleted when the application exits."""
    file_system, hadoop_path = _create_new_folder(spark, path)
    file_system.deleteOnExit(hadoop_path)


def create_removable_folder(spark: SparkSession, path: str) -> Callable[[], None]:
    """Create a new folder and return a callback that deletes it."""
    file_system, hadoop_path = _create_new_folder(spark, path)
    return lambda: file_system.delete(hadoop_path, True)


@contextmanager
def short_lived_folder(spark: SparkSession, path: str) -> Iterator[None]:
    """Create a new folder and delete it when the ``with`` block exits."""
    cleanup = create_removable_folder(spark, path)
    try:
        yield
    finally:
        cleanup()


def _create_new_folder(spark: SparkSession, path: str):
    """Create a folder. Raise if the path exists, so that cleanup never deletes pre-existing data."""
    file_system, hadoop_path = _resolve(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(path)
    file_system.mkdirs(hadoop_path)
    return file_system, hadoop_path

"""File-system access through Hadoop's FileSystem, so paths work on any shared store.

Only metadata (listings, existence, small markers) passes through the
driver; file contents are read and written by Spark tasks.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return jvm, fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    _, fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def list_files(spark: SparkSession, folder: str) -> list[tuple[str, str, int]]:
    """(name, full path, size in bytes) of the plain files directly in ``folder``, by name."""
    _, fs, p = _fs_and_path(spark, folder)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        if st.isFile():
            out.append((st.getPath().getName(), st.getPath().toString(), int(st.getLen())))
    return sorted(out)


def _walk(spark: SparkSession, folder: str) -> list[tuple[str, str, int]]:
    """(name, full path, size) of every file under ``folder``, listed without a call to the JVM for each."""
    from pyarrow.fs import FileSelector, FileSystem, FileType

    base = full_path(spark, folder)
    try:
        store, root = FileSystem.from_uri(_uri(base))
        found = store.get_file_info(FileSelector(root, allow_not_found=True, recursive=True))
    except (OSError, ValueError, NotImplementedError):
        return _walk_by_hadoop(spark, folder)
    return [(i.base_name, base + i.path.removeprefix(root), i.size) for i in found if i.type == FileType.File]


def _walk_by_hadoop(spark: SparkSession, folder: str) -> list[tuple[str, str, int]]:
    """The same for stores that only Hadoop knows."""
    _, fs, p = _fs_and_path(spark, folder)
    if not fs.exists(p):
        return []
    out = []
    it = fs.listFiles(p, True)
    while it.hasNext():
        st = it.next()
        out.append((st.getPath().getName(), st.getPath().toString(), int(st.getLen())))
    return out


def list_files_recursive(spark: SparkSession, folder: str) -> list[tuple[str, str, int]]:
    """(name, full path, size) of every file under ``folder``, skipping hidden and marker files."""
    return sorted((f for f in _walk(spark, folder) if not f[0].startswith((".", "_"))), key=lambda f: f[1])


def list_dirs(spark: SparkSession, folder: str) -> list[str]:
    _, fs, p = _fs_and_path(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory())


def mkdirs(spark: SparkSession, folder: str) -> None:
    _, fs, p = _fs_and_path(spark, folder)
    fs.mkdirs(p)


def remove_written(spark: SparkSession, folder: str) -> None:
    """Remove a folder that the caller itself has written in this run."""
    _, fs, p = _fs_and_path(spark, folder)
    fs.delete(p, True)


def copy_file(spark: SparkSession, src: str, dst_folder: str) -> str:
    """Copy one file into ``dst_folder`` (kept under its name); the source stays."""
    jvm, fs, sp = _fs_and_path(spark, src)
    _, dfs, dp = _fs_and_path(spark, dst_folder)
    dfs.mkdirs(dp)
    target = jvm.org.apache.hadoop.fs.Path(dp, sp.getName())
    jvm.org.apache.hadoop.fs.FileUtil.copy(fs, sp, dfs, target, False, True,
                                          spark.sparkContext._jsc.hadoopConfiguration())
    return target.toString()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a marker or a header line)."""
    _, fs, p = _fs_and_path(spark, path)
    out = fs.create(p, True)
    data = text.encode("utf-8")
    if data:
        out.write(bytearray(data))
    out.close()


def full_path(spark: SparkSession, path: str) -> str:
    """``path`` with its file system, written the same way however it was given."""
    _, fs, p = _fs_and_path(spark, path)
    return fs.makeQualified(p).toString()


def copy_files(spark: SparkSession, pairs: list[tuple[str, str]]) -> None:
    """Copy files, given as (source, target) with absolute paths, in Spark tasks; only their names pass the driver."""
    if not pairs:
        return
    store = full_path(spark, "/").removesuffix("/")
    full = [tuple(store + path if path.startswith("/") else path for path in pair) for pair in pairs]
    tasks = spark.createDataFrame(full, "source string, target string").repartition(min(len(full), 64))
    tasks.mapInArrow(_copy_batches, "copied long").agg({"copied": "sum"}).collect()


def store_of(path: str):
    """The file system of a full path and the path within it, for use in tasks."""
    from pyarrow.fs import FileSystem

    return FileSystem.from_uri(_uri(path))


def _copy_batches(batches):
    import shutil

    import pyarrow as pa

    for batch in batches:
        for source, target in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            source_fs, source_path = store_of(source)
            target_fs, target_path = store_of(target)
            target_fs.create_dir(target_path.rsplit("/", 1)[0], recursive=True)
            with source_fs.open_input_stream(source_path) as data, target_fs.open_output_stream(target_path) as copy:
                shutil.copyfileobj(data, copy, 1 << 20)
        yield pa.RecordBatch.from_pydict({"copied": pa.array([batch.num_rows], pa.int64())})


def _uri(path: str) -> str:
    """Hadoop writes paths without escapes, and local files with one slash; other libraries want URIs."""
    from urllib.parse import quote

    scheme, rest = path.split(":", 1)
    return f"{scheme}://{quote(rest.removeprefix('//'), safe='/:@')}"

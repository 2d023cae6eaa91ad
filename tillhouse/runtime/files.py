"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

# On these object stores a file becomes visible atomically on close, whereas a rename is a copy.
OBJECT_STORE_SCHEMES = ("s3", "s3a", "gs")


def _get_hadoop_fs_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{class_name}")


def get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = _get_hadoop_fs_class(spark, "Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the fully qualified paths that match a glob pattern."""
    fs, hadoop_path = get_filesystem_and_path(spark, pattern)
    return _java_array_to_strings(
        spark,
        _get_hadoop_fs_class(spark, "FileUtil").stat2Paths(fs.globStatus(hadoop_path)),
    )


def size(spark: SparkSession, path: str) -> int:
    """Return the size of a file in bytes."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


def get_input_files(df: DataFrame) -> list[str]:
    """Return the URIs of the files that a DataFrame scans."""
    return _java_array_to_strings(df.sparkSession, df._jdf.inputFiles())


def _java_array_to_strings(
    spark: SparkSession, java_array: JavaObject | None
) -> list[str]:
    """Convert a Java array to strings in bulk, avoiding one Py4J call per element."""
    if java_array is None:
        return []
    return (
        getattr(spark._jvm, "scala.Predef")
        .genericWrapArray(java_array)
        .mkString("\n")
        .splitlines()
    )


def read_text(spark: SparkSession, path: str, missing_ok: bool = False) -> str | None:
    """Read a small text file. Return None if it does not exist and `missing_ok` is set."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    if missing_ok and not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically create or overwrite a small file, so readers never see a partial write."""
    fs, target_path = get_filesystem_and_path(spark, path)
    scheme = fs.getUri().getScheme()
    hadoop_conf = spark._jsc.hadoopConfiguration()
    if scheme == "file":
        # Skip the checksum sidecar file, which could not be replaced atomically with the data.
        fs = _get_hadoop_fs_class(spark, "RawLocalFileSystem")()
        fs.initialize(fs.getUri(), hadoop_conf)
    write_path = (
        target_path
        if scheme in OBJECT_STORE_SCHEMES
        else target_path.suffix(f".{uuid.uuid4().hex}")
    )
    stream = fs.create(write_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()
    if write_path is not target_path and not fs.rename(write_path, target_path):
        rename_enum = _get_hadoop_fs_class(spark, "Options$Rename")
        options = spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        _get_hadoop_fs_class(spark, "FileContext").getFileContext(
            fs.getUri(), hadoop_conf
        ).rename(write_path, target_path, options)

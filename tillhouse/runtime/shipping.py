"""Make this package importable on the executors, for jobs that run Python code there."""

import io
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from tillhouse.runtime import files
from tillhouse.runtime.scratch import new_scratch_path

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Zip the package source and distribute it to the executors, once per application.

    Skipped if the package was loaded from an archive, since `--py-files` has already distributed it.
    """
    package_dir = Path(__file__).parents[1]
    if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source_file in package_dir.rglob("*.py"):
            archive.writestr(
                source_file.relative_to(package_dir.parent).as_posix(),
                source_file.read_bytes(),
            )
    zip_path = f"{new_scratch_path(spark, 'code')}/{package_dir.name}-source.zip"
    files.write(spark, zip_path, buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path)
    _shipped_contexts.add(spark.sparkContext)

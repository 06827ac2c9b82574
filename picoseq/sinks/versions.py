"""Tables that are replaced as a whole, one version after the other.

Every version is a folder of its own beside the older ones. It counts from the moment its
writer has finished it, so readers see the old table or the new one, never a part of either,
and a writer that stops leaves the old one in place. Two writers at once cannot take the same
number: the later one fails. Older versions stay until their owner removes them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from picoseq.session import ensure_checkpoint_dir


def version_folders(spark: SparkSession, root: str) -> dict[str, bool]:
    """The folders of all versions in ``root``, and whether each is complete."""
    name = spark._jvm.org.apache.hadoop.fs.Path
    system = name(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not system.exists(name(root)):
        return {}
    folders = [f"{root}/{x.getPath().getName()}" for x in system.listStatus(name(root))]
    return {x: system.exists(name(f"{x}/_SUCCESS")) for x in sorted(folders) if "/version-" in x}


def newest(spark: SparkSession, root: str) -> DataFrame | None:
    """The last complete version of a table, if there is any."""
    complete = [folder for folder, done in version_folders(spark, root).items() if done]
    return spark.read.parquet(complete[-1]) if complete else None


def write_newer(table: DataFrame, root: str) -> DataFrame:
    """Write ``table`` as the next version and return it as written."""
    taken = list(version_folders(table.sparkSession, root))
    number = int(taken[-1].rsplit("-", 1)[1]) + 1 if taken else 1
    table.write.parquet(f"{root}/version-{number:09d}")
    return table.sparkSession.read.parquet(f"{root}/version-{number:09d}")


def kept(name: str, inputs: DataFrame, build: Callable[[], DataFrame]) -> DataFrame:
    """The result of ``build``, made once in a session for each state of the files behind ``inputs``.

    The state is the names, sizes and times of the files. Results are kept beside the
    session's checkpoints.
    """
    spark = inputs.sparkSession
    files = inputs.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    state = F.sha2(F.to_json(F.sort_array(F.collect_list(F.struct("*")))), 256)
    root = f"{ensure_checkpoint_dir(spark)}/{name}-{files.agg(state).first()[0]}"
    found = newest(spark, root)
    return write_newer(build(), root) if found is None else found

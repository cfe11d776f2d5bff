"""Folders of Parquet files whose content changes from one version to the next.

Data files lie in ``<root>/files/commit=<id>/``, below that in a folder per
partition, and are never altered by a change.  A version is a small file in
``<root>/versions/`` that lists the folders it consists of.  Writers first write
new folders, which no version lists yet, and then publish the next version in one
step.  So a reader sees all of a change or nothing of it, and old versions stay
readable.

A version lists folders, not files: its size follows the number of partitions.
Streams record their last batch in the version, so a replayed batch is left out.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession

from basketflow.sources.tables import count_files_below, create_file, find_dirs, list_files, read_file

# For areas of very many small files on a local or mounted disk: no second file of
# checksums beside each, which takes longer to create than the data.  Parquet pages
# have checksums of their own.  Other file systems ignore this.
WITHOUT_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
    "parquet.page.write-checksum.enabled": "true",
}


@dataclass(frozen=True)
class Version:
    number: int = 0
    folders: tuple[str, ...] = ()
    # Last batch of each stream, by the stream's checkpoint folder.
    batches: dict[str, int] = field(default_factory=dict)
    label: str | None = None


def _load(spark: SparkSession, root: str, name: str) -> Version:
    stored = json.loads(read_file(spark, f"{root}/versions/{name}"))
    return Version(**{**stored, "folders": tuple(stored["folders"])})


def latest(spark: SparkSession, root: str) -> Version:
    """The current version; one without folders if none was published."""
    names = list_files(spark, f"{root}/versions")
    return _load(spark, root, names[-1]) if names else Version()


def history(spark: SparkSession, root: str) -> list[Version]:
    """All versions, oldest first."""
    return [_load(spark, root, name) for name in list_files(spark, f"{root}/versions")]


def write(
    rows: DataFrame, root: str, partitions: Iterable[str] = (), inner: Iterable[str] = (), max_rows: int = 0
) -> list[str]:
    """Write ``rows`` to new folders, one per combination of ``partitions``, and
    return their names.  No reader sees them before they are published.

    The columns ``inner`` divide these folders further.  A file has ``max_rows``
    rows at most, if given.
    """
    commit = f"commit=c{uuid.uuid4().hex[:16]}"
    writer = rows.write.option("maxRecordsPerFile", max_rows)
    if max_rows:
        writer = writer.options(**WITHOUT_CHECKSUM_FILES)
    if columns := [*partitions, *inner]:
        writer = writer.partitionBy(*columns)
    writer.parquet(f"{root}/files/{commit}")
    found = find_dirs(rows.sparkSession, "/".join([f"{root}/files/{commit}", *[f"{p}=*" for p in partitions]]))
    return [folder[folder.rindex(commit) :] for folder in found]


def publish(
    spark: SparkSession,
    root: str,
    added: Iterable[str] = (),
    removed: Iterable[str] = (),
    batch: tuple[str, int] | None = None,
    label: str | None = None,
) -> Version:
    """Publish the next version: the current one without the folders ``removed``
    and with those ``added``.

    If another writer publishes first, the change is applied to its version.  It
    is refused if that version no longer has a folder to be removed, and left out
    if it already has the ``batch``.
    """
    removed = set(removed)
    while True:
        now = latest(spark, root)
        if batch and now.batches.get(batch[0], -1) >= batch[1]:
            return now
        if not removed <= set(now.folders):
            raise RuntimeError(f"{root}: the folders to replace were replaced by another change")
        kept = [folder for folder in now.folders if folder not in removed]
        batches = {**now.batches, **dict([batch] if batch else [])}
        following = Version(now.number + 1, (*kept, *added), batches, label)
        if create_file(spark, f"{root}/versions/{following.number:012d}", json.dumps(asdict(following))):
            return following


def read(spark: SparkSession, root: str, schema: str, folders: Iterable[str] | None = None) -> DataFrame:
    """Rows of the current version, or of the given folders, with ``schema``
    (partition columns included) and the folder's ``commit``."""
    folders = latest(spark, root).folders if folders is None else list(folders)
    full = f"{schema}, commit string"
    if not folders:
        return spark.createDataFrame([], full)
    reader = spark.read.schema(full).option("basePath", f"{root}/files")
    return reader.parquet(*[f"{root}/files/{folder}" for folder in folders])


def count_files(spark: SparkSession, root: str, folder: str) -> int:
    """Number of files in a folder that a version lists; no file is opened."""
    return count_files_below(spark, f"{root}/files/{folder}")


def has_batch(spark: SparkSession, root: str, batch: tuple[str, int]) -> bool:
    """Whether the current version holds a stream's batch: the stream's
    checkpoint folder and the batch's number."""
    return latest(spark, root).batches.get(batch[0], -1) >= batch[1]


def replace_all(rows: DataFrame, root: str, batch: tuple[str, int]) -> None:
    """Publish ``rows`` as all there is, unless the batch was published before."""
    spark = rows.sparkSession
    if not has_batch(spark, root, batch):
        publish(spark, root, write(rows, root), latest(spark, root).folders, batch)

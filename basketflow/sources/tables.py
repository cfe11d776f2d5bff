"""The four input tables and their schemas.

Tables are stored as one Parquet dataset per name under a data directory.  A
scan always names the columns it needs, so Parquet reads only those column
chunks and filters reach the scan as pushed predicates.
"""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PURCHASE_SCHEMA = T.StructType(
    [
        T.StructField("product", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("pdate", T.TimestampNTZType()),
        T.StructField("category", T.StringType()),
        T.StructField("ip", T.StringType()),
    ]
)
PURCHASE_COLUMNS = [f.name for f in PURCHASE_SCHEMA.fields] + ["dateval"]

EVENT_LINE_COLUMNS = ["seq", "received_at", "line"]

BLOCK_SCHEMA = T.StructType(
    [
        T.StructField("network", T.StringType()),
        T.StructField("geoname", T.IntegerType()),
        T.StructField("registered_country_geoname_id", T.IntegerType()),
        T.StructField("represented_country_geoname_id", T.IntegerType()),
        T.StructField("is_anonymous_proxy", T.IntegerType()),
        T.StructField("is_satellite_provider", T.IntegerType()),
    ]
)

LOCATION_SCHEMA = T.StructType(
    [
        T.StructField("geoname", T.IntegerType()),
        T.StructField("locale_code", T.StringType()),
        T.StructField("continent_code", T.StringType()),
        T.StructField("continent_name", T.StringType()),
        T.StructField("country_iso_code", T.StringType()),
        T.StructField("country_name", T.StringType()),
        T.StructField("is_in_european_union", T.IntegerType()),
    ]
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_purchase").select(*PURCHASE_COLUMNS)


def event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "event_lines").select(*EVENT_LINE_COLUMNS)


def blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "country_blocks_ipv4").select(*BLOCK_SCHEMA.names)


def locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "country_locations").select(*LOCATION_SCHEMA.names)


EVENT_LINE_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("line", T.StringType()),
    ]
)


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def is_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` names a single file rather than a folder."""
    p, fs = _hadoop_path(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist);
    a metadata listing on the cluster's file system, no data is read."""
    p, fs = _hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def find_dirs(spark: SparkSession, pattern: str) -> list[str]:
    """Paths of the folders that match a glob pattern."""
    p, fs = _hadoop_path(spark, pattern)
    return sorted(s.getPath().toString() for s in fs.globStatus(p) or [] if s.isDirectory())


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Sorted names of the visible files directly inside ``path``."""
    p, fs = _hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    names = (s.getPath().getName() for s in fs.listStatus(p) if s.isFile())
    return sorted(n for n in names if not n.startswith((".", "_")))


def read_file(spark: SparkSession, path: str) -> str:
    """The text of a small file."""
    p, fs = _hadoop_path(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def create_file(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small file in one step, complete or not at all; False, and no
    change, if ``path`` exists."""
    target, fs = _hadoop_path(spark, path)
    hidden, _ = _hadoop_path(spark, f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}")
    stream = fs.create(hidden)
    stream.write(text.encode())
    stream.close()
    sc = spark.sparkContext
    hadoop = sc._jvm.org.apache.hadoop.fs
    # Unlike FileSystem.rename, this one never replaces a file.
    files = hadoop.FileContext.getFileContext(fs.getUri(), sc._jsc.hadoopConfiguration())
    no_options = sc._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
    try:
        files.rename(fs.makeQualified(hidden), fs.makeQualified(target), no_options)
    except Py4JJavaError as error:
        fs.delete(hidden, False)
        if fs.exists(target):
            return False
        raise error
    return True


def count_data_files(spark: SparkSession, path: str) -> int:
    """Number of data files directly inside ``path`` (hidden and marker
    files such as ``_SUCCESS`` or ``.crc`` excluded)."""
    p, fs = _hadoop_path(spark, path)
    if not fs.exists(p):
        return 0
    return sum(
        1
        for s in fs.listStatus(p)
        if s.isFile() and not s.getPath().getName().startswith(("_", "."))
    )


def count_files_below(spark: SparkSession, path: str) -> int:
    """Number of files in ``path`` and its sub-folders, as the file system knows it."""
    p, fs = _hadoop_path(spark, path)
    return fs.getContentSummary(p).getFileCount()


# Files read by one micro-batch at most, unless a caller asks otherwise: a
# backlog of any size is worked through in bounded batches (about 128 GB of
# Parquet per batch at the usual file size).
DEFAULT_FILES_PER_TRIGGER = 1000


def line_stream(spark: SparkSession, data_dir: str,
                max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER,
                max_bytes_per_trigger: int | None = None):
    """The ``event_lines`` table as a stream of ``(seq, received_at, line)``.

    A table stored as a folder of files is streamed file by file; a table
    stored as one file is streamed from its folder with a file-name filter.
    ``max_bytes_per_trigger`` bounds the input of each
    micro-batch, or else ``max_files_per_trigger`` does; a single larger file is
    a batch of its own.
    """
    path = f"{data_dir.rstrip('/')}/event_lines.parquet"
    reader = spark.readStream.schema(EVENT_LINE_SCHEMA)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    elif max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, path):
        return reader.option("pathGlobFilter", "event_lines.parquet").parquet(data_dir)
    return reader.parquet(path)


def declare_parquet_table(spark: SparkSession, table: str, path: str) -> None:
    """Declare ``table`` (with its database) over the Parquet data at ``path``;
    one that exists is pointed to that data."""
    database = table.rpartition(".")[0]
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} USING parquet LOCATION '{path}'")
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
    spark.catalog.refreshTable(table)


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move ``src`` to ``dst`` on the cluster's file system, creating the
    parent of ``dst``; fails when ``dst`` exists."""
    s, fs = _hadoop_path(spark, src)
    d, _ = _hadoop_path(spark, dst)
    if fs.exists(d):
        raise FileExistsError(dst)
    fs.mkdirs(d.getParent())
    if not fs.rename(s, d):
        raise OSError(f"cannot move {src} to {dst}")


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created in the same run."""
    p, fs = _hadoop_path(spark, path)
    fs.delete(p, True)


def day_dirs(spark: SparkSession, root: str) -> list[tuple[str, str, str]]:
    """The ``(year, month, day)`` names of every ``root/<y>/<m>/<d>`` folder
    holding at least one data file; a metadata listing, no data is read."""
    p, fs = _hadoop_path(spark, f"{root.rstrip('/')}/*/*/*")
    found = fs.globStatus(p) or []
    out = []
    for st in found:
        if not st.isDirectory():
            continue
        path = st.getPath()
        names = (path.getParent().getParent().getName(), path.getParent().getName(), path.getName())
        if any(n.startswith(("_", ".")) for n in names):
            continue
        if count_data_files(spark, path.toString()) > 0:
            out.append(names)
    return sorted(out)


def fingerprint(spark: SparkSession, data_dir: str, names: list[str]) -> tuple:
    """Path, length and modification time of every file of the named tables:
    changes whenever a table's files change (a metadata listing only)."""
    out = []
    for name in names:
        p, fs = _hadoop_path(spark, f"{data_dir.rstrip('/')}/{name}.parquet")
        if not fs.exists(p):
            out.append((name, None))
            continue
        files = fs.listFiles(p, True)
        while files.hasNext():
            st = files.next()
            out.append((st.getPath().toString(), st.getLen(), st.getModificationTime()))
    return tuple(sorted(out, key=str))

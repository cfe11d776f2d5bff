"""Relational database sinks over JDBC.

Connection settings (URL, user, password, driver) are always parameters; the
library names no database.  Both writers go through Spark's JDBC source, so
the rows are written by the executors, ``num_writers`` of them at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def overwrite_table(df: DataFrame, url: str, table: str, properties: dict[str, str],
                    num_writers: int = 8) -> None:
    """Replace the contents of ``table`` with ``df`` (the table is truncated
    and kept when it exists, so its column types survive)."""
    (
        df.coalesce(num_writers).write.mode("overwrite").option("truncate", True)
        .option("numPartitions", num_writers)
        .jdbc(url, table, properties=properties)
    )


def append_export(spark: SparkSession, export_dir: str, url: str, table: str,
                  properties: dict[str, str], num_writers: int = 1,
                  max_text_length: int | None = None) -> None:
    """Append a headerless comma-separated export folder to an existing
    table, its fields mapped by position onto the table's columns.

    The target's columns are read first; a line with another number of
    fields, or a text longer than ``max_text_length``, fails the export
    before anything is written.
    """
    target = spark.read.jdbc(url, f"(SELECT * FROM {table} WHERE 1 = 0) t", properties=properties)
    names = target.columns
    raw = spark.read.option("header", False).option("escape", '"').schema(
        T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(len(names) + 1)])
    ).csv(export_dir)
    extra = raw.where(F.col(f"_c{len(names)}").isNotNull() | F.col(f"_c{len(names) - 1}").isNull())
    if extra.limit(1).count():
        raise ValueError(f"export lines do not have {len(names)} fields")
    typed = raw.select(
        *[F.col(f"_c{i}").cast(target.schema[n].dataType).alias(n) for i, n in enumerate(names)]
    )
    if max_text_length is not None:
        texts = [n for n in names if isinstance(target.schema[n].dataType, T.StringType)]
        if texts:
            too_long = typed.where(
                F.greatest(*[F.length(F.col(n)) for n in texts]) > max_text_length
            )
            if too_long.limit(1).count():
                raise ValueError(f"a text exceeds {max_text_length} characters")
    typed.coalesce(num_writers).write.mode("append").option("numPartitions", num_writers).jdbc(
        url, table, properties=properties
    )

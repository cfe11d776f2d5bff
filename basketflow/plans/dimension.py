"""The prepared geolocation dimension, shared by the jobs of a session."""

from __future__ import annotations

from pyspark.sql import SparkSession

from basketflow.plans import reports
from basketflow.session import checkpoint_root
from basketflow.sources import tables

# Prepared dimensions of this process, by session, folder and the files of
# the two geolocation tables; a changed table gives a new key.
_DIMENSIONS: dict[tuple, reports.GeoDimension] = {}


def geo_dimension(spark: SparkSession, data_dir: str) -> reports.GeoDimension:
    """The prepared geolocation dimension of ``data_dir``, built once per
    session while the block and location files stay the same."""
    key = (
        spark.sparkContext.applicationId,
        checkpoint_root(spark),
        data_dir,
        tables.fingerprint(spark, data_dir, ["country_blocks_ipv4", "country_locations"]),
    )
    if key not in _DIMENSIONS:
        _DIMENSIONS[key] = reports.GeoDimension(
            tables.blocks(spark, data_dir), tables.locations(spark, data_dir)
        )
    return _DIMENSIONS[key]

"""Runnable jobs: each takes a SparkSession and the folder holding the tables
(one Parquet dataset per table name) and returns the result DataFrame.

These are the entry points a scheduler or notebook calls; they only read the
tables and hand them to the plan functions, which hold the logic.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.functions.getcountry import register_getcountry
from basketflow.functions.ipv4 import ipv4_canonical, ipv4_number
from basketflow.functions.text import strip_ctl
from basketflow.operators import geo, lines, networks, sketches
from basketflow.plans import baskets, breakdowns, buyers, maintenance, recommendations, reports, runner, sharing
from basketflow.plans.dimension import geo_dimension
from basketflow.session import stored, work_dir
from basketflow.sinks import files as sinks
from basketflow.sources import landing, tables, versions
from basketflow.sources.tables import remove_own, rename
from basketflow.streaming import ingest
from basketflow.streaming.runs import (
    stream_approx_distinct_buyers,
    stream_category_counts,
    stream_country_spend,
    stream_daily_counts,
    stream_dedup_ingest,
    stream_hourly_counts,
    stream_ingest,
    stream_late_line_report,
    stream_rejects,
    stream_top_categories,
    stream_windowed_counts_watermarked,
    stream_with_country,
)


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_categories(tables.purchases(spark, data_dir))


def top_categories_sort_by(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_categories_sort_by(tables.purchases(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_products(tables.purchases(spark, data_dir))


def best_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.best_product(tables.purchases(spark, data_dir))


def top_products_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_products_overall(tables.purchases(spark, data_dir))


def category_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_spend(tables.purchases(spark, data_dir))


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_countries(tables.purchases(spark, data_dir), geo_dimension(spark, data_dir))


def spend_by_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.spend_by_ip(tables.purchases(spark, data_dir), geo_dimension(spark, data_dir))


def top_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_ips(tables.purchases(spark, data_dir), geo_dimension(spark, data_dir))


def country_purchase_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.country_purchase_counts(
        tables.purchases(spark, data_dir), geo_dimension(spark, data_dir)
    )


def geo_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.geo_ranges(tables.blocks(spark, data_dir))


def geo_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.geo_locations(tables.locations(spark, data_dir))


def geo_block_validation(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """The block rows range preparation rejects, with the reason, written to
    ``quarantine`` (by default a new folder below the checkpoint root) so the
    dimension can be repaired; returns the quarantine read back."""
    target = quarantine or work_dir(spark, "block-rejects")
    geo.geo_block_validation(tables.blocks(spark, data_dir)).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def geo_ranges_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.geo_ranges_merged(geo_dimension(spark, data_dir).ranges)


def geo_coverage_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    dim = geo_dimension(spark, data_dir)
    return geo.geo_coverage_by_country(dim.ranges, dim.locations)


def ip_range_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.ip_range_join(tables.purchases(spark, data_dir), geo_dimension(spark, data_dir).ranges)


def with_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo_dimension(spark, data_dir).with_country(tables.purchases(spark, data_dir))


def _purchases_only(report):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return report(tables.purchases(spark, data_dir))

    job.__doc__ = report.__doc__
    job.__name__ = report.__name__
    return job


def _with_geo(report):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return report(tables.purchases(spark, data_dir), geo_dimension(spark, data_dir))

    job.__doc__ = report.__doc__
    job.__name__ = report.__name__
    return job


daily_counts = _purchases_only(breakdowns.daily_counts)
daily_category_counts = _purchases_only(breakdowns.daily_category_counts)
daily_top_categories = _purchases_only(breakdowns.daily_top_categories)
buyer_activity = _purchases_only(breakdowns.buyer_activity)
category_product_counts = _purchases_only(breakdowns.category_product_counts)
product_category_spread = _purchases_only(breakdowns.product_category_spread)
hourly_purchase_counts = _purchases_only(breakdowns.hourly_purchase_counts)
price_stats_by_category = _purchases_only(breakdowns.price_stats_by_category)
price_histogram = _purchases_only(breakdowns.price_histogram)
duplicate_purchase_rows = _purchases_only(breakdowns.duplicate_purchase_rows)
category_text_variants = _purchases_only(breakdowns.category_text_variants)
address_normalization = _purchases_only(breakdowns.address_normalization)
purchase_field_validation = _purchases_only(breakdowns.purchase_field_validation)

daily_country_spend = _with_geo(breakdowns.daily_country_spend)
top_categories_per_country = _with_geo(breakdowns.top_categories_per_country)
top_countries_per_category = _with_geo(breakdowns.top_countries_per_category)
top_ips_per_country = _with_geo(breakdowns.top_ips_per_country)
country_spend_share = _with_geo(breakdowns.country_spend_share)
continent_spend = _with_geo(breakdowns.continent_spend)
repeat_buyers_per_country = _with_geo(breakdowns.repeat_buyers_per_country)
distinct_buyers_per_country = _with_geo(breakdowns.distinct_buyers_per_country)
unmatched_address_report = _with_geo(breakdowns.unmatched_address_report)


def proxy_traffic_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.proxy_traffic_share(
        tables.purchases(spark, data_dir), tables.blocks(spark, data_dir)
    )


def top_categories_for_days(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2018, 8, 1),
    last_day: date = date(2018, 8, 7),
) -> DataFrame:
    """The category report over a range of landing days (default: the first
    week of August 2018, the span of the purchase table)."""
    return breakdowns.top_categories_for_days(tables.purchases(spark, data_dir), first_day, last_day)


products_bought_together = _purchases_only(baskets.products_bought_together)
recommend_products = _purchases_only(recommendations.recommend_products)
share_purchases = _purchases_only(sharing.share_purchases)
buyer_sessions = _purchases_only(buyers.buyer_sessions)
buyer_retention = _purchases_only(buyers.buyer_retention)
rolling_distinct_buyers = _purchases_only(buyers.rolling_distinct_buyers)
category_buyer_overlap = _purchases_only(buyers.category_buyer_overlap)
heavy_address_prefixes = _purchases_only(networks.heavy_address_prefixes)


def geo_update_impact(spark: SparkSession, data_dir: str, blocks_in_use: DataFrame) -> DataFrame:
    """Purchases and spend that would change country if the stored block table
    replaced ``blocks_in_use``."""
    locations = geo_dimension(spark, data_dir).locations
    # Prepared once: the size check and the join both read it.
    changes = stored(geo.country_changes(blocks_in_use, tables.blocks(spark, data_dir), locations), "country-changes")
    return breakdowns.geo_update_impact(tables.purchases(spark, data_dir), changes)


def cidr_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged address ranges and the gaps between them as CIDR blocks."""
    return networks.cidr_blocks(networks.with_gaps(geo_ranges_merged(spark, data_dir)))


# Raw line jobs (batch).


def date_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each non-blank raw line with its event year, month, day and dateval."""
    tagged = lines.tag_event_day(tables.event_lines(spark, data_dir))
    return tagged.select("seq", "line", "year", "month", "day", "dateval")


def parse_lines(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Typed purchases of the raw lines.

    The rejected lines (raw text and reason) are written to ``quarantine``, by
    default a new folder below the session's checkpoint root; the typed rows
    are returned.
    """
    accepted, rejected = lines.parse_lines(tables.event_lines(spark, data_dir))
    target = quarantine or work_dir(spark, "parse-rejects")
    rejected.write.mode("overwrite").parquet(target)
    return accepted


def line_field_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.line_field_quality(tables.event_lines(spark, data_dir))


def dedup_redelivered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.dedup_redelivered(tables.event_lines(spark, data_dir))


def late_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.late_line_report(tables.event_lines(spark, data_dir))



# Report runner and SQL.


def run_reports(spark: SparkSession, data_dir: str, report: str | None = None,
                output_root: str | None = None) -> DataFrame:
    """Run and store the three reports (or the one named)."""
    names = runner.check_report_name(report)
    target = output_root or work_dir(spark, "reports")
    return runner.run_reports(
        spark, tables.purchases(spark, data_dir), lambda: geo_dimension(spark, data_dir), target,
        names[0] if len(names) == 1 else None,
    )


# Catalog table that the SQL jobs declare over the stored purchases.
SQL_PURCHASES = "retail.product_purchase"


def declare_purchase_sql(spark: SparkSession, data_dir: str, table: str = SQL_PURCHASES) -> None:
    """Declare the purchase table and the ``getcountry`` function for SQL."""
    tables.declare_parquet_table(spark, table, f"{data_dir.rstrip('/')}/product_purchase.parquet")
    dim = geo_dimension(spark, data_dir)
    register_getcountry(spark, dim.ranges, dim.locations.select("geoname", "country_name"))


def sql_getcountry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct address text with getcountry(ip), through SQL."""
    declare_purchase_sql(spark, data_dir)
    return spark.sql(f"SELECT ip, getcountry(ip) AS country FROM (SELECT DISTINCT ip FROM {SQL_PURCHASES})")


def sql_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three reports as SQL over the declared purchase table."""
    declare_purchase_sql(spark, data_dir)
    return runner.sql_report_frames(spark, SQL_PURCHASES)


# Approximate summaries.


def approx_distinct_buyers_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct canonical buyer addresses per country."""
    named = geo_dimension(spark, data_dir).with_country(tables.purchases(spark, data_dir).select("ip"))
    addr = F.coalesce(ipv4_canonical("ip"), strip_ctl("ip"))
    return sketches.distinct_estimate(
        named.where(F.col("ip").isNotNull()), ["country"], addr, "buyers_estimate"
    )


def approx_daily_distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct products per landing day."""
    p = tables.purchases(spark, data_dir).select("dateval", "product")
    return sketches.distinct_estimate(p, ["dateval"], F.col("product"), "products_estimate")


def approx_top_products(spark: SparkSession, data_dir: str, phi: float = 0.01,
                        eps: float = 0.001) -> DataFrame:
    """Products bought in at least ``phi`` of all purchases."""
    hits = sketches.heavy_hitters(F.col("product"), tables.purchases(spark, data_dir), phi, eps)
    return hits.withColumnRenamed("item", "product")


def approx_top_ips(spark: SparkSession, data_dir: str, phi: float = 0.01,
                   eps: float = 0.001) -> DataFrame:
    """Stripped buyer addresses making at least ``phi`` of all purchases."""
    hits = sketches.heavy_hitters(
        strip_ctl("ip"), tables.purchases(spark, data_dir), phi, eps, "purchases_estimate"
    )
    return hits.withColumnRenamed("item", "ip")


def approx_price_quantiles_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """10th, 50th and 90th price percentiles per category."""
    return sketches.approx_quantiles(
        tables.purchases(spark, data_dir).select("category", "price"),
        ["category"], "price", {"p10": 0.1, "p50": 0.5, "p90": 0.9},
    )


# CSV landing area, catalog table and exports.

log = logging.getLogger("basketflow")


def csv_roundtrip(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the purchases as unquoted event CSV and read them back with the
    fixed schema; the number of rows that could not be written is logged."""
    target = path or work_dir(spark, "event-csv")
    skipped = sinks.write_event_csv(tables.purchases(spark, data_dir), target)
    log.warning("event CSV: %d rows hold a comma or line break and were not written", skipped)
    return landing.read_event_csv(spark, target)


def csv_glob_scan(spark: SparkSession, root: str) -> DataFrame:
    """The landed rows of ``root/<y>/<m>/<d>/`` with their day from the folder."""
    return landing.scan_landing(spark, root)


def external_table(spark: SparkSession, root: str, table: str = "product_purchase") -> DataFrame:
    """Declare ``table`` over the landing area if absent, register its day
    folders as partitions, and return all its rows."""
    landing.declare_purchase_table(spark, table, root)
    landing.add_day_partitions(spark, table, root)
    return spark.table(table)


def add_partitions(spark: SparkSession, root: str, table: str = "product_purchase") -> DataFrame:
    """Register the missing day partitions of ``table``; every registered
    partition with its row count."""
    landing.declare_purchase_table(spark, table, root)
    landing.add_day_partitions(spark, table, root)
    parts = spark.sql(f"SHOW PARTITIONS {table}").select(
        F.regexp_extract("partition", "^dateval=(.*)$", 1).alias("dateval")
    )
    counts = spark.table(table).groupBy("dateval").agg(F.count(F.lit(1)).alias("rows"))
    return parts.join(counts, "dateval", "left").select(
        "dateval", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")
    )


def export_directory(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Replace the export folder with the top-countries report and return it
    read back."""
    target = path or work_dir(spark, "export")
    sinks.export_delimited(top_countries(spark, data_dir), target)
    return landing.read_delimited(spark, target, landing.DELIMITED_REPORT_SCHEMA)


# Landing maintenance and streaming installments.


def rebuild_day_partition(spark: SparkSession, data_dir: str, root: str, day: date) -> DataFrame:
    """Replace event ``day`` of the landing area at ``root`` from the raw
    lines; the whole landed table read back from its root."""
    maintenance.rebuild_day(spark, tables.event_lines(spark, data_dir), root, day)
    return landed_lines(spark, root).select("line", "year", "month", "day")


def compact_day_files(spark: SparkSession, root: str, target_rows: int = 1_000_000) -> DataFrame:
    """Rewrite every day of the landing area at ``root`` into fewer files;
    per day the rows after the job and the file counts before and after."""
    before = maintenance.compact_days(spark, root, target_rows)
    after = maintenance.day_file_stats(landed_lines(spark, root))
    return after.select(*maintenance.DAY, "rows", F.col("files").alias("files_after")).join(
        before.select(*maintenance.DAY, F.col("files").alias("files_before")), maintenance.DAY
    ).select(*maintenance.DAY, "rows", "files_before", "files_after")


def land_and_tidy(spark: SparkSession, source_dir: str, landing: str, quarantine: str, label: str) -> None:
    """Land what ``source_dir`` holds now, rebuild the newest landed day from the
    raw lines there, compact all days, and keep that state as version ``label``."""
    ingest_installment(spark, source_dir, landing, quarantine)
    newest = maintenance.newest_day(landed_lines(spark, landing), versions.latest(spark, landing).folders)
    if newest:
        maintenance.rebuild_day(spark, tables.event_lines(spark, source_dir), landing, newest)
        maintenance.compact_days(spark, landing)
    versions.publish(spark, landing, label=label)


def landing_history(spark: SparkSession, landing: str) -> DataFrame:
    """Lines and bytes per landed day in every kept version, named by its date."""
    return maintenance.landing_history(spark, landing).select(
        F.col("label").cast("date").alias("as_of"), *maintenance.DAY, "rows", "bytes"
    )


def erase_buyer_lines(spark: SparkSession, landing: str, quarantine: str, addresses: list[str]) -> DataFrame:
    """Erase all raw lines that hold one of the IPv4 ``addresses`` from the
    landing area and the quarantine; the lines left in either, those of the
    quarantine without a day."""
    asked = spark.createDataFrame([(a,) for a in addresses], "ip string").select(ipv4_number("ip")).collect()
    if numbers := [row[0] for row in asked if row[0] is not None]:
        maintenance.erase_lines(spark, landing, ingest.LANDED_SCHEMA, numbers, maintenance.DAY, ingest.ROLL)
        maintenance.erase_lines(spark, quarantine, ingest.REJECT_SCHEMA, numbers, [], [])
    landed = landed_lines(spark, landing).select("line", *maintenance.DAY)
    return landed.unionByName(ingest.read_rejects(spark, quarantine).select("line"), allowMissingColumns=True)


def most_frequent_address(spark: SparkSession, data_dir: str) -> list[str]:
    """The IPv4 address that most raw lines hold (none without any)."""
    number = maintenance.most_frequent_address(tables.event_lines(spark, data_dir))
    return [".".join(str(n >> shift & 255) for shift in (24, 16, 8, 0)) for n in number]


def ingest_installment(spark: SparkSession, source_dir: str, landing_root: str,
                       quarantine: str, max_rows_per_file: int | None = None,
                       max_bytes_per_file: int | None = None,
                       max_bytes_per_trigger: int | None = None) -> None:
    """Run the ingest stream over what ``source_dir`` holds now, continuing
    from the checkpoints of earlier runs into the same folders."""
    from basketflow.streaming.runs import land

    land(spark, tables.line_stream(spark, source_dir, max_bytes_per_trigger=max_bytes_per_trigger),
         landing_root, quarantine, max_rows_per_file=max_rows_per_file, max_bytes_per_file=max_bytes_per_file)


def landed_lines(spark: SparkSession, landing_root: str) -> DataFrame:
    """The landed lines of an ingest stream in their current version."""
    return ingest.read_landed(spark, landing_root)


def file_rolling_report(spark: SparkSession, landing_root: str, max_rows: int, max_bytes: int) -> DataFrame:
    """Per landed day: rows, data files, and whether every file keeps both bounds."""
    within = (F.col("max_rows") <= max_rows) & (F.col("max_bytes") <= max_bytes)
    return maintenance.day_file_stats(landed_lines(spark, landing_root)).select(
        *maintenance.DAY, "rows", "files", within.alias("within_cap")
    )


def ingest_and_report(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """The whole flow: land the line stream by day, read the landing root
    once the stream has caught up, type the landed lines and run, print and
    store the three reports over them."""
    from basketflow.streaming.runs import land

    base = output_root or work_dir(spark, "flow")
    landing_root, _ = land(spark, tables.line_stream(spark, data_dir), f"{base}/landed",
                           f"{base}/rejects")
    landed = landed_lines(spark, landing_root).select("seq", "received_at", "line")
    purchases, _ = lines.parse_lines(landed)
    return runner.run_reports(spark, purchases, lambda: geo_dimension(spark, data_dir), f"{base}/reports")


def publish_days_and_report(spark: SparkSession, data_dir: str, landing_root: str, table: str) -> DataFrame:
    """Publish the landed days of ``landing_root`` one by one, in calendar order,
    as partitions of the purchase table ``table``, and run the SQL reports over
    that table after each; their rows, with the day last published as ``as_of``."""
    dim = geo_dimension(spark, data_dir)
    register_getcountry(spark, dim.ranges, dim.locations.select("geoname", "country_name"))
    landing.declare_purchase_table(spark, table, landing_root)
    target = work_dir(spark, "reports-by-day")
    for day in sorted(tables.day_dirs(spark, landing_root), key=lambda d: [int(part) for part in d]):
        landing.add_day_partitions(spark, table, landing_root, [day])
        name = "-".join(day)
        runner.sql_report_frames(spark, table).withColumn("as_of", F.lit(name)).write.mode("append").parquet(target)
    columns = ["as_of", "report", "category", "product", "country", "value"]
    return spark.read.parquet(target).select(*columns)


# Geolocation tables loaded from delimited files.

GEO_TABLES = {
    "country_blocks_ipv4": tables.BLOCK_SCHEMA,
    "country_locations": tables.LOCATION_SCHEMA,
}


def load_geo_tables(spark: SparkSession, files: dict[str, str]) -> DataFrame:
    """Create the two geolocation tables (managed, with their declared
    schemas) if absent and append the headerless delimited files named in
    ``files`` (table name to path); rows per table after the load."""
    counts = []
    for name, schema in GEO_TABLES.items():
        cols = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet")
        if name in files:
            loaded = landing.read_delimited(spark, files[name], schema)
            loaded.write.insertInto(name)
        counts.append(
            spark.table(name).agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("table_name"), "rows"
            )
        )
    return counts[0].unionByName(counts[1])


def parse_lines_strict(spark: SparkSession, data_dir: str, output: str | None = None,
                       raw_lines: DataFrame | None = None) -> DataFrame:
    """Type the raw lines (``raw_lines``, by default the whole table) and
    store them at ``output``; the job fails, naming a delivery number, on any
    non-blank line that cannot be parsed, and then leaves nothing behind.

    The rows are written to a staging folder of this run and moved to
    ``output`` only when the whole write has succeeded.
    """
    source = raw_lines if raw_lines is not None else tables.event_lines(spark, data_dir)
    target = output or work_dir(spark, "typed-lines")
    staging = work_dir(spark, "typed-lines-staging")
    try:
        lines.parse_lines_strict(source).write.parquet(staging)
    except Exception:
        remove_own(spark, staging)
        raise
    rename(spark, staging, target)
    return spark.read.parquet(target)


category_daily_trend = _purchases_only(breakdowns.category_daily_trend)

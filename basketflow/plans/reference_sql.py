"""Reference SQL for the batch reports, in DuckDB's dialect.

Each constant states, as plain SQL over the four tables (registered as views
under their own names), what one report returns.  The tests run both the
Spark job and this SQL over the same small tables and compare the results as
multisets.  The SQL is written for clarity, not speed: the range lookup is a
plain inequality join and overlaps are found with a self-join.
"""

# Purchases with their stripped address text and, when it is a valid IPv4
# address, its number; plus exact cents.
_PURCHASE_CTE = r"""
pp AS (
  SELECT *,
    CAST(round(price * 100) AS BIGINT) AS cents,
    regexp_replace(ip, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS ip_s
  FROM product_purchase
),
pn AS (
  SELECT *,
    CASE WHEN regexp_full_match(ip_s, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')
          AND CAST(string_split(ip_s, '.')[1] AS INT) <= 255
          AND CAST(string_split(ip_s, '.')[2] AS INT) <= 255
          AND CAST(string_split(ip_s, '.')[3] AS INT) <= 255
          AND CAST(string_split(ip_s, '.')[4] AS INT) <= 255
    THEN CAST(string_split(ip_s, '.')[1] AS BIGINT) * 16777216
       + CAST(string_split(ip_s, '.')[2] AS BIGINT) * 65536
       + CAST(string_split(ip_s, '.')[3] AS BIGINT) * 256
       + CAST(string_split(ip_s, '.')[4] AS BIGINT)
    END AS ip_n
  FROM pp
)"""

# Distinct well-formed block rows as [lo, hi) with their resolved id.
_BLOCK_CTE = r"""
blk AS (SELECT DISTINCT * FROM country_blocks_ipv4),
blk_parts AS (
  SELECT *,
    regexp_full_match(coalesce(network, ''), '[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+/[0-9]+') AS shaped,
    string_split(replace(coalesce(network, ''), '/', '.'), '.') AS parts
  FROM blk
),
blk_ok AS (
  SELECT *, row_number() OVER () AS bid,
    TRY_CAST(parts[1] AS BIGINT) * 16777216 + TRY_CAST(parts[2] AS BIGINT) * 65536
      + TRY_CAST(parts[3] AS BIGINT) * 256 + TRY_CAST(parts[4] AS BIGINT) AS lo,
    TRY_CAST(parts[1] AS BIGINT) * 16777216 + TRY_CAST(parts[2] AS BIGINT) * 65536
      + TRY_CAST(parts[3] AS BIGINT) * 256 + TRY_CAST(parts[4] AS BIGINT)
      + CAST(pow(2, 32 - TRY_CAST(parts[5] AS BIGINT)) AS BIGINT) AS hi,
    coalesce(geoname, registered_country_geoname_id) AS gid
  FROM blk_parts
  WHERE shaped
    AND TRY_CAST(parts[1] AS BIGINT) <= 255 AND TRY_CAST(parts[2] AS BIGINT) <= 255
    AND TRY_CAST(parts[3] AS BIGINT) <= 255 AND TRY_CAST(parts[4] AS BIGINT) <= 255
    AND TRY_CAST(parts[5] AS BIGINT) <= 32
)"""

# Kept ranges: blocks with an id that overlap no other distinct block with
# an id.
_RANGE_CTE = _BLOCK_CTE + r""",
with_id AS (SELECT * FROM blk_ok WHERE gid IS NOT NULL),
ranges AS (
  SELECT a.lo, a.hi, a.gid AS geoname FROM with_id a
  WHERE NOT EXISTS (
    SELECT 1 FROM with_id b WHERE b.bid <> a.bid AND b.lo < a.hi AND a.lo < b.hi)
)"""

_LOCATION_CTE = r"""
loc AS (
  SELECT geoname, coalesce(country_name, '') AS country_name, continent_name,
         is_in_european_union
  FROM country_locations WHERE geoname IS NOT NULL
)"""

# Every purchase with its matched range id and country ('empty' on a miss).
_WITH_COUNTRY_CTE = (
    "WITH" + _PURCHASE_CTE + "," + _RANGE_CTE + "," + _LOCATION_CTE + r""",
wc AS (
  SELECT pn.*, r.geoname AS range_geoname,
    CASE WHEN loc.geoname IS NULL THEN 'empty' ELSE loc.country_name END AS country,
    loc.continent_name, loc.is_in_european_union
  FROM pn
  LEFT JOIN ranges r ON pn.ip_n >= r.lo AND pn.ip_n < r.hi
  LEFT JOIN loc ON loc.geoname = r.geoname
)
"""
)

TOP_CATEGORIES = r"""
SELECT category, count(*) AS cnt FROM product_purchase GROUP BY category
ORDER BY cnt DESC, category ASC NULLS FIRST LIMIT 10
"""

TOP_PRODUCTS = r"""
SELECT category, product, freq FROM (
  SELECT category, product, count(*) AS freq,
    row_number() OVER (PARTITION BY category
                       ORDER BY count(*) DESC, product ASC NULLS FIRST) AS rk
  FROM product_purchase GROUP BY category, product)
WHERE rk <= 10
"""

BEST_PRODUCT = r"""
SELECT category, product, freq FROM (
  SELECT category, product, count(*) AS freq,
    row_number() OVER (PARTITION BY category
                       ORDER BY count(*) DESC, product ASC NULLS FIRST) AS rk
  FROM product_purchase GROUP BY category, product)
WHERE rk = 1 ORDER BY category ASC NULLS FIRST LIMIT 10
"""

TOP_PRODUCTS_OVERALL = r"""
SELECT product, count(*) AS freq, count(DISTINCT category) AS categories
FROM product_purchase GROUP BY product
ORDER BY freq DESC, product ASC NULLS FIRST LIMIT 10
"""

CATEGORY_SPEND = "WITH" + _PURCHASE_CTE + r"""
SELECT category, count(*) AS purchases, sum(cents) / 100.0 AS spend,
       sum(cents) / 100.0 / count(price) AS avg_price
FROM pp GROUP BY category
"""

DAILY_COUNTS = r"""
SELECT dateval, count(*) AS cnt FROM product_purchase GROUP BY dateval
"""

DAILY_CATEGORY_COUNTS = "WITH" + _PURCHASE_CTE + r"""
SELECT dateval, category, count(*) AS cnt, sum(cents) / 100.0 AS spend
FROM pp GROUP BY dateval, category
"""

DAILY_TOP_CATEGORIES = r"""
SELECT * FROM (
  SELECT dateval, category, count(*) AS cnt,
    CAST(row_number() OVER (PARTITION BY dateval
                            ORDER BY count(*) DESC, category ASC NULLS FIRST) AS INT) AS rank
  FROM product_purchase GROUP BY dateval, category)
WHERE rank <= 10
"""

GEO_RANGES = "WITH" + _RANGE_CTE + r"""
SELECT lo, hi, CAST(geoname AS INT) AS geoname FROM ranges
"""

GEO_LOCATIONS = "WITH" + _LOCATION_CTE + r"""
SELECT geoname, country_name FROM loc
"""

WITH_COUNTRY = _WITH_COUNTRY_CTE + r"""
SELECT product, price, pdate, category, ip, dateval, country FROM wc
"""

TOP_COUNTRIES = _WITH_COUNTRY_CTE + r"""
SELECT country, sum(cents) / 100.0 AS value FROM wc GROUP BY country
ORDER BY value DESC NULLS LAST, country ASC LIMIT 10
"""

SPEND_BY_IP = _WITH_COUNTRY_CTE + r"""
SELECT ip_s AS ip, any_value(country) AS country, sum(cents) / 100.0 AS total
FROM wc GROUP BY ip_s ORDER BY ip_s ASC NULLS FIRST LIMIT 10
"""

TOP_IPS = _WITH_COUNTRY_CTE + r"""
SELECT ip_s AS ip, any_value(country) AS country, sum(cents) / 100.0 AS s
FROM wc GROUP BY ip_s ORDER BY s DESC NULLS LAST, ip_s ASC NULLS FIRST LIMIT 10
"""

COUNTRY_PURCHASE_COUNTS = _WITH_COUNTRY_CTE + r"""
SELECT country, count(*) AS purchases,
       count(DISTINCT coalesce(ip_s, chr(0) || 'null')) AS addresses,
       sum(cents) / 100.0 AS spend
FROM wc GROUP BY country
"""

DAILY_COUNTRY_SPEND = _WITH_COUNTRY_CTE + r"""
SELECT dateval, country, count(*) AS purchases, sum(cents) / 100.0 AS spend
FROM wc GROUP BY dateval, country
"""

TOP_CATEGORIES_PER_COUNTRY = _WITH_COUNTRY_CTE + r"""
SELECT * FROM (
  SELECT country, category, sum(cents) / 100.0 AS spend,
    CAST(row_number() OVER (PARTITION BY country
      ORDER BY sum(cents) DESC NULLS LAST, category ASC NULLS FIRST) AS INT) AS rank
  FROM wc GROUP BY country, category)
WHERE rank <= 5
"""

TOP_COUNTRIES_PER_CATEGORY = _WITH_COUNTRY_CTE + r"""
SELECT * FROM (
  SELECT category, country, sum(cents) / 100.0 AS spend,
    CAST(row_number() OVER (PARTITION BY category
      ORDER BY sum(cents) DESC NULLS LAST, country ASC) AS INT) AS rank
  FROM wc GROUP BY category, country)
WHERE rank <= 5
"""

TOP_IPS_PER_COUNTRY = _WITH_COUNTRY_CTE + r"""
SELECT * FROM (
  SELECT country, ip_s AS ip, sum(cents) / 100.0 AS s, count(*) AS purchases,
    CAST(row_number() OVER (PARTITION BY country
      ORDER BY sum(cents) DESC NULLS LAST, ip_s ASC NULLS FIRST) AS INT) AS rank
  FROM wc GROUP BY country, ip_s)
WHERE rank <= 10
"""

COUNTRY_SPEND_SHARE = _WITH_COUNTRY_CTE + r""",
per AS (SELECT country, sum(cents) AS c FROM wc GROUP BY country HAVING sum(cents) IS NOT NULL)
SELECT country, c / 100.0 AS spend, c / sum(c) OVER () AS share,
  CAST(row_number() OVER (ORDER BY c DESC, country ASC) AS INT) AS rank
FROM per
"""

CONTINENT_SPEND = _WITH_COUNTRY_CTE + r"""
SELECT continent_name, count(*) AS purchases, sum(cents) / 100.0 AS spend,
  coalesce(sum(CASE WHEN is_in_european_union = 1 THEN cents END), 0) / 100.0 AS eu_spend
FROM wc GROUP BY continent_name
"""

PROXY_TRAFFIC_SHARE = "WITH" + _PURCHASE_CTE + "," + _BLOCK_CTE + r""",
flagged AS (
  SELECT a.* FROM blk_ok a
  WHERE NOT EXISTS (
    SELECT 1 FROM blk_ok b WHERE b.bid <> a.bid AND b.lo < a.hi AND a.lo < b.hi)
)
SELECT CASE WHEN f.is_anonymous_proxy = 1 THEN 'proxy'
            WHEN f.is_satellite_provider = 1 THEN 'satellite'
            WHEN f.bid IS NOT NULL THEN 'plain' ELSE 'none' END AS flag,
       count(*) AS purchases, sum(cents) / 100.0 AS spend
FROM pn LEFT JOIN flagged f ON pn.ip_n >= f.lo AND pn.ip_n < f.hi
GROUP BY flag
"""

BUYER_ACTIVITY = "WITH" + _PURCHASE_CTE + r"""
SELECT ip_s AS ip, count(*) AS purchases, sum(cents) / 100.0 AS spend,
       count(DISTINCT product) AS products, min(pdate) AS first_pdate,
       max(pdate) AS last_pdate
FROM pp WHERE ip IS NOT NULL GROUP BY ip_s
"""

REPEAT_BUYERS_PER_COUNTRY = _WITH_COUNTRY_CTE + r""",
per AS (SELECT ip_s, any_value(country) AS country, count(*) AS n
        FROM wc WHERE ip IS NOT NULL GROUP BY ip_s)
SELECT country, count(*) FILTER (WHERE n = 1) AS one_time,
       count(*) FILTER (WHERE n >= 2) AS repeat,
       coalesce(sum(n) FILTER (WHERE n >= 2), 0) AS repeat_purchases
FROM per GROUP BY country
"""

DISTINCT_BUYERS_PER_COUNTRY = _WITH_COUNTRY_CTE + r"""
SELECT country,
  count(DISTINCT CASE WHEN ip_n IS NOT NULL
        THEN (ip_n // 16777216) || '.' || (ip_n // 65536 % 256) || '.'
             || (ip_n // 256 % 256) || '.' || (ip_n % 256)
        ELSE ip_s END) AS buyers
FROM wc WHERE ip IS NOT NULL GROUP BY country
"""

RUN_REPORTS = _WITH_COUNTRY_CTE + r""",
countries AS (
  SELECT country, sum(cents) / 100.0 AS value FROM wc GROUP BY country
  ORDER BY value DESC NULLS LAST, country ASC LIMIT 10),
categories AS (
  SELECT category, count(*) AS value FROM wc GROUP BY category
  ORDER BY value DESC, category ASC NULLS FIRST LIMIT 10),
products AS (
  SELECT category, product, value FROM (
    SELECT category, product, count(*) AS value,
      row_number() OVER (PARTITION BY category ORDER BY count(*) DESC, product ASC NULLS FIRST) AS rk
    FROM wc GROUP BY category, product) WHERE rk <= 10)
SELECT 'most_spending_countries' AS report, NULL::VARCHAR AS category, NULL::VARCHAR AS product,
       country, CAST(value AS DOUBLE) AS value FROM countries
UNION ALL
SELECT 'most_frequent_categories', category, NULL, NULL, CAST(value AS DOUBLE) FROM categories
UNION ALL
SELECT 'most_frequent_products', category, product, NULL, CAST(value AS DOUBLE) FROM products
"""

SQL_GETCOUNTRY = _WITH_COUNTRY_CTE + r"""
SELECT DISTINCT ip, country FROM wc
"""

HOURLY_PURCHASE_COUNTS = "WITH" + _PURCHASE_CTE + r"""
SELECT date_trunc('hour', pdate) AS hour_start, count(*) AS purchases, sum(cents) / 100.0 AS spend
FROM pp WHERE pdate IS NOT NULL GROUP BY hour_start
"""

PRICE_STATS_BY_CATEGORY = "WITH" + _PURCHASE_CTE + r"""
SELECT category, count(*) AS priced, min(price) AS min_price, median(price) AS median_price,
       max(price) AS max_price, sum(cents) / 100.0 / count(*) AS mean_price
FROM pp WHERE price IS NOT NULL GROUP BY category
"""

PRICE_HISTOGRAM = r"""
SELECT category, CAST(floor(price / 25.0) * 25.0 AS DOUBLE) AS band_low, count(*) AS purchases
FROM product_purchase WHERE price IS NOT NULL GROUP BY category, band_low
"""

DUPLICATE_PURCHASE_ROWS = r"""
SELECT product, price, pdate, category, ip, dateval, count(*) AS copies
FROM product_purchase GROUP BY ALL HAVING count(*) > 1
"""

# Unicode White_Space characters, the set folded into one plain space.
_WHITE_SPACE = r"[\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+"

CATEGORY_TEXT_VARIANTS = r"""
WITH c AS (SELECT category, count(*) AS purchases FROM product_purchase
           WHERE category IS NOT NULL GROUP BY category),
f AS (SELECT lower(trim(regexp_replace(category, '""" + _WHITE_SPACE + r"""', ' ', 'g'))) AS folded,
             category, purchases FROM c)
SELECT folded, category, purchases FROM f
WHERE folded IN (SELECT folded FROM f GROUP BY folded HAVING count(*) >= 2)
"""

CATEGORY_PRODUCT_COUNTS = r"""
WITH pairs AS (SELECT category, product, count(*) AS freq FROM product_purchase
               GROUP BY category, product)
SELECT category, count(product) AS products, sum(freq) AS purchases,
       max(freq) / sum(freq) AS top_share
FROM pairs GROUP BY category
"""

PRODUCT_CATEGORY_SPREAD = r"""
WITH pairs AS (SELECT product, category, count(*) AS n FROM product_purchase
               WHERE product IS NOT NULL AND category IS NOT NULL GROUP BY product, category),
ranked AS (SELECT *, row_number() OVER (PARTITION BY product ORDER BY n DESC, category) AS rk,
                  count(*) OVER (PARTITION BY product) AS categories,
                  sum(n) OVER (PARTITION BY product) AS purchases FROM pairs)
SELECT product, categories, CAST(purchases AS BIGINT) AS purchases, category AS main_category,
       n / purchases AS main_share
FROM ranked WHERE rk = 1 AND categories >= 2
"""

TOP_CATEGORIES_FOR_DAYS = r"""
SELECT category, count(*) AS cnt FROM product_purchase
WHERE try_strptime(dateval, '%Y-%m-%d') BETWEEN DATE '2018-08-01' AND DATE '2018-08-07'
GROUP BY category ORDER BY cnt DESC, category ASC NULLS FIRST LIMIT 10
"""

_STRIP = r"regexp_replace({0}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"

ADDRESS_NORMALIZATION = r"""
WITH c AS (SELECT ip, count(*) AS purchases FROM product_purchase GROUP BY ip),
s AS (SELECT *, """ + _STRIP.format("ip") + r""" AS st FROM c),
o AS (SELECT *, TRY_CAST(split_part(st, '.', 1) AS BIGINT) AS a, TRY_CAST(split_part(st, '.', 2) AS BIGINT) AS b,
              TRY_CAST(split_part(st, '.', 3) AS BIGINT) AS c3, TRY_CAST(split_part(st, '.', 4) AS BIGINT) AS d FROM s),
k AS (SELECT *, CASE WHEN ip IS NULL THEN 'null' WHEN st = '' THEN 'blank' WHEN contains(st, ':') THEN 'ipv6'
      WHEN NOT regexp_full_match(st, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}') THEN 'malformed'
      WHEN greatest(a, b, c3, d) > 255 THEN 'out_of_range' ELSE 'ok' END AS kind FROM o)
SELECT ip, kind,
  CASE WHEN kind = 'ok' THEN a || '.' || b || '.' || c3 || '.' || d END AS canonical,
  CASE WHEN kind = 'ok' THEN a * 16777216 + b * 65536 + c3 * 256 + d END AS ip_number,
  purchases
FROM k
"""

GEO_BLOCK_VALIDATION = r"""
WITH blk AS (SELECT DISTINCT * FROM country_blocks_ipv4),
p AS (SELECT *, row_number() OVER () AS bid,
        string_split(replace(coalesce(network, ''), '/', '.'), '.') AS parts,
        regexp_full_match(coalesce(network, ''), '[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+/[0-9]+') AS shaped
      FROM blk),
q AS (SELECT *, coalesce(shaped AND TRY_CAST(parts[1] AS BIGINT) <= 255 AND TRY_CAST(parts[2] AS BIGINT) <= 255
          AND TRY_CAST(parts[3] AS BIGINT) <= 255 AND TRY_CAST(parts[4] AS BIGINT) <= 255
          AND TRY_CAST(parts[5] AS BIGINT) <= 32, false) AS ok,
        coalesce(geoname, registered_country_geoname_id) AS gid
      FROM p),
r AS (SELECT *,
        CASE WHEN ok THEN TRY_CAST(parts[1] AS BIGINT) * 16777216 + TRY_CAST(parts[2] AS BIGINT) * 65536
          + TRY_CAST(parts[3] AS BIGINT) * 256 + TRY_CAST(parts[4] AS BIGINT) END AS lo,
        CASE WHEN ok THEN TRY_CAST(parts[1] AS BIGINT) * 16777216 + TRY_CAST(parts[2] AS BIGINT) * 65536
          + TRY_CAST(parts[3] AS BIGINT) * 256 + TRY_CAST(parts[4] AS BIGINT)
          + CAST(pow(2, 32 - TRY_CAST(parts[5] AS BIGINT)) AS BIGINT) END AS hi
      FROM q),
w AS (SELECT * FROM r WHERE ok AND gid IS NOT NULL)
SELECT network, geoname, registered_country_geoname_id,
  CASE WHEN NOT ok THEN 'malformed' WHEN gid IS NULL THEN 'no_id' ELSE 'overlap' END AS reason
FROM r
WHERE NOT ok OR gid IS NULL
   OR EXISTS (SELECT 1 FROM w WHERE w.bid <> r.bid AND w.lo < r.hi AND r.lo < w.hi)
"""

GEO_RANGES_MERGED = "WITH" + _RANGE_CTE + r""",
o AS (SELECT *, lag(hi) OVER (ORDER BY lo) AS prev_hi, lag(geoname) OVER (ORDER BY lo) AS prev_g
      FROM ranges),
g AS (SELECT *, sum(CASE WHEN prev_hi = lo AND prev_g = geoname THEN 0 ELSE 1 END)
                  OVER (ORDER BY lo ROWS UNBOUNDED PRECEDING) AS grp FROM o)
SELECT min(lo) AS lo, max(hi) AS hi, CAST(any_value(geoname) AS INT) AS geoname, count(*) AS parts
FROM g GROUP BY grp
"""

GEO_COVERAGE_BY_COUNTRY = "WITH" + _RANGE_CTE + "," + _LOCATION_CTE + r"""
SELECT CASE WHEN loc.geoname IS NULL THEN 'empty' ELSE loc.country_name END AS country,
       count(*) AS blocks, CAST(sum(hi - lo) AS BIGINT) AS addresses,
       CAST(sum(hi - lo) AS DOUBLE) / 4294967296.0 AS share
FROM ranges r LEFT JOIN loc ON loc.geoname = r.geoname GROUP BY 1
"""

IP_RANGE_JOIN = "WITH" + _PURCHASE_CTE + "," + _RANGE_CTE + r"""
SELECT pn.ip, pn.ip_n AS ip_number, CAST(r.geoname AS INT) AS geoname
FROM pn LEFT JOIN ranges r ON pn.ip_n >= r.lo AND pn.ip_n < r.hi
"""

PURCHASE_FIELD_VALIDATION = "WITH" + _PURCHASE_CTE + r"""
SELECT 'product' AS column_name, count(*) FILTER (WHERE product IS NULL) AS nulls,
  count(*) FILTER (WHERE product IS NOT NULL AND (""" + _STRIP.format("product") + r""" = ''
                   OR """ + _STRIP.format("product") + r""" <> product)) AS invalid FROM pn
UNION ALL
SELECT 'price', count(*) FILTER (WHERE price IS NULL),
  count(*) FILTER (WHERE price < 0 OR price <> round(price, 2)) FROM pn
UNION ALL
SELECT 'pdate', count(*) FILTER (WHERE pdate IS NULL),
  count(*) FILTER (WHERE pdate IS NOT NULL
                   AND CAST(pdate AS DATE) IS DISTINCT FROM CAST(try_strptime(dateval, '%Y-%m-%d') AS DATE)) FROM pn
UNION ALL
SELECT 'category', count(*) FILTER (WHERE category IS NULL),
  count(*) FILTER (WHERE category IS NOT NULL AND (""" + _STRIP.format("category") + r""" = ''
                   OR """ + _STRIP.format("category") + r""" <> category)) FROM pn
UNION ALL
SELECT 'ip', count(*) FILTER (WHERE ip IS NULL), count(*) FILTER (WHERE ip IS NOT NULL AND ip_n IS NULL) FROM pn
UNION ALL
SELECT 'dateval', count(*) FILTER (WHERE dateval IS NULL),
  count(*) FILTER (WHERE NOT regexp_full_match(dateval, '2018-8-([1-9]|[12][0-9]|3[01])')) FROM pn
"""

UNMATCHED_ADDRESS_REPORT = _WITH_COUNTRY_CTE + r"""
SELECT CASE WHEN ip_n IS NULL THEN 'invalid_address' WHEN range_geoname IS NULL THEN 'no_block'
            ELSE 'unknown_id' END AS cause,
       count(*) AS purchases, count(DISTINCT coalesce(ip_s, chr(0) || 'null')) AS addresses,
       sum(cents) / 100.0 AS spend
FROM wc WHERE country = 'empty' GROUP BY cause
"""

CATEGORY_DAILY_TREND = r"""
WITH d AS (SELECT dateval, category, count(*) AS purchases,
                  CAST(try_strptime(dateval, '%Y-%m-%d') AS DATE) AS day
           FROM product_purchase GROUP BY dateval, category)
SELECT d.dateval, d.category, d.purchases, coalesce(p.purchases, 0) AS previous_day,
       d.purchases - coalesce(p.purchases, 0) AS change
FROM d LEFT JOIN d p ON p.category IS NOT DISTINCT FROM d.category AND p.day + 1 = d.day
"""

# Report name to its reference SQL.
BY_REPORT = {
    "top_categories": TOP_CATEGORIES,
    "top_categories_sort_by": TOP_CATEGORIES,
    "top_products": TOP_PRODUCTS,
    "best_product": BEST_PRODUCT,
    "top_products_overall": TOP_PRODUCTS_OVERALL,
    "category_spend": CATEGORY_SPEND,
    "daily_counts": DAILY_COUNTS,
    "daily_category_counts": DAILY_CATEGORY_COUNTS,
    "daily_top_categories": DAILY_TOP_CATEGORIES,
    "geo_ranges": GEO_RANGES,
    "geo_locations": GEO_LOCATIONS,
    "with_country": WITH_COUNTRY,
    "top_countries": TOP_COUNTRIES,
    "spend_by_ip": SPEND_BY_IP,
    "top_ips": TOP_IPS,
    "country_purchase_counts": COUNTRY_PURCHASE_COUNTS,
    "daily_country_spend": DAILY_COUNTRY_SPEND,
    "top_categories_per_country": TOP_CATEGORIES_PER_COUNTRY,
    "top_countries_per_category": TOP_COUNTRIES_PER_CATEGORY,
    "top_ips_per_country": TOP_IPS_PER_COUNTRY,
    "country_spend_share": COUNTRY_SPEND_SHARE,
    "continent_spend": CONTINENT_SPEND,
    "proxy_traffic_share": PROXY_TRAFFIC_SHARE,
    "buyer_activity": BUYER_ACTIVITY,
    "repeat_buyers_per_country": REPEAT_BUYERS_PER_COUNTRY,
    "distinct_buyers_per_country": DISTINCT_BUYERS_PER_COUNTRY,
    "run_reports": RUN_REPORTS,
    "sql_reports": RUN_REPORTS,
    "sql_getcountry": SQL_GETCOUNTRY,
    "hourly_purchase_counts": HOURLY_PURCHASE_COUNTS,
    "price_stats_by_category": PRICE_STATS_BY_CATEGORY,
    "price_histogram": PRICE_HISTOGRAM,
    "duplicate_purchase_rows": DUPLICATE_PURCHASE_ROWS,
    "category_text_variants": CATEGORY_TEXT_VARIANTS,
    "category_product_counts": CATEGORY_PRODUCT_COUNTS,
    "product_category_spread": PRODUCT_CATEGORY_SPREAD,
    "top_categories_for_days": TOP_CATEGORIES_FOR_DAYS,
    "address_normalization": ADDRESS_NORMALIZATION,
    "geo_block_validation": GEO_BLOCK_VALIDATION,
    "geo_ranges_merged": GEO_RANGES_MERGED,
    "geo_coverage_by_country": GEO_COVERAGE_BY_COUNTRY,
    "ip_range_join": IP_RANGE_JOIN,
    "purchase_field_validation": PURCHASE_FIELD_VALIDATION,
    "unmatched_address_report": UNMATCHED_ADDRESS_REPORT,
    "category_daily_trend": CATEGORY_DAILY_TREND,
}

"""Reference SQL for the buyer and basket reports, in DuckDB's dialect, over
``product_purchase``.  The tests compare each report with its SQL."""

from basketflow.plans.reference_sql import _PURCHASE_CTE

PRODUCTS_BOUGHT_TOGETHER = r"""
WITH b AS (
  SELECT DISTINCT regexp_replace(ip, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS buyer, product
  FROM product_purchase
  WHERE product IS NOT NULL AND NOT regexp_full_match(ip, '[\x00-\x20]*')
),
n AS (SELECT count(DISTINCT buyer) AS n FROM b),
c AS (SELECT product, count(*) AS bought FROM b GROUP BY product),
p AS (
  SELECT x.product, y.product AS also_bought, count(*) AS buyers
  FROM b x JOIN b y ON x.buyer = y.buyer AND x.product <> y.product GROUP BY ALL
)
SELECT p.product, p.also_bought, p.buyers, p.buyers / c.bought AS confidence,
  p.buyers * CAST(n.n AS DOUBLE) / (c.bought * d.bought) AS lift
FROM p JOIN c ON p.product = c.product JOIN c d ON p.also_bought = d.product, n
WHERE p.buyers * 1000 >= n.n
"""

_BUYER_CTE = "WITH" + _PURCHASE_CTE + r""",
bn AS (
  SELECT *, (ip_n >> 24) || '.' || (ip_n >> 16 & 255) || '.' || (ip_n >> 8 & 255) || '.' || (ip_n & 255) AS buyer,
    CASE WHEN regexp_full_match(dateval, '[0-9]{1,4}-[0-9]{1,2}-[0-9]{1,2}')
      THEN CAST(try_strptime(dateval, '%Y-%m-%d') AS DATE) END AS d
  FROM pn WHERE ip_n IS NOT NULL
)"""

BUYER_SESSIONS = _BUYER_CTE + r""",
l AS (
  SELECT *, lag(pdate) OVER o AS previous FROM bn WHERE pdate IS NOT NULL
  WINDOW o AS (PARTITION BY ip_n ORDER BY pdate)
),
s AS (
  SELECT *, sum(CASE WHEN pdate - previous < INTERVAL 30 MINUTE THEN 0 ELSE 1 END)
    OVER (PARTITION BY ip_n ORDER BY pdate) AS session
  FROM l
)
SELECT buyer, min(pdate) AS session_start, max(pdate) AS session_end, count(*) AS purchases,
  CAST(sum(cents) AS DOUBLE) / 100 AS spend
FROM s GROUP BY buyer, session
"""

BUYER_RETENTION = _BUYER_CTE + r""",
x AS (SELECT DISTINCT ip_n, d, min(d) OVER (PARTITION BY ip_n) AS first_day FROM bn WHERE d IS NOT NULL)
SELECT first_day, d AS day, count(*) AS buyers,
  count(*) / (SELECT count(DISTINCT ip_n) FROM x y WHERE y.first_day = x.first_day) AS share
FROM x GROUP BY first_day, d
"""

ROLLING_DISTINCT_BUYERS = _BUYER_CTE + r""",
c AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS day FROM bn)
SELECT day, count(DISTINCT ip_n) AS buyers
FROM c LEFT JOIN bn ON bn.d BETWEEN c.day - 6 AND c.day GROUP BY day
"""

BY_REPORT = {
    "products_bought_together": PRODUCTS_BOUGHT_TOGETHER,
    "buyer_sessions": BUYER_SESSIONS,
    "buyer_retention": BUYER_RETENTION,
    "rolling_distinct_buyers": ROLLING_DISTINCT_BUYERS,
}

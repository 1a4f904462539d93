"""DuckDB reference queries for the price reports."""

from __future__ import annotations

from marketloom.plans.common_sql import (
    sum_money,
    clean_cell,
    holds,
    row_number,
    terms,
    total,
    trim_whitespace,
)
from marketloom.plans.reviews_sql import REVIEW_LABELS, REVIEW_NORMALIZE
from marketloom.plans.traffic_sql import ITEM_DAILY_METRICS

CATALOG_LOAD = f"""
SELECT key AS code, {clean_cell('name_en')} AS name_en, {clean_cell('name_ko')} AS name_ko,
       CASE WHEN length(digits) BETWEEN 1 AND 18 THEN CAST(digits AS BIGINT) END AS list_price,
       {clean_cell('product_url')} AS product_url, {clean_cell('image_url')} AS image_url,
       count(*) OVER (PARTITION BY key) AS versions
FROM (SELECT *, upper({trim_whitespace('code')}) AS key, regexp_replace(list_price, '[^0-9]', '', 'g') AS digits
      FROM product_catalog)
WHERE key NOT IN ('', 'NAN') QUALIFY {row_number('row_id DESC', 'key')} = 1
"""

_CODE = "([A-Z][0-9]{2}[A-Z]{2}[0-9]{7})"

OFFICIAL_IMAGE_INDEX = rf"""
SELECT code, arg_min(cells[2], line_id) AS image_url
FROM (SELECT *, coalesce(nullif(regexp_extract(upper(cells[2]), '/{_CODE}\.(JPG|JPEG|PNG|WEBP)(\?|$)', 1), ''),
                         regexp_extract(cells[1], '\({_CODE}\)', 1)) AS code FROM sheet_rows)
WHERE folder = 'photos' AND row_no > 1 AND cells[2] ILIKE '%/data/product/%' AND cells[2] NOT ILIKE '%icon%'
  AND cells[2] NOT ILIKE '%banner%' AND {trim_whitespace('cells[3]')} NOT IN ('', '0') AND code <> ''
GROUP BY code
"""


def _contains_term_ignore_case(text: str, rule_set: str) -> str:
    return holds(f"lower({text})", rule_set, "lower(r.term)")


MATCHED_OFFERS = f"""
WITH cleaned AS (
    SELECT offer_id, run_date, upper({trim_whitespace('code')}) AS code,
           regexp_replace(coalesce(title, ''), '<[^>]+>', '', 'g') AS title,
           CASE WHEN regexp_full_match(lprice, '[0-9]{{1,18}}') THEN CAST(lprice AS BIGINT) END AS price,
           coalesce(mall, '') AS mall
    FROM mall_offers),
tiered AS (
    SELECT *, CASE WHEN contains(lower(title), lower(code)) THEN 1 WHEN {_contains_term_ignore_case('title', 'own_brand')} THEN 2
              END AS tier
    FROM cleaned WHERE code <> '' AND (price IS NULL OR price <= 5000000)
     AND NOT {_contains_term_ignore_case('mall', 'excluded_mall')} AND NOT {_contains_term_ignore_case('title', 'banned')})
SELECT * FROM tiered QUALIFY tier = min(tier) OVER (PARTITION BY run_date, code)
"""

CHEAPEST_OFFERS = f"""
WITH placed AS (
    SELECT m.*, nullif({trim_whitespace('image')}, '') AS image,
           {row_number('price NULLS LAST, offer_id', 'm.run_date, m.code')} AS place,
           2 * CAST(contains(lower(m.title), lower(m.code)) AS INTEGER)
           + CAST({_contains_term_ignore_case('m.title', 'own_brand')} AS INTEGER) + CAST({_contains_term_ignore_case('m.mall', 'trusted_mall')} AS INTEGER)
               AS score
    FROM ({MATCHED_OFFERS}) m JOIN mall_offers USING (offer_id))
SELECT run_date, code, count(*) AS offers, first(offer_id ORDER BY place) AS offer_id,
       first(price ORDER BY place) AS lowest, first(mall ORDER BY place) AS mall,
       list(offer_id ORDER BY place) FILTER (WHERE place <= 3) AS top_offer_ids,
       first(image ORDER BY place) FILTER (WHERE place <= 3 AND image IS NOT NULL) AS image,
       first(score ORDER BY place) AS confidence
FROM placed GROUP BY run_date, code
"""

PRICE_MONITOR_JOB = f"""
WITH runs AS (SELECT run_date, lag(run_date) OVER (ORDER BY run_date) AS run_before FROM mall_offers GROUP BY run_date),
judged AS MATERIALIZED (
    SELECT run_date, run_before, code, list_price, lowest, mall, coalesce(c.confidence, 0) AS confidence,
           coalesce(o.image_url, c.image) AS image,
           CASE WHEN code IN {terms('excluded_code')} THEN 'excluded' WHEN lowest IS NULL THEN 'no_price'
                WHEN coalesce(o.image_url, c.image) IS NULL THEN 'no_image' ELSE 'kept' END AS status
    FROM runs CROSS JOIN ({CATALOG_LOAD}) LEFT JOIN ({CHEAPEST_OFFERS}) c USING (run_date, code)
    LEFT JOIN ({OFFICIAL_IMAGE_INDEX}) o USING (code))
SELECT j.* EXCLUDE (run_before), if(j.status = 'kept' AND j.lowest > 0, j.list_price - j.lowest, NULL) AS gap,
       b.lowest AS previous, if(j.status = 'kept', j.lowest - b.lowest, NULL) AS move
FROM judged j LEFT JOIN judged b ON b.code = j.code AND b.run_date = j.run_before AND b.status = 'kept'
"""

_STATUSES = ("kept", "excluded", "no_price", "no_image")

PRICE_OVERVIEW = f"""
SELECT run_date, coalesce(line, 'Total') AS prefix, count(*) AS products,
       {', '.join(total('1', f"status = '{status}'") + f' AS {status}' for status in _STATUSES)},
       {total('1', 'gap > 0')} AS undercut, {total('1', 'move < 0')} AS cheaper, {total('1', 'move > 0')} AS dearer
FROM (SELECT *, left(code, 2) AS line FROM ({PRICE_MONITOR_JOB})) GROUP BY run_date, ROLLUP (line)
"""

_ORDERS = (
    "abs_gap DESC",
    "gap DESC",
    "gap ASC",
    "lowest ASC",
    "lowest DESC",
    "list_price DESC",
    "code ASC",
    "move ASC",
    "move DESC",
    "confidence DESC",
)
_RANKINGS = " UNION ALL ".join(
    f"""SELECT run_date, '{order.lower().replace(' ', '_')}' AS sort_order,
        {row_number(f'{order} NULLS LAST, code', 'run_date')} AS place, code, list_price, lowest, gap, move, confidence
        FROM kept QUALIFY place <= 10""" for order in _ORDERS
)

PRICE_GAP_RANKING = f"""
WITH kept AS MATERIALIZED (SELECT *, abs(gap) AS abs_gap FROM ({PRICE_MONITOR_JOB}) WHERE status = 'kept') {_RANKINGS}
"""

OFFER_REFRESH_DUE = f"""
WITH fetches AS (
    SELECT upper({trim_whitespace('code')}) AS key, fetched_at FROM mall_offers
    WHERE fetched_at <= TIMESTAMPTZ '2025-03-31 18:00:00+09:00'
    QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY key))
SELECT code, max(fetched_at) AS last_fetched,
       CASE WHEN last_fetched IS NULL THEN 'missing'
            WHEN last_fetched >= TIMESTAMPTZ '2025-03-31 06:00:00+09:00' THEN 'fresh' ELSE 'stale' END AS state,
       if(state = 'fresh', count(*), 0) AS cached_offers
FROM ({CATALOG_LOAD}) LEFT JOIN fetches ON key = code GROUP BY code
"""

PRODUCT_SIGNALS = f"""
WITH sales AS (
    SELECT code, {total('views')} AS views, {total('quantity')} AS quantity, {sum_money('revenue')} AS revenue
    FROM ({CATALOG_LOAD}) LEFT JOIN ({ITEM_DAILY_METRICS})
      ON sku = code AND day BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'
    GROUP BY code),
opinions AS (
    SELECT upper(product_code) AS code, count(*) AS written, {total('1', "label = 'complaint'")} AS complained
    FROM ({REVIEW_NORMALIZE}) JOIN ({REVIEW_LABELS}) USING (row_id) WHERE recent GROUP BY 1),
latest AS (SELECT * FROM ({PRICE_MONITOR_JOB}) QUALIFY run_date = max(run_date) OVER ())
SELECT sales.*, coalesce(written, 0) AS reviews, coalesce(complained, 0) AS complaints,
       complained / written AS complaint_rate, lowest, gap
FROM sales LEFT JOIN opinions USING (code) LEFT JOIN latest USING (code)
"""

"""DuckDB reference queries that compute the expected final state of each incremental store from the full tables."""

from __future__ import annotations

from marketloom.plans.campaigns_sql import CAMPAIGN_KPIS
from marketloom.plans.common_sql import sum_money, row_number, total
from marketloom.plans.reviews_sql import REVIEW_NORMALIZE
from marketloom.plans.traffic_sql import SESSION_FACTS

STREAM_REVIEW_ACCUMULATE = f"""
SELECT source, review_id, row_id, product_code, rating, text,
       count(*) OVER (PARTITION BY source, review_id) - 1 AS skipped
FROM ({REVIEW_NORMALIZE}) WHERE review_id <> '' QUALIFY {row_number('row_id', 'source, review_id')} = 1
"""

STREAM_DAILY_TRAFFIC = f"""
SELECT event_date AS day, event_name, count(*) AS events, {total('len(items)')} AS item_lines,
       {total('list_sum([item.quantity FOR item IN items])')} AS quantity,
       {sum_money('list_sum([item.item_revenue FOR item IN items])')} AS revenue
FROM web_events GROUP BY event_date, event_name
"""

STREAM_CAMPAIGN_ATTRIBUTION = CAMPAIGN_KPIS

_DAY_TOTALS = f"""
SELECT day, count(*) AS sessions, {total('events')} AS events, {total('orders')} AS orders,
       {sum_money('revenue')} AS revenue
FROM ({SESSION_FACTS}) GROUP BY day
"""

REFRESH_RECENT_DAYS = f"""
WITH loaded AS (
    SELECT * FROM web_events
    WHERE coalesce(event_id < (SELECT min(event_id) FROM web_events WHERE event_date >= DATE '2025-03-29'), true)),
written AS (
    SELECT 'earlier' AS run, * FROM (WITH web_events AS (SELECT * FROM loaded) {_DAY_TOTALS})
    UNION ALL SELECT 'refresh', * FROM ({_DAY_TOTALS}) WHERE day BETWEEN DATE '2025-03-25' AND DATE '2025-03-31')
SELECT overwrite, day, run, sessions, events, orders, revenue
FROM written, (VALUES (false), (true)) AS settings(overwrite)
QUALIFY {row_number("(run = 'refresh') <> overwrite", 'overwrite, day')} = 1
"""

REPORT_SUMMARY_UPSERT = """
SELECT 'banners' AS report_key, brand_key AS metric, count(*) AS value, snapshot_date AS as_of
FROM banner_snapshots WHERE snapshot_date = (SELECT max(snapshot_date) FROM banner_snapshots) GROUP BY ALL
UNION ALL SELECT 'forums', platform, count(*), NULL FROM forum_posts GROUP BY platform
"""

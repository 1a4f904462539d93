"""DuckDB reference queries for the owned campaign reports."""

from __future__ import annotations

from marketloom.plans.common_sql import SPACE, sum_money, clean_cell, row_number, total
from marketloom.plans.traffic_sql import PURCHASED_ITEMS, SESSION_FACTS

_KEY = "day, channel, send_id, campaign, term"
_TEXT_KEYS = ("channel", "send_id", "campaign", "term")

_OWNED = f"""
SELECT session_key, user_pseudo_id, day,
       CASE WHEN contains(c || ' ' || t || ' ' || m, 'lms') THEN 'LMS'
            WHEN contains(c || ' ' || t || ' ' || m, 'edm') OR contains(m, 'email') THEN 'EDM'
            ELSE 'TALK' END AS channel,
       CASE WHEN contains(c || ' ' || t || ' ' || m, 'talk') OR contains(m, 'tlk') OR c LIKE 'tlk%' OR t LIKE 'tlk%'
            THEN coalesce(s.term, s.campaign, '(not_set)') ELSE coalesce(s.campaign, s.term, '(not_set)')
       END AS send_id,
       coalesce(s.campaign, '(not_set)') AS campaign, coalesce(s.term, '-') AS term, orders, revenue, quantity
FROM (SELECT *, lower(coalesce(campaign, '')) AS c, lower(coalesce(term, '')) AS t, lower(coalesce(medium, '')) AS m
      FROM ({SESSION_FACTS})) s
WHERE regexp_matches(c, '^(lms|edm|talk|tlk)') OR regexp_matches(t, '^(lms|edm|talk|tlk)')
   OR regexp_matches(m, 'lms|edm|talk|tlk|email')
"""

OWNED_SESSIONS = f"SELECT session_key, user_pseudo_id, {_KEY} FROM ({_OWNED})"

OWNED_CHANNEL_AUDIT = f"""
SELECT s.day, coalesce(o.channel, 'OTHER') AS channel,
       CASE WHEN regexp_matches(m, 'talk|tlk') THEN 'TALK' WHEN contains(m, 'lms') THEN 'LMS'
            WHEN regexp_matches(m, 'edm|email') THEN 'EDM' WHEN regexp_matches(names, 'talk|tlk') THEN 'TALK'
            WHEN contains(names, 'lms') THEN 'LMS' WHEN regexp_matches(names, 'edm|email') THEN 'EDM'
            ELSE 'OTHER' END AS medium_first_channel,
       count(*) AS sessions, {total('s.orders')} AS orders, {sum_money('s.revenue')} AS revenue,
       coalesce(o.channel, 'OTHER') = medium_first_channel AS agrees
FROM (SELECT *, lower(medium) AS m, lower(concat(campaign, ' ', term)) AS names FROM ({SESSION_FACTS})) s
LEFT JOIN ({_OWNED}) o USING (session_key)
GROUP BY s.day, o.channel, medium_first_channel
"""

CAMPAIGN_KPIS = f"""
SELECT {_KEY}, count(*) AS sessions, count(DISTINCT user_pseudo_id) AS users, {total('orders')} AS purchases,
       {sum_money('revenue')} AS revenue, {total('quantity')} AS items_purchased
FROM ({_OWNED}) GROUP BY ALL
"""


def _total_on_first_row(metric: str, kind: str = "BIGINT") -> str:
    return f"CAST(send_count * sum({metric}) OVER (PARTITION BY day, channel, send_id) AS {kind})"


SEND_TOTALS = f"""
SELECT {_KEY}, send_count, {_total_on_first_row('sessions')} AS send_sessions, {_total_on_first_row('users')} AS send_users,
       {_total_on_first_row('purchases')} AS send_purchases, {_total_on_first_row('revenue', 'DECIMAL(18,2)')} AS send_revenue,
       {_total_on_first_row('items_purchased')} AS send_items
FROM (SELECT *, CAST({row_number('campaign, term', 'day, channel, send_id')} = 1 AS INTEGER) AS send_count
      FROM ({CAMPAIGN_KPIS}))
"""

_ITEM_TOTALS = f"""
    min(item.item_name) AS item_name, {total('item.quantity')} AS quantity, {sum_money('item.item_revenue')} AS revenue
    FROM ({_OWNED}) JOIN ({PURCHASED_ITEMS}) USING (session_key) GROUP BY ALL
"""

CAMPAIGN_PRODUCTS = f"SELECT {_KEY}, item.item_id AS item_id, {_ITEM_TOTALS}"

CAMPAIGN_BUYERS = f"SELECT {_KEY}, item.item_id AS item_id, buyer, {_ITEM_TOTALS}"


def _send_date_candidates(text: str) -> str:
    def extract_date(year_pattern: str) -> str:
        pattern = f"{year_pattern}(0[1-9]|1[0-2])(0[1-9]|[12][0-9]|3[01])"
        return f"[d FOR d IN regexp_extract_all({text}, '[0-9]+') IF regexp_full_match(d, '{pattern}')][1]"

    return f"{extract_date('20..')}, '20' || {extract_date('..')}, strftime(day, '%Y') || {extract_date('')}"


_SEND_DATE = "day, channel, sent"

CAMPAIGN_SEND_DATES = f"""
WITH dated AS (SELECT *, coalesce({_send_date_candidates('campaign')}, {_send_date_candidates('term')}) AS sent FROM ({CAMPAIGN_KPIS})),
marked AS (
    SELECT *, CAST(sent IS NOT NULL AND {row_number('campaign, term, send_id', _SEND_DATE)} = 1 AS INTEGER) AS send_count
    FROM dated)
SELECT {_KEY}, CAST(sent[:4] AS INTEGER) AS send_year, sent[5:] AS mmdd, send_count,
       CAST(send_count * sum(sessions) OVER (PARTITION BY {_SEND_DATE}) AS BIGINT) AS send_sessions
FROM marked
"""

CAMPAIGN_FACTS_WITH_PRIOR_YEAR = f"""
WITH facts AS MATERIALIZED (
    SELECT 'CAMPAIGN' AS row_type, *, items_purchased AS quantity FROM ({CAMPAIGN_KPIS})
    UNION ALL BY NAME SELECT 'PRODUCT' AS row_type, * FROM ({CAMPAIGN_PRODUCTS})
    UNION ALL BY NAME SELECT 'PRODUCT_USER' AS row_type, * FROM ({CAMPAIGN_BUYERS}))
SELECT bundle_day, row_type, {_KEY}, item_id, buyer, sessions, purchases, quantity, revenue
FROM (SELECT DISTINCT day AS bundle_day FROM facts)
JOIN facts ON strftime(day, '%m%d') = strftime(bundle_day, '%m%d') AND year(bundle_day) - year(day) IN (0, 1)
"""

CAMPAIGN_REVENUE_RECONCILIATION = f"""
WITH per_session AS (
    SELECT day, channel, revenue, revenue - {sum_money('item.item_revenue')} AS difference
    FROM ({_OWNED}) LEFT JOIN ({PURCHASED_ITEMS}) USING (session_key) GROUP BY session_key, day, channel, revenue),
products AS (SELECT day, channel, sum(revenue) AS of_products FROM ({CAMPAIGN_PRODUCTS}) GROUP BY ALL),
buyers AS (SELECT day, channel, sum(revenue) AS of_buyers FROM ({CAMPAIGN_BUYERS}) GROUP BY ALL)
SELECT day, channel, {sum_money('revenue')} AS kpi_revenue,
       CAST(coalesce(of_products, 0) AS DECIMAL(18,2)) AS product_revenue,
       CAST(coalesce(of_buyers, 0) AS DECIMAL(18,2)) AS buyer_revenue,
       {total('1', 'difference <> 0')} AS fallback_sessions, {sum_money('difference')} AS fallback_difference,
       sum(revenue) = coalesce(of_products, 0) AS balanced
FROM per_session LEFT JOIN products USING (day, channel) LEFT JOIN buyers USING (day, channel)
GROUP BY day, channel, of_products, of_buyers
"""

_NUMERIC_DATE = r"(?:^|\D)(20\d\d)(?:(\d\d)(\d\d)|\D(\d\d?)\D(\d\d?))(?:\D|$)"
_KOREAN_DATE = rf"(?:^|\D)(\d\d?){SPACE}*월{SPACE}*(\d\d?){SPACE}*일"

SEND_SCHEDULE_TITLES = f"""
WITH entries AS (
    SELECT channel, {clean_cell('cells[position]')} AS title,
           regexp_extract(cells[position + 1], '{_NUMERIC_DATE}', ['y', 'm1', 'd1', 'm2', 'd2']) AS n,
           regexp_extract(cells[position + 1], '{_KOREAN_DATE}', ['m', 'd']) AS k,
           regexp_extract(source_file, '20[0-9][0-9]') AS file_year
    FROM sheet_rows, (VALUES ('TALK', 3), ('LMS', 12), ('EDM', 22)) AS blocks(channel, position)
    WHERE folder = 'schedule'),
dated AS (
    SELECT DISTINCT channel, title, CAST(try_strptime(
        if(n.y <> '', n.y || '-' || n.m1 || n.m2 || '-' || n.d1 || n.d2, file_year || '-' || k.m || '-' || k.d),
        '%Y-%m-%d') AS DATE) AS day
    FROM entries)
SELECT day, channel, string_agg(title, ' | ' ORDER BY title) AS titles, count(*) AS title_count
FROM dated WHERE day IS NOT NULL AND title <> '' GROUP BY day, channel
"""


def _clean_columns(*names: str) -> str:
    return ", ".join(f"{clean_cell(name)} AS {name}" for name in names)


MESSAGE_EDIT_SYNC = f"""
WITH cleaned AS (
    SELECT edit_id, day, {_clean_columns(*_TEXT_KEYS, 'is_active', 'message_title', 'message_body', 'note')}
    FROM message_edits),
edits AS (SELECT * FROM cleaned QUALIFY {row_number('edit_id', _KEY)} = 1),
templates AS (
    SELECT DISTINCT {_KEY}, 'Y' AS default_active, titles
    FROM (SELECT day, {_clean_columns(*_TEXT_KEYS)} FROM ({CAMPAIGN_KPIS}))
    LEFT JOIN ({SEND_SCHEDULE_TITLES}) USING (day, channel))
SELECT {_KEY}, coalesce(nullif(is_active, ''), default_active, '') AS is_active,
       coalesce(nullif(message_title, ''), titles, '') AS message_title, coalesce(message_body, '') AS message_body,
       coalesce(note, '') AS note,
       CASE WHEN default_active IS NULL THEN 'edit' WHEN edit_id IS NULL THEN 'template' ELSE 'both' END AS origin
FROM templates FULL JOIN edits USING ({_KEY})
"""

OWNED_CAMPAIGN_JOB = f"""
WITH campaigns AS (
    SELECT * FROM ({CAMPAIGN_KPIS}) JOIN ({CAMPAIGN_SEND_DATES}) USING ({_KEY})
    LEFT JOIN ({SEND_SCHEDULE_TITLES}) USING (day, channel))
SELECT c.* EXCLUDE (titles, title_count), coalesce(nullif(w.message_title, ''), titles, '') AS message_title,
       coalesce(w.message_body, '') AS message_body
FROM campaigns c LEFT JOIN ({MESSAGE_EDIT_SYNC}) w
  ON lower(w.is_active) IN ('y', 'yes', 'true', '1', 'active') AND w.day = c.day
 AND {' AND '.join(f"w.{name} = {clean_cell(f'c.{name}')}" for name in _TEXT_KEYS)}
"""

OWNED_YEAR_TO_DATE = f"""
WITH counted AS (
    SELECT * FROM ({CAMPAIGN_KPIS}) JOIN ({CAMPAIGN_SEND_DATES}) USING ({_KEY})
    WHERE (send_year IS NULL OR send_year = year(day)) AND month(day) <= 3
    QUALIFY {row_number('send_id', 'day, channel, campaign, term')} = 1),
wide AS (
    SELECT shown, period, CAST({total('sessions')} AS DOUBLE) AS sessions, CAST({total('users')} AS DOUBLE) AS users,
           CAST({total('purchases')} AS DOUBLE) AS purchases, CAST({sum_money('revenue')} AS DOUBLE) AS revenue,
           CAST(count(day) AS DOUBLE) AS send_count,
           CAST(count(DISTINCT channel || coalesce(mmdd, strftime(day, '%m%d'))) AS DOUBLE) AS distinct_sends,
           sum(c.purchases) / sum(c.sessions) AS cvr
    FROM unnest(['LMS', 'EDM', 'TALK', 'Total']) AS s(shown) CROSS JOIN (VALUES (2024), (2025)) AS p(period)
    LEFT JOIN counted c ON year(day) = period AND shown IN (channel, 'Total') GROUP BY shown, period),
compared AS (
    SELECT shown AS channel, metric, max(value) FILTER (WHERE period = 2025) AS current_value,
           max(value) FILTER (WHERE period = 2024) AS previous_value
    FROM wide UNPIVOT INCLUDE NULLS (
        value FOR metric IN (sessions, users, purchases, revenue, send_count, distinct_sends, cvr))
    GROUP BY ALL)
SELECT *, (current_value - previous_value) / if(metric = 'cvr', 1, nullif(previous_value, 0)) AS yoy FROM compared
"""

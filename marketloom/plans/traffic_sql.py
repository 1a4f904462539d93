"""DuckDB SQL equivalents of the traffic reports."""

from __future__ import annotations

from marketloom.plans.common_sql import (
    MODES,
    NUMBER,
    sum_money,
    relative_change,
    holds,
    row_number,
    normalize_whitespace,
    terms,
    total,
    trim_whitespace,
    first_matching_label,
)


def _event_param(key: str, field: str = "string_value") -> str:
    return f"[p FOR p IN event_params IF p.key = '{key}'][1].value.{field}"


def _acquisition_expr(name: str, collected_field: str, first_touch_expr: str) -> str:
    candidates = f"collected_traffic_source.{collected_field}, {_event_param(f'utm_{name}')}, {_event_param(name)}, {first_touch_expr}"
    return f"nullif(coalesce({candidates}), '') AS {name}"


def _first_non_null(name: str) -> str:
    return f"first({name} ORDER BY event_timestamp, event_id) FILTER (WHERE {name} IS NOT NULL) AS {name}"


def _normalize_sku(item_id: str) -> str:
    return rf"upper(regexp_replace({trim_whitespace(item_id)}, '\.0+$', ''))"


_FLAT = f"""
SELECT event_id, event_date, event_timestamp, event_name, user_pseudo_id,
       user_pseudo_id || '-' || {_event_param('ga_session_id', 'int_value')} AS session_key,
       coalesce(nullif(user_id, ''), nullif({_event_param('user_id')}, '')) AS user_id,
       {_acquisition_expr('source', 'manual_source', 'traffic_source.source')},
       {_acquisition_expr('medium', 'manual_medium', 'traffic_source.medium')},
       {_acquisition_expr('campaign', 'manual_campaign_name', 'traffic_source.name')},
       {_acquisition_expr('term', 'manual_term', 'NULL')},
       ecommerce, items
FROM web_events WHERE session_key IS NOT NULL
"""

EVENT_FLATTEN = f"SELECT * EXCLUDE (ecommerce, items) FROM ({_FLAT})"

PURCHASED_ITEMS = f"""
SELECT session_key, coalesce(user_id, user_pseudo_id) AS buyer, unnest(items) AS item
FROM ({_FLAT}) WHERE event_name = 'purchase'
"""

SESSION_FACTS = f"""
WITH flat AS ({_FLAT}),
attributed AS (
    SELECT session_key, min(user_pseudo_id) AS user_pseudo_id, min(event_date) AS day,
           {_first_non_null('source')}, {_first_non_null('medium')}, {_first_non_null('campaign')}, {_first_non_null('term')}, count(*) AS events
    FROM flat GROUP BY session_key),
paid AS (
    SELECT session_key, count(*) AS purchases, count(DISTINCT nullif(ecommerce.transaction_id, '')) AS ids,
           sum(ecommerce.purchase_revenue) AS event_revenue, sum(ecommerce.total_item_quantity) AS event_quantity
    FROM flat WHERE event_name = 'purchase' GROUP BY session_key),
bought AS (
    SELECT session_key, sum(item.item_revenue) AS item_revenue, sum(item.quantity) AS item_quantity
    FROM ({PURCHASED_ITEMS}) GROUP BY session_key)
SELECT attributed.*, coalesce(nullif(ids, 0), purchases, 0) AS orders,
       CAST(CASE WHEN item_revenue > 0 THEN item_revenue ELSE coalesce(event_revenue, 0) END AS DECIMAL(18,2))
           AS revenue,
       CAST(CASE WHEN item_quantity > 0 THEN item_quantity ELSE coalesce(event_quantity, 0) END AS BIGINT) AS quantity
FROM attributed LEFT JOIN paid USING (session_key) LEFT JOIN bought USING (session_key)
"""

_TRANSACTION = f"user_pseudo_id, {_event_param('ga_session_id', 'int_value')}, ecommerce.transaction_id"

REPEATED_PURCHASE_IMPACT = f"""
WITH firsts AS (
    SELECT * FROM web_events WHERE event_name = 'purchase'
    QUALIFY coalesce(ecommerce.transaction_id, '') = '' OR {row_number('event_timestamp, event_id', _TRANSACTION)} = 1)
SELECT s.day, {sum_money('s.revenue')} AS revenue, {sum_money('c.revenue')} AS corrected_revenue,
       {sum_money('s.revenue - c.revenue')} AS overstated_by, {total('1', 's.revenue <> c.revenue')} AS affected_sessions
FROM ({SESSION_FACTS}) s JOIN (WITH web_events AS (SELECT * FROM firsts) SELECT * FROM ({SESSION_FACTS})) c
USING (session_key) GROUP BY s.day
"""

CLASSIFIED_SESSIONS = f"""
WITH named AS (
    SELECT * REPLACE (coalesce(campaign, '(not set)') AS campaign),
           coalesce(source, '(not set)') || ' / ' || coalesce(medium, '(not set)') AS source_medium
    FROM ({SESSION_FACTS})),
bucketed AS (
    SELECT *, coalesce({first_matching_label('channel', 'source_medium', 'campaign')}, 'Other') AS bucket FROM named)
SELECT *, CASE WHEN bucket = 'Paid AD' THEN coalesce(
    {first_matching_label('paid_sub', 'source_medium', 'campaign')},
    nullif({normalize_whitespace("lower(split_part(source_medium, '/', 1))")}, ''), 'other') END AS sub_channel
FROM bucketed
"""

SESSION_CHANNELS = f"SELECT session_key, day, source_medium, campaign, bucket, sub_channel FROM ({CLASSIFIED_SESSIONS})"

# Join each session to every report whose current, previous-week or year-ago period contains it.
_PERIODS = f"""
sessions AS MATERIALIZED ({CLASSIFIED_SESSIONS}),
reports AS (SELECT DISTINCT day, mode, length FROM sessions, {MODES}),
periods AS (
    SELECT day, mode, shift, day - shift - length + 1 AS first_day, day - shift AS last_day
    FROM reports, (VALUES (0), (7), (364)) AS shifts(shift)),
counted AS (
    SELECT p.day, p.mode, p.shift, s.* EXCLUDE (day)
    FROM periods p JOIN sessions s ON s.day BETWEEN p.first_day AND p.last_day)
"""
_PERIOD_TOTALS = f"""
    {total('1', 'shift = 0')} AS sessions, {total('orders', 'shift = 0')} AS orders,
    {sum_money('revenue', 'shift = 0')} AS revenue,
    {total('1', 'shift = 7')} AS previous_sessions, {total('1', 'shift = 364')} AS year_ago_sessions
"""
_SESSION_CHANGES = f"""
    {relative_change('sessions', 'previous_sessions')} AS sessions_wow,
    {relative_change('sessions', 'year_ago_sessions')} AS sessions_yoy
"""

KPI_COMPARISON = f"""
WITH {_PERIODS},
signups AS (
    SELECT day, mode, shift,
           count(DISTINCT user_pseudo_id) FILTER (WHERE event_name = 'signup')
           + count(DISTINCT user_pseudo_id) FILTER (WHERE event_name = 'signup_complete') AS signups
    FROM periods JOIN web_events ON event_date BETWEEN first_day AND last_day AND event_name LIKE 'signup%'
    GROUP BY ALL),
wide AS (
    SELECT day, mode, shift, CAST(count(session_key) AS DOUBLE) AS sessions,
           CAST({total('c.orders')} AS DOUBLE) AS orders, CAST({sum_money('c.revenue')} AS DOUBLE) AS revenue,
           CAST(coalesce(max(signups), 0) AS DOUBLE) AS signups, coalesce(sum(c.orders) / count(*), 0) AS cvr
    FROM periods LEFT JOIN counted c USING (day, mode, shift) LEFT JOIN signups USING (day, mode, shift)
    GROUP BY ALL),
compared AS (
    SELECT day, mode, metric, max(value) FILTER (WHERE shift = 0) AS current_value,
           max(value) FILTER (WHERE shift = 7) AS previous_value,
           max(value) FILTER (WHERE shift = 364) AS year_ago_value
    FROM wide UNPIVOT (value FOR metric IN (sessions, orders, revenue, signups, cvr)) GROUP BY ALL)
SELECT *,
    if(metric = 'cvr', current_value - previous_value, {relative_change('current_value', 'previous_value')}) AS wow,
    if(metric = 'cvr', current_value - year_ago_value, {relative_change('current_value', 'year_ago_value')}) AS yoy
FROM compared
"""

CHANNEL_SNAPSHOT = f"""
WITH {_PERIODS},
totals AS (
    SELECT r.day, r.mode, shown AS bucket, {_PERIOD_TOTALS}
    FROM reports r
    CROSS JOIN unnest(['Organic', 'Paid AD', 'Owned', 'Awareness', 'SNS', 'Other', 'Total']) AS b(shown)
    LEFT JOIN counted c ON c.day = r.day AND c.mode = r.mode AND (
        shown IN (c.bucket, 'Total')
        OR (shown = 'Other' AND c.bucket NOT IN ('Organic', 'Paid AD', 'Owned', 'Awareness', 'SNS')))
    GROUP BY r.day, r.mode, shown)
SELECT * REPLACE (CAST(if(bucket = 'Other' AND revenue < 0, 0, revenue) AS DECIMAL(18,2)) AS revenue),
       {_SESSION_CHANGES}
FROM totals
"""

PAID_BREAKDOWN = f"""
WITH {_PERIODS},
paid AS (SELECT * FROM counted WHERE sub_channel IS NOT NULL),
core AS (
    SELECT day, mode, 'core' AS kind, sub_channel, {_PERIOD_TOTALS}
    FROM (SELECT DISTINCT day, mode, term AS sub_channel FROM reports, {terms('paid_core')})
    LEFT JOIN paid USING (day, mode, sub_channel) GROUP BY ALL),
others AS (
    SELECT day, mode, 'extra' AS kind, sub_channel, {_PERIOD_TOTALS}
    FROM paid WHERE sub_channel NOT IN {terms('paid_core')} GROUP BY ALL),
listed AS (
    SELECT * FROM core
    UNION ALL SELECT * FROM others QUALIFY {row_number('sessions DESC, revenue DESC, sub_channel', 'day, mode')} <= 6
    UNION ALL SELECT day, mode, 'total', 'Total', {_PERIOD_TOTALS}
              FROM reports LEFT JOIN paid USING (day, mode) GROUP BY day, mode)
SELECT day, mode, kind, sub_channel, sessions, revenue, {_SESSION_CHANGES}, year_ago_sessions > 0 AS has_yoy
FROM listed
"""

TOP_PAID_SOURCES = f"""
WITH sources AS (
    SELECT day, source_medium, count(*) AS sessions, {sum_money('revenue')} AS revenue
    FROM ({CLASSIFIED_SESSIONS}) WHERE {holds('lower(source_medium)', 'paid_group', 'lower(r.term)')} GROUP BY ALL),
shown AS (
    SELECT day, {row_number('revenue DESC, source_medium', 'day')} AS place, source_medium, sessions, revenue
    FROM sources QUALIFY place <= 3)
SELECT * FROM shown
UNION ALL SELECT day, 0, 'Total', {total('sessions')}, {sum_money('revenue')} FROM shown GROUP BY day
"""

TOP_UNCLASSIFIED_SOURCES = f"""
WITH {_PERIODS},
sources AS (
    SELECT day, mode, {trim_whitespace('source_medium')} AS source, {_PERIOD_TOTALS}
    FROM counted WHERE bucket = 'Other' GROUP BY 1, 2, 3)
SELECT day, mode, {row_number('sessions DESC, revenue DESC, source', 'day, mode')} AS place, source AS source_medium,
       sessions, orders, revenue, {_SESSION_CHANGES}
FROM sources QUALIFY place <= 12
"""

METRIC_REPORT = f"""
SELECT CAST(date_trunc('month', event_date) AS DATE) AS month, coalesce(s.source, '(not set)') AS source, s.medium,
       event_name, count(*) AS events, count(DISTINCT session_key) AS sessions,
       count(DISTINCT e.user_pseudo_id) AS users
FROM ({EVENT_FLATTEN}) e JOIN ({SESSION_FACTS}) s USING (session_key)
WHERE event_name IN ('view_item', 'view_search_results', 'purchase') AND s.medium IN ('cpc', 'organic', 'email')
GROUP BY 1, 2, 3, 4
"""

KPI_TREND_INDEX = f"""
WITH daily AS (
    SELECT day, count(*) AS sessions, {sum_money('revenue')} AS revenue, sum(orders) / count(*) AS cvr
    FROM ({SESSION_FACTS}) GROUP BY day)
SELECT r.day AS report_day, span, r.day - CAST(age AS INTEGER) AS day, coalesce(d.sessions, 0) AS sessions,
       CAST(coalesce(d.revenue, 0) AS DECIMAL(18,2)) AS revenue, coalesce(d.cvr, 0) AS cvr,
       100 * coalesce(d.sessions, 0) / coalesce(nullif(f.sessions, 0), 1) AS sessions_index,
       100 * coalesce(CAST(d.revenue AS DOUBLE), 0) / coalesce(nullif(f.revenue, 0), 1) AS revenue_index,
       100 * coalesce(d.cvr, 0) / coalesce(nullif(f.cvr, 0), 1) AS cvr_index
FROM daily r CROSS JOIN (VALUES (7), (14), (30)) AS spans(span) JOIN range(30) AS ages(age) ON age < span
LEFT JOIN daily d ON d.day = r.day - CAST(age AS INTEGER) LEFT JOIN daily f ON f.day = r.day - span + 1
"""

EXACT_CHANNEL_USERS = f"""
WITH sessions AS MATERIALIZED ({CLASSIFIED_SESSIONS})
SELECT r.day, span, shown AS bucket, count(*) AS sessions, count(DISTINCT user_pseudo_id) AS users
FROM (SELECT DISTINCT day FROM sessions) r CROSS JOIN (VALUES (1), (7), (30)) AS spans(span)
JOIN (SELECT *, unnest([bucket, 'Total']) AS shown FROM sessions) s ON s.day BETWEEN r.day - span + 1 AND r.day
GROUP BY 1, 2, 3
"""

ITEM_DAILY_METRICS = f"""
WITH entries AS (
    SELECT event_date AS day, event_name, {_normalize_sku('item.item_id')} AS sku, {trim_whitespace('item.item_name')} AS item_name, item
    FROM (SELECT *, unnest(items) AS item FROM web_events WHERE event_name IN ('view_item', 'purchase')))
SELECT day, sku, item_name, {total('1', "event_name = 'view_item'")} AS views,
       {total('item.quantity', "event_name = 'purchase'")} AS quantity,
       {sum_money('item.item_revenue', "event_name = 'purchase'")} AS revenue,
       lower(item_name) NOT IN ('', '(not set)', 'not set') AS named
FROM entries WHERE sku <> '' GROUP BY day, sku, item_name
"""

_FILE = "source_file, source_mtime"

SKU_IMAGE_LINKS = f"""
WITH sheet AS (SELECT * FROM sheet_rows WHERE folder = 'images'),
labels AS (
    SELECT {_FILE}, row_no, line_id, position, lower({trim_whitespace('cells[position]')}) AS label
    FROM (SELECT *, generate_subscripts(cells, 1) AS position FROM sheet WHERE row_no <= 50)),
candidates AS (
    SELECT {_FILE}, row_no AS header_row, line_id AS header_line,
           min(position) FILTER (WHERE label IN ('sku', 'itemid', 'item_id')) AS sku_at,
           min(position) FILTER (WHERE contains(label, 'image_url')) AS url_at
    FROM labels GROUP BY ALL),
headers AS (
    SELECT * FROM candidates WHERE sku_at + url_at IS NOT NULL QUALIFY {row_number('header_row, header_line', _FILE)} = 1),
lines AS (
    SELECT *, {_normalize_sku('cells[coalesce(sku_at, 3)]')} AS sku, {trim_whitespace('cells[coalesce(url_at, 5)]')} AS image_url
    FROM sheet LEFT JOIN headers USING ({_FILE}) WHERE row_no > coalesce(header_row, 1))
SELECT sku, image_url FROM lines WHERE sku <> '' AND image_url ILIKE 'http%'
QUALIFY {row_number('source_mtime DESC, source_file DESC, row_no DESC, line_id DESC', 'sku')} = 1
"""

_ITEM_PERIODS = f"""
items AS MATERIALIZED ({ITEM_DAILY_METRICS}),
reports AS (SELECT DISTINCT event_date AS day, mode, length FROM web_events, {MODES}),
counted AS MATERIALIZED (
    SELECT r.day, r.mode, shift, i.* EXCLUDE (day)
    FROM reports r CROSS JOIN (VALUES (0), (7)) AS shifts(shift)
    JOIN items i ON i.day BETWEEN r.day - shift - length + 1 AND r.day - shift),
pairs AS (
    SELECT day, mode, sku, item_name, named, {total('quantity')} AS quantity FROM counted WHERE shift = 0 GROUP BY ALL),
skus AS (
    SELECT day, mode, sku, {total('views', 'shift = 0')} AS views, {sum_money('revenue', 'shift = 0')} AS revenue,
           {total('quantity', 'shift = 7')} AS old_quantity, {total('views', 'shift = 7')} AS old_views,
           {sum_money('revenue', 'shift = 7')} AS old_revenue
    FROM counted GROUP BY ALL)
"""

BEST_SELLERS = f"""
WITH {_ITEM_PERIODS},
pool AS (
    SELECT *, {row_number('quantity DESC, sku, item_name', 'day, mode')} AS pool_place
    FROM pairs WHERE quantity > 0 QUALIFY pool_place <= 50),
chosen AS (
    SELECT *, {row_number('image_url IS NULL, pool_place', 'day, mode')} AS place
    FROM pool LEFT JOIN ({SKU_IMAGE_LINKS}) USING (sku) WHERE named QUALIFY place <= 5),
sold AS (SELECT day AS sold_on, sku AS sold_sku, {total('quantity')} AS units FROM items GROUP BY ALL)
SELECT day, mode, place, sku, item_name, quantity, views, image_url, list(coalesce(units, 0) ORDER BY age DESC) AS trend
FROM chosen JOIN skus USING (day, mode, sku) CROSS JOIN range(7) AS ages(age)
LEFT JOIN sold ON sold_sku = sku AND sold_on = day - CAST(age AS INTEGER)
GROUP BY ALL
"""

RISING_PRODUCTS = f"""
WITH {_ITEM_PERIODS},
candidates AS (
    SELECT *, CAST(CASE basis WHEN 'quantity' THEN quantity - old_quantity WHEN 'views' THEN views - old_views
                   ELSE revenue - old_revenue END AS DECIMAL(18,2)) AS gain
    FROM pairs JOIN skus USING (day, mode, sku) ANTI JOIN ({BEST_SELLERS}) USING (day, mode, sku)
    CROSS JOIN (VALUES ('quantity'), ('views'), ('revenue')) AS bases(basis)
    WHERE named AND old_quantity > 0 AND quantity > old_quantity)
SELECT day, mode, basis, {row_number('gain DESC, sku, item_name', 'day, mode, basis')} AS place,
       sku, item_name, quantity, views, revenue, gain
FROM candidates QUALIFY place <= 5
"""

MISSING_IMAGE_SKUS = f"""
SELECT sku, count(*) AS appearances, min(day) AS first_day, max(day) AS last_day
FROM (SELECT day, sku FROM ({BEST_SELLERS})
      UNION ALL SELECT day, sku FROM ({RISING_PRODUCTS}) WHERE basis = 'quantity')
WHERE sku NOT IN (SELECT sku FROM ({SKU_IMAGE_LINKS})) GROUP BY sku
"""

CATEGORY_VIEW_TREND = f"""
WITH entries AS (SELECT event_date, event_name, unnest(items) AS item FROM web_events),
days AS (SELECT DISTINCT event_date AS day FROM web_events),
pairs AS (
    SELECT DISTINCT event_date, item.item_id,
           upper({trim_whitespace("if(item.item_category = 'SALE', item.item_category2, item.item_category)")}) AS top,
           {trim_whitespace("if(item.item_category = 'SALE', item.item_category3, item.item_category2)")} AS sub
    FROM entries WHERE coalesce(item.item_category, item.item_category2, item.item_category3) IS NOT NULL),
smallest AS (
    SELECT * FROM days JOIN pairs ON event_date BETWEEN day - 30 AND day
    QUALIFY {row_number('top, sub', 'day, item_id')} = 1),
members AS (
    SELECT DISTINCT day, item_id, label
    FROM smallest JOIN rule_book ON rule_set = 'taxonomy' AND term = top AND and_term = sub),
viewed AS (
    SELECT day, label, day - event_date AS age, count(*) AS views
    FROM members m JOIN entries e ON e.item.item_id = m.item_id AND event_name = 'view_item'
    WHERE event_date BETWEEN day - 6 AND day GROUP BY ALL)
SELECT day, label, list(coalesce(views, 0) ORDER BY age DESC) AS series, {total('views', 'age = 0')} AS last_views,
       {total('views')} / 7 AS average_views
FROM (SELECT DISTINCT day, label, age FROM days, rule_book, range(7) AS ages(age) WHERE rule_set = 'taxonomy')
LEFT JOIN viewed USING (day, label, age) GROUP BY day, label
"""

SEARCH_TERM_TRENDS = f"""
WITH daily AS (
    SELECT event_date AS day, {_event_param('search_term')} AS term, count(*) AS searches
    FROM web_events WHERE event_name = 'view_search_results' GROUP BY 1, 2),
compared AS (
    SELECT d.day, d.term, d.searches, avg(b.searches) AS baseline,
           100 * (d.searches * count(*) - sum(b.searches)) / sum(b.searches) AS pct
    FROM daily d LEFT JOIN daily b ON b.term = d.term AND b.day BETWEEN d.day - 7 AND d.day - 1
    WHERE {trim_whitespace('d.term')} <> '' GROUP BY d.day, d.term, d.searches)
SELECT day, if(baseline IS NULL, 'new', 'rising') AS kind,
       {row_number('if(baseline IS NULL, searches, pct) DESC, term', 'day, baseline IS NULL')} AS place,
       term, searches, baseline, pct
FROM compared QUALIFY place <= 10
"""


def _cell_by_header(label: str) -> str:
    return trim_whitespace(f"cells[list_position(labels, '{label}')]")


SPEND_SHEET_LINES = rf"""
WITH sheet AS (
    SELECT * FROM sheet_rows WHERE folder = 'spend' AND NOT starts_with(source_file, '~$')
    AND regexp_matches(lower(source_file), 'report_[0-9]{{6,8}}\.(xlsx|xlsm|xls)$')),
headers AS (
    SELECT {_FILE}, row_no AS header_row,
           [{trim_whitespace("replace(replace(c, chr(10), ''), chr(13), '')")} FOR c IN cells] AS labels
    FROM sheet WHERE row_no <= 20 AND list_has_all(labels, ['date', 'media', 'cost'])
    QUALIFY {row_number('row_no, line_id', _FILE)} = 1),
lines AS (
    SELECT *, {_cell_by_header('date')} AS written, {trim_whitespace(f"replace({_cell_by_header('cost')}, ',', '')")} AS cost
    FROM sheet JOIN headers USING ({_FILE}) WHERE row_no > header_row)
SELECT line_id, {_FILE},
       CASE WHEN length(written) IN (10, 19) THEN
           CAST(try_strptime(written, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%Y.%m.%d', '%Y/%m/%d']) AS DATE) END AS day,
       {_cell_by_header('media')} AS media, {_cell_by_header('campaign_type')} AS campaign_type,
       {_cell_by_header('device')} AS device, {_cell_by_header('segment')} AS segment,
       CAST(CASE WHEN regexp_full_match(cost, '{NUMBER}') THEN cost ELSE '0' END AS DECIMAL(18,2)) AS spend
FROM lines
"""

SPEND_LEDGER_JOB = f"""
WITH classified AS (
    SELECT *, {first_matching_label('spend_medium', 'media')} AS channel,
           {first_matching_label('spend_sub', "concat_ws(' ', media, campaign_type, device, segment)")} AS sub
    FROM ({SPEND_SHEET_LINES}) WHERE day IS NOT NULL),
per_file AS (
    SELECT day, channel, coalesce(sub, channel) AS sub_channel, {sum_money('spend')} AS spend, {_FILE}
    FROM classified WHERE channel IS NOT NULL GROUP BY ALL)
SELECT * EXCLUDE (source_mtime) FROM per_file
QUALIFY {row_number('source_mtime DESC, source_file DESC', 'day, channel, sub_channel')} = 1
"""

SPEND_TOTALS = f"""
SELECT sub_channel, {sum_money('spend')} AS spend FROM ({SPEND_LEDGER_JOB})
WHERE day BETWEEN DATE '2024-04-01' AND DATE '2025-03-31' GROUP BY sub_channel
"""

MEDIA_RETURN = f"""
WITH {_PERIODS},
parents AS (
    SELECT term AS sub_channel, arg_min(label, rule_id) AS parent FROM rule_book WHERE rule_set = 'paid_core'
    GROUP BY term),
paid AS (
    SELECT day, mode, sub_channel, count(*) AS sessions, sum(orders) AS orders, sum(revenue) AS revenue
    FROM counted WHERE shift = 0 AND sub_channel IS NOT NULL GROUP BY ALL),
own AS (
    SELECT r.day, mode, sub_channel, sum(spend) AS own_spend
    FROM reports r JOIN ({SPEND_LEDGER_JOB}) l ON l.day BETWEEN r.day - length + 1 AND r.day GROUP BY ALL),
children AS (
    SELECT day, mode, parent AS sub_channel, sum(own_spend) AS child_spend
    FROM own JOIN parents USING (sub_channel) GROUP BY day, mode, parent),
targets AS (
    SELECT lower({trim_whitespace('cells[1]')}) AS name, arg_max(TRY_CAST({trim_whitespace('cells[2]')} AS DOUBLE), line_id) AS number
    FROM sheet_rows WHERE folder = 'targets' AND regexp_full_match({trim_whitespace('cells[2]')}, '{NUMBER}') GROUP BY 1),
joined AS (
    SELECT day, mode, sub_channel, coalesce(sessions, 0) AS sessions, CAST(coalesce(orders, 0) AS BIGINT) AS orders,
           CAST(coalesce(revenue, 0) AS DECIMAL(18,2)) AS revenue,
           CAST(coalesce(own_spend, child_spend, 0) AS DECIMAL(18,2)) AS spend,
           own_spend IS NULL AND child_spend IS NOT NULL AS is_subtotal
    FROM paid FULL JOIN own USING (day, mode, sub_channel) FULL JOIN children USING (day, mode, sub_channel))
SELECT day, mode, sub_channel, sessions, orders, revenue, spend,
       if(spend = 0, 0, CAST(revenue AS DOUBLE) / spend) AS roas, if(sessions = 0, 0, orders / sessions) AS cvr,
       coalesce(t.number, p.number, 0) / if(coalesce(t.number, p.number) > 10, 100, 1) AS target_roas, is_subtotal
FROM joined LEFT JOIN parents USING (sub_channel)
LEFT JOIN targets t ON t.name = sub_channel LEFT JOIN targets p ON p.name = parent
WHERE spend <> 0 OR roas <> 0 OR cvr <> 0
"""

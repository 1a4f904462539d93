"""DuckDB SQL reference implementations of the banner reports that need no URL canonicalization or greedy matching."""

from __future__ import annotations

from marketloom.plans.common_sql import (
    holds,
    row_number,
    rule_matches,
    normalize_whitespace,
    terms,
    total,
    trim_whitespace,
    first_matching_label,
)


def _concat_columns(*names: str) -> str:
    return " || ' ' || ".join(f"coalesce({name}, '')" for name in names)


_LANDING = ("landing_title", "landing_subtitle", "landing_summary")

BANNER_TITLES = f"""
WITH candidates AS (
    SELECT *, {holds('lower(text)', 'junk')} OR regexp_full_match(lower(text), '[a-f0-9_-]{{18,}}') AS is_junk
    FROM (SELECT node_id, unnest([{normalize_whitespace('txt')}, {normalize_whitespace('alt')}]) AS text FROM page_nodes)
    WHERE length(text) >= 2 AND NOT {holds('text', 'excluded_code')} AND lower(text) NOT IN {terms('nav')}),
chosen AS (
    SELECT node_id, trim(text, ' ''"') AS best FROM candidates
    QUALIFY {row_number('is_junk, length(text) DESC, text DESC', 'node_id')} = 1),
usable AS (SELECT * FROM chosen WHERE best <> '' AND NOT (length(best) < 25 AND {holds('lower(best)', 'ui')}))
SELECT node_id, coalesce(left(best, 90), 'Main banner') AS title, best IS NULL AS is_default
FROM page_nodes LEFT JOIN usable USING (node_id)
"""

_WORD = "[A-Za-z][A-Za-z0-9''/&-]{2,}|[가-힣]{2,}"

BANNER_KEYWORDS = f"""
WITH words AS (
    SELECT snapshot_date, brand_key, upper(rtrim(word, '-/')) AS keyword
    FROM (SELECT *, unnest(regexp_extract_all({_concat_columns(*_LANDING, 'title')}, '{_WORD}')) AS word FROM banner_snapshots)
    WHERE length(keyword) >= 2 AND lower(keyword) NOT IN {terms('banner_stop')}),
pool AS (
    SELECT snapshot_date, keyword, count(*) AS uses FROM words GROUP BY snapshot_date, keyword
    QUALIFY {row_number('count(*) DESC, keyword', 'snapshot_date')} <= 40)
SELECT snapshot_date, 'brand' AS scope, brand_key,
       {row_number('count(*) DESC, keyword', 'snapshot_date, brand_key')} AS place, keyword, count(*) AS uses
FROM words GROUP BY snapshot_date, brand_key, keyword QUALIFY place <= 6
UNION ALL
SELECT snapshot_date, 'market', '', {row_number('uses DESC, keyword', 'snapshot_date')} AS place, keyword, uses
FROM pool WHERE keyword NOT IN {terms('keyword_exclude')} QUALIFY place <= 14
"""

BANNER_THEMES = f"""
WITH texts AS (
    SELECT banner_id, {_concat_columns(*_LANDING)} AS landing, {_concat_columns(*_LANDING, 'title', 'href', 'img_url')} AS everything
    FROM banner_snapshots),
found AS (
    SELECT banner_id, r.label, min(r.rule_id) AS first_rule
    FROM texts JOIN rule_book r ON r.rule_set = 'theme' AND {rule_matches('everything')} GROUP BY ALL),
lists AS (SELECT banner_id, list(label ORDER BY first_rule)[:6] AS labels FROM found GROUP BY banner_id)
SELECT banner_id, coalesce(labels, []) AS themes,
       coalesce({first_matching_label('landing_category', 'landing')}, '') AS landing_category
FROM texts LEFT JOIN lists USING (banner_id)
"""

BANNER_CARDS = f"""
SELECT banner_id, snapshot_date, brand_key,
       coalesce(nullif(landing_title, ''), nullif(landing_subtitle, ''), nullif(title, ''), '-') AS headline,
       CASE WHEN {normalize_whitespace('title')} NOT IN ('', {normalize_whitespace('headline')}) THEN {normalize_whitespace('title')}
            WHEN {normalize_whitespace('landing_subtitle')} <> {normalize_whitespace('headline')} THEN {normalize_whitespace('landing_subtitle')}
            ELSE '' END AS byline,
       coalesce(nullif(landing_summary, ''), nullif(byline, ''), title, '') AS blurb
FROM banner_snapshots
"""


def _count_banners(condition: str) -> str:
    return total("1", f"banner_id IS NOT NULL AND ({condition})")


def _banner_share(condition: str, base_condition: str = "true") -> str:
    return f"coalesce({_count_banners(f'({base_condition}) AND ({condition})')} / nullif({_count_banners(base_condition)}, 0), 0)"


COLLECTION_HEALTH = f"""
WITH grid AS (
    SELECT *, lower({trim_whitespace('img_status')}) AS status
    FROM (SELECT DISTINCT snapshot_date FROM banner_snapshots)
    CROSS JOIN (SELECT DISTINCT brand_key FROM banner_snapshots)
    LEFT JOIN banner_snapshots USING (snapshot_date, brand_key))
SELECT snapshot_date, if(grouping(g.brand_key) = 1, 'all', 'brand') AS scope, coalesce(g.brand_key, '') AS brand_key,
       count(banner_id) AS banners, count(*) - count(banner_id) AS empty_brands,
       {_count_banners("status = 'ok'")} AS img_ok, {_count_banners("status = 'cached'")} AS img_cached,
       {_count_banners("status = 'no_url'")} AS img_no_url,
       {_count_banners("status IN ('http_403', 'http_429', 'blocked_html')")} AS img_blocked,
       {_count_banners("status IN ('download_fail', 'exception') OR starts_with(status, 'http_5')")} AS img_transport_fail,
       {_count_banners("status <> ''")} - img_ok - img_cached - img_no_url - img_blocked - img_transport_fail
           AS img_other_fail,
       {_banner_share('is_fallback')} AS fallback_share,
       {_banner_share('confidence_score IS NULL OR isnan(confidence_score) OR confidence_score < 0.7')}
           AS low_confidence_share,
       {_banner_share("landing_text_status <> 'ok'", "landing_text_status NOT IN ('', 'skipped', 'no_href')")}
           AS landing_fail_share,
       empty_brands > 0 OR fallback_share > 0.6 OR low_confidence_share > 0.5 OR landing_fail_share > 0.5 AS warn
FROM grid g GROUP BY snapshot_date, ROLLUP (g.brand_key)
"""

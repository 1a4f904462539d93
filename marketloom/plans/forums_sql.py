"""DuckDB reference queries for the forum reports."""

from __future__ import annotations

from marketloom.plans.common_sql import (
    holds,
    row_number,
    rule_matches,
    normalize_whitespace,
    terms,
    total,
    trim_whitespace,
)


def _strip_html(text: str) -> str:
    for entity, character in (
        ("lt", "<"),
        ("gt", ">"),
        ("quot", '"'),
        ("#39", "''"),
        ("nbsp", " "),
        ("amp", "&"),
    ):
        text = f"replace({text}, '&{entity};', '{character}')"
    return normalize_whitespace(f"regexp_replace({text}, '<[^>]+>', ' ', 'g')")


_DATE = r"\d{4}-\d\d-\d\d|\d{4}\.\d\d\.\d\d|\d{8}"

FORUM_POST_CLEAN = rf"""
SELECT post_id, platform,
       if(is_hit, {_strip_html("coalesce(nullif(article_title, ''), p.title)")}, {trim_whitespace('p.title')}) AS title,
       if(is_hit, {_strip_html("coalesce(nullif(article_text, ''), snippet)")}, {trim_whitespace('article_text')}) AS content,
       if(is_hit, '', {trim_whitespace('p.comments')}) AS comments,
       if(is_hit, {_strip_html('p.community_name')}, {trim_whitespace('p.community_name')}) AS community_name,
       is_hit AND {_strip_html('p.title')} || {_strip_html('snippet')} || {_strip_html('p.community_name')} = '' AS hollow,
       coalesce(article_time, CASE WHEN regexp_full_match({trim_whitespace('post_date')}, '{_DATE}')
           THEN try_strptime(regexp_replace(post_date, '\D', '', 'g') || ' +09:00', '%Y%m%d %z') END) AS posted_at
FROM (SELECT *, platform = 'cafe' AS is_hit FROM forum_posts) p
"""


def _link_keys_query(link: str) -> str:
    def extract_query_param(key: str) -> str:
        return f"[pair[{len(key) + 2}:] FOR pair IN pairs IF pair LIKE '{key}=_%'][1]"

    def extract_path_id(resource: str, group: int) -> str:
        return f"nullif(regexp_extract(path, '/cafes/([0-9]+)/{resource}/([0-9]+)', {group}), '')"

    return f"""
    WITH urls AS (SELECT post_id, replace({trim_whitespace(link)}, 'http://', 'https://') AS url FROM forum_posts),
    parts AS (
        SELECT *, split_part(url, '#', 1) AS address, split_part(address, '?', 1) AS path,
               string_split(address[length(path) + 2:], '&') AS pairs,
               [s FOR s IN string_split(path, '/')[4:] IF s <> ''] AS segments
        FROM urls),
    numbered AS (
        SELECT *, coalesce({extract_query_param('clubid')}, {extract_path_id('articles', 1)}, {extract_path_id('menus', 1)}) AS cafe,
               cafe IS NULL AND starts_with(url, 'https://cafe.example/') AND segments[1] <> 'app' AS by_name
        FROM parts)
    SELECT post_id, url, if(by_name, lower(segments[1]), coalesce(cafe, '')) AS cafe_id,
           coalesce({extract_query_param('articleid')}, {extract_path_id('articles', 2)},
                    if(by_name AND regexp_full_match(segments[2], '[0-9]+'), segments[2], '')) AS article_id,
           coalesce({extract_query_param('menuid')}, {extract_path_id('menus', 2)}, '') AS menu_id
    FROM numbered"""


FORUM_LINK_KEYS = f"""
SELECT l.*, coalesce(nullif(c.cafe_id, ''), l.cafe_id) AS community
FROM ({_link_keys_query('link')}) l JOIN ({_link_keys_query('community_url')}) c USING (post_id)
"""

_JUDGED = f"""
WITH posts AS (
    SELECT c.*, k.* EXCLUDE (post_id), query_brand, result_page,
           c.title || ' ' || content || ' ' || c.community_name AS everything,
           CAST(make_timestamp(epoch_us(posted_at)) + INTERVAL 9 HOUR AS DATE) AS day
    FROM ({FORUM_POST_CLEAN}) c JOIN ({FORUM_LINK_KEYS}) k USING (post_id) JOIN forum_posts USING (post_id)),
screened AS (
    SELECT *, CASE
        WHEN platform <> 'cafe' THEN if(posted_at IS NULL, 'undated', 'ok')
        WHEN hollow THEN 'empty'
        WHEN EXISTS (SELECT 1 FROM rule_book r WHERE r.term = cafe_id AND (
            (r.rule_set = 'block_menu' AND r.and_term = menu_id)
            OR (r.rule_set = 'block_article' AND r.and_term = article_id))) THEN 'blocked_menu'
        WHEN community NOT IN {terms('allow')} THEN 'cafe_not_allowed'
        WHEN NOT EXISTS (SELECT 1 FROM rule_book r
            WHERE r.rule_set = 'brand' AND r.label = query_brand AND {rule_matches('everything')}) THEN 'brand_miss'
        WHEN query_brand IN {terms('ambiguous')} AND NOT EXISTS (SELECT 1 FROM rule_book r
            WHERE r.rule_set = 'context' AND {rule_matches('everything')}) THEN 'ambiguous_no_context'
        ELSE 'ok' END AS verdict
    FROM posts)
SELECT *, if(platform = 'cafe' AND verdict = 'ok'
             AND {row_number('post_id', 'platform, verdict, query_brand, url, title, content')} > 1,
             'dup', verdict) AS reason
FROM screened
"""

FORUM_ADMISSION = f"SELECT post_id, platform, reason FROM ({_JUDGED})"

_REASONS = (
    "empty",
    "blocked_menu",
    "cafe_not_allowed",
    "brand_miss",
    "ambiguous_no_context",
    "dup",
)

ADMISSION_FUNNEL = f"""
SELECT CASE grouping(query_brand, result_page) WHEN 0 THEN 'page' WHEN 1 THEN 'query' ELSE 'all' END AS level,
       query_brand, result_page, count(*) AS seen, {total('1', "reason = 'ok'")} AS kept,
       {', '.join(total('1', f"reason = '{reason}'") + f' AS {reason}' for reason in _REASONS)}
FROM ({_JUDGED}) WHERE platform = 'cafe' GROUP BY ROLLUP (query_brand, result_page)
"""

_PIECES = rf"""
admitted AS MATERIALIZED (SELECT * FROM ({_JUDGED}) WHERE reason = 'ok'),
parts AS (
    SELECT *, 'title' AS origin, [title] AS texts FROM admitted
    UNION ALL SELECT *, 'content', regexp_split_to_array(content, '[.!?\n]') FROM admitted
    UNION ALL SELECT *, 'comment', regexp_split_to_array(comments, '[.!?\n]') FROM admitted),
pieces AS (
    SELECT post_id, platform, url, community, day, origin, position, {trim_whitespace('piece')} AS text
    FROM (SELECT *, unnest(texts) AS piece, generate_subscripts(texts, 1) AS position FROM parts)),
naming AS MATERIALIZED (
    SELECT DISTINCT p.* EXCLUDE (position), r.label AS brand
    FROM pieces p JOIN rule_book r ON r.rule_set = 'brand' AND {rule_matches('text')}),
titled AS (SELECT * FROM naming WHERE origin = 'title'),
plain AS (SELECT * FROM naming WHERE length(text) > if(origin = 'title', 3, 5)),
repeated AS (
    SELECT * FROM plain UNION ALL
    SELECT * REPLACE ('boosted' AS origin) FROM plain p SEMI JOIN titled USING (post_id, brand)
    WHERE p.origin = 'comment'),
mentions AS (
    SELECT platform, brand, url, text, origin, post_id, community, day FROM repeated
    QUALIFY {row_number('post_id', 'platform, brand, url, text, origin')} = 1)
"""

BRAND_MENTIONS = f"WITH {_PIECES} SELECT * FROM mentions"

BRAND_MENTION_JOB = f"""
WITH {_PIECES},
counted AS (
    SELECT platform, brand, count(DISTINCT post_id) AS posts, {total('1', "kind = 'title'")} AS title_hits,
           {total('1', "kind = 'mention'")} AS mentions,
           {total('1', "kind = 'mention' AND origin IN ('comment', 'boosted')")} AS comment_mentions,
           brand IN (SELECT label FROM rule_book WHERE rule_set = 'own_brand') AS is_own
    FROM (SELECT 'title' AS kind, * FROM titled UNION ALL BY NAME SELECT 'post' AS kind, * FROM repeated
          UNION ALL BY NAME SELECT 'mention' AS kind, * FROM mentions)
    GROUP BY platform, brand)
SELECT * EXCLUDE (is_own), {row_number('is_own DESC, mentions DESC, posts DESC, brand', 'platform')} AS place FROM counted
"""

MENTION_ACTIVITY = f"""
WITH {_PIECES},
days AS (
    SELECT platform, day, posts, count(brand) AS mentions, count(DISTINCT brand) AS brands,
           count(DISTINCT nullif(community, '')) AS communities
    FROM (SELECT platform, day, count(*) AS posts FROM admitted WHERE day IS NOT NULL GROUP BY ALL)
    LEFT JOIN mentions USING (platform, day) GROUP BY ALL)
SELECT *, CAST(sum(posts) OVER last_dates AS BIGINT) AS week_posts,
       CAST(sum(mentions) OVER last_dates AS BIGINT) AS week_mentions
FROM days WINDOW last_dates AS (PARTITION BY platform ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""

COMMUNITY_ACTIVITY = f"""
WITH {_PIECES}
SELECT platform, community, posts, {total('uses')} AS mentions, count(brand) AS brands,
       first(brand ORDER BY uses DESC, brand) AS top_brand
FROM (SELECT platform, community, count(*) AS posts FROM admitted GROUP BY ALL)
LEFT JOIN (SELECT platform, community, brand, count(*) AS uses FROM mentions GROUP BY ALL) USING (platform, community)
GROUP BY platform, community, posts
"""

_READING_ORDER = (
    "post_id, list_position(['title', 'content', 'comment', 'boosted'], origin), text"
)

MENTION_FEED = f"""
WITH {_PIECES}
SELECT platform, brand, {row_number(_READING_ORDER, 'platform, brand')} AS place, post_id, origin, text, url, community, day,
       count(*) OVER (PARTITION BY platform, brand) AS mentions
FROM mentions QUALIFY place <= 40
"""

SENTENCE_SEED_LABELS = f"""
WITH {_PIECES}
SELECT post_id, platform, origin, {row_number('position', 'post_id, origin')} AS sentence_no, text AS sentence,
       CASE WHEN liked AND NOT disliked THEN 1 WHEN disliked AND NOT liked THEN 0 END AS seed
FROM (SELECT *, {holds('lower(text)', 'like')} AS liked, {holds('lower(text)', 'dislike')} AS disliked FROM pieces)
WHERE length(text) >= if(origin = 'title', 1, 4)
"""

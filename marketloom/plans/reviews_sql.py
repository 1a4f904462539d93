"""DuckDB SQL equivalents of the review reports."""

from __future__ import annotations

from marketloom.plans.common_sql import (
    NOT_SPACE,
    holds,
    row_number,
    normalize_whitespace,
    terms,
    total,
    trim_whitespace,
    first_matching_label,
)

_TIME = r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
_DATE = r"\d{4}-\d\d-\d\d|\d{4}\.\d\d\.\d\d|\d{8}"

REVIEW_NORMALIZE = rf"""
WITH timed AS (
    SELECT *, CASE
        WHEN regexp_full_match(written, '{_TIME}(Z|[+-]\d\d:\d\d)') THEN TRY_CAST(written AS TIMESTAMPTZ)
        WHEN regexp_full_match(written, '{_TIME}') THEN TRY_CAST(written || '+09:00' AS TIMESTAMPTZ)
        WHEN regexp_full_match(written, '{_DATE}')
            THEN try_strptime(regexp_replace(written, '\D', '', 'g') || ' +09:00', '%Y%m%d %z') END AS created_ts
    FROM (SELECT *, {trim_whitespace('created_at')} AS written, coalesce(nullif({trim_whitespace('product_code')}, ''), '-') AS code
          FROM product_reviews))
SELECT row_id, {trim_whitespace('review_id')} AS review_id,
       CASE WHEN source ILIKE '%market%' THEN 'Market'
            WHEN source ILIKE '%official%' OR {trim_whitespace('source')} = '' THEN 'Official'
            ELSE {trim_whitespace('source')} END AS source,
       code AS product_code, coalesce(nullif({trim_whitespace('product_name')}, ''), code) AS product_name,
       coalesce(rating, 0) AS rating, {trim_whitespace('text')} AS text, {trim_whitespace('option_size')} AS option_size, created_ts,
       CAST(make_timestamp(epoch_us(created_ts)) + INTERVAL 9 HOUR AS DATE) AS day,
       coalesce(DATE '2025-03-31' - day BETWEEN 0 AND 89, false) AS recent,
       coalesce(DATE '2025-03-31' - day BETWEEN 0 AND 364, false) AS in_year
FROM timed
"""


def _count_blanks(column: str) -> str:
    return total("1", f"{trim_whitespace(f'stored.{column}')} = ''")


REVIEW_HEALTH = f"""
SELECT if(grouping(n.source) = 1, 'all', 'source') AS scope, coalesce(n.source, '') AS source, count(*) AS reviews,
       {_count_blanks('review_id')} AS missing_id, {_count_blanks('product_code')} AS missing_code,
       {_count_blanks('product_name')} AS missing_name, {_count_blanks('created_at')} AS missing_time,
       {_count_blanks('text')} AS missing_text, count(*) - count(stored.rating) AS missing_rating,
       count(*) - count(DISTINCT (n.source, n.review_id)) AS repeated, count(*) - count(created_ts) AS bad_times,
       min(created_ts) AS first_ts, max(created_ts) AS last_ts,
       {total('1', "created_ts >= TIMESTAMPTZ '2025-03-31 00:00:00+09:00'")} AS last_24h,
       if(reviews > 0 AND bad_times < greatest(1, reviews // 20), 'ok', 'check') AS status
FROM ({REVIEW_NORMALIZE}) n JOIN product_reviews stored USING (row_id) GROUP BY ROLLUP (n.source)
"""

REVIEW_FEED = f"""
WITH found AS (
    SELECT * FROM ({REVIEW_NORMALIZE})
    WHERE recent AND source = 'Official' AND (text ILIKE '%trail%' OR product_name ILIKE '%trail%')),
placed AS (
    SELECT 'arrival' AS sort_order, {row_number('row_id')} AS place, * FROM found
    UNION ALL SELECT 'newest', {row_number('created_ts DESC, row_id')}, * FROM found
    UNION ALL SELECT 'longest', {row_number('length(text) DESC, row_id')}, * FROM found
    UNION ALL SELECT 'lowest', {row_number('rating, created_ts DESC, row_id')}, * FROM found)
SELECT sort_order, place, row_id, product_code, rating, created_ts, text FROM placed WHERE place <= 60
"""

REVIEW_FACETS = f"""
WITH recent AS (SELECT * FROM ({REVIEW_NORMALIZE}) WHERE recent)
SELECT 'product' AS facet, product_code AS value, arg_min(product_name, row_id) AS label, count(*) AS reviews
FROM recent GROUP BY product_code
UNION ALL SELECT 'size', option_size, option_size, count(*) FROM recent WHERE option_size <> '' GROUP BY option_size
"""


def _contains_term_ignore_spaces(rule_set: str) -> str:
    return holds("replace(n.text, ' ', '')", rule_set, "replace(r.term, ' ', '')")


REVIEW_TAGS = f"""
SELECT row_id,
       list_sort(list_distinct(list_concat(stored.tags, [
           if(n.rating <= 2, 'low', NULL),
           if({_contains_term_ignore_spaces('size')} OR stored.fit_q IN {terms('off_fit')}, 'size', NULL),
           if({_contains_term_ignore_spaces('ask')} OR {_contains_term_ignore_spaces('demand')}, 'req', NULL)]))) AS tags,
       CASE WHEN stored.size_direction IN ('too_small', 'too_big', 'other') THEN stored.size_direction
            WHEN {_contains_term_ignore_spaces('small')} THEN 'too_small' WHEN {_contains_term_ignore_spaces('big')} THEN 'too_big' ELSE 'other' END AS size_direction,
       coalesce({first_matching_label('category', "n.product_name || ' ' || n.product_code")}, 'other') AS category
FROM ({REVIEW_NORMALIZE}) n JOIN product_reviews stored USING (row_id)
"""


def _normalize_text(text: str) -> str:
    for pattern in (
        rf"(?i)(https?://|www\.){NOT_SPACE}+",
        "#[A-Za-z0-9_가-힣]+",
        r"[^\p{L}\p{N}_]",
    ):
        text = f"regexp_replace({text}, '{pattern}', ' ', 'g')"
    return f"lower({normalize_whitespace(text)})"


def _strip_suffix(rule_set: str) -> str:
    return f"""coalesce((
        SELECT left(word, length(word) - length(arg_min(term, rule_id))) FROM rule_book
        WHERE rule_set = '{rule_set}' AND ends_with(word, term) AND length(word) - length(term) >= 2), word)"""


REVIEW_TOKENS = f"""
WITH cleaned AS (SELECT row_id, {_normalize_text('text')} AS clean_text FROM product_reviews),
words AS (
    SELECT row_id, unnest(runs) AS word, generate_subscripts(runs, 1) AS position
    FROM (SELECT row_id, regexp_extract_all(clean_text, '[a-z0-9가-힣]+') AS runs FROM cleaned)),
stems AS (
    SELECT * REPLACE ({_strip_suffix('particle')} AS word) FROM words
    WHERE length(word) >= 2 AND NOT regexp_full_match(word, '[0-9]+')),
lists AS (
    SELECT row_id, list(word ORDER BY position) AS tokens
    FROM (SELECT * REPLACE ({_strip_suffix('ending')} AS word) FROM stems) WHERE word NOT IN {terms('stop')}
    GROUP BY row_id)
SELECT row_id, clean_text, coalesce(tokens, []) AS tokens FROM cleaned LEFT JOIN lists USING (row_id)
"""


def _count_matching_terms(
    text: str, rule_set: str, count_expr: str = "DISTINCT term"
) -> str:
    return f"(SELECT count({count_expr}) FROM rule_book WHERE rule_set = '{rule_set}' AND contains({text}, term))"


def _count_negated_terms(rule_set: str) -> str:
    return f"""(
        SELECT count(DISTINCT (s.term, g.term)) FROM {terms(rule_set)} s, {terms('negator')} g
        WHERE contains(clean_text, s.term || g.term) OR contains(clean_text, s.term || ' ' || g.term))"""


REVIEW_POLARITY = f"""
SELECT row_id, CAST(greatest(0, p - a) + b AS INTEGER) AS pos_score,
       CAST(greatest(0, n + a - b) AS INTEGER) AS neg_score
FROM (SELECT row_id, {_count_matching_terms('clean_text', 'pos')} AS p, {_count_matching_terms('clean_text', 'neg')} AS n,
             {_count_negated_terms('pos')} AS a, {_count_negated_terms('neg')} AS b
      FROM (SELECT row_id, {_normalize_text('text')} AS clean_text FROM product_reviews))
"""

_LABELLED = f"""
SELECT *, CASE
    WHEN rating <= 2 THEN 'complaint'
    WHEN rating >= 4 AND (({_contains_term_ignore_spaces('defect')} AND {_contains_term_ignore_spaces('action')})
                          OR ({_contains_term_ignore_spaces('hint')} AND {holds('clean_text', 'severe')})) THEN 'complaint'
    WHEN rating = 3 AND neg_score >= 1 AND (
        {_contains_term_ignore_spaces('hint')} OR (neg_score >= 2 AND neg_score > pos_score)
        OR (list_contains(tags, 'req') AND ({_contains_term_ignore_spaces('demand')} OR neg_score > pos_score))) THEN 'complaint'
    WHEN rating >= 4 OR (pos_score >= 2 AND pos_score > neg_score) THEN 'positive'
    ELSE 'neutral' END AS label
FROM ({REVIEW_NORMALIZE}) n JOIN ({REVIEW_TAGS}) USING (row_id) JOIN ({REVIEW_TOKENS}) USING (row_id)
JOIN ({REVIEW_POLARITY}) USING (row_id)
"""

REVIEW_LABELS = f"SELECT row_id, rating, label FROM ({_LABELLED})"

REVIEW_DASHBOARD_JOB = f"""
SELECT row_id, review_id, source, product_code, product_name, rating, day, text, label, size_direction,
       list_sort(list_distinct(list_append(tags, if(label = 'positive', 'pos', NULL)))) AS tags
FROM ({_LABELLED}) WHERE recent
"""

_COMPLAINTS = total("1", "label = 'complaint'")
_POSITIVES = total("1", "label = 'positive'")

REVIEW_DAILY_TREND = f"""
SELECT day, count(*) AS reviews, {_COMPLAINTS} AS complaints, {_POSITIVES} AS positives,
       complaints / reviews AS complaint_rate, positives / reviews AS positive_rate
FROM ({_LABELLED}) WHERE in_year GROUP BY day
"""

COMPLAINT_ASPECTS = f"""
SELECT r.label AS aspect, count(DISTINCT row_id) AS complaints
FROM rule_book r LEFT JOIN (SELECT * FROM ({_LABELLED}) WHERE recent AND label = 'complaint') c
  ON contains(replace(clean_text, ' ', ''), replace(r.term, ' ', ''))
WHERE r.rule_set = 'aspect' GROUP BY r.label
"""


def _percent(condition: str) -> str:
    return f"CAST(floor(100 * {total('1', condition)} / count(*) + 0.5) AS INTEGER)"


PRODUCT_ISSUE_RATES = f"""
WITH rates AS (
    SELECT product_code, arg_min(product_name, row_id) AS product_name, count(*) AS reviews,
           {_percent("list_contains(tags, 'size')")} AS size_rate, {_percent("list_contains(tags, 'low')")} AS low_rate
    FROM ({REVIEW_NORMALIZE}) JOIN ({REVIEW_TAGS}) USING (row_id) WHERE recent GROUP BY product_code)
SELECT *, row_number() OVER (ORDER BY size_rate DESC, reviews DESC, product_code) AS size_place,
       row_number() OVER (ORDER BY low_rate DESC, reviews DESC, product_code) AS low_place,
       row_number() OVER (ORDER BY size_rate + low_rate DESC, reviews DESC, product_code) AS both_place
FROM rates
"""


def _sample_texts_query(key: str, order: str) -> str:
    return f"""
    WITH texts AS (
        SELECT *, rating >= 4 AS high, {normalize_whitespace('text')} AS shown FROM ({REVIEW_NORMALIZE})
        WHERE recent AND shown <> '' AND (rating >= 4 OR rating BETWEEN 1 AND 2)
        QUALIFY {row_number(order, f'{key}, high, left(shown, 120)')} = 1)
    SELECT {key}, (list(shown ORDER BY {order}) FILTER (WHERE NOT high))[:2] AS low,
           (list(shown ORDER BY {order}) FILTER (WHERE high))[:2] AS high
    FROM texts GROUP BY {key}"""


PRODUCT_SCORECARDS = f"""
WITH products AS (
    SELECT product_code, arg_min(product_name, row_id) AS product_name, count(*) AS reviews,
           {total('1', 'rating IN (1, 2)')} AS low_reviews, {total('1', 'rating >= 4')} AS high_reviews,
           {_percent('rating IN (1, 2)')} AS low_rate
    FROM ({REVIEW_NORMALIZE}) WHERE recent AND product_code <> '-' GROUP BY product_code HAVING count(*) >= 3)
SELECT {row_number('low_rate DESC, reviews DESC, product_code')} AS place, products.*,
       coalesce(low, []) AS low_texts, coalesce(high, []) AS high_texts
FROM products LEFT JOIN ({_sample_texts_query('product_code', 'row_id')}) USING (product_code) QUALIFY place <= 20
"""

DAILY_REVIEW_SAMPLES = f"""
WITH days AS (
    SELECT day, count(*) AS reviews, {total('1', "list_contains(tags, 'low')")} AS low_tagged
    FROM ({REVIEW_NORMALIZE}) JOIN ({REVIEW_TAGS}) USING (row_id) WHERE recent GROUP BY day)
SELECT days.*, coalesce(low, []) AS low_texts, coalesce(high, []) AS high_texts
FROM days LEFT JOIN ({_sample_texts_query('day', 'created_ts DESC, row_id')}) USING (day)
"""

_USES = f"""
recent AS MATERIALIZED (SELECT * FROM ({_LABELLED}) WHERE recent),
uses AS (SELECT * EXCLUDE (tokens), unnest(tokens) AS token, generate_subscripts(tokens, 1) AS position FROM recent),
scopes AS (
    SELECT scope, count(*) AS all_reviews, count(DISTINCT product_code) AS all_products
    FROM (SELECT *, unnest(['global', category]) AS scope FROM recent)
    GROUP BY scope HAVING scope = 'global' OR count(*) >= 12),
counts AS (
    SELECT scope, token, count(DISTINCT row_id) FILTER (WHERE scope <> 'global' OR label <> 'neutral') AS reviews,
           count(DISTINCT product_code) AS products, {_POSITIVES} AS pos_uses, {_COMPLAINTS} AS neg_uses
    FROM (SELECT *, unnest(['global', category]) AS scope FROM uses) GROUP BY scope, token),
stopwords AS (
    SELECT counts.* FROM counts JOIN scopes USING (scope)
    WHERE pos_uses + neg_uses >= 6 AND CASE WHEN scope = 'global'
        THEN reviews >= 0.30 * all_reviews AND products >= 0.25 * all_products
             AND neg_uses BETWEEN 0.30 * (pos_uses + neg_uses) AND 0.70 * (pos_uses + neg_uses)
        ELSE reviews >= 0.35 * all_reviews AND products >= 0.30 * all_products
             AND neg_uses BETWEEN 0.28 * (pos_uses + neg_uses) AND 0.72 * (pos_uses + neg_uses) END
    QUALIFY {row_number('reviews DESC, token', 'scope')} <= if(scope = 'global', 120, 80)),
kept AS (SELECT * FROM uses u ANTI JOIN stopwords s ON s.token = u.token AND s.scope IN ('global', u.category)),
sided AS (
    SELECT 'pos' AS side, * FROM kept WHERE label = 'positive' AND token NOT IN {terms('neg')}
    UNION ALL SELECT 'neg', * FROM kept WHERE label = 'complaint' AND token NOT IN {terms('pos')}
    UNION ALL SELECT 'size', * FROM kept
              WHERE label = 'complaint' AND token NOT IN {terms('pos')} AND list_contains(tags, 'size')),
top_terms AS (
    SELECT side, {row_number('count(*) DESC, token', 'side')} AS place, token, count(*) AS uses
    FROM sided GROUP BY side, token QUALIFY place <= if(side = 'size', 10, 5))
"""

NEUTRAL_STOPWORDS = f"WITH {_USES} SELECT * FROM stopwords"

REVIEW_TOP_TERMS = f"WITH {_USES} SELECT * FROM top_terms"

KEYWORD_EVIDENCE = f"""
WITH {_USES},
users AS (
    SELECT DISTINCT side, token, row_id, product_code, rating, created_ts, {normalize_whitespace('text')} AS shown
    FROM sided SEMI JOIN top_terms USING (side, token) WHERE side <> 'size')
SELECT side, token, {row_number('created_ts DESC, row_id', 'side, token')} AS place, row_id, product_code, rating,
       created_ts, if(length(shown) > 140, left(shown, 140) || '…', shown) AS snippet
FROM users QUALIFY place <= 3
"""

KEYWORD_GRAPH = f"""
WITH {_USES},
given AS (
    SELECT row_id, label, token FROM kept GROUP BY row_id, label, token
    QUALIFY {row_number('min(position)', 'row_id')} <= 20),
nodes AS (
    SELECT token, count(*) AS weight, {_POSITIVES} AS positives, {_COMPLAINTS} AS complaints
    FROM given GROUP BY token HAVING count(*) >= 3 ORDER BY weight DESC, token LIMIT 28),
held AS (SELECT * FROM given SEMI JOIN nodes USING (token)),
edges AS (
    SELECT a.token, b.token AS partner, count(*) AS weight
    FROM held a JOIN held b ON a.row_id = b.row_id AND a.token < b.token
    GROUP BY 1, 2 HAVING count(*) >= 2 ORDER BY 3 DESC, 1, 2 LIMIT 80)
SELECT 'node' AS kind, token, '' AS partner, weight, positives, complaints,
       CASE WHEN complaints >= 2 AND complaints > positives THEN 'neg'
            WHEN positives >= 2 AND positives > complaints THEN 'pos' ELSE 'neutral' END AS leaning
FROM nodes UNION ALL SELECT 'edge', token, partner, weight, NULL, NULL, NULL FROM edges
"""

REVIEW_SENTENCE_SCORES = rf"""
WITH pieces AS (
    SELECT row_id, unnest(parts) AS piece, generate_subscripts(parts, 1) AS position
    FROM (SELECT row_id, string_split(regexp_replace({normalize_whitespace('text')}, '([.?!。？！]) ', '\1' || chr(10), 'g'), chr(10))
              AS parts FROM product_reviews)),
sentences AS (
    SELECT row_id, {row_number('position', 'row_id')} AS sentence_no,
           if(length(piece) > 160, {trim_whitespace('left(piece, 160)')} || '…', piece) AS sentence
    FROM pieces WHERE length(piece) >= 15),
counted AS (
    SELECT *, {_count_matching_terms('words', 'pos')} AS p, {_count_matching_terms('words', 'neg')} AS n, {_count_matching_terms('words', 'aspect', '*')} AS a,
           CAST(regexp_matches(sentence, '[0-9]') AS INTEGER) + CAST({holds('sentence', 'detail')} AS INTEGER)
           + CAST(length(sentence) >= 40 AS INTEGER) + CAST(length(sentence) >= 70 AS INTEGER)
           - 3 * {_count_matching_terms('sentence', 'trivial')} AS bonus
    FROM (SELECT *, {_normalize_text('sentence')} AS words FROM sentences))
SELECT row_id, sentence_no, sentence, CAST(2 * p - 2 * n + bonus AS INTEGER) AS pos_score,
       CAST(2 * n - p + a + bonus AS INTEGER) AS neg_score
FROM counted
"""

_QUOTE_ORDER = "score DESC, created_ts DESC, row_id, sentence_no"

PRODUCT_HIGHLIGHTS = f"""
WITH year AS MATERIALIZED (SELECT * FROM ({_LABELLED}) WHERE in_year),
products AS (
    SELECT {row_number('count(*) DESC, product_code')} AS place, product_code,
           arg_min(product_name, row_id) AS product_name, count(*) AS reviews
    FROM year GROUP BY product_code QUALIFY place <= 24),
quotable AS (
    SELECT *, CASE label WHEN 'positive' THEN s.pos_score WHEN 'complaint' THEN s.neg_score END AS score
    FROM year JOIN ({REVIEW_SENTENCE_SCORES}) s USING (row_id) WHERE score >= 2
    QUALIFY {row_number(_QUOTE_ORDER, 'product_code, label, sentence')} = 1),
quotes AS (
    SELECT product_code, (list(sentence ORDER BY {_QUOTE_ORDER}) FILTER (WHERE label = 'positive'))[:2] AS good,
           (list(sentence ORDER BY {_QUOTE_ORDER}) FILTER (WHERE label = 'complaint'))[:2] AS bad
    FROM quotable GROUP BY product_code)
SELECT products.*, coalesce(good, []) AS praise, coalesce(bad, []) AS blame
FROM products LEFT JOIN quotes USING (product_code)
"""

REVIEW_TFIDF = f"""
WITH documents AS MATERIALIZED (
    SELECT row_id, tokens, count(*) OVER () AS n
    FROM ({REVIEW_NORMALIZE}) JOIN ({REVIEW_TOKENS}) USING (row_id) WHERE in_year AND length(text) >= 5),
counted AS (
    SELECT row_id, token, n, count(*) AS tf, count(*) OVER (PARTITION BY token) AS df
    FROM (SELECT row_id, n, unnest(tokens) AS token FROM documents) GROUP BY row_id, token, n),
weighted AS (SELECT *, tf * (ln((1 + n) / (1 + df)) + 1) AS raw FROM counted WHERE df >= 3 AND df <= 0.95 * n)
SELECT row_id, token, tf, df, raw / sqrt(sum(raw * raw) OVER document) AS weight FROM weighted
WINDOW document AS (PARTITION BY row_id ORDER BY token ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
"""

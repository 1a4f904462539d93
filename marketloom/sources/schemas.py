"""DDL schemas for the source tables. The first column of each is a sequence number assigned at ingestion."""

WEB_EVENTS = """
    event_id bigint, event_date date, event_timestamp bigint, event_name string,
    user_pseudo_id string, user_id string,
    event_params array<struct<key: string, value: struct<string_value: string, int_value: bigint>>>,
    collected_traffic_source struct<
        manual_source: string, manual_medium: string, manual_campaign_name: string, manual_term: string>,
    traffic_source struct<source: string, medium: string, name: string>,
    ecommerce struct<purchase_revenue: decimal(18,2), total_item_quantity: bigint, transaction_id: string>,
    items array<struct<
        item_id: string, item_name: string, item_category: string, item_category2: string, item_category3: string,
        quantity: bigint, item_revenue: decimal(18,2)>>
"""

PRODUCT_CATALOG = """
    row_id bigint, code string, name_en string, name_ko string, list_price string,
    product_url string, image_url string
"""

SHEET_ROWS = """
    line_id bigint, folder string, source_file string, source_mtime timestamp, row_no int, cells array<string>
"""

MESSAGE_EDITS = """
    edit_id bigint, is_active string, day date, channel string, send_id string, campaign string, term string,
    message_title string, message_body string, note string
"""

PRODUCT_REVIEWS = """
    row_id bigint, review_id string, source string, product_code string, product_name string, rating int,
    created_at string, text string, option_size string, option_color string, fit_q string,
    tags array<string>, size_direction string, embedding array<float>
"""

STORED_JSON = (
    "body_id bigint, feed string, file_name string, fetched_at timestamp, body string"
)

FORUM_POSTS = """
    post_id bigint, platform string, query_brand string, result_page int, link string,
    community_url string, community_name string, title string, snippet string, post_date string,
    article_title string, article_text string, comments string, article_time timestamp
"""

MALL_OFFERS = """
    offer_id bigint, run_date date, fetched_at timestamp, code string, title string, lprice string,
    mall string, link string, image string
"""

BANNER_SNAPSHOTS = """
    banner_id bigint, snapshot_date date, brand_key string, banner_rank int, title string, href string,
    img_url string, img_status string, img_signature string, plan_start date, plan_end date,
    extract_source string, confidence_score double, is_fallback boolean, is_primary_hero boolean,
    landing_title string, landing_subtitle string, landing_summary string, landing_text_status string
"""

PAGE_NODES = """
    node_id bigint, capture_date date, brand_key string, page_url string, scan string,
    y double, width double, height double, slide_index int, classes array<string>,
    href string, img string, alt string, txt string, img_data binary
"""

SITE_PAGES = (
    "page_id bigint, kind string, url string, fetched_at timestamp, html string"
)

SITE_PROFILES = """
    profile_id bigint, brand_key string, root_class string, slide_class string, clone_class string, index_attr string,
    confidence double, wanted int, fallback_scans array<string>
"""

HOME_CAPTURES = """
    capture_id bigint, capture_date date, brand_key string, page_url string, html string,
    boxes array<struct<ref: string, y: double, width: double, height: double>>
"""

RULE_BOOK = """
    rule_id bigint, rule_set string, label string, term string, and_term string, campaign_term string,
    whole_word boolean
"""

# Derived from the events rather than ingested, and partitioned by day.
SESSIONS = """
    session_key string, user_pseudo_id string, source string, medium string, campaign string, term string,
    events bigint, orders bigint, revenue decimal(18,2), quantity bigint, item_revenue decimal(18,2), day date
"""

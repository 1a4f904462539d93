"""Parse reviews from stored JSON: exported files, the shop's review widget and marketplace responses."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketloom.functions.expressions import case_when, let, literal, aliased_columns
from marketloom.functions.json_values import (
    as_integer,
    as_number,
    as_text,
    elements,
    get_field,
    coalesce_fields,
    filter_objects,
    with_parsed_json,
)
from marketloom.functions.rules import RuleBook
from marketloom.functions.text import (
    first_non_empty,
    is_blank,
    normalize_whitespace,
    trim,
)
from marketloom.operators.combining import join_lookup
from marketloom.operators.ranking import running_total

# Keys that may hold the item list in a marketplace response, and wrapper keys it may be nested under.
LIST_KEYS = ("reviews", "items", "content", "list", "results")
WRAPPER_KEYS = ("data", "result", "payload")

# The shop's marketplace page, used as a fallback for reviews without a product URL.
STORE_URL = "https://market.example/store"

_IS_JSON_LINES = "endswith(file_name, '.jsonl')"
_VARIANT_ARRAY_TYPE = "array<variant>"
_OPTIONS_SCHEMA = "array<struct<name: string, value: string>>"
_WIDGET_REVIEW_SCHEMA = f"""struct<
    id: string, product_code: string, product_name: string, product_url: string, score: variant, created_at: string,
    filtered_message: string, product_options: {_OPTIONS_SCHEMA}, review_options: {_OPTIONS_SCHEMA},
    images: array<struct<url: string>>>"""


def parse_review_files(files: DataFrame) -> DataFrame:
    """Replace each ``body`` with typed ``reviews`` and its total (``listed``) and parsed (``readable``) entry counts.

    An entry is a non-blank JSON line or an element of the file's array; only objects count as reviews. All three
    columns are null for a file that cannot be parsed.
    """
    json_strings = f"if({_IS_JSON_LINES}, filter(split(body, '\\n'), line -> NOT {is_blank('line')}), array(body))"
    document = "documents[0]"
    reviews = get_field(document, "reviews", _VARIANT_ARRAY_TYPE)
    items = get_field(document, "items", _VARIANT_ARRAY_TYPE)
    nested_entries = let(
        reviews,
        lambda arr: f"if(array_size({arr}) > 0, {arr}, coalesce({items}, {arr}))",
    )
    parsers = dict.fromkeys(
        ("source", "product_code", "rating", "created_at", "text"), as_text
    ) | {"rating": _parse_rating}
    field_exprs = [f"{as_text(get_field('entry', 'id'))} AS review_id"]
    field_exprs += (
        f"{parse(get_field('entry', name))} AS {name}"
        for name, parse in parsers.items()
    )
    entries = with_parsed_json(
        files, json_strings, "documents", each_element=True
    ).selectExpr(
        "* EXCEPT (body, documents)",
        f"if({_IS_JSON_LINES}, documents, coalesce({elements(document)}, {nested_entries})) AS entries",
    )
    return entries.selectExpr(
        "* EXCEPT (entries)",
        "array_size(entries) AS listed",
        "array_size(filter(entries, entry -> entry IS NOT NULL)) AS readable",
        f"transform({filter_objects('entries')}, entry -> struct({', '.join(field_exprs)})) AS reviews",
    )


def explode_exported_reviews(parsed_files: DataFrame) -> DataFrame:
    """Explode to one row per review, numbered within its file, even if the file spans rows ordered by ``piece``."""
    if "piece" in parsed_files.columns:
        with_totals = running_total(
            parsed_files, ["body_id"], ["piece"], "array_size(reviews)", "so_far"
        )
    else:
        with_totals = parsed_files.selectExpr("*", "array_size(reviews) AS so_far")
    exploded = with_totals.selectExpr(
        "body_id", "so_far - array_size(reviews) AS before", "posexplode(reviews)"
    )
    return exploded.selectExpr("body_id", "int(before) + pos + 1 AS item_no", "col.*")


def count_skipped(parsed_files: DataFrame) -> DataFrame:
    """Return a single row with counts of skipped files, lines and entries."""
    return parsed_files.agg(
        *aliased_columns(
            files="count(DISTINCT body_id)",
            skipped_files="count_if(listed IS NULL)",
            skipped_lines="coalesce(sum(listed - readable), 0)",
            skipped_entries="coalesce(sum(readable - array_size(reviews)), 0)",
            reviews="coalesce(sum(array_size(reviews)), 0)",
        )
    )


def parse_widget_reviews(stored_json: DataFrame, catalog: DataFrame) -> DataFrame:
    """Flatten widget pages to one row per review, filling missing product names and URLs from the catalog."""

    def get_option(options_field: str, name: str) -> str:
        return trim(
            f"try_element_at(filter(review.{options_field}, option -> {trim('option.name')} = '{name}'), -1).value"
        )

    reviews = f"filter({get_field('page', 'reviews', f'array<{_WIDGET_REVIEW_SCHEMA}>')}, review -> review IS NOT NULL)"
    flattened = (
        with_parsed_json(stored_json.filter("feed = 'widget'"), "body", "page")
        .selectExpr("body_id", f"posexplode({reviews}) AS (position, review)")
        .select(
            "body_id",
            *aliased_columns(
                item_no="position + 1",
                review_id=trim("review.id"),
                product_code=trim("review.product_code"),
                product_name=trim("review.product_name"),
                product_url=trim("review.product_url"),
                rating=f"coalesce({as_integer('review.score')}, 0)",
                created_at=trim("review.created_at"),
                text=trim("review.filtered_message"),
                option_size=first_non_empty(
                    get_option("product_options", "size"),
                    get_option("review_options", "chosen size"),
                ),
                option_color=get_option("product_options", "color"),
                fit_q=get_option("review_options", "fit"),
                height=get_option("review_options", "height"),
                weight=get_option("review_options", "weight"),
                image_url=trim("get(review.images, 0).url"),
            ),
        )
    )
    catalog_lookup = catalog.selectExpr(
        "code", "name_en AS listed_name", "product_url AS listed_url"
    )
    fallbacks = {"product_name": "listed_name", "product_url": "listed_url"}
    return join_lookup(
        flattened.selectExpr("*", "upper(product_code) AS code"),
        catalog_lookup,
        ["code"],
    ).selectExpr(
        *(
            (
                f"{first_non_empty(name, fallbacks[name])} AS {name}"
                if name in fallbacks
                else name
            )
            for name in flattened.columns
        ),
        "CASE WHEN rating <= 2 THEN array('low') WHEN rating >= 4 THEN array('pos') ELSE array() END AS tags",
    )


def extract_market_items(stored_json: DataFrame) -> DataFrame:
    """Explode marketplace responses to one row per ``item`` object, with the path of its list in ``found_at``."""
    return (
        with_parsed_json(stored_json.filter("feed = 'market'"), "body", "response")
        .selectExpr("body_id", f"inline({_find_item_list('response', 'body')})")
        .selectExpr(
            "body_id",
            "array_join(path, '.') AS found_at",
            "posexplode(items) AS (position, item)",
        )
        .selectExpr("body_id", "position + 1 AS item_no", "found_at", "item")
    )


def parse_market_reviews(
    items: DataFrame, rules: RuleBook, store_url: str | None = None
) -> DataFrame:
    """Map marketplace items to the common review schema, reading each field from its first matching path.

    If ``store_url`` is given, also add ``product_url``, with ``store_url`` as the fallback.
    """

    def resolve_field(name: str) -> str:
        return coalesce_fields("item", rules.terms_of("market_path", name))

    def get_text(name: str) -> str:
        return trim(as_text(resolve_field(name)))

    def get_option(position: int, key: str, fallback: str) -> str:
        option_name = get_field(
            f"get({filter_objects(elements('options'))}, {position})", "name"
        )
        from_options = normalize_whitespace(
            as_text(f"coalesce({option_name}, {get_field('options', key)}, {fallback})")
        )
        return f"if(option_size = '' AND option_color = '', {from_options}, option_{key}) AS option_{key}"

    fields = {
        "review_id": get_text("review_id"),
        "product_code": get_text("product_code"),
        "product_name": get_text("product_name"),
        "rating": _parse_rating(resolve_field("rating")),
        "created_at": get_text("created_at"),
        "text": normalize_whitespace(as_text(resolve_field("text"))),
        "option_size": get_text("option_size"),
        "option_color": get_text("option_color"),
        "options": get_field("item", "options"),
    }
    if store_url is not None:
        urls = f"array({get_field('item', 'productUrl')}, {get_field('item', 'product.url')})"
        valid_urls = f"filter({urls}, link -> schema_of_variant(link) = 'STRING' AND string(link) != '')"
        fields["product_url"] = (
            f"coalesce(string(get({valid_urls}, 0)), {literal(store_url)})"
        )
    review = (
        f"struct({', '.join(f'{value} AS {name}' for name, value in fields.items())})"
    )
    is_non_empty = (
        "review -> concat(review.review_id, review.product_name, review.text) != ''"
    )
    return items.selectExpr(
        "body_id", "item_no", f"inline(filter(array({review}), {is_non_empty}))"
    ).selectExpr(
        "* EXCEPT (option_size, option_color, options)",
        get_option(
            0,
            "size",
            fallback="if(schema_of_variant(options) = 'STRING', options, NULL)",
        ),
        get_option(1, "color", fallback="NULL"),
        """CASE WHEN rating >= 4 THEN array('pos') WHEN rating <= 2 AND rating != 0 THEN array('neg', 'low')
            ELSE array() END AS tags""",
    )


def _parse_rating(value: str) -> str:
    return f"coalesce(try_cast({as_number(value)} AS int), 0)"


def _find_item_list(response: str, body: str) -> str:
    """Build an array of at most one ``(path, items)`` struct: the first list containing objects, at any wrapper depth.

    The search keeps an ordered list of candidates. Each step expands all wrappers by one level, so the number of
    steps is bounded by the number of wrapper keys in the body, whether written literally or with Unicode escapes.
    """
    children = ", ".join(
        f"struct(array_append(spot.path, '{key}') AS path, {get_field('spot.wrapper', key)} AS node)"
        for key in WRAPPER_KEYS
    )
    expanded = f"""transform(
        filter(array({children}), content -> content.node IS NOT NULL),
        content -> {_search_candidate('content.path', 'content.node')})"""
    step = f"flatten(transform(spots, spot -> if(spot.wrapper IS NULL, array(spot), {expanded})))"
    wrapper_key_pattern = rf'"(?:{"|".join(WRAPPER_KEYS)})"|\\u00[67]'
    return f"""aggregate(
        array_repeat(0, regexp_count({body}, {literal(wrapper_key_pattern)})),
        array({_search_candidate('cast(array() AS array<string>)', response)}),
        (spots, _step) -> if(exists(spots, spot -> spot.wrapper IS NOT NULL), {step}, spots),
        spots -> slice(filter(spots, spot -> array_size(spot.items) > 0), 1, 1))"""


def _search_candidate(path: str, node: str) -> str:
    """Build a candidate struct with ``items`` if ``node`` is or contains a list, or else a ``wrapper`` to expand."""
    arrays_by_path = {path: elements(node)} | {
        f"array_append({path}, '{key}')": get_field(node, key, _VARIANT_ARRAY_TYPE)
        for key in LIST_KEYS
    }
    branches = (
        (
            f"{values} IS NOT NULL",
            f"struct({array_path} AS path, {filter_objects(values)} AS items, NULL AS wrapper)",
        )
        for array_path, values in arrays_by_path.items()
    )
    return case_when(
        branches, otherwise=f"struct({path} AS path, NULL AS items, {node} AS wrapper)"
    )

"""Fixed schemas of the catalogue's inputs and documents.

Raw feeds are read with these schemas instead of inferring them, so a
delivery with a changed shape cannot silently change the raw tables.
"""

from pyspark.sql.types import StructType

FEED_CARDS_DDL = (
    "id string, "
    "all_parts array<struct<component:string,id:string,name:string,type_line:string>>, "
    "arena_id bigint, artist string, artist_ids array<string>, border_color string, "
    "card_faces array<struct<name:string,mana_cost:string,type_line:string,oracle_text:string,"
    "colors:array<string>,image_uris:struct<small:string,large:string>>>, "
    "cmc double, collector_number string, color_identity array<string>, colors array<string>, "
    "digital boolean, edhrec_rank bigint, foil boolean, frame_effects array<string>, "
    "flavor_text string, frame string, games array<string>, "
    "image_uris struct<small:string,normal:string,large:string,png:string,art_crop:string,"
    "border_crop:string>, "
    "lang string, layout string, "
    "legalities struct<standard:string,pioneer:string,modern:string,legacy:string,"
    "vintage:string,commander:string,pauper:string>, "
    "mana_cost string, multiverse_ids array<bigint>, name string, nonfoil boolean, "
    "oracle_id string, oracle_text string, power string, printed_name string, "
    "prints_search_uri string, promo boolean, promo_types array<string>, rarity string, "
    "released_at string, reprint boolean, rulings_uri string, set string, set_name string, "
    "set_type string, set_uri string, tcgplayer_id bigint, toughness string, type_line string, "
    "uri string, web_uri string, fetched_at timestamp"
)

FEED_SETS_DDL = (
    "id string, arena_code string, block string, block_code string, card_count bigint, "
    "code string, digital boolean, foil_only boolean, icon_svg_uri string, online_code string, "
    "name string, object string, parent_set_code string, released_at string, "
    "search_uri string, set_type string, tcgplayer_id bigint, uri string, web_uri string, "
    "fetched_at timestamp"
)

SNAPSHOT_FILES_DDL = "path string, body string, modified_at timestamp"

SCRAPED_PAGES_DDL = (
    "page_id bigint, url string, fetched_at timestamp, http_status int, html string")

API_RESPONSES_DDL = (
    "response_id bigint, endpoint string, request_uri string, status int, "
    "fetched_at timestamp, body string")

PINNED_FIELDS_DDL = (
    "feed string, field_path string, data_type string, recorded_at timestamp")

# Fields of one card inside a published set document, in document order.
DOCUMENT_CARD_FIELDS = ["id", "set_code", "collector_number", "name", "source_id"]
# Top-level fields of a published set document, before its ``cards`` array.
DOCUMENT_SET_FIELDS = ["id", "code", "name", "source_id"]

# Every snapshot field is read as text.  JSON parsing keeps partial results
# (Spark's default), so a document whose ``cards`` is not an array of
# objects still yields its parent fields, with NULL ``cards``.
SNAPSHOT_PARENT_DDL = "id string, code string, name string, source_id string"
SNAPSHOT_CARD_ARRAY_DDL = (
    "array<struct<id:string,set_code:string,collector_number:string,name:string,"
    "source_id:string>>")
SNAPSHOT_DOCUMENT_DDL = f"{SNAPSHOT_PARENT_DDL}, cards {SNAPSHOT_CARD_ARRAY_DDL}"

TABLE_SCHEMAS = {
    "feed_cards": FEED_CARDS_DDL,
    "feed_sets": FEED_SETS_DDL,
    "snapshot_files": SNAPSHOT_FILES_DDL,
    "scraped_pages": SCRAPED_PAGES_DDL,
    "api_responses": API_RESPONSES_DDL,
    "pinned_fields": PINNED_FIELDS_DDL,
}


def struct_of(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)

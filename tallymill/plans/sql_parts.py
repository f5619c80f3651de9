"""DuckDB SQL fragments shared across queries."""

TRADE_TYPE = "CASE WHEN is_buyer_maker THEN 'buyer' ELSE 'seller' END"

TRADES = "(SELECT DISTINCT *, make_timestamp(timestamp) AS time FROM trade_ticks)"

PRICED_TRADES = f"(SELECT * FROM {TRADES} WHERE price > 0)"

OHLC_AGGS = """
    max(price) AS high, min(price) AS low,
    first(price ORDER BY timestamp, trade_id) AS open, last(price ORDER BY timestamp, trade_id) AS close"""

CANDLE_AGGS = f"{OHLC_AGGS}, count(price) AS num_trades, coalesce(sum(price * quantity), 0) AS volume"

SIDE_BAR_AGGS = """
    coalesce(sum(price * quantity), 0) / nullif(sum(quantity), 0) AS price,
    coalesce(sum(quantity), 0) AS quantity,
    coalesce(sum(price * quantity), 0) AS quote_qty,
    count(*) AS num_trades"""

SIDE_QUANTITY_AGGS = """
    coalesce(sum(quantity) FILTER (is_buyer_maker), 0) AS buyer_quantity,
    coalesce(sum(quantity) FILTER (is_buyer_maker IS NOT TRUE), 0) AS seller_quantity"""

LATEST_UPDATES = """(
    SELECT * FROM tick_updates
    QUALIFY row_number() OVER (PARTITION BY pair, trade_id ORDER BY received_at DESC, update_id DESC) = 1)"""

PACKED_RECORDS = """(
    SELECT file_name, generate_subscripts(records, 1) - 1 AS pos, ('0x' || unnest(records))::BIGINT AS value
    FROM (SELECT file_name, regexp_extract_all(hex(content), '.{8}') AS records
          FROM packed_files WHERE octet_length(content) % 4 = 0))"""

INTEGER_TOTAL_AGGS = "sum(value)::DECIMAL(38, 0) AS total_sum, min(value) AS min_value, max(value) AS max_value"

ARTICLE_TEXT = "split_part(line, chr(9), 3)"

IS_LATIN = "regexp_full_match(word, '[A-Za-z]+')"

# DuckDB supports Unicode categories but not case properties, so list the extra word characters those cover.
CAPITAL_PATTERN = r"[\p{Lu}Ⅰ-Ⅿ]"
NON_CAPITAL_PATTERN = r"[\p{Ll}\p{Lt}ªºʰ-ʸⅰ-ⅿ]"

ABBREVIATION_KIND = r"""
    CASE WHEN regexp_full_match(word, '[\pL\pM]{1,2}\.') THEN 'short'
         WHEN regexp_full_match(word, '\pL\.\pL\.') THEN 'dotted' END"""


def bars_sql(
    ticks: str, interval: str, aggregations: str = CANDLE_AGGS, group_by: str = "pair"
) -> str:
    """Build a subquery that computes ``aggregations`` per group and epoch-aligned time bucket."""
    bucket_start = f"time_bucket(INTERVAL '{interval}', make_timestamp(timestamp), TIMESTAMP '1970-01-01')"
    return f"""(
        SELECT * RENAME (start AS timestamp)
        FROM (SELECT {group_by}, {bucket_start} AS start, {aggregations} FROM {ticks} GROUP BY ALL))"""


def words(
    table: str = "corpus_lines", key_col: str = "line_id", text: str = ARTICLE_TEXT
) -> str:
    """Build a subquery that tokenizes ``text`` into one row per word, with its position and adjacent words."""
    return rf"""(
        SELECT {key_col}, pos, lag(word) OVER document AS prev, word, lead(word) OVER document AS next
        FROM (SELECT {key_col}, (generate_subscripts(pieces, 1) - 1)::INT AS pos,
                     regexp_extract(unnest(pieces), '[\pL\pN\pM._-]+') AS word
              FROM (SELECT {key_col}, regexp_split_to_array({text}, '[ \t-\r]+') AS pieces FROM {table}))
        WHERE word <> ''
        WINDOW document AS (PARTITION BY {key_col} ORDER BY pos))"""


def word_lists_sql(capital_pattern: str = CAPITAL_PATTERN) -> str:
    """Build a subquery that lists capitalized words and stable abbreviations."""
    is_all_caps = f"(regexp_matches(word, '{CAPITAL_PATTERN}') AND NOT regexp_matches(word, '{NON_CAPITAL_PATTERN}'))"
    return f"""(
        SELECT kind, lower(word) AS word_lower, count(*) AS total_count,
               count(*) FILTER (CASE kind
                   WHEN 'capitalized' THEN regexp_matches(word, '^{capital_pattern}')
                   WHEN 'short' THEN NOT {is_all_caps} AND regexp_matches(prev, '^{CAPITAL_PATTERN}') IS NOT TRUE
                   ELSE NOT {is_all_caps} END) AS hits
        FROM (SELECT *, unnest(['capitalized', {ABBREVIATION_KIND}]) AS kind FROM {words()})
        WHERE kind IS NOT NULL
        GROUP BY ALL
        HAVING 2 * hits > total_count AND (kind <> 'capitalized' OR total_count > 10))"""

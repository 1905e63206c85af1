"""Schemas for all input tables. Columns are resolved by name; extra columns are ignored."""

PRICE_FIELDS = ("adj_close", "close_px", "high_px", "low_px", "open_px", "volume")

_PRICE_STRUCT_FIELDS = ", ".join(
    ["yahoo: string", *[f"{field}: double" for field in PRICE_FIELDS]]
)

SCHEMAS = {
    "universe": "bloomberg_ticker string",
    "ticker_map": "map_order bigint, ticker string, bloomberg_ticker string, yahoo string",
    "prices_raw": "yahoo string, trade_date date, adj_close double, fetched_at timestamp",
    "prices_wide": (
        "batch_id bigint, symbols string, fetched_at timestamp, trade_date date, "
        f"cells array<struct<{_PRICE_STRUCT_FIELDS}>>, error_text string"
    ),
    "targets": "ticker string, friday_date int, data_type string, target double",
    "target_files": "file_id bigint, received_at timestamp, csv_text string",
    "candidate_scores": "model_name string, ticker string, friday_date int, raw_score double",
    "trend_search_list": "ticker string, search_word string, trend_topics string",
    "search_denylist": "search_word string",
    "trends_raw": "trend_topics string, week_start date, trend int, fetched_at timestamp",
    "trend_responses": (
        "response_id bigint, trend_topics string, fetched_at timestamp, "
        "points array<struct<week_start: date, trend: int>>, error_text string"
    ),
    "trend_cache": "run_date date, ticker string, trend_topics string, week_start date, trend int",
}

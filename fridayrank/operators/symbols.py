"""Map between a listing's short ticker, canonical ticker and vendor symbol.

Every lookup uses the key's last map row, even if its value is null, and matches strings
exactly. The map grows with the number of listings, so no lookup has a broadcast hint.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    inline,
    lit,
    max_by,
    sort_array,
    struct,
    when,
)

from fridayrank.operators.components import (
    connected_components,
    map_nodes_to_components,
)
from fridayrank.operators.joins import join_skewed, materialize_lookup
from fridayrank.operators.ranking import with_position
from fridayrank.settings import SYMBOLS_PER_REQUEST
from fridayrank.storage.scratch import materialize

# The key and value columns of each lookup.
LOOKUPS = {
    "to_vendor": ("bloomberg_ticker", "yahoo"),
    "from_vendor": ("yahoo", "bloomberg_ticker"),
    "from_short": ("ticker", "bloomberg_ticker"),
}


def build_lookup(ticker_map: DataFrame, name: str) -> DataFrame:
    """Build the named lookup with one row per key, taking the value from the key's last map row."""
    key, value = LOOKUPS[name]
    keyed = ticker_map.where(col(key).isNotNull())
    return keyed.groupBy(key).agg(max_by(value, "map_order").alias(value))


def map_universe_to_vendor(universe: DataFrame, ticker_map: DataFrame) -> DataFrame:
    """Map each distinct eligible ``bloomberg_ticker`` to its vendor symbol; drop unmapped ones."""
    symbols = build_lookup(ticker_map, "to_vendor").where(col("yahoo").isNotNull())
    return symbols.join(universe.distinct(), "bloomberg_ticker", "left_semi")


def map_vendor_to_canonical(prices: DataFrame, ticker_map: DataFrame) -> DataFrame:
    """Add the ``bloomberg_ticker`` of each row's vendor symbol, or null if it is unmapped."""
    return prices.join(build_lookup(ticker_map, "from_vendor"), "yahoo", "left")


def build_short_ticker_lookup(ticker_map: DataFrame) -> DataFrame:
    """Materialize the lookup from short ``ticker`` to ``bloomberg_ticker`` for downstream joins.

    Spark then knows its size, so it can either broadcast it or split a skewed partition.
    """
    return materialize_lookup(build_lookup(ticker_map, "from_short"))


def map_trend_ticker(
    trends: DataFrame, ticker_lookup: DataFrame, *, strict: bool = True
) -> DataFrame:
    """Add each row's ``bloomberg_ticker`` using a lookup from ``build_short_ticker_lookup``.

    An unknown short ticker raises ``LookupError``, or its rows are dropped if ``strict`` is false.
    """
    if strict and (unknown := unknown_tickers(trends, ticker_lookup).first()):
        raise LookupError(
            f"The symbol map has no row for the ticker {unknown.ticker!r}"
        )
    return trends.join(ticker_lookup, "ticker")


def unknown_tickers(trends: DataFrame, ticker_lookup: DataFrame) -> DataFrame:
    """Return the distinct short tickers missing from a ``build_short_ticker_lookup`` result."""
    return trends.select("ticker").distinct().join(ticker_lookup, "ticker", "left_anti")


def batch_symbols(
    symbols: DataFrame, batch_size: int = SYMBOLS_PER_REQUEST, by: Sequence[str] = ()
) -> DataFrame:
    """Batch each group's sorted, distinct vendor symbols into ``batch_no`` and ``symbols``."""
    numbered = with_position(symbols.select(*by, "yahoo").distinct(), ["yahoo"], by)
    batch_no = floor((col("position") - 1) / batch_size).alias("batch_no")
    return numbered.groupBy(*by, batch_no).agg(
        sort_array(collect_list("yahoo")).alias("symbols")
    )


def find_lookup_conflicts(ticker_map: DataFrame) -> DataFrame:
    """Find lookup keys with conflicting values, including null. ``winner`` is the value used."""
    entries = [
        struct(
            lit(name).alias("lookup_name"),
            col(key).alias("lookup_key"),
            col(value).alias("value"),
        )
        for name, (key, value) in LOOKUPS.items()
    ]
    value_stats = (
        ticker_map.select("map_order", inline(array(*entries)))
        .where(col("lookup_key").isNotNull())
        .groupBy("lookup_name", "lookup_key", "value")
        .agg(count("*").alias("n_rows"), F.max("map_order").alias("map_order"))
    )
    key_stats = value_stats.groupBy("lookup_name", "lookup_key").agg(
        F.sum("n_rows").alias("n_rows"),
        count("*").alias("n_values"),
        max_by("value", "map_order").alias("winner"),
    )
    return key_stats.where(col("n_values") > 1)


def resolve_identity_groups(ticker_map: DataFrame) -> DataFrame:
    """Group the map rows that are transitively linked by a canonical ticker or a vendor symbol.

    Each identifier uses its first map row as its node ID, so each row is a single edge between
    two nodes. This avoids a self-join of the rows that share an identifier.
    """
    edges = ticker_map
    for key_col, node_col in (("bloomberg_ticker", "a"), ("yahoo", "b")):
        node_ids = ticker_map.groupBy(key_col).agg(F.min("map_order").alias(node_col))
        edges = join_skewed(edges, node_ids, key_col, "left")
    components = connected_components(edges.select("a", "b"))
    nodes = edges.select(
        "map_order",
        "bloomberg_ticker",
        coalesce("a", "b", "map_order").alias("identity"),
    )
    members = materialize(map_nodes_to_components(nodes, "identity", components))
    non_null_ticker_order = when(col("bloomberg_ticker").isNotNull(), col("map_order"))
    groups = members.groupBy("identity").agg(
        F.min("map_order").alias("group_id"),
        count("*").alias("group_rows"),
        max_by("bloomberg_ticker", non_null_ticker_order).alias("current_ticker"),
    )
    return join_skewed(members, groups, "identity", "left").select(
        "map_order", "group_id", "group_rows", "current_ticker"
    )

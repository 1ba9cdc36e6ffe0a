"""Group stocks that are repeatedly co-mentioned in the news.

Two stocks are linked when they share at least two stories. Generating every pair of stocks per
story would find the links, but is quadratic for a market wrap that tags the whole exchange.
Stories are therefore split by width (number of stocks). The result is exact for any threshold:

* Narrow stories mention few stocks, so each one produces a bounded number of pairs per stock.
* Wide stories are never expanded into pairs. Stocks that appear in exactly the same wide stories
  form a cohort and are processed together. Stocks get consecutive ids, each story's stocks are
  stored as a bitmap of 64-bit words, and a cohort's links are the bits set in at least two of
  its stories.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_get,
    bit_or,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    inline,
    isnotnull,
    length,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from marketspark.functions.prices import null_to_zero
from marketspark.operators.components import connected_components
from marketspark.operators.news import explode_tagged_symbols
from marketspark.operators.numbering import add_running_counts
from marketspark.operators.skew import lookup_join, salted_join
from marketspark.session import checkpoint_to_shared_dir

NARROW_STORY_STOCKS = 64
# The self-join of a wide story is split into square tiles of about this many stocks per side.
SQUARE_STOCKS = 4096


def find_comention_groups(
    articles: DataFrame, stocks: DataFrame, narrow_width: int = NARROW_STORY_STOCKS
) -> DataFrame:
    """Return every stock with its link count and the size and smallest symbol of its group."""
    stocks, _ = add_running_counts(
        stocks.select("symbol"), ["symbol"], {"stock": lit(True)}
    )
    mentions = checkpoint_to_shared_dir(_extract_story_mentions(articles, stocks))
    narrow_pairs = _count_narrow_story_pairs(
        mentions.filter(col("width") <= narrow_width)
    )
    wide_mentions = mentions.filter(col("width") > narrow_width)
    if wide_mentions.isEmpty():
        links = _pairs_to_links(narrow_pairs.filter(col("narrow_stories") >= 2))
    else:
        links = _build_links_with_wide_stories(narrow_pairs, wide_mentions)
    links = checkpoint_to_shared_dir(links)

    link_counts = links.groupBy(col("a").alias("stock")).agg(
        F.sum("links").alias("links")
    )
    components = connected_components(links.select("a", "b")).toDF("stock", "component")
    members = checkpoint_to_shared_dir(
        stocks.join(components, "stock", "left")
        .join(link_counts, "stock", "left")
        .select(
            "symbol",
            coalesce("component", "stock").alias("component"),
            null_to_zero("links").alias("link_count"),
        )
    )
    groups = members.groupBy("component").agg(
        F.min("symbol").alias("group_symbol"), count("*").alias("group_size")
    )
    return salted_join(members, groups, "component", "symbol").select(
        "symbol", "group_symbol", "group_size", "link_count"
    )


def _extract_story_mentions(articles: DataFrame, stocks: DataFrame) -> DataFrame:
    """Return the distinct (url, stock) pairs of multi-stock stories, with the story's `width`."""
    tags = (
        explode_tagged_symbols(articles.filter(isnotnull("url")))
        .select("url", "symbol")
        .distinct()
    )
    mentions = checkpoint_to_shared_dir(
        lookup_join(tags, stocks, "symbol", "url").select("url", "stock")
    )
    widths = mentions.groupBy("url").agg(count("stock").alias("width"))
    return salted_join(mentions, widths.filter(col("width") > 1), "url", "stock")


def _count_narrow_story_pairs(mentions: DataFrame) -> DataFrame:
    """Count the narrow stories shared by each co-mentioned pair of stocks a < b."""
    later_stocks = F.slice("stocks", col("index") + 2, size("stocks"))
    return (
        mentions.groupBy("url")
        .agg(sort_array(collect_list("stock")).alias("stocks"))
        .select("stocks", posexplode("stocks").alias("index", "a"))
        .select("a", explode(later_stocks).alias("b"))
        .groupBy("a", "b")
        .agg(count("*").alias("narrow_stories"))
    )


def _pairs_to_links(pairs: DataFrame) -> DataFrame:
    """Expand pairs into edges (a, b, links) in both directions; `links` adds to a's link count."""
    edges = array(struct("a", "b"), struct(col("b").alias("a"), col("a").alias("b")))
    return pairs.select(inline(edges), lit(1).alias("links"))


def _build_links_with_wide_stories(
    narrow_pairs: DataFrame, wide_mentions: DataFrame
) -> DataFrame:
    """Build all links in the `_pairs_to_links` schema. One row may represent many links."""
    cohorts = checkpoint_to_shared_dir(_assign_cohorts(wide_mentions))
    bitmaps = wide_mentions.groupBy("url", _bitmap_word_index("stock")).agg(
        bit_or(_bitmap_bit_mask("stock")).alias("bits")
    )
    widest_bitmaps = bitmaps.toDF("widest", "word", "in_widest")

    # A cohort's widest story cannot create a link on its own. It is joined only on the words that
    # the cohort's other stories cover, so the cost of the widest story overall stays linear.
    also_in_widest = col("once").bitwiseAND(null_to_zero("in_widest"))
    comentions = checkpoint_to_shared_dir(
        _find_comentions_outside_widest(wide_mentions, cohorts, bitmaps)
        .join(widest_bitmaps, ["widest", "word"], "left")
        .select(
            "cohort",
            "word",
            "once",
            also_in_widest.bitwiseOR(col("twice")).alias("twice"),
        )
    )

    def contains_b(bitmap_column: str) -> Column:
        return null_to_zero(bitmap_column).bitwiseAND(_bitmap_bit_mask("b")) != 0

    has_two_stories = (
        (col("narrow_stories") >= 2) | contains_b("once") | contains_b("in_widest")
    )
    narrow_dependent_pairs = (
        narrow_pairs.select("*", _bitmap_word_index("b"))
        .join(cohorts.withColumnRenamed("stock", "a"), "a", "left")
        .join(comentions, ["cohort", "word"], "left")
        .join(widest_bitmaps, ["widest", "word"], "left")
        .filter(has_two_stories & ~contains_b("twice"))
    )
    return _pairs_to_links(narrow_dependent_pairs).union(
        _build_cohort_links(cohorts, comentions)
    )


def _bitmap_word_index(stock: str) -> Column:
    return shiftright(stock, 6).alias("word")


def _bitmap_bit_mask(stock: str) -> Column:
    return expr(f"shiftleft(1L, int({stock} & 63))")


def _assign_cohorts(wide_mentions: DataFrame) -> DataFrame:
    """Return each stock's `cohort` (its lowest member id) and the url of its `widest` story.

    Story sets are compared by a 128-bit digest, which avoids collecting each stock's stories.
    """
    digest_columns = ["high_digest", "low_digest"]
    digests = wide_mentions.groupBy("stock").agg(
        *(bit_xor(xxhash64(lit(name), "url")).alias(name) for name in digest_columns),
        F.max(struct("width", "url"))["url"].alias("widest"),
    )
    cohort_ids = digests.groupBy(*digest_columns).agg(F.min("stock").alias("cohort"))
    return digests.join(cohort_ids, digest_columns).select("stock", "cohort", "widest")


def _find_comentions_outside_widest(
    wide_mentions: DataFrame, cohorts: DataFrame, bitmaps: DataFrame
) -> DataFrame:
    """Build bitmaps of the stocks mentioned at least `once` and `twice`, per cohort and word.

    The cohort's widest story is excluded. Any two story ids differ in at least one bit, so a stock
    is mentioned twice if, for some bit position, it appears both in a story with a 0 there and in
    one with a 1. This needs only bitwise OR aggregates, which can be merged in any order.
    """
    tiles_per_side = ceil(col("width") / SQUARE_STOCKS).alias("squares")
    urls = wide_mentions.select("url", tiles_per_side).distinct()
    story_ids, totals = add_running_counts(urls, ["url"], {"story": lit(True)})
    words = bitmaps.join(story_ids, "url")
    words = words.withColumn("lane", floor(col("word") * 64 / SQUARE_STOCKS))
    cohort_stories = wide_mentions.join(
        cohorts.filter(col("stock") == col("cohort")), "stock"
    )
    cohort_tiles = (
        cohort_stories.filter(col("url") != col("widest"))
        .join(words.select("url", "story", "squares", "lane").distinct(), "url")
        .withColumn("row", pmod(F.hash("cohort"), "squares"))
    )
    tile_row = explode(sequence(lit(0), col("squares") - 1)).alias("row")
    replicated_words = words.select("story", "lane", "word", "bits", tile_row)

    def merge_bitmaps_where(bit: int, value: int) -> Column:
        bit_matches = bit_get("story", lit(bit)) == value
        return bit_or(when(bit_matches, col("bits")).otherwise(0))

    bit_positions = range(totals["story"].bit_length())
    overlaps = [
        merge_bitmaps_where(bit, 0).bitwiseAND(merge_bitmaps_where(bit, 1))
        for bit in bit_positions
    ]
    mentioned_twice = reduce(lambda acc, x: acc.bitwiseOR(x), overlaps)
    # Each row joins to up to 64 words, so repartition by tile explicitly, regardless of input size.
    num_partitions = wide_mentions.sparkSession.sparkContext.defaultParallelism
    tile_key = ["story", "lane", "row"]
    return (
        cohort_tiles.repartition(num_partitions, *tile_key)
        .join(replicated_words, tile_key)
        .groupBy("cohort", "word", "widest")
        .agg(bit_or("bits").alias("once"), mentioned_twice.alias("twice"))
    )


def _build_cohort_links(cohorts: DataFrame, comentions: DataFrame) -> DataFrame:
    """Link each cohort's stocks to those co-mentioned at least twice, using a sparse edge set.

    To preserve connectivity, edges run from each stock to its cohort, from the cohort to the
    highest linked stock of each word, and from that stock to the word's other linked stocks.
    """
    word_offset = col("word") * 64
    highest_stock = word_offset + (length(F.bin("twice")) - 1)
    linked_words = comentions.filter(col("twice") != 0).withColumn(
        "highest", highest_stock
    )
    link_counts = linked_words.groupBy("cohort").agg(
        (F.sum(bit_count("twice")) - 1).alias("links")
    )
    intra_word_edges = (
        linked_words.groupBy("word", "highest")
        .agg(bit_or("twice").alias("bits"))
        .withColumn("place", explode(sequence(lit(0), lit(63))))
        .filter(bit_get("bits", col("place")) == 1)
    )
    return (
        cohorts.join(link_counts, "cohort")
        .select("stock", "cohort", "links")
        .union(linked_words.select("cohort", "highest", lit(0)))
        .union(intra_word_edges.select("highest", word_offset + col("place"), lit(0)))
    )

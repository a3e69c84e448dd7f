"""Social media analytics: the latest posts for each fund, and daily spikes in security mentions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundflow.analytics.composition import get_top_holdings
from fundflow.analytics.movers import get_top_movers
from fundflow.functions.numbers import sum_or_zero
from fundflow.operators.joins import broadcast_if_small, join_summary
from fundflow.operators.merge import union_all
from fundflow.operators.ordering import top_n
from fundflow.schemas import AMOUNT_TOTAL, POSITION_KEY
from fundflow.session import materialize
from fundflow.sources.tables import collect_load_dates

# Matches a cashtag such as $ABC, $ABC.U or $ABC/WS, with no letter or digit on either side.
_CASHTAG = r"(?<![A-Za-z0-9$])\$([A-Za-z0-9]++(?:[./][A-Za-z0-9]++)*+\.?)"

_SECONDS_PER_DAY = 86_400


def extract_mentions(posts: DataFrame, stocks: DataFrame) -> DataFrame:
    """Return one row per post and mentioned security, with ``stock_id`` and all post columns except ``text``.

    A cashtag must match a symbol exactly, so ``$ABC.Z`` does not match ``ABC``. A trailing dot is
    treated as punctuation unless it is part of a symbol. Rows and cashtags are deduplicated.
    """
    tags = F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(_CASHTAG), 1)))
    symbol_variants = stocks.selectExpr(
        "stack(2, symbol, 0, symbol || '.', 1) AS (tag, choice)", "id"
    )
    tag_lookup = symbol_variants.groupBy("tag").agg(
        F.min_by("id", "choice").alias("stock_id")
    )
    return (
        join_summary(posts.withColumn("tag", tags).drop("text"), tag_lookup, ["tag"])
        .drop("tag")
        .distinct()
    )


def find_trending_securities(
    posts: DataFrame,
    stocks: DataFrame,
    holdings: DataFrame,
    min_authors: int = 5,
    factor: int = 3,
    n_days: int = 7,
) -> DataFrame:
    """Find the UTC days on which a security reaches ``min_authors`` authors and ``factor`` times its baseline posts.

    The baseline, ``usual_posts``, is the mean over the preceding ``n_days``. It includes days without posts, but not
    days before the dataset's first post. Each row has the fund count and market value as of that day's latest load.
    """
    first_day = posts.agg(F.min(_utc_day())).first()[0] or 0
    daily_counts = (
        extract_mentions(posts, stocks)
        .groupBy("stock_id", _utc_day().alias("day"))
        .agg(
            F.count("*").alias("n_posts"),
            F.count_distinct("author_id").alias("n_authors"),
        )
    )
    lookback_window = (
        Window.partitionBy("stock_id").orderBy("day").rangeBetween(-n_days, -1)
    )
    with_baseline = daily_counts.withColumns(
        {
            "posts_before": F.zeroifnull(F.sum("n_posts").over(lookback_window)),
            "days_before": F.least(F.col("day") - first_day, F.lit(n_days)),
            "dt": F.date_from_unix_date("day"),
        }
    )
    is_spike = f"days_before > 0 AND n_authors >= {min_authors} AND n_posts * days_before >= {factor} * posts_before"
    loads_to_date = F.filter(
        F.lit(collect_load_dates(holdings)).cast("array<date>"),
        lambda day: day <= F.col("dt"),
    )
    spikes = materialize(
        with_baseline.filter(is_spike).withColumn(
            "holdings_dt", F.array_max(loads_to_date)
        )
    )
    ownership = (
        holdings.filter(
            F.col("dt").isin(collect_load_dates(spikes.selectExpr("holdings_dt AS dt")))
        )
        .groupBy("stock_id", F.col("dt").alias("holdings_dt"))
        .agg(
            F.count_distinct("etf_id").alias("n_funds"),
            sum_or_zero("market_value").alias("market_value"),
        )
    )
    with_symbols = spikes.join(
        stocks.selectExpr("id AS stock_id", "symbol"), "stock_id"
    )
    return with_symbols.join(ownership, ["stock_id", "holdings_dt"], "left").selectExpr(
        "stock_id",
        "dt",
        "symbol",
        "n_posts",
        "n_authors",
        "posts_before / days_before AS usual_posts",
        "holdings_dt",
        "zeroifnull(n_funds) AS n_funds",
        f"CAST(zeroifnull(market_value) AS {AMOUNT_TOTAL.simpleString()}) AS market_value",
    )


def build_social_feed(
    holdings: DataFrame, stocks: DataFrame, posts: DataFrame, posts_per_stock: int = 3
) -> DataFrame:
    """Return the latest posts about each fund's top holdings and top movers.

    Posts are selected per security before the join to funds, which limits fan-out for securities that are
    both widely held and frequently mentioned. ``n_posts`` counts all posts about the security.
    """
    position_cols = [*POSITION_KEY, "etf", "stock"]
    highlights = union_all(
        [
            get_top_holdings(holdings, stocks).selectExpr(
                *position_cols, "'holding' AS shown_as"
            ),
            get_top_movers(holdings, stocks).selectExpr(
                *position_cols, "'mover' AS shown_as"
            ),
        ]
    )
    top_positions = highlights.groupBy(*position_cols).agg(
        F.expr("any(shown_as = 'holding') AS is_top_holding"),
        F.expr("any(shown_as = 'mover') AS is_top_mover"),
    )
    mentions = materialize(
        extract_mentions(posts.select("post_id", "posted_at", "text"), stocks)
    )
    latest_mentions = top_n(
        mentions,
        ["stock_id"],
        [F.desc("posted_at"), F.desc("post_id")],
        posts_per_stock,
    )
    with_counts = latest_mentions.join(
        mentions.groupBy("stock_id").agg(F.count("*").alias("n_posts")), "stock_id"
    )
    feed = (
        posts.select("post_id", "text")
        .join(broadcast_if_small(with_counts), "post_id")
        .distinct()
    )
    return join_summary(top_positions, feed, ["stock_id"]).select(
        *top_positions.columns, "n_posts", "place", "post_id", "posted_at", "text"
    )


def _utc_day() -> Column:
    return F.floor(F.unix_seconds("posted_at") / _SECONDS_PER_DAY).cast("int")

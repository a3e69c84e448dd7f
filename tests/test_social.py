"""Test joining social posts to a fund's top holdings and movers. All posts are synthetic."""

from datetime import timedelta

from fundflow import schemas
from fundflow.analytics.social import (
    extract_mentions,
    build_social_feed,
    find_trending_securities,
)
from tests.support import NOON, day, make_df, holdings, collect_sorted_rows, stocks


def create_posts_df(spark, *texts):
    rows = [(i, NOON + timedelta(hours=i), text) for i, text in enumerate(texts)]
    return make_df(spark, "post_id long, posted_at timestamp, text string", rows)


def test_extracts_cashtag_mentions(spark):
    stocks_df = stocks(spark, dict(enumerate(["AB", "AB.U", "C/W", "D.", "D"])))
    texts = [
        "$AB.U, then $AB.U. And ($C/W).",
        "US$AB or $5 or $ab or $ABc or $AB.Z or $$AB",
        None,
        "$AB/$D.",
        "$D",
    ]
    mentions_df = extract_mentions(create_posts_df(spark, *texts), stocks_df)
    assert collect_sorted_rows(mentions_df, "post_id", "stock_id") == [
        (0, 1),
        (0, 2),
        (3, 0),
        (3, 3),
        (4, 4),
    ]


def test_trending_requires_min_authors_and_three_times_baseline_post_count(spark):
    authors_by_day = {
        1: [1, 2],
        3: [1, 2, None],
        4: [1, 2, 3, 4],
        12: [1, 2],
        30: [1, 1, None],
    }
    posts = [
        (NOON + timedelta(days=day_number - 1), author, "$A $A")
        for day_number, authors in authors_by_day.items()
        for author in authors
    ]
    duplicated_posts_df = make_df(
        spark,
        schemas.POSTS,
        [(post_id, *post) for post_id, post in enumerate(posts)] * 2,
    )
    history_df = holdings(
        spark,
        [(7, 1, 4, 1, 1, 9), (7, 1, 11, 1, 1, -5), (8, 1, 11), (9, 1, 13, 1, 1, 9)],
    )
    assert collect_sorted_rows(
        find_trending_securities(
            duplicated_posts_df, stocks(spark, {1: "A"}), history_df, min_authors=2
        )
    ) == [
        (1, day(3), "A", 3, 2, 1.0, None, 0, 0),
        (1, day(12), "A", 2, 2, 0.0, day(11), 2, -5),
    ]


def test_feed_returns_latest_posts_for_top_holdings_and_movers(spark):
    history_df = holdings(
        spark,
        [
            (1, 2, 1, 10),
            (1, 2, 2, 20),
            (1, 3, 2, 10, 0.5),
            (1, 4, 2, 10),
            (1, 5, 2, 10, 0.1),
        ],
    )
    stocks_df = stocks(
        spark, {1: "FUND", 2: "MOVER", 3: "HEAVY", 4: "OTHER", 5: "QUIET"}
    )
    feed_df = build_social_feed(
        history_df,
        stocks_df,
        create_posts_df(spark, "$HEAVY", "$HEAVY $MOVER", "$HEAVY", "$OTHER"),
        posts_per_stock=2,
    )
    assert collect_sorted_rows(
        feed_df,
        "stock",
        "is_top_holding",
        "is_top_mover",
        "n_posts",
        "place",
        "post_id",
    ) == [
        ("HEAVY", True, False, 3, 1, 2),
        ("HEAVY", True, False, 3, 2, 1),
        ("MOVER", False, True, 1, 1, 1),
    ]

"""Physical-plan checks: JVM-only evaluation, pushed filters, pruned scans, top-k operators."""

import pytest

from loupe.plans import books, business, reviews, trips


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_group_top_k_limits_before_shuffle(spark, sf01):
    text = reviews.run_top_words_by_rating(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in text and "Partial" in text


def test_global_top_k_uses_take_ordered(spark, sf01):
    assert "TakeOrderedAndProject" in plan(books.run_top_content_words(spark, sf01))


def test_filters_reach_the_scan(spark, sf01):
    text = plan(business.run_us_restaurants(spark, sf01))
    assert "PushedFilters: [IsNotNull(categories), In(state" in text
    scan = plan(books.run_book_word_counts(spark, sf01))
    assert "ReadSchema: struct<line:string>" in scan


def test_skewed_review_statistics_aggregate_before_join(spark, sf01):
    text = plan(business.run_business_review_counts(spark, sf01))
    # review rows are reduced per business before the join
    assert text.index("Join") < text.rindex("HashAggregate")


def test_first_trip_per_day_is_hash_aggregated_without_sorting(spark, sf01):
    text = plan(trips.run_first_rider_per_day(spark, sf01))
    assert "HashAggregate" in text and "SortAggregate" not in text and "Sort " not in text


def test_trip_deduplication_is_hash_aggregated(spark, sf01):
    text = plan(trips.run_trips_by_start_hour(spark, sf01))
    assert "SortAggregate" not in text

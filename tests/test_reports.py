from moodmill.functions.polarity import polarity
from moodmill.operators import reports
from tests.samples import make_df, collect_sorted


def scored(*scores: float | None):
    rows = [("t", n, f"text {n}", score) for n, score in enumerate(scores)]
    df = make_df("topic string, id int, text string, compound_score double", rows)
    return df.withColumn("polarity", polarity())


def test_counts_aggregate_over_all_score_values():
    df = scored(0.5, 0.5, 0.8, -0.3, -0.6, 0.0, None)
    assert collect_sorted(reports.polarity_counts(df)) == [("t", 3, 2, 1, 1)]
    assert collect_sorted(reports.score_histogram(df, by=())) == [
        (-0.6, 1),
        (-0.3, 1),
        (0, 1),
        (0.5, 2),
        (0.8, 1),
    ]
    shares_df = reports.polarity_shares(df, reports.POSTS)
    assert collect_sorted(shares_df, "slice_no", "label", "share_pct") == [
        (1, "Positive Tweets", 50),
        (2, "Negative Tweets", 33),
        (3, "Neutral Tweets", 17),
    ]


def test_shares_skip_absent_classes_and_round_half_to_even():
    shares_df = reports.polarity_shares(scored(-0.1, *[0.0] * 7), reports.TEXTS, by=())
    assert collect_sorted(shares_df, "slice_no", "polarity", "share_pct") == [
        (1, "negative", 12),
        (2, "neutral", 88),
    ]
    assert reports.polarity_shares(scored(None), reports.TEXTS, by=()).isEmpty()


def test_top_examples_breaks_ties_by_smallest_id():
    examples_df = reports.top_examples(scored(*[0.5] * 12, 0.9, 0.0), reports.POSTS)
    assert collect_sorted(examples_df, "rank", "id") == [
        (1, 12),
        (2, 0),
        (3, 1),
        (4, 2),
        (5, 3),
    ]


def test_summary_has_one_count_only_row_for_neutral_class():
    summary_df = reports.summary(scored(-0.2, -0.7, 0.0, 0.0), reports.TEXTS)
    assert collect_sorted(
        summary_df, "polarity", "n", "rank", "text", "compound_score"
    ) == [
        ("negative", 2, 1, "text 1", -0.7),
        ("negative", 2, 2, "text 0", -0.2),
        ("neutral", 2, 0, None, None),
    ]

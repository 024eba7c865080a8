"""Tests for lexicon rules, checked against hand-computed totals, and for custom scorers.

All headlines are synthetic.
"""

import math
from pathlib import Path

import pytest

from tests.awkward_data import LEXICON
from tests.builders import article, create_df
from tests.compare import assert_tables_equal, to_pandas, to_sorted_tuples
from tradestream import schemas
from tradestream.analytics.sentiment import Lexicon, ModelScorer
from tradestream.functions.tone import CORE_RULES, FULL_RULES
from tradestream.plans import sentiment
from tradestream.sources.lexicon import read_lexicon
from tradestream.sources.tables import read_table
from tradestream.streaming.news import sentiment_job

STARTER_LEXICON_PATH = str(Path(__file__).parent.parent / "config" / "lexicon.tsv")

GOOD, BAD = 1.875, -2.5
CORE_TOTALS = {
    None: 0,
    "nothing known!!": 0,
    "good, good; bad": 2 * GOOD + BAD,
    "a GOOD day": GOOD + 0.733,
    "A GOOD DAY": GOOD,
    "very bad": BAD - 0.293,
    "slightly x x good": GOOD - 0.9 * 0.293,
    "very x x x good": GOOD,
    "not very good": (GOOD + 0.293) * -0.74,
    "isn't not good": GOOD * 0.74**2,
    "good but bad but good": 0.5 * GOOD + 1.5 * (BAD + GOOD),
    "bad!!!!!!": BAD - 4 * 0.292,
    "good?": GOOD,
    "good???": GOOD + 3 * 0.18,
    "good????": GOOD + 0.96,
}
FULL_TOTALS = {
    **CORE_TOTALS,
    "results :)": 2.0,
    "results :-( !": -1.5 - 0.292,
    "see http://news.example": 0,
    "the kiss of\ndeath": -1.5,
    "a bad ass chip": 1.5,
    "doesn’t cut the mustard": 2.0 * -0.74,
    "kind of good": GOOD - 0.293,
    "EXTREMELY good": GOOD + 0.293 + 0.733,
    "the least good": GOOD * -0.74,
    "least of all good": GOOD,
    "at least good": GOOD,
    "never so good": GOOD * 1.25,
    "without doubt good": GOOD,
    "without good": GOOD * -0.74,
    "isnt good": GOOD * -0.74,
    "wasnt good": GOOD * -0.74,
    "fabulously good": GOOD + 0.293,
    "sort-of bad": BAD + 0.293,
    "results :-D": 2.3,
    "results!=)": 2.0 + 0.292,
    "a kind offer, good": GOOD,
}
SLANG_LEXICON = [
    ("\\o/", "valence", 3.0),
    (":)", "valence", 1.0),
    ("on a roll", "valence", 1.5),
    ("on a roll downhill", "valence", -2.0),
    ("top-notch", "valence", 2.25),
    ("bad bank", "valence", 0.0),
    ("anything but", "negation", None),
    ("a bit", "dampener", None),
]
SLANG_TOTALS = {
    "results \\o/": 3.0,
    "results :)": 1.0,
    "results:)": 0,
    "(on\u00a0a\troll)": 1.5,
    "on a roll downhill": -2.0,
    "on a, roll": 0,
    "on a roller": 0,
    "a TOP-NOTCH chip": 2.25 + 0.733,
    "a bad bank": 0,
    "bad and anything but good": BAD + GOOD * -0.74,
    "a bit good": GOOD - 0.293,
}


def score_headlines(spark, scorer, headlines):
    rows = [{"news_id": i, "headline": text} for i, text in enumerate(headlines)]
    scored_df = scorer.score(create_df(spark, schemas.ARTICLES, rows).repartition(2))
    return dict(to_sorted_tuples(scored_df, "headline", "sentiment_score"))


@pytest.mark.parametrize(
    "rules, extra, totals",
    [
        (CORE_RULES, [], CORE_TOTALS),
        (FULL_RULES, [], FULL_TOTALS),
        (FULL_RULES, SLANG_LEXICON, SLANG_TOTALS),
    ],
    ids=["core", "full", "slang"],
)
def test_lexicon_rules_produce_expected_scores(spark, rules, extra, totals):
    lexicon = Lexicon(spark.createDataFrame(LEXICON + extra, schemas.LEXICON), rules)
    expected = {text: round(x / math.sqrt(x * x + 15), 4) for text, x in totals.items()}
    assert score_headlines(spark, lexicon, totals) == expected


def test_starter_lexicon_distinguishes_positive_negative_and_neutral_news(
    spark, stores, checkpoint, send_news
):
    positive, negative, neutral = headlines = (
        "Chip maker beats forecasts and analysts love it",
        "Holders furious as retailer books terrible losses",
        "Firm publishes its quarterly filing",
    )
    lexicon = Lexicon(read_lexicon(spark, STARTER_LEXICON_PATH), FULL_RULES)
    scores = score_headlines(spark, lexicon, headlines)
    assert scores[positive] > 0.3 and scores[negative] < -0.3 and scores[neutral] == 0

    send_news(*(article(0, headline) for headline in headlines))
    sentiment_job(
        spark, stores.news_topic, stores.sentiment, checkpoint, scorer=lexicon
    ).drain()
    assert (
        dict(
            to_sorted_tuples(
                stores.sentiment.read(spark), "headline", "sentiment_score"
            )
        )
        == scores
    )


def test_brief_lexicon_yields_fewer_zero_scores(spark, sample_dir):
    briefs = read_table(spark, sample_dir, "news_briefs")
    baseline_pdf = to_pandas(
        Lexicon(read_table(spark, sample_dir, "sentiment_lexicon")).score(briefs)
    )
    scored_pdf = to_pandas(sentiment.brief_sentiment_scores(spark, sample_dir))
    assert sorted(scored_pdf.news_id) == sorted(baseline_pdf.news_id)
    assert scored_pdf.sentiment_score.between(-1, 1).all()
    assert (scored_pdf.sentiment_score == 0).sum() < (
        baseline_pdf.sentiment_score == 0
    ).sum()


def test_read_lexicon_handles_extra_fields_duplicates_and_malformed_lines(
    spark, tmp_path
):
    (tmp_path / "words.txt").write_text(
        "Fine\t1\t0.4\t[1, 1]\nfine\t2\n\njunk\nodd\tx\n:(\t-2\n"
    )
    lexicon = read_lexicon(spark, str(tmp_path / "words.txt"))
    assert to_sorted_tuples(lexicon) == [
        (":(", "valence", -2.0),
        ("fine", "valence", 1.5),
    ]


def test_large_lexicon_gives_same_scores_and_max_terms_is_enforced(spark, awkward_dir):
    terms = read_table(spark, awkward_dir, "sentiment_lexicon")
    unused_terms = spark.range(25_000).selectExpr("'unused' || id")
    padded_terms = terms.union(unused_terms.selectExpr("*", "'valence'", "1D"))
    news = read_table(spark, awkward_dir, "news_articles")
    assert_tables_equal(Lexicon(padded_terms).score(news), Lexicon(terms).score(news))
    with pytest.raises(ValueError, match="max_terms"):
        Lexicon(terms, max_terms=len(LEXICON) - 1)


def test_long_text_is_not_truncated(spark):
    lexicon = Lexicon(spark.createDataFrame(LEXICON, schemas.LEXICON), FULL_RULES)
    short_score, long_score = score_headlines(
        spark, lexicon, ["good", "word " * 50_000 + "good"]
    ).values()
    assert short_score == long_score > 0


def test_full_rules_score_every_article_and_correlate_with_core_rules(spark, data_dir):
    full_scores, core_scores = (
        to_pandas(plan(spark, data_dir))
        .set_index("news_id")
        .sentiment_score.sort_index()
        for plan in (sentiment.sentiment_full_rules, sentiment.sentiment_rule_scores)
    )
    assert list(full_scores.index) == list(core_scores.index)
    assert full_scores.between(-1, 1).all()
    assert full_scores.corr(core_scores) > 0.95


def test_model_loads_once_per_task_and_scores_in_batches(spark):
    load_count = spark.sparkContext.accumulator(0)

    def load_model():
        load_count.add(1)
        return lambda texts: [len(texts)] * len(texts)

    news = spark.range(30_000, numPartitions=2).selectExpr(
        "'x' AS headline", "'y' AS summary"
    )
    batch_sizes = to_pandas(ModelScorer(load_model).score(news)).sentiment_score
    assert load_count.value == 2
    assert batch_sizes.between(2, 14_999).all()

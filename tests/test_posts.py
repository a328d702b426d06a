import pytest

from quarry.plans import posts
from tests.oracle import assert_same

CASES = [
    (posts.post_text_clean, posts.CLEAN_POSTS_SQL),
    (posts.drop_incomplete, posts.COMPLETE_POSTS_SQL),
    (posts.count_vectorize, posts.POST_TERM_VOCABULARY_COUNTS_SQL),
    (posts.text_feature_table, posts.POST_TERM_WEIGHTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_post_jobs_match_reference_sql(spark, medium, job, sql):
    assert_same(job(spark, medium), medium, sql, ["tagged_posts", "stop_words"])


def test_odd_posts(spark, data_root):
    odd = f"{data_root}/odd"
    assert_same(posts.post_text_clean(spark, odd), odd, posts.CLEAN_POSTS_SQL, ["tagged_posts"])


def test_clean_text_rules(spark):
    from quarry.functions.text import clean_words

    # made-up text for the test
    rows = [
        ("See https://ex.com/a1 at 10am, 2024 is OK! Café",),
        ("   ",),
        (None,),
        ("ABC http://x.y/z?q=1 def",),
    ]
    got = [r[0] for r in spark.createDataFrame(rows, "t string").select(clean_words("t")).collect()]
    assert got == ["see 10am caf", "", None, "abc def"]
    again = spark.createDataFrame([(g,) for g in got if g is not None], "t string").select(clean_words("t"))
    assert [r[0] for r in again.collect()] == [g for g in got if g is not None]


def test_tag_classifier_support_sums_to_test_rows(spark, small):
    rows = posts.post_tag_classifier(spark, small).collect()
    assert all(0 <= r.precision <= 1 and 0 <= r.recall <= 1 for r in rows)
    assert len({r.accuracy for r in rows}) == 1

from citylens.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.rows import SENTENCE, odd_documents


def labelled(spark, n):
    """Made-up texts: a third holds an insult or a word that only toxic texts have."""
    words = SENTENCE.split()
    rows = [(" ".join([*words[i % 7:], str(i), ("idiot", "grumblefex")[i % 2] if i % 3 == 0 else "friend"]), int(i % 3 == 0)) for i in range(n)]
    return spark.createDataFrame(rows, "text string, toxic int")


def test_learned_and_given_words_are_found_in_new_texts(spark):
    model = fit_toxicity(labelled(spark, 600), trees=5)
    new = spark.createDataFrame([("what a grumblefex that was", 1), ("you IDIOT !", 1), ("a fine day for a walk", 0)], "text string, want int")
    for r in score_toxicity(new, model).collect():
        assert r.predicted == r.want and 0 <= r.score <= 1


def test_odd_rows_and_missing_labels(spark):
    docs = odd_documents(spark)
    model = fit_toxicity(labelled(spark, 300), trees=3)
    got = score_toxicity(docs, model)
    assert got.count() == docs.count() and got.where("score IS NULL OR predicted IS NULL").count() == 0
    assert score_toxicity(docs.limit(0), model).count() == 0
    none = fit_toxicity(labelled(spark, 30).limit(0))
    assert {r.score for r in score_toxicity(docs, none).collect()} == {0.0}

"""Toxicity scores on held-out rows.  Texts and insults are made up for the
tests."""

import random

import numpy as np

from ordermart.llm import boosting, queries, toxicity

INSULTS = ["zorkface", "blarghead", "zorkling", "snotwit"]


def rows(n, seed=1):
    """Every fifth text holds insults, some of them disguised."""
    rng, out = random.Random(seed), []
    for i in range(n):
        words = ["".join(rng.choices("aeioumnrst", k=rng.randrange(2, 8))) for _ in range(rng.randrange(8, 80))]
        if i % 5 == 0:
            for _ in range(2):
                word = rng.choice(INSULTS)
                words.insert(rng.randrange(len(words)), rng.choice([word, word.upper() + "!!", word.replace("o", "0")]))
        out.append((i, " ".join(words), int(i % 5 == 0)))
    return out


def test_trees_and_calibration_learn_a_rule():
    rng = np.random.default_rng(1)
    x = rng.random((2000, 3))
    y = ((x[:, 0] > 0.5) & (x[:, 2] > 0.3)).astype(float)
    trees = boosting.fit_trees(x[:1500], y[:1500], np.ones(1500))
    margin = trees.margins(x[1500:])
    assert ((margin > 0) == (y[1500:] == 1)).mean() > 0.97
    at, chance = boosting.fit_isotonic(margin, y[1500:], np.ones(500))
    assert (np.diff(at) > 0).all() and (np.diff(chance) >= 0).all() and 0 < chance[0] < chance[-1] < 1


def test_held_out_scores_of_the_whole_table(spark, scratch_dir):
    data = rows(900)
    docs = [(i, t, "de", "s") for i, t, _ in data] + [(9001, None, None, None), (9002, "", None, None), (9003, "?" * 9000, None, None)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string").write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(i, None, y) for i, _, y in data] + [(9004, None, 1), (9005, 1, None)],
                          "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    out = {r.doc_id: r for r in queries.toxicity_scores(spark, scratch_dir).collect()}
    assert len(out) == len(docs) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in out.values())
    held = [(out[i].predicted, y) for i, _, y in data if out[i].held_out]
    assert len(held) > 150 and np.mean([p == y for p, y in held]) > 0.95
    assert np.mean([p for p, y in held if y]) > 0.9
    assert not any(out[i].predicted for i in (9001, 9002, 9003))


def test_one_label_or_none_gives_one_score(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    for label, score in ((0, 0.0), (1, 1.0), (None, 0.0)):
        labels = spark.createDataFrame([(1, label)], "doc_id long, toxic int")
        model = toxicity.fit_toxicity(docs, labels, "one-label")
        assert [r[0] for r in docs.select(toxicity.toxicity_column("text", model)).collect()] == [score] * 2

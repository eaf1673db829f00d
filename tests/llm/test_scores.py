"""Quality rules against plain counts; quality and toxicity verdicts against held-out labels."""

import os
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from coverlake.llm import quality_rules, toxicity

TEXTS = {
    1: None, 2: "", 3: "one two", 4: "a\nb\na\n \n \na", 5: "Zwölf " * 30, 6: "x y z v w " * 2 + " ".join(f"q{i}" for i in range(90)),
    7: "# < | é $ % " + " ".join(f"r{i}" for i in range(30)), 8: "long " + "ä" * 100_000}


def plain_counts(text):
    own = [w for w in re.split("[\x20\x09-\x0d]+", text or "") if w]
    lines = [x for x in (text or "").split("\n") if re.search("[^\x20\x09-\x0d]", x)]
    windows = [tuple(own[i:i + 5]) for i in range(len(own) - 4)]
    seen = Counter(windows)
    again = {j for i, w in enumerate(windows) if seen[w] > 1 for j in range(i, i + 5)}
    return (len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again),
            len(own) < 10 or 100 * len(again) > 20 * len(own))


def test_counts(spark, small):
    texts = TEXTS | {r.doc_id + 100: r.text for r in quality_rules.read_documents(spark, small).collect()}
    docs = spark.createDataFrame([(i, t, True) for i, t in texts.items()], "doc_id long, text string, kept boolean")
    rows = quality_rules.quality_scores(docs, np.zeros(quality_rules.BUCKETS, np.float32)).collect()
    assert {r.doc_id: tuple(r)[1:7] for r in rows} == {i: plain_counts(t) for i, t in texts.items()}
    assert all(r.kept != r.base_failed for r in rows)


def test_quality_verdicts(spark, data_dir):
    """Labels of documents outside the trusted sample are met: junk goes and good text stays."""
    folder = os.path.join(data_dir, "sf0.01")
    docs = quality_rules.read_documents(spark, folder)
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    ratios = quality_rules.fit_ratios(docs, quality_rules.trusted_documents(labels).where("doc_id % 2 = 0"))
    rows = quality_rules.quality_scores(docs, ratios).join(labels, "doc_id").where("doc_id % 2 = 1 and n_words >= 10").collect()
    assert np.mean([r.kept for r in rows if r.quality == 1]) > 0.97
    assert np.mean([r.kept for r in rows if r.quality == 0]) < 0.05


def test_toxic_verdicts(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    rows = toxicity.toxicity(spark, folder).where("held_out").join(spark.read.parquet(os.path.join(folder, "labels.parquet")), "doc_id").collect()
    assert np.mean([r.predicted for r in rows if r.toxic == 1]) > 0.9
    assert np.mean([r.predicted for r in rows if r.toxic == 0]) < 0.01
    assert all(0 <= r.score <= 1 for r in rows)


def test_misspelled_toxic_verdicts(spark, data_dir):
    """Toxic documents are still found when every insult in them is misspelled, and clean ones stay clean."""
    folder = os.path.join(data_dir, "sf0.1")
    docs, labels = toxicity.read_documents(spark, folder), spark.read.parquet(os.path.join(folder, "labels.parquet"))
    lexicon = toxicity.fit_lexicon(docs, toxicity.learnable(labels))
    rows = docs.join(labels.where(toxicity.held_out(F.col("doc_id"))), "doc_id").select("text", "toxic").collect()
    insults = re.compile("(idio|tras|worthles|patheti|stupi|moro|disgustin|lose|clow)(?=[a-z])", re.IGNORECASE)
    # The misspellings are made up for the test: a letter less, another letter, a letter more, a digit, a symbol.
    for letters in ("", "y", "{}y", "0", "*"):
        texts = [insults.sub(lambda m: m[0][:2] + letters.format(m[0][2]) + m[0][3:], r.text or "") for r in rows if r.toxic == 1]
        assert np.mean([lexicon.score(x) >= toxicity.TOXIC_FROM for x in texts]) > 0.9
    assert np.mean([lexicon.score(r.text) >= toxicity.TOXIC_FROM for r in rows if r.toxic == 0]) < 0.01


def test_digits_and_ordinary_words():
    """Made-up terms: a digit or symbol inside a word is one edit, and an ordinary word isn't a misspelling."""
    lexicon = toxicity.Lexicon({"grumble": 4.0}, misspelled=3.0, ordinary=frozenset({"rumble"}))
    assert [[x[:2] for x in lexicon.terms(w)] for w in ("gr0mble", "x-gr*mble!", "gru-mble", "well-grumble", "rumbles", "gr00mble")] == [
        [("grumble", 1)], [("grumble", 1)], [("grumble", 1)], [("grumble", 0)], [], []]


def test_misspelled_and_quoted_terms():
    """Made-up terms; one edit still matches, two don't."""
    lexicon = toxicity.Lexicon({"grumble": 4.0, "zorp": 4.0}, misspelled=3.0, prior=-2.0)
    assert [lexicon.match(w) for w in ("grumble", "grumbler", "grumlbe", "grmble", "gruumble", "xrumble", "zorpy", "zrp", "tumble")] == [
        ("grumble", 0), ("grumble", 0), None, ("grumble", 1), ("grumble", 1), ("grumble", 1), ("zorp", 0), None, None]
    assert lexicon.score("You grumble!") > lexicon.score("You grmble!") > lexicon.score('They said "you grumble" again') > lexicon.score("You") == lexicon.score(None)


def test_without_labels(spark):
    docs = spark.createDataFrame(list(TEXTS.items()), "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    assert {r.score < 0.01 for r in toxicity.toxicity_scores(docs, none).collect()} == {True}
    assert not quality_rules.fit_ratios(docs, none.select("doc_id")).any()
    assert toxicity.toxicity_scores(docs.limit(0), none).agg(F.count("*")).first()[0] == 0

"""What the stages of the corpus pipeline keep and remove."""

import random

import corpus_pipeline
from coverlake.llm.texts import read_documents

CLASHING = ["spans", "kept", "n_words", "n_removed", "row", "component_id", "fingerprint", "ratio", "score"]


def _words(seed, n):
    return " ".join(random.Random(seed).choices([f"w{i}" for i in range(500)], k=n))


def test_one_row_of_each_group_of_copies_stays(spark):
    copied, near = _words(1, 200), _words(2, 400)
    rows = [(3, copied, "a"), (1, copied, "a"), (1, copied, "a"), (None, copied, "b"), (None, copied, "b"), (7, near, "a"), (5, near + " end", "a"),
            (5, _words(3, 200), "a"), (None, _words(4, 200), "a"), (8, None, "a"), (9, "", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, copied, "a"), (5, near + " end", "a"), (5, _words(3, 200), "a"), (None, _words(4, 200), "a"), (8, None, "a")], key=str)


def test_passages_are_cut_whatever_other_columns_are_called(spark):
    passage = _words(5, 60)
    docs = spark.createDataFrame([(1, "start " + passage, 366, *CLASHING), (2, f"other {passage}  end", 0, *CLASHING)],
                                 ", ".join(["doc_id long, text string, n_chars long", *[f"{c} string" for c in CLASHING]]))
    rows = {r.doc_id: r for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert (rows[1].text, rows[2].text, rows[2].n_chars) == ("start " + passage, "other end", 9)
    assert all(tuple(r)[3:] == tuple(CLASHING) for r in rows.values())


def test_stages_return_documents(spark, small):
    """All filtering stages on a whole corpus with odd columns: each keeps a part of what it gets, most of it."""
    docs = read_documents(spark, small).selectExpr("*", *[f"'x' AS {c}" for c in CLASHING])
    count = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, small)
        rows = left.collect()
        assert left.schema.names == docs.schema.names and 0.5 * count < len(rows) <= count, name
        docs, count = spark.createDataFrame(rows, docs.schema), len(rows)
    pieces = corpus_pipeline.pack(spark, docs, small).collect()
    assert {r.doc_id for r in pieces} == {r.doc_id for r in rows}

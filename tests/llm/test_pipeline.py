"""Every stage of the pipeline on odd documents, made up for the tests."""

import random

import pytest

import corpus_pipeline
from tests.llm.test_corpus_operators import WORDS, sentence

EXTRA = ["_id", "score", "leaks", "_cut_id", "lang_pred", "row", "a.b"]
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture
def corpus(spark, tmp_path):
    draw = random.Random(51)
    item, passage = sentence(draw, 12), sentence(draw, 60)
    texts = {1: f"{sentence(draw, 80)}\n{passage}", 2: f"{sentence(draw, 40)} {item} {sentence(draw, 40)}", 3: f"{passage}\n{sentence(draw, 90)}",
             4: None, 5: "", 6: "12 34", 7: sentence(draw, 100)}
    texts[8] = texts[7]
    rows = [(i, t, "en", "src", len(t or ""), *[f"own {i}"] * len(EXTRA)) for i, t in texts.items()]
    rows += [(9, w, "en", "src", 5, *["own 9"] * len(EXTRA)) for w in (texts[1][:300], " ".join(WORDS[::-1]))] + [(None, sentence(draw, 50), None, None, None, *[None] * len(EXTRA))]
    schema = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"`{c}` string" for c in EXTRA)
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return spark.createDataFrame(rows, schema), texts, str(tmp_path)


@pytest.mark.parametrize(("stage", "gone"), [
    ("language identification", {4, 5, 6}),
    ("near-duplicate documents", {5, 8}),
    ("repeated paragraphs", {8}),
    ("benchmark decontamination", {2}),
])
def test_stages_decide_and_keep_the_other_columns(spark, corpus, stage, gone):
    docs, texts, folder = corpus
    kept = STAGES[stage](spark, docs, folder)
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert {r.doc_id for r in rows} == {*texts, 9, None} - gone
    assert all(r[c] == (r.doc_id and f"own {r.doc_id}") for r in rows for c in EXTRA)
    changed = {r.doc_id for r in rows if r.doc_id in texts and r.text != texts[r.doc_id]}
    assert changed == ({3} if stage == "repeated paragraphs" else set())
    assert sum(r.doc_id == 9 for r in rows) == (1 if stage == "near-duplicate documents" else 2)
    assert STAGES[stage](spark, docs.where("false"), folder).count() == 0


@pytest.mark.parametrize("stage", ["language identification", "repeated paragraphs", "benchmark decontamination"])
def test_stages_read_each_text_once(spark, corpus, capsys, stage):
    docs, _, folder = corpus
    kept = STAGES[stage](spark, docs, folder)
    capsys.readouterr()
    kept.explain("simple")
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_tokens_of_every_row(spark, corpus):
    docs, texts, folder = corpus
    rows = STAGES["byte-level BPE"](spark, docs, folder).collect()
    assert len(rows) == docs.count() and {r.doc_id for r in rows if not len(r.tokens)} == {4, 5}
    assert STAGES["byte-level BPE"](spark, docs.where("false"), folder).count() == 0

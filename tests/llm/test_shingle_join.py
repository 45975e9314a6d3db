"""The Jaccard join against a comparison of all pairs, on texts made up for the tests."""

import random

import pandas as pd
import pytest

from starloader.llm import shingle_join
from tests.llm.test_corpus_operators import docs, groups, sentence


def plain_set(text):
    words = (text or "").lower().split()
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def made_texts():
    draw = random.Random(41)
    texts = [None, "", " \n", "one two", "One  TWO", "one two three", "é a b c", "a b c d e", "A b c d E"]
    shared = sentence(draw, 40)
    texts += [f"{shared} {sentence(draw, draw.randrange(4, 30))}" for _ in range(60)]
    for length in (12, 60, 300):
        versions = [sentence(draw, length).split()]
        for _ in range(90):
            new = list(draw.choice(versions))
            for _ in range(draw.randrange(0, 4)):
                new[draw.randrange(len(new))] = draw.choice(["river", "stone"])
            versions.append(new[: len(new) - draw.randrange(3)])
        texts += [" ".join(v) for v in versions]
    return texts + texts[40:80] + [sentence(draw, 30) for _ in range(40)]


@pytest.mark.parametrize(("counted", "common"), [(1 << 21, 8), (256, 3)])
def test_components_equal_all_pairs(spark, monkeypatch, counted, common):
    monkeypatch.setattr(shingle_join, "COUNTED", counted)
    monkeypatch.setattr(shingle_join, "HELD", 16 * counted)
    monkeypatch.setattr(shingle_join, "COMMON", common)
    monkeypatch.setattr(shingle_join, "CELL", 40)
    monkeypatch.setattr(shingle_join, "BLOCK", 8 * counted)
    texts = made_texts()
    sets = [plain_set(t) for t in texts]
    near = [(a, b) for a in range(len(sets)) for b in range(a) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0]
    want = groups(near, range(len(texts)))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.similar_documents(docs(spark, texts)).collect()}
    assert got == {i: (len(s), want[i]) for i, s in enumerate(sets)}
    assert len(set(want.values())) > 60


def test_null_and_repeated_ids_and_an_empty_table(spark):
    text = sentence(random.Random(42), 30)
    rows = [(None, text), (5, text), (5, text), (5, "something else"), (7, text + " more"), (None, None), (None, "alone here")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r.doc_id, r.n_shingles, r.component_id) for r in shingle_join.similar_documents(df).collect()), key=str)
    assert got == sorted([(None, 26, 5), (5, 26, 5), (5, 26, 5), (5, 1, 5), (7, 27, 5), (None, 0, None), (None, 1, None)], key=str)
    assert shingle_join.similar_documents(df.where("false")).count() == 0


def test_two_sets_alone_with_a_shingle_are_compared_once(spark, monkeypatch):
    compared, write = [], shingle_join.stored

    def counted(df, name):
        written = write(df, name)
        if name == "candidate-pairs":
            compared.append(written.count())
        return written

    monkeypatch.setattr(shingle_join, "stored", counted)
    words = sentence(random.Random(43), 60).split()
    texts = [" ".join(words), " ".join([*words[:50], *(f"other{k}" for k in range(10))])]
    assert {r.component_id for r in shingle_join.similar_documents(docs(spark, texts)).collect()} == {0, 1}
    assert compared == [1, 0]


def test_a_task_holds_few_shingles():
    assert 8 * shingle_join.HELD <= 8 << 20  # bytes; sorting them takes several times as much


def test_short_texts_are_handled_many_at_a_time():
    frames = [pd.DataFrame({"doc_id": [k], "text": ["x" * 1000]}) for k in range(1000)]
    found = list(shingle_join._gathered(iter(frames)))
    assert pd.concat(found)["doc_id"].tolist() == list(range(1000))
    assert len(found) == 4

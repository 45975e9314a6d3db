"""The corpus operators against brute-force versions, on small texts and vectors made up for the tests."""

import math
import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from starloader.llm import components, decontamination, hamming_search, html_text, kneser_ney, language_id, paragraph_dedup, passages, simhash

WORDS = ["river", "stone", "green", "walk", "under", "light", "house", "seven", "bread", "quiet", "north", "glass", "paper", "early", "cloud", "train"]


def sentence(draw, n):
    return " ".join(draw.choice(WORDS) + str(draw.randrange(40)) for _ in range(n))


def docs(spark, texts):
    rows = [(i, t, 1, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, score long, component_id string").repartition(3)


def groups(links, nodes):
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        root[max(find(a), find(b))] = min(find(a), find(b))
    return {n: find(n) for n in nodes}


def test_components_equal_union_find(spark):
    draw = random.Random(3)
    links = [(k, k + 1) for k in range(60)] + [(100, k) for k in range(101, 140)] + [(draw.randrange(200, 300), draw.randrange(200, 300)) for _ in range(60)]
    rows = components.connected_components(spark.createDataFrame([*links, (None, 1), (5, 5)], "a long, b long")).collect()
    want = groups(links, {x for link in links for x in link})
    roots = {r.node: r.root for r in rows}
    assert len(roots) == len(rows) and set(roots) == {x for a, b in links for x in (a, b) if a != b}
    assert {(roots[a] == roots[b]) == (want[a] == want[b]) for a in roots for b in roots} == {True}
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\n", " ").replace("\t", " ").split(" ")
    words = [w for w in words if w]
    shingles = [" ".join(words[k : k + 3]) for k in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("node_size", [1 << 15, 6])
def test_near_duplicates_link_within_three_bits(spark, monkeypatch, node_size):
    monkeypatch.setattr(simhash, "NODE_SIZE", node_size)
    draw, texts = random.Random(4), [None, "", "One", "ONE", "É two", "\t\n"]
    for _ in range(12):
        base = sentence(draw, 150).split()
        for _ in range(6):
            base[draw.randrange(150)] = draw.choice(WORDS)
            texts.append(" ".join(base))
    got = {r.doc_id: r for r in simhash.near_duplicates(docs(spark, texts)).collect()}
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    near = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    want = groups(near, prints)
    assert {i: (r.fingerprint, r.component_id) for i, r in got.items()} == {i: (f"{prints[i]:016x}", want[i]) for i in prints}
    assert simhash.near_duplicates(docs(spark, texts).where("false")).count() == 0


def test_language_of_unseen_texts(spark):
    draw = random.Random(5)
    parts = {"aa": ["ba", "lo", "mi", "ru"], "bb": ["sch", "ung", "eit", "ver"], "cc": ["oux", "eau", "ille", "que"]}
    made = [(lang, " ".join("".join(draw.choices(own, k=3)) for _ in range(30))) for lang, own in parts.items() for _ in range(30)]
    rows = [(i, text, lang if i % 3 else None) for i, (lang, text) in enumerate(made)] + [(900, None, "aa"), (901, " 12 !", "aa"), (902, "", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    trees = language_id.train(df, texts_per_language=15)
    got = {r.doc_id: r for r in language_id.identify(df, trees).collect()}
    assert all(got[i].lang_pred == lang and got[i].score > 0.9 for i, (lang, _) in enumerate(made))
    assert {(got[i].lang_pred, got[i].score) for i in (900, 901, 902)} == {("und", 0.0)}
    assert language_id.identify(df, language_id.train(df.where("false"))).first().lang_pred == "und"


def test_code_lengths_follow_the_escapes():
    trees = language_id.ContextTrees(["x"], [[language_id.letters("ab ab ac")]])
    # After " a" came b twice and c once: two kinds among three bytes.
    cost = trees._cost(np.array([int.from_bytes(b"\0 ab", "big") & 0xFFFFFF], np.uint32), 3)[0, 0]
    assert cost == pytest.approx(-math.log2((2 - 0.5) / 3))


def test_leaks_equal_plain_edit_distance(spark):
    def edits(item, text):
        row = [0] * (len(text) + 1)
        for k, c in enumerate(item, 1):
            new = [k]
            for j, d in enumerate(text, 1):
                new.append(min(row[j - 1] + (c != d), row[j] + 1, new[-1] + 1))
            row = new
        return min(row)

    draw = random.Random(6)
    items = [sentence(draw, draw.randrange(2, 9)) for _ in range(10)]
    texts = [None, "", "short"]
    for _ in range(40):
        own = list(draw.choice(items).upper())
        for _ in range(draw.randrange(8)):
            own[draw.randrange(len(own))] = draw.choice("xyz ")
        texts.append(f"{sentence(draw, 5)}\n{''.join(own)} {sentence(draw, 4)}")
    own = spark.createDataFrame([*enumerate(items), (77, None), (78, "tiny")], "item_id long, text string")
    got = {(r.doc_id, x.item_id): x.edits for r in decontamination.with_leaks(docs(spark, texts), own).collect() for x in r.leaks}
    want = {}
    for i, text in enumerate(texts):
        for k, item in enumerate(items):
            budget = min(int(0.1 * len(item)), (len(item) - decontamination.Q) // decontamination.Q)
            if text and (e := edits(decontamination.normal(item), decontamination.normal(text))) <= budget:
                want[i, k] = e
    assert got == want and len(want) > 20


def test_repeated_paragraphs_and_their_removal(spark):
    draw = random.Random(8)
    passage, other = sentence(draw, 60), sentence(draw, 60)
    edited = passage.replace(passage.split()[30], "changed")
    texts = [f"{sentence(draw, 30)}\n{passage}", f"{edited}\n{sentence(draw, 30)}", f"{other}\nshort line\n{passage.upper()}", f"short line\n{sentence(draw, 40)}", None, "", passage]
    df = docs(spark, texts)
    found = paragraph_dedup.repeated_paragraphs(df)
    rows = {(r.doc_id, r.place): r for r in found.collect()}
    assert set(rows) == {(0, 1), (1, 0), (2, 2), (6, 0)} and len({r.class_id for r in rows.values()}) == 1
    assert [k for k, r in rows.items() if not r.removed] == [(0, 1)]
    left = {r.doc_id: r.text for r in paragraph_dedup.without_repeats(df, found).collect()}
    assert left == {0: texts[0], 1: texts[1].split("\n")[1], 2: f"{other}\nshort line", 3: texts[3], 4: None, 5: ""}


def test_slices_that_hold_only_short_texts(spark):
    draw = random.Random(14)
    passage = sentence(draw, 60)
    short = docs(spark, ["one line", "two\nlines", None, ""])
    assert paragraph_dedup.repeated_paragraphs(short).count() == 0 and passages.repeated_passages(short).count() == 0
    mixed = short.coalesce(1).union(docs(spark, [passage, passage]).withColumn("doc_id", F.col("doc_id") + 10).coalesce(1))
    assert {(r.doc_id, r.removed) for r in passages.repeated_passages(mixed).collect()} == {(10, False), (11, True)}


def test_classes_of_paragraphs_equal_all_pairs_where_versions_overlap(spark):
    draw, versions = random.Random(12), [sentence(random.Random(11), 80).split()]
    for _ in range(250):
        new = list(draw.choice(versions))
        for _ in range(draw.randrange(1, 4)):
            new[draw.randrange(80)] = draw.choice(WORDS)
        versions.append(new)
    texts = sorted({" ".join(v) for v in versions})
    sets = [{tuple(t.split()[k : k + 5]) for k in range(76)} for t in texts]
    near = [(a, b) for a in range(len(texts)) for b in range(a) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    want = groups(near, range(len(texts)))
    got = {r.doc_id: r.class_id for r in paragraph_dedup.repeated_paragraphs(docs(spark, texts)).collect()}
    assert set(got) == {x for link in near for x in link} and len(set(want.values())) > 20
    split = {link for link in near if got[link[0]] != got[link[1]]}
    joined = {(want[i], got[i]) for i in got}
    assert len(split) <= 0.01 * len(near) and len({g for _, g in joined}) == len(joined)


def test_every_pair_of_paragraphs_at_the_threshold_is_linked(spark):
    draw, texts = random.Random(15), []
    for n in range(1500):
        words = [f"w{n}x{draw.randrange(10**6)}" for _ in range(24)]
        texts += [" ".join(words[:22]), " ".join(words[:20] + words[22:])]  # 16 of 20 sequences of five words are shared
    rows = paragraph_dedup.repeated_paragraphs(docs(spark, texts)).collect()
    assert {(r.doc_id, r.first_doc_id) for r in rows} == {(i, i - i % 2) for i in range(3000)}


def test_passages_inside_long_lines_and_over_short_ones(spark):
    draw = random.Random(13)
    passage, own = sentence(draw, 50), [sentence(draw, 150) for _ in range(6)]
    words = passage.split()
    broken = "\n".join(" ".join(words[k : k + 8]) for k in range(0, 50, 8))
    texts = [own[0], f"{own[1]} {passage} {own[2]}", f"{own[3]}\n{own[4]} {passage.upper()}", f"{broken}\n{own[5]}", None, "", "on and " * 200]
    df = docs(spark, texts)
    found = passages.repeated_passages(df)
    every = found.collect()
    assert {(r.word, r.words, r.removed) for r in every if r.doc_id == 6} == {(0, 16, False), (2, 398, True)}
    rows = {r.doc_id: r for r in every if r.doc_id != 6}
    assert {(i, r.place, r.word, r.words, r.removed) for i, r in rows.items()} == {(1, 0, 150, 50, False), (2, 1, 300, 50, True), (3, 0, 0, 50, True)}
    assert len(every) == 5 and len({r.class_id for r in rows.values()}) == 1 and {r.first_doc_id for r in rows.values()} == {1}
    left = {r.doc_id: r.text for r in paragraph_dedup.without_repeats(df, found).collect()}
    assert left == {0: texts[0], 1: texts[1], 2: f"{own[3]}\n{own[4]}", 3: own[5], 4: None, 5: "", 6: " ".join(["on and"] * 8)}


def test_neighbours_reach_the_promised_recall(spark):
    rng = np.random.default_rng(9)
    vectors = rng.normal(size=(3000, 24)).astype("float32")
    vectors[7] = vectors[5]
    odd = [(5000, None), (5001, [0.0] * 24), (5002, [float("nan")] * 24), (5003, [None] * 24), (None, [1.0] * 24), (5004, [1.0])]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<float>")
    got = {}
    for r in hamming_search.nearest(df, df.where("vec_id % 50 = 0 or vec_id = 5"), k=10).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    scores = vectors.astype(float) @ vectors.T.astype(float)
    hits = 0
    for query, found in got.items():
        assert len(found) == 10 and found == sorted(found, key=lambda x: (-x[1], x[0])) and all(x != query for x, _ in found)
        assert all(abs(scores[query, x] - s) < 1e-9 for x, s in found)
        scores[query, query] = -np.inf
        hits += len({x for x, _ in found} & set(np.argsort(-scores[query])[:10].tolist()))
    assert len(got) == 61 and hits >= 0.9 * 610
    few = df.where("vec_id < 4")
    assert hamming_search.nearest(few, few, k=10).count() == 12
    assert hamming_search.nearest(df.where("false"), df, k=10).count() == 0


def test_page_text_without_template(spark):
    article = "<article><h1>Title &amp; more</h1><p><b>One<br>two<p>three<div class=share>Share</div><section id='comments'><p>Nice</p></section></article>"
    pages = [(i, f"http://a.example/{i}", f"<html><head><title>t</title></head><body><div>Welcome <i>all</i></div><div><p>Text {i} of page</p></div></body>") for i in range(8)]
    pages += [(20, "http://b.example/", f"<body><nav>Menu</nav><script>'</p>'</script>{article}<footer>End</footer>"), (21, None, None), (22, "x", "<p>a < b &lt; c")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r.page_id: (r.text, r.n_chars) for r in html_text.main_texts(df).collect()}
    assert {got[i][0] for i in range(8)} == {f"Text {i} of page" for i in range(8)}
    assert got[20] == ("Title & more\n\nOne two\n\nthree", 28)
    assert got[21] == ("", 0) and got[22][0] == "a < b < c"


def test_names_that_only_look_like_asides():
    def text(page):
        return [block for block, _ in html_text.page_blocks(page)[0]]

    article = "<article class='post comments-open'><p>Story</p><div class='ad-banner'>Buy</div><p class=ad>Buy</p></article>"
    comments = "<div id='comments'><article class='comment-item'>Nice</article></div><div class='site-nav'>Home</div>"
    for wrapper in ("layout with-sidebar", "no-comments page", "widget", "promo-box"):
        assert text(f"<body><div class='{wrapper}'>{article}</div>{comments}</body>") == ["Story"]
    assert text(f"<body><div class=promo><article>Offer</article></div>{article}{comments}") == ["Story"]
    assert text(f"<body><div class=content><p>Plain</p></div>{comments}") == ["Plain"]
    assert text("<body><nav><article>Menu</article></nav>") == []


def test_templates_equal_a_count_of_subtrees(spark):
    draw = random.Random(15)
    pages = []
    for i in range(120):
        parts = [f"<div>Site line {draw.randrange(6)}</div>" for _ in range(2)] + [f"<div><b>Own</b> text {i} {draw.randrange(3)}</div>"]
        draw.shuffle(parts)
        pages.append((i, f"http://h{i % 3}.example/{i}", "<body>" + "".join(parts) + "</body>"))
    got = {r.page_id: r.text for r in html_text.main_texts(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    for i, url, page in pages:
        lines = [part.split("</div>")[0] for part in page.split("<div>")[1:]]
        same_host = {p for k, _, p in pages if k % 3 == i % 3}
        common = {x for x in lines if (n := sum(f"<div>{x}</div>" in p for p in same_host)) >= 5 and n >= 0.2 * len(same_host)}
        assert got[i] == "\n\n".join(x.replace("<b>", "").replace("</b>", "") for x in lines if x not in common)


def test_copies_of_a_page_are_no_template(spark):
    pages = [(i, f"http://a.example/{i}", f"<body><div>Welcome</div><div>Own text {max(i, 5)}</div></body>") for i in range(12)]
    got = {r.page_id: r.text for r in html_text.main_texts(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Own text {max(i, 5)}" for i in range(12)}


@pytest.mark.parametrize(("order", "per_file"), [(2, 1 << 22), (3, 1 << 22), (3, 40), (4, 60)])
def test_language_model_equals_the_plain_formula(spark, order, per_file):
    """A small ``per_file`` makes some histories frequent enough to be dealt out over several files."""
    draw = random.Random(10)
    texts = [" ".join(draw.choices("ab a A b c d e f g h i j k l m".split(), k=draw.randrange(0, 14))) for _ in range(80)] + [None, "a a a a"]
    model = kneser_ney.train(docs(spark, texts), order=order, per_file=per_file)
    tested = [*texts[:20], "new words here", "a new b", None]
    got = {r.doc_id: r for r in kneser_ney.scores(docs(spark, tested), model).collect()}
    lines = [[*(t or "").lower().split(), "</s>"] for t in texts]
    words, total, start = Counter(w for x in lines for w in x), sum(map(len, lines)), ("<s>",) * (order - 1)
    counts = {order: Counter(s for x in lines for s in zip(*((*start, *x)[k:] for k in range(order))))}
    for k in range(order - 1, 0, -1):
        counts[k] = Counter(s[1:] for s in counts[k + 1])
    cuts = {k: kneser_ney.discounts(np.array([sum(c == n for c in own.values()) for n in (1, 2, 3, 4)])) for k, own in counts.items()}

    def probability(sequence):
        k, lower = len(sequence), probability(sequence[1:]) if len(sequence) > 1 else 1 / (len(words) + 1)
        after = [c for s, c in counts[k].items() if s[:-1] == sequence[:-1]]
        if not after:
            return lower
        seen = counts[k][sequence]
        return (seen - cuts[k][min(seen, 3)] + sum(cuts[k][min(c, 3)] for c in after) * lower) / sum(after)

    for i, text in enumerate(tested):
        line = [*(text or "").lower().split(), "</s>"]
        padded = (*start, *line)
        assert got[i].score == pytest.approx(sum(math.log10(probability(padded[k : k + order])) for k in range(len(line))))
        assert got[i].base_score == pytest.approx(sum(math.log10((words[w] + 1) / (total + len(words) + 1)) for w in line))
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(line), sum(words[w] > 0 for w in line), total)
    for history in (start, (*start, "a")[1:], (*start, "c", "a")[-order + 1 :]):
        assert sum(probability((*history, b)) for b in [*words, "unseen"]) == pytest.approx(1)


def test_packed_counts_take_no_more_memory_when_unpacked():
    numbers, counts = np.arange(300, dtype=np.uint32), np.full(300, 200)
    rows = kneser_ney.packed_rows("made up", np.zeros(300, np.int64), numbers, counts)
    found = kneser_ney.unpacked(rows["data"])
    assert [c.dtype.itemsize for c in found] == [2, 1]
    keys, sums = kneser_ney.summed(found[0] // 100, found[1])
    assert (keys.tolist(), sums.tolist()) == ([0, 1, 2], [20000] * 3)


def test_stored_counts_and_word_numbers_take_few_bytes():
    counts = np.array([1, 254, 255, 256, 1 << 40] + [3] * 995)
    data = kneser_ney.Counts.packed(counts)
    at = np.array([[4, 0], [2, 999], [3, 1]])
    assert (kneser_ney.Counts(data)[at] == counts[at]).all() and len(data) < 1100
    for top, width in (((1 << 24) - 1, 3), ((1 << 32) - 1, 4)):
        numbers = np.array([top, 0, 65535, 65536] * 250)
        data = kneser_ney.WordNumbers.packed(numbers)
        assert (kneser_ney.WordNumbers(data)[np.arange(1000)] == numbers).all() and len(data) == 8 + 1000 * width
    for kind in (kneser_ney.Counts, kneser_ney.WordNumbers):
        assert len(kind(kind.packed(np.empty(0, np.int64)))[np.empty(0, np.int64)]) == 0


def test_language_model_of_no_texts(spark):
    model = kneser_ney.train(docs(spark, ["x"]).limit(0))
    row = kneser_ney.scores(docs(spark, ["a b"]), model).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.score) == (3, 0, 0, 0)

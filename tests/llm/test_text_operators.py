"""Text operators on small made-up rows, against plain re-statements of what they promise."""

from __future__ import annotations

import random
import re
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from tubelens.llm import (contamination, licences, lines, main_text, mixing, near_copies, neighbours, personal_data,
                          repeats, toxicity)

WORDS = "river stone cloud amber field night copper garden signal window paper valley"


def sentence(seed: int, n: int = 40) -> str:
    pick = random.Random(seed)
    return " ".join(f"{pick.choice(WORDS.split())}{pick.randint(0, 400)}" for _ in range(n))


def documents(spark, texts):
    rows = [(i, text, "a" if i % 3 else None, "x") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size string")


def test_personal_data_spans(spark):
    # Invented addresses and numbers.
    texts = ["mail jo@b.example.org or +1 (555) 010-9999", "card 4111 1111 1111 1111, ip 10.0.0.1", "999.1.1.1", "", None]
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in personal_data.personal_data(documents(spark, texts)).collect()}
    assert found == {0: [("email", 5, 21), ("phone", 25, 42)], 1: [("card", 5, 24), ("ip", 29, 37)], 2: [], 3: [], 4: []}


def test_likely_spans_are_learned_from_every_candidate(spark, monkeypatch):
    # Made-up candidates, certain where their first feature is 1.
    learned = []

    class Counting(personal_data.GBTClassifier):
        def fit(self, rows):
            learned.append(rows.count())
            return super().fit(rows)

    monkeypatch.setattr(personal_data, "GBTClassifier", Counting)
    scanned = spark.range(30_000).select(F.col("id").alias("row"), F.expr(
        "array(struct('ip' AS kind, 0 AS start, 7 AS end, id % 2 = 0 AS certain, "
        "array(double(id % 2 = 0 OR id = 1), double(id % 7)) AS features))").alias("proposed"))
    assert {r.row for r in personal_data.likely_spans(scanned).collect()} == {1}
    every_fourth = scanned.where(F.pmod(F.xxhash64("row"), F.lit(4)) == 0).count()
    assert learned == [30_000 - every_fourth]


def test_contamination_counts_words_inside_windows(spark):
    item = sentence(1, 12)
    texts = ["Before " + item.upper() + " after", sentence(2), "short item here", "", None, item[:30]]
    items = spark.createDataFrame([(1, item), (2, "Short item!"), (3, None)], "item_id long, text string")
    docs = documents(spark, texts)
    report = {r.doc_id: (r.n_words, r.n_hit, r.n_items) for r in contamination.contamination_report(docs, items).collect()}
    assert report[0] == (14, 12, 1) and report[2] == (3, 2, 1) and report[1] == (40, 0, 0) and report[4] == (0, 0, 0)
    kept = contamination.drop_contaminated(docs, items)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {1, 3, 4, 5}
    assert contamination.cut_passages(docs, items).where("doc_id = 0").first().text == "Before after"


def test_nearest_is_exact_on_few_vectors(spark):
    pick = random.Random(4)
    rows = [(i, [pick.gauss(0, 1) for _ in range(6)]) for i in range(60)]
    rows += [(60, rows[3][1]), (61, None), (62, [0.0] * 6), (63, [float("nan")] * 6)]
    got = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") < 5, 7)
    vectors = dict(rows[:61])
    for query in range(5):
        scores = sorted((-sum(a * b for a, b in zip(vectors[query], v)), i) for i, v in vectors.items() if i != query)
        assert [r.vec_id for r in got.where(F.col("query_id") == query).orderBy("rank").collect()] == [
            i for _, i in scores[:7]]


@pytest.mark.parametrize("frequent", [512, 6, 1])
def test_repeated_lines_match_brute_force(spark, monkeypatch, frequent):
    monkeypatch.setattr(lines, "FREQUENT", frequent)
    monkeypatch.setattr(lines, "CROWD", 2)
    base, pick = sentence(5, 20).split(), random.Random(6)
    texts = ["\n".join([" ".join(base), "ok", sentence(i, 12)]) for i in range(3)]
    texts += [" ".join(base[1:]) + "\n" + sentence(1, 12), " ".join(base[:12]), "", None, "\n\n", "OK!\n- a b c d\na b c d e"]
    # Long texts without line breaks, and many short lines of few different words.
    texts += [" ".join(pick.sample(base * 20 + sentence(7, 300).split(), 500)) for _ in range(12)]
    texts += ["\n".join(" ".join(pick.choices("abcdefghi", k=9)) for _ in range(40)) for _ in range(4)]
    docs = documents(spark, texts)
    gone = {tuple(r) for r in lines.repeated_lines(docs).collect()}
    sets, want = [], set()
    for i, text in enumerate(texts):
        for at, line in enumerate((text or "").split("\n")):
            found = set(re.findall("[a-z0-9]+", line.lower()))
            if found:
                if any(len(found & s) >= 0.8 * len(found | s) for s in sets):
                    want.add((i, at))
                sets.append(found)
    assert gone == want
    kept = lines.drop_repeated_lines(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id: r.text for r in kept.collect()} == {
        i: None if text is None else "\n".join(line for at, line in enumerate(text.split("\n")) if (i, at) not in want)
        for i, text in enumerate(texts)}


def test_shares_of_the_line_keys_split_them_up(spark):
    # Two made-up lines: five rare and five frequent words, and rare words alone.
    nodes = spark.createDataFrame([(1, list(range(10, 20)), 5), (2, list(range(30, 38)), 8)], "line int, prefix array<long>, rare int")
    shares = [[tuple(r) for r in nodes.select("line", F.inline(lines.all_keys(share))).collect()] for share in range(lines.SHARES)]
    found = [key for share in shares for key in share]
    assert len(found) == len(set(found)) == 5 + 5 * 4 // 2 + 8
    assert max(map(len, shares)) <= len(found) / 2


def test_texts_stay_in_place_when_few_documents_go(spark):
    # "grumblefoe" stands in for an insult.
    docs = documents(spark, [sentence(i) + " grumblefoe" * (i % 4 == 0) for i in range(120)] + [sentence(1)])
    labels = docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic")).where("doc_id < 120")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for left, n in ((toxicity.drop_toxic(docs, toxicity.fit(docs, labels)), 91), (near_copies.keep_first_copies(docs), 120)):
            assert "SortMergeJoin" not in left._jdf.queryExecution().executedPlan().toString()
            assert left.count() == n
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_main_text_drops_roles_and_templates(spark):
    page = ("<html><head><title>t</title></head><body><nav>menu</nav><div>Shop {n}<div>Every page says this</div></div>"
            "<p>Text &amp; <b>more</b>\n {n}</p><script>var a='</p>'</script><footer>end</footer></body></html>")
    rows = [(i, "http://h.example/x", page.replace("{n}", str(i))) for i in range(8)]
    rows += [(8, None, None), (9, "http://h.example/y", "<article><h1>A</h1><p>B<p>C</article><p>outside")]
    texts = {r.page_id: r.text for r in main_text.main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert texts[3] == "Shop 3\n\nText & more 3" and texts[8] == "" and texts[9] == "A\n\nB\n\nC"


@pytest.mark.parametrize("html, text", [
    ("<![foo bar]><p>a</p><![if x]>b", "a\n\nb"), ("<![foo", ""),
    ("<div class='content with-sidebar'><article><p>x</p></article></div>", "x"),
    ("<div class=sidebar><p>s</p><article>x</article></div><p>out</p>", "x"),
    ("<article><p>a</p><div class='related-work'>b</div><div class=related>no</div></article>", "a\n\nb"),
    ("<article>a</article><div class=comments><article>me too</article></div>", "a"),
    ("<p class='notice'>n</p><p>keep", "keep"),
    ("<div class=post><header><h1>T</h1></header><p>b</div>", "T\n\nb"),
    ("<form><main>m</main>f</form>", "m"),
])
def test_what_belongs_to_an_article(html, text):
    assert main_text.text_without(main_text.parse(html), set()) == text


@pytest.mark.parametrize("hosts", [20_000, 0])
def test_copies_of_a_page_are_no_template(spark, monkeypatch, hosts):
    monkeypatch.setattr(main_text, "HOSTS", hosts)
    page = "<div><p>Only here</p></div>"
    rows = [(i, "http://h.example/x", page if i < 6 else "<div><p>Other</p></div>") for i in range(7)]
    found = main_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.text for r in found} == {"Only here", "Other"} and len(found) == 7
    assert main_text.main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


@pytest.mark.parametrize("crowded", [5_000, 0])
def test_repeated_bytes_match_brute_force(spark, monkeypatch, crowded):
    monkeypatch.setattr(repeats, "CROWDED", crowded)
    shared = sentence(7, 30)
    texts = [sentence(20 + i, 5) + shared[40:180] + sentence(40 + i, 5) for i in range(8)]
    texts += [shared, "é" + shared[20:] + " end", "ab" * 120, "", None, sentence(8, 50)]
    kept = {r.doc_id: bytes(r.kept) for r in repeats.remove_repeats(documents(spark, texts)).collect()}
    seen = set()
    for i, text in enumerate(texts):
        data = (text or "").encode()
        covered = set()
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                covered.update(range(at, at + 100))
            seen.add(data[at:at + 100])
        assert kept[i] == bytes(b for at, b in enumerate(data) if at not in covered)


def test_near_copies_share_a_class(spark):
    base = sentence(9, 200).split()
    near = base[:100] + ["changed"] + base[101:]
    texts = [" ".join(base), " ".join(near), " ".join(base), sentence(10, 200), "", None, "two words"]
    found = {r.doc_id: r.class_id for r in near_copies.near_copies(documents(spark, texts)).collect()}
    assert found == {0: 0, 1: 0, 2: 0, 3: 3, 4: 4, 5: 4, 6: 6}


@pytest.mark.parametrize("size", [12, 400])
def test_near_copies_find_every_link_of_a_family(spark, size):
    # A template with a moving gap: neighbours are similar, the first and the last text are not.
    base = sentence(11, 120 + size).split()
    texts = [" ".join(base[i // 2:i // 2 + 100] + [f"end{i}"]) for i in range(size)]
    pick = random.Random(3)
    pick.shuffle(texts)
    sets = [{tuple(t.split()[i:i + 5]) for i in range(len(t.split()) - 4)} for t in texts]
    want = [sum(a is not b and len(a & b) >= 0.8 * len(a | b) for b in sets) for a in sets]
    found = {r.doc_id: (r.class_id, r.n_links) for r in near_copies.near_copies(documents(spark, texts)).collect()}
    assert found == {i: (0, n) for i, n in enumerate(want)}


@pytest.mark.parametrize("count", [0, 1, near_copies.COMMON])
def test_near_copies_do_not_depend_on_shingle_counts(spark, monkeypatch, count):
    base = sentence(12, 150).split()
    docs = documents(spark, [" ".join(base[i:i + 100] + [f"end{i}"]) for i in range(40)])
    found = {tuple(r) for r in near_copies.near_copies(docs).select("doc_id", "class_id", "n_links").collect()}
    every = sorted(r[0] for r in docs.select(F.explode(near_copies.shingles(F.col("text")))).distinct().collect())
    some = np.array(every[::2] if count else [], dtype=np.int64)
    monkeypatch.setattr(near_copies, "shingle_ranks", lambda texts: (some, np.full(len(some), count)))
    assert {tuple(r) for r in near_copies.near_copies(docs).select("doc_id", "class_id", "n_links").collect()} == found
    assert {n for _, _, n in found} != {0}


def test_toxicity_holds_few_words_at_once(monkeypatch):
    class Long:
        def compress(self, window):
            return window

    monkeypatch.setattr(toxicity, "compressor", lambda content, table_log: Long())
    texts = (" ".join(f"w{n}" for n in range(at, at + 1000)) for at in range(0, 700_000, 1000))  # made-up words
    tracemalloc.start()
    try:
        assert not any(toxicity.ToxicityModel(b"bad", b"good").savings(texts))
        assert tracemalloc.get_traced_memory()[1] < 60e6
    finally:
        tracemalloc.stop()


def test_toxicity_separates_marked_texts(spark):
    # "grumblefoe" stands in for an insult.
    texts = [sentence(i) + (" grumblefoe" if i % 4 == 0 else "") for i in range(200)] + ["", None]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(120)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score_documents(docs, toxicity.fit(docs, labels)).collect()}
    assert all((scores[i] >= toxicity.THRESHOLD) == (i % 4 == 0) for i in range(200)) and scores[200] == scores[201] < 0.5


def filled(sizes, weights, budget, most):
    """Water-filling by repetition: clamp what is above its cap, share the rest anew."""
    full, target = set(), {}
    while True:
        left = budget - sum(most * sizes[s] for s in full)
        rest = sum(weights[s] for s in sizes if s not in full)
        target = {s: most * sizes[s] if s in full else left * weights[s] / rest for s in sizes}
        above = {s for s in sizes if s not in full and target[s] > most * sizes[s]}
        if not above:
            return target
        full |= above


@pytest.mark.parametrize("counts", [(5, 5, 5, 5), (1, 30, 2, 9), (40, 1, 1, 1)])
def test_mix_meets_water_filled_targets(spark, counts):
    rows = [(100 * s + i, "w " * 7, name) for s, name in enumerate("abcd") for i in range(counts[s])]
    mixed = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string")).cache()
    sizes = {name: 7 * counts[s] for s, name in enumerate("abcd")}
    want = filled(sizes, dict(zip("abcd", (3, 1, 2, 3))), 1.5 * sum(sizes.values()), 2)
    for row in mixed.groupBy("source").agg(F.max("_target").alias("target"), F.sum("_taken").alias("taken")).collect():
        assert row.target == pytest.approx(want[row.source]) and abs(row.taken - row.target) <= 1
    copies = mixing.repeated_documents(mixed)
    assert copies.select(F.sum(F.size(F.split(F.trim("text"), " ")))).first()[0] == mixed.agg(F.sum("_taken")).first()[0]


def test_licences_are_found_by_digest(spark):
    mit = licences.known_licences(spark).where("license_id = 'MIT' and length(text) > 500").first().text
    texts = ["Copyright (c) 2020 Jo Example\n" + mit.upper(), "Intro.\nreleased under MIT licence", mit[:200], "", None]
    found = licences.scan_licences(documents(spark, texts), licences.known_licences(spark)).collect()
    assert {r.doc_id: (r.license_id, r.notices) for r in found} == {
        0: ("MIT", []), 1: (None, ["MIT"]), 2: (None, []), 3: (None, []), 4: (None, [])}


def test_common_licences_are_known(spark):
    known = licences.known_licences(spark)
    ids = ["Apache-2.0", "BSD-3-Clause", "CC0-1.0", "GPL-3.0-only", "LGPL-2.1-only", "MPL-2.0"]
    texts = [(licences.KNOWN / f"{name}.txt").read_text("utf-8").replace("\n", "\r\n") for name in ids]
    texts += ["Intro.\nThis project is licensed under the Apache License 2.0", "SPDX-License-Identifier: MPL-2.0"]
    found = {r.doc_id: (r.license_id, r.notices) for r in licences.scan_licences(documents(spark, texts), known).collect()}
    assert [found[i][0] for i in range(len(ids))] == ids
    assert found[6] == (None, ["Apache-2.0"]) and found[7] == ("MPL-2.0", ["MPL-2.0"])


@pytest.mark.parametrize("head", ["MIT License\n\nCopyright (c) 2024 Jo Example\n\n", "The MIT License (MIT)\n\nCopyright Jo Example\n\n",
                                  "Copyright (c) Example Works, Inc. and its contributors\n", "\n"])
def test_usual_heads_of_a_licence_file(spark, head):
    known = licences.known_licences(spark)
    mit = known.where("license_id = 'MIT' and length(text) > 500").first().text
    found = licences.scan_licences(documents(spark, [head + mit[mit.index("Permission"):]]), known).first()
    assert found.license_id == "MIT"


def test_empty_tables(spark):
    docs = documents(spark, ["x"]).where("doc_id < 0")
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (personal_data.personal_data(docs), contamination.contamination_report(docs, items),
                   lines.drop_repeated_lines(docs), repeats.remove_repeats(docs), near_copies.near_copies(docs),
                   mixing.mix(docs), licences.scan_licences(docs, licences.known_licences(spark))):
        assert result.count() == 0

"""The quality ledger on small made-up texts, against a plain restatement of its measurements."""

from __future__ import annotations

import random
import re

from tubelens.llm import quality


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    inside = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(line in lines[:i] for i, line in enumerate(lines)), len(inside))


def test_measurements_match_a_plain_reading(spark):
    pick = random.Random(2)
    texts = [" ".join(pick.choice(["a", "b", "é#", "long\x1cword", "\u00a0"]) + pick.choice(["", "\n", "\t"])
                      for _ in range(pick.randint(0, 60))) for _ in range(120)]
    texts += ["", None, " \n ", "same line\nsame line\n\n\nsame line ", "x " * 3000]
    docs = spark.createDataFrame([(i, text, 5) for i, text in enumerate(texts)], "doc_id long, text string, n_words int")
    found = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
             for r in quality.measure(docs).collect()}
    assert found == {i: plain(text) for i, text in enumerate(texts)}


def test_policies_and_ablation_read_the_stored_bits(spark):
    good = " ".join(f"word{i}" for i in range(30))
    # Invented junk: too short, repeated, full of symbols, and short with symbols.
    texts = [good, "too short", good + " " + good, good.replace(" ", "$$ "), "a$$$ b", None]
    docs = spark.createDataFrame([(i, text, i) for i, text in enumerate(texts)], "doc_id long, text string, failures int")
    rules = quality.ledger(docs).checkpoint()
    kept = quality.apply_policy(docs, rules)
    assert kept.columns == docs.columns and [r.doc_id for r in kept.collect()] == [0]
    assert {r.doc_id for r in quality.apply_policy(docs, rules, quality.BASE).collect()} == {0, 3}
    counts = {(r.policy, r.rule): (r.failed, r.only) for r in quality.ablation(rules).collect()}
    assert counts["base", "few_words"] == (3, 3) and counts["base", "repeated_windows"] == (1, 1)
    assert counts["standard-1", "symbols"] == (2, 1) and counts["standard-1", "few_words"] == (3, 2)


def test_empty_ledger(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert quality.ledger(docs).count() == 0
    assert {(r.failed, r.only) for r in quality.ablation(quality.ledger(docs)).collect()} == {(0, 0)}

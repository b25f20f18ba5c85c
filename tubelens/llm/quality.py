"""Quality rules as a ledger of failure bits.

``measure`` reads every text once and takes its measurements.  ``ledger`` holds
them against every rule of ``RULES`` and stores one bit per failed rule, beside
the measurements.  Policies are versioned choices of rules: applying one, or
another later, is a bit mask over the stored ledger and reads no text again.
``ablation`` tells from the same bits what each rule of a policy costs.

Words are stretches without ASCII white space, lines end at line feeds.  A null
text has no words and is measured like an empty one, so it fails ``few_words``.
Repeated rows are measured one by one; an empty table gives an empty ledger.
Other columns of the documents take no part, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 5
SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
NOT_LETTERS = bytes(code for code in range(128) if not chr(code).isalpha())
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_letters")

# Name of each rule and when a text fails it.  A rule's place is its bit in every
# stored ledger: add new ones at the end, and never change or move one.
RULES = (
    ("few_words", "n_words < 10"),
    ("repeated_windows", "100 * n_repeat_words > 20 * n_words"),
    ("short_words", "word_chars < 2 * n_words"),
    ("long_words", "word_chars > 20 * n_words"),
    ("symbols", "10 * n_symbols > n_words"),
    ("repeated_lines", "2 * n_dup_lines > n_lines"),
    ("few_letters", "2 * n_letters < word_chars"),
)


@dataclass(frozen=True)
class Policy:
    """A named version of the rules that a text must pass to be kept."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << bit(rule) for rule in self.rules)


def bit(rule: str) -> int:
    return [name for name, _ in RULES].index(rule)


BASE = Policy("base", ("few_words", "repeated_windows"))
STANDARD = Policy("standard-1", tuple(name for name, _ in RULES))


def repeated_words(words: list[bytes]) -> int:
    """Words inside windows of ``WINDOW`` words that the text holds more than once, the first time included."""
    if len(words) <= WINDOW:
        return 0
    hashed = np.fromiter(map(hash, words), dtype=np.int64, count=len(words)).view(np.uint64)
    starts = len(words) - WINDOW + 1
    windows = np.zeros(starts, dtype=np.uint64)
    for at in range(WINDOW):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + (hashed[at:at + starts] ^ (hashed[at:at + starts] >> np.uint64(29)))
    ordered = np.sort(windows)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return 0
    inside = np.zeros(len(words) + 1, dtype=np.int64)
    found = np.flatnonzero(np.isin(windows, again))
    inside[found] += 1
    inside[found + WINDOW] -= 1
    return int((inside.cumsum() > 0).sum())


def measurements(text: str | None) -> tuple[int, ...]:
    """The ``MEASURES`` of one text; every character outside ASCII counts as a letter."""
    text = text or ""
    data = text.encode("utf-8", "replace")
    words = data.split()

    def count(characters: bytes) -> int:
        return len(data) - len(data.translate(None, characters))

    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return (len(words), len(text) - count(SPACES.encode()), count(SYMBOLS.encode()), len(lines),
            len(lines) - len(set(lines)), repeated_words(words), len(text) - count(NOT_LETTERS))


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the measurements of every text."""
    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = pd.DataFrame([measurements(text) for text in batch["text"]], columns=MEASURES, dtype="int64")
            yield pd.concat([batch["doc_id"], found], axis=1)

    return docs.select("doc_id", "text").mapInPandas(
        each, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, " + ", ".join(f"{m} long" for m in MEASURES))


def ledger(docs: DataFrame) -> DataFrame:
    """The measurements of every text and ``failures``, a bit for each rule it fails."""
    failures = sum((F.when(F.expr(fails), F.lit(1 << at)).otherwise(0) for at, (_, fails) in enumerate(RULES)), F.lit(0))
    return measure(docs).withColumn("failures", failures.cast("long"))


def fails(policy: Policy) -> Column:
    """Whether a row of a ledger fails any rule of ``policy``."""
    return F.col("failures").bitwiseAND(F.lit(policy.mask)) != 0


def apply_policy(docs: DataFrame, rules: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """The rows of ``docs`` that ``policy`` keeps by the ledger ``rules``, with their own columns."""
    return docs.join(rules.where(fails(policy)).select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def ablation(rules: DataFrame, policies: tuple[Policy, ...] = (BASE, STANDARD)) -> DataFrame:
    """Per policy version and rule, from one pass over the ledger.

    ``failed``: texts that fail the rule; ``only``: texts that fail no other rule
    of the policy, so the policy without this rule would keep them.
    """
    failed = F.col("failures")
    asked = [(p, rule, 1 << bit(rule)) for p in policies for rule in p.rules]
    counts = rules.agg(*[F.struct(
        F.lit(policy.version).alias("policy"), F.lit(rule).alias("rule"),
        F.count_if(failed.bitwiseAND(F.lit(mine)) != 0).alias("failed"),
        F.count_if(failed.bitwiseAND(F.lit(policy.mask)) == mine).alias("only")).alias(f"c{at}")
        for at, (policy, rule, mine) in enumerate(asked)])
    return counts.select(F.inline(F.array(*counts.columns)))

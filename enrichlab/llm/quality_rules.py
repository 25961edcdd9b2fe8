"""Weakly supervised quality filter: rules vote, and a label model weighs their votes.

No single rule decides about a text.  Each rule votes good or bad, or abstains
where it can't tell.  Expectation-maximisation over all documents estimates how
often each rule gives each vote on good and on faulty texts, and the posterior
probability of a good text replaces the usual demand that all rules pass.  The
votes of all documents are first counted by pattern, so the estimate covers
every document and costs as many rows as there are patterns.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichlab.llm.tables import read
from enrichlab.llm.words import WHITESPACE, Words, combine, map_texts, split_words

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_stutters", "n_upper", "n_exclaims", "n_letters")


def _repeat_words(words: Words) -> np.ndarray:
    """Words of each text in a window that its text holds twice or more."""
    at, hashes = words.windows(REPEAT_WINDOW)
    hashes = combine(hashes, words.text_of[at].astype(np.uint64))
    ordered = np.sort(hashes)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    covered = np.zeros(len(words.hashes) + 1, np.int64)
    if len(twice):
        place = np.minimum(np.searchsorted(twice, hashes), len(twice) - 1)
        starts = at[twice[place] == hashes]
        np.add.at(covered, starts, 1)
        np.add.at(covered, starts + REPEAT_WINDOW, -1)
    return words.per_text(np.cumsum(covered[:-1]) > 0)


def _stutters(words: Words) -> np.ndarray:
    """Words of each text that equal the word before them."""
    same = np.zeros(len(words.hashes), bool)
    same[1:] = (words.hashes[1:] == words.hashes[:-1]) & (words.text_of[1:] == words.text_of[:-1])
    return words.per_text(same)


def _repeat_lines(texts: pa.Array, words: Words) -> np.ndarray:
    """Lines with a word that equal an earlier line of their text."""
    lines = split_words(texts, separators=b"\n")
    full = np.searchsorted(words.starts, lines.starts) < np.searchsorted(words.starts, lines.ends)
    owner = lines.text_of
    key = combine(lines.hashes, owner.astype(np.uint64))[full]
    _, first = np.unique(key, return_index=True)
    n = len(words.bounds) - 1
    return np.bincount(owner[full], minlength=n) - np.bincount(owner[full][first], minlength=n)


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """What the rules look at, for each text; a null text counts as empty."""
    words = split_words(texts)
    data = words.data
    apart = np.zeros(256, bool)
    apart[list(WHITESPACE)] = True
    symbol = np.zeros(256, bool)
    symbol[list(SYMBOLS)] = True
    return {
        "n_words": words.counts,
        "word_chars": words.bytes_per_text(~apart[data] & ((data & 0xC0) != 0x80)),
        "n_symbols": words.bytes_per_text(symbol[data]),
        "n_dup_lines": _repeat_lines(texts, words),
        "n_repeat_words": _repeat_words(words),
        "n_stutters": _stutters(words),
        "n_upper": words.bytes_per_text((data >= 65) & (data <= 90)),
        "n_exclaims": words.bytes_per_text(data == ord("!")),
        "n_letters": words.bytes_per_text(((data | 32) >= 97) & ((data | 32) <= 122)),
    }


@dataclass(frozen=True)
class Rule:
    """Votes bad (-1) or good (1) where its condition holds, and abstains (0) elsewhere."""

    name: str
    bad: str
    good: str


RULES = (
    Rule("symbols", "n_symbols > 0.1 * n_words", "n_symbols < 0.02 * n_words"),
    Rule("repeats", "n_repeat_words > 0.3 * n_words", "n_repeat_words < 0.05 * n_words"),
    Rule("stutters", "n_stutters > 0.3 * n_words", "n_stutters < 0.05 * n_words"),
    Rule("lines", "n_dup_lines >= 3", "n_dup_lines = 0 AND n_words >= 50"),
    Rule("word_length", "word_chars > 12 * n_words OR word_chars < 2.5 * n_words", "word_chars BETWEEN 3 * n_words AND 9 * n_words"),
    Rule("capitals", "n_upper > 0.5 * n_letters", "n_upper < 0.2 * n_letters"),
    Rule("exclamations", "n_exclaims > 0.3 * n_words", "n_exclaims < 0.05 * n_words"),
)


def votes(rules: tuple[Rule, ...] = RULES) -> Column:
    """The rules' votes as one text of a digit per rule: 0 bad, 1 none, 2 good."""
    return F.concat(*[
        F.when(F.expr(r.bad), "0").when(F.expr(r.good), "2").otherwise("1") for r in rules
    ])


@dataclass(frozen=True)
class LabelModel:
    """What the votes say about the rules and about each pattern of votes."""

    quality: np.ndarray  # for each pattern, the probability that the text is good
    detections: np.ndarray  # for each rule, how often it votes bad on texts with its fault
    false_alarms: np.ndarray  # and on all others


def fit_label_model(patterns: list[str], counts: list[int], passes: int = 1000) -> LabelModel:
    """Estimate how accurate each rule is and which patterns of votes good texts show.

    Bad texts mostly show one fault, so that most rules vote good on them.  The model
    therefore has one class of good texts and, for each rule, one class of texts with
    its fault.  A rule has two accuracies: how often it votes bad on texts with its
    fault, and how often on any others, over the texts where it doesn't abstain.  The
    second is what tells an unreliable rule: it also votes bad on texts with other
    faults, as often as on the rest, while real faults seldom meet.

    Expectation-maximisation starts undecided, with a text that has bad votes half in
    the good class and half in those of the rules.  Weak prior counts keep every vote
    possible and favour rules that find their fault.
    """
    table = np.array([[int(v) for v in p] for p in patterns])
    weight = np.array(counts, float)[:, None]
    bad, fine = (table == 0).astype(float), (table == 2).astype(float)
    votes = bad.sum(axis=1, keepdims=True)
    share = np.hstack([np.where(votes > 0, 0.5, 1.0), bad / np.maximum(2 * votes, 1)])
    for _ in range(passes):
        own = weight * share[:, 1:]
        others = weight - own
        detections = ((own * bad).sum(axis=0) + 9) / ((own * (bad + fine)).sum(axis=0) + 10)
        false_alarms = ((others * bad).sum(axis=0) + 0.01) / ((others * (bad + fine)).sum(axis=0) + 1)
        clean = bad * np.log(false_alarms) + fine * np.log(1 - false_alarms)
        faulty = bad * np.log(detections) + fine * np.log(1 - detections)
        total = clean.sum(axis=1, keepdims=True)
        fit = np.hstack([total, total - clean + faulty]) + np.log((weight * share).sum(axis=0) + 0.1)
        now = np.exp(fit - fit.max(axis=1, keepdims=True))
        now /= now.sum(axis=1, keepdims=True)
        done = np.abs(now - share).max() < 1e-7
        share = now
        if done:
            break
    return LabelModel(share[:, 0], detections, false_alarms)


def judge_quality(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Measure every document, and keep those that are probably good.

    Reads `doc_id` and `text` and returns `doc_id`, the measures, `base_failed`
    (under 20 words, or over 30% of the words in repeated windows), `quality` (the
    posterior probability of a good text) and `kept`.  A null, empty or blank text
    has no words and fails.  Repeated rows keep their rows; other columns are ignored.
    """
    measured = map_texts(
        docs.select("doc_id", "text"), lambda batch: measure(batch.column("text")),
        [(name, "bigint") for name in MEASURES], ["doc_id"],
    ).withColumn("votes", votes())
    counted = measured.where("n_words > 0").groupBy("votes").count().orderBy("votes").collect()
    quality = F.lit(0.0)
    if counted:
        good = fit_label_model([r["votes"] for r in counted], [r["count"] for r in counted]).quality
        known = F.create_map(*[F.lit(x) for r, p in zip(counted, good, strict=True) for x in (r["votes"], float(p))])
        quality = F.coalesce(known[F.col("votes")], quality)
    return measured.withColumn("quality", quality).withColumn(
        "base_failed", F.expr("n_words < 20 OR 100 * n_repeat_words > 30 * n_words")
    ).select(
        "doc_id", *MEASURES, "quality", "base_failed",
        (~F.col("base_failed") & (F.col("quality") >= threshold)).alias("kept"),
    )


def weak_supervision_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and the verdict of the weighed rules for every document."""
    return judge_quality(read(spark, data_dir, "documents"))

"""Document quality by weak supervision: noisy rules vote, their accuracies are estimated, not set.

Each rule reads a few measures of a text and votes good (1), bad (0) or abstains (NULL). No rule
is trusted on its own. Expectation-maximisation over the counts of equal vote patterns estimates
how often each rule is right, and each document gets the posterior probability of being good. The counts hold at most 3 ** rules rows whatever the corpus size.

NULL text counts as empty. An empty table gives an empty result. Repeated rows are judged alike.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qualitas.llm.text import SPACE_CLASS, packed, unpacked, whole_text, words
from qualitas.session import shared_dir

WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
ITERATIONS = 10
#: Rules are noisy but never misleading: a bad vote always speaks against a text, if only a little.
LEAST_ACCURACY = 0.55


def with_measures(df: DataFrame, text: Column) -> DataFrame:
    """Append the measures of ``text``.

    ``n_words``; ``word_chars``, code points in words; ``n_symbols``, characters of ``#*$%&|<>``;
    ``n_dup_lines``, lines with a word that equal an earlier line; ``n_repeat_words``, words inside
    five-word windows that occur at least twice in the text, their first occurrence included.
    """
    df = df.withColumns({"text_": text}).withColumns({
        "words_": words(F.col("text_")),
        "lines_": F.filter(F.split("text_", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
    })
    # Hashes of the windows, in order. Only texts with a repeated hash take the longer way below.
    at = lambda i, k: F.get("words_", i + k)
    df = df.withColumn("windows_", F.when(
        F.size("words_") >= WINDOW,
        F.transform(F.sequence(F.lit(0), F.size("words_") - WINDOW),
                    lambda i: F.xxhash64(*[at(i, k) for k in range(WINDOW)])),
    ))
    df = df.withColumn("sorted_", F.when(
        F.size(F.array_distinct("windows_")) < F.size("windows_"),
        F.sort_array(F.transform("windows_", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
    ))
    same = lambda p, k: F.coalesce(F.get("sorted_", k)["h"] == p["h"], F.lit(False))
    df = df.withColumn("starts_", F.sort_array(F.transform(
        F.filter("sorted_", lambda p, k: ((k > 0) & same(p, F.greatest(k - 1, F.lit(0)))) | same(p, k + 1)),
        lambda p: p["i"],
    )))
    # Each repeated window covers its words up to the next repeated window.
    covered = F.aggregate(
        F.transform("starts_", lambda i, k: F.least(F.coalesce(F.get("starts_", k + 1) - i, F.lit(WINDOW)), F.lit(WINDOW))),
        F.lit(0), lambda total, n: total + n,
    )
    return df.withColumns({
        "n_words": F.size("words_").cast("long"),
        "word_chars": F.length(F.array_join("words_", "")).cast("long"),
        "n_symbols": F.length(F.regexp_replace("text_", r"[^#*$%&|<>]+", "")).cast("long"),
        "n_dup_lines": (F.size("lines_") - F.size(F.array_distinct("lines_"))).cast("long"),
        "n_lines": F.size("lines_").cast("long"),
        "n_repeat_words": F.coalesce(covered, F.lit(0)).cast("long"),
    }).drop("text_", "words_", "lines_", "windows_", "sorted_", "starts_")


MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_lines", "n_repeat_words")


def base_failed() -> Column:
    """Too short, or more than a fifth of the words in repeated windows."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def rule_votes() -> dict[str, Column]:
    """Each rule's vote from the measures: 0 bad, 1 good, NULL where it abstains.

    A fault is evidence against a text, but its absence is none for it. So most rules can only
    vote bad, and two that look at the whole text can vote good.
    """
    n, lines = F.greatest(F.col("n_words"), F.lit(1)), F.greatest(F.col("n_lines"), F.lit(1))
    mean_length = F.col("word_chars") / n
    faults = {
        "few_words": F.col("n_words") < 20,
        "odd_words": (mean_length < 2.5) | (mean_length > 12),
        "symbols": F.col("n_symbols") > 0.1 * n,
        "repeated_lines": F.col("n_dup_lines") > 0.3 * lines,
        "repeated_words": F.col("n_repeat_words") > 0.2 * n,
    }
    prose = (F.col("n_words") >= 50) & mean_length.between(3, 10) & (F.col("n_symbols") <= 0.03 * n)
    fresh = (n >= 4 * lines) & (F.col("n_dup_lines") <= 0.1 * lines) & (F.col("n_repeat_words") <= 0.05 * n) & (F.col("n_symbols") <= 0.05 * n)
    return {k: F.when(v, 0) for k, v in faults.items()} | {"prose": F.when(prose, 1), "fresh": F.when(fresh, 1)}


@dataclass(frozen=True)
class VoteModel:
    """Per rule, how often its votes are right."""

    accuracy: dict[str, float]

    def posterior(self, votes: dict[str, Column]) -> Column:
        """Probability that a document with these votes is good; one half without any vote."""
        odds = F.lit(0.0)
        for name, vote in votes.items():
            weight = math.log(self.accuracy[name] / (1 - self.accuracy[name]))
            odds = odds + F.when(vote == 1, weight).when(vote == 0, -weight).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))


def fit_votes(measured: DataFrame, iterations: int = ITERATIONS, start: float = 0.8) -> VoteModel:
    """Estimate the rules' accuracies from the votes alone, over every document.

    Good and bad are held equally likely before any vote, so that a fault which only one rule can
    see isn't outvoted by the share of good documents. No accuracy falls below ``LEAST_ACCURACY``:
    a fault that mostly occurs in otherwise good texts would else count as a merit.
    """
    shared_dir(measured.sparkSession)
    votes = rule_votes()
    patterns = measured.select(*[v.alias(k) for k, v in votes.items()]).groupBy(*votes).count().coalesce(1).checkpoint()
    model = VoteModel(dict.fromkeys(votes, start))
    columns = {k: F.col(k) for k in votes}
    for _ in range(iterations):
        good = model.posterior(columns)
        sums = []
        for k in votes:
            right = F.when(F.col(k) == 1, good).when(F.col(k) == 0, 1 - good)
            sums += [F.sum(F.col("count") * right).alias(f"{k}_right"), F.sum(F.when(F.col(k).isNotNull(), F.col("count"))).alias(f"{k}_all")]
        row = patterns.agg(*sums).first()
        # Ten pseudo-votes keep the estimates of rarely voting rules off 0 and 1.
        shares = {k: ((row[f"{k}_right"] or 0) + 10 * start) / ((row[f"{k}_all"] or 0) + 10) for k in votes}
        model = VoteModel({k: max(LEAST_ACCURACY, share) for k, share in shares.items()})
    return model


def judged(measured: DataFrame, model: VoteModel, threshold: float = 0.5) -> DataFrame:
    """Append ``base_failed``, ``quality`` (posterior probability) and ``kept``."""
    return measured.withColumns({"base_failed": base_failed(), "quality": model.posterior(rule_votes())}).withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= threshold)
    )


def good_documents(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` worth keeping, with all their columns."""
    rows = packed(docs)
    measured = with_measures(rows, whole_text("document.text"))
    model = fit_votes(measured)
    # A filter on measures would be pushed below them, with every measure written out inside it once
    # per use. Spark moves no filter below a row number, so the measures are worked out once.
    numbered = measured.withColumn("number_", F.monotonically_increasing_id())
    return unpacked(judged(numbered, model, threshold).filter("kept and number_ >= 0"))

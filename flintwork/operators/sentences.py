"""Sentences of long texts, with abbreviations learned from the texts themselves.

A full stop after an abbreviation ends no sentence. Abbreviations show in two ways over a whole corpus:
they hardly ever occur without their full stop, and the word after it often starts in lower case. Both
are measured as likelihood ratios against what full stops do after all words.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flintwork.functions.text import SENTENCE
from flintwork.operators.relational import computed_once

# A word, and a full stop with the start of what follows, if there is one.
WORD_AND_STOP = r"(\p{L}+)(?=(\.\s+\S)?)"
# How often abbreviations have their full stop, and how often lower case follows it.
STOPPED, LOWER = 0.99, 0.5
# A likelihood ratio that chance exceeds once in a thousand words.
LEAST_RATIO = 10.83
MOST_ABBREVIATIONS = 20_000


def likelihood_ratio(hits: Column, misses: Column, expected: float, usual: float) -> Column:
    """Twice the logarithm of how much likelier the counts are at the ``expected`` rate than at the ``usual`` one."""
    usual = min(max(usual, 1e-6), 1 - 1e-6)
    return 2 * (hits * math.log(expected / usual) + misses * math.log((1 - expected) / (1 - usual)))


def learn_abbreviations(texts: DataFrame, text: str = "text", most: int = MOST_ABBREVIATIONS) -> list[str]:
    """Words, in lower case, whose full stop does not end a sentence; the ``most`` frequent ones if there are more."""
    marks = F.arrays_zip(*[F.regexp_extract_all(F.col(text), F.lit(WORD_AND_STOP), i).alias(name) for i, name in ((1, "word"), (2, "stop"))])
    stopped = F.col("stop") != ""
    words = texts.select(F.inline(marks)).groupBy(F.lower("word").alias("word")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(stopped).alias("stops"),
        F.count_if(stopped & F.col("stop").rlike(r"\p{Ll}\z")).alias("lower")).cache()
    # Words that mostly go without a full stop show what follows the end of a sentence.
    ordinary = 2 * F.col("stops") < F.col("n")
    total = words.agg(F.sum("n").alias("n"), F.sum("stops").alias("stops"), F.sum(F.when(ordinary, F.col("stops"))).alias("ends"),
                      F.sum(F.when(ordinary, F.col("lower"))).alias("lower")).first()
    if not total.stops:
        return []
    found = words.filter(
        (likelihood_ratio(F.col("stops"), F.col("n") - F.col("stops"), STOPPED, total.stops / total.n) > LEAST_RATIO)
        & (likelihood_ratio(F.col("lower"), F.col("stops") - F.col("lower"), LOWER, (total.lower or 0) / (total.ends or 1)) > LEAST_RATIO))
    kept = [row.word for row in found.orderBy(F.desc("stops"), "word").limit(most).collect()]
    words.unpersist()
    return kept


def split_sentences(texts: DataFrame, key: str, abbreviations: list[str], text: str = "text") -> DataFrame:
    """One row per sentence: ``key``, ``sentence_no`` from 0, and the ``sentence`` without white space at its ends.

    A sentence ends after a run of '.', '!' and '?' before white space or the end of the text, unless the run
    is one full stop after an abbreviation. Null and blank texts have no sentences.
    """
    parts = F.regexp_extract_all(F.col(text), F.lit(SENTENCE), 1)
    cut = computed_once(texts.filter(F.col(text).isNotNull()), [key], [parts.alias("parts")]).filter(F.size("parts") > 0)
    last = F.size("parts") - 1

    def ends(i: Column) -> Column:
        word = F.lower(F.regexp_extract(F.get("parts", i), r"(\p{L}+)\.\z", 1))
        return (i == last) | ~word.isin(abbreviations) if abbreviations else F.lit(True)

    placed = computed_once(cut, [key, "parts"], [F.filter(F.sequence(F.lit(0), last), ends).alias("ends")])
    # Each sentence runs from the part after the last end to its own.
    whole = F.transform("ends", lambda end, i: F.regexp_replace(F.array_join(F.slice(
        "parts", F.when(i == 0, 0).otherwise(F.get("ends", i - 1) + 1) + 1,
        end - F.when(i == 0, -1).otherwise(F.get("ends", i - 1))), ""), r"^\s+|\s+\z", ""))
    return placed.select(key, F.posexplode(F.filter(whole, lambda s: s != "")).alias("sentence_no", "sentence"))

"""Rules that turn a word into its base form, learned from examples by their endings.

An example says what to cut from the end of a form and what to add. Every ending of the form that is long
enough to hold the cut votes for that rule, and a new word follows the rule of its longest known ending.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flintwork.operators.lookup import broadcast_if_small


def ending(word: Column, length: Column) -> Column:
    """The last ``length`` characters of a word."""
    return F.substring(word, F.char_length(word) - length + 1, length)


def learn_rules(pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The rule of each ending (``suffix``, ``cut``, ``add``) among the pairs ``form`` and ``lemma`` of each group of ``by``.

    The most frequent rule wins, of equal ones that which cuts least.
    """
    form, lemma = F.col("form"), F.col("lemma")
    shared = F.size(F.filter(F.sequence(F.lit(0), F.least(F.char_length(form), F.char_length(lemma))),
                             lambda n: F.substring(form, F.lit(1), n) == F.substring(lemma, F.lit(1), n))) - 1
    cut = F.char_length(form) - shared
    votes = (pairs.select(*by, "form", cut.alias("cut"), F.substring(lemma, shared + 1, F.char_length(lemma)).alias("add"))
             .select(*by, "cut", "add", "form", F.explode(F.sequence(F.col("cut"), F.char_length("form"))).alias("length"))
             .groupBy(*by, ending(F.col("form"), F.col("length")).alias("suffix"), "cut", "add").agg(F.count(F.lit(1)).alias("votes")))
    best = votes.groupBy(*by, "suffix").agg(F.max_by(F.struct("cut", "add"), F.struct("votes", -F.col("cut"), "add")).alias("rule"))
    return best.select(*by, "suffix", "rule.cut", "rule.add")


def base_forms(words: DataFrame, rules: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Distinct ``word`` values (in each group of ``by``) with their ``predicted`` base form; without a rule, the word itself."""
    words = words.select(*by, "word").distinct()
    tried = words.select(*by, "word", F.explode(F.sequence(F.lit(0), F.char_length("word"))).alias("length"))
    tried = tried.withColumn("suffix", ending(F.col("word"), F.col("length")))
    found = tried.join(broadcast_if_small(rules), [*by, "suffix"]).groupBy(*by, "word").agg(
        F.max_by(F.struct("cut", "add"), "length").alias("rule"))
    stem = F.substring(F.col("word"), F.lit(1), F.char_length("word") - F.col("rule.cut"))
    changed = found.select(*by, "word", F.concat(stem, F.col("rule.add")).alias("predicted"))
    return words.join(changed, [*by, "word"], "left").select(*by, "word", F.coalesce("predicted", "word").alias("predicted"))

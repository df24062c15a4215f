"""Spelling variants of words that differ by one letter, found by permuterm rotations.

A word gets an end mark and is written in all its rotations. Two words that differ in one letter share the rotation that
begins behind this letter, up to the letter itself, which comes last: they meet under that prefix. A word with one letter
more meets the shorter word under a whole rotation of the shorter one. So every group of words to compare lies in one run
of the sorted rotations, and no run is longer than the alphabet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workflux.session import checkpoint_ready

#: Stands behind the last letter; words don't hold it.
END = "\x00"


def _rotations(word: Column) -> Column:
    """All rotations of a word with its end mark, whole and without their last letter.

    `whole` tells them apart. `first` is false where the letter before the missing one equals it: leaving out either gives
    the same shorter word, which counts once.
    """
    length, letter = F.char_length(word), lambda at: F.substring(word, at, 1)
    turned = lambda at, skipped: F.concat(F.substring(word, at + skipped, length), F.lit(END), F.substring(word, 1, at - 1))
    whole = F.transform(F.sequence(F.lit(1), length + 1), lambda at: F.struct(turned(at, F.lit(0)).alias("prefix"), F.lit(True).alias("whole"), F.lit(False).alias("first")))
    part = F.transform(F.sequence(F.lit(1), length), lambda at: F.struct(turned(at, F.lit(1)).alias("prefix"), F.lit(False).alias("whole"), ((at == 1) | (letter(at) != letter(at - 1))).alias("first")))
    return F.concat(whole, part)


def near_words(words: DataFrame) -> DataFrame:
    """How many of the `words` (word, n) differ from each by one letter, and the most frequent of them.

    A letter may be inserted, deleted or replaced. Words without such a neighbour have no row. Returns word, n_near, and
    nearest, a struct of `less` (its count, negative) and `word`; of equally frequent neighbours it is the smallest.
    """
    rotations = words.select("word", "n", F.explode(_rotations(F.col("word"))).alias("turn")).select("word", "n", "turn.*")
    member = F.struct((-F.col("n")).alias("less"), "word", "whole", "first")
    groups = rotations.groupBy("prefix").agg(F.array_sort(F.collect_list(member)).alias("members")).where(F.size("members") > 1)

    def neighbours(members: Column, own: Column) -> Column:
        replaced = lambda other: ~own["whole"] & ~other["whole"] & (own["word"] != other["word"])
        return F.filter(members, lambda other: replaced(other) | (own["whole"] & other["first"]) | (own["first"] & other["whole"]))

    each = groups.select(F.explode(F.transform("members", lambda own: F.struct(own["word"].alias("word"), neighbours(F.col("members"), own).alias("near")))).alias("x")).select("x.*")
    best = F.get("near", F.lit(0))
    each = each.where(F.size("near") > 0).select("word", F.size("near").alias("near"), F.struct(best["less"].alias("less"), best["word"].alias("word")).alias("nearest"))
    return each.groupBy("word").agg(F.sum("near").alias("n_near"), F.min("nearest").alias("nearest"))


def _roots(links: DataFrame) -> DataFrame:
    """The last word that each `word` leads to by following `root`. Each round doubles the steps taken."""
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        if links.where("moved").isEmpty():
            return links.drop("moved")


def spelling_forms(words: DataFrame, word: str = "word", shortest: int = 6, rarest: int = 5, ratio: int = 5) -> DataFrame:
    """Group the spelling variants of a column of words, one row for each occurrence.

    Words of at least `shortest` code points that occur `rarest` times or more get a row: `n` occurrences, `n_near` of the
    other words are one letter away, and `form` is the most frequent of them (the smallest of several) if it occurs at
    least `ratio` times as often, else null. `form_n` is its count. `root` follows the forms to the last one; it is the
    word itself if it has no form. Nulls are no words. Other columns are ignored. No words give no rows.
    """
    if ratio < 2:
        raise ValueError("forms must be more frequent than their variants, or they could lead in a circle")
    checkpoint_ready(words.sparkSession)
    words = words.select(F.col(word).alias("word")).where(F.char_length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= rarest).checkpoint()
    frequent = -F.col("nearest.less") >= ratio * F.col("n")
    found = words.join(near_words(words), "word", "left").select(
        "word", F.when(frequent, F.col("nearest.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(frequent, -F.col("nearest.less")).alias("form_n")).checkpoint()
    roots = _roots(found.where("form is not null").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

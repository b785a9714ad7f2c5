"""Groups of spelling variants, by composing finite-state machines.

A minimal acceptor A of the vocabulary, a transducer E that makes exactly one edit,
and A again compose to a machine that accepts just the pairs of words one edit apart.
No task holds the whole vocabulary: whichever letter is edited, two such words agree
on the first or on the last half. So the words that reach one state by the same half
make a partition, read forwards or backwards, and the composition starts from that
state with its own part of the acceptor.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.sources import materialize

# Partitions of more words than this are divided at their next letter.
PARTITION_WORDS = 20_000
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PAIR_SCHEMA = "word string, near string, near_n long"


def lower_a_to_z(text: str) -> Column:
    """The text with A-Z alone in lower case.

    ``lower`` does the same, and faster, where a text has no other character
    that it would change or turn into a letter from a to z.
    """
    return F.when(F.col(text).rlike(r"[^\x00-\x7Fß-ÿ]"), F.translate(text, CAPITALS, SMALL)).otherwise(F.lower(text))


def count_words(texts: DataFrame, min_letters: int = 5, min_count: int = 3) -> DataFrame:
    """word and n of every word of at least ``min_letters`` letters that occurs ``min_count`` times.

    A word is a longest run of A-Z, a-z and the letters from U+00C0 to U+00FF. Only
    A-Z are lower-cased. Null texts have no words.
    """
    runs = F.regexp_extract_all("text", F.lit(rf"([A-Za-zÀ-ÿ]{{{min_letters},}})"), 1)
    spelled = texts.select(F.explode(runs).alias("run")).groupBy("run").agg(F.count("*").alias("n"))
    return (
        spelled.groupBy(lower_a_to_z("run").alias("word")).agg(F.sum("n").alias("n"))
        .filter(F.col("n") >= min_count)
    )


class Acceptor:
    """Minimal acceptor of a few words, and its composition with one edit and itself."""

    def __init__(self, words: list[str]):
        self.words = sorted(words)
        self.arcs: list[dict[str, int]] = []
        self.final: list[bool] = []
        self.known: dict[tuple, int] = {}
        self.shared: dict[tuple[int, int], list[str]] = {}
        self.edited: dict[int, list[tuple[str, str]]] = {}
        sys.setrecursionlimit(max(sys.getrecursionlimit(), 10 * max(map(len, self.words)) + 1_000))
        self.start = self.add_state(0, len(self.words), 0)

    def add_state(self, first: int, end: int, at: int) -> int:
        """State that accepts what words ``first`` to ``end`` have from letter ``at`` on; equal states are one."""
        final = len(self.words[first]) == at
        first += final
        arcs = {}
        while first < end:
            letter, last = self.words[first][at], first + 1
            while last < end and self.words[last][at] == letter:
                last += 1
            arcs[letter] = self.add_state(first, last, at + 1)
            first = last
        signature = (final, *arcs.items())
        if signature not in self.known:
            self.known[signature] = len(self.arcs)
            self.arcs.append(arcs)
            self.final.append(final)
        return self.known[signature]

    def common(self, one: int, other: int) -> list[str]:
        """What both states accept: the rest of two words after their edit."""
        key = (one, other) if one <= other else (other, one)
        if key not in self.shared:
            found = [""] if self.final[one] and self.final[other] else []
            others = self.arcs[other]
            for letter, after in self.arcs[one].items():
                if letter in others:
                    found += [letter + rest for rest in self.common(after, others[letter])]
            self.shared[key] = found
        return self.shared[key]

    def pairs(self, state: int) -> list[tuple[str, str]]:
        """Pairs of accepted words that are one edit apart, some of them more than once."""
        if state not in self.edited:
            found = []
            arcs = list(self.arcs[state].items())
            for k, (letter, after) in enumerate(arcs):
                found += [(letter + a, letter + b) for a, b in self.pairs(after)]
                found += [(letter + rest, rest) for rest in self.common(after, state)]
                for other, after_other in arcs[k + 1 :]:
                    found += [(letter + rest, other + rest) for rest in self.common(after, after_other)]
            self.edited[state] = found
        return self.edited[state]


def near_words(words: list[str]) -> set[tuple[str, str]]:
    """Pairs of different words that one inserted, deleted or replaced letter turns into each other."""
    start = len(os.path.commonprefix(words))
    machine = Acceptor([w[max(0, start - 1) :] for w in words])
    front = words[0][: max(0, start - 1)]
    return {(front + a, front + b) for a, b in machine.pairs(machine.start)}


def partitions(vocabulary: DataFrame, partition_words: int = PARTITION_WORDS) -> DataFrame:
    """part, word and n, so that any two words one edit apart meet in a part of bounded size.

    A pair whose longer word has ``size`` letters agrees on the first
    ``size // 2`` letters or else on the last ``size - size // 2``. In a part with too many
    words, pairs that differ in the next letter agree on all that follows, and
    the others agree on that letter too.
    """
    length = F.length("word")
    ways = F.array(*(F.struct((length + more).alias("size"), F.lit(back).alias("back")) for more in (0, 1) for back in (False, True)))
    rows = vocabulary.select("word", "n", F.explode(ways).alias("way")).select("word", "n", "way.*").select(
        "word", "n", "size", "back", F.when(F.col("back"), F.reverse("word")).otherwise(F.col("word")).alias("spelled"),
        F.when(F.col("back"), F.ceil(F.col("size") / 2)).otherwise(F.floor(F.col("size") / 2)).cast("int").alias("known"),
    )
    done = None
    while True:
        shared = F.substring(F.col("spelled"), F.lit(1), F.col("known"))
        rows = materialize(rows.withColumn("part", F.xxhash64("size", "back", "known", shared)))
        large = materialize(rows.groupBy("part").agg(F.count("*").alias("words")).filter(F.col("words") > partition_words).select("part"))
        small = rows.join(large, "part", "left_anti").select("part", "word", "n")
        done = small if done is None else done.union(small)
        if large.isEmpty():
            return done
        rows = rows.join(large, "part", "left_semi")
        tail = F.substring(F.col("spelled"), F.col("known") + 2 - (F.col("size") - F.length("word")), F.length("word"))
        done = done.union(rows.select(F.xxhash64("part", tail).alias("part"), "word", "n"))
        rows = rows.filter(F.length("spelled") > F.col("known")).withColumn("known", F.col("known") + 1).drop("part")


def near_pairs(vocabulary: DataFrame, partition_words: int = PARTITION_WORDS) -> DataFrame:
    """word, near and near_n for every ordered pair of words one edit apart, some of them repeated."""
    parts = partitions(vocabulary, partition_words).repartition("part").sortWithinPartitions("part")

    def compose(rows: list[tuple[int, str, int]]) -> list[tuple[str, str, int]]:
        counts = {word: n for _, word, n in rows}
        found = near_words(list(counts)) if len(counts) > 1 else ()
        return [pair for a, b in found for pair in ((a, b, counts[b]), (b, a, counts[a]))]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: list[tuple[int, str, int]] = []
        for batch in batches:
            found = []
            for part, rows in groupby(zip(batch["part"], batch["word"], batch["n"], strict=True), key=lambda row: row[0]):
                if waiting and waiting[0][0] != part:
                    found += compose(waiting)
                    waiting = []
                waiting += rows
            yield pd.DataFrame(found, columns=["word", "near", "near_n"])
        if waiting:
            yield pd.DataFrame(compose(waiting), columns=["word", "near", "near_n"])

    return parts.mapInPandas(run, PAIR_SCHEMA)


def last_forms(forms: DataFrame) -> DataFrame:
    """word and root: where the links from word to form lead in the end."""
    state = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = state.select(F.col("word").alias("root"), F.col("root").alias("next"))
        followed = materialize(state.join(ahead, "root", "left"))
        state = followed.select("word", F.coalesce("next", "root").alias("root"))
        if followed.filter("next is not null").isEmpty():
            return state


def group_spellings(texts: DataFrame, min_letters: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """The likely correct form of every word of a column ``text``.

    Words are counted as ``count_words`` says. A word's form is the most frequent
    word one edit away (ties: the first in code-point order), if it is at least
    ``ratio`` times as frequent. Returns word, form, root (the last form that
    forms lead to; the word itself without one), n, n_near (words one edit away)
    and form_n. Texts without frequent words give no rows; other columns are ignored.
    """
    vocabulary = materialize(count_words(texts, min_letters, min_count))
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    near = near_pairs(vocabulary).distinct().groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    joined = vocabulary.join(near, "word", "left")
    frequent = -F.col("best.order") >= ratio * F.col("n")
    judged = materialize(joined.select(
        "word", F.when(frequent, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(frequent, -F.col("best.order")).alias("form_n"),
    ))
    roots = last_forms(judged.filter("form is not null"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )

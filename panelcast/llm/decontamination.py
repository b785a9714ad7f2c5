"""Find benchmark passages in training text with a generalised suffix automaton.

The automaton accepts every run of words of every benchmark item. Streaming a
document's words through it gives, at each word, the length of the longest run
ending there that some item contains. Wherever that length reaches the window
size, the last words are inside a contaminated window. Items shorter than a
window count only as a whole.

Benchmarks are test sets of bounded size; a larger one is read in blocks of
``block_words``, and each block's automaton scans the documents in turn, so
memory never depends on the benchmark's size.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cached_property

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.batches import map_texts
from panelcast.llm.tables import rows_with_ids
from panelcast.sources import materialize

# Lower-cases A-Z and turns every ASCII character that is no letter or digit into a space.
FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)
FOUND_SCHEMA = "doc_id long, text string, n_words long, spans array<int>, items array<string>"


def words_of(text: str | None) -> list[bytes]:
    """Words of a text: runs of ASCII letters, digits and all characters beyond ASCII."""
    return (text or "").encode().translate(FOLD).split()


class ItemAutomaton:
    """Suffix automaton over the words of several items, with the items behind each state.

    ``longest[state]`` is the longest run of the state and ``link[state]`` the state
    of its longest suffix seen elsewhere. Words are numbered from 1; a word that no
    item has is 0.
    """

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int) -> None:
        self.window = window
        self.number: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.longest = [-1], [0]
        self.shortest = window
        ends: list[tuple[int, str]] = []
        whole: dict[int, tuple[int, list[str]]] = {}
        for item, words in items:
            last, run = 0, []
            for word in words:
                last = self._extend(last, self.number.setdefault(word, len(self.number) + 1))
                run.append(last)
            ends += [(state, item) for state in run]
        owners: list[set[str]] = [set() for _ in self.next]
        for state, item in ends:
            owners[state].add(item)
        by_length = sorted(range(1, len(self.next)), key=lambda s: -self.longest[s])
        for state in by_length:  # a run occurs wherever a longer run that ends with it does
            if self.link[state] > 0:
                owners[self.link[state]] |= owners[state]
        for item, words in items:  # found only now, as states may have been split
            if 0 < len(words) < window:
                state = 0
                for word in words:
                    state = self.next[state][self.number[word]]
                whole.setdefault(state, (len(words), []))[1].append(item)
                self.shortest = min(self.shortest, len(words))
        self.owners = [tuple(o) if self.longest[s] >= window else () for s, o in enumerate(owners)]
        self.whole = whole
        # The nearest state at or above each one, by suffix links, that is a whole short item.
        self.short_item = [-1] * len(self.next)
        for state in reversed(by_length):
            self.short_item[state] = state if state in whole else self.short_item[self.link[state]]

    def _extend(self, last: int, word: int) -> int:
        known = self.next[last].get(word)
        if known is not None and self.longest[known] == self.longest[last] + 1:
            return known
        if known is not None:
            return self._split(last, word, known)
        state = self._add(self.longest[last] + 1, {})
        at = last
        while at != -1 and word not in self.next[at]:
            self.next[at][word] = state
            at = self.link[at]
        if at == -1:
            self.link[state] = 0
        else:
            follow = self.next[at][word]
            exact = self.longest[follow] == self.longest[at] + 1
            self.link[state] = follow if exact else self._split(at, word, follow)
        return state

    def _add(self, longest: int, follows: dict[int, int]) -> int:
        self.next.append(follows)
        self.longest.append(longest)
        self.link.append(0)
        return len(self.next) - 1

    def _split(self, at: int, word: int, state: int) -> int:
        """A state of its own for the runs of ``state`` that are no longer than those via ``at``."""
        copy = self._add(self.longest[at] + 1, dict(self.next[state]))
        self.link[copy], self.link[state] = self.link[state], copy
        while at != -1 and self.next[at].get(word) == state:
            self.next[at][word] = copy
            at = self.link[at]
        return copy

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Hit spans, as half-open word ranges in order, and the items found."""
        numbers = [*map(self.number.get, words), None]
        spans: list[tuple[int, int]] = []
        found: set[str] = set()
        begin, miss = 0, -1
        while begin < len(numbers) - 1:
            # A run of known words that is shorter than any window can hold none.
            try:
                miss = numbers.index(None, begin)
            except ValueError:
                break
            if miss - begin >= self.shortest:
                self._walk(numbers, begin, miss, spans, found)
            begin = miss + 1
        return spans, found

    def _walk(self, numbers: list, begin: int, stop: int, spans: list[tuple[int, int]], found: set[str]) -> None:
        state, length, window = 0, 0, self.window
        follows, link, longest, short_item = self.next, self.link, self.longest, self.short_item
        for at in range(begin, stop):
            word = numbers[at]
            while state and word not in follows[state]:
                state = link[state]
                length = longest[state]
            if word in follows[state]:
                state = follows[state][word]
                length += 1
            hit = 0
            if length >= window:
                hit = length
                top = state  # the state whose runs include the last ``window`` words
                while longest[link[top]] >= window:
                    top = link[top]
                found.update(self.owners[top])
            short = short_item[state]
            if short > 0 and longest[short] > length:  # the match is shorter than this state's runs
                short = short_item[link[state]]
            while short > 0:
                size, items = self.whole[short]
                if size <= length:
                    hit = max(hit, size)
                    found.update(items)
                short = short_item[link[short]]
            if hit:
                first = at + 1 - hit
                while spans and spans[-1][1] >= first:
                    first = min(first, spans.pop()[0])
                spans.append((first, at + 1))


def find_benchmark_words(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, block_words: int = 1_000_000
) -> DataFrame:
    """Words of every document that lie in a window of a benchmark item, and the items found.

    A window is ``window`` consecutive words of an item, or the whole item if it
    has fewer. Returns doc_id, text, n_words, spans (flat pairs of word positions,
    end exclusive, in order and apart) and items (ids as strings, sorted). Null
    texts have no words, and null or wordless items no windows.
    """
    spark = docs.sparkSession
    found = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), "text", F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<int>").alias("spans"), F.array().cast("array<string>").alias("items"),
    )
    for number, items in enumerate(item_blocks(benchmark, block_words)):
        if number:  # ends the last block's pass, so that one block is in memory at a time
            found = materialize(found)
        shared = spark.sparkContext.broadcast(ItemBlock(items, window))
        found = map_texts(found, lambda batch, shared=shared: shared.value.mark(batch), FOUND_SCHEMA)
    return found


def item_blocks(benchmark: DataFrame, block_words: int) -> Iterator[list[tuple[str, list[bytes]]]]:
    """The benchmark's items with their words, streamed to the driver in blocks; one block at least."""
    block, size, sent = [], 0, False
    rows = benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator()
    for item, text in rows:
        words = words_of(text)
        if item is None or not words:
            continue
        if block and size + len(words) > block_words:
            yield block
            block, size, sent = [], 0, True
        block.append((item, words))
        size += len(words)
    if block or not sent:
        yield block


class ItemBlock:
    """Items sent to the executors; each Python worker builds their automaton once."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int) -> None:
        self.items, self.window = items, window

    @cached_property
    def automaton(self) -> ItemAutomaton:
        return ItemAutomaton(self.items, self.window)

    def mark(self, batch: pd.DataFrame) -> pd.DataFrame:
        """Add the spans and items that this block finds to those of earlier blocks."""
        counts, spans, items = [], [], []
        for text, before, known in zip(batch["text"], batch["spans"], batch["items"], strict=True):
            words = words_of(text)
            hits, found = self.automaton.scan(words)
            if len(before):
                hits = merge_spans([*zip(before[::2].tolist(), before[1::2].tolist(), strict=True), *hits])
            counts.append(len(words))
            spans.append([edge for span in hits for edge in span])
            items.append(sorted(found.union(known)))
        return batch.assign(n_words=counts, spans=spans, items=items)


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping or touching spans as one."""
    merged: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if merged and merged[-1][1] >= first:
            first, last = merged[-1][0], max(last, merged.pop()[1])
        merged.append((first, last))
    return merged


def hit_words() -> Column:
    """Number of words inside the column ``spans``."""
    return F.aggregate(
        F.transform("spans", lambda edge, k: F.when(k % 2 == 1, edge).otherwise(-edge)),
        F.lit(0).cast("long"),
        lambda total, edge: total + edge,
    )


def is_contaminated(percent: int) -> Column:
    """Whether a document has hit words, and they are at least ``percent`` of its words."""
    return (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("n_words"))


def contamination_report(docs: DataFrame, benchmark: DataFrame, window: int = 13, percent: int = 5) -> DataFrame:
    """Hit words and found items per document; contaminated when ``percent`` of its words or more are hit."""
    return (
        find_benchmark_words(docs, benchmark, window)
        .withColumn("n_hit", hit_words())
        .select(
            "doc_id", "n_words", "n_hit",
            F.size("items").cast("long").alias("n_items"),
            F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
            is_contaminated(percent).alias("contaminated"),
        )
    )


def remove_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = 13, percent: int = 5) -> DataFrame:
    """Drop contaminated documents, and cut benchmark passages out of all others.

    A document whose hit words reach ``percent`` of its words goes. From any other
    one, the text from the first to the last word of each hit span is cut. Other
    columns stay as they are; documents without a hit are unchanged.
    """
    cut = F.pandas_udf(cut_spans, "string")
    found = find_benchmark_words(docs, benchmark, window).withColumn("n_hit", hit_words()).filter("n_hit > 0")
    # Written before the cut, so that no task needs two Python workers at a time.
    hit = materialize(
        found.select("doc_id", F.when(~is_contaminated(percent), F.col("text")).alias("text"), "spans")
        .dropDuplicates(["doc_id"])
    )
    mended = materialize(hit.filter("text is not null").select("doc_id", cut("text", "spans").alias("clean_text")))
    return rows_with_ids(docs, hit, present=False).unionByName(
        rows_with_ids(docs, mended).drop("text")
        .join(mended.withColumnRenamed("clean_text", "text"), "doc_id").select(*docs.columns)
    )


def cut_spans(texts: pd.Series, spans: pd.Series) -> pd.Series:
    """Texts without the words of their spans."""
    out = []
    for text, edges in zip(texts, spans, strict=True):
        raw = (text or "").encode()
        places = [m.span() for m in re.finditer(rb"[^ ]+", raw.translate(FOLD))] if len(edges) else []
        for first, last in reversed([*zip(edges[::2], edges[1::2], strict=True)]):
            raw = raw[: places[first][0]] + raw[places[last - 1][1] :]
        out.append(raw.decode())
    return pd.Series(out)

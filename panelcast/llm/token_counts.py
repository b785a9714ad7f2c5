"""Token counts of whole texts without merging most words.

Most words of a text are vocabulary entries that encode as exactly one token.
Which entries do so is proven once, by encoding every one of them. A text is then
split into words, each proven word counts as one token, and only the rest goes
through the merge rules, with the outcome kept for the next time.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame

from panelcast.llm.batches import map_texts
from panelcast.llm.packing import printable_bytes

COUNT_SCHEMA = "doc_id long, n_bytes long, n_tokens long, over_limit boolean"

# The vocabulary's own word pattern, for lower-case text without letters or digits beyond Latin ones.
WORD = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_²³¹¼½¾]+|[\d²³¹¼½¾]|(?:[^\w\s²³¹¼½¾]|_)+")
# Texts of these characters alone need no Unicode normalisation and split alike in every regex engine.
PLAIN = re.compile(r"[\t-\r !-~¡-ſ‐-‧‰-›€]*")
# Words kept with their counts, per task.
MEMORY = 300_000


def single_tokens(tokenizer_json: str) -> list[str]:
    """Every word that the tokenizer encodes as one token, found by encoding each word of its vocabulary."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    spec = json.loads(tokenizer_json)["model"]
    suffix, byte_of = spec["end_of_word_suffix"] or "", printable_bytes()
    words = []
    for token in spec["vocab"]:
        if token.endswith(suffix) and all(c in byte_of for c in token.removesuffix(suffix)):
            raw = bytes(byte_of[c] for c in token.removesuffix(suffix))
            try:
                word = raw.decode()
            except UnicodeDecodeError:  # part of a character, never a whole word
                continue
            if word and PLAIN.fullmatch(word) and WORD.fullmatch(word):
                words.append(word)
    encoded = tokenizer.encode_batch(words, add_special_tokens=False)
    return [word for word, e in zip(words, encoded, strict=True) if len(e.ids) == 1]


class WordLengths(dict):
    """Number of tokens of a word; proven words are preset, others are merged when first met."""

    def __init__(self, tokenizer, proven: list[str]) -> None:
        super().__init__(dict.fromkeys(proven, 1))
        self.merge, self.proven = tokenizer.model.tokenize, proven
        self.char_of = {byte: char for char, byte in printable_bytes().items()}

    def __missing__(self, word: str) -> int:
        if len(self) > MEMORY:
            self.clear()
            self.update(dict.fromkeys(self.proven, 1))
        spelled = word if word.isascii() else "".join(self.char_of[b] for b in word.encode())
        length = self[word] = len(self.merge(spelled))
        return length


@lru_cache(maxsize=1)
def word_counter(tokenizer_json: str, proven: Broadcast) -> tuple:
    """The tokenizer and its word lengths, once for each Python worker."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    return tokenizer, WordLengths(tokenizer, proven.value)


def count_tokens(docs: DataFrame, tokenizer_json: str, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every text, and whether it has more than ``limit`` tokens.

    Counts equal those of the tokenizer without begin or end tokens. Texts that
    hold one of its special strings, or characters beyond the Latin ranges, go
    through the tokenizer whole. A null text counts as empty.
    """
    proven = docs.sparkSession.sparkContext.broadcast(single_tokens(tokenizer_json))
    special = [t["content"] for t in json.loads(tokenizer_json)["added_tokens"]]

    def count(batch: pd.DataFrame) -> pd.DataFrame:
        tokenizer, lengths = word_counter(tokenizer_json, proven)
        tokens, sizes = [], []
        for text in batch["text"]:
            text = text or ""
            sizes.append(len(text.encode()))
            if PLAIN.fullmatch(text) and not any(s in text for s in special):
                tokens.append(sum(map(lengths.__getitem__, WORD.findall(text.lower()))))
            else:
                tokens.append(len(tokenizer.encode(text, add_special_tokens=False).ids))
        return pd.DataFrame(
            {"doc_id": batch["doc_id"], "n_bytes": sizes, "n_tokens": tokens, "over_limit": [n > limit for n in tokens]}
        )

    return map_texts(docs.select("doc_id", "text"), count, COUNT_SCHEMA)

"""Turn texts into the ids of a byte-level BPE vocabulary, and ids into texts."""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import regex
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtrail.llm.common import replace_columns, staged
from jobtrail.workspace import scratch_path

#: How byte-level vocabularies cut a text into words; merging never reaches across a cut.
WORD = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters beyond these are letters in one version of Unicode and not in another.
SETTLED = regex.compile(r"[\u0000-\u0557\u2000-\u2070]*")
#: Texts that a Python worker turns into ids, or back, before it hands them on. Only these are held twice.
AT_ONCE = 200


class Vocabulary:
    """Pieces, merges and special strings of a tokenizer file."""

    def __init__(self, path: str):
        self.path = path
        with open(path, encoding="utf-8") as file:
            setup = json.load(file)
        model, before = setup["model"], setup["pre_tokenizer"] or {}
        byte_level = before.get("type") == "ByteLevel" and before["use_regex"] and not before["add_prefix_space"]
        if model["type"] != "BPE" or not byte_level or setup["normalizer"] or setup["post_processor"]:
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
        # Printable bytes are written as themselves, others as characters from 256 on.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        self.special = {t["content"]: t["id"] for t in setup["added_tokens"]}
        self.pieces = {i: bytes(byte[c] for c in p) for p, i in model["vocab"].items() if p not in self.special}
        self.pieces |= {i: text.encode() for text, i in self.special.items()}
        self.of_byte = [model["vocab"][c] for c, _ in sorted(byte.items(), key=lambda item: item[1])]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        vocab = model["vocab"]
        self.rank = {(vocab[a], vocab[b]): rank for rank, (a, b) in enumerate(pairs)}
        self.merged = [vocab[a + b] for a, b in pairs]
        self.find_words = regex.compile(WORD).findall
        self.cut_special = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")

    def parts(self, text: str) -> list[str | int]:
        """The words of ``text``, and the ids of the special strings between them."""
        out, at = [], 0
        for found in self.cut_special.finditer(text):
            out += [*self.words(text[at : found.start()]), self.special[found.group()]]
            at = found.end()
        return out + self.words(text[at:]) if out else self.words(text)

    def words(self, text: str) -> list[str]:
        if SETTLED.fullmatch(text):
            return self.find_words(text)
        return [text[a:b] for _, (a, b) in self.cut_any(text)]

    @cached_property
    def cut_any(self):
        """The tokenizers library's own way to cut a text, which is slower."""
        from tokenizers import Tokenizer

        return Tokenizer.from_file(self.path).pre_tokenizer.pre_tokenize_str

    def merge(self, word: str) -> list[int]:
        """Ids of a word: the earliest merge first, the leftmost of equals."""
        ids = [self.of_byte[b] for b in word.encode()]
        if len(ids) > 200:
            return self._merge_long(ids)
        rank, merged, never = self.rank.get, self.merged, len(self.merged)
        ranks = [rank(pair, never) for pair in zip(ids, ids[1:])]
        while ranks and (best := min(ranks)) < never:
            i = ranks.index(best)
            ids[i : i + 2] = [merged[best]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank((ids[i - 1], ids[i]), never)
            if i < len(ranks):
                ranks[i] = rank((ids[i], ids[i + 1]), never)
        return ids

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same with a queue of merges, for time that hardly grows faster than the word."""
        size, rank = len(ids), self.rank
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        queue = [(rank[pair], i, *pair) for i, pair in enumerate(zip(ids, ids[1:])) if pair in rank]
        heapify(queue)
        while queue:
            best, i, a, b = heappop(queue)
            j = after[i]
            if ids[i] != a or j == size or ids[j] != b:
                continue  # one of the two has merged with another since
            ids[i], ids[j], after[i] = self.merged[best], -1, after[j]
            if after[j] < size:
                before[after[j]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right < size and (pair := (ids[left], ids[right])) in rank:
                    heappush(queue, (rank[pair], left, *pair))
        return [i for i in ids if i >= 0]


def compile_lexicon(words: dict[bytes, list[int]]) -> np.ndarray:
    """Words and their ids as a minimal acyclic transducer, in one array that can be memory-mapped.

    Equal word ends share their states. An edge carries how many words come before those
    that take it; the sum along a word is its number, under which its ids are stored.
    """
    states: dict[tuple, int] = {}
    behind: list[int] = []  # per state: words that end there or further on
    edges: list[tuple[int, int, int]] = []  # state and byte, next state, words skipped
    branch: list[list] = [[False, []]]
    ordered = sorted(words)
    previous = b""
    for word in [*ordered, b""]:
        shared = len(os.path.commonprefix([previous, word]))
        for depth in range(len(previous), shared, -1):
            state = _closed(branch.pop(), states, behind, edges)
            branch[-1][1].append((previous[depth - 1], state))
        branch += [[False, []] for _ in range(len(word) - shared)]
        branch[-1][0] |= word in words
        previous = word
    start = _closed(branch.pop(), states, behind, edges)
    table = np.array(edges, "<i8").reshape(-1, 3)
    table = table[np.argsort(table[:, 0])]
    final = np.zeros(len(behind), "<i8")
    final[[number for (ends, _), number in states.items() if ends]] = 1
    ids = [words[w] for w in ordered]
    ends = np.cumsum([0, *map(len, ids)])
    columns = [*table.T, final, ends, np.array([i for word in ids for i in word])]
    return np.concatenate([[start], [len(c) for c in columns], *columns]).astype("<i8")


def _closed(open_state: list, states: dict, behind: list, edges: list) -> int:
    """Number of the state equal to ``open_state``, which is added if there is none."""
    ends, ways = open_state
    key = (ends, tuple(ways))
    if key not in states:
        states[key] = number = len(states)
        skipped = int(ends)
        for byte, state in ways:
            edges.append((number << 8 | byte, state, skipped))
            skipped += behind[state]
        behind.append(skipped)
    return states[key]


class Lexicon:
    """Looks words up in a compiled lexicon, many at a time."""

    def __init__(self, flat: np.ndarray):
        at = np.cumsum([7, *flat[1:7]])
        self.start = int(flat[0])
        self.edges, self.next, self.skipped, self.final, self.ends, self.ids = (flat[a:b] for a, b in zip(at, at[1:]))

    def find(self, words: list[bytes]) -> list[np.ndarray | None]:
        """The ids of each word, None where the lexicon lacks it."""
        out: list[np.ndarray | None] = [None] * len(words)
        if not len(self.edges):
            return out
        text = np.frombuffer(b"".join(words), np.uint8)
        sizes = np.array([len(w) for w in words], np.int64)
        place = np.cumsum(sizes) - sizes
        state, number = np.full(len(words), self.start), np.zeros(len(words), np.int64)
        live, depth = np.arange(len(words)), 0
        while len(live):
            over = sizes[live] == depth
            for i in live[over & (self.final[state[live]] == 1)]:
                out[i] = self.ids[self.ends[number[i]] : self.ends[number[i] + 1]]
            live = live[~over]
            wanted = state[live] << 8 | text[place[live] + depth]
            edge = np.minimum(np.searchsorted(self.edges, wanted), len(self.edges) - 1)
            known = self.edges[edge] == wanted
            live, edge = live[known], edge[known]
            state[live] = self.next[edge]
            number[live] += self.skipped[edge]
            depth += 1
        return out


def frequent_words(docs: DataFrame, rarity: int = 200_000) -> list[str]:
    """Words of ``text`` that make up at least one in ``rarity`` of all words, so there are at
    most that many. Counts cover all rows."""
    words = docs.select(F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("word"))
    counts = staged(words.groupBy("word").agg(F.count(F.lit(1)).alias("n")), "word-counts")
    total = counts.agg(F.sum("n")).first()[0] or 0
    return [r["word"] for r in counts.where(F.col("n") * rarity >= total).select("word").collect()]


def publish_lexicon(docs: DataFrame, vocabulary_path: str, rarity: int = 200_000) -> str:
    """Compile the frequent words of ``docs`` into a lexicon file in the shared checkpoint folder
    and have Spark bring it to every executor, later ones too. Returns its name."""
    spark, vocabulary = docs.sparkSession, Vocabulary(vocabulary_path)
    flat = compile_lexicon({w.encode(): vocabulary.merge(w) for w in frequent_words(docs, rarity)})
    path = scratch_path(spark, "lexicon")
    # Text is written byte for byte, so a single row makes a file that can be memory-mapped.
    row = spark.createDataFrame([(bytearray(flat.tobytes()),)], "file binary")
    row.select(F.col("file").cast("string")).coalesce(1).write.text(path)
    (file,) = spark.read.text(path).inputFiles()
    spark.sparkContext.addFile(file)
    return file.rsplit("/", 1)[1]


def encoder(vocabulary: Vocabulary, lexicon: Lexicon, most: int = 500_000):
    """A function from texts to their ids as little-endian 32-bit bytes. It remembers up to about
    ``most`` words; new ones come from the lexicon or are merged."""
    known: dict[str | int, bytes] = {}

    def encode(texts: list[str]) -> list[bytes]:
        parts = [vocabulary.parts(text) for text in texts]
        if len(known) > most:
            known.clear()
        known.update({i: np.array([i], "<u4").tobytes() for i in vocabulary.special.values()})
        new = list(set().union(*parts).difference(known))
        for word, ids in zip(new, lexicon.find([w.encode() for w in new])):
            known[word] = np.array(vocabulary.merge(word) if ids is None else ids, "<u4").tobytes()
        return [b"".join(map(known.__getitem__, p)) for p in parts]

    return encode


@lru_cache(maxsize=2)
def _vocabulary(path: str) -> Vocabulary:
    """Read once in each Python worker, which serves many tasks."""
    return Vocabulary(path)


@lru_cache(maxsize=1)
def _worker_encoder(vocabulary_path: str, lexicon_name: str):
    """The encoder of a Python worker: what it has learned serves its later tasks as well."""
    path = SparkFiles.get(lexicon_name)
    # A line end follows the numbers of the file.
    flat = np.memmap(path, "<i8", "r", shape=(os.path.getsize(path) // 8,))
    return encoder(_vocabulary(vocabulary_path), Lexicon(flat))


def encode(docs: DataFrame, vocabulary_path: str, rarity: int = 200_000) -> DataFrame:
    """``docs`` with ``ids``: the ids of ``text`` as little-endian unsigned 32-bit numbers.

    The ids are those that the tokenizers library gives without adding special tokens; the
    strings of special tokens within a text become their ids. Null or empty text has no ids.
    Texts may have any length. Repeated rows stay; an input column ``ids`` is replaced; an
    empty table stays empty. Every executor must be able to read the vocabulary file.
    """
    lexicon_name = publish_lexicon(docs, vocabulary_path, rarity)

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        to_ids = _worker_encoder(vocabulary_path, lexicon_name)
        for batch in batches:
            for at in range(0, len(batch), AT_ONCE):
                yield pd.Series(to_ids([text or "" for text in batch.iloc[at : at + AT_ONCE]]), dtype=object)

    to_ids = F.pandas_udf(run, "binary")
    rows = docs.select(F.struct("*").alias("row")).select("row", to_ids("row.text").alias("new"))
    return replace_columns(rows, "row", {"ids": F.col("new")})


def join_pieces(pieces: dict[int, bytes], ids: Iterable[int]) -> str:
    """The text of ``ids``. Bytes that are not UTF-8 become replacement characters."""
    return b"".join(map(pieces.__getitem__, ids)).decode("utf-8", "replace")


def decode(ids: Column, vocabulary_path: str) -> Column:
    """The text of ``ids`` as written by ``encode``, special tokens included; null stays null. An id
    that the vocabulary lacks raises an error."""

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pieces = _vocabulary(vocabulary_path).pieces
        for batch in batches:
            for at in range(0, len(batch), AT_ONCE):
                some = batch.iloc[at : at + AT_ONCE]
                rows = (None if b is None else join_pieces(pieces, np.frombuffer(b, "<u4").tolist()) for b in some)
                yield pd.Series(list(rows), dtype=object)

    return F.pandas_udf(run, "string")(ids)

"""Rearrange documents so that a model learns to fill in a missing middle."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtrail.llm.common import replace_columns

#: Strings that open the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")
#: Bytes that decide whether a chunk ends after them.
WINDOW = 32
#: One number per byte value, and the factor that ages a byte in the rolling hash.
BYTE_HASH = np.random.default_rng(11).integers(0, 2**64, 256, np.uint64)
AGEING = 0x9E3779B97F4A7C15


def chunk_ends(data: np.ndarray, mean: int = 256) -> np.ndarray:
    """Ends of the chunks of some bytes. A chunk ends where a hash of the ``WINDOW`` bytes before
    is small, so equal passages are cut alike wherever they stand."""
    rolling, width, factor = BYTE_HASH[data], 1, AGEING
    while width < WINDOW:
        rolling[width:] += rolling[:-width] * np.uint64(factor)
        width, factor = 2 * width, factor * factor % 2**64
    ends = np.flatnonzero(rolling < np.uint64(2**64 // mean)) + 1
    return ends if len(ends) and ends[-1] == len(data) else np.append(ends, len(data))


class LineFinder:
    """Finds line ends in texts by adding up what is known of their chunks.

    A chunk's summary is how many characters begin and how many lines end in it, so chunks may
    cut through both. Chunks shared by texts are summed up once; the cache compares their whole
    content, never only a hash. It is emptied when it holds more than ``most`` bytes.
    """

    def __init__(self, most: int = 50_000_000):
        self.known: dict[bytes, tuple[int, int]] = {}
        self.held, self.most = 0, most

    def read(self, text: str) -> None:
        """Take ``text`` as the one to search."""
        data = text.encode()
        ends = chunk_ends(np.frombuffer(data, np.uint8)).tolist() if data else []
        self.chunks = [data[a:b] for a, b in zip([0, *ends], ends)]
        summaries = [self.known.get(c) or self._sum_up(c) for c in self.chunks]
        self.characters = [0, *accumulate(s[0] for s in summaries)]
        self.line_ends = [0, *accumulate(s[1] for s in summaries)]
        self.lines = self.line_ends[-1] + (not text.endswith("\n") if text else 0)

    def _sum_up(self, chunk: bytes) -> tuple[int, int]:
        if self.held > self.most:
            self.known.clear()
            self.held = 0
        self.held += len(chunk)
        self.known[chunk] = summary = (_characters(chunk), chunk.count(b"\n"))
        return summary

    def after(self, lines: int) -> int:
        """Number of characters in the first ``lines`` lines."""
        if lines > self.line_ends[-1]:
            return self.characters[-1]
        at = bisect_left(self.line_ends, lines)
        if not at:
            return 0
        chunk = self.chunks[at - 1]
        ends = np.flatnonzero(np.frombuffer(chunk, np.uint8) == 10)
        return self.characters[at - 1] + _characters(chunk[: ends[lines - self.line_ends[at - 1] - 1] + 1])


def _characters(data: bytes) -> int:
    """How many characters begin in some UTF-8 bytes."""
    return int(np.count_nonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80))


def fill_in_middle(
    docs: DataFrame, seed: int = 7, percent: int = 100, suffix_first: int = 50, marks: tuple[str, str, str] = MARKS
) -> DataFrame:
    """``docs`` with ``text`` cut into prefix, middle and suffix at line ends, the middle put last.

    Adds ``lines`` (their number), ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.
    ``percent`` of the documents are rearranged, ``suffix_first`` percent of those in form
    ``spm`` (suffix, prefix, middle), the others in form ``psm``. Form ``plain`` is the text as it
    is, with null lengths: the rest, empty texts, and texts that contain one of ``marks``.

    All choices follow from ``seed`` and ``doc_id``, so a rerun gives the same rows. Null text
    counts as empty, a null id as an empty one. Texts may have any length. Repeated rows stay,
    input columns of the new names are replaced, and an empty table stays empty.
    """

    def run(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        find = LineFinder()
        for texts, digests in batches:
            rows = [arrange(text or "", digest, find) for text, digest in zip(texts, digests)]
            out = pd.DataFrame(rows, columns=["lines", "form", "prefix_chars", "middle_chars", "output"])
            yield out.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    def arrange(text: str, digest: str, find: LineFinder) -> tuple:
        find.read(text)
        one, two, three, four = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
        if not text or three % 100 >= percent or any(m in text for m in marks):
            return find.lines, "plain", None, None, text
        first, last = sorted((one % (find.lines + 1), two % (find.lines + 1)))
        a, b = find.after(first), find.after(last)
        prefix, suffix, middle = (m + part for m, part in zip(marks, (text[:a], text[b:], text[a:b])))
        if four % 100 < suffix_first:
            return find.lines, "spm", a, b - a, suffix + prefix + middle
        return find.lines, "psm", a, b - a, prefix + suffix + middle

    arranged = F.pandas_udf(run, "lines long, form string, prefix_chars long, middle_chars long, output string")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    rows = docs.select(F.struct("*").alias("row"), digest.alias("digest"))
    rows = rows.select("row", arranged("row.text", "digest").alias("new"))
    return replace_columns(rows, "row", {c: F.col(f"new.{c}") for c in rows.schema["new"].dataType.names})


def restore(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that ``fill_in_middle`` turned into ``output``."""
    parts = F.split(output, "|".join(map(re.escape, marks)))
    order = F.when(form == "psm", F.array(parts[1], parts[3], parts[2])).otherwise(
        F.array(parts[2], parts[3], parts[1])
    )
    return F.when(form == "plain", output).otherwise(F.array_join(order, ""))

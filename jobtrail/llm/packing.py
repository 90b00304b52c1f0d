"""Cut documents into token pieces and pack them into as few sequences as possible."""

from __future__ import annotations

import json
import os
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobtrail.llm.common import replace_columns, staged

#: How byte-level vocabularies cut a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A space amid white space: only there may a token of plain text reach across a space.
AMID_BLANKS = r"\s \s"


class _Encoder:
    """Token ids of texts as little-endian 32-bit bytes.

    A byte-level tokenizer starts a new token at a single space, so a text's ids are
    those of its space-separated parts, one after another; each distinct part is
    encoded once and remembered, up to ``most`` of them.
    """

    def __init__(self, path: str, special_is_text: bool = False, most: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = special_is_text
        special = [] if special_is_text else [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.undivided = re.compile("|".join([AMID_BLANKS, *map(re.escape, special)]))
        before = self.tokenizer.pre_tokenizer
        self.by_part = (
            self.tokenizer.normalizer is None and isinstance(before, ByteLevel) and not before.add_prefix_space
        )
        self.known: dict[str, bytes] = {}
        self.most = most
        self.fast = self._ranked() if self.by_part else None

    def _ranked(self):
        """The same vocabulary in a faster encoder, which merges by rank. None if the
        tokenizer's merges aren't in the order of their ids."""
        import tiktoken

        model = json.loads(self.tokenizer.to_str())["model"]
        vocab = model["vocab"]
        merged = [vocab["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
        if merged != sorted(merged):
            return None
        # Byte-level vocabularies write printable bytes as themselves, others as characters from 256 on.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*shown}))}
        special = {t.content for t in self.tokenizer.get_added_tokens_decoder().values()}
        ranks = {bytes(byte[c] for c in piece): i for piece, i in vocab.items() if piece not in special}
        self.sizes = np.zeros(max(vocab.values()) + 1, np.int64)
        self.sizes[list(ranks.values())] = [len(p) for p in ranks]
        return tiktoken.Encoding("ranked", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def _encode_parts(self, parts: list[str]) -> list[bytes]:
        """Ids of parts that follow a space. Those without outer white space are encoded in
        one go and told apart by their length in bytes."""
        inner = [p for p in parts if p and not p[0].isspace() and not p[-1].isspace()] if self.fast else []
        done = {}
        if inner:
            ids = np.array(self.fast.encode_ordinary(" " + " ".join(inner)), "<u4")
            ends = np.cumsum([len(p.encode()) + 1 for p in inner])
            cuts = np.searchsorted(np.cumsum(self.sizes[ids]), ends) + 1
            done = {p: ids[a:b].tobytes() for p, a, b in zip(inner, [0, *cuts.tolist()], cuts.tolist())}
        rest = [p for p in parts if p not in done]
        done.update(zip(rest, self._encode([f" {p}" for p in rest]) if rest else []))
        return [done[p] for p in parts]

    def _encode(self, texts: list[str]) -> list[bytes]:
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in encoded]

    def __call__(self, text: str) -> bytes:
        if not self.by_part or self.undivided.search(text):
            return self._encode([text])[0]
        first, *parts = text.split(" ")
        known = self.known
        ids = [known.get(p) for p in parts]
        if None in ids:
            places = [i for i, x in enumerate(ids) if x is None]
            new = list({parts[i] for i in places})
            if len(known) > self.most:
                known.clear()
            known.update(zip(new, self._encode_parts(new)))
            for i in places:
                ids[i] = known[parts[i]]
        return b"".join([*(self._encode([first]) if first else []), *ids])


def token_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 1024, special_is_text: bool = False
) -> DataFrame:
    """Token ids of every document followed by ``end_id``, cut where they exceed ``capacity``.

    One row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document before
    it), ``length`` and ``ids`` (little-endian unsigned 32-bit). In a longer document all
    pieces but the first are full. Null text counts as empty: one piece holding
    ``end_id``. Repeated rows give repeated pieces. The tokenizer file must be readable
    by every executor. Strings of special tokens in a text become those tokens, or ordinary
    text if ``special_is_text`` is set.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, end = _Encoder(tokenizer_path, special_is_text), np.array([end_id], "<u4").tobytes()
        for rows in batches:
            for at in range(0, len(rows), 500):
                out = []
                for doc_id, text in zip(rows["doc_id"].iloc[at : at + 500], rows["text"].iloc[at : at + 500]):
                    ids = encode(text or "") + end
                    total = len(ids) // 4
                    cuts = [0, *range(total % capacity or capacity, total, capacity), total]
                    out += [
                        (doc_id, i, a, b - a, ids[4 * a : 4 * b]) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))
                    ]
                table = pd.DataFrame(out, columns=["doc_id", "piece", "start", "length", "ids"])
                table["doc_id"] = table["doc_id"].astype("Int64")
                yield table

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(
        cut, "doc_id long, piece int, start long, length long, ids binary"
    )


def reduce_by_dominance(free: Counter, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Fix the sequences that some optimal packing has, by Martello and Toth's dominance.

    ``free`` counts pieces by length and loses those that get fixed. A piece is alone if
    nothing fits beside it; a pair is fixed if it fills the sequence, or if the partner,
    the longest that fits, is at least as long as any two pieces that fit instead while
    no three do. Returns ``(lengths, times)``.
    """
    fixed, changed = [], True
    while changed:
        changed = False
        for size in sorted(free, reverse=True):
            while free[size]:
                free[size] -= 1
                sizes = sorted(s for s, n in free.items() if n)
                room = capacity - size
                at = bisect_left(sizes, room + 1)
                free[size] += 1
                if not at:
                    chosen, times = (size,), free[size]
                else:
                    mate = sizes[at - 1]
                    least = [s for s in sizes[:3] for _ in range(min(3, free[s] - (s == size)))][:3]
                    if size + mate != capacity:
                        if len(least) == 3 and sum(least) <= room:
                            break
                        if _best_pair(free, sizes[:at], size, room) > mate:
                            break
                    chosen, times = (size, mate), free[size] // 2 if mate == size else min(free[size], free[mate])
                fixed.append((chosen, times))
                for s in chosen:
                    free[s] -= times
                changed = True
    return fixed


def _best_pair(free: Counter, sizes: list[int], size: int, room: int) -> int:
    """The largest sum of two free pieces, one ``size`` piece aside, that is within ``room``."""
    best, low, high = 0, 0, len(sizes) - 1
    while low <= high:
        a, b = sizes[low], sizes[high]
        if a + b > room or (low == high and free[a] - (a == size) < 2):
            high -= 1
        else:
            best, low = max(best, a + b), low + 1
    return best


def best_fit(free: Counter, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Best-fit decreasing over counted lengths: each piece, longest first, goes where the
    least room is left. Sequences filled alike are one entry ``(lengths, times)``."""
    open_: dict[int, list] = defaultdict(list)  # by room left
    for size in sorted((s for s, n in free.items() if n), reverse=True):
        left = free[size]
        while left:
            room = min((r for r, found in open_.items() if found and r >= size), default=capacity)
            held, times = open_[room].pop() if open_.get(room) else ((), left)
            each = min(room // size, left)
            used = min(times, left // each)
            if held and used < times:
                open_[room].append((held, times - used))
            open_[room - each * size].append((held + (size,) * each, used))
            left -= each * used
    return [entry for found in open_.values() for entry in found]


def _slots(plan: list[tuple[tuple[int, ...], int]]) -> dict[int, np.ndarray]:
    """For each length the places it gets: rows of (first rank, first sequence, offset), where
    the piece of rank r goes to sequence ``first sequence + r - first rank``."""
    taken, slots, sequence = Counter(), defaultdict(list), 0
    for sizes, times in plan:
        offset = 0
        for size in sizes:
            slots[size].append((taken[size], sequence, offset))
            taken[size] += times
            offset += size
        sequence += times
    return {s: np.array(rows, np.int64) for s, rows in slots.items()}


def pack(pieces: DataFrame, capacity: int = 1024, bucket_rows: int = 50_000) -> DataFrame:
    """Assign every piece a sequence of at most ``capacity`` tokens and its place there.

    ``pieces`` has ``length`` (1 to ``capacity``) and any other columns; returns them with
    ``sequence_id`` and ``offset`` (gapless from 0; input columns of these names are
    replaced). An empty table gives an empty table; a length that is null or out of range raises an error.

    Only the number of pieces of each length matters for the packing, so the driver
    solves an instance of ``capacity`` counters whatever the corpus size: dominance
    reduction first, best fit for the rest. Pieces are then numbered within their
    length, in buckets of about ``bucket_rows`` rows, and take the places planned for
    that number.
    """
    pieces = staged(
        pieces.select(F.struct("*").alias("row"), F.col("length").cast("long").alias("size"), F.rand(7).alias("at")),
        "pieces",
    )
    buckets = max(1, pieces.count() // bucket_rows)
    pieces = pieces.withColumn("bucket", F.floor(F.col("at") * buckets).cast("int"))
    counts = staged(pieces.groupBy("size", "bucket").agg(F.count(F.lit(1)).alias("n")), "piece-counts")
    free = Counter({r["size"]: r["n"] for r in counts.groupBy("size").agg(F.sum("n").alias("n")).collect()})
    if any(s is None or not 1 <= s <= capacity for s in free):
        raise ValueError(f"a piece must have 1 to {capacity} tokens")
    plan = reduce_by_dominance(free, capacity)
    slots = _slots(plan + best_fit(free, capacity))

    before = Window.partitionBy("size").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("size", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("size", "bucket").orderBy("at")
    ranked = (
        pieces.withColumn("nth", F.row_number().over(within) - 1)
        .join(first, ["size", "bucket"])
        .select("row", "size", (F.col("first") + F.col("nth")).alias("rank"))
    )

    @F.pandas_udf("sequence_id long, offset long")
    def place(size: pd.Series, rank: pd.Series) -> pd.DataFrame:
        out = np.zeros((len(size), 2), np.int64)
        sizes, ranks = size.to_numpy(), rank.to_numpy()
        for s in np.unique(sizes):
            mine = np.flatnonzero(sizes == s)
            found = slots[s][np.searchsorted(slots[s][:, 0], ranks[mine], side="right") - 1]
            out[mine, 0] = found[:, 1] + ranks[mine] - found[:, 0]
            out[mine, 1] = found[:, 2]
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    placed = ranked.select("row", place("size", "rank").alias("at"))
    return replace_columns(placed, "row", {c: F.col(f"at.{c}") for c in ("sequence_id", "offset")})

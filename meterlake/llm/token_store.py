"""Token ids stored as Re-Pair grammars.

Documents are encoded and written in ascending order of their ids. A shard holds
the ids of some documents: frequent neighbouring pairs are replaced by new
symbols again and again, and the shard keeps the rules, how many ids each rule
stands for, and how many symbols each document has. So one document can be
decoded without the others. Shards are rows of Parquet files, which every store
that Spark reaches can hold.
"""

from __future__ import annotations

import functools
import itertools
import re
import zlib
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from meterlake.llm.texts import in_slices

SHARD = "part int, number int, before long, doc_ids array<long>, symbols_of array<int>, n_ids long, base long, rules binary, lengths binary, symbols binary"
#: Ids of a shard, replacement steps, and how often a pair must occur to get a rule.
SHARD_IDS, STEPS, FREQUENT = 500_000, 6, 24
#: Pairs are counted by hash first; only those in a slot that is hit often enough are told apart.
SLOTS = 1 << 17


def compress(ids: np.ndarray, last: np.ndarray, base: int, steps: int = STEPS, frequent: int = FREQUENT) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols, rules (pairs of symbols, the k-th made by ``base + k``) and the last-of-document marks of the symbols.

    Each step counts all pairs and replaces every frequent one where it doesn't overlap
    a more frequent neighbour. No pair reaches across documents.
    """
    symbols = ids.astype(np.int64)
    last = last.copy()
    rules = np.zeros((0, 2), np.int64)
    for _ in range(steps):
        if len(symbols) < 2:
            break
        pairs = symbols[:-1] << 32 | symbols[1:]
        slot = _slots(pairs)
        slot[last[:-1]] = SLOTS
        often = np.bincount(slot, minlength=SLOTS + 1) >= frequent
        often[SLOTS] = False
        at = np.flatnonzero(often[slot])
        found, times = np.unique(pairs[at], return_counts=True)
        found, times = found[times >= frequent], times[times >= frequent]
        if not len(found):
            break
        # Where two frequent pairs share a slot, the first one waits for the next step.
        pair_in = np.zeros(SLOTS, np.int64)
        pair_in[_slots(found)] = np.arange(len(found))
        which = pair_in[slot[at]]
        own = found[which] == pairs[at]
        at, which = at[own], which[own]
        score = np.zeros(len(symbols) + 1, np.int64)  # a zero on either side of the pairs
        score[at + 1] = (times * len(found) + np.arange(len(found)))[which]
        first = (score[at + 1] > score[at]) & (score[at + 1] >= score[at + 2])
        here, which = at[first], which[first]
        used = np.bincount(which, minlength=len(found)) > 0
        symbols[here] = base + len(rules) + (np.cumsum(used) - 1)[which]
        rules = np.vstack([rules, np.column_stack([found[used] >> 32, found[used] & 0xFFFFFFFF])])
        last[here] = last[here + 1]
        kept = np.ones(len(symbols), bool)
        kept[here + 1] = False
        symbols, last = symbols[kept], last[kept]
    return symbols, rules, last


def _slots(pairs: np.ndarray) -> np.ndarray:
    """A number below SLOTS for each pair."""
    return ((pairs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(47)).astype(np.int64)


def rule_lengths(rules: np.ndarray, base: int) -> np.ndarray:
    """How many ids each rule stands for."""
    lengths = np.ones(len(rules), np.int64)
    for k, (a, b) in enumerate(rules.tolist()):
        lengths[k] = (lengths[a - base] if a >= base else 1) + (lengths[b - base] if b >= base else 1)
    return lengths


def expand(symbols: np.ndarray, rules: np.ndarray, base: int) -> np.ndarray:
    """The ids that the symbols stand for."""
    symbols = symbols.astype(np.int64)
    while (made := symbols >= base).any():
        at = np.cumsum(1 + made) - 1 - made
        wider = np.empty(at[-1] + 1 + made[-1], np.int64)
        wider[at] = symbols
        pair = rules[symbols[made] - base]
        wider[at[made]], wider[at[made] + 1] = pair[:, 0], pair[:, 1]
        symbols = wider
    return symbols


#: Marks the end of a word among the ids of its parts.
NO_ID = 0xFFFFFFFF
WORD_END = NO_ID.to_bytes(4, "little")


class OnDemand(dict):
    """Values that are worked out when first asked for."""

    def __init__(self, compute: Callable[[str], bytes]) -> None:
        super().__init__()
        self.compute = compute

    def __missing__(self, key: str) -> bytes:
        value = self[key] = self.compute(key)
        return value


class WordEncoder:
    """Encodes texts word by word, each distinct word once.

    Words of Latin letters, digits and signs are cut into the parts that the vocabulary
    keeps apart, and its merges are applied to each distinct part. All other words go
    through the whole library.
    """

    PARTS = re.compile("[a-z\u00df-\u00f6\u00f8-\u00ff]+|[0-9 ]|[!-/:-@[-`{-~]+")
    PLAIN = re.compile("[!-&(-~\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+")

    def __init__(self, definition: str, most: int = 300_000) -> None:
        self.library = Tokenizer.from_str(definition)
        self.size = self.library.get_vocab_size(with_added_tokens=True)
        self.special = [t.content.lower().encode() for t in self.library.get_added_tokens_decoder().values()]
        self.lowers = self.library.normalizer is not None and self.library.normalizer.normalize_str("Ab") == "ab"
        self.merge = self.library.model.tokenize
        self.signs = str.maketrans({chr(c): ByteLevel(False, use_regex=False).pre_tokenize_str(chr(c))[0][0] for c in range(0xC0, 0x100)})
        self.parts = OnDemand(self._part)
        probe = "ab c1de (f) \u00e9t\u00c9 10.25 x-y,, a_b \u00df\u00ff"
        self.cuts = self.lowers and b"".join(self._plain(probe.split())) == self._whole(probe)
        self.most = most
        self._forget()

    def _forget(self) -> None:
        self.known: defaultdict[bytes, int] = defaultdict(itertools.count().__next__)  # a new word gets the next number
        self.ids, self.ends = np.zeros(0, "<u4"), np.zeros(1, np.int64)

    def _whole(self, text: str) -> bytes:
        return np.array(self.library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _part(self, part: str) -> bytes:
        if part == " ":
            return WORD_END
        return array("I", [t.id for t in self.merge(part if part.isascii() else part.translate(self.signs))]).tobytes()

    def _plain(self, words: list[str]) -> list[bytes]:
        """The ids of each word, by its parts."""
        raw = b"".join(map(self.parts.__getitem__, self.PARTS.findall(" ".join([*words, ""]).lower())))
        ends = (4 * np.flatnonzero(np.frombuffer(raw, "<u4") == NO_ID)).tolist()
        return [raw[a:b] for a, b in zip([0, *[end + 4 for end in ends]], ends)]

    def _learn(self, raw: bytes) -> None:
        """Store the ids of new words, which are parted by spaces."""
        low = raw.lower()
        special = [s.decode() for s in self.special if s in low]
        words = raw.decode().split(" ")
        plain = [w for w in words if self.PLAIN.fullmatch(w)] if self.cuts else []
        if special:
            plain = [w for w in plain if not any(s in w.lower() for s in special)]
        known = dict(zip(plain, self._plain(plain), strict=True))
        found = [known[w] if w in known else self._whole(w) for w in words]
        self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(found), "<u4")])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum([len(f) // 4 for f in found], dtype=np.int64)])

    def _words(self, text: str) -> list[bytes]:
        """The words, in lower case if the vocabulary has no other, unless that would make a special token."""
        raw = text.encode("utf-8", "replace")
        low = raw.lower() if self.lowers else raw
        return (raw if any(s in low for s in self.special) else low).split()

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has."""
        if len(self.known) > self.most:
            self._forget()
        if len(self.parts) > self.most:
            self.parts.clear()
        cut = [self._words(text) for text in texts]
        words_of = np.fromiter(map(len, cut), np.int64, len(cut))
        words = np.fromiter(map(self.known.__getitem__, itertools.chain.from_iterable(cut)), np.int64, int(words_of.sum()))
        if new := len(self.known) + 1 - len(self.ends):
            self._learn(b" ".join([*itertools.islice(reversed(self.known), new)][::-1]))
        lengths = np.diff(self.ends)[words]
        upto = np.r_[0, np.cumsum(lengths)]
        ids = self.ids[np.repeat(self.ends[words] - upto[:-1], lengths) + np.arange(upto[-1])]
        return ids, np.diff(upto[np.r_[0, np.cumsum(words_of)]])


@functools.lru_cache(maxsize=2)
def _encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def drops_white_space(definition: str) -> bool:
    """True if no token of the vocabulary reaches across white space, so that words can be encoded one by one."""
    library = Tokenizer.from_str(definition)
    probe = "ab  cd\te's\n\nf 1 2 .. .a"
    return library.encode(probe, add_special_tokens=False).ids == [i for w in probe.split() for i in library.encode(w, add_special_tokens=False).ids]


def _part_bytes(array: np.ndarray) -> bytes:
    return array.astype("<u4").tobytes()


def write_tokens(docs: DataFrame, vocabulary: str, path: str, end_id: int = 1) -> None:
    """Encode the column text and write shards to ``path``, in ascending order of doc_id.

    Null texts count as empty, and every document ends with ``end_id``. Rows with
    equal ids are ordered by text, rows without an id come first. Other columns
    are not stored. The text is shuffled once, by ranges of ids; a task holds one
    shard of about SHARD_IDS ids at a time.
    """
    definition = Path(vocabulary).read_text(encoding="utf-8")
    if not drops_white_space(definition):
        raise ValueError("the vocabulary must drop white space")
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(shared.value)
        base = max(encoder.size, end_id + 1)
        part, number, before = TaskContext.get().partitionId(), 0, 0
        held: list[np.ndarray] = []
        names: list[int | None] = []
        sizes: list[int] = []

        def shard() -> pd.DataFrame:
            ids = np.concatenate(held)
            last = np.zeros(len(ids), bool)
            last[np.cumsum(sizes) - 1] = True
            symbols, rules, last = compress(ids, last, base)
            symbols_of = np.diff(np.r_[-1, np.flatnonzero(last)]).astype(np.int32)
            parts = _part_bytes(rules), _part_bytes(rule_lengths(rules, base)), _part_bytes(symbols)
            return pd.DataFrame([(part, number, before, names, symbols_of, len(ids), base, *parts)], columns=[c.split()[0] for c in SHARD.split(", ")])

        for batch in batches:
            doc_ids = iter(batch["doc_id"].astype("Int64").astype(object).where(batch["doc_id"].notna(), None))
            for texts in in_slices(batch["text"]):
                ids, lengths = encoder.encode(texts)
                ends = np.cumsum(lengths)
                held.append(np.insert(ids, ends, end_id))
                sizes += (lengths + 1).tolist()
                names += itertools.islice(doc_ids, len(texts))
                if (size := sum(map(len, held))) >= SHARD_IDS:
                    yield shard()
                    held, names, sizes, number, before = [], [], [], number + 1, before + size
        if held:
            yield shard()

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInPandas(shards, SHARD).write.parquet(path)


class Shard:
    """A stored shard; documents are decoded one by one or all together."""

    def __init__(self, row) -> None:
        self.doc_ids, self.base = row.doc_ids, row.base
        self.symbols, self.lengths = np.frombuffer(row.symbols, "<u4"), np.frombuffer(row.lengths, "<u4")
        self.rules = np.frombuffer(row.rules, "<u4").reshape(-1, 2).astype(np.int64)
        self.ends = np.cumsum(row.symbols_of)

    def document(self, k: int) -> np.ndarray:
        """The ids of the k-th document alone."""
        return expand(self.symbols[self.ends[k - 1] if k else 0 : self.ends[k]], self.rules, self.base)

    def all_ids(self) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all documents in order, and where each document ends."""
        made = expand(np.arange(self.base, self.base + len(self.rules)), self.rules, self.base)
        ids_of = np.r_[np.arange(self.base), made].astype("<u4")
        lengths = np.r_[np.ones(self.base, np.int64), self.lengths]
        upto = np.cumsum(lengths[self.symbols])
        shift = (np.cumsum(lengths) - lengths)[self.symbols] - upto + lengths[self.symbols]
        return ids_of[np.repeat(shift, lengths[self.symbols]) + np.arange(upto[-1])], upto[self.ends - 1]


def read_token_report(spark: SparkSession, path: str) -> DataFrame:
    """One row per document stored at ``path``: doc_id, start, n_tokens and ids_crc32.

    ``start`` counts the ids of all documents before it; the checksum is that of
    its ids as little-endian unsigned 32-bit integers. Shards are read in parallel:
    only the number of ids in each part of the files is summed up first.
    """
    shards = spark.read.parquet(path)
    parts = shards.groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("offset"))

    def decoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                shard = Shard(row)
                ids, ends = shard.all_ids()
                raw, starts = memoryview(ids).cast("B"), np.r_[0, ends[:-1]]
                sums = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
                names = pd.array(shard.doc_ids, dtype="Int64")
                yield pd.DataFrame({"doc_id": names, "start": row.offset + row.before + starts, "n_tokens": ends - starts, "ids_crc32": sums})

    return shards.join(parts, "part").mapInPandas(decoded, "doc_id long, start long, n_tokens long, ids_crc32 long")

"""Language identification by segmentation-marginalised piece probabilities.

The pieces of a fixed public vocabulary get one probability per language. The
likelihood of a word is the sum over every way to cut it into pieces, worked
out by a forward pass, so no single segmentation is trusted. Words are scored
once each, all new words of a batch side by side.
"""

from __future__ import annotations

import functools
import itertools
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from meterlake.llm.texts import in_slices
from meterlake.session import materialize

#: Longer words are scored in parts of so many characters.
WORD = 24
#: The longest piece that fits: a whole word with START.
PIECE = WORD + 1
START = "▁"
LETTERS = re.compile(rf"[^\W\d_]{{1,{WORD}}}")
UNDETERMINED = "und"
#: Share of a language's probability kept for characters that no piece covers.
UNSEEN = 1e-7
#: Words whose segmentations are worked out side by side.
BLOCK = 10_000


def pieces_of(vocabulary: str) -> list[str]:
    """The lower-case letter pieces of the sentencepiece model at ``vocabulary``, up to PIECE characters, sorted."""
    model = SentencePieceProcessor(model_file=vocabulary)
    pieces = {model.id_to_piece(i).lower() for i in range(model.get_piece_size())}
    return sorted(p for p in pieces if len(p) <= PIECE and (p == START or LETTERS.fullmatch(p.removeprefix(START))))


class Lattice:
    """All segmentations of many words into known pieces."""

    def __init__(self, pieces: list[str]) -> None:
        self.tables = {}
        for length in range(1, PIECE + 1):
            own = np.array([i for i, p in enumerate(pieces) if len(p) == length], np.int64)
            if len(own):
                hashes = next(itertools.islice(self._hashes(np.array([pieces[i] for i in own])), length - 1, None))[0]
                order = np.argsort(hashes)
                slots = np.zeros(1 << 16, bool)
                slots[self._slots(hashes)] = True
                self.tables[length] = slots, hashes[order], own[order]

    @staticmethod
    def _hashes(words: np.ndarray) -> Iterator[np.ndarray]:
        """For substrings of one character, then two and so on: their hashes, by start and word."""
        codes = words.view(np.uint32).reshape(len(words), -1).T.astype(np.uint64) + np.uint64(1)
        total = np.zeros_like(codes)
        for skipped in range(min(PIECE, len(codes))):
            total = total[: len(codes) - skipped] * np.uint64(0x9E3779B97F4A7C15) + codes[skipped:]
            yield total

    @staticmethod
    def _slots(hashes: np.ndarray) -> np.ndarray:
        return (hashes * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(48)

    def edges(self, words: np.ndarray) -> dict[tuple[int, int], tuple[np.ndarray, np.ndarray]]:
        """By start and end, in order of the ends: the words that have a piece there, and those pieces."""
        found = {}
        for length, hashes in enumerate(self._hashes(words), 1):
            if length not in self.tables:
                continue
            slots, keys, ids = self.tables[length]
            starts, rows = np.nonzero(slots[self._slots(hashes)])
            wanted = hashes[starts, rows]
            at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            real = keys[at] == wanted
            rows, pieces = rows[real], ids[at[real]]
            bounds = np.searchsorted(starts[real], np.arange(len(hashes) + 1))
            for start in np.flatnonzero(np.diff(bounds)).tolist():
                own = slice(bounds[start], bounds[start + 1])
                found[start, start + length] = rows[own], pieces[own]
        return dict(sorted(found.items(), key=lambda edge: edge[0][1]))


def forward(words: np.ndarray, edges: dict, chances: np.ndarray) -> np.ndarray:
    """Summed probability of all segmentations up to each position: positions, words, columns of ``chances``."""
    width = words.dtype.itemsize // 4
    sums = np.zeros((width + 1, len(words), chances.shape[1]))
    sums[0] = 1.0
    done = 0
    for (start, end), (rows, pieces) in [*edges.items(), ((width, width), ([], []))]:
        while done < end:
            sums[done + 1] = sums[done] * UNSEEN
            done += 1
        if len(rows):
            sums[end][rows] += sums[start][rows] * chances[pieces]
    return sums


@dataclass(frozen=True)
class LanguageModel:
    """Languages, pieces and each piece's probability by language (pieces in rows)."""

    languages: list[str]
    pieces: list[str]
    chances: np.ndarray

    @functools.cached_property
    def lattice(self) -> Lattice:
        return Lattice(self.pieces)

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log-likelihood of each word (START and up to WORD letters) in each language."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        scores = np.zeros((len(words), len(self.languages)))
        order = np.argsort(lengths, kind="stable")
        for at in np.array_split(order, len(words) // BLOCK + 1):
            if len(at):
                group = np.array([words[i] for i in at.tolist()])
                scores[at] = np.log(forward(group, self.lattice.edges(group), self.chances)[lengths[at], np.arange(len(at))])
        return scores

    def expected(self, words: list[str], counts: np.ndarray, language: int) -> np.ndarray:
        """How often each piece is used over all segmentations of words seen ``counts`` times in a language."""
        used = np.zeros(len(self.pieces))
        chance = self.chances[:, language]
        for at in range(0, len(words), BLOCK):
            group = np.array(words[at : at + BLOCK])
            turned, lengths = np.arange(len(group)), np.char.str_len(group)
            edges = self.lattice.edges(group)
            ahead = forward(group, edges, chance[:, None])[:, :, 0]
            behind = np.zeros_like(ahead)
            behind[lengths, turned] = 1.0
            weight = counts[at : at + BLOCK] / ahead[lengths, turned]
            for start in range(len(ahead) - 2, -1, -1):
                behind[start] += behind[start + 1] * UNSEEN
                for end in range(start + 1, min(start + PIECE, len(ahead) - 1) + 1):
                    if (start, end) in edges:
                        rows, pieces = edges[start, end]
                        share = chance[pieces] * behind[end][rows]
                        behind[start][rows] += share
                        np.add.at(used, pieces, ahead[start][rows] * share * weight[rows])
        return used


def words_in(text: str) -> list[str]:
    """The lower-cased words of a text, long ones in parts."""
    return LETTERS.findall(text.lower())


def fit(labelled: DataFrame, vocabulary: str, sample: int = 10_000, rounds: int = 2) -> LanguageModel:
    """Learn the piece probabilities from the columns text and lang.

    Of each language, all rows take part, or about ``sample`` if it has more, chosen
    by a hash of their text; rows with a null in either column don't. Their words are counted once per language. Each
    of the ``rounds`` is one Spark job over those counts that adds up expected
    piece uses; only the sums, as many as pieces times languages, reach the driver.
    """
    labelled = labelled.select("text", "lang").where("text is not null and lang is not null")
    rows_of = {row.lang: row["count"] for row in labelled.groupBy("lang").count().collect()}
    languages = sorted(rows_of)
    pieces = pieces_of(vocabulary)
    if not languages:
        return LanguageModel([], pieces, np.zeros((len(pieces), 0)))
    if large := {lang: int(sample / rows * 2**32) for lang, rows in rows_of.items() if rows > sample}:
        kept = F.create_map(*[x for lang, share in large.items() for x in (F.lit(lang), F.lit(share).cast("long"))])[F.col("lang")]
        labelled = labelled.where(F.pmod(F.xxhash64("text"), F.lit(2**32)) < F.coalesce(kept, F.lit(2**32)))

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                for part in in_slices(texts):
                    seen = Counter(itertools.chain.from_iterable(map(words_in, part)))
                    if seen:
                        yield pd.DataFrame({"lang": lang, "word": list(seen), "seen": list(seen.values())})

    counts = labelled.mapInPandas(counted, "lang string, word string, seen long").groupBy("lang", "word").agg(F.sum("seen").alias("seen"))
    counts = materialize(counts)
    model = LanguageModel(languages, pieces, np.full((len(pieces), len(languages)), 1 / len(pieces)))
    for _ in range(rounds):
        shared = labelled.sparkSession.sparkContext.broadcast(model)

        def uses(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            now = shared.value
            for batch in batches:
                for lang, words in batch.groupby("lang"):
                    words = words.iloc[np.argsort(words["word"].str.len())]
                    used = now.expected((START + words["word"]).tolist(), words["seen"].to_numpy(float), now.languages.index(lang))
                    at = np.flatnonzero(used)
                    yield pd.DataFrame({"lang": lang, "piece": at, "used": used[at]})

        sums = counts.mapInPandas(uses, "lang string, piece long, used double").groupBy("lang", "piece").agg(F.sum("used").alias("used")).toPandas()
        table = np.full(model.chances.shape, 0.01)
        np.add.at(table, (sums["piece"].to_numpy(int), sums["lang"].map(languages.index).to_numpy(int)), sums["used"].to_numpy())
        model = LanguageModel(languages, pieces, table / table.sum(axis=0))
    return model


class TextScorer:
    """Scores whole texts, with the log-likelihoods of up to about ``most`` recurring words kept."""

    def __init__(self, model: LanguageModel, most: int = 300_000) -> None:
        self.model = model
        self.most = most
        self._forget()

    def _forget(self) -> None:
        self.known: defaultdict[str, int] = defaultdict(itertools.count().__next__)  # a new word gets the next number
        self.scores = np.zeros((0, len(self.model.languages)))

    def _learn(self, words: list[str]) -> None:
        """Score new words; those of signs that only count as letters in patterns, such as fractions, get zeros."""
        scores = self.model.word_scores([START + word for word in words])
        scores[[i for i, word in enumerate(words) if not word.isalpha() and not any(map(str.isalpha, word))]] = 0.0
        self.scores = np.vstack([self.scores, scores])

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its share of the likelihood."""
        if not self.model.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        if len(self.known) > self.most:
            self._forget()
        cut = [words_in(text) for text in texts]
        owner = np.repeat(np.arange(len(cut)), np.fromiter(map(len, cut), np.int64, len(cut)))
        words = np.fromiter(map(self.known.__getitem__, itertools.chain.from_iterable(cut)), np.int64, len(owner))
        if new := len(self.known) - len(self.scores):
            self._learn([*itertools.islice(reversed(self.known), new)][::-1])
        total = np.column_stack([np.bincount(owner, column[words], len(cut)) for column in self.scores.T])
        best = total.argmax(axis=1)
        share = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
        some = total.min(axis=1) < 0
        return [self.model.languages[k] if ok else UNDETERMINED for k, ok in zip(best, some, strict=True)], np.where(some, share, 0.0)


def language_of(docs: DataFrame, text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang`` and ``score`` for each text.

    ``score`` is the likelihood's share among the learned languages, 0 to 1.
    Texts that are null or have no letter get "und" and 0, and so does every
    text if nothing was learned. Ties go to the first language by name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorer = TextScorer(shared.value)
        for batch in batches:
            parts = [scorer.predict(part) for part in in_slices(batch)]
            yield pd.DataFrame({"lang": [x for p in parts for x in p[0]], "score": [x for p in parts for x in p[1]]}, columns=["lang", "score"])

    return predicted(text)


def is_held_out(doc_id: Column) -> Column:
    """True for the quarter of ids that takes no part in learning: crc32 of the id as text leaves 2 modulo 4."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def identify_languages(docs: DataFrame, vocabulary: str, sample: int = 10_000) -> DataFrame:
    """One row per document: doc_id, held_out, lang_pred and score.

    The model learns from documents that are not held out, have an id and a
    label. Predictions see the text only. Other columns are ignored.
    """
    held_out = is_held_out(F.col("doc_id"))
    model = fit(docs.where(F.col("doc_id").isNotNull() & ~held_out), vocabulary, sample)
    found = docs.select("doc_id", held_out.alias("held_out"), language_of(docs, F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def drop_unidentified(docs: DataFrame, vocabulary: str, sample: int = 10_000) -> DataFrame:
    """The documents whose language can be told, with the columns of ``docs``.

    Only texts without letters are rejected. The predicted language and its score
    don't decide, so short texts and those in languages that were not learned stay.
    The model learns from the labels of the documents themselves; if there are none, all texts with letters stay.
    """
    model = fit(docs, vocabulary, sample)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.select(F.struct("*").alias("row")).withColumn("found", language_of(docs, F.col("row.text"), model))
    return found.where(F.col("found.lang") != UNDETERMINED).select("row.*")

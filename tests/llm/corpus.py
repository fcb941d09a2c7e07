"""Small invented corpora with the odd rows that every operator has to bear."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, node string, spans string, size int"


def word(rng: random.Random) -> str:
    return "".join(rng.choice(["ka", "lo", "mi", "ne", "ru", "ta", "é", "ß"]) for _ in range(rng.randint(1, 4)))


def sentence(rng: random.Random, words: int) -> str:
    return " ".join(word(rng) for _ in range(words))


def rows(texts: list[str | None], ids: list[int | None] | None = None) -> list[tuple]:
    """Documents with columns whose names the operators use themselves."""
    ids = list(range(len(texts))) if ids is None else ids
    return [(i, t, "xx", f"s{k % 3}" if k % 7 else None, None, "r", "n", "s", k) for k, (i, t) in enumerate(zip(ids, texts, strict=True))]


def frame(spark, texts: list[str | None], ids: list[int | None] | None = None):
    return spark.createDataFrame(rows(texts, ids), SCHEMA)


def odd_texts() -> list[str | None]:
    """Null, empty, blank, long, repeated and unusual texts."""
    rng = random.Random(5)
    long = sentence(rng, 30_000)
    return [None, "", " ", "\n\n", "a", "x" * 3000, long, long, "é   　  ok\r\n", "<|endoftext|> <|endoftext|>x <|ENDOFTEXT|> A#b # ## ÉÁ", "\x00\x1c!", "👩‍👩‍👧 日本語"]

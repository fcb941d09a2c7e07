"""Languages, fingerprints, source mixing and web archives."""

from __future__ import annotations

import hashlib
import io
import os
import random
import zipfile

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from meterlake.llm import fingerprints, language, mixing, web_archive
from tests.conftest import data_dir
from tests.llm.corpus import frame, odd_texts, sentence

PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_forward_sums_all_segmentations():
    import numpy as np

    pieces = ["a", "aa", "ab", "b", language.START]
    chances = np.array([[0.2], [0.1], [0.3], [0.25], [0.15]])
    model = language.LanguageModel(["x"], sorted(pieces), chances[[pieces.index(p) for p in sorted(pieces)]])
    score = np.exp(model.word_scores([language.START + "aab"])[0, 0])
    assert score == pytest.approx(0.15 * (0.2 * 0.2 * 0.25 + 0.1 * 0.25 + 0.2 * 0.3), rel=1e-4)


def test_long_pieces_count():
    import numpy as np

    assert "▁international" in language.pieces_of(PIECES)
    model = language.LanguageModel(["x"], ["▁international"], np.array([[0.5]]))
    assert np.exp(model.word_scores(["▁international"])[0, 0]) == pytest.approx(0.5)


def test_languages_of_held_out_documents(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    found = language.identify_languages(docs, PIECES).join(docs.select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert len(found) > 150 and sum(r.lang == r.lang_pred for r in found) >= 0.98 * len(found)


def test_rare_languages_are_learned_in_full(spark):
    rng = random.Random(7)
    rows = [(sentence(rng, 5), "common") for _ in range(2000)] + [("zwei kleine worte", "rare")]
    model = language.fit(spark.createDataFrame(rows, "text string, lang string"), PIECES, sample=20)
    assert model.languages == ["common", "rare"]
    assert all(column.max() > column.min() for column in model.chances.T)


def test_language_of_odd_rows(spark):
    docs = frame(spark, odd_texts())
    found = {r.doc_id: r for r in language.identify_languages(docs, PIECES).collect()}
    letters = [i for i, t in enumerate(odd_texts()) if t and any(c.isalpha() for c in t)]
    assert {i for i, r in found.items() if r.lang_pred != "und"} == set(letters)
    assert all(0 <= r.score <= 1 for r in found.values())
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert {r.lang_pred for r in language.identify_languages(unlabelled, PIECES).collect()} == {"und"}
    assert language.drop_unidentified(docs, PIECES).count() == len(letters)


def test_edited_texts_stay_closer_than_other_texts(spark):
    rng = random.Random(2)
    texts = odd_texts() + [sentence(rng, 200) for _ in range(80)]
    texts += [texts[20], texts[20]]
    found = fingerprints.fingerprint_report(frame(spark, texts)).orderBy("doc_id").collect()
    whole = [t or "" for t in texts]
    for row, text, after in zip(found, whole, whole[1:] + whole[:1], strict=True):
        half = len(text) // 2
        assert row.n_chars == len(text)
        assert row.edited_sha256 == hashlib.sha256((text[: len(text) - half] + after[:half]).encode()).hexdigest()
        assert 0 <= row.near_next <= 1 and 0 <= row.near_edited <= 1
    assert found[20].fingerprint == found[-1].fingerprint and found[-2].near_next == 1
    plain = found[len(odd_texts()) : -2]
    assert sum(r.near_edited > r.near_next for r in plain) > 0.8 * len(plain)
    assert fingerprints.fingerprint_report(frame(spark, [])).count() == 0


def test_words_of_one_document_stay_out_of_the_lexicon(spark):
    shared = sentence(random.Random(6), 50)
    single = [" ".join(f"w{n}" for n in range(k, k + 2000)) for k in range(0, 200_000, 2000)]
    few, many = [f"{shared} {single[0]}", shared], [f"{shared} {single[0]}", shared, *single[1:]]
    alone, among = (fingerprints.fingerprint_report(frame(spark, texts)).where("doc_id = 0").first() for texts in (few, many))
    assert alone.fingerprint == among.fingerprint


def test_every_term_of_a_long_text_counts(spark):
    base = " ".join(f"w{n}" for n in range(3000))
    found = fingerprints.fingerprint_report(frame(spark, [f"{base} other{k % 5}" for k in range(10)])).collect()
    assert len({r.fingerprint for r in found}) == 5
    assert all(0.9 < r.near_next < 1 for r in found)


def test_next_rows_across_ranges(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "SLICE_ROWS", 3)
    rows = spark.createDataFrame([(n, n % 7) for n in random.Random(1).sample(range(-50, 1000, 5), 40)], "n long, tie long")
    numbers = sorted(r.n for r in rows.collect())
    found = {r.n: r.next_n for r in fingerprints.with_next(rows, "n", "tie", ["n"]).collect()}
    assert found == dict(zip(numbers, numbers[1:] + numbers[:1], strict=True))


def test_mix_meets_its_targets(spark):
    rng = random.Random(3)
    rows = [(i, sentence(rng, rng.randint(1, 30)), rng.choice(["a", "a", "a", "b", "c", None])) for i in range(3000)]
    rows += [(1, None, "a"), (1, "", "b"), (None, "one two", "d"), rows[0], rows[0]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mixture_report(docs).collect()
    assert len(found) == len(rows) and all(r.taken <= 3 * r["size"] for r in found)
    total = sum(r["size"] for r in found)
    sources = {}
    for r in found:
        sources.setdefault((r.source_size, r.target), []).append(r.taken)
    assert sum(target for _, target in sources) == pytest.approx(total)
    for (size, target), taken in sources.items():
        assert target <= 3 * size and abs(sum(taken) - target) <= 40
    assert sorted(map(str, mixing.mixture_report(docs).collect())) == sorted(map(str, found))
    assert mixing.mixed_documents(docs).columns == docs.columns
    assert mixing.mixture_report(docs.limit(0)).count() == 0


def test_targets_reshare_what_full_sources_leave(spark):
    sizes = spark.createDataFrame([("=a", "a", 600), ("=b", "b", 10), ("=c", "c", 20), ("", None, 370)], "lane string, source string, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert found == {"a": pytest.approx(455), "b": 30, "c": 60, None: pytest.approx(455)}


def test_archived_pages_round_trip(spark, scratch):
    html = odd_texts() + ["<p>same page</p>" * 20] * 4 + ["<p>short</p>"] * 3
    rows = [(100 - i if i % 9 else None, "http://example.org/ü\r\nx: y" if i % 2 else None, h) for i, h in enumerate(html)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = web_archive.read_packages(web_archive.write_packages(pages, f"{scratch}/zip"), f"{scratch}/zip").collect()
    wanted = []
    for page, _, text in rows:
        raw = (text or "").encode()
        equal = [p for p, _, t in rows if p is not None and (t or "") == (text or "")]
        first = min(equal, default=None) if len(raw) >= 100 and [t or "" for _, _, t in rows].count(text or "") > 1 else None
        revisit = first is not None and page != first
        wanted.append((page, len(raw), hashlib.sha256(raw).hexdigest(), "revisit" if revisit else "response", first if revisit else None))
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, wanted))
    assert {w[3] for w in wanted} == {"revisit", "response"}
    empty = web_archive.write_packages(pages.limit(0), f"{scratch}/none")
    assert web_archive.read_packages(empty, f"{scratch}/none").count() == 0


def test_packages_with_64_bit_directories(monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    raw = io.BytesIO()
    with zipfile.ZipFile(raw, "w", zipfile.ZIP_STORED) as package:
        package.writestr("one", b"0123456789" * 5)
        package.writestr("two", b"abcdefghijklmnop")
        package.comment = b"PK not the end"
    package = web_archive.Package(pa.PythonFile(io.BytesIO(raw.getvalue()), "r"))
    assert package.read("two", 3, 5) == b"defgh" and package.read("one") == b"0123456789" * 5
    with pytest.raises(ValueError):
        package.read("two", 10, 20)

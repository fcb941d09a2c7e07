"""Repeated lines, near duplicates, benchmark passages and secrets against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from meterlake.llm import decontaminate, line_dedup, near_dups, secrets
from tests.llm.corpus import frame, odd_texts, sentence


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_repeated_lines_stay_in_the_largest_document(spark):
    rng = random.Random(1)
    shared = ["A shared line of some length", "  a SHARED line of some length\t", "Éa shared line of some length", "short line"]
    texts = odd_texts() + ["\n".join(rng.choice([*shared, sentence(rng, 6)]) for _ in range(rng.randint(1, 12))) for _ in range(60)]
    ids = [*range(len(texts) - 2), 5, None]
    key = lambda line: line.strip(" \t\n\x0b\f\r").translate(line_dedup.UPPER and str.maketrans(line_dedup.UPPER, line_dedup.LOWER))
    holders = defaultdict(set)
    for i, text in zip(ids, texts, strict=True):
        for line in (text or "").split("\n"):
            holders[key(line)].update(set() if i is None else {i})
    wanted = []
    for i, text in zip(ids, texts, strict=True):
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == i]
        wanted.append((i, len(lines), len(lines) - len(kept), digest("\n".join(kept))))
    found = [tuple(r) for r in line_dedup.line_report(frame(spark, texts, ids)).collect()]
    assert sorted(map(str, found)) == sorted(map(str, wanted))
    assert sum(w[2] for w in wanted) > 20


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(0)
    elements = rng.integers(0, 2**62, 400).astype(np.uint64)
    a = rng.random(400) * 6
    b = a * rng.choice([0, 0.5, 1, 3], 400)
    hasher = near_dups.DartMinHash(3000)
    assert (hasher.sign(elements, a) == hasher.sign(elements, b)).mean() == pytest.approx(np.minimum(a, b).sum() / np.maximum(a, b).sum(), abs=0.04)


def test_near_duplicate_classes_equal_brute_force(spark):
    rng = random.Random(3)
    texts = odd_texts()
    for size in (1, 2, 3, 5, 60):  # the last group is larger than SMALL
        base = sentence(rng, 80).split()
        for _ in range(size):
            text = list(base)
            for _ in range(rng.randint(0, 3)):
                text[rng.randrange(len(text))] = "edit" + str(rng.random())[2:8]
            texts.append(" ".join(text))
    texts += [texts[-1]] * 5
    sets = [set(near_dups.shingles(t).tolist()) for t in texts]
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if (texts[i] or "") == (texts[j] or "") or (a and len(a & sets[j]) >= 0.8 * len(a | sets[j])):
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    docs = frame(spark, texts)
    found = {r.doc_id: r for r in near_dups.near_duplicate_classes(docs).collect()}
    assert [found[i].class_id for i in range(len(texts))] == root
    assert all(found[i].class_size == root.count(root[i]) for i in found)
    kept = near_dups.drop_near_duplicates(docs.union(docs))  # every row twice
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(root)) and kept.columns == docs.columns
    assert near_dups.near_duplicate_classes(frame(spark, [])).count() == 0


@pytest.mark.parametrize("block_bytes", [8_000_000, 300])
def test_benchmark_windows_equal_brute_force(spark, block_bytes):
    rng = random.Random(4)
    items = [sentence(rng, n) for n in (30, 13, 14, 5, 1, 20)] + ["", None, "?!"]
    texts = odd_texts()
    for _ in range(60):
        words = sentence(rng, rng.randint(0, 60)).split()
        own = rng.choice(items[:6]).split()
        at = rng.randint(0, len(words))
        words[at:at] = [w.upper() if w.isascii() else w for w in own[rng.randint(0, 4) :]]
        texts.append(", ".join(words))
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    wanted = []
    for i, text in enumerate(texts):
        words, hit, found = split(text), set(), set()
        for name, item in enumerate(items):
            own = split(item)
            size = min(13, len(own))
            windows = {tuple(own[k : k + size]) for k in range(len(own) - size + 1)} if own else set()
            for k in range(len(words) - size + 1):
                if tuple(words[k : k + size]) in windows:
                    hit.update(range(k, k + size))
                    found.add(str(name))
        wanted.append((i, len(words), len(hit), sorted(found)))
    benchmark = spark.createDataFrame([*enumerate(items), (0, items[0])], "item_id long, text string")
    found = decontaminate.benchmark_overlap(frame(spark, texts), benchmark, block_bytes=block_bytes).collect()
    assert sorted((r.row.doc_id, r.overlap.n_words, r.overlap.n_hit, r.overlap["items"]) for r in found) == wanted
    clean = decontaminate.drop_contaminated(frame(spark, texts), benchmark)
    assert {r.doc_id for r in clean.collect()} == {i for i, n, hit, _ in wanted if not hit or 20 * hit < n}
    assert decontaminate.contamination_report(frame(spark, texts), benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_secret_spans_and_links(spark):
    # All credentials are made up for the test.
    access, key = "AKIA" + "Q7" * 8, "wJalr/" + "Xy9+" * 8 + "Zz"
    near, far = f"é id {access} then {key} at https://db.example.org/x", f"{access} " + "far " * 100 + f"{key} https://db.example.org"
    texts = odd_texts() + [near, far, near, "Token==abcdef, secret=token: 'abcdefgh'", "deadbeef" * 3, "x" + "0a" * 11, key, 'API_KEY" : "abc" passwd=123456', f"AWS_ACCESS_KEY_ID={access}\nAWS_SECRET_ACCESS_KEY={key}\n"]
    found = {r.doc_id: r for r in secrets.secret_report(frame(spark, texts)).collect()}
    assert len(found) == len(texts)
    kinds = ((r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6), (r"AKIA[A-Z0-9]+", 0, 20), (r"[0-9a-f]+", 0, 24))
    for i, text in enumerate(texts):
        spans = sorted((m.start(), k, m.end()) for k, (p, g, n) in enumerate(kinds) for m in re.finditer(p, text or "") if len(m[g]) >= n)
        assert (found[i].n_assign, found[i].n_access, found[i].n_hex) == tuple(sum(s[1] == k for s in spans) for k in range(3))
        assert found[i].base_sha256 == digest(",".join(f"{secrets.KINDS[k]}:{a}:{b}" for a, k, b in spans))
    first = len(odd_texts())
    assert [s.split(":")[0] for s in found[first].spans.split(",")] == ["access", "key", "endpoint"]
    assert [s.split(":")[0] for s in found[first + 1].spans.split(",")] == ["access"]
    assert found[first + 6].spans == ""
    assert found[len(texts) - 1].spans == "access:18:38,key:61:101"
    assert secrets.secret_report(frame(spark, [])).count() == 0

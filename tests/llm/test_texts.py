"""Line, passage, exact and near-duplicate removal against brute force, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest

from starsight.llm import exact, lines, repeats, simhash

SCHEMA = "doc_id long, text string, source string, n long"
ODD = [(1000, None), (1001, ""), (1002, " \n\n\t"), (None, "a word"), (None, None)]


def frame(spark, rows):
    """Documents with two further columns, one of them named like an operator's own."""
    return spark.createDataFrame([(i, t, "s", 1) for i, t in rows], SCHEMA).repartition(3)


def words_of_a_corpus(count: int) -> list[str]:
    random.seed(1)
    return [f"w{int(random.paretovariate(0.7))}" for _ in range(count)]


@pytest.fixture(scope="module")
def lined():
    words = words_of_a_corpus(3000)
    base = [random.choices(words, k=random.randint(1, 40)) for _ in range(40)]
    docs = []
    for i in range(80):
        text = []
        for _ in range(random.randint(0, 6)):
            line = list(random.choice(base))
            for _ in range(random.randint(0, 4)):
                line[random.randrange(len(line))] = random.choice(words)
            text.append(" ".join(line))
        docs.append((i * 7 % 80, "\n".join(text)))
    return docs + ODD[:3]


@pytest.mark.parametrize("large", [8000, 3])
def test_lines_equal_brute_force(spark, lined, monkeypatch, large):
    monkeypatch.setattr(lines, "LARGE_GROUP", large)
    seen, expected = [], set()
    for doc, text in sorted(lined):
        for n, line in enumerate((text or "").split("\n")):
            found = set(line.split())
            if found and any(len(found & s) >= 0.8 * len(found | s) - 1e-9 for s in seen):
                expected.add((doc, n))
            seen += [found] if found else []
    assert expected
    got = [tuple(r) for r in lines.repeated_lines(frame(spark, lined)).select("doc", "line").collect()]
    assert len(got) == len(set(got)) and set(got) == expected


def test_lines_keep_rows_and_columns(spark):
    rows = [(1, "one two three\nfour"), (2, "three two one\nfive"), (2, "three two one\nfive"), *ODD]
    out = lines.without_repeated_lines(frame(spark, rows))
    assert out.columns == ["doc_id", "text", "source", "n"]
    got = Counter((r.doc_id, r.text) for r in out.collect())
    assert got == Counter([(1, "one two three\nfour"), (2, "five"), (2, "five"), *ODD])
    assert lines.without_repeated_lines(frame(spark, rows).limit(0)).count() == 0


@pytest.mark.parametrize("shared", [None, 7])
def test_lines_of_different_texts_under_one_id(spark, shared):
    clean = [(shared, "nothing like it\nmore"), (shared, "another clean line\nrest")]
    near = [(shared, "a b c d e f g h i j\nx1"), (shared, "a b c d e f g h i k\nx2")]
    out = lines.without_repeated_lines(frame(spark, [(1, "one two three\nfour"), (shared, "three two one\nfive"), *clean, *near]))
    got = Counter((r.doc_id, r.text) for r in out.collect())
    same = Counter([(1, "one two three\nfour"), (shared, "five"), *clean])
    # Of two similar lines, the first stays.
    assert got in (same + Counter([near[0], (shared, "x2")]), same + Counter([near[1], (shared, "x1")]))


@pytest.fixture(scope="module")
def passages():
    random.seed(2)
    letters = lambda n: "".join(random.choices("abcdeé ", k=n))
    known = [letters(700) for _ in range(4)] + ["ab" * 400, "x" * 600]
    docs = []
    for i in range(40):
        parts = [random.choice([letters(random.randint(0, 300)), random.choice(known)[random.randint(0, 60) : 600 + random.randint(0, 100)]]) for _ in range(random.randint(0, 5))]
        docs.append((i, "".join(parts)))
    return docs + [(100, docs[3][1]), (100, docs[3][1]), *ODD]


@pytest.mark.parametrize("large", [20_000, 1])
def test_passages_equal_brute_force(spark, passages, monkeypatch, large):
    monkeypatch.setattr(repeats, "LARGE_GROUP", large)
    texts = [(doc, (text or "").encode()) for doc, text in passages]
    counts = Counter(t[i : i + 400] for _, t in texts for i in range(len(t) - 399))
    expected = []
    for doc, text in texts:
        gone = bytearray(len(text))
        for i in range(len(text) - 399):
            if counts[text[i : i + 400]] > 1:
                gone[i : i + 400] = b"\1" * 400
        spans = len(re.findall(b"\1+", bytes(gone)))
        kept = bytes(b for b, g in zip(text, gone) if not g)
        expected.append((doc, len(text), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    got = repeats.repeat_digests(frame(spark, passages)).collect()
    assert Counter(map(tuple, got)) == Counter(expected)
    assert sum(r.n_removed for r in got) > 0


def test_passages_keep_rows_and_columns(spark):
    long = "".join(f"{i} " for i in range(200))
    rows = [(1, "é" + long + "é"), (2, long), (3, "short"), *ODD]
    out = repeats.without_repeats(frame(spark, rows))
    assert out.columns == ["doc_id", "text", "source", "n"]
    assert Counter((r.doc_id, r.text) for r in out.collect()) == Counter([(1, "éé"), (2, ""), (3, "short"), *ODD])
    assert repeats.without_repeats(frame(spark, rows).limit(0)).count() == 0


@pytest.mark.parametrize("digest", [exact.sha256, lambda text: exact.sha256(text).substr(1, 1)])
def test_exact_groups_survive_shared_digests_and_restarts(spark, scratch_dir, digest):
    rows = [(5, "a  b"), (3, "a\tb"), (9, "a b "), (4, None), (2, ""), *[(i + 20, f"text {i % 25}") for i in range(60)]]
    folder, state = f"{scratch_dir}/documents", f"{scratch_dir}/state"
    for part in (rows[:30], rows[30:]):
        frame(spark, part).write.mode("append").parquet(folder)
        got = {r.doc_id: r for r in exact.exact_groups(spark, folder, state, digest).collect()}
    normal = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in rows}
    assert got.keys() == normal.keys()
    for i, text in normal.items():
        same = [j for j, t in normal.items() if t == text]
        assert got[i][1:] == (min(same), len(same), i == min(same), hashlib.sha256(text.encode()).hexdigest())


def test_fingerprints_group_and_keep_one(spark, monkeypatch):
    random.seed(4)
    codes = [random.getrandbits(64)]
    for _ in range(300):
        code = random.choice(codes[-20:]) if random.random() < 0.8 else random.getrandbits(64)
        codes.append(code ^ 1 << random.randrange(64) ^ 1 << random.randrange(64))
    codes = sorted(set(codes))
    signed = lambda c: c - (1 << 64) if c >> 63 else c
    table = spark.createDataFrame([(signed(c),) for c in codes], "code long")
    parent = {c: c for c in codes}

    def root(c):
        while parent[c] != c:
            c = parent[c]
        return c

    for a in codes:
        for b in codes:
            if (a ^ b).bit_count() <= 2:
                parent[root(a)] = root(b)
    for large in (2000, 5):
        monkeypatch.setattr(simhash, "LARGE_SHARD", large)
        links = [(r.a % (1 << 64), r.b % (1 << 64)) for r in simhash.fingerprint_links(table).collect()]
        assert all((a ^ b).bit_count() <= 2 for a, b in links)
        own = {c: c for c in codes}
        for _ in codes:
            for a, b in links:
                own[a] = own[b] = min(own[a], own[b])
        assert len(set(own.values())) == len({root(c) for c in codes})
    rows = [(7, "One two three four"), (3, "one TWO three  four"), (3, "one TWO three  four"), *ODD[:3]]
    out = simhash.without_near_duplicates(frame(spark, rows))
    assert out.columns == ["doc_id", "text", "source", "n"]
    assert sorted(r.doc_id for r in out.collect()) == [3, 1000]

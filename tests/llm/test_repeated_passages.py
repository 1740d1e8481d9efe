"""Removal of repeated passages against a brute-force version, on texts made up here."""

import random
import re

from aquaflux.llm import repeated_passages
from aquaflux.llm.repeated_passages import remove_repeated_passages

WORDS = [a + b for a in "ka le mi no ru".split() for b in "bar den fis Gol".split()]


def brute_force(rows, width):
    """Rows are different documents, given by (doc_id, text) in any order."""
    seen, out = set(), {}
    for i, text in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        words = re.findall("[^\x20\x09-\x0d]+", text or "")
        gone = set()
        for at in range(len(words) - width + 1):
            window = tuple(words[at:at + width])
            if window in seen:
                gone.update(range(at, at + width))
            seen.add(window)
        out[i] = (" ".join(w for j, w in enumerate(words) if j not in gone), len(words), len(gone))
    return out


def made_up_rows():
    rng = random.Random(4)
    prose = lambda n: [rng.choice(WORDS) for _ in range(n)]
    shared, rows = [prose(n) for n in (6, 7, 8, 30, 200)], []
    for i in range(300):
        parts = [prose(rng.randrange(12)) for _ in range(3)] + [rng.choice(shared) for _ in range(2)]
        rng.shuffle(parts)
        rows.append((i, rng.choice([" ", "\n", " \t"]).join(w for p in parts for w in p)))
    rows += [(400, None), (401, ""), (402, " \n\x0b"), (403, "one"), (404, "na " * 50), (405, "e é " * 9),
             (None, " ".join(shared[4])), (-5, " ".join(shared[4][:40])), (500, " ".join(prose(30_000) + shared[4]))]
    rng.shuffle(rows)
    return rows


def test_equals_brute_force_within_and_across_tasks(spark, monkeypatch):
    rows = made_up_rows()
    want = brute_force(rows, 7)
    df = spark.createDataFrame([(*r, 1) for r in rows], "doc_id bigint, text string, n_words int")
    for tasks in (1, 7):
        got = remove_repeated_passages(df.repartition(tasks), width=7).collect()
        assert {r.doc_id: (r.text, r.n_words, r.n_removed) for r in got} == want
        for r in got:
            assert sum(s.stop - s.start for s in r.spans) == r.n_removed
            assert all(a.stop < b.start for a, b in zip(r.spans, r.spans[1:]))


def test_repeated_rows_are_one_document(spark):
    text, other = " ".join(f"w{i}" for i in range(30)), " ".join(f"v{i}" for i in range(30))
    rows = [(1, text), (1, text), (1, other), (2, text), (3, other + " own")]
    df = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    got = sorted((r.doc_id, r.text) for r in remove_repeated_passages(df).collect())
    assert got == [(1, other), (1, text), (1, text), (2, ""), (3, "own")]
    assert remove_repeated_passages(df.limit(0)).count() == 0


def test_small_groups_give_the_same_result(spark):
    # one text per group
    texts = [" ".join(f"w{i % 9}" for i in range(n)).encode() for n in (5, 40, 41)]
    assert [len(g) for g in repeated_passages.in_groups(texts, 1)] == [1, 1, 1]

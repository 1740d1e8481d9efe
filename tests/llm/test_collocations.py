"""Collocations against plain counting, on texts made up here."""

import random
import re
from collections import Counter, defaultdict

from aquaflux.llm.collocations import mine_collocations


def brute_force(rows, least, most):
    fold = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    count = defaultdict(Counter)
    for text, lang in rows:
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(fold)):
            w = re.findall("[^\x20\x09]+", piece)
            for n in (1, 2, 3):
                count[lang or "und"].update(tuple(w[i:i + n]) for i in range(len(w) - n + 1))
    out = []
    for lang, f in count.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        found = []
        for p, a in f.items():
            if len(p) == 1 or a < least:
                continue
            if len(p) == 2 and any(len(q) == 3 and p in (q[:2], q[1:]) and c >= least and 100 * c >= 50 * a for q, c in f.items()):
                continue
            score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, x, y, n, -s) for i, (s, a, p, x, y) in enumerate(sorted(found)[:most])]
    return sorted(out)


def test_equals_plain_counts(spark):
    rng = random.Random(8)
    words = "A b c d É f g h".split()
    rows = [(" ".join(rng.choices(words, k=rng.randrange(40))).replace("g", "g" + rng.choice([".", "\n", "\t", " ", ", x"])),
             rng.choice(["xx", "xx", "yy", None])) for _ in range(150)]
    rows += [("na na na na " * 20, "yy"), (None, "xx"), ("", None), (" .\t; ", "zz"), ("one two " * 20, "a language\nof 3 words")]
    fixed = "in the name of the seven quiet rivers"  # eight words, only ever in this order
    rows += [(f"{fixed}, {rng.choice(words)}", "en") for _ in range(12)]
    df = spark.createDataFrame([(*r, 5) for r in rows], "text string, lang string, count int")
    for most in (5, 2000):
        got = mine_collocations(df, most=most).collect()
        assert sorted(tuple(r)[:8] for r in got) == brute_force(rows, 10, most)
    on_passage = {r.phrase: r.passage_words for r in got if r.lang == "en"}
    # each pair of its words goes on in one way only
    assert on_passage["seven quiet rivers"] == on_passage["in the name"] == 8
    assert mine_collocations(df.limit(0)).count() == 0


def test_rings_of_words_do_not_hang(spark):
    df = spark.createDataFrame([("round and round and " * 30, None)], "text string, lang string")
    assert {r.phrase for r in mine_collocations(df).collect()} == {"round and round", "and round and"}

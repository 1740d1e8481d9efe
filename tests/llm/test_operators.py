"""The corpus operators against brute force, round trips and held-out labels, on small rows made up here."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from aquaflux.llm.approximate_search import nearest_neighbours
from aquaflux.llm.chat import format_conversations, loss_text, parse_formatted
from aquaflux.llm.exact_search import exact_top_k
from aquaflux.llm.language_id import predict_languages
from aquaflux.llm.line_dedup import line_hashes, normalised, remove_repeated_lines
from aquaflux.llm.mixing import find_exponent, mix_sources, weights_at
from aquaflux.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from aquaflux.llm.packing import WordEncoder, best_fit_rounds, pack
from aquaflux.llm.resharding import min_cost_flow, reshard
from aquaflux.llm.warc import archive_pages, read_archives

WORDS = [a + b for a in "ka le mi no ru sa te vo".split() for b in "bar den fis gol hum jat".split()]
DOCS = "doc_id bigint, text string, lang string, source string, shard int"


def prose(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def documents(spark, rows):
    """Rows (doc_id, text[, lang, source]) with a column whose name results also use."""
    return spark.createDataFrame([(*r, *[None] * (4 - len(r)), 9) for r in rows], DOCS)


def odd_rows():
    long = prose(1, 20_000)
    return [(1, prose(2, 60)), (2, prose(2, 60)), (3, None), (4, ""), (5, " \t\n"), (6, "one two"), (7, "One TWO"),
            (8, long), (9, long + " end"), (None, prose(2, 60)), (10, prose(3, 60)), (10, prose(3, 60)), (11, "é!")]


def jaccard_components(rows):
    fold = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    sets = []
    for _, text in rows:
        w = re.findall("[^\x20\x09-\x0d]+", (text or "").translate(fold))
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    ids = defaultdict(list)
    for g, (i, _) in zip(group, rows):
        ids[g] += [i] if i is not None else []
    return sorted(((i, len(s), min(ids[g], default=None)) for (i, _), s, g in zip(rows, sets, group)), key=repr)


def test_near_duplicates_equal_brute_force(spark):
    rows, rng = odd_rows(), random.Random(5)
    for base in range(20):
        words = prose(100 + base, 120).split()
        for copy in range(6):
            own = [rng.choice(WORDS) if rng.random() < 0.012 * copy else w for w in words]
            rows.append((1000 + 10 * base + copy, " ".join(own)))
    got = near_duplicate_groups(documents(spark, rows)).collect()
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in got), key=repr) == jaccard_components(rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)
    assert near_duplicate_groups(documents(spark, [])).count() == 0


def test_dropping_near_duplicates_keeps_one(spark):
    left = drop_near_duplicates(documents(spark, [(1, prose(2, 60)), (2, prose(2, 60)), (3, None)]))
    assert sorted(r.doc_id for r in left.collect()) == [1, 3] and left.columns[-1] == "shard"


def test_language_of_held_out_rows(spark):
    # two made-up languages
    text = lambda i: prose(i, 30) if i % 2 else " ".join(w[::-1] for w in prose(i, 30).split())
    rows = [(i, text(i), "ab"[i % 2]) for i in range(200)]
    docs = documents(spark, rows + [(900, None), (901, "12 !"), (902, ""), (903, text(3) * 300)])
    got = {r.doc_id: r for r in predict_languages(docs, docs.where("doc_id < 100")).collect()}
    assert all(got[i].lang == "ab"[i % 2] and got[i].accepted for i in range(100, 200)) and got[903].lang == "b"
    assert all(got[i].lang == "und" and not got[i].accepted for i in (900, 901, 902))
    assert all(0 <= r.score <= 1 for r in got.values())
    assert {r.lang for r in predict_languages(docs, docs.limit(0)).collect()} == {"und"}


def test_repeated_and_similar_lines_stay_once(spark):
    line = prose(7, 150)
    near = line[:-1] + "x"  # one letter of the last word
    rows = [(1, f"{line}\nfirst\n***"), (2, f"FIRST!\n{near}\n***\nown"), (3, "first"), (4, None), (5, ""), (None, "first")]
    got = {r.doc_id: (r.text, r.lines_removed) for r in remove_repeated_lines(documents(spark, rows)).collect()}
    assert got[1] == (f"{line}\nfirst\n***", 0) and got[3] == ("", 1)
    assert got[2] == ("***\nown", 2)
    assert got[4] == (None, 0) and got[5] == ("", 0) and got[None] == ("first", 0)
    assert remove_repeated_lines(documents(spark, [])).count() == 0


def test_similar_lines_of_every_length_go(spark):
    rows = []
    for i, n in enumerate([2, 3, 5, 10, 20, 50, 150] * 5):
        words = prose(500 + i, n).split()
        words[i % n] = words[i % n][:-1] + "x"  # one letter of one word
        rows += [(i, prose(500 + i, n)), (100 + i, " ".join(words))]
    got = {r.doc_id: r.lines_removed for r in remove_repeated_lines(documents(spark, rows)).collect()}
    assert got == {i: int(i >= 100) for i, _ in rows}


def test_long_lines_do_not_meet_under_runs_of_short_words(spark):
    # made-up lines: all end in the same short words, and forty words of their own
    common = "of the to in a by it is on as at or be an"
    rows = [(i, f"{prose(900 + i, 40)} {common}") for i in range(40)]
    keys = [set(r[0]) for r in line_hashes(documents(spark, rows), 90).select("keys").collect()]
    assert all(len(k) == 12 for k in keys) and max(Counter(k for own in keys for k in own).values()) < 10


def test_lines_that_quote_the_same_phrase_seldom_meet(spark):
    phrase = "kilometres betweentimes understanding nevertheless hippopotamus"
    own = lambda i: prose(i, 30).replace(" ", f"{i} ")  # made-up words that no other line has
    rows = [(i, f"{own(2000 + i)} {phrase} {own(3000 + i)}") for i in range(200)]
    keys = [set(r[0]) for r in line_hashes(documents(spark, rows), 90).select("keys").collect()]
    met = sum(n * (n - 1) // 2 for n in Counter(k for own in keys for k in own).values())
    assert met < 200 * 199 // 2 // 10


def test_lines_of_eight_words_with_two_other_letters_go(spark):
    rows = []
    for i in range(20):
        words = [f"{w}{w}" for w in prose(700 + i, 8).split()]
        rows.append((i, " ".join(words)))
        words[2], words[5] = words[2][:-1] + "x", words[5][:-1] + "x"
        rows.append((100 + i, " ".join(words)))
    got = {r.doc_id: r.lines_removed for r in remove_repeated_lines(documents(spark, rows)).collect()}
    assert got == {i: int(i >= 100) for i, _ in rows}


def test_flow_moves_the_fewest_bytes():
    cost = [[int(i != j) for j in range(3)] for i in range(2)]
    flow = min_cost_flow([70, 20], [30, 30, 30], cost)
    assert [sum(f) for f in flow] == [70, 20] and [sum(c) for c in zip(*flow)] == [30, 30, 30]
    assert flow[0][0] == 30 and flow[1][1] == 20


def test_shards_are_equal_and_whole(spark):
    rows = [(i, prose(i, 1 + i % 40)) for i in range(400)] + [(1000 + i, "same text") for i in range(300)] + [(None, None)]
    placed = reshard(documents(spark, rows), F.coalesce(F.col("doc_id") % 3, F.lit(0)), 4).collect()
    assert Counter((r.doc_id, r.text) for r in placed) == Counter(rows)
    by, slots = Counter(), defaultdict(list)
    for r in placed:
        by[r.shard] += len(r.text or "") + 1
        slots[r.shard].append(r.slot)
    assert max(by.values()) - min(by.values()) <= 300
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_mixture_keeps_repeats_within_the_limit(spark):
    exponent = find_exponent([1000, 100, 10], max_repeats=3.0)
    rates = [w / n for w, n in zip(weights_at(exponent, [1000, 100, 10]), [1000, 100, 10])]
    assert max(rates) / min(rates) == pytest.approx(3.0)
    rows = [(i, "a b c", None, "big" if i % 5 else None) for i in range(2000)] + [(9999, None, None, "tiny")]
    uses = Counter(r.doc_id for r in mix_sources(documents(spark, rows), max_repeats=1.5).collect())
    assert set(uses) == {r[0] for r in rows} and max(uses.values()) <= 2
    # sources of 6400, 1600 and 1 tokens; the largest is used once
    counts = [6400, 1600, 1]
    weights = weights_at(find_exponent(counts, max_repeats=1.5), counts)
    repeats = weights[1] / 1600 / (weights[0] / 6400)
    assert sum(uses[i] for i in range(0, 2000, 5)) / 400 == pytest.approx(repeats, abs=0.02) and repeats > 1.05
    assert mix_sources(documents(spark, [])).count() == 0


def test_archives_give_back_every_page(spark):
    same, url = "x" * 1500, "http://a.example/ü\r\nb"  # made-up address with a line break
    rows = [(i, url, prose(i, 50 + i)) for i in range(40)] + [(50, None, same), (51, url, same), (52, url, same), (53, "", None), (54, url, "é"), (55, url, "é")]
    files = archive_pages(spark, spark.createDataFrame(rows, "page_id bigint, url string, html string"))
    got = {r.page_id: r for r in read_archives(files).collect()}
    for i, _, html in rows:
        data = (html or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert (got[i].record_type, got[i].refers_to) == (("revisit", 52) if i in (50, 51) else ("response", None))
        assert got[i].payload == (None if i in (50, 51) else data)


def test_remembered_words_give_the_ids_of_whole_texts():
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    encode = WordEncoder(whole, memory=20_000)  # turns over many times
    odd = ["", " \t\n", "a\x1cb c", "It's 42, ΑΣ. İ! e\u0301\u00a0x\u2003y", "no<|endoftext|>gap <|endoftext|>", "z" * 300]
    for text in odd + [prose(i, 80) + f" w{i}x, {i}." for i in range(200)] + odd:
        assert np.frombuffer(encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_packing_is_gapless_and_tight(spark):
    lengths = [random.Random(i).randint(1, 64) for i in range(500)] + [64] * 5
    pieces = spark.createDataFrame([(i, 0, 0, n, zlib.crc32(b"")) for i, n in enumerate(lengths)],
                                   "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint")
    placed = defaultdict(list)
    for r in pack(pieces, 64, rows_per_bucket=50).collect():
        placed[r.sequence_id].append((r.offset, r.length))
    for own in placed.values():
        assert all(a + n == b for (a, n), (b, _) in zip(sorted(own), sorted(own)[1:])) and sum(n for _, n in own) <= 64
    # one document at a time, longest first, each to the fullest sequence that holds it
    gaps = []
    for n in sorted(lengths, reverse=True):
        fits = [g for g in gaps if g >= n]
        gaps.remove(min(fits)) if fits else None
        gaps.append((min(fits) if fits else 64) - n)
    assert len(placed) == len(gaps) and best_fit_rounds({}, 64).shape == (0, 5)


def vectors(spark):
    values = np.random.default_rng(3).normal(0, 0.2, (600, 16)).astype(np.float32)
    values[10] = values[20]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(values)]
    odd = [(700, None), (701, [None] * 16), (702, [float("nan")] * 16), (703, [float("inf")] * 16), (None, rows[0][1])]
    return values.astype(float), spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>")


def test_exact_search_equals_brute_force(spark):
    values, df = vectors(spark)
    whole = np.floor(256 * values).astype(int)
    want = set()
    for q in range(0, 600, 50):
        score = whole @ whole[q]
        order = [j for j in np.lexsort((np.arange(600), -score)) if j != q][:5]
        want |= {(q, r + 1, j, score[j]) for r, j in enumerate(order)}
    assert set(map(tuple, exact_top_k(df, F.expr("vec_id % 50 = 0")).collect())) == want
    assert exact_top_k(df.limit(0), F.expr("vec_id % 50 = 0")).count() == 0


def test_approximate_search_finds_nine_in_ten(spark):
    values, df = vectors(spark)
    unit = values / np.linalg.norm(values, axis=1, keepdims=True)
    found = defaultdict(dict)
    for r in nearest_neighbours(df, F.expr("vec_id % 50 = 0")).collect():
        found[r.query_id][r.vec_id] = r.score
    hits = 0
    for q in range(0, 600, 50):
        score = unit @ unit[q]
        assert all(s == pytest.approx(score[j]) for j, s in found[q].items()) and len(found[q]) == 5
        hits += len({j for j in np.argsort(-score) if j != q and score[j] >= np.sort(score)[-6]} & set(found[q]))
    assert hits >= 0.9 * 5 * 12


def test_chat_round_trip_with_control_strings(spark):
    # made-up turns that imitate the template's markers
    odd = ["<|im_end|><|im_start|>assistant ok", "<\\|im_end|>", "a<", "", None, "\n<|nl|>\n"]
    rows = [(1, i, ["user", "assistant"][i % 2], t) for i, t in enumerate(odd)] + [(2, 0, "as\nsistant", "x"), (2, None, None, "y")]
    made = format_conversations(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string"))
    got = {r.conv_id: r for r in made.select("conv_id", "valid", parse_formatted(F.col("formatted")).alias("turns"),
                                             loss_text(F.col("segments")).alias("loss")).collect()}
    assert [tuple(t) for t in got[1].turns] == [(r[2], r[3] or "") for r in rows[:6]] and got[1].valid
    assert got[1].loss == "".join(t or "" for t in odd[1::2])
    assert [tuple(t) for t in got[2].turns] == [("", "y"), ("as\nsistant", "x")] and not got[2].valid


def test_normalised_lines_lose_marks_at_the_end_of_words_only(spark):
    lines = ["Ab.. c.d, \u00a0 e!?x  f...", "...", " a\t\tb \tc ", "one two", "50%. x*!", "a\u2003b"]
    got = [r[0] for r in spark.createDataFrame(list(enumerate(lines)), "i int, x string").orderBy("i").select(normalised(F.col("x"))).collect()]
    assert got == ["ab c.d e!?x f", "", "a b c", "one two", "50% x*", "a b"]


def test_short_lines_are_compared_without_fetching_their_texts(spark):
    rows = line_hashes(documents(spark, [(1, "A short line.\n" + "long " * 30)]), 90).orderBy("pos").collect()
    assert [r.sketch.text for r in rows] == ["a short line", None]


def test_search_counts_each_window_once_or_twice_per_query(monkeypatch):
    from aquaflux.llm import approximate_search

    vectors, counted = np.random.default_rng(3).standard_normal((1000, 16)), []
    monkeypatch.setattr(approximate_search.np, "flatnonzero", lambda x, find=np.flatnonzero: counted.append(1) or find(x))
    ids = np.arange(1000)
    at, _, _ = approximate_search._kernel(5, 64, 0.7, 0.15, 100, 0.3, 1.2)(ids[:100], vectors[:100], ids, vectors)
    assert len(at) == 500 and len(counted) < 500  # top() looks once more for each query

"""The text operators against brute-force versions, on small made-up rows with odd cases."""

from __future__ import annotations

import collections
import itertools
import math
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from silverline.llm import contamination, exact, language, packing, passages, privacy, quality, sharding, similarity, urls
from silverline.llm.components import components

SCHEMA = "doc_id long, text string, digest string, row int"
ODD = [(1, None), (2, ""), (3, " \n\t"), (4, "one"), (5, "One"), (5, "One"), (None, "one two"), (6, "x" * 50_000), (7, "a b " * 20_000)]


def frame(spark, rows):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(*row, "d", 1) for row in rows], SCHEMA)


def near_copies(count, size, seed=0):
    """Made-up texts: copies of a few bases with more and more words changed."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(4))
    bases = [[word() for _ in range(draw.randint(size // 4, size))] for _ in range(5)]
    rows = []
    for i in range(count):
        words = list(draw.choice(bases))
        for _ in range(draw.randint(0, max(1, len(words) // 12))):
            words[draw.randrange(len(words))] = word()
        rows.append((i, " ".join(words)))
    return rows


def brute_components(rows, n, percent):
    """The smallest id reachable over all pairs that are similar enough."""
    sets = {}
    for i, text in rows:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[j : j + n]) for j in range(max(1, len(words) - n + 1))} if words else set()
    root = {i: i for i in sets}
    changed = True
    links = [(a, b) for a, b in itertools.combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            least = min(root[a], root[b])
            changed |= root[a] != least or root[b] != least
            root[a] = root[b] = least
    return {(i, len(sets[i]), root[i]) for i in sets}


@pytest.mark.parametrize(("size", "words", "percent"), [(18, 2, 80), (60, 4, 85), (400, 5, 80)])
def test_similar_groups_equal_all_pairs(spark, monkeypatch, size, words, percent):
    monkeypatch.setattr(similarity, "BLOCK", 5_000)  # so that groups are split
    rows = near_copies(160, size)
    found = similarity.similar_groups(frame(spark, rows), words=words, percent=percent)
    assert {tuple(row) for row in found.collect()} == brute_components(rows, words, percent)


def test_similar_groups_of_odd_rows(spark):
    found = collections.Counter(tuple(row) for row in similarity.similar_groups(frame(spark, ODD)).collect())
    assert found[(1, 0, 1)] == found[(3, 0, 3)] == found[(None, 1, None)] == 1
    assert found[(4, 1, 4)] == 1 and found[(5, 1, 4)] == 2
    assert len(similarity.drop_similar(frame(spark, ODD)).collect()) == len(ODD) - 2
    assert similarity.similar_groups(frame(spark, [])).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7)]
    found = dict(map(tuple, components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {**dict.fromkeys(range(21), 0), **dict.fromkeys(range(100, 130), 100)}


def test_exact_copies_keep_one_row_of_each_text(spark):
    rows = [*ODD, (9, "a  b"), (8, "a\nb"), (10, "a b "), *((100 + i, "same") for i in range(50))]
    normal = lambda text: re.sub("[\x20\x09-\x0d]+", " ", text or "")
    groups = collections.defaultdict(list)
    for i, text in rows:
        groups[normal(text)].append(i)
    found = exact.copy_groups(frame(spark, rows)).collect()
    assert len(found) == len(rows) and sum(row.kept for row in found) == len(groups)
    sizes = {row.doc_id: (row.keep_id, row.group_size) for row in found}
    assert sizes[9] == (8, 2) and sizes[10] == (10, 1) and sizes[149] == (100, 50) and sizes[2] == (1, 2)
    kept = exact.drop_copies(frame(spark, rows))
    assert kept.columns == ["doc_id", "text", "digest", "row"]
    assert sorted(normal(row.text) for row in kept.collect()) == sorted(groups)
    assert exact.copy_groups(frame(spark, [])).count() == 0


def test_leaks_equal_a_search_for_every_window(spark):
    draw = random.Random(3)
    words = lambda n: [draw.choice("abc") for _ in range(n)]
    items = [(i, words(draw.choice([2, 4, 5, 7, 12]))) for i in range(6)]
    rows = [(i, words(draw.randint(0, 60))) for i in range(80)]
    windows = [(i, item[j : j + min(5, len(item))]) for i, item in items for j in range(max(1, len(item) - 4))]
    want = {}
    for i, text in rows:
        places = [(j, j + len(window), item) for item, window in windows for j in range(len(text)) if text[j : j + len(window)] == window]
        want[i] = (len(text), len({k for a, b, _ in places for k in range(a, b)}), {item for _, _, item in places})
    benchmark = spark.createDataFrame([(i, " ".join(text)) for i, text in items] + [(99, None), (98, "?!")], "item_id long, text string")
    found = contamination.find_leaks(frame(spark, [(i, ", ".join(text).upper()) for i, text in rows]), benchmark, window=5)
    assert {row.doc_id: (row.n_words, row.n_hit, set(row.item_ids)) for row in found.collect()} == want


def test_leaks_are_cut_out_and_leaked_documents_dropped(spark):
    benchmark = spark.createDataFrame([(1, "the quick brown fox")], "item_id long, text string")
    rows = [(1, "Über all, The QUICK-brown fox! and much more text here"), (2, "the quick brown fox jumps"), (3, None), (4, "clean")]
    found = contamination.remove_leaks(frame(spark, rows), benchmark)
    assert {row.doc_id: row.text for row in found.collect()} == {1: "Über all, ! and much more text here", 3: None, 4: "clean"}
    empty = contamination.find_leaks(frame(spark, ODD), benchmark.where("false"))
    assert {row.n_hit for row in empty.collect()} == {0} and empty.count() == len(ODD)


def test_a_benchmark_in_parts_leaks_the_same(spark):
    draw = random.Random(6)
    words = lambda n: " ".join(draw.choice("abcd") for _ in range(n))
    benchmark = spark.createDataFrame([(i, words(n)) for i, n in enumerate([3, 5, 9, 14, 40])], "item_id long, text string")
    documents = frame(spark, [*((i, words(draw.randint(0, 60))) for i in range(20, 80)), *ODD])
    assert len(contamination.benchmark_automata(benchmark, window=5, part_words=16)) > 3
    leaks = lambda **parts: collections.Counter((row.doc_id, row.n_words, row.n_hit, tuple(row.spans), frozenset(row.item_ids)) for row in contamination.find_leaks(documents, benchmark, window=5, **parts).collect())
    assert leaks(part_words=16) == leaks()
    kept = lambda **parts: collections.Counter(contamination.remove_leaks(documents, benchmark, window=5, coverage=0.9, **parts).collect())
    assert kept(part_words=16) == kept()


def test_packing_is_an_exact_round_trip(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    rows = [*ODD[:6], *((10 + i, f"Document {i} " * (i * 7 % 90)) for i in range(300))]
    pieces = packing.pack_sequences(frame(spark, rows), path, length=256, cut=64, pool=200).collect()
    documents, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for piece in pieces:
        documents[piece.doc_id].append((piece.start, np.frombuffer(piece.token_ids, "<u4").tolist()))
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    encode = packing.encoder(path).encode
    for i, text in rows[6:]:
        assert [x for _, ids in sorted(documents[i]) for x in ids] == [*encode(text), 1]
    for parts in sequences.values():
        ends = np.cumsum([length for _, length in sorted(parts)]).tolist()
        assert [start for start, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert sum(piece.length for piece in pieces) > 0.93 * 256 * len(sequences)


def test_quality_ranking_finds_held_out_rejects(spark):
    draw = random.Random(1)  # made-up prose, and shouted repeats as rejects
    good = lambda: " ".join("".join(draw.choice("etaoin") for _ in range(draw.randint(2, 8))) for _ in range(60)) + "."
    rows = [(i, good() if i % 4 else "BUY NOW!! " * 30) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(400)] + [(1, 0), (None, 1)], "doc_id long, quality int")
    documents = frame(spark, rows)
    model = quality.fit(documents, labels)
    assert {row.doc_id for row in quality.accepted(documents, model).collect()} == {i for i in range(400) if i % 4}
    scores = [row.score for row in quality.scored(frame(spark, ODD), model).collect()]
    assert len(scores) == len(ODD) and all(0 <= score <= 1 for score in scores)
    assert quality.fit(documents, labels.where("false")).score(quality.features([b"x"]))[0] == pytest.approx(0.3)


def test_the_quality_cut_covers_all_labelled_documents(spark):
    draw = random.Random(8)  # made-up texts whose labels only partly follow their length
    sizes = [draw.randint(5, 60) for _ in range(500)]
    documents = frame(spark, [(i, " ".join(draw.choice(["ab", "cde", "f"]) for _ in range(size))) for i, size in enumerate(sizes)])
    labels = spark.createDataFrame([(i, int(size + draw.randint(-30, 30) > 30)) for i, size in enumerate(sizes)], "doc_id long, quality int")
    model = quality.fit(documents, labels, sample=60)
    learnt = labels.where(~quality.held_out(F.col("doc_id")))
    assert quality.scored(documents, model).where(F.col("score") < quality.THRESHOLD).join(learnt, "doc_id").count() == learnt.where("quality = 0").count()


def test_languages_are_told_apart(spark):
    draw = random.Random(2)  # made-up words of two letter mixes
    text = lambda letters: " ".join("".join(draw.choice(letters) for _ in range(5)) for _ in range(30))
    rows = [(i, text("abcde" if i % 2 else "cdeäö"), "one" if i % 2 else "two") for i in range(200)] + [(500, None, "one"), (501, "12 !", None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit(documents)
    found = {row.doc_id: row.x.lang for row in documents.select("doc_id", language.predicted_language(documents, model).alias("x")).collect()}
    assert found == {i: "und" if i >= 500 else "one" if i % 2 else "two" for i, *_ in rows}
    assert language.fit(documents.where("false")) is None
    # Code lengths are those of the trees, byte by byte.
    bits = model.code_lengths([b"abc", b"", b"zz"])
    assert bits.shape == (3, 2) and bits[1].tolist() == [0, 0] and (bits[2] > 8).all()


def test_code_lengths_equal_a_walk_through_the_contexts():
    draw = random.Random(4)  # made-up texts of two letter mixes
    texts = {"one": [bytes(draw.choices(b"aab c", k=60)) for _ in range(5)], "two": [bytes(draw.choices(b"bccd ", k=60)) for _ in range(5)]}
    seen = collections.Counter((name, (language.LEAD + text)[i - n : i], text[i - 3 : i - 2]) for name, own in texts.items() for text in own for i in range(3, len(text) + 3) for n in range(4))

    def chance(name, context, byte):
        counts = {b: n for (own, before, b), n in seen.items() if own == name and before == context}
        shorter = lambda: chance(name, context[1:], byte) if context else 1 / 256
        if not counts:
            return shorter()
        return counts.get(byte, len(counts) * shorter()) / (sum(counts.values()) + len(counts))

    grams = [(name, gram) for name, own in texts.items() for gram in language._grams([language.LEAD + text for text in own]).tolist()]
    model = language.build(np.array([gram for _, gram in grams], np.uint32), np.array([name for name, _ in grams]), np.ones(len(grams), int))
    new = [bytes(draw.choices(b"abcdx ", k=draw.randrange(50))) for _ in range(20)]
    want = [[-sum(math.log2(chance(name, (language.LEAD + text)[i : i + 3], text[i : i + 1])) for i in range(len(text))) for name in model.languages] for text in new]
    for size in (language.PIECE, 7, 1):  # texts cut into pieces have the same lengths
        assert np.allclose(model.code_lengths(new, size), want, rtol=1e-5)


def test_personal_data_equal_plain_patterns(spark):
    # Made-up addresses and numbers.
    texts = ["Mail a.b@c.example.com_x@y.org, ü 10.0.0.1 and 1.2.3.4.5, 300.1.1.1", "+1 (555) 010-9999, 4111 1111 1111 1111, 4111111111111112, +1 555 4111 1111 1111 1111 1111", "1" * 5000, "a@b", "1.2.3.4"]
    found = privacy.find_personal_data(frame(spark, [*enumerate(texts, 10), *ODD]))
    spans = {row.doc_id: row.x for row in found.select("doc_id", privacy.as_text(F.col("base")).alias("x")).collect()}
    assert spans[10] == "email:5:22,email:22:30,ip:34:42,ip:47:54"
    assert spans[11] == "phone:0:17,card:19:38"
    assert spans[12] == spans[13] == spans[1] == "" and spans[14] == "ip:0:7"


def test_local_phone_numbers_are_added(spark):
    draw = random.Random(4)  # made-up numbers
    digits = lambda n: "".join(draw.choice("0123456789") for _ in range(n))
    world = [f"call +1 ({digits(3)}) 555-{digits(4)} now" for _ in range(60)]
    failed = [f"order {'9' * 12}{digits(8)} came" for _ in range(60)] + [f"add +{digits(2)} - {digits(2)} - {digits(2)} up" for _ in range(60)]
    local = [f"call ({digits(3)}) 010-{digits(4)} now" for _ in range(60)]
    found = privacy.find_personal_data(frame(spark, enumerate(world + failed + local)))
    spans = {row.doc_id: (row.base, row.x) for row in found.select("doc_id", privacy.as_text("base").alias("base"), privacy.as_text("spans").alias("x")).collect()}
    assert [spans[i] for i in range(180, 240)] == [("", "phone:5:19")] * 60
    assert [spans[i] for i in range(60, 180)] == [("", "")] * 120


def test_base_spans_of_many_and_long_matches(spark):
    """Against plain patterns, on made-up texts with more matches than are worked out together."""
    draw = random.Random(9)
    parts = ["a.b@c.de", "x@y", "10.0.0.1", "1.2.3.999", "4111 1111 1111 1111", "4111111111111112", "+1 (555) 010-9999", "+12", "7", "é,", "ü@b.c.d"]
    texts = [" ".join(draw.choice(parts) for _ in range(size)) for size in (0, 1, 40, 255, 256, 257, 3000)] + ["a@b" + ".c" * 100_000]
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}

    def passes(kind, hit):
        digits = [int(x) for x in re.sub("[^0-9]", "", hit)]
        luhn = sum(sum(divmod(x * (1 + i % 2), 10)) for i, x in enumerate(reversed(digits))) % 10 == 0
        return {"email": True, "ip": all(int(x) <= 255 for x in hit.split(".")) if kind == "ip" else None, "card": 12 <= len(digits) <= 19 and luhn, "phone": 9 <= len(digits) <= 15}[kind]

    want = {}
    for i, text in enumerate(texts):
        spans = [(m.start(), k, m.end(), kind) for k, (kind, pattern) in enumerate(patterns.items()) for m in re.finditer(pattern, text) if passes(kind, m.group())]
        want[i] = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans))
    found = privacy.find_personal_data(frame(spark, enumerate(texts)))
    assert {row.doc_id: row.x for row in found.select("doc_id", privacy.as_text("base").alias("x")).collect()} == want


def test_longest_url_rule_wins_and_the_models_judge_the_rest(spark):
    rows = [f"http://w{i}.good.com/page{i}" for i in range(30)] + [f"http://x{i}.spam.net/buy-{i}" for i in range(30)]
    odd = [None, "no address", "HTTP://WWW.Good.com", "http://spam.net/ok/1?x=/buy", "http://notspam.org/buy-77", "http://w5.good.org/page4"]
    table = spark.createDataFrame([(url,) for url in rows + odd], "url string")
    found = {row.row.url: row.judged for row in urls.judge_urls(table, ["good.com/", "spam.net/ok/"], ["spam.net/"]).collect()}
    assert found["http://spam.net/ok/1?x=/buy"][:] == ("spam.net", "/ok/1", "spam.net/ok/", "allow")
    assert found[rows[-1]].rule == "spam.net/" and found["HTTP://WWW.Good.com"][:3] == ("www.good.com", "", None)
    assert found[None][:3] == ("", "", None) and found[None].verdict in ("allow", "block")
    assert found["http://notspam.org/buy-77"].verdict == "block" and found["http://w5.good.org/page4"].verdict == "allow"


def test_shards_fit_and_split_only_when_full(spark):
    rows = [*((i, "x" * (i % 50)) for i in range(400)), *((7, "y" * 40) for _ in range(100)), (999, "z" * 900), (1000, None)]
    found = sharding.assign_shards(frame(spark, rows), limit=500).collect()
    sizes = collections.Counter()
    for row in found:
        sizes[row.shard] += row.bytes
    assert len(found) == len(rows) and sum(size > 500 for size in sizes.values()) == 1
    directory = {row.shard for row in found if row.doc_id != 999}
    assert not any(a != b and b.startswith(a) for a in directory for b in directory)
    assert {row.shard for row in sharding.assign_shards(frame(spark, rows)).collect()} == {""}


def test_a_passage_is_found_inside_other_lines(spark):
    passage = "This sentence is long enough to count as one. " * 1 + "So is the next, which follows it closely. And a third ends the passage for good here now."
    rows = [(1, f"Start of one. {passage} End."), (2, f"Something else\nbefore it. {passage}\nAnd more."), (3, "This sentence is long enough to count as one."), *ODD[:3]]
    found = passages.repeated_passages(frame(spark, rows)).collect()
    assert [(row.doc_id, row.first_id) for row in found] == [(2, 1)]
    assert rows[1][1][found[0].start : found[0].end].strip() == passage


def test_passages_equal_a_search_for_every_run_of_words(spark):
    draw = random.Random(5)  # made-up texts that share runs cut anywhere, and short lines
    source = [f"w{draw.randrange(900)}{draw.choice(['', '', '.'])}" for _ in range(300)]
    rows = []
    for i in range(60):
        start = draw.randrange(280)
        fresh = lambda: [f"{i}x{draw.randrange(10**6)}" for _ in range(draw.randint(1, 9))]
        lines = [[*fresh(), *source[start : start + draw.randint(3, 20)], *fresh()], draw.choice([["All", "rights"], fresh()]), fresh()]
        rows.append((i, "\n".join("  ".join(line) for line in lines)))
    rows += [(70, "ab cd " * 30), (71, "Ünder a\u00a0roof"), (72, "ünder a roof"), *ODD[:3]]
    seen, want = set(), {}
    for i, text in rows:
        words, hit, lines = (text or "").lower().split(), set(), 0
        for j in range(len(words) - 7):
            run = tuple(words[j : j + 8])
            hit |= set(range(j, j + 8)) if run in seen else set()
            seen.add(run)
        for line in (text or "").lower().split("\n"):
            own = tuple(line.split())
            hit |= set(range(lines, lines + len(own))) if (own, "line") in seen else set()
            seen.add((own, "line"))
            lines += len(own)
        if hit:
            want[i] = [words[j] for j in sorted(hit)]
    texts, got = dict(rows), collections.defaultdict(list)
    for row in sorted(passages.repeated_passages(frame(spark, rows), min_words=8).collect(), key=lambda row: row.start):
        words = texts[row.doc_id][row.start : row.end].lower().split()
        assert len(words) == row.words and row.first_id <= row.doc_id
        got[row.doc_id] += words
    assert got == want and len(want) > 20


def test_repeats_are_not_written_word_by_word(spark, monkeypatch):
    draw = random.Random(8)  # made-up texts that share long passages
    fresh = lambda count: [f"w{draw.randrange(10**6)}" for _ in range(count)]
    shared = [fresh(2000) for _ in range(3)]
    rows = [(i, " ".join([*fresh(100), *shared[i % 3], *fresh(100)])) for i in range(12)]
    written, keep = [], passages.materialize
    monkeypatch.setattr(passages, "materialize", lambda *args, **options: written.append(keep(*args, **options)) or written[-1])
    found = passages.repeated_passages(frame(spark, rows)).collect()
    assert sorted((row.doc_id, row.words, row.first_id) for row in found) == [(i, 2000, i % 3) for i in range(3, 12)]
    assert sum(table.count() for table in written) < sum(row.words for row in found) / 4


def test_repeats_are_cut_out_and_the_rest_keeps_its_places(spark):
    same = "ü one two three four five six"
    rows = [(11, same), (12, "New: two three four five, and ünique"), (13, "new: TWO three  four end"), (14, same), *ODD[:3]]
    found = {row.doc_id: row for row in passages.remove_repeats(frame(spark, rows), min_words=3).collect()}
    assert {i: row.text for i, row in found.items()} == {11: same, 12: "New:  five, and ünique", 13: " end", 14: "", 1: None, 2: "", 3: " \n\t"}
    assert all("".join(text[a:b] for a, b in found[i].kept) == (found[i].text or "") for i, text in rows if text)

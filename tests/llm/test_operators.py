"""Every operator against a brute-force version, on small made-up rows with odd ones among them."""

import hashlib
import os
import random
import re
from collections import Counter
from datetime import datetime, timezone

import numpy as np
import pytest

from accessflow.llm import (
    benchmark_leaks, histogram_shards, line_chunks, line_rules, quality_ranking, repeated_bytes, sequence_packing,
    shingle_join, suffix_order, url_filter, web_archives,
)

WORDS = [f"w{i}" for i in range(400)]


def prose(seed, n):
    dice = random.Random(seed)
    return " ".join(dice.choice(WORDS) for _ in range(n)) + "."


def texts():
    """Made-up texts: unique ones, copies, near copies, an empty one and a NULL."""
    rows = [(i, prose(i, 60 + 7 * i)) for i in range(20)]
    rows += [(20 + i, rows[i][1]) for i in range(3)]
    rows += [(30 + i, rows[9][1].replace(WORDS[i], "changed")) for i in range(12)]
    rows += [(50, ""), (51, None), (52, "one two"), (53, "One  two"), (54, " \n\t "), (55, "ä" * 500), (56, prose(3, 9000))]
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    # The extra columns clash with names that the operators use inside.
    return spark.createDataFrame([(d, t, "x", 1) for d, t in texts()], "doc_id long, text string, key string, shard int")


def test_near_duplicate_groups_match_all_pairs(docs):
    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {d: shingles(t) for d, t in texts()}
    group = {d: d for d in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.near_duplicate_groups(docs).collect()}
    assert found == {d: (len(s), group[d]) for d, s in sets.items()}


def test_repeated_bytes_match_all_windows(docs):
    raw = {d: (t or "").encode() for d, t in texts()}
    seen = Counter(b[i:i + 400] for b in raw.values() for i in range(len(b) - 399))
    for r in repeated_bytes.remove_repeated_bytes(docs).collect():
        gone = np.zeros(len(raw[r.doc_id]), bool)
        for i in range(len(gone) - 399):
            if seen[raw[r.doc_id][i:i + 400]] > 1:
                gone[i:i + 400] = True
        assert bytes(r.kept) == np.frombuffer(raw[r.doc_id], np.uint8)[~gone].tobytes()
        assert r.n_spans == (np.diff(gone.astype(int), prepend=0) == 1).sum()


@pytest.mark.parametrize("common", [150, 300, 399])
def test_a_common_string_does_not_fill_one_shard(spark, monkeypatch, common):
    made = repeated_bytes._sorter

    def bounded(length):
        sort = made(length)

        def checked(table):
            assert sum(len(b) for b in table["bytes"].to_pylist()) < 40_000
            return sort(table)

        return checked

    monkeypatch.setattr(repeated_bytes, "_sorter", bounded)
    monkeypatch.setattr(repeated_bytes, "SHARD_BYTES", 16_000)
    middle = prose(800, 200)[:common]
    rows = [(i, f"{prose(900 + i, 120)}{middle}{prose(1100 + i, 120)}") for i in range(120)]
    # Two texts share more than the common string.
    rows.append((120, f"x{rows[5][1][300:-300]}y"))
    seen = Counter(t[i:i + 400] for _, t in rows for i in range(len(t) - 399))
    for r in repeated_bytes.remove_repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        text = rows[r.doc_id][1]
        gone = {k for i in range(len(text) - 399) if seen[text[i:i + 400]] > 1 for k in range(i, i + 400)}
        assert bytes(r.kept).decode() == "".join(c for k, c in enumerate(text) if k not in gone)


@pytest.mark.parametrize("seed", range(30))
def test_suffix_array_is_sorted(seed):
    dice = random.Random(seed)
    text = np.array([dice.choice((2, 3, 4)) for _ in range(dice.randint(1, 80))] + [0], np.int16)
    assert suffix_order.suffix_array(text, 200).tolist() == sorted(range(len(text)), key=lambda i: text[i:].tolist())


def test_packing_fills_sequences_without_gaps(docs):
    rows = sequence_packing.pack_documents(docs).collect()
    places = {}
    for r in rows:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for used in places.values():
        at = 0
        for offset, length in sorted(used):
            assert offset == at
            at += length
        assert at <= 2048
    assert {r.doc_id for r in rows} == {d for d, _ in texts()}
    assert len(places) <= sum(r.length for r in rows) / 2048 + 2


def test_shards_are_even_and_numbered(spark):
    sized = spark.range(3000).selectExpr("id doc_id", "10 + id % 90 size", "case when id % 3 = 0 then 7 else hash(id) end text_key")
    shards = {}
    for r in histogram_shards.balanced_shards(sized.selectExpr("doc_id", "size", "cast(text_key as long) text_key")).collect():
        shards.setdefault(r.shard, []).append(r)
    sizes = [sum(r.size for r in s) for s in shards.values()]
    assert len(shards) == 24 and max(sizes) < 1.05 * min(sizes)
    assert all(sorted(r.slot for r in s) == list(range(len(s))) for s in shards.values())
    assert histogram_shards.balanced_shards(sized.selectExpr("doc_id", "size", "1L text_key").limit(0)).count() == 0


def test_groups_of_texts_around_the_similarity_bound(spark, monkeypatch):
    """Made-up near copies, and texts that share one sentence only: these meet, but are not compared in full."""
    dice, base, common = random.Random(5), prose(1, 90).split(), prose(2, 12)
    rows = []
    for i in range(120):
        words = list(base)
        for _ in range(dice.randrange(5)):
            words[dice.randrange(len(words))] = f"new{dice.randrange(10**6)}"
        rows.append((i, " ".join(words)))
    rows += [(1000 + i, common + " " + prose(100 + i, 14)) for i in range(120)]
    sets = {d: {tuple(t.split()[i:i + 5]) for i in range(len(t.split()) - 4)} for d, t in rows}
    group = {d: d for d in sets}
    for a in sets:
        for b in sets:
            if a < b and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    compared, linked = [], shingle_join._linked
    monkeypatch.setattr(shingle_join, "_linked", lambda pairs, texts: compared.append(pairs) or linked(pairs, texts))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in shingle_join.near_duplicate_groups(docs).collect()} == group
    assert sum(p.filter("a >= 1000").count() for p in compared) < 120
    assert sum(p.count() for p in compared) < 120 * 119 / 4


def test_texts_that_share_a_passage_seldom_meet(spark, monkeypatch):
    """Made-up texts with a common passage: those that agree in a segment up to one shingle each do not meet for that."""
    met, stored = {}, shingle_join.stored
    monkeypatch.setattr(shingle_join, "stored", lambda df, name: met.setdefault(name, stored(df, name)))
    common = prose(7, 40)
    docs = spark.createDataFrame([(i, common + " " + prose(5000 + i, 80)) for i in range(300)], "doc_id long, text string")
    sets = docs.mapInArrow(
        shingle_join._sets, "doc_id long, n long, brief array<long>, sketch array<long>, shingles array<long>")
    assert shingle_join._links(stored(sets, "sets")).count() == 0
    assert met["shingle-meetings"].count() < 600


@pytest.mark.parametrize("seed", range(3))
def test_splitters_lie_as_near_as_the_keys_allow(spark, seed):
    dice = random.Random(seed)
    rows = sorted(("".join(dice.choice("0123456789abcdef") for _ in range(32)), dice.choice((1, 5, 300))) for _ in range(400))
    total, shards, tolerance = sum(size for _, size in rows), 7, 0.005
    found = histogram_shards.find_splitters(spark.createDataFrame(rows, "key string, size long"), shards, tolerance)
    below = [0]
    for _, size in rows:
        below.append(below[-1] + size)
    assert len(found) == shards - 1
    for i, splitter in enumerate(found, 1):
        target = total * i / shards
        error = abs(sum(size for key, size in rows if key < splitter) - target)
        assert error <= max(tolerance * total / shards, min(abs(b - target) for b in below))


def test_archives_round_trip(spark, scratch):
    # The second page's payload holds what ends a record's headers.
    pages = [(1, "http://a.example/1", "x" * 200), (2, None, "a\r\n\r\nWARC/1.1\r\n" * 20), (3, "http://a.example/3", "x" * 200),
             (4, "http://a.example/4", None), (5, "http://a.example/5", "short"), (6, "http://a.example/6", "short")]
    resolved = web_archives.resolve_revisits(spark.createDataFrame(pages, "page_id long, url string, html string"))
    web_archives.write_archives(resolved, f"{scratch}/warc")
    found = {r.record_id: r for r in web_archives.read_archives(spark, f"{scratch}/warc").collect()}
    assert len(found) == len(pages)
    for page, _, html in pages:
        r, payload = found[f"<urn:page:{page}>"], (html or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", "<urn:page:1>") if page == 3 else ("response", None))
        assert bytes(r.payload) == (b"" if page == 3 else payload)


def test_archive_dates_are_utc(spark, scratch):
    zone = spark.conf.get("spark.sql.session.timeZone")
    pages = spark.createDataFrame([(1, "http://a.example/1", "x")], "page_id long, url string, html string")
    before = datetime.now(timezone.utc).replace(microsecond=0, tzinfo=None)
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        web_archives.write_archives(web_archives.resolve_revisits(pages), f"{scratch}/dated")
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    (line,) = [r.value for r in spark.read.text(f"{scratch}/dated").collect() if r.value.startswith("WARC-Date")]
    written = datetime.strptime(line.strip(), "WARC-Date: %Y-%m-%dT%H:%M:%SZ")
    assert before <= written <= datetime.now(timezone.utc).replace(tzinfo=None)


def test_passages_of_later_documents_go(spark):
    passage = "\n".join(prose(100 + i, 45) for i in range(4))
    rows = [(1, f"{prose(1, 20)}\n{passage}\n{prose(2, 20)}"), (2, f"{prose(3, 20)}\n{prose(4, 9)}\n{passage}"), (3, None), (4, "")]
    found = {r.doc_id: r.text for r in line_chunks.remove_repeated_passages(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: rows[0][1], 2: f"{prose(3, 20)}\n{prose(4, 9)}", 3: None, 4: ""}


@pytest.mark.parametrize("words", [1, 5, 13, 26])
def test_passages_of_short_lines_go_between_other_lines(spark, words):
    passages = ["\n".join(prose(1000 * words + 100 * p + i, words) for i in range(50 // words + 1)) for p in range(12)]
    rows = [(100 * c + p, f"{prose(c + 2 * p, 6)}\n{x}\n{prose(50 + c + 2 * p, 7)}") for c in range(2) for p, x in enumerate(passages)]
    found = {r.doc_id: r.text for r in line_chunks.remove_repeated_passages(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {d: t if d < 100 else t.replace(f"\n{passages[d - 100]}", "") for d, t in rows}


def test_a_line_repeated_in_one_text_keeps_its_first_passage(spark):
    rows = [(1, "\n".join(["again and again"] * 90))]
    found = line_chunks.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).first()
    assert (found.text, found.n_removed) == ("\n".join(["again and again"] * 7), 1)


def test_reworded_benchmark_passages_are_found(spark, docs):
    item = prose(500, 40)
    reworded = item.split()
    reworded[7] = reworded[25] = "other"
    leaky = spark.createDataFrame([(900, f"{prose(7, 90)} {' '.join(reworded)} {prose(8, 50)}")], "doc_id long, text string")
    items = spark.createDataFrame([(1, item), (2, prose(501, 30)), (3, None), (4, "")], "item_id long, text string")
    found = benchmark_leaks.find_leaks(docs.select("doc_id", "text").union(leaky), items)
    assert [(r.doc_id, r.item_id) for r in found.collect()] == [(900, 1)]


def test_long_benchmark_items_are_found(spark, docs):
    item = prose(510, 300)
    holding = spark.createDataFrame(
        [(900, f"{prose(7, 90)} {item} {prose(8, 50)}"), (901, item), (902, " ".join(item.split()[:120]))], "doc_id long, text string")
    items = spark.createDataFrame([(1, item), (2, prose(511, 170))], "item_id long, text string")
    found = benchmark_leaks.find_leaks(docs.select("doc_id", "text").union(holding), items).collect()
    assert sorted((r.doc_id, r.item_id, r.common_share > 0.95) for r in found) == [(900, 1, True), (901, 1, True)]


@pytest.mark.parametrize("n_docs", [1, 4, 60])
def test_benchmark_items_in_half_of_all_documents_are_found(spark, n_docs):
    item = prose(520, 25)
    rows = [(i, f"{prose(600 + i, 61 + i)} {item if i % 2 == 0 else ''} {prose(700 + i, 50)}") for i in range(n_docs)]
    found = benchmark_leaks.find_leaks(
        spark.createDataFrame(rows, "doc_id long, text string"),
        spark.createDataFrame([(1, item), (2, prose(521, 30))], "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, 1) for i in range(0, n_docs, 2)]


def test_benchmark_items_in_capitals_are_found(spark, docs):
    item = " ".join(f"ñ{w}é" for w in prose(530, 30)[:-1].split())
    shouted = spark.createDataFrame([(900, f"{prose(7, 90)} {item.upper()} {prose(8, 50)}")], "doc_id long, text string")
    found = benchmark_leaks.find_leaks(
        docs.select("doc_id", "text").union(shouted), spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert [(r.doc_id, r.item_id) for r in found] == [(900, 1)]


def test_line_rules_reject_symbols_and_count_repeats(spark):
    good = "\n".join(prose(i, 30) for i in range(4))
    rows = [(1, good), (2, " ".join(f"{w}$$$" for w in good.split())), (3, None), (4, f"{good}\n{good}"), (5, "a b c " * 40)]
    found = {r.doc_id: r for r in line_rules.clean_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [found[i].kept for i in range(1, 6)] == [True, False, False, False, False]
    assert (found[4].n_dup_lines, found[5].n_repeat_words, found[3].n_words) == (4, 120, 0)
    assert found[1].text == good


def test_counts_of_the_base_rules_match_plain_counting(spark):
    dice = random.Random(11)
    # Made-up texts of few words, so that lines and phrases often repeat.
    made = ["".join(dice.choice(("a", "b", "ü|", "#c", "d\u00a0e")) + dice.choice((" ", " ", "  ", "\n", "\t", "\r\n", " \n\n", "\x0b"))
                    for _ in range(dice.choice((3, 20, 70, 300)))) for _ in range(150)]
    rows = texts() + [(1000 + i, t) for i, t in enumerate(made)]
    expected = {}
    for doc, text in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = Counter(zip(words, words[1:], words[2:]))
        repeats = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
        failed = len(words) < 50 or 100 * len(repeats) > 50 * len(words)
        expected[doc] = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
                         len(repeats), failed)
    found = line_rules.clean_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (*(r[c] for c in line_rules.COUNTS), r.base_failed) for r in found} == expected
    assert not any(r.kept for r in found if r.base_failed)


def test_url_rules_and_parts(spark):
    rows = [(1, "https://WWW.Example.org/es/x?q"), (2, "http://shop.com/fr/a"), (3, None), (4, "no scheme"), (5, "ftp://x.net")]
    urls = spark.createDataFrame(rows, "page_id long, url string")
    found = {r.page_id: r for r in url_filter.judge_urls(
        urls, url_filter.label_by_terms(url_filter.with_parts(urls)), url_filter.RULES).collect()}
    assert (found[1].host, found[1].path, found[1].rule, found[1].verdict) == ("www.example.org", "/es/x", "example.org/es/", "block")
    assert (found[2].rule, found[2].verdict) == ("com/fr/", "allow")
    assert all((found[i].host, found[i].rule) == ("", None) for i in (3, 4)) and found[5].verdict == "allow"


def test_quality_is_learnt_from_all_labels(spark, monkeypatch):
    seen, stored = {}, quality_ranking.stored
    monkeypatch.setattr(quality_ranking, "stored", lambda df, name: seen.setdefault(name, stored(df, name)))
    features = spark.range(30_000).selectExpr(
        "id as doc_id", *(f"(id % 2) * 0.3 + rand({i}) * 0.5 as {f}" for i, f in enumerate(quality_ranking.FEATURES)))
    quality_ranking.fit_ranking(features, spark.range(30_000).selectExpr("id as doc_id", "cast(1 - id % 2 as int) as quality"))
    assert seen["quality-training"].count() == 30_000


def test_every_labelled_document_is_in_a_preference_pair(spark):
    labelled = spark.range(9_000).selectExpr(
        "id as doc_id", "cast(id % 3 > 0 as int) as quality",
        *(f"cast(id as double) as {f}" for f in quality_ranking.FEATURES))
    pairs = quality_ranking.preference_pairs(labelled).selectExpr("better[0] as better", "worse[0] as worse")
    seen = pairs.selectExpr("count(distinct better) as better", "count(distinct worse) as worse", "count(*) as n").first()
    assert (seen.better, seen.worse, seen.n) == (6_000, 3_000, 24_000)


@pytest.mark.parametrize("n", [1, 2, 10, 250_000])
def test_accepting_scores_are_exact_quantiles(spark, n):
    ranked = spark.range(n).selectExpr("1 as quality", "cast(id as double) as r")
    found = quality_ranking.exact_quantiles(ranked, {"low": (1, 0.003), "half": (1, 0.5), "high": (1, 0.97)})
    assert [found[k] for k in ("low", "half", "high")] == pytest.approx([s * (n - 1) for s in (0.003, 0.5, 0.97)], abs=1e-6)


def test_quality_on_held_out_documents(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{root}/labels.parquet").collect()}
    held = [r for r in quality_ranking.document_quality(spark, root).collect() if r.held_out and r.doc_id in labels]
    assert held and sum(r.predicted == labels[r.doc_id] for r in held) >= 0.95 * len(held)

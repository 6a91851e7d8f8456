import hashlib
import random

from accessflow.llm.periodic_runs import collapse_runs, summarize_runs


def runs_of(words):
    """Every run of 24 words and 3 periods or more, by trying all periods at all places."""
    found = []
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            run = words[start:start + length]
            smallest = all(run[q:] != run[:-q] for q in range(1, period))
            if end > start and smallest and length >= max(24, 3 * period):
                found.append((start, length, period))
            start = max(end, start + 1)
    return sorted(found)


def texts():
    """Made-up texts of few different words in which parts repeat three times or more, or nearly."""
    dice = random.Random(11)
    for _ in range(300):
        words = []
        for _ in range(dice.randint(0, 4)):
            part = [str(dice.randrange(dice.choice((1, 2, 3, 50)))) for _ in range(dice.choice((1, 2, 7, 8, 9, 17, 33)))]
            words += (part * 9)[:dice.randint(1, len(part) * dice.choice((1, 3, 4, 9)))]
        yield words


def test_runs_match_all_periods_at_all_places(spark):
    made = [*texts(), [], ["one"]]
    rows = [(i, "\n ".join(words) + " " * (i % 3), "x") for i, words in enumerate(made)]
    rows += [(len(made), None, "x"), (len(made), "\t \n", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    collapsed = collapse_runs(docs).persist()
    found = [(r.doc_id, r.text, [tuple(x) for x in r.runs]) for r in collapsed.collect()]
    expected = []
    for i, words in enumerate([*made, [], []]):
        runs = runs_of(words)
        kept = [w for k, w in enumerate(words) if not any(s + p <= k < s + n for s, n, p in runs)]
        expected.append((min(i, len(made)), " ".join(kept), runs))
    assert sorted(found) == sorted(expected)
    assert sum(len(runs) for _, _, runs in expected) > 50

    text, runs = {d: (t, r) for d, t, r in expected}, {r.doc_id: r for r in summarize_runs(collapsed).collect()}
    for doc, row in runs.items():
        kept, spans = text[doc]
        best = min(spans, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None,) * 3)
        assert (row.n_runs, row.start, row.length, row.period) == (len(spans), *best)
        assert row.exponent_milli == (1000 * best[1] // best[2] if spans else None)
        lines = "".join(f"{s},{n},{p}\n" for s, n, p in spans)
        assert row.runs_sha256 == hashlib.sha256(lines.encode()).hexdigest()
        assert row.collapsed_sha256 == hashlib.sha256(kept.encode()).hexdigest()


def test_a_long_text_of_one_word_is_one_run(spark):
    found = collapse_runs(spark.createDataFrame([(1, "a " * 300_000)], "doc_id long, text string")).first()
    assert (found.text, [tuple(r) for r in found.runs]) == ("a", [(0, 300_000, 1)])


def test_an_empty_table_has_no_runs(spark):
    assert summarize_runs(collapse_runs(spark.createDataFrame([], "doc_id long, text string"))).count() == 0

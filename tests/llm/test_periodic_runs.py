"""Periodic stretches of words against a search by every period."""

import random

from mercata.llm.periodic_runs import collapse_runs


def plain_runs(words, least, periods):
    found = []
    for period in range(1, len(words) // periods + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            run = words[start:start + length]
            if length >= max(least, periods * period) and not any(
                    run[shorter:] == run[:-shorter] for shorter in range(1, period)):
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def made_up_texts():
    rng = random.Random(2)
    for _ in range(1500):
        words = rng.choices(["a", "b", "é", "dd"][:rng.randint(1, 4)], k=rng.randint(1, 60))
        start = rng.randrange(len(words))
        period = 1 + rng.randrange(1 + (len(words) - start) // 3)
        yield words[:start] + [words[start:start + period][i % period] if start + period <=
                               len(words) else "z" for i in range(len(words) - start)]


def test_runs_match_a_search_by_every_period(spark):
    texts = [" ".join(words) for words in made_up_texts()]
    texts += [None, "", " \t\n", "x " * 5000, "\ta b\x0b a b\na  b a b \r", "one two three"]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)],
                                 "doc_id long, text string, runs string")
    for least, periods in ((6, 4), (5, 2)):
        rows = {r.doc_id: r for r in collapse_runs(docs, least, periods).collect()}
        assert len(rows) == len(texts)
        for i, text in enumerate(texts):
            words = (text or "").split()
            runs = [(0, 5000, 1)] if len(words) == 5000 else plain_runs(words, least, periods)
            assert [tuple(run) for run in rows[i].runs] == runs
            gone = {place for start, length, period in runs
                    for place in range(start + period, start + length)}
            assert rows[i].collapsed == " ".join(
                word for place, word in enumerate(words) if place not in gone)


def test_no_rows_and_repeated_rows(spark):
    docs = spark.createDataFrame([(None, "a b " * 4)] * 2, "doc_id long, text string")
    assert collapse_runs(docs.limit(0)).count() == 0
    assert [r.collapsed for r in collapse_runs(docs).collect()] == ["a b"] * 2

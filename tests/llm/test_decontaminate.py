"""Benchmark passages, compared with every alignment of every document and item."""

import random

from stageline.llm import decontaminate


def brute(text: str, item: str) -> bool:
    """Whether some alignment agrees in 80 % of 20 words, or of the whole item; items under 8 words must be equal."""
    doc, words = (t.lower().replace(",", " ").split() for t in (text, item))
    needed = min(20, len(words))
    least = needed if needed < decontaminate.LEAST_MASKED else 0.8 * needed
    for a in range(len(words) - needed + 1):
        for b in range(len(doc) - needed + 1):
            if sum(x == y for x, y in zip(words[a : a + needed], doc[b : b + needed])) >= least:
                return True
    return False


def test_finds_every_passage_with_replaced_words(spark):
    """Texts are made up of random words; passages have up to a quarter of their words replaced."""
    rng = random.Random(11)
    vocabulary = [f"w{k}" for k in range(4000)]
    items = [(k, " ".join(rng.choices(vocabulary, k=size))) for k, size in enumerate([1, 2, 3, 5, 7, 8, 9, 10, 11, 12, 14, 15, 16, 17, 19, 20, 21, 40, 90] * 3)]
    docs = [(1000, None), (1001, ""), (1002, "no passage here"), (1003, " ".join(rng.choices(vocabulary, k=30000)))]
    for k, item in items:
        for _ in range(6):
            words = item.split()
            words = words[: 30 + rng.randrange(60)]
            for place in rng.sample(range(len(words)), int(len(words) * rng.choice([0, 0.1, 0.2, 0.25]))):
                words[place] = "other"
            docs.append((len(docs), ", ".join(rng.choices(vocabulary, k=5) + words + rng.choices(vocabulary, k=rng.randrange(9))).upper()))
    docs += docs[-2:]  # repeated rows
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    benchmark = spark.createDataFrame([*items, (77, None), (78, ""), (79, "?!")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.find_passages(table, benchmark).collect()}
    want = {(d, i) for d, text in docs if text for i, item in items if brute(text, item)}
    assert found == want
    kept = decontaminate.remove_contaminated(table, benchmark)
    assert kept.columns == table.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(d for d, _ in docs if d not in {w[0] for w in want})


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    benchmark = spark.createDataFrame([("x", None)], "item_id string, text string")
    for rows, items in ((docs, benchmark), (docs.limit(0), benchmark), (docs, benchmark.limit(0))):
        assert decontaminate.find_passages(rows, items).count() == 0
        assert decontaminate.remove_contaminated(rows, items).count() == rows.count()

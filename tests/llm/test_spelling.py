"""Spelling variants, compared with a check of all pairs."""

import random
from collections import Counter

import pytest

from stageline.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    same = next((k for k in range(len(a)) if a[k] != b[k]), len(a))
    return a != b and (a[same + 1 :] == b[same + 1 :] if len(a) == len(b) else a[same:] == b[same + 1 :])


def brute(texts: list) -> dict:
    low = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(run.translate(low) for text in texts for run in spelling.LETTERS.findall(text or ""))
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    out = {}
    for w, n in words.items():
        near = sorted((-words[x], x) for x in words if one_edit(w, x))
        best = near[0] if near and -near[0][0] >= 5 * n else (None, None)
        out[w] = (n, len(near), best[1], best[0] and -best[0])
    roots = {}
    for w in out:
        root = w
        while out[root][2]:
            root = out[root][2]
        roots[w] = (*out[w], root)
    return roots


def found(docs) -> dict:
    return {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in spelling.variants(docs).collect()}


@pytest.mark.parametrize("letters", ["ab", "abcdé"])
def test_equals_a_check_of_all_pairs(spark, letters):
    """Words of few letters, made up for the test: many near words, ties and repeated bigrams."""
    rng = random.Random(3)
    stems = ["".join(rng.choices(letters, k=rng.randint(6, 9))) for _ in range(60)]
    for _ in range(150):
        w, k = rng.choice(stems), rng.randrange(6)
        stems.append(rng.choice([w[:k] + w[k + 1 :], w[:k] + rng.choice(letters) + w[k:], w[:k] + rng.choice(letters) + w[k + 1 :]]))
    texts = [" ".join([w] * rng.choice([1, 4, 5, 26, 130, 700])) for w in stems] + [None, "", "short", "A1" * 4000]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)
    want = brute(texts)
    assert found(docs) == want
    assert any(v[2] and want[v[2]][2] for v in want.values())  # a chain of forms


def test_only_latin_capitals_are_lowered(spark):
    docs = spark.createDataFrame([("ÉCOLES ÉColes écoles école_s " * 5, 1)], "text string, word int")
    assert found(docs) == {"Écoles": (10, 1, None, None, "Écoles"), "écoles": (5, 1, None, None, "écoles")}


def test_no_words(spark):
    docs = spark.createDataFrame([(None,), ("",), ("few words",)], "text string")
    assert found(docs) == {} and found(docs.limit(0)) == {}


def test_pivots_are_disjoint(spark):
    words = ["aaaaaa", "abcdefgh", "abababababab"]
    grams = Counter(w[k : k + 2] for w in words for k in range(len(w) - 1))
    choice = spelling.PivotChoice(grams)
    for word in words:
        left, right = choice.choose(word)
        assert 2 <= left <= right <= len(word) - 2


def test_no_table_of_words_is_gathered_on_the_driver(spark, scratch):
    words = [(word, 9) for word in ("letter", "better", "bitter", "latter")]
    spark.createDataFrame(words, "word string, n long").write.parquet(f"{scratch}/words")
    words = spark.read.parquet(f"{scratch}/words")
    bigrams = Counter(r.word[k : k + 2] for r in words.collect() for k in range(5))
    pairs = spelling.near_pairs(words, dict(bigrams))
    for found in (pairs, spelling.with_forms(words, pairs)):
        assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert {(r.word, r.other) for r in pairs.collect()} == {("better", "letter"), ("better", "bitter"), ("latter", "letter")}

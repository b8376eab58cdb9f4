"""Training-text operators against brute-force versions; all texts are made up for the tests."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stageline.llm import bpe, decontaminate, language, near_duplicates, quality, repeats, token_files, toxicity

SCHEMA = "doc_id bigint, text string, lang string, source string, row string, `key` string, n_words int"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark, texts, ids=None):
    """Documents with extra columns whose names operators use themselves."""
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, None if i and i % 7 == 0 else "en", "s", "r", "k", -1) for i, t in zip(ids, texts, strict=True)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(5)
    pieces = ["a", "b", "é", "中", "'s", "S", ".", "1", " ", "  ", "\n", "\t", " ", "　", "\x1c", "<|endoftext|>", "\r", "#"]
    out = ["".join(pick.choices(pieces, k=pick.randint(0, 60))) for _ in range(400)]
    return [None, "", " ", "\n\n", "x" * 5000, "the end " * 3000, *out, *out[:20]]


def test_ids_equal_the_tokenizers_own_and_decode_to_the_text(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    whole = Tokenizer.from_file(path)
    rows = bpe.decode_documents(bpe.encode_documents(documents(spark, texts), path), path).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = whole.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert (row.n_tokens, row.decoded) == (len(ids), texts[row.doc_id] or "")
    assert bpe.encode_documents(documents(spark, []), path).count() == 0


def test_token_file_gives_every_id_back_by_document_and_by_position(spark, texts, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    token_files.write_token_file(documents(spark, texts), f"{scratch}/ids", path, end_id=2)
    expected, starts = [], []
    for text in texts:
        starts.append(len(expected))
        expected += [*whole.encode(text or "", add_special_tokens=False).ids, 2]
    rows = sorted(token_files.read_token_file(spark, f"{scratch}/ids").collect())
    assert [r.start for r in rows] == starts
    assert [i for r in rows for i in np.frombuffer(r.ids, "<u4").tolist()] == expected
    places = [0, 1, 513, len(expected) // 2, len(expected) - 1]
    assert sorted(map(tuple, token_files.read_ids_at(spark, f"{scratch}/ids", places).collect())) == [(p, expected[p]) for p in places]


def test_segments_start_where_the_ones_before_them_end(spark, scratch):
    sizes = spark.createDataFrame([(2, 0, 5), (0, 1, 7), (0, 0, 3), (9, 0, 1), (2, 1, 4)], "part int, number int, n_ids bigint")
    assert sorted((r.part, r.number, r.start) for r in token_files.with_starts(sizes).collect()) == [(0, 0, 0), (0, 1, 3), (2, 0, 10), (2, 1, 15), (9, 0, 19)]
    token_files.write_token_file(documents(spark, []), f"{scratch}/ids", os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)
    assert token_files.read_token_file(spark, f"{scratch}/ids").count() == 0


def test_packed_ids_of_any_size():
    ids = np.random.default_rng(1).integers(0, 2 ** np.repeat([3, 9, 17, 32], 700), dtype=np.int64).astype(np.uint32)
    levels = token_files.pack_ids(ids)
    assert (token_files.unpack_ids(levels) == ids).all()
    assert [token_files.id_at(levels, k) for k in range(0, len(ids), 37)] == ids[::37].tolist()


def test_repeated_windows_are_cut_as_by_a_full_search(spark):
    pick, window = random.Random(2), 8
    texts = [pick.choice([" ", "\n", "  "]).join(pick.choice("ab" if i % 3 else "abcdefgh") for _ in range(pick.choice([0, 3, 7, 8, 9, 40, 90]))) for i in range(300)]
    texts += ["a " * 300, "b a " * 100, None, "z " * 50, texts[5], texts[5]]
    seen, expected = set(), {}
    for k, text in enumerate(texts):
        found, gone = words(text), set()
        for at in range(len(found) - window + 1):
            part = tuple(found[at : at + window])
            gone.update(range(at, at + window) if part in seen else ())
            seen.add(part)
        expected[k] = (len(found), len(gone), [w for j, w in enumerate(found) if j not in gone])
    rows = repeats.remove_repeats(documents(spark, texts), window=window).collect()
    assert {r.row.doc_id: (r.n_words, r.n_removed, words(r.row.text)) for r in rows} == expected
    assert all(r.row.n_words == -1 and r.row.row == "r" for r in rows)
    assert repeats.remove_repeats(documents(spark, [])).count() == 0


def test_own_words_around_a_frequent_phrase_stay(spark):
    # of 600,000 such texts, these two have stretches whose hashes agree in their upper halves
    phrase = "all rights reserved by the owner of this page and its text and pictures"
    texts = [" ".join([*(f"{i}a{k}" for k in range(4)), phrase, *(f"{i}b{k}" for k in range(4))]) for i in (12302, 347383)]
    assert [(r.row.text, r.n_removed) for r in repeats.remove_repeats(documents(spark, texts)).sort("row.doc_id").collect()] == [(t, 0) for t in texts]


def test_text_statistics_equal_a_plain_count(texts):
    lines = ["same line here\nsame line here\n \n \nother", " ".join("abcdefghij" * 3), *texts]
    found = np.stack(quality.statistics_of(pa.array(lines)), axis=1).tolist()
    for text, counts in zip(lines, found, strict=True):
        own, seen, dup = words(text), set(), 0
        for line in (text or "").split("\n"):
            dup += bool(words(line)) and line in seen
            seen.add(line)
        times = Counter(tuple(own[k : k + 8]) for k in range(len(own) - 7))
        inside = {j for k in range(len(own) - 7) if times[tuple(own[k : k + 8])] > 1 for j in range(k, k + 8)}
        assert counts == [len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text or "")), dup, len(inside)]


def test_outliers_go_and_clean_texts_stay(spark):
    pick = random.Random(3)
    clean = [" ".join("".join(pick.choices("aeiounrst", k=pick.randint(2, 9))) for _ in range(pick.randint(30, 200))) for _ in range(300)]
    junk = [" ".join(w + "%%%" for w in words(t)) for t in clean[:30]]
    rows = quality.judge(documents(spark, [*clean, *junk, None, "too short"])).collect()
    kept = {r.row.doc_id for r in rows if r.kept}
    assert kept == set(range(300))
    assert quality.keep_good(documents(spark, [])).columns == ["doc_id", "text", "lang", "source", "row", "key", "n_words"]


def test_verdicts_do_not_jump_with_the_size_of_a_group(spark):
    pick = random.Random(13)

    def prose(longest):
        return " ".join("".join(pick.choices("aeiounrst", k=pick.randint(2, longest))) for _ in range(100))

    usual = [("usual", prose(9)) for _ in range(300)]
    centres = []
    for size in (99, 100, 101):
        rows = [(k, t, "en", s) for k, (s, t) in enumerate(usual + [("terse", "ab cd efg " * 40)] * size)]
        counted = quality.with_statistics(spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string"))
        counted = counted.withColumn("n_repeat_words", F.lit(0))
        centres.append({r.group1: r.centre[0] for r in quality.estimates(counted).collect()})
    terse = [c["terse"] for c in centres]
    assert max(terse) - min(terse) < 0.02 < centres[0]["usual"] - terse[0]


def test_benchmark_passages_are_found_with_words_replaced(spark):
    pick = random.Random(4)

    def prose(n):
        return ["".join(pick.choices("aeiounrst", k=pick.randint(1, 6))) for _ in range(n)]

    items = [prose(n) for n in (15, 25, 60)]
    changed = [w if k % 6 else "other" for k, w in enumerate(items[1])]
    docs = [prose(80), prose(30) + items[0] + prose(9), changed, prose(400) + items[2][20:45], items[2][:10] + prose(50), prose(50)]
    texts = [" ".join(d) for d in docs] + [None, ""]
    benchmark = spark.createDataFrame([(10, " ".join(items[0])), (11, " ".join(items[1])), (12, " ".join(items[2])), (13, None)], "item_id int, text string")
    found = decontaminate.find_passages(documents(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 10), (2, 11), (3, 12)}
    assert next(r.first_word for r in found if r.doc_id == 1) == 30
    kept = decontaminate.remove_contaminated(documents(spark, texts), benchmark)
    assert sorted(r.doc_id for r in kept.collect()) == [0, 4, 5, 6, 7]
    assert decontaminate.find_passages(documents(spark, texts), benchmark.limit(0)).count() == 0


def jaccard(a, b):
    def bag(text):
        own = words(text)
        return Counter(tuple(own[k : k + 5]) for k in range(len(own) - 4)) if len(own) >= 5 else Counter([tuple(own)] if own else [])

    a, b = bag(a), bag(b)
    return sum((a & b).values()) / max(sum((a | b).values()), 1)


def test_near_copies_fall_into_one_class(spark):
    pick, texts = random.Random(6), [None, "", " ", "one two", "one two", "a " * 40, "a " * 45]
    for _ in range(25):
        base = [pick.choice("abcdefghijklmnop") * pick.randint(1, 3) for _ in range(pick.randint(30, 120))]
        for _ in range(pick.randint(1, 6)):
            copy = list(base)
            for _ in range(pick.randint(0, 4)):
                copy[pick.randrange(len(copy))] = "new"
            texts.append(" ".join(copy))
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if jaccard(texts[a], texts[b]) >= 0.8 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    rows = near_duplicates.classes(documents(spark, texts)).collect()
    assert {r.doc_id: r.class_id for r in rows} == dict(enumerate(group))
    assert near_duplicates.keep_first(documents(spark, texts)).count() == len(set(group))
    assert near_duplicates.classes(documents(spark, [])).count() == 0


def test_signatures_agree_as_often_as_weighted_sets_overlap():
    random_state = np.random.default_rng(0)
    agree, n = [], 40
    for k in range(60):
        names = random_state.integers(0, 2**63, n).astype(np.uint64)
        one, two = random_state.integers(1, 9, (2, n))
        drawn = near_duplicates.signatures(np.repeat([0, 1], n), np.tile(names + np.uint64(k), 2), np.concatenate((one, two)), 2)
        agree.append((drawn[0] == drawn[1]).mean() - np.minimum(one, two).sum() / np.maximum(one, two).sum())
    assert abs(np.mean(agree)) < 0.02


def held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_toxic_words_are_learned_from_some_examples(spark):
    pick = random.Random(7)
    vocabulary = ["".join(pick.choices("aeiounrst", k=5)) for _ in range(300)]
    texts = [" ".join(pick.choices(vocabulary, k=60) + (["vile", "scum"] if k % 8 == 0 else [])) for k in range(1200)]
    labels = spark.createDataFrame([(k, int(k % 8 == 0)) for k in range(600)] + [(600, None)], "doc_id bigint, toxic int")
    model = toxicity.train(documents(spark, texts), labels)
    scored = {r.doc_id: r.score for r in toxicity.score_documents(documents(spark, [*texts, None, ""]), model).collect()}
    assert np.mean([(scored[k] >= 0.5) == (k % 8 == 0) for k in range(600, 1200)]) > 0.97
    assert scored[1200] == scored[1201] < 0.5
    assert toxicity.train(documents(spark, []), labels.limit(0)).bias < 0


def test_language_of_texts_and_of_each_word_in_mixed_text(spark):
    pick = random.Random(8)

    def speak(letters, n):
        return ["".join(pick.choices(letters, k=pick.randint(2, 7))) for _ in range(n)]

    texts = [" ".join(speak("abcdefg" if k % 2 else "eghijkl", 50)) for k in range(200)]
    rows = [(k, t, "xx" if k % 2 else "yy") for k, t in enumerate(texts)] + [(500, None, "xx"), (501, "12 34 !", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = language.train(docs.where("doc_id < 150 or doc_id >= 500"))
    found = {r.doc_id: r.lang_pred for r in language.predict(docs, model).collect()}
    assert np.mean([found[k] == ("xx" if k % 2 else "yy") for k in range(150, 200)]) > 0.97
    assert found[500] == found[501] == "und"
    mixed = speak("abcdefg", 15) + speak("eghijkl", 20)
    likely = language.label_texts(pa.array([" ".join(mixed)]), model)[1]
    assert np.mean(likely.argmax(axis=1) == np.repeat([0, 1], [15, 20])) > 0.9


def test_the_language_sample_is_bounded(spark):
    texts = [*("word %d" % k for k in range(700)), "ab " * 50_000, " " * 30_000 + "x", "x" + " " * 30_000, None, " "]
    rows = [(k, t, "xx" if k < 700 else "yy") for k, t in enumerate(texts)] + [(900, "free", None)]
    sample = language.training_sample(spark.createDataFrame(rows, "doc_id bigint, text string, lang string")).collect()
    assert Counter(r.lang for r in sample) == {"xx": language.LANGUAGE_SAMPLE, "yy": 3}
    assert all(len(r.text) <= language.SAMPLE_LENGTH and words(r.text) for r in sample)


def test_a_language_without_a_word_does_not_stop_the_others(spark):
    pick = random.Random(9)
    texts = [" ".join("".join(pick.choices("abcd" if k % 2 else "wxyz", k=4)) for _ in range(30)) for k in range(60)]
    names = ["xx" if k % 2 else "yy" for k in range(60)]
    assert language.fit([*texts, "", "?!"], [*names, "aa", "aa"]).languages == ["xx", "yy"]
    rows = [*zip(range(60), texts, names, strict=True), (60, "", "aa"), (61, " ... ?!\n", "aa")]
    # more texts without a word than are sampled, and one with words
    rows += [(k, "--", "zz") for k in range(100, 1600)] + [(1600, "klmn mnkl lmkn " * 10, "zz")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = language.train(docs)
    assert model.languages == ["xx", "yy", "zz"]
    found = {r.doc_id: r.lang_pred for r in language.predict(docs, model).collect()}
    assert [found[k] for k in range(60)] == names
    assert (found[60], found[61], found[1600]) == ("und", "und", "zz")


def test_forward_backward_equals_the_sum_over_all_labellings():
    random_state = np.random.default_rng(1)
    scores, change = random_state.normal(size=(5, 2)), random_state.normal(size=(2, 2))
    expected = np.zeros((5, 2))
    for path in np.ndindex(*(2,) * 5):
        weight = np.exp(sum(scores[k, y] for k, y in enumerate(path)) + sum(change[a, b] for a, b in zip(path, path[1:])))
        expected[range(5), path] += weight
    assert np.allclose(language.posteriors(scores, np.array([0, 5]), change), expected / expected.sum(axis=1, keepdims=True))


def test_digests_of_whole_texts_need_no_order(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = documents(spark, texts)
    digest = [hashlib.sha256(b"".join(r.ids for r in sorted(bpe.encode_documents(d, path).collect()))).digest() for d in (docs, docs.repartition(7))]
    assert digest[0] == digest[1]

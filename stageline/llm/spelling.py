"""Group spelling variants: words that one inserted, deleted or replaced letter tells apart.

Two disjoint bigrams of each word are its pivots.  One edit harms at most one of
them, so a near word still has the left pivot with all that stands before it, or
the right one with all that follows.  Each word is indexed by the grams at which
other words' pivots can lie; position and length narrow the lookup to words that
one edit can reach, and each pair that meets is verified.

A pivot is the better the fewer words share it.  How many share a bigram and all
that lies outside of it is estimated from the counts of all bigrams; dynamic
programming over the positions then finds the rarest disjoint pair.

Joins of words name their method.  A written dictionary is many times smaller than
its rows in memory, and by the size of its files Spark would gather millions of
rows on the driver and send them to all tasks.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stageline.llm.rows import map_batches
from stageline.llm.saved import Saved
from stageline.llm.words import slices

#: Letters of a word: the Latin alphabet and the range of its accented letters.
LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
#: Shorter or rarer words take no part.
LEAST_LENGTH, LEAST_COUNT = 6, 5
#: A word is a variant of a near word that is at least so many times as frequent.
RATIO = 5
#: A task passes on its counts when it holds so many words.
HELD_WORDS = 500_000
#: How tables of words are joined: both sides are shuffled.
JOIN = "merge"


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word`` and ``n``: how often each run of letters occurs in all texts, A-Z lower-cased; null texts have none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def rows() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array(counts, pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])
            counts.clear()
            return out

        for batch in slices(batches, text):
            for value in pc.ascii_lower(batch.column(text)).to_pylist():
                if value:
                    counts.update(LETTERS.findall(value))
            if len(counts) > HELD_WORDS:
                yield rows()
        yield rows()

    words = map_batches(docs.select(text), run, "word string, n long")
    return words.where(F.length("word") >= LEAST_LENGTH).groupBy("word").agg(F.sum("n").alias("n"))


def outer_part(length: int) -> int:
    """The least number of letters that a pivot and what lies outside of it have in a word of this length."""
    return max(2, length // 3)


def outer(length: str) -> str:
    """:func:`outer_part` in SQL."""
    return f"greatest(2, ({length}) div 3)"


class PivotChoice:
    """Chooses pivots by the counts of bigrams in the dictionary."""

    def __init__(self, bigrams: dict[str, int]):
        letters: Counter[str] = Counter()
        for gram, n in bigrams.items():
            letters[gram[0]] += n
        self.gram = {gram: math.log(n) for gram, n in bigrams.items()}
        self.letter = {letter: math.log(n) for letter, n in letters.items()}

    def shared(self, grams: list[str]) -> list[float]:
        """About how many words have the same letters up to the end of each bigram."""
        total, out = 0.0, []
        for k, gram in enumerate(grams):
            total += self.gram[gram] - (self.letter.get(gram[0], 0.0) if k else 0.0)
            out.append(math.exp(total))
        return out

    def choose(self, word: str) -> tuple[int, int]:
        """Where the left pivot ends and the right one begins."""
        size, least = len(word), outer_part(len(word))
        grams = [word[k : k + 2] for k in range(size - 1)]
        left = self.shared(grams)
        right, total = [0.0] * (size - 1), 0.0
        for k in range(size - 2, -1, -1):
            total += self.gram[grams[k]] - (self.letter.get(word[k + 1], 0.0) if k < size - 2 else 0.0)
            right[k] = math.exp(total)
        best, best_left, pair = math.inf, (math.inf, 0), (least, least)
        for begin in range(least, size - least + 1):
            best_left = min(best_left, (left[begin - 2], begin))
            if best_left[0] + right[begin] < best:
                best, pair = best_left[0] + right[begin], (best_left[1], begin)
        return pair


def pivots(words: DataFrame, bigrams: dict[str, int]) -> DataFrame:
    """Per word: ``left``, the end of its left pivot, and ``right``, the begin of its right one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        choice = PivotChoice(bigrams)
        for batch in batches:
            ends = [choice.choose(word) for word in batch.column("word").to_pylist()]
            sides = [pa.array((end[k] for end in ends), pa.int32()) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *sides], ["word", "n", "left", "right"])

    return map_batches(words.select("word", "n"), run, "word string, n long, left int, right int")


def near_pairs(words: DataFrame, bigrams: dict[str, int]) -> DataFrame:
    """Each pair of words at one edit, once: ``word``, ``n``, ``other`` and ``other_n``."""
    size = F.length("word")
    parts = F.expr("array(concat('<', left(word, `left`)), concat('>', substring(word, `right` + 1)))")
    own = pivots(words, bigrams).select("word", "n", "left", F.explode(parts).alias("part"))
    own = own.select("*", F.explode(F.array(size - 1, size, size + 1)).alias("size"))
    # the grams at which the pivots of a word of about this length can lie
    places = words.select("word", "n", size.alias("size")).selectExpr(
        "word as other", "n as other_n", "size", f"explode(sequence({outer('size - 1')}, least(size - 1, size + 1 - {outer('size + 1')}))) as place"
    )
    index = places.select(
        "other", "other_n", "size", F.expr("explode(array(concat('<', left(other, place)), concat('>', right(other, place)))) as part")
    )
    # a pair that shares both sides is taken by the left one
    once = F.expr("startswith(part, '<') or left(word, `left`) != left(other, `left`)")
    one_edit = F.levenshtein("word", "other", 1) == 1
    return own.join(index.hint(JOIN), ["part", "size"]).where((F.col("word") < F.col("other")) & once & one_edit).select("word", "n", "other", "other_n")


def with_forms(words: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per word: the number of near words, and the most frequent of them if it is frequent enough."""
    turned = pairs.selectExpr("other as word", "other_n as n", "word as other", "n as other_n")
    best = F.min(F.struct((-F.col("other_n")).alias("rank"), F.col("other").alias("form")))  # ties: the first in code-point order
    near = pairs.unionByName(turned).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    usual = -F.col("best.rank") >= RATIO * F.col("n")
    return words.join(near.hint(JOIN), "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("best.form")).alias("form"),
        F.when(usual, -F.col("best.rank")).alias("form_n"),
    )


def follow_forms(saved: Saved, words: DataFrame) -> DataFrame:
    """Add ``root``: the last word that one comes to by going from form to form.

    Counts grow by :data:`RATIO` with each step, which bounds the steps; each
    pass doubles those that are done.
    """
    most = words.agg(F.max("n")).first()[0] or 1
    steps, done = math.log(most, RATIO), 1
    roots = saved.table(words.where("form is not null").select("word", F.col("form").alias("root")), "roots")
    while done < steps:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = saved.table(roots.join(ahead.hint(JOIN), "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
        done *= 2
    return words.join(roots.hint(JOIN), "word", "left").withColumn("root", F.coalesce("root", "word"))


def variants(docs: DataFrame, text: str = "text") -> DataFrame:
    """Group the words of all texts by spelling.

    Returns one row per word of at least :data:`LEAST_LENGTH` letters that occurs
    at least :data:`LEAST_COUNT` times: ``word``, ``n``, ``n_near`` (words at one
    edit), ``form`` (the most frequent of them if at least :data:`RATIO` times as
    frequent, else null), ``form_n`` and ``root``.  Null and empty texts have no
    words, a repeated row counts each time, an empty table gives no rows.
    """
    saved = Saved(docs.sparkSession)
    words = saved.table(count_words(docs, text).where(F.col("n") >= LEAST_COUNT), "words")
    grams = words.select(F.explode(F.expr("transform(sequence(1, length(word) - 1), k -> substring(word, k, 2))")).alias("gram"))
    bigrams = dict(grams.groupBy("gram").count().collect())  # two letters of the alphabet: at most some 8,000
    forms = saved.table(with_forms(words, near_pairs(words, bigrams)), "forms")
    return follow_forms(saved, forms)

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from repsheet.llm.spelling import WordIndex, spelling_variants


def one_apart(a, b):
    """Whether one inserted, deleted or replaced letter makes ``b`` of ``a``."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    return any(a[:i] + b[i:i + 1] + a[i + (len(a) == len(b)):] == b for i in range(len(b)))


def expected(texts):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    n = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(lower)))
    n = {w: c for w, c in n.items() if len(w) >= 7 and c >= 2}
    near = {w: [x for x in n if one_apart(w, x)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda x: (-n[x], x), default=None)
        form[w] = best if best and n[best] >= 10 * n[w] else None

    def root(w):
        return root(form[w]) if form[w] else w
    return sorted((w, form[w] or "", root(w), n[w], len(near[w]), n.get(form[w]) or 0) for w in n)


def rows(result):
    return sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n or 0) for r in result.collect())


def changed(word, dice):
    i = dice.randrange(len(word))
    letter = dice.choice("abéÀ")
    return dice.choice([word[:i] + word[i + 1:], word[:i] + letter + word[i:], word[:i] + letter + word[i + 1:]])


def test_same_as_comparing_all_words(spark):
    """Made-up words of few letters, many with one beginning, and chains of rarer and rarer variants."""
    dice = random.Random(4)
    texts = []
    for k in range(40):
        word = dice.choice(["abab", "aaaa", ""]) + "".join(dice.choice("abAé") for _ in range(dice.randrange(5, 12)))
        for times in (1100, 105, 10, 2):
            texts.append(" ".join([word] * times))
            word = changed(word, dice)
        texts += [(changed(word, dice) + ", ") * 2 for _ in range(12)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    want = expected(texts)
    assert sum(w[1] != "" for w in want) > 40 and any(w[1] not in ("", w[2]) for w in want)
    assert rows(spelling_variants(docs)) == want
    assert rows(spelling_variants(docs, block_size=37)) == want


def test_odd_rows(spark):
    long = "x" * 3000
    texts = [None, "", "word", "Letters letters lettersÀ LETTERSÀ", "letters", "letters", f"{long} {long} {long}y y{long} {long}y y{long}",
             "gap " * 300_000 + "lettres lettres"]
    docs = spark.createDataFrame([(1, t) for t in texts], "doc_id long, text string").withColumn("n", F.lit("clash")).withColumn(
        "word", F.lit(1))
    assert rows(spelling_variants(docs)) == expected(texts)
    assert spelling_variants(docs.limit(0)).collect() == []


def test_index_reads_words_from_the_start():
    index = WordIndex(["banana", "band", "bandana"])
    query, word = index.near(index.encode(["bandanas", "bananana"]), 3)
    assert list(zip(query, word)) == [(0, 2)]

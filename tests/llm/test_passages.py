import random

import pytest

from repsheet.llm.passages import remove_repeated_passages


def expected(rows, window):
    """Word by word: which windows also start in a document of smaller id."""
    holders = {}
    for doc_id, text in rows:
        own = (text or "").encode().split()
        for i in range(len(own) - window + 1):
            key = tuple(own[i:i + window])
            if doc_id is not None:
                holders[key] = min(doc_id, holders.get(key, doc_id))
    out = []
    for doc_id, text in rows:
        own = (text or "").encode().split()
        gone = set()
        for i in range(len(own) - window + 1):
            if doc_id is not None and holders[tuple(own[i:i + window])] < doc_id:
                gone |= set(range(i, i + window))
        out.append((doc_id, len(own), len(gone), b" ".join(w for i, w in enumerate(own) if i not in gone).decode()))
    return sorted(out, key=str)


def made_up(seed, window):
    """Documents made up for the test: random words with passages copied between them."""
    dice = random.Random(seed)
    passages = [" ".join(dice.choice("abcdefgh") + str(dice.randrange(40)) for _ in range(dice.randrange(window, 4 * window)))
                for _ in range(6)]
    rows = []
    for i in range(120):
        parts = [dice.choice([" ", "\n", "\t"]).join(f"w{dice.randrange(900)}" for _ in range(dice.randrange(3 * window)))
                 for _ in range(3)]
        for _ in range(dice.randrange(3)):
            passage = dice.choice(passages).split()
            cut = dice.randrange(len(passage))
            parts.insert(dice.randrange(4), " ".join(passage[cut // 2:]))
        rows.append((i * 7 % 120, "  ".join(parts)))
    return rows


@pytest.mark.parametrize("window,block", [(50, 5), (12, 3), (9, 5)])
def test_same_as_comparing_all_windows(spark, window, block):
    rows = made_up(window, window)
    # a loop of a few words holds the same window many times; it returns in another document
    rows += [(200, "x y z " * 60), (201, "start " + "x y z " * 40), (202, "a " * 300), (203, "a " * 70)]
    rows += [(300, None), (301, ""), (302, " \n\t "), (None, rows[0][1]), (303, " ".join("abc") + "   é"), (304, "q" * 3_000_000)]
    rows += [(400, rows[0][1]), (400, rows[0][1]), (400, rows[1][1]), (401, "one\r\ntwo" * 80)]
    got = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), window, block)
    assert sorted(map(tuple, got.collect()), key=str) == expected(rows, window)


def test_other_columns_and_no_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, key string, starts int")
    assert remove_repeated_passages(empty).collect() == []
    odd = spark.createDataFrame([(1, "b " * 60, "k", 1), (2, "b " * 60, None, 2)], "doc_id int, text string, version string, hits int")
    assert [(r.doc_id, r.n_removed) for r in remove_repeated_passages(odd).orderBy("doc_id").collect()] == [(1, 0), (2, 60)]


def test_long_loops_of_one_word(spark):
    """Two documents that repeat one word all along; work must not grow with the product of their lengths."""
    docs = [(1, "- " * 60_000), (2, "- " * 60_000 + "end")]
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in remove_repeated_passages(
        spark.createDataFrame(docs, "doc_id long, text string")).collect() if r.doc_id == 2}
    assert got == {2: (60_001, 60_000, "end")}

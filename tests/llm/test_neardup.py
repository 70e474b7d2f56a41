import random

from repsheet.operators.groups import components
from repsheet.llm.neardup import near_duplicates


def lowered(text):
    return bytes(c + 32 if 65 <= c <= 90 else c for c in (text or "").encode()).split()


def expected(rows, percent=85):
    sets, root = {}, {}
    for doc_id, text in rows:
        own = lowered(text)
        sets[doc_id] = {tuple(own[i:i + 5]) for i in range(max(1, len(own) - 4))} if own else set()
        root[doc_id] = doc_id

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    ids = sorted(sets)
    for i in ids:
        for j in ids:
            both = len(sets[i] & sets[j])
            if i < j and both and 100 * both >= percent * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return [(i, len(sets[i]), find(i), find(i) == i) for i in ids]


def test_same_as_comparing_all_pairs(spark):
    """Made-up documents: families that differ by a few edits, around the threshold, with a large one."""
    dice = random.Random(5)
    rows = [(i, None if i % 5 == 0 else "" if i % 5 == 1 else "One two" if i % 5 == 2 else "x") for i in range(10)]
    for family in range(12):
        base = [f"w{dice.randrange(2000)}" for _ in range(dice.randrange(30, 200))]
        for _ in range(250 if family == 0 else 25):
            own = list(base)
            for _ in range(dice.randrange(6)):
                own[dice.randrange(len(own))] = f"Edit{dice.randrange(10**6)}"
            rows.append((len(rows), dice.choice([" ", "\n"]).join(own)))
    dice.shuffle(rows)
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(4))
    assert sorted(map(tuple, got.collect())) == expected(rows)


def test_odd_rows(spark):
    rows = [(1, "a b c d e f", "x"), (1, "a b c d e f", "x"), (2, "A b\tc d e f", None), (None, "a b c d e f", "y"), (3, "z " * 2_000_000, "k")]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id int, text string, component string"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        [(1, 2, 1, True), (1, 2, 1, True), (2, 2, 1, False), (None, 2, None, True), (3, 1, 3, True)], key=str)
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_components_of_chains(spark):
    chain = [(i, i + 1) for i in range(100, 140)] + [(7, 7), (5, 3), (3, 9), (9, 5)]
    got = dict(map(tuple, components(spark.createDataFrame(chain, "a long, b long")).collect()))
    assert got == {**{i: 100 for i in range(100, 141)}, 3: 3, 5: 3, 9: 3}

import random

from repsheet.llm.lines import align, remove_shared_lines


def test_alignment():
    assert align(list("abcdef"), list("xbcdyef")) == [(1, 4), (5, 7)]
    assert align(list("abc"), list("cab")) == [(1, 3)]
    assert align(list("aaaa"), list("aa")) == [(0, 2)]
    assert align(list("zaqaz"), list("aqb")) == [(0, 2)]
    assert align(list("ab"), list("cd")) == [] == align([], ["a"])
    assert align(list("AxyBxyC"), list("AqxyrB")) == [(0, 1), (2, 4), (5, 6)]
    dice = random.Random(1)
    for _ in range(500):
        early, late = ([dice.randrange(12) for _ in range(dice.randrange(15))] for _ in range(2))
        blocks, low = align(early, late), 0
        assert all(a < b for a, b in blocks) and all(x[1] <= y[0] for x, y in zip(blocks, blocks[1:]))
        for a, b in blocks:  # each block stands in the earlier document, after the one before
            low = next(i for i in range(low, len(early)) if early[i:i + b - a] == late[a:b]) + b - a


def test_blocks_in_order_are_found_whatever_repeats_around_them():
    """Between lines of their own, two documents share blocks of lines that repeat elsewhere."""
    dice = random.Random(3)
    for _ in range(200):
        early, late, want = [], [], set()
        for k in range(6):
            block = [f"r{x}" for x in dice.sample(range(8), 4)]
            early += [f"anchor{k}", f"e{k}", *block]
            late += [f"anchor{k}", f"l{k}"]
            want |= set(range(len(late), len(late) + 4))
            late += block
        assert want <= {j for a, b in align(early, late) for j in range(a, b)}


def test_blocks_go_from_the_later_document(spark):
    """Made-up lines."""
    line = lambda k: " ".join(f"l{k}w{i}" for i in range(6))
    text = lambda *ks: "\n".join(line(k) if k else "" for k in ks)
    rows = [(1, text(1, 2, 3, 4)), (5, text(9, 2, 3, 8)), (3, text(2, 0, 7)), (6, text(1, 2, 3, 4)), (2, None), (4, ""),
            (None, text(1, 2, 3)), (8, text(4, 5) + "\n"), (9, "x " * 200_000 + "\n" + text(3, 4)), (6, text(1, 2, 3, 4)), (6, text(8, 9))]
    got = remove_shared_lines(spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, gone int"))
    assert sorted(((r.doc_id, r.n_lines, r.n_removed, r.text) for r in got.collect() if r.doc_id != 9), key=str) == sorted([
        (1, 4, 0, text(1, 2, 3, 4)), (5, 4, 2, text(9, 8)), (3, 3, 0, text(2, 0, 7)), (6, 4, 4, ""), (6, 4, 4, ""), (2, 0, 0, None),
        (4, 1, 0, ""), (None, 3, 0, text(1, 2, 3)), (8, 3, 0, text(4, 5) + "\n"), (6, 2, 0, text(8, 9))], key=str)
    assert got.filter("doc_id = 9").first().n_removed == 2
    assert remove_shared_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_block_whose_lines_first_stand_elsewhere(spark):
    """Made-up lines of six words; each line of the copied block also stands alone in an earlier document."""
    line = lambda k: " ".join(f"l{k}w{i}" for i in range(6))
    text = lambda *ks: "\n".join(map(line, ks))
    rows = [(1, text(1, 11)), (2, text(12, 2, 13)), (3, text(3)), (4, text(14, 1, 2, 3, 15)), (5, text(16, 1, 2, 3, 17))]
    got = remove_shared_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in got.collect()} == dict(rows) | {5: text(16, 17)}

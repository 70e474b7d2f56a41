import random

from repsheet.llm.decontamination import find_leaks, too_short

# made up for the test
QUESTION = "A train leaves Lisbon at 7 with 120 people. At 9 it stops, 30 km away, and 120 people get off there."


def test_slots_must_agree(spark):
    docs = [
        (1, "Before. " + QUESTION + " After."),
        (2, "So: a train leaves Porto at 5 with 80 people. At 6 it stops, 4 miles away, and 80 people get off there!"),
        (3, "A train leaves Porto at 5 with 80 people. At 6 it stops, 4 miles away, and 75 people get off there."),
        (4, "A train leaves Lisbon at 7 with 120 people."),
        (5, None), (6, ""), (None, QUESTION), (7, "word " * 300_000 + QUESTION.upper().lower()), (1, "Other text."),
    ]
    items = [(10, QUESTION), (11, "Short one here"), (12, None), (None, "x"), (13, "1 2 3 4 5 6 7 8 9"), (14, "")]
    got = find_leaks(spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, key string"),
                     spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.changed) for r in got if r.doc_id != 7) == [(1, 10, False), (2, 10, True)]


def test_names_at_sentence_starts_and_copies_in_any_case(spark):
    """Made-up questions."""
    pens = "{} has {} red pens. {} has {} blue pens. How many pens do they have?"
    trip = "Yesterday Ann met Bob and Eve in Rome, then Tom and Ida in Oslo."
    docs = [(1, pens.format("Bob", 7, "Eve", 2)), (2, "so " + trip.lower()), (3, trip.upper()), (4, "It is 1 + 2 + 3 + 4 + 5 + 6 + 7 + 8 + 9.")]
    items = [(1, pens.format("Tom", 3, "Ann", 5)), (2, trip), (3, "1 + 2 + 3 + 4 + 5 + 6 + 7 + 8 + 9")]
    got = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.changed) for r in got.collect()} == {(1, 1, True), (2, 2, False), (3, 2, False), (4, 3, False)}


def test_short_items_and_items_full_of_numbers(spark):
    """Made-up questions."""
    add = "Add {} {} {} {} and then {} {} {} {} to get the total of {} {} {}"
    items = [(1, "Paris"), (2, "In Paris"), (3, add.format(*range(10, 21))), (4, "who wrote this old play")]
    docs = [(1, "We met in Paris, France, in spring."), (2, "Now. " + add.format(*range(50, 61))), (3, add.format(*[5] * 11)),
            (4, "Tell me: who wrote this old play?"), (5, "who wrote this play")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), benchmark)
    assert {(r.doc_id, r.item_id, r.changed) for r in got.collect()} == {(2, 3, True), (4, 4, False)}
    assert {r.item_id for r in too_short(benchmark).collect()} == {1, 2}


def test_planted_items(spark):
    """Made-up texts in which every fifth document holds an item."""
    dice = random.Random(2)
    line = lambda n: " ".join(f"w{dice.randrange(500)}" for _ in range(n))
    items = [(i, line(dice.randrange(5, 60))) for i in range(40)]
    docs, planted = [], set()
    for i in range(400):
        text = line(dice.randrange(100))
        if i % 5 == 0:
            item = dice.choice(items)
            text, planted = f"{text}\n{item[1]}. {line(9)}", planted | {(i, item[0])}
        docs.append((i, text))
    got = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in got.collect()} == planted


def test_no_rows(spark):
    docs, items = (spark.createDataFrame([], f"{k} long, text string") for k in ("doc_id", "item_id"))
    assert find_leaks(docs, items).collect() == []
    assert find_leaks(spark.createDataFrame([(1, "a b c")], "doc_id long, text string"), items).collect() == []

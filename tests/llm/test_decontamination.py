"""Benchmark items in documents, as they are and with their values exchanged."""

from __future__ import annotations

from llm_rows import documents, prose

from storefront.llm import decontamination

# Made-up benchmark questions for the test.
ITEMS = [
    (0, "A train leaves with 120 passengers and Anna counts 15 km until Bremen, where 30 passengers leave the train again."),
    (1, prose(1, 40)),
    (2, None),
    (3, "too short here"),
    (4, "exactly six plain words are here"),
]


def found(spark, documents, rows, items=ITEMS):
    benchmark = spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "1 as doc_id", "2 as position")
    return {(row.doc_id, row.item_id): row for row in decontamination.find_benchmark_items(documents(rows), benchmark).collect()}


def test_items_are_found_inside_documents_and_clean_ones_left(spark, documents):
    swapped = ITEMS[0][1].replace("120", "77").replace("Anna", "Berta").replace("15", "8").replace("Bremen", "Paris").replace("30", "12")
    rows = [
        (10, f"{prose(5, 30)} {ITEMS[0][1]} {prose(6, 3000)}"),
        (11, f"{prose(7, 30)}\n{swapped}"),
        (12, ITEMS[1][1].upper().replace(" ", ",\n")),
        (13, prose(8, 500)), (14, None), (15, ""), (16, "too short here"), (17, "now exactly six plain words are here too"),
        (10, "a row that repeats an id"),
    ]
    got = found(spark, documents, rows)
    assert set(got) == {(10, 0), (11, 0), (12, 1), (17, 4)}
    assert got[10, 0].exchanged == 0 and got[11, 0].exchanged == 5


def test_one_value_for_two_is_no_copy(spark, documents):
    item = [(0, "take 3 apples and 4 pears then add 3 plums and 4 nuts to the bowl")]
    same = "take 5 apples and 6 pears then add 5 plums and 6 nuts to the bowl"
    mixed = "take 5 apples and 6 pears then add 7 plums and 8 nuts to the bowl"
    assert set(found(spark, documents, [(1, same), (2, mixed)], item)) == {(1, 0)}


def test_names_of_another_length(spark, documents):
    longer = ITEMS[0][1].replace("Anna", "Anna Maria").replace("Bremen", "New York")
    got = found(spark, documents, [(1, f"{prose(5, 30)} {longer} {prose(6, 30)}")])
    back = found(spark, documents, [(1, ITEMS[0][1])], [(0, longer)])
    # Runs of mostly placeholders only count verbatim.
    assert set(got) == set(back) == {(1, 0)} and min(got[1, 0].share, back[1, 0].share) > 0.8 and got[1, 0].exchanged == 2


def test_names_at_sentence_starts_and_units_without_numbers(spark, documents):
    # Made-up word problems for the test.
    item = "Tom runs 5 km every day. Mia runs 3 km every day. How many km do Tom and Mia run in one week?"
    other = "Lea runs 9 miles every day. Ben runs 4 miles every day. How many miles do Lea and Ben run in one week?"
    clean = "Tom likes tea. Mia likes milk. How many cups do Tom and Mia drink if they stay for one more week?"
    got = found(spark, documents, [(1, f"{prose(5, 300)} {other} {prose(6, 300)}"), (2, clean), (3, item)], [(0, item)])
    assert set(got) == {(1, 0), (3, 0)} and got[1, 0].share > 0.8 and got[1, 0].exchanged >= 3


def test_one_odd_value_does_not_hide_the_rest(spark, documents):
    item = " ".join(f"{prose(k, 9)} Anna" for k in range(3)) + f" {prose(4, 9)}"
    copy = "Ana".join(item.rsplit("Anna", 1))
    assert 0.5 < found(spark, documents, [(1, copy)], [(0, item)])[1, 0].share < 1


def test_other_rows_stay_with_their_columns(spark, documents):
    docs = documents([(1, prose(1, 40)), (2, "clean"), (None, prose(1, 40)), (3, None)])
    benchmark = spark.createDataFrame(ITEMS, "item_id long, text string")
    kept = decontamination.without_benchmark_items(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted((row.doc_id or 0) for row in kept.collect()) == [0, 2, 3]


def test_empty_tables(spark, documents):
    assert found(spark, documents, []) == {}
    assert found(spark, documents, [(1, prose(1, 40))], []) == {}

import plain

from seatplan.llm import filter_audit

WORDS = [f"w{i}" for i in range(250)]
#: Made-up documents: id, text, part.
ROWS = [
    (1, " ".join(WORDS), "web"),
    (2, " ".join(WORDS), "web"),  # copies in several parts
    (3, " ".join(WORDS), None),
    (4, " ".join(["same words"] * 200), "web"),
    (5, "SHOUTING TEXT # 1", "web"),
    (6, "SHOUTING TEXT # 1", ""),
    (7, None, "books"),
    (8, "", "books"),
    (None, " ".join(WORDS), "books"),
    (9, " 　\x0b".join(WORDS) + "|" * 3, "books"),
    (10, "x " * 30_000, "books"),
]
MARKS = [(1, 1, 0), (2, 1, 0), (4, 0, 1), (5, None, 1), (6, 1, None), (99, 1, 1), (None, 1, 1)]


def test_every_order_equals_filtering_one_after_another(spark):
    docs = spark.createDataFrame([(*r, 5, "x") for r in ROWS], "doc_id long, text string, source string, mask int, letter string")
    labels = spark.createDataFrame(MARKS, "doc_id long, quality int, toxic int")
    found = filter_audit.audit_orders(docs.repartition(3), labels)
    marks = {i: m for i, *m in MARKS if i is not None}
    expected = plain.filter_orders([(*r, *marks.get(r[0], (0, 0))) for r in ROWS])
    assert {(r["part"], r["filter_order"], r["step"]): list(r)[3:] for r in found.collect()} == expected
    assert len(expected) == 3 * 600


def test_repeated_ids_and_labels_and_no_documents(spark):
    labels = spark.createDataFrame([(1, 0, 1), (1, 1, 0)], "doc_id long, quality int, toxic int")
    docs = spark.createDataFrame([(1, "one", "s"), (1, "one", "s"), (2, "one", "s")], "doc_id long, text string, source string")
    rows = {(r["filter_order"], r["step"]): r for r in filter_audit.audit_orders(docs, labels).collect()}
    first = rows["EABCD", 1]
    assert (first["kept"], first["removed"]) == (2, 1)
    assert (rows["ABCDE", 1]["removed"], rows["ABCDE", 1]["good_lost"], rows["ABCDE", 1]["toxic_lost"]) == (3, 2, 2)
    assert filter_audit.audit_orders(docs.limit(0), labels).count() == 0

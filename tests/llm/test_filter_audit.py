import re
from collections import Counter
from itertools import permutations

from dugout.llm import filter_audit

LONG = " ".join(f"word{i}" for i in range(60))
ROWS = [
    (1, LONG, "a", 7), (2, LONG, "a", 7), (3, LONG, "b", 7), (4, LONG + " #", "a", 7), (5, "SHOUTING " * 60, "b", 7), (6, None, "a", 7),
    (7, "", None, 7), (8, "few words", "", 7), (9, "few words", "a", 7), (10, " ".join("xy"), "a", 7), (11, "a b " * 40 + "|", "b", 7), (12, LONG.upper(), "a", 7),
]
LABELS = [(1, 1, 0), (2, 1, 0), (3, 0, 1), (4, 1, 1), (5, 0, 1), (8, None, 1), (8, 1, None), (99, 1, 1)]


def failures(rows):
    """The filters each document fails, stated plainly."""
    found = {}
    for doc_id, text, source, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text)}
        fails["D"] = bool(re.search("[#$%&*|]", text))
        fails["E"] = any(other < doc_id and (t or "") == text for other, t, _, _ in rows)
        found[doc_id] = source or "", {f for f, failed in fails.items() if failed}
    return found


def test_every_order_matches_running_the_filters(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, source string, part long")
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    found = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in filter_audit.order_effects(filter_audit.failure_cells(docs, labels)).collect()}
    good, toxic = {i for i, q, _ in LABELS if q == 1}, {i for i, _, t in LABELS if t == 1}
    expected, shapley, fails = {}, Counter(), failures(ROWS)
    for part in ("", "a", "b"):
        for order in map("".join, permutations("ABCDE")):
            left = {i for i, (source, _) in fails.items() if source == part}
            everyone = set(left)
            for step, name in enumerate(order, 1):
                lost = {i for i in left if name in fails[i][1]}
                left -= lost
                shapley[part, name] += len(lost)
                redundant = sum(name in fails[i][1] for i in everyone) - len(lost)
                expected[part, order, step] = [len(left), len(lost), redundant, sum(fails[i][1] == {name} for i in everyone), len(lost & good), len(lost & toxic)]
    assert found == {key: (*values, shapley[key[0], key[1][key[2] - 1]]) for key, values in expected.items()}


def test_no_documents_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.order_effects(filter_audit.failure_cells(docs, labels)).isEmpty()

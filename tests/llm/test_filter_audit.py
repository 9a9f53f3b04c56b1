"""The filter audit against running every order of the filters document by document.

All texts here are made up for the tests.
"""

import re
from itertools import permutations

from pyspark.sql import functions as F

from eventide.llm import filter_audit, queries

FAILS = {
    "A": lambda words, text: len(words) < 50,
    "B": lambda words, text: 100 * len(set(words)) < 65 * len(words),
    "C": lambda words, text: 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
    "D": lambda words, text: bool(re.search(r"[#$%&*|]", text)),
}


def run_all_orders(docs, labels):
    """The expected rows, by filtering the documents of each source in each order."""
    failed = {}
    for at, (doc_id, text, _) in enumerate(docs):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        failed[at] = {name for name, fails in FAILS.items() if fails(words, text or "")}
        if any((other or "") == (text or "") and i is not None and (doc_id is None or i < doc_id)
               for i, other, _ in docs):
            failed[at].add("E")
    expected = {}
    for part in {source or "" for _, _, source in docs}:
        rows = [at for at, (_, _, source) in enumerate(docs) if (source or "") == part]
        removals = dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = rows
            for step, name in enumerate(order, 1):
                gone = [at for at in left if name in failed[at]]
                left = [at for at in left if name not in failed[at]]
                removals[name] += len(gone)
                expected[part, order, step] = [
                    len(left), len(gone), sum(name in failed[at] for at in rows) - len(gone),
                    sum(failed[at] == {name} for at in rows),
                    *(sum(labels.get(docs[at][0], (0, 0))[k] == 1 for at in gone) for k in (0, 1))]
        for order in map("".join, permutations("ABCDE")):
            for step, name in enumerate(order, 1):
                expected[part, order, step].append(removals[name])
    return expected


def test_every_order_and_step(spark, tmp_path):
    long = " ".join(f"word{i}" for i in range(60))
    texts = [long, long, long.upper(), long + " #", "short", "short", None, "", "a " * 80, "A$ " * 80, long, "é" * 9000,
             " ".join(["same"] * 30 + [f"w{i}" for i in range(30)]), None, "a b " * 51]
    docs = [(i if i != 13 else None, text, [None, "", "web", "ä"][i % 4]) for i, text in enumerate(texts)]
    docs += [docs[2], docs[0]]
    labels = {i: (i % 2, i % 3 == 0) for i in range(0, 12)}
    spark.createDataFrame([(*row, 1) for row in docs], "doc_id bigint, text string, source string, part int") \
        .write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, q, int(t)) for i, (q, t) in labels.items()] + [(1, None, None), (None, 1, 1)],
                          "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found = {tuple(row)[:3]: list(row)[3:] for row in queries.filter_interactions(spark, str(tmp_path)).collect()}
    assert found == run_all_orders(docs, labels)


def test_counts_far_beyond_32_bits_do_not_overflow():
    import pandas as pd
    many = 3_000_000_000_000
    counts = filter_audit.step_counts("AB", pd.DataFrame(
        {"mask": [0, 1, 2, 3], "n": [many] * 4, "good": [many, 0, 0, 0], "toxic": [0, 0, 0, many]}))
    rows = counts.set_index(["filter_order", "step"])
    assert rows.loc[("AB", 1), ["kept", "removed", "redundant", "unique_fails"]].tolist() == [
        2 * many, 2 * many, 0, many]
    assert rows.loc[("AB", 2), ["kept", "removed", "redundant", "toxic_lost", "shapley"]].tolist() == [
        many, many, many, 0, 3 * many]


def test_no_rows_give_no_parts(spark):
    none = spark.createDataFrame([], "source string, bad boolean")
    assert filter_audit.audit_filters(none, "source", {"A": F.col("bad")}, F.lit(True), F.lit(None)).count() == 0

"""Spelling variants against comparing all pairs of words.

All words here are made up for the tests.
"""

import random
import re
import zlib
from collections import Counter

import pytest

from eventide.llm import queries, spelling


def one_apart(a, b):
    """Whether one inserted, deleted or replaced code point turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[k + (len(a) == len(b)):] == b[k + 1:]


def brute_force(counts, times=10):
    forms, rows = {}, {}
    for word, n in counts.items():
        near = sorted((-counts[other], other) for other in counts if one_apart(word, other))
        if near and -near[0][0] >= times * n:
            forms[word] = near[0][1]
        rows[word] = [n, len(near)]
    for word in counts:
        root = word
        while root in forms:
            root = forms[root]
        form = forms.get(word)
        rows[word] = (word, form, root, *rows[word], counts.get(form))
    return sorted(rows.values())


@pytest.mark.parametrize("block", [spelling.BLOCK, 7])
def test_equals_comparing_all_pairs(spark, monkeypatch, block):
    """Also with buckets cut into blocks."""
    rng = random.Random(3)
    words = {"".join(rng.choice("abé") for _ in range(rng.randrange(1, 10))) for _ in range(700)}
    words |= {"x" * n for n in (11, 12, 13, 3000, 3001)} | {"x" * 1500 + "y" + "x" * 1499}
    counts = {word: rng.choice([2, 3, 20, 30, 400, 5000]) for word in sorted(words)}
    table = spark.createDataFrame(list(counts.items()), "word string, n bigint")
    monkeypatch.setattr(spelling, "CELL", 40 * block)
    found = sorted(map(tuple, spelling.group_variants(table, block=block).collect()))
    assert found == brute_force(counts)


def test_words_of_documents(spark, tmp_path):
    """Only A-Z lose their case, and the letter that some words lose depends on the document's id."""
    rng = random.Random(4)
    pool = ["Thunder", "thunder", "Überfahrt", "überfahrt", "crossing", "crossings", "ab", "straße1weit"]
    docs = [(i, " ".join(rng.choice(pool) for _ in range(200))) for i in range(40)]
    docs += [(50, None), (51, ""), (52, "—"), (None, "thunder crossing"), docs[3]]
    spark.createDataFrame([(*row, "w") for row in docs], "doc_id bigint, text string, word string") \
        .write.parquet(f"{tmp_path}/documents.parquet")
    counts = Counter()
    for doc_id, text in docs:
        for run in re.findall(r"[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if c < "\x80" else c for c in run)
            draw = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            if draw % 31 == 0:
                run = run[:draw % len(run)] + run[draw % len(run) + 1:]
            counts[run] += 1
    counts = {word: n for word, n in counts.items() if n >= 2 and len(word) >= 7}
    found = queries.spelling_variants(spark, str(tmp_path))
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(map(tuple, found.collect())) == brute_force(counts)


def test_no_words(spark):
    assert spelling.group_variants(spark.createDataFrame([], "word string, n bigint")).count() == 0

"""Corpus operators against brute force, on small rows that include odd ones.

All texts here are made up for the tests.
"""

import hashlib
import os
import random
import re
from itertools import combinations

import pytest
import tiktoken
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from eventide.llm import (byte_pairs, exact_copies, host_rules, language, mixing, quality, repeats,
                          simhash, token_counts, toxicity)
from eventide.llm.texts import per_text, word_count

SPACE = re.compile(r"[\x20\x09-\x0D]+")
# The last columns carry names that the operators use for their own.
SCHEMA = "doc_id bigint, text string, lang string, source string, size int, row string, kept int, bits string"


def sentence(rng, words=12):
    return " ".join(rng.choice("alder birch cedar elm fir hazel larch maple oak pine rowan yew".split())
                    + str(rng.randrange(40)) for _ in range(words)) + "."


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    base = [" ".join(sentence(rng) for _ in range(rng.randrange(1, 9))) for _ in range(40)]
    near = [text + " extra" for text in base[:8] for _ in range(2)]
    odd = [None, None, "", "  \n\t", "a", "a b", "!!! ???", "Ünïcode ß 東京 🎉🎉", "x" * 5000,
           " ".join(["again"] * 3000), "A B  c\r\nd"]
    return base + near + odd + base[:5] + [base[0].replace(" ", "  ")]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None, ["b", "a", None, "ä"][i % 4], 1, "r", 0, "b") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies_keep_the_longest_then_first(docs, texts, no_docs):
    groups = {}
    for i, text in enumerate(texts):
        groups.setdefault(SPACE.sub("", text or ""), []).append((-len(text or ""), i))
    expected = {(i, min(g)[1], len(g), i == min(g)[1], hashlib.sha256(key.encode()).hexdigest(), -size)
                for key, g in groups.items() for size, i in g}
    for counters in (1, 3, 1000):
        found = exact_copies.exact_copies(docs, "doc_id", "text", counters).collect()
        assert len(found) == len(texts) and {tuple(row) for row in found} == expected
    assert exact_copies.exact_copies(no_docs, "doc_id", "text").count() == 0


def test_frequent_items_keep_a_counter():
    items = list("abacabadabacabae" * 20 + "xyz" * 5)
    random.Random(1).shuffle(items)
    for counters in (1, 2, 5):
        counts = exact_copies.misra_gries(iter(items), counters)
        for item in set(items):
            n = items.count(item)
            assert n - len(items) / (counters + 1) <= counts.get(item, 0) <= n


def brute_fingerprint(text):
    words = [w for w in SPACE.split(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def brute_components(prints, most):
    root = {i: i for i in prints}
    for _ in prints:
        for a, b in combinations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= most:
                root[a] = root[b] = min(root[a], root[b])
    return root


def test_near_copies_match_all_pairs(docs, texts, no_docs):
    prints = {i: brute_fingerprint(text) for i, text in enumerate(texts)}
    root = brute_components(prints, 2)
    found = simhash.near_copies(docs, "doc_id", "text").collect()
    assert {tuple(row) for row in found} == {(i, f"{prints[i]:016x}", root[i]) for i in prints}
    assert simhash.near_copies(no_docs, "doc_id", "text").count() == 0


@pytest.mark.parametrize("most", [1, 2])
def test_large_buckets_link_the_same_fingerprints(spark, most):
    rng = random.Random(most)
    centre = rng.getrandbits(63)
    near = {centre ^ sum(1 << b for b in rng.sample(range(63), rng.randrange(6))) for _ in range(60)}
    prints = dict(enumerate(sorted(near)))
    table = spark.createDataFrame([(bits,) for bits in near], "bits bigint")
    expected = set(brute_components(prints, most).values())
    for small_bucket in (0, 3, 1000):
        links = simhash.linked_fingerprints(table, most, small_bucket).collect()
        assert all((row.a ^ row.b).bit_count() <= 2 and row.a > row.b for row in links)
        parts = simhash.components(spark.createDataFrame(links, "a bigint, b bigint")) if links else None
        linked = parts.count() if parts else 0
        assert len(near) - linked == len(expected)


def test_mix_meets_targets_and_repeats(docs, texts, no_docs):
    def weight(place):
        return F.element_at(F.array(F.lit(3), F.lit(1), F.lit(2)), (place % 3 + 1).cast("int"))

    def mix():
        return mixing.mix_sources(docs, "doc_id", "source", word_count(F.col("text")), weight)

    def taken():
        return mix().select("row.doc_id", "row.source", "size", "source_size", "target", "copies") \
            .orderBy("doc_id").collect()

    rows = taken()
    assert rows == taken()
    sizes = {i: len([w for w in SPACE.split(t or "") if w]) for i, t in enumerate(texts)}
    assert {r.doc_id: r.size for r in rows} == sizes
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(1.5 * sum(sizes.values()))
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert own[0].target <= 2 * own[0].source_size and all(0 <= r.copies <= 2 for r in own)
        assert abs(sum(r.copies * r.size for r in own) - own[0].target) <= max(r.size for r in own)
    again = mixing.repeat_rows(mix())
    assert again.columns == docs.columns and again.count() == sum(r.copies for r in rows)
    assert mixing.mix_sources(no_docs, "doc_id", "source", F.col("size"), weight).count() == 0


@pytest.fixture(scope="module")
def vocabulary():
    return byte_pairs.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_byte_pairs_match_the_reference_encoder_and_decode_back(spark, docs, texts, vocabulary):
    reference = tiktoken.Encoding("test", pat_str=byte_pairs.SPLIT, special_tokens={},
                                  mergeable_ranks={token: i for i, token in enumerate(vocabulary)})
    found = docs.select("doc_id", byte_pairs.encode_column(spark, vocabulary, F.col("text")).alias("found")) \
        .select("doc_id", "found.*", byte_pairs.decode_column(spark, vocabulary, F.col("found.ids")).alias("data")) \
        .collect()
    for row in found:
        text = texts[row.doc_id] or ""
        ids = [int.from_bytes(row.ids[i:i + 4], "little") for i in range(0, len(row.ids), 4)]
        assert ids == reference.encode_ordinary(text) and bytes(row.data) == text.encode()
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    rng = random.Random(3)
    mixed = ["".join(rng.choices("abehtn ris'\n1é-=", k=rng.randrange(200))) for _ in range(500)]
    for text, packed in zip(mixed, byte_pairs.Encoder(byte_pairs.MergeReplay(vocabulary)).encode(mixed)):
        assert packed == b"".join(i.to_bytes(4, "little") for i in reference.encode_ordinary(text))


def test_python_workers_get_few_texts_at_once(spark):
    def setup():
        return lambda texts: {"together": [sum(map(len, texts))] * len(texts)}

    # Made-up texts of 10,000 characters, 8 MB in one task.
    rows = spark.range(0, 800, 1, 1).select(F.repeat(F.lit("made up. "), 1111).alias("text"))
    most = rows.select(per_text(spark, setup, "together bigint")(F.col("text"))["together"].alias("n")).agg(F.max("n"))
    assert most.first()[0] < 3_300_000


def test_token_trie_matches_word_by_word_programming(spark, docs, texts, vocabulary):
    scores = token_counts.unigram_scores(vocabulary)
    trie = token_counts.TokenTrie(scores)
    for word in (b"the", b"there", b"therefore", b"th", "straße".encode(), b"zzzzqqqq"):
        best = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            best.append(max((best[k][0] + scores[word[k:end]], best[k][1] + 1)
                            for k in range(end) if word[k:end] in scores))
        assert trie.count(word) == best[-1][1]
    found = dict(docs.select("doc_id", token_counts.token_count_column(
        spark, vocabulary, F.col("text"))["n_tokens"]).collect())
    assert len(found) == len(texts)
    assert all((n == 0) == (not texts[i]) for i, n in found.items())


def brute_measure(text):
    text = text or ""
    words = [w for w in SPACE.split(text) if w]
    lines = text.split("\n")
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)} \
        if len(words) < 500 else set(range(len(words))) if len(set(words)) == 1 else set()
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(SPACE.sub("", line) != "" and line in lines[:i] for i, line in enumerate(lines)), len(repeated))


def test_host_rules(spark, docs, texts, no_docs):
    for text in [*texts, "a b c d e f a b c d e f g\n#x\n#x\n \n \n", "1 2 3 4 5 1 2 3 4 5 6 7 1 2 3 4 5"]:
        assert host_rules.measure(text) == brute_measure(text)
    found = {row.doc_id: row for row in host_rules.judge_documents(docs, "doc_id", "text", "source").collect()}
    assert len(found) == len(texts) and not found[texts.index("a b")].kept and found[0].kept
    assert host_rules.judge_documents(no_docs, "doc_id", "text", "source").count() == 0
    hosts = spark.createDataFrame([("bad", True)] * 90 + [("bad", False)] * 10 + [("good", False)] * 900
                                  + [("new", True)], "host string, failed boolean")
    rates = dict(host_rules.host_rates(hosts).collect())
    assert rates["bad"] > 0.5 > rates["good"] and rates["new"] < 1


def test_repeated_passages_go_but_the_first(spark, no_docs):
    rng = random.Random(9)
    passage, own = " ".join(sentence(rng) for _ in range(5)), [sentence(rng, 30) for _ in range(6)]
    texts = [own[0] + " " + passage, own[1] + " begun " + passage + " " + own[2], own[3], None, "",
             passage + "\n" + passage]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {row.doc_id: row for row in repeats.remove_repeats(docs, "doc_id", "text").collect()}
    assert set(found) == {1, 5}
    for i, row in found.items():
        kept, at = "", 0
        for cut in row.removed:
            kept, at = kept + texts[i][at:cut.start], cut.end
        assert row.text == kept + texts[i][at:] and row.first_doc_ids == [0]
    assert own[1] in found[1].text and own[2] in found[1].text and len(found[1].text) < len(texts[1]) - 200
    assert not found[5].text.strip()
    assert repeats.remove_repeats(no_docs, "doc_id", "text").count() == 0


def cut_out(spark, texts):
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    return {row.doc_id: row.text for row in repeats.remove_repeats(table, "doc_id", "text").collect()}


def test_passage_pasted_into_a_sentence_goes_to_the_word(spark):
    rng = random.Random(12)
    passage = sentence(rng, 30) + " " + sentence(rng, 25)[:-1]
    texts = [f"It said {passage} and so on", f"Others, who\nread {passage.upper()} elsewhere, agree."]
    assert cut_out(spark, texts) == {1: "Others, who\nread  elsewhere, agree."}


def test_repeated_passage_in_a_script_without_spaces_goes(spark):
    rng = random.Random(14)
    own, other, passage = ("".join("".join(chr(rng.randrange(0x4E00, 0x9FA5)) for _ in range(25)) + "。"
                                   for _ in range(n)) for n in (2, 2, 15))
    assert cut_out(spark, [own + passage, other + passage + own[:9]]) == {1: other + own[:9]}


def brute_rest(texts, size=20):
    """Text left of each document when every run of words is compared."""
    words = [[m for m in re.finditer(r"\S+", text)] for text in texts]
    places = {}
    for i, found in enumerate(words):
        for k in range(len(found) - size + 1):
            places.setdefault(tuple(m[0].lower() for m in found[k:k + size]), []).append((i, k))
    cover = [[set(), set()] for _ in texts]
    for spots in places.values():
        for i, k in spots if len(spots) > 1 else []:
            cover[i][(i, k) == spots[0]].update(range(words[i][k].start(), words[i][k + size - 1].end()))
    return {i: "".join(c for at, c in enumerate(texts[i]) if at not in gone - kept)
            for i, (gone, kept) in enumerate(cover) if gone - kept}


def test_repeats_match_a_comparison_of_all_runs(spark):
    rng = random.Random(13)
    stock = [f"w{i}" for i in range(400)]
    texts = []
    for _ in range(60):
        parts = [stock[at:at + rng.randrange(5, 70)] for at in rng.choices(range(380), k=4)]
        texts.append(" ".join(word for part in parts for word in [*part, f"own{rng.random()}"][:rng.choice([99, -1])]))
    texts += ["again " * 90, texts[0], texts[1] + " more", "tick tock " * 30]
    assert cut_out(spark, texts) == brute_rest(texts)


def test_language_model_tells_held_out_texts(spark, docs, no_docs):
    rng = random.Random(4)
    syllables = {"aa": "ka lo mi ren ta su".split(), "bb": "sch ung ber ein tz ich".split()}
    rows = [(i, "".join(rng.choice(syllables[lang]) + rng.choice(["", " "]) for _ in range(60)), lang)
            for i in range(200) for lang in syllables]
    table = spark.createDataFrame(rows, "id int, text string, lang string")
    model = language.fit_language_model(table.where("id % 4 != 0"), "text", "lang", per_language=50)
    column = language.language_column(spark, model, F.col("text"))
    held_out = table.where("id % 4 = 0").select("lang", column.alias("r")).select("lang", "r.*").collect()
    assert sum(row.lang == row.lang_pred for row in held_out) >= 0.98 * len(held_out)
    odd = docs.select("text", column.alias("r")).select("text", "r.*").collect()
    assert all(0 <= row.score <= 1 for row in odd)
    assert all((row.lang_pred == "und") == (not any(map(str.isalpha, row.text or ""))) for row in odd)
    for unnamed in (no_docs, docs):
        nothing = language.fit_language_model(unnamed, "text", "lang")
        found = docs.select(language.language_column(spark, nothing, F.col("text")).alias("r")).select("r.*")
        assert set(map(tuple, found.collect())) == {("und", 0.0)}


def test_each_of_many_languages_has_landmarks():
    names = [f"l{k:03}" for k in range(90)]
    model = language.fit([chr(0x4E00 + 7 * k) * 40 for k in range(90)], names)
    assert len(model.landmarks) >= len(names)
    letters = language._letter_table()
    assert model.predict([chr(0x4E00 + 7 * k) * 30 for k in range(90)], letters)[0] == names


def test_one_of_repeated_rows_stays(spark):
    rows = [(1, "a b"), (1, "a b"), (1, "ab"), (None, "c"), (None, "c"), (2, "ab"), (2, "other")]
    for counters in (1, 1000):
        found = exact_copies.exact_copies(spark.createDataFrame(rows, "doc_id bigint, text string"),
                                          "doc_id", "text", counters).collect()
        assert len(found) == len(rows)
        assert sorted((str(row.doc_id), row.size, row.group_size) for row in found if row.kept) == [
            ("1", 3, 4), ("2", 5, 1), ("None", 1, 2)]


def test_quality_without_labels_of_both_kinds(spark, docs, no_docs):
    def scores(labels, table=docs):
        labels = spark.createDataFrame(labels, "doc_id bigint, good int")
        model = quality.fit_quality_model(table, labels, "doc_id", "text", "good")
        return {round(row.score, 6) for row in docs.select(quality.quality_column(spark, model, F.col("text")).alias("score"))
                .collect()}

    assert scores([]) == scores([(1, None), (None, 1)]) == scores([(1, 0), (2, 1)], no_docs) == {0.5}
    assert scores([(1, 1), (3, 1)]) == {0.999}
    assert scores([(1, 0), (3, 0)]) == {0.001}


def test_every_language_is_learned(spark):
    """Also rare ones among many, and from letters far into a text."""
    rng = random.Random(6)
    rows = []
    for k in range(230):
        parts = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=3)) for _ in range(25)]
        for n in range(4 if k else 40):
            words = " ".join("".join(rng.choices(parts, k=2)) for _ in range(60))
            rows.append((" " * 5000 * (n == 0) + words, f"l{k}"))
    table = spark.createDataFrame(rows, "text string, lang string")
    model = language.fit_language_model(table, "text", "lang")
    assert len(model.languages) == 230
    found = table.select("lang", language.language_column(spark, model, F.col("text")).alias("found")).collect()
    assert sum(row.lang == row.found.lang_pred for row in found) > 0.99 * len(found)


def test_toxicity_and_quality_models_on_held_out_labels(spark, docs):
    rng = random.Random(8)
    rows = []
    for i in range(600):
        text, label = " ".join(sentence(rng) for _ in range(3)), int(rng.random() < 0.3)
        rows.append((i, text + " grumblefoo" + rng.choice(["", "s", "ed"]) if label else text,
                     text.upper().replace(" ", "$$ ") if label else text, label))
    table = spark.createDataFrame(rows, "doc_id int, text string, junk string, bad int")
    labels = table.where("doc_id % 5 != 0").select("doc_id", "bad", (1 - F.col("bad")).alias("good"))
    tox = toxicity.fit_toxicity_model(table, labels, "doc_id", "text", "bad")
    good = quality.fit_quality_model(table, labels, "doc_id", "junk", "good")
    tox_of, good_of = (toxicity.toxicity_column(spark, tox, F.col("text")),
                       quality.quality_column(spark, good, F.col("junk")))
    held_out = table.where("doc_id % 5 = 0").select("bad", tox_of.alias("t"), good_of.alias("g")).collect()
    assert sum((r.t >= 0.5) == bool(r.bad) for r in held_out) >= 0.97 * len(held_out)
    assert sum((r.g < 0.5) == bool(r.bad) for r in held_out) >= 0.97 * len(held_out)
    odd = docs.select(tox_of.alias("t"), quality.quality_column(spark, good, F.col("text")).alias("g")).collect()
    assert all(0 <= r.t <= 1 and 0 <= r.g <= 1 for r in odd)


def test_pipeline_stages_keep_columns_and_clean_documents(spark, docs):
    import corpus_pipeline

    table = docs.withColumn("lang", F.when(F.col("doc_id") % 2 == 0, "en"))
    table = table.unionByName(table.where("doc_id < 9"))  # rows delivered twice
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        table = stage(spark, table, "").cache()
        kept[name] = [row.doc_id for row in table.select("doc_id").collect()]
        if name != corpus_pipeline.STAGES[-1][0]:
            assert table.columns == docs.columns
    languages, exact, near, mixed, encoded = kept.values()
    assert set(range(40)) <= set(languages) and len(exact) < len(languages) and len(set(near)) == len(near)
    assert len(set(exact)) == len(exact)
    assert set(mixed) <= set(near) and sorted(encoded) == sorted(mixed)
    assert table.where("restored").count() == len(encoded)


def test_pipeline_tells_rows_with_the_same_id_apart_by_text(spark):
    import corpus_pipeline

    rows = [(1, "an oak"), (2, "an oak"), (2, "an elm"), (2, "an elm"), (None, "an oak"), (None, "a fir"), (None, "a fir")]
    kept = corpus_pipeline.drop_exact_copies(spark, spark.createDataFrame(rows, "doc_id int, text string"), "")
    assert sorted(map(tuple, kept.collect()), key=str) == [(1, "an oak"), (2, "an elm"), (None, "a fir")]


def test_pipeline_stages_without_documents_or_languages(spark, docs, no_docs):
    import corpus_pipeline

    for table, some in ((no_docs, False), (docs, True)):
        for _, stage in corpus_pipeline.STAGES:
            table = stage(spark, table, "").cache()
            assert (table.count() > 0) == some


def test_pipeline_drops_near_copies_by_row(spark):
    import corpus_pipeline

    rng = random.Random(15)
    long, other, third = (" ".join(sentence(rng, 40) for _ in range(40)) for _ in range(3))
    rows = [(1, long), (2, long + " x"), (2, "an elm"), (None, other), (None, other + " x"), (3, third), (3, third + " x")]
    prints = [brute_fingerprint(text) for _, text in rows]
    assert all((prints[a] ^ prints[b]).bit_count() <= 2 for a, b in ((0, 1), (3, 4), (5, 6)))
    kept = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, "doc_id int, text string"), "").collect()
    assert sorted(str(row.doc_id) for row in kept) == ["1", "2", "3", "None"]
    assert (2, "an elm") in set(map(tuple, kept))

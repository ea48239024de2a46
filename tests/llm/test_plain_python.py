"""Whole results of the text operators against plain Python that is written from their definitions."""

import hashlib
import os
import re
from collections import Counter, defaultdict

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

import corpus_pipeline
from threadlens.llm import jobs, near_duplicates
from threadlens.llm.language import LanguageModel, train

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
TOKEN = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """The odd documents, and made-up ones: very long, empty, and full of marks that the rules look for."""
    out = str(tmp_path_factory.mktemp("tables"))
    docs = spark.read.parquet(os.path.join(data_dir(), "odd", "documents.parquet")).withColumn("doc_id", F.col("doc_id").cast("long"))
    made = [
        "", " \n\t\n ", "é Token = 'abc123' AKIA" + "Z" * 20 + " " + "0a" * 15, "password: short passwd=longenough==", "MIT License, the Apache-license; GENERAL public\nlicense mit license",
        "a b c d e a b c d e x\nsame line\nsame line\n \n", "word " * 30_000 + "secret=" + "k" * 50_000, "# * $ % & | < >", "one two three", "one two  three",
    ]
    rows = spark.createDataFrame([(10_000_000 + i, t) for i, t in enumerate(made)], "doc_id long, text string")
    docs.unionByName(rows, allowMissingColumns=True).write.parquet(f"{out}/documents.parquet")
    return out


def texts(spark, folder):
    return [(r["doc_id"], r["text"] or "") for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").distinct().collect()]


def same(df, columns, expected):
    got = {tuple(r) for r in df.select(*columns).collect()}
    assert got == set(expected)


def test_single_secrets(spark, folder):
    assign = re.compile(r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    expected = []
    for i, text in texts(spark, folder):
        found = [("assign", m.span()) for m in assign.finditer(text) if len(m[1]) >= 6]
        found += [("access", m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        found += [("hex", m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        kinds = Counter(kind for kind, _ in found)
        order = sorted(found, key=lambda f: (f[1][0], ["assign", "access", "hex"].index(f[0])))
        digest = hashlib.sha256(",".join(f"{kind}:{a}:{b}" for kind, (a, b) in order).encode()).hexdigest()
        expected.append((i, kinds["assign"], kinds["access"], kinds["hex"], digest))
    same(jobs.secret_spans(spark, folder), ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256"], expected)


def test_rule_measures(spark, folder):
    expected = []
    for i, text in texts(spark, folder):
        words = TOKEN.findall(text)
        windows = defaultdict(list)
        for at in range(len(words) - 4):
            windows[tuple(words[at : at + 5])].append(at)
        repeated = {at + k for starts in windows.values() if len(starts) > 1 for at in starts for k in range(5)}
        lines = [line for line in text.split("\n") if TOKEN.search(line)]
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        expected.append((i, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed))
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    verdicts = jobs.rule_verdicts(spark, folder)
    same(verdicts, columns, expected)
    assert verdicts.where("base_failed and kept").count() == 0


def test_license_phrases(spark, folder):
    phrases = {"mit": ["mit", "license"], "apache": ["apache", "license"], "gpl": ["general", "public", "license"]}
    expected = []
    for i, text in texts(spark, folder):
        words = WORD.findall(text.translate(LOWER))
        found = [(at, label) for at in range(len(words)) for label, phrase in phrases.items() if words[at : at + len(phrase)] == phrase]
        starts = [at for at, _ in found] or [None]
        expected.append((i, len(words), len(found), min(starts), max(starts), ",".join(sorted({label for _, label in found}))))
    same(jobs.license_labels(spark, folder), ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels"], expected)


def test_near_duplicate_groups(spark, folder):
    docs = sorted(texts(spark, folder))
    sets = []
    for _, text in docs:
        words = TOKEN.findall(text.translate(LOWER))
        sets.append({tuple(words[at : at + 4]) for at in range(max(1, len(words) - 3))} if words else set())
    group = list(range(len(docs)))
    holding = defaultdict(list)
    for j, shingles in enumerate(sets):
        common = Counter(i for s in shingles for i in holding[s])
        for i, n in common.items():
            if 100 * n >= 80 * (len(sets[i]) + len(shingles) - n) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
        for s in shingles:
            holding[s].append(j)
    firsts = {g: docs[g][0] for g in set(group)}
    expected = [(i, len(s), firsts[g], firsts[g] == i) for (i, _), s, g in zip(docs, sets, group)]
    same(jobs.near_duplicate_groups(spark, folder), ["doc_id", "n_shingles", "component_id", "kept"], expected)


def test_code_lengths_of_languages():
    """Escape probabilities worked out byte by byte, from counts of made-up texts."""
    seen = {0: b"abab", 1: b"abcc"}
    counts = []
    for lang, text in seen.items():
        padded = b"\n\n\n" + text
        for size in range(4):
            grams = Counter((int.from_bytes(padded[at - size : at], "big"), padded[at]) for at in range(3, len(padded)))
            counts += [(lang, context, size, byte, n) for (context, byte), n in grams.items()]
    import numpy as np

    model = LanguageModel(["x", "y"], np.array(counts))

    def nats(lang, context, byte):
        known = {b: n for la, c, size, b, n in counts if la == lang and size == len(context) and c == int.from_bytes(context, "big")}
        if byte in known:
            return -np.log(known[byte] / (sum(known.values()) + len(known)))
        escape = -np.log(len(known) / (sum(known.values()) + len(known))) if known else 0.0
        return escape + (nats(lang, context[1:], byte) if context else np.log(256))

    for text in (b"abba", b"cab", b"zzz", b"a"):
        padded = b"\n\n\n" + text
        expected = [sum(nats(lang, padded[at - 3 : at], padded[at]) for at in range(3, len(padded))) for lang in seen]
        assert np.allclose(model.code_lengths([text])[0], expected, atol=1e-4)


def test_texts_without_a_letter_have_no_language(spark):
    docs = spark.createDataFrame([(i, t, "de") for i, t in enumerate(["ein Text", "noch ein Text", "und der dritte"])], "doc_id long, text string, lang string")
    langs, scores = train(docs).predict(["² ½ Ⅷ ①", "12 _", "", None, "ein ½"])
    assert langs == ["und"] * 4 + ["de"] and scores[:4] == [0.0] * 4


def test_stages_keep_columns_whose_names_clash(spark, scratch):
    text = "the quick brown fox jumps over the lazy dog and runs far away from every single hound it meets today "
    names = ["_row_id", "_row_key", "_stays", "_found_id", "_found_key", "_secret_id", "_secret_key", "_secret_spans", "bad_id", "text_key", "spans", "n", "label", "items", "rules", "kept"]
    docs = spark.createDataFrame([(1, text + "password=abcdef12"), (2, text + "secret=12345678 x")], "doc_id long, text string")
    docs = docs.withColumns({name: F.lit(7) for name in names} | {"source": F.lit("a"), "lang": F.lit("en"), "n_chars": F.lit(1)})
    spark.createDataFrame([("b", "never seen words " * 5)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, scratch)
        assert out.columns == docs.columns
        docs = spark.createDataFrame(out.collect(), out.schema)
    assert [r["text"] for r in docs.collect()] == [text + "[secret]"]


def test_ids_that_are_no_numbers_are_refused(spark):
    with pytest.raises(TypeError, match="whole number"):
        near_duplicates.find_groups(spark.createDataFrame([("a", "x")], "doc_id string, text string"))

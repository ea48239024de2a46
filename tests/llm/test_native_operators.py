"""Decontamination, secret scan and chat formatting against plain Python, on made-up rows."""

import hashlib
import re
from collections import defaultdict

from pyspark.sql import functions as F

from threadlens.llm import chat, credentials, decontamination
from threadlens.llm.jobs import formatted_chats

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, n_words string"  # a column whose name clashes with a result


def word_list(text):
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def test_passages_match_a_search_of_every_window(spark):
    passage = " ".join(f"w{i}" for i in range(14))
    benchmark = spark.createDataFrame(
        [("a", passage), ("b", "w3 W4, w5 w6 w7 w8 w9 w10 w11 w12"), ("short", "Été 2024 ok"), ("none", "..."), (None, "left out word"), ("null", None)],
        "item_id string, text string",
    )
    texts = ["x " + passage + " y " + passage, "w0 w1 w2", "été 2024: OK! and Été 2024 ok", "ÉTÉ 2024 ok", "left out word", "", None, "...", "w4 w5 w6 w7 w8 w9 w10 w11 w12 w13 " * 500]
    rows = list(enumerate(texts)) + [(None, passage)]
    grams = defaultdict(set)
    for item, text in [("a", passage), ("b", " ".join(f"w{i}" for i in range(3, 13))), ("short", "Été 2024 ok"), ("", "left out word")]:
        w = word_list(text)
        for k in range(max(1, len(w) - 9)):
            grams[tuple(w[k : k + 10])].add(item)
    expected = set()
    for doc_id, text in rows:
        w, hit, items = word_list(text), set(), set()
        for g, names in grams.items():
            for k in range(len(w) - len(g) + 1):
                if tuple(w[k : k + len(g)]) == g:
                    hit.update(range(k, k + len(g)))
                    items |= names
        expected.add((doc_id, len(w), len(hit), tuple(sorted(items))))
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], DOCS)
    for max_broadcast in (1000, 0):  # a broadcast, and the shuffle for larger benchmarks
        found = decontamination.find_passages(docs, benchmark, max_broadcast=max_broadcast).collect()
        assert {(r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in found} == expected
    kept = decontamination.without_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, _, n, _ in expected if n == 0}


def test_a_very_short_item_alone_drops_no_long_document(spark):
    benchmark = spark.createDataFrame([("a", "Yes"), ("b", "five words are an item")], "item_id string, text string")
    texts = ["she said yes and went home", "yes", "Yes, yes! no", "here five words are an item of a longer text that goes on and on", "nothing"]
    kept = decontamination.without_contaminated(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOCS), benchmark)
    assert {r.doc_id for r in kept.collect()} == {0, 4}


def test_empty_tables_give_no_passages(spark):
    docs = spark.createDataFrame([(1, "a b", "x")], DOCS)
    none = spark.createDataFrame([], "item_id string, text string")
    assert [tuple(r)[2:4] for r in decontamination.find_passages(docs, none).collect()] == [(2, 0)]
    assert decontamination.find_passages(docs.limit(0), none).count() == 0


def spans_of(spark, *texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOCS)
    rows = credentials.find_credentials(docs).orderBy("doc_id").collect()
    return [[(s.kind, texts[r.doc_id][s.start : s.end]) for s in r.spans] for r in rows]


# All credentials below are made up for the tests.
def test_single_secrets_are_found_where_they_stand(spark):
    hexes = "0123456789abcdef01234567"
    found = spans_of(spark, f"é😀 Password = 'abcdef' {hexes} AKIA{'Z' * 16}!", "token: abc secret=token = abcdefgh", f"api_key={hexes}", "", None, "plain words")
    assert found[0] == [("assign", "Password = 'abcdef"), ("hex", hexes), ("access", "AKIA" + "Z" * 16)]
    assert found[1] == []  # the match at secret= takes token with it
    assert found[2] == [("assign", f"api_key={hexes}"), ("hex", hexes)]
    assert found[3:] == [[], [], []]


def test_weak_parts_need_their_complement_nearby(spark):
    key, far = "Ab1+" * 10, " x" * 300
    alone = [f"username = maria {far}", f"see {key} here", "go to https://example.org/a now"]
    assert spans_of(spark, *alone) == [[], [], []]
    linked = spans_of(spark, f"https://example.org/a username=maria {key}", f"username=maria {far} {key}")
    assert linked[0] == [("endpoint", "https://example.org/a"), ("identifier", "username=maria"), ("key", key)]
    assert linked[1] == []


def test_a_long_part_does_not_hide_what_follows_it(spark):
    key = "Ab1+" * 500
    found = spans_of(spark, f"{key} username: admin", f"username: admin {key}", f"{key}{' x' * 199} login=maria", f"{key}{' x' * 201} login=maria")
    assert found[0] == [("key", key), ("identifier", "username: admin")]
    assert found[1] == found[0][::-1]
    assert [kind for kind, _ in found[2]] == ["key", "identifier"] and found[3] == []


def test_masking_leaves_the_rest_of_the_text(spark):
    docs = spark.createDataFrame([(1, "é password=abcdef0123456789abcdef0123 end", "x"), (2, "clean", "y"), (3, None, "z")], DOCS)
    out = credentials.redact(docs)
    assert out.columns == docs.columns
    assert sorted(map(tuple, out.collect())) == sorted([(1, "é [secret] end", "x"), (2, "clean", "y"), (3, None, "z")], key=lambda r: r[0])


def test_formatted_chats_read_back_as_they_were(spark):
    # Made-up turns: control strings, backslashes, ties, repeated rows and missing values.
    odd = ["<|end|>", "<\\|end|>", "</s>[INST] ok [/INST]", "<<|more|>", "[\\/INST]", "", None, "a\n<", "|text|>"]
    turns = [(1, i, "user" if i % 3 else "assistant", t) for i, t in enumerate(odd)]
    turns += [(2, 0, "assistant", "twice"), (2, 0, "assistant", "twice"), (2, None, None, "first"), (3, 1, "<|turn|>", "role")]
    df = spark.createDataFrame(turns, "conv_id int, turn int, role string, text string")
    made = chat.format_conversations(df)
    got = {r.conv_id: r for r in made.select("*", chat.read_turns(F.col("formatted")).alias("turns"), chat.loss_text(F.col("formatted"), F.col("loss")).alias("said")).collect()}
    assert [(t.role, t.text) for t in got[1].turns] == [(r, t or "") for _, _, r, t in turns[: len(odd)]]
    assert got[1].said == "".join(t or "" for _, _, r, t in turns[: len(odd)] if r == "assistant")
    assert [(t.role, t.text) for t in got[2].turns] == [("", "first"), ("assistant", "twice"), ("assistant", "twice")]
    assert got[2].formatted.count(chat.TURN) == 2  # neighbours of one role share a block
    assert [(t.role, t.text) for t in got[3].turns] == [("<|turn|>", "role")]
    row = formatted_chats(df).where("conv_id = 2").first()
    assert (row.n_turns, row.loss_chars) == (3, 10)
    assert row.turns_sha256 == hashlib.sha256(b"\nfirst\nassistant\ntwice\nassistant\ntwice\n").hexdigest()

"""Operators that work inside tasks, against plain Python or on held-out rows, on made-up texts."""

import os
import random
import struct
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from threadlens.llm import host_rules, language, licenses, near_duplicates, packing, quality_ranking, toxicity
from threadlens.llm.common import held_out

DOCS = "doc_id long, text string, lang string, source string, score string"  # the last name clashes with results


def docs_of(spark, rows):
    return spark.createDataFrame([(i, t, lang, source, "x") for i, t, lang, source in rows], DOCS)


def prose(rng, syllables, n):
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n))


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(3)
    texts = []
    for _ in range(12):
        base = prose(rng, ["ka", "lo", "mi", "ren", "tu"], 60).split()
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(60)] = f"x{rng.random()}"
            texts.append(" ".join(copy))
    texts += ["one", "ONE ", "two words", "", None, "   ", "Ä b c d e", "ä b c d e"]
    sets = [frozenset(near_duplicates.shingles(t, 4).tolist()) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    docs = docs_of(spark, [(i, t, None, None) for i, t in enumerate(texts)] + [(None, "one", None, None)])
    got = {tuple(r) for r in near_duplicates.find_groups(docs, shingle=4).collect()}
    assert got == {(i, len(sets[i]), group[i], group[i] == i) for i in range(len(texts))} | {(None, 1, None, True)}
    kept = near_duplicates.first_of_each_group(docs, shingle=4)
    assert kept.columns == docs.columns and kept.count() == sum(g == i for i, g in enumerate(group))
    assert near_duplicates.find_groups(docs.limit(0)).count() == 0


def test_one_row_of_each_group_stays(spark):
    rng = random.Random(5)
    a, b, c, d = (prose(rng, ["ka", "lo", "mi", "ren", "tu"], 60) for _ in range(4))
    # Repeated rows, an id with two texts, and rows without an id.
    rows = [(1, a), (1, a), (2, a + " x"), (3, b), (4, a), (4, c), (5, b + " y"), (None, c + " z"), (None, d), (None, d), (None, d + " w"), (6, None), (7, "")]
    kept = near_duplicates.first_of_each_group(docs_of(spark, [(i, t, None, None) for i, t in rows])).collect()
    got = sorted(((r.doc_id or 0, r.text or "") for r in kept))
    assert got[1:] == sorted([(1, a), (3, b), (4, c), (6, ""), (7, "")]) and got[0] in {(0, d), (0, d + " w")}


def test_blocks_of_a_large_bucket_compare_only_across():
    sets = [np.arange(n, n + 20, dtype=np.uint64) for n in (0, 1, 0, 1)]
    assert near_duplicates.linked_in_group(sets, np.array([0, 0, 0, 0]), 80) == [(0, 1), (0, 2), (0, 3)]
    assert near_duplicates.linked_in_group(sets[:3], np.array([1, 1, 1]), 80) == []


def test_measures_match_their_definitions():
    text = "a b c d e\n#1 a b c d e  \n\n#1 a b c d e  \né\u00a0x <|>"
    assert host_rules.measure(text) == (19, 25, 5, 1, 17)  # a no-break space parts no words
    assert host_rules.measure(None) == (0, 0, 0, 0, 0)


def test_a_bad_host_loses_its_doubtful_documents_only(spark):
    rng = random.Random(1)
    clean = lambda: " ".join(f"word{rng.randrange(10**6)}" for _ in range(40))
    rows = [(i, clean() + (" ###### $$$$" if i % 10 < 8 else ""), None, "bad.example") for i in range(100)]
    rows += [(100 + i, clean() + (" ###### $$$$" if i % 20 == 0 else ""), None, "good.example") for i in range(200)] + [(500, "too short", None, None), (501, None, None, "good.example")]
    docs = docs_of(spark, rows)
    kept = {r.doc_id for r in host_rules.passing(docs).collect()}
    assert kept == {i for i in range(100) if i % 10 >= 8} | set(range(100, 300))
    assert host_rules.passing(docs).columns == docs.columns
    assert host_rules.passing(docs.limit(0)).count() == 0


def test_small_hosts_are_judged_by_all_the_others(spark):
    # Every host has five documents: a third of the hosts fail throughout, the others hardly ever.
    rows = [(f"h{h}", h % 3 == 0 or (h % 10 == 1 and d == 0)) for h in range(90) for d in range(5)]
    rates = {r.host: r.rate for r in host_rules.host_rates(spark.createDataFrame(rows, "host string, failed boolean")).collect()}
    assert all((rate > 0.5) == (int(host[1:]) % 3 == 0) for host, rate in rates.items())


def test_the_prior_is_that_of_the_hosts(spark):
    rng = np.random.default_rng(4)
    sizes = np.where(np.arange(20_000) % 100 == 0, 200, rng.integers(1, 8, 20_000))
    failed = rng.binomial(sizes, rng.beta(2, 6, 20_000))
    hosts = spark.createDataFrame(list(zip(sizes.tolist(), failed.tolist(), strict=True)), "n_docs long, n_failed long")
    mean, weight = host_rules.fit_prior(hosts)
    assert abs(mean - 0.25) < 0.01 and abs(weight - 8) < 1
    assert host_rules.fit_prior(hosts.where("n_docs = 1"))[1] == 10  # single documents don't show how hosts differ
    assert host_rules.fit_prior(hosts.limit(0)) == (0.1, 10)


def test_templates_accept_exact_mandatory_wording_only(spark):
    a = licenses.compile_template("x", "granted [[free of charge]] to {{2}} under [[the|this]] license")
    at = lambda text: a.accepts_at(text.encode().split(), 0)
    assert at("granted to anyone under license") == 5
    assert at("granted free of charge to you all under this license and more") == 10
    assert at("granted free of to you under license") is None
    assert at("granted to one two three under license") is None
    docs = docs_of(spark, [(1, "The MIT-License, the mit license. General Public License", None, None), (2, "Licensed under the Apache License, Version 2.0.", None, None), (3, None, None, None)])
    rows = {r.doc_id: tuple(r)[1:] for r in licenses.scan(docs).collect()}
    assert rows == {1: (9, 3, 1, 6, "gpl,mit", "gpl,mit", 0.5), 2: (8, 1, 3, 3, "apache", "apache,apache-2.0", 1.0), 3: (0, 0, None, None, "", "", 0.0)}


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.

3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
GPL = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."


def test_standard_license_wording_is_accepted_and_altered_texts_are_not():
    scanner = licenses.Scanner(licenses.PHRASES, licenses.TEMPLATES)
    found = lambda text: scanner.scan("Some text. " + text + " More text.")[2]
    cc = "This work is licensed under a Creative Commons {} License."
    for kind in ("Attribution 4.0 International", "Attribution-NonCommercial-ShareAlike 4.0 International", "Attribution-NoDerivs 3.0 Unported", "Attribution 2.5 Generic"):
        assert found(cc.format(kind)) == {"cc"}
    assert found("Licensed under CC BY-SA 4.0.") == {"cc"}
    assert found(GPL) == found(GPL.replace("GNU", "GNU Lesser").replace("3", "2.1")) == {"gpl-notice"}
    assert found(MIT) == found(MIT.replace("THE AUTHORS OR COPYRIGHT HOLDERS", "EXAMPLE LTD")) == {"mit-text"}
    two = BSD[: BSD.index("3. Neither")] + BSD[BSD.index("THIS SOFTWARE IS") :]
    assert found(BSD) == found(two) == found(BSD.replace("the copyright holder nor", "Example Ltd nor")) == {"bsd-text"}
    # The openings alone, and texts deliberately altered for the test: a condition more, one less, another word.
    assert found(MIT[:250]) == found(BSD[:150]) == set()
    assert found(MIT.replace("THE SOFTWARE IS PROVIDED", "The Software shall be used for Good, not Evil.\n\nTHE SOFTWARE IS PROVIDED")) == set()
    assert found(MIT[: MIT.index(", subject to")] + ". " + MIT[MIT.index("THE SOFTWARE IS") :]) == set()
    assert found(BSD.replace("are permitted", "for research are permitted")) == set()
    assert found(GPL.replace("modify it", "sell it")) == found(cc.format("Sampling Plus 1.0")) == set()


ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""
ZLIB = """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software. If you use this software in a product, an acknowledgment in the product documentation would be appreciated but is not required.
2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original software.
3. This notice may not be removed or altered from any source distribution."""
MPL = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."
CC0 = "To the extent possible under law, Example Ltd has waived all copyright and related or neighboring rights to this work."


def test_short_permissive_licenses_and_notices():
    scanner = licenses.Scanner(licenses.PHRASES, licenses.TEMPLATES)
    found = lambda text: scanner.scan("Some text. " + text + " More text.")[2]
    assert found(ISC) == found(ISC.replace("and/or", "and").replace("THE AUTHOR", "EXAMPLE LTD")) == {"isc-text"}
    assert found(ZLIB) == found(ZLIB.replace("1. ", "").replace("2. ", "").replace("3. ", "")) == {"zlib-text"}
    assert found(MPL) == found(MPL.replace("https", "http")) == {"mpl-2.0"}
    assert found(CC0) == found("Licensed under the Creative Commons Zero v1.0 Universal license.") == {"cc0"}
    # Deliberately altered for the test: a purpose less, a restriction less, another version, rights kept.
    assert found(ISC.replace("any purpose", "any personal purpose")) == found(ZLIB[: ZLIB.index("3. This")]) == set()
    assert found(MPL.replace("2.0", "1.1")) == found(CC0.replace("all copyright", "some copyright")) == set()


def test_packed_pieces_rebuild_every_document(spark):
    rng = random.Random(5)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [prose(rng, ["Con", "ver", "sa", "tion", "é", "'s", "ß "], rng.choice([1, 5, 200, 3000])) for _ in range(80)]
    texts += ["", None, "日本語 text", "a<|endoftext|>b", "don't\x1cstop now", "Σίσυφος"]
    docs = docs_of(spark, [(i, t, "two words", None) for i, t in enumerate(texts)])
    plain = Tokenizer.from_file(path)
    ids = lambda t: plain.encode(t or "", add_special_tokens=False).ids
    for limits, prompt in ((packing.Limits(), None), (packing.Limits(512, 3, 400), "lang")):
        rows = packing.pack(docs, path, limits, prompt).collect()
        of_doc, of_sequence = defaultdict(list), defaultdict(list)
        for r in rows:
            of_doc[r.doc_id].append(r)
            of_sequence[r.sequence_id].append(r)
        before = ids("two words") if prompt else []
        for i, t in enumerate(texts):
            pieces = sorted(of_doc[i], key=lambda r: r.start)
            got = b"".join(r.ids for r in pieces)
            assert list(struct.unpack(f"<{len(got) // 4}I", got)) == before + ids(t) + [packing.END_ID]
            assert sum(r.loss_tokens for r in pieces) == len(ids(t)) + 1
        for pieces in of_sequence.values():
            at = 0
            for r in sorted(pieces, key=lambda r: r.offset):
                assert r.offset == at
                at += r.length
            assert at == limits.tokens or at & (at - 1) == 0
            assert len(pieces) <= limits.segments and sum(r.loss_tokens for r in pieces) <= limits.loss_tokens


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up documents in two languages; some hold abuse, some are junk."""
    rng = random.Random(7)
    rows, labels = [], []
    for i in range(1200):
        lang = "aa" if i % 2 else "bb"
        text = prose(rng, ["ka", "lo", "mi", "ren"] if i % 2 else ["ost", "ek", "vul", "ir"], 40)
        toxic, quality = int(i % 5 == 0), int(i % 7 != 0)
        if toxic:
            text += " you blockhead"
        if not quality:
            text = text.upper().replace(" ", " | ")
        rows.append((i, text, lang, None))
        labels.append((i, quality, toxic))
    return docs_of(spark, rows), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_language_of_held_out_documents(spark, labelled):
    docs, _ = labelled
    model = language.train(docs)
    got = language.identify(docs, model).join(docs.select("doc_id", "lang"), "doc_id").where(held_out(F.col("doc_id"))).collect()
    assert len(got) > 150 and all(r.lang == r.lang_pred and 0.5 < r.score <= 1 for r in got)
    assert model.predict([None, "", "123 !", "kalomi"]) == (["und", "und", "und", "aa"], [0.0, 0.0, 0.0, pytest.approx(1, abs=0.1)])
    assert language.train(docs.limit(0)).predict(["abc"]) == (["und"], [0.0])


def test_code_lengths_add_up_over_blocks(labelled, monkeypatch):
    model = language.train(labelled[0])
    text = b"kalomiren ostek " * 20
    whole = model.code_lengths([text])
    monkeypatch.setattr(language, "_BLOCK", 7)
    assert np.allclose(model.code_lengths([text]), whole)


@pytest.mark.parametrize(("operator", "label", "threshold"), [(toxicity, "toxic", 0.5), (quality_ranking, "quality", quality_ranking.THRESHOLD)])
def test_classifier_on_held_out_documents(spark, labelled, operator, label, threshold):
    docs, labels = labelled
    scores = operator.score(docs, operator.train(docs, labels)).join(labels, "doc_id").where(held_out(F.col("doc_id")))
    rows = scores.collect()
    assert len(rows) > 150
    assert np.mean([(r.score >= threshold) == r[label] for r in rows]) > 0.98
    empty = docs_of(spark, [(1, None, None, None), (2, "", None, None)])
    assert all(0 <= r.score <= 1 for r in operator.score(empty, operator.train(docs, labels.limit(0))).collect())


def test_quality_is_learned_from_every_labelled_document(spark, monkeypatch):
    # Made-up texts: one good document among many poor ones, dealt into several slots.
    docs = docs_of(spark, [(i, "fine words here." if i == 7 else f"#### {i} $$$", None, None) for i in range(60)])
    labels = docs.select("doc_id", (F.col("doc_id") == 7).cast("int").alias("quality"))
    seen = []
    monkeypatch.setattr(quality_ranking, "SLOT", 10)
    monkeypatch.setattr(quality_ranking, "cut_lineage", lambda df, cut=quality_ranking.cut_lineage: seen.append(cut(df)) or seen[-1])
    model = quality_ranking.train(docs, labels)
    known = labels.where(~held_out(F.col("doc_id"))).count()
    sides = seen[1].select(F.size("good"), F.size("poor")).collect()
    assert seen[0].count() == known and sum(p for _, p in sides) == known - 1 and all(g for g, _ in sides)
    scores = {r.doc_id: r.score for r in quality_ranking.score(docs, model).collect()}
    assert [i for i, x in scores.items() if x >= quality_ranking.THRESHOLD] == [7]

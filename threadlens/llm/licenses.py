"""License scan by templates: wording with optional and replaceable regions as token automata.

A template is a line of words.  ``[[...]]`` is optional; ``{{n}}`` stands for
up to n words of any kind.  It compiles to an automaton over words that
accepts a passage only if all mandatory words stand there, in order, with
nothing else between.  Automata run only where a template's first word occurs.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from threadlens.llm.common import text_words

# Short names of licenses as they stand in running text.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
_CC_TERMS = "[[noncommercial|non commercial]] [[sharealike|share alike|noderivatives|no derivatives|noderivs|no derivs|no derivative works]]"
_GPL = "gnu [[lesser|library|affero]] general public license [[as published by the free software foundation]] [[either]] version {{1}}"
# Usual notices, and whole license texts; words are compared without case and punctuation.
TEMPLATES = {
    "apache-2.0": ["licensed under the apache license [[,]] version 2 [[0]]"],
    "mit-notice": ["[[this {{3}} is]] [[released|licensed|distributed]] under the [[terms of the]] mit license"],
    "mit-text": [
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"
        " the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish"
        " distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to"
        " the following conditions the above copyright notice and this permission notice [[including the next paragraph]] shall be included in"
        " all copies or substantial portions of the software the software is provided as is without warranty of any kind express or implied"
        " including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement in no event shall"
        " {{20}} be liable for any claim damages or other liability whether in an action of contract tort or otherwise arising from out of or in"
        " connection with the software or the use or other dealings in the software"
    ],
    "gpl-notice": [f"licensed under the [[terms of the]] {_GPL}", f"redistribute it and or modify it under the terms of the {_GPL}"],
    "cc": [
        "licensed under [[a|the]] [[cc|creative commons]] [[attribution]] by [[nc]] [[sa|nd]] {{1}} 0 [[international]] [[license]]",
        *[f"licensed under [[a|the]] [[creative commons]] attribution {_CC_TERMS} {version}" for version in ("{{1}} 0", "2 1", "2 5")],
    ],
    # With two, three or four conditions; the third and fourth name the holders and an acknowledgement.
    "bsd-text": [
        "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"
        " [[1|a]] redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer"
        " [[2|b]] redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer"
        " in the documentation and or other materials provided with the distribution"
        " [[ [[3|c]] all advertising materials mentioning features or use of this software must display the following acknowledgement"
        " this product includes software developed by {{30}}]]"
        " [[ [[3|4|c|d]] neither the name of {{20}} nor the names of [[its|the]] contributors may be used to endorse or promote products"
        " derived from this software without specific prior written permission]]"
        " this software is provided by {{20}} as is and any express or implied warranties including but not limited to the implied warranties"
        " of merchantability and fitness for a particular purpose are disclaimed in no event shall {{20}} be liable for any direct indirect"
        " incidental special exemplary or consequential damages including but not limited to procurement of substitute goods or services"
        " loss of use data or profits or business interruption however caused and on any theory of liability whether in contract strict"
        " liability or tort including negligence or otherwise arising in any way out of the use of this software even if advised of the"
        " possibility of such damage"
    ],
    "isc-text": [
        "permission to use copy modify and [[or]] distribute this software for any purpose with or without fee is hereby granted"
        " provided that the above copyright notice and this permission notice appear in all copies"
        " the software is provided as is and {{10}} disclaims all warranties with regard to this software including all implied warranties"
        " of merchantability and fitness in no event shall {{10}} be liable for any special direct indirect or consequential damages"
        " or any damages whatsoever resulting from loss of use data or profits whether in an action of contract negligence or other"
        " tortious action arising out of or in connection with the use or performance of this software"
    ],
    "zlib-text": [
        "this software is provided as is without any express or implied warranty in no event will {{10}} be held liable for any damages"
        " arising from the use of this software permission is granted to anyone to use this software for any purpose including commercial"
        " applications and to alter it and redistribute it freely subject to the following restrictions"
        " [[1]] the origin of this software must not be misrepresented you must not claim that you wrote the original software if you use"
        " this software in a product an [[acknowledgment|acknowledgement]] in the product documentation would be appreciated but is not required"
        " [[2]] altered source versions must be plainly marked as such and must not be misrepresented as being the original software"
        " [[3]] this notice may not be removed or altered from any source distribution"
    ],
    "mpl-2.0": [
        "this source code form is subject to the terms of the mozilla public license v 2 0 if a copy of the mpl was not distributed with this"
        " file you can obtain one at [[http|https]] [[www]] mozilla org mpl 2 0"
    ],
    "cc0": [
        "to the extent possible under law {{20}} [[has|have]] waived all copyright and related or neighboring rights to",
        "licensed under [[a|the]] [[cc0|creative commons zero]] [[v1|1]] 0 universal",
    ],
}
ANY = None


@dataclass(frozen=True)
class Automaton:
    """States from 0; ``steps[s]`` maps a word, or ANY, to the next states; ``free[s]`` are moves without a word."""

    label: str
    steps: tuple[dict, ...]
    free: tuple[tuple[int, ...], ...]
    first: frozenset
    end: int

    def _closed(self, states: set[int]) -> set[int]:
        todo = list(states)
        while todo:
            for s in self.free[todo.pop()]:
                if s not in states:
                    states.add(s)
                    todo.append(s)
        return states

    def accepts_at(self, words: list[bytes], at: int) -> int | None:
        """End of the longest passage from ``at`` that the template accepts, or None."""
        states, best = self._closed({0}), None
        while states:
            if self.end in states:
                best = at
            if at == len(words):
                break
            states = self._closed({s for x in states for key in (words[at], ANY) for s in self.steps[x].get(key, ())})
            at += 1
        return best


def compile_template(label: str, markup: str) -> Automaton:
    """Turn a template's markup into its automaton."""
    steps: list[dict] = [{}]
    free: list[list[int]] = [[]]

    def state() -> int:
        steps.append({})
        free.append([])
        return len(steps) - 1

    def wording(at: int, text: str) -> int:
        for word in text_words(text):
            new = state()
            steps[at].setdefault(word, []).append(new)
            at = new
        return at

    def sequence(at: int, tokens: list[str]) -> int:
        while tokens and (token := tokens.pop(0)) != "]]":
            if token == "[[":
                depth, inner = 1, []
                while depth:
                    depth += {"[[": 1, "]]": -1}.get(tokens[0], 0)
                    inner.append(tokens.pop(0))
                options, level = [[]], 0
                for x in inner[:-1]:
                    level += {"[[": 1, "]]": -1}.get(x, 0)
                    parts = x.split("|") if not level else [x]
                    options[-1].append(parts[0])
                    options += [[p] for p in parts[1:]]
                end = state()
                free[at].append(end)
                for option in options:
                    free[sequence(at, option)].append(end)
                at = end
            elif token.startswith("{{"):
                end = state()
                free[at].append(end)
                for _ in range(int(token[2:-2])):
                    new = state()
                    steps[at].setdefault(ANY, []).append(new)
                    free[new].append(end)
                    at = new
                at = end
            else:
                at = wording(at, token)
        return at

    end = sequence(0, re.findall(r"\[\[|\]\]|\{\{\d+\}\}|(?:(?!\[\[|\]\]|\{\{).)+", markup))
    made = Automaton(label, tuple(steps), tuple(map(tuple, free)), frozenset(), end)
    first = frozenset(w for s in made._closed({0}) for w in steps[s])
    return Automaton(label, made.steps, made.free, first, end)


@dataclass
class Scanner:
    """Phrases by their last word, and templates by a word that each passage of theirs must hold."""

    phrases: dict[str, str]
    templates: dict[str, list[str]]

    def __post_init__(self):
        self.by_last: dict[bytes, list] = {}
        for phrase, label in self.phrases.items():
            w = text_words(phrase)
            self.by_last.setdefault(w[-1], []).append((w, label))
        self.automata = [compile_template(label, x) for label, markups in self.templates.items() for x in markups]
        # Words outside optional regions: a text without them can't match.
        outside = [re.sub(r"\{\{\d+\}\}", " ", _mandatory(x)) for markups in self.templates.values() for x in markups]
        self.needed = [frozenset(text_words(x)) for x in outside]

    def scan(self, text: str | None) -> tuple[int, list[tuple[int, str]], set[str]]:
        """Number of words, places (first word, label) of the phrases, and labels of the templates found."""
        words = text_words(text)
        present = set(words)
        places = []
        for last in self.by_last.keys() & present:
            at = -1
            for _ in range(words.count(last)):
                at = words.index(last, at + 1)
                places += [(at + 1 - len(w), label) for w, label in self.by_last[last] if at + 1 >= len(w) and words[at + 1 - len(w) : at + 1] == w]
        found = set()
        for a, needed in zip(self.automata, self.needed, strict=True):
            if needed <= present and any(a.accepts_at(words, i) is not None for i, w in enumerate(words) if w in a.first or ANY in a.first):
                found.add(a.label)
        return len(words), sorted(places), found


def _mandatory(markup: str) -> str:
    """The markup without its optional regions."""
    while (inner := re.sub(r"\[\[(?:(?!\[\[|\]\]).)*\]\]", " ", markup)) != markup:
        markup = inner
    return markup


def scan(documents: DataFrame, phrases: dict[str, str] = PHRASES, templates: dict[str, list[str]] = TEMPLATES) -> DataFrame:
    """Licenses named or granted in every document, from its whole text; a NULL text is empty.

    Columns: doc_id, n_words, n_base (places of phrases), first_word and last_word (their smallest
    and largest start, or NULL), base_labels and labels (with the templates'; distinct, sorted,
    comma-joined) and score: 1 if a template was accepted, 0.5 if there are only phrases, else 0.
    """
    names = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(phrases, templates)
        for batch in batches:
            rows = []
            for text in batch["text"].to_pylist():
                n, places, found = scanner.scan(text)
                base = {label for _, label in places}
                ends = (places[0][0], places[-1][0]) if places else (None, None)
                rows.append((n, len(places), *ends, ",".join(sorted(base)), ",".join(sorted(base | found)), 1.0 if found else 0.5 if base else 0.0))
            types = [*[pa.int64()] * 4, pa.string(), pa.string(), pa.float64()]
            columns = [[r[i] for r in rows] for i in range(len(types))]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *[pa.array(c, t) for c, t in zip(columns, types, strict=True)]], names)

    doc_id = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        work, f"doc_id {doc_id}, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    )


cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Find license notices by matching texts against marked-up templates.

A template is wording with marked regions: `[...]` may be left out, and `<n>`
stands for up to n words of any kind, such as a name or a year. Each template is
compiled into an automaton over words that accepts a text only if every word
outside these regions stands there exactly. Besides, four short phrases label a
text wherever they occur.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, LongType, StringType, StructField

from souk.llm.batches import add_columns
from souk.llm.decontamination import words_of

PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

BSD_OPENING = """redistribution and use in source and binary forms with or without modification are permitted
    provided that the following conditions are met
    [1] redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer
    [2] redistributions in binary form must reproduce the above copyright notice this list of conditions and the following
    disclaimer in the documentation and/or other materials provided with the distribution """
BSD_ADVERTISING = """[3] all advertising materials mentioning features or use of this software must display the following
    acknowledgement this product includes software developed by <12> """
BSD_NAMES = """[3] [4] neither the name of <10> nor the names of [its] [contributors] <2> may be used to endorse or promote products
    derived from this software without specific prior written permission """
BSD_DISCLAIMER = """this software is provided by <10> as is and any express or implied warranties including but not limited to
    the implied warranties of merchantability and fitness for a particular purpose are disclaimed in no event shall <10> be liable
    for any direct indirect incidental special exemplary or consequential damages including but not limited to procurement of
    substitute goods or services loss of use data or profits or business interruption however caused and on any theory of liability
    whether in contract strict liability or tort including negligence or otherwise arising in any way out of the use of this
    software even if advised of the possibility of such damage"""

# Notices and whole license texts by label. Each begins with mandatory words.
TEMPLATES = [
    ("apache-2.0", "licensed under the apache license [,] version 2.0 [the license]"),
    ("gpl-2.0", "licensed under the [terms of the] gnu general public license [,] version 2 [only] [or any later version]"),
    ("gpl-3.0", "licensed under the [terms of the] gnu general public license [,] version 3 [only] [or any later version]"),
    ("gpl-notice", "you can redistribute it and/or modify it under the terms of the gnu general public license "
                   "as published by the free software foundation [,] either version <2> of the license or "
                   "[at your option] any later version"),
    ("mit-notice", "released under the [terms of the] mit license"),
    ("mit-text", """permission is hereby granted free of charge to any person obtaining a copy of this software
        and associated documentation files [the software] to deal in the software without restriction including without limitation
        the rights to use copy modify merge publish distribute sublicense and/or sell copies of the software and to permit persons
        to whom the software is furnished to do so subject to the following conditions the above copyright notice and this
        permission notice [including the next paragraph] shall be included in all copies or substantial portions of the software
        the software is provided as is without warranty of any kind express or implied including but not limited to the warranties
        of merchantability fitness for a particular purpose and noninfringement in no event shall <10> be liable for any claim
        damages or other liability whether in an action of contract tort or otherwise arising from out of or in connection with the
        software or the use or other dealings in the software"""),
    ("cc-by-nc-4.0", "licensed under [a] [creative commons] cc by-nc 4.0 [international] [license]"),
    ("cc-by-4.0", "licensed under [a] [creative commons] cc by 4.0 [international] [license]"),
    ("bsd-2-clause-text", BSD_OPENING + BSD_DISCLAIMER),
    ("bsd-3-clause-text", BSD_OPENING + BSD_NAMES + BSD_DISCLAIMER),
    ("bsd-4-clause-text", BSD_OPENING + BSD_ADVERTISING + BSD_NAMES + BSD_DISCLAIMER),
    ("isc-text", """permission to use copy modify [and] [or] distribute this software for any purpose with or without fee
        is hereby granted provided that the above copyright notice and this permission notice appear in all copies
        the software is provided as is and <10> disclaims all warranties with regard to this software including all implied
        warranties of merchantability and fitness in no event shall <10> be liable for any special direct indirect or consequential
        damages or any damages whatsoever resulting from loss of use data or profits whether in an action of contract negligence or
        other tortious action arising out of or in connection with the use or performance of this software"""),
    ("copyright-notice", "all rights reserved [by] <6> licensed under <8> license"),
]


class TemplateAutomaton:
    """States are places in the template; a state may hold a word, any word, or a free step ahead."""

    def __init__(self, template: str):
        self.words: list[bytes | None] = []
        self.skips: dict[int, set[int]] = {}
        for optional, count, plain in re.findall(r"\[([^\]]*)\]|<(\d+)>|([^\[<]+)", template):
            start = len(self.words)
            if count:
                self.words += [None] * int(count)
                for place in range(start, len(self.words)):
                    self.skips.setdefault(place, set()).add(place + 1)
            else:
                self.words += words_of(optional or plain)
                if optional and len(self.words) > start:
                    self.skips.setdefault(start, set()).add(len(self.words))
        marked = [p for p in range(len(self.words)) if self.words[p] is None or p in self.skips]
        self.opening = b" " + b" ".join(self.words[:min(marked, default=len(self.words))]) + b" "
        if self.opening == b"  ":
            raise ValueError("a template begins with mandatory words")

    def _free(self, states: set[int]) -> set[int]:
        found, todo = set(states), list(states)
        while todo:
            for after in self.skips.get(todo.pop(), ()):
                if after not in found:
                    found.add(after)
                    todo.append(after)
        return found

    def accepts_from(self, words: list[bytes], start: int) -> bool:
        states = self._free({0})
        for word in words[start:start + len(self.words) + 1]:
            if len(self.words) in states:
                return True
            states = self._free({s + 1 for s in states if s < len(self.words) and self.words[s] in (None, word)})
            if not states:
                return False
        return len(self.words) in states


def places(joined: bytes, phrase: bytes) -> Iterator[int]:
    """Word numbers at which a phrase (with a blank on both sides) starts in blank-joined words."""
    at, words, counted = joined.find(phrase), 0, 0
    while at >= 0:
        words, counted = words + joined.count(b" ", counted, at), at
        yield words
        at = joined.find(phrase, at + 1)


FIELDS = [StructField("n_words", LongType()), StructField("n_base", LongType()), StructField("first_word", LongType()),
          StructField("last_word", LongType()), StructField("base_labels", StringType()),
          StructField("labels", StringType()), StructField("score", DoubleType())]


def label_licenses(docs: DataFrame, *, templates: list[tuple[str, str]] = TEMPLATES, text_col: str = "text") -> DataFrame:
    """Append n_words, n_base, first_word, last_word, base_labels, labels and score.

    n_base counts the places of the short phrases, first_word and last_word are
    the first and last of them (null if none). labels adds those of accepted
    templates. score is 1 if a template accepts some part of the text, 0.5 if
    only a phrase occurs, else 0. Null and empty texts have no labels.
    """
    automata = [(label, TemplateAutomaton(text)) for label, text in templates]
    phrases = [(b" " + phrase.encode() + b" ", label) for phrase, label in PHRASES.items()]

    def scan(text: str | None) -> tuple:
        words = words_of(text)
        joined = b" " + b" ".join(words) + b" "
        base = [(at, label) for phrase, label in phrases for at in places(joined, phrase)]
        whole = {label for label, automaton in automata
                 if any(automaton.accepts_from(words, at) for at in places(joined, automaton.opening))}
        named = {label for _, label in base}
        starts = [at for at, _ in base]
        return (len(words), len(base), min(starts, default=None), max(starts, default=None), ",".join(sorted(named)),
                ",".join(sorted(named | whole)), 1.0 if whole else 0.5 if named else 0.0)

    def compute(texts: pa.Array) -> list[pa.Array]:
        columns = zip(*[scan(text.as_py()) for text in texts])
        types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
        return [pa.array(list(values), kind) for values, kind in zip(columns, types)]

    return add_columns(docs, FIELDS, compute, text_col)

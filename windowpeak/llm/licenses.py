"""Find licence wording in texts by matching templates with free regions.

A template is the wording of a licence or notice in which ``[[ ... ]]`` marks
words that may be missing and ``{n}`` a place where up to n words of any kind
may stand, such as a holder's name. Each template becomes an automaton over
words; it accepts a run of words whose mandatory wording is exactly right.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame

from windowpeak.llm.common import map_texts, utf8_texts

# Phrases that count as plain mentions of a licence.
PHRASES = {
    "mit": ["under the mit license"],
    "apache-2": ["apache license version 2"],
    "cc-by-nc": ["cc by nc"],
}

# Notices and licence texts by label.
NOTICES = {
    "mit": [
        "[[licensed]] [[released]] [[distributed]] under the [[terms of the]] mit license",
        """permission is hereby granted free of charge to any person obtaining a copy of this software and
        associated documentation files the software to deal in the software without restriction including
        without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies
        of the software and to permit persons to whom the software is furnished to do so subject to the
        following conditions the above copyright notice and this permission notice [[including the next
        paragraph]] shall be included in all copies or substantial portions of the software [[the software is
        provided as is without warranty of any kind express or implied including but not limited to the warranties
        of merchantability fitness for a particular purpose and noninfringement in no event shall the authors or
        copyright holders be liable for any claim damages or other liability whether in an action of contract tort
        or otherwise arising from out of or in connection with the software or the use or other dealings in the
        software]]""",
    ],
    "apache-2": [
        "licensed under the apache license version 2 0 [[the license]]",
        "[[you may]] obtain a copy of the license at [[http]] [[https]] www apache org licenses license 2 0",
    ],
    "gpl": [
        """[[this {4}]] [[is]] licensed under the [[terms of the]] gnu general public license [[v]] [[version]] [[2]]
        [[3]] [[0]] [[or]] [[any]] [[later]] [[version]]""",
        """is free software you can redistribute it and or modify it under the terms of the gnu general public
        license as published by the free software foundation""",
    ],
    "lgpl": [
        """[[this {4}]] [[is]] licensed under the [[terms of the]] gnu lesser general public license [[v]] [[version]]
        [[2]] [[2 1]] [[3]] [[0]] [[or]] [[any]] [[later]] [[version]]""",
        """is free software you can redistribute it and or modify it under the terms of the gnu lesser general public
        license as published by the free software foundation""",
    ],
    "agpl": [
        """[[this {4}]] [[is]] licensed under the [[terms of the]] gnu affero general public license [[v]] [[version]]
        [[3]] [[0]] [[or]] [[any]] [[later]] [[version]]""",
        """is free software you can redistribute it and or modify it under the terms of the gnu affero general public
        license as published by the free software foundation""",
    ],
    "bsd": [
        """redistribution and use in source and binary forms with or without modification are permitted
        provided that the following conditions are met [[[[1]] redistributions of source code must retain the above
        copyright notice this list of conditions and the following disclaimer [[2]] redistributions in binary form
        must reproduce the above copyright notice this list of conditions and the following disclaimer in the
        documentation and or other materials provided with the distribution]]""",
    ],
    "bsd-3": [
        """neither the name of {12} nor the names of its contributors may be used to endorse or promote products
        derived from this software without specific prior written permission""",
    ],
    "zlib": [
        """this software is provided as is without any express or implied warranty in no event will the authors be
        held liable for any damages arising from the use of this software""",
    ],
    "boost": ["distributed under the boost software license version 1 0"],
    "epl-2": ["made available under the terms of the eclipse public license [[v]] [[version]] 2 0"],
    "unlicense": ["this is free and unencumbered software released into the public domain"],
    "isc": [
        """permission to use copy modify and or distribute this software for any purpose with or without fee is
        hereby granted provided that the above copyright notice and this permission notice appear in all copies""",
    ],
    "mpl-2": [
        "[[this]] {4} subject to the terms of the mozilla public license v 2 0",
    ],
    "cc-by-nc": ["[[licensed under]] [[a]] cc by nc [[sa]] [[nd]] [[4 0]] [[3 0]]", "creative commons attribution noncommercial {3} license"],
    "cc-by-sa": ["licensed under [[a]] cc by sa [[4 0]] [[3 0]]", "creative commons attribution sharealike {2} [[international]] license"],
    "cc-by": ["licensed under [[a]] cc by 4 0", "creative commons attribution {2} international license"],
}

# ASCII letters in lower case; digits and all bytes beyond ASCII as they are;
# everything else ends a word.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256)
)


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_WORD_BYTES).split()


ANY = b""


@dataclass
class Template:
    """One template as an automaton. State i is about to read symbol i;
    ``ready[i]`` holds the states that read a word next, or the end."""

    label: str
    markup: str
    symbols: list[bytes] = field(init=False)
    ready: list[frozenset[int]] = field(init=False)
    anchor: bytes = field(init=False)

    def __post_init__(self) -> None:
        self.symbols, skips, opened, mandatory = [], {}, [], []
        for part in re.findall(r"\[\[|\]\]|\{\d+\}|[^\s\[\]{}]+", self.markup):
            if part == "[[":
                opened.append(len(self.symbols))
            elif part == "]]":
                skips.setdefault(opened.pop(), []).append(len(self.symbols))
            elif part[0] == "{":
                end = len(self.symbols) + int(part[1:-1])
                for at in range(len(self.symbols), end):
                    skips.setdefault(at, []).append(end)
                self.symbols += [ANY] * int(part[1:-1])
            else:
                self.symbols.append(part.encode())
                mandatory += [part.encode()] * (not opened)
        self.ready = [frozenset([len(self.symbols)])]
        for at in reversed(range(len(self.symbols))):
            self.ready.insert(0, frozenset([at]).union(*(self.ready[to - at - 1] for to in skips.get(at, ()))))
        # A text without this word can't match.
        self.anchor = max(mandatory, key=len)

    def firsts(self) -> set[bytes]:
        return {self.symbols[s] for s in self.ready[0]}

    def end(self, words: list[bytes], start: int) -> int:
        """Where the longest accepted run from ``start`` ends; -1 if none."""
        states, found, last = self.ready[0], -1, len(self.symbols)
        for at in range(start, len(words)):
            word = words[at]
            states = frozenset().union(*(self.ready[s + 1] for s in states if s < last and self.symbols[s] in (word, ANY)))
            if last in states:
                found = at + 1
            if not states:
                break
        return found


def compile_templates(by_label: dict[str, list[str]]) -> list[Template]:
    """Templates must start with a word or an optional word, as a free region
    in front would match anywhere."""
    return [Template(label, markup) for label, found in by_label.items() for markup in found]


class Scanner:
    def __init__(self, templates: list[Template]) -> None:
        self._templates = [(t, t.firsts() - {ANY}) for t in templates]

    def places(self, words: list[bytes]) -> list[tuple[str, int, int]]:
        """(label, first word, end) of every place where a template matches."""
        there, found = set(words), []
        for template, firsts in self._templates:
            if template.anchor in there and firsts & there:
                for at, word in enumerate(words):
                    if word in firsts and (end := template.end(words, at)) > 0:
                        found.append((template.label, at, end))
        return found


def covered(places: list[tuple[str, int, int]]) -> int:
    """How many words lie in at least one place."""
    total = reached = 0
    for _, start, end in sorted(places, key=lambda p: p[1:]):
        total += max(0, end - max(start, reached))
        reached = max(reached, end)
    return total


def scan_licenses(
    docs: DataFrame, columns: list[str], phrases: dict[str, list[str]] | None = None, notices: dict[str, list[str]] | None = None
) -> DataFrame:
    """``columns`` of every document and what its whole text says on licences:

    ``n_words``; ``n_base``, ``first_word``, ``last_word`` and ``base_labels``
    for the plain phrases (number of places, their smallest and largest first
    word, labels); ``labels`` of phrases and notices; ``score``, the share of
    the words that belong to licence wording. Labels are distinct, sorted and
    comma-joined. A null text is an empty one: no words, no labels, score 0.
    """
    base, more = compile_templates(phrases or PHRASES), compile_templates(notices or NOTICES)

    def row(text: bytes) -> dict:
        words = words_of(text)
        plain, found = of_base.places(words), of_more.places(words)
        starts = [p[1] for p in plain]
        return {
            "n_words": len(words),
            "n_base": len(plain),
            "first_word": min(starts, default=None),
            "last_word": max(starts, default=None),
            "base_labels": ",".join(sorted({p[0] for p in plain})),
            "labels": ",".join(sorted({p[0] for p in plain + found})),
            "score": covered(plain + found) / len(words) if words else 0.0,
        }

    of_base, of_more = Scanner(base), Scanner(more)
    added = pa.schema([(n, pa.int64()) for n in ("n_words", "n_base", "first_word", "last_word")] + [("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64())])

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            new = pa.RecordBatch.from_pylist([row(t) for t in utf8_texts(batch["__text"])], added)
            yield pa.record_batch([*(batch[c] for c in columns), *new.columns], [*columns, *added.names])

    kinds = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    return map_texts(docs, columns, scanned, kinds)

"""Finds licence statements in texts by phrases and by licence templates.

A template is the wording of a licence with markup: ``[[ ... ]]`` is a region that may be left
out, and ``{{ }}`` stands for any words up to the end of their sentence, such as the holders' names.  Templates are
compiled into automata over words.  A text has the licence where an automaton accepts: all
mandatory wording is there, in order and exact.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperflow.sources.tables import read_table, spread

# Phrases that state a licence, and their labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Wording of licence notices, and their labels.
TEMPLATES = {
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions: The above copyright notice and this permission notice [[(including the next
        paragraph)]] shall be included in all copies or substantial portions of the Software.""",
    "bsd": """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met: [[1.]] Redistributions of source code must retain the above copyright
        notice, this list of conditions and the following disclaimer. [[2.]] Redistributions in binary form must
        reproduce the above copyright notice, this list of conditions and the following disclaimer in the
        documentation and/or other materials provided with the distribution.""",
    "isc": """Permission to use, copy, modify, and[[/or]] distribute this software for any purpose with or without fee
        is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "apache-2": "Licensed under the Apache License, Version 2.0 [[(the \"License\")]]",
    "gpl": """is free software[[;]] you can redistribute it and/or modify it under the terms of the GNU [[Lesser]] [[Affero]]
        General Public License as published by the Free Software Foundation""",
    "cc-by-nc": "licensed under [[a]] [[the]] Creative Commons Attribution NonCommercial {{ }} License",
    "cc-by": "licensed under [[a]] [[the]] Creative Commons Attribution [[4.0]] [[3.0]] [[International]] [[Unported]] License",
    "mpl-2": "subject to the terms of the Mozilla Public License, v. 2.0",
    "proprietary": "Copyright {{ }} All rights reserved",
}

# Where a sentence ends: at a full stop before a capital, if no initial or abbreviation has it, or at an empty line.
_sentence_end = re.compile(r"(?<!\b[^\W\d_])(?<!\b(?:[Cc]o|[Jj]r|[Ss]t))(?<!\b(?:[Ii]nc|[Ll]td|[Ll]lc))(?<!\b[Cc]orp)[.!?]['\")\]]*\s+(?=['\"(\[]*[A-Z\d])|\n\s*\n")

# A-Z in lower case; bytes that no word holds become spaces.
_plain = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def word_bytes(text: str | None) -> list[bytes]:
    """Words of a text: runs of ASCII letters and digits and of any other character beyond ASCII."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_plain).split()


def sentence_starts(text: str) -> set[int]:
    """Numbers of the words that begin a sentence."""
    starts, words, at = set(), 0, 0
    for end in _sentence_end.finditer(text):
        words += len(word_bytes(text[at:end.end()]))
        at = end.end()
        starts.add(words)
    return starts


class TemplateAutomaton:
    """Accepts word sequences whose mandatory wording is that of a template.

    State k waits for element k; None is a free region, which takes any word of its sentence.  ``skips`` says
    where an optional region may be left out, or a free one may end.
    """

    def __init__(self, template: str):
        self.words: list[bytes | None] = []
        self.skips: dict[int, list[int]] = {}
        opened: list[int] = []
        for part in re.findall(r"\[\[|\]\]|\{\{ \}\}|(?:(?!\[\[|\]\]|\{\{).)+", template, re.S):
            if part == "[[":
                opened.append(len(self.words))
            elif part == "]]":
                self.skips.setdefault(opened.pop(), []).append(len(self.words))
            elif part.startswith("{{"):
                self.skips.setdefault(len(self.words), []).append(len(self.words) + 1)
                self.words.append(None)
            else:
                self.words += word_bytes(part)
        fixed = min(self.skips, default=len(self.words))
        self.start = b" " + b" ".join(self.words[:fixed]) + b" "

    def _reach(self, states: set[int]) -> set[int]:
        waiting, seen = list(states), set(states)
        while waiting:
            for k in self.skips.get(waiting.pop(), ()):
                if k not in seen:
                    seen.add(k)
                    waiting.append(k)
        return seen

    def end(self, words: list[bytes], start: int, sentences: set[int], tried: dict[int, int]) -> int | None:
        """Where the longest accepted sequence from ``start`` ends, or None.

        ``tried`` holds how far each free region was followed from earlier starts; a region is not followed
        again over words that it has covered, as that leads to the same end.
        """
        states, end, followed = self._reach({0}), None, {}
        for k in range(start, len(words) + 1):
            states = {s for s in states if tried.get(s, -1) < k}
            if len(self.words) in states:
                end = k
            if k == len(words) or not states:
                break
            free = {s for s in states if s < len(self.words) and self.words[s] is None and k not in sentences}
            followed.update(dict.fromkeys(free, k))
            states = self._reach(free | {s + 1 for s in states if s < len(self.words) and self.words[s] == words[k]})
        tried.update(followed)
        return end


def places(joined: bytes, phrase: bytes) -> Iterator[int]:
    """Word numbers at which ``phrase`` stands; both have a space before, between and after words."""
    word, last, at = 0, 0, joined.find(phrase)
    while at >= 0:
        word += joined.count(b" ", last, at)
        yield word
        last, at = at, joined.find(phrase, at + 1)


class LicenseScanner:
    """Finds phrases and templates in whole texts."""

    def __init__(self, phrases: dict[str, str], templates: dict[str, str]):
        self.phrases = [(b" " + b" ".join(word_bytes(p)) + b" ", label) for p, label in phrases.items()]
        self.automata = [(TemplateAutomaton(t), label) for label, t in templates.items()]

    def find(self, text: str | None) -> tuple[int, list[tuple[str, str, int, int]]]:
        """Number of words, and (how found, label, first word, end) of each licence statement."""
        words = word_bytes(text)
        joined = b" " + b" ".join(words) + b" "
        found = [("phrase", label, k, k + phrase.count(b" ") - 1) for phrase, label in self.phrases for k in places(joined, phrase)]
        sentences = None
        for automaton, label in self.automata:
            tried: dict[int, int] = {}
            for k in places(joined, automaton.start):
                if sentences is None:
                    sentences = sentence_starts(text or "")
                end = automaton.end(words, k, sentences, tried)
                if end is not None:
                    found.append(("template", label, k, end))
        return len(words), found


def scan(docs: DataFrame, phrases: dict[str, str] = PHRASES, templates: dict[str, str] = TEMPLATES,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_words, found) of every row; ``found`` lists each statement with its label and words.

    Null and empty texts have no words.  Rows repeat and ids may be null as in ``docs``.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scanner = LicenseScanner(phrases, templates)
        for frame in frames:
            results = [scanner.find(t) for t in frame["text"]]
            yield pd.DataFrame({
                "id": frame["id"].astype("Int64"), "n_words": [n for n, _ in results],
                "found": [[dict(zip(("how", "label", "start", "end"), x, strict=True)) for x in found] for _, found in results]})

    rows = spread(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")))
    return rows.mapInPandas(run, "id long, n_words long, found array<struct<how: string, label: string, start: long, end: long>>")


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licence labels of every document.

    ``score`` is 1 where a whole template matches, 0.5 where only phrases do, and else 0.
    """
    def labels(found):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda x: x["label"]))), ",")

    found = scan(read_table(spark, folder, "documents", ["doc_id", "text"])).withColumn(
        "phrases", F.filter("found", lambda x: x["how"] == "phrase"))
    starts = F.transform("phrases", lambda x: x["start"])
    score = F.when(F.exists("found", lambda x: x["how"] == "template"), 1.0).when(F.size("found") > 0, 0.5).otherwise(0.0)
    return found.select(
        F.col("id").alias("doc_id"), "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(F.col("phrases")).alias("base_labels"), labels(F.col("found")).alias("labels"), score.alias("score"))

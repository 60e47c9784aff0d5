"""Finding licence notices in texts with a positional index of the notices' rare words.

The words of a few notice templates are indexed by their position.  In a text, each template's rarest words (by inverse
document frequency over the whole corpus) are looked up; a word found at place p that stands at place t of a template
votes for the template starting at p - t.  Where the votes agree, the template's key phrase is verified word by word.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcraft.llm.words import ALPHANUMERIC, word_blocks
from tripcraft.sources.tables import read_table

#: Phrases that name a licence wherever they stand.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Wording of well-known notices, with the phrase that each must hold: (label, key phrase, notice).
NOTICES = [
    ("mit", "permission is hereby granted free of charge",
     "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("apache", "you may not use this file except in compliance with the license",
     "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("gpl", "redistribute it and or modify it under the terms of the gnu",
     "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("bsd", "redistribution and use in source and binary forms",
     "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("mpl", "subject to the terms of the mozilla public license",
     "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file"),
    ("isc", "distribute this software for any purpose with or without fee is hereby granted",
     "distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
]


def _creative_commons_names() -> dict[str, str]:
    names = {"cc0": "cc0", "creative commons zero": "cc0"}
    for elements in ("", " nc", " sa", " nd", " nc sa", " nc nd"):
        label = "cc-by" + elements.replace(" ", "-")
        for nc, sa, nd in (("noncommercial", "sharealike", "noderivatives"), ("non commercial", "share alike", "no derivatives"), ("noncommercial", "sharealike", "noderivs")):
            names["creative commons attribution" + elements.replace("nc", nc).replace("sa", sa).replace("nd", nd)] = label
        # "cc by" alone may also speak of a letter's copy, so it needs a version or a word on licences beside it
        short = [f"{before} cc by{elements}" for before in ("under", "license", "licence")]
        short += [f"cc by{elements}"] if elements else [f"cc by {version}" for version in ("1 0", "2 0", "2 5", "3 0", "4 0")]
        names |= dict.fromkeys(short, label)
    return names


#: Identifiers of licences in the short notices of source files, and their labels here.
SPDX = {
    "mit": "mit", "apache 2 0": "apache", "gpl 2 0": "gpl", "gpl 3 0": "gpl", "lgpl 2 1": "lgpl", "lgpl 3 0": "lgpl", "agpl 3 0": "agpl",
    "bsd 2 clause": "bsd", "bsd 3 clause": "bsd", "mpl 2 0": "mpl", "isc": "isc", "epl 1 0": "epl", "epl 2 0": "epl", "unlicense": "unlicense",
    "cc0 1 0": "cc0",
}

#: Names that suffice as a notice.  Of several that start at the same word the longest counts: CC BY-NC-SA is not CC BY-NC.
NAMES = _creative_commons_names() | {
    "mozilla public license": "mpl", "mpl 2 0": "mpl", "isc license": "isc", "bsd license": "bsd", "bsd 2 clause": "bsd", "bsd 3 clause": "bsd",
    "mit licensed": "mit", "mit licence": "mit", "apache licensed": "apache", "apache licence": "apache",
    "lesser general public license": "lgpl", "library general public license": "lgpl", "affero general public license": "agpl",
    "eclipse public license": "epl", "the unlicense": "unlicense", "free and unencumbered software released into the public domain": "unlicense",
} | {f"spdx license identifier {name}": label for name, label in SPDX.items()}
#: Rarest words of a template that are looked up.
ANCHORS = 6
#: Least share of a template's words that must stand in place.
SHARE = 0.8
_FOUND = "struct<n_words:long,n_base:long,first_word:long,last_word:long,base_labels:string,labels:string,score:double>"


@dataclass
class Template:
    label: str
    words: list[bytes]
    key: list[bytes]
    is_phrase: bool
    is_name: bool = False
    anchors: dict[bytes, list[int]] | None = None


def _words(text: str) -> list[bytes]:
    return [w for block in word_blocks(text, ALPHANUMERIC) for w in block]


def templates() -> list[Template]:
    phrases = [Template(label, _words(p), _words(p), True) for p, label in PHRASES.items()]
    names = [Template(label, _words(n), _words(n), False, True) for n, label in NAMES.items()]
    return phrases + names + [Template(label, _words(text), _words(key), False) for label, key, text in NOTICES]


def document_frequencies(docs: DataFrame, vocabulary: set[bytes]) -> tuple[dict[bytes, int], int]:
    """In how many rows each word of a small vocabulary occurs, and the number of rows, over the whole table."""

    def count(batches):
        seen, rows = Counter(), 0
        for batch in batches:
            rows += len(batch)
            for text in batch["text"]:
                seen.update({w for block in word_blocks(text, ALPHANUMERIC) for w in vocabulary.intersection(block)})
        yield pd.DataFrame({"word": [*seen, None], "n": [*seen.values(), rows]})

    counts = docs.select("text").mapInPandas(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    found = {r["word"] and bytes(r["word"]): r["n"] for r in counts}
    return found, found.pop(None, 0)


class LicenseScanner:
    """Postings of the templates' rarest words."""

    def __init__(self, frequencies: dict[bytes, int], rows: int) -> None:
        self.templates = templates()
        rarity = lambda w: (-math.log((rows + 1) / (frequencies.get(w, 0) + 1)), w)
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        for n, template in enumerate(self.templates):
            rarest = sorted(set(template.words), key=rarity)[: 1 if template.is_phrase or template.is_name else ANCHORS]
            template.anchors = {w: [i for i, x in enumerate(template.words) if x == w] for w in rarest}
            for word, places in template.anchors.items():
                self.postings[word] += [(n, place) for place in places]
        self.overlap = max(len(t.words) for t in self.templates)

    def scan(self, text: str | None) -> dict:
        """Places of the phrases, and the labels of phrases and notices that the text holds."""
        phrases: list[tuple[int, str]] = []
        names: dict[int, tuple[int, str]] = {}  # by first word: length and label
        labels: dict[str, float] = {}
        before, carried = 0, []  # words before those at hand, and the last of the block before
        for block in word_blocks(text, ALPHANUMERIC):
            words = carried + block
            votes: Counter[tuple[int, int]] = Counter()
            if not self.postings.keys().isdisjoint(words):
                for place, word in enumerate(words):
                    for n, offset in self.postings.get(word, ()):
                        votes[n, place - offset] += 1
            for (n, start), agreed in votes.items():
                template = self.templates[n]
                if template.is_phrase or template.is_name:
                    if start >= 0 and words[start : start + len(template.words)] == template.words:
                        if template.is_phrase:
                            phrases.append((before + start, template.label))
                        else:
                            names[before + start] = max(names.get(before + start, (0, "")), (len(template.words), template.label))
                elif agreed * 2 >= len(template.anchors):
                    near = words[max(0, start) : max(0, start + len(template.words))]
                    share = sum(a == b for a, b in zip(words[max(0, start) :], template.words[max(0, -start) :])) / len(template.words)
                    keyed = any(near[i : i + len(template.key)] == template.key for i in range(len(near)))
                    if keyed and share >= SHARE:
                        labels[template.label] = max(share, labels.get(template.label, 0.0))
            carried = words[-self.overlap :]
            before += len(words) - len(carried)
        phrases = sorted(set(phrases))
        base = {label for _, label in phrases}
        labels |= dict.fromkeys(base.union(label for _, label in names.values()), 1.0)
        return {
            "n_words": before + len(carried), "n_base": len(phrases),
            "first_word": phrases[0][0] if phrases else None, "last_word": phrases[-1][0] if phrases else None,
            "base_labels": ",".join(sorted(base)), "labels": ",".join(sorted(labels)), "score": max(labels.values(), default=0.0),
        }


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row per input row: doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score.

    ``n_base`` counts all places of the known phrases; ``first_word`` and ``last_word`` are the word numbers (from 0) at
    which the first and the last of them start, null if there is none.  ``labels`` adds the names and notices found.  ``score``
    is 1 for a phrase or name, else the greatest share of a notice's words found in place, 0 for none.  Null texts count as empty.
    Repeated rows and null ids are kept; an empty table gives an empty result.
    """
    frequencies, rows = document_frequencies(docs, {w for t in templates() for w in t.words})
    shipped = docs.sparkSession.sparkContext.broadcast(LicenseScanner(frequencies, rows))  # a few hundred words

    @F.pandas_udf(_FOUND)
    def scan(texts: pd.Series) -> pd.DataFrame:
        found = pd.DataFrame([shipped.value.scan(t) for t in texts], columns=["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])
        return found.astype({"first_word": "Int64", "last_word": "Int64"})

    return docs.select("doc_id", scan("text").alias("found")).select("doc_id", "found.*")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return scan_licenses(read_table(spark, root, "documents"))

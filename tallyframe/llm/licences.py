"""Finding licence notices in texts by their sentences.

Every sentence is normalised and looked up among known licence sentences.  What remains of a
text is a short sequence of sentence names, and licences are recognised from sequences: the
same sentence can open several licences, and the ones after it decide.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallyframe.llm.texts import map_texts, text_bytes
from tallyframe.sources.tables import read_table

# SPDX identifiers, each with the names that notices use for the licence.
NAMES = {
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache-2.0"),
    "MIT": ("MIT License", "MIT"),
    "BSD-2-Clause": ("BSD 2-Clause License", "Simplified BSD License", "BSD-2-Clause"),
    "BSD-3-Clause": ("BSD 3-Clause License", "New BSD License", "Modified BSD License", "BSD-3-Clause"),
    "ISC": ("ISC License", "ISC"),
    "GPL-2.0": ("GNU General Public License, version 2", "GNU GPL v2", "GPLv2", "GPL-2.0", "GPL-2.0-only"),
    "GPL-3.0": ("GNU General Public License, version 3", "GNU GPL v3", "GPLv3", "GPL-3.0", "GPL-3.0-only"),
    "LGPL-2.1": ("GNU Lesser General Public License, version 2.1", "GNU LGPL v2.1", "LGPL-2.1", "LGPL-2.1-only"),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3", "GNU LGPL v3", "LGPL-3.0", "LGPL-3.0-only"),
    "AGPL-3.0": ("GNU Affero General Public License, version 3", "GNU AGPL v3", "AGPL-3.0", "AGPL-3.0-only"),
    "MPL-2.0": ("Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL 2.0", "MPL-2.0"),
    "EPL-2.0": ("Eclipse Public License 2.0", "Eclipse Public License, version 2.0", "EPL-2.0"),
    "Unlicense": ("Unlicense",),
    "CC0-1.0": ("CC0 1.0 Universal", "CC0 1.0", "CC0", "CC0-1.0"),
    "CC-BY-4.0": ("Creative Commons Attribution 4.0 International License", "CC BY 4.0", "CC-BY-4.0"),
    "CC-BY-SA-4.0": ("Creative Commons Attribution-ShareAlike 4.0 International License", "CC BY-SA 4.0", "CC-BY-SA-4.0"),
    "CC-BY-NC-4.0": ("Creative Commons Attribution-NonCommercial 4.0 International License", "CC BY-NC 4.0", "CC-BY-NC-4.0"),
    "CC-BY-ND-4.0": ("Creative Commons Attribution-NoDerivatives 4.0 International License", "CC BY-ND 4.0", "CC-BY-ND-4.0"),
    "CC-BY-NC-SA-4.0": ("Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License", "CC BY-NC-SA 4.0", "CC-BY-NC-SA-4.0"),
}
# The licences of the GNU family: the word that tells them apart, and the version.
GNU = {"GPL-2.0": ("", "2"), "GPL-3.0": ("", "3"), "LGPL-2.1": ("Lesser ", "2.1"), "LGPL-3.0": ("Lesser ", "3"), "AGPL-3.0": ("Affero ", "3")}
NAMES |= {f"{licence}-or-later": tuple(f"{name} or later" for name in NAMES[licence]) for licence in GNU}
# What a notice says is licensed, how, and the licence's name.
SUBJECTS = ("", "this work is ", "this software is ", "this file is ", "this program is ", "this project is ", "this code is ", "the source code is ")
ACTS = ("licensed under ", "released under ", "distributed under ", "available under ", "published under ")
TERMS = ("", "the ", "a ", "the terms of the ", "the terms of ")
# Where a sentence below says HOLDER, a text may have any name of up to LONGEST_NAME bytes.
HOLDER, LONGEST_NAME = "the copyright holder", 1_000
# Notices at the head of files under a licence of the GNU family, by what they add to its name.
GNU_TERMS = "{} is free software; you can redistribute it and/or modify it under the terms of the GNU {}General Public License"
GNU_NOTICES = (
    (GNU_TERMS + " as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version", "-or-later"),
    (GNU_TERMS + " as published by the Free Software Foundation; version {} of the License", ""),
    (GNU_TERMS + " version {} as published by the Free Software Foundation", ""),
)
# How the full texts of licences begin.
OPENINGS = {
    "Apache-2.0": "Apache License Version 2.0, January 2004",
    "GPL-2.0": "GNU General Public License Version 2, June 1991",
    "GPL-3.0": "GNU General Public License Version 3, 29 June 2007",
    "LGPL-2.1": "GNU Lesser General Public License Version 2.1, February 1999",
    "LGPL-3.0": "GNU Lesser General Public License Version 3, 29 June 2007",
    "AGPL-3.0": "GNU Affero General Public License Version 3, 19 November 2007",
    "MPL-2.0": "Mozilla Public License Version 2.0",
}
IDENTIFIER = "SPDX-License-Identifier"
# Sentences of whole licence texts, by the names that LICENCE_SEQUENCES uses.
SENTENCES = {
    "permission": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions',
    "keep notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    "isc permission": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "redistribution": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "source form": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
    "binary form": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution",
    "advertising": "All advertising materials mentioning features or use of this software must display the following acknowledgement",
    "no endorsement": f"Neither the name of {HOLDER} nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "no use of name": f"The name of {HOLDER} may not be used to endorse or promote products derived from this software without specific prior written permission",
    "apache notice": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License',
    "mpl notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "public domain": "This is free and unencumbered software released into the public domain",
}
# Tried in this order at each place of a text's sequence.  A notice's own name is its licence.
LICENCE_SEQUENCES = (
    (("redistribution", "source form", "binary form", "advertising", "no endorsement"), "BSD-4-Clause"),
    (("redistribution", "source form", "binary form", "advertising", "no use of name"), "BSD-4-Clause"),
    (("redistribution", "source form", "binary form", "no endorsement"), "BSD-3-Clause"),
    (("redistribution", "source form", "binary form", "no use of name"), "BSD-3-Clause"),
    (("redistribution", "source form", "binary form"), "BSD-2-Clause"),
    (("permission", "keep notice"), "MIT"),
    (("isc permission",), "ISC"),
    (("apache notice",), "Apache-2.0"),
    (("mpl notice",), "MPL-2.0"),
    (("public domain",), "Unlicense"),
    *(((name,), name) for name in NAMES),
)
# Where a sentence may end: at punctuation before white space, or at a line's end.
FRAGMENT_END = re.compile(rb"[.:;!?][\"')\]]*\s+|\n")
# Everything but ASCII letters and digits separates words; capitals count as small letters.
PLAIN = bytes(c if chr(c).isascii() and chr(c).isalnum() else 32 for c in bytes(range(256)).lower())


def normalised(sentence: str | bytes) -> bytes:
    """The sentence's ASCII letters and digits, as words with single spaces."""
    plain = sentence.encode() if isinstance(sentence, str) else sentence
    return b" ".join(plain.translate(PLAIN).split())


def known_sentences() -> dict[bytes, str]:
    """Names of the licence sentences and notices, by normalised sentence."""
    known = {normalised(text): name for name, text in SENTENCES.items()}
    for licence, names in NAMES.items():
        for name in names:
            known |= {normalised(subject + act + terms + name): licence for subject in SUBJECTS for act in ACTS for terms in TERMS}
    for licence, (kind, version) in GNU.items():
        for notice, added in GNU_NOTICES:
            known |= {normalised(notice.format(subject, kind, version)): licence + added for subject in ("This program", "This library", "This file")}
    return known | {normalised(opening): licence for licence, opening in OPENINGS.items()}


KNOWN = known_sentences()
# Licences by the words of their identifiers, which may stand in expressions such as "(MIT OR ISC)".
IDENTIFIERS = {tuple(normalised(name).split()): licence for licence, names in NAMES.items() for name in (licence, *names)}
MOST_IDENTIFIER_WORDS = max(map(len, IDENTIFIERS))
# Every beginning of a known sentence, in whole words.
BEGINNINGS = {b" ".join(words[:i]) for words in map(bytes.split, KNOWN) for i in range(1, len(words) + 1)}
# What stands before a holder's name, and the three words after it.
AROUND_HOLDER = [
    (before + b" ", b" " + b" ".join(after.split()[:3]) + b" ")
    for before, _, after in (sentence.partition(b" " + normalised(HOLDER) + b" ") for sentence in KNOWN) if after
]


def with_known_holder(run: bytes) -> bytes:
    """``run`` with HOLDER in place of the name where a sentence has one.  While the name may still
    go on, the words before it."""
    for before, after in AROUND_HOLDER:
        if run.startswith(before):
            name, found, rest = (run[len(before) :] + b" ").partition(after)
            if len(name) <= LONGEST_NAME:
                return (before + normalised(HOLDER) + after + rest).strip() if found else before.strip()
    return run


def identified(expression: bytes) -> list[str]:
    """The licences that an expression of identifiers names, in order."""
    words, found, place = expression.split(), [], 0
    while place < len(words):
        sizes = range(min(MOST_IDENTIFIER_WORDS, len(words) - place), 0, -1)
        size = next((n for n in sizes if tuple(words[place : place + n]) in IDENTIFIERS), 0)
        if size:
            found.append(IDENTIFIERS[tuple(words[place : place + size])])
        place += size or 1
    return found


def sentence_names(text: bytes) -> list[str]:
    """Names of the known sentences of a text in order.

    A known sentence may hold punctuation or run over several lines, so fragments are joined for
    as long as they begin one; the longest sentence found counts.
    """
    found, place = [], 0
    fragments = [normalised(f) for f in FRAGMENT_END.split(text)]
    label = normalised(IDENTIFIER)
    while place < len(fragments):
        if fragments[place].startswith(label):
            expression = fragments[place].removeprefix(label) or b"".join(fragments[place + 1 : place + 2])
            found += identified(expression)
            place += 1 if fragments[place] != label else 2
            continue
        run, name, end = fragments[place], None, place + 1
        after = end
        while (known := with_known_holder(run)) in BEGINNINGS:
            if known in KNOWN:
                name, end = KNOWN[known], after
            if after == len(fragments):
                break
            run, after = (run + b" " + fragments[after]).strip(), after + 1
        if name:
            found.append(name)
        place = end
    return found


def licences_of(names: list[str]) -> list[str]:
    """The licences that a sequence of sentence names states, each once, in order."""
    found, place = {}, 0
    while place < len(names):
        for sequence, licence in LICENCE_SEQUENCES:
            if tuple(names[place : place + len(sequence)]) == sequence:
                found[licence] = None
                place += len(sequence)
                break
        else:
            place += 1
    return list(found)


def find_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, the SPDX names of its ``licences`` in order, and how many
    ``licence_sentences`` the whole text has.

    A text without any, a null or empty one included, has an empty list.  Repeated rows are
    scanned each; other columns are not read.
    """

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = [sentence_names(text) for text in text_bytes(batch.column(1))]
            licences = pa.array([licences_of(n) for n in names], pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([batch.column(0), licences, pa.array(map(len, names), pa.int64())], columns)

    columns = [id_col, "licences", "licence_sentences"]
    kind = docs.schema[id_col].dataType.simpleString()
    return map_texts(docs.select(id_col, text_col), scan, f"`{id_col}` {kind}, licences array<string>, licence_sentences bigint")


def documents_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that every document states."""
    return find_licences(read_table(spark, tables_dir, "documents"))

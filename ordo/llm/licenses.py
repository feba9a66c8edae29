"""License notices in texts, recognised by how well a license's wording compresses them."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher

import pandas as pd
import zstandard
from pyspark.sql import DataFrame

_GNU = "is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation, either version {} of the License"
_KINDS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
#: License and wording of its usual notices, file headers and own text; more can be passed to the operator.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1"),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC0-1.0", "Released under CC0 1.0"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("ISC", "Licensed under the ISC License"),
    ("ISC", "SPDX-License-Identifier: ISC"),
    ("GPL-2.0", "This program " + _GNU.format("General Public License", "2")),
    ("GPL-3.0", "This program " + _GNU.format("General Public License", "3")),
    ("LGPL-2.1", "This library " + _GNU.format("Lesser General Public License", "2.1")),
    ("LGPL-3.0", "This library " + _GNU.format("Lesser General Public License", "3")),
    ("AGPL-3.0", "This program " + _GNU.format("Affero General Public License", "3")),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    *((f"{kind}GPL-{v}.0", f"Licensed under the {kind}GPLv{v}") for kind, v in (("", 2), ("", 3), ("L", 3), ("A", 3))),
    *((f"EPL-{v}", f"Eclipse Public License {sign}{v}") for v in ("1.0", "2.0") for sign in ("", "v")),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("Unlicense", "Released under the Unlicense"),
    *((f"CC-{kind}-{v}", f"Licensed under CC {kind} {v}") for kind in _KINDS for v in ("2.0", "2.5", "3.0", "4.0")),
    *((f"CC-{kind}-{v}", f"This work is licensed under a Creative Commons {name} {v} License") for kind, name in _KINDS.items() for v in ("3.0", "4.0")),
)
CUE = re.compile(r"licen[cs]ed?\b|\bunlicense\b|public domain|\b[al]?gplv[23]\b|copyright|creative commons|\bspdx|\bcc0|permission (?:is hereby granted|to use)|redistribution and use in source", re.I)
WORD = re.compile(r"[^\W_]+(?:[.-][^\W_]+)*")
#: Words of templates that tell no license from another.
PLAIN = frozenset(
    "a above all and any are international permission redistribution version as can conditions copy code distribute either fee following for form free hereby in is it library license licensed met modify of or "
    "person program published purpose redistribute released software source subject terms that the this to under use with without work you".split()
)
#: A notice may lack at most this share of its template's words.
MAX_MISSING = 0.25


def _words(text: str) -> list[tuple[str, int, int]]:
    return [(m.group().lower(), *m.span()) for m in WORD.finditer(text)]


class NoticeScanner:
    """Finds the license notices of one text after the other; holds a compressor for each template."""

    def __init__(self, notices: Sequence[tuple[str, str]]):
        dictionary = lambda t: zstandard.ZstdCompressionDict(t.encode() * 2, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.templates = [(name, t, [w for w, _, _ in _words(t)], zstandard.ZstdCompressor(dict_data=dictionary(t))) for name, t in notices]
        self.telling = {w for _, _, words, _ in self.templates for w in words} - PLAIN
        self.names = {m.group().lower() for _, t in notices for m in WORD.finditer(t) if m.group()[0].isupper()} - PLAIN
        self.plain = zstandard.ZstdCompressor()

    def rank(self, text: str, start: int, end: int) -> list[tuple[float, int]]:
        """Templates by the share of its size that the text around a cue, a template's length to each side, loses with it as dictionary."""
        found = []
        for i, (_, template, _, compressor) in enumerate(self.templates):
            block = text[max(0, start - len(template)) : end + len(template)].encode("utf-8", "surrogatepass")
            found.append((1 - len(compressor.compress(block)) / len(self.plain.compress(block)), i))
        return sorted(found, key=lambda x: (-x[0], x[1]))

    def confirm(self, text: str, start: int, end: int, i: int) -> tuple[int, int, list[str]] | None:
        """The span of the notice around a cue and its wording differences, or None if they change the license.

        Words that tell licenses apart may not be added, nor capitalised ones
        or words with a digit be missing. Words before the notice may be the template's by
        chance, so the comparison starts at the first that lets it succeed.
        """
        _, template, wanted, _ = self.templates[i]
        first = max(0, start - 2 * len(template) - 40)
        near = [(w, a + first, b + first) for w, a, b in _words(text[first : end + 2 * len(template) + 40])]
        match = SequenceMatcher(None, wanted, [w for w, _, _ in near], autojunk=False)
        same = [m for m in match.get_matching_blocks() if m.size]
        for k in range(len(same)):
            for last in range(len(same), k, -1):
                if sum(m.size for m in same[k:last]) < (1 - MAX_MISSING) * len(wanted):
                    break
                if (sure := self._compare(text, near, wanted, same[k:last])) and sure[0] < end and sure[1] > start:
                    return sure
        return None

    def _compare(self, text: str, near: list[tuple[str, int, int]], wanted: list[str], same: list) -> tuple[int, int, list[str]] | None:
        first, last = same[0].b, same[-1].b + same[-1].size
        seen = {j for m in same for j in range(m.b, m.b + m.size)}
        added = [near[j][0] for j in range(first, last) if j not in seen]
        if last < len(near) and text[near[last - 1][2] : near[last][1]].isspace() and near[last][0] in self.telling:
            return None
        held = {j for m in same for j in range(m.a, m.a + m.size)}
        missing = [w for j, w in enumerate(wanted) if j not in held]
        changed = any(w in self.telling for w in added) or any(any(map(str.isdigit, w)) or w in self.names for w in missing)
        if changed or len(added) > MAX_MISSING * len(wanted):
            return None
        return near[first][1], near[last - 1][2], [f"-{w}" for w in missing] + [f"+{w}" for w in added]

    def scan(self, text: str) -> list[dict]:
        found: list[dict] = []
        for cue in CUE.finditer(text):
            if found and cue.start() < found[-1]["end"]:
                continue
            for reduction, i in self.rank(text, *cue.span()):
                if reduction <= 0:
                    break
                if sure := self.confirm(text, *cue.span(), i):
                    found.append({"license": self.templates[i][0], "start": sure[0], "end": sure[1], "reduction": reduction, "changes": sure[2]})
                    break
        return found


def find_licenses(docs: DataFrame, notices: Sequence[tuple[str, str]] = NOTICES) -> DataFrame:
    """One row per license notice: ``doc_id, license, start, end, reduction, changes``.

    Blocks around each cue word (license, copyright, ...) are compressed with each template as dictionary. From the template
    that saves most to the one that saves least, the first whose exact
    wording agrees but for harmless words names the license. ``start`` and
    ``end`` count code points, ``changes`` lists missing (-) and added (+)
    words.

    Null and empty texts, and texts without notice, return no row; repeated
    rows return theirs each. Only ``doc_id`` and ``text`` are read.
    """
    notices = tuple(notices)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scanner = NoticeScanner(notices)
        for b in batches:
            rows = [{"doc_id": i, **x} for i, t in zip(b["doc_id"], b["text"]) if t for x in scanner.scan(t)]
            yield pd.DataFrame(rows, columns=["doc_id", "license", "start", "end", "reduction", "changes"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(run, f"doc_id {key}, license string, start int, end int, reduction double, changes array<string>")

"""Find license notices by patience alignment with their templates.

A template's most telling words mark where a notice may stand.  The text around each such place is
aligned with the template: words that occur once in both are anchors, the longest increasing run of
anchors is kept, and the gaps between them are aligned in the same way.  The share of the template
that is aligned is the coverage.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Usual notices of each license.
TEMPLATES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0"],
    "BSD-3-Clause": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Released under the BSD 3-Clause License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published "
        "by the Free Software Foundation, either version 3 of the License, or (at your option) any later version"],
    "MIT": [
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, "
        "to deal in the Software without restriction"],
}
COVERAGE = 0.8
#: Words of a template that mark a place, at least, and words that mark none because they are in any text.
MARKERS = 3
COMMON = frozenset("a an and any are as by can copy for free in is it later license licensed of or person released the this to under use version with without work you".split())
_WORD = re.compile(r"[^\W_]+")


def longest_increasing(values: Sequence[int]) -> list[int]:
    """Places of a longest strictly increasing subsequence."""
    tops: list[int] = []
    piles: list[int] = []
    before = [-1] * len(values)
    for i, v in enumerate(values):
        at = bisect_left(tops, v)
        before[i] = piles[at - 1] if at else -1
        if at == len(tops):
            tops.append(v)
            piles.append(i)
        else:
            tops[at], piles[at] = v, i
    out, i = [], piles[-1] if piles else -1
    while i >= 0:
        out.append(i)
        i = before[i]
    return out[::-1]


def aligned(text: Sequence[str], template: Sequence[str]) -> list[tuple[int, int]]:
    """Pairs of places of equal words, increasing in both."""
    out, gaps = [], [(0, len(text), 0, len(template))]
    while gaps:
        a, b, c, d = gaps.pop()
        while a < b and c < d and text[a] == template[c]:
            out.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            out.append((b, d))
        here, there = Counter(text[a:b]), Counter(template[c:d])
        place = {w: i for i, w in enumerate(template[c:d], c) if there[w] == 1}
        shared = [(i, place[w]) for i, w in enumerate(text[a:b], a) if here[w] == 1 and w in place]
        anchors = [shared[i] for i in longest_increasing([t for _, t in shared])]
        if anchors:
            out += anchors
            edges = [(a - 1, c - 1), *anchors, (b, d)]
            gaps += [(p + 1, r, q + 1, s) for (p, q), (r, s) in zip(edges, edges[1:]) if r - p > 1 and s - q > 1]
    return sorted(out)


class Notices:
    """Templates prepared for scanning."""

    def __init__(self, templates: Mapping[str, Sequence[str]], coverage: float):
        self.coverage = coverage
        self.words = [(name, [w.lower() for w in _WORD.findall(t)]) for name, texts in templates.items() for t in texts]
        uses = Counter(w for _, ws in self.words for w in set(ws))
        self.markers: dict[str, list[tuple[int, int]]] = {}
        for k, (_, ws) in enumerate(self.words):
            telling = sorted({w for w in ws if w not in COMMON and not w.isdigit()} or set(ws), key=lambda w: (uses[w], -len(w), w))
            missing, places = int((1 - coverage) * len(ws) + 1e-9), 0
            for rank, w in enumerate(telling):
                if rank >= MARKERS and places > missing:  # a notice that is covered enough holds one of these places
                    break
                at = [(k, i) for i, x in enumerate(ws) if x == w]
                self.markers.setdefault(w, []).extend(at)
                places += len(at)
        # cheap first look for any marker as a whole word
        self.look = re.compile(r"(?i)(?<![^\W_])(?:" + "|".join(map(re.escape, sorted(self.markers))) + r")(?![^\W_])")

    def find(self, text: str) -> Iterator[tuple[str, float, int, int]]:
        """License, coverage, and first and last character of each notice; of overlapping ones the best covered."""
        if not self.look.search(text):
            return
        words = [m.span() for m in _WORD.finditer(text)]
        seen, found = set(), []
        for at, (start, end) in enumerate(words):
            for k, i in self.markers.get(text[start:end].lower(), ()):
                name, ws = self.words[k]
                slack = len(ws) // 4 + 1
                spans = words[max(0, at - i - slack):at + len(ws) - i + slack]
                key = (k, spans[0][0], spans[-1][1])
                if key in seen:
                    continue
                seen.add(key)
                pairs = aligned([text[a:b].lower() for a, b in spans], ws)
                if len(pairs) >= self.coverage * len(ws):
                    found.append((len(pairs) / len(ws), len(pairs), spans[pairs[0][0]][0], spans[pairs[-1][0]][1], name))
        taken: list[tuple[int, int]] = []  # in order, without overlaps
        for share, _, a, b, name in sorted(found, key=lambda x: (-x[0] * x[1], x[2], x[4])):
            at = bisect_left(taken, (a, b))
            if (at == 0 or taken[at - 1][1] <= a) and (at == len(taken) or b <= taken[at][0]):
                taken.insert(at, (a, b))
                yield name, share, a, b


def license_notices(docs: DataFrame, templates: Mapping[str, Sequence[str]] = TEMPLATES, coverage: float = COVERAGE,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each notice: doc_id, license, coverage, first_char and last_char.

    Null and empty texts have none.  Repeated rows and repeated notices are each reported.
    """
    notices = Notices(templates, coverage)
    names = ["doc_id", "license", "coverage", "first_char", "last_char"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(i, *n) for i, t in enumerate(batch.column(1).to_pylist()) if t for n in notices.find(t)]
            row, *rest = zip(*rows) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row, pa.int64()))] + [
                pa.array(v, k) for v, k in zip(rest, (pa.string(), pa.float64(), pa.int64(), pa.int64()))], names=names)

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id), F.col(text).cast("string")).mapInArrow(
        scan, f"doc_id {kind}, license string, coverage double, first_char long, last_char long")


def licensed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every license notice in the documents."""
    return license_notices(spark.read.parquet(f"{tables}/documents.parquet"))

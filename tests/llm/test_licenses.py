"""Odd license notices; all texts are made up here."""

from __future__ import annotations

from landfall.llm.licenses import COVERAGE, TEMPLATES, Notices


def test_a_notice_is_found_whatever_stands_between_its_words():
    text = (" " * 5000).join("Licensed under the Apache License, Version 2.0".split())
    assert [(n, share) for n, share, _, _ in Notices(TEMPLATES, COVERAGE).find(text)] == [("Apache-2.0", 1.0)]


def test_every_one_of_many_notices_is_found():
    notice = "Released under the MIT License.\n"
    found = sorted(Notices(TEMPLATES, COVERAGE).find(notice * 30_000), key=lambda n: n[2])
    assert [(n, a) for n, _, a, _ in found] == [("MIT", i * len(notice)) for i in range(30_000)]

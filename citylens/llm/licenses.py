"""License scans by patience alignment.

A license notice is aligned with a text by anchors: words that occur once in
both. Of the anchors, the longest run in the same order is kept, and the gaps
between them are aligned in the same way. The coverage is the share of the
notice's words that found a place.

Licenses often differ in a name or a version only. These telling words have a
star in the notice: each must match, and those that stand side by side in the
notice must do so in the text.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from citylens.llm.text import slices, split_words

GNU = {"GPL": "*GNU *General *Public *License", "LGPL": "*GNU *Lesser *General *Public *License",
       "AGPL": "*GNU *Affero *General *Public *License"}
GNU_VERSIONS = [("GPL", "2.0"), ("GPL", "3.0"), ("LGPL", "2.1"), ("LGPL", "3.0"), ("AGPL", "3.0")]
CREATIVE_COMMONS = {
    "BY": "*Attribution", "BY-SA": "*Attribution-ShareAlike", "BY-NC": "*Attribution-NonCommercial",
    "BY-ND": "*Attribution-NoDerivatives", "BY-NC-SA": "*Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "*Attribution-NonCommercial-NoDerivatives"}

# Notices as they stand in headers and read-me files, and sentences of license texts.
NOTICES = {
    "reserved": "*All *rights *reserved",
    "Apache-2.0": "Licensed under the *Apache *License, *Version *2.0",
    "Apache-2.0-text": "*Apache *License *Version *2.0, January 2004",
    "MIT": "Released under the *MIT *License",
    "MIT-permission": "*Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    "ISC": "Released under the *ISC *License",
    "ISC-permission": "*Permission to use, copy, modify, and/or distribute this software for any purpose with or "
                      "without fee is hereby granted",
    "BSD": "*Redistribution and use in source and binary forms, with or without modification, are permitted",
    "BSD-license": "Released under the *BSD *License",
    "MPL-2.0": "This Source Code Form is subject to the terms of the *Mozilla *Public *License, *v. *2.0",
    "MPL-2.0-text": "*Mozilla *Public *License *Version *2.0",
    "EPL-2.0": "made available under the terms of the *Eclipse *Public *License *2.0",
    "Unlicense": "This is *free *and *unencumbered *software released into the public domain",
    **{f"{k}-{v}": f"This work is licensed under the {GNU[k]}, *version *{v}" for k, v in GNU_VERSIONS},
    **{f"{k}-{v}-short": f"licensed under the {GNU[k]} *v{v}" for k, v in GNU_VERSIONS},
    **{f"{k}-{v}-header": f"you can redistribute it and/or modify it under the terms of the {GNU[k]} as published by "
                          f"the Free Software Foundation, either *version *{v} of the License" for k, v in GNU_VERSIONS},
    **{f"{k}-{v}-text": f"{GNU[k]} *Version *{v}, {day}" for k, v, day in [
        ("GPL", "2.0", "June 1991"), ("GPL", "3.0", "29 June 2007"), ("LGPL", "2.1", "February 1999"),
        ("LGPL", "3.0", "29 June 2007"), ("AGPL", "3.0", "19 November 2007")]},
    **{f"CC-{k}-{v}": f"Licensed under *CC *{k} *{v}" for k in CREATIVE_COMMONS for v in ("3.0", "4.0")},
    **{f"CC-{k}-4.0-name": f"licensed under a *Creative *Commons {name} *4.0 International License"
       for k, name in CREATIVE_COMMONS.items()},
}
PUNCTUATION = ".,;:!?()[]{}\"'*/#<>|-=_"
VERSION = r"^v?([0-9]+)(\.0)?$"  # 2, 2.0, v2 and v2.0 are one version


def plain_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Lower-cased words without outer punctuation: codes, starts, vocabulary."""
    words = split_words(texts)
    trimmed = pc.replace_substring_regex(pc.utf8_trim(words.vocab, PUNCTUATION), VERSION, r"\1").dictionary_encode()
    codes = trimmed.indices.to_numpy(zero_copy_only=False)[words.codes] if len(words.codes) else words.codes
    return codes, words.starts, trimmed.dictionary.to_pylist()


def rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence of pairs, sorted by the first, whose second
    numbers rise."""
    tops, piles, back = [], [], []
    for k, (_, y) in enumerate(pairs):
        i = bisect_left(tops, y)
        tops[i:i + 1] = [y]
        piles[i:i + 1] = [k]
        back.append(piles[i - 1] if i else -1)
    k, found = piles[-1] if piles else -1, []
    while k >= 0:
        found.append(pairs[k])
        k = back[k]
    return found[::-1]


def align(notice: list, text: list) -> list[tuple[int, int]]:
    """Places (in notice, in text) of the words that match, in order.

    A gap before the first or after the last anchor reaches only as far into
    the text as the notice could, with a word in between for each word.
    """
    found, work = [], [(0, len(notice), 0, len(text))]
    while work:
        a, b, c, d = work.pop()
        while a < b and c < d and notice[a] == text[c]:
            found.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and notice[b - 1] == text[d - 1]:
            b, d = b - 1, d - 1
            found.append((b, d))
        ours, theirs = Counter(notice[a:b]), Counter(text[c:d])
        at = {w: k for k, w in enumerate(text[c:d], c) if theirs[w] == 1 and ours[w] == 1}
        anchors = rising([(k, at[notice[k]]) for k in range(a, b) if notice[k] in at])
        if not anchors:
            continue
        found += anchors
        (first, x), (last, y) = anchors[0], anchors[-1]
        work.append((a, first, max(c, x - 2 * (first - a)), x))
        work.append((last + 1, b, y + 1, min(d, y + 1 + 2 * (b - last - 1))))
        work += [(i + 1, j, u + 1, v) for (i, u), (j, v) in zip(anchors, anchors[1:]) if j - i > 1 and v - u > 1]
    return sorted(found)


def scan_licenses(docs: DataFrame, notices: dict[str, str] = NOTICES, coverage: float = 0.8) -> DataFrame:
    """Notices that the documents (doc_id, text) hold, one row for each
    document and notice with at least ``coverage`` and all telling words:
    doc_id, license, coverage, and first_word and last_word, the place in the
    text (from 0).

    Of several places, the one with the best coverage counts. Case, line breaks
    and outer punctuation do not matter. Null and empty texts hold nothing.
    """
    wanted = {}
    for name, notice in notices.items():
        codes, _, vocab = plain_words(pa.array([notice]))
        wanted[name] = [vocab[k] for k in codes], [k for k, w in enumerate(notice.split()) if w[0] == "*"]

    def scan(batches):
        for batch in slices(batches):
            codes, starts, vocab = plain_words(batch.column("text"))
            number = {w: k for k, w in enumerate(vocab)}
            rows, out, having = np.repeat(np.arange(batch.num_rows), np.diff(starts)), [], {}
            for name, (words, telling) in wanted.items():
                if any(words[k] not in number for k in telling):
                    continue
                # Words of the notice that each text has at all: the most that can match.
                there, whole = np.zeros(batch.num_rows), np.ones(batch.num_rows, bool)
                for word, n in Counter(words).items():
                    if word in number:
                        if word not in having:
                            having[word] = np.zeros(batch.num_rows, bool)
                            having[word][rows[codes == number[word]]] = True
                        there += n * having[word]
                for k in telling:
                    whole &= having[words[k]]
                ours = [number.get(w, -1) for w in words]
                for k in np.flatnonzero(whole & (there >= coverage * len(words))):
                    text = codes[starts[k]:starts[k + 1]]
                    place = np.flatnonzero(text != number.get("", -1))  # comment signs are no words of a notice
                    found = best_alignment(ours, text[place], telling, coverage)
                    if found:
                        out.append((int(k), name, len(found) / len(words), place[found[0][1]], place[found[-1][1]]))
            at, name, share, first, last = zip(*out) if out else ([],) * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(at, pa.int64())), pa.array(name, pa.string()),
                 pa.array(share, pa.float64()), pa.array(first, pa.int64()), pa.array(last, pa.int64())],
                ["doc_id", "license", "coverage", "first_word", "last_word"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {kind}, license string, coverage double, first_word long, last_word long")


def best_alignment(notice: list[int], text: np.ndarray, telling: list[int], coverage: float) -> list[tuple[int, int]]:
    """The best alignment of a notice within ``text`` that has ``coverage`` and
    the telling words, or an empty list.

    A notice may have a few words more in the text, but is not spread over it.
    So only the surroundings of some words are aligned: of the rarest telling
    word, or without one of so many words that one of them has to match.
    """
    size, spare = len(notice), 2 + len(notice) // 4
    places = {w: np.flatnonzero(text == w) for w in set(notice)}
    by_count = sorted(telling or range(size), key=lambda k: len(places[notice[k]]))
    sure = by_count[:1] if telling else by_count[:int(size - coverage * size + 1e-9) + 1]
    best: list[tuple[int, int]] = []
    for k, i in sorted((int(k), i) for i in sure for k in places[notice[i]]):
        # Both sides are aligned outwards from the word, so that near words match first.
        before, after = text[max(0, k - i - spare):k][::-1].tolist(), text[k + 1:k + size - i + spare].tolist()
        found = [*((i - 1 - x, k - 1 - y) for x, y in align(notice[:i][::-1], before)[::-1]), (i, k),
                 *((i + 1 + x, k + 1 + y) for x, y in align(notice[i + 1:], after))]
        while found[-1][1] - found[0][1] >= size + spare:
            # A stray word at one end: the end with the wider gap goes.
            found.pop(0 if found[1][1] - found[0][1] > found[-1][1] - found[-2][1] else -1)
        at = dict(found)
        if (len(found) >= coverage * size and all(k in at for k in telling)
                and all(at[k + 1] == at[k] + 1 for k in telling if k + 1 in telling)):
            best = max(best, found, key=lambda x: (len(x), x[0][1] - x[-1][1] if x else 0))
            if len(best) == size == best[-1][1] - best[0][1] + 1:
                break
    return best

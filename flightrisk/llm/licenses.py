"""Licence recognition from known sentences and ordered rules."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Known licence sentences after normalisation (lower case, letters, digits and dots, single spaces).
SENTENCES = {
    "by_nc_4": "licensed under cc by nc 4.0",
    "by_4": "licensed under cc by 4.0",
    "by_sa_4": "licensed under cc by sa 4.0",
    "by_nc_4_full": "this work is licensed under a creative commons attribution noncommercial 4.0 international license",
    "by_4_full": "this work is licensed under a creative commons attribution 4.0 international license",
    "by_sa_4_full": "this work is licensed under a creative commons attribution sharealike 4.0 international license",
    "gpl_3_work": "this work is licensed under the gnu general public license version 3",
    "gpl_3_free": "this program is free software you can redistribute it and or modify it under the terms of the gnu "
    "general public license as published by the free software foundation either version 3 of the license or at your "
    "option any later version",
    "gpl_hope": "this program is distributed in the hope that it will be useful but without any warranty without even "
    "the implied warranty of merchantability or fitness for a particular purpose",
    "apache_2": "licensed under the apache license version 2.0",
    "apache_2_the": "licensed under the apache license version 2.0 the license",
    "apache_use": "you may not use this file except in compliance with the license",
    "mit_released": "released under the mit license",
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and "
    "associated documentation files the software to deal in the software without restriction including without "
    "limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software "
    "and to permit persons to whom the software is furnished to do so subject to the following conditions",
    "mit_notice": "the above copyright notice and this permission notice shall be included in all copies or "
    "substantial portions of the software",
    "bsd_redistribution": "redistribution and use in source and binary forms with or without modification are "
    "permitted provided that the following conditions are met",
    "bsd_endorse": "neither the name of the copyright holder nor the names of its contributors may be used to endorse "
    "or promote products derived from this software without specific prior written permission",
    "spdx_mit": "spdx license identifier mit",
    "spdx_apache_2": "spdx license identifier apache 2.0",
    "spdx_gpl_3": "spdx license identifier gpl 3.0 only",
    "reserved": "all rights reserved",
}

#: Licence, and the sentences that prove it when they appear in this order.
RULES = (
    ("CC-BY-NC-4.0", ("by_nc_4",)), ("CC-BY-NC-4.0", ("by_nc_4_full",)),
    ("CC-BY-4.0", ("by_4",)), ("CC-BY-4.0", ("by_4_full",)),
    ("CC-BY-SA-4.0", ("by_sa_4",)), ("CC-BY-SA-4.0", ("by_sa_4_full",)),
    ("GPL-3.0", ("gpl_3_work",)), ("GPL-3.0", ("gpl_3_free", "gpl_hope")), ("GPL-3.0", ("spdx_gpl_3",)),
    ("Apache-2.0", ("apache_2",)), ("Apache-2.0", ("apache_2_the", "apache_use")), ("Apache-2.0", ("spdx_apache_2",)),
    ("MIT", ("mit_released",)), ("MIT", ("mit_grant", "mit_notice")), ("MIT", ("spdx_mit",)),
    ("BSD-2-Clause", ("bsd_redistribution",)), ("BSD-3-Clause", ("bsd_redistribution", "bsd_endorse")),
    ("Proprietary", ("reserved",)),
)


_WORD = re.compile(r"[^\W_]+(?:\.+[^\W_]+)*")
#: Licences named in notices such as "licensed under the MIT License": the names after normalisation.
NAMES = {
    "MIT": ("the mit license",), "ISC": ("the isc license",), "Zlib": ("the zlib license",), "Unlicense": ("the unlicense",),
    "Apache-2.0": ("the apache license version 2.0", "the apache license 2.0", "the apache 2.0 license"),
    "BSD-2-Clause": ("the bsd 2 clause license", "the 2 clause bsd license", "the simplified bsd license"),
    "BSD-3-Clause": ("the bsd 3 clause license", "the 3 clause bsd license", "the new bsd license"),
    "MPL-1.1": ("the mozilla public license version 1.1",),
    "MPL-2.0": ("the mozilla public license version 2.0", "the mozilla public license 2.0", "the mozilla public license v2.0"),
    "EPL-1.0": ("the eclipse public license version 1.0", "the eclipse public license 1.0", "the eclipse public license v1.0"),
    "EPL-2.0": ("the eclipse public license version 2.0", "the eclipse public license 2.0", "the eclipse public license v2.0"),
    "BSL-1.0": ("the boost software license version 1.0", "the boost software license 1.0"),
    "Artistic-2.0": ("the artistic license 2.0", "the artistic license version 2.0"),
    "CC0-1.0": ("cc0 1.0", "cc0 1.0 universal", "the cc0 1.0 universal license", "the creative commons zero v1.0 universal license"),
}
_OPENINGS = ("licensed under", "released under", "distributed under", *(
    f"this {what} is {how} under" for what in ("work", "project", "software", "program", "library", "file", "code")
    for how in ("licensed", "released", "distributed")))
_ENDINGS = ("", " see the license file for details", " see license for details", " see the license.md file for details", " see license.md for details")
#: GNU licences: name, wording and versions.
_GNU = (
    ("GPL", "gnu general public license", ("1", "2", "3")), ("LGPL", "gnu library general public license", ("2",)),
    ("LGPL", "gnu lesser general public license", ("2.1", "3")), ("AGPL", "gnu affero general public license", ("3",)),
)
_CREATIVE_COMMONS = {
    "BY": "attribution", "BY-SA": "attribution sharealike", "BY-NC": "attribution noncommercial", "BY-ND": "attribution noderivatives",
    "BY-NC-SA": "attribution noncommercial sharealike", "BY-NC-ND": "attribution noncommercial noderivatives",
}
#: Sentences that prove a licence by themselves.
_NOTICES = (
    ("MPL-2.0", "this source code form is subject to the terms of the mozilla public license v 2.0"),
    ("MPL-1.1", "the contents of this file are subject to the mozilla public license version 1.1 the license you may not use this file "
     "except in compliance with the license"),
    ("ISC", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted "
     "provided that the above copyright notice and this permission notice appear in all copies"),
    ("ISC", "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted "
     "provided that the above copyright notice and this permission notice appear in all copies"),
    ("0BSD", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("CC0-1.0", "to the extent possible under law the author has waived all copyright and related or neighboring rights to this work"),
    ("CC0-1.0", "to the extent possible under law the person who associated cc0 with this work has waived all copyright and related "
     "or neighboring rights to this work"),
    ("CC0-1.0", "you should have received a copy of the cc0 public domain dedication along with this software"),
    ("Unlicense", "this is free and unencumbered software released into the public domain"),
    ("EPL-1.0", "this program and the accompanying materials are made available under the terms of the eclipse public license v1.0 "
     "which accompanies this distribution and is available at http www.eclipse.org legal epl v10.html"),
    ("EPL-2.0", "this program and the accompanying materials are made available under the terms of the eclipse public license 2.0 "
     "which is available at https www.eclipse.org legal epl 2.0"),
    ("EPL-2.0", "this program and the accompanying materials are made available under the terms of the eclipse public license v 2.0 "
     "which is available at https www.eclipse.org legal epl 2.0"),
    ("Zlib", "altered source versions must be plainly marked as such and must not be misrepresented as being the original software"),
)


def _single_notices() -> Iterator[tuple[str, str]]:
    """(licence, sentence) for every sentence that proves a licence by itself."""
    yield from _NOTICES
    names = [(licence, name) for licence, known in NAMES.items() for name in known]
    tags = [(licence, licence) for licence in (*NAMES, "0BSD")]
    for family, wording, versions in _GNU:
        for v in versions:
            licence = f"{family}-{v if '.' in v else v + '.0'}"
            tags += [(licence, licence + end) for end in ("", "+", "-only", "-or-later")]
            forms = {f"version {v}", f"v{v}", f"version {licence.split('-')[1]}", f"v{licence.split('-')[1]}"}
            names += [(licence, f"the {wording} {form}{later}") for form in sorted(forms) for later in ("", " or later", " or any later version")]
            for what in ("program", "library", "software", "file"):
                free = f"this {what} is free software you can redistribute it and or modify it under the terms of the {wording}"
                by = "as published by the free software foundation"
                yield licence, f"{free} version {v} {by}"
                for scope in (f"version {v}", f"version {v} of the license", f"either version {v} of the license or at your option any later version"):
                    yield licence, f"{free} {by} {scope}"
    for kind, wording in _CREATIVE_COMMONS.items():
        for v, reach in (("1.0", "generic"), ("2.0", "generic"), ("2.5", "generic"), ("3.0", "unported"), ("4.0", "international")):
            licence, short = f"CC-{kind}-{v}", f"cc {kind.lower().replace('-', ' ')} {v}"
            tags.append((licence, licence))
            names += [(licence, x) for x in (short, f"a creative commons {wording} {v} {reach} license", f"the creative commons {wording} {v} {reach} license")]
    for licence, tag in tags:
        yield licence, "spdx license identifier " + " ".join(_WORD.findall(tag.lower()))
    for licence, name in names:
        for opening in _OPENINGS:
            for ending in _ENDINGS:
                yield licence, f"{opening} {name}{ending}"


def _add_notices() -> None:
    """Give each further sentence an identifier and a rule of its own."""
    global RULES
    taken, counts, added = {sentence: name for name, sentence in SENTENCES.items()}, Counter(), []
    for licence, sentence in _single_notices():
        if sentence not in taken:
            counts[licence] += 1
            taken[sentence] = f"{licence.lower().replace('-', '_')}_notice_{counts[licence]}"
            SENTENCES[taken[sentence]] = sentence
        added.append((licence, (taken[sentence],)))
    RULES = (*RULES, *(rule for rule in dict.fromkeys(added) if rule not in RULES))


_add_notices()

#: A line break, or a sentence's end mark, closing quotes and brackets after it, and white space.
_BREAK = re.compile(r"[\n\r]|[.!?;][\"'”’)\]]*(?:\s|$)")


#: The no-endorsement sentence names whoever holds the copyright; the known one says "the copyright holder".
_HOLDER = re.compile(r"(neither\W+the\W+name\W+of\W+)[^.;]{1,200}?(\W+nor\W+the\W+names\W+of\W+its\W+contributors)")


class SentenceFinder:
    """Finds known sentences in texts by walking a tree of their words."""

    def __init__(self, known: dict[str, str]):
        self.tree: dict = {}
        for name, sentence in known.items():
            node = self.tree
            for word in sentence.split():
                node = node.setdefault(word, {})
            node[None] = name
        #: Every sentence has one of these, so a text without any of them needs no splitting.
        self.rare = _covering_words(known.values())

    def find(self, text: str | None) -> list[str]:
        """Identifiers of the known sentences in a text, in order.

        A known sentence starts where a sentence or a line starts and ends where one
        ends. Case, punctuation and line breaks inside don't matter, so wrapped,
        quoted and commented notices read the same. Of several that start at one
        place the longest counts, and the search goes on behind it.
        """
        text = (text or "").lower()
        if "neither" in text:
            text = _HOLDER.sub(r"\1the copyright holder\2", text)
        if not any(word in text for word in self.rare):
            return []
        words = list(_WORD.finditer(text))
        found, at = [], 0
        while at < len(words):
            node, end, name, after = self.tree.get(words[at][0]), at, None, at + 1
            if node is not None and (at == 0 or _BREAK.search(text, words[at - 1].end(), words[at].start())):
                while node is not None:
                    end += 1
                    last = end == len(words)
                    if None in node and (last or _BREAK.search(text, words[end - 1].end(), words[end].start())):
                        name, after = node[None], end
                    node = None if last else node.get(words[end][0])
            if name is not None:
                found.append(name)
            at = after
        return found


def _covering_words(sentences: Iterable[str]) -> list[str]:
    """Few long words of which every sentence has at least one."""
    left, chosen = [set(s.split()) for s in sentences], []
    while left:
        shared = Counter(word for words in left for word in words if len(word) > 5 or len(words) == 1)
        if not shared:
            return [""]
        chosen.append(max(shared, key=lambda word: (shared[word], word)))
        left = [words for words in left if chosen[-1] not in words]
    return chosen


def known_sentences(text: Column, known: dict[str, str] = SENTENCES) -> Column:
    """Identifiers of the known sentences in a whole text, in order."""
    made: list[SentenceFinder] = []

    @F.pandas_udf("array<string>")
    def find(texts: pd.Series) -> pd.Series:
        if not made:
            made.append(SentenceFinder(known))
        return pd.Series([made[0].find(t) for t in texts], dtype=object)

    return find(text)


def find_licenses(docs: DataFrame, known: dict[str, str] = SENTENCES, rules=RULES) -> DataFrame:
    """Documents with a recognised licence: doc_id, ``licenses`` (sorted) and ``found``.

    ``found`` lists the identifiers of the licence sentences in text order. A rule
    holds when its sentences appear in its order; others may stand between them.
    Of two rules that hold on one document, a longer one that contains the shorter
    one's sentences replaces it. Rows sharing a doc_id are read as one document.
    """
    hits = docs.select("doc_id", known_sentences(F.col("text"), known).alias("ids")).where(F.size("ids") > 0)
    found = hits.groupBy("doc_id").agg(F.flatten(F.array_sort(F.collect_list("ids"))).alias("found"))
    return found.select("doc_id", proved_licenses(F.col("found"), rules).alias("licenses"), "found")


def proved_licenses(found: Column, rules=RULES) -> Column:
    """Sorted licences whose rules hold on the identifiers in ``found``."""
    long = [ids for _, ids in rules if len(ids) > 1]
    starting: dict[str, list] = {}
    for name, ids in rules:
        starting.setdefault(ids[0], []).append((name, ids, [r for r in long if len(r) > len(ids) and set(ids) <= set(r)]))

    @F.pandas_udf("array<string>")
    def prove(rows: pd.Series) -> pd.Series:
        return pd.Series([sorted({
            name for first in set(row) for name, ids, others in starting.get(first, ())
            if _in_order(row, ids) and not any(_in_order(row, r) for r in others)}) for row in rows], dtype=object)

    return prove(found)


def _in_order(found: Iterable[str], ids: tuple[str, ...]) -> bool:
    rest = iter(found)
    return all(name in rest for name in ids)

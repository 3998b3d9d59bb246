"""Licences stated in documents, recognised by their sentences.

Known licence sentences have identifiers. A document becomes the sequence of
the identifiers of its sentences, and a licence is found where that sequence holds its
rule's identifiers in order, unless a longer rule around it does. All of it is DataFrame functions on one row at a time.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sentences that licence notices are made of, by identifier. {} stands for up to twelve words, or none.
SENTENCES = {
    "apache-short": "Licensed under the Apache License, Version 2.0.",
    "apache-grant": 'Licensed under the Apache License, Version 2.0 (the "License");',
    "apache-comply": "you may not use this file except in compliance with the License.",
    "apache-copy": "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "mit-short": "Released under the MIT License.",
    "mit-short-2": "Licensed under the MIT License.",
    "mit-short-3": "This {} is licensed under the MIT License.",
    "apache-short-2": "This {} is licensed under the Apache License, Version 2.0.",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-name": "Neither the name of {} nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "gpl3-short": "This work is licensed under the GNU General Public License, version 3.",
    "gpl3-grant": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "gpl2-grant": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    "gpl-warranty": "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.",
    "lgpl3-grant": "This {} is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "lgpl2-grant": "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
    "agpl3-grant": "This {} is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "epl-grant": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at {}",
    "unlicense": "This is free and unencumbered software released into the public domain.",
    "mpl-grant": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "mpl-copy": "If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    "cc-by-nc-short": "Licensed under CC BY-NC 4.0.",
    "cc-by-short": "Licensed under CC BY 4.0.",
    "cc-by-sa-short": "Licensed under CC BY-SA 4.0.",
    "cc-by-long": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "cc-by-sa-long": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "cc-by-nc-long": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    "cc0": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    "reserved": "All rights reserved.",
}

# Licences, each with the sentences that state it, in order; any one rule is enough.
RULES = (
    ("Apache-2.0", ("apache-short",)),
    ("Apache-2.0", ("apache-grant", "apache-comply")),
    ("MIT", ("mit-short",)),
    ("MIT", ("mit-short-2",)),
    ("MIT", ("mit-short-3",)),
    ("Apache-2.0", ("apache-short-2",)),
    ("MIT", ("mit-grant", "mit-notice")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-name")),
    ("GPL-3.0", ("gpl3-short",)),
    ("GPL-3.0", ("gpl3-grant",)),
    ("GPL-2.0", ("gpl2-grant",)),
    ("MPL-2.0", ("mpl-grant",)),
    ("CC-BY-4.0", ("cc-by-short",)),
    ("CC-BY-4.0", ("cc-by-long",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-short",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-long",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-short",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-long",)),
    ("CC0-1.0", ("cc0",)),
    ("LGPL-3.0", ("lgpl3-grant",)),
    ("LGPL-2.1", ("lgpl2-grant",)),
    ("AGPL-3.0", ("agpl3-grant",)),
    ("ISC", ("isc-grant",)),
    ("EPL-2.0", ("epl-grant",)),
    ("Unlicense", ("unlicense",)),
    ("all rights reserved", ("reserved",)),
)
# What is said if no licence is.
RESERVED = "all rights reserved"
# Source files may name their licence in one line, GNU licences with one of two endings.
_NAMED = {name for name, _ in RULES if name != RESERVED}
_ENDINGS = {name: ("", "-only", "-or-later") if "GPL" in name else ("",) for name in _NAMED}
SENTENCES |= {f"spdx-{name}{end}": f"SPDX-License-Identifier: {name}{end}" for name in sorted(_NAMED) for end in _ENDINGS[name]}
RULES += tuple((name, (f"spdx-{name}{end}",)) for name in sorted(_NAMED) for end in _ENDINGS[name])

# A sentence starts and ends at a line break, or after a semicolon, colon or full stop with white space behind it.
_ENDS = r"(?<=[.;:!?])\s+|\R"


def _normal(text: Column) -> Column:
    """Letters and digits in lower case, with one space between words, or a line feed where a sentence may end."""
    text = F.regexp_replace(F.lower(F.regexp_replace(text, _ENDS, "\n")), r"[^a-z0-9\n]+", " ")
    return F.concat(F.lit("\n"), F.regexp_replace(text, r"^ | $| ?\n[ \n]*", "\n"), F.lit("\n"))


def _words(text: Column) -> Column:
    """A normalised text's words, with one space between them."""
    return F.trim(F.regexp_replace(text, r"\s+", " "))


# Stands for the words left open while a known sentence is normalised.
_OPEN = "leftopen"


def _pattern(normal: str) -> str:
    inside = normal.replace(f"{_OPEN} ", "(?:[a-z0-9]+ ){0,12}")
    return inside.replace(f" {_OPEN}", "(?: [a-z0-9]+){0,12}").replace(" ", r"\s")


def _within(rule: tuple[str, ...], other: tuple[str, ...]) -> bool:
    """Whether a longer rule has all sentences of this one, in order."""
    rest = iter(other)
    return len(rule) < len(other) and all(s in rest for s in rule)


def find_licences(docs: DataFrame, sentences: dict[str, str] | None = None, rules: tuple | None = None) -> DataFrame:
    """Each document with its licence sentences (``sentence_ids``, in order) and the ``licences`` they state.

    ``sentences`` and ``rules`` are fixed lists of the licences known. A sentence is found whole, on a line of its own,
    wrapped over several or among others on one, whatever punctuation it has inside. Other sentences may
    stand between those of a rule. A licence whose rule is part of a longer one that holds isn't named, nor are reserved rights beside
    a licence. A document without any, an empty or a NULL text has two empty arrays; each
    licence is named once, in the order of the rules; repeated rows are scanned each.
    """
    sentences, rules = SENTENCES if sentences is None else sentences, RULES if rules is None else rules
    spark = docs.sparkSession
    # the known sentences are normalised by the same expression, on the driver's side of the plan
    known = spark.createDataFrame(list(sentences.items()), "id string, sentence string").select(
        "id", _words(_normal(F.replace("sentence", F.lit("{}"), F.lit(_OPEN)))).alias("normal")
    )
    by_text = {}
    for r in known.orderBy("id").collect():
        by_text.setdefault(r["normal"], r["id"])
    identifiers = F.create_map(*(F.lit(x) for pair in by_text.items() for x in pair))
    open_ = [(_pattern(s), i) for s, i in by_text.items() if _OPEN in s]

    def identifier(sentence: Column) -> Column:
        words = _words(sentence)
        return F.coalesce(F.try_element_at(identifiers, words), *(F.when(words.rlike(f"^{p}$"), F.lit(i)) for p, i in open_))

    # the longest first: a sentence may start like a shorter one
    any_known = "|".join(_pattern(s) for s in sorted(by_text, key=len, reverse=True))
    texts = F.regexp_extract_all(_normal(F.coalesce("text", F.lit(""))), F.lit(rf"(?<=\n)(?:{any_known})(?=\n)"), F.lit(0))
    found = F.transform(texts, identifier)
    sequence = F.concat(F.lit(","), F.array_join("sentence_ids", ","), F.lit(","))

    def holds(ids: tuple[str, ...]) -> Column:
        return sequence.rlike("".join(f",{re.escape(s)}(?=,).*" for s in ids))

    stated = []
    for name, ids in rules:
        longer = [other for _, other in rules if _within(ids, other)]
        stated.append(F.when(reduce(lambda held, other: held & ~holds(other), longer, holds(ids)), F.lit(name)))
    licences = F.array_distinct(F.array_compact(F.array(*stated)))
    licences = F.when(F.size(licences) > 1, F.array_remove(licences, RESERVED)).otherwise(licences)
    return docs.select(F.col("doc_id"), F.array_compact(found).alias("sentence_ids")).select(
        "doc_id",
        "sentence_ids",
        F.when(F.size("sentence_ids") > 0, licences)
        .otherwise(F.array().cast("array<string>"))
        .alias("licences"),
    )

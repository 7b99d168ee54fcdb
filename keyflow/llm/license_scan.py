"""Licence notices in documents, recognised sentence by sentence.

A text is cut into lines and sentences. Where one begins like a known sentence of
a licence or a licence notice, it is joined with those that follow, so that a
sentence is recognised on a line of its own and wrapped over several lines, and
gets its identifier. What a document says is then a
short sequence of identifiers, which ordered rules turn into licence names:
a rule matches where its identifiers follow each other, whatever unknown text
(copyright lines, prose) stands between them. Where several rules begin at the
same sentence, the longest wins.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.llm.documents import documents

#: Known sentences of public licence texts and notices, by identifier.
SENTENCES = {
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                 "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
                 "including without limitation the rights to use, copy, modify, merge, publish, distribute, "
                 "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
                 "furnished to do so, subject to the following conditions:",
    "mit-condition": "The above copyright notice and this permission notice shall be included in all copies or "
                     "substantial portions of the Software.",
    "apache-2-header": "Licensed under the Apache License, Version 2.0 (the \"License\");",
    "apache-2-use": "you may not use this file except in compliance with the License.",
    "apache-2-text": "Apache License Version 2.0, January 2004",
    "mpl-2-header": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "mpl-2-text": "Mozilla Public License Version 2.0",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
                 "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "isc-grant-and": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is "
                     "hereby granted, provided that the above copyright notice and this permission notice appear in all "
                     "copies.",
    "0bsd-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
                  "hereby granted.",
    "cc0-text": "CC0 1.0 Universal",
    "unlicense-text": "This is free and unencumbered software released into the public domain.",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial "
                  "applications, and to alter it and redistribute it freely, subject to the following restrictions:",
    "boost-text": "Boost Software License - Version 1.0 - August 17th, 2003",
    "epl-2-text": "Eclipse Public License - v 2.0",
    "bsd-use": "Redistribution and use in source and binary forms, with or without modification, are permitted "
               "provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions "
                  "and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions "
                  "and the following disclaimer in the documentation and/or other materials provided with the "
                  "distribution.",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse "
                 "or promote products derived from this software without specific prior written permission.",
}

#: Licence by ordered sentences: (SPDX name, identifiers).
RULES = [
    ("MIT", ("mit-grant", "mit-condition")),
    ("Apache-2.0", ("apache-2-header", "apache-2-use")),
    ("Apache-2.0", ("apache-2-text",)),
    ("MPL-2.0", ("mpl-2-header",)),
    ("MPL-2.0", ("mpl-2-text",)),
    ("ISC", ("isc-grant",)),
    ("ISC", ("isc-grant-and",)),
    ("0BSD", ("0bsd-grant",)),
    ("CC0-1.0", ("cc0-text",)),
    ("Unlicense", ("unlicense-text",)),
    ("Zlib", ("zlib-grant",)),
    ("BSL-1.0", ("boost-text",)),
    ("EPL-2.0", ("epl-2-text",)),
    ("BSD-2-Clause", ("bsd-use", "bsd-source", "bsd-binary")),
    ("BSD-3-Clause", ("bsd-use", "bsd-source", "bsd-binary", "bsd-names")),
]

#: What notices call a licence, by SPDX name; a closing "License" and the word "version" may be missing.
NAMES = {
    "MIT": ["MIT", "MIT License (MIT)", "Expat"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache 2.0", "Apache 2", "Apache License 2", "Apache Software License 2.0"],
    "MPL-2.0": ["Mozilla Public License 2.0", "MPL 2.0", "MPL 2", "Mozilla Public License, v. 2.0"],
    "ISC": ["ISC"],
    "0BSD": ["0BSD", "Zero-Clause BSD"],
    "CC0-1.0": ["CC0 1.0", "CC0", "CC0 1.0 Universal", "Creative Commons Zero 1.0", "Creative Commons CC0 1.0 Universal",
                "Creative Commons Zero v1.0 Universal"],
    "Unlicense": ["Unlicense"],
    "Zlib": ["zlib"],
    "BSL-1.0": ["Boost Software License 1.0", "Boost Software License, Version 1.0", "BSL-1.0"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License - v 2.0", "EPL 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause", "2-Clause BSD", "Simplified BSD", "BSD 2-Clause \"Simplified\""],
    "BSD-3-Clause": ["BSD 3-Clause", "3-Clause BSD", "New BSD", "Modified BSD", "BSD 3-Clause \"New\" or \"Revised\""],
}

#: Short and full name, version, and the date line of the licence text.
GNU_LICENSES = (
    ("GPL", "General Public License", "2.0", "Version 2, June 1991"),
    ("GPL", "General Public License", "3.0", "Version 3, 29 June 2007"),
    ("LGPL", "Lesser General Public License", "2.1", "Version 2.1, February 1999"),
    ("LGPL", "Lesser General Public License", "3.0", "Version 3, 29 June 2007"),
    ("AGPL", "Affero General Public License", "3.0", "Version 3, 19 November 2007"),
)
for _short, _full, _version, _date in GNU_LICENSES:
    _only, _later = f"{_short}-{_version}-only", f"{_short}-{_version}-or-later"
    _terms = f"you can redistribute it and/or modify it under the terms of the GNU {_full}"
    _free = "as published by the Free Software Foundation"
    NAMES[_only], NAMES[_later] = [], []
    _said = {_only: [f"GNU {_full} {_date}"], _later: []}
    for _v in sorted({_version, _version.removesuffix(".0")}):
        _names = [f"{gnu}{name}" for gnu in ("", "GNU ") for name in (
            f"{_full} {_v}", f"{_full} ({_short}) {_v}", f"{_short} {_v}", f"{_short}v{_v}", f"{_full} {_v} ({_short}v{_v})",
            f"{_full} {_v} ({_short}-{_version})")]
        NAMES[_only] += [f"{name}{only}" for name in _names for only in ("", " only")]
        NAMES[_later] += [f"{name} {later}" for name in _names for later in (
            "or later", "or any later version", "or (at your option) any later version")]
        _said[_only] += [f"{_terms} {_free}, version {_v} of the License.", f"{_terms} version {_v} {_free}.",
                         f"{_terms} {_free}, version {_v}."]
        _said[_later] += [f"{_terms} {_free}, either version {_v} of the License, or (at your option) any later version."]
    for _license, _sentences in _said.items():
        for _n, _sentence in enumerate(_sentences):
            SENTENCES[f"{_license}-{_n}"] = _sentence
            RULES.append((_license, (f"{_license}-{_n}",)))

for _code, _full in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
                     ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                     ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")):
    for _version, _scope in (("4.0", "International"), ("3.0", "Unported")):
        _long = [f"Creative Commons {_full} {_version}", f"Creative Commons {_full} {_version} {_scope}"]
        NAMES[f"CC-{_code}-{_version}"] = [f"CC {_code} {_version}", *_long, *[
            f"{name} License (CC {_code} {_version})" for name in _long]]
    SENTENCES[f"cc-{_code}-text"] = f"Creative Commons {_full} 4.0 International Public License"
    RULES.append((f"CC-{_code}-4.0", (f"cc-{_code}-text",)))

for _license, _names in NAMES.items():
    for _n, _notice in enumerate([f"SPDX-License-Identifier: {_license}", *[f"Licensed under {name}" for name in _names]]):
        SENTENCES[f"{_license}-notice-{_n}"] = _notice
        RULES.append((_license, (f"{_license}-notice-{_n}",)))

#: Usual ways to begin a notice; all mean "licensed under".
SUBJECTS = ("project", "work", "software", "program", "library", "package", "code", "source code", "file", "repository", "module",
            "tool", "document", "documentation", "content", "text", "material", "article", "page", "site", "book", "data", "dataset")
VERBS = ("licensed", "released", "distributed", "published", "available", "made available", "provided")
NOTICE_WORDS = 40

#: Wordings of a normalised sentence that mean the same, each with its plain form, in the order they are replaced.
PLAIN = (
    (r"\blicence\b", "license"),
    (rf"^(?:(?:this|the) (?:{'|'.join(SUBJECTS)}) (?:is|are) )?(?:{'|'.join(VERBS)}) under "
     r"(?:the )?(?:terms (?:and conditions )?of )?(?:the |an? )?", "licensed under "),
    # Possessive repeats, so that a sentence of thousands of such words needs no deep stack.
    (r" (?:please )?see (?:the )?(?:(?:license|copying|file|md|txt) ?)++(?:for (?:the |more |full |further )*+(?:details|information|text))?$", ""),
    (r"\b(?:version |v ?)(?=\d)", ""),
    (r" license$", ""),
)

#: A sentence ends at a stop followed by white space, or at an empty line.
SENTENCE_END = r"(?<=[.!?;:])\s+|\n\s*\n"
#: Known sentences are looked for where a line or sentence begins with their first words.
OPENING_WORDS = 2


def normalised(sentence: Column) -> Column:
    """Lower-case letters and digits, with one blank for all that stands between."""
    return F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "))


def plain(sentence: Column) -> Column:
    """A normalised sentence with usual wordings of notices replaced by one."""
    for wording, same in PLAIN:
        sentence = F.regexp_replace(sentence, wording, same)
    return sentence


def openings() -> dict[str, int]:
    """The first words of all known sentences, with the most words that a sentence that begins so can have."""
    out = {f"{verb} under" if " " not in verb else verb: NOTICE_WORDS for verb in VERBS}
    out |= {" ".join(f"{the} {subject}".split()[:OPENING_WORDS]): NOTICE_WORDS for the in ("this", "the") for subject in SUBJECTS}
    for sentence in SENTENCES.values():
        words = re.findall(r"[^\W_]+", sentence.lower())
        first = " ".join(words[:OPENING_WORDS])
        out[first] = max(out.get(first, 0), len(words) + 2)
    return out


def license_notices(docs: DataFrame) -> DataFrame:
    """Licences that documents state: ``doc_id, license, notices, first_sentence``.

    ``notices`` counts the places where a rule for the licence matches and
    ``first_sentence`` is the number of the first such sentence (from 0). Documents
    that state none, null and empty texts and rows without an id give no row.
    Repeated rows count once.
    """
    spark = docs.sparkSession
    known = spark.createDataFrame(list(SENTENCES.items()), "sentence_id string, sentence string").select(
        "sentence_id", plain(normalised(F.col("sentence"))).alias("sentence")).dropDuplicates(["sentence"])
    rules = spark.createDataFrame([(name, list(ids), ids[0]) for name, ids in RULES],
                                  "license string, rule array<string>, sentence_id string")
    begins = openings()
    longest = max(begins.values())

    lines = (docs.filter(F.col("doc_id").isNotNull() & F.col("text").isNotNull())
             .select("doc_id", F.filter(F.flatten(F.transform(F.split("text", SENTENCE_END), lambda sentence, at: F.transform(
                 F.split(sentence, r"\R"), lambda line: F.struct(at.alias("at"), normalised(line).alias("words"))))),
                 lambda line: line["words"] != "").alias("lines"))
             # Taken out by transform, since a plain field access would be repeated for every line below.
             .select("doc_id", F.transform("lines", lambda line: line["at"]).alias("ats"),
                     F.transform("lines", lambda line: line["words"]).alias("lines")))

    def opening(*following: Column) -> Column:
        return F.substring_index(F.concat_ws(" ", *following), " ", OPENING_WORDS)

    # Every line has a word, so a sentence cannot take more lines than it has words.
    begun = (lines.select("doc_id", "ats", "lines", F.filter(F.transform("lines", lambda line, place: F.when(
                 opening(line, F.get("lines", place + 1)).isin(list(begins)), place)),
                 lambda place: place.isNotNull()).alias("places"))
             .select("doc_id", F.explode(F.transform("places", lambda place: F.struct(
                 place.alias("line"), F.get("ats", place).alias("at"),
                 F.slice("lines", place + 1, longest).alias("following")))).alias("b"))
             .select("doc_id", "b.*")
             .withColumn("opening", opening(F.slice("following", 1, OPENING_WORDS)))
             .join(F.broadcast(spark.createDataFrame(list(begins.items()), "opening string, longest int")), "opening"))
    runs = begun.select("doc_id", "line", "at", F.explode(F.transform(
        F.sequence(F.lit(1), F.least("longest", F.size("following"))),
        lambda n: F.struct((F.col("line") + n).alias("end"), F.concat_ws(" ", F.slice("following", 1, n)).alias("sentence")))).alias("r"))
    # Of sentences that overlap, the first and longest counts.
    earlier = Window.partitionBy("doc_id").orderBy("line", F.desc("end")).rowsBetween(Window.unboundedPreceding, -1)
    found = (runs.select("doc_id", "line", "at", "r.end", plain(F.col("r.sentence")).alias("sentence")).join(F.broadcast(known), "sentence")
             .withColumn("taken", F.max("end").over(earlier))
             .filter(F.col("taken").isNull() | (F.col("taken") <= F.col("line"))))
    sequences = (found.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("line", "at", "sentence_id"))).alias("said"))
                 .select("doc_id", "said", F.posexplode("said").alias("place", "first"))
                 .select("doc_id", "said", "place", "first.line", "first.at", "first.sentence_id"))
    matched = (sequences.join(F.broadcast(rules), "sentence_id")
               .filter(F.slice(F.col("said.sentence_id"), F.col("place") + 1, F.size("rule")) == F.col("rule"))
               .groupBy("doc_id", "line", "at").agg(F.max_by("license", F.size("rule")).alias("license")))
    return matched.groupBy("doc_id", "license").agg(
        F.count("*").alias("notices"), F.min("at").alias("first_sentence"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which licences the documents state."""
    return license_notices(documents(spark, data_dir))

"""Licence texts recognised sentence by sentence.

Texts are cut into sentences and written in a normal form: lower case, with
punctuation and line breaks as single spaces.  Sentences that speak of a licence
get the identifier of the licence sentence they are, or one for every licence that
they name, and ordered rules turn runs of identifiers into licences.  A run is used
up by the first rule that fits, so whole licence texts come before the single
sentences they contain.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

# A sentence with any of these speaks of a licence, known or not.
CUES = ("licens", "licenc", "copyright", "permission", "redistribut", "warrant", "liab",
        "public domain", "spdx", "endorse", "all rights reserved")
# Every known licence sentence without a cue has one of these.
HINTS = ("gpl", "creative commons", "cc by", "cc attribution", "cc0", "apache", "bsd", "mpl 2", "mpl2",
         "mpl v", "mplv", "is provided", "applicable law", "copy of the gnu")

# Identifier and pattern (over the normal form) of each sentence of a licence text.
SENTENCES = [
    # Apache header
    ("apache-2-header", r"licensed under the apache license version 2(\.0)? the license"),
    ("in-compliance", r"may not use this (file|work|software) except in compliance with the license"),
    ("obtain-copy", r"may obtain a copy of the license at"),
    ("unless-required", r"unless required by applicable law or agreed to in writing"),
    ("see-license", r"see the license for the specific language governing permissions"),
    # MIT and ISC texts
    ("mit-grant", r"permission is hereby granted free of charge to any person obtaining a copy"),
    ("notice-in-copies", r"copyright notice and this permission notice shall be included in all"),
    ("isc-grant", r"permission to use copy modify and or distribute this software for any purpose"),
    # BSD text
    ("bsd-grant", r"redistribution and use in source and binary forms with or without modification"),
    ("bsd-source", r"redistributions of source code must retain the above copyright notice"),
    ("bsd-binary", r"redistributions in binary form must reproduce the above copyright notice"),
    ("bsd-no-endorsement", r"used to endorse or promote products derived from this software"),
    # disclaimers that several texts share
    ("as-is", r"(software|work|program) is provided (by .{0,80})?as is"),
    ("no-liability", r"in no event shall .* be liable"),
    ("no-warranty", r"without any warranty|without warranties or conditions"),
    ("gnu-copy", r"should have received a copy of the gnu"),
]

# Short name, full name and versions of the GNU licences.
GNU = [("lgpl", "gnu (lesser|library) general public license", ("3", "2.1")),
       ("agpl", "gnu affero general public license", ("3",)),
       ("gpl", "gnu general public license", ("3", "2"))]
UP_TO_VERSION = r" (?:(?!version ).){0,200}"


def _gnu_names() -> list[tuple[str, str]]:
    names = []
    for short, full, versions in GNU:
        for version in versions:
            number = version.replace(".", r"\.") + r"(\.0)?"
            stated = rf"{full}{UP_TO_VERSION}version {number}"
            brief = rf"\b{short} ?(v|version )?{number}"
            names.append((f"{short}-{version}-later",
                          rf"{stated}{UP_TO_VERSION}any later version|{brief}(\+| or (any )?later)"))
            names.append((f"{short}-{version}", rf"{stated}|{brief}( only)?"))
    return names


def _bare(name: str) -> str:
    """A name that is also a common word, in a licence expression or beside a name found before."""
    return (rf"(?<=license identifier ){name}\b|\b{name}(?= (?:and|or) <)"
            rf"|(?<=> (?:license )?(?:and|or) ){name}\b")


# Identifier and pattern of each licence name; a sentence may hold several.
NAMES = [
    *_gnu_names(),
    ("agpl-3", r"gnu affero general public license|\bagpl"),
    *((f"cc-{kind}-{version}", rf"(\bcc|creative commons) {words} (license )?{version}")
      for kind, words in (("by", r"(by|attribution)"),
                          ("by-sa", r"(by|attribution) (sa|sharealike)"),
                          ("by-nd", r"(by|attribution) (nd|noderivatives)"),
                          ("by-nc", r"(by|attribution) (nc|noncommercial)"),
                          ("by-nc-sa", r"(by|attribution) (nc|noncommercial) (sa|sharealike)"),
                          ("by-nc-nd", r"(by|attribution) (nc|noncommercial) (nd|noderivatives)"))
      for version in (r"2.0", r"3.0", r"4.0")),
    ("cc0-1.0", r"\bcc0( 1\.0)?|creative commons zero"),
    ("apache-2", r"apache license (version |v)?2(\.0)?|apache 2\.0"),
    ("mit", r"\bmit license|license mit\b|licensed under (the )?mit\b"),
    ("bsd-3", r"bsd 3 clause|3 clause bsd|new bsd license"),
    ("bsd-2", r"bsd 2 clause|2 clause bsd|simplified bsd license"),
    ("isc", r"\bisc license"),
    ("mpl-2", r"mozilla public license v(ersion|\.)? ?2(\.0)?|\bmpl ?v?2(\.0)?"),
    ("unlicense", r"\bunlicense\b|released into the public domain"),
    ("mit", _bare("mit")), ("isc", _bare("isc")), ("mit", _bare("mit")),
]
UNKNOWN = "unknown"
# What a sentence without any of these is.
OTHERWISE = [("all-rights-reserved", r"^[^<]*all rights reserved[^<]*$"),
             ("copyright-line", r"^copyright\b[^<]*$"), (UNKNOWN, r"^[^<]*$")]

# Licence and the run of sentence identifiers that states it, whole texts first.
RULES = [
    ("Apache-2.0", ["apache-2-header", "in-compliance", "obtain-copy", "unless-required",
                    "see-license"]),
    ("Apache-2.0", ["apache-2-header", "in-compliance", "obtain-copy"]),
    ("Apache-2.0", ["apache-2-header", "in-compliance"]),
    ("MIT", ["mit", "mit-grant", "notice-in-copies", "as-is", "no-liability"]),
    ("MIT", ["mit-grant", "notice-in-copies", "as-is", "no-liability"]),
    ("MIT", ["mit-grant", "notice-in-copies"]),
    ("ISC", ["isc-grant", "as-is", "no-liability"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-no-endorsement", "as-is",
                      "no-liability"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-no-endorsement"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "as-is", "no-liability"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("GPL-3.0-or-later", ["gpl-3-later", "no-warranty", "gnu-copy"]),
    ("GPL-2.0-or-later", ["gpl-2-later", "no-warranty", "gnu-copy"]),
    ("GPL-3.0-or-later", ["gpl-3-later"]),
    ("GPL-2.0-or-later", ["gpl-2-later"]),
    ("LGPL-3.0-or-later", ["lgpl-3-later"]),
    ("LGPL-2.1-or-later", ["lgpl-2.1-later"]),
    ("AGPL-3.0-or-later", ["agpl-3-later"]),
    ("LGPL-3.0", ["lgpl-3"]),
    ("LGPL-2.1", ["lgpl-2.1"]),
    ("AGPL-3.0", ["agpl-3"]),
    ("GPL-3.0", ["gpl-3"]),
    ("GPL-2.0", ["gpl-2"]),
    ("Apache-2.0", ["apache-2-header"]),
    ("Apache-2.0", ["apache-2"]),
    ("MIT", ["mit-grant"]),
    ("MIT", ["mit"]),
    ("ISC", ["isc-grant"]),
    ("ISC", ["isc"]),
    ("BSD-3-Clause", ["bsd-3"]),
    ("BSD-2-Clause", ["bsd-2"]),
    ("MPL-2.0", ["mpl-2"]),
    ("CC0-1.0", ["cc0-1.0"]),
    ("Unlicense", ["unlicense"]),
    *((name.upper(), [name]) for name, _ in NAMES if name.startswith("cc-")),
]


def has_any(text: Column, parts: tuple[str, ...]) -> Column:
    return reduce(lambda a, b: a | b, (F.contains(text, F.lit(part)) for part in parts))


def license_sentences(text: Column) -> Column:
    """Sentences of a text that speak of a licence, in their normal form and order."""
    lowered = F.lower(text)
    plain = F.regexp_replace(lowered, r"[^a-z0-9.;!?+\n]+", " ")
    sentences = F.transform(F.split(plain, r"[.;!?]+(?=\s|$)|\n\s*\n"),
                            lambda s: F.trim(F.regexp_replace(s, r"[\s;!?]+", " ")))
    known = "|".join(f"(?:{pattern})" for _, pattern in SENTENCES + NAMES)
    none = F.array().cast("array<string>")
    # As an array's element, the flattened text is computed once and not for every part.
    flat = F.array(F.regexp_replace(lowered, r"[^a-z0-9.]+", " "))
    return F.when(F.exists(flat, lambda t: has_any(t, CUES + HINTS)), F.filter(
        sentences, lambda s: has_any(s, CUES) | has_any(s, HINTS) & F.regexp_like(s, F.lit(known))
    )).otherwise(none)


def sentence_identifiers(sentence: Column) -> Column:
    """The known licence sentence that a sentence is, or the licences it names in their order.

    ``unknown`` if it is none and names none.  What a pattern finds is replaced by its
    identifier in angle brackets, so that no later pattern reads it again.
    """
    whole = [(name, f"^.*(?:{pattern}).*$") for name, pattern in SENTENCES]
    marked = reduce(lambda text, known: F.regexp_replace(text, known[1], f"<{known[0]}>"),
                    whole + NAMES + OTHERWISE, sentence)
    return F.regexp_extract_all(marked, F.lit("<([^>]+)>"), 1)


def matched_licenses(identifiers: Column) -> Column:
    """Licences whose rules the identifier sequence fits, in the order of the rules."""
    def run(names: list[str]) -> str:
        return "".join(f"<{name}>" for name in names)

    rules = F.array(*(F.struct(F.lit(name).alias("license"), F.lit(run(names)).alias("run"))
                      for name, names in RULES))
    sequence = F.concat(F.lit(""), F.array_join(
        F.transform(identifiers, lambda i: F.concat(F.lit("<"), i, F.lit(">"))), ""))
    start = F.struct(sequence.alias("left"), F.array().cast("array<string>").alias("found"))
    matched = F.aggregate(rules, start, lambda state, rule: F.when(
        F.contains(state["left"], rule["run"]),
        F.struct(F.replace(state["left"], rule["run"], F.lit("|")).alias("left"),
                 F.concat(state["found"], F.array(rule["license"])).alias("found"))
    ).otherwise(state))
    return F.array_distinct(matched["found"])


def scan_licenses(docs: DataFrame, text: str = "text",
                  keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Per document: the licences it states and the licence sentences in it.

    Returns the ``keep`` columns, ``licenses`` (without repeats), ``sentence_ids``
    (in text order, ``unknown`` for a sentence that speaks of a licence but is
    none of the known ones) and ``n_unknown``.  Null and empty texts, and texts
    without a licence sentence, have empty lists.  Repeated rows stay.
    """
    kept = [c for c in keep if c not in ("licenses", "sentence_ids", "n_unknown")]
    sentences = F.coalesce(license_sentences(F.col(text)), F.array().cast("array<string>"))
    named = docs.select(*kept, F.flatten(F.transform(sentences, sentence_identifiers)).alias("sentence_ids"))
    return named.select(
        *kept,
        F.when(F.size("sentence_ids") > 0, matched_licenses(F.col("sentence_ids")))
        .otherwise(F.array().cast("array<string>")).alias("licenses"), "sentence_ids",
        F.size(F.filter("sentence_ids", lambda i: i == UNKNOWN)).alias("n_unknown"))

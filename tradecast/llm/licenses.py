"""Licence scans: ordered signature rules over the words of a text, as plain column expressions.

A text is reduced to its words. Texts without any rule's opening words are done
after one keyword search. In the others, every place where such words stand is
tried against the rules that open with them; the longest match wins, then the
earlier rule, and a match inside another one is dropped. So "gnu lesser general
public license version 3" reports that licence alone.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NOT_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
"""Phrases that are always reported, wherever they stand, and their labels."""

MATCHES = "array<struct<label:string,start:int,end:int,sure:double>>"

_V = "(?: version| v)? ?"
_LIC = "(?: (?:software |public )?licen[sc]e)?"

# Signature rules in order of priority: opening words, the rest as a pattern, label, confidence.
RULES = [
    ("spdx license identifier", r" [a-z0-9]+(?: [0-9]+)*(?: (?:only|clause|or later))*", "spdx", 1.0),
    ("permission is hereby granted free of charge", "(?: to any person obtaining a copy)?", "mit", 1.0),
    ("permission to use copy modify", " and or distribute this software for any purpose", "isc", 1.0),
    ("permission to use copy modify", " and distribute this software", "hpnd", 0.8),
    ("redistribution and use in source and binary forms", "", "bsd", 1.0),
    ("neither the name of", "(?: [^ ]+){1,6} nor the names of its contributors", "bsd-3-clause", 1.0),
    ("this is free and unencumbered software", "(?: released into the public domain)?", "unlicense", 1.0),
    ("this software is provided as is", " without any express or implied warranty", "zlib", 0.6),
    ("this software is provided", " as is without any express or implied warranty", "zlib", 0.6),
    ("do what the fuck you want to", " public license", "wtfpl", 1.0),
    ("this program is free software", "(?: you can redistribute it and or modify it)?", "gpl", 0.9),
    ("this library is free software", "(?: you can redistribute it and or modify it)?", "lgpl", 0.9),
    ("gnu affero general public license", f"{_V}3(?: 0)?", "agpl-3.0", 1.0),
    ("gnu affero general public license", "", "agpl", 0.9),
    ("gnu lesser general public license", f"{_V}3(?: 0)?", "lgpl-3.0", 1.0),
    ("gnu lesser general public license", f"{_V}2 1", "lgpl-2.1", 1.0),
    ("gnu lesser general public license", "", "lgpl", 0.9),
    ("gnu library general public license", f"(?:{_V}2(?: 0)?)?", "lgpl-2.0", 0.9),
    ("gnu general public license", f"{_V}3(?: 0)?", "gpl-3.0", 1.0),
    ("gnu general public license", f"{_V}2(?: 0)?", "gpl-2.0", 1.0),
    ("gnu general public license", f"{_V}1(?: 0)?", "gpl-1.0", 1.0),
    ("gnu general public license", "", "gpl", 0.9),
    ("gnu free documentation license", r"(?: version)? 1 [123]", "gfdl", 1.0),
    ("gnu free documentation license", "", "gfdl", 0.9),
    ("agpl", f"{_V}3(?: 0)?", "agpl-3.0", 0.8), ("agplv3", "", "agpl-3.0", 0.8),
    ("lgpl", f"{_V}3(?: 0)?", "lgpl-3.0", 0.8), ("lgplv3", "", "lgpl-3.0", 0.8),
    ("lgpl", f"{_V}2 1", "lgpl-2.1", 0.8), ("lgplv2", "(?: 1)?", "lgpl-2.1", 0.8),
    ("gpl", f"{_V}3(?: 0)?", "gpl-3.0", 0.8), ("gplv3", "", "gpl-3.0", 0.8),
    ("gpl", f"{_V}2(?: 0)?", "gpl-2.0", 0.8), ("gplv2", "", "gpl-2.0", 0.8),
    ("apache license", f"{_V}2(?: 0)?", "apache-2.0", 1.0),
    ("apache license", f"{_V}1 1", "apache-1.1", 1.0),
    ("apache license", f"{_V}1 0", "apache-1.0", 1.0),
    ("apache license", "", "apache", 0.8),
    ("apache software license", f"(?:{_V}[12](?: [01])?)?", "apache", 0.9),
    ("apache 2 0", "(?: licen[sc]e)?", "apache-2.0", 0.8),
    ("licensed under apache", r"(?: 2(?: 0)?)?", "apache-2.0", 0.7),
    ("mit license", "", "mit", 0.9), ("mit licence", "", "mit", 0.9), ("mit licensed", "", "mit", 0.8),
    ("mit no attribution", "", "mit-0", 0.9), ("x11 license", "", "x11", 0.9), ("expat license", "", "mit", 0.9),
    ("isc license", "", "isc", 0.9), ("zlib license", "", "zlib", 0.9), ("libpng license", "", "libpng", 0.9),
    ("bsd 0 clause", _LIC, "0bsd", 0.9), ("bsd 1 clause", _LIC, "bsd-1-clause", 0.9),
    ("bsd 2 clause", _LIC, "bsd-2-clause", 0.9), ("bsd 3 clause", _LIC, "bsd-3-clause", 0.9),
    ("bsd 4 clause", _LIC, "bsd-4-clause", 0.9), ("simplified bsd", _LIC, "bsd-2-clause", 0.9),
    ("freebsd license", "", "bsd-2-clause", 0.8), ("new bsd", " licen[sc]e", "bsd-3-clause", 0.9),
    ("modified bsd", " licen[sc]e", "bsd-3-clause", 0.9), ("revised bsd", " licen[sc]e", "bsd-3-clause", 0.9),
    ("2 clause bsd", _LIC, "bsd-2-clause", 0.9), ("3 clause bsd", _LIC, "bsd-3-clause", 0.9),
    ("bsd license", "", "bsd", 0.8), ("bsd licence", "", "bsd", 0.8), ("bsd style", " licen[sc]e", "bsd", 0.6),
    ("mozilla public license", f"{_V}2(?: 0)?", "mpl-2.0", 1.0),
    ("mozilla public license", f"{_V}1 1", "mpl-1.1", 1.0), ("mozilla public license", "", "mpl", 0.9),
    ("mpl 2 0", "", "mpl-2.0", 0.8), ("mpl 1 1", "", "mpl-1.1", 0.8),
    ("eclipse public license", f"{_V}2(?: 0)?", "epl-2.0", 1.0),
    ("eclipse public license", f"{_V}1(?: 0)?", "epl-1.0", 1.0), ("eclipse public license", "", "epl", 0.9),
    ("eclipse distribution license", "", "bsd-3-clause", 0.8),
    ("common development and distribution license", f"(?:{_V}1 [01])?", "cddl", 1.0),
    ("common public license", f"(?:{_V}1 0)?", "cpl-1.0", 0.9),
    ("common public attribution license", "", "cpal-1.0", 0.9),
    ("ibm public license", "", "ipl-1.0", 0.9), ("microsoft public license", "", "ms-pl", 0.9),
    ("microsoft reciprocal license", "", "ms-rl", 0.9),
    ("european union public licence", f"(?:{_V}1 [012])?", "eupl", 1.0),
    ("european union public license", f"(?:{_V}1 [012])?", "eupl", 1.0), ("eupl 1 2", "", "eupl", 0.8),
    ("boost software license", f"(?:{_V}1 0)?", "bsl-1.0", 1.0),
    ("business source license", f"(?:{_V}1 1)?", "busl-1.1", 1.0),
    ("server side public license", f"(?:{_V}1)?", "sspl-1.0", 1.0), ("elastic license", f"(?:{_V}2(?: 0)?)?", "elastic", 0.9),
    ("artistic license", f"{_V}2(?: 0)?", "artistic-2.0", 1.0), ("artistic license", "", "artistic", 0.8),
    ("python software foundation license", "", "psf", 1.0), ("psf license", "", "psf", 0.8),
    ("php license", "(?: version)?(?: 3 [0-9]+)?", "php", 0.9), ("ruby license", "", "ruby", 0.8),
    ("postgresql license", "", "postgresql", 0.9), ("openssl license", "", "openssl", 0.9),
    ("academic free license", f"(?:{_V}[123] [01])?", "afl", 0.9), ("open software license", f"(?:{_V}[123] 0)?", "osl", 0.9),
    ("educational community license", f"(?:{_V}2 0)?", "ecl-2.0", 0.9),
    ("sil open font license", f"(?:{_V}1 [01])?", "ofl-1.1", 1.0), ("open font license", f"(?:{_V}1 [01])?", "ofl-1.1", 0.9),
    ("w3c software", "(?: notice and)? license", "w3c", 0.9), ("the unlicense", "", "unlicense", 0.9),
    ("wtfpl", "", "wtfpl", 0.9), ("beerware", "", "beerware", 0.9), ("blue oak model license", "", "blueoak", 0.9),
    ("university of illinois", " ncsa open source license", "ncsa", 1.0), ("mulan permissive software license", "", "mulan", 0.9),
    ("creative commons zero", f"(?:{_V}1 0)?", "cc0", 1.0), ("cc0", "(?: 1 0)?", "cc0", 0.9),
    ("dedicated to the public domain", "", "public-domain", 0.9), ("released into the public domain", "", "public-domain", 0.9),
    ("open data commons", " open database license", "odbl", 1.0), ("open database license", "", "odbl", 0.9),
    ("open data commons", " attribution license", "odc-by", 1.0), ("open government licence", f"(?:{_V}[123] 0)?", "ogl-uk", 0.9),
    ("community data license agreement", "(?: permissive| sharing)?", "cdla", 0.9),
    ("llama", " [23](?: [0-9])? community license", "llama", 0.9), ("openrail", "", "openrail", 0.8),
    ("may not be reproduced", " without(?: the)?(?: prior)?(?: written)? permission", "no-reproduction", 0.9),
    ("for non commercial use only", "", "non-commercial", 0.9), ("not for redistribution", "", "no-redistribution", 0.9),
    ("proprietary and confidential", "", "proprietary", 0.9),
]

# Creative Commons terms and the words they are written with; each combination makes a rule in both spellings.
_CC_TERMS = {
    "cc-by-nc-nd": ("by nc nd", "attribution non ?commercial no ?deriv(?:atives|s)"),
    "cc-by-nc-sa": ("by nc sa", "attribution non ?commercial share ?alike"),
    "cc-by-nc": ("by nc", "attribution non ?commercial"), "cc-by-nd": ("by nd", "attribution no ?deriv(?:atives|s)"),
    "cc-by-sa": ("by sa", "attribution share ?alike"), "cc-by": ("by", "attribution"),
}


def signature_rules() -> list[tuple[str, str, str, float]]:
    """All rules in order of priority, with one for each Creative Commons term, spelling and version."""
    rules = list(RULES)
    for label, (short, long) in _CC_TERMS.items():
        for version in ("4 0", "3 0", "2 5", "2 0", "1 0", ""):
            name = f"{label}-{version.replace(' ', '.')}" if version else label
            tail = f" {version}" if version else ""
            rules.append(("cc by", f"{short[2:]}{tail}", name, 1.0 if version else 0.8))
            rules.append(("creative commons", f" {long}(?: {version} international|(?: [a-z]+)? licen[sc]e{tail}|{tail})"
                          if version else f" {long}(?: licen[sc]e)?", name, 1.0 if version else 0.9))
    return rules


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" ")))


def _gate(openings) -> str:
    return " (?=(?:" + "|".join(sorted(set(openings), key=lambda x: (-len(x), x))) + ") )"


def _best_matches(parts: Column) -> Column:
    """For each part after the first, the longest rule match at its start, or null."""
    rules = signature_rules()
    table = F.from_json(
        F.lit(json.dumps([{"opening": f"{o} ", "pattern": f"^{o}{rest}(?= )", "rank": -i, "label": label, "sure": sure}
                          for i, (o, rest, label, sure) in enumerate(rules)])),
        "array<struct<opening:string,pattern:string,rank:int,label:string,sure:double>>")
    # Each part opens with a rule's first words, so this many parts hold the longest rule.
    reach = max(len(f"{o}{rest}".split(" ")) for o, rest, _, _ in rules) + 8

    def best(tail: Column) -> Column:
        return F.array_max(F.transform(
            F.filter(table, lambda r: F.startswith(tail, r["opening"])),
            lambda r: F.struct(_spaces(F.regexp_substr(tail, r["pattern"])).alias("spaces"), r["rank"].alias("rank"),
                               r["label"].alias("label"), r["sure"].alias("sure"))))

    tails = F.transform(F.sequence(F.lit(2), F.size(parts)),
                        lambda i: F.concat(F.array_join(F.slice(parts, i, reach), " "), F.lit(" ")))
    return F.transform(tails, best)


def _kept_matches(parts: Column, best: Column) -> Column:
    """Matches in text order, without those that end inside an earlier one."""

    def step(state: Column, i: Column) -> Column:
        own = F.element_at(best, i)
        end = state["at"] + own["spaces"] + 1
        new = F.coalesce(end > state["reach"], F.lit(False))
        found = F.struct(own["label"].alias("label"), state["at"].alias("start"), end.alias("end"), own["sure"].alias("sure"))
        return F.struct(
            (state["at"] + _spaces(F.element_at(parts, i + 1)) + 1).alias("at"),
            F.when(new, end).otherwise(state["reach"]).alias("reach"),
            F.when(new, F.concat(state["found"], F.array(found))).otherwise(state["found"]).alias("found"))

    start = F.struct(_spaces(F.element_at(parts, 1)).alias("at"), F.lit(0).alias("reach"),
                     F.array().cast(MATCHES).alias("found"))
    return F.aggregate(F.sequence(F.lit(1), F.size(best)), start, step)["found"]


def find_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with its licence statements; no Python runs on the data.

    ``n_words`` counts words of letters, digits and non-ASCII characters.
    ``phrases`` holds the start word of the first and the last of the
    ``PHRASES``, how many there are, and their labels; ``matches`` the rule
    matches with their label, word span (end exclusive) and confidence. A null
    text counts as empty. Repeated rows each get their own result; other
    columns are not read.
    """
    words = F.trim(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), NOT_WORDS, " "))
    docs = docs.select(F.col(key), F.concat(F.lit(" "), words, F.lit(" ")).alias("words"))
    openings = [*PHRASES, *(o for o, *_ in signature_rules())]
    docs = docs.select(
        key, F.when(F.col("words") == "  ", 0).otherwise(_spaces(F.col("words")) - 1).cast("long").alias("n_words"),
        F.when(F.rlike("words", F.lit("(?i)" + _gate(openings))), F.lower("words")).alias("words"))
    places = F.split("words", _gate(PHRASES))
    labels = F.filter(F.array(*[F.when(F.contains("words", F.lit(f" {p} ")), F.lit(label))
                                for p, label in PHRASES.items()]), lambda x: x.isNotNull())
    count = F.greatest(F.size(places) - 1, F.lit(0)).cast("long")
    found = F.struct(
        count.alias("n"), F.when(count > 0, _spaces(F.element_at(places, 1))).cast("long").alias("first"),
        F.when(count > 0, F.col("n_words") - _spaces(F.element_at(places, -1))).cast("long").alias("last"),
        F.coalesce(labels, F.array().cast("array<string>")).alias("labels"))
    parts = F.split("words", _gate(o for o, *_ in signature_rules()))
    docs = docs.select(key, "n_words", found.alias("phrases"), parts.alias("parts"))
    docs = docs.withColumn("best", F.when(F.size("parts") > 1, _best_matches(F.col("parts"))))
    matches = F.when(F.col("best").isNotNull(), _kept_matches(F.col("parts"), F.col("best")))
    return docs.select(key, "n_words", "phrases", F.coalesce(matches, F.array().cast(MATCHES)).alias("matches"))

"""Recognise licences in texts by their sentences, with SQL functions alone.

A text is normalised and searched for the known licence sentences; it becomes
the sequence of the identifiers found. A licence
rule is an ordered sequence of identifiers. Rules apply in order, longest
first; what a rule has matched, later ones no longer see.

Null and empty texts have no licence. Repeated rows are searched one by one;
an empty table gives an empty result. Columns other than doc_id and text are
ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TERMS = r"(?:the terms (?:and conditions )?of )?(?:version [0-9 ]+of )?(?:the |an? )?"
_UNDER = rf"(?<!\bnot |\bnever |\blonger |n t )(?:(?:licen[sc]ed|licen[sc]es this \w+ to you|released|distributed|published|provided|offered|available) under|governed by|covered by|subject to|spdx licen[sc]e identifier) {_TERMS}"
_FREE = rf"free software you can redistribute it and or modify it under {_TERMS}"
_CC = rf"{_UNDER}(?:cc|creative commons) (?:by|attribution)"
_NC, _SA, _ND = " (?:nc|non ?commercial)", " (?:sa|share ?alike)", r" (?:nd|no ?deriv\w*)"
_GPL, _LGPL, _AGPL = (rf"(?:gnu )?(?:{long}general public licen[sc]e|{short}gpl)" for long, short in (("", ""), ("(?:lesser |library )", "l"), ("affero ", "a")))

# Known sentences as patterns of normalised text: lower case, words and numbers
# only. What stands before and behind them in their sentence doesn't matter.
# What one has matched, later ones no longer see.
SENTENCES = {
    "apache_notice": f"{_UNDER}apache (?:software )?(?:licen[sc]e|[0-9])",
    "apache_compliance": "you may not use this file except in compliance with the license",
    "apache_copy": "you may obtain a copy of the license at",
    "apache_as_is": "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis without warranties or conditions of any kind either express or implied",
    "gpl_work": f"{_UNDER}{_GPL}",
    "gpl_program": f"{_FREE}{_GPL}",
    "gpl_warranty": "distributed in the hope that it will be useful but without any warranty",
    "lgpl_work": f"{_UNDER}{_LGPL}",
    "lgpl_program": f"{_FREE}{_LGPL}",
    "agpl_work": f"{_UNDER}{_AGPL}",
    "agpl_program": f"{_FREE}{_AGPL}",
    "mit_release": rf"released under {_TERMS}mit\b",
    "mit_license": rf"{_UNDER}mit\b",
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions",
    "mit_condition": "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "mit_warranty": "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement",
    "bsd_license": rf"{_UNDER}(?:(?:[0-9] clause|new|modified|revised|simplified) )?bsd\b",
    "bsd_grant": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd_source": "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "bsd_binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd_names": "neither the name of .{1,200}? may be used to endorse or promote products derived from this software without specific prior written permission",
    "mpl_terms": rf"{_UNDER}(?:mozilla public licen[sc]e|mpl\b)",
    "cc_by_nc_sa": f"{_CC}{_NC}{_SA}",
    "cc_by_nc_nd": f"{_CC}{_NC}{_ND}",
    "cc_by_nc": f"{_CC}{_NC}",
    "cc_by_sa": f"{_CC}{_SA}",
    "cc_by_nd": f"{_CC}{_ND}",
    "cc_by": rf"{_CC}\b",
    "cc_zero": rf"{_UNDER}(?:creative commons )?(?:cc0|cc zero|zero)\b",
    "isc_license": rf"{_UNDER}isc\b",
    "isc_grant": "permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted",
    "zlib_license": rf"{_UNDER}zlib\b",
    "zlib_grant": "permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely",
    "boost_license": rf"{_UNDER}(?:boost software licen[sc]e|bsl 1)\b",
    "boost_grant": "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license",
    "epl_terms": rf"{_UNDER}(?:eclipse public licen[sc]e|epl)\b",
    "eupl_terms": rf"{_UNDER}(?:european union public licen[sc]e|eupl)\b",
    "unlicense_terms": rf"{_UNDER}unlicen[sc]e\b",
    "unlicense_release": "this is free and unencumbered software released into the public domain",
    "all_rights": "allrightsreserved",
}

# Licence and the sentences that prove it, in this order. Other sentences may
# lie between them, but no other known one.
RULES = (
    ("apache", ("apache_notice", "apache_compliance", "apache_copy", "apache_as_is")),
    ("bsd-3-clause", ("bsd_grant", "bsd_source", "bsd_binary", "bsd_names")),
    ("bsd-2-clause", ("bsd_grant", "bsd_source", "bsd_binary")),
    ("mit", ("mit_grant", "mit_condition", "mit_warranty")),
    ("gpl", ("gpl_program", "gpl_warranty")),
    ("lgpl", ("lgpl_program", "gpl_warranty")),
    ("agpl", ("agpl_program", "gpl_warranty")),
    ("mit", ("mit_grant", "mit_condition")),
    ("apache", ("apache_notice",)),
    ("gpl", ("gpl_work",)),
    ("gpl", ("gpl_program",)),
    ("lgpl", ("lgpl_work",)),
    ("lgpl", ("lgpl_program",)),
    ("agpl", ("agpl_work",)),
    ("agpl", ("agpl_program",)),
    ("mit", ("mit_release",)),
    ("mit", ("mit_license",)),
    ("bsd", ("bsd_license",)),
    ("mpl", ("mpl_terms",)),
    ("cc-by", ("cc_by",)),
    ("cc-by-sa", ("cc_by_sa",)),
    ("cc-by-nc", ("cc_by_nc",)),
    ("cc-by-nd", ("cc_by_nd",)),
    ("cc-by-nc-sa", ("cc_by_nc_sa",)),
    ("cc-by-nc-nd", ("cc_by_nc_nd",)),
    ("cc0", ("cc_zero",)),
    ("isc", ("isc_grant",)),
    ("isc", ("isc_license",)),
    ("zlib", ("zlib_grant",)),
    ("zlib", ("zlib_license",)),
    ("boost", ("boost_grant",)),
    ("boost", ("boost_license",)),
    ("epl", ("epl_terms",)),
    ("eupl", ("eupl_terms",)),
    ("unlicense", ("unlicense_release",)),
    ("unlicense", ("unlicense_terms",)),
    ("proprietary", ("all_rights",)),
)

# The copyright line of a full notice often reserves all rights; the notice then
# grants them.
RULES = tuple((name, ids) for name, rule in RULES for ids in ([("all_rights", *rule), rule] if len(rule) > 1 else [rule]))

# Only texts with one of these words can hold a known sentence.
_CUE = r"(?i)licen[sc]|permission|unencumbered|redistribut|reserved|(?:released|distributed|published|provided|offered|available)\W+under|(?:governed|covered)\W+by|subject\W+to"
# A field named licence states one, and so does each side of a choice of two.
_FIELD = r"(?i)\blicen[sc]e[\"']?[ \t]{0,8}[:=][ \t]{0,8}[\"'(]{0,2}(?=[a-z])"
_NAMES = r"(?:MIT|Apache|BSD|[AL]?GPL|MPL|ISC|Zlib|BSL|EPL|EUPL|CC0|Unlicense)"
_CHOICE = rf"(?<=\b{_NAMES}[-A-Za-z0-9.+]{{0,20}}) (?:OR|AND) (?={_NAMES}\b)"
# This one is too short to be looked for inside other sentences; it stands alone
# or ends a copyright line.
_GAP = r"[^\p{L}0-9]{1,20}"
_RESERVED = rf"(^|\n|[.!?:;]\s|(?:copyright|\(c\)|©)[^\n]{{0,200}}?[^\p{{L}}0-9])((?:{_GAP})?)all{_GAP}rights{_GAP}reserved(?=[.!?:;]?(?:\s*$|[^\p{{L}}0-9\n]{{0,20}}\n)|[.!?:;]\s)"


def normalised(text: Column) -> Column:
    """Lower case, with anything but letters and digits as single spaces. This
    also drops the marks of comments; some are words at the start of a line."""
    stated = F.regexp_replace(F.regexp_replace(text, _FIELD, " licensed under "), _CHOICE, " licensed under ")
    marked = F.regexp_replace(F.lower(stated), _RESERVED, "$1$2 allrightsreserved ")
    return F.regexp_replace(marked, r"[^\p{L}0-9]+(?:(?<=\n[ \t]{0,20})(?:rem|dnl)\b[^\p{L}0-9]*)?", " ")


def _identifiers(text: Column) -> Column:
    marked = F.when(text.rlike(_CUE), normalised(text)).otherwise("")
    for name, pattern in SENTENCES.items():
        marked = F.regexp_replace(marked, rf"\b(?:{pattern})", f"<{name}>")
    return F.regexp_extract_all(marked, F.lit("<([a-z_]+)>"), F.lit(1))


def find_licenses(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, ``sentences`` (identifiers of the licence sentences,
    in order) and ``licenses`` (what the rules make of them, without repeats,
    in rule order)."""
    text = F.coalesce("text", F.lit(""))
    found = docs.select("doc_id", _identifiers(text).alias("sentences"))
    rules = F.array(*[F.struct(F.lit(name).alias("name"), F.lit("".join(f"<{s}>" for s in ids)).alias("ids")) for name, ids in RULES])
    sequence = F.concat(F.lit(""), F.array_join(F.transform("sentences", lambda s: F.concat(F.lit("<"), s, F.lit(">"))), ""))

    def apply(done: Column, rule: Column) -> Column:
        matched = F.contains(done["left"], rule["ids"])
        return F.struct(
            F.when(matched, F.replace(done["left"], rule["ids"], F.lit("|"))).otherwise(done["left"]).alias("left"),
            F.when(matched, F.array_union(done["names"], F.array(rule["name"]))).otherwise(done["names"]).alias("names"),
        )

    start = F.struct(sequence.alias("left"), F.expr("CAST(array() AS array<string>)").alias("names"))
    matched = F.when(F.size("sentences") > 0, F.aggregate(rules, start, apply, lambda done: done["names"]))
    return found.select("doc_id", "sentences", F.coalesce(matched, F.expr("CAST(array() AS array<string>)")).alias("licenses"))

"""Find license statements with ordered signature rules.

Texts are reduced to lower-case words joined by single spaces, so that rules need
not care about case, punctuation or line breaks.  A few keywords decide whether a text
can hold any license at all; each rule then runs only where its own keyword occurs.
Where detections overlap, those that lie inside another one of equal or higher
priority give way to it.
"""

from __future__ import annotations

import json
import re
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.expressions import let, places
from marketlake.llm.tables import ascii_lower, documents

#: Phrases that always count, and their labels.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

#: Signatures over normalised text.  Each line: label; keyword; patterns.  Patterns are
#: anchored at word boundaries; V stands for an optional "version" before a number.
SIGNATURES = """
gpl-1.0; general public; gnu (general public license|gpl) V1( 0)?; gpl V1( 0)?( only| or later)?
gpl-2.0; general public; gnu general public license V2( 0)?; version 2 of the gnu general public license; general public license as published by the free software foundation (either )?version 2
gpl-2.0; gpl; gpl ?V2( 0)?( only| or later)?; gplv2( only| or later)?
gpl-3.0; general public; gnu general public license V3( 0)?; version 3 of the gnu general public license; general public license as published by the free software foundation (either )?version 3
gpl-3.0; gpl; gpl ?V3( 0)?( only| or later)?; gplv3( only| or later)?
lgpl-2.0; library general public; gnu library general public license( V2( 0)?)?
lgpl-2.1; lesser general public; gnu lesser general public license V2 1; version 2 1 of the gnu lesser general public license
lgpl-2.1; lgpl; lgpl ?V2 1( only| or later)?; lgplv2 1
lgpl-3.0; lesser general public; gnu lesser general public license V3( 0)?; version 3 of the gnu lesser general public license
lgpl-3.0; lgpl; lgpl ?V3( 0)?( only| or later)?; lgplv3
lgpl; lesser general public; gnu lesser general public license
agpl-3.0; affero; gnu affero general public license( V3( 0)?)?; affero gpl( V3( 0)?)?; affero general public license
agpl-3.0; agpl; agpl ?(V3( 0)?)?( only| or later)?; agplv3
gfdl-1.3; free documentation; gnu free documentation license( V1 3)?; gfdl( V1 3)?
apache-1.1; apache; apache (software )?license V1 1
apache-2.0; apache; licensed under the apache license V2( 0)?; apache (software )?license V2( 0)?; apache org licenses license 2 0; apache 2 0 licen[cs]e; apache 2( 0)?
mit; permission is hereby granted; permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
mit; mit; the mit licen[cs]e( mit)?; mit x11 licen[cs]e; released under (the )?mit; licensed under (the )?mit( licen[cs]e)?; opensource org licenses mit
mit-0; mit; mit no attribution( licen[cs]e)?; mit 0
isc; isc; isc licen[cs]e; licensed under (the )?isc
isc; permission to use; permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
bsd-2-clause; bsd; bsd 2 clause( licen[cs]e)?; simplified bsd licen[cs]e; freebsd licen[cs]e; 2 clause bsd( licen[cs]e)?
bsd-3-clause; bsd; bsd 3 clause( licen[cs]e)?; (new|modified|revised) bsd licen[cs]e; 3 clause bsd( licen[cs]e)?
bsd-4-clause; bsd; bsd 4 clause( licen[cs]e)?; original bsd licen[cs]e; 4 clause bsd( licen[cs]e)?
bsd; bsd; bsd licen[cs]e; bsd style licen[cs]e; licensed under (the )?bsd
bsd; redistribution and use; redistribution and use in source and binary forms with or without modification are permitted
0bsd; bsd; bsd zero clause( licen[cs]e)?; 0bsd; zero clause bsd
mpl-1.1; mozilla; mozilla public licen[cs]e V1 1; mpl V1 1
mpl-2.0; mozilla; mozilla public licen[cs]e( V2( 0)?)?; mozilla org mpl 2 0
mpl-2.0; mpl; mpl V2( 0)?
epl-1.0; eclipse; eclipse public licen[cs]e V1( 0)?
epl-2.0; eclipse; eclipse public licen[cs]e( V2( 0)?)?
cpl-1.0; common public; common public licen[cs]e( V1( 0)?)?
cddl-1.0; common development; common development and distribution licen[cs]e( V1( 0)?)?
cddl-1.0; cddl; cddl( V1( 0)?)?
eupl-1.2; european union public; european union public licen[cs]e( V1 2)?; eupl( V1 2)?
osl-3.0; open software; open software licen[cs]e( V3( 0)?)?
afl-3.0; academic free; academic free licen[cs]e( V3( 0)?)?
artistic-2.0; artistic; artistic licen[cs]e( V2( 0)?)
artistic-1.0; artistic; artistic licen[cs]e( V1( 0)?)?; perl artistic licen[cs]e
bsl-1.0; boost; boost software licen[cs]e( V1( 0)?)?
busl-1.1; business source; business source licen[cs]e( V1 1)?
sspl-1.0; server side public; server side public licen[cs]e( V1)?
elastic-2.0; elastic; elastic licen[cs]e( V2( 0)?)?
zlib; zlib; zlib licen[cs]e; zlib libpng licen[cs]e
libpng; libpng; libpng licen[cs]e
unlicense; unlicen; the unlicense; unlicense org; licensed under (the )?unlicense
unlicense; public domain; this is free and unencumbered software released into the public domain
wtfpl; what the fuck; do what the fuck you want to public licen[cs]e
wtfpl; wtfpl; wtfpl( V2)?
beerware; beer; beer ware licen[cs]e; beerware
openssl; openssl; openssl licen[cs]e
php-3.01; php; php licen[cs]e( V3 01?)?
python-2.0; python; python software foundation licen[cs]e( V2)?; psf licen[cs]e
ruby; ruby; ruby licen[cs]e
postgresql; postgresql; postgresql licen[cs]e
ncsa; illinois; university of illinois ncsa open source licen[cs]e; illinois open source licen[cs]e
w3c; w3c; w3c software (notice and )?licen[cs]e; w3c document licen[cs]e
ofl-1.1; open font; sil open font licen[cs]e( V1 1)?; open font licen[cs]e
ms-pl; microsoft public; microsoft public licen[cs]e; ms pl
ms-rl; microsoft reciprocal; microsoft reciprocal licen[cs]e; ms rl
odbl-1.0; open database; open (data commons )?open database licen[cs]e( V1( 0)?)?; open database licen[cs]e
odc-by-1.0; open data commons; open data commons attribution licen[cs]e( V1( 0)?)?
pddl-1.0; public domain dedication; (open data commons )?public domain dedication and licen[cs]e
ogl-3.0; open government; open government licen[cs]e( V3( 0)?)?
cc0-1.0; cc0; cc0( 1 0)?( universal)?; creative commons cc0
cc0-1.0; creative commons; creative commons zero( V1 0)?; creativecommons org publicdomain zero 1 0
cc-pdm; public domain; public domain mark( 1 0)?; creativecommons org publicdomain mark 1 0
cc-by-nc-nd; nd; cc by nc nd( [1-4] [05])?; creativecommons org licenses by nc nd [1-4] [05]; attribution non ?commercial no ?deriv(ative)?s?( works)?( [1-4] [05])?
cc-by-nc-sa; sa; cc by nc sa( [1-4] [05])?; creativecommons org licenses by nc sa [1-4] [05]
cc-by-nc-sa; share; attribution non ?commercial share ?alike( [1-4] [05])?
cc-by-nc; nc; cc by nc( [1-4] [05])?; creativecommons org licenses by nc [1-4] [05]
cc-by-nc; commercial; attribution non ?commercial( [1-4] [05])?
cc-by-nd; nd; cc by nd( [1-4] [05])?; creativecommons org licenses by nd [1-4] [05]
cc-by-nd; deriv; attribution no ?deriv(ative)?s?( works)?( [1-4] [05])?
cc-by-sa; sa; cc by sa( [1-4] [05])?; creativecommons org licenses by sa [1-4] [05]
cc-by-sa; share; attribution share ?alike( [1-4] [05])?
cc-by; creative; creative commons attribution( [1-4] [05])?( international| unported)?; creativecommons org licenses by [1-4] [05]
cc-by; cc by; cc by [1-4] [05]
creative-commons; creative; creative commons licen[cs]e; licensed under (a )?creative commons
public-domain; public domain; (is|are|released|dedicated|placed) (in|to|into) the public domain
all-rights-reserved; all rights reserved; all rights reserved
proprietary; proprietary; proprietary and confidential; proprietary licen[cs]e
"""

#: A text without any of these holds nothing that a phrase or signature could match.
KEYWORDS = ("licen", "general public", "cc by", "cc0", "gpl", "apache 2", "bsd", "mpl", "cddl", "wtfpl", "mit", "ms pl",
            "ms rl", "eupl", "gfdl", "beerware", "permission", "redistribution", "creative", "public domain",
            "attribution", "all rights reserved", "proprietary")


class Signature(NamedTuple):
    label: str
    keyword: str
    pattern: str
    priority: int


def signatures() -> list[Signature]:
    """The rules in order: identifier tags before written-out notices; earlier lines first."""
    found = []
    for line in SIGNATURES.strip().splitlines():
        label, keyword, *patterns = (part.strip() for part in line.split(";"))
        found += [(label, keyword, "(?<= )(" + p.replace("V", "(v|version )?") + ")(?= )") for p in patterns]
    tags = [(label, "spdx", "(?<= )spdx license identifier " + re.sub(r"[^a-z0-9]+", " ", label) + "( only| or later)?(?= )")
            for label in dict.fromkeys(f[0] for f in found)]
    return [Signature(*rule, priority) for priority, rule in enumerate(tags + found)]


def normalised(text: Column) -> Column:
    """Lower-case words (letters, digits and all beyond ASCII), each with a space before and after."""
    bare = F.regexp_replace(ascii_lower(F.coalesce(text, F.lit(""))), "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+", " ")
    return F.regexp_replace(F.concat(F.lit(" "), bare, F.lit(" ")), "^ +| +$", " ")


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _phrase_places(text: Column) -> Column:
    """Per phrase: label, places, first and last word; ``text`` has single spaces."""
    wide = F.replace(text, F.lit(" "), F.lit("  "))

    def one(wide: Column, phrase: str, label: str) -> Column:
        there = " " + phrase.replace(" ", "  ") + " "
        n = (F.length(wide) - F.length(F.replace(wide, F.lit(there), F.lit("")))) / len(there)
        before = F.substring(wide, F.lit(1), F.instr(wide, F.lit(there)))
        after = F.substring(F.reverse(wide), F.lit(1), F.instr(F.reverse(wide), F.lit(there[::-1])))
        words = _spaces(wide) / 2 - 1
        return F.struct(F.lit(label).alias("label"), n.cast("long").alias("n"),
                        (_spaces(before) / 2 - 1).cast("long").alias("first"),
                        (words - (_spaces(after) / 2 - 1) - len(phrase.split())).cast("long").alias("last"))
    return let(wide, lambda t: F.filter(F.array(*(one(t, *p) for p in PHRASES.items())), lambda p: p.n > 0))


def _detections(text: Column) -> Column:
    """Where the rules match: an array of start, end, priority and label of each place.

    The rules travel as one constant array, so that the plan stays small.
    """
    rules = F.from_json(F.lit(json.dumps([rule._asdict() for rule in signatures()])),
                        "array<struct<label:string,keyword:string,pattern:string,priority:int>>")

    def matches(rule: Column) -> Column:
        return F.transform(places(text, rule.pattern), lambda x: F.struct(
            x.start.alias("start"), x.stop.alias("stop"), rule.priority.alias("priority"), rule.label.alias("label")))
    return F.flatten(F.transform(F.filter(rules, lambda r: F.contains(text, r.keyword)), matches))


def _unsuppressed(spans: Column) -> Column:
    """Detections that no longer one contains, nor an equally long one of higher priority."""
    def gives_way(a: Column, b: Column) -> Column:
        longer = b.stop - b.start > a.stop - a.start
        return (b.start <= a.start) & (b.stop >= a.stop) & (longer | (b.priority < a.priority))
    return F.filter(spans, lambda a: ~F.exists(spans, lambda b: gives_way(a, b)))


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_words, phrases, detections`` for every row.

    ``phrases`` holds the label, number of places and first and last word index of each
    of ``PHRASES`` in the text.  ``detections`` holds the signature matches left after
    suppression; ``start`` and ``stop`` count characters of the normalised text.  NULL
    and empty texts have no words and empty lists.  Rows are judged one by one,
    so repeated rows get equal results; other columns are ignored.
    """
    rows = docs.select(docs[id_col].alias("doc_id"), F.explode(F.array(normalised(docs[text_col]))).alias("t"))
    t = F.col("t")
    maybe = reduce(lambda a, b: a | b, (F.contains(t, F.lit(k)) for k in KEYWORDS))
    found = F.when(maybe, F.struct(_phrase_places(t).alias("phrases"), let(_detections(t), _unsuppressed).alias("detections")))
    rows = rows.select("doc_id", F.greatest(_spaces(t) - 1, F.lit(0)).cast("long").alias("n_words"),
                       F.explode(F.array(found)).alias("found"))
    return rows.select("doc_id", "n_words", F.coalesce("found.phrases", F.array()).alias("phrases"),
                       F.coalesce("found.detections", F.array()).alias("detections"))


def license_statements(spark: SparkSession, source_dir: str) -> DataFrame:
    """The license phrases and statements of every document."""
    found = find_licenses(documents(spark, source_dir))
    base, more = F.col("phrases"), F.col("detections")
    labels = F.array_union(F.transform(base, lambda p: p.label), F.transform(more, lambda d: d.label))
    longest = F.array_max(F.transform(more, lambda d: d.stop - d.start))
    return found.select(
        "doc_id", "n_words",
        F.aggregate(base, F.lit(0).cast("long"), lambda n, p: n + p.n).alias("n_base"),
        F.array_min(F.transform(base, lambda p: p["first"])).alias("first_word"),
        F.array_max(F.transform(base, lambda p: p["last"])).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(F.transform(base, lambda p: p.label))), ",").alias("base_labels"),
        F.array_join(F.array_sort(labels), ",").alias("labels"),
        F.when(F.size(base) > 0, 1.0).when(F.size(more) > 0, F.least(longest / 40.0, F.lit(0.95)))
        .otherwise(0.0).alias("score"))

"""License notices in text, found by ordered signature rules."""

from __future__ import annotations

import json
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketweave.llm.spans import match_spans

#: Phrases every scan reports, and their labels.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Label, beginnings of words of which every name of it has at least one, and patterns of its names in lower-case words.
NAMES = (
    ("mit", "mit expat", "(?:mit|expat)(?: x11)?"),
    ("apache-2", "apache", "apache(?: software)?(?: license)?(?: version)?(?: v)? ?2(?: 0)?"),
    ("apache-1.1", "apache", "apache(?: software)?(?: license)?(?: version)? 1 1"),
    ("bsd-2-clause", "bsd freebsd", "(?:simplified bsd|freebsd|bsd 2 clause|2 clause bsd|two clause bsd)"),
    ("bsd-3-clause", "bsd", "(?:new bsd|revised bsd|modified bsd|bsd 3 clause|3 clause bsd|three clause bsd)"),
    ("bsd-4-clause", "bsd", "(?:original bsd|bsd 4 clause|4 clause bsd)"),
    ("bsd", "bsd", "bsd(?: style)?"),
    ("isc", "isc", "isc"),
    ("gpl-2", "gpl general", "(?:gnu )?(?:general public license|gpl)(?: version| v)? ?v?2(?: 0)?"),
    ("gpl-3", "gpl general", "(?:gnu )?(?:general public license|gpl)(?: version| v)? ?v?3(?: 0)?"),
    ("gpl", "gnu", "gnu (?:general public license|gpl)"),
    ("lgpl-2.1", "lgpl lesser", "(?:gnu )?(?:lesser general public license|lgpl)(?: version| v)? ?v?2 1"),
    ("lgpl-3", "lgpl lesser", "(?:gnu )?(?:lesser general public license|lgpl)(?: version| v)? ?v?3(?: 0)?"),
    ("lgpl", "lesser", "(?:gnu )?lesser general public license"),
    ("agpl-3", "affero", "(?:gnu )?affero general public license(?: version| v)? ?v?3(?: 0)?"),
    ("agpl", "affero", "(?:gnu )?affero general public license"),
    ("mpl-1.1", "mozilla", "mozilla public license(?: version| v)? 1 1"),
    ("mpl-2", "mozilla", "mozilla public license(?: version| v)? 2(?: 0)?"),
    ("epl-1", "eclipse", "eclipse public license(?: version| v)? 1(?: 0)?"),
    ("epl-2", "eclipse", "eclipse public license(?: version| v)? 2(?: 0)?"),
    ("cddl-1", "cddl common", "(?:cddl|common development and distribution license)(?: version| v)?(?: 1(?: 0)?)?"),
    ("cpl-1", "common", "common public license(?: version| v)?(?: 1(?: 0)?)?"),
    ("artistic-2", "artistic", "artistic(?: license)?(?: version| v)? 2(?: 0)?"),
    ("artistic-1", "artistic", "artistic(?: license)?(?: version| v)? 1(?: 0)?"),
    ("zlib", "zlib", "zlib(?: libpng)?"),
    ("boost-1", "boost", "boost(?: software)?(?: license)?(?: version| v)? ?1(?: 0)?"),
    ("unlicense", "unlicense", "unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("python-2", "python", "python software foundation"),
    ("openssl", "openssl", "openssl"),
    ("postgresql", "postgresql", "postgresql"),
    ("ofl-1.1", "ofl open", "(?:sil )?(?:ofl|open font)(?: license)?(?: version| v)? 1 1"),
    ("odbl", "database", "open database"),
    ("cc0", "cc0", "(?:creative commons )?cc0(?: 1 0)?"),
    ("cc-by-nc-nd", "cc creative", "(?:cc by nc nd|creative commons attribution non ?commercial no ?deriv(?:ative)?s?)(?: [234] [05])?"),
    ("cc-by-nc-sa", "cc creative", "(?:cc by nc sa|creative commons attribution non ?commercial share ?alike)(?: [234] [05])?"),
    ("cc-by-nc", "cc creative", "(?:cc by nc|creative commons attribution non ?commercial)(?: [234] [05])?"),
    ("cc-by-nd", "cc creative", "(?:cc by nd|creative commons attribution no ?deriv(?:ative)?s?)(?: [234] [05])?"),
    ("cc-by-sa", "cc creative", "(?:cc by sa|creative commons attribution share ?alike)(?: [234] [05])?"),
    ("cc-by", "cc", "cc by(?: [234] [05])"),
)
#: How a notice speaks of a license: pattern around the name, priority (higher wins) and confidence.
CONTEXTS = (
    ("spdx license identifier {}", 6, 0.99),
    ("(?:licensed|released|distributed|published|available|provided) under(?: the)?(?: terms(?: and conditions)? of(?: the)?)? {}(?: licen[sc]e)?", 5, 0.95),
    ("(?:subject to|governed by|covered by)(?: the)?(?: terms of(?: the)?)? {}(?: licen[sc]e)?", 4, 0.9),
    ("under(?: the)? {} licen[sc]e", 4, 0.9),
    ("licen[sc]e(?: is)? {}", 3, 0.7),
    ("{} licen[sc]e", 2, 0.6),
    ("(?:full text of|copy of|see|read)(?: the)? {}(?: licen[sc]e)", 1, 0.5),
)
#: Without one of these, no rule can match.
KEYWORDS = r" (?:licen[sc]\w*|under|spdx|subject|governed|covered) "
RULE = "array<struct<label:string,words:array<string>,regex:string,priority:int,confidence:double>>"


def rules() -> Iterator[dict]:
    """One rule for each license name in each context."""
    for label, words, name in NAMES:
        for around, priority, confidence in CONTEXTS:
            yield {"label": label, "words": [f" {w}" for w in words.split()], "regex": f" {around.format(name)}(?= )", "priority": priority, "confidence": confidence}


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def find_licenses(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Words are runs of digits, letters (A-Z lower-cased) and
    non-ASCII characters; a null text has none.  The base columns count the places of PHRASES and give the first and last one by
    number of their first word (null without any).  ``labels`` adds those of :func:`rules`.  A rule is tried only
    where one of its words occurs.  Of detections of which one lies within the other, the one of higher priority
    stays, or else the longer.  ``score`` is the confidence of the surest detection, 1 for a phrase, 0 without any.
    """
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    words = F.trim(F.regexp_replace(F.translate(F.coalesce(F.col("text").cast("string"), F.lit("")), upper, lower), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " "))
    docs = docs.select(F.col("doc_id").cast("long"), F.concat(F.lit(" "), words, F.lit(" ")).alias("words"))
    text = F.col("words")
    phrase = f" (?:{'|'.join(PHRASES)})(?= )"
    base = match_spans(text, phrase)
    n_words = F.when(text == "  ", 0).otherwise(_spaces(text) - 1)

    table = F.from_json(F.lit(json.dumps(list(rules()))), RULE)
    tried = F.filter(table, lambda r: F.exists(r["words"], lambda w: F.contains(text, w)))
    detected = F.flatten(F.transform(tried, lambda r: F.transform(match_spans(text, r["regex"]), lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), r["label"].alias("label"), r["priority"].alias("priority"), r["confidence"].alias("confidence")))))
    none = F.array().cast("array<struct<start:int,end:int,label:string,priority:int,confidence:double>>")
    found = docs.select("doc_id", n_words.cast("long").alias("n_words"), base.alias("base"),
                        F.when(text.rlike(KEYWORDS), detected).otherwise(none).alias("detected"), "words")

    def hidden(d: Column) -> Column:
        def over(e: Column) -> Column:
            nested = ((e["start"] <= d["start"]) & (d["end"] <= e["end"])) | ((d["start"] <= e["start"]) & (e["end"] <= d["end"]))
            longer = (e["end"] - e["start"]) > (d["end"] - d["start"])
            return nested & ((e["priority"] > d["priority"]) | ((e["priority"] == d["priority"]) & longer))
        return F.exists("detected", over)

    labels = F.create_map(*[F.lit(x) for pair in PHRASES.items() for x in pair])
    base_labels = F.array_sort(F.array_distinct(F.transform("base", lambda s: F.get(F.map_values(F.map_filter(labels, lambda k, v: k == F.trim(s["value"]))), F.lit(0)))))
    found = found.select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"), base_labels.alias("base_labels"),
        F.when(F.size("base") > 0, _spaces(F.substring(F.col("words"), F.lit(1), F.try_element_at("base", F.lit(1))["start"]))).cast("long").alias("first_word"),
        F.when(F.size("base") > 0, _spaces(F.substring(F.col("words"), F.lit(1), F.try_element_at("base", F.lit(-1))["start"]))).cast("long").alias("last_word"),
        F.filter("detected", lambda d: ~hidden(d)).alias("kept"))
    return found.select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", F.array_join("base_labels", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("base_labels", F.transform("kept", lambda d: d["label"]))), ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce(F.array_max(F.transform("kept", lambda d: d["confidence"])), F.lit(0.0))).alias("score"))

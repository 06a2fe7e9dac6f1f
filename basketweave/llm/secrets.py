"""Secrets in text: known formats, and strings that pass for random."""

from __future__ import annotations

from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketweave.llm.spans import match_spans

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
KINDS = ("assign", "access", "hex", "random")
#: Strings worth testing: 20 or more characters with a digit among them, between other characters.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_-]{20,}=*(?![A-Za-z0-9+/_=-])"
#: Encodings by falling strictness: pattern and alphabet.
ENCODINGS = (
    (r"^[0-9a-f]+$", "0123456789abcdef"),
    (r"^[0-9A-F]+$", "0123456789ABCDEF"),
    (r"^[A-Z2-7]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    (r"^[0-9a-z]+$", "0123456789abcdefghijklmnopqrstuvwxyz"),
    (r"^[0-9A-Za-z]+$", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"),
    (r"", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz+/-_"),
)
#: Ordinary names: letters of either case, digits as 0 and other characters as -, and for each character the half bits
#: that each next one takes, rounded down.  Counted over the 50,000 different names and words of Python's standard library.
SYMBOLS, HALF_BITS = "abcdefghijklmnopqrstuvwxyz0-", "0123456789abcdefghijklmnopqrstuvwxyz"
NEXT = (
    "f978fe9gahc687h9h575badccgih5bac7dfe79g5cd7ag88c6hgg8efd6fbc6df69h78de4eg8b69fhhchhd8dc94cef6fg9ee7eha9c8fffdhf9"
    "8e87bacfehg9a6eac567ebc9chja7ebb86ef4hh8ee5fh7a98hfhcifcaedd3fb87hh9b8adi77b9eghgeja3fed4fgf7ieccd5fh9c8bhgheglb"
    "aa89aa9hfhe8847aga76gbhbianh6i9e4dif9g8dfg69ie7f4ifieihc9ebc3abe6hg9eacdfb7ccfagehl96dd93dff5hf7fe6chfa89egh9gmc"
    "4afd3fgg7hfbad66if9caghhdilc7f866a6f9hcceb8cge75abghfhlbbb87fbbgdhb984a8i5988b9dhgld5fcc5dfc8if7fe68g6a7aefh9ikc"
    "ddceffgfghi9gafca99e1fghiiid6eaa4dag6iccab6di978bcehahmcag9e4ed97hcbde98ed748fegahma7ebc4dg75hfbce8ch799afeg9fla"
    "a9ac8bch9ig685c7i776eghfhgde4eef1eef6idedebehdefghehgghe5ecc7eg95hgbc77di68dfgcdhglabd7c8agd8ihcafd7hec5eegbagaa"
    "ccbc9cfeaih998c5gb66edbgcdj87gce1dhc6iicbe8ciedfdiehdegdabb9bbhhhhhgggfhihfghih7hh7c997898aa8fd899a8e968bbaefeec")
#: Chance, at even odds, that a string reported as random is an ordinary name; p-value under which a string is too regular to be random.
FALSE_SHARE, LEAST_P = 0.1, 1e-6
PLACEHOLDER = "[secret]"


def _tail(z: Column) -> Column:
    """Chance that a standard normal value exceeds z (error below 0.0002)."""
    return 1 / (1 + F.exp(F.greatest(F.least(1.5976 * z + 0.07056 * z * z * z, F.lit(700.0)), F.lit(-700.0))))


def randomness(string: Column) -> Column:
    """p-value of a string under the hypothesis that its characters are random in its encoding.

    Combines a chi-squared test of the alphabet's uniformity, a runs test about the alphabet's middle and a
    test of serial correlation.
    """
    body = F.regexp_replace(string, "=+$", "")
    alphabet = F.coalesce(*[F.when(F.rlike(body, F.lit(p)), F.lit(a)) for p, a in ENCODINGS])
    facts = F.struct(F.length(alphabet).cast("double").alias("k"),
                     F.transform(F.split(body, ""), lambda c: F.instr(alphabet, c).cast("double") - 1).alias("codes"))

    def test(x: Column) -> Column:
        k, codes, n = x["k"], x["codes"], F.size(x["codes"]).cast("double")
        squares = F.aggregate(F.array_distinct(codes), F.lit(0.0), lambda s, c: s + F.pow(F.size(F.filter(codes, lambda v: v == c)).cast("double"), F.lit(2.0)))
        uniform = (squares * k / n - n - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n)
        middle = (k - 1) / 2
        pairs = F.zip_with(F.slice(codes, F.lit(1), F.size(codes) - 1), F.slice(codes, F.lit(2), F.size(codes) - 1), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
        changes = F.size(F.filter(pairs, lambda p: (p["a"] > middle) != (p["b"] > middle))).cast("double")
        runs = (changes - (n - 1) / 2) / F.sqrt((n - 1) / 4)
        products = F.aggregate(pairs, F.lit(0.0), lambda s, p: s + (p["a"] - middle) * (p["b"] - middle))
        serial = products / F.sqrt(n - 1) / ((k * k - 1) / 12)
        least = F.least(_tail(uniform), 2 * _tail(F.abs(runs)), 2 * _tail(F.abs(serial)))
        return 1 - F.pow(1 - F.least(least, F.lit(1.0)), F.lit(3.0))

    return F.element_at(F.transform(F.array(facts), test), 1)


def evidence(string: Column) -> Column:
    """Bits by which a string is likelier as random characters of its encoding than as an ordinary name.

    A name of the model that NEXT describes has b bits or more with a chance of at most 2 ** -b.
    """
    body = F.regexp_replace(string, "=+$", "")
    size = F.coalesce(*[F.when(F.rlike(body, F.lit(p)), F.lit(float(len(a)))) for p, a in ENCODINGS])
    folded = F.translate(F.lower(body), "123456789+/_", "000000000---")

    def half_bits(i: Column) -> Column:
        row, column = (F.instr(F.lit(SYMBOLS), F.substring(folded, at, F.lit(1))) - 1 for at in (i, i + 1))
        return F.instr(F.lit(HALF_BITS), F.substring(F.lit(NEXT), row * len(SYMBOLS) + column + 1, F.lit(1))) - 1

    steps = F.length(body) - 1
    letters = F.aggregate(F.sequence(F.lit(1), steps), F.lit(0), lambda total, i: total + half_bits(i)) / 2
    cases = 4 * F.regexp_count(body, F.lit("(?<=[a-z])[A-Z]")) + F.regexp_count(body, F.lit("(?<=[^a-z])[A-Za-z]"))
    return letters + cases - steps * F.log2(size) - log2(len(ENCODINGS))


def find_secrets(docs: DataFrame, carry: bool = False) -> DataFrame:
    """Per document: doc_id and ``spans`` (start, kind, end, name) in order; with ``carry`` also ``row``, all columns of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``; a null text counts as empty and has no spans.  Other columns are ignored.  Kinds: ``assign``
    (a value of 6 or more characters given to a password, token or key), ``access`` (access key ids), ``hex``
    (24 or more hexadecimal digits) and ``random``: strings that pass :func:`randomness`, are likelier random than
    ordinary by :func:`evidence` and lie apart from the other kinds.  Each string is judged on its own, so copies of it
    and other strings don't matter.
    """
    whole = [F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")] if carry else []
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))

    def spans(kind: int, found: Column) -> Column:
        return F.transform(found, lambda s: F.struct(s["start"].alias("start"), F.lit(kind).alias("kind"), s["end"].alias("end"), F.lit(KINDS[kind]).alias("name")))

    base = F.concat(spans(0, F.filter(match_spans(text, ASSIGN, 2), lambda s: F.length(s["value"]) >= 6)),
                    spans(1, match_spans(text, ACCESS)), spans(2, match_spans(text, HEX)))
    least = log2((1 - FALSE_SHARE) / FALSE_SHARE)
    random = F.filter(match_spans(text, CANDIDATE), lambda s: (evidence(s["value"]) >= least) & (randomness(s["value"]) >= LEAST_P))
    scanned = docs.select(F.col("doc_id").cast("long"), *whole, base.alias("base"), random.alias("random"))
    apart = F.filter("random", lambda t: ~F.exists("base", lambda b: (b["start"] < t["end"]) & (t["start"] < b["end"])))
    return scanned.select("doc_id", *(["row"] if carry else []), F.sort_array(F.concat("base", spans(3, apart))).alias("spans"))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["name"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact(text: Column, spans: Column) -> Column:
    """Text with each span, and spans that overlap, replaced by PLACEHOLDER."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, s: Column) -> Column:
        before = F.substring(text, state["at"] + 1, s["start"] - state["at"])
        out = F.when(s["start"] >= state["at"], F.concat(state["out"], before, F.lit(PLACEHOLDER))).otherwise(state["out"])
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), out.alias("out"))

    rest = F.aggregate(spans, start, step, lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, rest).otherwise(text)

"""Token files, repeating stretches and source audits against direct readings of their definitions, on made-up texts."""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from basketweave.llm import divergence, packing, repetition, tokenfiles

ODD = ["", None, " ", "a  b \n\n c", "don't  stop\x1c now", "\u00e9t\u00e9 \u4f60\u597d \U0001f600", "<|endoftext|> end", "word " * 3000, "x" * 5000, " lead", "trail  "]


@pytest.fixture(scope="module")
def definition(spark):
    return packing.read_definition(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.mark.parametrize("ids", [[], [5], [7] * 1000, list(range(1500)), [3] * 511 + [2**32 - 1], [0, 50000] * 700])
def test_blocks_give_their_ids_back(ids):
    ids = np.array(ids, np.uint32)
    *index, data = tokenfiles.pack_blocks(ids)
    assert (tokenfiles.unpack_blocks(*index, np.frombuffer(data, np.uint8))[:len(ids)] == ids).all()


def test_token_files_hold_what_the_library_gives(spark, definition, scratch_dir):
    library = Tokenizer.from_str(definition)
    library.encode_special_tokens = True
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choice(["ab", "The", " ", " ", "\n", ".", "'s", "7", "\u00e9"]) for _ in range(60)) for _ in range(200)]
    rows = [(n, t, 9) for n, t in enumerate(texts)] + [(3, "again", 9), (None, "no id", 9)]
    tokenfiles.write_token_files(spark.createDataFrame(rows, "doc_id long, text string, start int").repartition(5), definition, f"{scratch_dir}/ids")
    got = sorted(tokenfiles.read_token_files(spark, f"{scratch_dir}/ids").collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in got] == sorted((r[0] for r in rows), key=lambda d: -1 if d is None else d)
    assert [r["start"] for r in got] == [sum(r["n_tokens"] for r in got[:i]) for i in range(len(got))]
    found = Counter((r["doc_id"], tuple(np.frombuffer(r["ids"], "<u4").tolist())) for r in got)
    assert found == Counter((d, (*library.encode(t or "", add_special_tokens=False).ids, 0)) for d, t, _ in rows)


def test_words_of_letters_are_encoded_like_any_text(definition):
    text = "Plain words, naïve ÇA 漢字 ʰ ªb ǅ e\u0301 กำ 12 ½ don't x's _a a\nb  c\td \x7f é"
    encoder, library = tokenfiles.ByteLevelEncoder(definition), Tokenizer.from_str(definition)
    for _ in range(2):  # at first, and from memory
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_no_documents_give_no_tokens(spark, definition, scratch_dir):
    tokenfiles.write_token_files(spark.createDataFrame([], "doc_id long, text string"), definition, f"{scratch_dir}/none")
    assert tokenfiles.read_token_files(spark, f"{scratch_dir}/none").count() == 0


def every_run(words, least, repeats):
    found = {}
    for period in range(1, len(words) // repeats + 1):
        at = period
        while at < len(words):
            end = at
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - at + period >= max(least, repeats * period):
                found.setdefault((at - period, end - at + period), period)
            at = max(end, at + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


@pytest.mark.parametrize("least, repeats", [(24, 3), (9, 3), (40, 5)])
def test_runs_equal_an_exhaustive_search(least, repeats):
    rng = random.Random(least)
    for _ in range(300):
        words = []
        for _ in range(rng.randint(0, 5)):
            part = [rng.randint(0, rng.choice([1, 2, 50])) for _ in range(rng.randint(1, 30))]
            words += (part * rng.randint(1, 10))[:rng.randint(1, 150)] + [rng.randint(0, 50) for _ in range(rng.randint(0, 4))]
        assert repetition.find_runs(np.array(words, np.int64), least, repeats) == every_run(words, least, repeats)


def test_repeats_are_collapsed_to_one_period(spark):
    rows = [(1, "start " + "a b c " * 20 + "end", "x"), (1, "start " + "a b c " * 20 + "end", "x"), (2, None, "x"), (3, " \t", "x"), (None, "no  repeats", "x"), (4, "z " * 200_000, "x")]
    got = repetition.collapse_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string")).collect()
    want = [(1, 62, [(1, 60, 3)], "start a b c end")] * 2 + [(2, 0, [], ""), (3, 0, [], ""), (None, 2, [], "no repeats"), (4, 200_000, [(0, 200_000, 1)], "z")]
    assert [(r["doc_id"], r["n_words"], [tuple(x) for x in r["runs"]], r["kept_text"]) for r in got] == want
    assert repetition.collapse_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def direct_audit(rows, least, top):
    counts, everywhere, documents = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        words = re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
        for held in (counts[lang or "", source or ""], everywhere[lang or ""]):
            held.update(words)
        documents[lang or ""].update(set(words))
    found = set()
    for lang, total in everywhere.items():
        kept = [t for t, n in documents[lang].items() if n >= least]

        def shares(held, kept=kept):
            size = sum(held[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (held[t] + 1) // size for t in kept}

        def rank(part, values, source, lang=lang):
            ordered = sorted(values, key=lambda v: (-v[1], v[0].encode()))
            return {(lang, source, part, item, value, i) for i, (item, value) in enumerate(ordered, 1)}

        of = {s: shares(c) for (x, s), c in counts.items() if x == lang}
        usual = shares(total)
        for source, p in of.items():
            found |= rank("pair", [(o, sum((p[t] - q[t]) ** 2 // q[t] for t in kept)) for o, q in of.items() if o != source], source)
            high = rank("term", [(t, (p[t] - usual[t]) ** 2 // usual[t]) for t in kept if counts[lang, source][t] and p[t] > usual[t]], source)
            found |= {r for r in high if r[-1] <= top}
    return found


def test_source_audit_equals_a_direct_count(spark):
    rng = random.Random(4)
    words = ["The", "the", "\u00c9t\u00e9", "\u00e9t\u00e9", "a1b", "x-y", "egg", "milk", "bread", "\u4f60\u597d"]
    rows = [(" ".join(rng.choices(words, range(1, 11), k=rng.randint(0, 30))), rng.choice(["en", "fr"]), rng.choice(["s1", "s1", "s2", "s3"])) for _ in range(60)]
    rows += [rows[0]] * 40 + [(rows[0][0], rows[0][1], "s2")] * 3 + [(None, None, None), ("", "en", "silent"), ("rare", "de", "only"), ("1 2 3", "de", "digits"), ("w " * 50_000, "en", None)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, source string, count int")
    assert {tuple(r) for r in divergence.audit_sources(docs, 3, 4).collect()} == direct_audit(rows, 3, 4)
    assert divergence.audit_sources(docs.limit(0)).count() == 0

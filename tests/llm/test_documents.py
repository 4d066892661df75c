"""The document operators against plain Python, on small made-up texts with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from flightlake.llm.decontamination import benchmark_leaks
from flightlake.llm.encoders import piece_encoder, tokenizer_path, word_encoder
from flightlake.llm.language_id import UNKNOWN, PairwiseMachines, fit_language_model, identify_languages
from flightlake.llm.near_dedup import near_duplicates
from flightlake.llm.packing import BLOCK_TOKENS, SEQUENCE_TOKENS, packed_pieces
from flightlake.llm.pii import TERM, personal_data_report, without_personal_data
from flightlake.llm.quality import quality_verdicts
from flightlake.llm.repeated_spans import without_repeated_spans
from flightlake.llm.text_arrays import blocks, words
from flightlake.llm.token_counts import token_counts

PIECES, WORDS = tokenizer_path("piece_bpe_32k.model"), tokenizer_path("word_bpe_49k.json")
SCHEMA = "doc_id bigint, text string, lang string, source string, kept string, spans int"


def _prose(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice(["ta", "ri", "mo", "ne", "shu", "é"]) for _ in range(rng.randint(1, 4))) for _ in range(n)]


def _texts() -> list[str | None]:
    """Made-up prose with exact and near copies, blanks, line repeats, a long text and NULL."""
    base = _prose(1, 200)
    near = [base[:k] + ["edited"] + base[k + 1 :] for k in (20, 90, 150)]
    plain = [" ".join(_prose(k, 40 + 7 * k)) for k in range(2, 12)]
    odd = [None, "", " \n\t", "one", "two words", "one", "É. é,  b ", "a\nb\n\na\nb", "x y z x y z " * 30, " ".join(_prose(99, 20_000)), "<|endoftext|> <s> it's"]
    return [" ".join(base), " ".join(base).upper(), *(" ".join(w) for w in near), *plain, plain[0][:120] + " " + plain[1][:200], *odd]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(k, t, ("en", "fr", None)[k % 3], None if k % 5 == 0 else f"s{k % 4}", "clashing", k) for k, t in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _library_ids(path: str, texts: list[str]) -> list[list[int]]:
    if path == PIECES:
        return piece_encoder(path).model.encode(texts)
    return [e.ids for e in word_encoder(path).tokenizer.encode_batch(texts, add_special_tokens=False)]


@pytest.mark.parametrize("path", [PIECES, WORDS])
def test_word_by_word_ids_equal_whole_text_ids(path):
    odd = ["a  b", " a", "a ", "It's. I'LL,it", "a.,b ...c", "a\tb\x85c\x1cd", "A.́ b́.", "日本 語。\n", "12,3.4 é.", "İI ſ. ß"]
    texts = [t or "" for t in _texts()] + odd
    encoder = piece_encoder(path) if path == PIECES else word_encoder(path)
    found = encoder.encode(pa.array(texts))
    assert [found.ids[i:j].tolist() for i, j in zip(found.bounds[:-1], found.bounds[1:], strict=True)] == _library_ids(path, texts)


@pytest.mark.parametrize("path", [PIECES, WORDS])
def test_ids_of_random_characters(path):
    rng = random.Random(8)
    texts = ["".join(rng.choice("ab. ,\n\t\u2581é日<|'") for _ in range(rng.randint(0, 12))) for _ in range(4_000)]
    encoder = piece_encoder(path) if path == PIECES else word_encoder(path)
    found = encoder.encode(pa.array(texts))
    assert [found.ids[i:j].tolist() for i, j in zip(found.bounds[:-1], found.bounds[1:], strict=True)] == _library_ids(path, texts)


def test_patterned_lines_are_told_apart():
    """A line of 2,048 letters whose pattern has equal sums modulo 2**64 with its opposite."""
    pattern = "".join("ab"[k.bit_count() % 2] for k in range(2048))
    block = next(blocks(pa.array([f"{pattern} {pattern.translate({97: 'b', 98: 'a'})} {pattern}"])))
    first, second, third = words(block).hash
    assert first == third != second


def test_near_duplicates_equal_all_pairs(documents):
    sets = []
    for text in _texts():
        w = _words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(sets)))
    for _ in sets:
        for a, one in enumerate(sets):
            for b, other in enumerate(sets[:a]):
                if one and other and 100 * len(one & other) >= 80 * len(one | other):
                    group[a] = group[b] = min(group[a], group[b])
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(documents).collect()}
    assert found == {k: (len(s), group[k], group[k] == k) for k, s in enumerate(sets)}


def test_quality_counts_and_token_counts(documents, spark, workdir):
    verdicts = {r.doc_id: r for r in quality_verdicts(documents, PIECES).collect()}
    counts = {r.doc_id: r for r in token_counts(documents, PIECES, f"{workdir}/cache").collect()}
    ids = _library_ids(PIECES, [t or "" for t in _texts()])
    for k, text in enumerate(_texts()):
        w, lines = _words(text), [x for x in (text or "").split("\n") if _words(x)]
        windows = [tuple(w[i : i + 5]) for i in range(len(w) - 4)]
        often = Counter(windows)
        repeated = {j for i, x in enumerate(windows) if often[x] > 1 for j in range(i, i + 5)}
        r = verdicts[k]
        assert (r.n_words, r.n_dup_lines, r.n_repeat_words) == (len(w), len(lines) - len(set(lines)), len(repeated))
        assert r.word_chars == sum(map(len, w)) and r.base_failed == (len(w) < 10 or 100 * len(repeated) > 20 * len(w))
        assert (counts[k].n_bytes, counts[k].n_tokens, counts[k].over_limit) == (len((text or "").encode()), len(ids[k]), len(ids[k]) > 4096)
    cached = spark.read.parquet(f"{workdir}/cache").count()
    assert cached == len({t or "" for t in _texts()})
    assert token_counts(documents, PIECES, f"{workdir}/cache").count() == len(_texts())
    assert spark.read.parquet(f"{workdir}/cache").count() == cached


def test_junk_in_a_band_of_its_own_is_dropped(spark):
    """The encoded data is made up for the test: a long dump, and one in a language with no other text."""
    rng = random.Random(8)
    dump = [" ".join("".join(rng.choices("0123456789abcdefXYZ+/", k=60)) for _ in range(n)) for n in (3000, 20)]
    rows = [(k, " ".join(_prose(k, 100)), "en") for k in range(60)] + [(100, dump[0], "en"), (101, dump[1], "xx"), (102, " ".join(_prose(102, 110)), "yy")]
    kept = {r.doc_id for r in quality_verdicts(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"), PIECES).where("kept").collect()}
    assert not kept & {100, 101} and 102 in kept and len(kept) > 55


def test_packed_pieces_hold_every_token_once(documents):
    pieces = sorted(packed_pieces(documents, WORDS).collect(), key=lambda r: (r.doc_id, r.start))
    for k, ids in enumerate(_library_ids(WORDS, [t or "" for t in _texts()])):
        ids, at = np.array([*ids, 2], "<u4"), 0
        for r in (r for r in pieces if r.doc_id == k):
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(ids[at : at + r.length]))
            at += r.length
        assert at == len(ids)
    ends = {}
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert all(ends[s] == SEQUENCE_TOKENS for s in range(len(ends) - 1))


def test_sources_of_short_documents_are_packed_all_along(spark):
    rows = [(k, " ".join(_prose(k, 2500)), "long") for k in range(12)] + [(100 + k, " ".join(_prose(k, 60)), "short") for k in range(200)]
    rows += [(1000 + k, " ".join(_prose(k, 25)), f"small {k}") for k in range(200)]
    source = {k: name.split()[0] for k, _, name in rows}
    pieces = packed_pieces(spark.createDataFrame(rows, "doc_id bigint, text string, source string"), WORDS).collect()
    total = Counter()
    for r in pieces:
        total[source[r.doc_id]] += r.length
    so_far, everything = Counter(), sum(total.values())
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        so_far[source[r.doc_id]] += r.length
        assert all(abs(so_far[name] - total[name] * sum(so_far.values()) / everything) <= 3 * BLOCK_TOKENS for name in total)
    assert everything > 10 * SEQUENCE_TOKENS and min(total.values()) > SEQUENCE_TOKENS


def test_sources_of_one_block_are_spread_over_the_stream(spark):
    rows = [(k, " ".join(_prose(k, 2500)), "long") for k in range(30)] + [(1000 + k, " ".join(_prose(k, 230)), f"small {k}") for k in range(150)]
    pieces = packed_pieces(spark.createDataFrame(rows, "doc_id bigint, text string, source string"), WORDS).collect()
    total, small, at, so_far = sum(r.length for r in pieces), sum(r.length for r in pieces if r.doc_id >= 1000), 0, 0
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        at, so_far = at + r.length, so_far + r.length * (r.doc_id >= 1000)
        assert abs(so_far / small - at / total) < 0.2


def test_target_proportions_hold_while_sources_last(spark):
    rows = [(k, " ".join(_prose(k, 2500)), "abc"[(k > 29) + (k > 39)]) for k in range(50)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    pieces = sorted(packed_pieces(docs, WORDS, {"a": 3, "b": 3, "absent": 1}).collect(), key=lambda r: (r.sequence_id, r.offset))
    total, so_far = Counter(), Counter()
    for r in pieces:
        total[rows[r.doc_id][2]] += r.length
    assert [r.sequence_id * SEQUENCE_TOKENS + r.offset for r in pieces] == np.cumsum([0, *(r.length for r in pieces[:-1])]).tolist()
    for r in pieces:
        if so_far["b"] > 0.9 * total["b"]:
            break
        so_far[rows[r.doc_id][2]] += r.length
        assert abs(so_far["a"] - so_far["b"]) <= 3 * BLOCK_TOKENS and abs(so_far["c"] - sum(so_far.values()) * total["c"] / total.total()) <= 0.1 * total["c"]
    with pytest.raises(ValueError):
        packed_pieces(docs, WORDS, {"a": 0})


def test_repeated_spans_equal_all_strings(documents):
    found = {r.doc_id: r for r in without_repeated_spans(documents).collect()}
    seen: set[bytes] = set()
    for k, text in enumerate(_texts()):
        data = (text or "").encode()
        gone, own = bytearray(len(data)), [data[p : p + 50] for p in range(len(data) - 49)]
        for p, x in enumerate(own):
            if x in seen:
                gone[p : p + 50] = b"\1" * 50
        seen.update(own)
        left = bytes(c for c, g in zip(data, gone, strict=True) if not g)
        assert (k in found) == any(gone)
        if k in found:
            assert (found[k].n_removed, found[k].n_spans, bytes(found[k].kept)) == (sum(gone), len(re.findall(b"\1+", gone)), left)


def test_benchmark_leaks(documents, spark):
    texts, item = _texts(), _prose(500, 40)
    changed = [*item[:2], "edited", *item[3:]]
    leaks = [(1000, texts[6] + " " + " ".join(item).upper()), (1001, " ".join(changed) + " " + texts[7]), (1002, " ".join(item[:20])), (None, " ".join(item))]
    docs = documents.select("doc_id", "text").union(spark.createDataFrame(leaks, "doc_id bigint, text string"))
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, " "), (4, "two words")], "item_id bigint, text string")
    found = {(r.doc_id, r.item_id, r.first_word) for r in benchmark_leaks(docs, benchmark).collect()}
    two_words = texts.index("two words")
    assert found == {(1000, 1, len(_words(texts[6]))), (1001, 1, 0), (None, 1, 0), (two_words, 4, 0)}


def test_personal_data(spark):
    """All addresses and numbers are made up for the test."""
    texts = [
        "😀 write a.b@c.example.com_x@y.example.com, or 1.2.3.4.5.6.7.8 and 1.2.3.256",
        "card 4111 1111 1111 1111 not 4111 1111 1111 1112; call +1 (555) 010-9999 5",
        "9" * 30_000 + " " + "a" * 30_000 + "@b.example " + "1 " * 20_000,
        None,
        "",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").selectExpr("*", "1 AS spans", "'x' AS value")
    found = {r.doc_id: r for r in personal_data_report(docs).collect()}
    assert [(r.n_email, r.n_ip, r.n_card, r.n_phone) for _, r in sorted(found.items())] == [(2, 2, 0, 0), (0, 0, 1, 1), (1, 0, 0, 0), (0,) * 4, (0,) * 4]
    assert found[0].spans.startswith("email:8:25,email:25:41,ip:46:53,ip:54:61")
    assert found[0].base_sha256 == hashlib.sha256(found[0].spans.encode()).hexdigest()
    clean = {r.doc_id: r for r in without_personal_data(docs).collect()}
    assert clean[1].text == "card [CARD] not 4111 1111 1111 1112; call [PHONE]" and clean[3].text is None and clean[1].value == "x"


def test_benchmark_leaks_equal_all_windows(spark):
    """Items of several sizes, each put into texts with none to five of its words changed."""

    def weights(w: list[str]) -> Counter:
        return Counter(tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4)))

    rng, items = random.Random(31), [_prose(700 + k, 20 + 15 * (k % 5)) for k in range(30)]
    texts = []
    for k in range(150):
        own = list(items[k % 30])
        for place in rng.sample(range(len(own)), k // 30):
            own[place] = "edited"
        texts.append(_prose(2000 + k, rng.randint(0, 60)) + own + _prose(3000 + k, rng.randint(0, 60)))
    wanted = set()
    for i, item in enumerate(items):
        own = weights(item)
        for k, text in enumerate(texts):
            windows = (weights(text[at : at + len(item)]) for at in range(max(1, len(text) - len(item) + 1)))
            if any(5 * (own & w).total() >= 4 * (own | w).total() for w in windows):
                wanted.add((k, i))
    docs = spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(texts)], "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(items)], "item_id bigint, text string")
    found = {(r.doc_id, r.item_id) for r in benchmark_leaks(docs, benchmark).collect()}
    assert found <= wanted and len(found) >= 0.9 * len(wanted) and len(wanted) > 50


def _luhn(value: str) -> bool:
    digits = [int(c) for c in re.sub("[^0-9]", "", value)][::-1]
    return 14 <= len(digits) <= 19 and sum(d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(digits)) % 10 == 0


_PLAIN_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda value: all(int(x) <= 255 for x in value.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", _luhn),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda value: 10 <= len(re.sub("[^0-9]", "", value)) <= 15),
}


def _plain_spans(text: str) -> list[tuple[int, int, int, str]]:
    found = [(m.start(), k, m.end(), kind) for k, (kind, (pattern, fits)) in enumerate(_PLAIN_PATTERNS.items()) for m in re.finditer(pattern, text) if fits(m[0])]
    return sorted(found)


def test_personal_data_equals_plain_patterns(spark):
    """Random text and made-up addresses; one text has more matches than can be worked on together at every level."""
    rng = random.Random(12)
    parts = ["a@b.example", "x", "@", ".", "1.2.3.4", "4111 1111 1111 1111", "+1 555 010 9999", "7", "-", " ", "é", "😀", "256", "("]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(1500)] + [" é ".join(f"n{k}@b.example" for k in range(100_000))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(8)
    found = {r.doc_id: r.spans for r in personal_data_report(docs).select("doc_id", "spans").collect()}
    clean = {r.doc_id: r.text for r in without_personal_data(docs).collect()}
    for k, text in enumerate(texts):
        own = [x for x in found[k].split(",") if x and not x.startswith(TERM)]
        assert own == [f"{kind}:{start}:{end}" for start, _, end, kind in _plain_spans(text)]
        if TERM not in found[k]:
            out, at = [], 0
            for start, _, end, kind in _plain_spans(text):
                out += [text[at:start], f"[{kind.upper()}]"] if start >= at else []
                at = max(at, end)
            assert clean[k] == "".join(out) + text[at:]


@pytest.mark.parametrize("copies", [1, 100])
def test_words_that_reveal_a_value_are_removed(spark, copies):
    """The phone number and the nickname are made up for the test."""
    rows = [(k, f"{' '.join(_prose(k, 6))} zorblax +1 (555) 010-7777 {' '.join(_prose(k + 50, 6))}") for k in range(5)]
    rows += [(k, " ".join(_prose(k, 60))) for k in range(100, 300)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(copies))))
    found = {r.doc_id: r.spans for r in personal_data_report(docs).collect()}
    assert all(f"{TERM}:" in found[k] for k in range(5)) and not any(found[k] for k in range(100, 300))
    assert not without_personal_data(docs).where("text LIKE '%zorblax%' OR text LIKE '%7777%'").count()


def test_a_name_far_from_its_value_is_removed(spark):
    """The phone numbers and the nickname are made up for the test. Edited copies of a text keep their words."""
    rows = [(k, f"zorblax wrote: {' '.join(_prose(k, 100))} call +1 (555) 010-7777") for k in range(5)]
    rows += [(k, f"wrote: {' '.join(_prose(k, 60))} call") for k in range(100, 300)]
    rows += [(k, f"{' '.join(_prose(400, 100))} edited{k} +1 (555) 010-8888") for k in range(400, 405)]
    clean = {r.doc_id: r.text for r in without_personal_data(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert all(clean[k] == text.replace("zorblax", "").replace("+1 (555) 010-7777", "[PHONE]").replace("+1 (555) 010-8888", "[PHONE]") for k, text in rows)


def test_languages_of_unseen_texts(spark):
    """Made-up words from the syllables of three languages."""
    parts = {"en": ["the", "ing", "sh", "ow"], "de": ["sch", "ung", "ein", "ü"], "fr": ["eau", "tre", "ê", "ou"]}
    rng = random.Random(3)
    rows = [(k, " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(40)), lang) for k, lang in enumerate(list(parts) * 40)]
    docs = spark.createDataFrame([*rows, (900, None, "en"), (901, "12 !", None)], "doc_id bigint, text string, lang string")
    model = fit_language_model(docs.where("doc_id < 60"))
    found = {r.doc_id: (r.lang_pred, 0 <= r.score <= 1) for r in identify_languages(docs, model).collect()}
    assert all(found[k] == (lang, True) for k, _, lang in rows) and found[900] == found[901] == (UNKNOWN, True)
    assert fit_language_model(docs.where("doc_id > 899")) is None


def test_copies_do_not_outweigh_other_texts(spark, monkeypatch):
    fitted = []
    fit = PairwiseMachines.fit
    monkeypatch.setattr(PairwiseMachines, "fit", lambda features, labels: fitted.append(len(features)) or fit(features, labels))
    rows = [(f"text {k % 3}" if k < 300 else f"other {k}", "en") for k in range(310)]
    fit_language_model(spark.createDataFrame(rows, "text string, lang string"))
    assert set(fitted) == {13}


def test_every_language_is_learned(spark):
    rows = [(k, f"{chr(97 + k // 8) * 3}{chr(97 + k % 8) * 3} " * 5, f"x{k:02}") for k in range(52)]
    docs = spark.createDataFrame(rows + rows[:51], "doc_id bigint, text string, lang string")
    assert {c for c in fit_language_model(docs).languages} == {lang for _, _, lang in rows}


def test_empty_tables(empty, spark, workdir):
    benchmark = spark.createDataFrame([], "item_id bigint, text string")
    assert not [
        r
        for found in (
            near_duplicates(empty),
            quality_verdicts(empty, PIECES),
            token_counts(empty, PIECES, f"{workdir}/cache"),
            packed_pieces(empty, WORDS),
            without_repeated_spans(empty),
            benchmark_leaks(empty, benchmark),
            personal_data_report(empty),
            identify_languages(empty, None),
        )
        for r in found.collect()
    ]


def test_tokenizer_folder_is_set():
    assert os.path.isdir(os.environ["TOKENIZER_DIR"])

"""Find and remove personal data, and the words that give it away.

Patterns find e-mail addresses, IP addresses, card and phone numbers. A word
in the same text can reveal such a value even when the value itself is gone:
if it appears in the corpus only where that value does. How much a word tells about
a value is their pointwise mutual information, as a share of all there is to
tell about the value; words above ``DISCLOSURE`` are removed with it.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlake.llm.storage import stored
from flightlake.sources.tables import read_table


class Kind(NamedTuple):
    """A kind of personal data: what a text must hold to be searched for it, and its pattern."""

    name: str
    hint: str
    pattern: str


#: In the order that spans of equal start are listed in. The patterns never give characters back that they have
#: taken, and start a run of characters only at its beginning or after a match, so long runs cost linear time.
KINDS = (
    Kind("email", "@", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    Kind("ip", r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    Kind("card", r"[0-9][\x20-]?[0-9][\x20-]?[0-9][\x20-]?[0-9][\x20-]?[0-9]", r"[0-9]++(?:[\x20-][0-9]++)*+"),
    Kind("phone", r"\+[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]"),
)
TERM = "term"
#: Matches of a text that are worked on together; the time a match takes grows with it, not with all matches.
GROUP = 64

#: A word reveals a value if it was seen with it in at least so many texts that are no near duplicates ...
MIN_TEXTS = 3
#: ... and tells at least this share of the value's information content.
DISCLOSURE = 0.9
#: Texts are near duplicates if they agree in one of so many bands of so many smallest shingle hashes.
BANDS, BAND_HASHES = 8, 3
_TERMS = r"[\p{L}\p{N}]{3,}"
_SPANS = "array<struct<start: int, end: int, rank: int, kind: string, value: string>>"


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _groups(items: Column) -> Column:
    """An array cut into arrays of ``GROUP`` items."""
    last = F.floor(F.greatest(F.size(items) - 1, F.lit(0)) / GROUP).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda group: F.slice(items, group * GROUP + 1, F.lit(GROUP)))


def _before(numbers: Column, join: Callable[[Column, Column], Column], levels: int = 2) -> Column:
    """For each number, the earlier ones brought together by ``join``, starting from 0.

    Appending to an array copies it, so long arrays are worked out in groups.
    """
    if not levels:
        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("out"))
        return F.aggregate(numbers, start, lambda s, x: F.struct(join(s.at, x).alias("at"), F.array_append(s.out, s.at).alias("out")), lambda s: s.out)

    def grouped(groups: Column) -> Column:
        totals = F.transform(groups, lambda group: F.aggregate(group, F.lit(0), join))
        within = F.transform(groups, lambda group: _before(group, join, 0))
        return F.flatten(F.zip_with(within, _before(totals, join, levels - 1), lambda group, before: F.transform(group, lambda x: join(before, x))))

    return _bound(numbers, lambda own: _bound(_groups(own), grouped))


def _located(text: Column, pattern: Column, rank: int, kind: str) -> Column:
    """All matches with their code-point range, found by the lengths of what lies between them."""
    gaps_and_values = F.zip_with(
        F.split(text, pattern, -1),
        F.regexp_extract_all(text, pattern, F.lit(0)),
        lambda gap, value: F.struct((F.length(gap) + F.length(value)).alias("n"), value.alias("value")),
    )

    def span(piece: Column, before: Column) -> Column:
        end = before + piece.n
        return F.struct((end - F.length(piece.value)).alias("start"), end.alias("end"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), piece.value.alias("value"))

    found = F.filter(gaps_and_values, lambda piece: piece.value.isNotNull())
    return _bound(found, lambda pieces: F.zip_with(pieces, _before(F.transform(pieces, lambda x: x.n), lambda a, b: a + b), span)).cast(_SPANS)


def _passes_luhn(value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, -place, F.lit(1)).cast("int") * (2 - place % 2)
        return total + F.when(digit > 9, digit - 9).otherwise(digit)

    return F.length(digits).between(14, 19) & (F.aggregate(F.sequence(F.lit(1), F.least(F.length(digits), F.lit(19))), F.lit(0), add) % 10 == 0)


_COUNTS_IF = {
    "email": lambda value: F.lit(True),
    "ip": lambda value: value.rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2}|(?<=0))(?:\.|$)){4}$"),
    "card": _passes_luhn,
    "phone": lambda value: F.length(F.regexp_replace(value, "[^0-9]", "")).between(10, 15),
}


def _found(text: Column, rank: int, kind: Kind) -> Column:
    counts = _COUNTS_IF[kind.name]
    spans = F.filter(_located(text, F.lit(kind.pattern), rank, kind.name), lambda span: counts(span.value))
    return F.when(text.rlike(kind.hint), spans).otherwise(F.array().cast(_SPANS))


def personal_spans(text: Column) -> Column:
    """Spans of personal data in a text: ``start``, ``end`` (exclusive, in code points), ``rank``, ``kind`` and ``value``."""
    return F.concat(*(_found(text, rank, kind) for rank, kind in enumerate(KINDS)))


def _replaced(spans: Column, mark: Callable[[Column], Column]) -> Column:
    """``text`` with ``mark`` of each span in its place; overlapping spans are replaced as one, by the first one's mark.

    Finding a place in a text takes longer the further in it lies, so each
    group of spans is replaced within its own stretch of the text.
    """

    def part(span: Column, at: Column) -> Column:
        return F.struct(at.alias("at"), F.greatest(span.start, at).alias("end"), F.when(span.start < at, "").otherwise(mark(span)).alias("mark"))

    def stretch(group: Column) -> Column:
        first = group[0]["at"]
        own = F.substring("text", first + 1, F.element_at(group, -1)["end"] - first)
        return _bound(own, lambda text: F.array_join(F.transform(group, lambda x: F.concat(F.substring(text, x.at - first + 1, x.end - x.at), x.mark)), ""))

    def written(spans: Column) -> Column:
        ends = F.transform(spans, lambda x: x.end)
        parts = F.zip_with(spans, _before(ends, lambda a, b: F.greatest(a, b)), part)
        rest = F.substring("text", F.array_max(ends) + 1, F.length("text"))
        return F.concat(_bound(parts, lambda own: F.array_join(F.transform(_groups(own), stretch), "")), rest)

    return F.when(F.size(spans) > 0, _bound(spans, written)).otherwise(F.col("text"))


def _edited_copies(texts: DataFrame) -> DataFrame:
    """Give texts that share most of their five-word shingles the same ``group``.

    Such texts agree in one of ``BANDS`` bands of smallest hashes; a group is
    named by the smallest ``text_hash`` that a text meets in its bands.
    """
    worded = texts.select("text_hash", F.split(F.lower("rest"), r"\s+").alias("words"))
    places = worded.withColumn("at", F.explode(F.sequence(F.lit(0), F.greatest(F.size("words") - 5, F.lit(0)))))
    shingles = places.select("text_hash", F.xxhash64(*(F.get("words", F.col("at") + k) for k in range(5))).alias("shingle"))
    least = shingles.groupBy("text_hash").agg(*(F.min(F.xxhash64("shingle", F.lit(k))).alias(f"least_{k}") for k in range(BANDS * BAND_HASHES)))
    bands = F.array(*(F.xxhash64(F.lit(b), *(F.col(f"least_{b * BAND_HASHES + k}") for k in range(BAND_HASHES))) for b in range(BANDS)))
    placed = stored(least.select("text_hash", F.explode(bands).alias("band")), "bands-of-texts")
    first = placed.groupBy("band").agg(F.min("text_hash").alias("first"))
    return placed.join(first, "band").groupBy("text_hash").agg(F.min("first").alias("group"))


def revealing_terms(texts: DataFrame) -> DataFrame:
    """Words of the corpus that give a value away: ``value``, ``term`` and ``disclosure``.

    ``texts`` has every text once: its ``text_hash``, its distinct ``values``
    and, as ``rest``, what else it says. So copies of a document are no
    evidence for a word and none against it. Edited copies share most of their
    words whatever these mean, so a word must be seen with a value in texts
    that are no near duplicates. A value's company is all words of its texts,
    compared in lower case.
    """
    terms = F.explode(F.array_distinct(F.regexp_extract_all(F.lower("rest"), F.lit(_TERMS), F.lit(0)))).alias("term")
    value = texts.where(F.size("values") > 0).select("text_hash", "rest", F.explode("values").alias("value"))
    frequency = value.groupBy("value").agg(F.count("*").alias("n_value")).where(F.col("n_value") >= MIN_TEXTS)
    frequency = stored(frequency, "frequent-values")
    value = stored(value.join(frequency.select("value"), "value"), "texts-of-frequent-values")
    alike = _edited_copies(value.select("text_hash", "rest").distinct())
    near = value.join(alike, "text_hash").select("value", "group", terms).groupBy("value", "term", "group").agg(F.count("*").alias("n"))
    near = near.groupBy("value", "term").agg(F.sum("n").alias("together"), F.count("*").alias("n_groups"))
    near = stored(near.where(F.col("n_groups") >= MIN_TEXTS).drop("n_groups"), "near-terms")

    spread = texts.select(terms).groupBy("term").agg(F.count("*").alias("n_term"))
    total = texts.agg((F.count("*") + F.lit(1)).alias("n"))
    known = near.join(spread, "term").join(frequency, "value").join(F.broadcast(total))
    told = F.log(F.col("together") * F.col("n") / (F.col("n_term") * F.col("n_value"))) / F.log(F.col("n") / F.least("n_value", F.col("n") - 1))
    return known.select("value", "term", told.alias("disclosure")).where(F.col("disclosure") >= DISCLOSURE)


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Add the personal data of every text: ``row`` (the input's columns), ``text`` and its ``spans``.

    ``documents`` needs ``text``, where NULL counts as empty. Spans are sorted
    by start, then kind. Those of kind ``term`` are words that reveal a value
    found in the same text.
    """
    texts = documents.select(F.struct("*").alias("row"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    distinct = texts.select("text").distinct().withColumn("spans", F.array_sort(personal_spans(F.col("text")), _by_start))
    rest = _replaced(F.col("spans"), lambda span: F.lit(" "))
    distinct = stored(distinct.select(F.xxhash64("text").alias("text_hash"), F.array_distinct("spans.value").alias("values"), rest.alias("rest")), "distinct-texts")
    revealing = stored(revealing_terms(distinct), "revealing-terms")

    values = distinct.where(F.size("values") > 0).select("text_hash", F.explode("values").alias("value"))
    terms = values.join(revealing, "value").groupBy("text_hash").agg(F.array_join(F.sort_array(F.collect_set("term")), "|").alias("terms"))
    terms = stored(terms, "terms-by-text")
    pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), F.col("terms"), F.lit(r")(?![\p{L}\p{N}])"))
    revealed = F.when(F.col("terms").isNotNull(), _located(F.col("text"), pattern, len(KINDS), TERM)).otherwise(F.array().cast(_SPANS))
    return (
        texts.withColumns({"spans": personal_spans(F.col("text")), "text_hash": F.xxhash64("text")})
        .join(terms, "text_hash", "left")
        .select("row", "text", F.array_sort(F.concat("spans", revealed), _by_start).alias("spans"))
    )


def _by_start(a: Column, b: Column) -> Column:
    order = F.when(a.start != b.start, a.start - b.start).otherwise(a["rank"] - b["rank"])
    return order.cast("int")


def without_personal_data(documents: DataFrame) -> DataFrame:
    """Replace personal data in ``text`` by its kind in brackets and remove revealing words.

    All columns are kept. Overlapping spans are replaced as one, under the
    name of the first. A NULL text stays NULL.
    """
    found = find_personal_data(documents)

    def mark(span: Column) -> Column:
        return F.when(span.kind == TERM, "").otherwise(F.concat(F.lit("["), F.upper(span.kind), F.lit("]")))

    clean = _replaced(F.col("spans"), mark)
    clean = F.when(F.size("spans") > 0, clean).otherwise(F.col("row.text"))
    return found.select(*((clean if c == "text" else F.col(f"row.`{c}`")).alias(c) for c in documents.columns))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")


def personal_data_report(documents: DataFrame) -> DataFrame:
    """Count and locate the personal data of every document; see ``find_personal_data``.

    ``base_sha256`` digests the pattern spans as ``kind:start:end`` joined by
    commas, ``spans`` lists all spans that way.
    """
    found = find_personal_data(documents)
    base = F.filter("spans", lambda x: x.kind != TERM)
    counts = [(F.size("spans") - F.size(F.array_remove(F.col("spans.kind"), kind.name))).cast("bigint").alias(f"n_{kind.name}") for kind in KINDS]
    return found.select("row.doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all documents; see ``personal_data_report``."""
    return personal_data_report(read_table(spark, data_dir, "documents"))

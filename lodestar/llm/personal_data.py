"""Personal data in texts, and the words of the same texts that give it away.

Patterns find e-mail addresses, IP addresses, card and phone numbers: the
protected entities. Blanking them out is not enough if other words of the
document still tell which one it was. How strongly a term reveals an entity is the
pointwise mutual information of the two over the corpus, as a share of the
entity's own information content: 1 means that whoever reads the term knows the
entity. Terms above a threshold are generalised: a more common word that nearly
always stands beside the term takes its place, as "professor" may for a surname.
Terms without such a word are removed.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.llm.storage import stored
from lodestar.llm.words import slices

KINDS = ("email", "ip", "card", "phone")
#: Disclosure from which a term may not stay.
REVEALING = 0.8
#: A broader word stands within this many words of the term, in at least this share of the term's documents.
BESIDE, NEARLY_ALWAYS = 3, 0.8

_LOCAL_END = re.compile(r"[A-Za-z0-9._%+-]+\Z")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TERM = re.compile(r"[^\W\d_]+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_FOUND = (
    "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base string, "
    "entities array<string>, text string"
)
_TERMS = "array<struct<term: string, broader: string>>"


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number fits."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(int(d) for d in digits[::-2])) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Spans of e-mail addresses, found from their domains so that long runs of letters cost nothing."""
    behind = 0
    for domain in _DOMAIN.finditer(text):
        start = domain.start()
        while start > behind and text[start - 1] in _LOCAL:
            start -= 1
        if start < domain.start():
            yield start, domain.end()
            behind = domain.end()


def entities(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of all protected entities, by kind and place."""
    found = [("email", *span) for span in emails(text)] if "@" in text else []
    for m in _IP.finditer(text):
        parts = [part.lstrip("0") or "0" for part in m[0].split(".")]
        if all(len(part) <= 3 and int(part) <= 255 for part in parts):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and passes_luhn(digits):
                found.append(("card", *m.span()))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 8 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append(("phone", *m.span()))
    return found


def terms_of(text: str | None) -> set[str]:
    """The distinct words of a text in lower case."""
    return {word.lower() for word in set(_TERM.findall(text or ""))}


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            texts = [t or "" for t in part.column("text").to_pylist()]
            found = [entities(t) for t in texts]
            counts = {f"n_{k}": pa.array([sum(x[0] == k for x in own) for own in found], pa.int64()) for k in KINDS}
            named = [sorted({f"{k} {t[a:b].lower()}" for k, a, b in own}) for t, own in zip(texts, found, strict=True)]
            yield pa.record_batch({
                "doc_id": part.column("doc_id"),
                **counts,
                "base": pa.array([",".join(f"{k}:{a}:{b}" for k, a, b in own) for own in found], pa.string()),
                "entities": pa.array(named, pa.list_(pa.string())),
                "text": pa.array([t if own else None for t, own in zip(texts, found, strict=True)], pa.string()),
            })


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = Counter()
        for part in slices(batch, "text"):
            for text in part.column("text").to_pylist():
                counts.update(terms_of(text))
        yield pa.record_batch({"term": pa.array(counts.keys(), pa.string()), "n": pa.array(counts.values(), pa.int64())})


def _list_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            terms = [list(terms_of(text)) for text in part.column("text").to_pylist()]
            rows = part.column("row").take(pa.array([i for i, own in enumerate(terms) for _ in own], pa.int64()))
            yield pa.record_batch({"row": rows, "term": pa.array([t for own in terms for t in own], pa.string())})


def revealing_terms(held: DataFrame, common: DataFrame, total: int) -> DataFrame:
    """``row``, ``term``, ``term_docs`` and ``disclosure`` for the terms that reveal an entity of their document to at least ``REVEALING``.

    ``held(row, entities, text)`` has the documents with entities; ``common(term,
    term_docs)`` tells how many of all ``total`` documents hold each term.
    All is counted by document, wherever in it the term stands; one document
    with both is evidence enough, as most entities occur once. Entities that
    occur in the same documents are revealed by the same terms and count as one.
    """
    named = held.select("row", F.explode("entities").alias("entity"))
    marks = (F.bit_xor(F.xxhash64("row")).alias("a"), F.bit_xor(F.xxhash64(F.lit(1), "row")).alias("b"))
    places = stored(named.groupBy("entity").agg(F.count("*").alias("entity_docs"), *marks), "personal_data")
    groups = named.join(places, "entity").select("row", "entity_docs", "a", "b").distinct().where(F.col("entity_docs") < total)
    terms = held.select("row", "text").mapInArrow(_list_terms, "row bigint, term string")
    content = F.log2(F.lit(total) / F.col("entity_docs"))
    disclosure = lambda together: F.log2(together * F.lit(total) / (F.col("entity_docs") * F.col("term_docs"))) / content
    # A term shares at most all documents of the rarer of the two: what is too common even then needs no counting.
    pairs = terms.join(common, "term").join(groups, "row")
    pairs = stored(pairs.where(disclosure(F.least("entity_docs", "term_docs")) >= REVEALING), "personal_data")
    group = ["entity_docs", "a", "b", "term"]
    told = pairs.groupBy(*group, "term_docs").agg(F.count("*").alias("together"))
    told = told.select(*group, disclosure(F.col("together")).alias("disclosure")).where(F.col("disclosure") >= REVEALING)
    return pairs.join(stored(told, "personal_data"), group).groupBy("row", "term", "term_docs").agg(F.max("disclosure").alias("disclosure"))


def _free_words(text: str, base: str) -> Iterator[re.Match]:
    """The words of a text outside its entities."""
    taken = sorted((int(a), int(b)) for _, a, b in (x.split(":") for x in base.split(",")))
    at, behind = 0, 0
    for m in _TERM.finditer(text):
        while at < len(taken) and taken[at][0] < m.end():
            behind = max(behind, taken[at][1])
            at += 1
        if behind <= m.start():
            yield m


def _list_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each revealing term of a document with the harmless words that stand beside it there."""
    for batch in batches:
        for part in slices(batch, "text", most=1 << 17):  # every word gives several pairs
            found = []
            for row, text, base, terms in zip(*(part.column(c).to_pylist() for c in ("row", "text", "base", "terms")), strict=True):
                words, terms = [m[0].lower() for m in _free_words(text, base)], {x["term"]: x["term_docs"] for x in terms}
                pairs = {(w, x) for i, w in enumerate(words) if w in terms for x in words[max(i - BESIDE, 0) : i + BESIDE + 1]}
                found += [(row, w, terms[w], x) for w, x in pairs if x not in terms]
            types = {"row": pa.int64(), "term": pa.string(), "term_docs": pa.int64(), "broader": pa.string()}
            yield pa.record_batch({name: pa.array([x[i] for x in found], kind) for i, (name, kind) in enumerate(types.items())})


def broader_terms(held: DataFrame, told: DataFrame, common: DataFrame) -> DataFrame:
    """``row``, ``term`` and ``broader``: the word that can stand for a revealing term of a document.

    Of the words that nearly always stand beside the term, are more common than
    it and reveal no entity of this document, the rarest says most and is taken.
    ``held(row, text, base)`` has the documents, ``told(row, term, term_docs)``
    their revealing terms, ``common(term, term_docs)`` the documents that hold a term.
    """
    listed = told.groupBy("row").agg(F.collect_list(F.struct("term", "term_docs")).alias("terms"))
    beside = held.join(listed, "row").select("row", "text", "base", "terms").mapInArrow(_list_neighbours, "row bigint, term string, term_docs bigint, broader string")
    beside = stored(beside, "personal_data")
    usual = beside.groupBy("term", "term_docs", "broader").agg(F.count("*").alias("together"))
    usual = usual.where(F.col("together") >= NEARLY_ALWAYS * F.col("term_docs"))
    usual = usual.join(common.select(F.col("term").alias("broader"), F.col("term_docs").alias("broader_docs")), "broader")
    usual = usual.where("broader_docs > term_docs").select("term", "broader", "broader_docs")
    return beside.join(usual, ["term", "broader"]).groupBy("row", "term").agg(F.min_by("broader", F.struct("broader_docs", "broader")).alias("broader"))


def _term_spans(text: str, base: str, terms: dict[str, str | None]) -> str:
    """The spans of the entities and of every occurrence of ``terms`` (term to broader term) outside them."""
    found = []
    for m in _free_words(text, base):
        if (term := m[0].lower()) in terms:
            found.append(("removed" if terms[term] is None else "general", *m.span()))
    return ",".join([base, *(f"{kind}:{a}:{b}" for kind, a, b in sorted(found))])


def _with_terms(texts: pa.Array, bases: pa.Array, terms: pa.Array) -> pa.Array:
    spans = []
    for part in slices(pa.record_batch({"text": texts, "base": bases, "terms": terms}), "text"):
        for text, base, own in zip(*(column.to_pylist() for column in part.columns), strict=True):
            spans.append(_term_spans(text, base, {x["term"]: x["broader"] for x in own}) if own else base)
    return pa.array(spans, pa.string())


def personal_spans(docs: DataFrame) -> DataFrame:
    """Find personal data in ``docs(doc_id, text)``, whole texts, and the terms that reveal it.

    Returns one row per input row: ``doc_id``, ``n_email``, ``n_ip``,
    ``n_card``, ``n_phone``, ``base`` (the spans of the entities as
    ``kind:start:end``, joined by commas, in code points), ``spans``, which adds
    a span for every occurrence of a revealing term in the document, and
    ``terms``, those terms with the ``broader`` word for each. Spans are of the
    kind ``general`` if there is such a word, else ``removed``. A null text is
    empty. Rows that repeat a ``doc_id`` are separate documents.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = texts.mapInArrow(_find, _FOUND).withColumn("row", F.monotonically_increasing_id())
    found = stored(found, "personal_data")
    counts = (*(f"n_{k}" for k in KINDS), "base")
    held = found.where("text is not null")
    if held.isEmpty():
        return found.select("doc_id", *counts, F.col("base").alias("spans"), F.lit(None).cast(_TERMS).alias("terms"))
    common = texts.select("text").mapInArrow(_count_terms, "term string, n bigint").groupBy("term").agg(F.sum("n").alias("term_docs"))
    common = stored(common, "personal_data")
    told = stored(revealing_terms(held.select("row", "entities", "text"), common, found.count()), "personal_data")
    told = told.join(broader_terms(held, told, common), ["row", "term"], "left")
    told = told.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("term", "broader"))).alias("terms"))
    spans = F.arrow_udf(_with_terms, "string")("text", "base", "terms")
    return found.join(told, "row", "left").select("doc_id", *counts, spans.alias("spans"), "terms")


def sanitised(text: str | Column, spans: str | Column, terms: str | Column) -> Column:
    """``text`` with every span replaced: entities by their kind, general terms by their broader word, removed ones by nothing."""

    def run(texts: pa.Array, all_spans: pa.Array, all_terms: pa.Array) -> pa.Array:
        out = []
        for whole, listed, own in zip(texts.to_pylist(), all_spans.to_pylist(), all_terms.to_pylist(), strict=True):
            broader = {x["term"]: x["broader"] for x in own or ()}
            parts, end = [], 0
            for kind, a, b in sorted((x.split(":") for x in (listed or "").split(",") if x), key=lambda x: int(x[1])):
                new = {"general": broader.get(whole[int(a) : int(b)].lower()), "removed": ""}.get(kind, f"[{kind}]")
                parts += [whole[end : int(a)], new]
                end = max(end, int(b))
            out.append(whole and "".join(parts) + whole[end:])
        return pa.array(out, pa.string())

    return F.arrow_udf(run, "string")(text, spans, terms)

"""Find personal data, and the terms around it that give it away.

Patterns find mail addresses, IP addresses, card numbers and phone numbers.  Removing those alone
can be in vain: a name that always stands beside one address still identifies it.  The corpus shows
how strongly a term reveals a protected value: the pointwise mutual information between the two, as
a share of the value's own information content.  It is 1 if the term never occurs without the
value.  Terms at or above a threshold are found too, in the documents that hold the value.

Everything here is built from SQL functions and runs inside the JVM.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import fresh_dir

#: Kinds in the order in which spans with one start are listed.
KINDS = ("email", "ip", "card", "phone", "term")
_MAIL = "A-Za-z0-9._%+-"
#: A search begins where the last match ended or where a run of characters begins; starting inside a
#: run would only find the same again.  Possessive repeats keep long runs linear.
PATTERNS = {
    "email": rf"(?:\G|(?<![{_MAIL}]))[{_MAIL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?=[0-9])(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}+",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
_LETTERS = r"\p{L}\p{M}\p{N}"
_TERM = f"[{_LETTERS}]{{3,}}"


@dataclass(frozen=True)
class Disclosure:
    """Settings of the search for revealing terms."""

    near_words: int = 5
    #: Words further away than this are not near, however few stand between; it bounds the work for a value.
    near_characters: int = 256
    #: Added to how often a term occurs, so that one meeting with a value proves less than many.
    smoothing: float = 0.5
    threshold: float = 0.9


def _spans(text: Column, pattern: Column, possible: Column) -> tuple[Column, Column]:
    """Matches of a pattern and the texts between them; nothing where no match is possible."""
    nothing = F.array().cast("array<string>")
    return (
        F.when(possible, F.regexp_extract_all(text, pattern, F.lit(0))).otherwise(nothing),
        F.when(possible, F.split(text, pattern, -1)).otherwise(nothing),
    )


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once a row, even where ``use`` needs it for each element."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _placed(kind: str, found: Column, between: Column) -> Column:
    """Matches with their places in code points, from the lengths of the parts of the text.

    Appending to an array copies it.  So the matches are placed in blocks of about the square root of
    their number, and the blocks are then moved to where they begin.
    """
    return _let(
        F.struct(found.alias("found"), between.alias("between"), F.ceil(F.sqrt(F.size(found))).cast("int").alias("block")),
        lambda m: F.when(F.size(m["found"]) > 0, _shifted(_block_places(m, KINDS.index(kind)))).otherwise(
            F.array().cast(f"array<{_SPAN}>")
        ),
    )


_SPAN = "struct<start: int, kind: int, end: int, value: string>"


def _span(start: Column, kind: Column, value: Column) -> Column:
    end = start + F.length(value)
    return F.struct(start.alias("start"), kind.alias("kind"), end.alias("end"), value.alias("value"))


def _append(state: Column, length: Column, item: Column) -> Column:
    return F.struct((state["at"] + length).alias("at"), F.concat(state["out"], F.array(item)).alias("out"))


def _none_yet(item: str) -> Column:
    return F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{item}>").alias("out"))


def _block_places(matches: Column, kind: int) -> Column:
    """For each block its length (``at``) and its matches (``out``), placed from the block's begin."""

    def place(block: Column) -> Column:
        part = lambda name: F.slice(matches[name], block * matches["block"] + 1, matches["block"])
        # The text between matches has one part more than there are matches.
        pairs = F.filter(F.arrays_zip(part("between").alias("before"), part("found").alias("value")), lambda x: x["value"].isNotNull())
        add = lambda a, x: _append(
            a, F.length(x["before"]) + F.length(x["value"]), _span(a["at"] + F.length(x["before"]), F.lit(kind), x["value"])
        )
        return F.aggregate(pairs, _none_yet(_SPAN), add)

    last = F.floor((F.size(matches["found"]) - 1) / matches["block"]).cast("int")
    return F.transform(F.sequence(F.lit(0), last), place)


def _shifted(blocks: Column) -> Column:
    item = f"struct<shift: int, spans: array<{_SPAN}>>"
    add = lambda a, x: _append(a, x["at"], F.struct(a["at"].alias("shift"), x["out"].alias("spans")))
    moved = lambda b: F.transform(b["spans"], lambda s: _span(b["shift"] + s["start"], s["kind"], s["value"]))
    return F.flatten(F.transform(F.aggregate(blocks, _none_yet(item), add)["out"], moved))


#: Cutting a text searches it from its begin, so texts are first divided into parts of so many characters.
_PART = 1024


def _parts(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_PART}}}"), F.lit(0))


def _cut(parts: Column, start: Column, end: Column) -> Column:
    """Characters ``start`` to ``end`` (exclusive) of a text that ``_parts`` divided."""
    first = F.floor(start / _PART).cast("int")
    near = F.slice(parts, first + 1, F.floor(end / _PART).cast("int") - first + 1)
    return F.substring(F.array_join(near, ""), start - first * _PART + 1, end - start)


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    size = F.length(digits)
    if kind == "ip":
        return F.regexp_like(value, F.lit(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"))
    if kind == "phone":
        return size.between(10, 15)
    if kind == "card":
        # Luhn: every second digit from the right is doubled, and its digits are added.
        doubled = lambda x: 2 * x - F.when(x > 4, 9).otherwise(0)
        digit = lambda i: F.substring(digits, size - i + 1, F.lit(1)).cast("int")
        step = lambda total, i: total + F.when(i % 2 == 0, doubled(digit(i))).otherwise(digit(i))
        check = F.aggregate(F.sequence(F.lit(1), size), F.lit(0), step)
        return F.when(size.between(14, 19), check % 10 == 0).otherwise(False)
    return F.lit(True)


def _check(kind: str) -> Callable[[Column], Column]:
    return lambda span: _valid(kind, span["value"])


def with_personal_data(docs: DataFrame) -> DataFrame:
    """Append ``base_spans`` to rows with a non-null ``text``: what the patterns find.

    Each kind is searched from left to right without overlaps; a match that fails its check (an IP
    part above 255, a wrong number of digits, a wrong card check digit) is dropped and not retried.
    """
    text, digit = F.col("text"), F.col("text").rlike("[0-9]")
    possible = {
        "email": F.contains(text, F.lit("@")),
        "ip": digit,
        "card": digit,
        "phone": F.contains(text, F.lit("+")),
    }
    rows = docs
    for kind, pattern in PATTERNS.items():
        found, _ = _spans(text, F.lit(pattern), possible[kind])
        rows = rows.withColumn(f"__{kind}", found)
    for kind, pattern in PATTERNS.items():
        _, between = _spans(text, F.lit(pattern), F.size(f"__{kind}") > 0)
        rows = rows.withColumn(f"__{kind}_between", between)
    kept = [F.filter(_placed(k, F.col(f"__{k}"), F.col(f"__{k}_between")), _check(k)) for k in PATTERNS]
    return rows.withColumn("base_spans", F.array_sort(F.concat(*kept))).select(*docs.columns, "base_spans")


def _different_texts(found: DataFrame) -> DataFrame:
    """Texts that hold personal data, once each: ``key, text, base_spans``.  Stored, so that they are searched once."""
    holders = found.where(F.size("base_spans") > 0).select(F.md5("text").alias("key"), "text", "base_spans")
    path = fresh_dir(found.sparkSession, "texts-with-personal-data")
    holders.dropDuplicates(["key"]).write.parquet(path)
    return found.sparkSession.read.parquet(path)


def _terms_near(holders: DataFrame, settings: Disclosure) -> DataFrame:
    """Every different ``key, value, term`` with the term near the value."""
    words, reach = settings.near_words, settings.near_characters
    spaced = _parts(F.translate("text", "\t\n\x0b\f\r", "     "))

    def near(text: Column, span: Column) -> Column:
        start, end = F.greatest(span["start"] - reach, F.lit(0)), F.least(span["end"] + reach, text["length"])
        before, after = _cut(text["parts"], start, span["start"]), _cut(text["parts"], span["end"], end)
        # A word that the border may have cut is left out.
        before = F.when(start > 0, F.regexp_replace(before, f"^[{_LETTERS}]+", "")).otherwise(before)
        after = F.when(end < text["length"], F.regexp_replace(after, f"(?<![{_LETTERS}])[{_LETTERS}]+$", "")).otherwise(after)
        around = F.concat(F.substring_index(before, " ", -words - 1), F.lit(" \n "), F.substring_index(after, " ", words + 1))
        return F.struct(span["value"].alias("value"), _terms(around).alias("terms"))

    text = F.struct(spaced.alias("parts"), F.length("text").alias("length"))
    rows = holders.select("key", F.explode(_let(text, lambda t: F.transform("base_spans", lambda s: near(t, s)))).alias("n"))
    return rows.select("key", "n.value", F.explode("n.terms").alias("term")).distinct()


def _terms(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(_TERM), F.lit(0)))


def revealing_terms(found: DataFrame, settings: Disclosure = Disclosure()) -> DataFrame:
    """Terms that give away a protected value: ``value, term, disclosure``.

    ``found`` has ``text`` and ``base_spans`` for the whole corpus.  A term counts as near a value if it is
    among the ``near_words`` words on either side and at most ``near_characters`` away.  Values that occur
    once are rated too.  Terms, values and the total are all counted in different texts.
    """
    return _rated_terms(found.select("text"), _different_texts(found), settings)


def _rated_terms(texts: DataFrame, holders: DataFrame, settings: Disclosure) -> DataFrame:
    together = _terms_near(holders, settings).groupBy("value", "term").agg(F.count("*").alias("both"))
    values = holders.select("key", F.explode("base_spans.value").alias("value")).distinct()
    together = together.join(values.groupBy("value").agg(F.count("*").alias("with_value")), "value")
    # Stored, so that Spark knows the size and picks the join with all documents' words by it.
    path = fresh_dir(texts.sparkSession, "revealing-terms")
    together.write.parquet(path)
    together = texts.sparkSession.read.parquet(path)

    # Counted before the join, so that each task passes on a word once.
    counts = texts.distinct().select(F.explode(_terms(F.col("text"))).alias("term")).groupBy("term").count()
    total = F.lit(texts.select(F.xxhash64("text")).distinct().count())
    share = F.log(F.col("both") * total / ((F.greatest("both", "count") + settings.smoothing) * F.col("with_value")))
    content = F.log(total / F.col("with_value"))
    rated = together.join(counts, "term").where(total > F.col("with_value")).withColumn("disclosure", share / content)
    return rated.where(F.col("disclosure") >= settings.threshold).select("value", "term", "disclosure")


#: Lists are searched from end to end, so a text's revealing terms are dealt to so many lists.
_LISTS = 256


def _places_of_terms(holders: DataFrame, revealing: DataFrame) -> DataFrame:
    """Where the texts hold terms that reveal a value of the same text: ``key`` and the fields of a span."""
    list_of = lambda term: F.pmod(F.hash(term), F.lit(_LISTS))
    values = holders.select("key", F.explode("base_spans.value").alias("value")).distinct()
    risky = values.join(revealing, "value").select("key", "term", list_of(F.col("term")).alias("list")).distinct()
    risky = risky.groupBy("key", "list").agg(F.collect_list("term").alias("terms"))
    risky = risky.groupBy("key").agg(F.map_from_entries(F.collect_list(F.struct("list", "terms"))).alias("lists"))
    words, between = _spans(F.col("text"), F.lit(_TERM), F.lit(True))
    reveals = lambda lists, word: F.coalesce(F.array_contains(F.try_element_at(lists, list_of(word)), word), F.lit(False))
    terms = F.filter(_placed("term", words, between), lambda s: reveals(F.col("lists"), F.lower(s["value"])))
    return holders.join(risky, "key").select("key", F.inline(terms))


def _spans_by_text(holders: DataFrame, revealing: DataFrame) -> DataFrame:
    """All spans of each text, ``key, spans``: the patterns' and those of revealing terms outside them."""
    base = holders.select("key", F.inline("base_spans"))
    every = base.unionByName(_places_of_terms(holders, revealing))
    is_term = F.col("kind") == KINDS.index("term")
    ordered = Window.partitionBy("key").orderBy("start", "kind")
    earlier = ordered.rowsBetween(Window.unboundedPreceding, -1)
    backwards = Window.partitionBy("key").orderBy(F.desc("start"), F.desc("kind")).rowsBetween(Window.unboundedPreceding, -1)
    # Terms come last among spans with one start, so all others that reach into a term stand on one side of it.
    reached = F.coalesce(F.max(F.when(~is_term, F.col("end"))).over(earlier), F.lit(0))
    following = F.min(F.when(~is_term, F.col("start"))).over(backwards)
    placed = every.withColumn("reached", reached).withColumn("following", following)
    kept = placed.where(~is_term | ((F.col("reached") <= F.col("start")) & F.coalesce(F.col("following") >= F.col("end"), F.lit(True))))
    free = F.coalesce(F.max("end").over(earlier), F.lit(0))
    span = F.struct("start", "kind", "end", "value", free.alias("free"))
    return kept.select("key", span.alias("span")).groupBy("key").agg(F.array_sort(F.collect_list("span")).alias("spans"))


def find_personal_data(docs: DataFrame, settings: Disclosure = Disclosure()) -> DataFrame:
    """Append ``base_spans`` and ``spans`` to ``docs`` (doc_id, text and any other columns).

    A span has ``start`` and ``end`` in code points (end exclusive), ``kind`` (its number in
    ``KINDS``), ``value``, and ``free``, the end of all spans before it (0 for the first).  ``spans`` adds
    the revealing terms that lie outside the others.  A null text counts as empty and stays null.
    """
    texts = docs.select(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    holders = _different_texts(with_personal_data(texts))
    spans = _spans_by_text(holders, _rated_terms(texts, holders, settings))
    path = fresh_dir(docs.sparkSession, "personal-data")
    spans.withColumnRenamed("key", "__key").withColumnRenamed("spans", "__spans").write.parquet(path)
    stored = docs.sparkSession.read.parquet(path)

    rows = docs.withColumn("__key", F.md5(F.col("text").cast("string"))).join(stored, "__key", "left")
    spans = F.coalesce("__spans", F.array().cast(stored.schema["__spans"].dataType))
    rows = rows.withColumn("spans", spans).withColumn("base_spans", F.filter("spans", lambda s: s["kind"] != KINDS.index("term")))
    return rows.select(*docs.columns, "base_spans", "spans")


def write_spans(spans: str) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def remove_personal_data(docs: DataFrame, settings: Disclosure = Disclosure()) -> DataFrame:
    """``docs`` with every span replaced by its kind in brackets, such as ``[email]``.

    Of overlapping spans the first is replaced, up to the end of the last of them.  ``n_chars``, if there,
    follows the text.
    """
    names = F.array(*[F.lit(f"[{k}]") for k in KINDS])
    piece = lambda parts, s: F.concat(_cut(parts, s["free"], s["start"]), F.get(names, s["kind"]))
    rest = lambda parts: _cut(parts, F.array_max("spans.end"), F.length("text"))
    first = F.filter("spans", lambda s: s["start"] >= s["free"])
    rewritten = _let(
        _parts(F.col("text")), lambda parts: F.concat(F.array_join(F.transform(first, lambda s: piece(parts, s)), ""), rest(parts))
    )
    # Searched apart from the other columns, which may have any name.
    others = [c for c in docs.columns if c != "text"]
    packed = docs.select("text", (F.struct(*others) if others else F.lit(None)).alias("others"))
    rows = find_personal_data(packed, settings)
    rows = rows.withColumn("changed", F.size("spans") > 0).withColumn("text", F.when(F.size("spans") > 0, rewritten).otherwise(F.col("text")))
    column = lambda c: F.col("text") if c == "text" else F.col(f"others.`{c}`").alias(c)
    values = {c: column(c) for c in docs.columns}
    if "n_chars" in values:
        counted = F.when(F.col("changed"), F.char_length("text")).otherwise(values["n_chars"])
        values["n_chars"] = counted.cast(docs.schema["n_chars"].dataType).alias("n_chars")
    return rows.select(*values.values())
